"""Fused checks against brute-force counts on generated tables with NULLs and repeats."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.checks import check_results
from tidemark.spec import AcceptedValues, NotNull, Range, Referential, Regex, Unique

codes = st.one_of(st.none(), st.sampled_from(["P1", "P2", "p1", "P1 ", "X9", ""]))
numbers = st.one_of(st.none(), st.integers(min_value=-5, max_value=15))
rows = st.lists(st.tuples(codes, numbers, st.sampled_from(["a", "b", "c"])), min_size=0, max_size=40)
parents = st.lists(st.one_of(st.none(), st.sampled_from(["P1", "P2", "X9"])), min_size=0, max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, parent_keys=parents)
def test_fused_checks_match_brute_force(spark, rows, parent_keys):
    child = spark.createDataFrame(rows, "code string, n int, g string")
    parent = spark.createDataFrame([(k,) for k in parent_keys], "code string")
    entries = [("C", NotNull(("code", "n"))), ("C", Unique(("code", "g"))), ("C", Range("n", 0, 10)),
               ("C", Regex("code", "P[0-9]")), ("C", AcceptedValues("code", ("P1", "P2"))),
               ("C", Referential("code", "P", "code"))]
    tables = {"C": child, "P": parent}
    got = [r.fail_count for r in check_results(entries, tables.__getitem__, spark).orderBy("ordinal").collect()]

    groups = {}
    for code, _, g in rows:
        groups[(code, g)] = groups.get((code, g), 0) + 1
    parent_set = {k for k in parent_keys if k is not None}
    expected = [
        sum(1 for c, _, _ in rows if c is None),
        sum(1 for _, n, _ in rows if n is None),
        sum(1 for v in groups.values() if v > 1),
        sum(1 for _, n, _ in rows if n is not None and (n < 0 or n > 10)),
        sum(1 for c, _, _ in rows if c is not None and not (len(c) == 2 and c[0] == "P" and c[1].isdigit())),
        sum(1 for c, _, _ in rows if c is not None and c not in ("P1", "P2")),
        sum(1 for c, _, _ in rows if c is not None and c not in parent_set),
    ]
    assert got == expected
