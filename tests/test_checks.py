import pytest

from tidemark.operators.checks import (
    check_results,
    duplicate_key_count,
    orphan_count,
    quality_gate,
    quality_report,
)
from tidemark.spec import AcceptedValues, Mapped, NotNull, Range, Referential, Regex, TableSpec, Unique


def counts(spark, tables, entries):
    report = check_results(entries, tables.__getitem__, spark)
    return [(r.detail, r.fail_count, r.status) for r in report.orderBy("ordinal").collect()]


def test_unique_counts_repeated_groups_with_null_as_a_value(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert duplicate_key_count(df, ["k"]).first()["fail_count"] == 2


def test_unique_on_composite_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, None), (None, None), (None, 1)],
                               "k string, v int")
    assert duplicate_key_count(df, ["k", "v"]).first()["fail_count"] == 2


def test_range_inclusive_bounds_and_nulls(spark):
    df = spark.createDataFrame([(-1,), (0,), (100,), (101,), (None,)], "x int")
    assert counts(spark, {"T": df}, [("T", Range("x", 0, 100))]) == [("x [0,100]", 2, "WARN")]


def test_range_with_one_bound_and_none(spark):
    df = spark.createDataFrame([(-1,), (0,), (100,), (101,), (None,)], "x int")
    out = counts(spark, {"T": df}, [("T", Range("x", None, 100)), ("T", Range("x")), ("T", Range("x", 0))])
    assert out == [("x [None,100]", 1, "WARN"), ("x [0,None]", 1, "WARN")]


def test_regex_matches_whole_value(spark):
    df = spark.createDataFrame([("12",), ("ab12",), ("12\n",), (None,)], "x string")
    assert counts(spark, {"T": df}, [("T", Regex("x", "[0-9]+"))]) == [("x", 2, "WARN")]


def test_accepted_values_are_case_sensitive(spark):
    df = spark.createDataFrame([("P1",), ("p1",), ("P5",), (None,)], "x string")
    assert counts(spark, {"T": df}, [("T", AcceptedValues("x", ("P1", "P2")))]) == [("x", 2, "WARN")]


def test_referential_counts_child_rows(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    assert orphan_count(child, "k", parent, "k").first()["fail_count"] == 2
    out = counts(spark, {"C": child, "P": parent}, [("C", Referential("k", "P", "k"))])
    assert out == [("k -> P.k", 2, "WARN")]


def test_every_check_on_an_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], "k string, x int")
    entries = [("E", NotNull(("k", "x"))), ("E", Unique(("k",))), ("E", Range("x", 0, 1)),
               ("E", Regex("k", "a")), ("E", AcceptedValues("k", ("a",))), ("E", Referential("k", "E", "k"))]
    out = counts(spark, {"E": empty}, entries)
    assert [c for _, c, _ in out] == [0] * 7 and all(s == "OK" for _, _, s in out)


def test_fused_report_equals_single_checks(spark):
    rows = [(i % 7 if i % 5 else None, f"v{i % 3}" if i % 4 else None, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string, x double")
    entries = [("T", NotNull(("a", "b"))), ("T", Range("x", 10, 150)), ("T", AcceptedValues("b", ("v0", "v1"))),
               ("T", Regex("b", "v[01]")), ("T", Unique(("a",)))]
    fused = counts(spark, {"T": df}, entries)
    single = [x for e in entries for x in counts(spark, {"T": df}, [e])]
    assert fused == single
    brute = sum(1 for a, b, x in rows if a is None)
    assert fused[0][1] == brute
    assert fused[2][1] == sum(1 for _, _, x in rows if x < 10 or x > 150)


def _report(spark, rows):
    return spark.createDataFrame(rows, "ordinal bigint, table_name string, check_type string, detail string, "
                                       "severity string, fail_count bigint, status string")


def test_gate_marks_all_failed_tables_with_one_summary(spark):
    report = _report(spark, [
        (1, "A", "not_null", "ID", "error", 2, "FAIL"),
        (2, "A", "range", "X [0,1]", "warn", 5, "WARN"),
        (3, "B", "unique", "K1, K2", "error", 1, "FAIL"),
        (4, "B", "referential", "P -> A.ID", "error", 3, "FAIL"),
        (5, "C", "not_null", "ID", "error", 0, "OK"),
    ])
    gate = {r.TABLE_NAME: r.ERROR_MESSAGE for r in quality_gate(report).collect()}
    summary = "QC: A:not_null:ID, B:unique:K1, K2, B:referential:P"
    assert gate == {"A": summary, "B": summary}


def test_gate_with_only_warnings_is_empty(spark):
    report = _report(spark, [(1, "A", "range", "X [0,1]", "warn", 5, "WARN")])
    assert quality_gate(report).count() == 0


def test_gate_summary_is_cut_to_4000(spark):
    rows = [(i, "T", "not_null", "C" * 50 + str(i), "error", 1, "FAIL") for i in range(1, 200)]
    msg = quality_gate(_report(spark, rows)).first()["ERROR_MESSAGE"]
    assert len(msg) == 4000 and msg.startswith("QC: T:not_null:")


def test_report_filter_keeps_spec_order_and_reads_unselected_parents(spark):
    parent = spark.createDataFrame([("p1",)], "ID string")
    child = spark.createDataFrame([("c1", "p1"), ("c2", "p9")], "ID string, P string")
    specs = [TableSpec("PARENT", (Mapped("ID", "ID"),), checks=(NotNull(("ID",)),)),
             TableSpec("CHILD", (Mapped("ID", "ID"),), checks=(Referential("P", "PARENT", "ID"),))]
    tables = {"PARENT": parent, "CHILD": child}
    out = quality_report(specs, tables.__getitem__, ["child"], spark).collect()
    assert [(r.ordinal, r.table_name, r.fail_count) for r in out] == [(1, "CHILD", 1)]


@pytest.mark.parametrize("severity,status", [("error", "FAIL"), ("warn", "WARN")])
def test_status_follows_severity(spark, severity, status):
    df = spark.createDataFrame([(None,)], "x string")
    assert counts(spark, {"T": df}, [("T", NotNull(("x",), severity))]) == [("x", 1, status)]


def test_row_level_checks_use_one_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "x int, k string").write.parquet(path)
    df = spark.read.parquet(path)
    entries = [("T", NotNull(("x", "k"))), ("T", Range("x", 0, 5)), ("T", AcceptedValues("k", ("a",)))]
    plan = check_results(entries, {"T": df}.__getitem__, spark)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_missing_parent_counts_every_child_key_as_orphan(spark):
    from tidemark.operators.checks import MissingParent

    child = spark.createDataFrame([("a",), ("a",), (None,)], "P string")

    def table(name):
        if name == "CHILD":
            return child
        raise FileNotFoundError(name)

    with pytest.warns(MissingParent):
        report = check_results([("CHILD", Referential("P", "PARENT", "ID"))], table, spark)
    assert [(r.detail, r.fail_count) for r in report.collect()] == [("P -> PARENT.ID", 2)]


def test_fused_key_checks_handle_composite_nulls_and_float_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, 0.0), ("a", 1, -0.0), ("a", 2, 1.5), (None, None, None), (None, None, None), (None, 1, 1.5)],
        "k string, v int, f double")
    entries = [("T", Unique(("k", "v"))), ("T", Unique(("f",))), ("T", Unique(("v",)))]
    out = counts(spark, {"T": df}, entries)
    # (a,1) and (NULL,NULL) repeat; 0.0 equals -0.0, so f repeats for 0.0, NULL and 1.5; v repeats for 1 and NULL.
    assert [c for _, c, _ in out] == [2, 3, 2]


def test_referential_with_different_key_types_falls_back(spark):
    child = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    parent = spark.createDataFrame([(1,)], "k bigint")
    out = counts(spark, {"C": child, "P": parent}, [("C", Referential("k", "P", "k"))])
    assert out == [("k -> P.k", 2, "WARN")]


def test_times_a_microsecond_apart_are_different_keys(spark):
    df = spark.sql("SELECT timestamp_ntz'2025-01-01 00:00:00.000001' AS t, 1 AS k "
                   "UNION ALL SELECT timestamp_ntz'2025-01-01 00:00:00.000002', 1")
    found = counts(spark, {"T": df}, [("T", Unique(("t",), "error")), ("T", Unique(("t", "k"), "error"))])
    assert [n for _, n, _ in found] == [0, 0]


def test_instants_an_hour_apart_differ_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        # Both show 01:30 on a wall clock in Denver.
        df = spark.sql("SELECT timestamp_seconds(s) AS AT FROM VALUES (1699169400), (1699173000), (1699173000) AS t(s)")
        counts = [r["fail_count"] for r in check_results([("T", Unique(("AT",)))], {"T": df}.get).collect()]
        twice = df.distinct()
        assert counts == [1]
        assert check_results([("T", Unique(("AT",)))], {"T": twice}.get).first()["fail_count"] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
