"""Purged keys that stay away, and failures dated by load, on small built rows."""

import datetime as dt

from tidemark.operators.checks import quality_report
from tidemark.operators.failure_history import failure_history
from tidemark.plans.load import Warehouse, load_table
from tidemark.plans.repair import repair_table
from tidemark.plans.retention import purge
from tidemark.spec import Mapped, NotNull, Range, Referential, RunContext, TableSpec, Unique

GUEST = TableSpec("GUEST", (Mapped("ID", "GUEST_ID", "VARCHAR"),), source_table="raw_guest", load_strategy="full_refresh")
STAY = TableSpec("STAY", (Mapped("ID", "STAY_ID", "VARCHAR"), Mapped("G", "GUEST_ID", "VARCHAR"), Mapped("TS", "SEEN_AT", "TIMESTAMP_NTZ")),
                 source_table="raw_stay", load_strategy="incremental", watermark_col="TS", checks=(Referential("GUEST_ID", "GUEST", "GUEST_ID"),))


def ctx(batch):
    return RunContext(batch_id=batch, clock=dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc))


def test_purged_keys_stay_away(spark, scratch):
    wh = Warehouse.at(spark, f"{scratch}/raw", scratch)
    wh.audit.ensure()
    day = lambda n: dt.datetime(2024, 1, n)
    guests = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "ID string")
    stays = spark.createDataFrame([("1", "a", day(1)), ("2", "a", day(2)), ("3", "b", day(2)), ("4", None, day(2))], "ID string, G string, TS timestamp_ntz")
    load_table(wh, GUEST, ctx("b-1"), guests)
    load_table(wh, STAY, ctx("b-1"), stays)
    due = spark.createDataFrame([("a",), ("c",), ("unknown",), (None,)], "ID string")
    found = purge(wh, GUEST, due, [STAY], ctx("p-1"))
    assert sorted(tuple(r)[:3] for r in found.collect()) == [("a", 2, 2), ("c", 1, 0)]

    def held():
        return (sorted(str(r[0]) for r in wh.cleaned.read("GUEST").select("GUEST_ID").collect()),
                sorted((r[0], r[1]) for r in wh.cleaned.read("STAY").select("STAY_ID", "GUEST_ID").collect()))
    assert held() == (["None", "b"], [("1", None), ("2", None), ("3", "b"), ("4", None)])
    # Only the current version is left on disk.
    assert wh.cleaned.unused("GUEST") == [] == wh.cleaned.unused("STAY")

    later = stays.unionAll(spark.createDataFrame([("5", "a", day(3)), ("6", "b", day(3))], stays.schema))
    load_table(wh, GUEST, ctx("b-2"), guests)
    load_table(wh, STAY, ctx("b-2"), later)
    assert held() == (["None", "b"], [("1", None), ("2", None), ("3", "b"), ("4", None), ("5", None), ("6", "b")])
    assert repair_table(wh, STAY, ctx("b-3"), later).rows_after == 6
    assert purge(wh, GUEST, due, [STAY], ctx("p-2")).count() == 0


def test_history_equals_a_check_after_every_load(spark):
    spec = TableSpec("STAY", (Mapped("ID", "ID", "VARCHAR"), Mapped("G", "G", "VARCHAR"), Mapped("N", "N", "DOUBLE")), source_table="raw_stay", checks=(
        NotNull(("ID", "G")), Unique(("ID",)), Unique(("ID", "N")), Range("N", 0, 10), Referential("G", "GUEST", "GUEST_ID")))
    batches = ["z", "y", "x", "w"]  # in order of loading, which is not that of their names; 'x' appended nothing
    rows = [("1", "a", 1.0, "z"), ("1", "q", 1.0, "z"), ("1", "a", 99.0, "y"), ("2", None, -1.0, "z"), ("2", "q", None, "w"), ("3", "a", 1.0, "y"),
            (None, "a", 0.0, "z"), (None, "a", -0.0, "y"), ("3", "b", 1.0, "w"), ("3", "b", 1.0, "w")]
    df = spark.createDataFrame(rows, "ID string, G string, N double, BATCH_ID string")
    guests = spark.createDataFrame([("a",), (None,)], "GUEST_ID string")
    history = {(r["BATCH_ID"], r["ordinal"]): (r["fail_count"], r["NEW_FAILURES"])
               for r in failure_history(spec, {"STAY": df, "GUEST": guests}.get, batches).collect()}
    before = {}
    for k, batch in enumerate(batches):
        so_far = df.where(df.BATCH_ID.isin(batches[:k + 1]))
        report = {r["ordinal"]: r["fail_count"] for r in quality_report([spec], {"STAY": so_far, "GUEST": guests}.get).collect()}
        assert {o: history[batch, o] for o in report} == {o: (n, n - before.get(o, 0)) for o, n in report.items()}
        before = report
    assert len(history) == 4 * 6
