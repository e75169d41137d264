"""Published names, repairs and worklists on small built rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.operators.audit import audit_summary
from tidemark.operators.failing_rows import failing_rows
from tidemark.operators.missing import missing_rows, surplus_rows
from tidemark.plans.load import Warehouse, load_table
from tidemark.plans.repair import lasting_columns, repair_table
from tidemark.sources.audit_log import LoadRecord
from tidemark.sources.names import NameTaken
from tidemark.spec import AcceptedValues, Derived, Mapped, NotNull, Range, Referential, RunContext, TableSpec, Unique

T = dt.datetime
SPEC = TableSpec("VISITS", (Mapped("ID", "ID", "VARCHAR"), Mapped("TS", "SEEN_AT", "TIMESTAMP_NTZ"), Mapped("V", "V", "NUMBER(10,2)"),
                            Derived("RECENT", lambda col, ctx: F.datediff(F.lit(ctx.load_date), col("TS")) < 30)),
                 source_table="raw_visits", load_strategy="incremental", watermark_col="TS")
SCHEMA = "ID string, TS timestamp_ntz, V double"


def ctx(batch="b-1", day=15):
    return RunContext(batch_id=batch, clock=T(2024, 1, day, tzinfo=dt.timezone.utc))


@pytest.fixture()
def database():
    return f"names_{uuid.uuid4().hex[:10]}"


def test_names_follow_loads_and_the_summary_follows_the_log(spark, scratch, database):
    wh = Warehouse.at(spark, f"{scratch}/raw", scratch, database)
    count = lambda: spark.sql(f"SELECT count(*), max(ID) FROM {database}.visits").first()
    load_table(wh, SPEC, ctx(), spark.createDataFrame([("a", T(2024, 1, 1), 1.0)], SCHEMA))
    assert tuple(count()) == (1, "a")
    load_table(wh, SPEC, ctx("b-2"), spark.createDataFrame([("b", T(2024, 1, 2), 1.0)], SCHEMA))
    assert tuple(count()) == (2, "b")
    wider = SPEC.with_changes(load_strategy="full_refresh", transforms=(*SPEC.transforms, Derived("TWICE", "2 * V")))
    load_table(wh, wider, ctx("b-3"), spark.createDataFrame([("c", T(2024, 1, 3), 1.5)], SCHEMA))
    assert tuple(count()) == (1, "c") and float(spark.sql(f"SELECT TWICE FROM {database}.VISITS").first()[0]) == 3.0
    wh.audit.append(LoadRecord("b-4", "VISITS", "incremental", 0, started_at=None))
    wh.audit.mark_failed("b-2", ["VISITS"], "QC: VISITS:unique:ID")
    # Another process on the same catalog finds everything as it is.
    Warehouse.at(spark, f"{scratch}/raw", scratch, database)
    shown = spark.table(f"{database}.AUDIT_SUMMARY")
    expect = audit_summary(wh.audit.read())
    assert shown.columns == expect.columns
    assert sorted(map(str, shown.collect())) == sorted(map(str, expect.collect())) and shown.where("HEALTH_STATUS = 'FAILED'").count() == 1


def test_a_name_of_someone_else_is_left_alone(spark, scratch, database):
    wh = Warehouse.at(spark, f"{scratch}/raw", scratch, database)
    spark.sql(f"CREATE TABLE {database}.VISITS (x int) USING parquet LOCATION '{scratch}-elsewhere'")
    with pytest.raises(NameTaken):
        load_table(wh, SPEC, ctx(), spark.createDataFrame([("a", T(2024, 1, 1), 1.0)], SCHEMA))
    assert spark.table(f"{database}.VISITS").columns == ["x"]


def test_missing_rows_respect_copies_nulls_and_columns_left_out(spark):
    source = [("a", None, 1), ("a", None, 1), ("a", None, 2), (None, "a", 1), ("b", "x", 1)] + [("hot", "x", 1)] * 2500
    target = [("a", None, 9), (None, "a", 1), ("c", "only here", 1)] + [("hot", "x", 1)] * 7
    left, right = (spark.createDataFrame(rows, "k string, v string, extra int") for rows in (source, target))
    found = missing_rows(left, right, ["k", "v"]).groupBy("k", "v").count().collect()
    assert {(r.k, r.v): r["count"] for r in found} == {("a", None): 2, ("b", "x"): 1, ("hot", "x"): 2493}
    assert missing_rows(left, left, left.columns).count() == 0
    swapped = {(r.row.k, r.surplus) for r in surplus_rows(right, left, left.columns).collect()}
    assert swapped == {("a", 1), ("c", 1)}


def test_repair_appends_late_rows_once(spark, scratch):
    wh = Warehouse.at(spark, f"{scratch}/raw", scratch)
    rows = [("a", T(2024, 1, 5), 1.0), ("late", T(2024, 1, 2), 1.005), ("late", T(2024, 1, 2), 1.005), ("none", None, 2.0)]
    raw = spark.createDataFrame(rows, SCHEMA)
    assert lasting_columns(raw, SPEC, ctx()) == ["ID", "SEEN_AT", "V"]
    load_table(wh, SPEC, ctx(), spark.createDataFrame(rows[:1], SCHEMA))
    load_table(wh, SPEC, ctx("b-2"), raw)
    # Months later the first row is no longer recent, but it is still the same row.
    later = RunContext(batch_id="b-3", clock=T(2024, 9, 1, tzinfo=dt.timezone.utc))
    fixed = repair_table(wh, SPEC, later, raw)
    assert (fixed.rows_before, fixed.late_rows, fixed.null_watermark_rows, fixed.rows_after) == (1, 2, 1, 4)
    again = repair_table(wh, SPEC, later.with_changes(batch_id="b-4"), raw)
    assert (again.late_rows, again.null_watermark_rows, again.rows_after) == (0, 0, 4)
    assert {r.ID: r.BATCH_ID for r in wh.cleaned.read("VISITS").collect()} == {"a": "b-1", "late": "b-3", "none": "b-3"}
    assert {(r.BATCH_ID, r.ROWS_LOADED) for r in wh.audit.read().collect()} == {("b-1", 1), ("b-2", 0), ("b-3", 3)}


def test_failing_rows_number_the_reported_failures(spark):
    from tidemark.operators.checks import quality_report

    checks = (NotNull(("ID", "V")), Unique(("ID",)), Range("V", 0, 5), AcceptedValues("CODE", ("A", "B"), "error"), Referential("REF", "PARENT", "KEY"))
    spec = TableSpec("CHILD", tuple(Mapped(c, c) for c in ("ID", "V", "CODE", "REF")), checks=checks)
    rows = [("1", -1, "A", "p"), ("1", -1, "A", "p"), ("2", None, "b", "q"), (None, 9, None, None), ("3", 3, "A ", "p ")]
    tables = {"CHILD": spark.createDataFrame(rows, "ID string, V decimal(8,2), CODE string, REF string".replace("V decimal(8,2)", "V int"))
              .withColumn("V", F.col("V").cast("decimal(8,2)")), "PARENT": spark.createDataFrame([("p",), ("p",)], "KEY string")}
    found = [tuple(r) for r in failing_rows([spec], tables.__getitem__, spark).collect()]
    assert ("CHILD", "1", "range", "V [0,5]", "warn", "-1.00") in found and found.count(("CHILD", "1", "range", "V [0,5]", "warn", "-1.00")) == 2
    assert ("CHILD", "3", "accepted_values", "CODE", "error", "A ") in found
    assert ("CHILD", None, "not_null", "ID", "warn", None) in found
    for r in quality_report([spec], tables.__getitem__, spark=spark).where("check_type <> 'unique'").collect():
        assert sum(1 for f in found if f[2:4] == (r.check_type, r.detail)) == r.fail_count
