import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans.load import UnresolvedWatermark, Warehouse, load_table
from tidemark.plans.pipeline import QualityGateError
from tidemark.sources.tables import SchemaMismatch
from tidemark.spec import Mapped, NotNull, RunContext, TableSpec, Unique

CLOCK = dt.datetime(2026, 1, 15, 6, 0, tzinfo=dt.timezone.utc)
SPEC = TableSpec(
    table_name="EVENTS",
    source_table="raw_events",
    load_strategy="incremental",
    watermark_col="TS",
    cluster_by="TS_NTZ",
    transforms=(Mapped("ID", "ID", "VARCHAR(10)"), Mapped("TS", "TS_NTZ", "TIMESTAMP_NTZ"),
                Mapped("V", "V", "INTEGER")),
    checks=(NotNull(("ID",), "error"), Unique(("ID",), "error")),
)
SCHEMA = "ID string, TS timestamp_ntz, V double"


def ts(h, m=0, s=0, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us)


def ctx(batch="b-0001"):
    return RunContext(batch_id=batch, clock=CLOCK)


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse.at(spark, scratch + "/raw", scratch)


def raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def target(wh):
    return sorted((r.ID, r.BATCH_ID) for r in wh.cleaned.read("EVENTS").collect())


def audit(wh):
    return [(r.BATCH_ID, r.LOAD_STRATEGY, r.ROWS_LOADED, r.PIPELINE_STATUS)
            for r in wh.audit.read().orderBy("STARTED_AT", "AUDIT_ID").collect()]


def test_initial_load_takes_every_row_and_audits_configured_strategy(spark, wh):
    rows = [("a", ts(9), 1.0), ("b", ts(10), 2.0), ("c", ts(11), 3.0), ("d", None, 4.0)]
    load_table(wh, SPEC, ctx(), raw(spark, rows))
    assert [i for i, _ in target(wh)] == ["a", "b", "c", "d"]
    assert audit(wh) == [("b-0001", "incremental", 4, "SUCCESS")]


def test_append_takes_rows_strictly_after_the_mark(spark, wh):
    load_table(wh, SPEC, ctx(), raw(spark, [("m", ts(10), 0.0)]))
    new = [("a", ts(9), 1.0), ("b", ts(10), 2.0), ("c", ts(11), 3.0), ("d", None, 4.0)]
    result = load_table(wh, SPEC, ctx("b-0002"), raw(spark, new))
    assert result.path == "append" and result.rows_loaded == 1
    assert target(wh) == [("c", "b-0002"), ("m", "b-0001")]


def test_mark_keeps_microseconds(spark, wh):
    load_table(wh, SPEC, ctx(), raw(spark, [("a", ts(10, 0, 0, 123456), 0.0)]))
    new = [("a", ts(10, 0, 0, 123456), 0.0), ("b", ts(10, 0, 0, 123457), 0.0)]
    assert load_table(wh, SPEC, ctx("b-0002"), raw(spark, new)).rows_loaded == 1
    assert load_table(wh, SPEC, ctx("b-0003"), raw(spark, new)).rows_loaded == 0


def test_existing_empty_target_appends_from_the_floor(spark, wh):
    from tidemark.operators.clean import clean

    wh.cleaned.create_empty("EVENTS", clean(raw(spark, []), SPEC, ctx()).schema)
    rows = [("a", dt.datetime(1900, 1, 1), 1.0), ("b", dt.datetime(2024, 1, 1), 2.0), ("c", None, 3.0)]
    load_table(wh, SPEC, ctx(), raw(spark, rows))
    assert [i for i, _ in target(wh)] == ["b"]


def test_unmapped_watermark_rebuilds_every_run_with_a_warning(spark, wh):
    spec = SPEC.with_changes(watermark_col="MISSING")
    rows = raw(spark, [("a", ts(9), 1.0), ("b", ts(10), 2.0)])
    with pytest.warns(UnresolvedWatermark):
        load_table(wh, spec, ctx(), rows)
    with pytest.warns(UnresolvedWatermark):
        load_table(wh, spec, ctx("b-0002"), rows)
    assert target(wh) == [("a", "b-0002"), ("b", "b-0002")]
    assert [a[2] for a in audit(wh)] == [2, 2]


def test_updated_key_is_appended_and_fails_the_unique_check(spark, wh):
    load_table(wh, SPEC, ctx(), raw(spark, [("a", ts(9), 1.0)]))
    with pytest.raises(QualityGateError) as err:
        _run_with(wh, spark, [("a", ts(12), 5.0)])
    assert err.value.failed_tables == ["EVENTS"]
    assert target(wh) == [("a", "b-0001"), ("a", "b-0002")]
    statuses = {(r.BATCH_ID, r.PIPELINE_STATUS) for r in wh.audit.read().collect()}
    assert statuses == {("b-0001", "SUCCESS"), ("b-0002", "FAILED")}


def _run_with(wh, spark, rows):
    from tidemark.plans.pipeline import check_and_gate

    load_table(wh, SPEC, ctx("b-0002"), raw(spark, rows))
    return check_and_gate(wh, [SPEC], ctx("b-0002"))


def test_rerun_with_no_new_rows_loads_nothing_and_is_an_empty_load(spark, wh):
    from tidemark.operators.audit import audit_summary

    rows = raw(spark, [("a", ts(9), 1.0), ("b", ts(10), 2.0)])
    load_table(wh, SPEC, ctx(), rows)
    assert load_table(wh, SPEC, ctx("b-0002"), rows).rows_loaded == 0
    health = {r.BATCH_ID: r.HEALTH_STATUS for r in audit_summary(wh.audit.read()).collect()}
    assert health == {"b-0001": "HEALTHY", "b-0002": "EMPTY_LOAD"}


def test_longer_batch_id_after_a_short_one(spark, wh):
    long_id = "sched_2026-01-15T06:00:00_xy"
    load_table(wh, SPEC, ctx("manual"), raw(spark, [("a", ts(9), 1.0)]))
    load_table(wh, SPEC, ctx(long_id), raw(spark, [("b", ts(10), 1.0)]))
    assert target(wh) == [("a", "manual"), ("b", long_id)]


def test_failed_rebuild_keeps_old_table_and_audits_failure(spark, wh):
    spec = SPEC.with_changes(load_strategy="full_refresh")
    load_table(wh, spec, ctx(), raw(spark, [("a", ts(9), 1.0)]))
    # Made up for the test: an id longer than its 10-character limit.
    with pytest.raises(Exception) as err:
        load_table(wh, spec, ctx("b-0002"), raw(spark, [("x" * 11, ts(9), 1.0)]))
    assert "x" * 11 not in str(err.value)
    assert target(wh) == [("a", "b-0001")]
    failed = [a for a in audit(wh) if a[3] == "FAILED"]
    assert failed == [("b-0002", "full_refresh", 0, "FAILED")]


def test_failed_initial_load_leaves_no_target(spark, wh):
    with pytest.raises(Exception):
        load_table(wh, SPEC, ctx(), raw(spark, [("x" * 11, ts(9), 1.0)]))
    assert not wh.cleaned.exists("EVENTS")


def test_append_is_by_name_and_rejects_other_columns(spark, wh):
    load_table(wh, SPEC, ctx(), raw(spark, [("a", ts(9), 1.0)]))
    table = wh.cleaned.read("EVENTS")
    reordered = table.select(*reversed(table.columns))
    wh.cleaned.append("EVENTS", reordered)
    assert wh.cleaned.read("EVENTS").count() == 2
    with pytest.raises(SchemaMismatch):
        wh.cleaned.append("EVENTS", table.drop("V"))
    with pytest.raises(SchemaMismatch):
        wh.cleaned.append("EVENTS", table.withColumn("V", F.col("V").cast("string")))


def test_split_loads_equal_one_full_load(spark, scratch):
    rows = [(f"r{i}", ts(i % 24, i % 60, i % 7), float(i)) for i in range(120)] + [("n", None, 0.0)]
    first = Warehouse.at(spark, scratch + "/raw", scratch + "/split")
    ordered = sorted(rows[:-1], key=lambda r: r[1])
    load_table(first, SPEC, ctx(), raw(spark, ordered[:50] + rows[-1:]))
    load_table(first, SPEC, ctx("b-0002"), raw(spark, ordered[50:]))
    whole = Warehouse.at(spark, scratch + "/raw", scratch + "/whole")
    load_table(whole, SPEC, ctx(), raw(spark, rows))
    split_ids = sorted(r.ID for r in first.cleaned.read("EVENTS").collect())
    whole_ids = sorted(r.ID for r in whole.cleaned.read("EVENTS").collect())
    assert split_ids == whole_ids


def test_watermark_filter_reaches_the_parquet_scan(spark, tmp_path):
    from tidemark.operators.watermark import watermark_filter

    path = str(tmp_path / "raw")
    raw(spark, [("a", ts(9), 1.0)]).write.parquet(path)
    plan = watermark_filter(spark.read.parquet(path), "TS", "2024-01-01 10:00:00.5")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(TS), GreaterThan(TS," in plan


def test_cleaning_runs_without_python(spark, small):
    from tidemark.operators.clean import clean
    from tidemark.plans.domain import SPECS
    from tidemark.sources.raw import RawZone

    zone = RawZone(spark, small)
    for spec in SPECS:
        plan = clean(zone.table(spec.source), spec, ctx())._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "*(" in plan


def test_derived_expression_reads_the_raw_column_of_the_same_name(spark, small):
    from tidemark.operators.clean import clean
    from tidemark.plans.domain import INSPECTION

    rows = [("I1", "P", "A", dt.date(2024, 1, 1), ts(9), "E", 89.996, 1.0, 2.0, "PASS", "n", ts(9))]
    schema = ("INSP_ID string, PROP_ID string, INSP_TYPE string, INSP_DT date, INSP_TS timestamp_ntz, "
              "INSPECTOR_ID string, OVERALL_SCORE double, INTERIOR_SCORE double, EXTERIOR_SCORE double, "
              "PASS_FAIL_IND string, NOTES_TXT string, INGESTED_AT timestamp_ntz")
    out = clean(spark.createDataFrame(rows, schema), INSPECTION, ctx()).first()
    assert str(out.OVERALL_SCORE) == "90.00" and out.INSPECTION_GRADE == "B"


def test_batch_ids_and_codes_with_quotes_are_plain_values(spark, wh):
    quoted = "b'1; DROP"
    load_table(wh, SPEC, ctx(quoted), raw(spark, [("o'k", ts(9), 1.0)]))
    assert target(wh) == [("o'k", quoted)]
    assert audit(wh)[0][0] == quoted


def test_sql_text_derived_columns_see_raw_and_earlier_target_columns(spark):
    from tidemark.operators.clean import clean
    from tidemark.spec import Derived

    spec = TableSpec("T", (
        Mapped("A", "START_DATE", "DATE"),
        Mapped("B", "END_DATE", "DATE"),
        Mapped("S", "SCORE", "NUMBER(5,2)"),
        Derived("DAYS", "datediff(END_DATE, START_DATE)"),
        Derived("RAW_SCORE_HIGH", "S >= 89.995 AND SCORE >= 90"),
    ))
    rows = [("2024-01-01", "2024-01-31", 89.996)]
    out = clean(spark.createDataFrame(rows, "A string, B string, S double"), spec, ctx(), lineage=False).first()
    assert (out.DAYS, out.RAW_SCORE_HIGH, str(out.SCORE)) == (30, True, "90.00")


def test_rebuild_partitions_follow_input_size():
    from tidemark.operators.layout import TARGET_FILE_BYTES, partitions_for

    assert partitions_for(None) is None and partitions_for(0) is None
    assert partitions_for(1) == 1 and partitions_for(TARGET_FILE_BYTES) == 1
    assert partitions_for(TARGET_FILE_BYTES * 10 + 1) == 11
    assert partitions_for(100 * 1024 ** 4) == 409600
    assert partitions_for(1, 1_000_000) == 1 and partitions_for(1, 3_000_001) == 4 and partitions_for(0, 5) is None


@pytest.mark.parametrize("step", ["while writing", "before the rename"])
def test_a_rebuild_killed_at_any_step_leaves_the_old_rows(spark, scratch, monkeypatch, step):
    from tidemark.sources.tables import TableStore

    store = TableStore(spark, scratch + "/store")
    store.replace("T", spark.createDataFrame([(1,)], "x int"))
    killed = TableStore(spark, scratch + "/store")
    monkeypatch.setattr(killed, "_delete_own", lambda path: None)  # a killed process cleans nothing up

    def die(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(killed, "_rename" if step == "before the rename" else "_write_counted", die)
    with pytest.raises(KeyboardInterrupt):
        killed.replace("T", spark.createDataFrame([(2,)], "x int"))
    assert [r.x for r in store.read("T").collect()] == [1]
    store.replace("T", spark.createDataFrame([(3,)], "x int"))
    assert [r.x for r in TableStore(spark, store.root).read("T").collect()] == [3]


def test_a_dropped_table_does_not_come_back(spark, wh, monkeypatch):
    spec = SPEC.with_changes(load_strategy="full_refresh")
    rows = raw(spark, [("a", ts(9), 1.0)])
    load_table(wh, spec, ctx(), rows)
    # What a killed rebuild leaves: a complete version that was never published.
    rows.write.parquet(f"{wh.cleaned.staging_path('EVENTS')}/seg-killed")
    load_table(wh, spec, ctx("b-0002"), rows)
    wh.cleaned._fs.delete(wh.cleaned._Path(wh.cleaned.path("EVENTS")), True)  # someone drops the table
    assert not wh.cleaned.exists("EVENTS")
    assert load_table(wh, SPEC, ctx("b-0003"), rows).path == "initial"
    assert target(wh) == [("a", "b-0003")]


def test_readers_keep_their_version_during_a_rebuild(spark, scratch):
    from tidemark.sources.tables import TableStore

    store = TableStore(spark, scratch + "/versions")
    store.replace("T", spark.createDataFrame([(1,), (2,)], "x int"))
    before = store.read("T")
    store.replace("T", spark.createDataFrame([(3,)], "x int"))
    assert sorted(r.x for r in before.collect()) == [1, 2] and [r.x for r in store.read("T").collect()] == [3]


def test_pruning_leaves_current_rows_and_names_what_others_made(spark, scratch):
    from tidemark.sources.tables import TableStore

    root = scratch + "/pruned"
    other, store = TableStore(spark, root), TableStore(spark, root)
    other.replace("T", spark.createDataFrame([(1,)], "x int"))
    for x in (2, 3):
        store.replace("T", spark.createDataFrame([(x,)], "x int"))
    store.append("T", spark.createDataFrame([(4,)], "x int"))
    spark.range(5).write.parquet(f"{store.staging_path('T')}/seg-killed")
    assert len(store.unused("T")) == 3
    left = store.prune("T")
    assert len(left) == 1 and left == store.prune("T") == store.unused("T")
    assert sorted(r.x for r in store.read("T").collect()) == [3, 4]
    assert other.prune("T") == []


def test_errors_in_the_audit_log_do_not_show_values(spark, wh):
    from tidemark.spec import Derived

    # Made up for the test: a text that is no number, and an id longer than its limit.
    derived = SPEC.with_changes(transforms=(*SPEC.transforms, Derived("N", "CAST(ID AS INT)")))
    for spec, value in [(derived, "secret@x"), (SPEC, "secret-long-id")]:
        with pytest.raises(Exception):
            load_table(wh, spec, ctx(), raw(spark, [(value, ts(9), 1.0)]))
    messages = [r.ERROR_MESSAGE for r in wh.audit.read().orderBy("STARTED_AT").collect()]
    assert "secret" not in "".join(messages) and "CAST_INVALID_INPUT" in messages[0]
    assert messages[1].endswith("value longer than 10 characters for ID")


def test_empty_append_publishes_no_segment(spark, wh):
    rows = raw(spark, [("a", ts(9), 1.0)])
    load_table(wh, SPEC, ctx(), rows)
    before = wh.cleaned.segments("EVENTS")
    assert load_table(wh, SPEC, ctx("b-0002"), rows).rows_loaded == 0
    assert wh.cleaned.segments("EVENTS") == before
    assert audit(wh)[-1] == ("b-0002", "incremental", 0, "SUCCESS")
