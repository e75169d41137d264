import datetime as dt

from tidemark.plans.load import Warehouse
from tidemark.spec import Mapped, RunContext, TableSpec
from tidemark.streaming.loads import stream_load

SPEC = TableSpec(
    table_name="TICKETS",
    source_table="raw_tickets",
    load_strategy="incremental",
    watermark_col="UPD",
    transforms=(Mapped("ID", "ID", "VARCHAR(10)"), Mapped("UPD", "UPDATED_AT", "TIMESTAMP_NTZ")),
)
SCHEMA = "ID string, UPD timestamp_ntz, INGESTED_AT timestamp_ntz"
D = dt.datetime


def land(spark, folder, rows):
    """Land one new file of raw rows in the table's folder."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/raw_tickets.parquet")


def expected(rows, first_load=True):
    """Day-by-day high-water-mark appends, computed one day at a time."""
    kept, mark = [], None
    for day in sorted({r[2].date() for r in rows}):
        batch = [r for r in rows if r[2].date() == day]
        if mark is None and first_load and not kept:
            take = batch
        else:
            floor = mark or D(1900, 1, 1)
            take = [r for r in batch if r[1] is not None and r[1] > floor]
        kept += [(r[0], f"d-{day:%Y-%m-%d}") for r in take]
        marks = [r[1] for r in take if r[1] is not None]
        if marks:
            mark = max([mark] + marks) if mark else max(marks)
    return sorted(kept)


def test_stream_matches_day_by_day_loads_across_restart(spark, scratch):
    day1 = [("a", D(2024, 1, 1, 10), D(2024, 1, 1, 12)), ("b", None, D(2024, 1, 1, 13)),
            ("c", D(2024, 1, 1, 9), D(2024, 1, 1, 14))]
    day2 = [("d", D(2024, 1, 1, 8), D(2024, 1, 2, 1)), ("e", D(2024, 1, 2, 0), D(2024, 1, 2, 2)),
            ("f", None, D(2024, 1, 2, 3))]
    day3 = [("g", D(2024, 1, 1, 23), D(2024, 1, 3, 1)), ("h", D(2024, 1, 3, 0), D(2024, 1, 3, 2)),
            ("h", D(2024, 1, 3, 0), D(2024, 1, 3, 2))]
    raw_dir = f"{scratch}/raw"
    wh = Warehouse.at(spark, raw_dir, f"{scratch}/wh")
    ctx = RunContext(batch_id="stream", clock=D(2026, 1, 15, tzinfo=dt.timezone.utc))
    checkpoint = f"{scratch}/ck"
    land(spark, raw_dir, day1 + day2)
    q = stream_load(wh, SPEC, ctx, checkpoint)
    q.awaitTermination()
    land(spark, raw_dir, day3)
    q = stream_load(wh, SPEC, ctx, checkpoint)  # restart from the checkpoint
    q.awaitTermination()
    got = sorted((r.ID, r.BATCH_ID) for r in wh.cleaned.read("TICKETS").collect())
    assert got == expected(day1 + day2 + day3)


def test_replayed_epoch_is_not_appended_twice(spark, scratch):
    from tidemark.streaming.loads import DailyWatermarkAppend

    wh = Warehouse.at(spark, f"{scratch}/raw", f"{scratch}/wh")
    wh.audit.ensure()
    sink = DailyWatermarkAppend(wh, SPEC, RunContext(batch_id="s"))
    batch = spark.createDataFrame([("a", D(2024, 1, 1, 10), D(2024, 1, 1, 12))], SCHEMA)
    sink(batch, 0)
    sink(batch, 0)
    later = spark.createDataFrame([("b", D(2024, 1, 2, 10), D(2024, 1, 2, 12))], SCHEMA)
    sink(later, 1)
    sink(later, 1)
    assert sorted(r.ID for r in wh.cleaned.read("TICKETS").collect()) == ["a", "b"]


def test_new_checkpoint_after_a_batch_load_loses_and_repeats_nothing(spark, scratch):
    """A batch load, then a stream from the beginning, a day split over two files, and a lost checkpoint."""
    from tidemark.plans.load import load_table

    raw_dir = f"{scratch}/raw"
    wh = Warehouse.at(spark, raw_dir, f"{scratch}/wh")
    ctx = RunContext(batch_id="b-1", clock=D(2026, 1, 15, tzinfo=dt.timezone.utc))
    land(spark, raw_dir, [("a", D(2024, 1, 1, 10), D(2024, 1, 1, 12)), ("b", None, D(2024, 1, 1, 13))])
    load_table(wh, SPEC, ctx)
    for checkpoint, row in [("ck1", ("c", D(2024, 1, 2, 12), D(2024, 1, 2, 1))), ("ck1", ("d", D(2024, 1, 2, 5), D(2024, 1, 2, 20))),
                            ("ck2", ("e", D(2024, 1, 3, 1), D(2024, 1, 3, 2)))]:
        land(spark, raw_dir, [row])
        stream_load(wh, SPEC, ctx, f"{scratch}/{checkpoint}").awaitTermination()
    got = sorted((r.ID, r.BATCH_ID) for r in wh.cleaned.read("TICKETS").collect())
    assert got == [("a", "b-1"), ("b", "b-1"), ("c", "d-2024-01-02"), ("d", "d-2024-01-02"), ("e", "d-2024-01-03")]


def test_replay_writes_a_missing_audit_row_once(spark, scratch, monkeypatch):
    from tidemark.streaming.loads import DailyWatermarkAppend

    wh = Warehouse.at(spark, f"{scratch}/raw", f"{scratch}/wh")
    sink = DailyWatermarkAppend(wh, SPEC, RunContext(batch_id="s"))
    batch = spark.createDataFrame([("a", D(2024, 1, 1, 10), D(2024, 1, 1, 12))], SCHEMA)
    with monkeypatch.context() as stopped:
        stopped.setattr(sink, "_audit", lambda *_: None)  # the process dies before it writes the row
        sink(batch, 0)
    sink(batch, 0)
    sink(batch, 0)
    assert [(r.TABLE_NAME, r.ROWS_LOADED) for r in wh.audit.read().collect()] == [("TICKETS", 1)]


def test_audit_health_stream_equals_batch(spark, scratch):
    from tidemark.operators.audit import table_health_counts
    from tidemark.sources.audit_log import AUDIT_SCHEMA
    from tidemark.sources.tables import TableStore
    from tidemark.streaming.audit_health import HEALTH_TABLE, stream_audit_health

    rows = [(str(i), "b", f"T{i % 3}", "incremental", (i % 4) if i % 5 else None,
             "FAILED" if i % 7 == 0 else "SUCCESS", None, D(2024, 1, 1) + dt.timedelta(hours=i), None, None, "u", "i")
            for i in range(40)]
    folder = f"{scratch}/raw"
    store = TableStore(spark, f"{scratch}/out")
    # Rows arrive in two files, out of time order; the second run restarts from the checkpoint.
    for part in (rows[20:], rows[:20]):
        spark.createDataFrame(part, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{folder}/pipeline_audit_log.parquet")
        source = (spark.readStream.schema(AUDIT_SCHEMA).option("maxFilesPerTrigger", "1")
                  .parquet(f"{folder}/pipeline_audit_log.parquet"))
        stream_audit_health(source, store, f"{scratch}/ck").awaitTermination()
    health = {r.TABLE_NAME: (r.LOADS, r.FAILED_LOADS, r.EMPTY_LOADS, r.HEALTHY_LOADS)
              for r in store.read(HEALTH_TABLE).collect()}
    batch = table_health_counts(spark.read.parquet(f"{folder}/pipeline_audit_log.parquet")).collect()
    for table, (loads, failed, empty, healthy) in health.items():
        counts = {r.HEALTH_STATUS: r.LOADS for r in batch if r.TABLE_NAME == table}
        assert (failed, empty, healthy) == (counts.get("FAILED", 0), counts.get("EMPTY_LOAD", 0),
                                            counts.get("HEALTHY", 0))
        assert loads == failed + empty + healthy
    assert sum(v[0] for v in health.values()) == len(rows)


def test_day_split_over_micro_batches_gives_the_whole_day_result(spark, scratch):
    # Day 1 arrives in two files; day 2 has one row before and one after day 1's maximum.
    part_a = [("a", D(2024, 1, 1, 10), D(2024, 1, 1, 1)), ("b", None, D(2024, 1, 1, 2))]
    part_b = [("c", D(2024, 1, 1, 12), D(2024, 1, 1, 20)), ("d", D(2024, 1, 1, 5), D(2024, 1, 1, 21))]
    day2 = [("e", D(2024, 1, 1, 11), D(2024, 1, 2, 1)), ("f", D(2024, 1, 1, 13), D(2024, 1, 2, 2))]
    raw_dir = f"{scratch}/raw"
    wh = Warehouse.at(spark, raw_dir, f"{scratch}/wh")
    ctx = RunContext(batch_id="stream", clock=D(2026, 1, 15, tzinfo=dt.timezone.utc))
    for part in (part_a, part_b, day2):
        land(spark, raw_dir, part)
        stream_load(wh, SPEC, ctx, f"{scratch}/ck").awaitTermination()
    got = sorted((r.ID, r.BATCH_ID) for r in wh.cleaned.read("TICKETS").collect())
    assert got == expected(part_a + part_b + day2)
    assert got == [("a", "d-2024-01-01"), ("b", "d-2024-01-01"), ("c", "d-2024-01-01"), ("d", "d-2024-01-01"),
                   ("f", "d-2024-01-02")]


def test_plan_days():
    from tidemark.streaming.loads import plan_days

    batch = {"2024-01-02": "2024-01-02 05:00:00", "2024-01-01": "2024-01-01 09:00:00.5"}
    plan = plan_days(batch, None)
    assert plan == {"2024-01-01": ("1900-01-01 00:00:00", True), "2024-01-02": ("2024-01-01 09:00:00.5", False)}
    history = {"2024-01-01": "2024-01-03 00:00:00", "2023-12-31": None}
    plan = plan_days({"2024-01-01": "2024-01-01 10:00:00", "2024-01-02": None}, history)
    assert plan == {"2024-01-01": ("1900-01-01 00:00:00", False), "2024-01-02": ("2024-01-03 00:00:00", False)}
    assert plan_days({"2023-12-31": None}, history)["2023-12-31"] == ("1900-01-01 00:00:00", True)
    assert plan_days({"2024-01-05": None}, {}, "2024-01-04 00:00:00") == {
        "2024-01-05": ("2024-01-04 00:00:00", False)}
