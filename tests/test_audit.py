import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import audit as ops
from tidemark.operators.ranking import rank_desc_nulls_first
from tidemark.sources.audit_log import AUDIT_SCHEMA, AuditLog, LoadRecord
from tidemark.sources.tables import TableStore

T = dt.datetime


def log_rows(spark, rows):
    """rows: (audit_id, batch, table, rows_loaded, status, message, started, invocation)."""
    full = [(a, b, t, "incremental", n, s, m, st, st, None, "SVC", inv) for a, b, t, n, s, m, st, inv in rows]
    return spark.createDataFrame(full, AUDIT_SCHEMA)


def test_recency_rank_ties_skip_and_nulls_first(spark):
    log = log_rows(spark, [
        ("1", "b", "A", 1, "SUCCESS", None, T(2024, 1, 1, 11), "i"),
        ("2", "b", "A", 1, "SUCCESS", None, T(2024, 1, 1, 11), "i"),
        ("3", "b", "A", 1, "SUCCESS", None, T(2024, 1, 1, 10), "i"),
        ("4", "b", "B", 1, "SUCCESS", None, T(2024, 1, 1, 10), "i"),
        ("5", "b", "B", 1, "SUCCESS", None, None, "i"),
    ])
    ranks = {r.AUDIT_ID: r.RECENCY_RANK for r in ops.audit_summary(log).collect()}
    assert ranks == {"1": 1, "2": 1, "3": 3, "4": 2, "5": 1}


def test_blockwise_rank_equals_window_rank(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holds a third of the rows; times repeat and some are NULL.
        g = "HOT" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rng.randrange(40)}")
        t = None if rng.random() < 0.02 else T(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(500))
        rows.append((i, g, t))
    df = spark.createDataFrame(rows, "id int, g string, t timestamp_ntz").repartition(6)
    ours = {r.id: r.RANK for r in rank_desc_nulls_first(df, "g", "t").collect()}
    w = Window.partitionBy("g").orderBy(F.col("t").desc_nulls_first())
    brute = {r.id: r.r for r in df.select("id", F.rank().over(w).alias("r")).collect()}
    assert ours == brute


def test_latest_loads_keep_ties_and_null_start_rows(spark):
    log = log_rows(spark, [
        ("1", "b", "A", 0, "SUCCESS", None, T(2024, 1, 2), "i"),
        ("2", "b", "A", 5, "FAILED", "x", T(2024, 1, 2), "i"),
        ("3", "b", "A", 5, "SUCCESS", None, T(2024, 1, 1), "i"),
        ("4", "b", "B", 5, "SUCCESS", None, None, "i"),
        ("5", "b", "B", 5, "SUCCESS", None, T(2024, 1, 3), "i"),
    ])
    out = {r.AUDIT_ID: r.HEALTH_STATUS for r in ops.latest_loads(log).collect()}
    assert out == {"1": "EMPTY_LOAD", "2": "FAILED", "4": "HEALTHY"}


def test_latest_batch_failures(spark):
    log = log_rows(spark, [
        ("1", "manual", "A", 1, "FAILED", "QC: A:x:y", T(2023, 1, 1), "i0"),
        ("2", "manual", "A", 1, "SUCCESS", None, T(2024, 1, 1), "i1"),
        ("3", "manual", "B", 1, "FAILED", "QC: B:x:y", T(2023, 1, 1), "i0"),
        ("4", "manual", "C", 1, "SUCCESS", None, T(2024, 1, 1), "i1"),
        ("5", "manual", "C", 1, "FAILED", "QC: C:x:y", T(2024, 1, 1), "i1"),
        ("6", "older", "D", 1, "FAILED", "QC: D:x:y", T(2022, 1, 1), "i2"),
        ("7", "zz", "E", 1, "FAILED", "QC: E:x:y", None, "i3"),
    ])
    out = sorted((r.BATCH_ID, r.TABLE_NAME) for r in ops.latest_batch_failures(log).collect())
    assert out == [("manual", "B"), ("manual", "C")]


def test_failed_check_labels_handle_composite_keys_and_cut_pieces(spark):
    msg = "QC: A:unique:K1, K2, B:not_null:C, B:uniq"
    log = log_rows(spark, [
        ("1", "b", "A", 1, "FAILED", msg, T(2024, 1, 1), "i1"),
        ("2", "b", "B", 1, "FAILED", msg, T(2024, 1, 1), "i1"),
        ("3", "c", "B", 1, "FAILED", "QC: B:not_null:C", T(2024, 1, 2), "i2"),
        ("4", "c", "B", 1, "SUCCESS", None, T(2024, 1, 2), "i2"),
        ("5", "d", "B", 1, "FAILED", "load error", T(2024, 1, 2), "i3"),
    ])
    out = sorted((r.LABEL_TABLE, r.CHECK_TYPE, r.COLUMN_NAME, r.RUNS)
                 for r in ops.failed_check_frequency(log).collect())
    assert out == [("A", "unique", "K1, K2", 1), ("B", "not_null", "C", 2)]


def test_stale_tables(spark):
    as_of = T(2026, 1, 1)
    log = log_rows(spark, [
        ("1", "b", "FRESH", 5, "SUCCESS", None, T(2025, 12, 20), "i"),
        ("2", "b", "OLD", 5, "SUCCESS", None, T(2025, 11, 1), "i"),
        ("3", "b", "OLD", 0, "SUCCESS", None, T(2025, 12, 20), "i"),
        ("4", "b", "NEVER", 5, "FAILED", "x", T(2025, 12, 20), "i"),
        ("5", "b", "FUTURE", 5, "SUCCESS", None, T(2026, 2, 1), "i"),
    ])
    out = {r.TABLE_NAME: r.LAST_HEALTHY_AT for r in ops.stale_tables(log, as_of).collect()}
    assert out == {"OLD": T(2025, 11, 1), "NEVER": None, "FUTURE": None}


def test_mark_failed_is_idempotent_and_targets_batch_and_tables(spark):
    log = log_rows(spark, [
        ("1", "manual", "A", 1, "SUCCESS", None, T(2024, 1, 1), "i"),
        ("2", "manual", "B", 1, "SUCCESS", None, T(2024, 1, 1), "i"),
        ("3", "other", "A", 1, "SUCCESS", None, T(2024, 1, 1), "i"),
    ])
    once = ops.mark_failed(log, "manual", ["A"], "QC: A:not_null:X")
    twice = ops.mark_failed(once, "manual", ["A"], "QC: A:not_null:X")
    expect = {"1": ("FAILED", "QC: A:not_null:X"), "2": ("SUCCESS", None), "3": ("SUCCESS", None)}
    for df in (once, twice):
        assert {r.AUDIT_ID: (r.PIPELINE_STATUS, r.ERROR_MESSAGE) for r in df.collect()} == expect


def test_audit_append_fills_defaults_and_rejects_missing_keys(spark, scratch):
    log = AuditLog(TableStore(spark, scratch))
    ids = log.append([LoadRecord("b-1", "LEASE", "incremental", None, None, "", invocation_id="inv"),
                      LoadRecord("b-1", "PROPERTY", "incremental", 120, "FAILED", "load error")])
    rows = {r.TABLE_NAME: r for r in log.rows(ids).collect()}
    assert (rows["LEASE"].ROWS_LOADED, rows["LEASE"].PIPELINE_STATUS, rows["LEASE"].ERROR_MESSAGE) == (0, "SUCCESS",
                                                                                                       None)
    assert (rows["PROPERTY"].ROWS_LOADED, rows["PROPERTY"].PIPELINE_STATUS) == (120, "FAILED")
    assert rows["LEASE"].STARTED_AT <= rows["LEASE"].COMPLETED_AT and rows["LEASE"].LOADED_BY
    with pytest.raises(ValueError):
        log.append(LoadRecord(None, "LEASE", "incremental"))
    with pytest.raises(ValueError):
        log.append(LoadRecord("b-1", None, "incremental"))
    assert log.read().count() == 2


def test_audit_create_keeps_rows(spark, scratch):
    log = AuditLog(TableStore(spark, scratch))
    log.ensure()
    assert log.read().count() == 0 and log.read().schema == AUDIT_SCHEMA
    log.append(LoadRecord("b", "T", "incremental", 1))
    log.ensure()
    assert log.read().count() == 1


def test_current_versions_keep_newest_and_collapse_copies(spark):
    from tidemark.operators.versions import current_versions

    rows = [("a", T(2024, 1, 1), "old"), ("a", T(2024, 1, 2), "new"), ("a", T(2024, 1, 2), "new"),
            ("a", T(2024, 1, 2), "tie"), ("b", None, "x"), ("b", None, "x"), ("c", None, "y"),
            ("c", T(2024, 1, 1), "z"), (None, T(2024, 1, 1), "n1"), (None, T(2024, 1, 3), "n2")]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v string")
    out = sorted((str(r.k), r.v) for r in current_versions(df, "k", "t").collect())
    assert out == [("None", "n2"), ("a", "new"), ("a", "tie"), ("b", "x"), ("c", "z")]


def test_failed_check_trend_by_month(spark):
    log = log_rows(spark, [
        ("1", "b", "A", 1, "FAILED", "QC: A:unique:K", T(2024, 1, 5), "i1"),
        ("2", "b", "B", 1, "FAILED", "QC: A:unique:K", T(2024, 1, 5), "i1"),
        ("3", "c", "A", 1, "FAILED", "QC: A:unique:K", T(2024, 2, 5), "i2"),
    ])
    out = sorted((str(r.MONTH), r.RUNS, r.FAILED_LOADS) for r in ops.failed_check_trend(log).collect())
    assert out == [("2024-01-01", 1, 2), ("2024-02-01", 1, 1)]


def test_a_row_appended_during_a_marking_survives(spark, scratch, monkeypatch):
    log, other = AuditLog(TableStore(spark, scratch)), AuditLog(TableStore(spark, scratch))
    log.append(LoadRecord("b1", "A", "incremental", 1))
    append = log.store.append

    def meanwhile(name, df, **how):
        other.append([LoadRecord("b1", "A", "incremental", 2), LoadRecord("b2", "A", "incremental", 3)])
        return append(name, df, **how)

    monkeypatch.setattr(log.store, "append", meanwhile)
    log.mark_failed("b1", ["A"], "QC: A:unique:K")
    found = {r.ROWS_LOADED: (r.PIPELINE_STATUS, r.ERROR_MESSAGE) for r in log.read().collect()}
    assert set(found) == {1, 2, 3} and found[1] == ("FAILED", "QC: A:unique:K") and found[3] == ("SUCCESS", None)


def test_a_marking_that_fails_leaves_the_log(spark, scratch, monkeypatch):
    log = AuditLog(TableStore(spark, scratch))
    log.append(LoadRecord("b1", "A", "incremental", 1))
    with monkeypatch.context() as stopped:
        stopped.setattr(log.store, "_rename", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            log.mark_failed("b1", ["A"], "QC: A:unique:K")
    assert [r.PIPELINE_STATUS for r in log.read().collect()] == ["SUCCESS"]
    # A later attempt under the same batch id is not marked by the earlier one's failure.
    log.mark_failed("b1", ["A"], "QC: A:unique:K")
    log.append(LoadRecord("b1", "A", "incremental", 2))
    assert {r.ROWS_LOADED: r.PIPELINE_STATUS for r in log.read().collect()} == {1: "FAILED", 2: "SUCCESS"}


def test_logs_created_at_the_same_time_are_one(spark, scratch, monkeypatch):
    first, second = TableStore(spark, scratch), TableStore(spark, scratch)
    monkeypatch.setattr(second, "exists", lambda name: False)  # it looked before the first one created the log
    AuditLog(first).append(LoadRecord("b1", "A", "incremental", 1))
    AuditLog(second).ensure()
    assert AuditLog(first).read().count() == 1


def test_compaction_keeps_every_row(spark, scratch):
    log = AuditLog(TableStore(spark, scratch))
    for i in range(4):
        log.append(LoadRecord(f"b{i}", "T", "incremental", i))
    before = sorted(tuple(r) for r in log.read().collect())
    assert log.compact() == 4
    assert len(log.store.segments(log.name)) == 1
    assert sorted(tuple(r) for r in log.read().collect()) == before


def test_duration_does_not_depend_on_the_session_time_zone(spark, scratch):
    import datetime as dt

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = AuditLog(TableStore(spark, scratch))
        # The clocks of that zone change between these two times.
        log.append(LoadRecord("b", "T", "full_refresh", 1, started_at=dt.datetime(2025, 3, 9, 1, 59), completed_at=dt.datetime(2025, 3, 9, 3, 1)))
        assert float(log.read().first()["DURATION_SECONDS"]) == 3720
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
