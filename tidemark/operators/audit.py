"""Operators over the load audit log: health, summary, failures and trends.

All of them are aggregates or joins against aggregates, so none gathers one
table's (or one batch's) history into a single task: grouped counts use
map-side partial aggregation, and the one ranking uses the block-wise rank.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import calendar_date, hour_start
from tidemark.functions.labels import EMPTY_LOAD, FAILED, HEALTHY, health_status
from tidemark.operators.ranking import rank_desc_nulls_first
from tidemark.sources.audit_log import AUDIT_COLUMNS, failure_marks, with_marks


def health(df: DataFrame) -> Column:
    return health_status(df["PIPELINE_STATUS"], df["ROWS_LOADED"])


def with_health(log: DataFrame) -> DataFrame:
    return log.withColumn("HEALTH_STATUS", health(log))


def audit_summary(log: DataFrame) -> DataFrame:
    """Every audit row plus HEALTH_STATUS, LOAD_DATE, LOAD_HOUR and RECENCY_RANK.

    RECENCY_RANK ranks a table's loads newest first; equal start times share a
    rank and a NULL start time ranks first.
    """
    base = log.select(*AUDIT_COLUMNS,
                      health(log).alias("HEALTH_STATUS"),
                      calendar_date(F.col("STARTED_AT")).alias("LOAD_DATE"),
                      hour_start(F.col("STARTED_AT")).alias("LOAD_HOUR"))
    ranked = rank_desc_nulls_first(base, "TABLE_NAME", "STARTED_AT", "RECENCY_RANK")
    return ranked.select(*AUDIT_COLUMNS, "HEALTH_STATUS", "LOAD_DATE", "LOAD_HOUR", "RECENCY_RANK")


def latest_loads(log: DataFrame) -> DataFrame:
    """Each table's most recent loads (rank 1 of the summary), all of them when tied.

    A table with any NULL start time shows exactly its NULL-start rows. One
    aggregate row per table is joined back, so no table's rows meet in one task.
    """
    newest = log.groupBy("TABLE_NAME").agg(
        F.max("STARTED_AT").alias("_newest"),
        F.max(F.col("STARTED_AT").isNull()).alias("_has_null"))
    joined = log.join(newest, "TABLE_NAME")
    keep = F.when(F.col("_has_null"), F.col("STARTED_AT").isNull()).otherwise(F.col("STARTED_AT") == F.col("_newest"))
    return joined.where(keep).select(*AUDIT_COLUMNS, health(log).alias("HEALTH_STATUS"))


def table_health_counts(log: DataFrame) -> DataFrame:
    """Loads per table and health status over the whole history."""
    return (log.groupBy("TABLE_NAME", health(log).alias("HEALTH_STATUS"))
            .agg(F.count(F.lit(1)).alias("LOADS")))


def daily_load_health(log: DataFrame) -> DataFrame:
    """Per load date and table: loads, failed loads, empty loads and rows loaded."""
    h = health(log)
    return (log.groupBy(calendar_date(F.col("STARTED_AT")).alias("LOAD_DATE"), "TABLE_NAME")
            .agg(F.count(F.lit(1)).alias("LOADS"),
                 F.count_if(h == FAILED).alias("FAILED_LOADS"),
                 F.count_if(h == EMPTY_LOAD).alias("EMPTY_LOADS"),
                 F.sum("ROWS_LOADED").cast("bigint").alias("ROWS_LOADED_TOTAL")))


def batch_outcome(log: DataFrame) -> DataFrame:
    """Per batch id: runs, tables, loads, failures, rows and time range."""
    return (log.groupBy("BATCH_ID")
            .agg(F.countDistinct("INVOCATION_ID").alias("RUNS"),
                 F.countDistinct("TABLE_NAME").alias("TABLES"),
                 F.count(F.lit(1)).alias("LOADS"),
                 F.count_if(F.col("PIPELINE_STATUS") == "FAILED").alias("FAILED_LOADS"),
                 F.sum("ROWS_LOADED").cast("bigint").alias("ROWS_LOADED_TOTAL"),
                 F.min("STARTED_AT").alias("FIRST_STARTED_AT"),
                 F.max("COMPLETED_AT").alias("LAST_COMPLETED_AT")))


def stale_tables(log: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Tables whose last healthy load (not after ``as_of``) is missing or older than ``days``."""
    as_of_lit = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    cutoff = F.lit((as_of - dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    healthy = (health(log) == HEALTHY) & F.col("STARTED_AT").isNotNull() & (F.col("STARTED_AT") <= as_of_lit)
    last = log.groupBy("TABLE_NAME").agg(F.max(F.when(healthy, F.col("STARTED_AT"))).alias("LAST_HEALTHY_AT"))
    return last.where(F.col("LAST_HEALTHY_AT").isNull() | (F.col("LAST_HEALTHY_AT") < cutoff))


def latest_batch_failures(log: DataFrame) -> DataFrame:
    """Tables that failed in the latest batch: input for a selective rerun.

    The latest batch is the BATCH_ID of the newest non-NULL STARTED_AT (the
    greatest id on a tie); all of its rows count, whatever their time. A table
    is listed when any of its newest rows in that batch failed.
    """
    timed = log.where(F.col("STARTED_AT").isNotNull())
    latest = timed.agg(F.max(F.struct("STARTED_AT", "BATCH_ID"))["BATCH_ID"].alias("BATCH_ID"))
    rows = timed.join(F.broadcast(latest), "BATCH_ID")  # one row
    newest = rows.groupBy("BATCH_ID", "TABLE_NAME").agg(
        F.max(F.struct(F.col("STARTED_AT"), (F.col("PIPELINE_STATUS") == "FAILED").alias("failed"))).alias("_m"))
    return newest.where(F.col("_m")["failed"]).select("BATCH_ID", "TABLE_NAME")


_LABELS_TYPE = "array<struct<LABEL_TABLE:string,CHECK_TYPE:string,COLUMN_NAME:string>>"
_FOLD_LABELS = f"""
aggregate(
  split(substring(ERROR_MESSAGE, 5), ', '),
  cast(array() as {_LABELS_TYPE}),
  (acc, p) -> CASE
    WHEN size(split(p, ':')) >= 3 THEN array_append(acc, named_struct(
        'LABEL_TABLE', substring_index(p, ':', 1),
        'CHECK_TYPE', substring_index(substring(p, length(substring_index(p, ':', 1)) + 2), ':', 1),
        'COLUMN_NAME', substring(p, length(substring_index(p, ':', 2)) + 2)))
    WHEN instr(p, ':') = 0 AND size(acc) > 0 THEN concat(
        slice(acc, 1, size(acc) - 1),
        array(named_struct(
          'LABEL_TABLE', element_at(acc, -1).LABEL_TABLE,
          'CHECK_TYPE', element_at(acc, -1).CHECK_TYPE,
          'COLUMN_NAME', concat(element_at(acc, -1).COLUMN_NAME, ', ', p))))
    ELSE acc
  END)
"""


def failed_check_labels(log: DataFrame) -> DataFrame:
    """One row per (audit row, failing check label) named in a 'QC: ' error message.

    Pieces are separated by ', '; a piece with two ':' is TABLE:CHECK:COLUMN, a
    piece without ':' continues the previous label's column list (composite
    keys), anything else (such as a piece cut at the length limit) is ignored.
    """
    failed = log.where((F.col("PIPELINE_STATUS") == "FAILED") & F.col("ERROR_MESSAGE").startswith("QC: "))
    extra = [c for c in failed.columns if c.startswith("_")]
    return failed.select("AUDIT_ID", "INVOCATION_ID", *extra, F.explode(F.expr(_FOLD_LABELS)).alias("l")).select(
        "AUDIT_ID", "INVOCATION_ID", *extra, "l.*")


def failed_check_frequency(log: DataFrame) -> DataFrame:
    """Per failing check label: the number of distinct runs (invocations) it failed."""
    return (failed_check_labels(log)
            .groupBy("LABEL_TABLE", "CHECK_TYPE", "COLUMN_NAME")
            .agg(F.countDistinct("INVOCATION_ID").alias("RUNS")))


def mark_failed(log: DataFrame, batch_id: str, tables: Sequence[str], summary: str) -> DataFrame:
    """The log with every row of ``batch_id`` and a failed table set to FAILED with ``summary``.

    A reused batch id flips earlier attempts too; applying it twice changes nothing.
    """
    return with_marks(log, failure_marks(log, batch_id, tables, summary))


def failed_check_trend(log: DataFrame) -> DataFrame:
    """Per month of STARTED_AT and failing check label: distinct runs and audit rows that carry it.

    Shows whether a check keeps failing, is new, or has stopped failing.
    """
    labels = failed_check_labels(log.withColumn("_month", F.trunc(F.col("STARTED_AT"), "month")))
    return (labels.groupBy(F.col("_month").alias("MONTH"), "LABEL_TABLE", "CHECK_TYPE", "COLUMN_NAME")
            .agg(F.countDistinct("INVOCATION_ID").alias("RUNS"), F.count(F.lit(1)).alias("FAILED_LOADS")))


def load_duration_trend(log: DataFrame) -> DataFrame:
    """Per table and week (from Monday): timed loads, and the median and 95th percentile of their seconds.

    Percentiles are exact, in a straight line between neighbouring values. Loads without a start
    or a duration are left out.
    """
    seconds = F.col("DURATION_SECONDS").cast("double")
    return (log.where(F.col("STARTED_AT").isNotNull() & F.col("DURATION_SECONDS").isNotNull())
            .groupBy("TABLE_NAME", F.trunc(F.to_date("STARTED_AT"), "week").alias("WEEK_START"))
            .agg(F.count(F.lit(1)).alias("TIMED_LOADS"), F.percentile(seconds, 0.5).alias("MEDIAN_SECONDS"),
                 F.percentile(seconds, 0.95).alias("P95_SECONDS")))
