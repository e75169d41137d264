"""The load audit log: one row per table load, in a fixed twelve-column layout.

Rows are appended right after each load, so a run that dies later still leaves
the record of what it loaded. Rows are never rewritten: when the quality gate marks
a batch's tables as failed, one marking record per audit row is appended to a table beside the log, and readers
see the log with all markings applied. Several runs can therefore share the log, whatever order they write in.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemark.sources.tables import TableStore

AUDIT_TABLE = "PIPELINE_AUDIT_LOG"
MAX_MESSAGE = 4000

AUDIT_SCHEMA = StructType([
    StructField("AUDIT_ID", StringType()),
    StructField("BATCH_ID", StringType()),
    StructField("TABLE_NAME", StringType()),
    StructField("LOAD_STRATEGY", StringType()),
    StructField("ROWS_LOADED", LongType()),
    StructField("PIPELINE_STATUS", StringType()),
    StructField("ERROR_MESSAGE", StringType()),
    StructField("STARTED_AT", TimestampNTZType()),
    StructField("COMPLETED_AT", TimestampNTZType()),
    StructField("DURATION_SECONDS", DecimalType(10, 2)),
    StructField("LOADED_BY", StringType()),
    StructField("INVOCATION_ID", StringType()),
])
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

#: A row of the log that was marked as failed, when and why. The latest marking of a row counts.
MARK_SCHEMA = StructType([
    StructField("AUDIT_ID", StringType()),
    StructField("ERROR_MESSAGE", StringType()),
    StructField("MARKED_AT", TimestampNTZType()),
])

#: The audit summary as a view over the stored log and its markings. It ranks a table's loads by a window over that
#: table's audit rows, one per load.
SUMMARY_VIEW = """
WITH marked AS (
  SELECT AUDIT_ID, max_by(ERROR_MESSAGE, struct(MARKED_AT, ERROR_MESSAGE)) AS MARK FROM {marks} GROUP BY AUDIT_ID
), loads AS (
  SELECT l.AUDIT_ID, l.BATCH_ID, l.TABLE_NAME, l.LOAD_STRATEGY, l.ROWS_LOADED,
    CASE WHEN m.MARK IS NULL THEN l.PIPELINE_STATUS ELSE 'FAILED' END AS PIPELINE_STATUS,
    coalesce(m.MARK, l.ERROR_MESSAGE) AS ERROR_MESSAGE,
    l.STARTED_AT, l.COMPLETED_AT, l.DURATION_SECONDS, l.LOADED_BY, l.INVOCATION_ID
  FROM {log} l LEFT JOIN marked m ON l.AUDIT_ID = m.AUDIT_ID
)
SELECT *,
  CASE WHEN PIPELINE_STATUS = 'FAILED' THEN 'FAILED' WHEN ROWS_LOADED = 0 THEN 'EMPTY_LOAD' ELSE 'HEALTHY' END AS HEALTH_STATUS,
  CAST(STARTED_AT AS DATE) AS LOAD_DATE,
  CAST(date_trunc('HOUR', STARTED_AT) AS TIMESTAMP_NTZ) AS LOAD_HOUR,
  rank() OVER (PARTITION BY TABLE_NAME ORDER BY STARTED_AT DESC NULLS FIRST) AS RECENCY_RANK
FROM loads
"""


def with_marks(log: DataFrame, marks: DataFrame) -> DataFrame:
    """The log with marked rows FAILED, and the marking's message as theirs."""
    latest = marks.groupBy("AUDIT_ID").agg(
        F.max_by("ERROR_MESSAGE", F.struct("MARKED_AT", "ERROR_MESSAGE")).alias("_mark"))
    marked = F.col("_mark").isNotNull()
    changed = {"PIPELINE_STATUS": F.when(marked, F.lit("FAILED")).otherwise(F.col("PIPELINE_STATUS")),
               "ERROR_MESSAGE": F.coalesce("_mark", "ERROR_MESSAGE")}
    return log.join(latest, "AUDIT_ID", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in AUDIT_COLUMNS])


def failure_marks(log: DataFrame, batch_id: str, tables: Sequence[str], summary: str) -> DataFrame:
    """A marking for every row of ``batch_id`` and a failed table, whatever its status or time.

    A reused batch id marks earlier attempts too. ``tables`` comes from the quality gate, so it is bounded by the specs.
    """
    hit = (F.col("BATCH_ID") == batch_id) & F.col("TABLE_NAME").isin(list(tables))
    return log.where(hit).select("AUDIT_ID", F.lit(summary[:MAX_MESSAGE]).alias("ERROR_MESSAGE"),
                                 F.lit(wall_clock()).cast("timestamp_ntz").alias("MARKED_AT"))


def wall_clock() -> dt.datetime:
    """Current UTC time as a naive (wall-clock) datetime, the audit log's time type."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class LoadRecord:
    """What one table load reports to the audit log."""

    batch_id: str | None
    table_name: str | None
    load_strategy: str | None
    rows_loaded: int | None = None
    status: str | None = None
    error_message: str | None = ""
    started_at: dt.datetime | None = None
    completed_at: dt.datetime | None = None
    loaded_by: str | None = None
    invocation_id: str | None = None
    audit_id: str = field(default_factory=lambda: str(uuid.uuid4()))


class AuditLog:
    """The audit table inside a :class:`TableStore`."""

    def __init__(self, store: TableStore, name: str = AUDIT_TABLE):
        self.store = store
        self.spark: SparkSession = store.spark
        self.name = name
        self.marks = f"{name}_MARKS"

    def ensure(self) -> None:
        """Create the log with its twelve columns when missing; never touch existing rows."""
        self.store.create_empty(self.name, AUDIT_SCHEMA)

    def publish_summary(self, name: str = "AUDIT_SUMMARY") -> None:
        """Create the audit summary as a view that always shows the log as it is, unless it exists."""
        self.ensure()
        self.store.create_empty(self.marks, MARK_SCHEMA)
        names = self.store.names
        names.view(name, SUMMARY_VIEW.format(log=names.full(self.name), marks=names.full(self.marks)))

    def read(self) -> DataFrame:
        """The log with all markings applied."""
        log = self.store.read(self.name, AUDIT_SCHEMA)
        return with_marks(log, self.store.read(self.marks, MARK_SCHEMA)) if self.store.exists(self.marks) else log

    def import_rows(self, rows: DataFrame) -> None:
        """Seed a missing log from existing audit rows (for example an older log's export)."""
        if self.store.exists(self.name):
            raise FileExistsError(f"{self.name} already exists")
        self.store.replace(self.name, rows.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields]),
                           tag="import")

    def _frame(self, records: Sequence[LoadRecord]) -> DataFrame:
        for r in records:
            if not r.batch_id or not r.table_name:
                raise ValueError("an audit row needs a batch id and a table name")
        now = wall_clock()
        raw = self.spark.createDataFrame(
            [(r.audit_id, r.batch_id, r.table_name, r.load_strategy, r.rows_loaded, r.status,
              r.error_message, r.started_at or now, r.completed_at or now, r.loaded_by,
              r.invocation_id or str(uuid.uuid4())) for r in records],
            "AUDIT_ID string, BATCH_ID string, TABLE_NAME string, LOAD_STRATEGY string, ROWS_LOADED bigint, "
            "PIPELINE_STATUS string, ERROR_MESSAGE string, STARTED_AT timestamp_ntz, "
            "COMPLETED_AT timestamp_ntz, LOADED_BY string, INVOCATION_ID string")
        # The difference of wall-clock times is an interval that no time zone changes.
        took = F.col("COMPLETED_AT") - F.col("STARTED_AT")
        seconds = F.extract(F.lit("DAY"), took) * 86400 + F.extract(F.lit("HOUR"), took) * 3600 \
            + F.extract(F.lit("MINUTE"), took) * 60 + F.extract(F.lit("SECOND"), took)
        return raw.coalesce(1).select(
            "AUDIT_ID", "BATCH_ID", "TABLE_NAME", "LOAD_STRATEGY",
            F.coalesce("ROWS_LOADED", F.lit(0).cast("bigint")).alias("ROWS_LOADED"),
            F.coalesce("PIPELINE_STATUS", F.lit("SUCCESS")).alias("PIPELINE_STATUS"),
            F.substring(F.nullif(F.col("ERROR_MESSAGE"), F.lit("")), 1, MAX_MESSAGE).alias("ERROR_MESSAGE"),
            "STARTED_AT", "COMPLETED_AT",
            seconds.cast(DecimalType(10, 2)).alias("DURATION_SECONDS"),
            F.coalesce("LOADED_BY", F.current_user()).alias("LOADED_BY"),
            "INVOCATION_ID",
        )

    def append(self, records: LoadRecord | Iterable[LoadRecord]) -> list[str]:
        """Append audit rows, filling defaults; returns their audit ids."""
        records = [records] if isinstance(records, LoadRecord) else list(records)
        self.ensure()
        self.store.append(self.name, self._frame(records), tag="audit", conform=False)
        return [r.audit_id for r in records]

    def rows(self, audit_ids: Sequence[str]) -> DataFrame:
        """The audit rows with the given ids (a short list, such as one run's)."""
        return self.read().where(F.col("AUDIT_ID").isin(list(audit_ids)))

    def mark_failed(self, batch_id: str, tables: Sequence[str], summary: str) -> int:
        """Mark the rows of ``batch_id`` and ``tables`` as FAILED with ``summary``; returns how many.

        One append does it, so other runs' rows stay as they are, and a failure leaves the log unmarked.
        """
        self.store.create_empty(self.marks, MARK_SCHEMA)
        marks = failure_marks(self.store.read(self.name, AUDIT_SCHEMA), batch_id, tables, summary)
        return self.store.append(self.marks, marks, tag="marks", conform=False)

    def compact(self) -> int:
        """Rewrite the log's many one-row segments, with their markings, as one segment; returns the rows kept.

        Only on request, and while no other process writes the log: rows that one
        appends during the rewrite would be lost.
        """
        return self.store.replace(self.name, self.read(), tag="compact")
