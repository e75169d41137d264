"""Running per-table load health over the audit log read as a stream.

A streaming aggregation keeps one state row per table (partially aggregated on
each task before the state shuffle), so the counts stay right whatever order
the audit rows arrive in and however the stream is chunked. Each micro-batch
publishes the complete, table-sized result as a new version of a snapshot
table; the checkpoint lets a restarted query resume from its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.labels import EMPTY_LOAD, FAILED, HEALTHY, health_status
from tidemark.sources.tables import TableStore

HEALTH_TABLE = "AUDIT_HEALTH"


def running_health(log: DataFrame) -> DataFrame:
    """Per table: loads, failed, empty and healthy loads, and the latest start time."""
    h = health_status(F.col("PIPELINE_STATUS"), F.col("ROWS_LOADED"))
    return log.groupBy("TABLE_NAME").agg(
        F.count(F.lit(1)).alias("LOADS"),
        F.count_if(h == FAILED).alias("FAILED_LOADS"),
        F.count_if(h == EMPTY_LOAD).alias("EMPTY_LOADS"),
        F.count_if(h == HEALTHY).alias("HEALTHY_LOADS"),
        F.max("STARTED_AT").alias("LAST_STARTED_AT"))


def stream_audit_health(log_stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None, table: str = HEALTH_TABLE):
    """Start the running health aggregation; each micro-batch replaces the snapshot ``table``."""

    def publish(snapshot: DataFrame, epoch_id: int) -> None:
        store.replace(table, snapshot, tag=f"e{epoch_id:010d}")

    writer = (running_health(log_stream).writeStream.outputMode("complete")
              .foreachBatch(publish)
              .option("checkpointLocation", checkpoint)
              .queryName("audit_health"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
