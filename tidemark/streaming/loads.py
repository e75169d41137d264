"""Continuous incremental loads with Structured Streaming.

New raw files are read as a stream and each micro-batch is appended to the
cleaned table by the high-water-mark rule of a batch load, with the result
defined as if every calendar day of arrival were its own micro-batch, processed
in day order. That needs no loop over days: a day either raises the mark to its
own greatest watermark or appends nothing newer, so the mark before day ``d``
is the greatest watermark that arrived on any earlier day. Each micro-batch
leaves a note in its segment with the greatest watermark of every arrival day so far,
and the next one starts from that note alone, so its time does not grow with their number. The note becomes visible with
the rows, by the same rename. This stays exact when one day's files arrive over several micro-batches and across
restarts. The first arrival day ever is an initial load and keeps every row,
NULL watermarks included.

Each micro-batch is written as one staged segment tagged with the stream's id and
its epoch. If a restart replays an epoch whose segment was already committed, it
is skipped, so together with the stream checkpoint every micro-batch lands exactly
once. A stream that starts over with a new checkpoint has a new id: it reads
everything again and appends only what is newer than the rows already there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.clean import clean
from tidemark.operators.layout import clustered
from tidemark.operators.watermark import WATERMARK_FLOOR, high_water_mark_value
from tidemark.plans.load import Warehouse
from tidemark.sources.audit_log import LoadRecord, wall_clock
from tidemark.spec import RunContext, TableSpec

FILES_PER_BATCH = 1000  # at most, so that a backlog is worked off in steps
STREAM_ID = "sql.streaming.queryId"  # local property that Spark sets while a streaming query runs a micro-batch


def day_batch_id(day: Column) -> Column:
    """Batch id stamped on rows that arrived on ``day``: 'd-YYYY-MM-DD'."""
    return F.concat(F.lit("d-"), F.date_format(day, "yyyy-MM-dd"))


def _later(a: str | None, b: str | None) -> str | None:
    """The later of two watermark texts (dates or timestamps as Spark writes them)."""
    if a is None or b is None:
        return a if b is None else b
    return a if dt.datetime.fromisoformat(a) >= dt.datetime.fromisoformat(b) else b


def plan_days(batch_days: dict[str, str | None], history: dict[str, str | None] | None,
              earlier_mark: str | None = None) -> dict[str, tuple[str, bool]]:
    """For each arrival day of a micro-batch: (mark before that day, keep every row).

    ``batch_days`` and ``history`` map arrival day to its greatest watermark (None
    when only NULLs arrived); ``history`` is None while the target does not exist.
    ``earlier_mark`` is the mark of target rows recorded without days (rows from
    batch loads), treated as arriving before every day.
    """
    known = dict(history or {})
    for day, top in batch_days.items():
        known[day] = _later(known.get(day), top)
    first = None
    if history is None:
        first = min(batch_days) if batch_days else None
    elif history and earlier_mark is None:
        first = min(history)
    plan, mark = {}, earlier_mark
    for day in sorted(known):
        if day in batch_days:
            plan[day] = (mark or WATERMARK_FLOOR, day == first)
        mark = _later(mark, known[day])
    return plan


class DailyWatermarkAppend:
    """``foreachBatch`` sink that appends each micro-batch by the day-ordered rule."""

    def __init__(self, wh: Warehouse, spec: TableSpec, ctx: RunContext, arrival_col: str = "INGESTED_AT"):
        if spec.target_watermark is None:
            raise ValueError(f"{spec.table_name}: a streaming load needs a mapped watermark column")
        self.wh, self.spec, self.ctx, self.arrival_col = wh, spec, ctx, arrival_col

    def _history(self, stream: str) -> dict:
        """What is known before a micro-batch, as its note will carry it on.

        ``days`` has the greatest watermark per arrival day of this stream, or None while the target does not exist. Rows of batch
        loads and of streams with another checkpoint count as earlier than every day: ``others`` names their segments and
        ``earlier`` is their mark, which is looked up again only when their number changes.
        """
        name = self.spec.table_name
        if not self.wh.cleaned.exists(name):
            return {"days": None, "others": 0, "earlier": None}
        segments = self.wh.cleaned.segments(name)
        own = sorted((s for s in segments if s.startswith(f"seg-{stream}-")), key=lambda s: s.split("-")[2])
        others = [s for s in segments if not s.startswith(f"seg-{stream}-")]
        known = self.wh.cleaned.note(name, own[-1]) if own else {"days": {}, "others": 0, "earlier": None}
        if len(others) != known["others"]:
            rows = self.wh.cleaned.read(name, segments=others)
            known |= {"others": len(others), "earlier": high_water_mark_value(rows, self.spec.target_watermark)}
        return known

    def _audit(self, tag: str, rows: int, started: dt.datetime) -> None:
        self.wh.audit.append(LoadRecord(f"{self.ctx.batch_id}-{tag}", self.spec.table_name, self.spec.load_strategy,
                                        rows, "SUCCESS", "", started, wall_clock(), self.ctx.user,
                                        self.ctx.invocation_id))

    def _audit_replayed(self, tag: str, segment: str) -> None:
        """Write the audit row of a committed micro-batch if its process died before doing so."""
        name = self.spec.table_name
        self.wh.audit.ensure()
        if self.wh.audit.read().where((F.col("TABLE_NAME") == name) & F.col("BATCH_ID").endswith(f"-{tag}")).isEmpty():
            self._audit(tag, self.wh.cleaned.read(name, segments=[segment]).count(), wall_clock())

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # The id is kept in the checkpoint: a restart has the same one, a new checkpoint another.
        stream = (batch.sparkSession.sparkContext.getLocalProperty(STREAM_ID) or "direct").replace("-", "")
        tag = f"{stream}-e{epoch_id:010d}"
        name, wm = self.spec.table_name, self.spec.watermark_col
        committed = [s for s in self.wh.cleaned.segments(name) if f"-{tag}-" in s]
        if committed:
            self._audit_replayed(tag, committed[0])
            return
        started = wall_clock()
        day = F.to_date(F.col(self.arrival_col))
        # A row without an arrival time has no place in the order of days: fail rather than lose it.
        day = F.coalesce(day, F.raise_error(F.lit(f"{name}: {self.arrival_col} is NULL in a streamed row")).cast("date"))
        # One row per arrival day in this micro-batch, so bounded by the calendar; only two columns are read for it.
        batch_days = {r["_day"].isoformat(): r["_top"] for r in
                      batch.select(day.alias("_day"), F.col(wm)).groupBy("_day").agg(F.max(wm).cast("string").alias("_top")).collect()}
        known = self._history(stream)
        plan = plan_days(batch_days, known["days"], known["earlier"])
        marks = self.wh.spark.createDataFrame(
            [(dt.date.fromisoformat(d), m, first) for d, (m, first) in plan.items()],
            "_day date, _mark string, _first boolean")
        rows = batch.withColumn("_day", F.to_date(F.col(self.arrival_col))).join(F.broadcast(marks), "_day")
        keep = F.col("_first") | (F.col(wm) > F.col("_mark").cast(batch.schema[wm].dataType))
        cleaned = clean(rows.where(keep), self.spec, self.ctx, batch_id=day_batch_id(F.col("_day")))
        out = clustered(self.wh.purged.leave_out(cleaned, self.spec), self.spec.cluster_by)
        days = known["days"] or {}
        note = known | {"days": days | {d: _later(days.get(d), top) for d, top in batch_days.items()}}
        if known["days"] is None:
            loaded = self.wh.cleaned.replace(name, out, tag=tag, note=note)
        else:
            loaded = self.wh.cleaned.append(name, out, tag=tag, note=note, keep_empty=True)
        self._audit(tag, loaded, started)


def stream_load(wh: Warehouse, spec: TableSpec, ctx: RunContext, checkpoint: str, arrival_col: str = "INGESTED_AT",
                available_now: bool = True, processing_time: str | None = None, max_files_per_trigger: int | None = FILES_PER_BATCH):
    """Start the continuous load of ``spec`` from the raw zone; returns the streaming query.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise ``processing_time`` sets the trigger interval of a long-running job.
    """
    wh.audit.ensure()
    source = wh.raw.stream(spec.source, max_files_per_trigger)
    writer = (source.writeStream.foreachBatch(DailyWatermarkAppend(wh, spec, ctx, arrival_col))
              .option("checkpointLocation", checkpoint)
              .queryName(f"load_{spec.table_name.lower()}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
