"""Appending the raw rows that incremental loads have skipped.

A load takes only rows past the target's high-water mark, so rows that come late, and rows without a watermark, are
never loaded. A repair finds them by comparing whole tables and appends them, without touching the rows there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.clean import clean, clean_columns
from tidemark.operators.layout import clustered
from tidemark.operators.missing import missing_rows
from tidemark.plans.load import Warehouse
from tidemark.sources.audit_log import LoadRecord, wall_clock
from tidemark.spec import RunContext, TableSpec


@dataclass
class Repair:
    table_name: str
    rows_before: int
    late_rows: int
    null_watermark_rows: int

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.late_rows + self.null_watermark_rows


def lasting_columns(raw: DataFrame, spec: TableSpec, ctx: RunContext) -> list[str]:
    """Target columns whose values do not depend on the day of the load, as whether a lease is active does."""
    later = ctx.with_changes(clock=ctx.clock + dt.timedelta(days=400))
    pairs = zip(spec.target_columns, clean_columns(raw, spec, ctx), clean_columns(raw, spec, later))
    return [name for name, today, then in pairs if str(today) == str(then)]


def repair_table(wh: Warehouse, spec: TableSpec, ctx: RunContext, raw: DataFrame | None = None) -> Repair:
    """Append every raw row that the table lacks, cleaned as in a load, and audit what was appended.

    Copies count: a row that the raw table holds three times and the target once is appended twice. A second repair finds nothing, and
    a repair without missing rows writes no audit row.
    """
    started = wall_clock()
    raw = wh.raw.table(spec.source) if raw is None else raw
    name = spec.table_name
    target = wh.cleaned.read(name)
    before, known = target.count(), set(wh.cleaned.segments(name))
    lacking = missing_rows(wh.purged.leave_out(clean(raw, spec, ctx), spec), target, lasting_columns(raw, spec, ctx))
    appended = wh.cleaned.append(name, clustered(lacking, spec.cluster_by), tag="repair")
    if not appended:
        return Repair(name, before, 0, 0)
    wh.audit.append(LoadRecord(ctx.batch_id, name, spec.load_strategy, appended, "SUCCESS", "", started, wall_clock(),
                               ctx.user, ctx.invocation_id))
    new = wh.cleaned.read(name, segments=[s for s in wh.cleaned.segments(name) if s not in known])
    unmarked = new.where(F.col(spec.target_watermark).isNull()).count()
    return Repair(name, before, appended - unmarked, unmarked)
