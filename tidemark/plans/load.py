"""Loading one table: rebuild it, or append the raw rows past its high-water mark.

The load path follows the spec and the target's state:

* ``full_refresh`` always rebuilds the target from the whole raw table;
* ``incremental`` with no target yet does an unfiltered initial load (rows with
  a NULL watermark included);
* ``incremental`` whose watermark column no transform maps warns and rebuilds;
* otherwise the mark is the target's greatest watermark (full microsecond
  precision, 1900-01-01 when there is none) and only raw rows strictly after it
  are cleaned and appended. Rows at the mark, late rows and NULL watermarks are
  skipped, and an updated key is appended as a new version, never replaced.

Every load appends one audit row with the configured strategy and the rows it
wrote. A load that errors is audited as FAILED, leaves no partial target behind,
and the error is raised again.
"""

from __future__ import annotations

import logging
import warnings
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.casts import CAST_ERROR
from tidemark.operators.clean import clean
from tidemark.operators.layout import clustered, partitions_for
from tidemark.operators.watermark import high_water_mark_value, watermark_filter
from tidemark.sources.audit_log import AuditLog, LoadRecord, wall_clock
from tidemark.sources.names import PublishedNames
from tidemark.sources.purged_keys import PurgedKeys
from tidemark.sources.raw import RawZone, input_bytes
from tidemark.sources.tables import SchemaMismatch, TableStore
from tidemark.spec import RunContext, SpecError, TableSpec

log = logging.getLogger(__name__)


class UnresolvedWatermark(UserWarning):
    """An incremental spec's watermark is not a mapped column, so it is rebuilt instead."""


@dataclass
class Warehouse:
    """Where a pipeline reads raw tables, writes cleaned tables and keeps its audit log."""

    spark: SparkSession
    raw: RawZone
    cleaned: TableStore
    audit: AuditLog

    def __post_init__(self) -> None:
        self.purged = PurgedKeys(TableStore(self.spark, f"{self.cleaned.root}-purged"))

    @classmethod
    def at(cls, spark: SparkSession, raw_dir: str, root: str, database: str | None = None) -> "Warehouse":
        """Raw tables from ``raw_dir``; cleaned tables and the audit log under ``root``.

        With a ``database``, each load also keeps the tables' names there up to date, and AUDIT_SUMMARY is a view in it.
        """
        names = PublishedNames(spark, database, root) if database else None
        wh = cls(spark, RawZone(spark, raw_dir), TableStore(spark, f"{root}/cleaned", names),
                 AuditLog(TableStore(spark, f"{root}/audit", names)))
        if names:
            wh.audit.publish_summary()
        return wh


@dataclass
class LoadResult:
    table_name: str
    load_strategy: str
    path: str  # 'rebuild', 'initial', 'fallback' or 'append'
    rows_loaded: int
    status: str
    mark: str | None = None
    error: str | None = None
    audit_id: str | None = None


def describe_error(exc: BaseException) -> str:
    """What kind of error stopped a load, without its text, which may quote a value of a row.

    Errors that this library raises itself name columns and limits only, so theirs is kept.
    """
    if isinstance(exc, (SchemaMismatch, SpecError)):
        return f"{type(exc).__name__}: {exc}"[:4000]
    condition = exc.getCondition() if isinstance(exc, PySparkException) else None
    own = CAST_ERROR.search(str(exc))
    return ": ".join(filter(None, [type(exc).__name__, condition, own and own[0]]))[:4000]


def choose_path(spec: TableSpec, target_exists: bool) -> str:
    if spec.load_strategy != "incremental":
        return "rebuild"
    if spec.target_watermark is None:
        return "fallback"
    return "append" if target_exists else "initial"


def load_table(wh: Warehouse, spec: TableSpec, ctx: RunContext, raw: DataFrame | None = None,
               audit: bool = True) -> LoadResult:
    """Load one table by its spec and audit the load; see the module docstring."""
    raw = raw if raw is not None else wh.raw.table(spec.source)
    started = wall_clock()
    name = spec.table_name
    path = choose_path(spec, wh.cleaned.exists(name))
    if path == "fallback":
        message = (f"{name} is loaded whole each time, because no transform copies its watermark {spec.watermark_col}; "
                   f"add one to load only new rows")
        warnings.warn(message, UnresolvedWatermark, stacklevel=2)
        log.warning(message)
    mark = None
    try:
        if path == "append":
            mark = high_water_mark_value(wh.cleaned.read(name), spec.target_watermark)
            delta = watermark_filter(raw, spec.watermark_col, mark)
            rows = wh.cleaned.append(name, clustered(wh.purged.leave_out(clean(delta, spec, ctx), spec), spec.cluster_by),
                                     tag=_tag(ctx))
        else:
            rows = wh.cleaned.replace(name, clustered(wh.purged.leave_out(clean(raw, spec, ctx), spec), spec.cluster_by,
                                                      partitions=partitions_for(input_bytes(raw), raw.count())),
                                      tag=_tag(ctx))
    except Exception as exc:
        error = describe_error(exc)
        if audit:
            wh.audit.append(LoadRecord(ctx.batch_id, name, spec.load_strategy, 0, "FAILED", error, started,
                                       wall_clock(), ctx.user, ctx.invocation_id))
        raise
    record = LoadRecord(ctx.batch_id, name, spec.load_strategy, rows, "SUCCESS", "", started, wall_clock(),
                        ctx.user, ctx.invocation_id)
    if audit:
        wh.audit.append(record)
    return LoadResult(name, spec.load_strategy, path, rows, "SUCCESS", mark, None, record.audit_id)


def _tag(ctx: RunContext) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in ctx.batch_id)[:40]
