"""A pipeline run: load the selected tables, check them all, then gate.

Order matters and follows the nightly job this library replaces:

1. make sure the audit log exists;
2. load each selected table in spec order (each load audits itself);
3. after *all* loads, run every check of the selected tables over the whole
   cleaned tables (parents that are not selected are read as they stand);
4. gather the error-severity failures; if any, mark this batch's rows of the
   failed tables FAILED with one summary and raise once.

Cleaned data stays published when checks fail: the gate reports, it does not
roll back. Warnings never fail a run.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from tidemark.operators.checks import REPORT_SCHEMA, quality_gate, quality_report
from tidemark.plans.load import LoadResult, Warehouse, load_table
from tidemark.spec import RunContext, TableSpec, select_tables


class QualityGateError(RuntimeError):
    """One or more error-severity checks failed; the failed tables are marked in the audit log."""

    def __init__(self, summary: str, failed_tables: Sequence[str]):
        super().__init__(summary)
        self.summary = summary
        self.failed_tables = list(failed_tables)
        self.report: list[Row] = []
        self.loads: list[LoadResult] = []


@dataclass
class RunResult:
    loads: list[LoadResult] = field(default_factory=list)
    report: list[Row] = field(default_factory=list)
    failed_tables: list[str] = field(default_factory=list)
    summary: str | None = None


def run_loads(wh: Warehouse, specs: Sequence[TableSpec], ctx: RunContext,
              tables: str | Iterable[str] | None = None,
              sources: Mapping[str, DataFrame] | None = None) -> list[LoadResult]:
    """Load the selected tables in spec order; a failing load stops the run after auditing it.

    ``sources`` optionally supplies a raw DataFrame per table name instead of the raw zone.
    """
    wh.audit.ensure()
    sources = sources or {}
    return [load_table(wh, spec, ctx, sources.get(spec.table_name)) for spec in select_tables(specs, tables)]


def report_frame(wh: Warehouse, specs: Sequence[TableSpec], tables=None) -> DataFrame:
    """The quality report of the selected tables over the cleaned zone (lazy).

    Each table is read once and shared by all checks that use it.
    """
    return quality_report(specs, functools.lru_cache(maxsize=None)(wh.cleaned.read), tables, wh.spark)


def materialize_report(wh: Warehouse, report: DataFrame) -> DataFrame:
    """Run every check once; the report has one row per configured check result, in result order."""
    rows = sorted(report.collect(), key=lambda r: r["ordinal"])
    return wh.spark.createDataFrame(rows, REPORT_SCHEMA)


def apply_gate(wh: Warehouse, report: DataFrame, ctx: RunContext, raise_on_failure: bool = True) -> RunResult:
    """Mark this batch's failed tables in the audit log, then raise once if any failed."""
    gate = quality_gate(report).collect()
    result = RunResult()
    if not gate:
        return result
    result.failed_tables = [r["TABLE_NAME"] for r in gate]
    result.summary = gate[0]["ERROR_MESSAGE"]
    if wh.audit.store.exists(wh.audit.name):
        wh.audit.mark_failed(ctx.batch_id, result.failed_tables, result.summary)
    if raise_on_failure:
        raise QualityGateError(result.summary, result.failed_tables)
    return result


def check_and_gate(wh: Warehouse, specs: Sequence[TableSpec], ctx: RunContext, tables=None,
                   raise_on_failure: bool = True) -> RunResult:
    """Run the checks and the gate on their own (no loads), as a standalone quality run."""
    report = materialize_report(wh, report_frame(wh, specs, tables))
    rows = report.collect()
    try:
        result = apply_gate(wh, report, ctx, raise_on_failure)
    except QualityGateError as exc:
        exc.report = rows
        raise
    result.report = rows
    return result


def run(wh: Warehouse, specs: Sequence[TableSpec], ctx: RunContext, tables=None,
        raise_on_failure: bool = True, sources: Mapping[str, DataFrame] | None = None) -> RunResult:
    """Load, check and gate the selected tables; see the module docstring.

    ``sources`` optionally supplies a raw DataFrame per table name instead of the raw zone.
    """
    loads = run_loads(wh, specs, ctx, tables, sources)
    try:
        result = check_and_gate(wh, specs, ctx, tables, raise_on_failure)
    except QualityGateError as exc:
        exc.loads = loads
        raise
    result.loads = loads
    return result


def rerun_failed(wh: Warehouse, specs: Sequence[TableSpec], ctx: RunContext,
                 failed_tables: Sequence[str], raise_on_failure: bool = True) -> RunResult:
    """Rerun load, checks and gate for only ``failed_tables`` under a new batch id."""
    if not failed_tables:
        return RunResult()
    return run(wh, specs, ctx, list(failed_tables), raise_on_failure)
