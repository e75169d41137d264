"""The cleaning projection: raw rows in, typed, masked, derived and stamped rows out.

Everything happens in one ``select``, so Catalyst prunes the raw columns no
transform reads, pushes the projection into the Parquet scan, and keeps the whole
row inside one whole-stage-codegen span. A derived column may name raw columns
and earlier target columns; when a name is both, the raw column wins, as it does
in a single SQL ``SELECT`` list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casts import parse_cast, sha256_hex, strict_cast
from tidemark.spec import Derived, Mapped, RunContext, SpecError, TableSpec

LINEAGE_COLUMNS = ("SOURCE_SYSTEM", "SOURCE_TABLE_NAME", "BATCH_ID", "PIPELINE_INSERTED_AT", "PIPELINE_LOAD_DATE")


def mapped_column(raw_col: Column, t: Mapped) -> Column:
    """One mapped column: rename, strict cast, then SHA-256 when masked."""
    value = strict_cast(raw_col, t.cast, t.target_col) if t.cast else raw_col
    if t.pii_mask == "SHA256":
        value = sha256_hex(value)
    return value


def lineage_columns(spec: TableSpec, ctx: RunContext, batch_id: Column | None = None) -> list[Column]:
    """The five columns stamped on every cleaned row (``batch_id`` overrides the run's id per row)."""
    return [
        F.lit(ctx.source_system).cast("string").alias("SOURCE_SYSTEM"),
        F.lit(spec.table_name).cast("string").alias("SOURCE_TABLE_NAME"),
        (F.lit(ctx.batch_id) if batch_id is None else batch_id).cast("string").alias("BATCH_ID"),
        F.lit(ctx.clock).cast("timestamp").alias("PIPELINE_INSERTED_AT"),
        F.lit(ctx.load_date).cast("date").alias("PIPELINE_LOAD_DATE"),
    ]


def clean_columns(raw: DataFrame, spec: TableSpec, ctx: RunContext) -> list[Column]:
    """The target columns of ``spec`` over ``raw``, in spec order (no lineage)."""
    raw_names = {c.upper(): c for c in raw.columns}
    built: dict[str, Column] = {}
    out: list[Column] = []

    def resolve(name: str) -> Column:
        if name.upper() in raw_names:
            return raw[raw_names[name.upper()]]
        if name.upper() in built:
            return built[name.upper()]
        raise SpecError(f"{spec.table_name}: unknown column {name!r} in a derived expression")

    for t in spec.transforms:
        if isinstance(t, Mapped):
            if t.source_col.upper() not in raw_names:
                raise SpecError(f"{spec.table_name}: raw column {t.source_col!r} is missing")
            col = mapped_column(raw[raw_names[t.source_col.upper()]], t)
        elif isinstance(t, Derived):
            col = F.expr(t.expression) if isinstance(t.expression, str) else t.expression(resolve, ctx)
        else:
            raise SpecError(f"unknown transform {t!r}")
        built[t.target_col.upper()] = col
        out.append(col.alias(t.target_col))
    return out


def clean(raw: DataFrame, spec: TableSpec, ctx: RunContext, lineage: bool = True,
          batch_id: Column | None = None) -> DataFrame:
    """Apply ``spec``'s transforms to ``raw`` and stamp lineage; one output row per raw row."""
    cols = clean_columns(raw, spec, ctx)
    if lineage:
        cols += lineage_columns(spec, ctx, batch_id)
    return raw.select(*cols)


def target_type_of(spec: TableSpec, column: str):
    """Spark type a mapped target column gets from its cast, or None when uncast."""
    for t in spec.transforms:
        if isinstance(t, Mapped) and t.target_col.upper() == column.upper() and t.cast:
            return parse_cast(t.cast).spark_type
    return None
