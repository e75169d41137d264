"""Purging rows whose retention period is over, for good.

The keys to purge are recorded first. Tables that refer to them are rewritten next, and the table that holds them last, so a purge that was
stopped part way finds the same keys due when it runs again. Loads leave recorded keys out from then on.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.layout import clustered
from tidemark.plans.load import Warehouse
from tidemark.spec import Referential, RunContext, TableSpec


def _references(spec: TableSpec, table_name: str) -> list[str]:
    return [c.column for c in spec.checks if isinstance(c, Referential) and c.ref_table == table_name]


def purge(wh: Warehouse, spec: TableSpec, due: DataFrame, referring: Sequence[TableSpec], ctx: RunContext) -> DataFrame:
    """Delete the rows of ``spec`` whose key is in ``due`` (one column) and clear references to them in the ``referring`` tables.

    Returns the record of this purge: PURGED_KEY, ROWS_REMOVED, REFERENCES_CLEARED and BATCH_ID, one row per key. Older versions of the
    rewritten tables, which still hold the rows, are pruned as far as this process made them; run it while nothing else writes them.
    """
    name = spec.table_name
    due = due.select(F.col(due.columns[0]).cast("string").alias("PURGED_KEY")).distinct()
    counts = [wh.cleaned.read(name).select(F.col(spec.target_columns[0]).cast("string").alias("PURGED_KEY"), F.lit(1).alias("own"), F.lit(0).alias("other"))]
    for other in referring:
        counts += [wh.cleaned.read(other.table_name).select(F.col(c).cast("string").alias("PURGED_KEY"), F.lit(0).alias("own"), F.lit(1).alias("other"))
                   for c in _references(other, name)]
    # Rows are counted by key before the join, so a key that very many rows share stays one row.
    known = functools.reduce(DataFrame.unionAll, counts).groupBy("PURGED_KEY").agg(
        F.sum("own").alias("ROWS_REMOVED"), F.sum("other").alias("REFERENCES_CLEARED"))
    found = known.where("ROWS_REMOVED > 0").join(due, "PURGED_KEY", "left_semi").withColumn("BATCH_ID", F.lit(ctx.batch_id))
    if wh.purged.record(name, found, "purge"):
        for table in (*referring, spec):
            rows = wh.purged.leave_out(wh.cleaned.read(table.table_name), table)
            wh.cleaned.replace(table.table_name, clustered(rows, table.cluster_by), "purge")
            wh.cleaned.prune(table.table_name)
    return wh.purged.read(name).where(F.col("BATCH_ID") == ctx.batch_id)
