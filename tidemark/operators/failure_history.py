"""Which load brought which quality failures, from one pass over a table that many loads have appended to.

Checking the whole table after every load costs its size times the number of loads. Rows carry the batch that loaded them, so each
failure can be dated instead: a failing row by its own load, and a repeated key by the load that brought its second row. Failure
counts after a load are then running sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.checks import CheckResult, _parent_or_empty, failure_condition, is_row_level, plan_results
from tidemark.operators.keys import orphan_rows
from tidemark.spec import TableSpec, Unique


def _keys_repeated_since(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``_load`` for every key that occurs more than once: the load after which it did."""
    per_load = df.groupBy(*columns, "_load").agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(*columns).orderBy("_load").rowsBetween(Window.unboundedPreceding, 0))
    return per_load.withColumn("_so_far", so_far).where((F.col("_so_far") > 1) & (F.col("_so_far") - F.col("_n") < 2)).select("_load")


def failure_history(spec: TableSpec, table: Callable[[str], DataFrame], batches: Sequence[str]) -> DataFrame:
    """``BATCH_ID``, ``ordinal``, ``check_type``, ``detail``, ``fail_count`` and ``NEW_FAILURES`` per load and check result.

    ``batches`` are the ids of all loads of the table in their order, also of those that appended nothing. ``fail_count`` is what a
    check of the whole table right after that load would have counted, with the referenced tables as they are now.
    """
    df = table(spec.table_name)
    spark, results = df.sparkSession, plan_results([(spec.table_name, c) for c in spec.checks])
    loads = spark.createDataFrame(list(enumerate(batches)), "_load int, BATCH_ID string")
    rows = df.join(F.broadcast(loads), "BATCH_ID")

    def dated(result: CheckResult) -> DataFrame:
        if isinstance(result.check, Unique):
            return _keys_repeated_since(rows, result.check.columns)
        return orphan_rows(rows.select("_load", result.column), result.column, _parent_or_empty(table, result.check, df),
                           result.check.ref_column).select("_load")

    by_row = [F.when(failure_condition(r), F.lit(r.ordinal)) for r in results if is_row_level(r.check)]
    failures = rows.select("_load", F.explode(F.array_compact(F.array(*by_row, F.lit(None).cast("int")))).alias("ordinal"))
    for r in results:
        if not is_row_level(r.check):
            failures = failures.unionAll(dated(r).select("_load", F.lit(r.ordinal)))
    new = failures.groupBy("_load", "ordinal").agg(F.count(F.lit(1)).alias("_new"))
    # From here on there is one row per load and result.
    named = spark.createDataFrame([(k, b, r.ordinal, r.check.check_type, r.detail) for k, b in enumerate(batches) for r in results],
                                  "_load int, BATCH_ID string, ordinal int, check_type string, detail string")
    all_new = F.coalesce("_new", F.lit(0))
    total = F.sum(all_new).over(Window.partitionBy("ordinal").orderBy("_load").rowsBetween(Window.unboundedPreceding, 0))
    return named.join(new, ["_load", "ordinal"], "left").select(
        "BATCH_ID", "ordinal", "check_type", "detail", total.alias("fail_count"), all_new.alias("NEW_FAILURES"))
