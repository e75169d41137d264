"""The rows behind a quality report: every cleaned row that fails a check, with the value found.

Row-level checks of a table share one scan: a row turns into one entry per check that it fails. References are checked on
distinct keys, and only rows with an unknown key are fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.checks import CheckResult, _parent_or_empty, failure_condition, is_row_level, plan_results
from tidemark.operators.keys import orphan_rows
from tidemark.spec import NotNull, Referential, TableSpec, select_tables

FAILING_ROW = "table_name string, row_key string, check_type string, detail string, severity string, found_value string"


def _entry(result: CheckResult, found):
    return F.struct(F.lit(result.check.check_type).alias("check_type"), F.lit(result.detail).alias("detail"),
                    F.lit(result.check.severity).alias("severity"), found.cast("string").alias("found_value"))


def failing_rows(specs: Sequence[TableSpec], table: Callable[[str], DataFrame], spark: SparkSession, tables=None) -> DataFrame:
    """One row per cleaned row and check result that it fails; unique checks judge groups of rows and are left out.

    ``row_key`` is the table's id, its first column. The rows per table, check and detail number that result's
    failure count; repeated rows stay repeated.
    """
    parts = []
    for spec in select_tables(specs, tables):
        df, key = table(spec.table_name), F.col(spec.target_columns[0]).cast("string").alias("row_key")
        name = F.lit(spec.table_name).alias("table_name")
        results = plan_results([(spec.table_name, c) for c in spec.checks])
        by_row = [F.when(failure_condition(r), _entry(r, F.lit(None) if isinstance(r.check, NotNull) else F.col(r.column)))
                  for r in results if is_row_level(r.check)]
        if by_row:
            parts.append(df.select(name, key, F.explode(F.array_compact(F.array(*by_row))).alias("e")).select("table_name", "row_key", "e.*"))
        for r in results:
            if isinstance(r.check, Referential):
                narrow = df.select(key, F.col(r.column))
                orphans = orphan_rows(narrow, r.column, _parent_or_empty(table, r.check, df), r.check.ref_column)
                parts.append(orphans.select(name, "row_key", _entry(r, F.col(r.column)).alias("e")).select("table_name", "row_key", "e.*"))
    out = spark.createDataFrame([], FAILING_ROW) if not parts else parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out
