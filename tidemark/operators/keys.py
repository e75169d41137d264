"""Row-level views behind the key checks: which keys repeat, which rows are orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.checks import orphan_key_counts


def semi_join_keys(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys`` (NULL matches NULL).

    Adaptive execution picks the join from the real sizes and splits skewed partitions.
    """
    keys = keys.select(F.col(key).alias("_k"))
    return df.join(keys, df[key].eqNullSafe(keys["_k"]), how)


def duplicate_key_groups(df: DataFrame, key: str) -> DataFrame:
    """Each ``key`` value in more than one row: ROW_COUNT and DISTINCT_VERSIONS (distinct whole rows).

    Repeated ids are found from the key column alone; only rows of those ids are
    then grouped by the whole row, so full rows are shuffled only for the repeats.
    """
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select(key))
    candidates = semi_join_keys(df, repeated, key)
    versions = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(key)
            .agg(F.sum("_copies").cast("bigint").alias("ROW_COUNT"),
                 F.count(F.lit(1)).cast("bigint").alias("DISTINCT_VERSIONS")))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent_column`` value (copies kept).

    The orphan keys are found on distinct keys first, then the child rows are
    semi-joined to that (usually small) key set.
    """
    orphans = orphan_key_counts(child, column, parent, parent_column).select(F.col("_key").alias(column))
    return semi_join_keys(child, orphans, column)
