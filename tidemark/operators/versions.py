"""Current versions of appended records.

Incremental loads never update a row: a changed record arrives as a new version
with a later watermark, so a cleaned table holds a record's whole history.
Consumers that want the record as it stands now take, per key, the versions
with the greatest watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_versions(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Per ``key``, the distinct rows with the greatest non-NULL ``order_col``.

    Exact copies collapse to one row; different versions at the same instant all
    stay. A key whose rows all lack ``order_col`` keeps those rows. The newest
    instant per key comes from an aggregate (partial aggregation absorbs hot
    keys), and rows are matched to it by (key, instant) instead of a window over
    each key's history.
    """
    newest = df.groupBy(key).agg(F.max(order_col).alias("_newest"))
    newest = newest.withColumnRenamed(key, "_key")
    joined = df.join(newest, df[key].eqNullSafe(newest["_key"]))
    keep = F.col("_newest").isNull() | (df[order_col] == F.col("_newest"))
    # Old versions are gone before whole rows are shuffled to drop copies.
    return joined.where(keep).select(*[df[c] for c in df.columns]).distinct()
