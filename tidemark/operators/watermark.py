"""High-water marks: the latest watermark in a target and the raw rows past it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Mark of a target with no watermark value at all.
WATERMARK_FLOOR = "1900-01-01 00:00:00"


def high_water_mark(target: DataFrame, column: str) -> DataFrame:
    """One row: the greatest non-NULL ``column`` value, or the 1900 floor, as timestamp_ntz.

    Column pruning makes this a one-column scan of the target.
    """
    return target.agg(F.coalesce(F.max(F.col(column)).cast("timestamp_ntz"),
                                 F.lit(WATERMARK_FLOOR).cast("timestamp_ntz")).alias("HIGH_WATER_MARK"))


def high_water_mark_value(target: DataFrame, column: str) -> str:
    """The mark as full-precision text (microseconds kept), ready to become a literal."""
    value = target.agg(F.max(F.col(column)).cast("string").alias("m")).first()["m"]
    return value if value is not None else WATERMARK_FLOOR


def watermark_filter(raw: DataFrame, column: str, mark: str) -> DataFrame:
    """Raw rows whose ``column`` is strictly after ``mark``; NULL watermarks never pass.

    The mark is a literal of the raw column's type, so the filter reaches the
    Parquet scan as a pushed predicate.
    """
    raw_type = raw.schema[column].dataType
    return raw.where(F.col(column) > F.lit(mark).cast(raw_type))
