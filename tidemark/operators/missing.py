"""Rows that one table holds more often than another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = 1000


def _fingerprint(columns: Sequence[str]) -> Column:
    """Two hashes of a row. They skip NULLs, so where those are is hashed too."""
    nulls = [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*columns, *nulls).alias("a"), F.hash(*nulls, *columns).alias("b"))


def surplus_rows(left: DataFrame, right: DataFrame, compare: Sequence[str]) -> DataFrame:
    """Distinct rows of ``compare`` that ``left`` holds more often than ``right``: ``row`` (all columns of left) and ``surplus``.

    Copies count and NULL equals NULL. Only fingerprints of all rows are shuffled; whole rows are compared
    where their counts differ. Partial aggregation absorbs copies, however many there are.
    """
    counted = (left.select(_fingerprint(compare).alias("f"), F.lit(1).alias("n"))
               .unionAll(right.select(_fingerprint(compare).alias("f"), F.lit(-1).alias("n")))
               .groupBy("f").agg(F.sum("n").alias("n")).where("n > 0").select("f"))

    def differing(df: DataFrame) -> DataFrame:
        return df.select(F.struct(*df.columns).alias("row"), _fingerprint(compare).alias("f")).join(counted, "f", "left_semi")
    mine, theirs = differing(left), differing(right)
    keys = [F.col("row")[c].alias(f"_{k}") for k, c in enumerate(compare)]
    both = mine.select(*keys, "row", F.lit(1).alias("n")).unionAll(
        theirs.select(*keys, F.lit(None).cast(mine.schema["row"].dataType).alias("row"), F.lit(-1).alias("n")))
    return (both.groupBy(*[f"_{k}" for k in range(len(compare))])
            .agg(F.sum("n").cast("bigint").alias("surplus"), F.first("row", ignorenulls=True).alias("row"))
            .where("surplus > 0").select("row", "surplus"))


def missing_rows(source: DataFrame, target: DataFrame, compare: Sequence[str]) -> DataFrame:
    """The rows of ``source`` that ``target`` lacks, as often as it lacks them."""
    # Repeated in two steps, so that no single array holds very many copies.
    left = F.col("surplus") - F.col("block") * COPIES
    blocks = surplus_rows(source, target, compare).select("row", "surplus", F.explode(F.expr(f"sequence(0, (surplus - 1) div {COPIES})")).alias("block"))
    return blocks.select(F.explode(F.array_repeat("row", F.least(left, F.lit(COPIES)).cast("int"))).alias("row")).select("row.*")
