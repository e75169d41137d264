"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import written


def _least(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among its neighbours and itself."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links`` (long ``a``, ``b``).

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    of them, until only stars are left; long chains shrink by a constant factor a round. Nodes
    are never gathered: minima are partial sums, and a join hands them back. Rounds are
    written to the shared folder, so a lost executor doesn't repeat earlier ones.
    """
    edges = written(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u <> v").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.join(_least(large), "u")
        edges = written(spark, small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .unionAll(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
