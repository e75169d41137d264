"""Rank rows within a group without sending a whole group to one task.

``RANK() OVER (PARTITION BY g ORDER BY o DESC NULLS FIRST)`` puts every row of a
group in one task, which breaks down when one group holds a large share of the
table. The same ranks come from counting instead: a row's rank is one plus the
number of rows of its group that sort strictly before it. Here that count is
built in pieces that are each small:

1. collapse rows to distinct (g, o) pairs with their row counts (map-side
   partial aggregation absorbs repeated pairs);
2. range-partition the pairs on (g, o), which splits a large group over many
   blocks, and save them with their block number (a checkpoint, so both uses
   below see the same blocks even if a task is retried);
3. inside each (g, block), a running sum gives the rows before each pair;
4. per-block totals (one row per group and block) give each block's offset;
5. rank = offset + rows before + 1, joined back to the rows on (g, o).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_folder


def rank_desc_nulls_first(df: DataFrame, group_col: str, order_col: str, rank_col: str = "RANK") -> DataFrame:
    """``df`` plus ``rank_col``: rank within ``group_col`` by ``order_col`` descending, NULLs first.

    Ties share a rank and the next rank skips (1, 1, 3).
    """
    g, o = group_col, order_col
    shared_folder(df.sparkSession)  # the checkpoint below needs the cluster's shared folder
    pairs = df.groupBy(g, o).agg(F.count(F.lit(1)).alias("_n"))
    blocks = (pairs.repartitionByRange(F.col(g).asc_nulls_first(), F.col(o).desc_nulls_first())
              .withColumn("_blk", F.spark_partition_id())
              .checkpoint(eager=True))
    in_block = Window.partitionBy(g, "_blk").orderBy(F.col(o).desc_nulls_first())
    before = F.coalesce(F.sum("_n").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked_pairs = blocks.select(g, o, "_blk", before.alias("_before"))
    totals = blocks.groupBy(g, "_blk").agg(F.sum("_n").alias("_total"))
    offsets = totals.select(
        g, "_blk",
        F.coalesce(F.sum("_total").over(Window.partitionBy(g).orderBy("_blk")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per (group, block): at most the number of groups plus the number of blocks.
    offsets = offsets.select(F.col(g).alias("_og"), F.col("_blk").alias("_oblk"), "_offset")
    same_block = ranked_pairs[g].eqNullSafe(offsets["_og"]) & (ranked_pairs["_blk"] == offsets["_oblk"])
    ranks = (ranked_pairs.join(offsets, same_block)
             .select(F.col(g).alias("_g"), F.col(o).alias("_o"),
                     (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias(rank_col)))
    cond = (df[g].eqNullSafe(ranks["_g"])) & (df[o].eqNullSafe(ranks["_o"]))
    return df.join(ranks, cond, "inner").drop("_g", "_o")
