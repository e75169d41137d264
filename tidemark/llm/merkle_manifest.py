"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf of its group's hash tree, and the roots of the groups are the leaves of one more tree. A node's
children are up to ``FAMILY`` consecutive nodes. Their places are known, so fixed offsets reach all siblings: lag and
lead columns, masked by a node's slot and its family's length, supply them, and each family's first child hashes the parent.

A group may hold any share of the rows. Rows are numbered by sorted ranges, and windows span whole families of bounded number,
so no group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import written

#: Children of a node.
FAMILY = 16
#: Consecutive nodes that a window spans: whole families, few enough for one task.
SPAN = FAMILY * 256
STEP = "struct<before:string,after:string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in hex: ``-`` for null, else the length in bytes, a colon and the value."""
    said = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in said]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings in its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))


def siblings_of(proof: Column) -> Column:
    """All digests in a proof, level by level and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def numbered(spark: SparkSession, rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` (from 0, by ``order``, nulls first) and the tree's ``size``."""
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    # Ids rise by one within each sorted range, so a row's distance to its tree's first row there is known.
    ranged = written(spark, rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("at", 33).alias("part")
    stretches = ranged.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = written(spark, stretches.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")), "stretches")
    return ranged.withColumn("part", part).join(stretches, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def with_siblings(nodes: DataFrame, *within: str) -> DataFrame:
    """``nodes`` with ``step``: the digests before and after each in its family; null for a tree's only node.

    The columns ``within`` name stretches of consecutive nodes that hold whole families.
    """
    order = Window.partitionBy(*within).orderBy("place")
    slot = F.col("place") % FAMILY
    length = F.least(F.lit(FAMILY), F.col("size") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(order)) for k in range(FAMILY - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(order)) for k in range(1, FAMILY)]
    step = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
    return nodes.withColumn("step", F.when(F.col("size") > 1, step))


def parents(nodes: DataFrame) -> DataFrame:
    """The next level: every family's first child hashes all of them. A tree's only node stays as it is."""
    firsts = nodes.where(F.col("place") % FAMILY == 0)
    digest = F.when(F.col("step").isNull(), F.col("digest")).otherwise(F.sha2(F.concat("digest", "step.after"), 256))
    return firsts.select("tree", F.floor(F.col("place") / FAMILY).alias("place"), F.ceil(F.col("size") / FAMILY).alias("size"), digest.alias("digest"))


def grow(spark: SparkSession, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roots (``tree``, ``root``), and per family of leaves the ``steps`` from their parent to the root.

    ``leaves`` have ``tree``, ``place``, ``size`` and ``digest``.
    """
    most = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels = leaves.select("tree", "place", "size", "digest"), []
    while most > 1 or not levels:
        nodes = nodes.withColumn("stretch", F.floor(F.col("place") / SPAN))
        nodes = written(spark, parents(with_siblings(nodes, "tree", "stretch")), "tree-level")
        levels.append(nodes)
        most = -(-most // FAMILY)
    roots = nodes.select("tree", F.col("digest").alias("root"))
    steps = nodes.select("tree", "place", F.array().cast(f"array<{STEP}>").alias("steps"))
    for level in reversed(levels[:-1]):
        family = F.floor(F.col("place") / FAMILY).alias("family")
        own = with_siblings(level.select("tree", "place", "size", "digest", family), "tree", "family")
        above = steps.select("tree", F.col("place").alias("family"), "steps")
        steps = own.join(above, ["tree", "family"]).select(
            "tree", "place", F.concat(F.array_compact(F.array("step")), "steps").alias("steps"))
    return roots, steps.withColumnRenamed("place", "family")


def dataset_manifest(spark: SparkSession, rows: DataFrame, fields: Sequence[str], group: str = "source", key: str = "doc_id",
                     carry: Mapping[str, Column] | None = None) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row, and the columns that ``carry`` defines.

    A leaf is the digest of ``fields``. Leaves of a ``group`` ascend by ``key``; groups ascend by their value in UTF-8, null first.
    ``fold(leaf, proof)`` gives ``root`` for an unchanged row. Rows with a null key come first, rows with the same key are ordered by
    their leaf, and equal rows share theirs but not their proof. An empty table gives an empty manifest.
    """
    carry = dict(carry or {})
    # Trees are named by a text that is never null and sorts as the groups do.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    hashed = rows.select(tree, F.col(key).alias("key"), row_digest(*map(F.col, fields)).alias("digest"), *[c.alias(f"carry_{n}") for n, c in carry.items()])
    leaves = written(spark, numbered(spark, written(spark, hashed, "leaves"), ["key", "digest"]), "numbered-leaves")
    subroots, steps = grow(spark, leaves)
    tops = numbered(spark, subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("root").alias("digest")), ["member"])
    tops = written(spark, tops, "subroots")
    top, above = grow(spark, tops)
    found = top.first()
    family = F.floor(F.col("place") / FAMILY).alias("family")
    tops = with_siblings(tops.withColumn("family", family), "tree", "family").join(above, ["tree", "family"]).select(
        F.col("member").alias("tree"), F.col("digest").alias("subroot"), F.concat(F.array_compact(F.array("step")), "steps").alias("top_steps"))
    steps = written(spark, steps.join(written(spark, tops, "top-steps"), "tree").select(
        "tree", "family", "subroot", F.concat("steps", "top_steps").alias("steps")), "proof-steps")
    own = with_siblings(leaves.withColumn("family", family), "tree", "family")
    return own.join(steps, ["tree", "family"]).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(found["root"] if found else None).cast("string").alias("root"),
        F.concat(F.array_compact(F.array("step")), "steps").alias("proof"), *[F.col(f"carry_{n}").alias(n) for n in carry])
