"""Nearest vectors by a forest of random-projection trees with one priority queue per query.

The trees are fitted on a bounded draw of vectors, and then every vector is filed under one leaf
per tree. A query puts all trees into one queue, ordered by how far it lies on the wrong side of
the splits passed, and visits leaves in that order until it has met its share of the index.
Every vector in a visited leaf is compared exactly. Leaves and queries meet in blocks of
bounded size, so neither a large leaf nor a popular one has to fit into one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import ship_library, written


@dataclass(frozen=True)
class Index:
    """Size of the forest and how much of it a query visits."""

    trees: int = 4
    leaf_vectors: int = 800
    fitted_on: int = 10_000
    visited_share: float = 0.4
    block: int = 20_000
    seed: int = 11


class Forest:
    """Complete binary trees whose nodes split at the median of a random projection.

    Vectors get one more coordinate that makes all equally long, so that the largest inner
    product is the smallest distance whatever the lengths were.
    """

    def __init__(self, sample: np.ndarray, longest: float, n: int, how: Index):
        self.longest, self.trees = longest, how.trees
        self.depth = int(np.clip(np.ceil(np.log2(max(1, n / how.leaf_vectors))), 0, np.log2(max(1, len(sample) / 16))))
        nodes, draw = 2**self.depth - 1, np.random.default_rng(how.seed)
        self.normals = draw.standard_normal((how.trees, nodes, sample.shape[1] + 1))
        self.medians = np.zeros((how.trees, nodes))
        full = self.padded(sample)
        for t in range(how.trees):
            at = np.zeros(len(full), np.int64)
            for node in range(nodes):
                inside = np.flatnonzero(at == node)
                side = full[inside] @ self.normals[t, node]
                self.medians[t, node] = np.median(side) if len(side) else 0.0
                at[inside] = 2 * node + 1 + (side > self.medians[t, node])

    def padded(self, x: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (x * x).sum(1), 0)
        return np.hstack([x, np.sqrt(rest)[:, None]])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        full, out = self.padded(x), np.zeros((len(x), self.trees), np.int64)
        for t in range(self.trees):
            at = out[:, t]
            for _ in range(self.depth):
                at[:] = 2 * at + 1 + ((full * self.normals[t, at]).sum(1) > self.medians[t, at])
        return out - (2**self.depth - 1)

    def visit(self, query: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
        """Leaves (tree, leaf) of all trees in the order of the queue, until they hold ``wanted`` vectors."""
        x = np.append(query * (self.longest / np.sqrt(query @ query)), 0.0)
        side = self.normals @ x - self.medians
        queue, inner, out, met = [(0.0, t, 0) for t in range(self.trees)], 2**self.depth - 1, [], 0
        while queue and met < wanted:
            off, t, node = heapq.heappop(queue)
            while node < inner:
                margin = side[t, node]
                right = margin > 0
                heapq.heappush(queue, (off + margin * margin, t, 2 * node + 2 - right))
                node = 2 * node + 1 + right
            out.append((t, node - inner))
            met += sizes[t, node - inner]
        return out


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.empty((0, 0))


def nearest(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20, how: Index = Index(),
            vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest found for every query row.

    Nearness is the inner product in double precision, ties go to the smaller id, and a query never
    finds its own id. Vectors that are null, empty, zero or hold a null or non-finite component take
    no part, nor do rows with a null id. Vectors only meet others of their length. Repeated rows count once.
    """
    ship_library(spark)
    value = F.col(vector).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.col(key).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.transform(value, lambda x: x + 0.0).alias("v"))
    rows = written(spark, rows.withColumn("same", F.struct(F.xxhash64("v"), F.hash("v"))), "vectors")
    # Of equal vectors only the smallest ids can be among the nearest: k, and one more where a query is one of them.
    order = Window.partitionBy("same").orderBy("id")
    ids = rows.select("same", "id", "v").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    distinct = written(spark, ids.groupBy("same").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.first("v").alias("v")), "distinct-vectors")
    found = [_search(spark, distinct.where(F.size("v") == n), rows.where(F.col("asks") & (F.size("v") == n)), k, how)
             for n, in sorted(distinct.select(F.size("v")).distinct().collect())]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    out = found[0]
    for other in found[1:]:
        out = out.unionAll(other)
    return out


def _search(spark: SparkSession, index: DataFrame, queries: DataFrame, k: int, how: Index) -> DataFrame:
    n, longest = index.agg(F.count("*"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    sample = np.array([r[0] for r in index.orderBy("same").limit(how.fitted_on).select("v").collect()], np.float64)
    forest = Forest(sample, longest, n, how)
    width = 2**forest.depth
    shared = spark.sparkContext.broadcast((forest, sample, forest.leaves(sample) + width * np.arange(how.trees)))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(leaves=list(shared.value[0].leaves(_matrix(b["v"]))))
    filed = index.select("ids", "v").mapInPandas(file, "ids array<long>, v array<double>, leaves array<long>")
    filed = written(spark, filed.select("ids", "v", F.posexplode("leaves").alias("tree", "leaf")), "leaves")
    sizes = np.zeros((how.trees, width), np.int64)
    for tree, leaf, m in filed.groupBy("tree", "leaf").count().collect():
        sizes[tree, leaf] = m
    # A vector is met once per tree at most, so every query meets k others even if its share holds fewer.
    wanted = max(how.visited_share * n, k + 1) * how.trees

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready, known, lies = shared.value
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.iloc[at:at + 500]
                x = _matrix(part["v"])
                visits = [[t * width + leaf for t, leaf in ready.visit(v, sizes, wanted)] for v in x]
                # Of the sample only what lies in a visited leaf counts: the query is sure to find these, so k others at
                # least this near are reported, and farther ones need not be.
                near = x @ known.T
                for row, leaves in zip(near, visits):
                    row[~np.isin(np.arange(how.trees * width), leaves)[lies].any(1)] = -np.inf
                floor = np.partition(near, -(k + 1), 1)[:, -(k + 1)] if len(known) > k else np.full(len(x), -np.inf)
                yield pd.DataFrame({"query_id": part["id"], "q": part["v"], "visits": visits,
                                    "floor": np.where(np.isfinite(floor), floor - 1e-9 * np.abs(floor), -np.inf)})
    asked = written(spark, queries.select("id", "v").distinct().mapInPandas(
        ask, "query_id long, q array<double>, visits array<long>, floor double"), "queries")

    most = asked.select(F.explode("visits").alias("at")).groupBy("at").count().agg(F.max("count")).first()[0] or 0
    row_blocks, query_blocks = -(-int(sizes.max()) // how.block), max(1, -(-most // how.block))
    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    at = (F.col("tree") * width + F.col("leaf")).alias("at")
    left = filed.select(at, F.pmod(F.xxhash64("ids"), F.lit(row_blocks)).cast("int").alias("i"), every(query_blocks).alias("j"), "ids", "v")
    right = asked.select(F.explode("visits").alias("at"), "query_id", "q", "floor").select(
        "at", every(row_blocks).alias("i"), F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("j"), "query_id", "q", "floor")

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asking):
            x, q = _matrix(rows["v"]), _matrix(asking["q"])
            names, ids, floor = asking["query_id"].to_numpy(), rows["ids"].to_numpy(), asking["floor"].to_numpy()
            for s in range(0, len(q), 256):
                score = q[s:s + 256] @ x.T
                least = floor[s:s + 256]
                if len(x) > k + 1:
                    least = np.maximum(least, np.partition(score, -(k + 1), 1)[:, -(k + 1)])
                a, b = np.nonzero(score >= least[:, None])
                out.append(pd.DataFrame({"query_id": names[s + a], "ids": ids[b], "score": score[a, b]}))
        out = [x for x in out if len(x)]
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "ids": pd.Series(dtype=object), "score": []})
    hits = left.groupBy("at", "i", "j").cogroup(right.groupBy("at", "i", "j")).applyInPandas(
        compare, "query_id long, ids array<long>, score double")
    near = (hits.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id <> vec_id")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
