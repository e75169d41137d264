"""Exact nearest vectors by bounds from segment statistics, from coarse to fine.

Vectors are cut into 1, 2, 4 ... segments, and every segment is described by its mean and deviation. The squared distance
of two segments of length n is at least n times the squared differences of their means and of their deviations.
Together with the vectors' lengths this bounds their inner product from above. A query passes
from coarse to fine levels only with the vectors that may still be among its nearest, and compares survivors exactly.

Queries and vectors meet in blocks of bounded size, and each block hands on its best few for every query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import ship_library, written


@dataclass(frozen=True)
class Blocks:
    """How many rows meet at once; results do not depend on it."""

    vectors: int = 8_000
    queries: int = 8_000
    #: Vectors compared first, longest ones, whose products tell what the others must exceed.
    first: int = 500
    #: Queries that go through the levels together.
    together: int = 32


def segment_statistics(x: np.ndarray) -> Iterator[np.ndarray]:
    """Per level the means and deviations of every row's segments, times the root of the segments' length.

    The squared distance of two rows of a level is a lower bound of the vectors' squared distance.
    """
    size, n = x.shape[1], 1
    while n <= size:
        edges = np.arange(n) * size // n
        width = np.diff(np.append(edges, size))
        mean = np.add.reduceat(x, edges, 1) / width
        spread = np.sqrt(np.maximum(np.add.reduceat(x * x, edges, 1) / width - mean**2, 0))
        yield np.hstack([mean, spread]) * np.sqrt(np.tile(width, 2))
        n *= 2


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int, how: Blocks) -> Iterator[tuple]:
    """``query_id``, ``vec_id`` and ``score`` of the ``k`` largest products of every query in this block, smaller ids first on ties."""
    norm, query_norm = (x.astype(np.float64)**2).sum(1), (q.astype(np.float64)**2).sum(1)
    order = np.argsort(-norm, kind="stable")
    ids, x, norm = ids[order], x[order], norm[order]
    # Whole numbers below 2**53 are exact in double precision, and so is every partial sum of such a product.
    exact = np.float64 if norm[0] * query_norm.max() < 2.0**104 else np.int64
    x, q = x.astype(exact), q.astype(exact)
    levels = list(zip(segment_statistics(x.astype(np.float64)), segment_statistics(q.astype(np.float64))))
    slack = 1e-9 * np.sqrt(norm[0] * query_norm.max()) + 1e-6
    first = np.unique(ids[:how.first], return_index=True)[1]
    repeated = len(np.unique(ids)) < len(ids)
    for at in range(0, len(q), how.together):
        own = slice(at, at + how.together)
        start = q[own] @ x[first].T
        start = np.where(ids[first] == query_ids[own, None], np.iinfo(np.int64).min, start)
        least = np.partition(start, -k, 1)[:, -k] if start.shape[1] >= k else np.full(len(start), -np.inf)
        alive = np.arange(len(x))
        for of_x, of_q in levels:
            # A bound on the distance from below is one on the product from above: |x - q|^2 = |x|^2 + |q|^2 - 2 xq.
            a, b = of_x[alive], of_q[own]
            distance = (a * a).sum(1) + (b * b).sum(1)[:, None] - 2 * (b @ a.T)
            product = (norm[alive] + query_norm[own, None] - distance) / 2
            alive = alive[(product + slack >= least[:, None]).any(0)]
        score = (q[own] @ x[alive].T).astype(np.int64)
        for name, row in zip(query_ids[own], score):
            others = np.flatnonzero(ids[alive] != name)
            if len(others) > k and not repeated:
                others = others[row[others] >= np.partition(row[others], -k)[-k]]
            best = others[np.lexsort((ids[alive[others]], -row[others]))]
            best = best[np.sort(np.unique(ids[alive[best]], return_index=True)[1])][:k]
            yield np.full(len(best), name), ids[alive[best]], row[best]


def exact_nearest(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                  how: Blocks = Blocks(), vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` largest inner products of every query row.

    Components become whole numbers first, the floor of ``scale`` times their value, so scores are exact. Ties go to the
    smaller id, and a query never finds its own id. Vectors that are null, empty or hold a null or non-finite component take no part, nor
    do rows with a null id. Vectors meet only others of their length. Of rows that share an id and a vector one
    counts; of those that share only the id, the one with the largest product. Vectors longer than 2**31 after scaling take no part,
    as their products may not fit into a long.
    """
    ship_library(spark)
    value = F.col(vector).cast("array<double>")
    whole = F.transform(value, lambda x: F.floor(x * scale))
    length = F.aggregate(value, F.lit(0.0), lambda a, x: a + F.floor(x * scale).cast("double") * F.floor(x * scale))
    usable = F.col(key).isNotNull() & (F.size(vector) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < 2.0**31)) & (length < 2.0**62)
    rows = written(spark, vectors.where(usable).select(
        F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), whole.alias("v")), "whole-vectors")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, -(-n // how.vectors)), max(1, -(-asking // how.queries))
    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    spread = lambda m: F.pmod(F.xxhash64("id", "v"), F.lit(m)).cast("int")
    left = rows.select("id", "v", F.size("v").alias("size"), spread(row_blocks).alias("i"), every(query_blocks).alias("j"))
    right = rows.where("asks").select("id", "v", F.size("v").alias("size"), spread(query_blocks).alias("j"), every(row_blocks).alias("i"))

    def compare(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(queries):
            matrix = lambda rows: np.stack(rows["v"].to_numpy())
            found = list(search_block(block["id"].to_numpy(), matrix(block), queries["id"].to_numpy(), matrix(queries), k, how))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))
    cell = ["size", "i", "j"]
    hits = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(compare, "query_id long, vec_id long, score long")
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
