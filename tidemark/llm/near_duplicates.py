"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents with equal shingle sets are one class. Classes that share a band of their MinHash
signature are candidates. Their signatures are compared batch by batch, and a pair is pruned
once the posterior probability that it is similar enough falls below a chosen miss probability.
Survivors are verified on their full shingle sets.

A bucket's members are first compared with its smallest one, which settles most groups of copies
with one comparison each. Only members of buckets that still hold several components are compared
with each other, in blocks, so a huge group neither meets in one task nor leaves as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.text import ship_library, worker_cache, written
from tidemark.llm.url_filter import bloom_blocks, may_be_listed

CACHED_WORDS = 300_000
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how candidates are found."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 5
    batch: int = 20
    miss_probability: float = 1e-6
    block: int = 500

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, A-Z lower-cased.

    A text with fewer words than a shingle has its whole word sequence as one; one without words has none.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    known: dict[bytes, int] = worker_cache("word hashes")
    if len(known) > CACHED_WORDS:
        known.clear()
    for w in tokens:
        if w not in known:
            known[w] = xxhash.xxh3_64_intdigest(w)
    h = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    k = min(size, len(h))
    out = np.full(len(h) - k + 1, k, np.uint64)
    for j in range(k):
        out = _mixed(out * MIX + h[j:len(h) - k + 1 + j])
    return np.unique(out)


@lru_cache(maxsize=4)
def _functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20)
    return draw.integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(0, 2**63, n, np.uint64)


def signatures(sets: list[np.ndarray], n: int) -> np.ndarray:
    """One row of ``n`` 32-bit minima per non-empty set."""
    a, b = _functions(n)
    out = np.empty((len(sets), n), np.uint32)
    at = 0
    while at < len(sets):
        upto, total = at, 0
        while upto < len(sets) and (not total or total + len(sets[upto]) <= 30_000):
            total += len(sets[upto])
            upto += 1
        joined = np.concatenate(sets[at:upto])
        starts = np.cumsum([0, *map(len, sets[at:upto - 1])])
        for k in range(n):
            out[at:upto, k] = np.minimum.reduceat((joined * a[k] + b[k]) >> np.uint64(32), starts)
        at = upto
    return out


def least_matches(rule: Similarity) -> list[tuple[int, int]]:
    """After so many hashes, the fewest matches with which a pair stays in.

    With a uniform prior, the posterior of the similarity after m matches in n is Beta(m+1, n-m+1);
    its mass above the threshold equals a binomial sum.
    """
    t, out = rule.percent / 100, []
    for n in range(rule.batch, rule.hashes + 1, rule.batch):
        below, m = 0.0, 0
        while m < n:
            # P(similarity >= t) after m matches is P(Binomial(n + 1, t) <= m).
            below += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if below >= rule.miss_probability:
                break
            m += 1
        out.append((n, m))
    return out


def stay(a: np.ndarray, b: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """Indices of the signature pairs (rows of a and b) that no batch prunes."""
    left, same, done = np.arange(len(a)), np.zeros(len(a), np.int32), 0
    for n, least in steps:
        same = same + (a[left, done:n] == b[left, done:n]).sum(1)
        ok = same >= least
        left, same, done = left[ok], same[ok], n
    return left


def _table(column: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, column)), np.uint32).reshape(len(column), width)


def similar(x: np.ndarray, y: np.ndarray, rule: Similarity) -> bool:
    """Whether two full shingle sets reach the similarity."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= rule.percent * (len(x) + len(y) - common)


def common_shingles(sets: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many shingles the sets numbered ``x`` and ``y`` share, pair by pair.

    For many pairs among few sets, products of membership matrices count them all at once.
    """
    if not len(x):
        return np.empty(0, np.int64)
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(n > 1) - 1
    columns = int(shared[-1]) + 1
    if len(x) * 100_000 < columns * len(sets) ** 2:
        return np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(x, y)])
    owner, keep = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), n[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, columns, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        member = np.zeros((len(sets), 4096), np.float32)
        member[owner[part], column[part] - start] = 1
        total += member @ member.T
    return total[x, y].astype(np.int64)


def _describe(docs: DataFrame, rule: Similarity) -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (equal for equal sets) and the ``signature`` of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                sets = [shingle_set(t, rule.shingle_words) for t in part["text"]]
                full = [k for k, s in enumerate(sets) if len(s)]
                made: list[bytes | None] = [None] * len(sets)
                for k, row in zip(full, signatures([sets[k] for k in full], rule.hashes)):
                    made[k] = row.tobytes()
                yield pd.DataFrame({
                    "id": part["id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                    "same": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], "signature": made})
    return docs.mapInPandas(run, "id long, n_shingles long, same binary, signature binary")


def _prune(pairs: DataFrame, nodes: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures stay similar enough batch after batch."""
    steps = least_matches(rule)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            yield p[["a", "b"]].iloc[stay(_table(p["x"], rule.hashes), _table(p["y"], rule.hashes), steps)] if len(p) else p[["a", "b"]]
    return (pairs.join(nodes.select(F.col("id").alias("b"), F.col("signature").alias("y")), "b")
            .join(nodes.select(F.col("id").alias("a"), F.col("signature").alias("x")), "a")
            .mapInPandas(run, "a long, b long"))


def _texts(spark: SparkSession, docs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Texts of the documents in shared buckets; a Bloom filter keeps most others out of the shuffle."""
    needed = written(spark, buckets.select("id").distinct(), "candidates")
    blocks = bloom_blocks(needed, "id")
    return written(spark, docs.where(may_be_listed(F.col("id"), blocks)).join(needed, "id", "left_semi"), "candidate-texts")


def _verify(spark: SparkSession, pairs: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: tuple[int | None, np.ndarray] = (None, np.empty(0))
        for p in batches:
            keep = []
            for a, x, y in zip(p["a"], p["x"], p["y"]):
                if last[0] != a:
                    last = a, shingle_set(x, rule.shingle_words)
                keep.append(similar(last[1], shingle_set(y, rule.shingle_words), rule))
            yield p.loc[keep, ["a", "b"]]

    return written(spark, pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b")
                   .join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
                   .mapInPandas(run, "a long, b long"), "verified-links")


def _open_links(buckets: DataFrame, nodes: DataFrame, texts: DataFrame, groups: DataFrame, rule: Similarity) -> DataFrame:
    """Links between components that meet in a bucket apart from its smallest member.

    Pairs are pruned and verified where their blocks meet, so only links leave the task.
    """
    steps = least_matches(rule)
    rest = buckets.where("id <> pivot").join(groups, F.col("id") == F.col("node"), "left").select(
        "bucket", "band", "id", F.coalesce("component", "id").alias("component"))
    mixed = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    # Each block of a bucket meets every other block once, each pair of blocks in a task group of its own.
    dealt = (rest.join(mixed.where("low <> high"), "bucket")
             .withColumn("blocks", F.ceil(F.col("n") / rule.block).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "band", "id", "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .join(nodes.select("id", "signature", "n_shingles"), "id").join(texts, "id"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        i, j, band = rows["i"].iloc[0], rows["j"].iloc[0], rows["band"].iloc[0]
        rows = rows.sort_values("id")
        side, ids, component = rows["block"].to_numpy(), rows["id"].to_numpy(), rows["component"].to_numpy().copy()
        size, texts_, s = rows["n_shingles"].to_numpy(), rows["text"].tolist(), _table(rows["signature"], rule.hashes)
        left, right = [], []
        for k in np.flatnonzero(side == i):
            near = 100 * np.minimum(size, size[k]) >= rule.percent * np.maximum(size, size[k])
            others = np.flatnonzero((side == j) & (component != component[k]) & near & ((ids > ids[k]) if i == j else True))
            if len(others):
                others = others[stay(np.broadcast_to(s[k], (len(others), rule.hashes)), s[others], steps)]
                # A pair that shares several bands is verified in the first of them.
                before = (s[others, :band * rule.rows] == s[k, :band * rule.rows]).reshape(len(others), band, rule.rows)
                others = others[~before.all(2).any(1)]
                left.append(np.full(len(others), k))
                right.append(others)
        x, y = (np.concatenate([np.empty(0, np.int64), *side_]) for side_ in (left, right))
        used, at = np.unique(np.concatenate([x, y]), return_inverse=True)
        common = common_shingles([shingle_set(texts_[k], rule.shingle_words) for k in used], at[:len(x)], at[len(x):])
        found = []
        for k in np.flatnonzero(100 * common >= rule.percent * (size[x] + size[y] - common)):
            if component[x[k]] != component[y[k]]:
                found.append((ids[x[k]], ids[y[k]]))
                component[component == component[y[k]]] = component[x[k]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return dealt.groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def find_near_duplicates(spark: SparkSession, docs: DataFrame, rule: Similarity = Similarity(),
                         text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (the smallest id reachable over links) for every row of ``docs``.

    Texts without words have no shingles and link with nothing; nor do rows with a null id. Rows
    that share an id count as one document. An empty table gives an empty one.
    """
    ship_library(spark)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = written(spark, _describe(docs, rule), "signatures")
    nodes = written(spark, described.where("n_shingles > 0 and id is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")), "shingle-classes")

    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", 4 * rule.rows * k + 1, 4 * rule.rows)) for k in range(rule.bands)])
    banded = nodes.select("id", F.posexplode(bands).alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot <> last")
    buckets = written(spark, banded.join(shared.select("bucket", "pivot"), "bucket"), "buckets")
    texts = _texts(spark, docs, buckets)

    pairs = buckets.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = _verify(spark, _prune(pairs, nodes, rule), texts, rule)
    groups = written(spark, components(spark, links), "groups")
    more = written(spark, _open_links(buckets, nodes, texts, groups, rule), "open-links")
    if not more.isEmpty():
        groups = written(spark, components(spark, links.unionAll(more)), "groups")

    named = nodes.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("same").alias("class"), F.coalesce("component", "id").alias("component_id"))
    return described.join(named, F.col("same") == F.col("class"), "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one(spark: SparkSession, docs: DataFrame, rule: Similarity = Similarity(), text: str = "text",
             key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    found = written(spark, find_near_duplicates(spark, docs, rule, text, key), "near-duplicates")
    dropped = found.where("id <> component_id").select(F.col("id").alias(key)).distinct()
    repeated = found.where("id = component_id").groupBy(F.col("id").alias(key)).count().where("count > 1").select(key)
    # Only rows that may be among the dropped ones are shuffled; all others stay where they are.
    suspect = may_be_listed(F.col(key).cast("long"), bloom_blocks(dropped, key))
    left = docs.where(~suspect).unionByName(docs.where(suspect).join(dropped, key, "left_anti"))
    if repeated.isEmpty():
        return left.select(docs.columns)
    again = left.join(repeated, key, "left_semi").dropDuplicates([key])
    return left.join(repeated, key, "left_anti").unionByName(again).select(docs.columns)
