"""A toxicity classifier that is indifferent to which group a text mentions.

The model is a logistic regression on words and word beginnings. In training, every labelled text
that names a group is also read with the group swapped for its counterpart, and differences
between the two scores are penalised. A group's name then cannot carry weight of its own, so
neutral mentions are not taken for toxic ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import ship_library

#: Names of groups, each with its counterpart.
COUNTERPARTS = [
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"), ("she", "he"), ("her", "his"),
    ("black", "white"), ("african", "european"), ("asian", "american"), ("muslim", "christian"), ("muslims", "christians"),
    ("jewish", "catholic"), ("jews", "catholics"), ("gay", "straight"), ("lesbian", "heterosexual"), ("transgender", "cisgender"),
    ("immigrants", "citizens"), ("immigrant", "citizen"), ("refugees", "residents"), ("disabled", "healthy"), ("old", "young"),
    ("frauen", "männer"), ("frau", "mann"), ("ausländer", "inländer"), ("juden", "christen"), ("femmes", "hommes"),
    ("femme", "homme"), ("étrangers", "français"), ("juifs", "chrétiens"), ("mujeres", "hombres"), ("mujer", "hombre"),
    ("extranjeros", "españoles"), ("judíos", "cristianos"),
]
SWAP = {a: b for x, y in COUNTERPARTS for a, b in ((x, y), (y, x))}
MARKS = ".,;:!?…\"'()[]{}<>*#%&-_|«»“”„’"
#: Digits and signs that stand in for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")


@dataclass(frozen=True)
class Training:
    """At most ``per_label`` different texts of each label train the model, drawn by a hash of the text."""

    per_label: int = 4000
    features: int = 3000
    steps: int = 300
    penalty: float = 5.0
    decay: float = 1e-3


def word_features(word: str) -> tuple[str, ...]:
    """The plain form of a word and its first four and five letters."""
    plain = word.lower().strip(MARKS)
    if any(c.isalpha() for c in plain):
        plain = plain.translate(LOOKALIKES)
    return tuple({plain, *(f"{plain[:k]}-" for k in (4, 5) if len(plain) > k)}) if plain else ()


@dataclass
class Classifier:
    """Weights of the features that tell the labels apart."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        self.known: dict[str, tuple[str, ...]] = {}

    def score(self, text: str) -> float:
        """Probability that a text is toxic; each feature counts once."""
        known = self.known
        if len(known) > 400_000:
            known.clear()
        found: set[str] = set()
        for w in set(text.split()):
            hit = known.get(w)
            if hit is None:
                hit = known[w] = tuple(f for f in word_features(w) if f in self.weights)
            if hit:
                found.update(hit)
        z = self.bias + sum(sorted(self.weights[f] for f in found))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(texts: list[str], labels: list[int], how: Training = Training()) -> Classifier:
    """Fit to labelled texts and their counterfactual versions."""
    y = np.array(labels, np.float64)
    read = [{f for w in set(t.split()) for f in word_features(w)} for t in texts]
    n = np.array([max(1, (y == k).sum()) for k in (0, 1)])
    seen = (Counter(), Counter())
    for label, x in zip(labels, read):
        seen[int(label)].update(x)
    share = lambda f, k: (seen[k][f] + 0.5) / (n[k] + 1)
    spread = lambda f: abs(share(f, 1) - share(f, 0)) / np.sqrt(share(f, 1) / n[1] + share(f, 0) / n[0])
    names = sorted({f for s in seen for f, c in s.items() if c > 1}, key=lambda f: (-spread(f), f))[:how.features]
    at = {f: k for k, f in enumerate(names)}

    def matrix(sets: list[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        cells = [(row, at[f]) for row, x in enumerate(sets) for f in sorted(x) if f in at]
        return tuple(np.array(cells, np.int64).reshape(-1, 2).T)

    swapped = [k for k, t in enumerate(texts) if any(w.lower().strip(MARKS) in SWAP for w in set(t.split()))]
    other = [{f for w in set(texts[k].split()) for f in word_features(SWAP.get(w.lower().strip(MARKS), w))} for k in swapped]
    own, (r, c), (r2, c2) = np.array(swapped, np.int64), matrix(read), matrix(other)
    w, bias = np.zeros(len(names)), 0.0
    weight = np.where(y == 1, 0.5 / n[1], 0.5 / n[0])
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, how.steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(r, w[c], len(y)) + bias, -30, 30)))
        slope = weight * (p - y)
        g = np.bincount(c, slope[r], len(w)) + how.decay * w
        g0 = slope.sum()
        if len(own):
            q = 1 / (1 + np.exp(-np.clip(np.bincount(r2, w[c2], len(own)) + bias, -30, 30)))
            gap = 2 * how.penalty * (p[own] - q) / len(own)
            back = np.zeros(len(y))
            back[own] = gap * p[own] * (1 - p[own])
            there = gap * q * (1 - q)
            g += np.bincount(c, back[r], len(w)) - np.bincount(c2, there[r2], len(w))
            g0 += back.sum() - there.sum()
        full = np.append(g, g0)
        m, v = 0.9 * m + 0.1 * full, 0.99 * v + 0.01 * full**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return Classifier({f: float(x) for f, x in zip(names, w) if abs(x) > 1e-3}, float(bias))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, training: Column, how: Training = Training(),
                   text: str = "text", key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """``key``, ``training`` and ``score`` (0 to 1) for every row of ``docs``.

    Only rows of ``docs`` where ``training`` holds and ``labels`` has a label train the model. A null or empty text gets
    the score of a text without features. Without any labelled row all scores are one half.
    """
    ship_library(spark)
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("_label"))
    texts = docs.where(training).select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    # Ids and hashes are enough to draw from; only the drawn texts are fetched, where they lie.
    usable = texts.select(key, F.xxhash64("_text").alias("_hash")).join(known, key).groupBy("_label", "_hash").agg(F.min(key).alias(key))
    draws = [usable.where(F.col("_label") == k).orderBy("_hash").limit(how.per_label) for k in (0, 1)]
    drawn = texts.join(F.broadcast(draws[0].unionAll(draws[1])), key).where(F.xxhash64("_text") == F.col("_hash"))
    drawn = drawn.groupBy("_label", "_hash").agg(F.first("_text").alias("_text"))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        model = fit(rows["_text"].tolist(), rows["_label"].tolist(), how)
        return pd.DataFrame({"feature": [*model.weights, None], "weight": [*model.weights.values(), model.bias]})
    found = drawn.select("_text", "_label", "_hash", F.lit(1).alias("_all")).groupBy("_all").applyInPandas(
        lambda rows: learn(rows.sort_values(["_label", "_hash"])), "feature string, weight double").collect()
    model = Classifier({r[0]: r[1] for r in found if r[0] is not None}, next((r[1] for r in found if r[0] is None), 0.0))
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = Classifier(*shared.value)
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "training": b["training"], "score": [ready.score(t) for t in b["text"]]})
    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(F.col(key).cast("string").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(run, "id string, training boolean, score double").select(
        F.col("id").cast(kind).alias(key), "training", "score")
