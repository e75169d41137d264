"""A hidden Markov language model over whole texts, trained and scored with Spark.

Hidden states stand for kinds of running text, such as languages, and emit one symbol per
token. Frequent words are symbols of their own. The others share symbols by their ending, and
their probability within it follows from their count, so the vocabulary may grow without
bound while the model that workers hold does not. Baum-Welch counts are gathered by partition and
summed by Spark; the scaled forward recursion gives the exact likelihood of a text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import distinct_draw, ship_library, written

#: Stands for the end of a text among the hashes of words.
END = 0
ENDINGS = 4096


@dataclass(frozen=True)
class Shape:
    """Sizes of the model and its training."""

    states: int = 8
    symbol_words: int = 20_000
    looked_up_words: int = 200_000
    start_texts: int = 1000
    start_rounds: int = 25
    rounds: int = 3
    stretch: int = 1000


def _hash(word: bytes) -> int:
    """A signed 64-bit hash by which words are told apart."""
    return xxhash.xxh3_64_intdigest(word) - 2**63 or 1


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` over all texts, with one end per text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        texts = 0

        def flush() -> pd.DataFrame:
            out = pd.DataFrame({"word": [_hash(w) for w in seen], "ending": [_ending(w) for w in seen], "n": list(seen.values())},
                               dtype="int64")
            seen.clear()
            return out
        for batch in batches:
            for text in batch["text"]:
                seen.update(text.encode("utf-8", "replace").lower().split())
                if len(seen) > 250_000:
                    yield flush()
            texts += len(batch)
        yield flush()
        yield pd.DataFrame({"word": [END], "ending": [0], "n": [texts]})
    partial = docs.select("text").mapInPandas(run, "word long, ending long, n long")
    return partial.groupBy("word").agg(F.first("ending").cast("int").alias("ending"), F.sum("n").alias("n")).where("n > 0")


class Vocabulary:
    """What workers look up per word: symbol, and the logarithm of its count and of its share of the symbol."""

    def __init__(self, head: list[tuple[int, int, int]], symbol_words: int, endings: dict[int, tuple[int, int]]):
        self.index = {w: k for k, (w, _, _) in enumerate(head)}
        self.own = min(symbol_words, len(head))
        total = np.ones(ENDINGS)
        for e, (n, distinct) in endings.items():
            total[e] = n + distinct + 1
        self.log_total = np.log10(total)
        ending = np.array([e for _, e, _ in head], np.int64)
        self.log_count = np.log10(np.array([n for _, _, n in head], np.float64) + 1)
        self.symbol = np.where(np.arange(len(head)) < self.own, np.arange(len(head)), self.own + ending)
        self.log_share = np.where(np.arange(len(head)) < self.own, 0, self.log_count - self.log_total[ending])
        self.symbols = self.own + ENDINGS


def encode(docs: DataFrame, vocabulary, schema: str = "") -> DataFrame:
    """Each row's symbols, the sums that its looked-up words settle, and the hashes of its other words."""
    fields = "row long, id string, train boolean, n_tokens long, known long, log_counts double, log_shares double, symbols binary, rest array<long>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v: Vocabulary = vocabulary.value
        row = TaskContext.get().partitionId() << 40
        known: dict[bytes, int] = {}
        end = v.index.get(END, 0)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, out = batch.iloc[at:at + 1000], []
                for name, train, text in zip(part["id"], part["train"], part["text"]):
                    tokens = text.encode("utf-8", "replace").lower().split()
                    for w in tokens:
                        if w not in known:
                            h = _hash(w)
                            # Below zero: not looked up, with its ending.
                            known[w] = v.index.get(h, -1 - _ending(w))
                    codes = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
                    other = codes < 0
                    rest = [_hash(tokens[k]) for k in np.flatnonzero(other)]
                    codes = np.append(codes, end)
                    other = np.append(other, False)
                    ending, head = -1 - codes[other], codes[~other]
                    symbols = np.empty(len(codes), "<i4")
                    symbols[other], symbols[~other] = v.own + ending, v.symbol[head]
                    out.append((row, name, train, len(codes), len(head), v.log_count[head].sum(),
                                v.log_share[head].sum() - v.log_total[ending].sum(), symbols.tobytes(), rest))
                    row += 1
                    if len(known) > 250_000:
                        known.clear()
                yield pd.DataFrame(out, columns=[f.split()[0] for f in fields.split(", ")])
    return docs.mapInPandas(run, fields)


class Batch:
    """Sequences side by side, longest first, so that each step of a recursion is one array operation."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        self.active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        self.at = np.concatenate([[0], np.cumsum(self.active)])
        self.symbols = np.empty(self.at[-1], np.int32)
        for k, o in enumerate(self.order):
            self.symbols[self.at[:lengths[k]] + k] = sequences[o]
        self.n = len(sequences)


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of symbols (rows) by state."""

    first: np.ndarray
    after: np.ndarray
    emit: np.ndarray

    def forward(self, b: Batch, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Log10 likelihood by sequence (in their given order), scaled forward values and scales."""
        scale = np.empty(b.at[-1], np.float32)
        kept = np.empty((b.at[-1], len(self.first)), np.float32) if keep else None
        total = np.zeros(b.n)
        now = self.first
        for t, n in enumerate(b.active):
            span = slice(b.at[t], b.at[t + 1])
            now = (now[:n] @ self.after if t else now) * self.emit[b.symbols[span]]
            c = now.sum(1)
            now /= c[:, None]
            scale[span] = c
            total[:n] += np.log10(c)
            if keep:
                kept[span] = now
        out = np.empty(b.n)
        out[b.order] = total
        return out, kept, scale

    def counts(self, b: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, transitions and emissions, given the sequences."""
        _, ahead, scale = self.forward(b, keep=True)
        k = len(self.first)
        moves = np.zeros((k, k))
        back = np.ones((b.n, k), np.float32)
        for t in range(len(b.active) - 1, -1, -1):
            n, span = b.active[t], slice(b.at[t], b.at[t + 1])
            here = ahead[span]
            seen = self.emit[b.symbols[span]] * back[:n] / scale[span, None]
            here *= back[:n]
            if t:
                before = ahead[b.at[t - 1]:b.at[t - 1] + n]
                moves += before.T @ seen
                back[:n] = seen @ self.after.T
        emitted = np.stack([np.bincount(b.symbols, ahead[:, s], len(self.emit)) for s in range(k)], 1)
        return ahead[:b.active[0]].sum(0, dtype=np.float64), moves * self.after, emitted

    @classmethod
    def fitted(cls, first: np.ndarray, moves: np.ndarray, emitted: np.ndarray, spread: np.ndarray) -> Model:
        """The most likely model of the counts, with a little mass in proportion to ``spread`` for unseen symbols."""
        emitted = emitted + 20 * spread[:, None]
        first, moves = first + 0.1, moves + 0.1
        return cls((first / first.sum()).astype(np.float32), (moves / moves.sum(1, keepdims=True)).astype(np.float32),
                   (emitted / emitted.sum(0)).astype(np.float32))


def _batches(sequences: Iterator[np.ndarray], tokens: int) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for s in sequences:
        held.append(s)
        size += len(s)
        if size >= tokens:
            yield held
            held, size = [], 0
    if held:
        yield held


def _stretches(symbols: bytes, length: int) -> list[np.ndarray]:
    s = np.frombuffer(symbols, "<i4")
    return [s[k:k + length] for k in range(0, len(s), length)]


def train(spark: SparkSession, texts: DataFrame, symbols: int, spread: np.ndarray, shape: Shape) -> Model:
    """Baum-Welch over all ``texts`` (column ``symbols``), in stretches of bounded length.

    A draw of ``shape.start_texts`` different texts, of each a stretch from anywhere in it, yields the starting values; every round after
    that covers all texts.
    """
    k = shape.states
    tokens = F.length("symbols") / 4
    at = F.pmod(F.xxhash64("symbols"), F.greatest(F.lit(1), tokens - shape.stretch + 1).cast("long"))
    drawn = distinct_draw(texts, "symbols", shape.start_texts).select(F.substring("symbols", (4 * at + 1).cast("int"), F.lit(4 * shape.stretch)))
    start = [s for text in sorted(bytes(r[0]) for r in drawn.collect()) for s in _stretches(text, 200)]
    noise = np.random.default_rng(5)
    model = Model.fitted(np.ones(k), np.ones((k, k)) + 40 * k * np.eye(k), np.zeros((symbols, k)), spread)
    if start:
        # Every starting text leans to one state at first, which sets the states apart.
        emitted = np.zeros((symbols, k))
        for s in start:
            emitted[:, noise.integers(k)] += np.bincount(s, minlength=symbols)
        model = Model.fitted(np.ones(k), np.ones((k, k)) + 40 * k * np.eye(k), emitted, spread)
        batch = Batch(start)
        for _ in range(shape.start_rounds):
            model = Model.fitted(*model.counts(batch), spread)
    for _ in range(shape.rounds):
        shared = spark.sparkContext.broadcast(model)

        def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            m = shared.value
            total = [np.zeros(k), np.zeros((k, k)), np.zeros((symbols, k))]
            cut = (s for b in batches for x in b["symbols"] for s in _stretches(x, shape.stretch))
            for group in _batches(cut, 1_000_000):
                for t, part in zip(total, m.counts(Batch(group))):
                    t += part
            rows = np.vstack([total[0][None], total[1], total[2]])
            used = np.flatnonzero(rows.any(1))
            yield pd.DataFrame({"part": used, **{f"s{s}": rows[used, s] for s in range(k)}})
        found = texts.select("symbols").mapInPandas(gather, "part long, " + ", ".join(f"s{s} float" for s in range(k)))
        sums = np.zeros((1 + k + symbols, k))
        table = found.groupBy("part").agg(*[F.sum(f"s{s}").alias(f"s{s}") for s in range(k)]).toPandas()
        sums[table["part"].to_numpy()] = table.drop(columns="part").to_numpy()
        model = Model.fitted(sums[0], sums[1:k + 1], sums[k + 1:], spread)
    return model


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id",
                shape: Shape = Shape()) -> DataFrame:
    """Log10 probability of every whole text under a model of the ``training`` rows.

    Columns: ``key``, ``training``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram model) and ``score``. A null or empty text is
    just its end. Repeated rows each get their score. Without training rows every word is unknown.
    """
    ship_library(spark)
    rows = docs.select(F.col(key).cast("string").alias("id"), F.coalesce(training, F.lit(False)).alias("train"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = written(spark, count_words(rows.where("train")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # How many words occur how often tells from which count on all words fit the looked-up part.
    fits, least = 0, 1
    for n, words in sorted(map(tuple, counts.where(F.col("word") != END).groupBy("n").count().collect()), reverse=True):
        fits += words
        if fits > shape.looked_up_words:
            least = n + 1
            break
    head = [tuple(r) for r in counts.where((F.col("n") >= least) | (F.col("word") == END)).select("word", "ending", "n").collect()]
    head.sort(key=lambda r: (r[0] != END, -r[2], r[0]))
    head = head or [(END, 0, 0)]
    endings = {r[0]: [r[1], r[2]] for r in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()}
    for _, e, n in head[:shape.symbol_words]:
        if e in endings:
            endings[e] = [endings[e][0] - n, endings[e][1] - 1]
    v = Vocabulary(head, shape.symbol_words, endings)

    spread = np.full(v.symbols, 1 / ENDINGS)
    spread[:v.own] = [n for _, _, n in head[:v.own]]
    spread[v.own:] += [endings.get(e, (0, 0))[0] for e in range(ENDINGS)]
    encoded = written(spark, encode(rows, spark.sparkContext.broadcast(v)), "encoded-texts")
    shared = spark.sparkContext.broadcast(train(spark, encoded.where("train"), v.symbols, spread / spread.sum(), shape))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        held: list[pd.DataFrame] = []

        def flush() -> pd.DataFrame:
            table = pd.concat(held)
            held.clear()
            values = model.forward(Batch([np.frombuffer(s, "<i4") for s in table["symbols"]]))[0]
            return table.drop(columns="symbols").assign(likelihood=values)
        for b in batches:
            for at in range(0, len(b), 1000):
                held.append(b.iloc[at:at + 1000])
                if sum(x["n_tokens"].sum() for x in held) > 3_000_000:
                    yield flush()
        if held:
            yield flush()
    scored = encoded.select("row", "id", "train", "n_tokens", "known", "log_counts", "log_shares", "symbols").mapInPandas(
        score, "row long, id string, train boolean, n_tokens long, known long, log_counts double, log_shares double, likelihood double")
    others = (encoded.select("row", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word")
              .groupBy(F.col("row").alias("of")).agg(F.sum(F.log10(F.col("n") + 1)).alias("more_counts"), F.count("*").alias("more")))
    kind = docs.select(key).schema[0].dataType.simpleString()
    more = F.coalesce("more_counts", F.lit(0.0))
    end_known = F.lit(1 if total[0] else 0)
    return scored.join(others, F.col("row") == F.col("of"), "left").select(
        F.col("id").cast(kind).alias(key), F.col("train").alias("training"), "n_tokens",
        (F.col("known") - 1 + end_known + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total[0]).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * log10(total[0] + total[1] + 1)).alias("base_score"),
        (F.col("likelihood") + F.col("log_shares") + more).alias("score"))
