"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Both tokenizers cut the same bytes. Wherever tokens of both end at the same byte the text can be cut,
and the tokens between two cuts form a group: each of its A tokens is linked with each of its B tokens.
All texts of a batch are merged in lockstep. One NumPy state holds every text's place in A and in B; a step
advances whichever token ends first, hands out the cuts that it met with the tokens they link, and
drops finished texts.

How many texts hold a pair of ids linked is counted over the corpus. The most frequent pairs are looked up
in a table of bounded size, all others by a join.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.packing import _byte_letters
from tidemark.llm.text import ship_library, written

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spaces and what follows them up to the next space.
SPACED = re.compile(r"\x20+[^\x20]*")
SPACE = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>\Z")
#: Links written out at once while they are counted.
AT_ONCE = 1_000_000


@dataclass(frozen=True)
class Limits:
    """Bounds of memory; results do not depend on them."""

    #: Pairs of ids whose counts every worker holds.
    looked_up: int = 1_000_000
    #: Characters of text merged at once (a longer text is merged alone).
    batch_chars: int = 4_000_000
    #: Spaced words whose B ids a worker keeps.
    cached_words: int = 400_000
    #: Links written out one by one at once; groups with more are counted by distinct ids.
    group_links: int = 10_000


class ByteLevelTokens:
    """A byte-level BPE vocabulary whose ids follow the order of its merges."""

    def __init__(self, definition: str):
        import tiktoken

        letters = {letter: b for b, letter in _byte_letters().items()}
        read = json.loads(definition)
        special = {t["content"] for t in read["added_tokens"]}
        vocabulary = {name: k for name, k in read["model"]["vocab"].items() if name not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in read["model"]["merges"]]
        if any(vocabulary[x] >= vocabulary[y] for x, y in zip(merged, merged[1:])):
            raise ValueError("the ids of this vocabulary do not follow the order of its merges")
        ranks = {bytes(letters[c] for c in name): k for name, k in vocabulary.items()}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.width = np.zeros(self.size, np.int64)
        for piece, k in ranks.items():
            self.width[k] = len(piece)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.int64)


class PieceTokens:
    """A SentencePiece vocabulary that puts a space before each text.

    No piece goes on past the end of a word, so words are encoded once and then looked up.
    """

    def __init__(self, model: bytes, cached: int):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.model.get_piece_size()
        names = [self.model.id_to_piece(k) for k in range(self.size)]
        self.by_word = not any(SPACE in name.lstrip(SPACE) for name in names)
        self.bytes = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.match(name)) else name.replace(SPACE, " ").encode() for name in names]
        self.width = np.array([len(x) for x in self.bytes], np.int64)
        self.cached, self.known, self.odd = cached, {}, {}

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a text that starts with a space, or None where its pieces do not spell it."""
        words = SPACED.findall(text) if self.by_word else [text]
        known = self.known
        missing = list({w for w in words if w not in known})
        if missing:
            if len(known) > self.cached:
                known.clear()
                self.odd.clear()
                missing = list(set(words))
            # The model adds the first space itself.
            for word, ids in zip(missing, self.model.encode([w[1:] for w in missing], num_threads=1)):
                # For an empty word the model gives no token at all, not even for the space.
                ids = ids or [self.model.piece_to_id(SPACE)]
                spelt = b"".join([self.bytes[k] for k in ids])
                if spelt != word.encode():
                    self.odd[word] = spelt
                known[word] = np.array(ids, np.int32).tobytes()
        if self.odd and not self.odd.keys().isdisjoint(words):
            if b"".join([self.odd.get(w, w.encode()) for w in words]) != text.encode():
                return None
        return np.frombuffer(b"".join([known[w] for w in words]), np.int32).astype(np.int64)


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes, cached: int) -> tuple[ByteLevelTokens, PieceTokens, np.ndarray]:
    """One pair of tokenizers per worker process, and the names that ``spell_groups`` takes."""
    a, b = ByteLevelTokens(definition), PieceTokens(model, cached)
    plain = [*map(str, range(a.size)), *map(str, range(b.size))]
    closing = [x + ("|" if k < a.size else ";") for k, x in enumerate(plain)]
    return a, b, np.array([*(x + "," for x in plain), *closing], object)


def merge_in_lockstep(end_a: np.ndarray, first_a: np.ndarray, end_b: np.ndarray, first_b: np.ndarray) -> np.ndarray:
    """Groups of all texts as columns: first A token, A token after the last, and the same for B.

    ``end_a`` and ``end_b`` hold where each token ends in its text, text after text; ``first_a`` and ``first_b``
    where each text's tokens begin, and the total. Every text has tokens of both kinds and ends with both.
    """
    # Rows: the next token of A and of B, and the first ones since the last cut.
    state = np.array([first_a[:-1], first_b[:-1], first_a[:-1], first_b[:-1]])
    stop = first_a[1:]
    groups = []
    while state.shape[1]:
        x, y = end_a[state[0]], end_b[state[1]]
        cut = x == y
        state[0] += x <= y
        state[1] += y <= x
        if cut.any():
            groups.append(state[:, cut])
            state[2:, cut] = state[:2, cut]
            going = state[0] < stop
            if not going.all():
                state, stop = state[:, going], stop[going]
    found = np.concatenate(groups, 1)[[2, 0, 3, 1]] if groups else np.zeros((4, 0), np.int64)
    return found[:, np.argsort(found[0], kind="stable")]


def linked_pairs(groups: np.ndarray, text_of: np.ndarray, a: np.ndarray, b: np.ndarray, size_b: int,
                 most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of ids (``a * size_b + b``) and how many links it has there, by text and pair."""
    n, m = groups[1] - groups[0], groups[3] - groups[2]
    links, text = n * m, text_of[groups[0]]
    span = int(a.max(initial=0) + 1) * size_b
    keys, times = [], []
    small = np.flatnonzero(links <= most)
    upto = np.cumsum(links[small])
    for part in np.split(small, np.searchsorted(upto, np.arange(AT_ONCE, upto[-1] if len(upto) else 0, AT_ONCE))):
        which = np.repeat(part, links[part])
        nth = np.arange(len(which)) - np.repeat(np.cumsum(links[part]) - links[part], links[part])
        pair = a[groups[0, which] + nth // m[which]] * size_b + b[groups[2, which] + nth % m[which]]
        found = np.unique(text[which] * span + pair, return_counts=True)
        keys.append(found[0])
        times.append(found[1])
    for g in np.flatnonzero(links > most):
        ids_a, n_a = np.unique(a[groups[0, g]:groups[1, g]], return_counts=True)
        ids_b, n_b = np.unique(b[groups[2, g]:groups[3, g]], return_counts=True)
        keys.append((text[g] * span + ids_a[:, None] * size_b + ids_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
    key, time = np.concatenate(keys), np.concatenate(times)
    if len(keys) > 1:
        key, back = np.unique(key, return_inverse=True)
        time = np.bincount(back, time, len(key)).astype(np.int64)
    return key // span, key % span, time


def spell_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray, names: np.ndarray, size_a: int) -> tuple[np.ndarray, np.ndarray]:
    """All tokens as text in the order ``a1,a2|b1;a3|b2,b3;``, and where each group begins.

    ``names`` holds every id of A, then of B, followed by a comma, then all of them once more followed by what ends its side.
    """
    n, m = groups[1] - groups[0], groups[3] - groups[2]
    begins = np.cumsum(n + m) - n - m
    out = np.empty(len(a) + len(b), object)
    half = len(names) // 2
    for ids, size, at, offset in ((a, n, begins, 0), (b, m, begins + n, size_a)):
        last = np.zeros(len(ids), np.int64)
        last[np.cumsum(size) - 1] = half
        place = np.arange(len(ids)) + np.repeat(at - (np.cumsum(size) - size), size)
        out[place] = names[ids + offset + last]
    return out, begins


ALIGNED = pa.schema([("row", pa.int64()), ("key", pa.string()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
ALIGNED_TYPE = ("row long, key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "pairs array<long>, times array<int>")


def _lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, kind))


def align_texts(texts: list[str | None], tokens_a: ByteLevelTokens, tokens_b: PieceTokens, names: np.ndarray, most: int) -> list[pa.Array]:
    """The columns of ``ALIGNED`` after the first two, for a batch of texts."""
    ids_a, ids_b, which = [], [], []
    for k, text in enumerate(texts):
        if text:
            b = tokens_b.encode(" " + text)
            if b is not None and len(b):
                which.append(k)
                ids_a.append(tokens_a.encode(" " + text))
                ids_b.append(b)
    counts = np.zeros((4, len(texts)), np.int64)
    digests = [""] * len(texts)
    if not which:
        empty = np.zeros(0, np.int64)
        return [*map(pa.array, counts), pa.array(digests), _lists(counts[0], empty, pa.int64()), _lists(counts[0], empty, pa.int32())]
    which = np.array(which)
    counts[0, which], counts[1, which] = list(map(len, ids_a)), list(map(len, ids_b))

    def ends(ids: list[np.ndarray], width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = np.concatenate(ids)
        first = np.append(0, np.cumsum(list(map(len, ids))))
        upto = np.append(0, np.cumsum(width[flat]))
        return flat, first, upto[1:] - np.repeat(upto[first[:-1]], np.diff(first))
    a, first_a, end_a = ends(ids_a, tokens_a.width)
    b, first_b, end_b = ends(ids_b, tokens_b.width)
    groups = merge_in_lockstep(end_a, first_a, end_b, first_b)
    text_of = np.repeat(np.arange(len(which)), np.diff(first_a))
    owner = text_of[groups[0]]
    links = (groups[1] - groups[0]) * (groups[3] - groups[2])
    counts[2, which] = np.bincount(owner, minlength=len(which))
    np.add.at(counts[3], which[owner], links)

    spelt, begins = spell_groups(groups, a, b, names, tokens_a.size)
    bounds = np.append(begins[np.searchsorted(owner, np.arange(len(which)))], len(spelt))
    for k, start, stop in zip(which.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        digests[k] = hashlib.sha256("".join(spelt[start:stop].tolist())[:-1].encode()).hexdigest()
    text, pair, times = linked_pairs(groups, text_of, a, b, tokens_b.size, most)
    held = np.zeros(len(texts), np.int64)
    held[which] = np.bincount(text, minlength=len(which))
    return [*map(pa.array, counts), pa.array(digests), _lists(held, pair, pa.int64()), _lists(held, times, pa.int32())]


def _batches(texts: list[str | None], chars: int) -> Iterator[slice]:
    """Runs of texts of about ``chars`` characters together."""
    start, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text or "")
        if held >= chars:
            yield slice(start, k + 1)
            start, held = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def align_tokenizers(spark: SparkSession, docs: DataFrame, byte_level_path: str, piece_path: str, text: str = "text",
                     key: str = "doc_id", limits: Limits = Limits()) -> DataFrame:
    """``key`` and the alignment of the text's tokens under both tokenizers, for every row of ``docs``.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count the text's tokens, groups and links. ``count_sum`` adds up, over its
    links, how many texts of the corpus hold that pair of ids linked, and ``n_best`` counts the links whose A id has no more frequent
    partner. ``groups_sha256`` is the digest of the groups as ``a1,a2|b1;a3|b2,b3``. Both tokenizers read the text after one space,
    and take special tokens in it for plain text. A null or empty text, or one that a tokenizer does not spell as it is, has no tokens:
    its counts are 0 and its digest is empty. Every row counts as a text of its own, repeated ones too.
    """
    ship_library(spark)
    with open(byte_level_path, encoding="utf-8") as f:
        definition = f.read()
    with open(piece_path, "rb") as f:
        model = f.read()
    files = spark.sparkContext.broadcast((definition, model))
    size_b = PieceTokens(model, 0).size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_a, tokens_b, names = _tokenizers(*files.value, limits.cached_words)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in _batches(texts, limits.batch_chars):
                found = align_texts(texts[part], tokens_a, tokens_b, names, limits.group_links)
                yield pa.RecordBatch.from_arrays([*(batch[c][part.start:part.stop] for c in ("row", "key")), *found], schema=ALIGNED)

    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    aligned = written(spark, rows.mapInArrow(run, ALIGNED_TYPE), "aligned-texts")

    held = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    held = written(spark, held, "linked-pairs")
    best = held.groupBy(F.floor(F.col("pair") / size_b).alias("a")).agg(F.max("texts").alias("most"))
    held = held.withColumn("a", F.floor(F.col("pair") / size_b)).join(best, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))
    held = written(spark, held, "pair-counts")

    # Pairs are looked up from the count on at which they all fit into the table.
    step = F.floor(F.log2("texts") * 8).cast("int")
    least, room = None, limits.looked_up
    for r in held.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if r["count"] > room:
            break
        least, room = r["step"], room - r["count"]
    frequent = held.where(step >= least) if least is not None else held.limit(0)
    table = frequent.toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "texts", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, texts, best = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                asked, times = part["pairs"].flatten().to_numpy(), part["times"].flatten().to_numpy()
                row = np.repeat(np.arange(part.num_rows), part["pairs"].value_lengths().to_numpy())
                place = np.minimum(np.searchsorted(pair, asked), max(0, len(pair) - 1))
                hit = pair[place] == asked if len(pair) else np.zeros(len(asked), bool)
                at_hit, owner = place[hit], row[hit]
                # Exact integers: sums in floating point could round.
                sums = np.zeros((2, part.num_rows), np.int64)
                np.add.at(sums[0], owner, texts[at_hit] * times[hit])
                np.add.at(sums[1], owner, best[at_hit] * times[hit].astype(np.int64))
                rest = np.bincount(row[~hit], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], *map(pa.array, sums), _lists(rest, asked[~hit], pa.int64()), _lists(rest, times[~hit], pa.int32())],
                    names=["row", "count_sum", "n_best", "pairs", "times"])
    sums = written(spark, aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, count_sum long, n_best long, pairs array<long>, times array<int>"), "looked-up-pairs")
    rest = sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.pairs", "x.times")
    rest = rest.join(held, rest["pairs"] == held["pair"]).select(
        "row", (F.col("texts") * F.col("times")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).cast("long").alias("n_best"))
    totals = sums.select("row", "count_sum", "n_best").unionAll(rest).groupBy("row").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.join(totals, "row").select(
        F.col("key").cast(kind).alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
