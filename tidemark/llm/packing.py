"""Best-fit packing of token sequences by bin completion.

Texts become token ids, and only those longer than a sequence are cut. The search for good
fillings needs just how often each length occurs, a table of at most ``capacity`` rows, so it
packs any number of documents at once: it completes the longest piece left with an undominated
filling and applies that filling as often as the lengths allow. Spark then numbers the
pieces of each length and hands every one its place.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import ship_library, worker_cache, written

END_ID = 1
CAPACITY = 4096
#: Words whose ids a worker keeps. Frequent words come early; those met once it is full are encoded each time.
CACHED_WORDS = 200_000
#: Marks that the tokenizer splits off the word before them, in one run.
PUNCTUATION = ",.;:!?#$%&*+-/=)]}|~"
PIECE_TYPE = "piece int, start long, length long, ids binary"


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, the rest from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


class WordEncoder:
    """Token ids of texts, word by word, with most words looked up.

    It is for byte-level tokenizers that lower-case, drop white space and split words between letters
    and other characters. A text's ids are then those of its words one after another. Words of Latin
    letters, also with punctuation behind, go straight to the vocabulary's merges, which takes
    a fraction of the time; all others go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.owner = f"token ids {hash(definition)}"
        self.marks: dict[str, bytes] = {"": b""}

    def _whole(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        others = []
        for w in words:
            text = w.decode().lower()
            stem = text.rstrip(PUNCTUATION)
            if stem.isalpha() and max(stem) < "\u0250":
                end = text[len(stem):]
                if end not in self.marks:
                    self.marks[end] = self._whole([end])[0]
                merged = self.merge(stem.encode().decode("latin-1").translate(self.letters))
                yield w, array("I", [t.id for t in merged]).tobytes() + self.marks[end]
            else:
                others.append(w)
        yield from zip(others, self._whole([w.decode() for w in others]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers."""
        raw = [text.encode("utf-8", "replace") for text in texts]
        # Special tokens keep their case, and start with these two characters.
        split = [(t if b"<|" in t else t.lower()).split() for t in raw]
        known: dict[bytes, bytes] = worker_cache(self.owner)
        ids = [list(map(known.get, words)) for words in split]
        holes = [k for k, found in enumerate(ids) if None in found]
        missing = list({w for k in holes for w, found in zip(split[k], ids[k]) if found is None})
        new: dict[bytes, bytes] = {}
        for k in range(0, len(missing), 20_000):
            new.update(self._encode_words(missing[k:k + 20_000]))
        for k in holes:
            ids[k] = [new[w] if found is None else found for w, found in zip(split[k], ids[k])]
        if len(known) < CACHED_WORDS:
            known.update(new)
        return [b"".join(found) for found in ids]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id",
                 capacity: int = CAPACITY) -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids`` of every document's pieces of at most ``capacity`` tokens.

    A document is its token ids and one end id, so a null or empty text is one piece of one token.
    """
    ship_library(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for name, ids in zip(part["key"], word_encoder(definition).encode(part["text"].tolist())):
                    ids += end
                    rows += [(name, k, k * capacity, len(ids[k * width:(k + 1) * width]) // 4, ids[k * width:(k + 1) * width])
                             for k in range(-(-len(ids) // width))]
                yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    named = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return named.mapInPandas(cut, f"key string, {PIECE_TYPE}").select(
        F.col("key").cast(kind).alias(key), "piece", "start", "length", "ids")


class _Filler:
    """Undominated fillings of a sequence from the lengths that are left."""

    def __init__(self, count: np.ndarray):
        self.count = count
        self.capacity = len(count) - 1

    def fill(self, room: int, at_most: int, depth: int) -> tuple[int, ...]:
        """Lengths of at most ``at_most`` whose sum comes closest to ``room``; longest first, ties to the longer ones.

        One piece that fills the room dominates every set of smaller pieces with that sum, then
        the pair with the longest piece. Only where neither exists, it branches over the next length.
        """
        there = np.flatnonzero(self.count[:min(room, at_most) + 1])[::-1]
        if not len(there):
            return ()
        if there[0] == room:
            return (room,)
        rest = room - there
        fits = (rest <= there) & (self.count[rest] > (rest == there))
        if fits.any():
            a = int(there[np.argmax(fits)])
            return a, room - a
        best: tuple[int, ...] = ()
        waste = room
        for a in map(int, there[:8 if depth else 1]):
            self.count[a] -= 1
            found = (a, *self.fill(room - a, a, max(0, depth - 1)))
            self.count[a] += 1
            if room - sum(found) < waste:
                best, waste = found, room - sum(found)
                if not waste:
                    break
        return best


def complete_bins(lengths: dict[int, int], capacity: int = CAPACITY, nodes: int = 20_000,
                  descents: int = 15) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many sequences use each; every length is used exactly as often as given.

    No packing needs fewer sequences than all tokens fill, so the search ends as soon as a packing reaches that bound:

    1. The longest piece left gets the filling that wastes least, over and over; this and plain best fit are the first incumbents.
    2. Other fillings are tried for the last sequences, where waste arises.
    3. Up to ``descents`` whole packings follow other branches, each dropped once it wastes more than the incumbent may. They
       weigh pieces by what room they took up so far, so pieces that are hard to place well go first.
    """
    count = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        count[length] = n
    total = int((count * np.arange(capacity + 1)).sum())
    bound = -(-total // capacity)
    best = min(_least_waste(count.copy(), capacity), best_fit(lengths, capacity), key=_sequences)
    if _sequences(best) > bound:
        best = _improve_tail(best, capacity, bound, nodes)
    # Long pieces are worth more than their length: a pair of them leaves the short ones for rooms that only those fit.
    value = (np.arange(capacity + 1) / capacity) ** 1.3
    for _ in range(descents):
        if _sequences(best) <= bound:
            break
        found, whole = _descend(count.copy(), value, (_sequences(best) - 1) * capacity - total)
        if whole:
            best = found
        value = _revalued(value, found)
    return best


def _sequences(packing: list[tuple[tuple[int, ...], int]]) -> int:
    return sum(n for _, n in packing)


def _least_waste(count: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """A packing that completes the longest piece left with as little waste as possible, each time."""
    filler, chosen = _Filler(count), []
    longest = capacity
    while True:
        while longest and not count[longest]:
            longest -= 1
        if not longest:
            return chosen
        count[longest] -= 1
        filling = (longest, *filler.fill(capacity - longest, longest, 3))
        count[longest] += 1
        need = np.bincount(filling)
        used = np.flatnonzero(need)
        times = int((count[used] // need[used]).min())
        count[used] -= times * need[used]
        chosen.append((filling, times))


def best_fit(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the least room. Equal sequences are filled together."""
    rooms: list[int] = []
    opened: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(filling: tuple[int, ...], n: int, room: int) -> None:
        if n:
            if room not in opened:
                insort(rooms, room)
            opened.setdefault(room, []).append((filling, n))

    for length in sorted((x for x, n in lengths.items() if n), reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            filling, n = opened[room].pop() if at < len(rooms) else ((), left)
            if at < len(rooms) and not opened[room]:
                del opened[room], rooms[at]
            # What a piece has just gone into is the tightest room for the next one of the same length.
            each = room // length
            full = min(n, left // each)
            put(filling + (length,) * each, full, room - each * length)
            left -= full * each
            if left and n > full:
                put(filling + (length,) * left, 1, room - left * length)
                left, full = 0, full + 1
            if filling:  # the rest of the group stays as it was
                put(filling, n - full, room)
    return [group for groups in opened.values() for group in groups]


def _descend(count: np.ndarray, value: np.ndarray, allowed: int) -> tuple[list[tuple[tuple[int, ...], int]], bool]:
    """A packing that completes the longest piece left with the most valuable filling, and whether it is whole.

    It stops once more than ``allowed`` tokens of room are wasted. Every second piece is tried, each with the longest ones that fit behind it.
    """
    capacity = len(count) - 1
    lengths = np.arange(capacity + 1)
    chosen, waste = [], 0
    while waste <= allowed:
        # For every room, the longest piece left that fits.
        fitting = np.maximum.accumulate(np.where(count > 0, lengths, 0))
        top = int(fitting[-1])
        if not top:
            return chosen, True
        count[top] -= 1
        second = np.flatnonzero(count[:min(capacity - top, top) + 1])
        filling = [top]
        if len(second):
            parts, room, worth, run = [second], capacity - top - second, value[second], np.ones(len(second), np.int64)
            for _ in range(4):
                last = parts[-1]
                piece = fitting[np.minimum(room, last)]
                short = np.where(piece == last, run, 0) >= count[piece]
                piece = np.where(short & (piece > 0), fitting[np.maximum(piece - 1, 0)], piece)
                if not piece.any():
                    break
                run = np.where(piece == last, run + 1, 1)
                parts.append(piece)
                worth, room = worth + value[piece], room - piece
            k = len(second) - 1 - int(np.argmax(worth[::-1]))
            filling += [int(p[k]) for p in parts if p[k]]
        count[top] += 1
        need = Counter(filling)
        room, piece = capacity - sum(filling), filling[-1]
        while piece := int(fitting[min(room, piece)]):
            fits = min(room // piece, int(count[piece]) - need[piece])
            if fits > 0:
                need[piece] += fits
                filling += [piece] * fits
                room -= fits * piece
            piece -= 1
        times = min(int(count[x]) // n for x, n in need.items())
        for x, n in need.items():
            count[x] -= times * n
        waste += times * room
        chosen.append((tuple(filling), times))
    return chosen, False


def _revalued(value: np.ndarray, packing: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """``value`` moved towards the share of a sequence that each length took up; pieces beside wasted room took up more."""
    share, seen = np.zeros(len(value)), np.zeros(len(value))
    for filling, n in packing:
        worth = sum(value[x] for x in filling)
        for x in filling:
            share[x] += n * value[x] / worth
            seen[x] += n
    return np.where(seen > 0, 0.7 * value + 0.3 * share / np.maximum(seen, 1), value)


def _improve_tail(chosen: list, capacity: int, bound: int, nodes: int) -> list:
    """Repack the last sequences by branch and bound, and keep the result if it needs fewer."""
    tail: list[tuple[int, ...]] = []
    head = list(chosen)
    while head and len(tail) < 12:
        filling, n = head.pop()
        take = min(n, 12 - len(tail))
        tail += [filling] * take
        if n > take:
            head.append((filling, n - take))
    items = sorted((x for filling in tail for x in filling), reverse=True)
    fewest = -(-sum(items) // capacity)
    best: list[tuple[int, ...]] = tail
    budget = [nodes]

    def search(left: list[int], bins: list[tuple[int, ...]], waste: int) -> None:
        nonlocal best
        if not left:
            if len(bins) < len(best):
                best = list(bins)
            return
        # One sequence fewer than the incumbent leaves this much room unused in all.
        if len(best) == fewest or waste > (len(best) - 1) * capacity - sum(items) or budget[0] <= 0:
            return
        for filling in completions(left[0], left[1:]):
            budget[0] -= 1
            rest = list(left)
            for x in filling:
                rest.remove(x)
            search(rest, [*bins, filling], waste + capacity - sum(filling))

    def completions(first: int, others: list[int]) -> list[tuple[int, ...]]:
        """Fillings around ``first`` that no single further piece would still fit into, least waste first."""
        found: set[tuple[int, ...]] = set()

        def extend(filling: tuple[int, ...], room: int, start: int) -> None:
            if len(found) >= 200:
                return
            last = None
            for k in range(start, len(others)):
                if others[k] <= room and others[k] != last:
                    last = others[k]
                    extend((*filling, last), room - last, k + 1)
            if last is None:
                found.add(filling)

        extend((first,), capacity - first, 0)
        return sorted(found, key=lambda f: (-sum(f), tuple(-x for x in f)))[:20]

    search(items, [], 0)
    return chosen if len(best) >= len(tail) else head + [(filling, 1) for filling in best]


def place(spark: SparkSession, pieces: DataFrame, order: list[str], capacity: int = CAPACITY,
          per_group: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` must give the same rows whenever read (a written table) and have a ``length``; the columns
    of ``order`` tell pieces apart. An empty table gives an empty one.
    """
    count = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence = [], 0
    next_rank = dict.fromkeys(count, 0)
    for filling, times in complete_bins(count, capacity):
        offset = 0
        for length in filling:
            slots.append((length, next_rank[length], sequence, offset))
            next_rank[length] += times
            offset += length
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    # Lengths and ranks in one number, so that one search finds the slot.
    stride = max([1, *count.values()]) + 1
    starts = slots[:, 0] * stride + slots[:, 1]

    # A length that very many pieces share is numbered in several groups.
    groups = {length: -(-n // per_group) for length, n in count.items()}
    many = {length: n for length, n in groups.items() if n > 1}
    split = F.lit(1)
    for length, n in many.items():
        split = F.when(F.col("length") == length, F.lit(n)).otherwise(split)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), split))
    before: dict[tuple[int, int], int] = {}
    if many:
        seen: dict[int, int] = {}
        sums = grouped.where(F.col("length").isin(list(many))).groupBy("length", "_group").count()
        for length, group, n in sorted(map(tuple, sums.collect())):
            before[length, group] = seen.get(length, 0)
            seen[length] = before[length, group] + n

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            length, rank = b["length"].to_numpy(np.int64), b["_rank"].to_numpy(np.int64) - 1
            if before:
                rank = rank + np.fromiter((before.get(x, 0) for x in zip(length.tolist(), b["_group"].tolist())), np.int64, len(b))
            at = np.searchsorted(starts, length * stride + rank, "right") - 1
            yield b.drop(columns=["_rank", "_group"]).assign(
                sequence_id=slots[at, 2] + rank - slots[at, 1], offset=slots[at, 3])

    numbered = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInPandas(locate, f"{fields}, sequence_id long, offset long")


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id",
         capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their ids and their places in as few sequences as the search finds.

    Only numbers and lengths of pieces are placed; their ids, most of the bytes, join the places last.
    """
    pieces = token_pieces(docs, tokenizer_path, text, key, capacity).withColumn("_row", F.monotonically_increasing_id())
    pieces = written(spark, pieces, "token-pieces")
    places = place(spark, pieces.select("_row", "length"), ["_row"], capacity)
    return pieces.join(places.drop("length"), "_row").drop("_row")
