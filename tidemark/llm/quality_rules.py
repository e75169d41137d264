"""Line-first cleaning: drop the lines that fail a rule, then reject documents that lose too much.

Rules look at one line at a time: shouted or symbol-ridden punctuation, navigation
bars and legal or website boilerplate. A document is rejected when it is too short,
repeats itself, or keeps too small a share of its words after its bad lines are gone.
Everything is a built-in expression over one row, so the job scans once and never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import WORD, bind, words

SYMBOLS = r"[#*$%&|<>]"
#: Words that end in doubled marks, or in a mark that prose hardly uses.
NOISY_WORD = r"(?:[!?*#$%&]{2,}|[#*$%&<>])(?=[\x20\x09-\x0D]|$)"
SEPARATOR = r"(?:^|[\x20\x09-\x0D])[|»›•·](?=[\x20\x09-\x0D]|$)"
BOILERPLATE = (r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|"
               r"(?:use|uses|accept) cookies|enable javascript|licensed under|copyright \(c\)|"
               r"skip to (?:main )?content|sign in|log in|subscribe to our)\b")


@dataclass(frozen=True)
class Rules:
    """Limits of the document and line rules."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_noisy_share: float = 0.3
    max_separator_share: float = 0.2
    max_boilerplate_words: int = 40
    max_lost_share: float = 0.5


def repeated_words(tokens: Column, n: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text.

    Windows are compared by 64-bit hashes; sorting them with their places brings equal
    ones together, so the work grows as n log n whatever the text repeats.
    """
    hashes = F.transform(F.slice(tokens, F.lit(1), F.greatest(n - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            F.sort_array(places), start,
            lambda acc, i: F.struct(i.alias("last"), (acc.n + F.least(F.lit(3), i - acc.last)).alias("n")),
            lambda acc: acc.n)

    def repeated(ordered: Column) -> Column:
        beside = lambda w, k: F.coalesce(w.h == F.get(ordered, k).h, F.lit(False))
        same = F.filter(ordered, lambda w, k: beside(w, k - 1) | beside(w, k + 1))
        return covered(F.transform(same, lambda w: w.i))

    def search(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), bind(placed, repeated)).otherwise(F.lit(0).cast("long"))

    return bind(hashes, search)


def line_passes(line: Column, rules: Rules) -> Column:
    """Whether a line that has a word passes the punctuation, navigation and boilerplate rules."""
    def judge(n: Column) -> Column:
        return ((F.regexp_count(line, F.lit(NOISY_WORD)) <= rules.max_noisy_share * n)
                & (F.regexp_count(line, F.lit(SEPARATOR)) <= rules.max_separator_share * n)
                & ~((n <= rules.max_boilerplate_words) & line.rlike(BOILERPLATE)))
    return bind(F.regexp_count(line, F.lit(WORD)), judge)


def judge_documents(docs: DataFrame, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with its counts, cleaned text and verdict.

    Columns: ``row`` (the input row as it was), ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (long), ``clean_text`` (the lines that pass, blank
    lines as they were), ``base_failed`` and ``kept``. A null or empty text has no words,
    fails and is not kept; repeated rows are judged alike; an empty table gives an empty one.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def measure(tokens: Column) -> Column:
        n = F.size(tokens)
        return F.struct(n.cast("long").alias("n_words"),
                        F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                        repeated_words(tokens, n).alias("n_repeat_words"))

    def read_lines(lines: Column) -> Column:
        full = F.filter(lines, lambda x: x.rlike(WORD))
        passing = F.filter(lines, lambda x: ~x.rlike(WORD) | line_passes(x, rules))
        return F.struct((F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
                        F.array_join(passing, "\n").alias("clean_text"))

    counted = docs.select(F.struct("*").alias("row"),
                          bind(words(F.col(text)), measure).alias("m"),
                          bind(F.split(body, "\n"), read_lines).alias("l"),
                          F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    n = F.col("m.n_words")
    failed = (n < rules.min_words) | (F.col("m.n_repeat_words") * 100 > n * rules.max_repeated_percent)
    left = F.regexp_count("l.clean_text", F.lit(WORD))
    return counted.select(
        "row", "m.n_words", "m.word_chars", "n_symbols", "l.n_dup_lines", "m.n_repeat_words", "l.clean_text",
        failed.alias("base_failed"), (~failed & (left >= (1 - rules.max_lost_share) * n)).alias("kept"))
