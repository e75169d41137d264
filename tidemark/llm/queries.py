"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import merkle_manifest
from tidemark.llm.hidden_markov import score_texts
from tidemark.llm.html_extraction import extract_main_text
from tidemark.llm.mixing import mix
from tidemark.llm.near_duplicates import Similarity, find_near_duplicates
from tidemark.llm.nearest_vectors import nearest
from tidemark.llm.packing import place, token_pieces
from tidemark.llm.personal_data import KINDS, find_personal_data
from tidemark.llm.quality_rules import judge_documents
from tidemark.llm.segment_search import exact_nearest
from tidemark.llm.text import lower_ascii, written
from tidemark.llm.token_alignment import align_tokenizers
from tidemark.llm.toxicity import score_toxicity
from tidemark.llm.url_filter import judge_urls

#: Host and path rules of the URL filter.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as text."""
    found = extract_main_text(spark, table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = find_near_duplicates(spark, table(spark, folder, "documents"), Similarity(shingle_words=3, percent=85))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    scored = score_texts(spark, table(spark, folder, "documents"), fold(7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(spark, table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, by kind."""
    found = find_personal_data(table(spark, folder, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
    counts = [F.size(F.filter("base", lambda s: s.kind == k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learnt from four fifths of the labels."""
    scored = score_toxicity(spark, table(spark, folder, "documents"), table(spark, folder, "labels"), fold(5) != 0)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return judge_documents(table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mix(spark, table(spark, folder, "documents"), F.array("source"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in packed sequences; their ids are told by a checksum."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_path())
    narrow = written(spark, pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return place(spark, narrow, ["doc_id", "piece", "ids_crc32"])


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest whole-number products for every fiftieth one."""
    return exact_nearest(spark, table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens under two tokenizers correspond."""
    paths = tokenizer_path(name="byte_bpe_50k.json"), tokenizer_path(name="piece_bpe_32k.model")
    return align_tokenizers(spark, table(spark, folder, "documents"), *paths)


#: What a document's leaf in the manifest covers.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether a copy with altered texts still leads to its root."""
    altered = merkle_manifest.row_digest(*[lower_ascii(F.col(c)) if c == "text" else F.col(c) for c in MANIFEST_FIELDS])
    received = {"received": F.when(fold(5) == 0, altered)}
    found = merkle_manifest.dataset_manifest(spark, table(spark, folder, "documents"), MANIFEST_FIELDS, carry=received)
    found = found.withColumn("folded_root", merkle_manifest.fold(F.coalesce("received", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle_manifest.siblings_of(F.col("proof")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
