"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written and read again for
the next one. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.mixing import mix
from tidemark.llm.near_duplicates import keep_one
from tidemark.llm.packing import pack
from tidemark.llm.personal_data import redact
from tidemark.llm.quality_rules import judge_documents
from tidemark.llm.queries import table, tokenizer_path
from tidemark.llm.text import passing_tables, written


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its texts are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail."""
    kept = judge_documents(docs).where("kept")
    return recounted(kept.select(F.col("row").withField("text", F.col("clean_text")).alias("row")).select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one(spark, docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return recounted(redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix(spark, docs, F.array("source"))
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a training sequence."""
    return pack(spark, docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, on the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        with passing_tables(spark):
            docs = written(spark, stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return docs
