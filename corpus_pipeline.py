"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, base) and works on everything that the one before
it kept; ``base`` is the folder of the stored tables. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import exact_copies, language_id, packing, similar_documents, source_mix
from revlens.llm.queries import word_tokenizer
from revlens.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language_id.in_known_languages(docs, language_id.train(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the longest of documents that differ in white space alone."""
    return exact_copies.drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each family that shares 80 % of its five-word shingles."""
    return similar_documents.drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return source_mix.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the mix and place its pieces in sequences of 4096 ids."""
    return packing.packed_documents(docs, word_tokenizer())


STAGES = [
    ("known_languages", known_languages),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
