"""The corpus operators applied to the stored tables.

Every job is ``f(spark, base) -> DataFrame``, where ``base`` is the folder of
the tables. Jobs that need a tokenizer take its file from the folder named by
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    exact_copies, language_id, merkle, packing, quality_rules, recurrent_lm, repeated_spans, similar_documents, source_mix,
    token_files, topk_search, vector_codes,
)


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them."""
    docs = _documents(spark, base).withColumn("held_out", language_id.fold("doc_id", 4) == 2)
    model = language_id.train(docs.where("NOT held_out").select("doc_id", "text", "lang"))
    return language_id.identify(docs, model, carry=("held_out",))


def token_set(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as coded token ids, read them back and digest each one."""
    path = token_files.new_token_set_path(spark)
    token_files.write_token_set(_documents(spark, base), path, word_tokenizer())
    return token_files.read_token_set(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes of every document."""
    mix = source_mix.mix_sources(_documents(spark, base))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 ids."""
    pieces = packing.token_pieces(_documents(spark, base), word_tokenizer())
    digests = packing.stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "piece-digests")
    return packing.pack(digests)


def exact_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """The exact copies of every document and the one that stays."""
    return exact_copies.copy_groups(_documents(spark, base))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 5 rows most like every fiftieth vector, among all rows."""
    vectors = topk_search.scaled_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    return topk_search.nearest(vectors, vectors.where("id % 50 = 0"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return similar_documents.similar_documents(_documents(spark, base), words=4, percent=85)


def unrepeated_documents(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one holds."""
    cut = repeated_spans.remove_repeats(_documents(spark, base))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-likelihood of all documents, by a model that learns from six sevenths of them."""
    docs = _documents(spark, base)
    held_out = language_id.fold("doc_id", 7) == 2
    scores = recurrent_lm.score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The hash tree of all documents, tested against changes of a seventh of them."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    grown = F.col("n_chars") + F.when(language_id.fold("doc_id", 7) == 0, 1).otherwise(0)
    docs = _documents(spark, base).withColumn("found", merkle.leaf_digest("doc_id", "source", "lang", grown, "text"))
    checked = merkle.fold(merkle.manifest(docs, columns, carry=("found",)), "found")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """All vectors as 16 codes of their nearest codebook entries, with the error that this makes."""
    vectors = vector_codes.whole_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    codebooks = vector_codes.train(vectors)
    encoded = vector_codes.with_label_error(vector_codes.encode(vectors, codebooks))
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return encoded.select(F.col("id").alias("vec_id"), digits.alias("code"), "error", "label_error",
                          F.lit(vector_codes.fingerprint(codebooks)).alias("codebooks_sha256"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are long, varied and usual enough for their language to be kept."""
    judged = quality_rules.judge(_documents(spark, base))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "surprise")
