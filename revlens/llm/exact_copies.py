"""Exact copies found by sorting whole contents.

Texts are normalised by deleting ASCII white space, range-partitioned on their
bytes with sampled splitters and sorted externally, so equal texts lie side by
side and are told apart by comparing neighbours in full. The splitters hold
only the head of a text, which keeps the driver's sample small. Texts and heads
that many documents share are dealt over ``salts`` sub-keys, so their rows
spread over many partitions; sub-groups are then joined up by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 64) -> DataFrame:
    """Say for every document which one of its exact copies stays.

    Returns one row per input row: ``id_col``, ``keep_id`` (the longest
    original text by code points, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. NULL texts are copies
    of empty ones. A NULL id sorts after all others. Of rows that repeat an id
    and text exactly one is kept. Other columns are ignored.
    """
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.char_length(text), F.lit(0)).alias("chars"),
        without_white_space(text).alias("content"), F.pmod(F.xxhash64(id_col), F.lit(salts)).alias("salt"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("head", F.left("content", F.lit(32)))
    in_group = Window.partitionBy("head", "salt", "content").orderBy(F.desc("chars"), F.asc_nulls_last("id"))
    ranked = stored(
        rows.repartitionByRange(parts, "head", "salt")
        .select("id", "chars", "salt", "content", F.row_number().over(in_group).alias("place"))
        .select("id", "chars", "salt", "place", F.sha2("content", 256).alias("digest")), "copies")

    # Each sub-group has one first row; the best of these is the row to keep.
    same_text = Window.partitionBy("digest")
    best = F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))
    groups = (
        ranked.groupBy("digest", "salt").agg(F.count("*").alias("size"), F.min(best).alias("best"))
        .select("digest", "salt", F.sum("size").over(same_text).alias("group_size"),
                F.min("best").over(same_text).alias("winner"), "best"))
    first = (F.col("place") == 1) & (F.col("best") == F.col("winner"))
    return ranked.join(groups, ["digest", "salt"]).select(
        F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"), "group_size",
        F.coalesce(first, F.col("place") == 1).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies, with all their columns."""
    digest = F.sha2(without_white_space(F.col(text_col)), 256)
    kept = copy_groups(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    repeats = Window.partitionBy("_kept_id", "_kept_digest").orderBy(F.desc(F.char_length(text_col)))
    return (
        docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")) & (digest == F.col("_kept_digest")))
        .withColumn("_repeat", F.row_number().over(repeats)).where("_repeat = 1")
        .drop("_kept_id", "_kept_digest", "_repeat"))
