"""Near-duplicate documents by a grouped prefix join on word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a
threshold. In any common order of all shingles, the first few of two similar sets
(their prefixes) must share some. Texts with the same set become one, texts with
equal prefix and size become one group, and only groups with enough shared prefix
shingles are expanded and compared in full.

Only components of links are wanted, so not every pair needs a look. A first pass
links each group to the group that leads most of its shingles, which joins up
large families of copies. The second pass takes all pairs between different
components, so no link that would join two components is missed. It leaves out
pairs whose sketches differ in more places than similar sets can.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from revlens.llm.components import components
from revlens.llm.storage import passing_tables, stored
from revlens.llm.words import run_hashes, word_hashes


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    found = word_hashes(text, lower=True)
    return np.unique(run_hashes(found, min(words, len(found)))) if len(found) else found


def sketch(found: np.ndarray) -> np.ndarray:
    """256 bits: whether an odd number of shingles falls into each of 256 classes.

    Every bit in which two sketches differ takes a shingle that only one set has.
    """
    odd = np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            yield part.column(0), [shingle_set(t, words) for t in part.column(1).to_pylist()]


def common_shingles(texts: DataFrame, words: int, share: float = 0.001, least: int = 20) -> dict[str, np.ndarray]:
    """Shingles that about ``share`` of all texts hold, with their counts, sorted by hash.

    They come last in the order of shingles, so they rarely lead texts to each
    other. There are at most ``1 / share`` times as many as a text has on average.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, words):
            found, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= max(3, share * len(sets))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[often].view(np.int64), 0)), pa.array(np.append(times[often], 0)),
                 pa.array(np.append(np.zeros(often.sum(), np.int64), len(ids)))], ["shingle", "times", "texts"])

    with passing_tables(texts.sparkSession) as passing:
        counts = passing(texts.mapInArrow(count, "shingle bigint, times bigint, texts bigint").groupBy("shingle").agg(
            F.sum("times").alias("times"), F.sum("texts").alias("texts")), "shingle-counts")
        total = counts.agg(F.sum("texts")).first()[0] or 0
        found = counts.where(F.col("times") >= max(least, share * total)).toPandas()
    hashes = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return {"shingle": hashes[order], "times": found["times"].to_numpy(np.int64)[order]}


def _prefixes(common: dict[str, np.ndarray], words: int, percent: int):
    def prefix(found: np.ndarray) -> np.ndarray:
        keep = len(found) - -(-percent * len(found) // 100) + 1
        times = np.zeros(len(found), np.int64)
        if len(common["shingle"]):
            at = np.minimum(np.searchsorted(common["shingle"], found), len(common["shingle"]) - 1)
            times = np.where(common["shingle"][at] == found, common["times"][at], 0)
        return found[np.argsort(times, kind="stable")[:keep]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, words):
            first = [prefix(s) if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                pa.array([p.view(np.int64) for p in first], pa.list_(pa.int64())),
                pa.array([sketch(s) for s in sets], pa.list_(pa.int64()))], ["id", "n", "content", "prefix", "sketch"])

    return run


def _overlap(n: Column, m: Column, percent: int) -> Column:
    """Shared shingles that sets of n and m need."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _may_link(n: Column, m: Column, shared: Column, percent: int) -> Column:
    """Whether sets of n and m with so many shared prefix shingles can be similar.

    The prefix that ends first holds every shingle the two sets share up to there,
    so what is missing in it is missing in the other set.
    """
    missing = lambda size: size - F.ceil(percent * size / 100) + 1 - shared
    return (missing(n) <= n - _overlap(n, m, percent)) | (missing(m) <= m - _overlap(n, m, percent))


def _sketches_fit(n: Column, m: Column, one: Column, two: Column, percent: int) -> Column:
    """Whether sets of n and m with these sketches can be similar; true where a sketch is NULL."""
    apart = sum(F.bit_count(one[i].bitwiseXOR(two[i])) for i in range(4))
    return F.coalesce(apart <= n + m - 2 * _overlap(n, m, percent), F.lit(True))


def _sizes_fit(n: Column, m: Column, percent: int) -> Column:
    return (100 * F.least(n, m) >= percent * F.greatest(n, m))


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with passing_tables(texts.sparkSession) as passing:
        pairs = passing(pairs, "pairs")
        wanted = pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b")).distinct()
        sets = passing(texts.join(wanted, "id", "left_semi").mapInArrow(encode, "id bigint, shingles binary"), "shingle-sets")
        return stored(
            pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(compare, "a bigint, b bigint"), "verified")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """The component of near-duplicates that every document belongs to.

    Letters A-Z count as a-z. A text's set holds its distinct shingles of
    ``words`` words; a shorter text is one shingle. Texts link when their sets'
    Jaccard similarity is ``percent`` / 100 or more. Returns one row per input
    row: ``id_col`` (a bigint), ``n_shingles`` and ``component_id``, the smallest id
    reachable by links. Texts without words, or NULL, link with nothing. Rows
    that repeat an id are near-duplicates of each other if their texts are.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    common = common_shingles(texts, words)
    rows = stored(texts.mapInArrow(
        _prefixes(common, words, percent), "id bigint, n bigint, content binary, prefix array<bigint>, sketch array<bigint>"), "prefixes")
    with passing_tables(docs.sparkSession) as passing:
        # One text for each distinct set, and one group for each distinct prefix and size.
        distinct = passing(rows.where("n > 0").groupBy("content").agg(
            F.min("id").alias("id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
            F.first("sketch").alias("sketch")), "distinct-sets")
        groups = distinct.groupBy("n", "prefix").agg(
            F.min("id").alias("lead"), F.count("*").alias("texts"), F.first("sketch").alias("sketch"))
        groups = passing(groups, "prefix-groups")
        members = passing(
            distinct.join(groups.where("texts > 1").drop("sketch"), ["n", "prefix"]).select("id", "lead", "n", "sketch")
            .unionAll(groups.where("texts = 1").select(F.col("lead").alias("id"), "lead", "n", "sketch")), "group-members")

        by_shingle = Window.partitionBy("shingle")
        shared = passing(
            groups.select("lead", "n", F.explode("prefix").alias("shingle"))
            .withColumn("first", F.min(F.struct("lead", "n")).over(by_shingle))
            .withColumn("holders", F.count("*").over(by_shingle)).where("holders > 1").drop("holders"), "shared-shingles")
        n, m = F.col("n"), F.col("first.n")
        leaders = (
            shared.where((F.col("lead") != F.col("first.lead")) & _sizes_fit(n, m, percent))
            .groupBy("lead", "n", "first").agg(F.count("*").alias("times")).where(_may_link(n, m, F.col("times"), percent))
            .groupBy("lead").agg(F.max_by("first", "times").alias("first")).select(F.col("lead").alias("a"), F.col("first.lead").alias("b")))
        to_lead = members.where("id <> lead").select(F.col("id").alias("a"), F.col("lead").alias("b"))
        links = _verified(leaders.unionAll(to_lead), texts, words, percent)

        known = members.join(components(links), "id", "left").select(
            "id", "lead", F.coalesce("component", "id").alias("component"), "n", "sketch")
        known = passing(known, "first-components")
        spread = known.groupBy("lead").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.when(F.count("*") == 1, F.first("sketch")).alias("sketch"))
        open_groups = passing(shared.drop("first").join(spread, "lead"), "open-groups")
        a, b = open_groups.alias("a"), open_groups.alias("b")
        joined_up = (F.col("a.low") == F.col("b.high")) & (F.col("a.high") == F.col("b.low"))
        group_pairs = (
            a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.lead") < F.col("b.lead")) & ~joined_up
                   & _sizes_fit(F.col("a.n"), F.col("b.n"), percent)
                   & _sketches_fit(F.col("a.n"), F.col("b.n"), F.col("a.sketch"), F.col("b.sketch"), percent))
            .groupBy(F.col("a.lead").alias("one"), F.col("b.lead").alias("two"), F.col("a.n").alias("n"), F.col("b.n").alias("m"))
            .agg(F.count("*").alias("times")).where(_may_link(F.col("n"), F.col("m"), F.col("times"), percent)).select("one", "two")
            .unionAll(spread.where("low <> high").select(F.col("lead").alias("one"), F.col("lead").alias("two"))))
        rest = (
            group_pairs.join(known.toDF("a", "one", "part", "n", "sketch"), "one")
            .join(known.toDF("b", "two", "other_part", "m", "other_sketch"), "two")
            .where((F.col("part") != F.col("other_part"))
                   & _sketches_fit(F.col("n"), F.col("m"), F.col("sketch"), F.col("other_sketch"), percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        found = components(links.unionAll(_verified(rest, texts, words, percent)))
        by_content = stored(distinct.select("content", "id").join(found, "id", "left").select(
            "content", F.coalesce("component", "id").alias("component")), "components")
    return rows.select("id", "n", "content").join(by_content, "content", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns."""
    marked = similar_documents(docs, id_col, text_col, words, percent)
    first = marked.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_first_id")).distinct()
    return docs.join(first, F.col(id_col).cast("bigint").eqNullSafe(F.col("_first_id")), "left_semi")
