"""Manifests of a dataset as hash trees whose parents keep their hash states.

Every document is a leaf, every value of ``tree_col`` (such as the language) has a
binary tree over its leaves, and one more tree joins their roots. A parent hashes
the hexadecimal digests of its children. It retains the state of that hash before
each child, so a changed child is folded in by resuming the state before it, with
the new digest and what stands to its right; nothing to its left is hashed again.

Trees are built in parts of 4096 neighbouring leaves, one part a group, then
over the digests of the parts in the same way. So no task holds more than that,
however many documents a tree has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.sha256 import START, absorb, as_hex, finish
from revlens.llm.storage import stored

PART_LEVELS = 12  # a part of a tree has up to 2 ** 12 leaves
STEP = np.dtype([("state", "<u4", 8), ("sibling", "<u4", 8), ("kind", "<u4")])  # one level of a path to the root
ALONE, LEFT, RIGHT = range(3)  # an only child, or which of two


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of values, each as its UTF-8 length, a colon and the value, or ``-`` if NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Add each row's ``place`` (from 0) among the rows of equal ``by``, and their number as ``size``.

    Rows are sorted over all tasks; only the number of rows a task has of each
    ``by`` is summed up afterwards.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in [*by, *order]]
    ranged = stored(rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "sorted-leaves")
    own = Window.partitionBy(F.lit(0), *by)
    counts = (ranged.groupBy("task", *by).agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select(F.col("task").alias("_task"), *[F.col(c).alias(f"_{c}") for c in by], "first",
                      (F.sum("n").over(own.orderBy("task")) - F.col("n")).alias("before"), F.sum("n").over(own).alias("size")))
    same = F.col("task") == F.col("_task")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return ranged.join(counts, same).select(
        *rows.columns, "size", (F.col("before") + F.col("at") - F.col("first")).alias("place"))


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(-1, 8).astype(np.uint32)


def _levels(size: int) -> int:
    return min(PART_LEVELS, (size - 1).bit_length())


def _parents(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digests one level up, and each parent's hash state before its second child."""
    blocks, pairs = as_hex(digests), len(digests) // 2
    states = absorb(np.tile(START, (len(digests) - pairs, 1)), blocks[0::2])
    return np.concatenate([finish(absorb(states[:pairs], blocks[1::2]), np.full(pairs, 2)),
                           finish(states[pairs:], np.ones(len(states) - pairs))]), states


def _root_of_part(part: pa.Table) -> pa.Table:
    part = part.sort_by("place")
    digests, size = _digests(part["digest"]), part["size"][0].as_py()
    for _ in range(_levels(size)):
        digests, _ = _parents(digests)
    return pa.table({"tree": part["tree"].slice(0, 1), "size": [-(-size >> PART_LEVELS)], "place": [part["place"][0].as_py() >> PART_LEVELS],
                     "digest": [digests.astype(">u4").tobytes()]})


def _paths_in_part(part: pa.Table, above: pa.Table) -> pa.Table:
    """Add to every node of a part its steps to the root, and the roots it is below."""
    part = part.sort_by("place")
    digests, places, steps = _digests(part["digest"]), np.arange(len(part)), []
    for _ in range(_levels(part["size"][0].as_py())):
        parents, states = _parents(digests)
        step = np.zeros(len(digests), STEP)
        step["state"], step["state"][1::2] = START, states[:len(digests) // 2]
        step["kind"][0::2], step["kind"][1::2] = LEFT, RIGHT
        paired = len(digests) & ~1
        step["kind"][paired:] = ALONE
        step["sibling"][:paired] = digests[np.arange(paired) ^ 1]
        steps.append(step[places])
        digests, places = parents, places >> 1
    upper = np.frombuffer(above["path"][0].as_py(), STEP)
    paths = np.concatenate([*[s[:, None] for s in steps], np.tile(upper, (len(part), 1))], axis=1)
    width = paths.shape[1] * STEP.itemsize
    column = pa.Array.from_buffers(pa.binary(), len(part), [
        None, pa.py_buffer((np.arange(len(part) + 1) * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(paths))])
    roots = pa.array([above["roots"][0].as_py()] * len(part), pa.binary())
    return part.append_column("path", column).append_column("roots", roots)


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves of all trees, then the digests of their parts, up to one digest a tree."""
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        nodes = levels[-1].select("tree", "size", "place", "digest")
        levels.append(stored(nodes.groupBy("tree", F.shiftright("place", PART_LEVELS).alias("part"))
                             .applyInArrow(_root_of_part, _schema(nodes)), "tree-parts"))
        most = -(-most >> PART_LEVELS)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path`` and ``roots``, given those of every tree's root."""
    for nodes in reversed(levels[:-1]):
        parts = nodes.withColumn("part", F.shiftright("place", PART_LEVELS))
        above = tops.select("tree", F.col("place").alias("part"), "path", "roots")
        tops = (parts.groupBy("tree", "part").cogroup(above.groupBy("tree", "part"))
                .applyInArrow(_paths_in_part, f"{_schema(parts)}, path binary, roots binary"))
    return tops


def manifest(docs: DataFrame, columns: tuple[str, ...], id_col: str = "doc_id", tree_col: str = "lang",
             carry: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of ``docs``: where each document stands in the trees.

    Returns ``id_col``, the ``carry`` columns, ``leaf`` (digest of ``columns``),
    ``subroot`` (of its tree), ``root`` (of all) and ``path``, the retained hash
    states and siblings up to the root. Leaves are in the order of their ids,
    trees in the order of their names, NULL first. Rows that repeat an id are
    leaves of their own, ordered by digest. An empty table gives no rows.
    """
    leaves = docs.select(F.col(tree_col).alias("tree"), F.col(id_col).alias("id"), F.unhex(leaf_digest(*columns)).alias("digest"),
                         F.struct(id_col, *carry).alias("row"))
    levels = _climb(stored(_numbered(leaves, ["tree"], ["id", "digest"]), "leaves"))
    subroots = levels[-1].select("tree", "digest").withColumnRenamed("tree", "name")
    forest = _climb(stored(_numbered(subroots, [], ["name"]).withColumn("tree", F.lit(0)), "subroots"))
    top = forest[-1].select("*", F.lit(b"").alias("path"), F.col("digest").alias("roots"))
    trees = _descend(forest, top).select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path",
                                         F.concat("digest", "roots").alias("roots"))
    if len(levels) == 1:  # no tree has more than one leaf
        found = levels[0].join(trees.withColumnRenamed("tree", "name"), F.col("tree").eqNullSafe(F.col("name")))
    else:
        found = _descend(levels, stored(trees, "trees"))
    part = lambda start: F.lower(F.hex(F.substring("roots", start, 32)))
    return found.select("row.*", F.lower(F.hex("digest")).alias("leaf"), part(1).alias("subroot"), part(33).alias("root"), "path")


def fold(entries: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Add ``folded_root``, the root if a leaf had the digest in ``leaf_col``, and ``siblings``.

    ``siblings`` joins the digests of all siblings from the leaf up to the root.
    Each row is folded on its own, with all other leaves as they were.
    """
    def resume(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                rows = batch.slice(at, 4096)
                paths = [np.frombuffer(p, STEP) for p in rows.column("path").to_pylist()]
                digests = _digests(pa.chunked_array([pa.array(map(bytes.fromhex, rows.column(leaf_col).to_pylist()), pa.binary())]))
                lengths = np.array([len(p) for p in paths])
                siblings = [[] for _ in paths]
                for level in range(lengths.max()):
                    own = np.flatnonzero(lengths > level)
                    step = np.array([paths[i][level] for i in own], STEP)
                    states = absorb(step["state"], as_hex(digests[own]))
                    others, left = as_hex(step["sibling"]), step["kind"] == LEFT
                    states[left] = absorb(states[left], others[left])
                    digests[own] = finish(states, np.where(step["kind"] == ALONE, 1, 2))
                    for i, kind, block in zip(own, step["kind"], others.astype(">u4")):
                        if kind != ALONE:
                            siblings[i].append(block.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([d.tobytes().hex() for d in digests.astype(">u4")]), pa.array([b"".join(s).decode() for s in siblings])],
                    [*rows.schema.names, "folded_root", "siblings"])

    return entries.mapInArrow(resume, f"{_schema(entries)}, folded_root string, siblings string")
