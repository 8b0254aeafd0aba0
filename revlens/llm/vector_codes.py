"""Compressing vectors to one small code for each of their parts.

Vectors of whole numbers are cut into equal parts, and every part position has a
codebook. A part's code is the nearest entry of its codebook. To find it fast,
space is cut into grid cells: the first part that falls into a cell works out which
entries can be nearest to any point of the cell, by their least and greatest
distances to its box, and later parts are compared with those entries alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored

_MOST_CELLS = 50_000  # remembered for a part position before its memory starts anew
_LARGEST = 1 << 24  # components must be smaller, so that squared distances stay exact


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                  scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` of whole numbers ``floor(scale * x)``.

    Vectors that are NULL or hold NULL, NaN or infinite components are left out.
    """
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(numbers, lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"))


class NearestEntries(dict):
    """Finds the nearest entry of one codebook, remembering what each grid cell needs."""

    def __init__(self, entries: np.ndarray):
        super().__init__()
        self.entries = entries
        spread = np.median(np.ptp(entries, axis=0)) if entries.size else 0
        self.width = max(1, int(spread) // 8)  # of a cell, in each dimension
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []  # cells with a place, but no candidates yet
        self.starts = np.zeros(1, np.int64)  # of each cell's candidates, with the end of the last
        self.near = np.zeros(0, np.int64)

    def __missing__(self, cell: bytes) -> int:
        place = self[cell] = len(self)
        self.new.append(cell)
        return place

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For every cell, which entries some point of it may be nearest to, ties included."""
        low = (cells * self.width)[:, None]
        high = low + self.width - 1
        least = np.square(np.maximum(0, np.maximum(low - self.entries, self.entries - high))).sum(axis=2)
        most = np.square(np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def _learn(self, dimensions: int, together: int = 512) -> None:
        cells = np.frombuffer(b"".join(self.new), np.int64).reshape(len(self.new), dimensions)
        found = [self.candidates(cells[at:at + together]) for at in range(0, len(cells), together)]
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate([f.sum(axis=1) for f in found]))])
        self.near = np.concatenate([self.near, *[np.nonzero(f)[1] for f in found]])
        self.new = []

    def find(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each row's nearest entry; ties go to the lower index."""
        if len(self) > _MOST_CELLS:
            self._forget()
        cells = np.ascontiguousarray(rows // self.width)
        keys = cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel().tolist() if cells.shape[1] else [b""] * len(rows)
        at = np.fromiter(map(self.__getitem__, keys), np.int64, len(rows))
        if self.new:
            self._learn(cells.shape[1])
        own = self.starts[at + 1] - self.starts[at]  # candidates of each row
        first = np.cumsum(own) - own
        entry = self.near[np.repeat(self.starts[at] - first, own) + np.arange(own.sum())]
        distance = np.square(np.repeat(rows, own, axis=0) - self.entries[entry]).sum(axis=1)
        best = np.minimum.reduceat(distance * len(self.entries) + entry, first)
        return best % len(self.entries), best // len(self.entries)


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as (row, part, component); components that a shorter vector lacks are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if len(flat) and np.abs(flat).max() >= _LARGEST:
        raise ValueError(f"vector components must lie within {_LARGEST} after scaling")
    found = np.zeros((len(column), parts * width), np.int64)
    found[np.arange(parts * width) < lengths[:, None]] = flat
    return found.reshape(len(column), parts, width)


def _nearest(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, rows: int = 4096) -> Iterator[tuple]:
    """Slices of batches with their vectors in parts, codes and squared distances."""
    parts, _, width = codebooks.shape
    finders = [NearestEntries(entries) for entries in codebooks]
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            own = batch.slice(at, rows)
            vectors = _parts(own.column("vector"), parts, width)
            found = [finder.find(vectors[:, p]) for p, finder in enumerate(finders)]
            yield own, vectors, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the rounded-down mean of the parts nearest to it; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for _, rows, codes, _ in _nearest(batches, codebooks):
            for p in range(parts):
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(sums[p], codes[:, p], rows[:, p])
        part, entry = np.nonzero(counts)
        place = np.tile(np.arange(width), len(part))
        part, entry = np.repeat(part, width), np.repeat(entry, width)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, place, sums[part, entry, place], counts[part, entry])],
                                         ["part", "entry", "place", "total", "n"])

    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    moved = codebooks.copy()
    for r in (vectors.select("vector").mapInArrow(add_up, "part bigint, entry bigint, place bigint, total bigint, n bigint")
              .groupBy("part", "entry", "place").agg(exact("total"), exact("n")).collect()):  # one row per number in the codebooks
        moved[r.part, r.entry, r.place] = int(r.total) // int(r.n)
    return moved


def train(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vectors`` as ``whole_vectors`` makes them.

    They start as the parts of the vectors with the smallest ids; each round moves
    every entry to the mean of its parts over the whole table. Vectors are as long
    as the longest of all, with zeros behind, up to a multiple of ``parts``.
    With fewer vectors than ``entries``, there are fewer entries.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = _parts(first, parts, width).transpose(1, 0, 2).copy() if len(first) else np.zeros((parts, 0, width), np.int64)
    for _ in range(rounds if len(first) else 0):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``codes`` (one number a part, in order) and ``error``, the squared distance to what they stand for."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, _, code, distance in _nearest(batches, codebooks):
            lists = pa.ListArray.from_arrays(np.arange(len(code) + 1, dtype=np.int32) * code.shape[1], code.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([own.column("id"), own.column("label"), lists, pa.array(distance.sum(axis=1))],
                                             ["id", "label", "codes", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("id", "label", "vector").mapInArrow(
        codes, f"id {kinds['id']}, label {kinds['label']}, codes array<int>, error bigint")


def with_label_error(encoded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error of all rows with the same label; NULL labels count as one."""
    encoded = stored(encoded, "vector-codes")
    sums = encoded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return encoded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, by part, entry and component."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
