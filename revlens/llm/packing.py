"""Packing documents into sequences of fixed length by the sum-of-squares rule.

A sequence that still has room is an open bin, and its gap is the room left.
Every piece goes where the sum over all gaps of (open bins with that gap)
squared becomes smallest. That keeps the open bins spread over many different
gaps, so that later pieces find one they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored
from revlens.llm.tokens import word_encoder

_TAKEN = np.iinfo(np.int64).max


class OpenBins:
    """The open bins of one packing, by gap."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)  # at gap 0 and at a new bin's gap always 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into a bin; returns the bin and the offset in it."""
        before, after = self.count[length:], self.count[:self.capacity - length + 1]
        change = 2 * (after - before) + 2
        change[0] -= 1
        change[-1] -= 1
        usable = before > 0
        usable[-1] = True
        gap = length + int(np.argmin(np.where(usable, change, _TAKEN)))
        if gap == self.capacity:
            number, self.made = self.made, self.made + 1
        else:
            number = self.bins[gap].pop()
            self.count[gap] -= 1
        if gap > length:
            self.bins[gap - length].append(number)
            self.count[gap - length] += 1
        return number, self.capacity - gap


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text", most_words: int = 700_000) -> DataFrame:
    """Documents as token ids in pieces of at most ``capacity``.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit). ``end_id`` closes every document, so an empty or NULL text has one
    piece of one id. Only longer documents are cut, into full pieces and a rest.
    A Python process remembers the ids of ``most_words`` words; fewer save memory
    and cost time.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = word_encoder(tokenizer, most_words)
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows: list[tuple] = []
                for i, ids in enumerate(encoder.encode_all(part.column(1).to_pylist(), end_id)):
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append((i, piece, start, len(own), own.astype("<u4").tobytes()))
                doc, piece, start, length, data = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(data, pa.binary())],
                    [id_col, "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, capacity: int = 4096, order: tuple[str, ...] = ("doc_id", "piece"),
         task_pieces: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Every task packs about ``task_pieces`` pieces into sequences of its own
    and holds only its open bins in memory; all other columns pass through.
    Pieces arrive in the order of a hash, but the shortest fifth comes last
    and fills the gaps that are left. ``order`` names the columns to hash; the
    others decide between pieces that are equal in these, so a task that runs
    again packs alike. Lengths lie between 1 and ``capacity``.
    """
    count, short = pieces.agg(F.count("*"), F.approx_percentile("length", 0.2)).first()
    tasks = max(1, round(count / task_pieces))
    late = F.when(F.col("length") <= F.lit(short), -F.col("length"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            at = [bins.place(n) for n in batch.column(batch.schema.get_field_index("length")).to_pylist()]
            number, offset = zip(*at) if at else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + n for n in number], pa.int64()), pa.array(offset, pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.repartition(tasks, F.xxhash64(*order))
        .sortWithinPartitions(F.asc_nulls_first(late), F.xxhash64(*order, F.lit(1)), *order, *[c for c in pieces.columns if c not in order])
        .mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint"))


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096,
                     id_col: str = "doc_id", text_col: str = "text", most_words: int = 250_000) -> DataFrame:
    """Tokenise whole documents and pack their pieces, ids included.

    A task that packs sorts and holds many pieces, so it gets their lengths only. The
    ids join their places afterwards. 64 neighbouring pieces travel together there, as
    copies of a document stand side by side and compress well.
    """
    near = F.shiftright("_row", 6).alias("_near")
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col, most_words)
                    .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    packed = pack(pieces.select(id_col, "piece", "length", "_row"), capacity, (id_col, "piece"))
    places = stored(packed.groupBy(near).agg(F.map_from_entries(
        F.collect_list(F.struct("_row", F.struct("sequence_id", "offset")))).alias("_places")), "places")
    own = F.col("_places")[F.col("_row")]
    return (pieces.select("*", near).join(places, "_near")
            .withColumns({"sequence_id": own["sequence_id"], "offset": own["offset"]}).drop("_near", "_row", "_places"))
