"""Token ids stored with a static range asymmetric numeral system.

A token set is a folder with two Parquet tables. ``frequencies`` holds one
table of token frequencies, scaled to a power of two, which all blocks share.
``blocks`` holds runs of whole documents in ascending order of their ids; each
block is coded on its own, so any number of tasks can decode at once.

Within a block, neighbouring tokens go to different lanes, each with a 64-bit
state of its own, and all lanes put their overflow into one stream of 32-bit
words. Every ``segment_steps`` steps a checkpoint keeps the lane states, the
place in the stream and a checksum of the ids, so a reader can also start
inside a block and notices damage.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import shared_folder, stored
from revlens.llm.tokens import word_encoder

MAGIC = b"RTB1"
HEADER = struct.Struct("<4sIIII")  # magic, ids, lanes, steps in a segment, segments
LOW = np.uint64(1 << 31)  # states lie in [LOW, LOW << 32)
WORD_BITS = np.uint64(32)


class FrequencyTable:
    """Token frequencies scaled to sum to ``1 << bits``; each token has at least 1."""

    def __init__(self, ids: np.ndarray, scaled: np.ndarray, bits: int):
        self.ids, self.scaled, self.bits = ids.astype(np.uint32), scaled.astype(np.uint64), bits
        self.first = np.cumsum(self.scaled) - self.scaled
        self.place_of = np.zeros(int(self.ids.max()) + 1 if len(self.ids) else 0, np.int64)
        self.place_of[self.ids] = np.arange(len(self.ids))
        self._slots: np.ndarray | None = None

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        order = np.argsort(ids)
        ids, counts = ids[order], counts[order].astype(np.float64)
        bits = max(12, int(np.ceil(np.log2(len(ids) + 1))) + 4)
        total = 1 << bits
        scaled = np.maximum(1, np.floor(counts / counts.sum() * total)).astype(np.int64)
        while (over := int(scaled.sum()) - total) > 0:  # minimum frequencies took too much: the commonest give way
            top = np.argsort(-scaled)[:over]
            scaled[top] -= scaled[top] > 1
        scaled[np.argmax(scaled)] += total - scaled.sum()
        return cls(ids, scaled, bits)

    @property
    def slots(self) -> np.ndarray:
        """The token's place in the table for every slot of the scale."""
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.scaled.astype(np.int64))
        return self._slots


def encode_block(ids: np.ndarray, table: FrequencyTable, most_lanes: int = 512, segment_steps: int = 256) -> bytes:
    """Code ids, all of which are in the table, into one block."""
    lanes = int(min(most_lanes, max(1, len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    at = table.place_of[ids]
    freq, first = table.scaled[at], table.first[at]
    shift, most = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(lanes, LOW, np.uint64)
    words, marks, made = [], [], 0
    for step in range(steps - 1, -1, -1):  # last token first, so that decoding runs forwards
        f, c = freq[step * lanes:(step + 1) * lanes], first[step * lanes:(step + 1) * lanes]
        x = state[:len(f)]
        full = x >= f << most
        out = x[full]
        words.append(out.astype(np.uint32))
        made += len(out)
        x[full] = out >> WORD_BITS
        times = x // f
        x[:] = (times << shift) + (x - times * f) + c
        if step % segment_steps == 0:
            own = ids[step * lanes:(step + segment_steps) * lanes].astype("<u4")
            marks.append((made, zlib.crc32(own.tobytes()), state.copy()))
    marks.reverse()
    places = np.array([made - m[0] for m in marks], "<u4")
    return b"".join([
        HEADER.pack(MAGIC, len(ids), lanes, segment_steps, len(marks)), places.tobytes(),
        np.array([m[1] for m in marks], "<u4").tobytes(), *[m[2].astype("<u8").tobytes() for m in marks],
        *[w.astype("<u4").tobytes() for w in reversed(words)]])


def decode_block(data: bytes, table: FrequencyTable, from_segment: int = 0, to_segment: int | None = None) -> np.ndarray:
    """The ids of a block, or of some of its segments; raises if they are damaged."""
    magic, n, lanes, segment_steps, segments = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token block")
    at = HEADER.size
    places = np.frombuffer(data, "<u4", segments, at)
    sums = np.frombuffer(data, "<u4", segments, at + 4 * segments)
    states = np.frombuffer(data, "<u8", segments * lanes, at + 8 * segments).reshape(segments, lanes)
    words = np.frombuffer(data, "<u4", -1, at + 8 * segments + 8 * segments * lanes).astype(np.uint64)
    to_segment = segments if to_segment is None else min(to_segment, segments)
    size, shift, mask = lanes * segment_steps, np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    parts = []
    for segment in range(from_segment, to_segment):
        state, place = states[segment].astype(np.uint64), int(places[segment])
        found = np.empty(min(size, n - segment * size), np.uint32)
        for start in range(0, len(found), lanes):
            x = state[:len(found) - start]
            slot = x & mask
            symbol = table.slots[slot.astype(np.int64)]
            found[start:start + lanes] = symbol
            x[:] = table.scaled[symbol] * (x >> shift) + slot - table.first[symbol]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << WORD_BITS | words[place:place + len(low)]
            place += len(low)
        ids = table.ids[found]
        if zlib.crc32(ids.astype("<u4").tobytes()) != sums[segment]:
            raise ValueError(f"segment {segment} of a token block is damaged")
        parts.append(ids)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def _raw_blocks(docs: DataFrame, tokenizer: str, end_id: int, block_ids: int, id_type: str) -> DataFrame:
    """Runs of whole documents, in order within each partition of ``docs``, as plain ids.

    ``counts`` says how often a run has each id from 0 on.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        docs_in, lengths, parts, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(parts).astype("<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([docs_in], schema.field(2).type),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([ids.tobytes()], pa.binary()),
                 pa.array([np.bincount(ids).astype("<i8").tobytes()], pa.binary())],
                schema=schema)

        for batch in batches:
            encoder = word_encoder(tokenizer)
            schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(batch.schema.field(0).type)),
                                ("lengths", pa.list_(pa.int64())), ("ids", pa.binary()), ("counts", pa.binary())])
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode_all(some.column(1).to_pylist(), end_id)):
                    docs_in.append(doc_id)
                    lengths.append(len(ids))
                    parts.append(ids)
                    held += len(ids)
                    if held >= block_ids:
                        yield row()
                        before += held
                        docs_in, lengths, parts, held = [], [], [], 0
        if docs_in:
            yield row()

    return docs.mapInArrow(
        collect, f"part int, before bigint, doc_ids array<{id_type}>, lengths array<bigint>, ids binary, counts binary")


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for data in batch.column(0).to_pylist():
            own = np.frombuffer(data, "<i8")
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[:len(own)] += own
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def write_token_set(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, block_ids: int = 1 << 20,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise whole documents and write them as a token set in ascending id order.

    NULL text counts as empty; ``end_id`` closes every document. A block takes
    documents until it has ``block_ids`` ids, and a longer document has a block
    of its own. NULL ids come first; rows that repeat an id are all written,
    ordered by a hash of their text. The frequency table has at most one row
    per id of the tokenizer, so it fits the driver at any corpus size.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(id_col, text_col).repartitionByRange(parts, id_col)
               .sortWithinPartitions(id_col, F.xxhash64(text_col)))
    id_type = docs.schema[id_col].dataType.simpleString()
    raw = stored(_raw_blocks(ordered, tokenizer, end_id, block_ids, id_type), "raw-tokens")
    counts = raw.select("counts").mapInArrow(_add_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    if len(counts):
        table = FrequencyTable.from_counts(counts["id"].to_numpy(), counts["n"].to_numpy())
    else:
        table = FrequencyTable(np.zeros(0), np.zeros(0), 12)
    spark.createDataFrame(
        [(table.bits, table.ids.astype("<u4").tobytes(), table.scaled.astype("<u4").tobytes())],
        "bits int, ids binary, scaled binary").write.parquet(f"{path}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, ids in enumerate(batch.column(4)):
                data = encode_block(np.frombuffer(ids.as_py(), "<u4"), table)
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:4], pa.array([data], pa.binary())],
                                                 [*batch.schema.names[:4], "data"])

    raw.drop("counts").mapInArrow(encode, f"part int, before bigint, doc_ids array<{id_type}>, lengths array<bigint>, data binary"
                   ).write.parquet(f"{path}/blocks")


def read_token_set(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token set: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document.

    ``start`` counts the ids of all documents before it. ``ids`` is binary,
    little-endian unsigned 32-bit.
    """
    saved = spark.read.parquet(f"{path}/frequencies").first()
    table = FrequencyTable(np.frombuffer(saved["ids"], "<u4"), np.frombuffer(saved["scaled"], "<u4"), saved["bits"])
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)
    # One number per writing task, which the driver holds for any corpus.
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + size).alias("size")).orderBy("part").collect()
    part_start = dict(zip([p["part"] for p in parts], np.cumsum([0, *(p["size"] for p in parts)]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, doc_ids, lengths, data in zip(*batch.columns):
                first = part_start[part.as_py()] + before.as_py()
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                ids = decode_block(data.as_py(), table).astype("<u4", copy=False)
                for at in range(0, len(lengths), 1024):
                    end, n = ends[at:at + 1024], lengths[at:at + 1024]
                    own = [ids[e - k:e].tobytes() for e, k in zip(end, n)]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.values.slice(at, len(own)), pa.array(first + end - n), pa.array(n), pa.array(own, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.select("part", "before", "doc_ids", "lengths", "data").mapInArrow(
        decode, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def new_token_set_path(spark: SparkSession) -> str:
    """A folder for a token set that a job writes for itself."""
    return shared_folder(spark, "token-set")
