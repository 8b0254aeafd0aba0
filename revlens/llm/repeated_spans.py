"""Passages that repeat word for word across documents, found with fixed-block anchors.

A repeat of 13 words or more always holds one whole block of 7 words of the
earlier text, if that text is cut into blocks from its start. So only the blocks
(anchors) are indexed, every rolling window of 7 words probes them, and only text
around hits is looked at again: its 13-word windows are matched exactly, and
neighbouring matches join up to maximal repeats.

Both rounds send hashes of word runs to the task that owns their range and get
back those that matched. A task first settles what repeats among its own documents
and sends such a hash once, so passages in a large part of all documents cost no
more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.messages import MESSAGE, messages, unpack
from revlens.llm.storage import stored
from revlens.llm.tokens import text_chunks
from revlens.llm.words import run_hashes, word_hashes

CHUNK_WORDS = 1_000_000  # whose hashes a task sends together
OWNER_BYTES = 8 << 20  # of text whose hashes an owner compares at once
ANCHOR = np.uint64(1)  # lowest bit of a probe's hash: set if the window is an indexed block


def _runs(order: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """The number of the run of equal values that each sorted row is in."""
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    return np.cumsum(new)


def _matched(texts: DataFrame, keys_of: Callable, owners: int, kind: type, anchored: bool) -> DataFrame:
    """``id`` and ``keys`` of the runs of each document that matched another's.

    ``keys_of`` gives the hashes of a row. With ``anchored``, a match needs an indexed
    block on one side; without, it needs a document with a smaller id.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, parts, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            doc = np.repeat(np.array(docs, np.int64), [len(p) for p in parts])
            key = np.concatenate(parts)
            plain = key & ~ANCHOR if anchored else key
            order = np.lexsort((doc, plain))
            run = _runs(order, plain)
            first = np.flatnonzero(np.diff(run, prepend=-1))
            head = order[first]
            again = doc[order] != doc[head][run]  # held by a document before it in this task
            sent = key[head]
            if anchored:
                sent = plain[head] | np.maximum.reduceat(key[order] & ANCHOR, first)
                again |= np.logical_or.reduceat(again, first)[run]
            # Settled ones go to an owner as well, who passes them on.
            yield from messages(doc[order][again], plain[order][again].astype(kind), -1 - (doc[order][again] % owners))
            yield from messages(doc[head], sent.astype(kind), ((sent >> np.uint64(33)) % np.uint64(owners)).astype(np.int64))

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                keys = np.unique(keys_of(*row[1:]))
                if len(keys):
                    docs.append(row[0])
                    parts.append(keys)
                    held += len(keys)
                if held >= CHUNK_WORDS:
                    yield from flush()
                    docs, parts, held = [], [], 0
        if docs:
            yield from flush()

    def match(group: pa.Table) -> pa.Table:
        doc, key = unpack(group, kind)
        if group["owner"][0].as_py() >= 0:
            plain = key & ~kind(1) if anchored else key
            order = np.lexsort((doc, plain))
            run = _runs(order, plain)
            first = np.flatnonzero(np.diff(run, prepend=-1))
            if anchored:
                hit = (np.diff(first, append=len(order)) > 1) & (np.maximum.reduceat(key[order] & kind(1), first) > 0)
                hit = hit[run]
            else:
                hit = doc[order] != doc[order][first][run]
            doc, key = doc[order][hit], plain[order][hit]
        return pa.Table.from_batches(messages(doc, key, doc % owners), schema)

    def gather(group: pa.Table) -> pa.Table:
        doc, key = unpack(group, kind)
        order = np.argsort(doc, kind="stable")
        doc, key = doc[order], key[order]
        cuts = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1, append=doc[-1] + 1))
        return pa.table({"id": pa.array(doc[cuts[:-1]], pa.int64()),
                         "keys": pa.array([key[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())})

    schema = pa.schema([("owner", pa.int32()), *[(c, pa.binary()) for c in ("docs", "counts", "keys")]])
    return (texts.mapInArrow(send, MESSAGE).groupBy("owner").applyInArrow(match, MESSAGE)
            .groupBy("owner").applyInArrow(gather, "id bigint, keys binary"))


def _covered(starts: np.ndarray, words: int, length: int) -> np.ndarray:
    """Which of ``words`` words lie in a run of ``length`` that starts at a marked place."""
    change = np.zeros(words + 1, np.int64)
    at = np.flatnonzero(starts)
    np.add.at(change, at, 1)
    np.add.at(change, at + length, -1)
    return np.cumsum(change[:-1]) > 0


def _among(keys: np.ndarray, found: bytes, kind: type) -> np.ndarray:
    return np.isin(keys, np.frombuffer(found, kind))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Cut passages that an earlier document holds as well.

    A word goes if one of the runs of ``window`` words around it also stands in a
    document with a smaller id; runs are judged on the input. Words are what lies
    between ASCII white space, unchanged. Returns one row per input row: ``id_col``
    (a bigint), ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one
    space. NULL texts have no words. Rows that repeat an id count as one document
    in comparisons.
    """
    block = (window + 1) // 2
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    # Each owner answers all others, so there are only as many as the text needs.
    owners = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // OWNER_BYTES

    def probes(words: np.ndarray) -> np.ndarray:
        # 31 bits and the owner tell blocks apart well enough: a false hit only costs a second look.
        return run_hashes(words, block) & ~ANCHOR

    def marked(text: str | None) -> np.ndarray:
        keys = probes(word_hashes(text))
        keys[::block] |= ANCHOR
        return keys

    def near_hits(text: str | None, found: bytes) -> np.ndarray:
        words = word_hashes(text)
        hit = _among(probes(words).astype(np.uint32), found, np.uint32)
        reach = np.concatenate([[0], np.cumsum(hit)])
        windows = run_hashes(words, window, seed=1)
        inside = reach[window - block + 1:][:len(windows)] - reach[:len(windows)]
        return windows[inside > 0]

    hits = _matched(texts, marked, owners, np.uint32, anchored=True)
    looked_at = texts.join(hits, "id").select("id", "text", "keys")
    repeats = stored(_matched(looked_at, near_hits, owners, np.uint64, anchored=False), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    own = [w for chunk in text_chunks(text) for w in chunk.split()]
                    gone = np.zeros(len(own), bool)
                    if found:
                        windows = run_hashes(word_hashes(text), window, seed=1)
                        gone = _covered(_among(windows, found, np.uint64), len(own), window)
                        kept = b" ".join([own[i] for i in np.flatnonzero(~gone)])
                    else:
                        kept = b" ".join(own)
                    rows.append((len(own), int(gone.sum()), kept.decode()))
                n, removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                                 [id_col, "n_words", "n_removed", "kept_text"])

    return texts.join(repeats, "id", "left").select("id", "text", "keys").mapInArrow(
        cut, f"`{id_col}` bigint, n_words bigint, n_removed bigint, kept_text string")
