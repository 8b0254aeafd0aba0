"""Numbers sent from documents to the tasks that own their range, packed tightly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MESSAGE = "owner int, docs binary, counts binary, keys binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes each as the largest needs, which the first byte tells."""
    kind = np.min_scalar_type(int(numbers.max()))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1)


def messages(docs: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Keys of documents packed into one row for each owner.

    An owner gets few keys of a document, so ids take much of the room: ``docs`` holds
    the first one and the steps from each to the next.
    """
    order = np.lexsort((docs, owners))
    docs, keys, owners = docs[order], keys[order], owners[order]
    cuts = np.flatnonzero(np.diff(owners, prepend=owners[0] - 1, append=owners[-1] + 1)) if len(owners) else np.zeros(1, int)
    rows = []
    for i, j in zip(cuts[:-1], cuts[1:]):
        first = np.flatnonzero(np.diff(docs[i:j], prepend=docs[i] - 1))
        own = docs[i:j][first]
        steps = np.diff(own, prepend=own[:1]).view(np.uint64)
        rows.append((int(owners[i]), own[:1].tobytes() + _packed(steps), _packed(np.diff(first, append=j - i)), keys[i:j].tobytes()))
    if rows:
        owner, *rest = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int32()), *[pa.array(x, pa.binary()) for x in rest]],
                                         ["owner", "docs", "counts", "keys"])


def unpack(group: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The document and key of every entry that one owner got."""
    docs = []
    for own, counts in zip(group["docs"].to_pylist(), group["counts"].to_pylist()):
        ids = np.frombuffer(own, np.int64, 1) + np.cumsum(_unpacked(own[8:]).astype(np.int64))
        docs.append(np.repeat(ids, _unpacked(counts)))
    return np.concatenate(docs), np.concatenate([np.frombuffer(k.as_py(), kind) for k in group["keys"]])
