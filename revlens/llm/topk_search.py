"""Exact top-k search by inner product with a three-phase uniform threshold.

The components of a vector are cut into ``slices``, and a score is the sum of
one partial score per slice. First, tasks send short lists of their best partial
scores in each slice, with whole scores resolved; the k-th best of a query's
whole scores is a safe cut-off for its result. A vector that reaches the cut-off
must reach ``cut-off / slices`` in one slice at least, so the second pass looks
only at such entries, and the third phase resolves their whole scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import stored

ROWS_AT_ONCE = 1024  # of a task's vectors, against one block of queries


def scaled_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` of whole numbers ``floor(scale * x)``, as doubles.

    Vectors that are NULL or hold NULL, NaN or infinite components are left out.
    """
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(numbers, lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("id"), whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components count as 0, those past ``width`` meet none of a query."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width)
    found, ends = np.zeros((len(column), width)), np.cumsum(lengths)
    for i, (end, n) in enumerate(zip(ends, lengths)):
        found[i, :min(n, width)] = flat[end - n:end][:width]
    return found


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best entries of each query, ties to the smaller row id, each entry once."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    fresh = np.ones(len(query), bool)
    fresh[1:] = (query[1:] != query[:-1]) | (row[1:] != row[:-1]) | (score[1:] != score[:-1])
    query, row, score = query[fresh], row[fresh], score[fresh]
    first = np.searchsorted(query, query, "left")
    keep = np.arange(len(query)) - first < k
    return query[keep], row[keep], score[keep]


def _scan(queries: np.ndarray, query_ids: np.ndarray, k: int, slices: int, cutoff: np.ndarray | None):
    """A pass over all vectors that yields the best entries of each task.

    Without a cut-off, entries come from the k best partial scores per slice;
    with one, from all partial scores that can reach it.
    """
    width = queries.shape[1]
    cuts = np.array_split(np.arange(width), min(slices, max(1, width)))
    own_ids = np.argsort(query_ids)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids, rows = part.column(0).to_numpy(), _matrix(part.column(1), width)
                total, chosen = np.zeros((len(queries), len(ids))), np.zeros((len(queries), len(ids)), bool)
                place = np.searchsorted(query_ids, ids, sorter=own_ids)
                same = np.flatnonzero(query_ids[own_ids[np.minimum(place, len(own_ids) - 1)]] == ids)
                for cut in cuts:
                    partial = queries[:, cut] @ rows[:, cut].T
                    total += partial
                    if cutoff is not None:
                        chosen |= partial >= (cutoff / len(cuts))[:, None]
                    elif len(ids) > k + 1:  # one more, as a query's own row doesn't count
                        np.put_along_axis(chosen, np.argpartition(partial, -k - 1, axis=1)[:, -k - 1:], True, axis=1)
                    else:
                        chosen[:] = True
                chosen[own_ids[place[same]], same] = False
                if cutoff is not None:
                    chosen &= total >= cutoff[:, None]
                q, r = np.nonzero(chosen)
                best = _best(*(np.concatenate(x) for x in zip(best, (q, ids[r], total[q, r]))), k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[best[0]]), pa.array(best[1]), pa.array(best[2].astype(np.int64))], ["query_id", "vec_id", "score"])

    return scan


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, slices: int = 4, block: int = 4096) -> DataFrame:
    """The ``k`` highest whole-number inner products of every query with all other rows.

    Both tables have a unique bigint ``id`` and a ``vector`` of doubles that hold
    whole numbers, as ``scaled_vectors`` makes them. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query
    with fewer than ``k`` candidates gets all of them. Rows that repeat an id and
    vector count once. Queries are taken in blocks of about ``block``, which is
    all that tasks and driver hold of them.
    """
    schema = "query_id bigint, vec_id bigint, score bigint"
    blocks = max(1, -(-queries.count() // block))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = []
    for number in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).dropDuplicates(["id"]).orderBy("id").collect()
        ids = np.array([q["id"] for q in own], np.int64)
        width = max([0, *(len(q["vector"]) for q in own)])
        if not width:
            continue
        matrix = np.array([[*q["vector"], *[0.0] * (width - len(q["vector"]))] for q in own])
        lists = vectors.mapInArrow(_scan(matrix, ids, k, slices, None), schema).distinct()
        kth = (lists.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
               .select("query_id", "score").toPandas())
        cutoff = np.full(len(ids), -np.inf)
        cutoff[np.searchsorted(ids, kth["query_id"].to_numpy(np.int64))] = kth["score"]
        found = vectors.mapInArrow(_scan(matrix, ids, k, slices, cutoff), schema).distinct()
        results.append(stored(found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k), "top-k"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    everything = results[0]
    for result in results[1:]:
        everything = everything.unionAll(result)
    return everything.select("query_id", "rank", "vec_id", "score")
