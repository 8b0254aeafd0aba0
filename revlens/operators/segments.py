"""RFM features, standardisation and k-means segments.

K-means looks for its clusters twice. First the users of each dataset are summed
up in at most ``GRID ** 3`` cells of a grid, and one task per dataset runs all
seeded starts on the mean points of its cells, weighted by their users. Then the
centres of the best start are settled over all users, in DataFrame passes that
end when no user changes cluster; few are needed, as the centres start close to
where they end. No task ever holds the users of a whole dataset, and centres
stay in tables, so neither many users nor many datasets burden the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import by_cols, whole_days
from revlens.operators.rollups import user_rollup

SEGMENT_NAMES = ("Champions", "Loyal", "At Risk", "Hibernating")  # by mean monetary, highest first
FEATURES = ("recency", "frequency", "monetary")


def rfm_features(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                 rollup: DataFrame | None = None) -> DataFrame:
    """Per user: whole days from their last date to the dataset's latest date,
    rows with a revenue value (zero and negative included) and revenue sum."""
    by = by_cols(by)
    users = user_rollup(df, by) if rollup is None else rollup
    latest = users.groupBy(*by).agg(F.max("last_date").alias("_latest"))
    return users.where(F.col("user_id").isNotNull()).join(latest, on=by).select(
        *by, "user_id",
        whole_days(F.col("last_date"), F.col("_latest")).cast("bigint").alias("recency"),
        F.col("priced_rows").cast("bigint").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )


def standardize(df: DataFrame, cols: Iterable[str], by: Iterable[str] = ("dataset_id",),
                prefix: str = "z_") -> DataFrame:
    """Add ``z_<col>`` = (x - mean) / population deviation per ``by`` group;
    0 where the deviation is 0."""
    by = by_cols(by)
    cols = list(cols)
    stats = df.groupBy(*by).agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in cols],
                                *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in cols])
    out = df.join(stats, on=by)
    for c in cols:
        z = F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}")).otherwise(F.lit(0.0))
        out = out.withColumn(f"{prefix}{c}", z)
    return out.drop(*[f"_mean_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def rfm_zscores(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                features: DataFrame | None = None) -> DataFrame:
    """Standardised RFM features of users with a dated row."""
    by = by_cols(by)
    feats = rfm_features(df, by) if features is None else features
    z = standardize(feats.where(F.col("recency").isNotNull()), FEATURES, by)
    return z.select(*by, "user_id", *[f"z_{c}" for c in FEATURES])


GRID = 40  # cells along each of the three features


def _cells(points: DataFrame, by: list[str], dims: int) -> DataFrame:
    """Users (``n``) and mean point of every occupied grid cell.

    Cells are even in asinh of a value: fine near the mean, where most users
    are, and wide where single users lie far out.
    """
    scaled = [F.asinh(f"p{i}") for i in range(dims)]
    ends = points.groupBy(*by).agg(*[F.min(scaled[i]).alias(f"lo{i}") for i in range(dims)],
                                   *[F.max(scaled[i]).alias(f"hi{i}") for i in range(dims)])
    cell = [F.least(F.floor(F.coalesce(F.try_divide((scaled[i] - F.col(f"lo{i}")) * F.lit(GRID), F.col(f"hi{i}") - F.col(f"lo{i}")),
                                       F.lit(0.0))), F.lit(GRID - 1)).alias(f"g{i}") for i in range(dims)]
    return points.join(ends, on=by).groupBy(*by, *cell).agg(
        *[F.avg(f"p{i}").alias(f"p{i}") for i in range(dims)], F.count(F.lit(1)).alias("n"))


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and its squared distance."""
    far = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
    nearest = far.argmin(axis=1)
    return nearest, far[np.arange(len(points)), nearest]


def _seed(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding: each next centre is drawn by its squared distance to those before."""
    centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centres) < k:
        pull = weights * _nearest(points, np.array(centres))[1]
        if not pull.sum() > 0:
            break
        centres.append(points[rng.choice(len(points), p=pull / pull.sum())])
    return np.array(centres)


def best_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int, seed: int) -> np.ndarray:
    """Centres of the start with the lowest weighted within-cluster sum of squares."""
    best, least = None, np.inf
    for start in range(starts):
        centres = _seed(points, weights, k, np.random.default_rng([seed, start]))
        nearest, far = _nearest(points, centres)
        while True:
            sums = np.stack([np.bincount(nearest, weights * x, len(centres)) for x in points.T], axis=1)
            users = np.bincount(nearest, weights, len(centres))[:, None]
            centres = np.where(users > 0, sums / np.maximum(users, 1), centres)
            before, (nearest, far) = (weights * far).sum(), _nearest(points, centres)
            if not (weights * far).sum() < before * (1 - 1e-9):
                break
        if (weights * far).sum() < least:
            best, least = centres, (weights * far).sum()
    return best


# Squared shift, relative to the centres, that sums in another order may give to centres that stand still.
ROUNDING = 1e-18


def kmeans(points: DataFrame, by: Iterable[str], k: int = 4, starts: int = 10, seed: int = 42) -> DataFrame:
    """Lloyd's k-means per ``by`` group on the ``point`` array column.

    Returns ``by``, ``user_id`` and ``segment`` (0..k'-1) where k' = min(k,
    distinct points of the group). The best of ``starts`` seeded starts on the
    group's grid cells goes on over all users until none changes cluster.
    ``points`` must hold ``by``, ``user_id`` and ``point``.
    """
    by = by_cols(by)
    head = points.select("point").take(1)
    if not head:  # no points, so no clusters
        return points.select(*by, "user_id", F.lit(0).alias("segment"))
    dims = len(head[0]["point"])
    pts = points.select(*by, "user_id", *[F.col("point")[i].alias(f"p{i}") for i in range(dims)]).checkpoint(eager=True)
    features = [f"p{i}" for i in range(dims)]

    def start(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(features)  # the same draws in every run
        centres = best_centres(cells[features].to_numpy(), cells["n"].to_numpy(float), k, starts, seed)
        keys = {b: cells[b].iloc[0] for b in by}
        return pd.DataFrame([{**keys, "centres": [list(c) for c in centres]}])

    keys = T.StructType([f for f in pts.schema.fields if f.name in by])
    schema = T.StructType([*keys.fields, T.StructField("centres", T.ArrayType(T.ArrayType(T.DoubleType())))])
    centres = _cells(pts, by, dims).groupBy(*by).applyInPandas(start, schema).checkpoint(eager=True)

    def assign(users: DataFrame, centres: DataFrame) -> DataFrame:
        far = []
        for j in range(k):
            centre = F.get("centres", F.lit(j))  # NULL in groups with fewer centres
            terms = [(F.col(f"p{i}") - centre[i]) * (F.col(f"p{i}") - centre[i]) for i in range(dims)]
            far.append(reduce(add, terms))
        away = F.least(*far)
        nearest = (F.array_position(F.array(*far), away) - F.lit(1)).cast("int")
        return users.join(centres, on=by).withColumns({"segment": nearest, "away": away})

    # Points that share a cell can leave a group short of centres; its farthest user then becomes one.
    missed = F.when((F.size("centres") < F.lit(k)) & (F.col("away") > F.lit(ROUNDING)),
                    F.struct("away", F.array(*features).alias("point")))
    moving = centres
    settled = []
    while not moving.isEmpty():
        means = assign(pts, moving).groupBy(*by, "segment").agg(
            F.array(*[F.avg(p) for p in features]).alias("mean"), F.max(missed).alias("missed"))
        means = means.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("segment", "mean"))).alias("means"),
                                       F.max("missed").alias("missed"))
        moved = moving.withColumnRenamed("centres", "old").join(means, on=by).withColumn("new", F.transform(
            "old", lambda c, j: F.coalesce(F.try_element_at("means", j), c)))
        old, new = F.flatten("old"), F.flatten("new")
        shift = F.aggregate(F.zip_with(old, new, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
        size = F.aggregate(old, F.lit(1.0), lambda total, x: total + x * x)
        added = F.when(F.col("missed").isNull(), F.col("new")).otherwise(F.concat("new", F.array("missed.point")))
        moved = moved.select(*by, added.alias("centres"), (F.col("missed").isNotNull() | (
            shift > F.lit(ROUNDING) * size)).alias("moves")).checkpoint(eager=True)
        settled.append(moved.where(~F.col("moves")).drop("moves"))
        moving = moved.where("moves").drop("moves")
    return assign(pts, reduce(DataFrame.unionByName, settled)).select(*by, "user_id", "segment")


def rfm_segments(df: DataFrame, by: Iterable[str] = ("dataset_id",), k: int = 4, starts: int = 10,
                 seed: int = 42, rollup: DataFrame | None = None) -> DataFrame:
    """Cluster users on standardised RFM and name the clusters by mean
    monetary value, highest first (Champions, Loyal, At Risk, Hibernating)."""
    by = by_cols(by)
    feats = rfm_features(df, by, rollup)
    z = rfm_zscores(df, by, feats)
    points = z.select(*by, "user_id", F.array(*[F.col(f"z_{c}") for c in FEATURES]).alias("point"))
    clusters = kmeans(points, by, k=k, starts=starts, seed=seed)
    members = clusters.join(feats, on=[*by, "user_id"])
    rank = Window.partitionBy(*by).orderBy(F.col("_mean").desc(), F.col("segment"))
    names = (members.groupBy(*by, "segment").agg(F.avg("monetary").alias("_mean"))
             .withColumn("_rank", F.row_number().over(rank))
             .withColumn("segment_name", F.element_at(F.array(*[F.lit(n) for n in SEGMENT_NAMES]), F.col("_rank")))
             .select(*by, "segment", "segment_name"))
    return members.join(names, on=[*by, "segment"]).select(
        *by, "user_id", "recency", "frequency", "monetary", "segment", "segment_name")


def segment_sizes(segments: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Users and share per named segment."""
    by = by_cols(by)
    counts = segments.groupBy(*by, "segment_name").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(*by, "segment_name", "count",
                         (F.col("count") / F.sum("count").over(Window.partitionBy(*by))).alias("share"))


def rfm_top_users(segments: DataFrame, by: Iterable[str] = ("dataset_id",), n: int = 20,
                  order_by: str = "user_id") -> DataFrame:
    """The first ``n`` users per dataset by user id (or by monetary value,
    highest first, with ``order_by='monetary'``), with RFM and segment.

    The filter on the row number lets Spark keep only the first ``n`` rows
    per dataset in each task before the shuffle (a group limit), so a large
    dataset is never sorted in one task.
    """
    by = by_cols(by)
    if order_by == "monetary":
        order = [F.col("monetary").desc(), F.col("user_id")]
    else:
        order = [F.col("user_id")]
    ranked = segments.withColumn("position", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("position") <= n).select(
        *by, F.col("position").cast("int").alias("position"), "user_id", "recency", "frequency", "monetary",
        "segment_name")
