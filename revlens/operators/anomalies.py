"""Revenue anomaly detection on the daily revenue series.

The features are Spark windows over the daily series of each dataset (one
row per day with rows, so a series is bounded by the calendar, not by the
number of events). The isolation forest has no Spark built-in; it runs per
dataset in ``applyInPandas`` on that bounded series, with NumPy trees.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import by_cols, month_label
from revlens.operators.trends import daily_revenue, monthly_trend

# The forest code ships with the task by value, so executors only need NumPy
# and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("revenue", "dow", "month", "revenue_lag1", "revenue_rolling7")
CONTAMINATION = 0.05  # expected share of anomalous days
MIN_DAYS = 10  # shorter series are not scored
TREES = 100
MAX_SAMPLES = 256
_EULER = 0.5772156649015329


def anomaly_features(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                     daily: DataFrame | None = None) -> DataFrame:
    """Daily revenue with weekday (Monday 0), month, the previous present
    day's revenue (the series mean on the first day) and the mean of up to
    seven rows ending at this one."""
    by = by_cols(by)
    daily = daily_revenue(df, by) if daily is None else daily
    order = Window.partitionBy(*by).orderBy("day")
    trailing = order.rowsBetween(-6, 0)
    return daily.select(
        *by, "day", "revenue",
        F.weekday("day").cast("int").alias("dow"), F.month("day").cast("int").alias("month"),
        F.coalesce(F.lag("revenue").over(order), F.avg("revenue").over(Window.partitionBy(*by))).alias("revenue_lag1"),
        F.avg("revenue").over(trailing).alias("revenue_rolling7"),
    )


def average_path_length(n):
    """Expected path length of an unsuccessful search in a binary search tree
    of ``n`` points: the isolation forest's normaliser c(n)."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + _EULER) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def _grow(x: np.ndarray, idx: np.ndarray, depth: int, limit: int, rng: np.random.Generator, nodes: list) -> int:
    """Append an isolation tree over rows ``idx`` to ``nodes``; return its id."""
    node_id = len(nodes)
    nodes.append(None)
    sub = x[idx]
    spread = sub.max(axis=0) - sub.min(axis=0) if len(idx) else np.zeros(x.shape[1])
    usable = np.flatnonzero(spread > 0)
    if depth >= limit or len(idx) <= 1 or usable.size == 0:
        nodes[node_id] = (-1, 0.0, len(idx), -1, -1)
        return node_id
    feature = int(rng.choice(usable))
    lo, hi = sub[:, feature].min(), sub[:, feature].max()
    split = rng.uniform(lo, hi)
    left = idx[sub[:, feature] < split]
    right = idx[sub[:, feature] >= split]
    left_id = _grow(x, left, depth + 1, limit, rng, nodes)
    right_id = _grow(x, right, depth + 1, limit, rng, nodes)
    nodes[node_id] = (feature, split, len(idx), left_id, right_id)
    return node_id


def _path_lengths(x: np.ndarray, nodes: list) -> np.ndarray:
    """Depth at which each row is isolated, plus c(size) of its leaf; all
    rows descend one level at a time."""
    feature = np.array([n[0] for n in nodes])
    split = np.array([n[1] for n in nodes])
    size = np.array([n[2] for n in nodes])
    left = np.array([n[3] for n in nodes])
    right = np.array([n[4] for n in nodes])
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    rows = np.arange(len(x))
    while True:
        inner = feature[node] >= 0
        if not inner.any():
            break
        f = np.where(inner, feature[node], 0)
        go_left = x[rows, f] < split[node]
        node = np.where(inner, np.where(go_left, left[node], right[node]), node)
        depth += inner
    return depth + average_path_length(size[node])


def isolation_scores(x: np.ndarray, trees: int = TREES, max_samples: int = MAX_SAMPLES,
                     seed: int = 42) -> np.ndarray:
    """Isolation forest score ``-s`` per row, s = 2^(-E[h(x)] / c(psi))."""
    n = len(x)
    psi = min(max_samples, n)
    limit = int(np.ceil(np.log2(max(psi, 2))))
    rng = np.random.default_rng(seed)
    total = np.zeros(n)
    for _ in range(trees):
        sample = rng.choice(n, size=psi, replace=False)
        nodes: list = []
        _grow(x, sample, 0, limit, rng, nodes)
        total += _path_lengths(x, nodes)
    mean_depth = total / trees
    return -np.power(2.0, -mean_depth / average_path_length([psi])[0])


def _score_series(pdf: pd.DataFrame, by: list[str], contamination: float, seed: int,
                  min_days: int) -> pd.DataFrame:
    pdf = pdf.sort_values("day").reset_index(drop=True)
    if len(pdf) < min_days:
        return pdf.iloc[0:0].assign(anomaly=pd.Series(dtype="int32"), anomaly_score=pd.Series(dtype="float64"))
    x = pdf[list(FEATURES)].to_numpy(dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    scores = isolation_scores(z, seed=seed)
    offset = np.percentile(scores, 100.0 * contamination)
    decision = scores - offset
    out = pdf.assign(anomaly=np.where(decision < 0, -1, 1).astype("int32"), anomaly_score=decision)
    return out[out["anomaly_score"] < 0]


def revenue_anomalies(df: DataFrame, by: Iterable[str] = ("dataset_id",), contamination: float = CONTAMINATION,
                      seed: int = 42, min_days: int = MIN_DAYS, features: DataFrame | None = None) -> DataFrame:
    """Days flagged by an isolation forest over the standardised features.

    Only days with a negative score (about ``contamination`` of the days)
    are returned, with ``anomaly = -1``. Series shorter than ``min_days``
    give no rows.
    """
    by = by_cols(by)
    # Series are tiny in bytes but costly in Python, so adaptive execution
    # would pack them all into one task. An explicit repartition by key under
    # the feature windows (which it already satisfies, so they add no
    # shuffle) keeps the series spread over the task slots.
    slots = df.sparkSession.sparkContext.defaultParallelism
    if features is None:
        daily = daily_revenue(df, by).repartition(slots, *by)
        feats = anomaly_features(df, by, daily=daily)
    else:
        feats = features.repartition(slots, *by)
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in feats.schema.fields if f.name in by)
    schema = (f"{key_ddl}, day date, revenue double, dow int, month int, revenue_lag1 double, "
              "revenue_rolling7 double, anomaly int, anomaly_score double")
    cols = [*by, "day", *FEATURES]

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        return _score_series(pdf[cols], by, contamination, seed, min_days)

    return feats.select(*cols).groupBy(*by).applyInPandas(score, schema)


def anomaly_overlay(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                    anomalies: DataFrame | None = None) -> DataFrame:
    """Monthly revenue with each anomalous day's daily revenue placed against
    its month; months without anomalies keep one row with NULL day."""
    by = by_cols(by)
    anomalies = revenue_anomalies(df, by) if anomalies is None else anomalies
    days = anomalies.select(*by, month_label("day").alias("month"), F.col("day").alias("anomaly_day"),
                            F.col("revenue").alias("anomaly_revenue"))
    trend = monthly_trend(df, by).select(*by, "month", F.col("revenue").alias("month_revenue"))
    return trend.join(days, on=[*by, "month"], how="left").select(
        *by, "month", "month_revenue", "anomaly_day", "anomaly_revenue")
