"""K-means segments, the isolation forest and exact quantiles, checked
against planted structure and brute-force NumPy versions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import anomalies, segments


def planted_users(spark, groups, per_group=30, seed=1):
    """Made-up users in well-separated recency/frequency/monetary groups."""
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for gi, (recency, frequency, spend) in enumerate(groups):
        for u in range(per_group):
            user = f"g{gi}_u{u}"
            for k in range(frequency):
                day = start + dt.timedelta(days=400 - recency - int(rng.integers(0, 2)), hours=k)
                rows.append(("d", day, user, float(spend + rng.normal(0, 1))))
    rows.append(("d", start + dt.timedelta(days=400), "anchor", 0.0))
    return spark.createDataFrame(rows, "dataset_id string, date timestamp_ntz, user_id string, revenue double")


def test_kmeans_recovers_planted_groups(spark):
    groups = [(5, 40, 900.0), (100, 20, 400.0), (200, 10, 100.0), (350, 2, 5.0)]
    df = planted_users(spark, groups)
    seg = {r.user_id: r for r in segments.rfm_segments(df).collect()}
    for gi, name in enumerate(["Champions", "Loyal", "At Risk", "Hibernating"]):
        names = {seg[f"g{gi}_u{u}"].segment_name for u in range(30)}
        clusters = {seg[f"g{gi}_u{u}"].segment for u in range(30)}
        assert names == {name} and len(clusters) == 1
    sizes = {r.segment_name: r["count"] for r in segments.segment_sizes(segments.rfm_segments(df)).collect()}
    assert sum(sizes.values()) == 121


def test_kmeans_users_nearest_to_own_centroid_and_cost_near_best(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(0, 1, (300, 3)) + np.repeat(rng.normal(0, 3, (5, 3)), 60, axis=0)
    df = spark.createDataFrame([("d", f"u{i}", [float(x) for x in p]) for i, p in enumerate(pts)],
                               "dataset_id string, user_id string, point array<double>")
    got = {r.user_id: r.segment for r in segments.kmeans(df, ["dataset_id"], k=4, starts=10).collect()}
    labels = np.array([got[f"u{i}"] for i in range(len(pts))])
    centres = np.array([pts[labels == c].mean(axis=0) for c in range(4)])
    dists = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (dists.argmin(axis=1) == labels).all()
    cost = dists.min(axis=1).sum()
    best = min(_lloyd(pts, 4, seed) for seed in range(10))
    assert cost <= best * 1.01


def _lloyd(pts, k, seed):
    rng = np.random.default_rng(seed)
    centres = pts[rng.choice(len(pts), k, replace=False)]
    for _ in range(100):
        labels = ((pts[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([pts[labels == c].mean(axis=0) if (labels == c).any() else centres[c] for c in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    return ((pts[:, None, :] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum()


def test_kmeans_tells_close_points_apart_beside_a_far_one(spark):
    values = [0.0, 1e-4, 2e-4, 1e6]
    rows = [("d", f"u{i}", [values[i % 4], 0.0, 0.0]) for i in range(40)] + [("one", "u", [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "dataset_id string, user_id string, point array<double>")
    found = {(r.dataset_id, r.user_id): r.segment for r in segments.kmeans(df, ["dataset_id"]).collect()}
    assert len(found) == 41 and found["one", "u"] == 0
    assert {len({found["d", f"u{i}"] for i in range(j, 40, 4)}) for j in range(4)} == {1}
    assert {found["d", f"u{j}"] for j in range(4)} == {0, 1, 2, 3}


def test_three_users_do_not_fail(spark):
    rows = [("d", dt.datetime(2024, 1, d), f"u{d}", float(d * 10)) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows, "dataset_id string, date timestamp_ntz, user_id string, revenue double")
    out = segments.rfm_segments(df).collect()
    assert len(out) == 3
    assert {r.segment_name for r in out} <= {"Champions", "Loyal", "At Risk"}


def test_isolation_forest_finds_spikes(spark):
    rng = np.random.default_rng(11)
    start = dt.date(2024, 1, 1)
    spikes = {50, 120, 170}
    rows = []
    for d in range(200):
        revenue = 1000.0 + rng.normal(0, 30) + (20000.0 if d in spikes else 0.0)
        rows.append(("d", dt.datetime.combine(start + dt.timedelta(days=d), dt.time(12)), "u", revenue))
    df = spark.createDataFrame(rows, "dataset_id string, date timestamp_ntz, user_id string, revenue double")
    flagged = {(r.day - start).days for r in anomalies.revenue_anomalies(df).collect()}
    assert spikes <= flagged
    assert 5 <= len(flagged) <= 15


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_queries_stay_within_their_bounds(spark, scale):
    import os

    from pyspark.sql import functions as F

    from revlens.operators import kpis, trends
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "activity.parquet"))
    approx = trends.approx_distinct_users(df)
    exact = trends.monthly_trend(df).select("dataset_id", "month", "users")
    joined = approx.join(exact, ["dataset_id", "month"], "full")
    assert joined.where(F.col("approx_users").isNull() | F.col("users").isNull()).count() == 0
    assert joined.where(F.abs(F.col("approx_users") - F.col("users")) > 0.05 * F.col("users")).count() == 0

    revenue = {}
    for r in kpis.per_user_revenue(df).collect():
        revenue.setdefault(r.dataset_id, []).append(r.revenue)
    for r in kpis.approx_ltv_percentiles(df).collect():
        values = sorted(revenue[r.dataset_id])
        n = len(values)
        assert r.users == n
        for q, got in ((0.5, r.p50_approx), (0.9, r.p90_approx)):
            # For fewer than 100 users no integer rank may lie within 0.01 x users
            # of q x users, so one rank of slack is allowed there.
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * n) <= max(0.01 * n, 1.0) + 1e-9 for rank in ranks)


def test_segments_without_dated_users(spark):
    rows = spark.createDataFrame([("a", None, "2025-01-01", 1.0), ("b", "u", None, 2.0)], "dataset_id string, user_id string, date string, revenue double")
    found = segments.rfm_segments(rows.withColumn("date", F.to_timestamp_ntz("date")))
    assert found.columns[-1] == "segment_name" and found.count() == 0
    assert segments.segment_sizes(found).count() == 0
