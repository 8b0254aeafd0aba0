"""Tables stored as folders, datasets that lack values, and faults that must not pass silently."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import retention, segments, trends
from revlens.plans import jobs
from revlens.sources.tables import read_activity


def test_live_kpis_read_a_folder_of_part_files(spark, scratch):
    activity = read_activity(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    activity.repartition(3).write.parquet(f"{scratch}/activity.parquet")
    rows = jobs.live_kpis(spark, scratch)
    expected = jobs.kpi_totals(spark, scratch)
    assert rows.count() == expected.count() > 0


def test_undated_and_anonymous_datasets_keep_their_rows(spark):
    df = spark.sql("""SELECT * FROM VALUES ('undated', 'u', CAST(NULL AS timestamp_ntz), 1.0D),
        ('anonymous', NULL, timestamp_ntz'2024-01-01 00:00:00', 1.0D) AS t(dataset_id, user_id, date, revenue)""")
    growth = {r.dataset_id: r for r in trends.period_growth(df).collect()}
    assert tuple(growth["undated"])[1:] == (None, 0.0, 0.0, 0.0) and growth["anonymous"].last_month == "2024-01"
    curve = retention.retention_curve(df).collect()
    assert len(curve) == 14 and all(r.retention == 0.0 for r in curve if r.dataset_id == "anonymous")


def test_every_user_is_nearest_to_its_own_centroid(spark):
    points = spark.range(3000).select(
        F.lit("d").alias("dataset_id"), F.col("id").cast("string").alias("user_id"),
        F.array(*[F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 500.0 for i in range(2)]).alias("point"))
    found = segments.kmeans(points, ["dataset_id"], k=4, starts=3).join(points, ["dataset_id", "user_id"]).collect()
    centres = {}
    for s in {r.segment for r in found}:
        own = [r.point for r in found if r.segment == s]
        centres[s] = [sum(x) / len(own) for x in zip(*own)]
    for r in found:
        far = {s: sum((a - b) ** 2 for a, b in zip(r.point, c)) for s, c in centres.items()}
        assert far[r.segment] <= min(far.values()) + 1e-9
