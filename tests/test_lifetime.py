"""Revenue predictions: what they may read, and how well they do."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import lifetime
from revlens.plans import jobs

CUTOFF = dt.datetime(2026, 4, 1)
SCHEMA = "dataset_id string, user_id string, date timestamp_ntz, revenue double"


def predictions(df):
    return {(r.dataset_id, r.user_id): r.predicted_revenue for r in lifetime.predict_revenue(df, CUTOFF).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predictions_find_the_best_customers(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = spark.read.parquet(f"{base}/activity.parquet").where("user_id is not null and date is not null")
    until = CUTOFF + dt.timedelta(days=90)
    later = rows.where((F.col("date") >= F.lit(CUTOFF).cast("timestamp_ntz")) & (F.col("date") < F.lit(until).cast("timestamp_ntz")))
    actual = {(r.dataset_id, r.user_id): r.earned for r in later.where(~F.isnan("revenue")).groupBy(
        "dataset_id", "user_id").agg(F.sum("revenue").alias("earned")).collect()}
    known = rows.where(F.col("date") < F.lit(CUTOFF).cast("timestamp_ntz")).select("dataset_id", "user_id").distinct().count()

    found = [((r.dataset_id, r.user_id), r.predicted_revenue) for r in jobs.ltv_prediction(spark, base).collect()]
    assert len(found) == len(dict(found)) == known
    assert all(value is not None and value == value for _, value in found)
    found.sort(key=lambda r: -r[1])
    total = sum(actual.get(user) or 0.0 for user, _ in found)
    best = sum(actual.get(user) or 0.0 for user, _ in found[:len(found) // 10])
    assert best >= 0.6 * total
    assert abs(sum(value for _, value in found) - total) <= 0.4 * total


def test_later_rows_change_no_prediction(spark):
    days = [CUTOFF - dt.timedelta(days=d) for d in (3, 40, 120, 200, 300)]
    rows = [("a", f"u{i}", day, 10.0 * i) for i in range(6) for day in days[i % 3:]]
    before = predictions(spark.createDataFrame(rows, SCHEMA))
    assert len(before) == 6 and max(before.values()) > 0
    rows += [("a", "u1", CUTOFF, 1e6), ("a", "new", CUTOFF + dt.timedelta(days=5), 50.0)]
    assert predictions(spark.createDataFrame(rows, SCHEMA)) == pytest.approx(before)


def test_prices_of_a_dataset_set_its_level(spark):
    """Two made-up datasets whose users behave alike, with prices a hundred times apart."""
    rows = [(name, f"u{i}", CUTOFF - dt.timedelta(days=7 * week + 1), price)
            for name, price in (("cheap", 1.0), ("dear", 100.0)) for i in range(200) for week in range(60)]
    found = predictions(spark.createDataFrame(rows, SCHEMA))
    assert found["dear", "u1"] > 20 * found["cheap", "u1"] > 0


def test_odd_rows_are_defined(spark):
    day = CUTOFF - dt.timedelta(days=5)
    rows = [("a", None, day, 5.0), ("a", "undated", None, 5.0), ("a", "", day, None), ("b", "u", day, float("nan"))]
    assert predictions(spark.createDataFrame(rows, SCHEMA)) == {("a", ""): 0.0, ("b", "u"): 0.0}
    assert predictions(spark.createDataFrame([], SCHEMA)) == {}
    assert predictions(spark.createDataFrame(rows, SCHEMA).drop("revenue")) == {("a", ""): 0.0, ("b", "u"): 0.0}
