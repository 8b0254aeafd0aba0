"""A ten-row activity table whose metrics were worked out by hand.

It has a month without rows, missing funnel steps, a free channel, a user
who never paid and only nine distinct days.
"""

import datetime as dt

import pytest

from revlens.operators import (
    anomalies,
    breakdowns,
    channels,
    kpis,
    retention,
    segments,
    summary,
    trends,
)

ROWS = [
    ("2024-01-01 23:00:00", "u1", 0, "google", "impression", 30, "none", 60, 1, "desktop", "US"),
    ("2024-01-02 01:00:00", "u1", 0, "google", "click", 0, "none", 120, 2, "desktop", "US"),
    ("2024-01-02 23:00:00", "u1", 100, "google", "purchase", 20, "monthly", 300, 5, "mobile", "US"),
    ("2024-01-10 12:00:00", "u2", 0, "email", "impression", 10, "none", 30, 1, "mobile", "DE"),
    ("2024-01-17 12:00:00", "u2", 50, "email", "purchase", 0, "annual", 240, 4, "mobile", "DE"),
    ("2024-01-31 23:00:00", "u1", 200, "organic", "purchase", 0, "monthly", 600, 8, "desktop", "US"),
    ("2024-02-05 09:00:00", "u3", 0, "google", "impression", 50, "none", 45, 1, "tablet", "FR"),
    ("2024-02-09 12:00:00", "u2", 150, "email", "purchase", 10, "annual", 180, 3, "desktop", "DE"),
    ("2024-04-01 08:00:00", "u4", 0, "google", "impression", 80, "none", 15, 1, "desktop", "US"),
    ("2024-04-05 09:00:00", "u3", 300, "google", "purchase", 0, "none", 410, 4, "mobile", "FR"),
]
SCHEMA = ("dataset_id string, date timestamp_ntz, user_id string, revenue double, channel string, "
          "event_type string, marketing_cost double, subscription string, session_duration double, "
          "page_views bigint, device string, country string")


@pytest.fixture(scope="module")
def golden(spark):
    data = [("g", dt.datetime.fromisoformat(r[0]), r[1], float(r[2]), r[3], r[4], float(r[5]), r[6],
             float(r[7]), r[8], r[9], r[10]) for r in ROWS]
    return spark.createDataFrame(data, SCHEMA)


def rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_totals(golden):
    r = kpis.kpi_totals(golden).first()
    assert (r.total_users, r.total_revenue, r.total_orders, r.arpu, r.aov) == (4, 800, 5, 200, 160)


def test_channel_economics(golden):
    c = rows(channels.channel_economics(golden), "channel")
    assert (c["email"].users, c["email"].marketing_cost, c["email"].revenue, c["email"].cac, c["email"].roi) == (
        1, 20, 200, 20, 9)
    assert (c["google"].users, c["google"].marketing_cost, c["google"].revenue, c["google"].cac) == (3, 180, 400, 60)
    assert c["google"].roi == pytest.approx(1.2222, abs=1e-4)
    assert (c["organic"].cac, c["organic"].roi) == (0, None)


def test_ltv_and_channels(golden):
    r = kpis.ltv_summary(golden).first()
    assert r.avg_cac == pytest.approx(26.6667, abs=1e-4)
    assert (r.ltv, r.ltv_p50, r.ltv_p90) == (400, 250, 300)
    assert r.ltv_cac_ratio == pytest.approx(15.0)
    b = channels.best_worst_channel(golden).first()
    assert (b.best_channel, b.worst_channel) == ("organic", "google")


def test_engagement(golden):
    r = kpis.engagement(golden).first()
    assert (r.avg_session_duration, r.avg_page_views) == (200, 3)


def test_monthly_growth_mrr_forecast(golden):
    m = rows(trends.monthly_trend(golden), "month")
    assert [(m[k].revenue, m[k].users, m[k].marketing_cost) for k in ("2024-01", "2024-02", "2024-04")] == [
        (350, 2, 60), (150, 2, 60), (300, 2, 80)]
    g = trends.period_growth(golden).first()
    assert (g.revenue_growth, g.user_growth, g.mrr_growth, g.last_month) == (100, 0, 100, "2024-04")
    r = trends.recurring_revenue(golden).first()
    assert (r.mrr, r.arr) == (300, 3600)
    f = sorted(trends.revenue_forecast(golden).collect(), key=lambda x: x.horizon)
    assert [x.revenue for x in f] == [280.00, 293.33, 306.67]
    assert [x.month for x in f] == ["Forecast 1M", "Forecast 2M", "Forecast 3M"]


def test_breakdowns(golden):
    d = rows(breakdowns.device_breakdown(golden), "device")
    assert {k: v["count"] for k, v in d.items()} == {"desktop": 5, "mobile": 4, "tablet": 1}
    c = rows(breakdowns.country_revenue(golden), "country")
    assert {k: (v.revenue, v.position) for k, v in c.items()} == {"FR": (300, 1), "US": (300, 2), "DE": (200, 3)}
    s = rows(breakdowns.subscription_revenue(golden), "subscription")
    assert {k: v.revenue for k, v in s.items()} == {"annual": 200, "monthly": 300, "none": 300}


def test_retention_and_cohorts(golden):
    r = rows(retention.retention_curve(golden), "day")
    assert [r[d].retention for d in (0, 1, 7, 14, 30, 60, 90)] == [100, 25, 25, 0, 50, 25, 0]
    c = {(x.cohort, x.period): x.retention for x in retention.cohort_retention(golden).collect()}
    assert c == {("2024-01", 0): 100, ("2024-01", 1): 50, ("2024-02", 0): 100, ("2024-02", 2): 100,
                 ("2024-04", 0): 100}
    m = rows(retention.cohort_matrix(golden), "cohort")
    assert (m["2024-02"].m0, m["2024-02"].m1, m["2024-02"].m2) == (100, 0, 100)


def test_rfm(golden):
    r = rows(segments.rfm_features(golden), "user_id")
    assert {u: (v.recency, v.frequency, v.monetary) for u, v in r.items()} == {
        "u1": (64, 4, 300), "u2": (55, 3, 200), "u3": (0, 2, 300), "u4": (4, 1, 0)}


def test_anomalies_need_ten_days(golden):
    assert anomalies.revenue_anomalies(golden).count() == 0


def test_summary_row(golden):
    s = summary.metrics_summary(golden).first()
    assert (s.total_users, s.d30_retention, s.overall_conversion, s.best_channel) == (4, 50, 125, "organic")


# --- edge cases --------------------------------------------------------------


def test_no_rows_nan_negative_and_null_keys(spark):
    data = [("d", dt.datetime(2024, 1, 1), None, float("nan"), None, None, None, None, None, None, None, None),
            ("d", dt.datetime(2024, 1, 1), "a", -5.0, "x", None, None, None, None, None, None, None),
            ("d", dt.datetime(2024, 1, 2), "a", 10.0, "x", None, None, None, None, None, None, None)]
    df = spark.createDataFrame(data, SCHEMA)
    r = kpis.kpi_totals(df).first()
    assert (r.total_users, r.total_revenue, r.total_orders) == (1, 5.0, 1)
    empty = spark.createDataFrame([], SCHEMA)
    assert kpis.kpi_totals(empty).count() == 0


def test_rounding_half_even_and_week_labels(spark):
    data = [("d", dt.datetime(2023, 1, 1), f"u{i}", 0.0, None, None, None, None, None, None, None, None)
            for i in range(16)]
    data.append(("d", dt.datetime(2023, 1, 2), "u0", 0.0, None, None, None, None, None, None, None, None))
    df = spark.createDataFrame(data, SCHEMA)
    r = rows(retention.retention_curve(df), "day")
    assert r[1].retention == 6.2
    weeks = {x.period for x in trends.period_report(df, metrics=["revenue"], periods=["weekly"]).collect()}
    assert weeks == {"2023-W00", "2023-W01"}


def test_columns_absent_fall_back(spark):
    df = spark.createDataFrame([("d", "a", 10.0), ("d", "b", 0.0)], "dataset_id string, user_id string, revenue double")
    r = kpis.ltv_summary(df).first()
    assert r.ltv == r.ltv_p50 == r.ltv_p90 == pytest.approx(15.0)
    assert kpis.engagement(df).first().avg_session_duration == 0
