"""All scalar dashboard KPIs in one row per dataset, and the views built on
that row: health verdicts, the text digest and the nested report document.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import by_cols
from revlens.operators.channels import best_worst_channel, channel_economics
from revlens.operators.funnels import funnel_summary
from revlens.operators.kpis import engagement, kpi_totals, ltv_summary
from revlens.operators.retention import retention_curve
from revlens.operators.rollups import combine_per_key
from revlens.operators.trends import monthly_trend, period_growth
from revlens.operators.views import Views

SUMMARY_COLUMNS = (
    "total_users", "total_revenue", "total_orders", "arpu", "aov", "avg_cac", "ltv", "ltv_p50",
    "ltv_p90", "ltv_cac_ratio", "avg_session_duration", "avg_page_views", "d30_retention",
    "overall_conversion", "drop_off", "revenue_growth", "user_growth", "mrr_growth",
    "best_channel", "worst_channel",
)


def d30_retention(df: DataFrame, by: Iterable[str] = ("dataset_id",), curve: DataFrame | None = None) -> DataFrame:
    """The day-30 point of the retention curve (0 without users or dates)."""
    by = by_cols(by)
    if not {"user_id", "date"} <= set(df.columns):
        return df.groupBy(*by).agg(F.lit(0.0).alias("d30_retention"))
    curve = retention_curve(df, by, days=(30,)) if curve is None else curve
    return curve.where(F.col("day") == 30).select(*by, F.col("retention").alias("d30_retention"))


def metrics_summary(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """One wide row per dataset with every scalar KPI of the dashboard.

    The per-user rollup, the channel table and the monthly trend are each
    declared once and shared by the metrics that need them; within the one
    plan Spark reuses their shuffles. A dataset without event types has a
    conversion and drop-off of 0.
    """
    return summary_of_views(Views.of_rows(df, by), by)


def summary_of_views(views: Views, by: Iterable[str] = ("dataset_id",), channels: DataFrame | None = None,
                     trend: DataFrame | None = None, curve: DataFrame | None = None,
                     percentiles: DataFrame | None = None) -> DataFrame:
    """``metrics_summary`` of the activity that ``views`` presents.

    The channel table, the monthly trend, the retention curve and the LTV curve
    (``percentiles``) may be given, if others read them too.
    """
    by = by_cols(by)
    people, rollup = views.people, views.users
    channels = channel_economics(views.channels, by) if channels is None else channels
    trend = monthly_trend(people, by) if trend is None else trend
    totals = kpi_totals(people, by, rollup)
    parts = [
        ltv_summary(people, by, rollup, channels, percentiles=percentiles),
        engagement(views.sessions, by),
        d30_retention(people, by, curve),
        funnel_summary(views.events, by).select(*by, "overall_conversion", "drop_off"),
        period_growth(rollup, by, trend).drop("last_month"),
        best_worst_channel(people, by, channels, keys=totals),
    ]
    out = combine_per_key([totals, *parts], by).fillna(0.0, subset=["overall_conversion", "drop_off"])
    if "date" not in people.columns:
        out = out.fillna(0.0, subset=["revenue_growth", "user_growth", "mrr_growth"])
    return out.select(*by, *SUMMARY_COLUMNS)


def health_insights(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                    summary: DataFrame | None = None) -> DataFrame:
    """Rule-based verdicts on LTV/CAC and day-30 retention.

    The dashboard bands (green above 3, orange above 1; good above 20) and
    the text statuses (below norm under 3; low under 20) disagree at exactly
    3 and 20; both are reported as they are.
    """
    by = by_cols(by)
    s = metrics_summary(df, by) if summary is None else summary
    ratio_, d30 = F.col("ltv_cac_ratio"), F.col("d30_retention")
    return s.select(
        *by, "ltv_cac_ratio", "d30_retention", "arpu", "best_channel",
        F.when(ratio_ > 3, "green").when(ratio_ > 1, "orange").otherwise("red").alias("ltv_cac_band"),
        F.coalesce(ratio_ > 3, F.lit(False)).alias("ltv_cac_healthy"),
        F.when(d30 > 20, "good").otherwise("low").alias("retention_band"),
        F.when(ratio_ < 3, "below norm").otherwise("in norm").alias("ltv_status"),
        F.when(d30 < 20, "low").otherwise("good").alias("retention_status"),
    )
