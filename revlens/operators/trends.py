"""Time series: monthly trend, growth, recurring revenue, forecast, daily
revenue and the period report builder.

Series are sparse: a period exists only when it has rows, and growth and
forecasts step over the present periods, never over empty ones. Windows run
on the aggregated series (one row per dataset and period), never on raw
events.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import (
    by_cols,
    clean_money,
    col_or,
    day_label,
    month_label,
    ratio,
    round_half_even,
    week_label,
    with_columns_of_activity,
)
from revlens.operators.rollups import per_key_users

FORECAST_FACTORS = (1.05, 1.10, 1.15)  # growth applied to the base for months +1, +2, +3
FORECAST_LOOKBACK = 3  # present months averaged into the forecast base
TREND_LTV_MULTIPLIER = 3.0  # LTV estimate on the CAC trend: three times the month's ARPU


def monthly_trend(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Per month with rows: revenue, distinct users, cost, ARPU, CAC, profit."""
    by = by_cols(by)
    df = with_columns_of_activity(df, "date")
    dated = df.where(F.col("date").isNotNull()).withColumn("month", month_label("date"))
    agg = per_key_users(dated, [*by, "month"], {
        "revenue": clean_money(col_or(dated, "revenue")),
        "marketing_cost": clean_money(col_or(dated, "marketing_cost")),
    })
    revenue = F.coalesce("revenue", F.lit(0.0))
    cost = F.coalesce("marketing_cost", F.lit(0.0))
    return agg.select(
        *by, "month",
        revenue.alias("revenue"),
        F.col("users").cast("bigint").alias("users"),
        cost.alias("marketing_cost"),
        ratio(revenue, F.col("users")).alias("arpu"),
        ratio(cost, F.col("users")).alias("cac"),
        (revenue - cost).alias("profit"),
    )


def cac_vs_ltv_trend(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                     trend: DataFrame | None = None,
                     multiplier: float = TREND_LTV_MULTIPLIER) -> DataFrame:
    """Monthly CAC beside an LTV estimate of ``multiplier`` x monthly ARPU."""
    by = by_cols(by)
    trend = monthly_trend(df, by) if trend is None else trend
    return trend.select(*by, "month", "cac", (F.col("arpu") * F.lit(multiplier)).alias("ltv_est"))


def daily_revenue(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Revenue per calendar day that has rows."""
    by = by_cols(by)
    df = with_columns_of_activity(df, "date")
    return (df.where(F.col("date").isNotNull())
            .groupBy(*by, F.to_date("date").alias("day"))
            .agg(F.coalesce(F.sum(clean_money(col_or(df, "revenue"))), F.lit(0.0)).alias("revenue")))


def _latest_months(trend: DataFrame, by: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col("month").desc())
    return trend.withColumn("_recent", F.row_number().over(order)).where(F.col("_recent") <= n)


def period_growth(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                  trend: DataFrame | None = None) -> DataFrame:
    """Growth of revenue, users and MRR between the two latest present months.

    ``revenue_growth`` and ``user_growth`` are NULL on a zero base;
    ``mrr_growth`` is 0 unless the base is positive; all are 0 with fewer
    than two months. A key without dated rows has no ``last_month``.
    """
    by = by_cols(by)
    trend = monthly_trend(df, by) if trend is None else trend
    last2 = _latest_months(trend, by, 2)
    agg = last2.groupBy(*by).agg(
        F.max(F.when(F.col("_recent") == 1, F.col("month"))).alias("last_month"),
        F.max(F.when(F.col("_recent") == 1, F.col("revenue"))).alias("_r"),
        F.max(F.when(F.col("_recent") == 2, F.col("revenue"))).alias("_p"),
        F.max(F.when(F.col("_recent") == 1, F.col("users"))).alias("_u"),
        F.max(F.when(F.col("_recent") == 2, F.col("users"))).alias("_pu"),
        F.count(F.lit(1)).alias("_months"),
    )
    keys = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    agg = keys.join(agg, on=by, how="left") if by else agg
    two = F.coalesce("_months", F.lit(0)) >= 2

    def growth(cur: str, prev: str):
        return F.lit(100.0) * ratio(F.col(cur) - F.col(prev), F.col(prev))

    return agg.select(
        *by, "last_month",
        F.when(two, growth("_r", "_p")).otherwise(F.lit(0.0)).alias("revenue_growth"),
        F.when(two, growth("_u", "_pu")).otherwise(F.lit(0.0)).alias("user_growth"),
        F.when(two & (F.col("_p") > 0), growth("_r", "_p")).otherwise(F.lit(0.0)).alias("mrr_growth"),
    )


def recurring_revenue(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                      trend: DataFrame | None = None) -> DataFrame:
    """MRR as the latest present month's total revenue, and ARR = 12 x MRR."""
    by = by_cols(by)
    trend = monthly_trend(df, by) if trend is None else trend
    last = trend.groupBy(*by).agg(F.max_by(F.struct("month", "revenue"), "month").alias("_last"))
    return last.select(*by, F.col("_last.month").alias("last_month"),
                       F.col("_last.revenue").alias("mrr"),
                       (F.col("_last.revenue") * F.lit(12.0)).alias("arr"))


def revenue_forecast(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                     trend: DataFrame | None = None, lookback: int = FORECAST_LOOKBACK,
                     factors: Sequence[float] = FORECAST_FACTORS) -> DataFrame:
    """Mean of the ``lookback`` latest present months times each factor
    (not compounded), rounded half to even to cents; datasets with fewer
    months get no rows."""
    by = by_cols(by)
    trend = monthly_trend(df, by) if trend is None else trend
    base = (_latest_months(trend, by, lookback).groupBy(*by)
            .agg(F.avg("revenue").alias("_base"), F.count(F.lit(1)).alias("_months"))
            .where(F.col("_months") >= lookback))
    steps = F.array(*[F.lit(float(f)) for f in factors])
    out = base.select(*by, "_base", F.posexplode(steps).alias("_i", "_factor"))
    return out.select(
        *by,
        (F.col("_i") + 1).cast("int").alias("horizon"),
        F.concat(F.lit("Forecast "), (F.col("_i") + 1).cast("string"), F.lit("M")).alias("month"),
        round_half_even(F.col("_base") * F.col("_factor"), 2).alias("revenue"),
        F.lit("forecast").alias("type"),
    )


def actual_vs_forecast(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                       trend: DataFrame | None = None) -> DataFrame:
    """Monthly actuals in month order followed by the forecast months."""
    by = by_cols(by)
    trend = monthly_trend(df, by) if trend is None else trend
    actual = trend.select(*by, "month", "revenue", F.lit(False).alias("is_forecast"),
                          F.lit(0).alias("_horizon"))
    forecast = revenue_forecast(df, by, trend).select(
        *by, "month", "revenue", F.lit(True).alias("is_forecast"), F.col("horizon").alias("_horizon"))
    order = Window.partitionBy(*by).orderBy(F.col("is_forecast"), F.col("_horizon"), F.col("month"))
    return actual.unionByName(forecast).select(
        *by, F.row_number().over(order).alias("position"), "month", "revenue", "is_forecast")


PERIOD_TYPES = ("monthly", "weekly", "daily")
REPORT_METRICS = ("revenue", "user_id", "marketing_cost")


def period_label(period_type: str, d) -> F.Column:
    """Label of a row's period: yyyy-MM, yyyy-Www (Monday weeks) or yyyy-MM-dd."""
    if period_type == "monthly":
        return month_label(d)
    if period_type == "weekly":
        return week_label(d)
    return day_label(d)


def period_report(df: DataFrame, metrics: Sequence[str] = REPORT_METRICS,
                  periods: Sequence[str] = PERIOD_TYPES,
                  by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Report builder: a metric per period label for each dataset.

    ``revenue`` and other numeric columns are summed (NULL and NaN skipped,
    0 if none); ``user_id`` counts distinct users. All requested period
    types come from one pass: each row is labelled once per period type
    before a single two-level aggregation.
    """
    by = by_cols(by)
    metrics = list(metrics)
    for m in metrics:
        if m != "user_id" and m not in df.columns:
            raise ValueError(f"unknown report metric: {m}")
        if m != "user_id" and df.schema[m].dataType.typeName() in ("string", "timestamp_ntz", "timestamp"):
            raise ValueError(f"report metric {m} is not numeric")
    labels = F.array(*[F.struct(F.lit(p).alias("period_type"), period_label(p, F.col("date")).alias("period"))
                       for p in periods])
    rows = df.where(F.col("date").isNotNull()).select(
        *by, col_or(df, "user_id").alias("user_id"),
        *[clean_money(m).alias(f"_m_{m}") for m in metrics if m != "user_id"],
        F.explode(labels).alias("_label"),
    ).select("*", "_label.period_type", "_label.period")
    sums = {f"_m_{m}": F.col(f"_m_{m}") for m in metrics if m != "user_id"}
    agg = per_key_users(rows, [*by, "period_type", "period"], sums)
    values = [
        F.struct(F.lit(m).alias("metric"),
                 (F.col("users").cast("double") if m == "user_id"
                  else F.coalesce(F.col(f"_m_{m}"), F.lit(0.0))).alias("value"))
        for m in metrics
    ]
    return agg.select(*by, "period_type", "period", F.explode(F.array(*values)).alias("_v")).select(
        *by, "period_type", F.col("_v.metric").alias("metric"), "period", F.col("_v.value").alias("value"))


def approx_distinct_users(df: DataFrame, by: Iterable[str] = ("dataset_id",), rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct users per month that has rows, 0 if none
    has a user; sketches merge on the map side, so no user list is shuffled."""
    by = by_cols(by)
    df = with_columns_of_activity(df, "date", "user_id")
    return df.where(F.col("date").isNotNull()).groupBy(*by, month_label("date").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))
