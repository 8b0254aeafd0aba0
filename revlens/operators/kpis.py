"""Headline KPIs: totals, engagement and lifetime value per dataset."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import by_cols, clean_money, col_or, mean_over_rows, ratio_or_zero
from revlens.operators.channels import average_cac
from revlens.operators.quantiles import exact_quantiles
from revlens.operators.rollups import user_rollup

LTV_MULTIPLIER = 2.0  # dashboard LTV: twice the mean revenue per user
FALLBACK_LTV_MULTIPLIER = 3.0  # LTV estimate from ARPU when users or dates are missing


def kpi_totals(df: DataFrame, by: Iterable[str] = ("dataset_id",),
               rollup: DataFrame | None = None) -> DataFrame:
    """Distinct users, revenue, orders, ARPU and AOV per ``by`` key.

    Without a user_id column every row is a user; without revenue, revenue
    is 0 and every row is an order. ``rollup`` may pass a precomputed
    ``user_rollup`` of ``df`` to share it between metrics.
    """
    by = by_cols(by)
    has_user = "user_id" in df.columns
    has_revenue = "revenue" in df.columns
    users = user_rollup(df, by) if rollup is None else rollup
    out = users.groupBy(*by).agg(
        (F.count("user_id") if has_user else F.sum("rows")).alias("total_users"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        (F.sum("orders") if has_revenue else F.sum("rows")).alias("total_orders"),
    )
    return out.select(
        *by,
        F.col("total_users").cast("bigint").alias("total_users"),
        "total_revenue",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        ratio_or_zero(F.col("total_revenue"), F.col("total_users")).alias("arpu"),
        ratio_or_zero(F.col("total_revenue"), F.col("total_orders")).alias("aov"),
    )


def engagement(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Mean session duration and page views per row.

    NULL means no value in the dataset; a table without session columns gets
    0 for both, as the dashboard shows.
    """
    by = by_cols(by)
    if "session_duration" not in df.columns:
        return df.groupBy(*by).agg(F.lit(0.0).alias("avg_session_duration"),
                                   F.lit(0.0).alias("avg_page_views"))
    return df.groupBy(*by).agg(
        mean_over_rows(df, clean_money("session_duration")).alias("avg_session_duration"),
        mean_over_rows(df, col_or(df, "page_views").cast("double")).alias("avg_page_views"),
    )


def per_user_revenue(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                     rollup: DataFrame | None = None) -> DataFrame:
    """Revenue of every non-NULL user, non-payers included with 0."""
    by = by_cols(by)
    users = user_rollup(df, by) if rollup is None else rollup
    return users.where(F.col("user_id").isNotNull()).select(*by, "user_id", "revenue")


def ltv_summary(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                rollup: DataFrame | None = None, channels: DataFrame | None = None,
                multiplier: float = LTV_MULTIPLIER, percentiles: DataFrame | None = None) -> DataFrame:
    """LTV (``multiplier`` x mean revenue per user), exact p50 and p90 of
    per-user revenue, the unweighted mean channel CAC and LTV/CAC.

    Tables without date, user or revenue fall back to 3 x ARPU for LTV and
    both percentiles. ``percentiles`` may pass what ``ltv_curve`` returns.
    """
    by = by_cols(by)
    cac = average_cac(df, by, channels)
    if not {"date", "user_id", "revenue"} <= set(df.columns):
        totals = kpi_totals(df, by, rollup)
        ltv = totals.select(*by, (F.col("arpu") * F.lit(FALLBACK_LTV_MULTIPLIER)).alias("ltv"))
        ltv = ltv.withColumn("ltv_p50", F.col("ltv")).withColumn("ltv_p90", F.col("ltv"))
    else:
        users = user_rollup(df, by) if rollup is None else rollup
        mean = users.groupBy(*by).agg(
            (F.avg(F.when(F.col("user_id").isNotNull(), F.col("revenue"))) * F.lit(multiplier)).alias("ltv"))
        q = percentile_revenue(df, by, [50, 90], users) if percentiles is None else percentiles
        pct = q.groupBy(*by).agg(
            F.max(F.when(F.col("percentile") == 50, F.col("ltv"))).alias("ltv_p50"),
            F.max(F.when(F.col("percentile") == 90, F.col("ltv"))).alias("ltv_p90"),
        )
        ltv = mean.join(pct, on=by, how="left")
    out = ltv.join(cac, on=by, how="left").withColumn("avg_cac", F.coalesce("avg_cac", F.lit(0.0)))
    return out.select(
        *by, "ltv", "ltv_p50", "ltv_p90", "avg_cac",
        F.when(F.col("avg_cac") > 0, F.try_divide(F.col("ltv"), F.col("avg_cac")))
        .otherwise(F.lit(0.0)).alias("ltv_cac_ratio"),
    )


LTV_CURVE_STEP = 5  # percentile step of the LTV distribution curve


def ltv_curve(df: DataFrame, by: Iterable[str] = ("dataset_id",), step: int = LTV_CURVE_STEP,
              rollup: DataFrame | None = None) -> DataFrame:
    """Per-user revenue at percentiles 0, step, ..., 100 (exact, interpolated)."""
    return percentile_revenue(df, by, list(range(0, 101, step)), rollup)


def percentile_revenue(df: DataFrame, by: Iterable[str], percentiles: list[int], rollup: DataFrame | None = None) -> DataFrame:
    """Per-user revenue at the given percentiles."""
    by = by_cols(by)
    q = exact_quantiles(per_user_revenue(df, by, rollup), by, "revenue", [p / 100.0 for p in percentiles])
    pct = F.element_at(F.array(*[F.lit(p) for p in percentiles]), F.col("prob_index") + 1)
    return q.select(*by, pct.cast("int").alias("percentile"), F.col("quantile").alias("ltv"))


def approx_ltv_percentiles(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                           accuracy: int = 10000, rollup: DataFrame | None = None) -> DataFrame:
    """Approximate median and p90 of per-user revenue (rank error about
    1/accuracy of the users), from mergeable sketches: no group is gathered
    in one place. A dataset without users has 0 of them and no percentiles."""
    by = by_cols(by)
    users = user_rollup(df, by) if rollup is None else rollup
    q = F.percentile_approx(F.when(F.col("user_id").isNotNull(), F.col("revenue")), [0.5, 0.9], accuracy)
    return users.groupBy(*by).agg(F.count("user_id").alias("users"), q.alias("_q")).select(
        *by, "users", F.col("_q")[0].alias("p50_approx"), F.col("_q")[1].alias("p90_approx"))
