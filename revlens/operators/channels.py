"""Marketing channel economics: reach, spend, revenue, CAC, ROI, rankings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import by_cols, clean_money, col_or, ratio
from revlens.operators.rollups import empty_result, per_key_users


def channel_economics(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Per channel: distinct users, cost, revenue, ``cac = cost / users`` and
    ``roi = (revenue - cost) / cost`` (NULL on a zero divisor).

    A user counts in every channel they touched; channels compare exactly and
    NULL channels are left out. Without a channel column the result is
    empty; without a cost column cost is 0.
    """
    by = by_cols(by)
    if "channel" not in df.columns:
        return empty_result(df, by, "channel string, users bigint, marketing_cost double, "
                                    "revenue double, cac double, roi double")
    rows = df.where(F.col("channel").isNotNull())
    agg = per_key_users(rows, [*by, "channel"], {
        "marketing_cost": clean_money(col_or(rows, "marketing_cost")),
        "revenue": clean_money(col_or(rows, "revenue")),
    })
    cost = F.coalesce(F.col("marketing_cost"), F.lit(0.0))
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    return agg.select(
        *by, "channel",
        F.col("users").cast("bigint").alias("users"),
        cost.alias("marketing_cost"),
        revenue.alias("revenue"),
        ratio(cost, F.col("users")).alias("cac"),
        ratio(revenue - cost, cost).alias("roi"),
    )


def average_cac(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                channels: DataFrame | None = None) -> DataFrame:
    """Plain mean of the channel CACs (every channel weighs the same)."""
    by = by_cols(by)
    econ = channel_economics(df, by) if channels is None else channels
    return econ.groupBy(*by).agg(F.avg("cac").alias("avg_cac"))


def channel_revenue(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Revenue per non-NULL channel, ranked ascending (ties by channel)."""
    by = by_cols(by)
    if "channel" not in df.columns:
        return channel_economics(df, by).select(*by, F.lit(1).alias("position"), "channel", "revenue")
    rev = (df.where(F.col("channel").isNotNull())
           .groupBy(*by, "channel")
           .agg(F.coalesce(F.sum(clean_money(col_or(df, "revenue"))), F.lit(0.0)).alias("revenue")))
    w = Window.partitionBy(*by).orderBy(F.col("revenue").asc(), F.col("channel").asc())
    return rev.select(*by, F.row_number().over(w).alias("position"), "channel", "revenue")


def best_worst_channel(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                       channels: DataFrame | None = None,
                       keys: DataFrame | None = None) -> DataFrame:
    """Channels with the highest and lowest ROI per ``by`` key.

    A free channel (cost 0) ranks as +infinity with positive revenue and
    -infinity with negative revenue, and does not rank with revenue 0. Ties
    go to the first channel in binary order; 'N/A' when nothing ranks.
    ``keys`` lists the ``by`` keys to report (default: those in ``df``).
    """
    by = by_cols(by)
    econ = channel_economics(df, by) if channels is None else channels
    key = (F.when(F.col("roi").isNotNull(), F.col("roi"))
           .when(F.col("revenue") > 0, F.lit(float("inf")))
           .when(F.col("revenue") < 0, F.lit(float("-inf"))))
    ranked = econ.select(*by, "channel", key.alias("_key")).where(F.col("_key").isNotNull())
    picks = ranked.groupBy(*by).agg(
        F.min_by("channel", F.struct((-F.col("_key")).alias("k"), F.col("channel").alias("c"))).alias("best_channel"),
        F.min_by("channel", F.struct(F.col("_key").alias("k"), F.col("channel").alias("c"))).alias("worst_channel"),
    )
    base = df.select(*by).distinct() if keys is None else keys.select(*by)
    return base.join(picks, on=by, how="left").select(
        *by,
        F.coalesce("best_channel", F.lit("N/A")).alias("best_channel"),
        F.coalesce("worst_channel", F.lit("N/A")).alias("worst_channel"),
    )
