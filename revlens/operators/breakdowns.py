"""Breakdowns behind the dashboard charts: device, country, subscription,
weekday-by-hour heatmap and session-length histogram."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import by_cols, clean_money, col_or, count_rows, ratio, weekday_name, with_columns_of_activity

HISTOGRAM_BINS = 30  # equal-width bins of the session-length histogram


def _revenue_by(df: DataFrame, by: list[str], key: str) -> DataFrame:
    df = with_columns_of_activity(df, key)
    return (df.where(F.col(key).isNotNull())
            .groupBy(*by, key)
            .agg(F.coalesce(F.sum(clean_money(col_or(df, "revenue"))), F.lit(0.0)).alias("revenue")))


def device_breakdown(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Rows per non-NULL device, largest first, with each device's share."""
    by = by_cols(by)
    df = with_columns_of_activity(df, "device")
    counts = df.where(F.col("device").isNotNull()).groupBy(*by, "device").agg(count_rows(df).alias("count"))
    order = Window.partitionBy(*by).orderBy(F.col("count").desc(), F.col("device").asc())
    return counts.select(
        *by,
        F.row_number().over(order).alias("position"),
        "device", "count",
        ratio(F.col("count"), F.sum("count").over(Window.partitionBy(*by))).alias("share"),
    )


def country_revenue(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Revenue per non-NULL country, largest first (ties by country)."""
    by = by_cols(by)
    rev = _revenue_by(df, by, "country")
    order = Window.partitionBy(*by).orderBy(F.col("revenue").desc(), F.col("country").asc())
    return rev.select(*by, F.row_number().over(order).alias("position"), "country", "revenue")


def subscription_revenue(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Revenue per subscription plan ('none' included) with its share."""
    by = by_cols(by)
    rev = _revenue_by(df, by, "subscription")
    return rev.select(*by, "subscription", "revenue",
                      ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy(*by))).alias("share"))


def revenue_heatmap(df: DataFrame, by: Iterable[str] = ("dataset_id",), wide: bool = False) -> DataFrame:
    """Revenue by weekday and hour over the weekdays and hours that occur.

    Each dataset gets the full grid of its occurring weekdays times its
    occurring hours; cells without rows are 0. ``wide=True`` pivots hours
    into columns ``h0`` ... ``h23``.
    """
    by = by_cols(by)
    df = with_columns_of_activity(df, "date")
    cells = (df.where(F.col("date").isNotNull())
             .groupBy(*by, F.weekday("date").alias("dow_index"), F.hour("date").alias("hour"))
             .agg(F.coalesce(F.sum(clean_money(col_or(df, "revenue"))), F.lit(0.0)).alias("revenue")))
    days = cells.select(*by, "dow_index").distinct()
    hours = cells.select(*by, "hour").distinct()
    grid = days.join(hours, on=by)
    out = (grid.join(cells, on=[*by, "dow_index", "hour"], how="left")
           .select(*by, F.col("dow_index").cast("int").alias("dow_index"),
                   weekday_name(F.make_date(F.lit(2024), F.lit(1), F.col("dow_index") + 1)).alias("dow"),
                   F.col("hour").cast("int").alias("hour"),
                   F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
    if wide:
        return (out.groupBy(*by, "dow_index", "dow")
                .pivot("hour", list(range(24))).agg(F.first("revenue"))
                .select(*by, "dow_index", "dow",
                        *[F.col(str(h)).alias(f"h{h}") for h in range(24)]))
    return out


def session_histogram(df: DataFrame, by: Iterable[str] = ("dataset_id",), bins: int = HISTOGRAM_BINS,
                      col: str = "session_duration") -> DataFrame:
    """Equal-width histogram of ``col`` between each dataset's min and max.

    Value x goes to bin floor((x - lo) / width) + 1, capped at ``bins`` so
    the maximum lands in the last bin; with lo = hi every value is in bin 1.
    Only bins holding rows are returned.
    """
    by = by_cols(by)
    df = with_columns_of_activity(df, col)
    weight = [c for c in df.columns if c == "_rows"]
    vals = df.select(*by, clean_money(col).alias("_x"), *weight).where(F.col("_x").isNotNull())
    bounds = vals.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    with_bounds = vals.join(bounds, on=by).withColumn("_w", width)
    bin_no = (F.when(F.col("_w") > 0,
                     F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + F.lit(1), F.lit(bins)))
              .otherwise(F.lit(1)).cast("int"))
    counts = with_bounds.groupBy(*by, bin_no.alias("bin"), "_lo", "_w").agg(count_rows(vals).alias("count"))
    return counts.select(
        *by, "bin",
        (F.col("_lo") + (F.col("bin") - F.lit(1)).cast("double") * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("upper"),
        "count",
    )
