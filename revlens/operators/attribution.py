"""Revenue credited to the marketing channels that led to it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import by_cols, clean_money, ratio
from revlens.operators.channels import channel_economics


def channel_attribution(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Per channel: order revenue by first touch and split evenly over all
    touches up to the order, beside the channel's cost.

    An order is a dated row of a user with positive revenue, a touch one with a
    channel. Instead of pairing orders with touches, each touch takes the sum of
    revenue / touches so far over the orders that follow it. These running sums
    are kept per user and day and carried from day to day, so no task needs all
    rows of a very active user.
    """
    by = by_cols(by)
    user, day = [*by, "user_id"], [*by, "user_id", "_day"]
    touched = F.col("channel").isNotNull()
    money = clean_money("revenue")
    rows = df.where(F.col("user_id").isNotNull() & F.col("date").isNotNull() & (touched | (money > 0))).select(
        *user, "channel", "date", "event_id", F.unix_date(F.to_date("date")).alias("_day"),
        F.when(money > 0, money).otherwise(F.lit(0.0)).alias("_order"))
    # Each level has one window, so that its rows are sorted and held once.
    days, times = Window.partitionBy(*user).orderBy("_day"), Window.partitionBy(*day).orderBy("date")
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    # No credit arises before a user's first touch or after the last order: those days go no further.
    touches = (
        rows.groupBy(*day).agg(F.count("channel").alias("_n"), F.max(F.col("_order") > 0).alias("_ordered"))
        .select(*day, "_n", F.coalesce(F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                F.max(F.when(F.col("_ordered"), F.col("_day"))).over(days.rowsBetween(*whole)).alias("_last"))
        .where((F.col("_before") + F.col("_n") > 0) & (F.col("_day") <= F.col("_last"))).select(*day, "_before"))
    so_far = F.col("_before") + F.count("channel").over(times.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # Set on the day of the user's first touch only.
    first = F.min(F.when(touched & (F.col("_before") == 0), F.struct("date", "event_id", "channel"))).over(times.rowsBetween(*whole))
    orders = rows.join(touches, on=day).select("*", so_far.alias("_touches"), first["channel"].alias("_first")).withColumn(
        "_share", F.when(F.col("_touches") > 0, F.col("_order") / F.col("_touches")).otherwise(F.lit(0.0)))
    same_day = F.sum("_share").over(times.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    # From here on a user's day has one row for each channel.
    credits = orders.withColumn("_same_day", same_day).groupBy(*day, "channel", "_first").agg(
        F.count("channel").alias("_n"), F.sum("_same_day").alias("_same_day"), F.sum("_share").alias("_share"),
        F.sum(F.when(F.col("_touches") > 0, F.col("_order"))).alias("_order"))
    later = F.coalesce(F.sum("_share").over(days.rangeBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    credits = credits.select(*by, "channel", "_order", (F.col("_same_day") + F.col("_n") * later).alias("_linear"),
                             F.max("_first").over(days.rowsBetween(*whole)).alias("_first"))
    shares = F.array(*[F.struct(F.col(name).alias("channel"), first.alias("_first_touch"), even.alias("_linear")) for name, first, even in (
        ("channel", F.lit(None).cast("double"), F.col("_linear")), ("_first", F.col("_order"), F.lit(None).cast("double")))])
    credited = (credits.select(*by, shares.alias("_shares")).select(*by, F.inline("_shares")).where(touched)
                .groupBy(*by, "channel").agg(F.sum("_first_touch").alias("_first_touch"), F.sum("_linear").alias("_linear")))
    costs = channel_economics(df, by).select(*by, "channel", "marketing_cost")
    out = costs.join(credited, on=[*by, "channel"], how="left").select(
        *by, "channel", F.coalesce("_first_touch", F.lit(0.0)).alias("first_touch_revenue"),
        F.coalesce("_linear", F.lit(0.0)).alias("linear_revenue"), "marketing_cost")
    return out.withColumn("linear_roi", ratio(F.col("linear_revenue") - F.col("marketing_cost"), F.col("marketing_cost")))
