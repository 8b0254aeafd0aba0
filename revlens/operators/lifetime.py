"""What each user will bring in over the next weeks, learned from the past.

Users are compared by how long ago they were last active and how often they
were active lately, both in steps that double. A user's prediction is what
users in the same position brought in afterwards, at earlier points in time,
adjusted to the revenue level of their dataset. Steps don't depend on
currency, so one model serves all datasets, new and small ones included.

All points in time are summed up in one aggregation per user. The model itself
is a table of a few dozen rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import by_cols, ratio, sum_money, with_columns_of_activity

RECENT = dt.timedelta(days=30)  # span in which a user's latest activity is counted
MOST_ACTIVE = 5  # the highest activity step: 31 rows or more
# Mean users added to each group, so that few users can't make an extreme mean.
PRIOR_USERS = 50


def _doubling_step(value: Column) -> Column:
    """0 below 1, 1 below 3, 2 below 7, 3 below 15 and so on."""
    return F.floor(F.log2(value + F.lit(1.0))).cast("int")


def user_positions(df: DataFrame, cutoff: dt.datetime, days: int = 90, periods: int = 4,
                   by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Every user's position at ``cutoff`` and at the starts of the ``periods``
    periods of ``days`` days before it.

    Columns: ``by``, user_id, period (0 at the cutoff, 1 a period earlier, ...),
    recency and activity (steps), earned (revenue in the period that starts
    there; NULL for period 0). Users appear once they have a row. Only rows
    dated before ``cutoff`` are read; rows without user or date don't count.
    """
    by = by_cols(by)
    df = with_columns_of_activity(df, "user_id", "date", "revenue")
    date, length = F.col("date"), dt.timedelta(days=days)

    def between(start: dt.datetime | None, end: dt.datetime) -> Column:
        before = date < F.lit(end).cast("timestamp_ntz")
        return before if start is None else before & (date >= F.lit(start).cast("timestamp_ntz"))

    sums = []
    for i in range(periods + 1):
        at = cutoff - i * length
        earned = sum_money(F.when(between(at, at + length), F.col("revenue"))) if i else F.lit(None).cast("double")
        sums += [F.max(F.when(between(None, at), date)).alias(f"last_{i}"),
                 F.count_if(between(at - RECENT, at)).alias(f"recent_{i}"), earned.alias(f"earned_{i}")]
    users = df.where(F.col("user_id").isNotNull() & between(None, cutoff)).groupBy(*by, "user_id").agg(*sums)

    positions = []
    for i in range(periods + 1):
        at = F.lit(cutoff - i * length).cast("timestamp_ntz")
        idle = F.timestamp_diff("SECOND", F.col(f"last_{i}"), at) / F.lit(86400.0)
        positions.append(F.struct(
            F.lit(i).alias("period"), _doubling_step(idle).alias("recency"),
            F.least(_doubling_step(F.col(f"recent_{i}")), F.lit(MOST_ACTIVE)).alias("activity"),
            F.col(f"earned_{i}").alias("earned")))
    return users.select(*by, "user_id", F.inline(F.array(*positions))).where(F.col("recency").isNotNull())


def predict_revenue(df: DataFrame, cutoff: dt.datetime, days: int = 90, by: Iterable[str] = ("dataset_id",),
                    positions: DataFrame | None = None) -> DataFrame:
    """Revenue expected of every user in the ``days`` days from ``cutoff``.

    One row per user with a row before ``cutoff``; 0 where there is no earlier
    period to learn from, the mean user's where none was ever in their position. Pass stored ``user_positions`` to read ``df`` once.
    """
    by = by_cols(by)
    positions = user_positions(df, cutoff, days, by=by) if positions is None else positions
    past = positions.where(F.col("period") > 0)

    # Bounded by the steps: under 20 of recency, 6 of activity.
    cells = past.groupBy("recency", "activity").agg(F.sum("earned").alias("earned"), F.count(F.lit(1)).alias("users"))
    idle = cells.groupBy("recency").agg(ratio(F.sum("earned"), F.sum("users")).alias("idle_mean"))
    cells = cells.join(F.broadcast(idle), on="recency").select(
        "recency", "activity",
        ratio(F.col("earned") + F.lit(PRIOR_USERS) * F.col("idle_mean"), F.col("users") + F.lit(PRIOR_USERS)).alias("mean"))

    overall = past.agg(F.coalesce(F.avg("earned"), F.lit(0.0)).alias("overall"))  # one row

    def expected(users: DataFrame) -> DataFrame:
        found = users.join(F.broadcast(cells), on=["recency", "activity"], how="left").join(
            F.broadcast(idle), on="recency", how="left").join(F.broadcast(overall))
        return found.withColumn("expected", F.coalesce("mean", "idle_mean", "overall"))

    prior = F.lit(PRIOR_USERS) * F.first("overall")
    levels = expected(past).groupBy(*by).agg(
        F.greatest(ratio(F.sum("earned") + prior, F.sum("expected") + prior), F.lit(0.0)).alias("level"))
    now = expected(positions.where(F.col("period") == 0)).join(levels, on=by, how="left")
    predicted = F.nanvl(F.col("expected") * F.coalesce("level", F.lit(1.0)), F.lit(0.0))
    return now.select(*by, "user_id", predicted.alias("predicted_revenue"))
