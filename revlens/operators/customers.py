"""How customers' spending changes from month to month."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import by_cols, month_label, sum_money

LEAST_AMOUNT = 0.005  # smaller monthly amounts count as nothing


def without_copies(df: DataFrame) -> DataFrame:
    """One row per ``event_id``: rows that share it are copies of one event."""
    return df.dropDuplicates(["event_id"])


def revenue_waterfall(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Each month's revenue explained by new, returning, growing, shrinking
    and lost customers, against the latest earlier month that has rows.

    Only months with an amount are kept per user; a user who is missing in the
    next month is counted as lost there.
    """
    by = by_cols(by)
    monthly = (df.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
               .groupBy(*by, "user_id", month_label("date").alias("month")).agg(sum_money("revenue").alias("amount")))
    order = Window.partitionBy(*by).orderBy("month")
    months = monthly.select(*by, "month").distinct().withColumn("at", F.row_number().over(order))
    history = Window.partitionBy(*by, "user_id").orderBy("at")
    paid = (monthly.where(F.col("amount") >= LEAST_AMOUNT).join(months, on=[*by, "month"])
            .withColumn("last_at", F.lag("at").over(history)).withColumn("last", F.lag("amount").over(history))
            .withColumn("next_at", F.lead("at").over(history)))
    amount, stayed = F.col("amount"), F.col("last_at") == F.col("at") - 1
    lost = F.coalesce(F.col("next_at") > F.col("at") + 1, F.lit(True))
    change = F.when(stayed, amount - F.col("last"))
    none = F.lit(None).cast("double")

    def step(at, new=none, reactivated=none, expansion=none, contraction=none, churned=none, closing=none):
        return F.struct(at.alias("at"), new.alias("new"), reactivated.alias("reactivated"), expansion.alias("expansion"),
                        contraction.alias("contraction"), churned.alias("churned"), closing.alias("closing"))

    now = step(F.col("at"), new=F.when(F.col("last_at").isNull(), amount), reactivated=F.when(~stayed, amount),
               expansion=F.when(change > 0, change), contraction=F.when(change < 0, -change), closing=amount)
    after = step(F.col("at") + 1, churned=F.when(lost, amount))
    parts = ("new", "reactivated", "expansion", "contraction", "churned", "closing")
    sums = paid.select(*by, F.inline(F.array(now, after))).groupBy(*by, "at").agg(
        *[F.sum(p).alias(p) for p in parts],
        F.count("new").alias("new_users"), F.count("churned").alias("churned_users"))
    out = months.join(sums, on=[*by, "at"], how="left").na.fill(0, [*parts, "new_users", "churned_users"])
    opening = F.coalesce(F.lag("closing").over(order), F.lit(0.0))
    return out.select(*by, "month", opening.alias("opening"), *parts, "new_users", "churned_users")
