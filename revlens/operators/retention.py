"""First-seen times, exact-day retention and monthly cohorts.

A user's first-seen time comes from an aggregate per (dataset, user) that is
joined back, never from a window over raw events: a window would put all
rows of one very active user into one task, while the aggregate is combined
on the map side. Adaptive execution splits the skewed join of such a user when
the first-seen times are a stored table. Before the join the events are collapsed to what the metric
needs (one row per user and day, or per user and month).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import by_cols, month_index, month_label, percent, round_half_even, whole_days, with_columns_of_activity
from revlens.operators.rollups import user_rollup

RETENTION_DAYS = (0, 1, 7, 14, 30, 60, 90)  # day offsets of the retention curve
COHORT_MAX_PERIOD = 6  # cohort ages 0..6 months


def first_seen(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Earliest non-NULL date per ``by`` key and non-NULL user (NULL if none)."""
    by = by_cols(by)
    df = with_columns_of_activity(df, "date", "user_id")
    return (df.where(F.col("user_id").isNotNull())
            .groupBy(*by, "user_id").agg(F.min("date").alias("first_date")))


def events_with_first_seen(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                           seen: DataFrame | None = None) -> DataFrame:
    """Every row with a user, plus the user's first-seen time and the whole
    24-hour periods elapsed since then.

    Give ``seen`` (what ``first_seen`` returns) as a stored or checkpointed
    table: adaptive execution then splits the join of a user who holds much of
    all activity, which it can't do above an aggregate.
    """
    by = by_cols(by)
    rows = df.where(F.col("user_id").isNotNull())
    extra = [c for c in ("event_id",) if c in df.columns]
    joined = rows.select(*extra, *by, "user_id", "date").join(
        first_seen(df, by) if seen is None else seen, on=[*by, "user_id"])
    return joined.select(
        *extra, *by, "user_id", "date", "first_date",
        whole_days(F.col("first_date"), F.col("date")).alias("days_since_first"),
    )


def user_cohorts(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                 rollup: DataFrame | None = None) -> DataFrame:
    """Per user: first and last seen, cohort month and row count."""
    by = by_cols(by)
    users = user_rollup(df, by) if rollup is None else rollup
    return users.where(F.col("user_id").isNotNull()).select(
        *by, "user_id", "first_date", "last_date",
        month_label("first_date").alias("cohort"), F.col("rows").cast("bigint").alias("rows"))


def retention_curve(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                    days: Sequence[int] = RETENTION_DAYS, seen: DataFrame | None = None) -> DataFrame:
    """Share of users active exactly ``day`` whole days after first seen.

    Always one row per key and day. The denominator is every distinct user,
    dated or not; the value is rounded half to even to 1 decimal.

    Rows are first reduced to the earliest and latest time per user and
    calendar day: offsets grow with time, so those two rows already show
    every offset the day's rows reach. Give ``seen`` (what ``first_seen`` returns)
    if ``df`` has no more rows than these.
    """
    by = by_cols(by)
    df = with_columns_of_activity(df, "date", "user_id")
    times = df.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).select(*by, "user_id", "date")
    if seen is None:
        seen = first_seen(df, by)
        times = (times.groupBy(*by, "user_id", F.to_date("date").alias("_day"))
                 .agg(F.array(F.min("date"), F.max("date")).alias("_ends"))
                 .select(*by, "user_id", F.explode("_ends").alias("date")))
    firsts = seen.where(F.col("first_date").isNotNull())
    # There are far fewer users than times: hashing them spares sorting the times.
    offsets = times.join(firsts.hint("shuffle_hash"), on=[*by, "user_id"]).select(
        *by, "user_id", whole_days(F.col("first_date"), F.col("date")).alias("day"))
    wanted = [int(d) for d in days]
    hits = (offsets.where(F.col("day").isin(wanted)).distinct()
            .groupBy(*by, "day").agg(F.count(F.lit(1)).alias("_active")))
    counted = seen.groupBy(*by).agg(F.count(F.lit(1)).alias("_users"))
    keys = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    totals = (keys.join(counted, on=by, how="left") if by else counted).withColumn("_all", F.coalesce("_users", F.lit(0)))
    grid = totals.select(*by, "_all", F.explode(F.array(*[F.lit(d).cast("bigint") for d in wanted])).alias("day"))
    out = grid.join(hits, on=[*by, "day"], how="left")
    retention = F.when(F.col("_all") > 0,
                       round_half_even(percent(F.coalesce("_active", F.lit(0)), F.col("_all")), 1)
                       ).otherwise(F.lit(0.0))
    return out.select(*by, F.col("day").cast("int").alias("day"), retention.alias("retention"))


def cohort_retention(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                     max_period: int = COHORT_MAX_PERIOD, seen: DataFrame | None = None) -> DataFrame:
    """Monthly cohorts: active users per cohort and calendar-month age.

    A user's cohort is the month of their earliest date; a row's period is
    the calendar months between the cohort and the row. Cells without
    active users have no row. ``seen`` may pass what ``first_seen`` returns.
    """
    by = by_cols(by)
    df = with_columns_of_activity(df, "date", "user_id")
    dated = df.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    seen = first_seen(df, by) if seen is None else seen
    cohorts = seen.where(F.col("first_date").isNotNull()).select(
        *by, "user_id", month_label("first_date").alias("cohort"), month_index("first_date").alias("_cohort_index"))
    active = dated.select(*by, "user_id", month_index("date").alias("_index")).distinct()
    cells = (active.join(cohorts, on=[*by, "user_id"])
             .withColumn("period", (F.col("_index") - F.col("_cohort_index")).cast("int"))
             .where((F.col("period") >= 0) & (F.col("period") <= max_period))
             .groupBy(*by, "cohort", "period").agg(F.count(F.lit(1)).alias("users")))
    sizes = cohorts.groupBy(*by, "cohort").agg(F.count(F.lit(1)).alias("size"))
    out = cells.join(sizes, on=[*by, "cohort"])
    return out.select(
        *by, "cohort", "period",
        F.col("users").cast("bigint").alias("users"), F.col("size").cast("bigint").alias("size"),
        round_half_even(percent(F.col("users"), F.col("size")), 1).alias("retention"),
    )


def cohort_matrix(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                  cohorts: DataFrame | None = None, max_period: int = COHORT_MAX_PERIOD) -> DataFrame:
    """Cohort retention pivoted to one row per cohort, ages as m0..m6, gaps 0."""
    by = by_cols(by)
    cohorts = cohort_retention(df, by, max_period) if cohorts is None else cohorts
    periods = list(range(max_period + 1))
    wide = cohorts.groupBy(*by, "cohort").pivot("period", periods).agg(F.max("retention"))
    return wide.select(*by, "cohort",
                       *[F.coalesce(F.col(str(p)), F.lit(0.0)).alias(f"m{p}") for p in periods])


def first_touches(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Per user with dated rows: first-seen time and the channel of the
    earliest row that has one (smallest ``event_id`` at equal times)."""
    by = by_cols(by)
    order = F.when(F.col("channel").isNotNull(), F.struct("date", "event_id"))
    return df.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).groupBy(*by, "user_id").agg(
        F.min("date").alias("first_date"), F.min_by("channel", order).alias("channel"))


def retention_by_channel(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                         days: Sequence[int] = RETENTION_DAYS, touches: DataFrame | None = None) -> DataFrame:
    """Exact-day retention of the users that each channel brought first.

    Users who never touched a channel are left out. Give ``touches`` (what
    ``first_touches`` returns) as a stored table, so that the join of a very
    active user can be split.
    """
    by = by_cols(by)
    touches = first_touches(df, by) if touches is None else touches
    users = touches.where(F.col("channel").isNotNull())
    wanted = [int(d) for d in days]
    rows = df.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).select(*by, "user_id", "date")
    active = (rows.join(users, on=[*by, "user_id"])
              .select(*by, "channel", "user_id", whole_days("first_date", "date").alias("day"))
              .where(F.col("day").isin(wanted)).distinct()
              .groupBy(*by, "channel", "day").agg(F.count(F.lit(1)).alias("_active")))
    grid = users.groupBy(*by, "channel").agg(F.count(F.lit(1)).alias("users")).withColumn(
        "day", F.explode(F.array(*[F.lit(d).cast("bigint") for d in wanted])))
    return grid.join(active, on=[*by, "channel", "day"], how="left").select(
        *by, "channel", F.col("day").cast("int").alias("day"), "users",
        round_half_even(percent(F.coalesce("_active", F.lit(0)), F.col("users")), 1).alias("retention"))


def weekly_cohort_retention(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Active users per cohort and age in weeks, Monday to Sunday.

    A cohort is named by the Monday of its users' first week. Rows collapse to
    one per user and week first, so the calendar bounds what a user holds.
    """
    by = by_cols(by)
    weeks = df.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).select(
        *by, "user_id", F.date_sub(F.to_date("date"), F.weekday("date")).alias("_week")).distinct()
    cells = (weeks.withColumn("cohort", F.min("_week").over(Window.partitionBy(*by, "user_id")))
             .groupBy(*by, "cohort", (F.date_diff("_week", "cohort") / 7).cast("int").alias("period"))
             .agg(F.count(F.lit(1)).alias("users")))
    # Every user of a cohort is active in its first week.
    size = F.max(F.when(F.col("period") == 0, F.col("users"))).over(Window.partitionBy(*by, "cohort"))
    return cells.withColumn("size", size).withColumn(
        "retention", round_half_even(percent(F.col("users"), F.col("size")), 1))
