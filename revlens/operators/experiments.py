"""A/B tests from an exposure log: a two-proportion z-test of every arm
against control, for every experiment at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import clean_money, ratio

# Two-sided critical z per confidence level.
Z_CRITICAL = {0.90: 1.645, 0.95: 1.96, 0.99: 2.58}
CONTROL = "control"


def ab_test(exposures: DataFrame, confidence: float = 0.95, experiment: str = "experiment",
            variant: str = "variant", unit: str = "user_id", converted: str = "converted",
            control: str = CONTROL) -> DataFrame:
    """Per experiment and non-control variant: units, conversions, rates,
    unpooled z, significance and uplift against control.

    A unit converts in an arm if any of its exposures there converted.
    ``se = sqrt(pa(1-pa)/na + pb(1-pb)/nb)``; ``z = (pb - pa) / se`` (0 when
    se is 0); ``uplift = 100 (pb - pa) / pa`` (0 when pa is 0). An arm
    without units gives NULL rates, z and uplift and is not significant.
    """
    if confidence not in Z_CRITICAL:
        raise ValueError(f"confidence must be one of {sorted(Z_CRITICAL)}")
    units = exposures.groupBy(experiment, variant, unit).agg(
        F.max(F.coalesce(F.col(converted), F.lit(False)).cast("int")).alias("_conv"))
    arms = units.groupBy(experiment, variant).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_conv").alias("conv"))
    control_arm = arms.where(F.col(variant) == control).select(
        experiment, F.col("n").alias("n_a"), F.col("conv").alias("conv_a"))
    tested = arms.where(F.col(variant) != control).select(
        experiment, variant, F.col("n").alias("n_b"), F.col("conv").alias("conv_b"))
    joined = tested.join(control_arm, on=experiment, how="left")
    n_a = F.coalesce("n_a", F.lit(0)).cast("bigint")
    conv_a = F.coalesce("conv_a", F.lit(0)).cast("bigint")
    p_a, p_b = ratio(F.col("conv_a"), F.col("n_a")), ratio(F.col("conv_b"), F.col("n_b"))
    out = joined.select(experiment, variant, n_a.alias("n_a"), conv_a.alias("conv_a"),
                        F.col("n_b").cast("bigint").alias("n_b"), F.col("conv_b").cast("bigint").alias("conv_b"),
                        p_a.alias("p_a"), p_b.alias("p_b"))
    se = F.sqrt(F.col("p_a") * (F.lit(1.0) - F.col("p_a")) / F.col("n_a")
                + F.col("p_b") * (F.lit(1.0) - F.col("p_b")) / F.col("n_b"))
    z = F.when(se == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("p_b") - F.col("p_a"), se))
    critical = F.lit(Z_CRITICAL[confidence])
    uplift = F.when(F.col("p_a").isNull() | F.col("p_b").isNull(), F.lit(None).cast("double")).when(
        F.col("p_a") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (F.col("p_b") - F.col("p_a")) / F.col("p_a"))
    return out.select(
        "*", z.alias("z"), critical.alias("z_critical"),
        F.coalesce(F.abs(z) > critical, F.lit(False)).alias("is_significant"), uplift.alias("uplift"))


def first_exposures(exposures: DataFrame) -> DataFrame:
    """When each unit (dataset and user) first saw each variant of an experiment."""
    return exposures.groupBy("experiment", "variant", "dataset_id", "user_id").agg(F.min("exposed_at").alias("start"))


def experiment_revenue(exposures: DataFrame, activity: DataFrame, days: int = 30,
                       units: DataFrame | None = None) -> DataFrame:
    """Revenue per exposed user in the ``days`` after first exposure, each
    variant against control by a z-test of means.

    Give ``units`` (what ``first_exposures`` returns) as a stored table, so that
    the join of a very active user can be split.
    """
    units = first_exposures(exposures) if units is None else units
    money = activity.select("dataset_id", "user_id", "date", clean_money("revenue").alias("revenue")).where(
        "revenue IS NOT NULL")
    keys = ["experiment", "variant", "dataset_id", "user_id"]
    earned = (money.join(units, on=["dataset_id", "user_id"])
              .where((F.col("date") >= F.col("start")) & (F.col("date") < F.col("start") + F.make_dt_interval(F.lit(days))))
              .groupBy(*keys).agg(F.sum("revenue").alias("revenue")))
    amount = F.coalesce("revenue", F.lit(0.0))
    arms = units.join(earned, on=keys, how="left").groupBy("experiment", "variant").agg(
        F.count(F.lit(1)).alias("n"), F.avg(amount).alias("mean"), F.var_pop(amount).alias("var"))
    control = arms.where("variant = 'control'").select(
        "experiment", F.col("n").alias("n_a"), F.col("mean").alias("mean_a"), F.col("var").alias("var_a"))
    both = arms.where("variant <> 'control'").join(control, on="experiment", how="left")
    change, error = F.col("mean") - F.col("mean_a"), F.sqrt(F.col("var_a") / F.col("n_a") + F.col("var") / F.col("n"))
    z = F.when(error == 0, F.lit(0.0)).otherwise(F.try_divide(change, error))
    uplift = F.when(F.col("mean_a") == 0, F.lit(0.0)).otherwise(F.try_divide(100 * change, F.col("mean_a")))
    return both.select(
        "experiment", "variant", F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"), "mean_a",
        F.col("n").alias("n_b"), F.col("mean").alias("mean_b"), z.alias("z"),
        F.coalesce(F.abs(z) > 1.96, F.lit(False)).alias("is_significant"), uplift.alias("uplift"))
