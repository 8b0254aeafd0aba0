"""Write the dashboard's result tables, replacing only the datasets given.

Result tables are partitioned by dataset and written with dynamic partition
overwrite: recomputing some datasets replaces exactly their partitions and
leaves every other dataset's results as they were. A table that has no rows for
a dataset any more writes no partition, so rows carry the run that wrote them and
``read_results`` returns those of each dataset's latest run only.

The activity is read three times, for the tables that ``views.roll_up`` sums up.
All results follow from those, which are held for the duration of one run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import by_cols
from revlens.operators import anomalies, breakdowns, channels, funnels, kpis, retention, segments, summary, trends
from revlens.operators.views import Views, can_roll_up, roll_up


def result_tables(views: Views, by: list[str], channel_table: DataFrame, trend: DataFrame,
                  curve: DataFrame | None = None, percentiles: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Every dashboard result table, as lazily built DataFrames."""
    people = views.people
    curve = retention.retention_curve(people, by, seen=views.seen) if curve is None else curve
    percentiles = kpis.ltv_curve(people, by, rollup=views.users) if percentiles is None else percentiles
    return {
        "metrics_summary": lambda: summary.summary_of_views(views, by, channel_table, trend, curve, percentiles),
        "kpi_totals": lambda: kpis.kpi_totals(people, by, views.users),
        "channel_economics": lambda: channel_table,
        "channel_revenue": lambda: channels.channel_revenue(views.channels, by),
        "monthly_trend": lambda: trend,
        "cac_vs_ltv_trend": lambda: trends.cac_vs_ltv_trend(people, by, trend),
        "recurring_revenue": lambda: trends.recurring_revenue(people, by, trend),
        "actual_vs_forecast": lambda: trends.actual_vs_forecast(people, by, trend),
        "daily_revenue": lambda: trends.daily_revenue(people, by),
        "device_breakdown": lambda: breakdowns.device_breakdown(views.devices, by),
        "country_revenue": lambda: breakdowns.country_revenue(views.countries, by),
        "subscription_revenue": lambda: breakdowns.subscription_revenue(views.plans, by),
        "revenue_heatmap": lambda: breakdowns.revenue_heatmap(views.hours, by),
        "session_histogram": lambda: breakdowns.session_histogram(views.sessions, by),
        "funnel_conversion": lambda: funnels.funnel_conversion(views.events, by),
        "retention_curve": lambda: curve,
        "cohort_retention": lambda: retention.cohort_retention(people, by, seen=views.seen),
        "ltv_curve": lambda: percentiles,
        "rfm_segments": lambda: segments.rfm_segments(people, by, rollup=views.users),
        "revenue_anomalies": lambda: anomalies.revenue_anomalies(people, by),
    }


@contextmanager
def held(tables: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """Keep tables that several results read until the block ends."""
    kept = {name: table.persist(StorageLevel.MEMORY_AND_DISK) for name, table in tables.items()}
    try:
        yield kept
    finally:
        for table in kept.values():
            table.unpersist()


@contextmanager
def held_views(views: Views, by: list[str]) -> Iterator[tuple[Views, dict[str, DataFrame]]]:
    """``views`` with its users held, and the tables that ``summary_of_views`` shares with other results."""
    with held({"users": views.users}) as own:
        views = replace(views, users=own["users"])
        tables = {"channels": channels.channel_economics(views.channels, by), "trend": trends.monthly_trend(views.people, by),
                  "curve": retention.retention_curve(views.people, by, seen=views.seen),
                  "percentiles": kpis.ltv_curve(views.people, by, rollup=views.users)}
        with held(tables) as shared:
            yield views, shared


def _replace(table: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    # Few files for each key, though a large table is still written by several tasks.
    writer = table.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by)
    writer.options(**({"header": True} if fmt == "csv" else {})).format(fmt).save(path)


def read_results(spark: SparkSession, path: str, name: str, by: Iterable[str] = ("dataset_id",),
                 fmt: str = "parquet") -> DataFrame:
    """Result table ``name`` under ``path``, written in ``fmt``, as of every key's latest run."""
    by = by_cols(by)
    path = path.rstrip("/")
    runs = spark.read.parquet(f"{path}/latest_runs")
    table = spark.read.format(fmt).options(**({"header": True} if fmt == "csv" else {})).load(f"{path}/{name}")
    return table.join(runs, on=[*by, "run"], how="left_semi").drop("run")


def store_results(views: Views, path: str, by: Iterable[str] = ("dataset_id",), tables: Iterable[str] | None = None) -> DataFrame:
    """Write the result tables of every ``by`` key in ``views`` to ``path/<table>``,
    replacing only those keys' partitions.

    Returns one row per table and key with the rows written.
    """
    by, spark = by_cols(by), views.users.sparkSession
    path, run = path.rstrip("/"), uuid.uuid4().hex
    with held_views(views, by) as (views, shared):
        builders = result_tables(views, by, *shared.values())
        names = list(builders) if tables is None else list(tables)
        for name in names:
            _replace(builders[name]().withColumn("run", F.lit(run)), f"{path}/{name}", by)
        _replace(views.users.select(*by).distinct().withColumn("run", F.lit(run)), f"{path}/latest_runs", by)
    # A table without rows leaves no file to take its columns from.
    counts = [spark.read.schema(views.users.select(*by, F.lit(run).alias("run")).schema).parquet(f"{path}/{name}")
              .where(F.col("run") == run).groupBy(*by).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), *by, "rows")
              for name in names]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def materialize_results(df: DataFrame, path: str, by: Iterable[str] = ("dataset_id",),
                        tables: Iterable[str] | None = None) -> DataFrame:
    """``store_results`` for the activity rows ``df``."""
    if not can_roll_up(df):
        return store_results(Views.of_rows(df, by), path, by, tables)
    with held(roll_up(df, by)) as sums:
        return store_results(Views.of_tables(sums, by), path, by, tables)


EXPORT_FORMATS = ("parquet", "csv", "json")


def export_report(df: DataFrame, path: str, fmt: str = "parquet", by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Write each dataset's export (summary, monthly, funnel and channel
    tables) under ``path`` in ``fmt``, replacing only the exported datasets'
    partitions; return the summary rows. ``read_results`` reads them back."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format must be one of {EXPORT_FORMATS}")
    by = by_cols(by)
    path, run = path.rstrip("/"), uuid.uuid4().hex
    full = summary.metrics_summary(df, by)
    report = full.select(*by, "total_revenue", "total_users", "arpu", "ltv_cac_ratio").persist()
    parts = {
        "summary": report,
        "monthly": trends.monthly_trend(df, by),
        "funnel": funnels.funnel_conversion(df, by),
        "channel": channels.channel_revenue(df, by),
    }
    for name, table in parts.items():
        _replace(table.withColumn("run", F.lit(run)), f"{path}/{name}", by, fmt)
    _replace(report.select(*by).withColumn("run", F.lit(run)), f"{path}/latest_runs", by)
    return report
