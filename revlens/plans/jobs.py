"""One job per result table, each reading the stored tables under ``base``.

A job is ``f(spark, base) -> DataFrame``: it reads what it needs, applies the
operators per dataset and returns the lazy result. Jobs that must write
(ingestion, snapshots, exports, streams) do so under folders they are given
and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import (
    alerts,
    anomalies,
    attribution,
    breakdowns,
    channels,
    customers,
    experiments,
    funnels,
    kpis,
    lifetime,
    reports,
    retention,
    segments,
    summary,
    trends,
)
from revlens.plans import ingest, materialize
from revlens.session import checkpoint_dir
from revlens.sources import payloads, snapshots, uploads
from revlens.sources.tables import read_activity, read_table
from revlens.streaming import live

# Spec used by the registered ad-hoc query: revenue summed per channel.
DEFAULT_SPEC = {"groupby": "channel", "y": "revenue", "aggregation": "sum"}


def work_dir(spark: SparkSession) -> str:
    """A folder for jobs that write: under ``spark.checkpoint.dir`` on a
    cluster; a fresh local folder only when running in local mode without
    that setting."""
    local = spark.sparkContext.master.startswith("local")
    fallback = tempfile.mkdtemp(prefix="revlens-work-") if local else None
    return checkpoint_dir(spark, fallback=fallback)


def _latest_arrival(spark: SparkSession, base: str):
    """Latest arrival time in the activity table, the as-of time of reports."""
    return read_activity(spark, base).agg(F.max("received_at")).first()[0]

# --- headline KPIs ---------------------------------------------------------


def kpi_totals(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users, revenue, orders, ARPU and AOV per dataset."""
    return kpis.kpi_totals(read_activity(spark, base))


def engagement(spark: SparkSession, base: str) -> DataFrame:
    """Mean session duration and page views per row, per dataset."""
    return kpis.engagement(read_activity(spark, base))


def ltv_summary(spark: SparkSession, base: str) -> DataFrame:
    """LTV, per-user revenue p50 and p90, average CAC and LTV/CAC."""
    return kpis.ltv_summary(read_activity(spark, base))


def ltv_curve(spark: SparkSession, base: str) -> DataFrame:
    """Per-user revenue at every fifth percentile, per dataset."""
    return kpis.ltv_curve(read_activity(spark, base))


def approx_ltv_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based median and p90 of per-user revenue."""
    return kpis.approx_ltv_percentiles(read_activity(spark, base))


def metrics_summary(spark: SparkSession, base: str) -> DataFrame:
    """Every scalar dashboard KPI in one row per dataset."""
    return summary.metrics_summary(read_activity(spark, base))


def health_insights(spark: SparkSession, base: str) -> DataFrame:
    """LTV/CAC and retention verdicts per dataset."""
    return summary.health_insights(read_activity(spark, base))


# --- channels --------------------------------------------------------------


def channel_economics(spark: SparkSession, base: str) -> DataFrame:
    """Users, spend, revenue, CAC and ROI per dataset and channel."""
    return channels.channel_economics(read_activity(spark, base))


def channel_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per channel, ranked ascending."""
    return channels.channel_revenue(read_activity(spark, base))


def best_worst_channel(spark: SparkSession, base: str) -> DataFrame:
    """Highest- and lowest-ROI channel per dataset."""
    return channels.best_worst_channel(read_activity(spark, base))


# --- breakdowns ------------------------------------------------------------


def device_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Rows and share per device."""
    return breakdowns.device_breakdown(read_activity(spark, base))


def country_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per country, largest first."""
    return breakdowns.country_revenue(read_activity(spark, base))


def subscription_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and share per subscription plan."""
    return breakdowns.subscription_revenue(read_activity(spark, base))


def revenue_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by weekday and hour."""
    return breakdowns.revenue_heatmap(read_activity(spark, base))


def session_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Session duration in 30 equal-width bins."""
    return breakdowns.session_histogram(read_activity(spark, base))


# --- trends ----------------------------------------------------------------


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue, users, spend, ARPU, CAC and profit."""
    return trends.monthly_trend(read_activity(spark, base))


def cac_vs_ltv_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly CAC beside three times monthly ARPU."""
    return trends.cac_vs_ltv_trend(read_activity(spark, base))


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per day with rows."""
    return trends.daily_revenue(read_activity(spark, base))


def period_growth(spark: SparkSession, base: str) -> DataFrame:
    """Growth between the two latest present months."""
    return trends.period_growth(read_activity(spark, base))


def recurring_revenue(spark: SparkSession, base: str) -> DataFrame:
    """MRR and ARR from the latest present month."""
    return trends.recurring_revenue(read_activity(spark, base))


def revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Three-month revenue forecast."""
    return trends.revenue_forecast(read_activity(spark, base))


def actual_vs_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Monthly actuals followed by the forecast, in display order."""
    return trends.actual_vs_forecast(read_activity(spark, base))


def period_report(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, distinct users and spend per month, week and day."""
    return trends.period_report(read_activity(spark, base))


def approx_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct users per month."""
    return trends.approx_distinct_users(read_activity(spark, base))


# --- funnels and retention -------------------------------------------------


def funnel_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Funnel step rows with conversion and share of top."""
    return funnels.funnel_conversion(read_activity(spark, base))


def funnel_summary(spark: SparkSession, base: str) -> DataFrame:
    """First and last funnel step with overall conversion and drop-off."""
    return funnels.funnel_summary(read_activity(spark, base))


def retention_curve(spark: SparkSession, base: str) -> DataFrame:
    """Exact-day retention curve."""
    return retention.retention_curve(read_activity(spark, base))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cohort retention cells."""
    return retention.cohort_retention(read_activity(spark, base))


def cohort_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Cohort retention, one row per cohort."""
    return retention.cohort_matrix(read_activity(spark, base))


def events_with_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Every row with its user's first-seen time and days since."""
    work_dir(spark)
    activity = read_activity(spark, base)
    return retention.events_with_first_seen(activity, seen=retention.first_seen(activity).checkpoint())


def user_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """First and last seen, cohort and rows per user."""
    return retention.user_cohorts(read_activity(spark, base))


# --- ingestion ---------------------------------------------------------------


def normalize_columns(spark: SparkSession, base: str) -> DataFrame:
    """Header fields of every uploaded file before and after aliasing."""
    return uploads.normalize_columns(read_table(spark, base, "upload_files"))


def coerce_dates(spark: SparkSession, base: str) -> DataFrame:
    """Parsed date of every data line of uploaded files with a date field."""
    return uploads.coerce_dates(read_table(spark, base, "upload_files"))


def ingest_upload_files(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load all uploaded files into ``store`` (a new folder by default), with
    quarantine and log; returns the rows of every accepted file there."""
    store = store or _run_folder(spark, "uploads")
    ingest.load_upload_files(read_table(spark, base, "upload_files"), store)
    return ingest.loaded_rows(spark, store).where("kind = 'file'").select(
        F.col("load_id").alias("file_id"), F.col("row_no").alias("line_no"), "dataset_id", *ingest.VALUE_COLUMNS)


def upload_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded files rejected for an unparsable date."""
    return uploads.upload_rejects(read_table(spark, base, "upload_files"))


def upload_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline KPIs of each accepted uploaded file."""
    return uploads.upload_kpis(read_table(spark, base, "upload_files"))


def ingest_json_payloads(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load all JSON payloads into ``store`` (a new folder by default), with
    quarantine and log; returns the rows of every accepted payload there."""
    store = store or _run_folder(spark, "payloads")
    ingest.load_payloads(read_table(spark, base, "payloads"), store)
    return ingest.loaded_rows(spark, store).where("kind = 'payload'").select(
        F.col("load_id").alias("payload_id"), F.col("row_no").alias("row_index"), "dataset_id", *ingest.VALUE_COLUMNS)


def load_datasets(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Bring every dataset to its current state from all uploads and payloads."""
    return ingest.load_datasets(read_table(spark, base, "upload_files"), read_table(spark, base, "payloads"),
                                store or _run_folder(spark, "datasets"))


def payload_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected JSON payloads with their reason."""
    return payloads.payload_rejects(read_table(spark, base, "payloads"))


def ingest_audit(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load all files and payloads into ``store`` (a new folder by default);
    returns its log, one row per accepted load."""
    store = store or _run_folder(spark, "audit")
    ingest.load_upload_files(read_table(spark, base, "upload_files"), store)
    ingest.load_payloads(read_table(spark, base, "payloads"), store)
    return spark.read.parquet(f"{store}/ingest_log").drop("kind", "batch")


def append_events(spark: SparkSession, base: str) -> DataFrame:
    """Stored activity rows followed by the rows of accepted payloads."""
    activity = read_activity(spark, base)
    posted = payloads.payload_rows(read_table(spark, base, "payloads")).drop("payload_id", "row_index")
    return activity.unionByName(posted, allowMissingColumns=True).select(
        "event_id", "dataset_id", "date", "user_id", "revenue", "channel", "event_type", "marketing_cost",
        "subscription", "session_duration", "page_views", "device", "country", "received_at", "extra")


# --- snapshots ---------------------------------------------------------------


def snapshot_rows(spark: SparkSession, base: str) -> DataFrame:
    """Activity rows decoded from every shared snapshot."""
    return snapshots.decode_snapshots(read_table(spark, base, "snapshots"))


def snapshot_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Headline metrics of every shared snapshot from its frozen rows.

    The decoded rows are checkpointed once, so the summary's many subplans
    read them instead of parsing every frozen JSON frame again."""
    work_dir(spark)
    table = read_table(spark, base, "snapshots")
    rows = snapshots.decode_snapshots(table).checkpoint(eager=True)
    return snapshots.snapshot_metrics(table, rows)


def write_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Freeze every dataset's current rows under new snapshot ids, as of the
    latest arrival; returns the manifest rows written."""
    out = f"{work_dir(spark)}/snapshots"
    return snapshots.write_snapshots(read_activity(spark, base), read_table(spark, base, "datasets"), out,
                                     _latest_arrival(spark, base))


# --- customers and credit ----------------------------------------------------


def activity_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Activity rows without re-sent copies."""
    return customers.without_copies(read_activity(spark, base))


def revenue_waterfall(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue change by new, returning, growing, shrinking and lost customers."""
    return customers.revenue_waterfall(read_activity(spark, base))


def channel_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Order revenue credited to channels by first touch and over all touches."""
    return attribution.channel_attribution(read_activity(spark, base))


def retention_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Exact-day retention of the users that each channel brought first."""
    work_dir(spark)
    activity = read_activity(spark, base)
    return retention.retention_by_channel(activity, touches=retention.first_touches(activity).checkpoint())


def ltv_prediction(spark: SparkSession, base: str, cutoff: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """Revenue expected of every user in the 90 days from ``cutoff``."""
    work_dir(spark)
    activity = read_activity(spark, base)
    return lifetime.predict_revenue(activity, cutoff, positions=lifetime.user_positions(activity, cutoff).checkpoint())


def weekly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Cohort retention by Monday week of first activity."""
    return retention.weekly_cohort_retention(read_activity(spark, base))


# --- experiments, alerts and reports -------------------------------------


def ab_test(spark: SparkSession, base: str) -> DataFrame:
    """Two-proportion z-test of every experiment arm against control."""
    return experiments.ab_test(read_table(spark, base, "exposures"))


def experiment_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per exposed user in the 30 days after exposure, against control."""
    work_dir(spark)
    exposures = read_table(spark, base, "exposures")
    return experiments.experiment_revenue(exposures, read_activity(spark, base),
                                          units=experiments.first_exposures(exposures).checkpoint())


def evaluate_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Active alert rules that fire against each dataset's KPIs."""
    summary_df = summary.metrics_summary(read_activity(spark, base))
    return alerts.evaluate_alerts(summary_df, read_table(spark, base, "alert_rules"))


def alert_outbox(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Write webhook messages of the fired rules, as of the latest arrival, to
    the outbox at ``store`` (a new folder by default); returns them."""
    as_of = _latest_arrival(spark, base)
    messages = alerts.alert_outbox(evaluate_alerts(spark, base), as_of)
    return alerts.write_outbox(messages, store or _run_folder(spark, "outbox"), as_of)


def list_alert_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every account's alert rules, newest first per account."""
    return alerts.list_alert_rules(read_table(spark, base, "alert_rules"))


def metrics_digest(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text KPI summary per dataset."""
    return reports.metrics_digest(read_activity(spark, base))


def report_document(spark: SparkSession, base: str) -> DataFrame:
    """Nested metric bundle per dataset as JSON, as of the latest arrival."""
    return reports.report_document(read_activity(spark, base), _latest_arrival(spark, base))


def spec_query(spark: SparkSession, base: str) -> DataFrame:
    """The ad-hoc spec ``DEFAULT_SPEC`` run per dataset."""
    return reports.spec_query(read_activity(spark, base), DEFAULT_SPEC)


# --- segments and anomalies ----------------------------------------------


def rfm_features(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary value per user."""
    return segments.rfm_features(read_activity(spark, base))


def rfm_zscores(spark: SparkSession, base: str) -> DataFrame:
    """Standardised RFM features per user."""
    return segments.rfm_zscores(read_activity(spark, base))


def rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    """K-means RFM segments per dataset, named by mean monetary value."""
    work_dir(spark)
    return segments.rfm_segments(read_activity(spark, base))


def segment_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Users and share per named segment."""
    return segments.segment_sizes(rfm_segments(spark, base))


def rfm_top_users(spark: SparkSession, base: str) -> DataFrame:
    """First 20 users per dataset by id, with RFM values and segment."""
    return segments.rfm_top_users(rfm_segments(spark, base))


def anomaly_features(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue with the anomaly-detection features."""
    return anomalies.anomaly_features(read_activity(spark, base))


def revenue_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Days flagged by the isolation forest."""
    return anomalies.revenue_anomalies(read_activity(spark, base))


def anomaly_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue with anomalous days placed against their month."""
    return anomalies.anomaly_overlay(read_activity(spark, base))


# --- result stores and streams -----------------------------------------------


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize_results(spark: SparkSession, base: str) -> DataFrame:
    """Write every dashboard result table for every dataset; returns the
    rows written per table and dataset."""
    return materialize.materialize_results(read_activity(spark, base), _run_folder(spark, "results"))


def export_report(spark: SparkSession, base: str) -> DataFrame:
    """Write each dataset's export tables as Parquet; returns the summary."""
    return materialize.export_report(read_activity(spark, base), _run_folder(spark, "export"), "parquet")


def table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` under ``base`` read as a file stream, whether it is one
    file or a folder of part files; files landing in the folder are picked up
    as they arrive."""
    schema = read_table(spark, base, name).schema
    return spark.readStream.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet*")


def _activity_stream(spark: SparkSession, base: str) -> DataFrame:
    return table_stream(spark, base, "activity")


def live_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Stream the activity table through the live KPI job until caught up;
    returns the KPIs after the last batch."""
    run = _run_folder(spark, "live_kpis")
    live.live_kpis(_activity_stream(spark, base), f"{run}/store", f"{run}/checkpoint").awaitTermination()
    return live.read_latest(spark, f"{run}/store/kpis")


def live_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the activity table through the live alert job; returns the
    rules firing after the last evaluation of each dataset."""
    run = _run_folder(spark, "live_alerts")
    as_of = _latest_arrival(spark, base)
    query = live.live_alerts(_activity_stream(spark, base), read_table(spark, base, "alert_rules"),
                             f"{run}/store", f"{run}/checkpoint", as_of=as_of)
    query.awaitTermination()
    return live.current_alerts(spark, f"{run}/store")


def live_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Stream the activity table through the refresh job; returns the
    metrics summary table it keeps current."""
    run = _run_folder(spark, "live_refresh")
    live.live_refresh(_activity_stream(spark, base), f"{run}/store", f"{run}/checkpoint", feed=False,
                      as_of=_latest_arrival(spark, base)).awaitTermination()
    return materialize.read_results(spark, f"{run}/store/results", "metrics_summary")


def metrics_feed(spark: SparkSession, base: str) -> DataFrame:
    """Stream the activity table through the refresh job with the feed on;
    returns the metrics-update records emitted."""
    run = _run_folder(spark, "metrics_feed")
    live.live_refresh(_activity_stream(spark, base), f"{run}/store", f"{run}/checkpoint", feed=True,
                      as_of=_latest_arrival(spark, base)).awaitTermination()
    return spark.read.parquet(f"{run}/store/feed")


def stream_payload_intake(spark: SparkSession, base: str) -> DataFrame:
    """Stream the payload table through the intake job; returns the
    accepted rows appended."""
    run = _run_folder(spark, "payload_intake")
    stream = table_stream(spark, base, "payloads")
    live.stream_payload_intake(stream, f"{run}/store", f"{run}/checkpoint").awaitTermination()
    rows = spark.read.parquet(f"{run}/store/rows")
    return rows.select("payload_id", "row_index", "dataset_id", "date", "user_id", "revenue", "channel",
                       "event_type", "marketing_cost", "subscription", "session_duration", "page_views",
                       "device", "country", "extra")
