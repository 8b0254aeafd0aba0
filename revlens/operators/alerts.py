"""Threshold alerts on the dashboard KPIs, and the webhook outbox.

Rules are a small table; they are joined to the long form of the KPI row of
each dataset. A rule without a dataset watches every dataset: each KPI row
is offered under its own dataset id and under the wildcard key, so the
match is an equi-join rather than a product of rules and datasets.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import by_cols

_ANY_DATASET = "\u0000*"  # scope key of rules that watch every dataset


def numeric_metric_columns(summary: DataFrame, by: list[str]) -> list[str]:
    """Numeric KPI columns of a summary row, the names rules can refer to."""
    return [f.name for f in summary.schema.fields
            if f.name not in by and f.dataType.typeName() in ("double", "long", "integer", "float")]


def evaluate_alerts(summary: DataFrame, rules: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Active rules that fire against each watched dataset's KPIs.

    ``above`` fires on value > threshold and ``below`` on value <
    threshold; other threshold types never fire. A metric that is not a
    numeric KPI reads as 0 with ``metric_known`` false; a NULL value never
    fires. Every evaluation fires again; nothing is remembered.
    """
    by = by_cols(by)
    key = by[0]
    metrics = numeric_metric_columns(summary, by)
    long = summary.select(*by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("_m")).select(*by, "_m.metric", "_m.value")
    scopes = summary.select(*by, F.explode(F.array(F.col(key), F.lit(_ANY_DATASET))).alias("_scope"))
    active = rules.where(F.col("is_active") == 1).select(
        F.col("id").alias("rule_id"), "owner_id", F.col("dataset_id").alias("_rule_dataset"), "metric",
        "threshold_type", "threshold_value", "webhook_url",
        F.coalesce(F.col("dataset_id"), F.lit(_ANY_DATASET)).alias("_scope"))
    applied = scopes.join(active, on="_scope")
    with_value = applied.join(long, on=[*by, "metric"], how="left")
    known = F.col("metric").isin(*metrics)
    value = F.when(known, F.col("value")).otherwise(F.lit(0.0))
    fires = (((F.col("threshold_type") == "above") & (value > F.col("threshold_value")))
             | ((F.col("threshold_type") == "below") & (value < F.col("threshold_value"))))
    return with_value.where(F.coalesce(fires, F.lit(False))).select(
        "rule_id", *by, "owner_id", "metric", "threshold_type", "threshold_value",
        value.alias("value"), known.alias("metric_known"), "webhook_url")


def alert_outbox(fired: DataFrame, as_of, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """One webhook message per fired rule and dataset that has a URL.

    ``payload`` is a JSON object with ``text``, ``metric``, ``value`` and
    ``timestamp`` (``as_of`` in ISO 8601).
    """
    by = by_cols(by)
    as_of = F.lit(as_of).cast("timestamp_ntz") if not isinstance(as_of, F.Column) else as_of
    text = F.format_string("Alert: %s is %s (threshold: %s %s)", F.col("metric"),
                           F.replace(F.format_number("value", 2), F.lit(","), F.lit("")),
                           F.col("threshold_type"), F.col("threshold_value").cast("string"))
    payload = F.to_json(F.struct(
        text.alias("text"), F.col("metric").alias("metric"), F.col("value").alias("value"),
        F.date_format(as_of, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp")))
    with_url = fired.where(F.col("webhook_url").isNotNull() & (F.col("webhook_url") != ""))
    return with_url.select("rule_id", *by, "webhook_url", "metric", "value", payload.alias("payload"))


def write_outbox(messages: DataFrame, path: str, as_of) -> DataFrame:
    """Add the messages of the evaluation at ``as_of`` to the outbox at
    ``path`` and return them; repeating an evaluation replaces its messages."""
    evaluation = F.lit(as_of).cast("timestamp_ntz")
    key = F.coalesce(F.date_format(evaluation, "yyyyMMdd'T'HHmmssSSSSSS"), F.lit("none"))
    (messages.withColumn("evaluation", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("evaluation").parquet(path))
    written = messages.sparkSession.read.schema(messages.withColumn("evaluation", key).schema).parquet(path)
    return written.where(F.col("evaluation") == key).drop("evaluation")


def list_alert_rules(rules: DataFrame, owner_id: int | None = None) -> DataFrame:
    """An account's rules, newest first (``owner_id=None`` lists every
    account, numbered per account)."""
    chosen = rules if owner_id is None else rules.where(F.col("owner_id") == owner_id)
    order = Window.partitionBy("owner_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return chosen.select(
        F.row_number().over(order).cast("int").alias("position"), F.col("id").alias("rule_id"), "owner_id",
        "dataset_id", "metric", "threshold_type", "threshold_value", "webhook_url", "is_active", "created_at")


def append_alert_rules(path: str, new_rules: DataFrame, as_of) -> None:
    """Append new rules to the rule table at ``path``; rules without an
    ``is_active`` flag are active, and ``created_at`` defaults to ``as_of``."""
    cols = new_rules.columns
    out = new_rules
    if "is_active" not in cols:
        out = out.withColumn("is_active", F.lit(1).cast("bigint"))
    if "created_at" not in cols:
        out = out.withColumn("created_at", F.lit(as_of).cast("timestamp_ntz"))
    out.select("id", "owner_id", "dataset_id", "metric", "threshold_type", "threshold_value", "webhook_url",
               F.coalesce(F.col("is_active").cast("bigint"), F.lit(1).cast("bigint")).alias("is_active"),
               "created_at").write.mode("append").parquet(path)


def deliver_outbox(outbox: DataFrame, send) -> DataFrame:
    """Deliver outbox messages with ``send(url, payload)`` inside the tasks.

    Returns one row per message with ``status`` 'sent' or 'failed' and the
    error text; an exception from ``send`` is recorded, never raised, so a
    failed delivery does not fail the job. Write the result to a delivery
    log to retry the failed ones later.
    """
    def run(batches):
        for pdf in batches:
            status, error = [], []
            for url, payload in zip(pdf["webhook_url"], pdf["payload"]):
                try:
                    send(url, payload)
                    status.append("sent")
                    error.append(None)
                except Exception as exc:  # recorded in the delivery log
                    status.append("failed")
                    error.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(status=status, error=pd.Series(error, dtype="object"))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in outbox.schema.fields)
    return outbox.mapInPandas(run, f"{fields}, status string, error string")
