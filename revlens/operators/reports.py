"""Text and document views of the metrics, and the structured ad-hoc query.

* ``metrics_digest``: a fixed plain-text summary per dataset.
* ``report_document``: the nested metric bundle as one JSON document.
* ``spec_query``: group by one column and aggregate another, from a spec.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import by_cols, clean_money
from revlens.operators import breakdowns, channels, funnels, retention, summary, trends
from revlens.operators.rollups import combine_per_key

SOURCE_COLUMN_COUNT = 14  # columns of a stored activity row, reported as the table shape


def _fixed(x: Column, digits: int, grouping: bool) -> Column:
    """``x`` with ``digits`` decimals, rounded half to even on the binary
    value; commas between thousands when ``grouping``."""
    text = F.format_number(x, digits)
    return text if grouping else F.replace(text, F.lit(","), F.lit(""))


def _signed(x: Column, digits: int) -> Column:
    text = _fixed(x, digits, grouping=False)
    return F.when(x.isNull(), F.lit("n/a")).when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))


def metrics_digest(df: DataFrame, by: Iterable[str] = ("dataset_id",),
                   summary_df: DataFrame | None = None) -> DataFrame:
    """One text summary per dataset: thirteen KPIs and the table shape."""
    by = by_cols(by)
    s = summary.metrics_summary(df, by) if summary_df is None else summary_df
    rows = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    joined = s.join(rows, on=by)
    lines = [
        F.lit("Analytics Dashboard Data:"),
        F.concat(F.lit("- Total Revenue: "), _fixed(F.col("total_revenue"), 0, True), F.lit(" RUB")),
        F.concat(F.lit("- Total Users: "), _fixed(F.col("total_users"), 0, True)),
        F.concat(F.lit("- ARPU: "), _fixed(F.col("arpu"), 0, True), F.lit(" RUB")),
        F.concat(F.lit("- AOV: "), _fixed(F.col("aov"), 0, True), F.lit(" RUB")),
        F.concat(F.lit("- LTV: "), _fixed(F.col("ltv"), 0, True), F.lit(" RUB")),
        F.concat(F.lit("- LTV/CAC Ratio: "), _fixed(F.col("ltv_cac_ratio"), 1, False), F.lit("x")),
        F.concat(F.lit("- D30 Retention: "), _fixed(F.col("d30_retention"), 1, False), F.lit("%")),
        F.concat(F.lit("- Revenue Growth: "), _signed(F.col("revenue_growth"), 1), F.lit("%")),
        F.concat(F.lit("- User Growth: "), _signed(F.col("user_growth"), 1), F.lit("%")),
        F.concat(F.lit("- Best Channel: "), F.col("best_channel")),
        F.concat(F.lit("- Worst Channel: "), F.col("worst_channel")),
        F.concat(F.lit("- Overall Conversion: "), _fixed(F.col("overall_conversion"), 2, False), F.lit("%")),
        F.concat(F.lit("- Avg Session: "), _fixed(F.col("avg_session_duration"), 0, False), F.lit("s")),
        F.concat(F.lit("- Data Shape: "), F.col("_rows").cast("string"),
                 F.lit(f" rows, {SOURCE_COLUMN_COUNT} columns")),
    ]
    return joined.select(*by, F.concat_ws("\n", *[F.coalesce(line, F.lit("")) for line in lines]).alias("digest"))


def _nested(table: DataFrame, by: list[str], name: str, order: list[str], cols: list[str]) -> DataFrame:
    """Rows of ``table`` as one sorted array of structs per ``by`` key."""
    entry = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order])
    return table.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias(name))


def report_document(df: DataFrame, as_of, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """The nested metric bundle of each dataset as one JSON document.

    ``document`` holds ``type`` ('metrics_update'), ``metrics`` (the scalar
    KPIs plus the channel, monthly, funnel, retention, device and country
    tables) and ``timestamp`` (``as_of`` in ISO 8601). The per-dataset
    tables are small aggregates, so gathering each into its document is
    bounded by their key counts, not by the activity rows.
    """
    by = by_cols(by)
    as_of = F.lit(as_of).cast("timestamp_ntz") if not isinstance(as_of, Column) else as_of
    s = summary.metrics_summary(df, by)
    parts = [
        _nested(channels.channel_economics(df, by), by, "cac_by_channel", ["channel"],
                ["users", "marketing_cost", "revenue", "cac", "roi"]),
        _nested(trends.monthly_trend(df, by), by, "monthly_trend", ["month"],
                ["revenue", "users", "marketing_cost", "arpu", "cac", "profit"]),
        _nested(funnels.funnel_conversion(df, by), by, "funnel", ["step_index"], ["step", "users", "conversion"]),
        _nested(retention.retention_curve(df, by), by, "retention", ["day"], ["retention"]),
        breakdowns.device_breakdown(df, by).groupBy(*by).agg(
            F.map_from_entries(F.sort_array(F.collect_list(F.struct("device", "count")))).alias("device_breakdown")),
        breakdowns.country_revenue(df, by).groupBy(*by).agg(
            F.map_from_entries(F.sort_array(F.collect_list(F.struct("country", "revenue")))).alias(
                "country_breakdown")),
    ]
    doc = combine_per_key([s, *parts], by)
    metric_cols = [c for c in doc.columns if c not in by]
    document = F.to_json(F.struct(
        F.lit("metrics_update").alias("type"),
        F.struct(*[F.col(c) for c in metric_cols]).alias("metrics"),
        F.date_format(as_of, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp")))
    return doc.select(*by, F.lit("metrics_update").alias("type"), document.alias("document"),
                      as_of.alias("timestamp"))


def _group_text(c: Column, dtype: str) -> Column:
    if dtype in ("timestamp_ntz", "timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if dtype in ("double", "float"):
        # Text of large and small numbers has an exponent; a decimal of the same digits has none.
        plain = F.regexp_replace(c.cast("string").try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
        return F.when(c.cast("string").contains("E"), F.coalesce(plain, c.cast("string"))).otherwise(c.cast("string"))
    return c.cast("string")


def spec_query(df: DataFrame, spec: Mapping[str, str], by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Run an ad-hoc spec: ``groupby`` a column and aggregate ``y`` by
    ``aggregation`` (sum by default, mean, or any other text = count).

    With a ``groupby`` that is not a column of ``df`` the spec yields the
    raw ``x``/``y`` columns (first two columns by default), as the chart
    builder does. Sums and means skip NULL and NaN; a non-numeric ``y`` is
    valid only for counting.
    """
    by = by_cols(by)
    cols = [c for c in df.columns]
    group = spec.get("groupby")
    y = spec.get("y") or cols[1]
    agg = spec.get("aggregation") or "sum"
    if group not in cols:
        x = spec.get("x") or cols[0]
        return df.select(*by, F.col(x).alias("x"), F.col(y).alias("y"))
    if y not in cols:
        raise ValueError(f"unknown column: {y}")
    ytype = df.schema[y].dataType.typeName()
    numeric = ytype in ("double", "float", "long", "integer", "short", "decimal")
    if agg in ("sum", "mean") and not numeric:
        raise ValueError(f"{agg} needs a numeric column, got {y} ({ytype})")
    value = clean_money(y) if numeric else F.col(y)
    if agg == "sum":
        measure = F.coalesce(F.sum(value), F.lit(0.0))
    elif agg == "mean":
        measure = F.avg(value)
    else:
        measure = F.count(value).cast("double")
    gtype = df.schema[group].dataType.typeName()
    rows = df.where(F.col(group).isNotNull())
    return rows.groupBy(*by, _group_text(F.col(group), gtype).alias("group_value")).agg(
        measure.cast("double").alias("value"))
