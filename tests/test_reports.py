"""A/B test numbers, alert messages, the text digest and snapshot round trips."""

import datetime as dt
import json
import os

import pytest

from revlens.operators import alerts, experiments, reports


def exposures(spark, arms):
    """Made-up exposure log: one exposure per unit, ``conv`` of ``n`` converted."""
    rows = []
    for variant, conv, n in arms:
        rows += [("e", variant, f"{variant}{i}", i < conv) for i in range(n)]
    return spark.createDataFrame(rows, "experiment string, variant string, user_id string, converted boolean")


def test_ab_test_reference_numbers(spark):
    df = exposures(spark, [("control", 120, 1000), ("treatment", 150, 1000)])
    r = experiments.ab_test(df).first()
    assert r.z == pytest.approx(1.964944, abs=1e-6)
    assert r.uplift == pytest.approx(25.0)
    assert r.is_significant
    assert experiments.ab_test(df, confidence=0.90).first().is_significant
    assert not experiments.ab_test(df, confidence=0.99).first().is_significant
    with pytest.raises(ValueError):
        experiments.ab_test(df, confidence=0.8)


def test_ab_test_empty_control_arm(spark):
    df = exposures(spark, [("treatment", 3, 10)])
    r = experiments.ab_test(df).first()
    assert (r.n_a, r.p_a, r.z, r.uplift, r.is_significant) == (0, None, None, None, False)


def test_alerts_threshold_edges_and_outbox(spark):
    summary = spark.createDataFrame([("d1", 100.0, 3.0)], "dataset_id string, total_revenue double, arpu double")
    rules = spark.createDataFrame([
        (1, 10, None, "total_revenue", "above", 100.0, "https://hook.invalid/1", 1),   # equal: no fire
        (2, 10, "d1", "mrr", "below", 1.0, "https://hook.invalid/2", 1),               # unknown metric reads 0
        (3, 10, "d1", "arpu", "Above", 1.0, "https://hook.invalid/3", 1),              # odd spelling never fires
        (4, 11, None, "arpu", "above", 2.0, "", 1),                                    # fires, no URL
        (5, 11, "d1", "arpu", "above", 2.0, "https://hook.invalid/5", 0),              # inactive
    ], "id long, owner_id long, dataset_id string, metric string, threshold_type string, "
       "threshold_value double, webhook_url string, is_active long")
    fired = {r.rule_id: r for r in alerts.evaluate_alerts(summary, rules).collect()}
    assert set(fired) == {2, 4}
    assert (fired[2].value, fired[2].metric_known) == (0.0, False)
    out = alerts.alert_outbox(alerts.evaluate_alerts(summary, rules), dt.datetime(2026, 7, 1, 12, 0)).collect()
    assert [r.rule_id for r in out] == [2]
    payload = json.loads(out[0].payload)
    assert set(payload) == {"text", "metric", "value", "timestamp"}
    assert payload["metric"] == "mrr" and payload["value"] == 0.0
    assert payload["timestamp"].startswith("2026-07-01T12:00:00")


def test_digest_formats(spark):
    summary = spark.createDataFrame(
        [("d", 1234567.5, 1500, 10, 823.0451, 2.5, 1646.09, 2.25, 6.25, None, -0.04, "a", "b", 12.345, 302.5)],
        "dataset_id string, total_revenue double, total_users long, total_orders long, arpu double, aov double, "
        "ltv double, ltv_cac_ratio double, d30_retention double, revenue_growth double, user_growth double, "
        "best_channel string, worst_channel string, overall_conversion double, avg_session_duration double")
    activity = spark.createDataFrame([("d",)] * 3, "dataset_id string")
    text = reports.metrics_digest(activity, summary_df=summary).first().digest.split("\n")
    assert text[1] == "- Total Revenue: 1,234,568 RUB"
    assert text[2] == "- Total Users: 1,500"
    assert text[4] == "- AOV: 2 RUB"
    assert text[6] == "- LTV/CAC Ratio: 2.2x"
    assert text[7] == "- D30 Retention: 6.2%"
    assert text[8] == "- Revenue Growth: n/a%"
    assert text[9] == "- User Growth: -0.0%"
    assert text[12] == f"- Overall Conversion: {12.345:.2f}%"
    assert text[13] == "- Avg Session: 302s"
    assert text[14] == "- Data Shape: 3 rows, 14 columns"


def test_outbox_delivery_records_failures(spark):
    outbox = spark.createDataFrame(
        [(1, "d", "https://ok.invalid/a", "m", 1.0, "{}"), (2, "d", "https://down.invalid/b", "m", 2.0, "{}")],
        "rule_id long, dataset_id string, webhook_url string, metric string, value double, payload string")

    def send(url, payload):
        # a made-up sender for the test: one endpoint is down
        if "down" in url:
            raise ConnectionError("endpoint down")

    result = {r.rule_id: (r.status, r.error) for r in alerts.deliver_outbox(outbox, send).collect()}
    assert result[1] == ("sent", None)
    assert result[2][0] == "failed" and "endpoint down" in result[2][1]
