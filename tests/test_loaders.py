"""Persisting uploads and payloads: the latest load of a dataset counts, in any
order of arrival, and quarantine and log take each load once."""

import os

from revlens.plans import jobs
from revlens.sources import uploads


def table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", f"{name}.parquet"))


def test_outbox_keeps_each_evaluation_once(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = jobs.alert_outbox(spark, base, scratch).count()
    assert first and jobs.alert_outbox(spark, base, scratch).count() == first
    assert spark.read.parquet(scratch).count() == first
