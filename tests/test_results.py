"""Stored results of a dataset follow its latest run, also where a table has no
rows for it any more; other datasets keep theirs."""

import os

from pyspark.sql import functions as F

from revlens.operators.reports import spec_query
from revlens.plans.materialize import materialize_results, read_results


def test_emptied_table_leaves_no_old_rows(spark, scratch):
    activity = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "activity.parquet"))
    ids = [r.dataset_id for r in activity.select("dataset_id").distinct().orderBy("dataset_id").limit(2).collect()]
    rows = activity.where(F.col("dataset_id").isin(ids))
    tables = ["channel_revenue", "daily_revenue"]
    materialize_results(rows, scratch, tables=tables)
    others = read_results(spark, scratch, "channel_revenue").where(F.col("dataset_id") == ids[1]).count()
    assert others and read_results(spark, scratch, "channel_revenue").count() > others
    unchannelled = rows.where(F.col("dataset_id") == ids[0]).withColumn("channel", F.lit(None).cast("string"))
    materialize_results(unchannelled, scratch, tables=tables)
    left = read_results(spark, scratch, "channel_revenue")
    assert {r.dataset_id for r in left.collect()} == {ids[1]} and left.count() == others
    assert read_results(spark, scratch, "daily_revenue").where(F.col("dataset_id") == ids[0]).count()


def test_spec_query_numbers_and_aggregation_names(spark):
    rows = spark.createDataFrame([("a", x, 2.0) for x in (12345678.5, 0.00025, 3.0, 1e7)], "dataset_id string, x double, y double")
    found = spec_query(rows, {"groupby": "x", "y": "y", "aggregation": "SUM"}).collect()
    assert {r.group_value: r.value for r in found} == dict.fromkeys(["12345678.5", "0.00025", "3.0", "10000000.0"], 1.0)
