import datetime as dt
import os

from revlens.operators.attribution import channel_attribution


def test_activity_is_read_once_each_for_orders_touches_and_costs(spark):
    activity = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "activity.parquet"))
    plan = channel_attribution(activity)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3


def test_days_are_summed_up_by_hashing(spark):
    activity = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "activity.parquet"))
    plan = channel_attribution(activity)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_credit_around_first_touch_and_last_order(spark):
    def row(event, user, day, hour, revenue, channel, dataset="a"):
        return event, dataset, user, day and dt.datetime(2026, 1, day, hour), revenue, channel, 1.0

    rows = [
        row(1, "u", 1, 9, 50.0, None),  # before any touch: credited nowhere
        row(7, "u", 2, 9, None, "late"), row(3, "u", 2, 9, None, "early"),  # the smaller event id is first
        row(8, "u", 2, 8, 70.0, None),  # earlier on the day of the first touch
        row(9, "u", 4, 9, 30.0, "ads"), row(9, "u", 4, 9, 30.0, "ads"),  # sent twice, counts twice
        row(10, "u", 6, 9, None, "after"),  # after the last order
        row(11, "v", 3, 9, None, "after"), row(12, "v", 4, 9, float("nan"), "after"),  # never orders
        row(13, None, 4, 9, 90.0, "ads"), row(14, "w", None, 9, 90.0, "ads"),
        row(15, "x", 5, 9, 90.0, "ads", None)]
    activity = spark.createDataFrame(rows, "event_id long, dataset_id string, user_id string, date timestamp_ntz, "
                                           "revenue double, channel string, marketing_cost double")
    got = {r.channel: (r.first_touch_revenue, r.linear_revenue, r.marketing_cost) for r in channel_attribution(activity).collect()
           if r.dataset_id == "a"}
    assert got == {"early": (60.0, 15.0, 1.0), "late": (0.0, 15.0, 1.0), "ads": (0.0, 30.0, 4.0), "after": (0.0, 0.0, 3.0)}
