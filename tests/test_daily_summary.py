"""Daily stock balances: their series and how the work is dealt over tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockroom.operators.summaries import daily_inventory_summary, refresh_daily_summary

MOVEMENTS = ("movement_date date, product_id long, warehouse_id long, movement_type string, quantity_moved int, "
             "unit_cost decimal(10,2)")


def _movements(spark, days):
    """Each of 100 series receives, on every one of ``days``, one unit more than the day of the month."""
    rows = [(dt.date(2024, 1, day), product, product % 7, "INBOUND", day + 1, None) for day in days for product in range(100)]
    return spark.createDataFrame(rows, MOVEMENTS)


def test_series_are_dealt_over_all_tasks_and_refreshed_whole(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        early, late = _movements(spark, [1, 3]), _movements(spark, [2]).filter("product_id % 2 = 0")
        stored = daily_inventory_summary(early)
        refreshed = refresh_daily_summary(stored, early.unionByName(late), late)
        made = [df.withColumn("task", F.spark_partition_id()).collect() for df in (stored, refreshed)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [len({r.task for r in rows}) for rows in made] == [tasks, tasks]
    closing = {(r.product_id, r.date_key % 100): int(r.closing_balance) for r in made[1]}
    odd, even = {1: 2, 3: 6}, {1: 2, 2: 5, 3: 9}
    assert closing == {(p, day): n for p in range(100) for day, n in (odd if p % 2 else even).items()}
    assert len(made[1]) == len(closing)
