"""Reports, calendar and load jobs on a few handmade rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.functions.columns import EMAIL_PATTERN
from stockroom.operators import audit, costs, dimensions, privacy, reports, statistics, summaries
from stockroom.plans import jobs, queries
from stockroom.schemas import LOAD_ORDER


def test_bronze_loads_all_but_an_unreadable_table(spark, small_dir, tmp_path):
    source = tmp_path / "landed"
    source.mkdir()
    for name in os.listdir(small_dir):
        if name != "products.parquet":
            (source / name).symlink_to(os.path.join(small_dir, name))
    (source / "products.parquet").write_text("not a table")  # made up for the test
    out = str(tmp_path / "bronze")
    for run in ("a", "b"):
        rows = {r.source_table: r for r in jobs.bronze_ingest(spark, str(source), out, run).collect()}
        assert len(rows) == 12 and {t for t, r in rows.items() if r.pipeline_status == "FAILED"} == {"products"}
        for table in ("order_details", "warehouses"):
            there = spark.read.parquet(f"{small_dir}/{table}.parquet").count()
            assert rows[table].records_read == rows[table].records_written == there
            assert spark.read.parquet(f"{out}/bz_{table}").count() == there


def test_days_without_sales_count_as_zero(spark):
    stock = spark.createDataFrame([(1, 1, 60), (2, 1, 5)], "product_id long, warehouse_id long, quantity_available int")
    lines = spark.createDataFrame([(1, 1, 1, 90)], "order_id long, product_id long, warehouse_id long, quantity_ordered int")
    orders = spark.createDataFrame([(1, dt.date(2024, 12, 20))], "order_id long, order_date date")
    rows = {r.product_id: r for r in reports.days_of_inventory(stock, lines, orders).collect()}
    assert (rows[1].avg_daily_sales, rows[1].days_of_inventory) == (3.0, 20.0)
    assert (rows[2].avg_daily_sales, rows[2].days_of_inventory, rows[2].urgent) == (0.0, None, False)


def test_weighted_cost_is_rounded_once(spark):
    moves = spark.createDataFrame(
        [(20240101, 1, 1, Decimal(102), Decimal("1.00")), (20240101, 1, 1, Decimal(7), Decimal("0.68"))],
        "date_key int, product_id long, warehouse_id long, quantity_moved decimal(15,2), unit_cost decimal(10,2)")
    daily = spark.createDataFrame([(20240101, 1, 1, Decimal(100))],
                                  "date_key int, product_id long, warehouse_id long, closing_balance decimal(15,2)")
    row = reports.inventory_valuation(moves, daily).first()
    assert (row.weighted_cost, row.inventory_value) == (Decimal("0.9794"), Decimal("97.94"))


def test_small_groups_of_buyers_are_counted_exactly(spark):
    lines = spark.range(20_000).select((F.col("id") % 4000).alias("product_id"), F.lit(dt.date(2024, 1, 1)).alias("month"),
                                       (F.col("id") * 7919).alias("customer_id"))
    assert {r.approx_customers for r in statistics.approx_distinct_buyers(lines).collect()} == {5}


def test_stock_stands_until_the_next_movement(spark):
    daily = spark.createDataFrame([(1, 1, 20240111, 31.0, 310.0), (1, 1, 20240301, 0.0, 0.0), (1, 2, 20240201, 29.0, 29.0)],
                                  "product_id long, warehouse_id long, date_key int, closing_balance double, total_value double")
    rows = {r.month.month: (r.mean_units, r.mean_value) for r in costs.mean_stock(daily, dt.date(2024, 3, 31)).collect()}
    assert rows == {1: pytest.approx((21.0, 210.0)), 2: pytest.approx((60.0, 339.0)), 3: pytest.approx((29.0, 29.0))}


def test_failed_runs_are_classified_by_the_first_listed_word(spark):
    rows = [(1, "a", "FAILED", "Table gone\nno Connection"), (1, "a", "FAILED", "Table gone\nno Connection"),
            (2, "a", "failed: late", None), (3, "a", "Success", "table"), (4, "b", "Failed", "DELTA log")]
    found = audit.failed_runs(spark.createDataFrame(rows, "run_id long, job_name string, status string, message string"))
    assert sorted((r.run_id, r.error_category) for r in found.collect()) == [
        (1, "CONNECTION_ERROR"), (2, "UNKNOWN_ERROR"), (4, "STORAGE_ERROR")]


def test_calendar(spark):
    orders = spark.createDataFrame([(dt.date(2024, 5, 1),)], "order_date date")
    days = {r.full_date: r for r in dimensions.date_dim(orders, "order_date", holidays=[dt.date(2024, 12, 25)]).collect()}
    assert len(days) == 4018
    march, april = days[dt.date(2024, 3, 31)], days[dt.date(2024, 4, 1)]
    assert (march.fiscal_year, march.fiscal_quarter, april.fiscal_year, april.fiscal_quarter) == (2024, 4, 2025, 1)
    assert [d for d, r in days.items() if r.is_holiday] == [dt.date(2024, 12, 25)] and march.quarter_name == "Q1"


def test_an_address_ends_where_the_text_ends(spark):
    rows = spark.createDataFrame([("a@b.org",), ("a@b.org\n",)], "email string")
    assert [r[0] for r in rows.select(F.col("email").rlike(EMAIL_PATTERN)).collect()] == [True, False]


def test_contacts_need_a_key_and_come_back_with_it(spark, small_dir):
    with pytest.raises(ValueError):
        queries.encrypt_customer_contacts(spark, small_dir)
    key = b"k" * 32
    rows = spark.createDataFrame([(1, "Änne\n"), (2, None)], "customer_id long, email string")
    hidden = privacy.encrypt_columns(rows, ["email"], key, ["customer_id"])
    assert privacy.decrypt_columns(hidden, ["email"], key, ["customer_id"]).collect() == rows.collect()
    with pytest.raises(Exception, match="AES"):
        privacy.decrypt_columns(hidden, ["email"], b"w" * 32, ["customer_id"]).collect()


def test_audit_and_error_log_cover_every_table(spark, small_dir):
    read, rejected = Counter(), Counter()
    for row in queries.load_audit(spark, small_dir).collect():
        read[row.source_table] += row.records_read
        rejected[row.source_table] += row.records_rejected
    assert read == {t: spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in LOAD_ORDER}
    logged = queries.error_events(spark, small_dir).groupBy("source_table").count().collect()
    assert {r["source_table"]: r["count"] for r in logged} == {t: n for t, n in rejected.items() if n}


def test_discounted_sales_count_the_lines_of_an_order_once_and_in_one_task(spark):
    lines = spark.createDataFrame([(1, 7, None, 60), (1, 7, 1, 30), (2, 7, 1, 20), (2, 8, 1, 1), (3, 7, 1, 1)],
                                  "order_id long, product_id long, warehouse_id long, quantity_ordered int")
    orders = spark.createDataFrame([(1, 5, dt.date(2024, 3, 1)), (2, 5, dt.date(2024, 3, 31))],
                                   "order_id long, customer_id long, order_date date")
    products = spark.createDataFrame([(7, Decimal("2.00")), (8, None)], "product_id long, list_price decimal(10,2)")
    made = summaries.monthly_sales_discounted(lines, orders, products)
    assert sorted(tuple(r) for r in made.collect()) == [
        (202403, 7, 1, 5, 110, Decimal("220.00"), Decimal("11.00"), Decimal("209.00"), 2, Decimal("104.50")),
        (202403, 8, 1, 5, 1, Decimal("10.00"), Decimal("0.00"), Decimal("10.00"), 1, Decimal("10.00"))]
    # Orders are dealt by their id over all tasks, and adaptive execution leaves those as they are.
    assert "REPARTITION_BY_NUM" in made._jdf.queryExecution().executedPlan().toString()
