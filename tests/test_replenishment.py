"""Stock layers, allocation, orders to place and company figures against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.functions.keys import running_sum_by_key
from stockroom.operators import facts, replenishment, reports

LAST = dt.date(2024, 12, 31)


@pytest.mark.parametrize("partitions", [1, 30])
def test_running_totals_of_a_busy_key_span_partitions(spark, partitions):
    pick = random.Random(1)
    rows = [("hot" if i % 4 else f"k{i % 8}", i, pick.randint(-5, 9)) for i in range(500)]
    got = running_sum_by_key(spark.createDataFrame(rows, "k string, t int, v int"), ["k"], [F.desc("t")], "v", "total", partitions)
    assert {(r.k, r.t): r.total for r in got.collect()} == {(k, t): sum(v for a, u, v in rows if a == k and u >= t) for k, t, _ in rows}


def test_layers_are_the_units_added_last(spark):
    pick = random.Random(2)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, pick.randint(1, 6), 1, pick.choice(["IN", "in ", "ADJ", "SALE", "OUT", "TRANSFER"]), pick.randint(1, 9),
             pick.choice([None, Decimal("2.50")]), start + dt.timedelta(days=pick.randint(0, 380))) for i in range(300)]
    layers: dict[int, list] = defaultdict(list)
    want = {}
    for i, product, _, kind, n, cost, at in sorted(rows, key=lambda r: (r[6], r[0])):
        if at.date() <= LAST:
            if kind in ("SALE", "OUT"):
                layers[product].append((None, -n, None, at))
            elif kind != "TRANSFER":
                layers[product].append((i, n, cost, at))
    for moves in layers.values():
        left = sum(n for _, n, _, _ in moves)
        for i, n, cost, at in reversed(moves):
            if i is not None and left > 0:
                want[i] = (min(n, left), cost and min(n, left) * cost, (LAST - at.date()).days)
                left -= n
    schema = ("movement_id long, product_id long, warehouse_id long, movement_type string, quantity int, "
              "unit_cost decimal(10,2), movement_timestamp timestamp")
    got = replenishment.fifo_stock_layers(spark.createDataFrame(rows, schema)).collect()
    assert {r.movement_id: (r.remaining_quantity, r.layer_value, r.days_in_stock) for r in got} == want and len(got) == len(want)


def test_the_oldest_order_is_served_first(spark):
    pick = random.Random(3)
    orders = [(o, dt.date(2024, 1, 1) + dt.timedelta(days=pick.randint(0, 9))) for o in range(60)]
    lines = [(i, pick.randrange(60), pick.choice([1, 1, 1, 2, 3]), pick.randint(1, 9)) for i in range(200)]
    shipped, stock = set(range(0, 60, 4)), {1: 300, 2: 20}
    day, left, got_of = dict(orders), dict(stock), {}
    for i, o, p, n in sorted(lines, key=lambda x: (day[x[1]], x[1], x[0])):
        if o not in shipped:
            got_of[i] = min(n, left.get(p, 0))
            left[p] = left.get(p, 0) - got_of[i]
    short = {o for i, o, _, n in lines if i in got_of and got_of[i] < n}
    made = replenishment.order_allocation(
        spark.createDataFrame(orders, "order_id long, order_date date"),
        spark.createDataFrame(lines, "order_detail_id long, order_id long, product_id long, quantity_ordered int"),
        spark.createDataFrame([(o,) for o in [*shipped, None]], "order_id long"),
        spark.createDataFrame([(1, 1, 100), (1, 2, 200), (2, 1, 20)], "product_id long, warehouse_id long, quantity_available int"))
    rows = made.collect()
    assert {r.order_detail_id: r.allocated_quantity for r in rows} == got_of and len(rows) == len(got_of)
    assert all(r.backordered_quantity == r.quantity_ordered - r.allocated_quantity for r in rows)
    assert all(r.order_ready == (r.order_id not in short) for r in rows)


def test_orders_fill_up_seasonal_minimums(spark):
    pair = "product_id long, warehouse_id long, "
    stock = spark.createDataFrame([(1, 1, 10), (2, 1, 10), (3, 1, 9), (4, 1, 0)], pair + "quantity_available int")
    levels = spark.createDataFrame([(1, 1, 10), (2, 1, 10), (3, 1, 10), (4, 1, 0)], pair + "reorder_threshold int")
    suppliers = spark.createDataFrame([(1, 8, 5), (1, 7, None)], "product_id long, supplier_id long, lead_time_days int")
    pos = spark.createDataFrame([(1, 1, 5, 2, "PARTIAL"), (1, 1, 5, 9, "PARTIAL"), (1, 1, 50, None, "CANCELLED"), (2, 1, 9, None, "OPEN")],
                                pair + "quantity_ordered int, quantity_received int, status string")
    # Product 1 sells 2 of its 7 units in January: 10 * 12 * 2 / 7 = 34.3. Product 2 sells none then.
    sales = spark.createDataFrame([(1, dt.date(2023, 1, 1), 2), (1, dt.date(2023, 5, 1), 5), (1, dt.date(2021, 1, 1), 90),
                                   (2, dt.date(2023, 5, 1), 5)], "product_id long, month date, quantity_ordered int")
    got = {tuple(r) for r in replenishment.replenishment_plan(stock, levels, suppliers, pos, sales).collect()}
    assert got == {(1, 1, 10, 3, 35, 162, 7, None), (3, 1, 9, 0, 10, 41, None, None)}


def test_drift_is_the_slope_over_calendar_months(spark):
    pick = random.Random(4)
    rows = []
    for i in range(200):
        month = pick.choice([1, 2, 5, 11])
        received = dt.date(2024, month, pick.randint(1, 28))
        rows.append((pick.randint(1, 4), received - dt.timedelta(days=pick.randint(3, 20)), pick.choice([None, dt.date(2024, month, 9)]), received))
    rows += [(9, dt.date(2024, 1, 1), None, dt.date(2024, 1, 5)), (9, dt.date(2024, 1, 1), None, None)]
    made = reports.supplier_lead_time_drift(spark.createDataFrame(
        rows, "supplier_id long, order_date date, expected_date date, received_date date")).collect()
    for supplier in (1, 2, 3, 4):
        leads = defaultdict(list)
        for s, ordered, _, received in rows:
            if s == supplier:
                leads[received.month].append((received - ordered).days)
        months = sorted(leads)
        slope = np.polyfit(months, [np.mean(leads[m]) for m in months], 1)[0]
        mine = [r for r in made if r.supplier_id == supplier]
        assert [r.received_orders for r in sorted(mine, key=lambda r: r.received_month)] == [len(leads[m]) for m in months]
        assert all(r.drift == pytest.approx(slope, abs=1e-4) and r.lengthening == (r.drift > 0) for r in mine)
    assert [(r.mean_delay_days, r.mean_lead_time_days, r.drift, r.lengthening) for r in made if r.supplier_id == 9] == [(None, 4.0, None, False)]


def test_company_figures_and_their_alerts(spark):
    day = dt.date(2024, 1, 10)
    pos = spark.createDataFrame([(1, day, day, day, 10, 9, 1, 1.0), (2, day, None, day, 10, 10, None, 1.0)],
                                "supplier_id long, order_date date, expected_date date, received_date date, quantity_ordered int, "
                                "quantity_received int, defective_quantity int, unit_cost double")
    rows = reports.kpi_summary(
        spark.createDataFrame([(60, 3.0), (10, 7.0)], "quantity_available int, avg_daily_sales double"),
        spark.createDataFrame([(1, 2, 10), (2, 1, 10)], "below_count long, overstocked_count long, pairs long"), pos,
        spark.createDataFrame([(Decimal(10), 2.0), (Decimal(5), 0.0)], "cost_of_goods_sold decimal(25,2), average_inventory_value double"),
        spark.createDataFrame([(90, 100), (0, None)], "total_inventory long, capacity long"),
        spark.createDataFrame([(5.0, 0)], "abs_error double, actual_total long")).collect()
    assert {r.kpi: (r.value if r.value is None else round(r.value, 6), r.alert) for r in rows} == {
        "DAYS_OF_INVENTORY": (7.0, False), "BELOW_MINIMUM_PCT": (15.0, False), "OVERSTOCK_PCT": (15.0, False),
        "ON_TIME_PCT": (50.0, True), "FULFILMENT_PCT": (95.0, False), "DEFECT_PCT": (round(100 / 19, 6), True),
        "LEAD_TIME_DAYS": (0.0, False), "TURNOVER": (5.0, False), "UTILIZATION_PCT": (90.0, True), "FORECAST_ACCURACY_PCT": (None, False)}


def test_each_missing_key_is_an_error(spark):
    moves = spark.createDataFrame([(1, 5, 6, None, None), (2, 5, 6, 50, None), (3, 5, 6, 50, 60)],
                                  "movement_id long, product_id long, warehouse_id long, product_key long, warehouse_key long")
    fact = spark.createDataFrame([(7, None, 1, 1), (8, 1, 1, 1)], "po_id long, supplier_key long, product_key long, warehouse_key long")
    pos = spark.createDataFrame([(7, 70, 5, 6), (8, 71, 5, 6)], "po_id long, supplier_id long, product_id long, warehouse_id long")
    dropped = spark.createDataFrame([("sales_fact", "HIGH", "order_id", "9", "11", "OPEN")],
                                    "source_table string, severity_level string, error_column string, error_value string, "
                                    "record_identifier string, resolution_status string")
    got = {(r.table_name, r.column_name, r.record_identifier, r.actual_value) for r in facts.gold_errors(moves, fact, pos, dropped).collect()}
    assert got == {("stock_movement_fact", "product_key", "1", "5"), ("stock_movement_fact", "warehouse_key", "1", "6"),
                   ("stock_movement_fact", "warehouse_key", "2", "6"), ("purchase_order_fact", "supplier_key", "7", "70"),
                   ("sales_fact", "order_id", "11", "9")}
