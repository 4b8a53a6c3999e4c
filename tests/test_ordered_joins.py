"""Values carried along an order, as-of joins and the reports built on them, against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.functions.keys import carried, latest_before
from stockroom.operators import audit, facts, replenishment

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_values_are_carried_across_partitions(spark, partitions):
    pick = random.Random(1)
    # One key has most rows, so it spans nearly all partitions, some of them without any value.
    rows = [("hot" if i % 5 else f"k{i % 3}", i, pick.choice([None] * 30 + [i])) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(7)
    got = {(r.k, r.t): (r.back, r.ahead) for r in carried(df, ["k"], ["t"], {"back": "v"}, {"ahead": "v"}, partitions).collect()}
    want = {(k, t): (max((v for a, _, v in rows if a == k and v is not None and v <= t), default=None),
                     min((v for a, _, v in rows if a == k and v is not None and v >= t), default=None)) for k, t, _ in rows}
    assert got == want


@pytest.mark.parametrize("partitions", [1, 25])
def test_as_of_join_takes_the_latest_earlier_row(spark, partitions):
    pick = random.Random(2)
    left = [(pick.choice([1, 1, 1, 2, 3]), pick.choice([None, *range(20)]), i % 90) for i in range(400)]
    feed = {(pick.choice([1, 2]), pick.randrange(20)): i for i in range(12)}
    got = latest_before(spark.createDataFrame(left, "k int, t int, n int"),
                        spark.createDataFrame([(*k, v) for k, v in feed.items()], "k int, t int, cost int"), ["k"], "t", partitions)
    assert got.columns == ["k", "t", "n", "cost"]

    def latest(k: int, t: int | None) -> int | None:
        times = [u for a, u in feed if a == k and t is not None and u <= t]
        return feed[k, max(times)] if times else None

    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((k, t, n, latest(k, t))) for k, t, n in left)


def test_profit_uses_the_cost_known_at_the_sale(spark):
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    moves = spark.createDataFrame(
        [(1, 7, "in ", Decimal("2.00"), at(2, 9)), (2, 7, "RECEIPT", Decimal("3.335"), at(2, 9)), (3, 7, "OUT", Decimal("9.00"), at(3, 9)),
         (4, 7, "IN", None, at(4, 9)), (5, 7, "IN", Decimal("5.00"), at(6, 23)), (6, 8, "IN", Decimal("1.00"), at(1, 1))],
        "movement_id long, product_id long, movement_type string, unit_cost decimal(10,3), movement_timestamp timestamp")
    products = spark.createDataFrame([(7, 70, True), (8, 80, True)], "product_id long, product_key long, is_current boolean")
    lines = spark.createDataFrame(
        [(f"{d}", 70, DAY + dt.timedelta(days=d - 1), Decimal(3), Decimal("10.00")) for d in (1, 2, 5, 6)],
        "sales_key string, product_key long, order_date date, quantity_sold decimal(15,2), total_sales_amount decimal(15,2)")
    made = facts.sales_profit(lines, moves.withColumn("unit_cost", F.col("unit_cost").cast("decimal(10,2)")), products)
    got = {r.sales_key: (r.unit_cost, r.total_cost, r.gross_profit) for r in made.collect()}
    second = (Decimal("3.34"), Decimal("10.02"), Decimal("-0.02"))
    assert got == {"1": (None, None, None), "2": second, "5": second, "6": (Decimal("5.00"), Decimal("15.00"), Decimal("-5.00"))}


def test_transfers_match_units_in_line(spark):
    pick = random.Random(3)
    over, low = [], []
    for p in range(60):
        places = pick.sample(range(1, 12), 10)
        over += [(p, w, pick.randint(1, 9)) for w in places[:pick.randint(0, 5)]]
        low += [(p, w, pick.randint(1, 9)) for w in places[5:5 + pick.randint(0, 5)]]
    want: dict[tuple, int] = {}
    for p in range(60):
        give, take = ([w for _, w, n in sorted((r for r in side if r[0] == p), key=lambda r: (-r[2], r[1])) for _ in range(n)]
                      for side in (over, low))
        for pair in zip(give, take, strict=False):
            want[p, *pair] = want.get((p, *pair), 0) + 1
    got = replenishment.stock_redistribution(
        spark.createDataFrame(over, "product_id long, warehouse_id long, excess long"),
        spark.createDataFrame(low, "product_id long, warehouse_id long, shortfall int")).collect()
    assert len(got) == len(want)
    assert {(r.product_id, r.from_warehouse_id, r.to_warehouse_id): r.transfer_quantity for r in got} == want


def test_stockout_risk_matches_a_plain_loop(spark):
    pick = random.Random(4)
    last = dt.date(2024, 12, 31)
    leads = [0.4, 1.0, 1.2, 2.0, 7.5, 30.0, 182.0, 364.0, 364.5, 365.0, 365.1, None]
    sold, stock, safety, want = [], [], [], {}
    for p, lead in enumerate(leads):
        days = [0] * 365
        for _ in range(pick.choice([0, 3, 60, 400])):
            d, n = pick.randrange(-5, 365), pick.randint(1, 5)
            sold.append((len(sold), p, 1, n, last - dt.timedelta(days=364 - d)))
            days[d] += n if d >= 0 else 0
        held = pick.randint(0, 12)
        stock.append((p, 1, held))
        safety.append((p, 1, lead))
        length = -int(-lead // 1) if lead else 0
        if 1 <= length <= 365:
            short = sum(sum(days[i:i + length]) > held for i in range(366 - length))
            want[p] = (held, length, 366 - length, short, short / (366 - length))
    lines = spark.createDataFrame(sold, "order_id long, product_id long, warehouse_id long, quantity_ordered int, order_date date")
    got = replenishment.stockout_risk(
        spark.createDataFrame(safety, "product_id long, warehouse_id long, lead_time_mean double"),
        spark.createDataFrame(stock, "product_id long, warehouse_id long, quantity_available int"),
        lines.drop("order_date"), lines.select("order_id", "order_date"), last).collect()
    assert {r.product_id: tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_outages_end_with_the_next_success(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "load", start + dt.timedelta(hours=h), s) for i, h, s in [
        (1, 0, "Failed"), (2, 5, "FAILED: disk"), (3, 24, "success"), (4, 30, "failed"), (5, 30, "Running"), (6, 55, "Success "),
        (7, 60, "Failed"), (9, 60, "Success"), (8, 60, "failed"), (10, 70, "Failed")]]
    made = audit.job_outages(spark.createDataFrame(rows + rows[:1], "run_id long, job_name string, started_at timestamp, status string"))
    got = {r.first_run_id: (r.failed_runs, r.recovered_at is not None, r.recovered_in_time) for r in made.collect()}
    assert got == {1: (2, True, True), 4: (1, True, False), 7: (2, True, True), 10: (1, False, False)}
