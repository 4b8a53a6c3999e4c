"""Tables kept current load by load: each against its result from all rows at once."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockroom.context import RunContext
from stockroom.operators.silver import SilverLayer
from stockroom.plans.silver_loads import load_silver, stored_silver
from stockroom.schemas import LOAD_ORDER, RAW_SCHEMAS, SILVER_KEYS
from stockroom.sources.raw import RawTables
from stockroom.streaming.live_stock import read_live_stock, stock_events, take_events

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _frames(spark, rows: dict[str, list[tuple]]) -> dict:
    """Raw tables from made-up rows, which all end in (day landed); tables without rows are empty."""
    out = {}
    for t in LOAD_ORDER:
        landed = [(*r[:-1], START + dt.timedelta(days=r[-1]), None, "made up") for r in rows.get(t, [])]
        out[t] = spark.createDataFrame(landed, RAW_SCHEMAS[t])
    return out


def test_rejected_rows_come_in_once_their_parents_do(spark, tmp_path):
    out, day = str(tmp_path), dt.date(2024, 3, 1)
    first = _frames(spark, {
        "products": [(1, "bolt", "tools", None, 0), (2, "nut", None, None, 0)],  # product 2 lacks its category
        "customer_orders": [(10, 7, day, 0), (11, None, day, 0)],  # customer 7 is not known yet
        "order_details": [(100, 10, 1, 1, 5, None, 0), (101, 10, 2, 1, 5, None, 0), (102, 10, 1, 1, -1, None, 0)],
        "shipments": [(50, 10, day, "x", 0), (51, 10, day - dt.timedelta(days=1), "x", 0)],
    })
    second = _frames(spark, {
        "products": [(1, "bolt M8", "tools", None, 1), (2, "nut", "tools", None, 1)],
        "customers": [(7, "A", "a@example.com", None, None, 1)],
        "order_details": [(103, 10, 1, 1, 2, None, 1)],
    })
    counts = {r.entity: tuple(r)[1:] for r in load_silver(spark, first, out).collect()}
    assert {e: c for e, c in counts.items() if any(c)} == {"products": (0, 1, 0, 0, 1)}
    counts = {r.entity: tuple(r)[1:] for r in load_silver(spark, second, out).collect()}
    want = {"products": (1, 1, 1, 0, 2), "customers": (0, 1, 0, 0, 1), "customer_orders": (0, 1, 0, 1, 1),
            "order_details": (0, 3, 0, 2, 3), "shipments": (0, 1, 0, 1, 1)}
    assert {e: c for e, c in counts.items() if any(c)} == want
    assert {r[0] for r in stored_silver(spark, out, "order_details").collect()} == {100, 101, 103}
    again = {r.entity: tuple(r)[1:] for r in load_silver(spark, second, out).collect()}
    assert {e: c for e, c in again.items() if any(c)} == {e: (c[-1], 0, 0, 0, c[-1]) for e, c in want.items()}
    assert spark.read.parquet(f"{out}/load_log").count() == 3 * len(LOAD_ORDER)


def test_silver_in_several_loads_equals_silver_at_once(spark, small_dir, tmp_path):
    cuts = ["2022-06-01", "2024-02-01"]
    raw, out = RawTables(spark, small_dir), str(tmp_path)
    for lo, hi in zip(["1900-01-01", *cuts], [*cuts, "2999-01-01"], strict=True):
        landed = (F.col("load_timestamp") >= F.lit(lo).cast("timestamp")) & (F.col("load_timestamp") < F.lit(hi).cast("timestamp"))
        counts = load_silver(spark, {t: raw[t].filter(landed) for t in LOAD_ORDER}, out).collect()
        assert all(r.rows_after == r.rows_before + r.rows_inserted for r in counts)
    whole = SilverLayer(raw, RunContext().as_of)
    for entity in LOAD_ORDER:
        got, want = stored_silver(spark, out, entity), whole[entity]
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, entity
        assert got.select(*SILVER_KEYS[entity]).distinct().count() == got.count()


def _stock_by_hand(counts: list[tuple], moves: list[tuple]) -> list[tuple]:
    stock = []
    for pair in {(c[1], c[3]) for c in counts if c[3] is not None and c[2] >= 0}:
        at, _, held = max((c[4], c[0], c[2]) for c in counts if (c[1], c[3]) == pair and c[2] >= 0)
        net = 0
        for _, product, warehouse, _, kind, quantity, _, when, *_ in set(moves):
            if (product, warehouse) == pair and when > at and quantity is not None:
                sign = {"adj": 1, " IN": 1, "SALE": -1}.get(kind, 0)
                net += sign * quantity if quantity > 0 or kind == "adj" else 0
        stock.append((*pair, at.replace(tzinfo=None), held, net, held + net))
    return sorted(stock, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_live_stock_does_not_depend_on_the_order_of_landing(spark, tmp_path, seed):
    pick, out = random.Random(seed), str(tmp_path)

    def when():
        return START + dt.timedelta(hours=pick.randrange(60))

    counts = [(i, pick.randint(1, 4), pick.randint(-2, 50), pick.choice([1, 2, None]), when(), None, "made up") for i in range(30)]
    moves = [(i, pick.randint(1, 5), pick.randint(1, 2), None, pick.choice(["adj", " IN", "SALE", "TRANSFER", None]),
              pick.choice([None, -3, 2, 9]), None, when(), None, START, None, "made up") for i in range(200)]
    moves += moves[:20]
    landed = [("c", c) for c in counts] + [("m", m) for m in moves]
    pick.shuffle(landed)
    batches = [landed[i::4] for i in range(4)]
    assert read_live_stock(spark, out).count() == 0
    for batch in [[], *batches, batches[1]]:  # one batch has no rows and one comes twice
        events = stock_events(spark.createDataFrame([r for k, r in batch if k == "c"], RAW_SCHEMAS["inventory"]),
                              spark.createDataFrame([r for k, r in batch if k == "m"], RAW_SCHEMAS["stock_movements"]))
        take_events(spark, events, out)
    got = read_live_stock(spark, out).withColumn("counted_at", F.col("counted_at").cast("timestamp_ntz"))
    assert _rows(got) == _stock_by_hand(counts, moves)
