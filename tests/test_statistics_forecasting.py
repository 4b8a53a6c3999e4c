"""Distribution statistics, trends, seasonality and forecasts against brute-force pandas/numpy versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from stockroom.operators import forecasting as FC
from stockroom.operators import statistics as ST


def _month(y: int, m: int) -> dt.date:
    return dt.date(y, m, 1)


@pytest.fixture(scope="module")
def lines_pd() -> pd.DataFrame:
    """Made-up order lines: one product owns most lines, others are sparse, one sells once, one has a gap."""
    rng = random.Random(7)
    rows = []
    line = 0
    for product, n in [(1, 3000), (2, 400), (3, 40), (4, 1), (5, 200)]:
        for _ in range(n):
            line += 1
            y, m = rng.choice([2022, 2023, 2024]), rng.randint(1, 12)
            if product == 5 and y == 2023:  # a product with a whole empty year
                y = 2024
            qty = rng.randint(1, 20) if rng.random() > 0.01 else 500  # rare huge lines
            rows.append((line, product, _month(y, m), qty, rng.randint(1, 300)))
    return pd.DataFrame(rows, columns=["order_detail_id", "product_id", "month", "quantity_ordered", "customer_id"])


@pytest.fixture(scope="module")
def lines(spark, lines_pd):
    return spark.createDataFrame(lines_pd, "order_detail_id bigint, product_id bigint, month date, "
                                           "quantity_ordered int, customer_id bigint")


def test_distinct_buyers_within_error(lines, lines_pd):
    got = {(r.product_id, r.month): r.approx_customers for r in ST.approx_distinct_buyers(lines).collect()}
    exact = lines_pd.groupby(["product_id", "month"]).customer_id.nunique()
    assert set(got) == set(exact.index)
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.10 and sum(errs) / len(errs) <= 0.03


def test_quantiles_within_rank_error(lines, lines_pd):
    for r in ST.approx_quantity_quantiles(lines).collect():
        q = np.sort(lines_pd[lines_pd.product_id == r.product_id].quantity_ordered.to_numpy())
        n = len(q)
        assert r.line_count == n
        for p, v in [(0.5, r.p50_quantity), (0.9, r.p90_quantity), (0.99, r.p99_quantity)]:
            lo, hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
            ranks = np.nonzero(q == v)[0] + 1  # 1-based ranks the value spans
            assert len(ranks) and ranks.min() <= max(hi, 1) and ranks.max() >= lo, (r.product_id, p, v)


def test_outliers_match_z_scores(lines, lines_pd):
    got = {r.order_detail_id: r.z_score for r in ST.outliers(lines).collect()}
    g = lines_pd.groupby("product_id").quantity_ordered
    sd = g.transform(lambda s: s.std(ddof=1))
    z = (lines_pd.quantity_ordered - g.transform("mean")) / sd
    keep = sd.notna() & (sd > 0) & (z.abs() > 3)
    want = dict(zip(lines_pd.order_detail_id[keep], z[keep]))
    assert set(got) == set(want) and got
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def _grid(lines_pd: pd.DataFrame, start: dt.date, end: dt.date, products) -> pd.DataFrame:
    months = pd.date_range(start, end, freq="MS").date
    m = lines_pd.groupby(["product_id", "month"]).quantity_ordered.sum()
    rows = [(p, mo, int(m.get((p, mo), 0))) for p in products for mo in months]
    return pd.DataFrame(rows, columns=["product_id", "month", "quantity"])


def test_sales_trend_brute_force(lines, lines_pd):
    start, end = _month(2023, 1), _month(2024, 12)
    in_range = lines_pd[(lines_pd.month >= start) & (lines_pd.month <= end)]
    g = _grid(lines_pd, start, end, sorted(in_range.product_id.unique()))
    got = {(r.product_id, r.month): r for r in FC.sales_trend(lines).collect()}
    assert len(got) == len(g)
    for p, s in g.groupby("product_id"):
        q = s.quantity.tolist()
        for i, mo in enumerate(s.month):
            r = got[(p, mo)]
            assert r.quantity == q[i]
            mom = (q[i] - q[i - 1]) / q[i - 1] if i >= 1 and q[i - 1] != 0 else None
            assert (r.mom_change is None) == (mom is None) and (mom is None or abs(r.mom_change - mom) < 1e-12)
            assert r.spike == (mom is not None and abs(mom) > 0.2)
            assert r.growth_streak == (i >= 3 and q[i] > q[i - 1] > q[i - 2] > q[i - 3])


def test_seasonal_index_brute_force(lines, lines_pd):
    g = _grid(lines_pd, _month(2022, 1), _month(2024, 12), sorted(lines_pd.product_id.unique()))
    got = {(r.product_id, r.month_number): r for r in FC.seasonal_index(lines).collect()}
    assert len(got) == 12 * lines_pd.product_id.nunique()
    for p, s in g.groupby("product_id"):
        overall = s.quantity.mean()
        for mn in range(1, 13):
            mean = s[[m.month == mn for m in s.month]].quantity.mean()
            r = got[(p, mn)]
            assert abs(r.month_mean - mean) < 1e-9
            assert abs(r.seasonal_index - mean / overall) < 1e-9


def test_trend_forecast_matches_least_squares(spark, lines, lines_pd):
    products = spark.createDataFrame([(p, "Tools ") for p in range(1, 6)], "product_id bigint, category string")
    got = {(r.product_id, r.forecast_month): r for r in FC.forecast_demand(lines, products).collect()}
    g = _grid(lines_pd, _month(2022, 1), _month(2024, 12), [1])
    hist = g[g.month >= _month(2023, 1)].quantity.to_numpy(dtype=float)
    b, a = np.polyfit(np.arange(1, 25), hist, 1)
    overall = g.quantity.mean()
    for k in range(6):
        mo = _month(2025, 1 + k)
        idx = g[[m.month == mo.month for m in g.month]].quantity.mean() / overall
        want = max(0.0, (a + b * (25 + k)) * idx)
        r = got[(1, mo)]
        assert r.method == "TREND" and abs(r.forecast_quantity - want) < 1e-6
    # The product that sold once, in its last months, takes the category pattern.
    assert {r.method for (p, _), r in got.items() if p == 4} <= {"TREND", "CATEGORY"}
    assert len(got) == 6 * 5
