"""Demand trends, seasonality and forecasts from monthly product sales.

Everything starts from one monthly series per product (``monthly_quantity``):
order lines are summed to (product, month) with a map-side partial aggregate,
so a product that owns a large share of the lines costs one partial row per
task, not one row per line. The zero-filled grid is built per product with
``explode(sequence(...))`` over a bounded month range, never by crossing two
tables. Fits and seasonal indexes are plain grouped aggregates
(``regr_slope``/``regr_intercept``/``avg``) over that grid, so the work grows
with products × months only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF
from stockroom.functions.columns import strip
from stockroom.session import stored

SPIKE_THRESHOLD = 0.20
RECALIBRATE_BELOW = 0.70
TREND_START = dt.date(2023, 1, 1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after ``d``'s month."""
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def _months_from(start: dt.date, c: str | Column) -> Column:
    """Whole months from ``start`` to the month of ``c`` (0 for ``start``'s month)."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) - start.year) * 12 + F.month(c) - start.month


def sold_lines(silver_details: DataFrame, silver_orders: DataFrame, until: dt.date | None = None) -> DataFrame:
    """(product_id, month, quantity_ordered, customer_id) of every Silver order line, dated by its order."""
    lines = silver_details.select("order_id", "product_id", "quantity_ordered").join(
        silver_orders.select("order_id", "customer_id", "order_date"), "order_id")
    if until is not None:
        lines = lines.filter(F.col("order_date") <= F.lit(until))
    return lines.select("product_id", F.trunc("order_date", "month").alias("month"), "quantity_ordered",
                        "customer_id")


def monthly_quantity(lines: DataFrame) -> DataFrame:
    """Σ quantity per (product_id, month) for months with lines."""
    return lines.groupBy("product_id", "month").agg(F.sum("quantity_ordered").cast("long").alias("quantity"))


def zero_filled(monthly: DataFrame, start: dt.date, end: dt.date, key: str = "product_id",
                keys: DataFrame | None = None) -> DataFrame:
    """One row per (key, month) for start..end (first days of months), empty months as quantity 0.

    ``keys`` names the series to fill (default: every key with a row in ``monthly``).
    """
    if keys is None:
        keys = monthly.select(key).distinct()
    grid = keys.select(key, F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    window = monthly.filter(F.col("month").between(F.lit(start), F.lit(end)))
    return grid.join(window, [key, "month"], "left").select(
        key, "month", F.coalesce(F.col("quantity"), F.lit(0)).cast("long").alias("quantity"))


def sales_trend(lines: DataFrame, start: dt.date = TREND_START, end: dt.date = dt.date(2024, 12, 1),
                spike: float = SPIKE_THRESHOLD) -> DataFrame:
    """Monthly quantity per product with month-on-month change, spikes and three-month growth streaks.

    Every product with a line between ``start`` and ``end`` gets every month
    of the range; a month without sales counts 0.
    """
    monthly = monthly_quantity(lines.filter(F.col("month").between(F.lit(start), F.lit(end))))
    grid = zero_filled(monthly, start, end)
    w = Window.partitionBy("product_id").orderBy("month")
    q = F.col("quantity")
    prev = [F.lag("quantity", i).over(w) for i in (1, 2, 3)]
    mom = F.when(prev[0] != 0, (q - prev[0]) / prev[0])
    streak = (q > prev[0]) & (prev[0] > prev[1]) & (prev[1] > prev[2])
    return grid.select(
        "product_id", "month", "quantity",
        mom.cast("double").alias("mom_change"),
        F.coalesce(F.abs(mom) > F.lit(spike), F.lit(False)).alias("spike"),
        F.coalesce(streak, F.lit(False)).alias("growth_streak"),
    )


def _seasonality(grid: DataFrame, key: str) -> DataFrame:
    """Per (key, month_number): mean of that calendar month and its ratio to the series' overall mean."""
    per_month = grid.groupBy(key, F.month("month").alias("month_number")).agg(
        F.avg("quantity").alias("month_mean"), F.sum("quantity").alias("_s"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key)
    overall = F.sum("_s").over(w) / F.sum("_n").over(w)
    return per_month.select(
        key, F.col("month_number").cast("int").alias("month_number"), F.col("month_mean").cast("double"),
        F.when(overall != 0, F.col("month_mean") / overall).cast("double").alias("seasonal_index"))


def seasonal_index(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: int = 3) -> DataFrame:
    """Seasonal index per product and calendar month over the ``years`` × 12 months ending with ``as_of``'s month.

    Products with any sale in that history get all twelve months; empty
    months count 0 in both the calendar-month mean and the overall mean.
    """
    end = add_months(as_of, 0)
    start = add_months(as_of, -(12 * years - 1))
    monthly = monthly_quantity(lines.filter(F.col("month").between(F.lit(start), F.lit(end))))
    return _seasonality(zero_filled(monthly, start, end), "product_id")


def _fit(grid: DataFrame, key: str, start: dt.date) -> DataFrame:
    """Ordinary least squares quantity = a + b·t per key, t = 1 for ``start``'s month."""
    t = (_months_from(start, "month") + 1).cast("double")
    return grid.groupBy(key).agg(
        F.regr_intercept(F.col("quantity").cast("double"), t).alias("a"),
        F.regr_slope(F.col("quantity").cast("double"), t).alias("b"))


def forecast_demand(lines: DataFrame, silver_products: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                    horizon: int = 6, history_start: dt.date = TREND_START, min_history_months: int = 12,
                    season_years: int = 3) -> DataFrame:
    """Monthly demand forecast per product for the ``horizon`` months after ``as_of``.

    A product first sold at least ``min_history_months`` before ``as_of``'s
    month gets its own linear trend (fitted on ``history_start`` to
    ``as_of``'s month, empty months 0) times its seasonal index ('TREND').
    Any other product with sales takes its category's pattern: the same fit
    and index over the summed series of the category, divided by the number
    of products in the category ('CATEGORY'). Forecasts are floored at 0.
    """
    return _forecast(stored(monthly_quantity(lines)), silver_products, as_of, horizon, history_start,
                     min_history_months, season_years)


def _forecast(monthly: DataFrame, silver_products: DataFrame, as_of: dt.date, horizon: int, history_start: dt.date,
              min_history_months: int = 12, season_years: int = 3) -> DataFrame:
    """:func:`forecast_demand` from monthly quantities, which it reads several times."""
    end = add_months(as_of, 0)
    season_start = add_months(as_of, -(12 * season_years - 1))
    grid_start = min(history_start, season_start)
    monthly = monthly.filter(F.col("month") <= F.lit(end))
    sold = monthly.groupBy("product_id").agg(F.min("month").alias("first_month"))
    grid = zero_filled(monthly, grid_start, end, keys=sold.select("product_id"))

    trend_grid = grid.filter(F.col("month") >= F.lit(history_start))
    season_grid = grid.filter(F.col("month") >= F.lit(season_start))
    own_fit = _fit(trend_grid, "product_id", history_start)
    own_season = _seasonality(
        season_grid.join(season_grid.groupBy("product_id").agg(F.sum("quantity").alias("_t"))
                         .filter(F.col("_t") > 0).select("product_id"), "product_id", "left_semi"),
        "product_id")

    category = silver_products.select("product_id", F.upper(strip("category")).alias("category"))
    per_category = category.groupBy("category").agg(F.count_distinct("product_id").alias("category_products"))
    cat_grid = grid.join(category, "product_id").groupBy("category", "month").agg(
        F.sum("quantity").cast("long").alias("quantity"))
    cat_fit = _fit(cat_grid.filter(F.col("month") >= F.lit(history_start)), "category", history_start)
    cat_season = _seasonality(cat_grid.filter(F.col("month") >= F.lit(season_start)), "category")

    cutoff = add_months(as_of, -min_history_months)
    products = sold.join(category, "product_id", "left").withColumn(
        "method", F.when(F.col("first_month") <= F.lit(cutoff), "TREND").otherwise("CATEGORY"))
    first_t = _months_from(history_start, F.lit(end)) + 2
    steps = products.select(
        "product_id", "category", "method",
        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_step"))
    steps = steps.select(
        "*", (F.col("_step") + first_t).cast("double").alias("t"),
        F.add_months(F.lit(add_months(as_of, 1)), F.col("_step")).alias("forecast_month"))
    steps = steps.withColumn("month_number", F.month("forecast_month"))

    own = (steps.filter(F.col("method") == "TREND")
           .join(own_fit, "product_id", "left")
           .join(own_season.select("product_id", "month_number", "seasonal_index"),
                 ["product_id", "month_number"], "left")
           .withColumn("_n", F.lit(1)))
    by_cat = (steps.filter(F.col("method") == "CATEGORY")
              .join(cat_fit, "category", "left")
              .join(cat_season.select("category", "month_number", "seasonal_index"),
                    ["category", "month_number"], "left")
              .join(per_category.select("category", F.col("category_products").alias("_n")), "category", "left"))
    both = own.unionByName(by_cat)
    value = (F.col("a") + F.col("b") * F.col("t")) * F.coalesce(F.col("seasonal_index"), F.lit(1.0))
    return both.select(
        "product_id", "forecast_month",
        (F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0)) / F.col("_n")).cast("double")
        .alias("forecast_quantity"),
        "method")


def forecast_accuracy(lines: DataFrame, silver_products: DataFrame, backtest_as_of: dt.date = dt.date(2024, 6, 30),
                      horizon: int = 6, threshold: float = RECALIBRATE_BELOW,
                      history_start: dt.date = TREND_START) -> DataFrame:
    """Backtest: forecast as of ``backtest_as_of`` and compare with the actual quantities that followed.

    accuracy = max(0, 1 − Σ|forecast − actual| / Σ actual) over the horizon,
    NULL when nothing sold; a product below ``threshold`` is flagged.
    """
    monthly = stored(monthly_quantity(lines))
    fc = _forecast(monthly, silver_products, backtest_as_of, horizon, history_start)
    first = add_months(backtest_as_of, 1)
    last = add_months(backtest_as_of, horizon)
    actual = monthly.filter(F.col("month").between(F.lit(first), F.lit(last)))
    joined = fc.join(actual.select("product_id", F.col("month").alias("forecast_month"), "quantity"),
                     ["product_id", "forecast_month"], "left")
    act = F.coalesce(F.col("quantity"), F.lit(0))
    per = joined.groupBy("product_id").agg(
        F.sum(F.abs(F.col("forecast_quantity") - act)).cast("double").alias("abs_error"),
        F.sum(act).cast("long").alias("actual_total"))
    acc = F.when(F.col("actual_total") != 0,
                 F.greatest(F.lit(0.0), 1 - F.col("abs_error") / F.col("actual_total")))
    return per.select("product_id", "abs_error", "actual_total", acc.cast("double").alias("accuracy"),
                      F.coalesce(acc < F.lit(threshold), F.lit(False)).alias("recalibrate"))


def regional_quantity(lines: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Σ quantity per (product_id, region, month), customers without a region as UNKNOWN."""
    region = F.coalesce(F.nullif(F.upper(strip("region")), F.lit("")), F.lit("UNKNOWN"))
    customers = silver_customers.select("customer_id", region.alias("region"))
    return (lines.join(customers, "customer_id", "left")
            .groupBy("product_id", F.coalesce("region", F.lit("UNKNOWN")).alias("region"), "month")
            .agg(F.sum("quantity_ordered").cast("long").alias("quantity_ordered")))


def region_shares(regional: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Share of each product's quantity bought by each customer region between two months."""
    per = (regional.filter(F.col("month").between(F.lit(start), F.lit(end)))
           .groupBy("product_id", "region").agg(F.sum("quantity_ordered").alias("_q")))
    total = F.sum("_q").over(Window.partitionBy("product_id"))
    return per.select("product_id", "region", F.when(total != 0, F.col("_q") / total).alias("share"))


def forecast_summary(lines: DataFrame, silver_products: DataFrame, silver_customers: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF, backtest_as_of: dt.date = dt.date(2024, 6, 30),
                     horizon: int = 6, history_start: dt.date = TREND_START) -> DataFrame:
    """Mean predicted monthly demand and mean backtest accuracy per (product, customer region).

    A product's forecast is split over regions by each region's share of the
    product's history; the regional backtest compares the same split of the
    backtest forecast with what each region then bought.
    """
    regional = stored(regional_quantity(lines, silver_customers))
    monthly = stored(monthly_quantity(regional))
    fc = _forecast(monthly, silver_products, as_of, horizon, history_start)
    shares = region_shares(regional, history_start, add_months(as_of, 0))
    predicted = fc.join(shares, "product_id").groupBy("product_id", "region").agg(
        F.avg(F.col("forecast_quantity") * F.col("share")).alias("mean_predicted_demand"))

    bt = _forecast(monthly, silver_products, backtest_as_of, horizon, history_start)
    bt_shares = region_shares(regional, history_start, add_months(backtest_as_of, 0))
    first, last = add_months(backtest_as_of, 1), add_months(backtest_as_of, horizon)
    actual = regional.filter(F.col("month").between(F.lit(first), F.lit(last))).select(
        "product_id", "region", F.col("month").alias("forecast_month"), F.col("quantity_ordered").alias("_actual"))
    expected = bt.join(bt_shares, "product_id").select(
        "product_id", "region", "forecast_month", (F.col("forecast_quantity") * F.col("share")).alias("_fc"))
    scored = expected.join(actual, ["product_id", "region", "forecast_month"], "left").groupBy(
        "product_id", "region").agg(
        F.sum(F.abs(F.col("_fc") - F.coalesce("_actual", F.lit(0)))).alias("_err"),
        F.sum(F.coalesce("_actual", F.lit(0))).alias("_act"))
    accuracy = F.when(F.col("_act") != 0, F.greatest(F.lit(0.0), 1 - F.col("_err") / F.col("_act")))
    return predicted.join(scored.select("product_id", "region", accuracy.alias("mean_accuracy")),
                          ["product_id", "region"], "full").select(
        "product_id", "region", F.col("mean_predicted_demand").cast("double"), F.col("mean_accuracy").cast("double"))
