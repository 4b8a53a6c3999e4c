"""Inventory cost analysis and cycle-count accuracy.

Cost per product group and month has three parts: holding (mean stock value
held over the month times a monthly carrying rate), ordering (purchase orders
placed times a fee per order) and shortage (units demanded beyond the stock
on hand times a penalty per unit). The rates are parameters with defaults
chosen for this library, not figures from the data.

Cycle counting treats each stock snapshot of a (product, warehouse) pair as a
physical count and the pair's previous snapshot as the system quantity it is
checked against. Both reports are grouped aggregates; the only window runs
per (product, warehouse) pair, whose history is a handful of snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF
from stockroom.functions.columns import strip, utc_date

# Yearly carrying cost as a share of the stock value held.
HOLDING_RATE_YEARLY = 0.25
# Fixed cost of placing one purchase order.
ORDER_FEE = 50.0
# Penalty per unit demanded while the stock on hand could not cover it.
SHORTAGE_PENALTY = 5.0


def product_group(silver_products: DataFrame) -> DataFrame:
    """(product_id, product_group): the trimmed, upper-cased category, 'UNCATEGORIZED' when blank."""
    g = F.coalesce(F.nullif(F.upper(strip("category")), F.lit("")), F.lit("UNCATEGORIZED"))
    return silver_products.select("product_id", g.alias("product_group"))


def mean_stock(daily_summary: DataFrame, as_of: dt.date) -> DataFrame:
    """(product_id, month, mean_value, mean_units): stock in all warehouses, as a mean over the days of the month.

    The daily summary has a row only for days with a movement. A balance stands until the
    pair's next movement, the last one until ``as_of``. A negative balance holds no stock.
    """
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    following = F.lead("day").over(Window.partitionBy("product_id", "warehouse_id").orderBy("day"))
    end = F.greatest(F.coalesce(F.date_sub("next", 1), F.lit(as_of)), F.col("day"))
    stands = (daily_summary.withColumn("day", day).withColumn("next", following).withColumn("end", end)
              .withColumn("month", F.explode(F.sequence(F.trunc("day", "month"), F.trunc("end", "month"),
                                                        F.expr("interval 1 month")))))
    days = F.date_diff(F.least("end", F.last_day("month")), F.greatest("day", "month")) + 1
    part = days / F.dayofmonth(F.last_day("month"))
    return stands.groupBy("product_id", "month").agg(F.sum(F.greatest("total_value", F.lit(0)) * part).alias("mean_value"),
                                                     F.sum(F.greatest("closing_balance", F.lit(0)) * part).alias("mean_units"))


def cost_analysis(daily_summary: DataFrame, silver_pos: DataFrame, silver_details: DataFrame,
                  silver_orders: DataFrame, silver_products: DataFrame,
                  holding_rate: float = HOLDING_RATE_YEARLY, order_fee: float = ORDER_FEE,
                  shortage_penalty: float = SHORTAGE_PENALTY, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Holding, ordering, shortage and total cost per (product_group, month).

    Every part is first aggregated to (product_id, month) on its own input,
    so the final join is one row per side and never multiplies sums.
    """
    held = mean_stock(daily_summary, as_of)

    ordered = (silver_pos.filter(F.col("order_date").isNotNull())
               .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("purchase_orders")))

    demand = (silver_details.select("order_id", "product_id", "quantity_ordered")
              .join(silver_orders.select("order_id", "order_date"), "order_id")
              .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.sum("quantity_ordered").alias("demand_units")))

    keys = ["product_id", "month"]
    per_product = held.join(ordered, keys, "full").join(demand, keys, "full")
    on_hand = F.greatest(F.coalesce(F.col("mean_units"), F.lit(0)), F.lit(0))
    short = F.greatest(F.coalesce(F.col("demand_units"), F.lit(0)) - on_hand, F.lit(0))
    per_product = per_product.select(
        *keys,
        (F.coalesce(F.col("mean_value"), F.lit(0)) * F.lit(holding_rate / 12.0)).alias("_holding"),
        (F.coalesce(F.col("purchase_orders"), F.lit(0)) * F.lit(order_fee)).alias("_ordering"),
        short.alias("_short"),
    )
    grouped = (per_product.join(product_group(silver_products), "product_id", "left")
               .withColumn("product_group", F.coalesce("product_group", F.lit("UNCATEGORIZED")))
               .groupBy("product_group", "month").agg(
                   F.sum("_holding").alias("holding_cost"), F.sum("_ordering").alias("ordering_cost"),
                   F.sum("_short").alias("shortage_units")))
    shortage = F.col("shortage_units") * F.lit(shortage_penalty)
    return grouped.select(
        "product_group", "month",
        F.round("holding_cost", 2).cast("double").alias("holding_cost"),
        F.round("ordering_cost", 2).cast("double").alias("ordering_cost"),
        F.col("shortage_units").cast("long").alias("shortage_units"),
        F.round(shortage, 2).cast("double").alias("shortage_cost"),
        F.round(F.col("holding_cost") + F.col("ordering_cost") + shortage, 2).cast("double").alias("total_cost"),
    )


def cycle_count_accuracy(raw_inventory: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Count variance, accuracy and adjustment value per (counter, product group, count date).

    A count is a snapshot with a quantity; the system quantity is the pair's
    previous counted quantity (the first snapshot of a pair has none and is
    not scored). The counter is the source system that recorded the count.
    accuracy_pct = 100 × (1 − Σ|variance| / Σ system quantity), NULL when
    the system quantity sums to 0; adjustment_value = Σ variance × list price.
    """
    counts = (raw_inventory.filter(F.col("quantity_available").isNotNull()
                                   & F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull())
              .dropDuplicates())
    w = Window.partitionBy("product_id", "warehouse_id").orderBy("load_timestamp", "inventory_id")
    scored = counts.select(
        "product_id", F.col("source_system").alias("counter"), utc_date("load_timestamp").alias("count_date"),
        F.col("quantity_available").alias("counted"),
        F.lag("quantity_available").over(w).alias("system_quantity"),
    ).filter(F.col("system_quantity").isNotNull())
    price = silver_products.select("product_id", "list_price")
    variance = F.col("counted") - F.col("system_quantity")
    joined = scored.join(product_group(silver_products).join(price, "product_id"), "product_id", "left").withColumn(
        "product_group", F.coalesce("product_group", F.lit("UNCATEGORIZED")))
    agg = joined.groupBy("counter", "product_group", "count_date").agg(
        F.count(F.lit(1)).alias("counts"),
        F.count_if(variance == 0).alias("exact_counts"),
        F.sum(variance).alias("net_variance"),
        F.sum(F.abs(variance)).alias("_abs"),
        F.sum(F.abs(F.col("system_quantity"))).alias("_sys"),
        F.sum(variance * F.col("list_price")).alias("adjustment_value"),
    )
    accuracy = F.when(F.col("_sys") != 0, F.greatest(F.lit(0.0), 100 * (1 - F.col("_abs") / F.col("_sys"))))
    return agg.select(
        "counter", "product_group", "count_date", F.col("counts").cast("long"), F.col("exact_counts").cast("long"),
        F.col("net_variance").cast("long"), F.col("_abs").cast("long").alias("absolute_variance"),
        accuracy.cast("double").alias("accuracy_pct"),
        F.col("adjustment_value").cast("decimal(18,2)").alias("adjustment_value"),
    )
