"""Gold summaries: daily stock balances, monthly sales and inventory, and per-entity performance.

Every measure is aggregated to the output grain on its own input before the
measures are combined, so one-to-many joins never multiply sums or counts.
Aggregations combine partially before the shuffle, which keeps a hot key
(a product with a tenth of the lines) from overloading a task. Running balances
use a window per (product, warehouse) series over one row per day, so a
window partition is bounded by the number of calendar days, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF, DEFAULT_RUN_TS
from stockroom.functions.columns import date_key, round_money, text, utc_date, year_month
from stockroom.functions.keys import spread_by

_Q = "decimal(15,2)"


def _sum_of(kind: str) -> F.Column:
    return F.sum(F.when(F.col("movement_type") == kind, F.col("quantity_moved")).otherwise(F.lit(0)))


def daily_movements(movement_fact: DataFrame) -> DataFrame:
    """Per (movement_date, product_id, warehouse_id): receipts, issues, adjustments and mean cost."""
    return movement_fact.groupBy("movement_date", "product_id", "warehouse_id").agg(
        _sum_of("INBOUND").alias("total_receipts"),
        _sum_of("OUTBOUND").alias("total_issues"),
        _sum_of("ADJUSTMENT").alias("total_adjustments"),
        F.avg("unit_cost").alias("_avg_cost"),
    )


def balances(daily: DataFrame) -> DataFrame:
    """Opening and closing balances along each (product, warehouse) series of daily rows.

    Series are dealt over all shuffle partitions: daily rows compress so well
    that tasks made of merged partitions would sort millions of them at once.
    """
    daily = spread_by(daily, ["product_id", "warehouse_id"])
    w = Window.partitionBy("product_id", "warehouse_id").orderBy("movement_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net = F.col("total_receipts") - F.col("total_issues") + F.col("total_adjustments")
    d = daily.withColumn("_net", net).withColumn("_closing", F.sum("_net").over(w))
    avg_cost = round_money(F.col("_avg_cost"), precision=10)
    closing = F.col("_closing").cast(_Q)
    dk = date_key("movement_date")
    return d.select(
        F.concat_ws("_", text(dk), text("product_id"), text("warehouse_id")).alias("summary_key"),
        dk.alias("date_key"),
        "product_id", "warehouse_id",
        (F.col("_closing") - F.col("_net")).cast(_Q).alias("opening_balance"),
        F.col("total_receipts").cast(_Q).alias("total_receipts"),
        F.col("total_issues").cast(_Q).alias("total_issues"),
        F.col("total_adjustments").cast(_Q).alias("total_adjustments"),
        closing.alias("closing_balance"),
        avg_cost.alias("average_cost"),
        round_money(closing * avg_cost).alias("total_value"),
    )


def daily_inventory_summary(movement_fact: DataFrame) -> DataFrame:
    return balances(daily_movements(movement_fact))


def refresh_daily_summary(stored: DataFrame, all_movements: DataFrame, changed_movements: DataFrame) -> DataFrame:
    """Recompute only the (product, warehouse) series touched by ``changed_movements`` and merge them in.

    A late movement shifts every later balance of its series, so a touched
    series is rebuilt from its first date; untouched series are kept as stored.
    The touched set is a semi-join, never collected. It is dealt over all shuffle
    partitions, and with it whatever is joined to it.
    """
    pair = ["product_id", "warehouse_id"]
    touched = spread_by(changed_movements.select(*pair), pair).distinct()
    rebuilt = daily_inventory_summary(all_movements.join(touched, pair, "left_semi"))
    kept = stored.join(touched, pair, "left_anti").select(*stored.columns)
    return kept.unionByName(rebuilt)


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    ym = (F.col("date_key") / 100).cast("int")
    g = sales.withColumn("year_month", ym).groupBy("year_month", "product_key", "warehouse_key", "customer_key").agg(
        F.sum("quantity_sold").alias("total_quantity_sold"),
        F.sum("total_sales_amount").alias("total_sales_amount"),
        F.sum("discount_amount").alias("total_discount_amount"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
        F.count(F.lit(1)).alias("number_of_transactions"),
    )
    return g.select(
        F.concat_ws("_", *[text(c) for c in ["year_month", "product_key", "warehouse_key", "customer_key"]]).alias(
            "summary_key"
        ),
        "year_month", "product_key", "warehouse_key", "customer_key",
        F.col("total_quantity_sold").cast("decimal(25,2)"),
        F.col("total_sales_amount").cast("decimal(25,2)"),
        F.col("total_discount_amount").cast("decimal(20,2)"),
        F.col("net_sales_amount").cast("decimal(25,2)"),
        "number_of_transactions",
        round_money(F.col("net_sales_amount") / F.col("number_of_transactions"), precision=25).alias(
            "average_transaction_value"
        ),
    )


def monthly_sales_discounted(silver_details: DataFrame, silver_orders: DataFrame,
                             silver_products: DataFrame) -> DataFrame:
    """Sales at list price with a volume discount: 5% from 100 units, 3% from 50, per month and grain.

    Orders are joined last: the lines of an order then lie in one task, where
    distinct orders are counted without another shuffle.
    """
    orders = spread_by(silver_orders.select("order_id", "customer_id", "order_date"), ["order_id"])
    lines = silver_details.join(silver_products.select("product_id", "list_price"), "product_id").join(orders, "order_id")
    price = F.coalesce(F.col("list_price"), F.lit("10.00").cast("decimal(10,2)"))
    g = lines.groupBy(
        year_month("order_date").alias("year_month"), "product_id",
        F.coalesce(F.col("warehouse_id"), F.lit(1).cast("long")).alias("warehouse_id"), "customer_id",
    ).agg(
        F.sum("quantity_ordered").cast("long").alias("total_quantity"),
        F.sum(F.col("quantity_ordered") * price).alias("_gross"),
        F.countDistinct("order_id").alias("transactions"),
    )
    rate = F.when(F.col("total_quantity") >= 100, F.lit("0.05")).when(F.col("total_quantity") >= 50, F.lit("0.03")) \
        .otherwise(F.lit("0")).cast("decimal(3,2)")
    gross = F.col("_gross").cast("decimal(25,2)")
    disc = round_money(gross * rate, precision=25)
    return g.select(
        "year_month", "product_id", "warehouse_id", "customer_id", "total_quantity",
        gross.alias("gross_amount"), disc.alias("discount_amount"),
        (gross - disc).cast("decimal(25,2)").alias("net_amount"),
        "transactions",
        round_money((gross - disc) / F.col("transactions"), precision=25).alias("average_order_value"),
    )


def monthly_inventory_summary(raw_inventory: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    d = utc_date("load_timestamp")
    inv = raw_inventory.distinct().filter(
        F.col("quantity_available").isNotNull() & F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
    ).withColumn("_d", d).filter(F.col("_d").between(F.lit(as_of - dt.timedelta(days=730)), F.lit(as_of)))
    return inv.groupBy(F.date_format("_d", "yyyy-MM").alias("inventory_month"), "product_id", "warehouse_id").agg(
        F.sum("quantity_available").cast("long").alias("total_quantity"),
        F.avg("quantity_available").cast("double").alias("average_quantity"),
        F.max("quantity_available").alias("max_quantity"),
        F.min("quantity_available").alias("min_quantity"),
        F.count(F.lit(1)).alias("record_count"),
    )


def daily_order_summary(silver_orders: DataFrame, silver_details: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    o = silver_orders.filter(F.col("order_date").between(F.lit(as_of - dt.timedelta(days=730)), F.lit(as_of)))
    j = o.select("order_id", "order_date", "customer_id").join(
        silver_details.select("order_id", "product_id", "quantity_ordered"), "order_id"
    )
    return j.groupBy("order_date", "customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("quantity_ordered").cast("long").alias("total_quantity"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.avg("quantity_ordered").cast("double").alias("average_line_quantity"),
    )


def stock_by_product(silver_inventory: DataFrame) -> DataFrame:
    return silver_inventory.groupBy("product_id").agg(F.sum("quantity_available").cast("long").alias("current_stock"))


def product_performance(silver_products: DataFrame, silver_details: DataFrame, silver_orders: DataFrame,
                        silver_inventory: DataFrame, silver_returns: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    window_orders = silver_orders.filter(
        F.col("order_date").between(F.lit(as_of - dt.timedelta(days=365)), F.lit(as_of))
    ).select("order_id")
    lines = silver_details.join(window_orders, "order_id", "left_semi")
    sales = lines.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("quantity_ordered").cast("long").alias("total_quantity_sold"),
        F.avg("quantity_ordered").cast("double").alias("average_line_quantity"),
    )
    # Distinct (product, order) pairs, then distinct returns on those orders: no row multiplication.
    prod_orders = lines.select("product_id", "order_id").distinct()
    rets = silver_returns.select("order_id", "return_id").distinct()
    returns = prod_orders.join(rets, "order_id").groupBy("product_id").agg(
        F.countDistinct("return_id").alias("total_returns")
    )
    out = (
        silver_products.select("product_id")
        .join(sales, "product_id", "left")
        .join(stock_by_product(silver_inventory), "product_id", "left")
        .join(returns, "product_id", "left")
    )
    orders = F.coalesce(F.col("total_orders"), F.lit(0))
    sold = F.coalesce(F.col("total_quantity_sold"), F.lit(0))
    return out.select(
        "product_id",
        orders.cast("long").alias("total_orders"),
        sold.cast("long").alias("total_quantity_sold"),
        "average_line_quantity",
        F.coalesce(F.col("current_stock"), F.lit(0)).cast("long").alias("current_stock"),
        F.coalesce(F.col("total_returns"), F.lit(0)).cast("long").alias("total_returns"),
        F.when(orders > 0, 100.0 * sold / orders).otherwise(F.lit(0.0)).cast("double").alias("performance_score"),
    )


def warehouse_utilization(silver_warehouses: DataFrame, silver_inventory: DataFrame, silver_shipments: DataFrame,
                          silver_details: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    stock = silver_inventory.groupBy("warehouse_id").agg(
        F.sum("quantity_available").cast("long").alias("total_inventory"),
        F.countDistinct("product_id").alias("distinct_products"),
    )
    month_start = as_of.replace(day=1)
    ships = silver_shipments.filter(F.col("shipment_date").between(F.lit(month_start), F.lit(as_of))).select(
        "shipment_id", "order_id"
    ).distinct()
    lines = silver_details.select("order_id", "product_id", "warehouse_id").distinct()
    shipped = ships.join(lines, "order_id")
    direct = shipped.filter(F.col("warehouse_id").isNotNull()).select("shipment_id", "warehouse_id")
    held = silver_inventory.select("product_id", "warehouse_id").distinct()
    via_stock = shipped.filter(F.col("warehouse_id").isNull()).select("shipment_id", "product_id").distinct().join(
        held, "product_id"
    ).select("shipment_id", "warehouse_id")
    shipments = direct.unionByName(via_stock).distinct().groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("monthly_shipments")
    )
    w = silver_warehouses.select("warehouse_id", "capacity").join(stock, "warehouse_id", "left").join(
        shipments, "warehouse_id", "left"
    )
    total = F.coalesce(F.col("total_inventory"), F.lit(0)).cast("long")
    pct = F.round(F.lit(100.0) * total / F.col("capacity"), 2)
    return w.select(
        "warehouse_id", "capacity", total.alias("total_inventory"),
        F.coalesce(F.col("distinct_products"), F.lit(0)).cast("long").alias("distinct_products"),
        F.coalesce(F.col("monthly_shipments"), F.lit(0)).cast("long").alias("monthly_shipments"),
        pct.cast("double").alias("utilization_percentage"),
    ).withColumn(
        "utilization_status",
        F.when(F.col("utilization_percentage") > 90, "HIGH").when(F.col("utilization_percentage") < 10, "LOW")
        .otherwise("NORMAL"),
    )


def customer_behavior(silver_customers: DataFrame, silver_orders: DataFrame, silver_details: DataFrame,
                      silver_returns: DataFrame) -> DataFrame:
    orders = silver_orders.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    own = silver_orders.select("order_id", "customer_id").distinct()
    lines = silver_details.select("order_id", "product_id", "quantity_ordered").join(own, "order_id").groupBy(
        "customer_id"
    ).agg(
        F.sum("quantity_ordered").cast("long").alias("total_quantity"),
        F.avg("quantity_ordered").cast("double").alias("average_line_quantity"),
        F.countDistinct("product_id").alias("distinct_products"),
    )
    rets = silver_returns.select("return_id", "order_id").distinct().join(own, "order_id").groupBy(
        "customer_id"
    ).agg(F.countDistinct("return_id").alias("total_returns"))
    c = silver_customers.select("customer_id").join(orders, "customer_id", "left").join(
        lines, "customer_id", "left"
    ).join(rets, "customer_id", "left")
    n = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    return c.select(
        "customer_id", n.alias("total_orders"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        "average_line_quantity", "first_order_date", "last_order_date",
        F.coalesce(F.col("distinct_products"), F.lit(0)).cast("long").alias("distinct_products"),
        F.coalesce(F.col("total_returns"), F.lit(0)).cast("long").alias("total_returns"),
        F.when(n >= 50, "HIGH_VALUE").when(n >= 10, "MEDIUM_VALUE").when(n >= 1, "LOW_VALUE").otherwise("INACTIVE")
        .alias("customer_segment"),
    )


def supplier_performance(silver_suppliers: DataFrame, silver_inventory: DataFrame) -> DataFrame:
    """Per supplier: products, stock of those products and out-of-stock rows, rated 1-5.

    Stock is aggregated per product first and then joined to the supplier's
    distinct products, so a product shared by several suppliers counts once
    for each without multiplying inventory rows.
    """
    sp = silver_suppliers.select("supplier_id", "product_id").distinct()
    per_product = silver_inventory.groupBy("product_id").agg(
        F.sum("quantity_available").alias("_stock"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("quantity_available") == 0).alias("_zero"),
    )
    g = sp.join(per_product, "product_id", "left").groupBy("supplier_id").agg(
        F.countDistinct("product_id").alias("total_products"),
        F.sum("_stock").alias("_stock"),
        F.sum("_rows").alias("_rows"),
        F.sum("_zero").alias("_zero"),
    )
    oos = F.coalesce(F.col("_zero"), F.lit(0)).cast("long")
    return g.select(
        "supplier_id", "total_products",
        F.coalesce(F.col("_stock"), F.lit(0)).cast("long").alias("total_stock"),
        F.when(F.col("_rows") > 0, F.col("_stock") / F.col("_rows")).cast("double").alias("average_stock"),
        oos.alias("products_out_of_stock"),
        F.when(oos == 0, 5).when(oos <= 2, 4).when(oos <= 5, 3).when(oos <= 10, 2).otherwise(1).cast("int")
        .alias("supplier_rating"),
    )


def error_summary(error_log: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return error_log.groupBy(
        F.lit(run_ts.date()).alias("error_date"), "source_table", "error_type", "severity_level"
    ).agg(
        F.count(F.lit(1)).alias("error_count"),
        F.countDistinct("record_identifier").alias("affected_records"),
        F.min("error_value").alias("sample_value"),
    )
