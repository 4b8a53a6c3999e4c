"""Inventory reports over Silver and Gold: stock position, replenishment, turnover, classification and sales.

Each report is one lazy plan. Measures are aggregated to the report's grain
before they meet, ranks and running shares are computed from a per-product
aggregate (one row per product), and the only whole-output figures (a total
or a ratio over all rows) come from a one-row aggregate joined back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF
from stockroom.functions.columns import round_money, strip
from stockroom.functions.keys import percent_rank, running_sum
from stockroom.operators.facts import lowest_supplier
from stockroom.session import ensure_checkpoint_dir

Z_95 = 1.6449
CARRYING_RATE = "0.25"
REORDER_BUFFER = 1.25


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    y = d.year + m // 12
    m = m % 12 + 1
    import calendar

    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def _one_row_total(df: DataFrame, expr: F.Column, name: str) -> DataFrame:
    """A one-row aggregate (a single row by construction)."""
    return df.agg(expr.alias(name))


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row, by a broadcast join on a constant key."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def reconcile_sales(sales: DataFrame, monthly: DataFrame) -> DataFrame:
    fact = sales.groupBy((F.col("date_key") / 100).cast("int").alias("year_month")).agg(
        F.sum("net_sales_amount").alias("fact_net")
    )
    summ = monthly.groupBy("year_month").agg(F.sum("net_sales_amount").alias("summary_net"))
    j = fact.join(summ, "year_month", "full")
    f = F.coalesce(F.col("fact_net"), F.lit(0)).cast("decimal(25,2)")
    s = F.coalesce(F.col("summary_net"), F.lit(0)).cast("decimal(25,2)")
    return j.select("year_month", f.alias("fact_net"), s.alias("summary_net"),
                    F.abs(f - s).cast("decimal(25,2)").alias("difference"))


def pair_consistency(silver_inventory: DataFrame, silver_levels: DataFrame) -> DataFrame:
    i = silver_inventory.select("product_id", "warehouse_id").distinct().withColumn("_i", F.lit(True))
    s = silver_levels.select("product_id", "warehouse_id").distinct().withColumn("_s", F.lit(True))
    j = i.join(s, ["product_id", "warehouse_id"], "full")
    return j.filter(F.col("_i").isNull() | F.col("_s").isNull()).select(
        "product_id", "warehouse_id",
        F.when(F.col("_s").isNull(), "INVENTORY_ONLY").otherwise("STOCK_LEVELS_ONLY").alias("present_in"),
    )


def supplier_concentration(silver_pos: DataFrame, threshold: float = 0.40) -> DataFrame:
    po = silver_pos.filter((F.col("status") != "CANCELLED") & F.col("unit_cost").isNotNull())
    per = po.groupBy("supplier_id").agg(
        F.sum(F.col("quantity_ordered") * F.col("unit_cost")).cast("decimal(25,2)").alias("procurement_value")
    )
    total = _one_row_total(per, F.sum("procurement_value"), "_total")
    share = (F.col("procurement_value").cast("double") / F.col("_total").cast("double"))
    return per.transform(lambda d: with_one_row(d, total)).select(
        "supplier_id", "procurement_value", share.alias("share"), (share > threshold).alias("concentrated")
    )


def stock_movement_report(movement_fact: DataFrame, start: dt.date = dt.date(2024, 10, 1),
                          end: dt.date = DEFAULT_AS_OF) -> DataFrame:
    m = movement_fact.filter(F.col("movement_date").between(F.lit(start), F.lit(end)))

    def total(kind: str) -> F.Column:
        return F.sum(F.when(F.col("movement_type") == kind, F.col("quantity_moved")).otherwise(F.lit(0)))

    g = m.groupBy("product_id", "warehouse_id").agg(
        total("INBOUND").alias("receipts"), total("OUTBOUND").alias("issues"),
        total("ADJUSTMENT").alias("adjustments"), total("TRANSFER").alias("transfers"),
        F.count(F.lit(1)).alias("movement_count"),
    )
    d = "decimal(25,2)"
    return g.select(
        "product_id", "warehouse_id", F.col("receipts").cast(d), F.col("issues").cast(d),
        F.col("adjustments").cast(d), F.col("transfers").cast(d),
        (F.col("receipts") - F.col("issues") + F.col("adjustments")).cast(d).alias("net_movement"),
        "movement_count",
    )


def daily_demand(silver_details: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Σ quantity per (order_date, product_id, warehouse_id), a NULL warehouse counted as warehouse 1."""
    lines = silver_details.select(
        "order_id", "product_id", F.coalesce(F.col("warehouse_id"), F.lit(1).cast("long")).alias("warehouse_id"),
        "quantity_ordered",
    ).join(silver_orders.select("order_id", "order_date"), "order_id")
    return lines.groupBy("order_date", "product_id", "warehouse_id").agg(
        F.sum("quantity_ordered").cast("long").alias("quantity")
    )


def safety_stock(silver_levels: DataFrame, silver_details: DataFrame, silver_orders: DataFrame,
                 silver_pos: DataFrame, as_of: dt.date = DEFAULT_AS_OF, z: float = Z_95) -> DataFrame:
    """Recommended safety stock z·sqrt(L·sd² + d²·sL²) against the stored one, per stock-level pair.

    Daily demand statistics are taken over all 365 days of the window with
    empty days as zero, from the sum, the sum of squares and the count of the
    non-empty days; no calendar is materialized per pair.
    """
    days = 365
    lo = as_of - dt.timedelta(days=days - 1)
    dd = daily_demand(silver_details, silver_orders).filter(F.col("order_date").between(F.lit(lo), F.lit(as_of)))
    stats = dd.groupBy("product_id", "warehouse_id").agg(
        F.sum("quantity").cast("double").alias("_s"), F.sum(F.col("quantity").cast("double") ** 2).alias("_ss")
    )
    lead = silver_pos.filter(F.col("received_date").isNotNull()).groupBy("product_id").agg(
        F.avg(F.datediff("received_date", "order_date")).alias("lead_time_mean"),
        F.coalesce(F.stddev_samp(F.datediff("received_date", "order_date")), F.lit(0.0)).alias("_sl"),
    )
    pairs = silver_levels.select("product_id", "warehouse_id", F.col("safety_stock").alias("current_safety_stock"))
    j = pairs.join(stats, ["product_id", "warehouse_id"], "left").join(lead, "product_id", "left")
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    ss = F.coalesce(F.col("_ss"), F.lit(0.0))
    d = s / days
    var = (ss - s * s / days) / (days - 1)
    var = F.greatest(var, F.lit(0.0))
    has_lead = F.col("lead_time_mean").isNotNull()
    rec = F.lit(z) * F.sqrt(F.col("lead_time_mean") * var + d * d * F.col("_sl") * F.col("_sl"))
    return j.select(
        "product_id", "warehouse_id", "current_safety_stock",
        F.when(has_lead, d).alias("avg_daily_demand"),
        F.col("lead_time_mean").cast("double").alias("lead_time_mean"),
        F.when(has_lead, rec).alias("recommended_safety_stock"),
    ).withColumn("gap", F.col("recommended_safety_stock") - F.col("current_safety_stock"))


def revenue_by_region(sales: DataFrame, customer_dim: DataFrame, silver_customers: DataFrame,
                      since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    keys = customer_dim.filter("is_current").select("customer_key", "customer_id").join(
        silver_customers.select("customer_id", "region"), "customer_id"
    )
    region = F.upper(strip("region"))
    region = F.when(F.col("region").isNull() | (region == ""), "UNKNOWN").otherwise(region)
    s = sales.filter(F.col("order_date") >= F.lit(since)).select("customer_key", "order_date", "net_sales_amount")
    return s.join(keys, "customer_key").groupBy(
        F.trunc("order_date", "month").alias("sales_month"), region.alias("region")
    ).agg(
        F.sum("net_sales_amount").cast("decimal(25,2)").alias("revenue"),
        F.countDistinct("customer_id").alias("customers"),
    )


def order_cadence(silver_orders: DataFrame, sales: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Mean gap between a customer's consecutive orders and lifetime value.

    The mean gap of a sorted series is (last − first) / (n − 1), so it is an
    aggregate per customer; no per-customer window holds all of a customer's
    orders, which keeps a customer with a large share of the orders cheap.
    """
    per = silver_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
    )
    value = sales.groupBy("customer_key").agg(F.sum("net_sales_amount").alias("_v")).join(
        customer_dim.filter("is_current").select("customer_key", "customer_id"), "customer_key"
    ).select("customer_id", "_v")
    j = per.join(value, "customer_id", "left")
    return j.select(
        "customer_id", "order_count",
        F.when(F.col("order_count") > 1, F.datediff("_last", "_first") / (F.col("order_count") - 1)).cast("double")
        .alias("mean_days_between_orders"),
        F.coalesce(F.col("_v"), F.lit(0)).cast("decimal(25,2)").alias("lifetime_value"),
    )


def reorder_points(daily_summary: DataFrame, silver_suppliers: DataFrame) -> DataFrame:
    issues = daily_summary.groupBy("product_id", "warehouse_id").agg(
        F.avg(F.col("total_issues").cast("double")).alias("avg_daily_issues")
    )
    lead = lowest_supplier(silver_suppliers, with_lead_time=True).select("product_id", "lead_time_days")
    return issues.join(lead, "product_id").select(
        "product_id", "warehouse_id", "avg_daily_issues", "lead_time_days",
        (F.col("avg_daily_issues") * F.col("lead_time_days") * F.lit(REORDER_BUFFER)).alias("reorder_point"),
    )


def abc_by_rank(monthly: DataFrame) -> DataFrame:
    """ABC class from the percent rank of each product's net sales (descending)."""
    per = monthly.groupBy("product_key").agg(F.sum("net_sales_amount").cast("decimal(25,2)").alias("net_sales"))
    ranked = percent_rank(per, [F.col("net_sales").desc()], "percent_rank")
    return ranked.select("product_key", "net_sales", "percent_rank").withColumn(
        "abc_class", F.when(F.col("percent_rank") <= 0.8, "A").when(F.col("percent_rank") <= 0.95, "B").otherwise("C")
    )


def abc_by_value(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ABC class by cumulative share of annual usage value: A to 80%, B to 95%, C the rest."""
    s = sales.filter(F.col("order_date").between(F.lit(as_of - dt.timedelta(days=364)), F.lit(as_of)))
    per = s.groupBy("product_key").agg(F.sum("net_sales_amount").cast("decimal(25,2)").alias("annual_usage_value"))
    ensure_checkpoint_dir(sales.sparkSession)
    per = per.checkpoint()  # one row per product, read more than once below
    total = _one_row_total(per, F.sum("annual_usage_value"), "_total")
    cum_rows = running_sum(per, [F.col("annual_usage_value").desc(), F.col("product_key").asc()],
                           "annual_usage_value", "_cum")
    j = with_one_row(cum_rows, total)
    cum = F.col("_cum").cast("double") / F.col("_total").cast("double")
    return j.select(
        "product_key", "annual_usage_value",
        (F.col("annual_usage_value").cast("double") / F.col("_total").cast("double")).alias("percentage_of_total"),
        cum.alias("cumulative_percentage"),
    ).withColumn(
        "abc_class",
        F.when(F.col("cumulative_percentage") <= 0.80, "A").when(F.col("cumulative_percentage") <= 0.95, "B")
        .otherwise("C"),
    )


def inventory_turnover(movement_fact: DataFrame, daily_summary: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    start = _add_months(as_of, -12)
    in_window = F.col("movement_date") > F.lit(start)
    cogs = movement_fact.filter(in_window & (F.col("movement_date") <= F.lit(as_of))
                                & (F.col("movement_type") == "OUTBOUND")).groupBy("product_id", "warehouse_id").agg(
        F.sum("total_value").alias("_cogs")
    )
    lo, hi = int(start.strftime("%Y%m%d")), int(as_of.strftime("%Y%m%d"))
    avg_inv = daily_summary.filter((F.col("date_key") > lo) & (F.col("date_key") <= hi)).groupBy(
        "product_id", "warehouse_id"
    ).agg(F.avg(F.col("total_value").cast("double")).alias("average_inventory_value"))
    j = avg_inv.join(cogs, ["product_id", "warehouse_id"], "left")
    c = F.coalesce(F.col("_cogs"), F.lit(0)).cast("decimal(25,2)")
    ratio = F.when(F.col("average_inventory_value") > 0,
                   F.round(c.cast("double") / F.col("average_inventory_value"), 2)).otherwise(F.lit(0.0))
    return j.select(
        "product_id", "warehouse_id", c.alias("cost_of_goods_sold"), "average_inventory_value",
        ratio.cast("double").alias("turnover_ratio"),
    ).withColumn(
        "days_in_inventory",
        F.when(F.col("turnover_ratio") != 0, F.lit(365.0) / F.col("turnover_ratio")).cast("double"),
    )


def classify_movers(turnover: DataFrame) -> DataFrame:
    cls = F.when(F.col("turnover_ratio") > 12, "FAST").when(F.col("turnover_ratio") < 4, "SLOW").otherwise("NORMAL")
    t = turnover.select("product_id", "warehouse_id", "turnover_ratio", cls.alias("mover_class"))
    counts = t.agg(
        F.count_if(F.col("mover_class") == "FAST").alias("_fast"), F.count_if(F.col("mover_class") == "SLOW").alias("_slow")
    )
    return with_one_row(t, counts).select(
        "product_id", "warehouse_id", "turnover_ratio", "mover_class",
        (F.col("mover_class") == "FAST").alias("cross_dock_candidate"),
        F.when(F.col("_slow") > 0, F.col("_fast") / F.col("_slow")).cast("double").alias("fast_to_slow_ratio"),
    )


def category_turnover(sales: DataFrame, product_dim: DataFrame, silver_inventory: DataFrame) -> DataFrame:
    cur = product_dim.filter("is_current").select("product_key", "product_id", "category_name")
    sold = sales.groupBy("product_key").agg(F.sum("quantity_sold").alias("_q")).join(cur, "product_key").groupBy(
        "category_name"
    ).agg(F.sum("_q").alias("units_sold"))
    held = silver_inventory.groupBy("product_id").agg(F.sum("quantity_available").alias("_h")).join(
        cur, "product_id"
    ).groupBy("category_name").agg(F.sum("_h").alias("units_on_hand"))
    cats = cur.select("category_name").distinct()
    j = cats.join(sold, "category_name", "left").join(held, "category_name", "left")
    sold_c = F.coalesce(F.col("units_sold"), F.lit(0)).cast("decimal(25,2)")
    held_c = F.coalesce(F.col("units_on_hand"), F.lit(0)).cast("long")
    return j.select(
        "category_name", sold_c.alias("units_sold"), held_c.alias("units_on_hand"),
        F.when(held_c != 0, sold_c.cast("double") / held_c).alias("turnover"),
    )


def stock_overview(silver_inventory: DataFrame, silver_levels: DataFrame, silver_products: DataFrame) -> DataFrame:
    inv = silver_inventory.join(silver_products.select("product_id", "list_price"), "product_id", "left")
    held = inv.groupBy("warehouse_id").agg(
        F.sum("quantity_available").alias("_stock"),
        F.sum(F.col("quantity_available") * F.coalesce(F.col("list_price"), F.lit(0))).alias("_value"),
    )
    lv = silver_levels.groupBy("warehouse_id").agg(
        F.sum("reorder_threshold").alias("_rp"), F.sum("safety_stock").alias("_ss"),
        F.sum(F.col("reorder_threshold") * 5).alias("_max"),
    )
    j = held.join(lv, "warehouse_id", "full")

    def z(c: str, t: str = "long") -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t)

    return j.select(
        "warehouse_id", z("_stock").alias("current_stock"), z("_rp").alias("reorder_point"),
        z("_ss").alias("safety_stock"), z("_max").alias("max_stock"),
        z("_value", "decimal(25,2)").alias("stock_value"),
    )


def _stock_with_levels(silver_inventory: DataFrame, silver_levels: DataFrame) -> DataFrame:
    return silver_inventory.select("product_id", "warehouse_id", "quantity_available").join(
        silver_levels.select("product_id", "warehouse_id", "reorder_threshold"), ["product_id", "warehouse_id"]
    )


def low_stock(silver_inventory: DataFrame, silver_levels: DataFrame, silver_suppliers: DataFrame) -> DataFrame:
    j = _stock_with_levels(silver_inventory, silver_levels).filter(
        F.col("quantity_available") < F.col("reorder_threshold")
    )
    return j.join(lowest_supplier(silver_suppliers), "product_id", "left").select(
        "product_id", "warehouse_id", "quantity_available", "reorder_threshold",
        (F.col("reorder_threshold") - F.col("quantity_available")).alias("shortfall"),
        "supplier_id", "lead_time_days",
    )


def overstock(silver_inventory: DataFrame, silver_levels: DataFrame) -> DataFrame:
    j = _stock_with_levels(silver_inventory, silver_levels).withColumn(
        "max_stock", (F.col("reorder_threshold") * 5).cast("long")
    )
    return j.filter(F.col("quantity_available") > F.col("max_stock") * 1.2).select(
        "product_id", "warehouse_id", "quantity_available", "max_stock",
        (F.col("quantity_available") - F.col("max_stock")).cast("long").alias("excess"),
    )


def capacity_alerts(silver_warehouses: DataFrame, silver_inventory: DataFrame) -> DataFrame:
    used = silver_inventory.groupBy("warehouse_id").agg(F.sum("quantity_available").alias("_used"))
    j = silver_warehouses.select("warehouse_id", "capacity").join(used, "warehouse_id", "left")
    u = F.coalesce(F.col("_used"), F.lit(0)).cast("long")
    pct = F.round(F.lit(100.0) * u / F.col("capacity"), 2).cast("double")
    out = j.select("warehouse_id", "capacity", u.alias("used"), pct.alias("utilization_percentage"),
                   (F.col("capacity") - u).alias("free_space"))
    out = out.withColumn("reserve_breached", F.col("free_space") < F.col("capacity") * 0.10).withColumn(
        "alert",
        F.when(F.col("utilization_percentage") > 85, "OVER_CAPACITY_THRESHOLD")
        .when(F.col("utilization_percentage") < 60, "REDISTRIBUTE"),
    )
    return out.filter(F.col("alert").isNotNull())


def demand_over_stock(silver_details: DataFrame, silver_orders: DataFrame, silver_inventory: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    recent = silver_orders.filter(
        F.col("order_date").between(F.lit(as_of - dt.timedelta(days=29)), F.lit(as_of))
    ).select("order_id")
    demand = silver_details.join(recent, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity_ordered").cast("long").alias("recent_demand")
    )
    stock = silver_inventory.groupBy("product_id").agg(F.sum("quantity_available").cast("long").alias("_s"))
    j = demand.join(stock, "product_id", "left").select(
        "product_id", "recent_demand", F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("current_stock")
    )
    return j.filter(F.col("recent_demand") > F.col("current_stock"))


def stockout_events(raw_inventory: DataFrame) -> DataFrame:
    from stockroom.functions.columns import utc_date

    z = raw_inventory.distinct().filter(F.col("quantity_available") == 0)
    pair = F.struct(F.coalesce(F.col("product_id").cast("string"), F.lit("\u0000")),
                    F.coalesce(F.col("warehouse_id").cast("string"), F.lit("\u0000")))
    return z.groupBy(utc_date("load_timestamp").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("stockout_count"), F.countDistinct(pair).alias("products_affected")
    )


def inventory_aging(silver_inventory: DataFrame, movement_fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rec = movement_fact.filter((F.col("movement_type") == "INBOUND") & (F.col("movement_date") <= F.lit(as_of)))
    last = rec.groupBy("product_id", "warehouse_id").agg(
        F.max_by(F.struct("movement_date", "unit_cost"), F.struct("movement_date", "movement_id")).alias("_r")
    ).select("product_id", "warehouse_id", F.col("_r.movement_date").alias("last_receipt_date"),
             F.col("_r.unit_cost").alias("_cost"))
    j = silver_inventory.select("product_id", "warehouse_id", "quantity_available").join(
        last, ["product_id", "warehouse_id"], "left"
    )
    days = F.datediff(F.lit(as_of), F.col("last_receipt_date"))
    value = (F.col("quantity_available") * F.col("_cost")).cast("decimal(25,2)")
    band = (F.when(days.isNull(), "NO_RECEIPT").when(days <= 30, "0-30").when(days <= 60, "31-60")
            .when(days <= 90, "61-90").when(days <= 180, "91-180").otherwise("180+"))
    carrying = round_money(value * F.lit(CARRYING_RATE).cast("decimal(3,2)") * days / F.lit(365), precision=25)
    return j.select(
        "product_id", "warehouse_id", "quantity_available", "last_receipt_date", days.alias("days_in_stock"),
        band.alias("aging_category"), value.alias("stock_value"), carrying.alias("carrying_cost"),
    )


def days_of_inventory(silver_inventory: DataFrame, silver_details: DataFrame, silver_orders: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    lo = as_of - dt.timedelta(days=days - 1)
    dd = daily_demand(silver_details, silver_orders).filter(F.col("order_date").between(F.lit(lo), F.lit(as_of)))
    rate = dd.groupBy("product_id", "warehouse_id").agg((F.sum("quantity") / F.lit(days)).alias("avg_daily_sales"))
    j = silver_inventory.select("product_id", "warehouse_id", "quantity_available").join(
        rate, ["product_id", "warehouse_id"], "left"
    )
    j = j.withColumn("avg_daily_sales", F.coalesce("avg_daily_sales", F.lit(0)))
    doi = F.when(F.col("avg_daily_sales") > 0, F.col("quantity_available") / F.col("avg_daily_sales"))
    return j.select(
        "product_id", "warehouse_id", "quantity_available", F.col("avg_daily_sales").cast("double"),
        doi.cast("double").alias("days_of_inventory"),
    ).withColumn("urgent", F.coalesce(F.col("days_of_inventory") < 7, F.lit(False)))


def stock_status(silver_inventory: DataFrame, silver_levels: DataFrame) -> DataFrame:
    j = _stock_with_levels(silver_inventory, silver_levels)
    below = F.col("quantity_available") < F.col("reorder_threshold")
    over = ~below & (F.col("quantity_available") > F.col("reorder_threshold") * 5)
    g = j.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(below).alias("below_count"),
        F.count_if(~below & ~over).alias("optimal_count"), F.count_if(over).alias("overstocked_count"),
    )
    return g.select("*", (100.0 * F.col("below_count") / F.col("pairs")).alias("pct_below"),
                    (100.0 * F.col("overstocked_count") / F.col("pairs")).alias("pct_overstocked"))


def obsolete_products(silver_products: DataFrame, silver_details: DataFrame, silver_orders: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    dated = silver_details.select("order_id", "product_id").join(silver_orders.select("order_id", "order_date"),
                                                                  "order_id")
    per = dated.groupBy("product_id").agg(
        F.max("order_date").alias("last_sale_date"),
        F.count_if(F.col("order_date").between(F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of)))
        .alias("_recent"),
    )
    j = silver_products.select("product_id").join(per, "product_id", "left")
    return j.filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select("product_id", "last_sale_date")


def supplier_scorecard(silver_pos: DataFrame) -> DataFrame:
    r = silver_pos.filter(F.col("received_date").isNotNull())
    lead = F.datediff("received_date", "order_date")
    on_time = F.coalesce(F.col("received_date") <= F.col("expected_date"), F.lit(False))
    g = r.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("received_orders"),
        F.avg(on_time.cast("double")).alias("on_time_rate"),
        F.sum("quantity_received").alias("_qr"), F.sum("quantity_ordered").alias("_qo"),
        F.sum(F.coalesce(F.col("defective_quantity"), F.lit(0))).alias("_def"),
        F.avg(lead.cast("double")).alias("lead_time_mean"),
        F.var_samp(lead.cast("double")).alias("lead_time_variance"),
        F.var_samp(F.col("unit_cost").cast("double")).alias("cost_variance"),
    )
    out = g.select(
        "supplier_id", "received_orders", "on_time_rate", (1 - F.col("on_time_rate")).alias("delayed_rate"),
        (F.col("_qr") / F.col("_qo")).cast("double").alias("fulfilment_rate"),
        F.when(F.col("_qr") != 0, F.col("_def") / F.col("_qr")).cast("double").alias("defect_rate"),
        "lead_time_mean", "lead_time_variance", "cost_variance",
    )
    return out.select(
        "*", (F.col("on_time_rate") < 0.85).alias("needs_review"),
        F.coalesce(F.col("defect_rate") > 0.05, F.lit(False)).alias("needs_audit"),
        F.coalesce((F.col("fulfilment_rate") > 0.95) & (F.col("on_time_rate") > 0.90), F.lit(False)).alias("preferred"),
    )


def supplier_lead_time_drift(silver_pos: DataFrame) -> DataFrame:
    """Delays and lead times per supplier and month of delivery, and whether the lead times are lengthening.

    The drift is the slope of a line through the monthly mean lead times, in
    days per calendar month, each month with deliveries counting the same.
    """
    month = F.trunc("received_date", "month")
    monthly = silver_pos.filter(F.col("received_date").isNotNull()).groupBy("supplier_id", month.alias("received_month")).agg(
        F.count(F.lit(1)).alias("received_orders"),
        F.avg(F.datediff("received_date", "expected_date").cast("double")).alias("mean_delay_days"),
        F.avg(F.datediff("received_date", "order_date").cast("double")).alias("mean_lead_time_days"))
    place = (F.year("received_month") * 12 + F.month("received_month")).cast("double")
    slope = F.round(F.regr_slope("mean_lead_time_days", place).over(Window.partitionBy("supplier_id")), 4)
    return monthly.withColumn("drift", slope).withColumn("lengthening", F.coalesce(F.col("drift") > 0, F.lit(False)))


# The limits of each company-wide figure: an alert is raised below the first or above the second.
KPI_LIMITS: dict[str, tuple[float | None, float | None]] = {
    "DAYS_OF_INVENTORY": (7, None), "BELOW_MINIMUM_PCT": (None, None), "OVERSTOCK_PCT": (None, None),
    "ON_TIME_PCT": (85, None), "FULFILMENT_PCT": (None, None), "DEFECT_PCT": (None, 5), "LEAD_TIME_DAYS": (None, None),
    "TURNOVER": (4, None), "UTILIZATION_PCT": (60, 85), "FORECAST_ACCURACY_PCT": (70, None),
}


def kpi_summary(days: DataFrame, status: DataFrame, silver_pos: DataFrame, turnover: DataFrame, utilization: DataFrame,
                accuracy: DataFrame) -> DataFrame:
    """Company-wide figures from the detailed reports, with an alert where one breaks its limit.

    Takes the outputs of ``days_of_inventory``, ``stock_status``, ``inventory_turnover``,
    ``warehouse_utilization`` and ``forecast_accuracy``, and the Silver purchase orders.
    """
    def share(part: str, whole: str) -> F.Column:
        return F.try_divide(F.sum(part).cast("double"), F.sum(whole).cast("double"))

    def capped(c: F.Column) -> F.Column:
        return F.when(c > 1, 1.0).otherwise(c)

    everyone = supplier_scorecard(silver_pos.withColumn("supplier_id", F.lit(0)))  # one row
    figures = [
        (days, {"DAYS_OF_INVENTORY": share("quantity_available", "avg_daily_sales")}),
        (status, {"BELOW_MINIMUM_PCT": 100 * share("below_count", "pairs"),
                  "OVERSTOCK_PCT": 100 * share("overstocked_count", "pairs")}),
        (everyone, {"ON_TIME_PCT": 100 * F.max("on_time_rate"), "FULFILMENT_PCT": 100 * F.max("fulfilment_rate"),
                    "DEFECT_PCT": 100 * F.max("defect_rate"), "LEAD_TIME_DAYS": F.max("lead_time_mean")}),
        (turnover.filter(F.col("average_inventory_value") > 0),
         {"TURNOVER": share("cost_of_goods_sold", "average_inventory_value")}),
        (utilization, {"UTILIZATION_PCT": 100 * share("total_inventory", "capacity")}),
        (accuracy, {"FORECAST_ACCURACY_PCT": 100 * (1 - capped(share("abs_error", "actual_total")))}),
    ]
    rows = None
    for df, made in figures:
        one = df.agg(*[v.cast("double").alias(k) for k, v in made.items()])
        flat = one.select(F.explode(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).alias("value")) for k in made])).alias("r"))
        rows = flat.select("r.*") if rows is None else rows.unionByName(flat.select("r.*"))
    broken = F.lit(False)
    for name, (low, high) in KPI_LIMITS.items():
        for limit, outside in ((low, F.col("value") < low), (high, F.col("value") > high)):
            if limit is not None:
                broken = broken | ((F.col("kpi") == name) & outside)
    return rows.withColumn("alert", F.coalesce(broken, F.lit(False)))


def inventory_valuation(movement_fact: DataFrame, daily_summary: DataFrame) -> DataFrame:
    day = movement_fact.groupBy(
        "product_id", "warehouse_id", F.col("date_key")
    ).agg(
        F.sum(F.col("quantity_moved") * F.col("unit_cost")).alias("_v"), F.sum("quantity_moved").alias("_q")
    )
    # Narrow enough for Spark to keep all places of the quotient, so that it is rounded once.
    cost, units = F.col("_v").cast("decimal(20,4)"), F.col("_q").cast("decimal(15,2)")
    wc = F.when(F.col("_q") != 0, F.round(cost / units, 4)).cast("decimal(14,4)")
    j = daily_summary.select("date_key", "product_id", "warehouse_id", "closing_balance").join(
        day, ["date_key", "product_id", "warehouse_id"], "left"
    ).withColumn("weighted_cost", wc)
    return j.select("date_key", "product_id", "warehouse_id", "closing_balance", "weighted_cost",
                    round_money(F.col("closing_balance") * F.col("weighted_cost"), precision=18)
                    .alias("inventory_value"))


def daily_flows(silver_inventory: DataFrame, silver_details: DataFrame, silver_orders: DataFrame,
                raw_movements: DataFrame) -> DataFrame:
    from stockroom.functions.columns import utc_date

    rec = silver_inventory.filter(F.col("quantity_available") > 0).select(
        F.col("load_date").alias("flow_date"), "product_id", "warehouse_id",
        F.col("quantity_available").cast("long").alias("receipts"), F.lit(0).cast("long").alias("issues"),
        F.lit(0).cast("long").alias("adjustments"),
    )
    iss = daily_demand(silver_details, silver_orders).select(
        F.col("order_date").alias("flow_date"), "product_id", "warehouse_id", F.lit(0).cast("long").alias("receipts"),
        F.col("quantity").cast("long").alias("issues"), F.lit(0).cast("long").alias("adjustments"),
    )
    code = F.upper(strip("movement_type"))
    adj = raw_movements.filter(
        code.isin("ADJ", "ADJUSTMENT") & F.col("quantity").isNotNull() & F.col("product_id").isNotNull()
        & F.col("warehouse_id").isNotNull()
    ).distinct().select(
        utc_date("movement_timestamp").alias("flow_date"), "product_id", "warehouse_id",
        F.lit(0).cast("long").alias("receipts"), F.lit(0).cast("long").alias("issues"),
        F.col("quantity").cast("long").alias("adjustments"),
    )
    g = rec.unionByName(iss).unionByName(adj).groupBy("flow_date", "product_id", "warehouse_id").agg(
        F.sum("receipts").alias("receipts"), F.sum("issues").alias("issues"), F.sum("adjustments").alias("adjustments")
    )
    return g.select("*", (F.col("receipts") - F.col("issues") + F.col("adjustments")).alias("net_movement"))


def drill_down(silver_inventory: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Stock by category and product with subtotals, as a ROLLUP over the two levels."""
    cur = product_dim.filter("is_current").select("product_id", "category_name")
    j = silver_inventory.select("product_id", "quantity_available").join(cur, "product_id")
    r = j.rollup("category_name", "product_id").agg(
        F.sum("quantity_available").cast("long").alias("total_stock"), F.count(F.lit(1)).alias("pair_count"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return r.select(level.alias("level"), "category_name", "product_id", "total_stock", "pair_count")


def negative_stock(movement_fact: DataFrame) -> DataFrame:
    sign = F.when(F.col("movement_type") == "OUTBOUND", -1).otherwise(1)
    g = movement_fact.groupBy("product_id", "warehouse_id").agg(
        F.sum(F.col("quantity_moved") * sign).cast("decimal(25,2)").alias("net_movement")
    )
    return g.filter(F.col("net_movement") < 0)


def snapshot_movements(raw_inventory: DataFrame) -> DataFrame:
    """Receipts and issues implied by successive stock snapshots of each (product, warehouse).

    The window is per pair; a pair holds about a dozen snapshots, so no window
    partition grows with the table.
    """
    inv = raw_inventory.filter(
        F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull() & (F.col("quantity_available") >= 0)
    ).distinct()
    w = Window.partitionBy("product_id", "warehouse_id").orderBy("load_timestamp", "inventory_id")
    change = F.col("quantity_available") - F.lag("quantity_available").over(w)
    d = inv.withColumn("_c", F.coalesce(change, F.lit(0)))
    return d.filter(F.col("_c") != 0).select(
        "inventory_id", "product_id", "warehouse_id", F.col("load_timestamp").alias("snapshot_time"),
        F.when(F.col("_c") > 0, "RECEIPT").otherwise("ISSUE").alias("movement_type"),
        F.abs(F.col("_c")).cast("long").alias("quantity"),
    )
