"""Stock to move, to order and to hand out, what it consists of, and the risk of running out.

Matching units with units (transfers, queues of orders, layers of receipts) is
done with running totals in one pass over sorted rows, never by comparing pairs,
so the cost follows the number of rows, and a busy product may span many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF
from stockroom.functions.columns import utc_date
from stockroom.functions.keys import running_sum_by_key
from stockroom.operators.facts import lowest_supplier, movement_type
from stockroom.operators.forecasting import add_months
from stockroom.operators.reports import daily_demand

PAIR = ["product_id", "warehouse_id"]


def stock_redistribution(overstock: DataFrame, low_stock: DataFrame) -> DataFrame:
    """Transfers that cover each product's shortages from its excess elsewhere.

    Excess units are lined up by warehouse, largest excess first, and missing
    units likewise; the n-th excess unit covers the n-th missing one. Each
    warehouse then owns a stretch of one of the two lines. The ends of all
    stretches, sorted together, cut the lines into pieces with one giver and
    one taker each. A product has at most one row per warehouse on each side.
    """
    def stretches(df: DataFrame, amount: str, side: str) -> DataFrame:
        line = Window.partitionBy("product_id").orderBy(F.desc(amount), "warehouse_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        return df.filter(F.col(amount) > 0).select(
            "product_id", F.sum(F.col(amount).cast("long")).over(line).alias("_end"), F.col("warehouse_id").alias(side))

    ends = stretches(overstock, "excess", "from_warehouse_id").unionByName(
        stretches(low_stock, "shortfall", "to_warehouse_id"), allowMissingColumns=True)
    # Where both lines have an end at the same place, it is one cut.
    cuts = ends.groupBy("product_id", "_end").agg(F.max("from_warehouse_id").alias("from_warehouse_id"),
                                                  F.max("to_warehouse_id").alias("to_warehouse_id"))
    # Read from the far end, the latest filled value is the stretch that a piece lies in.
    back = Window.partitionBy("product_id").orderBy(F.desc("_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.lag("_end").over(Window.partitionBy("product_id").orderBy("_end")), F.lit(0))
    pieces = cuts.select("product_id", *[F.last(c, ignorenulls=True).over(back).alias(c)
                                         for c in ("from_warehouse_id", "to_warehouse_id")],
                         (F.col("_end") - start).alias("transfer_quantity"))
    return pieces.filter(F.col("from_warehouse_id").isNotNull() & F.col("to_warehouse_id").isNotNull())


def stockout_risk(safety: DataFrame, silver_inventory: DataFrame, silver_details: DataFrame, silver_orders: DataFrame,
                  as_of: dt.date = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """How often a lead time's demand exceeded the stock now on hand, per pair of ``safety`` (from ``safety_stock``).

    Every run of lead-time days within the last ``days`` days counts. A day's
    sales enter the total of a run when its last day reaches them and leave
    after its first day has passed them, so two events per day with sales
    give the totals of all runs, whatever their length.
    """
    first = as_of - dt.timedelta(days=days - 1)
    lead = F.ceil("lead_time_mean").cast("int")
    pairs = safety.filter(lead.between(1, days)).select(*PAIR, lead.alias("lead_time_days")).join(
        silver_inventory.select(*PAIR, "quantity_available"), PAIR)
    runs = F.lit(days + 1) - F.col("lead_time_days")
    sold = daily_demand(silver_details, silver_orders).filter(F.col("order_date").between(F.lit(first), F.lit(as_of)))
    day = F.datediff("order_date", F.lit(first))
    events = sold.join(pairs, PAIR).select(
        *PAIR, "lead_time_days", "quantity_available", F.explode(F.array(
            F.struct(F.greatest(day - F.col("lead_time_days") + 1, F.lit(0)).alias("run"), F.col("quantity").alias("change")),
            F.struct((day + 1).alias("run"), (-F.col("quantity")).alias("change")))).alias("_e")).filter(F.col("_e.run") < runs)
    steps = events.groupBy(*PAIR, "lead_time_days", "quantity_available", F.col("_e.run").alias("run")).agg(
        F.sum("_e.change").alias("change"))
    series = Window.partitionBy(*PAIR).orderBy("run")
    total = F.sum("change").over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lasts = F.coalesce(F.lead("run").over(series), runs) - F.col("run")
    short = (steps.select(*PAIR, F.when(total > F.col("quantity_available"), lasts).otherwise(0).alias("_short"))
             .groupBy(*PAIR).agg(F.sum("_short").alias("stockout_windows")))
    return pairs.join(short, PAIR, "left").select(
        *PAIR, "quantity_available", "lead_time_days", runs.cast("long").alias("windows"),
        F.coalesce("stockout_windows", F.lit(0)).cast("long").alias("stockout_windows")).withColumn(
            "stockout_probability", F.col("stockout_windows") / F.col("windows"))


def fifo_stock_layers(silver_movements: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The receipts that the stock on hand still consists of when the oldest units leave first.

    Those are the units added last. Counted back from the latest receipt, each
    one still holds what the stock on hand exceeds the units added after it by.
    """
    kind = movement_type("movement_type")
    moves = silver_movements.filter(utc_date("movement_timestamp") <= F.lit(as_of)).select(
        "movement_id", *PAIR, "movement_timestamp", "unit_cost", F.col("quantity").cast("long").alias("quantity"),
        kind.isin("INBOUND", "ADJUSTMENT").alias("_adds"), (kind == "OUTBOUND").alias("_removes"))
    signed = F.when(F.col("_adds"), F.col("quantity")).when(F.col("_removes"), -F.col("quantity")).otherwise(0)
    # Kept, so that the join sees a plain table and Spark can split a pair with very many movements.
    on_hand = moves.groupBy(*PAIR).agg(F.sum(signed).alias("_stock")).filter(F.col("_stock") > 0).checkpoint()
    added = running_sum_by_key(moves.filter("_adds"), PAIR, [F.desc("movement_timestamp"), F.desc("movement_id")],
                               "quantity", "_added")
    left = F.least(F.col("quantity"), F.col("_stock") - (F.col("_added") - F.col("quantity")))
    day = utc_date("movement_timestamp")
    return added.join(on_hand, PAIR).withColumn("remaining_quantity", left).filter(F.col("remaining_quantity") > 0).select(
        "movement_id", *PAIR, day.alias("received_on"), F.datediff(F.lit(as_of), day).alias("days_in_stock"),
        "remaining_quantity", "unit_cost",
        (F.col("remaining_quantity") * F.col("unit_cost")).cast("decimal(25,2)").alias("layer_value"))


def order_allocation(silver_orders: DataFrame, silver_details: DataFrame, raw_shipments: DataFrame,
                     silver_inventory: DataFrame) -> DataFrame:
    """Stock allocated to the lines of unshipped orders, oldest order first; the rest is backordered.

    The waiting units of a product form one queue. A line is served as far as
    the stock reaches beyond the units before it, so no line is compared with another.
    """
    shipped = raw_shipments.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    open_orders = silver_orders.join(shipped, "order_id", "left_anti").select("order_id", "order_date")
    lines = silver_details.join(open_orders, "order_id").select(
        "order_detail_id", "order_id", "product_id", "quantity_ordered", "order_date")
    queue = running_sum_by_key(lines, ["product_id"], [F.col(c) for c in ("order_date", "order_id", "order_detail_id")],
                               "quantity_ordered", "_queued")
    stock = silver_inventory.groupBy("product_id").agg(F.sum("quantity_available").alias("_stock")).checkpoint()
    ahead = F.col("_queued") - F.col("quantity_ordered")
    got = F.greatest(F.lit(0), F.least(F.col("quantity_ordered"), F.coalesce("_stock", F.lit(0)) - ahead)).cast("long")
    served = queue.join(stock, "product_id", "left").withColumn("allocated_quantity", got).withColumn(
        "backordered_quantity", (F.col("quantity_ordered") - F.col("allocated_quantity")).cast("long"))
    whole = Window.partitionBy("order_id")  # an order has a few dozen lines
    return served.select("order_detail_id", "order_id", "product_id", "quantity_ordered", "allocated_quantity",
                         "backordered_quantity", (F.max("backordered_quantity").over(whole) == 0).alias("order_ready"))


def replenishment_plan(silver_inventory: DataFrame, silver_levels: DataFrame, silver_suppliers: DataFrame,
                       silver_pos: DataFrame, lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: int = 3,
                       fill: int = 5) -> DataFrame:
    """What to order for stock below its seasonally adjusted minimum, counting units already on order.

    The reorder threshold is scaled by the seasonal index of the month 30 days
    ahead: twelve times that month's share of the sales of the last ``years``
    years. The minimum is worked out in whole numbers and rounded up. An order
    fills up to ``fill`` times the minimum. ``lines`` are from ``sold_lines``.
    """
    season = (as_of + dt.timedelta(days=30)).month
    first = add_months(as_of, -(12 * years - 1))
    sold = lines.filter(F.col("month").between(F.lit(first), F.lit(add_months(as_of, 0)))).groupBy("product_id").agg(
        F.sum("quantity_ordered").alias("_sold"),
        F.sum(F.when(F.month("month") == season, F.col("quantity_ordered")).otherwise(0)).alias("_season"))
    waiting = F.greatest(F.col("quantity_ordered") - F.coalesce("quantity_received", F.lit(0)), F.lit(0))
    ordered = silver_pos.filter(F.col("status").isin("OPEN", "PARTIAL")).groupBy(*PAIR).agg(
        F.sum(waiting).cast("long").alias("on_order"))
    scaled = F.col("reorder_threshold").cast("long") * 12 * F.col("_season")
    minimum = F.when(F.col("_sold") > 0, F.call_function("div", scaled + F.col("_sold") - 1, F.col("_sold")))
    stock = (silver_inventory.select(*PAIR, "quantity_available")
             .join(silver_levels.select(*PAIR, "reorder_threshold"), PAIR)
             .join(sold, "product_id", "left").join(ordered, PAIR, "left").join(lowest_supplier(silver_suppliers), "product_id", "left"))
    stock = stock.withColumns({"min_stock": F.coalesce(minimum, F.col("reorder_threshold").cast("long")),
                               "on_order": F.coalesce("on_order", F.lit(0).cast("long"))})
    held = F.col("quantity_available") + F.col("on_order")
    return stock.filter(held < F.col("min_stock")).select(
        *PAIR, "quantity_available", "on_order", "min_stock", (fill * F.col("min_stock") - held).alias("order_quantity"),
        "supplier_id", "lead_time_days")
