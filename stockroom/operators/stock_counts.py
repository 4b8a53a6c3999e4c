"""Stock counts over time: comparing two dates, finding unexplained changes, and the space that stock takes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF
from stockroom.functions.columns import strip, utc_date
from stockroom.functions.keys import running_sum_by_key
from stockroom.operators.facts import movement_type

PAIR = ["product_id", "warehouse_id"]
DEFAULT_CAPACITY, MAX_CAPACITY = 1_000, 1_000_000


def _counts(raw_inventory: DataFrame) -> DataFrame:
    """Usable stock counts, exact copies once."""
    usable = F.col("warehouse_id").isNotNull() & (F.col("quantity_available") >= 0)
    return raw_inventory.filter(usable).select("inventory_id", *PAIR, "quantity_available", "load_timestamp").distinct()


def inventory_snapshot_compare(raw_inventory: DataFrame, date_from: dt.date = dt.date(2024, 6, 30),
                               date_to: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stock on hand per product and warehouse at two dates; a count holds until the next one."""
    def at(day: dt.date) -> Column:
        landed = F.when(utc_date("load_timestamp") <= F.lit(day), F.struct("load_timestamp", "inventory_id"))
        return F.max_by("quantity_available", landed)

    return (_counts(raw_inventory).groupBy(*PAIR).agg(at(date_from).alias("quantity_from"), at(date_to).alias("quantity_to"))
            .filter(F.col("quantity_to").isNotNull())
            .withColumn("quantity_change", F.col("quantity_to").cast("long") - F.col("quantity_from")))


def stock_reconciliation(raw_inventory: DataFrame, raw_movements: DataFrame) -> DataFrame:
    """What changed between two stock counts beyond the recorded movements; negative means missing stock.

    Counts and movements of a pair are laid in one order of time. The difference
    of the running total of movements at two counts is what was booked between them.
    """
    kind, quantity = movement_type("movement_type"), F.col("quantity").cast("long")
    effect = (F.when(kind == "ADJUSTMENT", quantity).when((kind == "INBOUND") & (quantity > 0), quantity)
              .when((kind == "OUTBOUND") & (quantity > 0), -quantity))
    moves = raw_movements.select("movement_id", *PAIR, "movement_timestamp", effect.alias("_effect")).distinct().select(
        *PAIR, F.col("movement_timestamp").alias("_at"), F.lit(0).alias("_count"), F.col("movement_id").alias("_id"),
        F.coalesce("_effect", F.lit(0)).cast("long").alias("_effect"))
    counts = _counts(raw_inventory).select(
        *PAIR, F.col("load_timestamp").alias("_at"), F.lit(1).alias("_count"), F.col("inventory_id").alias("_id"),
        F.lit(0).cast("long").alias("_effect"), "quantity_available")
    order = ["_at", "_count", "_id"]  # a movement at the time of a count is part of it
    total = running_sum_by_key(counts.unionByName(moves, allowMissingColumns=True), PAIR, [F.col(c) for c in order],
                               "_effect", "_booked").filter(F.col("_count") == 1)
    series = Window.partitionBy(*PAIR).orderBy("_at", "_id")
    booked = F.col("_booked") - F.lag("_booked").over(series)
    return total.select(
        F.col("_id").alias("inventory_id"), *PAIR, F.lag("quantity_available").over(series).alias("previous_quantity"),
        "quantity_available", booked.alias("booked_change")).filter(F.col("previous_quantity").isNotNull()).withColumn(
            "unexplained_change", F.col("quantity_available") - F.col("previous_quantity") - F.col("booked_change"))


def space_by_category(raw_warehouses: DataFrame, raw_inventory: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Warehouse space used by each product category, with defaults so that no stock drops out.

    Stock without a known category counts as UNKNOWN. Missing, zero and negative
    capacities become 1,000 and larger ones than 1,000,000 are cut to that.
    """
    stock = raw_inventory.filter(F.col("warehouse_id").isNotNull()).groupBy(*PAIR).agg(
        F.max_by("quantity_available", F.struct("load_timestamp", "inventory_id")).alias("_held"))
    named = F.upper(strip("category"))
    products = raw_products.groupBy("product_id").agg(
        F.max_by("category", F.struct("load_timestamp", "update_timestamp", "category")).alias("category"))
    sizes = raw_warehouses.groupBy("warehouse_id").agg(
        F.max_by("capacity", F.struct("load_timestamp", "capacity")).alias("_size"))
    size = F.when(F.col("_size") > 0, F.least("_size", F.lit(MAX_CAPACITY))).otherwise(DEFAULT_CAPACITY).cast("long")
    used = stock.join(products, "product_id", "left").groupBy(
        "warehouse_id", F.when(named != "", named).otherwise("UNKNOWN").alias("category")).agg(
            F.sum(F.greatest(F.coalesce("_held", F.lit(0)), F.lit(0))).cast("long").alias("stock"))
    return used.join(sizes, "warehouse_id", "left").select("warehouse_id", "category", "stock", size.alias("capacity")).withColumn(
        "pct_of_capacity", 100.0 * F.col("stock") / F.col("capacity"))


# DuckDB statements of the reports above, for tests.
SNAPSHOT_COMPARE_SQL = """
WITH counts AS (
  SELECT DISTINCT inventory_id, product_id, warehouse_id, quantity_available AS q, load_timestamp AS seen_at
  FROM inventory WHERE warehouse_id IS NOT NULL AND quantity_available >= 0),
dated AS (
  SELECT product_id, warehouse_id,
         LAST(q ORDER BY seen_at, inventory_id) FILTER (WHERE CAST(seen_at AS DATE) <= DATE '2024-06-30') AS quantity_from,
         LAST(q ORDER BY seen_at, inventory_id) FILTER (WHERE CAST(seen_at AS DATE) <= DATE '2024-12-31') AS quantity_to
  FROM counts GROUP BY product_id, warehouse_id)
SELECT *, quantity_to - quantity_from AS quantity_change FROM dated WHERE quantity_to IS NOT NULL
"""

STOCK_RECONCILIATION_SQL = """
WITH counts AS (
  SELECT DISTINCT inventory_id, product_id, warehouse_id, quantity_available, load_timestamp AS seen_at
  FROM inventory WHERE warehouse_id IS NOT NULL AND quantity_available >= 0),
steps AS (
  SELECT *, LAG(quantity_available) OVER w AS previous_quantity, LAG(seen_at) OVER w AS previous_at
  FROM counts WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY seen_at, inventory_id)),
coded AS (
  SELECT DISTINCT movement_id, product_id, warehouse_id, movement_timestamp AS seen_at, quantity,
         upper(regexp_replace(movement_type, '^\\s+|\\s+$', '', 'g')) AS code
  FROM stock_movements),
moves AS (
  SELECT product_id, warehouse_id, seen_at,
         CASE WHEN code IN ('ADJ', 'ADJUSTMENT') THEN quantity
              WHEN code IN ('IN', 'RECEIPT', 'PURCHASE') AND quantity > 0 THEN quantity
              WHEN code IN ('OUT', 'ISSUE', 'SALE') AND quantity > 0 THEN -quantity ELSE 0 END AS effect
  FROM coded)
SELECT inventory_id, product_id, warehouse_id, previous_quantity, quantity_available, booked_change,
       quantity_available - previous_quantity - booked_change AS unexplained_change
FROM (SELECT s.inventory_id, s.product_id, s.warehouse_id, previous_quantity, quantity_available,
             COALESCE(SUM(effect), 0) AS booked_change
      FROM steps s LEFT JOIN moves m ON m.product_id = s.product_id AND m.warehouse_id = s.warehouse_id
                                    AND m.seen_at > previous_at AND m.seen_at <= s.seen_at
      WHERE previous_quantity IS NOT NULL GROUP BY ALL)
"""

SPACE_BY_CATEGORY_SQL = """
WITH stock AS (
  SELECT product_id, warehouse_id, FIRST(quantity_available ORDER BY load_timestamp DESC, inventory_id DESC) AS held
  FROM inventory WHERE warehouse_id IS NOT NULL GROUP BY ALL),
named AS (
  SELECT product_id, upper(regexp_replace(FIRST(category ORDER BY load_timestamp DESC, update_timestamp DESC NULLS LAST,
                                                category DESC NULLS LAST), '^\\s+|\\s+$', '', 'g')) AS category
  FROM products GROUP BY product_id),
sized AS (
  SELECT warehouse_id, FIRST(capacity ORDER BY load_timestamp DESC, capacity DESC NULLS LAST) AS size
  FROM warehouses GROUP BY warehouse_id),
used AS (
  SELECT warehouse_id, COALESCE(NULLIF(category, ''), 'UNKNOWN') AS category, SUM(GREATEST(COALESCE(held, 0), 0)) AS stock
  FROM stock LEFT JOIN named USING (product_id) GROUP BY ALL)
SELECT warehouse_id, category, stock, capacity, 100.0 * stock / capacity AS pct_of_capacity
FROM (SELECT used.*, CASE WHEN size > 0 THEN LEAST(size, 1000000) ELSE 1000 END AS capacity
      FROM used LEFT JOIN sized USING (warehouse_id))
"""
