"""Gold facts: sales lines, stock snapshots, stock movements, returns and purchase orders.

Facts join Silver rows to the current rows of the dimensions on natural ids
and carry the surrogate keys. Dimension joins are plain equi-joins: Spark
broadcasts a dimension only when its measured size is under the broadcast
threshold, and adaptive execution splits a hot key (product 1 holds about a
tenth of all order lines) across tasks instead of sending it to one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import date_key, round_money, strip, text, utc_date
from stockroom.functions.keys import gapless_ids, latest_before
from stockroom.operators.dimensions import current_keys

DEFAULT_UNIT_PRICE = "10.00"
TAX_RATE = "0.10"

# Raw movement codes (after trimming and upper-casing) and the movement type each stands for.
MOVEMENT_TYPES = {
    "IN": "INBOUND", "RECEIPT": "INBOUND", "PURCHASE": "INBOUND",
    "OUT": "OUTBOUND", "ISSUE": "OUTBOUND", "SALE": "OUTBOUND",
    "ADJ": "ADJUSTMENT", "ADJUSTMENT": "ADJUSTMENT",
    "TRANSFER": "TRANSFER",
}


@dataclass
class FactResult:
    rows: DataFrame
    errors: DataFrame


def movement_type(c: str) -> F.Column:
    code = F.upper(strip(c))
    expr = None
    for raw, std in MOVEMENT_TYPES.items():
        expr = F.when(code == raw, std) if expr is None else expr.when(code == raw, std)
    return expr.otherwise("OTHER")


def sales_lines(silver_details: DataFrame, silver_orders: DataFrame, product_dim: DataFrame,
                customer_dim: DataFrame, warehouse_dim: DataFrame) -> DataFrame:
    """One row per valid order line with keys, default price and 10% tax; what reports add up."""
    lines = silver_details.filter(F.col("quantity_ordered") > 0).select(
        "order_detail_id", "order_id", "product_id", "warehouse_id", "quantity_ordered", "unit_price", "load_date"
    )
    orders = silver_orders.select("order_id", "customer_id", "order_date")
    wh = current_keys(warehouse_dim, "warehouse_id", "warehouse_key")
    joined = (
        lines.join(orders, "order_id")
        .join(current_keys(customer_dim, "customer_id", "customer_key"), "customer_id")
        .join(current_keys(product_dim, "product_id", "product_key"), "product_id")
        .join(wh, "warehouse_id", "left")
    )
    price = F.coalesce(F.col("unit_price"), F.lit(DEFAULT_UNIT_PRICE).cast("decimal(10,2)"))
    total = round_money(F.col("quantity_ordered") * price)
    return joined.select(
        F.concat_ws("_", text("order_id"), text("order_detail_id")).alias("sales_key"),
        "order_id", "order_detail_id", "product_key", "customer_key",
        F.coalesce(F.col("warehouse_key"), F.lit(1)).cast("long").alias("warehouse_key"),
        date_key("order_date").alias("date_key"),
        "order_date",
        F.col("quantity_ordered").cast("decimal(15,2)").alias("quantity_sold"),
        price.cast("decimal(10,2)").alias("unit_price"),
        total.alias("total_sales_amount"),
        F.lit(0).cast("decimal(10,2)").alias("discount_amount"),
        round_money(F.lit(TAX_RATE).cast("decimal(3,2)") * total, precision=10).alias("tax_amount"),
        "load_date",
    ).withColumn(
        "net_sales_amount",
        (F.col("total_sales_amount") - F.col("discount_amount") + F.col("tax_amount")).cast("decimal(15,2)"),
    )


def sales_fact(lines: DataFrame) -> DataFrame:
    """The sales lines with a gapless ``sales_id``, which takes a sort and a stored copy of them all."""
    numbered = gapless_ids(lines, ["order_id", "order_detail_id"], "sales_id")
    return numbered.select(
        "sales_id", "sales_key", "order_id", "order_detail_id", "product_key", "customer_key", "warehouse_key",
        "date_key", "order_date", "quantity_sold", "unit_price", "total_sales_amount", "discount_amount",
        "tax_amount", "net_sales_amount", "load_date",
    )


def dropped_sales_lines(silver_details: DataFrame, sales: DataFrame) -> DataFrame:
    """Error rows for Silver lines that did not reach the sales fact (no current order, customer or product)."""
    missed = silver_details.join(sales.select("order_detail_id"), "order_detail_id", "left_anti")
    return missed.select(
        F.lit("sales_fact").alias("source_table"),
        F.when(F.col("quantity_ordered") <= 0, "NEGATIVE_QUANTITY").otherwise("MISSING_DIMENSION_KEY")
        .alias("validation_rule"),
        F.lit("REFERENTIAL_INTEGRITY_VIOLATION").alias("error_type"),
        F.lit("HIGH").alias("severity_level"),
        F.lit("order_detail_id").alias("error_column"),
        text("order_detail_id").alias("error_value"),
        text("order_detail_id").alias("record_identifier"),
        F.lit("OPEN").alias("resolution_status"),
    )


def lowest_supplier(silver_suppliers: DataFrame, with_lead_time: bool = False) -> DataFrame:
    """(product_id, supplier_id, lead_time_days) of the lowest supplier id supplying each product."""
    s = silver_suppliers
    if with_lead_time:
        s = s.filter(F.col("lead_time_days").isNotNull())
    return s.groupBy("product_id").agg(
        F.min_by(F.struct("supplier_id", "lead_time_days"), F.col("supplier_id")).alias("_s")
    ).select("product_id", F.col("_s.supplier_id").alias("supplier_id"),
             F.col("_s.lead_time_days").alias("lead_time_days"))


def inventory_movement_fact(silver_inventory: DataFrame, product_dim: DataFrame, warehouse_dim: DataFrame,
                            silver_suppliers: DataFrame, supplier_dim: DataFrame) -> FactResult:
    """One STOCK_UPDATE row per current stock record with known product and warehouse."""
    inv = (
        silver_inventory.join(current_keys(product_dim, "product_id", "product_key"), "product_id", "left")
        .join(current_keys(warehouse_dim, "warehouse_id", "warehouse_key"), "warehouse_id", "left")
    )
    ok = F.col("product_key").isNotNull() & F.col("warehouse_key").isNotNull() & (F.col("quantity_available") >= 0)
    good = inv.filter(ok)
    sup = lowest_supplier(silver_suppliers).join(
        current_keys(supplier_dim, "supplier_id", "supplier_key"), "supplier_id"
    ).select("product_id", "supplier_key")
    shaped = good.join(sup, "product_id", "left").select(
        "inventory_id",
        F.concat_ws("_", text("inventory_id"), text(date_key("load_date"))).alias("inventory_movement_key"),
        "product_key", "warehouse_key",
        F.coalesce(F.col("supplier_key"), F.lit(0)).cast("long").alias("supplier_key"),
        date_key("load_date").alias("date_key"),
        F.lit("STOCK_UPDATE").alias("movement_type"),
        F.col("quantity_available").cast("decimal(15,2)").alias("quantity_moved"),
        F.lit(0).cast("decimal(10,2)").alias("unit_cost"),
        F.lit(0).cast("decimal(15,2)").alias("total_value"),
        F.concat(F.lit("INV_"), text("inventory_id")).alias("reference_number"),
        "load_date", "update_date", "source_system",
    )
    rows = gapless_ids(shaped, ["inventory_id"], "inventory_movement_id").select(
        "inventory_movement_id", "inventory_movement_key", "product_key", "warehouse_key", "supplier_key",
        "date_key", "movement_type", "quantity_moved", "unit_cost", "total_value", "reference_number",
        "load_date", "update_date", "source_system",
    )
    negative = F.col("quantity_available") < 0
    errors = inv.filter(~ok).select(
        F.lit("inventory_movement_fact").alias("source_table"),
        F.when(negative, "NEGATIVE_QUANTITY").otherwise("MISSING_DIMENSION_KEY").alias("validation_rule"),
        F.when(negative, "BUSINESS_RULE_VIOLATION").otherwise("REFERENTIAL_INTEGRITY_VIOLATION").alias("error_type"),
        F.lit("HIGH").alias("severity_level"),
        F.when(negative, "quantity_available").when(F.col("product_key").isNull(), "product_id")
        .otherwise("warehouse_id").alias("error_column"),
        F.when(negative, text("quantity_available")).when(F.col("product_key").isNull(), text("product_id"))
        .otherwise(text("warehouse_id")).alias("error_value"),
        text("inventory_id").alias("record_identifier"),
        F.lit("OPEN").alias("resolution_status"),
    )
    return FactResult(rows, errors)


def stock_movement_fact(silver_movements: DataFrame, product_dim: DataFrame, warehouse_dim: DataFrame) -> DataFrame:
    """Valued movements with standardized types and current dimension keys (unmatched keys stay NULL)."""
    m = silver_movements.join(current_keys(product_dim, "product_id", "product_key"), "product_id", "left").join(
        current_keys(warehouse_dim, "warehouse_id", "warehouse_key"), "warehouse_id", "left"
    )
    day = utc_date("movement_timestamp")
    cost = F.coalesce(F.col("unit_cost"), F.lit(0).cast("decimal(10,2)"))
    return m.select(
        "movement_id", "product_id", "warehouse_id", "product_key", "warehouse_key",
        day.alias("movement_date"),
        date_key(day).alias("date_key"),
        movement_type("movement_type").alias("movement_type"),
        F.col("quantity").cast("decimal(15,2)").alias("quantity_moved"),
        cost.cast("decimal(10,2)").alias("unit_cost"),
        round_money(F.coalesce(F.col("quantity"), F.lit(0)) * cost).alias("total_value"),
        "load_date",
    )


def returns_fact(silver_returns: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per (return, sales line it covers): a named line only, else every line of the order."""
    lines = sales.select("sales_key", F.col("order_id").alias("_oid"), F.col("order_detail_id").alias("_lid"),
                         "product_key", "customer_key", "quantity_sold", "unit_price")
    r = silver_returns.select("return_id", "order_id", "order_detail_id", "return_reason", "return_date",
                              "quantity_returned")
    named = r.filter(F.col("order_detail_id").isNotNull()).join(
        lines, (F.col("order_id") == F.col("_oid")) & (F.col("order_detail_id") == F.col("_lid"))
    ).withColumn("_q", F.coalesce(F.col("quantity_returned").cast("decimal(15,2)"), F.col("quantity_sold")))
    whole = r.filter(F.col("order_detail_id").isNull()).join(lines, F.col("order_id") == F.col("_oid")).withColumn(
        "_q", F.col("quantity_sold")
    )
    both = named.unionByName(whole)
    return both.select(
        "return_id", "sales_key", F.col("_oid").alias("order_id"), "product_key", "customer_key", "return_reason",
        "return_date",
        F.col("_q").cast("decimal(15,2)").alias("quantity_returned"),
        round_money(F.col("_q") * F.col("unit_price")).alias("return_amount"),
    )


def purchase_order_fact(silver_pos: DataFrame, supplier_dim: DataFrame, product_dim: DataFrame,
                        warehouse_dim: DataFrame) -> DataFrame:
    po = (
        silver_pos.join(current_keys(supplier_dim, "supplier_id", "supplier_key"), "supplier_id", "left")
        .join(current_keys(product_dim, "product_id", "product_key"), "product_id", "left")
        .join(current_keys(warehouse_dim, "warehouse_id", "warehouse_key"), "warehouse_id", "left")
    )
    return po.select(
        "po_id", "supplier_key", "product_key", "warehouse_key",
        date_key("order_date").alias("order_date_key"),
        date_key("expected_date").alias("expected_date_key"),
        date_key("received_date").alias("received_date_key"),
        "quantity_ordered", "quantity_received", "defective_quantity",
        round_money(F.col("quantity_ordered") * F.col("unit_cost")).alias("total_amount"),
        "status",
    )


def missing_keys(fact: DataFrame, table: str, record: str, keys: dict[str, str]) -> DataFrame:
    """Gold error rows for fact rows without a dimension key: one per row and missing key.

    ``keys`` maps each key column to the natural id that found no current dimension row.
    """
    lacking = F.filter(F.array(*[F.struct(F.lit(key).alias("column_name"), text(natural).alias("actual_value"),
                                          F.col(key).isNull().alias("_missing")) for key, natural in keys.items()]),
                       lambda k: k["_missing"])
    return fact.select(text(record).alias("record_identifier"), F.explode(lacking).alias("k")).select(
        F.lit(table).alias("table_name"), F.lit("MISSING_DIMENSION_KEY").alias("error_type"), F.lit("HIGH").alias("error_severity"),
        "k.column_name", "record_identifier", "k.actual_value", F.lit("OPEN").alias("resolution_status"))


def gold_errors(movement_fact: DataFrame, purchase_fact: DataFrame, silver_pos: DataFrame, dropped: DataFrame) -> DataFrame:
    """Every fact row that lacks a dimension key, and every Silver row that a fact left out (``dropped``)."""
    ids = ["supplier_id", "product_id", "warehouse_id"]
    keys = {i.replace("_id", "_key"): i for i in ids}
    lacking = purchase_fact.filter(" OR ".join(f"{k} IS NULL" for k in keys)).select("po_id", *keys)
    purchases = lacking.join(silver_pos.select("po_id", *ids), "po_id")
    left_out = dropped.select(
        F.col("source_table").alias("table_name"), F.lit("MISSING_DIMENSION_KEY").alias("error_type"),
        F.col("severity_level").alias("error_severity"), F.col("error_column").alias("column_name"), "record_identifier",
        F.col("error_value").alias("actual_value"), "resolution_status")
    return (missing_keys(movement_fact, "stock_movement_fact", "movement_id",
                         {"product_key": "product_id", "warehouse_key": "warehouse_id"})
            .unionByName(missing_keys(purchases, "purchase_order_fact", "po_id", keys)).unionByName(left_out))


def sales_profit(sales: DataFrame, silver_movements: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Cost and gross profit of every sales line at the product's unit cost at the time of sale.

    That is the cost of its latest receipt, in any warehouse, on or before the
    order date. Lines sold before any receipt keep NULL cost and profit.
    """
    received = silver_movements.filter((movement_type("movement_type") == "INBOUND") & F.col("unit_cost").isNotNull())
    # The last receipt of each day decides; the aggregate combines before the shuffle.
    costs = (received.join(current_keys(product_dim, "product_id", "product_key"), "product_id")
             .groupBy("product_key", utc_date("movement_timestamp").alias("order_date"))
             .agg(F.max_by("unit_cost", F.struct("movement_timestamp", "movement_id")).alias("unit_cost")))
    lines = sales.select("sales_key", "product_key", "order_date", "quantity_sold",
                         F.col("total_sales_amount").alias("total_revenue"))
    cost = round_money(F.col("quantity_sold") * F.col("unit_cost"))
    return latest_before(lines, costs, ["product_key"], "order_date").select(
        "sales_key", "unit_cost", "total_revenue", cost.alias("total_cost"),
        (F.col("total_revenue") - cost).cast("decimal(15,2)").alias("gross_profit"))
