"""Declared schemas and keys of the twelve raw operational tables."""

from __future__ import annotations

from pyspark.sql import types as T

LANDING = [
    T.StructField("load_timestamp", T.TimestampType(), True),
    T.StructField("update_timestamp", T.TimestampType(), True),
    T.StructField("source_system", T.StringType(), True),
]
LANDING_COLUMNS = [f.name for f in LANDING]

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()
_M = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols] + LANDING)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("product_id", _L), ("product_name", _S), ("category", _S), ("list_price", _M)),
    "suppliers": _schema(
        ("supplier_id", _L), ("supplier_name", _S), ("contact_number", _S), ("product_id", _L), ("lead_time_days", _I)
    ),
    "warehouses": _schema(("warehouse_id", _L), ("location", _S), ("capacity", _L)),
    "customers": _schema(
        ("customer_id", _L), ("customer_name", _S), ("email", _S), ("contact_number", _S), ("region", _S)
    ),
    "customer_orders": _schema(("order_id", _L), ("customer_id", _L), ("order_date", _D)),
    "order_details": _schema(
        ("order_detail_id", _L), ("order_id", _L), ("product_id", _L), ("warehouse_id", _L),
        ("quantity_ordered", _I), ("unit_price", _M),
    ),
    "shipments": _schema(("shipment_id", _L), ("order_id", _L), ("shipment_date", _D), ("carrier", _S)),
    "order_returns": _schema(
        ("return_id", _L), ("order_id", _L), ("order_detail_id", _L), ("return_reason", _S),
        ("quantity_returned", _I), ("return_date", _D),
    ),
    "inventory": _schema(("inventory_id", _L), ("product_id", _L), ("quantity_available", _I), ("warehouse_id", _L)),
    "stock_levels": _schema(
        ("stock_level_id", _L), ("warehouse_id", _L), ("product_id", _L), ("reorder_threshold", _I), ("safety_stock", _I)
    ),
    "stock_movements": _schema(
        ("movement_id", _L), ("product_id", _L), ("warehouse_id", _L), ("supplier_id", _L), ("movement_type", _S),
        ("quantity", _I), ("unit_cost", _M), ("movement_timestamp", _TS), ("reference_number", _S),
    ),
    "purchase_orders": _schema(
        ("po_id", _L), ("supplier_id", _L), ("product_id", _L), ("warehouse_id", _L), ("order_date", _D),
        ("expected_date", _D), ("received_date", _D), ("quantity_ordered", _I), ("quantity_received", _I),
        ("defective_quantity", _I), ("unit_cost", _M), ("status", _S),
    ),
}

# Load order: parents before children, so foreign keys resolve against Silver parents.
LOAD_ORDER = [
    "products", "warehouses", "customers", "suppliers", "customer_orders", "order_details",
    "shipments", "order_returns", "inventory", "stock_levels", "stock_movements", "purchase_orders",
]

# Key of each Silver table.
SILVER_KEYS: dict[str, list[str]] = {
    "products": ["product_id"],
    "suppliers": ["supplier_id", "product_id"],
    "warehouses": ["warehouse_id"],
    "customers": ["customer_id"],
    "customer_orders": ["order_id"],
    "order_details": ["order_detail_id"],
    "shipments": ["shipment_id"],
    "order_returns": ["return_id"],
    "inventory": ["product_id", "warehouse_id"],
    "stock_levels": ["product_id", "warehouse_id"],
    "stock_movements": ["movement_id"],
    "purchase_orders": ["po_id"],
}

# Foreign keys of each raw table: (column, parent table, parent column).
FOREIGN_KEYS: dict[str, list[tuple[str, str, str]]] = {
    "suppliers": [("product_id", "products", "product_id")],
    "customer_orders": [("customer_id", "customers", "customer_id")],
    "order_details": [("order_id", "customer_orders", "order_id"), ("product_id", "products", "product_id"),
                      ("warehouse_id", "warehouses", "warehouse_id")],
    "shipments": [("order_id", "customer_orders", "order_id")],
    "order_returns": [("order_id", "customer_orders", "order_id"),
                      ("order_detail_id", "order_details", "order_detail_id")],
    "inventory": [("product_id", "products", "product_id"), ("warehouse_id", "warehouses", "warehouse_id")],
    "stock_levels": [("product_id", "products", "product_id"), ("warehouse_id", "warehouses", "warehouse_id")],
    "stock_movements": [("product_id", "products", "product_id"), ("warehouse_id", "warehouses", "warehouse_id"),
                        ("supplier_id", "suppliers", "supplier_id")],
    "purchase_orders": [("supplier_id", "suppliers", "supplier_id"), ("product_id", "products", "product_id"),
                        ("warehouse_id", "warehouses", "warehouse_id")],
}

# Numeric business columns that are measures (not ids), checked for negative values.
MEASURE_COLUMNS: dict[str, list[str]] = {
    "products": ["list_price"],
    "suppliers": ["lead_time_days"],
    "warehouses": ["capacity"],
    "customers": [],
    "customer_orders": [],
    "order_details": ["quantity_ordered", "unit_price"],
    "shipments": [],
    "order_returns": ["quantity_returned"],
    "inventory": ["quantity_available"],
    "stock_levels": ["reorder_threshold", "safety_stock"],
    "stock_movements": ["quantity", "unit_cost"],
    "purchase_orders": ["quantity_ordered", "quantity_received", "defective_quantity", "unit_cost"],
}


def first_column(table: str) -> str:
    return RAW_SCHEMAS[table].fields[0].name


def business_columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name not in LANDING_COLUMNS]
