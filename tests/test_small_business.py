"""Silver tables, dimensions, facts, summaries and reports of a made-up business small enough to work out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from stockroom.plans import queries
from stockroom.plans.pipeline import Pipeline
from stockroom.schemas import RAW_SCHEMAS
from stockroom.sources.raw import read_table, write_table
from tests.compare import canon

DEC = "2024-12-01"
# Business columns of each table, then the landing day. As-of day of all reports: 2024-12-31.
LANDED = {
    "products": [
        (1, " red CHAIR ", "Furniture", "20.00", DEC),
        (1, "Red chair", "furniture - home", "25.00", "2024-12-10"),
        (2, "Nova phone", " Electronics - Mobile ", None, "2024-01-10"),
        (3, "Old lamp", "Books", "5.00", "2023-01-05"),
        (4, "  ", "Books", "5.00", DEC),  # blank name
    ],
    "warehouses": [
        (1, "1 dock rd, Leeds, kent", 1000, DEC),
        (2, "9 hill st", 200, DEC),
        (3, "Nowhere", 0, DEC),  # no capacity
    ],
    "customers": [
        (1, "Ann", "Ann@x.org", "12345", " north ", DEC),
        (2, "Bob", "bob@x.org", None, None, "2023-02-01"),
        (3, "Cy", "no address", None, "South", DEC),  # not an email address
    ],
    "suppliers": [
        (7, "acme LTD", "+44 (20) 1234-5678", 1, 5, DEC),
        (7, "acme LTD", "+44 (20) 1234-5678", 2, 6, DEC),
        (8, "Bolt", "0123456789", 1, 9, "2024-11-01"),
        (9, "Short", "123", 1, 1, DEC),  # too few digits
    ],
    "customer_orders": [
        (10, 1, "2024-12-20", DEC), (11, 1, "2024-10-05", DEC), (12, 2, "2023-03-01", DEC),
        (13, 3, "2024-12-01", DEC),  # its customer was rejected
        (14, 1, "2024-12-20", DEC),  # has no lines
    ],
    "order_details": [
        (100, 10, 1, 1, 3, "20.00", DEC), (100, 10, 1, 1, 3, "20.00", DEC), (101, 10, 2, None, 2, None, DEC),
        (102, 11, 1, 2, 5, "9.99", DEC), (103, 12, 3, 1, 1, "4.00", DEC),
        (104, 13, 1, 1, 9, "1.00", DEC),  # its order was rejected
        (105, 10, 1, 1, 0, "1.00", DEC),  # no quantity
    ],
    "shipments": [
        (300, 10, "2024-12-22", "DHX", DEC), (302, 12, "2023-03-02", None, DEC), (303, 10, "2024-12-23", "DHX", DEC),
        (301, 11, "2024-10-01", "DHX", DEC),  # before its order
    ],
    "order_returns": [
        (200, 10, 101, " damaged ", None, "2024-12-28", DEC), (201, 11, None, "Defective", 1, "2024-10-20", DEC),
        (202, 10, 102, "Damaged", 1, "2024-12-28", DEC),  # names a line of another order
        (203, 12, None, " ", 1, "2023-03-09", DEC),  # no reason
    ],
    "inventory": [
        (400, 1, 50, 1, "2024-11-01"), (401, 1, 20, 1, "2024-12-05"), (402, 2, 0, 1, "2024-12-05"),
        (403, 1, 180, 2, "2024-12-06"),
        (404, 3, -5, 1, "2024-12-05"), (405, 2, 7, None, "2024-12-05"),  # negative; nowhere
    ],
    "stock_levels": [
        (500, 1, 1, 30, 10, DEC), (501, 1, 2, 0, None, DEC), (502, 2, 1, 20, 5, DEC),
        (503, 1, 3, 20000, 1, DEC),  # threshold out of range
    ],
    "stock_movements": [
        (600, 1, 1, 7, " receipt ", 100, "2.00", "2024-06-01", None, DEC), (601, 1, 1, None, "SALE", 30, "2.00", "2024-06-01", None, DEC),
        (602, 1, 1, None, "out", 80, "1.00", "2024-11-03", None, DEC), (604, 1, 1, None, "adjustment", 5, None, "2024-11-04", None, DEC),
        (605, 2, 1, 7, "weird", 3, "1.50", "2024-12-30", None, DEC), (606, 9, 1, 7, "IN", 2, "3.00", "2024-12-30", None, DEC),
        (603, 1, 1, None, "ADJ", -4, None, "2024-11-04", None, DEC),  # negative
    ],
    "purchase_orders": [
        (700, 7, 1, 1, "2024-01-02", "2024-01-10", "2024-01-09", 10, 10, 0, "2.50", " received ", DEC),
        (701, 8, 9, 1, "2024-02-01", None, None, 4, None, None, "5.00", "open", DEC),
        (703, 8, 1, 2, "2024-03-01", "2024-03-05", None, 100, None, None, "9.00", "CANCELLED", DEC),
        (704, 7, 1, 1, "2024-03-01", None, None, 1, None, None, None, "OPEN", DEC),
        (702, 8, 1, 1, "2024-03-01", "2024-02-01", None, 1, None, None, "1.00", "OPEN", DEC),  # expected before ordered
    ],
}

# Query: (columns to compare, expected rows). A row of one column is given as its value.
EXPECTED = {
    "silver_products": ("product_id product_name category list_price load_date", [
        (1, "Red Chair", "FURNITURE - HOME", 25.0, "2024-12-10"), (2, "Nova Phone", "ELECTRONICS - MOBILE", None, "2024-01-10"),
        (3, "Old Lamp", "BOOKS", 5.0, "2023-01-05")]),
    "silver_warehouses": ("warehouse_id location capacity", [(1, "1 Dock Rd, Leeds, Kent", 1000), (2, "9 Hill St", 200)]),
    "silver_customers": ("customer_id email region", [(1, "Ann@x.org", " north "), (2, "bob@x.org", None)]),
    "silver_suppliers": ("supplier_id product_id supplier_name contact_number lead_time_days", [
        (7, 1, "Acme Ltd", "442012345678", 5), (7, 2, "Acme Ltd", "442012345678", 6), (8, 1, "Bolt", "0123456789", 9)]),
    "silver_customer_orders": ("order_id", [10, 11, 12, 14]),
    "silver_order_details": ("order_detail_id warehouse_id unit_price", [(100, 1, 20.0), (101, None, None), (102, 2, 9.99), (103, 1, 4.0)]),
    "silver_shipments": ("shipment_id carrier", [(300, "DHX"), (302, None), (303, "DHX")]),
    "silver_order_returns": ("return_id return_reason", [(200, "DAMAGED"), (201, "DEFECTIVE"), (202, "DAMAGED")]),
    "silver_inventory": ("inventory_id product_id warehouse_id quantity_available", [(401, 1, 1, 20), (402, 2, 1, 0), (403, 1, 2, 180)]),
    "silver_stock_levels": ("stock_level_id safety_stock", [(500, 10), (501, None), (502, 5)]),
    "silver_stock_movements": ("movement_id movement_type", [
        (600, " receipt "), (601, "SALE"), (602, "out"), (604, "adjustment"), (605, "weird"), (606, "IN")]),
    "silver_purchase_orders": ("po_id status", [(700, "RECEIVED"), (701, "OPEN"), (703, "CANCELLED"), (704, "OPEN")]),
    "product_dim": ("product_key product_code category_name subcategory_name brand_name list_price product_status", [
        (1, "PRD_000001", "Furniture", "Other", "Red", 25.0, "ACTIVE"),
        (2, "PRD_000002", "Electronics", "Mobile Devices", "Nova", 0.0, "INACTIVE"),
        (3, "PRD_000003", "General", "Other", "Old", 5.0, "DISCONTINUED")]),
    "warehouse_dim": ("warehouse_key warehouse_code warehouse_name warehouse_type city state_province", [
        (1, "WH_000001", "Warehouse 1 - 1 Dock Rd", "LOCAL_STORAGE", "Leeds", "Kent"),
        (2, "WH_000002", "Warehouse 2 - 9 Hill St", "LOCAL_STORAGE", None, None)]),
    "supplier_dim": ("supplier_key supplier_id supplier_code contact_phone contact_email supplier_status", [
        (1, 7, "SUP_000007", "442012345678", None, "NEW_SUPPLIER"), (2, 8, "SUP_000008", "0123456789", None, "ACTIVE")]),
    "customer_dim": ("customer_key customer_code contact_email email_status customer_segment", [
        (1, "CUST_00000001", "ann@x.org", "VALID", "NEW_CUSTOMER"), (2, "CUST_00000002", "bob@x.org", "VALID", "INACTIVE_CUSTOMER")]),
    "inventory_movement_fact": ("inventory_movement_id inventory_movement_key product_key warehouse_key supplier_key quantity_moved", [
        (1, "401_20241205", 1, 1, 1, 20), (2, "402_20241205", 2, 1, 1, 0), (3, "403_20241206", 1, 2, 1, 180)]),
    "stock_movement_fact": ("movement_id product_key movement_type total_value", [
        (600, 1, "INBOUND", 200), (601, 1, "OUTBOUND", 60), (602, 1, "OUTBOUND", 80), (604, 1, "ADJUSTMENT", 0),
        (605, 2, "OTHER", 4.5), (606, None, "INBOUND", 6)]),
    "sales_fact": ("sales_id sales_key product_key customer_key warehouse_key total_sales_amount tax_amount net_sales_amount", [
        (1, "10_100", 1, 1, 1, 60, 6, 66), (2, "10_101", 2, 1, 1, 20, 2, 22), (3, "11_102", 1, 1, 2, 49.95, 5, 54.95),
        (4, "12_103", 3, 2, 1, 4, 0.4, 4.4)]),
    "returns_fact": ("return_id sales_key return_reason quantity_returned return_amount", [
        (200, "10_101", "DAMAGED", 2, 20), (201, "11_102", "DEFECTIVE", 5, 49.95)]),
    "purchase_order_fact": ("po_id supplier_key product_key order_date_key expected_date_key total_amount", [
        (700, 1, 1, 20240102, 20240110, 25), (701, 2, None, 20240201, None, 20), (703, 2, 1, 20240301, 20240305, 900),
        (704, 1, 1, 20240301, None, None)]),
    "daily_inventory_summary": ("summary_key opening_balance total_receipts total_issues total_adjustments closing_balance average_cost total_value", [
        ("20240601_1_1", 0, 100, 30, 0, 70, 2, 140), ("20241103_1_1", 70, 0, 80, 0, -10, 1, -10), ("20241104_1_1", -10, 0, 0, 5, -5, 0, 0),
        ("20241230_2_1", 0, 0, 0, 0, 0, 1.5, 0), ("20241230_9_1", 0, 2, 0, 0, 2, 3, 6)]),
    "monthly_sales_summary": ("summary_key total_quantity_sold total_sales_amount net_sales_amount number_of_transactions average_transaction_value", [
        ("202412_1_1_1", 3, 60, 66, 1, 66), ("202412_2_1_1", 2, 20, 22, 1, 22), ("202410_1_2_1", 5, 49.95, 54.95, 1, 54.95),
        ("202303_3_1_2", 1, 4, 4.4, 1, 4.4)]),
    "monthly_inventory_summary": ("inventory_month product_id warehouse_id total_quantity average_quantity record_count", [
        ("2024-11", 1, 1, 50, 50, 1), ("2024-12", 1, 1, 20, 20, 1), ("2024-12", 2, 1, 0, 0, 1), ("2024-12", 1, 2, 180, 180, 1),
        ("2024-12", 3, 1, -5, -5, 1)]),
    "daily_order_summary": ("order_date customer_id total_orders total_quantity distinct_products average_line_quantity", [
        ("2024-12-20", 1, 1, 5, 2, 2.5), ("2024-10-05", 1, 1, 5, 1, 5), ("2023-03-01", 2, 1, 1, 1, 1)]),
    "product_performance": ("product_id total_orders total_quantity_sold average_line_quantity current_stock total_returns performance_score", [
        (1, 2, 8, 4, 200, 3, 400), (2, 1, 2, 2, 0, 2, 200), (3, 0, 0, None, 0, 0, 0)]),
    "warehouse_utilization": ("warehouse_id total_inventory distinct_products monthly_shipments utilization_percentage utilization_status", [
        (1, 20, 2, 2, 2, "LOW"), (2, 180, 1, 0, 90, "NORMAL")]),
    "customer_behavior": ("customer_id total_orders total_quantity average_line_quantity first_order_date distinct_products total_returns customer_segment", [
        (1, 3, 10, 10 / 3, "2024-10-05", 2, 3, "LOW_VALUE"), (2, 1, 1, 1, "2023-03-01", 1, 0, "LOW_VALUE")]),
    "supplier_performance": ("supplier_id total_products total_stock average_stock products_out_of_stock supplier_rating", [
        (7, 2, 200, 200 / 3, 1, 4), (8, 1, 200, 100, 0, 5)]),
    "inventory_turnover": ("product_id warehouse_id cost_of_goods_sold average_inventory_value turnover_ratio days_in_inventory", [
        (1, 1, 140, 130 / 3, 3.23, 365 / 3.23), (2, 1, 0, 0, 0, None), (9, 1, 0, 6, 0, None)]),
    "classify_movers": ("product_id mover_class cross_dock_candidate fast_to_slow_ratio", [(p, "SLOW", False, 0) for p in (1, 2, 9)]),
    "category_turnover": ("category_name units_sold units_on_hand turnover", [
        ("Furniture", 8, 200, 0.04), ("Electronics", 2, 0, None), ("General", 1, 0, None)]),
    "stock_overview": ("warehouse_id current_stock reorder_point safety_stock max_stock stock_value", [
        (1, 20, 30, 10, 150, 500), (2, 180, 20, 5, 100, 4500)]),
    "low_stock": ("product_id warehouse_id quantity_available reorder_threshold shortfall supplier_id lead_time_days", [(1, 1, 20, 30, 10, 7, 5)]),
    "overstock": ("product_id warehouse_id quantity_available max_stock excess", [(1, 2, 180, 100, 80)]),
    "capacity_alerts": ("warehouse_id used utilization_percentage free_space reserve_breached alert", [
        (1, 20, 2, 980, False, "REDISTRIBUTE"), (2, 180, 90, 20, False, "OVER_CAPACITY_THRESHOLD")]),
    "demand_over_stock": ("product_id recent_demand current_stock", [(2, 2, 0)]),
    "stockout_events": ("snapshot_date stockout_count products_affected", [("2024-12-05", 1, 1)]),
    "inventory_aging": ("product_id warehouse_id last_receipt_date days_in_stock aging_category stock_value carrying_cost", [
        (1, 1, "2024-06-01", 213, "180+", 40, 5.84), (2, 1, None, None, "NO_RECEIPT", None, None), (1, 2, None, None, "NO_RECEIPT", None, None)]),
    "stock_status": ("warehouse_id pairs below_count optimal_count overstocked_count pct_below pct_overstocked", [
        (1, 2, 1, 1, 0, 50, 0), (2, 1, 0, 0, 1, 0, 100)]),
    "obsolete_products": ("product_id last_sale_date", [(3, "2023-03-01")]),
    "inventory_valuation": ("date_key product_id weighted_cost inventory_value", [
        (20240601, 1, 2, 140), (20241103, 1, 1, -10), (20241104, 1, 0, 0), (20241230, 2, 1.5, 0), (20241230, 9, 3, 6)]),
    "daily_flows": ("flow_date product_id warehouse_id receipts issues adjustments net_movement", [
        ("2024-12-05", 1, 1, 20, 0, 0, 20), ("2024-12-06", 1, 2, 180, 0, 0, 180), ("2024-12-20", 1, 1, 0, 3, 0, -3),
        ("2024-12-20", 2, 1, 0, 2, 0, -2), ("2024-10-05", 1, 2, 0, 5, 0, -5), ("2023-03-01", 3, 1, 0, 1, 0, -1),
        ("2024-11-04", 1, 1, 0, 0, 1, 1)]),
    "drill_down": ("level category_name product_id total_stock pair_count", [
        (2, "Furniture", 1, 200, 2), (2, "Electronics", 2, 0, 1), (1, "Furniture", None, 200, 2), (1, "Electronics", None, 0, 1),
        (0, None, None, 200, 3)]),
    "negative_stock": ("product_id warehouse_id net_movement", [(1, 1, -5)]),
    "snapshot_movements": ("inventory_id movement_type quantity", [(401, "ISSUE", 30)]),
    "revenue_by_region": ("sales_month region revenue customers", [("2024-12-01", "NORTH", 88, 1), ("2024-10-01", "NORTH", 54.95, 1)]),
    "order_cadence": ("customer_id order_count mean_days_between_orders lifetime_value", [(1, 3, 38, 142.95), (2, 1, None, 4.4)]),
    "supplier_concentration": ("supplier_id procurement_value share concentrated", [(7, 25, 25 / 45, True), (8, 20, 20 / 45, True)]),
    "stock_movement_report": ("product_id warehouse_id receipts issues adjustments transfers net_movement movement_count", [
        (1, 1, 0, 80, 5, 0, -75, 2), (2, 1, 0, 0, 0, 0, 0, 1), (9, 1, 2, 0, 0, 0, 2, 1)]),
    "abc_by_value": ("product_key annual_usage_value cumulative_percentage abc_class", [
        (1, 120.95, 120.95 / 142.95, "B"), (2, 22, 1, "C")]),
}


ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "date": pa.date32(), "timestamp": pa.timestamp("us", "UTC"),
               "decimal(10,2)": pa.decimal128(10, 2)}


def _typed(value, kind: str):
    if value is None:
        return None
    if kind.startswith("decimal"):
        return Decimal(value)
    if kind == "date":
        return dt.date.fromisoformat(value)
    if kind == "timestamp":
        return dt.datetime.fromisoformat(value).replace(hour=10, tzinfo=dt.timezone.utc)
    return value


@pytest.fixture(scope="module")
def business(spark, tmp_path_factory) -> Pipeline:
    """The layers of the business, each table stored once and shared by all queries of this module."""
    folder = str(tmp_path_factory.mktemp("business"))
    for table, schema in RAW_SCHEMAS.items():
        kinds = [f.dataType.simpleString() for f in schema.fields]
        columns = zip(*[map(_typed, (*row, None, "made up"), kinds) for row in LANDED[table]], strict=True)
        arrow = [pa.array(c, ARROW_TYPES.get(k) or pa.type_for_alias(k)) for c, k in zip(columns, kinds, strict=True)]
        pq.write_table(pa.table(arrow, names=schema.fieldNames()), f"{folder}/{table}.parquet")

    def store(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{folder}/stored/{name}")
        return read_table(spark, f"{folder}/stored/{name}")

    return Pipeline(spark, folder, silver_hook=lambda entity, result: store(f"si_{entity}", result.valid), gold_hook=store)


def _plain(row) -> tuple:
    return tuple(v.isoformat() if isinstance(v, dt.date) else float(v) if isinstance(v, (int, Decimal)) and not isinstance(v, bool)
                 else v for v in row)


@pytest.mark.parametrize("name", EXPECTED)
def test_result_worked_out_by_hand(spark, business, monkeypatch, name):
    monkeypatch.setattr(queries, "_p", lambda *_: business)
    columns, rows = EXPECTED[name]
    found = getattr(queries, name)(spark, business.source_dir).select(*columns.split()).collect()
    assert canon(map(_plain, found)) == canon(_plain(r if isinstance(r, tuple) else (r,)) for r in rows)
