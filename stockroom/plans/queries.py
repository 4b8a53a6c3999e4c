"""Ready-to-run queries: each takes (spark, source_dir) and returns a lazy DataFrame.

``source_dir`` is the folder holding the landed raw tables as
``<table>.parquet``. Every query builds its own :class:`Pipeline`, so it reads
only the raw tables and columns its plan needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockroom.functions.columns import mask_email, mask_name
from stockroom.operators import dimensions as D
from stockroom.operators import quality as QA
from stockroom.operators import reports as RP
from stockroom.operators.silver import PARENTS, row_violations, stored_keys
from stockroom.plans.pipeline import Pipeline
from stockroom.schemas import LOAD_ORDER
from stockroom.sources.raw import read_landed


def _p(spark: SparkSession, source_dir: str) -> Pipeline:
    return Pipeline(spark, source_dir)


def _errors_only(spark: SparkSession, source_dir: str) -> Pipeline:
    """A pipeline for reports that read no Silver rows but only what the rules rejected."""
    return Pipeline(spark, source_dir, silver_hook=stored_keys)


# Silver ---------------------------------------------------------------------------------------------------------


def silver_entity(entity: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return _p(spark, source_dir).silver[entity]

    run.__name__ = f"silver_{entity}"
    run.__doc__ = f"Validated, de-duplicated and standardized {entity} rows for Silver."
    return run


silver_products = silver_entity("products")
silver_warehouses = silver_entity("warehouses")
silver_customers = silver_entity("customers")
silver_suppliers = silver_entity("suppliers")
silver_customer_orders = silver_entity("customer_orders")
silver_order_details = silver_entity("order_details")
silver_shipments = silver_entity("shipments")
silver_order_returns = silver_entity("order_returns")
silver_inventory = silver_entity("inventory")
silver_stock_levels = silver_entity("stock_levels")
silver_stock_movements = silver_entity("stock_movements")
silver_purchase_orders = silver_entity("purchase_orders")


def error_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Silver rule violation of all twelve entities."""
    return _errors_only(spark, source_dir).silver.errors()


# Gold -----------------------------------------------------------------------------------------------------------


def gold_table(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return _p(spark, source_dir).gold(name)

    run.__name__ = name
    run.__doc__ = f"The Gold {name} table built from Silver."
    return run


product_dim = gold_table("product_dim")
warehouse_dim = gold_table("warehouse_dim")
supplier_dim = gold_table("supplier_dim")
customer_dim = gold_table("customer_dim")
date_dim = gold_table("date_dim")
inventory_movement_fact = gold_table("inventory_movement_fact")
sales_fact = gold_table("sales_fact")
returns_fact = gold_table("returns_fact")
purchase_order_fact = gold_table("purchase_order_fact")
daily_inventory_summary = gold_table("daily_inventory_summary")
monthly_sales_summary = gold_table("monthly_sales_summary")
monthly_inventory_summary = gold_table("monthly_inventory_summary")
daily_order_summary = gold_table("daily_order_summary")
product_performance = gold_table("product_performance")
warehouse_utilization = gold_table("warehouse_utilization")
customer_behavior = gold_table("customer_behavior")
supplier_performance = gold_table("supplier_performance")


def error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors per day, table, type and severity."""
    return _errors_only(spark, source_dir)["error_summary"]


def stock_movement_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).movement_fact()


def monthly_sales_discounted(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.summaries import monthly_sales_discounted as run

    s = _p(spark, source_dir).silver
    return run(s["order_details"], s["customer_orders"], s["products"])


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return D.type2_history(p.raw["products"], "product_id", ["product_name", "category", "list_price"])


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return D.type2_history(p.raw["customers"], "customer_id", ["customer_name", "email", "region"])


def history_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of the product history (a correct history yields no rows)."""
    return D.history_problems(product_history(spark, source_dir), "product_id")


# Reports --------------------------------------------------------------------------------------------------------


def reconcile_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.reconcile_sales(p.sales(), p["monthly_sales_summary"])


def pair_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _p(spark, source_dir).silver
    return RP.pair_consistency(s["inventory"], s["stock_levels"])


def supplier_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.supplier_concentration(_p(spark, source_dir).silver["purchase_orders"])


def stock_movement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.stock_movement_report(_p(spark, source_dir).movement_fact())


def safety_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    s = p.silver
    return RP.safety_stock(s["stock_levels"], s["order_details"], s["customer_orders"], s["purchase_orders"], p.as_of)


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.revenue_by_region(p.sales(), p["customer_dim"], p.silver["customers"])


def order_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.order_cadence(p.silver["customer_orders"], p.sales(), p["customer_dim"])


def reorder_points(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.reorder_points(p["daily_inventory_summary"], p.silver["suppliers"])


def abc_by_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.abc_by_rank(_p(spark, source_dir)["monthly_sales_summary"])


def abc_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.abc_by_value(p.sales(), p.as_of)


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.inventory_turnover(p.movement_fact(), p["daily_inventory_summary"], p.as_of)


def classify_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.classify_movers(inventory_turnover(spark, source_dir))


def category_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.category_turnover(p.sales(), p["product_dim"], p.silver["inventory"])


def stock_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _p(spark, source_dir).silver
    return RP.stock_overview(s["inventory"], s["stock_levels"], s["products"])


def low_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _p(spark, source_dir).silver
    return RP.low_stock(s["inventory"], s["stock_levels"], s["suppliers"])


def overstock(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _p(spark, source_dir).silver
    return RP.overstock(s["inventory"], s["stock_levels"])


def capacity_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _p(spark, source_dir).silver
    return RP.capacity_alerts(s["warehouses"], s["inventory"])


def demand_over_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    s = p.silver
    return RP.demand_over_stock(s["order_details"], s["customer_orders"], s["inventory"], p.as_of)


def stockout_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.stockout_events(_p(spark, source_dir).raw["inventory"])


def inventory_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.inventory_aging(p.silver["inventory"], p.movement_fact(), p.as_of)


def days_of_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    s = p.silver
    return RP.days_of_inventory(s["inventory"], s["order_details"], s["customer_orders"], p.as_of)


def stock_status(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _p(spark, source_dir).silver
    return RP.stock_status(s["inventory"], s["stock_levels"])


def obsolete_products(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    s = p.silver
    return RP.obsolete_products(s["products"], s["order_details"], s["customer_orders"], p.as_of)


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.supplier_scorecard(_p(spark, source_dir).silver["purchase_orders"])


def inventory_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.inventory_valuation(p.movement_fact(), p["daily_inventory_summary"])


def daily_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    s = p.silver
    return RP.daily_flows(s["inventory"], s["order_details"], s["customer_orders"], p.raw["stock_movements"])


def drill_down(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return RP.drill_down(p.silver["inventory"], p["product_dim"])


def negative_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.negative_stock(_p(spark, source_dir).movement_fact())


def snapshot_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.snapshot_movements(_p(spark, source_dir).raw["inventory"])



def sales_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost and gross profit of every sales line."""
    from stockroom.operators.facts import sales_profit as run

    p = _p(spark, source_dir)
    return run(p.sales(), p.silver["stock_movements"], p["product_dim"])


def stock_redistribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers between warehouses that cover shortages from overstock."""
    from stockroom.operators.replenishment import stock_redistribution as run

    s = _p(spark, source_dir).silver
    return run(RP.overstock(s["inventory"], s["stock_levels"]),
               RP.low_stock(s["inventory"], s["stock_levels"], s["suppliers"]))


def stockout_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that a lead time's demand exceeds the stock on hand, per product and warehouse."""
    from stockroom.operators.replenishment import stockout_risk as run

    p = _p(spark, source_dir)
    s = p.silver
    safety = RP.safety_stock(s["stock_levels"], s["order_details"], s["customer_orders"], s["purchase_orders"], p.as_of)
    return run(safety, s["inventory"], s["order_details"], s["customer_orders"], p.as_of)


def fifo_stock_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The receipts that the stock on hand still consists of, first in, first out."""
    from stockroom.operators.replenishment import fifo_stock_layers as run

    p = _p(spark, source_dir)
    return run(p.silver["stock_movements"], p.as_of)


def order_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock allocated to the lines of unshipped orders, oldest order first."""
    from stockroom.operators.replenishment import order_allocation as run

    p = _p(spark, source_dir)
    s = p.silver
    return run(s["customer_orders"], s["order_details"], p.raw["shipments"], s["inventory"])


def replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to order now for stock below its seasonally adjusted minimum."""
    from stockroom.operators.replenishment import replenishment_plan as run

    p = _p(spark, source_dir)
    s = p.silver
    return run(s["inventory"], s["stock_levels"], s["suppliers"], s["purchase_orders"], _lines(p), p.as_of)


def inventory_snapshot_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock on hand per product and warehouse at two dates."""
    from stockroom.operators.stock_counts import inventory_snapshot_compare as run

    return run(_p(spark, source_dir).raw["inventory"])


def stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes between stock counts that no recorded movement explains."""
    from stockroom.operators.stock_counts import stock_reconciliation as run

    raw = _p(spark, source_dir).raw
    return run(raw["inventory"], raw["stock_movements"])


def space_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse space used by each product category."""
    from stockroom.operators.stock_counts import space_by_category as run

    raw = _p(spark, source_dir).raw
    return run(raw["warehouses"], raw["inventory"], raw["products"])


def supplier_lead_time_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delays and lead times per supplier, and their trend."""
    return RP.supplier_lead_time_drift(_p(spark, source_dir).silver["purchase_orders"])


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-wide inventory figures with alerts."""
    from stockroom.operators.forecasting import forecast_accuracy as accuracy

    p = _p(spark, source_dir)
    s = p.silver
    return RP.kpi_summary(
        RP.days_of_inventory(s["inventory"], s["order_details"], s["customer_orders"], p.as_of),
        RP.stock_status(s["inventory"], s["stock_levels"]), s["purchase_orders"],
        RP.inventory_turnover(p.movement_fact(), p["daily_inventory_summary"], p.as_of), p["warehouse_utilization"],
        accuracy(_lines(p), s["products"]))


def gold_error_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows that lack a dimension key or were left out, as appended to the Gold error log."""
    from stockroom.plans import jobs

    return jobs.log_gold_errors(spark, _p(spark, source_dir), _ws(spark, "gold"))


# Data quality ---------------------------------------------------------------------------------------------------


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = _p(spark, source_dir).raw
    return {t: raw[t] for t in LOAD_ORDER}


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.null_profile(_raw_tables(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.duplicate_keys(_raw_tables(spark, source_dir))


def shipments_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _p(spark, source_dir).raw
    return QA.shipments_before_order(raw["shipments"], raw["customer_orders"])


def invalid_domain_values(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _p(spark, source_dir).raw
    return QA.invalid_domain_values(raw["products"], raw["order_returns"])


def completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.completeness(_p(spark, source_dir).raw["order_details"])


def rule_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.rule_score(_p(spark, source_dir).raw["stock_movements"])


def table_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    files = {t: read_landed(spark, source_dir, t).columns for t in LOAD_ORDER}
    return QA.table_issues(_raw_tables(spark, source_dir), files)


def freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return QA.freshness({t: p.raw[t] for t in LOAD_ORDER}, p.ctx.run_ts)


def table_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    flagged = {
        t: row_violations(t, p.raw[t], {par: p.silver[par] for _, par in PARENTS.get(t, [])}, p.as_of)
        for t in LOAD_ORDER
    }
    return QA.table_scores(flagged)


def quality_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    raw = {t: p.raw[t] for t in LOAD_ORDER}
    flagged = {t: row_violations(t, raw[t], None, p.as_of, p.silver["customer_orders"]) for t in LOAD_ORDER}
    return QA.quality_rates(raw, flagged)


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    facts = {"stock_movement_fact": p.movement_fact(), "purchase_order_fact": p["purchase_order_fact"],
             "sales_fact": p.sales()}
    dims = {d: p[d] for d in ["product_dim", "warehouse_dim", "supplier_dim", "customer_dim"]}
    return QA.orphan_counts(facts, dims)


def balance_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.balance_exceptions(_p(spark, source_dir)["daily_inventory_summary"])


def fact_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.fact_quality(_p(spark, source_dir).movement_fact())


def malformed_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.malformed_names(_p(spark, source_dir).silver["products"])


def name_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.name_forms(_p(spark, source_dir).silver["products"])


def mask_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _p(spark, source_dir).silver["customers"]
    return c.select("customer_id", mask_name("customer_name").alias("masked_name"),
                    mask_email("email").alias("masked_email"), "region")


# Costs, counts, distributions and forecasts -------------------------------------------------------------------


def cost_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.costs import cost_analysis as run

    p = _p(spark, source_dir)
    s = p.silver
    return run(p["daily_inventory_summary"], s["purchase_orders"], s["order_details"], s["customer_orders"],
               s["products"])


def cycle_count_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.costs import cycle_count_accuracy as run

    p = _p(spark, source_dir)
    return run(p.raw["inventory"], p.silver["products"])


def _lines(p: Pipeline) -> DataFrame:
    from stockroom.operators.forecasting import sold_lines

    return sold_lines(p.silver["order_details"], p.silver["customer_orders"])


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.statistics import approx_distinct_buyers as run

    return run(_lines(_p(spark, source_dir)))


def approx_quantity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.statistics import approx_quantity_quantiles as run

    return run(_p(spark, source_dir).silver["order_details"])


def outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.statistics import outliers as run

    return run(_p(spark, source_dir).silver["order_details"])


def sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.forecasting import sales_trend as run

    return run(_lines(_p(spark, source_dir)))


def seasonal_index(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.forecasting import seasonal_index as run

    p = _p(spark, source_dir)
    return run(_lines(p), p.as_of)


def forecast_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.forecasting import forecast_demand as run

    p = _p(spark, source_dir)
    return run(_lines(p), p.silver["products"], p.as_of)


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.forecasting import forecast_accuracy as run

    p = _p(spark, source_dir)
    return run(_lines(p), p.silver["products"])


def forecast_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.forecasting import forecast_summary as run

    p = _p(spark, source_dir)
    return run(_lines(p), p.silver["products"], p.silver["customers"], p.as_of)


# Load audits and error logs -----------------------------------------------------------------------------------

# Tables whose landing batches the run and error reports sum up.
REPORTED_TABLES = ["products", "order_details"]


def _flagged(p: Pipeline, tables: Sequence[str]) -> dict[str, DataFrame]:
    return {t: row_violations(t, p.raw[t], {par: p.silver[par] for _, par in PARENTS.get(t, [])}, p.as_of)
            for t in tables}


def load_audit(spark: SparkSession, source_dir: str, tables: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """One audit row per landing batch of each table."""
    from stockroom.operators.audit import batch_audit

    return batch_audit(_flagged(_p(spark, source_dir), tables))


def error_events(spark: SparkSession, source_dir: str, tables: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Error-log rows of each table, with their resolution."""
    from stockroom.operators.audit import error_events as run

    return run(_flagged(_p(spark, source_dir), tables))


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.audit import run_summary as run

    return run(load_audit(spark, source_dir, REPORTED_TABLES), _p(spark, source_dir).as_of)


def process_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.audit import process_durations as run

    return run(load_audit(spark, source_dir, REPORTED_TABLES), _p(spark, source_dir).as_of)


def run_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.audit import run_alerts as run

    return run(load_audit(spark, source_dir, REPORTED_TABLES))


def error_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure class of every failed run in the run history of the load jobs."""
    from stockroom.operators.audit import failed_runs

    return failed_runs(spark.read.parquet(f"{source_dir}/job_runs.parquet"))


def job_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outages of each load job and how soon it recovered."""
    from stockroom.operators.audit import job_outages as run

    return run(spark.read.parquet(f"{source_dir}/job_runs.parquet"))


def error_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.audit import error_trend as run

    return run(error_events(spark, source_dir, REPORTED_TABLES), _p(spark, source_dir).as_of)


def resolution_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.operators.audit import resolution_stats as run

    return run(error_events(spark, source_dir, REPORTED_TABLES), _p(spark, source_dir).as_of)


# Quality checks over raw tables -------------------------------------------------------------------------------


def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _p(spark, source_dir).raw
    return QA.quality_checks(raw["order_details"], raw["customer_orders"])


def row_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _p(spark, source_dir).raw
    return QA.row_scores(raw["order_details"], raw["customer_orders"], raw["products"])


def quality_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _errors_only(spark, source_dir)
    return QA.quality_dashboard(p.silver.errors(), QA.raw_row_counts({t: p.raw[t] for t in LOAD_ORDER}))


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns in which landed tables differ from their declaration; such batches go to quarantine."""
    from stockroom.plans import jobs

    return jobs.schema_check(spark, source_dir, _ws(spark, "landing"))


def encrypt_customer_contacts(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Customer contacts encrypted with ``key``, or with the hex key in ``spark.stockroom.contactKey``.

    Without either it raises an error: nobody could read the result again.
    """
    from stockroom.operators.privacy import CONTACT_COLUMNS, encrypt_columns

    if key is None:
        configured = spark.conf.get("spark.stockroom.contactKey", None)
        if not configured:
            raise ValueError("set spark.stockroom.contactKey to a key of 16, 24 or 32 bytes in hexadecimal")
        key = bytes.fromhex(configured)
    return encrypt_columns(_p(spark, source_dir).silver["customers"], CONTACT_COLUMNS, key, keep=["customer_id"])


# Jobs that write tables ---------------------------------------------------------------------------------------
# Each writes into a fresh folder of the session's workspace and returns what it wrote.


def _ws(spark: SparkSession, name: str) -> str:
    from stockroom.session import workspace

    return workspace(spark, name)


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    import uuid

    from stockroom.plans import jobs

    return jobs.bronze_ingest(spark, source_dir, _ws(spark, "bronze"), run_id=uuid.uuid4().hex)


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.plans import jobs

    return jobs.silver_refresh(spark, source_dir, _ws(spark, "silver"))


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.plans import jobs

    return jobs.gold_refresh(spark, source_dir, _ws(spark, "gold"))


def erasure_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every erasure request as it comes in."""
    from stockroom.plans import jobs

    requests = spark.read.parquet(f"{source_dir}/erasure_requests.parquet")
    return jobs.erasure_intake(spark, requests, _p(spark, source_dir).raw["customers"], _ws(spark, "requests"))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of one run through Bronze, Silver and Gold."""
    from stockroom.plans import jobs

    return jobs.full_refresh(spark, source_dir, _ws(spark, "layers"))


def archive_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.plans import jobs

    p = _p(spark, source_dir)
    return jobs.archive_orders(spark, p.raw["customer_orders"], _ws(spark, "archive"), p.as_of)


def apply_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.plans import jobs
    from stockroom.sources.tables import RETENTION

    p = _p(spark, source_dir)
    return jobs.apply_retention(spark, {t: p.raw[t] for t in RETENTION}, _ws(spark, "retention"), p.as_of)


# Order lines and movements come out of compaction and clustering unchanged (DuckDB statements, for tests).
COMPACTED_ORDER_LINES_SQL = "SELECT * FROM order_details"
CLUSTERED_MOVEMENTS_SQL = "SELECT * FROM stock_movements"


def compact_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.plans import jobs

    return jobs.compact_table(spark, _p(spark, source_dir).raw["order_details"],
                              _ws(spark, "compact") + "/order_details")


# Columns the movement table is clustered on, and those given bloom filters for point lookups.
MOVEMENT_CLUSTER_COLUMNS = ["product_id", "warehouse_id", "movement_timestamp"]
MOVEMENT_BLOOM_COLUMNS = ["product_id"]


def cluster_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.plans import jobs

    return jobs.cluster_table(spark, _p(spark, source_dir).raw["stock_movements"],
                              _ws(spark, "cluster") + "/stock_movements", MOVEMENT_CLUSTER_COLUMNS,
                              MOVEMENT_BLOOM_COLUMNS)


def table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.plans import jobs

    return jobs.table_stats(spark, source_dir)
