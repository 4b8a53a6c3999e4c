"""One run's layers, built lazily: raw tables, Silver entities and Gold tables.

``Pipeline`` is the wiring shared by the query functions and the refresh jobs.
Every Gold table is a lazy plan built once per pipeline object from the Silver
frames; nothing is collected. A job that writes tables passes a
``materialize`` hook so that each table is written and read back before the
tables that depend on it are planned, which keeps lineages short.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockroom.context import DEFAULT_AS_OF, RunContext
from stockroom.operators import dimensions as D
from stockroom.operators import facts as FX
from stockroom.operators import summaries as S
from stockroom.operators.silver import SilverLayer, SilverResult, StoredSilver
from stockroom.sources.raw import RawTables

# Gold tables in build order: dimensions, then facts, then summaries.
GOLD_ORDER = [
    "product_dim", "warehouse_dim", "supplier_dim", "customer_dim", "date_dim",
    "inventory_movement_fact", "sales_fact", "daily_inventory_summary", "monthly_sales_summary",
    "monthly_inventory_summary", "daily_order_summary", "product_performance", "warehouse_utilization",
    "customer_behavior", "supplier_performance", "error_summary",
]


class Pipeline:
    """Raw → Silver → Gold for one source folder and business date."""

    def __init__(self, spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                 silver_hook: Callable[[str, SilverResult], DataFrame] | None = None,
                 gold_hook: Callable[[str, DataFrame], DataFrame] | None = None,
                 raw_overrides: dict[str, DataFrame] | None = None, silver: StoredSilver | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.ctx = ctx or RunContext()
        self.raw = RawTables(spark, source_dir, raw_overrides)
        self.silver = silver or SilverLayer(self.raw, self.ctx.as_of, materialize=silver_hook)
        self.gold_hook = gold_hook
        self._gold: dict[str, DataFrame] = {}
        self._sales_lines: DataFrame | None = None
        self._movement_errors: DataFrame | None = None

    @property
    def as_of(self) -> dt.date:
        return self.ctx.as_of

    def gold(self, name: str) -> DataFrame:
        if name not in self._gold:
            df = self._build_gold(name)
            if self.gold_hook is not None:
                df = self.gold_hook(name, df)
            self._gold[name] = df
        return self._gold[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.gold(name)

    def movement_fact(self) -> DataFrame:
        """Valued stock movements keyed to the dimensions (the input of the daily stock balances)."""
        if "stock_movement_fact" not in self._gold:
            self._gold["stock_movement_fact"] = FX.stock_movement_fact(
                self.silver["stock_movements"], self.gold("product_dim"), self.gold("warehouse_dim"))
        return self._gold["stock_movement_fact"]

    def sales(self) -> DataFrame:
        """Sales lines to add up: the stored fact where tables are written, else the lines before numbering."""
        if self.gold_hook is not None:
            return self.gold("sales_fact")
        if self._sales_lines is None:
            self._sales_lines = self._build_sales_lines()
        return self._sales_lines

    def _build_sales_lines(self) -> DataFrame:
        s = self.silver
        return FX.sales_lines(s["order_details"], s["customer_orders"], self.gold("product_dim"),
                              self.gold("customer_dim"), self.gold("warehouse_dim"))

    def fact_errors(self) -> DataFrame:
        """One error row for each Silver row that the stock and sales facts leave out."""
        self.gold("inventory_movement_fact")
        return self._movement_errors.unionByName(FX.dropped_sales_lines(self.silver["order_details"], self.sales()))

    def _build_gold(self, name: str) -> DataFrame:
        s = self.silver
        g = self.gold
        a = self.as_of
        if name == "product_dim":
            return D.product_dim(s["products"], a)
        if name == "warehouse_dim":
            return D.warehouse_dim(s["warehouses"])
        if name == "supplier_dim":
            return D.supplier_dim(s["suppliers"], a)
        if name == "customer_dim":
            return D.customer_dim(s["customers"], a)
        if name == "date_dim":
            return D.date_dim(s["customer_orders"], "order_date")
        if name == "inventory_movement_fact":
            made = FX.inventory_movement_fact(s["inventory"], g("product_dim"), g("warehouse_dim"),
                                              s["suppliers"], g("supplier_dim"))
            self._movement_errors = made.errors
            return made.rows
        if name == "sales_fact":
            return FX.sales_fact(self._build_sales_lines())
        if name == "returns_fact":
            return FX.returns_fact(s["order_returns"], self.sales())
        if name == "purchase_order_fact":
            return FX.purchase_order_fact(s["purchase_orders"], g("supplier_dim"), g("product_dim"),
                                          g("warehouse_dim"))
        if name == "daily_inventory_summary":
            return S.daily_inventory_summary(self.movement_fact())
        if name == "monthly_sales_summary":
            return S.monthly_sales_summary(self.sales())
        if name == "monthly_inventory_summary":
            return S.monthly_inventory_summary(self.raw["inventory"], a)
        if name == "daily_order_summary":
            return S.daily_order_summary(s["customer_orders"], s["order_details"], a)
        if name == "product_performance":
            return S.product_performance(s["products"], s["order_details"], s["customer_orders"], s["inventory"],
                                         s["order_returns"], a)
        if name == "warehouse_utilization":
            return S.warehouse_utilization(s["warehouses"], s["inventory"], s["shipments"], s["order_details"], a)
        if name == "customer_behavior":
            return S.customer_behavior(s["customers"], s["customer_orders"], s["order_details"], s["order_returns"])
        if name == "supplier_performance":
            return S.supplier_performance(s["suppliers"], s["inventory"])
        if name == "error_summary":
            return S.error_summary(s.errors(), self.ctx.run_ts)
        raise KeyError(name)
