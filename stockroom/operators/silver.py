"""Bronze to Silver: validate, de-duplicate and standardize the twelve entities.

``build_silver`` takes an entity's raw frame and the Silver frames of its
parents and returns a :class:`SilverResult` holding the valid rows and the
error-log rows. Rules run in order in one pass (``rules.apply_rules``); foreign
keys are checked against the parents' Silver output, so a rejected parent
rejects its children. ``SilverLayer`` wires the entities together lazily.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF
from stockroom.functions.columns import digits_only, strip, title_case, utc_date
from stockroom.operators import rules as R
from stockroom.schemas import LOAD_ORDER, SILVER_KEYS
from stockroom.session import stored


@dataclass
class SilverResult:
    """The valid rows of an entity, and the errors of its other rows, which are planned only when asked for."""

    valid: DataFrame
    plan_errors: Callable[[], DataFrame]

    @cached_property
    def errors(self) -> DataFrame:
        return self.plan_errors()


def _dates(df: DataFrame) -> DataFrame:
    """Replace the landing timestamps by their UTC dates."""
    return df.withColumn("load_date", utc_date("load_timestamp")).withColumn("update_date", utc_date("update_timestamp"))


def _key_rules(c: str) -> list[R.Rule]:
    return [R.not_null(c), R.positive(c)]


def _text_rules(c: str, n: int = 255) -> list[R.Rule]:
    return [R.not_null(c, blank_is_null=True), R.max_length(c, n)]


# Foreign keys checked against Silver parents: (column, parent entity).
PARENTS: dict[str, list[tuple[str, str]]] = {
    "suppliers": [("product_id", "products")],
    "customer_orders": [("customer_id", "customers")],
    "order_details": [("order_id", "customer_orders"), ("product_id", "products")],
    "shipments": [("order_id", "customer_orders")],
    "order_returns": [("order_id", "customer_orders")],
    "inventory": [("product_id", "products"), ("warehouse_id", "warehouses")],
    "stock_levels": [("warehouse_id", "warehouses"), ("product_id", "products")],
}

# Uniqueness steps: (key columns, extra tie-breakers taken highest first).
DEDUPE: dict[str, list[tuple[list[str], list[str]]]] = {
    "suppliers": [(["supplier_id", "product_id"], [])],
    "inventory": [(["inventory_id"], ["inventory_id"]), (["product_id", "warehouse_id"], ["inventory_id"])],
    "stock_levels": [(["stock_level_id"], ["stock_level_id"]), (["product_id", "warehouse_id"], ["stock_level_id"])],
}

_TAIL = ["load_date", "update_date", "source_system"]


def entity_rules(entity: str, as_of: dt.date = DEFAULT_AS_OF, include_fk: bool = True) -> list[R.Rule]:
    """The ordered row-level rules of an entity (the uniqueness step is separate)."""
    fk = R.foreign_key
    k = _key_rules
    rules = {
        "products": k("product_id") + _text_rules("product_name") + [R.not_null("category", blank_is_null=True)],
        "warehouses": k("warehouse_id") + [R.not_null("location", blank_is_null=True), R.not_null("capacity"),
                                            R.positive("capacity"), R.in_range("capacity", hi=1_000_000)],
        "customers": k("customer_id") + _text_rules("customer_name") + [R.not_null("email"),
                                                                          R.email_format("email")],
        "suppliers": k("supplier_id") + _text_rules("supplier_name") + [
            R.not_null("contact_number"), R.phone_format("contact_number"), fk("product_id", "_has_product_id")],
        "customer_orders": k("order_id") + [
            R.not_null("customer_id"), fk("customer_id", "_has_customer_id"), R.not_null("order_date"),
            R.in_range("order_date", as_of - dt.timedelta(days=2555), as_of)],
        "order_details": k("order_detail_id") + [
            fk("order_id", "_has_order_id"), fk("product_id", "_has_product_id"), R.not_null("quantity_ordered"),
            R.positive("quantity_ordered")],
        "shipments": k("shipment_id") + [fk("order_id", "_has_order_id"), R.not_null("shipment_date")]
        + ([R.date_order("shipment_date", "order_date", allow_null=False)] if include_fk else []),
        "order_returns": k("return_id") + [fk("order_id", "_has_order_id"),
                                           R.not_null("return_reason", blank_is_null=True)],
        "inventory": k("inventory_id") + [
            fk("product_id", "_has_product_id"), fk("warehouse_id", "_has_warehouse_id"),
            R.not_null("quantity_available"), R.non_negative("quantity_available")],
        "stock_levels": k("stock_level_id") + [
            fk("warehouse_id", "_has_warehouse_id"), fk("product_id", "_has_product_id"),
            R.not_null("reorder_threshold"), R.in_range("reorder_threshold", 0, 10_000)],
        "stock_movements": k("movement_id") + [
            R.not_null("product_id"), R.not_null("warehouse_id"), R.not_null("movement_timestamp"),
            R.not_null("quantity"), R.positive("quantity"), R.non_negative("unit_cost", allow_null=True)],
        "purchase_orders": k("po_id") + [
            R.not_null("supplier_id"), R.not_null("product_id"), R.not_null("warehouse_id"),
            R.not_null("order_date"), R.not_null("quantity_ordered"), R.positive("quantity_ordered"),
            R.date_order("expected_date", "order_date", allow_null=True)],
    }[entity]
    if not include_fk:
        rules = [r for r in rules if r.kind != "foreign_key"]
    return rules + [R.update_not_before_load()]


def standardized(entity: str, survivors: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The surviving raw rows in their Silver columns, followed by the columns named in ``carry``."""
    d, tail = _dates(survivors), [*_TAIL, *carry]
    if entity == "products":
        return d.select("product_id", title_case("product_name").alias("product_name"),
                        F.upper(strip("category")).alias("category"), "list_price", *tail)
    if entity == "warehouses":
        return d.select("warehouse_id", title_case("location").alias("location"), "capacity", *tail)
    if entity == "customers":
        return d.select("customer_id", "customer_name", "email", "contact_number", "region", *tail)
    if entity == "suppliers":
        return d.select("supplier_id", "product_id", title_case("supplier_name").alias("supplier_name"),
                        digits_only("contact_number").alias("contact_number"), "lead_time_days", *tail)
    if entity == "customer_orders":
        return d.select("order_id", "customer_id", "order_date", *tail)
    if entity == "order_details":
        return d.select("order_detail_id", "order_id", "product_id", "warehouse_id", "quantity_ordered",
                        "unit_price", *tail)
    if entity == "shipments":
        return d.select("shipment_id", "order_id", "shipment_date", "carrier", *tail)
    if entity == "order_returns":
        return d.select("return_id", "order_id", "order_detail_id",
                        F.upper(strip("return_reason")).alias("return_reason"), "quantity_returned", "return_date",
                        *tail)
    if entity == "inventory":
        return d.select("inventory_id", "product_id", "warehouse_id", "quantity_available", *tail)
    if entity == "stock_levels":
        return d.select("stock_level_id", "warehouse_id", "product_id", "reorder_threshold", "safety_stock", *tail)
    if entity == "stock_movements":
        return d.select("movement_id", "product_id", "warehouse_id", "supplier_id", "movement_type", "quantity",
                        "unit_cost", "movement_timestamp", "reference_number", *tail)
    if entity == "purchase_orders":
        return d.select("po_id", "supplier_id", "product_id", "warehouse_id", "order_date", "expected_date",
                        "received_date", "quantity_ordered", "quantity_received", "defective_quantity", "unit_cost",
                        F.upper(strip("status")).alias("status"), *tail)
    raise KeyError(entity)


def with_parent_flags(entity: str, df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Join the entity's foreign keys to its Silver parents' keys, adding ``_has_<column>`` flags."""
    for c, parent in PARENTS.get(entity, []):
        carry = ["order_date"] if entity == "shipments" else []
        # An order has few lines, shipments and returns; a product may have a large share of all lines.
        df = R.with_presence(df, c, parents[parent], c, f"_has_{c}", carry=carry, spread=c == "order_id")
    return df


def build_silver(entity: str, raw: DataFrame, parents: Mapping[str, DataFrame],
                 as_of: dt.date = DEFAULT_AS_OF) -> SilverResult:
    """Validate (rules in order, first failure drops the row), de-duplicate and standardize one entity."""
    record_key = SILVER_KEYS[entity]
    flagged = R.apply_rules(with_parent_flags(entity, raw, parents), entity_rules(entity, as_of))
    survivors = flagged.filter(F.col("_violation").isNull()).select(*raw.columns)
    checked: list[tuple[DataFrame, Sequence[str]]] = []
    for keys, ties in DEDUPE.get(entity, [([record_key[0]], [])]):
        checked.append((survivors, keys))
        survivors = R.keep_latest(survivors, keys, ties)

    def errors() -> DataFrame:
        repeats = [R.repeat_records(rows, entity, keys, record_key) for rows, keys in checked]
        return reduce(DataFrame.unionByName, repeats, R.violation_records(flagged, entity, record_key))

    return SilverResult(standardized(entity, survivors), errors)


def row_violations(entity: str, raw: DataFrame, parents: Mapping[str, DataFrame] | None,
                   as_of: dt.date = DEFAULT_AS_OF, orders: DataFrame | None = None) -> DataFrame:
    """Raw rows flagged with ``_violation`` under the row-level rules; no foreign keys when ``parents`` is None.

    With ``orders``, shipments are then still checked against the date of their order, where that is known.
    """
    if parents is None and entity == "shipments" and orders is not None:
        dated = R.date_order("shipment_date", "order_date", allow_null=True)
        return R.apply_rules(with_parent_flags(entity, raw, {"customer_orders": orders}),
                             [*entity_rules(entity, as_of, include_fk=False), dated])
    if parents is None:
        return R.apply_rules(raw, entity_rules(entity, as_of, include_fk=False))
    return R.apply_rules(with_parent_flags(entity, raw, parents), entity_rules(entity, as_of))


def stored_keys(entity: str, result: SilverResult) -> DataFrame:
    """A ``materialize`` hook for reports on errors only: what other entities look up in this one, stored once."""
    columns = {c for looked_up in PARENTS.values() for c, parent in looked_up if parent == entity}
    if not columns:
        return result.valid
    return stored(result.valid.select(*columns, *(["order_date"] if entity == "customer_orders" else [])))


class SilverLayer:
    """Builds each Silver entity on demand from a raw-table accessor.

    ``materialize`` (optional) is called with (entity, result) right after an
    entity is built and may return a replacement valid frame - the refresh job
    uses it to write each table and read it back, cutting the lineage before
    children are validated against it.
    """

    def __init__(self, raw, as_of: dt.date = DEFAULT_AS_OF,
                 materialize: Callable[[str, SilverResult], DataFrame] | None = None):
        self.raw = raw
        self.as_of = as_of
        self.materialize = materialize
        self._results: dict[str, SilverResult] = {}

    def result(self, entity: str) -> SilverResult:
        if entity not in self._results:
            res = self._build(entity)
            if self.materialize is not None:
                res = SilverResult(self.materialize(entity, res), res.plan_errors)
            self._results[entity] = res
        return self._results[entity]

    def __getitem__(self, entity: str) -> DataFrame:
        return self.result(entity).valid

    def errors(self, entities: list[str] | None = None) -> DataFrame:
        frames = [self.result(e).errors for e in (entities or LOAD_ORDER)]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def _build(self, e: str) -> SilverResult:
        parents = {p: self[p] for _, p in PARENTS.get(e, [])}
        return build_silver(e, self.raw[e], parents, self.as_of)


class StoredSilver:
    """Silver entities that are stored already, with the errors of the run that stored them."""

    def __init__(self, entities: Mapping[str, DataFrame], error_log: DataFrame):
        self.entities, self.error_log = entities, error_log

    def __getitem__(self, entity: str) -> DataFrame:
        return self.entities[entity]

    def errors(self) -> DataFrame:
        return self.error_log
