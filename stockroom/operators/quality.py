"""Data-quality measures over the raw tables and the Gold layer.

Every measure is one or a few aggregations per table: each table is scanned
once, counts are combined map-side before the shuffle, and per-table one-row
results are unioned. Nothing is collected to the driver; only file schemas
(metadata) are read there, for the missing-column check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.context import DEFAULT_RUN_TS
from stockroom.functions.columns import strip, text
from stockroom.operators import rules as R
from stockroom.schemas import (
    FOREIGN_KEYS, LOAD_ORDER, MEASURE_COLUMNS, RAW_SCHEMAS, SILVER_KEYS, business_columns,
    first_column,
)

# Allowed product categories, compared trimmed and case-insensitively.
ALLOWED_CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Sports", "Books", "Automotive", "Apparel",
                      "Furniture"]
# Allowed return reasons, compared trimmed and case-insensitively.
ALLOWED_RETURN_REASONS = ["Damaged", "Defective", "Wrong Item"]

# Key column sets checked for repeats in each raw table.
DUPLICATE_KEYS: dict[str, list[list[str]]] = {
    t: [[first_column(t)]] for t in LOAD_ORDER
}
DUPLICATE_KEYS["suppliers"] = [["supplier_id", "product_id"]]
DUPLICATE_KEYS["inventory"] = [["inventory_id"], ["product_id", "warehouse_id"]]
DUPLICATE_KEYS["stock_levels"] = [["stock_level_id"], ["product_id", "warehouse_id"]]

# A valid product name: 2 to 100 ASCII letters, digits, white space, hyphens or underscores.
PRODUCT_NAME_PATTERN = r"^[A-Za-z0-9\s_-]{2,100}$"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _pct(part: Column, whole: Column, empty: float) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole).otherwise(F.lit(empty)).cast("double")


def null_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count, null_count, null_percentage) for every business column."""
    frames = []
    for t in [t for t in LOAD_ORDER if t in raw]:
        cols = business_columns(t)
        agg = raw[t].agg(F.count(F.lit(1)).alias("_rows"),
                         *[_count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                            for i, c in enumerate(cols)])
        frames.append(agg.select(F.lit(t).alias("table_name"), "_rows", F.inline(per_col)))
    out = _union(frames)
    return out.select(
        "table_name", "column_name", F.col("_rows").alias("row_count"), "null_count",
        F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("null_count") / F.col("_rows")).otherwise(0.0)
        .cast("double").alias("null_percentage"),
    )


def key_text(cols: Sequence[str]) -> Column:
    """Key values joined by '|' as text, a NULL part written as 'NULL'."""
    return F.concat_ws("|", *[F.coalesce(text(c), F.lit("NULL")) for c in cols])


def duplicate_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every key value occurring more than once in a raw table, exact copies included."""
    frames = []
    for t in LOAD_ORDER:
        for keys in DUPLICATE_KEYS[t]:
            counted = raw[t].groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            frames.append(counted.filter(F.col("occurrences") > 1).select(
                F.lit(t).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                key_text(keys).alias("key_value"), "occurrences"))
    return _union(frames)


def shipments_before_order(raw_shipments: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Shipments dated before their order's date; exact copies of either side count once."""
    s = raw_shipments.select("shipment_id", "order_id", "shipment_date").distinct()
    o = raw_orders.select("order_id", "order_date").filter(F.col("order_date").isNotNull()).distinct()
    j = s.filter(F.col("shipment_date").isNotNull()).join(o, "order_id")
    return j.filter(F.col("shipment_date") < F.col("order_date")).select(
        "shipment_id", "order_id", "shipment_date", "order_date",
        F.datediff("order_date", "shipment_date").cast("int").alias("days_early"),
    ).distinct()


def _outside(df: DataFrame, table: str, column: str, allowed: Sequence[str]) -> DataFrame:
    allowed_lower = [a.lower() for a in allowed]
    v = F.col(column)
    bad = df.filter(v.isNotNull() & ~F.lower(strip(v)).isin(allowed_lower))
    return bad.groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")


def invalid_domain_values(raw_products: DataFrame, raw_returns: DataFrame) -> DataFrame:
    """Raw category and return-reason values matching no allowed entry, with their row counts."""
    return _outside(raw_products, "products", "category", ALLOWED_CATEGORIES).unionByName(
        _outside(raw_returns, "order_returns", "return_reason", ALLOWED_RETURN_REASONS))


def completeness(raw: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Share of non-null cells over every column and row of ``raw``."""
    cols = raw.columns
    nulls = sum((F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols), F.lit(0))
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), F.sum(nulls).cast("long").alias("_nulls"))
    total = (F.col("_rows") * F.lit(len(cols))).cast("long")
    score = F.when(total > 0, (total - F.col("_nulls")) / total).otherwise(F.lit(0.0)).cast("double")
    return agg.select(
        total.alias("total_cells"), F.coalesce(F.col("_nulls"), F.lit(0)).cast("long").alias("null_cells"),
        score.alias("completeness"),
    ).withColumn("passed", F.col("completeness") >= F.lit(threshold))


def rule_score(raw_movements: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Share of movements with non-negative quantity, cost and value; NULL fails."""
    q, c = F.col("quantity"), F.col("unit_cost")
    ok = F.coalesce((q >= 0) & (c >= 0) & (q * c >= 0), F.lit(False))
    agg = raw_movements.agg(F.count(F.lit(1)).alias("total_rows"), _count_if(ok).alias("passing_rows"))
    score = F.when(F.col("total_rows") > 0, F.col("passing_rows") / F.col("total_rows")).otherwise(F.lit(1.0))
    return agg.select(
        "total_rows", F.coalesce(F.col("passing_rows"), F.lit(0)).cast("long").alias("passing_rows"),
        score.cast("double").alias("score"),
    ).withColumn("passed", F.col("score") >= F.lit(threshold))


def table_issues(raw: Mapping[str, DataFrame], file_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per raw table: rows, declared columns missing from the file, null cells, negative measures, copies.

    One shuffle per table: rows are grouped on all their columns, so exact
    copies collapse into one group whose size weights the per-row counts.
    """
    frames = []
    for t in LOAD_ORDER:
        df = raw[t]
        biz = business_columns(t)
        nulls = sum((F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)) for c in biz), F.lit(0))
        negs = sum((F.when(F.col(c) < 0, F.lit(1)).otherwise(F.lit(0)) for c in MEASURE_COLUMNS[t]), F.lit(0))
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).select(
            "_n", (nulls * F.col("_n")).alias("_nulls"), (negs * F.col("_n")).alias("_negs"))
        declared = [f.name for f in RAW_SCHEMAS[t].fields]
        missing = len([c for c in declared if c not in set(file_columns[t])])
        frames.append(grouped.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_cells"),
            F.coalesce(F.sum("_negs"), F.lit(0)).cast("long").alias("negative_values"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        ).select(F.lit(t).alias("table_name"), "total_rows", F.lit(missing).cast("int").alias("missing_columns"),
                 "null_cells", "negative_values", "duplicate_rows"))
    return _union(frames)


def freshness(raw: Mapping[str, DataFrame], run_ts: dt.datetime = DEFAULT_RUN_TS,
              stale_hours: float = 24.0) -> DataFrame:
    """Latest change per raw table and its age at ``run_ts``."""
    frames = [
        raw[t].agg(F.max(F.coalesce(F.col("update_timestamp"), F.col("load_timestamp"))).alias("latest_update"))
        .select(F.lit(t).alias("table_name"), "latest_update")
        for t in LOAD_ORDER
    ]
    hours = (F.unix_micros(F.lit(run_ts).cast("timestamp")) - F.unix_micros(F.col("latest_update"))) / F.lit(3.6e9)
    return _union(frames).select(
        "table_name", "latest_update", hours.cast("double").alias("hours_since_update"),
        (hours / 24.0).cast("double").alias("days_since_update"),
        (hours > F.lit(stale_hours)).alias("is_stale"),
    )


def table_scores(flagged: Mapping[str, DataFrame]) -> DataFrame:
    """Percentage of raw rows passing every row-level rule, from frames flagged with ``_violation``."""
    frames = [
        flagged[t].agg(F.count(F.lit(1)).alias("total_rows"),
                       _count_if(F.col("_violation").isNotNull()).alias("failed_rows"))
        .select(F.lit(t).alias("table_name"), "total_rows",
                F.coalesce(F.col("failed_rows"), F.lit(0)).cast("long").alias("failed_rows"))
        for t in LOAD_ORDER
    ]
    score = F.when(F.col("total_rows") > 0,
                   F.round(F.lit(100.0) * (F.lit(1.0) - F.col("failed_rows") / F.col("total_rows")), 2))
    return _union(frames).withColumn("quality_score", score.otherwise(F.lit(100.0)).cast("double"))


def _integrity_flags(t: str, df: DataFrame, raw: Mapping[str, DataFrame]) -> tuple[DataFrame, Column]:
    ok = F.lit(True)
    for i, (c, parent, pc) in enumerate(FOREIGN_KEYS.get(t, [])):
        flag = f"_fk{i}"
        df = R.with_presence(df, c, raw[parent], pc, flag)
        ok = ok & F.col(c).isNotNull() & F.col(flag)
    return df, ok


def quality_rates(raw: Mapping[str, DataFrame], rule_flagged: Mapping[str, DataFrame]) -> DataFrame:
    """Completeness, validity, uniqueness and integrity percentages per raw table.

    ``rule_flagged`` holds each raw table flagged with ``_violation`` under its
    row-level rules without foreign keys; integrity is judged against the raw
    parents. Each rate is a share of raw rows, exact copies included.
    """
    frames = []
    for t in LOAD_ORDER:
        df = rule_flagged[t]
        complete = F.lit(True)
        for c in business_columns(t):
            complete = complete & F.col(c).isNotNull()
        df, integral = _integrity_flags(t, df, raw)
        rates = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            _count_if(complete).alias("_complete"),
            _count_if(F.col("_violation").isNull()).alias("_valid"),
            _count_if(integral).alias("_integral"),
        )
        keys = raw[t].select(*SILVER_KEYS[t]).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        # Both sides are single aggregate rows; they meet on a constant key.
        one = F.lit(1).alias("_one")
        both = rates.select("*", one).join(keys.select("*", one), "_one")
        frames.append(both.select(
            F.lit(t).alias("table_name"),
            _pct(F.col("_complete"), F.col("_rows"), 100.0).alias("completeness_rate"),
            _pct(F.col("_valid"), F.col("_rows"), 100.0).alias("validity_rate"),
            _pct(F.col("_distinct"), F.col("_rows"), 100.0).alias("uniqueness_rate"),
            _pct(F.col("_integral"), F.col("_rows"), 100.0).alias("integrity_rate"),
        ))
    out = _union(frames)
    overall = (F.col("completeness_rate") + F.col("validity_rate") + F.col("uniqueness_rate")
               + F.col("integrity_rate")) / 4.0
    return out.withColumn("overall_rate", overall.cast("double")).withColumn(
        "status",
        F.when(F.col("overall_rate") < 85, "CRITICAL").when(F.col("overall_rate") < 95, "WARNING").otherwise("OK"),
    )


# Facts and the dimension keys they carry: fact -> [(dimension, key column)].
FACT_KEYS: dict[str, list[tuple[str, str]]] = {
    "stock_movement_fact": [("product_dim", "product_key"), ("warehouse_dim", "warehouse_key")],
    "purchase_order_fact": [("supplier_dim", "supplier_key"), ("product_dim", "product_key"),
                            ("warehouse_dim", "warehouse_key")],
    "sales_fact": [("product_dim", "product_key"), ("customer_dim", "customer_key"),
                   ("warehouse_dim", "warehouse_key")],
}


def orphan_counts(facts: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose dimension key is NULL or not a current key of that dimension."""
    frames = []
    for fact, keys in FACT_KEYS.items():
        for dim, key in keys:
            current = dims[dim].filter(F.col("is_current")).select(F.col(key).alias("_dk")).distinct()
            flagged = R.with_presence(facts[fact].select(key), key, current, "_dk", "_found")
            frames.append(flagged.agg(
                _count_if(F.col(key).isNull() | ~F.col("_found")).alias("orphan_rows"),
                F.count(F.lit(1)).alias("total_rows"),
            ).select(F.lit(fact).alias("fact_table"), F.lit(dim).alias("dimension"),
                     F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"), "total_rows"))
    return _union(frames)


def balance_exceptions(daily_summary: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Summary rows whose closing balance breaks the balance equation, or is negative."""
    expected = (F.col("opening_balance") + F.col("total_receipts") - F.col("total_issues")
                + F.col("total_adjustments"))
    diff = (F.col("closing_balance") - expected).cast("decimal(18,2)")
    d = daily_summary.select("summary_key", "closing_balance", diff.alias("difference"))
    kinds = F.array(
        F.when(F.abs(F.col("difference")) > F.lit(tolerance), F.lit("BALANCE_MISMATCH")),
        F.when(F.col("closing_balance") < 0, F.lit("NEGATIVE_CLOSING")),
    )
    return d.select("summary_key", F.explode(kinds).alias("exception_type"), "closing_balance", "difference").filter(
        F.col("exception_type").isNotNull())


def fact_quality(movement_fact: DataFrame) -> DataFrame:
    """Per load date: rows, missing keys, zero cost, non-positive quantities and percent valid."""
    missing = F.col("product_key").isNull() | F.col("warehouse_key").isNull()
    zero_cost = F.coalesce(F.col("unit_cost") == 0, F.lit(False))
    non_pos = F.coalesce(F.col("quantity_moved") <= 0, F.lit(False))
    agg = movement_fact.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(missing).alias("missing_keys"),
        _count_if(zero_cost).alias("missing_cost"),
        _count_if(non_pos).alias("non_positive_quantity"),
        _count_if(~(missing | zero_cost | non_pos)).alias("_valid"),
    )
    return agg.select("load_date", "total_rows", "missing_keys", "missing_cost", "non_positive_quantity",
                      (F.lit(100.0) * F.col("_valid") / F.col("total_rows")).cast("double").alias("percent_valid"))


def malformed_names(silver_products: DataFrame) -> DataFrame:
    """Products whose name is not 2-100 ASCII letters, digits, white space, hyphens or underscores."""
    name = F.col("product_name")
    return silver_products.filter(~F.coalesce(name.rlike(PRODUCT_NAME_PATTERN), F.lit(False))).select(
        "product_id", "product_name", F.length(name).cast("int").alias("name_length"))


def name_forms(silver_products: DataFrame) -> DataFrame:
    """Sentence-case, upper-case search and punctuation-free lower-case matching forms of product names."""
    name = F.col("product_name")
    rest = F.when(F.length(name) > 1, F.substring(name, 2, 1 << 30)).otherwise(F.lit(""))
    match = F.lower(name)
    match = F.regexp_replace(match, r"(?U)[^\p{L}\p{N}\s]", "")
    match = F.regexp_replace(match, r"(?U)\s+", " ")
    match = F.regexp_replace(match, r"^ +| +$", "")
    return silver_products.select(
        "product_id",
        F.concat(F.upper(F.substring(name, 1, 1)), F.lower(rest)).alias("name_sentence"),
        F.upper(name).alias("name_search"),
        match.alias("match_key"),
    )


def row_scores(raw_details: DataFrame, raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Every raw order line, kept, with a 0-100 score and duplicate and orphan flags.

    The score is 25 points for each of: positive line id, order id present,
    product id present, positive quantity. Copies are counted per line id by
    an aggregate joined back; parents are looked up by joins to their
    distinct keys.
    """
    checks = [
        F.col("order_detail_id") > 0, F.col("order_id").isNotNull(), F.col("product_id").isNotNull(),
        F.col("quantity_ordered") > 0,
    ]
    score = sum((F.when(F.coalesce(c, F.lit(False)), F.lit(25)).otherwise(F.lit(0)) for c in checks), F.lit(0))
    df = raw_details.select("order_detail_id", "order_id", "product_id", "quantity_ordered")
    df = R.with_presence(df, "order_id", raw_orders, "order_id", "_has_order")
    df = R.with_presence(df, "product_id", raw_products, "product_id", "_has_product")
    # Copies per id by a partial aggregate joined back (one row per id on the small side), so a
    # heavily repeated id is split by the adaptive skew join instead of filling one window task.
    # NULL ids are counted as one group, as grouping does.
    copies = raw_details.groupBy("order_detail_id").agg(F.count(F.lit(1)).alias("_copies"))
    df = df.join(copies, df["order_detail_id"].eqNullSafe(copies["order_detail_id"]), "left").drop(
        copies["order_detail_id"])
    return df.select(
        "order_detail_id", "order_id", "product_id", "quantity_ordered",
        score.cast("int").alias("data_quality_score"),
        (F.col("_copies") > 1).alias("is_duplicate"),
        (~(F.col("_has_order") & F.col("_has_product"))).alias("is_orphan"),
    )


def quality_checks(raw_details: DataFrame, raw_orders: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Completeness, business-rule, uniqueness and referential checks over raw order lines, plus their mean.

    Each check is one row (score, passed, failed, total, severity); 'OVERALL'
    is the plain mean of the four scores. A low score is reported, never
    raised. Empty input scores 0 for completeness and 1 for the others.
    """
    cols = raw_details.columns
    nulls = sum((F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols), F.lit(0))
    per_key = raw_details.groupBy("order_detail_id").agg(F.count(F.lit(1)).alias("_k"))
    repeated = per_key.agg(F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)).alias("_dups"))
    flagged = R.with_presence(raw_details, "order_id", raw_orders, "order_id", "_has_order")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum(nulls), F.lit(0)).alias("_nulls"),
        _count_if(~F.coalesce(F.col("quantity_ordered") > 0, F.lit(False))).alias("_bad_qty"),
        _count_if(~(F.col("order_id").isNotNull() & F.col("_has_order"))).alias("_orphans"),
    )
    # Both sides are one-row aggregates; they meet on a constant key.
    one = F.lit(1).alias("_one")
    row = agg.select("*", one).join(repeated.select("*", one), "_one")
    n = F.col("_n").cast("long")
    cells = (n * F.lit(len(cols))).cast("long")

    def share_ok(failed: Column) -> Column:
        return F.when(n > 0, 1 - F.coalesce(failed, F.lit(0)) / n).otherwise(F.lit(1.0))

    def check(name: str, score: Column, failed: Column, total: Column, severity: str) -> Column:
        return F.struct(F.lit(name).alias("check_name"), score.cast("double").alias("score"),
                        failed.cast("long").alias("failed"), total.cast("long").alias("total"),
                        F.lit(severity).alias("severity"))

    checks = F.array(
        check("completeness", F.when(cells > 0, 1 - F.col("_nulls") / cells).otherwise(F.lit(0.0)),
              F.col("_nulls"), cells, "HIGH"),
        check("business_rule", share_ok(F.col("_bad_qty")), F.coalesce(F.col("_bad_qty"), F.lit(0)), n, "HIGH"),
        check("uniqueness", share_ok(F.col("_dups")), F.col("_dups"), n, "MEDIUM"),
        check("referential", share_ok(F.col("_orphans")), F.coalesce(F.col("_orphans"), F.lit(0)), n, "CRITICAL"),
    )
    results = row.select(F.inline(checks))
    overall = results.agg(F.avg("score").alias("score")).select(
        F.lit("OVERALL").alias("check_name"), F.col("score").cast("double"), F.lit(None).cast("long").alias("failed"),
        F.lit(None).cast("long").alias("total"), F.lit(None).cast("string").alias("severity"))
    return results.unionByName(overall).select(
        "check_name", "score", (F.col("score") >= F.lit(threshold)).alias("passed"), "failed", "total", "severity")


# Share of a table's rows that may fail a check of each severity before it alerts.
ALERT_SHARES = {"HIGH": 0.01, "MEDIUM": 0.05, "LOW": 0.10}


def quality_dashboard(error_log: DataFrame, raw_counts: DataFrame) -> DataFrame:
    """Failed rows per (table, rule, severity) from the error log, their share of the table, and alerts.

    ``raw_counts`` holds (source_table, raw_rows). A CRITICAL check alerts on
    any failure; HIGH, MEDIUM and LOW checks alert above 1%, 5% and 10%.
    """
    failed = error_log.groupBy("source_table", "validation_rule", "severity_level").agg(
        F.count(F.lit(1)).alias("failed_rows"))
    share = (F.col("failed_rows") / F.col("raw_rows")).cast("double")
    limit = F.coalesce(*[F.when(F.col("severity_level") == s, F.lit(v)) for s, v in ALERT_SHARES.items()])
    alert = F.when(F.col("severity_level") == "CRITICAL", F.col("failed_rows") > 0).otherwise(
        F.coalesce(share > limit, F.lit(False)))
    return failed.join(raw_counts, "source_table", "left").select(
        "source_table", "validation_rule", "severity_level", F.col("failed_rows").cast("long"),
        share.alias("failed_share"), alert.alias("alert"))


def raw_row_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(source_table, raw_rows) for each table, exact copies included."""
    return _union([raw[t].agg(F.count(F.lit(1)).cast("long").alias("raw_rows"))
                   .select(F.lit(t).alias("source_table"), "raw_rows") for t in raw])


SCHEMA_ISSUES = "table_name string, column_name string, issue string, declared_type string, actual_type string"


def schema_differences(landed: Mapping[str, T.StructType], declared: Mapping[str, T.StructType]) -> list[tuple]:
    """Column-level differences between landed and declared schemas (names compared case-insensitively).

    Only the schemas are compared, so no data is read. One row, as in
    ``SCHEMA_ISSUES``, per MISSING, EXTRA or TYPE_MISMATCH column.
    """
    rows = []
    for table, want in declared.items():
        have = {f.name.lower(): f for f in landed[table].fields}
        want_by = {f.name.lower(): f for f in want.fields}
        for name, f in want_by.items():
            if name not in have:
                rows.append((table, f.name, "MISSING", f.dataType.simpleString(), None))
            elif have[name].dataType != f.dataType:
                rows.append((table, f.name, "TYPE_MISMATCH", f.dataType.simpleString(),
                             have[name].dataType.simpleString()))
        for name, f in have.items():
            if name not in want_by:
                rows.append((table, f.name, "EXTRA", None, f.dataType.simpleString()))
    return rows


# DuckDB statement of row_scores over the raw tables, for tests.
ROW_SCORES_SQL = """
SELECT d.order_detail_id, d.order_id, d.product_id, d.quantity_ordered,
       CAST(25 * ((CASE WHEN d.order_detail_id > 0 THEN 1 ELSE 0 END)
                + (CASE WHEN d.order_id IS NOT NULL THEN 1 ELSE 0 END)
                + (CASE WHEN d.product_id IS NOT NULL THEN 1 ELSE 0 END)
                + (CASE WHEN d.quantity_ordered > 0 THEN 1 ELSE 0 END)) AS INTEGER) AS data_quality_score,
       COUNT(*) OVER (PARTITION BY d.order_detail_id) > 1 AS is_duplicate,
       NOT (EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = d.order_id)
            AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)) AS is_orphan
FROM order_details d
"""

# DuckDB statement of quality_checks over the raw tables, for tests.
QUALITY_CHECKS_SQL = """
WITH n AS (
  SELECT COUNT(*) AS n,
         COALESCE(SUM((order_detail_id IS NULL)::INT + (order_id IS NULL)::INT + (product_id IS NULL)::INT
             + (warehouse_id IS NULL)::INT + (quantity_ordered IS NULL)::INT + (unit_price IS NULL)::INT
             + (load_timestamp IS NULL)::INT + (update_timestamp IS NULL)::INT + (source_system IS NULL)::INT), 0)
           AS nulls,
         COUNT(*) FILTER (WHERE NOT COALESCE(quantity_ordered > 0, FALSE)) AS bad_qty,
         COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = d.order_id))
           AS orphans
  FROM order_details d),
dup AS (SELECT COALESCE(SUM(c), 0) AS dups
        FROM (SELECT COUNT(*) AS c FROM order_details GROUP BY order_detail_id HAVING COUNT(*) > 1)),
checks AS (
  SELECT 'completeness' AS check_name, CASE WHEN n > 0 THEN 1 - nulls / (9.0 * n) ELSE 0 END AS score,
         nulls AS failed, 9 * n AS total, 'HIGH' AS severity FROM n
  UNION ALL SELECT 'business_rule', CASE WHEN n > 0 THEN 1 - bad_qty / n::DOUBLE ELSE 1 END, bad_qty, n, 'HIGH' FROM n
  UNION ALL SELECT 'uniqueness', CASE WHEN n > 0 THEN 1 - dups / n::DOUBLE ELSE 1 END, dups, n, 'MEDIUM' FROM n, dup
  UNION ALL SELECT 'referential', CASE WHEN n > 0 THEN 1 - orphans / n::DOUBLE ELSE 1 END, orphans, n, 'CRITICAL'
  FROM n)
SELECT check_name, score::DOUBLE AS score, score >= 0.95 AS passed, failed::BIGINT AS failed,
       total::BIGINT AS total, severity FROM checks
UNION ALL
SELECT 'OVERALL', AVG(score)::DOUBLE, AVG(score) >= 0.95, NULL, NULL, NULL FROM checks
"""
