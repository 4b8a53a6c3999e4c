"""Gold dimensions and type-2 histories.

The four entity dimensions are built from Silver frames: one row per natural
id, a gapless per-version row id, a durable surrogate key (the dense rank of the
natural id), display codes and a few derived attributes. ``type2_history``
turns a change feed into validity ranges, and ``history_problems`` audits any
such history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF, OPEN_END
from stockroom.functions.columns import EMAIL_PATTERN, PHONE_CHARS_PATTERN, date_key, is_blank, padded_code, strip, utc_date
from stockroom.functions.keys import ranked_ids

# First and last day of the calendar, whatever the data.
CALENDAR = (dt.date(2020, 1, 1), dt.date(2030, 12, 31))
# Days marked as holidays unless others are given.
HOLIDAYS = (dt.date(2024, 1, 1), dt.date(2024, 7, 4), dt.date(2024, 12, 25))

_LINEAGE = ["load_date", "update_date", "source_system"]


def _days_to(as_of: dt.date, c: Column) -> Column:
    return F.datediff(F.lit(as_of), c)


def _validity(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("effective_start_date", F.col("load_date"))
        .withColumn("effective_end_date", F.lit(OPEN_END))
        .withColumn("is_current", F.lit(True))
    )


def _numbered(df: DataFrame, id_col: str, row_col: str, key_col: str) -> DataFrame:
    """Row id 1..n by id; with one row per id, as Silver has, this is also the dense rank of the id."""
    return ranked_ids(df, id_col, row_col).withColumn(key_col, F.col(row_col))


def category_name(c: str | Column) -> Column:
    """Map free-text categories to the four reporting categories, case-insensitively."""
    s = F.lower(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(s.contains("electronics"), "Electronics")
        .when(s.contains("furniture"), "Furniture")
        .when(s.contains("clothing") | s.contains("apparel"), "Apparel")
        .otherwise("General")
    )


def subcategory_name(c: str | Column) -> Column:
    s = F.lower(F.col(c) if isinstance(c, str) else c)
    return F.when(s.contains("mobile"), "Mobile Devices").when(s.contains("laptop"), "Computing").otherwise("Other")


def product_dim(silver_products: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    p = silver_products
    name = F.when(is_blank("product_name"), F.lit("UNKNOWN_PRODUCT")).otherwise(F.col("product_name"))
    days = _days_to(as_of, F.coalesce("update_date", "load_date"))
    shaped = p.select(
        "product_id",
        padded_code("PRD_", "product_id", 6).alias("product_code"),
        name.alias("product_name"),
        F.concat(F.lit("Product: "), name).alias("product_description"),
        category_name("category").alias("category_name"),
        subcategory_name("category").alias("subcategory_name"),
        F.substring_index(name, " ", 1).alias("brand_name"),
        F.lit("EACH").alias("unit_of_measure"),
        F.lit(0).cast("decimal(10,2)").alias("standard_cost"),
        F.coalesce(F.col("list_price"), F.lit(0)).cast("decimal(10,2)").alias("list_price"),
        F.when(days <= 90, "ACTIVE").when(days <= 365, "INACTIVE").otherwise("DISCONTINUED").alias("product_status"),
        *_LINEAGE,
    )
    out = _validity(_numbered(shaped, "product_id", "product_row_id", "product_key"))
    return out.select(
        "product_row_id", "product_key", "product_id", "product_code", "product_name", "product_description",
        "category_name", "subcategory_name", "brand_name", "unit_of_measure", "standard_cost", "list_price",
        "product_status", "effective_start_date", "effective_end_date", "is_current", *_LINEAGE,
    )


def warehouse_dim(silver_warehouses: DataFrame) -> DataFrame:
    parts = F.split(F.col("location"), ",")

    def part(i: int) -> Column:
        return strip(F.get(parts, i))

    cap = F.col("capacity")
    shaped = silver_warehouses.select(
        "warehouse_id",
        padded_code("WH_", "warehouse_id", 6).alias("warehouse_code"),
        F.concat(F.lit("Warehouse "), F.col("warehouse_id").cast("string"), F.lit(" - "), part(0)).alias(
            "warehouse_name"
        ),
        F.when(cap >= 100_000, "LARGE_DISTRIBUTION").when(cap >= 50_000, "MEDIUM_DISTRIBUTION")
        .when(cap >= 10_000, "SMALL_DISTRIBUTION").otherwise("LOCAL_STORAGE").alias("warehouse_type"),
        part(0).alias("address_line1"),
        F.lit(None).cast("string").alias("address_line2"),
        part(1).alias("city"),
        part(2).alias("state_province"),
        F.lit(None).cast("string").alias("postal_code"),
        F.lit("USA").alias("country"),
        F.lit("TBD").alias("warehouse_manager"),
        F.lit(None).cast("string").alias("contact_phone"),
        F.lit(None).cast("string").alias("contact_email"),
        F.lit("ACTIVE").alias("warehouse_status"),
        *_LINEAGE,
    )
    out = _validity(_numbered(shaped, "warehouse_id", "warehouse_row_id", "warehouse_key"))
    return out.select(
        "warehouse_row_id", "warehouse_key", "warehouse_id", "warehouse_code", "warehouse_name", "warehouse_type",
        "address_line1", "address_line2", "city", "state_province", "postal_code", "country", "warehouse_manager",
        "contact_phone", "contact_email", "warehouse_status", "effective_start_date", "effective_end_date",
        "is_current", *_LINEAGE,
    )


def supplier_dim(silver_suppliers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per supplier: its row with the latest update, then load, then the lowest product id."""
    cols = silver_suppliers.columns
    order = F.struct(F.col("update_date"), F.col("load_date"), (-F.col("product_id")).alias("_np"))
    one = silver_suppliers.groupBy("supplier_id").agg(F.max_by(F.struct(*cols), order).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols]
    )
    name = F.when(is_blank("supplier_name"), F.lit("UNKNOWN_SUPPLIER")).otherwise(F.col("supplier_name"))
    is_phone = F.col("contact_number").rlike(PHONE_CHARS_PATTERN)
    shaped = one.select(
        "supplier_id",
        padded_code("SUP_", "supplier_id", 6).alias("supplier_code"),
        name.alias("supplier_name"),
        F.lit("STANDARD").alias("supplier_type"),
        name.alias("contact_person"),
        F.when(is_phone, F.col("contact_number")).alias("contact_phone"),
        F.when(~is_phone, F.col("contact_number")).alias("contact_email"),
        F.lit("USA").alias("country"),
        F.lit("NET_30").alias("payment_terms"),
        F.lit(None).cast("decimal(3,2)").alias("supplier_rating"),
        F.when(_days_to(as_of, F.col("load_date")) <= 30, "NEW_SUPPLIER")
        .when(_days_to(as_of, F.coalesce("update_date", "load_date")) <= 90, "ACTIVE")
        .otherwise("INACTIVE").alias("supplier_status"),
        *_LINEAGE,
    )
    out = _validity(_numbered(shaped, "supplier_id", "supplier_row_id", "supplier_key"))
    return out.select(
        "supplier_row_id", "supplier_key", "supplier_id", "supplier_code", "supplier_name", "supplier_type",
        "contact_person", "contact_phone", "contact_email", "country", "payment_terms", "supplier_rating",
        "supplier_status", "effective_start_date", "effective_end_date", "is_current", *_LINEAGE,
    )


def customer_dim(silver_customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    name = F.when(is_blank("customer_name"), F.lit("UNKNOWN_CUSTOMER")).otherwise(F.col("customer_name"))
    good = F.col("email").rlike(EMAIL_PATTERN)
    shaped = silver_customers.select(
        "customer_id",
        padded_code("CUST_", "customer_id", 8).alias("customer_code"),
        name.alias("customer_name"),
        F.lit("RETAIL").alias("customer_type"),
        name.alias("contact_person"),
        F.col("contact_number").alias("contact_phone"),
        F.when(good, F.lower("email")).alias("contact_email"),
        F.when(good, "VALID").otherwise("INVALID").alias("email_status"),
        F.lit("USA").alias("country"),
        F.lit(10000).cast("decimal(12,2)").alias("credit_limit"),
        F.when(_days_to(as_of, F.col("load_date")) <= 90, "NEW_CUSTOMER")
        .when(_days_to(as_of, F.coalesce("update_date", "load_date")) <= 365, "ACTIVE_CUSTOMER")
        .otherwise("INACTIVE_CUSTOMER").alias("customer_segment"),
        F.lit("ACTIVE").alias("customer_status"),
        *_LINEAGE,
    )
    out = _validity(_numbered(shaped, "customer_id", "customer_row_id", "customer_key"))
    return out.select(
        "customer_row_id", "customer_key", "customer_id", "customer_code", "customer_name", "customer_type",
        "contact_person", "contact_phone", "contact_email", "email_status", "country", "credit_limit",
        "customer_segment", "customer_status", "effective_start_date", "effective_end_date", "is_current",
        *_LINEAGE,
    )


def date_dim(dates: DataFrame, date_col: str, first: dt.date = CALENDAR[0], last: dt.date = CALENDAR[1],
             holidays: Sequence[dt.date] = HOLIDAYS) -> DataFrame:
    """Calendar rows for every day from ``first`` to ``last``, and on to any date of ``dates[date_col]`` outside.

    The span is a single aggregate row expanded with ``sequence``; its size is
    bounded by the number of calendar days, not by the data. The fiscal year
    starts in April and is named for the year it ends in, so January to March are its quarter 4.
    """
    span = dates.agg(F.least(F.min(date_col), F.lit(first)).alias("lo"), F.greatest(F.max(date_col), F.lit(last)).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    m = F.month(d)
    return days.select(
        date_key(d).alias("date_key"),
        date_key(d).alias("date_id"),
        d,
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        m.alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("quarter_name"),
        F.year(d).alias("year_number"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d.isin(*holidays) if holidays else F.lit(False)).alias("is_holiday"),
        F.when(m >= 4, F.year(d) + 1).otherwise(F.year(d)).alias("fiscal_year"),
        F.when(m >= 10, 3).when(m >= 7, 2).when(m >= 4, 1).otherwise(4).alias("fiscal_quarter"),
    )


def current_keys(dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """(natural id, surrogate key) of the current rows of a dimension."""
    return dim.filter(F.col("is_current")).select(id_col, key_col)


def feed_rows(raw: DataFrame, id_col: str, tracked: Sequence[str]) -> DataFrame:
    """The rows of a change feed that a history is made from, exact copies once."""
    return raw.filter(F.col(id_col) > 0).select(id_col, *tracked, "load_timestamp", "update_timestamp").distinct()


def type2_history(raw: DataFrame, id_col: str, tracked: Sequence[str]) -> DataFrame:
    """Validity ranges of ``tracked`` attributes per ``id_col`` from a raw change feed.

    Exact copies count once; rows are ordered by load time (ties: latest
    update last, NULL first). A row opens a version when its tracked values
    differ (NULL-safe) from the row before it, which equals the current
    version since absorbed rows carry the same values. Of several versions
    opening on one date only the last is kept; each version ends where the
    next begins, and the last is open and current.
    """
    return first_history(feed_rows(raw, id_col, tracked), id_col, tracked).drop("taken_until")


def first_history(rows: DataFrame, id_col: str, tracked: Sequence[str]) -> DataFrame:
    """The history of feed rows as it is stored, with ``taken_until``, for later rows to be merged into."""
    return _versions(rows.withColumn("_since", F.lit(None).cast("date")), id_col, tracked)


def _versions(rows: DataFrame, id_col: str, tracked: Sequence[str]) -> DataFrame:
    """Versions of feed rows; a row with ``_since`` stands for a version that began then.

    ``taken_until`` holds the load and update time of the last row taken in for the id.
    """
    w = Window.partitionBy(id_col).orderBy(F.col("load_timestamp"), F.col("update_timestamp").asc_nulls_first())
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else (same & eq)
    rows = rows.withColumn("taken_until", F.last(F.struct("load_timestamp", "update_timestamp")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    opened = rows.withColumn("_opens", (F.row_number().over(w) == 1) | ~same).filter(F.col("_opens"))
    opened = opened.withColumn("effective_start_date", F.coalesce("_since", utc_date("load_timestamp")))
    wd = Window.partitionBy(id_col, "effective_start_date").orderBy(
        F.col("load_timestamp").desc(), F.col("update_timestamp").desc_nulls_last()
    )
    last_of_day = opened.withColumn("_r", F.row_number().over(wd)).filter(F.col("_r") == 1)
    wv = Window.partitionBy(id_col).orderBy("effective_start_date")
    nxt = F.lead("effective_start_date").over(wv)
    return last_of_day.select(
        id_col, *tracked, "effective_start_date",
        F.coalesce(nxt, F.lit(OPEN_END)).alias("effective_end_date"),
        nxt.isNull().alias("is_current"), "taken_until",
    )


def rows_not_taken(stored: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    """Feed rows later than the last one that the stored history has taken in for their id."""
    seen = stored.filter("is_current").select(id_col, F.col("taken_until.load_timestamp").alias("_load"),
                                              F.col("taken_until.update_timestamp").alias("_update"))
    later = F.col("update_timestamp").isNotNull() & (F.col("_update").isNull() | (F.col("update_timestamp") > F.col("_update")))
    return rows.join(seen, id_col, "left").filter(
        F.col("_load").isNull() | (F.col("load_timestamp") > F.col("_load"))
        | ((F.col("load_timestamp") == F.col("_load")) & later)).drop("_load", "_update")


def extend_history(stored: DataFrame, rows: DataFrame, id_col: str, tracked: Sequence[str]) -> DataFrame:
    """A stored history with later feed rows merged in, as if all had come at once.

    The current version of each id in ``rows`` is the row they are compared
    with first: it is closed when one differs, and that one opens the next.
    Closed versions and other ids stay as they are.
    """
    touched = rows.select(id_col).distinct()
    current = stored.filter("is_current")
    open_ = current.join(touched, id_col, "left_semi").select(
        id_col, *tracked, "taken_until.load_timestamp", "taken_until.update_timestamp",
        F.col("effective_start_date").alias("_since"))
    versions = _versions(open_.unionByName(rows.withColumn("_since", F.lit(None).cast("date"))), id_col, tracked)
    kept = stored.filter(~F.col("is_current")).unionByName(current.join(touched, id_col, "left_anti"))
    return kept.select(*versions.columns).unionByName(versions)


def history_problems(history: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, issue) for every broken type-2 history: MULTIPLE_CURRENT, NO_CURRENT, BAD_RANGE, GAP_OR_OVERLAP, OPEN_END."""
    h = history.select(F.col(id_col).alias("id"), "effective_start_date", "effective_end_date", "is_current")
    w = Window.partitionBy("id").orderBy("effective_start_date", "effective_end_date")
    flagged = h.withColumn("_next_start", F.lead("effective_start_date").over(w))
    per_id = flagged.groupBy("id").agg(
        F.count_if(F.col("is_current")).alias("_cur"),
        F.count_if(F.col("effective_end_date") <= F.col("effective_start_date")).alias("_bad"),
        F.count_if(F.col("_next_start").isNotNull()
                   & (F.col("effective_end_date") != F.col("_next_start"))).alias("_gap"),
        F.count_if(F.col("is_current") & (F.col("effective_end_date") != F.lit(OPEN_END))).alias("_open"),
    )
    issues = F.array_compact(F.array(
        F.when(F.col("_cur") > 1, F.lit("MULTIPLE_CURRENT")),
        F.when(F.col("_cur") == 0, F.lit("NO_CURRENT")),
        F.when(F.col("_bad") > 0, F.lit("BAD_RANGE")),
        F.when(F.col("_gap") > 0, F.lit("GAP_OR_OVERLAP")),
        F.when(F.col("_open") > 0, F.lit("OPEN_END")),
    ))
    return per_id.select("id", F.explode(issues).alias("issue"))
