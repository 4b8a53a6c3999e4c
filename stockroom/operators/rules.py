"""Declarative validation rules applied in order in a single pass.

Each rule is a boolean column that is true when a row passes. ``apply_rules``
folds the ordered rules into one ``_violation`` struct with ``coalesce(when(...))``,
so a row is charged to its first broken rule and every rule is evaluated in the
same scan - no job per rule, and no violating row ever goes to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import EMAIL_PATTERN, digits_only, is_blank, strip, text
from stockroom.functions.keys import spread_by

# Error type and severity of each rule kind, as written to the error log.
RULE_CLASSES: dict[str, tuple[str, str]] = {
    "not_null": ("COMPLETENESS_VIOLATION", "CRITICAL"),
    "positive": ("BUSINESS_RULE_VIOLATION", "HIGH"),
    "non_negative": ("BUSINESS_RULE_VIOLATION", "HIGH"),
    "in_range": ("BUSINESS_RULE_VIOLATION", "HIGH"),
    "date_order": ("BUSINESS_RULE_VIOLATION", "HIGH"),
    "max_length": ("FORMAT_VALIDATION_ERROR", "MEDIUM"),
    "email_format": ("FORMAT_VALIDATION_ERROR", "MEDIUM"),
    "convertible": ("FORMAT_VALIDATION_ERROR", "HIGH"),
    "phone_format": ("FORMAT_VALIDATION_ERROR", "LOW"),
    "foreign_key": ("REFERENTIAL_INTEGRITY_VIOLATION", "CRITICAL"),
    "unique": ("UNIQUENESS_VIOLATION", "MEDIUM"),
}

ERROR_COLUMNS = [
    "source_table", "validation_rule", "error_type", "severity_level", "error_column", "error_value",
    "record_identifier", "resolution_status",
]

COPIES_AT_ONCE = 10_000  # copies of one key that are written out from one array


@dataclass(frozen=True)
class Rule:
    """``passes`` is true for a good row; NULL counts as a failure."""

    kind: str
    column: str
    passes: Column

    @property
    def error_type(self) -> str:
        return RULE_CLASSES[self.kind][0]

    @property
    def severity(self) -> str:
        return RULE_CLASSES[self.kind][1]


def not_null(c: str, blank_is_null: bool = False) -> Rule:
    ok = ~is_blank(c) if blank_is_null else F.col(c).isNotNull()
    return Rule("not_null", c, ok)


def positive(c: str) -> Rule:
    return Rule("positive", c, F.col(c) > 0)


def non_negative(c: str, allow_null: bool = False) -> Rule:
    ok = F.col(c) >= 0
    return Rule("non_negative", c, (F.col(c).isNull() | ok) if allow_null else ok)


def in_range(c: str, lo=None, hi=None) -> Rule:
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (F.col(c) >= F.lit(lo))
    if hi is not None:
        ok = ok & (F.col(c) <= F.lit(hi))
    return Rule("in_range", c, ok)


def max_length(c: str, n: int) -> Rule:
    return Rule("max_length", c, F.length(F.col(c)) <= n)


def email_format(c: str) -> Rule:
    return Rule("email_format", c, F.col(c).rlike(EMAIL_PATTERN))


def phone_format(c: str, lo: int = 10, hi: int = 15) -> Rule:
    n = F.length(digits_only(c))
    return Rule("phone_format", c, (n >= lo) & (n <= hi))


def convertible(c: str, converted: Column) -> Rule:
    """Passes when ``c`` could be brought to its declared type; ``converted`` is the result, NULL where it failed."""
    return Rule("convertible", c, converted.isNotNull())


def date_order(c: str, earliest: str | Column, allow_null: bool = True) -> Rule:
    """``c`` must not be before ``earliest``; a NULL ``c`` passes when ``allow_null``."""
    lo = F.col(earliest) if isinstance(earliest, str) else earliest
    ok = F.col(c) >= lo
    return Rule("date_order", c, (F.col(c).isNull() | ok) if allow_null else ok)


def foreign_key(c: str, present_flag: str) -> Rule:
    """Passes when the lookup join set ``present_flag``; a NULL key fails."""
    return Rule("foreign_key", c, F.col(c).isNotNull() & F.col(present_flag))


def update_not_before_load() -> Rule:
    return date_order("update_timestamp", "load_timestamp", allow_null=True)


def record_identifier(key_cols: Sequence[str]) -> Column:
    """Key values as text joined by '|'; NULL when a key part is NULL."""
    parts: list[Column] = []
    for i, k in enumerate(key_cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(text(k))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def with_presence(df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str,
                  carry: Sequence[str] = (), spread: bool = False) -> DataFrame:
    """Left-join ``df`` to the distinct keys of ``parent`` and set ``flag`` where found.

    The parent side is reduced to distinct keys first, so the join never
    multiplies rows. ``carry`` names parent columns to bring along (the parent
    must then be unique on its key). ``spread`` keeps tasks small where ``df``
    is large and no key has many of its rows, see :func:`spread_by`; parent
    keys must then be positive, as rows without a key are dealt by negative ones.
    """
    cols = [F.col(parent_column).alias("_pk")] + [F.col(c).alias(c) for c in carry]
    keys = parent.select(*cols)
    keys = spread_by(keys, ["_pk"]) if spread else keys
    keys = keys.distinct() if not carry else keys
    keys = keys.withColumn(flag, F.lit(True))
    key = F.coalesce(df[column], -1 - F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000))) if spread else df[column]
    joined = df.join(keys, key == keys["_pk"], "left").drop("_pk")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_violation`` = struct(rule, column, value) of the first broken rule, else NULL."""
    firsts = [
        F.when(
            ~F.coalesce(r.passes, F.lit(False)),
            F.struct(
                F.lit(r.kind).alias("rule"),
                F.lit(r.column).alias("column"),
                text(r.column).alias("value"),
                F.lit(r.error_type).alias("error_type"),
                F.lit(r.severity).alias("severity"),
            ),
        )
        for r in rules
    ]
    return df.withColumn("_violation", F.coalesce(*firsts) if len(firsts) > 1 else firsts[0])


def violation_records(flagged: DataFrame, table: str, key_cols: Sequence[str]) -> DataFrame:
    """Error-log rows for every row that broke a rule."""
    v = F.col("_violation")
    return flagged.filter(v.isNotNull()).select(
        F.lit(table).alias("source_table"),
        v["rule"].alias("validation_rule"),
        v["error_type"].alias("error_type"),
        v["severity"].alias("severity_level"),
        v["column"].alias("error_column"),
        v["value"].alias("error_value"),
        record_identifier(key_cols).alias("record_identifier"),
        F.lit("OPEN").alias("resolution_status"),
    )


def keep_latest(df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: latest coalesce(update, load), then latest load, then ``tie_breakers`` high.

    The survivor is picked by a ``max_by`` aggregate, which combines partially
    before the shuffle, so a key holding a large share of the rows does not
    overload one task.
    """
    order = F.struct(
        F.coalesce(F.col("update_timestamp"), F.col("load_timestamp")).alias("_o1"),
        F.col("load_timestamp").alias("_o2"),
        *[F.col(c).alias(f"_o{i + 3}") for i, c in enumerate(tie_breakers)],
    )
    return df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), order).alias("_row")).select("_row.*")


def repeat_records(df: DataFrame, table: str, keys: Sequence[str], record_key: Sequence[str]) -> DataFrame:
    """Error-log rows for every copy of a repeated key, the one that :func:`keep_latest` keeps included."""
    if set(record_key) <= set(keys):
        copies = _counted_copies(df, keys)
    else:
        repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
        copies = df.join(repeated, list(keys), "left_semi")
    key_value = record_identifier(list(keys)) if len(keys) > 1 else text(keys[0])
    return copies.select(
        F.lit(table).alias("source_table"),
        F.lit("unique").alias("validation_rule"),
        F.lit(RULE_CLASSES["unique"][0]).alias("error_type"),
        F.lit(RULE_CLASSES["unique"][1]).alias("severity_level"),
        F.lit(",".join(keys)).alias("error_column"),
        key_value.alias("error_value"),
        record_identifier(record_key).alias("record_identifier"),
        F.lit("OPEN").alias("resolution_status"),
    )


def _counted_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` of each repeated key, once for every copy: counted and written out again, not looked up in ``df``."""
    filled = spread_by(df.select(*keys).dropna(subset=list(keys)), keys)
    repeated = filled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    # In two steps, so that no array grows with the copies of a frequent key.
    first = F.explode(F.sequence(F.lit(1).cast("long"), "_n", F.lit(COPIES_AT_ONCE).cast("long"))).alias("_from")
    last = F.least(F.col("_n"), F.col("_from") + COPIES_AT_ONCE - 1)
    return repeated.select(*keys, "_n", first).select(*keys, F.explode(F.sequence("_from", last)).alias("_copy")).select(*keys)
