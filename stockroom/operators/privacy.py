"""Privacy operations on customer data: reversible column encryption and erasure with cascade.

Encryption uses Spark's built-in ``aes_encrypt`` in GCM mode: authenticated,
with a fresh random nonce per value, evaluated JVM-side per row. Erasure is a
chain of anti-joins from the requested customers down to their orders and the
rows that hang off those orders; it never collects keys to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stockroom.functions.columns import exact_date
from stockroom.operators import rules as R
from stockroom.session import ensure_checkpoint_dir

CONTACT_COLUMNS = ["customer_name", "email", "contact_number"]


def encrypt(c: str | Column, key: bytes) -> Column:
    """AES-256-GCM ciphertext (nonce + ciphertext + tag) of a text column; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.aes_encrypt(c.cast("string"), F.lit(key), F.lit("GCM"), F.lit("DEFAULT"))


def decrypt(c: str | Column, key: bytes) -> Column:
    """Text of a ciphertext made by :func:`encrypt`; fails on a wrong key or a tampered value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.aes_decrypt(c, F.lit(key), F.lit("GCM"), F.lit("DEFAULT")).cast("string")


def encrypt_columns(df: DataFrame, cols: Sequence[str], key: bytes, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``<col>_enc`` ciphertexts of ``cols``."""
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return df.select(*keep, *[encrypt(c, key).alias(f"{c}_enc") for c in cols])


def decrypt_columns(df: DataFrame, cols: Sequence[str], key: bytes, keep: Sequence[str] = ()) -> DataFrame:
    """Inverse of :func:`encrypt_columns`: ``<col>_enc`` back to ``<col>``."""
    return df.select(*keep, *[decrypt(f"{c}_enc", key).alias(c) for c in cols])


# Child tables erased with their orders: all carry ``order_id``.
ORDER_CHILDREN = ["order_details", "shipments", "order_returns"]


@dataclass
class ErasurePlan:
    """Each table's rows flagged ``_erase``; writing ``kept(t)`` rewrites the table without them."""

    flagged: dict[str, DataFrame]

    def kept(self, table: str) -> DataFrame:
        return self.flagged[table].filter(~F.col("_erase")).drop("_erase")


def plan_erasure(customers: DataFrame, orders: DataFrame, children: dict[str, DataFrame],
                 requested: DataFrame) -> tuple[ErasurePlan, DataFrame]:
    """Flag rows to erase: every row of a requested customer id, their orders, and the orders' children.

    ``requested`` holds ``customer_id``. Returns the plan and the erased order
    ids (one column ``order_id``), which a job may store once and reuse for
    the three child tables. Rows with a NULL customer or order id are kept.
    """
    ids = requested.select("customer_id").distinct()
    flagged = {
        "customers": R.with_presence(customers, "customer_id", ids, "customer_id", "_erase"),
        "customer_orders": R.with_presence(orders, "customer_id", ids, "customer_id", "_erase"),
    }
    erased_orders = orders.join(ids, "customer_id", "left_semi").select("order_id").distinct()
    for t, df in children.items():
        flagged[t] = R.with_presence(df, "order_id", erased_orders, "order_id", "_erase")
    return ErasurePlan(flagged), erased_orders


def write_without_erased(plan: ErasurePlan, table: str, path: str) -> tuple[int, int]:
    """Write ``table`` without its erased rows to ``path``; return (rows before, rows removed).

    Both counts are observed during the single write pass.
    """
    obs = Observation(f"erase_{table}")
    observed = plan.flagged[table].observe(
        obs, F.count(F.lit(1)).alias("before"),
        F.sum(F.when(F.col("_erase"), 1).otherwise(0)).alias("removed"))
    observed.filter(~F.col("_erase")).drop("_erase").write.mode("overwrite").parquet(path)
    got = obs.get
    return int(got["before"] or 0), int(got["removed"] or 0)


# What becomes of a request that breaks a rule.
REQUEST_OUTCOMES = {"convertible": "INVALID_DATE", "foreign_key": "UNKNOWN_CUSTOMER"}


def settle_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per erasure request with its date as a date and its ``outcome``.

    Requests are rejected with the first rule they break: a date that isn't
    exactly yyyy-MM-dd, then an unknown customer. Of a customer's other requests
    the earliest is accepted, the rest are repeats. Exact copies count once.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    once = requests.select("request_id", "customer_id", "requested_on").distinct()
    dated = once.withColumn("requested_date", exact_date("requested_on"))
    checked = R.apply_rules(R.with_presence(dated, "customer_id", customers, "customer_id", "_known"), [
        R.convertible("requested_on", F.col("requested_date")), R.foreign_key("customer_id", "_known")])
    # Kept, so that the join sees a plain table and Spark can split a customer with very many requests.
    first = checked.filter(F.col("_violation").isNull()).groupBy("customer_id").agg(
        F.min(F.struct("requested_date", "request_id")).alias("_first")).checkpoint()
    broken = F.create_map(*[F.lit(x) for pair in REQUEST_OUTCOMES.items() for x in pair])[F.col("_violation.rule")]
    outcome = F.coalesce(broken, F.when(F.col("request_id") == F.col("_first.request_id"), "ACCEPTED").otherwise("REPEATED"))
    return checked.join(first, "customer_id", "left").select("request_id", "customer_id", "requested_date",
                                                             outcome.alias("outcome"))


# DuckDB statement of settle_requests, for tests.
SETTLED_REQUESTS_SQL = """
WITH once AS (SELECT DISTINCT request_id, customer_id, trim(requested_on, ' ') AS typed FROM erasure_requests),
dated AS (
  SELECT request_id, customer_id, CASE WHEN regexp_full_match(typed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND typed >= '0001'
                                       THEN TRY_CAST(typed AS DATE) END AS requested_date
  FROM once),
checked AS (
  SELECT *, CASE WHEN requested_date IS NULL THEN 'INVALID_DATE'
                 WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers) THEN 'UNKNOWN_CUSTOMER'
            END AS broken
  FROM dated)
SELECT request_id, customer_id, requested_date,
       COALESCE(broken, CASE WHEN ROW_NUMBER() OVER (PARTITION BY customer_id, broken ORDER BY requested_date, request_id) = 1
                             THEN 'ACCEPTED' ELSE 'REPEATED' END) AS outcome
FROM checked
"""
