"""Jobs that write tables: layer refreshes, ingest, retention, archiving, compaction and erasure.

Each job takes its inputs as DataFrames or paths and an output folder, writes
its tables there, and returns a small DataFrame describing what it wrote (one
row per table) or the written table read back. Counts are taken with
``Observation`` during the write itself, so no job scans its output twice.
Tables that later steps read are written first and read back, which keeps
every lineage short and lets a lost executor recompute from stored files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF, RunContext
from stockroom.functions.columns import utc_date
from stockroom.operators import quality as QA
from stockroom.operators import rules as R
from stockroom.operators.dimensions import extend_history, feed_rows, first_history, rows_not_taken
from stockroom.operators.facts import gold_errors
from stockroom.operators.silver import SilverResult, StoredSilver
from stockroom.plans.pipeline import GOLD_ORDER, Pipeline
from stockroom.plans.run_log import RunLog
from stockroom.schemas import LOAD_ORDER, RAW_SCHEMAS, SILVER_KEYS, first_column
from stockroom.session import ensure_checkpoint_dir
from stockroom.sources import tables as TB
from stockroom.sources.buckets import plan_merge, read_stored, table_exists
from stockroom.sources.raw import read_landed, read_raw, read_table, write_table


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    # One row per table written: a handful of rows built from the job's own counters.
    return spark.createDataFrame(rows, schema)


# Bronze ---------------------------------------------------------------------------------------------------------

BRONZE_RESULT = ("source_table string, target_table string, records_read long, records_written long, "
                 "pipeline_status string, data_quality_score double")


class SchemaMismatch(ValueError):
    """A landed batch differs from its declared schema."""


def quarantine_mismatch(spark: SparkSession, source_dir: str, table: str, out_dir: str) -> list[tuple]:
    """Differences between a landed batch and its declared schema; a batch with any is copied to quarantine.

    The copy holds every row as it landed, with score 0.
    """
    landed = read_landed(spark, source_dir, table)
    issues = QA.schema_differences({table: landed.schema}, {table: RAW_SCHEMAS[table]})
    if issues:
        write_table(landed.withColumn("data_quality_score", F.lit(0)), f"{out_dir}/quarantine/{table}")
    return issues


def schema_check(spark: SparkSession, source_dir: str, out_dir: str, tables: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """One row per column in which a landed table differs from its declaration; such batches go to quarantine."""
    return _rows(spark, [i for t in tables for i in quarantine_mismatch(spark, source_dir, t, out_dir)], QA.SCHEMA_ISSUES)


def bronze_ingest(spark: SparkSession, source_dir: str, out_dir: str, run_id: str,
                  tables: Sequence[str] = LOAD_ORDER, log: RunLog | None = None) -> DataFrame:
    """Copy each landed table to ``bz_<table>`` with run metadata; a table that fails is logged and skipped.

    Every table is read with its declared schema and overwritten (never
    appended), so a rerun leaves the same Bronze tables. A batch with another
    schema goes to quarantine instead and counts as failed. Alongside each copy
    the job writes the table's per-column null profile and appends one audit row.
    """
    log = log or RunLog(spark, f"{out_dir}/audit_log", run_id)
    results = []
    for t in tables:
        target = f"bz_{t}"
        try:
            with log.table("BRONZE", target) as entry:
                entry |= {"records_read": 0, "records_written": 0, "data_quality_score": 0.0}
                if issues := quarantine_mismatch(spark, source_dir, t, out_dir):
                    raise SchemaMismatch(f"{t}: " + ", ".join(f"{i[1]} {i[2]}" for i in issues))
                raw = read_raw(spark, source_dir, t)
                rows = write_table(raw.select("*", F.lit("ACTIVE").alias("record_status"),
                                              F.lit(100).cast("int").alias("data_quality_score"),
                                              F.lit(run_id).alias("run_id")), f"{out_dir}/{target}")
                entry |= {"records_read": rows, "records_written": rows, "records_rejected": 0,
                          "data_quality_score": 100.0 if rows else 0.0}
        except Exception:  # a missing or unreadable table is in the log; the others still load
            results.append((t, target, 0, 0, "FAILED", 0.0))
            continue
        results.append((t, target, rows, rows, "SUCCESS", entry["data_quality_score"]))
        # Outside the guard: an error in the profile is a fault of the job, not of the table.
        QA.null_profile({t: stored_bronze(spark, out_dir, t)}).write.mode("overwrite").parquet(f"{out_dir}/null_profile/{t}")
    return _rows(spark, results, BRONZE_RESULT)


def stored_bronze(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table as it landed, read from its Bronze copy."""
    return read_table(spark, f"{out_dir}/bz_{table}").select(*RAW_SCHEMAS[table].fieldNames())


# Silver and Gold ------------------------------------------------------------------------------------------------

SILVER_RESULT = ("entity string, records_read long, records_valid long, records_rejected long, "
                 "data_quality_score double")


def silver_refresh(spark: SparkSession, source_dir: str, out_dir: str, ctx: RunContext | None = None,
                   raw: Mapping[str, DataFrame] | None = None, log: RunLog | None = None) -> DataFrame:
    """Validate and upsert all twelve entities into ``si_<entity>``, parents first, with error and audit logs.

    Each entity is upserted on its key and read back before its children are
    validated against it. Violations are appended to the error log and one
    audit row per entity to the audit log; a rerun over the same input
    leaves every Silver table unchanged. ``raw`` gives tables to read instead
    of those in ``source_dir``.
    """
    ctx = ctx or RunContext()
    log = log or RunLog(spark, f"{out_dir}/audit_log", ctx.run_id)
    results = []

    def store(entity: str, res: SilverResult) -> DataFrame:
        path = f"{out_dir}/si_{entity}"
        with log.table("SILVER", f"si_{entity}") as entry:
            stats = TB.upsert(spark, path, res.valid, SILVER_KEYS[entity])
            stamped = res.errors.withColumns({"run_id": F.lit(ctx.run_id), "error_timestamp": F.lit(ctx.run_ts)})
            write_table(stamped, f"{out_dir}/error_log", mode="append")
            n_read, n_valid = p.raw[entity].count(), stats["rows_inserted"] + stats["rows_updated"]
            entry |= {"records_read": n_read, "records_written": stats["rows_after"], "records_rejected": n_read - n_valid,
                      "data_quality_score": 100.0 * n_valid / n_read if n_read else 0.0}
        results.append((entity, n_read, n_valid, n_read - n_valid, entry["data_quality_score"]))
        return read_stored(spark, path)

    p = Pipeline(spark, source_dir, ctx, silver_hook=store, raw_overrides=dict(raw or {}))
    for e in LOAD_ORDER:
        p.silver[e]
    return _rows(spark, results, SILVER_RESULT)


# How each Gold table is partitioned on disk: facts by day, summaries by month.
GOLD_PARTITIONS: dict[str, str] = {
    "inventory_movement_fact": "date_key",
    "sales_fact": "date_key",
    "monthly_sales_summary": "year_month",
    "monthly_inventory_summary": "inventory_month",
    "daily_inventory_summary": "month",
    "daily_order_summary": "month",
}


def gold_refresh(spark: SparkSession, source_dir: str, out_dir: str, ctx: RunContext | None = None,
                 raw: Mapping[str, DataFrame] | None = None, silver: StoredSilver | None = None,
                 log: RunLog | None = None) -> DataFrame:
    """Write every Gold table in order (dimensions, facts, summaries), each read back before its dependants.

    Without ``silver`` it is built from the raw tables, stored once under ``silver`` and read from there. Rows
    that the facts leave out are in ``fact_errors``, which holds those of the latest refresh. Returns one audit
    row per table with the rows written.
    """
    ctx = ctx or RunContext()
    log = log or RunLog(spark, f"{out_dir}/audit_log", ctx.run_id)
    written: dict[str, int] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        part = GOLD_PARTITIONS.get(name)
        laid_out = df
        if part == "month":  # daily summaries have no month of their own; on disk it is the one their day lies in
            day = F.floor(F.col("date_key") / 100) if "date_key" in df.columns else F.date_format("order_date", "yyyyMM")
            laid_out = df.withColumn(part, day.cast("int"))
        with log.table("GOLD", name) as entry:
            written[name] = write_table(laid_out, f"{out_dir}/{name}", partition_by=[part] if part else None)
            entry["records_written"] = written[name]
        stored = read_table(spark, f"{out_dir}/{name}")
        # Partition columns come back last and with inferred types; restore order and types.
        return stored.select(*[F.col(c).cast(t).alias(c) for c, t in df.dtypes])

    def store_silver(entity: str, res: SilverResult) -> DataFrame:
        write_table(res.valid, f"{out_dir}/silver/{entity}")
        return read_table(spark, f"{out_dir}/silver/{entity}")

    p = Pipeline(spark, source_dir, ctx, silver_hook=store_silver, gold_hook=store, raw_overrides=dict(raw or {}), silver=silver)
    for name in GOLD_ORDER:
        p.gold(name)
    write_table(p.fact_errors().withColumns({"run_id": F.lit(ctx.run_id), "error_timestamp": F.lit(ctx.run_ts)}),
                f"{out_dir}/fact_errors")
    rows = [(name, written[name], "SUCCESS") for name in GOLD_ORDER]
    return _rows(spark, rows, "target_table string, records_written long, pipeline_status string")


def full_refresh(spark: SparkSession, source_dir: str, out_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Refresh Bronze, then Silver from the stored Bronze tables, then Gold from the stored Silver tables.

    All layers share one audit log, ``audit_log``; the run's rows in it are returned, one per table. A table
    that could not be loaded into Bronze stops the run before Silver.
    """
    ctx = ctx or RunContext()
    log = RunLog(spark, f"{out_dir}/audit_log", ctx.run_id)
    bronze, silver = f"{out_dir}/bronze", f"{out_dir}/silver"
    failed = bronze_ingest(spark, source_dir, bronze, ctx.run_id, log=log).filter("pipeline_status = 'FAILED'").collect()
    if failed:
        raise RuntimeError(f"not loaded into Bronze: {', '.join(r.source_table for r in failed)}; see {log.path}")
    landed = {t: stored_bronze(spark, bronze, t) for t in LOAD_ORDER}
    silver_refresh(spark, source_dir, silver, ctx, raw=landed, log=log)
    errors = read_table(spark, f"{silver}/error_log").filter(F.col("run_id") == ctx.run_id).drop("run_id", "error_timestamp")
    stored = StoredSilver({t: read_stored(spark, f"{silver}/si_{t}") for t in LOAD_ORDER}, errors)
    gold_refresh(spark, source_dir, f"{out_dir}/gold", ctx, raw=landed, silver=stored, log=log)
    return log.rows().drop("error_message")


def log_gold_errors(spark: SparkSession, p: Pipeline, out_dir: str) -> DataFrame:
    """Append this run's Gold errors to ``gold_error_log`` with run id and time; return them."""
    errors = gold_errors(p.movement_fact(), p["purchase_order_fact"], p.silver["purchase_orders"], p.fact_errors())
    path = f"{out_dir}/gold_error_log"
    write_table(errors.withColumns({"run_id": F.lit(p.ctx.run_id), "error_timestamp": F.lit(p.ctx.run_ts)}), path, mode="append")
    return read_table(spark, path).filter(F.col("run_id") == p.ctx.run_id).drop("run_id", "error_timestamp")


HISTORY_RESULT = ("history_name string, versions_before long, versions_after long, versions_opened long, "
                  "versions_closed long, keys_added long")


def merge_history(spark: SparkSession, path: str, name: str, feed: DataFrame, id_col: str,
                  tracked: Sequence[str]) -> tuple:
    """Merge a delivery of a change feed into the type-2 history stored at ``path``; see ``HISTORY_RESULT``.

    Deliveries must come in the order they landed. Rows that the history has
    taken in before are passed over, and only buckets with new ones are rewritten.
    """
    ensure_checkpoint_dir(spark)
    rows = feed_rows(feed, id_col, tracked)
    before = 0
    if table_exists(spark, path):
        stored = read_stored(spark, path)
        before, rows = stored.count(), rows_not_taken(stored, rows, id_col)
    rows = rows.checkpoint(eager=True)
    if rows.isEmpty():
        return name, before, before, 0, 0, 0

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return extend_history(stored, new, id_col, tracked) if before else first_history(new, id_col, tracked)

    plan = plan_merge(spark, path, rows, [id_col], merge)
    keys = plan.merged.select(id_col).distinct().count()
    closed = 0
    if before:
        version = [id_col, *tracked, "effective_start_date"]
        current = [df.filter("is_current").select(*version) for df in (plan.stored, plan.merged)]
        closed = current[0].subtract(current[1]).count()
        keys -= plan.stored.select(id_col).distinct().count()
    opened = plan.merged.count() - (plan.stored.count() if before else 0)
    plan.write()
    return name, before, before + opened, opened, closed, keys


# Stored-table upkeep -------------------------------------------------------------------------------------------


def archive_orders(spark: SparkSession, orders: DataFrame, out_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   days: int = 365) -> DataFrame:
    """Move orders dated before ``as_of − days`` to ``orders_archive``; return the live table as stored."""
    TB.archive(orders, "order_date", f"{out_dir}/orders_live", f"{out_dir}/orders_archive", as_of, days)
    return read_table(spark, f"{out_dir}/orders_live")


def apply_retention(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rewrite each table of ``raw`` without rows past its retention; label the kept rows by storage tier."""
    labelled = []
    for table, df in raw.items():
        years, col = TB.RETENTION[table]
        path = f"{out_dir}/{table}"
        date = utc_date(col) if dict(df.dtypes)[col] == "timestamp" else F.col(col)
        expired = F.coalesce(date < F.add_months(F.lit(as_of), -12 * years), F.lit(False))
        write_table(df.filter(~expired), path)
        labelled.append(TB.apply_retention(read_table(spark, path), table, as_of, first_column(table)))
    out = labelled[0]
    for f in labelled[1:]:
        out = out.unionByName(f)
    return out


def compact_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Rewrite ``df`` at ``path`` into the file count its size calls for; return the stored table."""
    TB.compact(df, path)
    return read_table(spark, path)


def cluster_table(spark: SparkSession, df: DataFrame, path: str, cols: Sequence[str],
                  bloom_cols: Sequence[str] = ()) -> DataFrame:
    """Rewrite ``df`` at ``path`` clustered on ``cols`` (with bloom filters on ``bloom_cols``); return it."""
    TB.cluster(df, path, cols, bloom_cols)
    return read_table(spark, path)


def table_stats(spark: SparkSession, source_dir: str, tables: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Row count per landed table, with table and column statistics computed for the optimizer."""
    from stockroom.sources.raw import raw_path

    return TB.table_stats(spark, {t: raw_path(source_dir, t) for t in tables})


# Privacy --------------------------------------------------------------------------------------------------------

ERASE_RESULT = "table_name string, rows_before long, rows_removed long, rows_after long"


def erase_customers(spark: SparkSession, raw: Mapping[str, DataFrame], requested: DataFrame,
                    out_dir: str) -> DataFrame:
    """Rewrite customers, their orders and the orders' lines, shipments and returns without the requested customers.

    ``requested`` holds ``customer_id``. The erased order ids are written once
    and reused for the three child tables; the request is recorded as done
    once every table is rewritten.
    """
    from stockroom.operators.privacy import ORDER_CHILDREN, plan_erasure, write_without_erased

    ensure_checkpoint_dir(spark)
    plan, erased_orders = plan_erasure(raw["customers"], raw["customer_orders"], {}, requested)
    write_table(erased_orders, f"{out_dir}/_erased_orders")
    stored_ids = read_table(spark, f"{out_dir}/_erased_orders")
    for t in ORDER_CHILDREN:
        plan.flagged[t] = R.with_presence(raw[t], "order_id", stored_ids, "order_id", "_erase")
    rows = []
    for t in ["customers", "customer_orders", *ORDER_CHILDREN]:
        before, removed = write_without_erased(plan, t, f"{out_dir}/{t}")
        rows.append((t, before, removed, before - removed))
    requested.select("customer_id").distinct().withColumn("status", F.lit("DONE")).write.mode("append").parquet(
        f"{out_dir}/erasure_requests")
    return _rows(spark, rows, ERASE_RESULT)


def erasure_intake(spark: SparkSession, requests: DataFrame, customers: DataFrame, out_dir: str) -> DataFrame:
    """Settle erasure requests: accepted ones go to ``accepted_requests`` for the erasure job, others to quarantine.

    Returns one row per request with its outcome; rejected requests keep theirs as the reason.
    """
    from stockroom.operators.privacy import settle_requests

    write_table(settle_requests(requests, customers), f"{out_dir}/requests")
    settled = read_table(spark, f"{out_dir}/requests")
    accepted = F.col("outcome") == "ACCEPTED"
    write_table(settled.filter(accepted).select("request_id", "customer_id", "requested_date"), f"{out_dir}/accepted_requests")
    rejected = settled.filter(~accepted).select("request_id", F.col("outcome").alias("reason"))
    write_table(requests.dropDuplicates(["request_id"]).join(rejected, "request_id"), f"{out_dir}/quarantine/erasure_requests")
    return settled


# Merges -------------------------------------------------------------------------------------------------------


def _append_counts(spark: SparkSession, path: str, stats: Mapping[str, int]) -> None:
    rows = _rows(spark, [(stats["rows_inserted"], stats["rows_updated"])], "rows_inserted long, rows_updated long")
    rows.coalesce(1).write.mode("append").parquet(path.rstrip("/") + "_audit/audit_log")


def merge_into(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into the table at ``path`` (a repeated source key fails first); return the table."""
    _append_counts(spark, path, TB.upsert(spark, path, source, keys))
    return read_stored(spark, path)


def load_newer(spark: SparkSession, path: str, staging: DataFrame, keys: Sequence[str],
               watermark_col: str = "load_date") -> DataFrame:
    """Incremental load: upsert staging rows newer than the table's latest ``watermark_col``; return the table."""
    _append_counts(spark, path, TB.load_incremental(spark, path, staging, keys, watermark_col))
    return read_stored(spark, path)


def append_with_new_columns(spark: SparkSession, batch: DataFrame, path: str, declared) -> DataFrame:
    """Append ``batch`` to the table at ``path``, adding its new columns; return the table in declared order."""
    TB.append_evolving(batch, path)
    return TB.read_evolved(spark, path, declared)


def refresh_summary(spark: SparkSession, stored_path: str, all_fact: DataFrame, changed_fact: DataFrame) -> DataFrame:
    """Merge recomputed (product, warehouse) series into the stored daily summary; return the stored result."""
    from stockroom.operators.summaries import refresh_daily_summary

    ensure_checkpoint_dir(spark)
    stored = read_table(spark, stored_path)
    merged = refresh_daily_summary(stored, all_fact, changed_fact).checkpoint(eager=True)
    write_table(merged, stored_path)
    return read_table(spark, stored_path)
