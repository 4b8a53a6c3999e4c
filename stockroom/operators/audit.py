"""Operational analytics over load audits and error logs.

``batch_audit`` turns the landed rows of a table into the audit log its loads
would have written: one row per landing batch (the rows that landed in the
same hour), with rows read, rejected and processed, start and end time,
duration, status and quality score. ``error_events`` is the matching error
log: one row per rule violation, marked RESOLVED when a later delivery of the
same key passes every rule. Both are grouped aggregates over the data; the
reports below (summaries, durations, alerts, trends, resolution) read them
like any stored log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.context import DEFAULT_AS_OF
from stockroom.functions.columns import utc_date
from stockroom.functions.keys import carried, next_after
from stockroom.operators import rules as R
from stockroom.schemas import SILVER_KEYS

# Compute price per hour of load time, for the cost column of the audit log.
COST_PER_HOUR = 0.55


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def batch_audit(flagged: Mapping[str, DataFrame], cost_per_hour: float = COST_PER_HOUR) -> DataFrame:
    """One audit row per (table, landing hour) from raw rows flagged with ``_violation``.

    status is SUCCESS when every row passes, SUCCESS_WITH_WARNINGS when some
    are rejected, FAILED when none passes; the message of a failed batch names
    its most common broken rule.
    """
    frames = []
    for table, df in flagged.items():
        bad = F.col("_violation").isNotNull()
        g = df.groupBy(F.date_trunc("hour", "load_timestamp").alias("batch_start")).agg(
            F.count(F.lit(1)).alias("records_read"),
            F.sum(F.when(bad, 1).otherwise(0)).alias("records_rejected"),
            F.min("load_timestamp").alias("start_time"),
            F.max("load_timestamp").alias("end_time"),
            F.mode(F.col("_violation.rule")).alias("_top_rule"),
        )
        frames.append(g.select(F.lit(table).alias("process_name"), F.lit(table).alias("source_table"), "*"))
    a = _union(frames)
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    status = (F.when(F.col("records_rejected") == F.col("records_read"), "FAILED")
              .when(F.col("records_rejected") > 0, "SUCCESS_WITH_WARNINGS").otherwise("SUCCESS"))
    return a.select(
        F.concat_ws("_", "process_name", F.date_format("batch_start", "yyyyMMddHH")).alias("run_id"),
        "process_name", "source_table", "start_time", "end_time",
        duration.cast("double").alias("duration_seconds"),
        F.col("records_read").cast("long"), F.col("records_rejected").cast("long"),
        (F.col("records_read") - F.col("records_rejected")).cast("long").alias("records_processed"),
        status.alias("status"),
        (F.lit(100.0) * (F.col("records_read") - F.col("records_rejected")) / F.col("records_read"))
        .cast("double").alias("data_quality_score"),
        (duration / 3600.0 * F.lit(cost_per_hour)).cast("double").alias("estimated_cost"),
        F.when(F.col("records_rejected") == F.col("records_read"),
               F.concat(F.lit("Validation failed for table "), F.col("source_table"), F.lit(": every row broke "),
                        F.coalesce(F.col("_top_rule"), F.lit("a rule")))).alias("error_message"),
    )


def error_events(flagged: Mapping[str, DataFrame]) -> DataFrame:
    """Error-log rows for every violation, with the time a later passing delivery of the key resolved it.

    The first later passing delivery of each key is found by
    :func:`~stockroom.functions.keys.next_after`, which splits a key with
    very many deliveries over several tasks.
    """
    frames = []
    for table, df in flagged.items():
        keys = SILVER_KEYS[table]
        d = next_after(df.select(*keys, "load_timestamp", "_violation"), keys, "load_timestamp",
                       F.col("_violation").isNull(), "_resolved")
        frames.append(d.filter(F.col("_violation").isNotNull()).select(
            F.lit(table).alias("source_table"),
            R.record_identifier(keys).alias("record_identifier"),
            F.col("_violation.rule").alias("validation_rule"),
            F.col("_violation.error_type").alias("error_type"),
            F.col("_violation.severity").alias("severity_level"),
            F.col("_violation.column").alias("error_column"),
            F.col("_violation.value").alias("error_value"),
            F.col("load_timestamp").alias("error_timestamp"),
            F.when(F.col("_resolved").isNotNull(), "RESOLVED").otherwise("OPEN").alias("resolution_status"),
            F.col("_resolved").alias("resolved_timestamp"),
        ))
    return _union(frames)


def run_summary(audit: DataFrame, day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For one day of runs: operations, successes and failures (by status prefix), rows, mean time, cost, success rate."""
    d = audit.filter(utc_date("start_time") == F.lit(day))
    ok = F.col("status").startswith("SUCCESS")
    agg = d.agg(
        F.count(F.lit(1)).alias("total_operations"),
        F.count_if(ok).alias("successful_operations"),
        F.count_if(F.col("status").startswith("FAILED")).alias("failed_operations"),
        F.sum("records_read").alias("records_read"),
        F.sum("records_processed").alias("records_processed"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.sum("estimated_cost").alias("total_cost"),
    )
    return agg.select(
        F.lit(day).alias("run_date"),
        F.col("total_operations").cast("long"), F.col("successful_operations").cast("long"),
        F.col("failed_operations").cast("long"),
        F.coalesce(F.col("records_read"), F.lit(0)).cast("long").alias("records_read"),
        F.coalesce(F.col("records_processed"), F.lit(0)).cast("long").alias("records_processed"),
        F.col("avg_duration_seconds").cast("double"),
        F.coalesce(F.col("total_cost"), F.lit(0.0)).cast("double").alias("total_cost"),
        F.when(F.col("total_operations") > 0,
               F.lit(100.0) * F.col("successful_operations") / F.col("total_operations"))
        .cast("double").alias("success_rate"))


def process_durations(audit: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per process over the last ``days`` days: mean and longest duration and run count, slowest first."""
    lo = as_of - dt.timedelta(days=days - 1)
    return (audit.filter(utc_date("start_time").between(F.lit(lo), F.lit(as_of)))
            .groupBy("process_name").agg(
                F.avg("duration_seconds").cast("double").alias("avg_duration_seconds"),
                F.max("duration_seconds").cast("double").alias("max_duration_seconds"),
                F.count(F.lit(1)).cast("long").alias("run_count"))
            .orderBy(F.desc("avg_duration_seconds"), "process_name"))


def run_alerts(audit: DataFrame, slow_factor: float = 2.0, slow_seconds: float = 3600.0,
               volume_tolerance: float = 0.25, reject_share: float = 0.05, min_score: float = 80.0,
               max_gap_hours: float = 2.0) -> DataFrame:
    """Alerts per run: slow, off its usual volume, many rejects, low score, or no recent successful load.

    "Usual" is the mean over the process's earlier runs (a running window per
    process, ordered by start time); the first run of a process has no
    baseline and raises no duration or volume alert. A stale alert fires when
    the previous successful run of the process ended more than
    ``max_gap_hours`` before this run started.
    """
    earlier = Window.partitionBy("process_name").orderBy("start_time").rowsBetween(Window.unboundedPreceding, -1)
    ok = F.col("status").startswith("SUCCESS")
    a = audit.select(
        "*",
        F.avg("duration_seconds").over(earlier).alias("_avg_dur"),
        F.avg("records_read").over(earlier).alias("_avg_rows"),
        F.max(F.when(ok, F.col("end_time"))).over(earlier).alias("_last_ok"),
    )
    gap_h = (F.unix_micros("start_time") - F.unix_micros("_last_ok")) / F.lit(3.6e9)
    alerts = F.array(
        F.when((F.col("duration_seconds") > F.lit(slow_factor) * F.col("_avg_dur"))
               | (F.col("duration_seconds") > F.lit(slow_seconds)), F.lit("SLOW_RUN")),
        F.when(F.abs(F.col("records_read") - F.col("_avg_rows")) > F.lit(volume_tolerance) * F.col("_avg_rows"),
               F.lit("VOLUME_ANOMALY")),
        F.when(F.col("records_rejected") > F.lit(reject_share) * F.col("records_read"), F.lit("HIGH_REJECTS")),
        F.when(F.col("data_quality_score") < F.lit(min_score), F.lit("LOW_QUALITY_SCORE")),
        F.when(gap_h > F.lit(max_gap_hours), F.lit("NO_RECENT_SUCCESS")),
    )
    return a.select("run_id", "process_name", "start_time", "duration_seconds", "records_read",
                    "records_rejected", "data_quality_score", F.explode(alerts).alias("alert_type")).filter(
        F.col("alert_type").isNotNull())


# Failure classes, tried in order on the lower-cased message: (word, class).
ERROR_CLASSES = [
    ("connection", "CONNECTION_ERROR"),
    ("authentication", "AUTH_ERROR"),
    ("permission", "PERMISSION_ERROR"),
    ("table", "TABLE_ERROR"),
    ("delta", "STORAGE_ERROR"),
]


def error_category(c: str | Column) -> Column:
    """Class of a failure message: the first word of ``ERROR_CLASSES`` it contains, else UNKNOWN_ERROR."""
    msg = F.lower(F.col(c) if isinstance(c, str) else c)
    out = None
    for word, cls in ERROR_CLASSES:
        out = (F.when(msg.contains(word), cls) if out is None else out.when(msg.contains(word), cls))
    return out.otherwise("UNKNOWN_ERROR")


def failed_runs(job_runs: DataFrame) -> DataFrame:
    """(run_id, job_name, message, error_category) of each run whose status begins with 'failed'; copies count once."""
    failed = job_runs.distinct().filter(F.lower("status").startswith("failed"))
    return failed.select("run_id", "job_name", "message",
                         F.coalesce(error_category("message"), F.lit("UNKNOWN_ERROR")).alias("error_category"))


def error_trend(errors: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Errors per (table, day, severity, type) over the last ``days`` days, newest and largest first."""
    lo = as_of - dt.timedelta(days=days - 1)
    day = utc_date("error_timestamp")
    return (errors.filter(day.between(F.lit(lo), F.lit(as_of)))
            .groupBy("source_table", day.alias("error_date"), "severity_level", "error_type")
            .agg(F.count(F.lit(1)).cast("long").alias("error_count"))
            .orderBy(F.desc("error_date"), F.desc("error_count"), "source_table", "severity_level", "error_type"))


def resolution_stats(errors: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per (table, error type) over the last ``days`` days: errors, share resolved, mean days to resolve."""
    lo = as_of - dt.timedelta(days=days - 1)
    resolved = F.col("resolution_status") == "RESOLVED"
    to_fix = (F.unix_micros("resolved_timestamp") - F.unix_micros("error_timestamp")) / F.lit(86_400e6)
    return (errors.filter(utc_date("error_timestamp").between(F.lit(lo), F.lit(as_of)))
            .groupBy("source_table", "error_type").agg(
                F.count(F.lit(1)).cast("long").alias("error_count"),
                (F.count_if(resolved) / F.count(F.lit(1))).cast("double").alias("resolved_share"),
                F.avg(F.when(resolved, to_fix)).cast("double").alias("avg_days_to_resolve")))


def job_outages(job_runs: DataFrame, recovery_hours: int = 24) -> DataFrame:
    """One row per outage of a load job: an unbroken series of failed runs, and the successful run that ended it.

    Failed runs belong together when the same successful run came last before
    them. That run, and the next one, are carried along the runs of each job in
    order, so the history of a busy job may span many tasks. Runs that neither
    succeeded nor failed are passed over, and exact copies count once.
    """
    status = F.lower("status")
    runs = job_runs.filter(status.startswith("success") | status.startswith("failed")).select(
        "run_id", "job_name", "started_at", status.startswith("failed").alias("_failed")).distinct()
    runs = runs.withColumns({"_success": F.when(~F.col("_failed"), F.col("run_id")),
                             "_success_at": F.when(~F.col("_failed"), F.col("started_at"))})
    placed = carried(runs, ["job_name"], ["started_at", "run_id"], before={"_previous": "_success"},
                     after={"recovered_at": "_success_at"})
    outages = placed.filter("_failed").groupBy("job_name", "_previous").agg(
        F.min(F.struct("started_at", "run_id")).alias("_first"), F.count(F.lit(1)).alias("failed_runs"),
        F.min("recovered_at").alias("recovered_at"))
    in_time = F.col("recovered_at") <= F.col("_first.started_at") + F.make_dt_interval(hours=F.lit(recovery_hours))
    return outages.select(F.col("_first.run_id").alias("first_run_id"), "job_name",
                          F.col("_first.started_at").alias("outage_start"), "failed_runs", "recovered_at",
                          F.coalesce(in_time, F.lit(False)).alias("recovered_in_time"))


# DuckDB statement of job_outages over the run history, for tests.
JOB_OUTAGES_SQL = """
WITH runs AS (
  SELECT DISTINCT run_id, job_name, started_at, lower(status) LIKE 'failed%' AS failed
  FROM job_runs WHERE lower(status) LIKE 'failed%' OR lower(status) LIKE 'success%'),
counted AS (
  SELECT *, COUNT(*) FILTER (WHERE NOT failed) OVER (PARTITION BY job_name ORDER BY started_at, run_id) AS successes
  FROM runs),
outages AS (
  SELECT job_name, successes, FIRST(run_id ORDER BY started_at, run_id) AS first_run_id, MIN(started_at) AS outage_start,
         COUNT(*) AS failed_runs
  FROM counted WHERE failed GROUP BY job_name, successes)
SELECT first_run_id, o.job_name, outage_start, failed_runs, r.started_at AS recovered_at,
       COALESCE(r.started_at <= outage_start + INTERVAL 24 HOUR, FALSE) AS recovered_in_time
FROM outages o LEFT JOIN counted r ON r.job_name = o.job_name AND NOT r.failed AND r.successes = o.successes + 1
"""
