"""Streaming ingest: pick up landed files as they arrive and upsert each micro-batch into a keyed table.

The stream reads a folder with the declared schema (no inference) and a
checkpoint, so a stopped query resumes where it left off and never takes a
file twice. Each micro-batch is merged by key, the latest ``load_timestamp``
winning (ties are exact copies). The target is stored in hash buckets of the
key: a batch reads and rewrites only the buckets its keys fall in, so the cost
of a batch follows the batch, not the whole table. Every batch has one audit
row under its batch id; re-running a batch after a failure is harmless because the merge is
idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.session import ensure_checkpoint_dir
from stockroom.sources.buckets import FIRST_BUCKETS, plan_merge, read_stored

def merge_latest(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_col: str = "load_timestamp") -> DataFrame:
    """Stored rows replaced by the batch's latest row per key when that row is as late or later; new keys added."""
    # Latest row per key by a max_by aggregate, which combines map-side: a key repeated across a
    # large share of the batch is reduced before the shuffle instead of filling one window task.
    # The ordering struct is never NULL, so a key whose rows all lack a time stamp keeps one row.
    latest = F.max_by(F.struct(*[F.col(c) for c in batch.columns]),
                      F.struct(F.col(order_col).isNotNull(), F.col(order_col)))
    incoming = batch.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(latest.alias("_r")).select("_r.*")
    current = stored.select(*keys, F.col(order_col).alias("_stored_ts"))
    winners = incoming.join(current, list(keys), "left").filter(
        F.col("_stored_ts").isNull() | (F.col(order_col) >= F.col("_stored_ts"))).drop("_stored_ts")
    kept = stored.join(winners.select(*keys), list(keys), "left_anti")
    return kept.unionByName(winners.select(*stored.columns))


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, keys: Sequence[str],
                 buckets: int, audit_path: str) -> None:
    """Merge one micro-batch into the bucketed table at ``target`` and write its audit row."""
    ensure_checkpoint_dir(spark)
    staged = batch.checkpoint(eager=True)
    plan_merge(spark, target, staged, keys, lambda stored, rows: merge_latest(stored, rows, keys), buckets).write()
    audit = staged.agg(F.count(F.lit(1)).cast("long").alias("rows_received")).withColumn("processed_at", F.current_timestamp())
    # A batch that is processed again replaces its own audit row.
    audit.coalesce(1).write.mode("overwrite").parquet(f"{audit_path}/batch_id={batch_id}")


def stream_upsert(spark: SparkSession, landing_dir: str, schema: T.StructType, target: str, checkpoint: str,
                  keys: Sequence[str], buckets: int = FIRST_BUCKETS, files_per_batch: int | None = None) -> None:
    """Process every file landed in ``landing_dir`` so far, upserting each batch into ``target``; then stop.

    Runs with the available-now trigger: it takes what has landed, in
    batches of ``files_per_batch`` files, and returns. Started again later
    with the same ``checkpoint`` it continues with the files that arrived
    since.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    audit_path = target.rstrip("/") + "_audit"
    query = (reader.parquet(landing_dir).writeStream
             .foreachBatch(lambda df, bid: upsert_batch(spark, df, bid, target, keys, buckets, audit_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The stream's target table without its bucket column."""
    return read_stored(spark, target)
