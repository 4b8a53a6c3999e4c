"""Stock per product and warehouse, kept current as counts and movements land.

Both feeds are read as one stream of events. What is kept between batches is
small: for each product and warehouse the latest count, and the movements since
then. Every batch is merged into these and the stock of the touched buckets is
worked out anew from them. So neither the order in which files land nor a batch
that is processed twice changes the result, and a late movement counts like any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.facts import movement_type
from stockroom.schemas import RAW_SCHEMAS
from stockroom.session import ensure_checkpoint_dir
from stockroom.sources.buckets import BUCKET, BucketMerge, plan_merge, table_exists

PAIR = ["product_id", "warehouse_id"]
LIVE_STOCK = ("product_id long, warehouse_id long, counted_at timestamp, counted_quantity int, net_movement long, "
              "current_stock long")


def stock_events(counts: DataFrame, movements: DataFrame) -> DataFrame:
    """Counts (``counted`` is filled) and movements (``change`` is filled) in one table.

    Left out are counts without a warehouse or with a negative quantity, and
    movements that change nothing: transfers, unknown types, missing quantities
    and negative receipts or issues. Adjustments may be negative.
    """
    counted = counts.filter(F.col("warehouse_id").isNotNull() & (F.col("quantity_available") >= 0)).select(
        *PAIR, F.col("load_timestamp").alias("at"), F.col("inventory_id").alias("event_id"),
        F.col("quantity_available").alias("counted"), F.lit(None).cast("long").alias("change"))
    kind, quantity = movement_type("movement_type"), F.col("quantity").cast("long")
    change = (F.when(kind == "ADJUSTMENT", quantity)
              .when((kind == "INBOUND") & (quantity > 0), quantity)
              .when((kind == "OUTBOUND") & (quantity > 0), -quantity))
    moved = movements.select(*PAIR, F.col("movement_timestamp").alias("at"), F.col("movement_id").alias("event_id"),
                             F.lit(None).cast("int").alias("counted"), change.alias("change"))
    return counted.unionByName(moved.filter(F.col("change") != 0))


def open_events(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The latest count of each pair and the movements after it; all movements where nothing was counted yet."""
    events = stored.unionByName(batch)
    latest = F.max_by(F.struct(*events.columns), F.struct("at", "event_id"))
    counts = events.filter(F.col("counted").isNotNull()).groupBy(*PAIR).agg(latest.alias("_count")).select("_count.*")
    since = counts.select(*PAIR, F.col("at").alias("_since"))
    moves = events.filter(F.col("change").isNotNull()).dropDuplicates([*PAIR, "event_id"]).join(since, PAIR, "left")
    return counts.unionByName(moves.filter(F.col("_since").isNull() | (F.col("at") > F.col("_since"))).drop("_since"))


def stock_now(events: DataFrame) -> DataFrame:
    """Current stock of every counted pair, from its open events in their buckets."""
    pairs = events.groupBy(BUCKET, *PAIR).agg(
        F.max(F.when(F.col("counted").isNotNull(), F.col("at"))).alias("counted_at"),
        F.max("counted").alias("counted_quantity"),
        F.coalesce(F.sum("change"), F.lit(0)).cast("long").alias("net_movement"))
    return pairs.filter(F.col("counted_at").isNotNull()).withColumn(
        "current_stock", F.col("counted_quantity") + F.col("net_movement"))


def take_events(spark: SparkSession, batch: DataFrame, out_dir: str) -> None:
    """Merge one batch of events into the open ones and update ``live_stock`` in the buckets it touches."""
    ensure_checkpoint_dir(spark)
    rows = batch.checkpoint(eager=True)
    if rows.isEmpty():
        return
    plan = plan_merge(spark, f"{out_dir}/open_events", rows, PAIR, open_events)
    # The result goes first: if the job dies in between, the batch is processed again and touches the same buckets.
    BucketMerge(f"{out_dir}/live_stock", plan.stored, stock_now(plan.merged), plan.whole).write()
    plan.write()


def follow_stock(spark: SparkSession, counts_dir: str, movements_dir: str, out_dir: str,
                 files_per_batch: int | None = None) -> None:
    """Take in all files landed so far in both folders, batch by batch; then stop.

    A later start continues with the files that have landed since.
    """
    def landed(folder: str, table: str) -> DataFrame:
        reader = spark.readStream.schema(RAW_SCHEMAS[table])
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)

    events = stock_events(landed(counts_dir, "inventory"), landed(movements_dir, "stock_movements"))
    (events.writeStream.foreachBatch(lambda rows, _: take_events(spark, rows, out_dir))
     .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination())


def read_live_stock(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored stock per product and warehouse; empty before anything was counted."""
    path = f"{out_dir}/live_stock"
    if not table_exists(spark, path):
        return spark.createDataFrame([], LIVE_STOCK)
    return spark.read.schema(f"{LIVE_STOCK}, {BUCKET} int").parquet(path).drop(BUCKET)
