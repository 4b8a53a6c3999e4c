"""Keyed tables stored in hash buckets, so that a merge rewrites only the buckets its rows fall in.

A table is a Parquet folder partitioned by ``_bucket``. The number of buckets
is a power of two, and a bucket's number tells it: with n buckets they are
numbered n to 2n - 1. A table whose buckets have grown too large is cut finer
the next time it is merged into, so the cost of a merge keeps following the
batch, not the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir

BUCKET = "_bucket"
FIRST_BUCKETS = 16
BUCKET_ROWS = 2_000_000  # rows that a bucket should hold at most, on average


def table_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def buckets_for(rows: int) -> int:
    """Number of buckets for a table of so many rows."""
    buckets = FIRST_BUCKETS
    while rows > BUCKET_ROWS * buckets:
        buckets *= 2
    return buckets


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Number of the bucket that a row's key falls in."""
    return (F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)) + buckets).cast("int")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table without its bucket column; tables that aren't in buckets are read as they are."""
    return spark.read.parquet(path).drop(BUCKET)


@dataclass
class BucketMerge:
    """New content for the buckets of a table that a batch touches, complete but not written yet."""

    path: str
    stored: DataFrame  # what the touched buckets hold so far
    merged: DataFrame
    whole: bool  # whether all buckets are written anew

    def write(self) -> None:
        mode = "static" if self.whole else "dynamic"
        # Rebalancing deals rows by bucket too, but lets a bucket with a very frequent key be written by several tasks.
        (self.merged.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy(BUCKET).parquet(self.path))


def plan_merge(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
               merge: Callable[[DataFrame, DataFrame], DataFrame], first_buckets: int = FIRST_BUCKETS,
               only_written: bool = False, in_place: bool = False) -> BucketMerge:
    """Merge ``batch`` into the touched buckets of the table at ``path``, which need not exist yet.

    ``merge`` gets the stored rows of those buckets and the batch, and returns
    their new rows; it must not drop all rows of a bucket. The result is pinned
    by a checkpoint, so that writing never reads the files it replaces. A new
    table replaces none: callers that do nothing but write the result, from a
    batch that is stored already, save that copy with ``only_written``. With
    ``in_place`` they save it too where the table keeps its number of buckets:
    new bucket folders take the place of the old ones only when all tasks are done.
    """
    ensure_checkpoint_dir(spark)
    stored = spark.read.parquet(path) if table_exists(spark, path) else None
    buckets, wanted = first_buckets, first_buckets
    if stored is not None:
        # Reads no column but the one in the folder names.
        number = stored.agg(F.max(BUCKET)).first()[0] if BUCKET in stored.columns else None
        buckets = 1 << (number.bit_length() - 1) if number else 0
        wanted = max(buckets, first_buckets)
        while stored.count() > BUCKET_ROWS * wanted:
            wanted *= 2
    whole = buckets != wanted or stored is None
    if stored is None:
        held = batch.limit(0)  # known to be empty before the merge runs, so joins with it fall away
    elif whole:
        held = stored.drop(BUCKET)
    else:
        # One number per bucket at most; as a filter on the folder names it keeps the others from being read.
        touched = [r[0] for r in batch.select(key_bucket(keys, buckets)).distinct().collect()]
        held = stored.filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
    merged = merge(held, batch).withColumn(BUCKET, key_bucket(keys, wanted))
    if not (only_written and (stored is None or (in_place and not whole))):
        merged = merged.checkpoint(eager=True)
    return BucketMerge(path, held, merged, whole)
