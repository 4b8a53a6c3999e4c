"""Exact de-duplication against a persistent index of text digests, with DataFrame functions alone.

The index is a table of digests, bucketed and sorted by digest, that outlives the run. New
documents are digested, grouped, and matched with it by a sort-merge anti-join: what it
doesn't hold yet is appended, so the index itself is never rewritten or shuffled. Texts
are equal when they are so after each run of white space has become one space.

A null text counts as empty. Of equal texts in one batch the row with the smallest id stays,
of rows that also share the id any one; null ids come last. Texts that an earlier batch
brought keep the id they have in the index, and none of their new rows stays. An empty table
gives no rows and adds nothing. Other columns play no part.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.rows import repeat_rows, with_row_key
from stockroom.llm.text_arrays import quoted
from stockroom.session import ensure_checkpoint_dir
from stockroom.sources.tables import table_exists


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of white space are single spaces, in lower-case hexadecimal."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def open_index(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None) -> str:
    """The name under which this session's catalog has the index stored at ``path``, which is made if need be.

    ``buckets`` counts only for a new index; without it there are as many as shuffle
    partitions. A bucket should fit a task's memory when the index has grown.
    """
    layout = f"{path}/layout"
    if not table_exists(spark, layout):
        number = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(number).alias("buckets")).coalesce(1).write.parquet(layout)
    number = spark.read.parquet(layout).first()["buckets"]
    name = "text_digests_" + hashlib.sha256(path.encode()).hexdigest()[:24]
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {number} BUCKETS LOCATION '{location}/digests'")
    spark.catalog.refreshTable(name)  # other sessions may have appended to it
    return name


def _judged(docs: DataFrame, path: str, batch: str, text_col: str, id_col: str, carry: list[str],
            buckets: int | None) -> DataFrame:
    """``id``, ``carry``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` of every row of ``docs``."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # Narrow rows, kept so that the texts are read once and each row has a fixed place.
    rows = docs.select(F.col(quoted(id_col)).alias("id"), *carry,
                       F.unhex(text_digest(F.col(quoted(text_col)))).alias("digest")).checkpoint()
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    groups = rows.groupBy("digest").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
        F.coalesce(F.min_by("place", "id"), F.min("place")).alias("first_place")).checkpoint()
    index = open_index(spark, path, docs.schema[id_col].dataType.simpleString(), buckets)
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    fresh.select("digest", "keep_id", F.lit(batch).alias("batch")).write.insertInto(index)
    # A batch that is added again finds its own digests there and is judged as the first time.
    earlier = spark.table(index).where(F.col("batch") != batch).select(
        "digest", F.col("keep_id").alias("earlier_id"), F.lit(True).alias("seen"))
    # Kept so that the join below sees two plain tables, whose hot keys Spark splits at run time.
    verdicts = groups.join(earlier.hint("merge"), "digest", "left").select(
        "digest", F.when(F.col("seen"), F.col("earlier_id")).otherwise(F.col("keep_id")).alias("keep_id"), "group_size",
        F.when(F.col("seen").isNull(), F.col("first_place")).alias("kept_place")).checkpoint()
    kept = F.coalesce(F.col("place") == F.col("kept_place"), F.lit(False))
    return rows.join(verdicts, "digest").select("id", *carry, "digest", "keep_id", "group_size", kept.alias("kept"))


def find_copies(docs: DataFrame, path: str, batch: str, text_col: str = "text", id_col: str = "doc_id",
                buckets: int | None = None) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size`` (in this batch), ``kept`` and ``text_sha256``.

    ``path`` holds the index, and ``batch`` names this delivery in it. No text is shuffled.
    """
    judged = _judged(docs, path, batch, text_col, id_col, [], buckets)
    return judged.select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def new_texts(docs: DataFrame, path: str, batch: str, text_col: str = "text", id_col: str = "doc_id",
              buckets: int | None = None) -> DataFrame:
    """``docs`` with one row left of each text that no earlier batch brought."""
    keyed, keys = with_row_key(docs, id_col, text_col)
    judged = _judged(keyed, path, batch, text_col, id_col, keys, buckets)
    counts = judged.groupBy(*keys).agg(F.count(F.lit(1)).alias("found"), F.max(F.col("kept").cast("int")).alias("times"))
    return repeat_rows(keyed, keys, counts)
