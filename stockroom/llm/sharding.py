"""Sharding over fixed virtual slots, with DataFrame functions alone.

A hash puts every record into one of a few thousand slots. Bytes are added up per slot,
and a small table says which shard holds which slot. That table has versions: when shards
are added or slots have grown unevenly, only the slots that a shard holds beyond an even
share are given to others, and all records of other slots stay where they are.

A null text counts as no bytes. Rows that repeat a record share its slot. An empty table
gives an empty map and no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.text_arrays import fresh_name, quoted
from stockroom.session import ensure_checkpoint_dir

SLOTS = 8192
ROW_BYTES = 16  # what a record takes beside its text


def record_slot(id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> Column:
    """The slot of a record."""
    return F.pmod(F.xxhash64(id_col, text_col), F.lit(slots)).cast("int")


def record_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text and a fixed amount for the rest of the row."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long")


def edit_map(weights: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: (version, slot, shard, bytes, rows).

    ``weights`` has ``slot``, ``bytes`` and ``rows``. Without ``current`` all slots are
    placed anew; else each shard keeps its slots up to an even share of the bytes. What is
    to be placed goes to the shard with the fewest bytes, largest slots first.
    """
    if current is None:
        held = weights.withColumns({"shard": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        held = weights.join(current.select("slot", "shard", "version"), "slot", "left")
    even = held.agg(F.sum("bytes").alias("all_bytes"), F.coalesce(F.max("version"), F.lit(0)).alias("old"))
    order = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    # One row per slot, so all of this is small whatever the number of records.
    held = held.drop("version").join(F.broadcast(even.withColumn("one", F.lit(1))), F.col("one") == 1).withColumn(
        "stays", F.coalesce((F.col("shard") < shards)
                            & (F.sum("bytes").over(order) <= F.ceil(F.col("all_bytes") / shards)), F.lit(False)))
    slot = F.struct((-F.col("bytes")).alias("less"), "slot", "rows", F.when(F.col("stays"), F.col("shard")).alias("shard"))
    gathered = held.groupBy("old").agg(F.array_sort(F.collect_list(slot)).alias("slots"))
    loads = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.struct(
        F.aggregate(F.filter("slots", lambda s: s["shard"] == k), F.lit(0).cast("long"), lambda n, s: n - s["less"])
        .alias("bytes"), k.alias("shard"))))

    def place(state: Column, slot: Column) -> Column:
        least = state["loads"][0]
        grown = F.struct((least["bytes"] - slot["less"]).alias("bytes"), least["shard"].alias("shard"))
        return F.struct(
            F.array_sort(F.concat(F.slice(state["loads"], 2, shards), F.array(grown))).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["slot"].alias("slot"), least["shard"].alias("shard"),
                                                       slot["less"].alias("less"), slot["rows"].alias("rows"))))
            .alias("placed"))

    entry = "array<struct<slot:int,shard:int,less:bigint,rows:bigint>>"
    start = F.struct(loads.alias("loads"), F.array().cast(entry).alias("placed"))
    placed = F.aggregate(F.filter("slots", lambda s: s["shard"].isNull()), start, place)["placed"]
    stayed = F.transform(F.filter("slots", lambda s: s["shard"].isNotNull()),
                         lambda s: F.struct(s["slot"], s["shard"], s["less"], s["rows"])).cast(entry)
    return gathered.select((F.col("old") + 1).alias("version"), F.explode(F.concat(stayed, placed)).alias("s")).select(
        "version", "s.slot", "s.shard", (-F.col("s.less")).alias("bytes"), "s.rows")


def slot_weights(records: DataFrame) -> DataFrame:
    """Bytes and rows per slot of records that have ``slot`` and ``size``."""
    return records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def store_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the stored maps; earlier versions stay."""
    slot_map.coalesce(1).write.partitionBy("version").mode("append").parquet(path)


def latest_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest version among the stored maps."""
    maps = spark.read.schema("slot int, shard int, bytes long, rows long, version int").parquet(path)
    return maps.join(maps.agg(F.max("version").alias("version")), "version")


def shard_rows(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
               slots: int = SLOTS, out: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in column ``out``, by a map stored under ``path``.

    A map that is already stored there is edited to fit, not made anew. A column of ``docs``
    named like ``out`` is replaced. No text is shuffled.
    """
    spark = docs.sparkSession
    sized = docs.select(record_slot(id_col, text_col, slots).alias("slot"), record_bytes(text_col).alias("size"))
    slot_map = _next_map(spark, slot_weights(sized), path, shards)
    slot, shard = fresh_name(docs, "slot"), fresh_name(docs, "held_by")
    held = slot_map.select(F.col("slot").alias(slot), F.col("shard").alias(shard))
    # At most one row per slot.
    joined = docs.join(F.broadcast(held), record_slot(id_col, text_col, slots) == F.col(slot))
    return joined.select(*[F.col(quoted(c)) for c in docs.columns if c.lower() != out.lower()], F.col(shard).alias(out))


def numbered_rows(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Id, ``size``, ``text_crc32``, ``shard``, ``place`` (0, 1, 2 ... within the shard) and ``virtual_slot``.

    Places follow slots, and ids within a slot. Each slot is numbered by itself, and the
    map gives the rows of the slots before it, so no task sees a whole shard.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    records = docs.select(F.col(id_col).alias("id"), record_bytes(text_col).alias("size"),
                          F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"),
                          record_slot(id_col, text_col, slots).alias("slot")).checkpoint()
    slot_map = _next_map(spark, slot_weights(records), path, shards)
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    held = slot_map.select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("slot").orderBy("id", "text_crc32", "size"))
    # At most one row per slot.
    return records.withColumn("n", inside).join(F.broadcast(held), "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("earlier") + F.col("n") - 1).alias("place"), F.col("slot").alias("virtual_slot"))


def _next_map(spark: SparkSession, weights: DataFrame, path: str, shards: int) -> DataFrame:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    current = latest_map(spark, path).checkpoint() if stored else None
    store_map(edit_map(weights, shards, current), path)
    return latest_map(spark, path)
