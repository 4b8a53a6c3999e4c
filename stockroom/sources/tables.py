"""Stored tables: upsert, incremental load, schema-evolving append and table upkeep.

Tables are Parquet folders; those merged into by key are stored in hash buckets
(see :mod:`stockroom.sources.buckets`). A merge builds the complete new content
of the buckets it touches first and pins it with a reliable ``checkpoint()`` (in
the folder the cluster names in ``spark.checkpoint.dir``) before they are
overwritten, so the write never reads the files it replaces and a lost executor
recomputes from the checkpoint, not from a half-written table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.session import ensure_checkpoint_dir
from stockroom.sources.buckets import plan_merge, read_stored, table_exists


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once."""


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if table_exists(spark, path):
        return read_stored(spark, path)
    return spark.createDataFrame([], schema)


def merge_upsert(stored: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace stored rows of the same key whole; new keys are inserted; others are kept."""
    keep = stored.join(source.select(*keys), list(keys), "left_anti")
    return keep.unionByName(source.select(*stored.columns) if set(stored.columns) == set(source.columns) else source,
                            allowMissingColumns=True)


def assert_unique(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a key repeats in ``source`` (reads only one offending key)."""
    repeated = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateKeyError(f"merge source repeats key {[repeated[0][k] for k in keys]}")


def upsert(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Merge ``source`` into the bucketed table at ``path`` by ``keys``, rewriting only the buckets it touches.

    Returns rows inserted, updated and the table's rows after the merge. A
    source with a repeated key raises before anything is written.
    """
    ensure_checkpoint_dir(spark)
    source = source.checkpoint(eager=True)
    assert_unique(source, keys)
    obs = Observation("upsert")

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        matched = stored.select(*keys).withColumn("_matched", F.lit(True))
        flagged = batch.join(matched, list(keys), "left").observe(
            obs, F.sum(F.when(F.col("_matched"), 1).otherwise(0)).alias("updated"), F.count(F.lit(1)).alias("incoming"))
        return merge_upsert(stored, flagged.drop("_matched").select(*batch.columns), keys)

    plan_merge(spark, path, source, keys, merge, only_written=True).write()
    updated, incoming = int(obs.get.get("updated") or 0), int(obs.get.get("incoming") or 0)
    return {"rows_inserted": incoming - updated, "rows_updated": updated,
            "rows_after": spark.read.parquet(path).count()}


def load_incremental(spark: SparkSession, path: str, staging: DataFrame, keys: Sequence[str],
                     watermark_col: str = "load_date") -> dict[str, int]:
    """Upsert only staging rows newer than the stored table's latest ``watermark_col``; an empty table takes all."""
    stored = read_or_empty(spark, path, staging.schema)
    # A single value: the stored table's watermark.
    latest = stored.agg(F.max(watermark_col)).first()[0]
    newer = staging if latest is None else staging.filter(F.col(watermark_col) > F.lit(latest))
    return upsert(spark, path, newer, keys)


def append_evolving(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append ``df`` to the table at ``path``, adding its new columns; older rows read them as NULL.

    ``mode="overwrite"`` replaces the schema along with the rows instead.
    """
    df.write.mode(mode).option("mergeSchema", "true").parquet(path)


def read_evolved(spark: SparkSession, path: str, declared: T.StructType | None = None) -> DataFrame:
    """Read a table whose files differ in columns, merged into one schema (declared order when given)."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if declared is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields])
    return df


def compact_file_count(rows: int) -> int:
    """Files for a rewrite of ``rows`` rows: min(200, rows // 50,000) above 1M, 20 above 100k, else 1."""
    if rows > 1_000_000:
        return min(200, rows // 50_000)
    if rows > 100_000:
        return 20
    return 1


def compact(df: DataFrame, path: str, rows: int | None = None) -> int:
    """Rewrite ``df`` at ``path`` into the file count its size calls for; returns that count.

    ``rows`` may be passed when known (a Parquet count reads only footers).
    """
    n = df.count() if rows is None else rows
    files = compact_file_count(n)
    (df.repartition(files) if files > 1 else df.coalesce(1)).write.mode("overwrite").parquet(path)
    return files


def zorder_key(cols: Sequence[Column], bits: int = 20) -> Column:
    """Interleave the ranks of up to three columns into one sortable key (a Z-order curve).

    Each input is a non-negative rank below 2**bits; bit i of column j goes to
    position i·k + j, so rows close in every column are close in the key.
    """
    k = len(cols)
    key = F.lit(0).cast("long")
    for i in range(bits):
        for j, c in enumerate(cols):
            bit = F.shiftright(c.cast("long"), i).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, i * k + j))
    return key


def cluster(df: DataFrame, path: str, cols: Sequence[str], bloom_cols: Sequence[str] = (),
            files: int | None = None, bits: int = 10) -> None:
    """Rewrite ``df`` at ``path`` clustered on ``cols`` so range and equality filters on them skip files.

    Rows are range-partitioned on a Z-order key built from each column's
    percentile bucket (1,024 buckets, ``bits`` bits each), then sorted within files. Parquet
    writes min/max statistics per row group; ``bloom_cols`` also get bloom
    filters for equality lookups.
    """
    spark = df.sparkSession
    n_files = files or max(1, int(spark.conf.get("spark.sql.shuffle.partitions") or 200))
    ranked = df
    for c in cols:
        # 1,023 approximate quantiles of the column: a bounded summary from one aggregate pass.
        edges = df.select(F.percentile_approx(F.col(c).cast("double"), [i / 1024 for i in range(1, 1024)], 1000)
                          ).first()[0] or []
        bucket = F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>"),
                                 lambda e: e < F.col(c).cast("double")))
        ranked = ranked.withColumn(f"_r_{c}", bucket.cast("long"))
    ranked = ranked.withColumn("_z", zorder_key([F.col(f"_r_{c}") for c in cols], bits))
    out = ranked.repartitionByRange(n_files, "_z").sortWithinPartitions("_z").drop(
        "_z", *[f"_r_{c}" for c in cols])
    writer = out.write.mode("overwrite")
    for c in bloom_cols:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def table_stats(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Row count per table, gathering optimizer statistics for each.

    ``tables`` maps names to Parquet folders; each is registered as an
    external table in the session catalog and analyzed (table size and row
    count, plus column statistics), then counted from its statistics.
    """
    rows = []
    prefix = f"row_counts_{uuid.uuid4().hex}"  # no table of anyone else has such a name
    for name, path in tables.items():
        ident = f"{prefix}_{name}"
        spark.catalog.createTable(ident, path=path, source="parquet")
        spark.sql(f"ANALYZE TABLE {ident} COMPUTE STATISTICS FOR ALL COLUMNS")
        stats = spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").filter(F.col("col_name") == "Statistics")
        rows.append(stats.select(F.lit(name).alias("table_name"),
                                 F.regexp_extract("data_type", r"([0-9]+) rows", 1).cast("long").alias("row_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def split_archive(df: DataFrame, date_col: str, as_of: dt.date, days: int = 365) -> tuple[DataFrame, DataFrame]:
    """(live, archive): rows dated strictly before ``as_of − days`` are archived; NULL dates stay live."""
    cutoff = as_of - dt.timedelta(days=days)
    old = F.col(date_col) < F.lit(cutoff)
    return df.filter(~F.coalesce(old, F.lit(False))), df.filter(F.coalesce(old, F.lit(False)))


def archive(df: DataFrame, date_col: str, live_path: str, archive_path: str, as_of: dt.date,
            days: int = 365) -> dict[str, int]:
    """Write the archive rows, then the live rows, each to its own table; returns both counts."""
    live, old = split_archive(df, date_col, as_of, days)
    o1, o2 = Observation("archived"), Observation("live")
    old.observe(o1, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(archive_path)
    live.observe(o2, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(live_path)
    return {"archived": int(o1.get["n"] or 0), "live": int(o2.get["n"] or 0)}


# Retention in years and the date column each table ages by (a timestamp column is aged by its UTC date).
RETENTION: dict[str, tuple[int, str]] = {
    "customer_orders": (7, "order_date"),
    "shipments": (5, "shipment_date"),
    "order_returns": (5, "return_date"),
    "inventory": (3, "load_timestamp"),
    "stock_levels": (2, "load_timestamp"),
}


def storage_tier(record_date: Column, as_of: dt.date, hot_years: int = 1, warm_years: int = 3) -> Column:
    """HOT under ``hot_years`` old, WARM under ``warm_years``, else COLD; NULL for a NULL date."""
    a = F.lit(as_of)
    return (F.when(record_date.isNull(), F.lit(None).cast("string"))
            .when(record_date > F.add_months(a, -12 * hot_years), "HOT")
            .when(record_date > F.add_months(a, -12 * warm_years), "WARM")
            .otherwise("COLD"))


def apply_retention(df: DataFrame, table: str, as_of: dt.date, id_col: str) -> DataFrame:
    """Kept rows of ``table`` with (table_name, record_id, record_date, storage_tier).

    A row is dropped when its date is before ``as_of`` minus the table's
    retention years; rows with a NULL date are kept without a tier.
    """
    from stockroom.functions.columns import utc_date

    years, col = RETENTION[table]
    d = utc_date(col) if dict(df.dtypes)[col] == "timestamp" else F.col(col)
    kept = df.withColumn("_d", d).filter(~F.coalesce(F.col("_d") < F.add_months(F.lit(as_of), -12 * years),
                                                      F.lit(False)))
    return kept.select(F.lit(table).alias("table_name"), F.col(id_col).cast("long").alias("record_id"),
                       F.col("_d").alias("record_date"), storage_tier(F.col("_d"), as_of).alias("storage_tier"))


# DuckDB statement of apply_retention (as of 2024-12-31) over the raw tables, for tests.
RETAINED_ROWS_SQL = """
WITH dated AS (
  SELECT 'customer_orders' AS table_name, order_id AS record_id, order_date AS record_date, 7 AS years
  FROM customer_orders
  UNION ALL SELECT 'shipments', shipment_id, shipment_date, 5 FROM shipments
  UNION ALL SELECT 'order_returns', return_id, return_date, 5 FROM order_returns
  UNION ALL SELECT 'inventory', inventory_id, CAST(load_timestamp AS DATE), 3 FROM inventory
  UNION ALL SELECT 'stock_levels', stock_level_id, CAST(load_timestamp AS DATE), 2 FROM stock_levels)
SELECT table_name, record_id, record_date,
       CASE WHEN record_date IS NULL THEN NULL
            WHEN record_date > DATE '2023-12-31' THEN 'HOT'
            WHEN record_date > DATE '2021-12-31' THEN 'WARM'
            ELSE 'COLD' END AS storage_tier
FROM dated
WHERE record_date IS NULL OR record_date >= CAST(DATE '2024-12-31' - to_years(years) AS DATE)
"""

# DuckDB statement of archive_orders (as of 2024-12-31, one year) over the raw tables, for tests.
LIVE_ORDERS_SQL = """
SELECT * FROM customer_orders
WHERE order_date IS NULL OR order_date >= DATE '2024-12-31' - INTERVAL 365 DAY
"""

# DuckDB statement of table_stats over the raw tables, for tests.
LANDED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ["products", "suppliers", "warehouses", "customers", "customer_orders", "order_details", "shipments",
              "order_returns", "inventory", "stock_levels", "stock_movements", "purchase_orders"])
