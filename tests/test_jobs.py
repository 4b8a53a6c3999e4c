"""Table-writing jobs on made-up rows: merges, incremental loads, streaming upserts, compaction and erasure."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from stockroom.plans import jobs
from stockroom.sources import tables as TB
from stockroom.streaming.ingest import read_upserted, stream_upsert

T = [dt.datetime(2024, 1, d) for d in range(1, 10)]
SCHEMA = "id bigint, v string, load_timestamp timestamp"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merge_replaces_inserts_keeps(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", T[0]), (2, "b", T[0])], SCHEMA).write.parquet(path)
    src = spark.createDataFrame([(2, "B", T[1]), (3, "c", T[1])], SCHEMA)
    out = jobs.merge_into(spark, path, src, ["id"])
    assert _rows(out, "id", "v") == [(1, "a"), (2, "B"), (3, "c")]
    again = jobs.merge_into(spark, path, src, ["id"])
    assert _rows(again, "id", "v") == [(1, "a"), (2, "B"), (3, "c")]


def test_merge_with_repeated_source_key_fails_unchanged(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", T[0])], SCHEMA).write.parquet(path)
    src = spark.createDataFrame([(1, "x", T[1]), (1, "y", T[2])], SCHEMA)
    with pytest.raises(TB.DuplicateKeyError):
        jobs.merge_into(spark, path, src, ["id"])
    assert _rows(spark.read.parquet(path), "id", "v") == [(1, "a")]


def test_incremental_load_takes_only_newer(spark, tmp_path):
    schema = "id bigint, v string, load_date date"
    d = [dt.date(2024, 1, i) for i in range(1, 5)]
    staging = spark.createDataFrame([(1, "old", d[0]), (2, "x", d[2]), (3, "y", d[3])], schema)
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", d[1]), (2, "b", d[1])], schema).write.parquet(path)
    out = jobs.load_newer(spark, path, staging, ["id"])
    assert _rows(out, "id", "v") == [(1, "a"), (2, "x"), (3, "y")]
    assert _rows(jobs.load_newer(spark, path, staging, ["id"]), "id", "v") == [(1, "a"), (2, "x"), (3, "y")]
    empty = str(tmp_path / "e")
    assert _rows(jobs.load_newer(spark, empty, staging, ["id"]), "id", "v") == _rows(staging, "id", "v")


def test_stream_upsert_resumes_and_equals_batch(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = [
        [(1, "a", T[1]), (2, "b", T[1]), (2, "b", T[1])],   # an exact copy inside one file
        [(1, "late-but-older", T[0]), (3, "c", T[2])],       # an older row must not win
        [(2, "B", T[3]), (4, None, None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            stream_upsert(spark, landing, spark.createDataFrame([], SCHEMA).schema, target, ckpt, ["id"],
                          buckets=4, files_per_batch=1)
    stream_upsert(spark, landing, spark.createDataFrame([], SCHEMA).schema, target, ckpt, ["id"], buckets=4,
                  files_per_batch=1)
    got = _rows(read_upserted(spark, target), "id", "v")
    assert got == [(1, "a"), (2, "B"), (3, "c"), (4, None)]
    audit = spark.read.parquet(target + "_audit")
    assert audit.select("batch_id").distinct().count() == audit.count() == 3


def test_compaction_file_counts(spark, tmp_path):
    assert TB.compact_file_count(10) == 1
    assert TB.compact_file_count(100_001) == 20
    assert TB.compact_file_count(1_000_001) == 20
    assert TB.compact_file_count(50_000_000) == 200
    df = spark.range(500)
    out = jobs.compact_table(spark, df, str(tmp_path / "c"))
    assert out.count() == 500
    assert len(glob.glob(os.path.join(str(tmp_path / "c"), "*.parquet"))) == 1


def test_erasure_cascades(spark, tmp_path):
    raw = {
        "customers": spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id bigint"),
        "customer_orders": spark.createDataFrame([(10, 1), (11, 2), (12, None)], "order_id bigint, customer_id bigint"),
        "order_details": spark.createDataFrame([(100, 10), (101, 11), (102, None)], "order_detail_id bigint, order_id bigint"),
        "shipments": spark.createDataFrame([(200, 10)], "shipment_id bigint, order_id bigint"),
        "order_returns": spark.createDataFrame([(300, 11)], "return_id bigint, order_id bigint"),
    }
    requested = spark.createDataFrame([(1,)], "customer_id bigint")
    out = {r.table_name: (r.rows_before, r.rows_removed, r.rows_after)
           for r in jobs.erase_customers(spark, raw, requested, str(tmp_path / "x")).collect()}
    assert out == {"customers": (4, 2, 2), "customer_orders": (3, 1, 2), "order_details": (3, 1, 2),
                   "shipments": (1, 1, 0), "order_returns": (1, 0, 1)}


def test_schema_evolving_append(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1,)], "id bigint").write.parquet(path)
    declared = spark.createDataFrame([], "id bigint, price decimal(10,2)").schema
    out = jobs.append_with_new_columns(spark, spark.createDataFrame([(2, 3.5)], "id bigint, price double").selectExpr(
        "id", "cast(price as decimal(10,2)) price"), path, declared)
    assert out.columns == ["id", "price"]
    assert sorted((r.id, None if r.price is None else float(r.price)) for r in out.collect()) == [(1, None), (2, 3.5)]


def test_gold_refresh_lays_out_tables_and_logs_dropped_lines(spark, small_dir, tmp_path):
    out = str(tmp_path / "gold")
    first = {r.target_table: r.records_written for r in jobs.gold_refresh(spark, small_dir, out).collect()}
    assert any((tmp_path / "gold" / "monthly_inventory_summary").glob("inventory_month=*"))
    assert any((tmp_path / "gold" / "daily_inventory_summary").glob("month=*"))
    errors = spark.read.parquet(f"{out}/fact_errors")
    lines = spark.read.parquet(f"{out}/silver/order_details").count()
    dropped = errors.where("source_table = 'sales_fact'").count()
    assert first["sales_fact"] + dropped == lines
    assert errors.where("error_timestamp is null or run_id is null").count() == 0
    before = errors.drop("run_id", "error_timestamp").collect()
    second = {r.target_table: r.records_written for r in jobs.gold_refresh(spark, small_dir, out).collect()}
    after = spark.read.parquet(f"{out}/fact_errors").drop("run_id", "error_timestamp").collect()
    assert second == first and sorted(map(str, after)) == sorted(map(str, before))
