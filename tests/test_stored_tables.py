"""Tables kept in hash buckets, stored histories and layered refreshes, mostly on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from stockroom.context import RunContext
from stockroom.operators.dimensions import type2_history
from stockroom.plans import jobs
from stockroom.schemas import LOAD_ORDER
from stockroom.sources import buckets
from stockroom.sources.buckets import read_stored
from stockroom.sources.raw import write_table
from stockroom.sources.tables import merge_upsert, upsert
from stockroom.streaming.ingest import upsert_batch


def _files(path: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    path = str(tmp_path / "t")
    jobs.merge_into(spark, path, spark.range(1000).withColumn("v", F.lit("old")), ["id"])
    before = _files(path)
    out = jobs.merge_into(spark, path, spark.createDataFrame([(5, "new"), (2000, "new")], "id long, v string"), ["id"])
    assert out.columns == ["id", "v"] and out.count() == 1001
    assert {r.id for r in out.where("v = 'new'").collect()} == {5, 2000}
    assert len(before) == 16 and len(before & _files(path)) >= 14


def test_buckets_are_cut_finer_as_the_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 20)
    path = str(tmp_path / "t")
    for start in (0, 500, 900):
        out = jobs.merge_into(spark, path, spark.range(start, start + 500).withColumn("v", F.lit(start)), ["id"])
    numbers = {r[0] for r in spark.read.parquet(path).select("_bucket").distinct().collect()}
    assert numbers <= set(range(64, 128)) and len(numbers) > 50  # 1,000 rows before the last merge
    assert {(r.v, r["count"]) for r in out.groupBy("v").count().collect()} == {(0, 500), (500, 400), (900, 500)}


def test_a_plain_table_moves_into_buckets(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).withColumn("v", F.lit(1)).write.parquet(path)
    out = jobs.merge_into(spark, path, spark.range(9, 11).withColumn("v", F.lit(2)), ["id"])
    assert sorted((r.id, r.v) for r in out.collect()) == [(i, 1) for i in range(9)] + [(9, 2), (10, 2)]


def _feed(pick: random.Random, n: int) -> list[tuple]:
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(n):  # times are distinct, so that the order of the rows is defined
        landed = start + dt.timedelta(minutes=pick.randrange(0, 12 * 1440, 360), microseconds=len(rows))
        update = pick.choice([None, landed + dt.timedelta(hours=1)])
        rows.append((pick.randint(0, 25), pick.choice(["a", "b", None]), landed, update))
    return sorted(rows, key=lambda r: r[2])


@pytest.mark.parametrize("cuts", [[120], [3, 60, 61, 190]])
def test_a_history_in_several_loads_equals_one(spark, tmp_path, cuts):
    feed = _feed(random.Random(len(cuts)), 200)
    schema = "id long, v string, load_timestamp timestamp, update_timestamp timestamp"
    path = str(tmp_path / "h")
    for lo, hi in zip([0, *cuts], [*cuts, len(feed)], strict=True):
        part = spark.createDataFrame(feed[lo:hi], schema)
        held = {tuple(r) for r in read_stored(spark, path).drop("taken_until").collect()} if lo else set()
        _, before, after, opened, closed, keys = jobs.merge_history(spark, path, "h", part, "id", ["v"])
        now = {tuple(r) for r in read_stored(spark, path).drop("taken_until").collect()}
        assert (before, after, opened) == (len(held), len(now), len(now) - len(held))
        assert keys == len({r[0] for r in now} - {r[0] for r in held})
        assert closed == len({r[:3] for r in held if r[4]} - {r[:3] for r in now if r[4]})
    whole = type2_history(spark.createDataFrame(feed, schema), "id", ["v"])
    assert now == {tuple(r) for r in whole.collect()}
    files = _files(path)
    assert jobs.merge_history(spark, path, "h", part, "id", ["v"]) == ("h", after, after, 0, 0, 0)
    assert _files(path) == files


def test_a_replayed_batch_has_one_audit_row(spark, tmp_path):
    target, audit = str(tmp_path / "t"), str(tmp_path / "a")
    batch = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, None)], "id long, load_timestamp timestamp")
    for number in (0, 1, 1):
        upsert_batch(spark, batch, number, target, ["id"], 4, audit)
    assert sorted((r.batch_id, r.rows_received) for r in spark.read.parquet(audit).collect()) == [(0, 2), (1, 2)]


@pytest.mark.parametrize(("change", "issue"), [
    (lambda df: df.drop("category"), ("category", "MISSING", "string", None)),
    (lambda df: df.withColumn("colour", F.lit("red")), ("colour", "EXTRA", None, "string")),
    (lambda df: df.withColumn("product_id", F.col("product_id").cast("string")), ("product_id", "TYPE_MISMATCH", "bigint", "string")),
])
def test_a_batch_with_another_schema_goes_to_quarantine(spark, small_dir, tmp_path, change, issue):
    source, out = str(tmp_path / "landed"), str(tmp_path / "bronze")
    products = spark.read.parquet(f"{small_dir}/products.parquet")
    change(products).write.parquet(f"{source}/products.parquet")
    spark.read.parquet(f"{small_dir}/warehouses.parquet").write.parquet(f"{source}/warehouses.parquet")
    tables = ["products", "warehouses"]
    assert [tuple(r) for r in jobs.schema_check(spark, source, str(tmp_path / "check"), tables).collect()] == [("products", *issue)]
    status = {r.source_table: r.pipeline_status for r in jobs.bronze_ingest(spark, source, out, "r1", tables).collect()}
    assert status == {"products": "FAILED", "warehouses": "SUCCESS"}
    assert not os.path.exists(f"{out}/bz_products") and not os.path.exists(f"{out}/quarantine/warehouses")
    held = spark.read.parquet(f"{out}/quarantine/products")
    assert held.count() == products.count() and held.where("data_quality_score <> 0").count() == 0


def test_a_full_refresh_audits_every_table_once_a_run(spark, small_dir, tmp_path):
    out = str(tmp_path / "layers")
    runs = [{(r.layer, r.target_table): r for r in jobs.full_refresh(spark, small_dir, out, RunContext()).collect()} for _ in range(2)]
    assert len(runs[0]) == 12 + 12 + 16 and set(runs[0]) == set(runs[1])
    assert spark.read.parquet(f"{out}/audit_log").count() == 2 * len(runs[0])
    assert {r.run_id for r in runs[0].values()}.isdisjoint({r.run_id for r in runs[1].values()})
    folders = {"BRONZE": "bronze", "SILVER": "silver", "GOLD": "gold"}
    for key, row in runs[0].items():
        again = runs[1][key]
        assert row.started_at <= row.ended_at and row.pipeline_status == "SUCCESS"
        assert row.records_written == again.records_written == spark.read.parquet(f"{out}/{folders[key[0]]}/{key[1]}").count()
        assert (row.records_read is None) == (key[0] == "GOLD") == (row.data_quality_score is None)
        if key[0] != "GOLD":
            assert row.records_rejected == row.records_read - row.records_written
    assert sum(k[0] == "SILVER" for k in runs[0]) == len(LOAD_ORDER)
    assert any(os.scandir(f"{out}/gold/daily_order_summary")) and "month=202401" in os.listdir(f"{out}/gold/daily_order_summary")


def test_partitioned_tables_get_one_file_for_a_small_folder(spark, tmp_path):
    rows = spark.range(2000).select("id", (F.col("id") % 20).alias("day")).repartition(16)
    path = tmp_path / "by_day"
    assert write_table(rows, str(path), partition_by=["day"]) == 2000
    assert len(list(path.glob("day=*/*.parquet"))) == 20
    assert spark.read.parquet(str(path)).select("id").distinct().count() == 2000


def test_a_new_table_is_written_without_a_second_copy(spark, tmp_path, monkeypatch):
    rows = spark.range(100).withColumn("v", F.lit("new"))
    kept = []
    checkpoint = type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda df, eager=True: kept.append(df) or checkpoint(df, eager))
    path = str(tmp_path / "t")
    assert upsert(spark, path, rows, ["id"]) == {"rows_inserted": 100, "rows_updated": 0, "rows_after": 100}
    assert len(kept) == 1  # the batch
    assert upsert(spark, path, rows, ["id"]) == {"rows_inserted": 0, "rows_updated": 100, "rows_after": 100}
    assert len(kept) == 3  # the batch, and the new content of the buckets that it replaces


def test_buckets_replaced_in_place_need_no_second_copy(spark, tmp_path, monkeypatch):
    kept = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, eager=True: kept.append(df) or checkpoint(df, eager))
    path = str(tmp_path / "t")
    for start, v in ((0, "old"), (50, "new")):
        rows = spark.range(start, start + 100).withColumn("v", F.lit(v))
        buckets.plan_merge(spark, path, rows, ["id"], lambda stored, new: merge_upsert(stored, new, ["id"]),
                           only_written=True, in_place=True).write()
    assert not kept
    assert sorted((r.id, r.v) for r in read_stored(spark, path).collect()) == [(i, "old" if i < 50 else "new") for i in range(150)]
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10)
    assert [buckets.buckets_for(n) for n in (0, 160, 161, 321)] == [16, 16, 32, 64]
