"""Gapless numbering must give 1..n in sort order even when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockroom.functions.keys import dense_keys, gapless_ids, ranked_ids


def test_gapless_ids_in_order_with_hot_key(spark):
    # 70% of rows share the leading key value 1.
    df = spark.range(0, 2000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 13 + 2).alias("k"),
        F.col("id").alias("u"),
    )
    out = gapless_ids(df, ["k", "u"], "n", partitions=6).select("k", "u", "n").toPandas()
    assert sorted(out["n"]) == list(range(1, 2001))
    expected = out.sort_values(["k", "u"])["n"].tolist()
    assert expected == list(range(1, 2001))


def test_dense_keys(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "x string")
    got = sorted((r.x, r.key) for r in dense_keys(df, ["x"], "key").collect())
    assert got == [("a", 1), ("b", 2), ("b", 2), ("c", 3)]


def test_running_sum_and_percent_rank_match_single_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from stockroom.functions.keys import percent_rank, running_sum

    rng = random.Random(3)
    # Made-up values with many ties (one value holds a third of the rows) and a few NULLs.
    rows = [(i, None if i % 97 == 0 else (5 if i % 3 == 0 else rng.randint(0, 50))) for i in range(1, 1500)]
    df = spark.createDataFrame(rows, "k bigint, v int")
    order = [F.col("v").desc(), F.col("k").asc()]
    want = df.withColumn("c", F.sum("v").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    got = running_sum(df, order, "v", "c", partitions=7)
    assert sorted(got.select("k", "c").collect()) == sorted(want.select("k", "c").collect())

    want_pr = {r.k: r.p for r in df.withColumn("p", F.percent_rank().over(Window.orderBy(F.col("v").desc()))).collect()}
    got_pr = {r.k: r.p for r in percent_rank(df, [F.col("v").desc()], "p", partitions=7).collect()}
    assert got_pr.keys() == want_pr.keys()
    assert all(abs(got_pr[k] - want_pr[k]) < 1e-12 for k in want_pr)


def test_next_after_matches_brute_force(spark):
    import datetime as dt
    import random

    from pyspark.sql import functions as F

    from stockroom.functions.keys import next_after

    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    # Made-up deliveries: key 1 holds most rows; time stamps repeat; some rows are clean.
    rows = [(i, 1 if i % 3 else rng.randint(2, 20), base + dt.timedelta(hours=rng.randint(0, 400)), rng.random() < 0.3)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "rid int, k bigint, ts timestamp, ok boolean")
    got = {r.rid: r.nxt for r in next_after(df, ["k"], "ts", F.col("ok"), "nxt", partitions=6).collect()}
    for rid, k, ts, _ in rows:
        later = [t for _, k2, t, ok in rows if k2 == k and ok and t > ts]
        assert got[rid] == (min(later) if later else None), rid


def test_ranked_ids_over_sparse_and_very_large_ids(spark):
    # Ids in one block, in neighbouring blocks, in far groups of blocks, and below zero.
    ids = [*range(1, 40), 2**21 - 1, 2**21, 2**21 + 5, 2**42 - 1, 2**42, 2**42 + 2**21, 2**62, 2**63 - 1, -1, -(2**50)]
    df = spark.createDataFrame([(i, str(i)) for i in reversed(ids)], "id long, name string").repartition(5)
    got = {r.id: (r.n, r.name) for r in ranked_ids(df, "id", "n").collect()}
    assert got == {i: (k, str(i)) for k, i in enumerate(sorted(ids), 1)}
    assert ranked_ids(df.limit(0), "id", "n").count() == 0
