"""Column expressions on small handmade rows, including odd text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockroom.functions import columns as C


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_strip_and_blank(spark):
    rows = [("  a b \t",), ("\n",), ("",), (None,), ("x",)]
    assert _one(spark, rows, "s string", C.strip("s")) == ["a b", "", "", None, "x"]
    assert _one(spark, rows, "s string", C.is_blank("s")) == [False, True, True, True, False]


def test_title_case(spark):
    rows = [("  hello WORLD ",), ("élan vital",), (None,)]
    assert _one(spark, rows, "s string", C.title_case("s")) == ["Hello World", "Élan Vital", None]


def test_padded_code_never_truncates(spark):
    rows = [(7,), (123456789,)]
    assert _one(spark, rows, "i bigint", C.padded_code("P", "i", 6)) == ["P000007", "P123456789"]


def test_masks(spark):
    rows = [("Alexander", "ann.lee@example.org"), ("Bo", "not-an-email"), (None, None)]
    df = spark.createDataFrame(rows, "n string, e string")
    got = df.select(C.mask_name("n").alias("n"), C.mask_email("e").alias("e")).collect()
    assert [tuple(r) for r in got] == [("Al***er", "ann.lee@*****.com"), ("Bo", "not-an-email"), (None, None)]


def test_date_helpers(spark):
    rows = [(dt.date(2024, 2, 29),)]
    df = spark.createDataFrame(rows, "d date")
    r = df.select(C.date_key("d").alias("k"), C.year_month("d").alias("m"), C.month_start("d").alias("s")).first()
    assert (r.k, r.m, r.s) == (20240229, 202402, dt.date(2024, 2, 1))


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "t timestamp")
    assert df.select(C.utc_date("t")).first()[0] == dt.date(2024, 1, 1)


def test_round_money_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,)], "x double")
    vals = [r[0] for r in df.select(C.round_money(F.col("x").cast("decimal(10,3)"))).collect()]
    assert [str(v) for v in vals] == ["1.01", "-2.68"]
