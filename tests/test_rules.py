"""Ordered validation rules, error records and de-duplication on handmade rows."""

from __future__ import annotations

import datetime as dt

from stockroom.operators import rules as R

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)


def test_first_broken_rule_wins(spark):
    rows = [(1, None, -5), (2, "ok", -5), (3, "ok", 4), (None, "ok", 1)]
    df = spark.createDataFrame(rows, "id bigint, name string, qty int")
    rules = [R.not_null("id"), R.not_null("name", blank_is_null=True), R.positive("qty")]
    got = {r.id: r._violation for r in R.apply_rules(df, rules).collect()}
    assert got[1].rule == "not_null" and got[1].column == "name"
    assert got[2].rule == "positive" and got[2].value == "-5"
    assert got[3] is None
    assert got[None].column == "id" and got[None].severity == "CRITICAL"


def test_null_never_passes_a_comparison(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, qty int")
    v = R.apply_rules(df, [R.positive("qty")]).first()._violation
    assert v.rule == "positive" and v.value is None


def test_violation_records(spark):
    df = spark.createDataFrame([(1, 0), (2, 3)], "id bigint, qty int")
    flagged = R.apply_rules(df, [R.positive("qty")])
    rec = R.violation_records(flagged, "t", ["id"]).collect()
    assert len(rec) == 1
    r = rec[0]
    assert (r.source_table, r.error_type, r.record_identifier, r.resolution_status) == (
        "t", "BUSINESS_RULE_VIOLATION", "1", "OPEN")


def test_email_and_phone_rules(spark):
    rows = [("a@b.com", "+1 (555) 123-4567"), ("a@@b.com", "123"), ("x@y", None)]
    df = spark.createDataFrame(rows, "e string, p string")
    res = R.apply_rules(df, [R.email_format("e")]).collect()
    assert [r._violation is None for r in res] == [True, False, False]
    res = R.apply_rules(df, [R.phone_format("p")]).collect()
    assert [r._violation is None for r in res] == [True, False, False]


def test_keep_latest_and_duplicate_errors(spark):
    rows = [
        (1, "old", T0, None),
        (1, "new", T0, T1),
        (2, "only", T0, None),
        (3, "a", T0, None),
        (3, "a", T0, None),  # exact copy
    ]
    df = spark.createDataFrame(rows, "id bigint, v string, load_timestamp timestamp, update_timestamp timestamp")
    got = {r.id: r.v for r in R.keep_latest(df, ["id"]).collect()}
    assert got == {1: "new", 2: "only", 3: "a"}
    errs = R.repeat_records(df, "t", ["id"], ["id"]).collect()
    assert sorted(r.error_value for r in errs) == ["1", "1", "3", "3"]
    assert {r.error_type for r in errs} == {"UNIQUENESS_VIOLATION"}


def test_with_presence_does_not_multiply_rows(spark):
    child = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id bigint, pid bigint")
    parent = spark.createDataFrame([(10,), (10,), (11,)], "pid bigint")
    out = R.with_presence(child, "pid", parent, "pid", "_has").orderBy("id").collect()
    assert [(r.id, r._has) for r in out] == [(1, True), (2, False), (3, False)]


def test_copies_of_a_repeated_key_are_counted_not_looked_up(spark):
    n = 2 * R.COPIES_AT_ONCE + 1
    df = spark.range(n).selectExpr("1L AS id").union(spark.range(2, 5)).union(spark.sql("SELECT CAST(NULL AS BIGINT) FROM range(2)"))
    errors = R.repeat_records(df, "t", ["id"], ["id"])
    assert [tuple(r) for r in errors.groupBy("record_identifier").count().collect()] == [("1", n)]
    assert "Join" not in errors._jdf.queryExecution().optimizedPlan().toString()


def test_spread_lookup_deals_rows_without_a_key_over_all_tasks(spark):
    child = spark.range(1000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN id END AS pid")
    parent = spark.range(1, 500).selectExpr("id AS pid").union(spark.range(1, 500))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = R.with_presence(child, "pid", parent, "pid", "_has", spread=True).selectExpr("*", "spark_partition_id() AS task").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.id: r._has for r in rows} == {i: i % 2 == 0 and 0 < i < 500 for i in range(1000)} and len(rows) == 1000
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len({r.task for r in rows if r.pid is None}) == tasks
