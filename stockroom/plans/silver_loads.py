"""Silver kept up to date from newly landed rows, without reading earlier deliveries again.

A load validates the new rows together with those that earlier loads had to
turn away because their parent was missing or, for shipments, dated later than
they are. What passes is merged into the stored tables by key, the latest
delivery winning, and what still lacks its parent waits for the next load.
Parents load before children, so one load takes in whole chains of rows that
waited for each other. However the deliveries are split into loads, the tables
end up equal to Silver built from all of them at once.

This relies on two things that landed data keeps: an order's date never
changes, and repeated rows of one inventory or stock-level id are copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockroom.context import RunContext
from stockroom.operators import rules as R
from stockroom.operators.silver import DEDUPE, PARENTS, entity_rules, standardized, with_parent_flags
from stockroom.schemas import LOAD_ORDER, SILVER_KEYS
from stockroom.session import ensure_checkpoint_dir
from stockroom.sources.buckets import buckets_for, plan_merge, read_stored, table_exists
from stockroom.sources.raw import read_table, write_table
from stockroom.sources.tables import read_or_empty

LOAD_RESULT = ("entity string, rows_before long, rows_inserted long, rows_updated long, rows_recovered long, "
               "rows_after long")
DELIVERY = ["changed_at", "landed_at"]  # kept beside the Silver columns, to tell which of two deliveries is later


def _may_pass_later(entity: str) -> Column:
    """True for a rejected row that a parent still to come, or a corrected one, could make valid."""
    broken = F.col("_violation")
    lacks_parent = (broken["rule"] == "foreign_key") & broken["value"].isNotNull()
    if entity == "shipments":
        return lacks_parent | ((broken["rule"] == "date_order") & (broken["column"] == "shipment_date"))
    return lacks_parent


def merge_deliveries(spark: SparkSession, path: str, entity: str, rows: DataFrame) -> tuple[int, int, int]:
    """Merge valid rows into a stored Silver table; returns the rows inserted, updated and, of those inserted, waited for."""
    keys = SILVER_KEYS[entity]
    ties = DEDUPE[entity][-1][1] if entity in DEDUPE else []
    columns = [c for c in rows.columns if c != "_waited"]
    values = [c for c in columns if c not in DELIVERY]
    seen = Observation("deliveries")

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        both = stored.withColumns({"_waited": F.lit(False), "_stored": F.lit(True)}).unionByName(
            new.withColumn("_stored", F.lit(False)))
        row = F.struct(*columns)
        per_key = both.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
            F.max_by(F.struct(row.alias("row"), "_waited"), F.struct(*DELIVERY, *ties, "_stored")).alias("_now"),
            F.first(F.when(F.col("_stored"), row), ignorenulls=True).alias("_before"))
        inserted = F.col("_before").isNull()
        same = F.struct(*[F.col("_before")[c] for c in values]).eqNullSafe(F.struct(*[F.col("_now.row")[c] for c in values]))
        return per_key.observe(
            seen, F.count_if(inserted).alias("inserted"), F.count_if(~inserted & ~same).alias("updated"),
            F.count_if(inserted & F.col("_now._waited")).alias("recovered")).select("_now.row.*")

    plan_merge(spark, path, rows, keys, merge, buckets_for(rows.count()), only_written=True, in_place=True).write()
    return tuple(int(seen.get[c] or 0) for c in ("inserted", "updated", "recovered"))


def load_silver(spark: SparkSession, landed: Mapping[str, DataFrame], out_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Take newly landed rows of all entities into ``si_<entity>``; returns one row per entity, see ``LOAD_RESULT``.

    ``rows_recovered`` counts inserted rows that earlier loads had turned away. Broken rules of the new rows are
    appended to ``error_log`` and each entity's counts to ``load_log``. A load that died half way can be repeated,
    and so can a finished one, which then changes nothing.
    """
    ctx = ctx or RunContext()
    ensure_checkpoint_dir(spark)
    log = f"{out_dir}/load_log"
    # One number per entity. The log row comes last, so a load that died doesn't count and its waiting rows aren't read.
    loads = dict(read_table(spark, log).groupBy("entity").agg(F.max("load")).collect()) if table_exists(spark, log) else {}
    silver: dict[str, DataFrame] = {}
    results = []
    for entity in LOAD_ORDER:
        path, number = f"{out_dir}/si_{entity}", loads.get(entity, 0) + 1
        # Two folders take turns: one is read while the other is written.
        waiting = [f"{out_dir}/waiting/{entity}_{(number + i) % 2}" for i in (0, 1)]
        new = landed[entity]
        rows = new.withColumn("_waited", F.lit(False))
        if entity in PARENTS and number > 1:
            rows = rows.unionByName(read_table(spark, waiting[1]).withColumn("_waited", F.lit(True)))
        # Stored by column, as the steps below read it several times and most of them need few of its columns.
        flagged = R.apply_rules(with_parent_flags(entity, rows, silver), entity_rules(entity, ctx.as_of))
        write_table(flagged, f"{out_dir}/checked/{entity}")
        checked = read_table(spark, f"{out_dir}/checked/{entity}")
        passed = checked.filter(F.col("_violation").isNull()).withColumns({
            "changed_at": F.coalesce("update_timestamp", "load_timestamp"), "landed_at": F.col("load_timestamp")})
        valid = standardized(entity, passed, carry=[*DELIVERY, "_waited"])
        before = read_or_empty(spark, path, valid.schema).count()
        inserted, updated, recovered = (0, 0, 0) if valid.isEmpty() else merge_deliveries(spark, path, entity, valid)
        silver[entity] = read_or_empty(spark, path, valid.schema).drop(*DELIVERY, "_waited")
        if entity in PARENTS:
            write_table(checked.filter(_may_pass_later(entity)).select(*new.columns).distinct(), waiting[0])
        errors = R.violation_records(checked.filter(~F.col("_waited")), entity, SILVER_KEYS[entity])
        write_table(errors.withColumns({"run_id": F.lit(ctx.run_id), "error_timestamp": F.lit(ctx.run_ts)}),
                    f"{out_dir}/error_log", mode="append")
        results.append((entity, before, inserted, updated, recovered, silver[entity].count()))
        done = spark.createDataFrame([(*results[-1], number, ctx.run_id)], f"{LOAD_RESULT}, load int, run_id string")
        write_table(done.coalesce(1), log, mode="append")
    return spark.createDataFrame(results, LOAD_RESULT)


def stored_silver(spark: SparkSession, out_dir: str, entity: str) -> DataFrame:
    """A Silver table as the loads so far have left it."""
    return read_stored(spark, f"{out_dir}/si_{entity}").drop(*DELIVERY)
