"""Gapless surrogate numbering without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Here rows are range-partitioned on the sort key (a hot leading value is
split on the following columns), the partitioned frame is checkpointed so the
boundaries are fixed once, each partition is counted, the small table of
per-partition counts is prefix-summed, and each row's number is its partition's
offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
_BLOCK_BITS = 21  # three steps of 21 bits cover every id above 0


def spread_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as the session has shuffle partitions.

    Adaptive execution merges partitions by their compressed size. Ids compress
    so well that merged ones can hold many millions of rows, all of which a sort
    or an aggregate keeps in memory; partitions made here are not merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200), *keys)


def gapless_ids(df: DataFrame, order_cols: Sequence[str], id_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n in ascending order of ``order_cols``.

    ``order_cols`` should identify rows uniquely; ties are numbered in an
    arbitrary but fixed order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions") or 200)
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    # Reliable checkpoint: fixes the range boundaries and row order, survives executor loss.
    fixed = ordered.checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    located = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", mono - F.shiftleft(F.spark_partition_id().cast("long"), _POS_BITS)
    )
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        located.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )


def ranked_ids(df: DataFrame, id_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = 1..n in ascending order of ``id_col``, a whole number that no two rows share.

    Unlike :func:`gapless_ids` this stores nothing, so a query that reads only
    keys runs in one go. Rows are numbered within blocks of 2**21 ids, blocks
    are added up within groups of 2**21 blocks, and groups over all: no task
    sorts more than about two million rows of any of them. Where a block lies
    depends on the id alone, so a task that is run again numbers its rows alike.
    """
    block = F.shiftright(F.col(id_col).cast("long"), _BLOCK_BITS)
    blocks = df.groupBy(block.alias("_block")).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_group", F.shiftright("_block", _BLOCK_BITS))

    def earlier(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    groups = blocks.groupBy("_group").agg(F.sum("_n").alias("_n")).select(
        "_group", earlier(Window.orderBy("_group")).alias("_groups_before"))
    before = blocks.withColumn("_blocks_before", earlier(Window.partitionBy("_group").orderBy("_block"))).join(
        groups, "_group").select("_block", (F.col("_groups_before") + F.col("_blocks_before")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_block").orderBy(id_col))
    return (df.withColumn("_block", block).withColumn("_place", inside).join(before, "_block")
            .select(*df.columns, (F.col("_before") + F.col("_place")).cast("long").alias(out_col)))


def dense_keys(df: DataFrame, key_cols: Sequence[str], key_col: str) -> DataFrame:
    """Add ``key_col`` = dense rank (from 1) of the distinct ``key_cols`` values."""
    numbered = gapless_ids(df.select(*key_cols).distinct(), key_cols, key_col)
    return df.join(numbered, list(key_cols), "left")


def _range_located(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, pinned by a reliable checkpoint, with ``_pid``.

    Rows with equal sort keys always fall in the same range partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions") or 200)
    fixed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    return fixed.withColumn("_pid", F.spark_partition_id())


def _partition_offsets(located: DataFrame, measure: Column) -> DataFrame:
    """(_pid, _offset): the sum of ``measure`` over all earlier partitions (one row per partition)."""
    per = located.groupBy("_pid").agg(measure.alias("_m"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per.select("_pid", F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_offset"))


def running_sum(df: DataFrame, order: Sequence[Column], value_col: str, out_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = running total of ``value_col`` in ``order`` (which must order rows uniquely).

    Each range partition sums its own rows; the per-partition totals (one
    row per partition) are prefix-summed and added, so no task sees more
    than its range.
    """
    located = _range_located(df, order, partitions)
    offsets = _partition_offsets(located, F.sum(value_col))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (located.withColumn("_part", F.sum(value_col).over(inside))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col("_offset") + F.col("_part"))
            .drop("_pid", "_part", "_offset"))


def percent_rank(df: DataFrame, order: Sequence[Column], out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = (rank − 1) / (n − 1) in ``order`` (0 for a single row), ties sharing a rank."""
    located = _range_located(df, order, partitions)
    offsets = _partition_offsets(located, F.count(F.lit(1)))
    # One row: the number of rows, joined on a constant key.
    total = located.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    inside = Window.partitionBy("_pid").orderBy(*order)
    rank = F.col("_offset") + F.rank().over(inside)
    pr = F.when(F.col("_n") > 1, (rank - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return (located.join(F.broadcast(offsets), "_pid")
            .withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .withColumn(out_col, pr.cast("double"))
            .drop("_pid", "_offset", "_one", "_n"))


def next_after(df: DataFrame, keys: Sequence[str], ts_col: str, candidate: Column, out_col: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = the earliest ``ts_col`` of a later row of the same key where ``candidate`` holds.

    Rows are range-partitioned on (keys, time), so a key with very many rows
    spans several partitions. Each partition takes a running minimum from the
    end; the part that lies in later partitions of the same key comes from a
    per-(partition, key) minimum, suffix-combined over the few partitions a
    key spans. Rows with equal time stamps do not count as later.
    """
    order = [F.col(k) for k in keys] + [F.col(ts_col)]
    located = _range_located(df.withColumn("_cand", F.when(candidate, F.col(ts_col))), order, partitions)
    # Later partitions of the same key: one row per (partition, key), combined over partitions.
    per_part = located.groupBy("_pid", *keys).agg(F.min("_cand").alias("_pmin"))
    later = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(1, Window.unboundedFollowing)
    carry = per_part.select("_pid", *keys, F.min("_pmin").over(later).alias("_carry"))
    # Within a partition: the earliest candidate strictly later than each row (a range frame on micros).
    inside = Window.partitionBy("_pid", *keys).orderBy("_ts").rangeBetween(1, Window.unboundedFollowing)
    return (located.withColumn("_ts", F.unix_micros(F.col(ts_col)))
            .withColumn("_in", F.min("_cand").over(inside))
            .join(carry, ["_pid", *keys], "left")
            .withColumn(out_col, F.least("_in", "_carry"))
            .drop("_pid", "_cand", "_in", "_carry", "_ts"))


def carried(df: DataFrame, keys: Sequence[str], order: Sequence[str], before: Mapping[str, str] | None = None,
            after: Mapping[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add to each row the nearest filled value of its key, looking back or ahead in ``order``.

    ``before`` and ``after`` map new columns to the columns they take values
    from; a row's own value counts as nearest. Keys must not be NULL, and
    ``order`` must order the rows of a key uniquely. A key with very many rows
    spans several range partitions: what one of them ends with is handed on to
    the next, so no task sees more than its range.
    """
    located = _range_located(df, [F.col(c) for c in [*keys, *order]], partitions)
    columns = list(df.columns)
    for wanted, ahead in ((before or {}, False), (after or {}, True)):
        way = [F.col(c).desc_nulls_last() if ahead else F.col(c) for c in order]
        inside = Window.partitionBy("_pid", *keys).orderBy(*way).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        parts = Window.partitionBy(*keys).orderBy(F.desc("_pid") if ahead else F.col("_pid")).rowsBetween(
            Window.unboundedPreceding, -1)
        for out, source in wanted.items():
            filled = F.when(F.col(source).isNotNull(), F.struct(*order))
            edge = (F.min_by if ahead else F.max_by)(F.col(source), filled)
            # Only the key at the edge of a partition reaches into the next one: one row per partition at most.
            handed = (located.groupBy("_pid", *keys).agg(edge.alias("_edge"))
                      .select("_pid", *keys, F.last("_edge", ignorenulls=True).over(parts).alias("_handed"))
                      .filter(F.col("_handed").isNotNull()))
            located = (located.withColumn(out, F.last(source, ignorenulls=True).over(inside))
                       .join(F.broadcast(handed), ["_pid", *keys], "left")
                       .withColumn(out, F.coalesce(out, "_handed")).drop("_handed"))
            columns.append(out)
    return located.select(*columns)


def latest_before(df: DataFrame, feed: DataFrame, keys: Sequence[str], time_col: str,
                  partitions: int | None = None) -> DataFrame:
    """As-of join: each row of ``df`` with the columns of the latest row of ``feed`` at or before its own time.

    Both have ``keys`` and ``time_col``; ``feed`` holds one row per key and
    time. Rows without an earlier one in ``feed`` get NULLs. Both tables are
    laid in one order and the latest feed row is carried along it, so no row
    meets more than one candidate, however many a key has.
    """
    values = [c for c in feed.columns if c not in (*keys, time_col)]
    found = F.struct(*values)
    rows = df.select(*keys, time_col, F.lit(1).alias("_side"), F.xxhash64(*df.columns).alias("_spread"),
                     F.monotonically_increasing_id().alias("_n"), F.struct(*df.columns).alias("_row"))
    known = feed.filter(F.col(time_col).isNotNull()).select(
        *keys, time_col, F.lit(0).alias("_side"), F.lit(0).cast("long").alias("_spread"), F.lit(0).cast("long").alias("_n"),
        found.alias("_feed"))
    # On equal times the feed comes first. The hash lets a busy day of one key spread over partitions.
    both = rows.unionByName(known, allowMissingColumns=True)
    made = carried(both, keys, [time_col, "_side", "_spread", "_n"], before={"_latest": "_feed"}, partitions=partitions)
    return made.filter(F.col("_side") == 1).select("_row.*", *[F.col("_latest")[c].alias(c) for c in values])


def running_sum_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value_col: str, out_col: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = running total of ``value_col`` within each key, in ``order`` (unique within a key).

    As in :func:`carried`, a key with very many rows spans several range
    partitions, and each starts from the total that the earlier ones hand on.
    Keys must not be NULL.
    """
    located = _range_located(df, [*(F.col(k) for k in keys), *order], partitions)
    inside = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition at most, as only its first key can have begun in an earlier one.
    handed = (located.groupBy("_pid", *keys).agg(F.sum(value_col).alias("_sum"))
              .select("_pid", *keys, F.sum("_sum").over(parts).alias("_handed")).filter(F.col("_handed").isNotNull()))
    return (located.withColumn(out_col, F.sum(value_col).over(inside))
            .join(F.broadcast(handed), ["_pid", *keys], "left")
            .withColumn(out_col, F.col(out_col) + F.coalesce("_handed", F.lit(0))).select(*df.columns, out_col))
