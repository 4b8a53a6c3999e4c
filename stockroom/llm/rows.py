"""Carrying a decision about documents back to their whole rows, also where ids or whole rows repeat."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text_arrays import fresh_name, quoted


def with_row_key(df: DataFrame, *columns: str) -> tuple[DataFrame, list[str]]:
    """``df`` with two hash columns that are equal exactly for rows equal in ``columns``, and their names."""
    keys = [fresh_name(df, "row_key"), fresh_name(df, "row_check")]
    # Marking nulls keeps (null, "a") apart from ("a", null), which would hash alike.
    values = [v for c in columns for v in (F.col(quoted(c)).isNull(), F.col(quoted(c)).cast("string"))]
    return df.withColumns({keys[0]: F.xxhash64(*values), keys[1]: F.hash(*values[::-1])}), keys


def repeat_rows(keyed: DataFrame, keys: list[str], counts: DataFrame) -> DataFrame:
    """Each distinct row of ``keyed`` as often as ``counts`` says, without the key columns.

    ``counts`` has one row per key: ``found``, the number of rows with that key, and
    ``times``, how often the row is to come out in all. Keys it lacks come out never. Of rows
    that differ in other columns alone, the smallest by these stands for all.
    """
    names = [c for c in keyed.columns if c not in keys]
    columns = [F.col(quoted(c)) for c in names]
    # Maps have no order.
    ordered = [F.col(quoted(f.name)) for f in keyed.schema if not re.search("map<|variant", f.dataType.simpleString())]
    found, times = fresh_name(keyed, "found"), fresh_name(keyed, "times")
    joined = keyed.join(counts.where("times > 0").select(*keys, F.col("found").alias(found),
                                                         F.col("times").alias(times)), keys)
    # A row delivered several times is first reduced to one, by a grouping that combines before it shuffles.
    once = (joined.where(F.col(found) > 1).groupBy(*keys)
            .agg(F.min_by(F.struct(*columns), F.struct(*ordered)).alias("row"), F.max(times).alias("n")).select("row.*", "n"))
    rows = joined.where(F.col(found) == 1).select(*columns, F.col(times).alias("n")).union(once).toDF(*names, times)
    return rows.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).drop(times)
