"""Reading the landed raw tables and reading/writing layer tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))


def read_landed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a landed table with the schema stored in its files, for schema checks."""
    return spark.read.parquet(raw_path(source_dir, table))


class RawTables:
    """Lazy accessor for the raw tables of one source folder.

    ``raw["products"]`` reads the table on first use; nothing is cached in
    memory, so every plan reads only the columns it needs from Parquet.
    """

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        # Frames standing in for landed tables, e.g. one delivery window of a table.
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_raw(self.spark, self.source_dir, table)
        return self._frames[table]

    def __contains__(self, table: str) -> bool:
        return table in RAW_SCHEMAS


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored layer table; a missing table raises AnalysisException."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write a layer table and return the rows written, counted during the write.

    With ``partition_by`` the rows of a folder are brought together first, so
    that it gets one file, or several if it is large, and not one from each task.
    """
    from pyspark.sql import Observation

    obs = Observation("write")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        observed.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        observed.write.mode(mode).parquet(path)
    return int(obs.get["rows"])
