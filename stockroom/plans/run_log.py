"""One audit log for every table that a refresh writes, whatever its layer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = ("run_id string, layer string, target_table string, records_read long, records_written long, "
                "records_rejected long, started_at timestamp, ended_at timestamp, pipeline_status string, "
                "data_quality_score double, error_message string")


class RunLog:
    """Appends one row per table to ``path`` as soon as the table is done, with the times observed."""

    def __init__(self, spark: SparkSession, path: str, run_id: str):
        self.spark, self.path, self.run_id = spark, path, run_id

    @contextmanager
    def table(self, layer: str, target: str) -> Iterator[dict]:
        """Times the loading of a table. The caller fills in its counts; an error is logged and raised again."""
        row: dict = {"run_id": self.run_id, "layer": layer, "target_table": target, "pipeline_status": "SUCCESS",
                     "started_at": dt.datetime.now(dt.timezone.utc)}
        try:
            yield row
        except Exception as err:
            row |= {"pipeline_status": "FAILED", "error_message": str(err)}
            raise
        finally:
            row["ended_at"] = dt.datetime.now(dt.timezone.utc)
            self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def rows(self) -> DataFrame:
        """The audit rows of this run."""
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path).filter(F.col("run_id") == self.run_id)
