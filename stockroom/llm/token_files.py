"""Token counts of documents in flat token files that have no index.

A flat file is a plain run of token ids, each document followed by one end-of-document id.
Files are read in blocks by many tasks. Each finds the end ids of its block in one array
comparison; a scan over the blocks of a file then gives each block the last end before it
and the number of documents before it, which stitches documents that cross blocks.

A last document without an end id counts. Two end ids in a row enclose an empty document.
Bytes after the last whole id are ignored, an empty file has no document, and a folder
without files gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir

BLOCK_BYTES = 16 << 20


def read_range(path: str, start: int, size: int) -> bytes:
    """Bytes of a file in any store that Arrow can open."""
    path = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path))
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        return file.read_at(size, start)


def count_tokens(spark: SparkSession, folder: str, end_id: int, id_type: str = "<u2",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``path``, ``place`` in the file from 0, ``first_token`` and ``tokens``.

    ``id_type`` is the NumPy type of an id in the files.
    """
    ensure_checkpoint_dir(spark)
    width = np.dtype(id_type).itemsize
    step = max(block_bytes // width, 1)
    # Only names and lengths are read here.
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", F.floor(F.col("length") / width).alias("ids")).where("ids > 0"))
    blocks = files.select("path", "ids", F.explode(F.sequence(F.lit(0), F.floor((F.col("ids") - 1) / step))).alias("block"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, ids, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                start = block * step
                count = min(step, ids - start)
                tokens = np.frombuffer(read_range(path, start * width, count * width), dtype=id_type)
                ends = np.flatnonzero(tokens == end_id) + start
                if start + count == ids and tokens[-1] != end_id:
                    ends = np.append(ends, ids)  # the file's end closes its last document
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([ends.astype(np.int64)], pa.list_(pa.int64()))],
                    names=["path", "block", "ends"])

    number = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (blocks.repartition(number, "path", "block")
             .mapInArrow(scan, "path string, block long, ends array<long>").checkpoint())
    # The scan over blocks sees one short row for each.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    before = found.select("path", "block", last.alias("last"), F.size("ends").alias("n")).select(
        "path", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"))
    starts = F.concat(F.array("last_end"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    pairs = F.posexplode(F.arrays_zip(starts.alias("after"), F.col("ends").alias("end")))
    return found.where(F.size("ends") > 0).join(before, ["path", "block"]).select("path", "documents", pairs).select(
        "path", (F.col("documents") + F.col("pos")).alias("place"), (F.col("col.after") + 1).alias("first_token"),
        (F.col("col.end") - F.col("col.after") - 1).alias("tokens"))
