"""From raw documents to sharded training data: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder of tables) and works on all that the stage before it
kept. :func:`run` writes every stage's result and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.llm import decontamination, mixing, quality, sharding, simhash
from stockroom.llm.text_arrays import fresh_name
from stockroom.session import workspace

SHARDS = 40


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = fresh_name(docs, "quality")
    judged = quality.judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), out=verdict)
    return judged.where(f"`{verdict}`.kept").drop(verdict)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mix(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard each belongs to."""
    return sharding.shard_rows(docs, workspace(spark, "slots") + "/map", SHARDS)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("decontamination", unseen_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage, from the ``documents`` table on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = workspace(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
