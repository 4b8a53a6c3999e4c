"""Ready-to-run queries: each applies one operator to the tables of a folder and returns a row per document or match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import (chat, decontamination, exact_dedup, hard_negatives, html_text, language, lexical_search, mixing,
                           quality, sharding, simhash, toxicity)
from stockroom.session import workspace

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether the id falls in one of several equal folds; a null id falls in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out third."""
    docs, held_out = _table(spark, sf_dir, "documents"), _in_fold(3, 1)
    machine = toxicity.learn(docs, _table(spark, sf_dir, "labels").where(~held_out))
    score = F.col("toxicity.score")
    return toxicity.rate(docs, machine, carry=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"),
        (score >= toxicity.DECISION).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document and its share, learned from documents outside the held-out fifth."""
    docs, held_out = _table(spark, sf_dir, "documents"), _in_fold(5, 0)
    known = language.learn(docs.where(~held_out))
    return language.identify(docs, known, carry=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score", "language.languages")


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every turn of all conversations with its repaired role and its piece of the rendered conversation."""
    return chat.format_chats(_table(spark, sf_dir, "conversations"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.balance(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or edited, and where."""
    return decontamination.matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document and its place there, with nearly equal bytes in each shard."""
    rows = sharding.numbered_rows(_table(spark, sf_dir, "documents"), workspace(spark, "slots") + "/map", SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                       "virtual_slot")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    grouped = simhash.group(_table(spark, sf_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document is kept by the quality rules, and the counts behind it."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    return quality.judge(docs, labels, carry=["doc_id"]).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "log_ratio")])


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(_table(spark, sf_dir, "pages"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    path = workspace(spark, "lexical")
    lexical_search.build_index(_table(spark, sf_dir, "documents"), path)
    return lexical_search.search(spark, path, _table(spark, sf_dir, "benchmark"), size=10)


def contrastive_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and its nearest rows of the same label.

    Every seventh row takes the next label, which stands for wrong labels in what is mined.
    """
    number, label = F.col("vec_id"), F.col("label")
    rows = _table(spark, sf_dir, "embeddings").select(
        "vec_id", F.when(number % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        hard_negatives.whole_vectors(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine(rows, number % 100 == 0)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which one stays of those with the same text."""
    return exact_dedup.find_copies(_table(spark, sf_dir, "documents"), workspace(spark, "digests"), "all")
