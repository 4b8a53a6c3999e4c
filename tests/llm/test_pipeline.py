"""The whole way from raw documents to shards, on a small made-up table."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def _text(pick: random.Random, words: list[str], k: int) -> str:
    return " ".join(pick.sample(words, k))


def test_each_stage_takes_out_what_it_is_for(spark, tmp_path):
    pick = random.Random(8)
    words = ["".join(pick.choices("aeioulnrst", k=pick.randint(2, 7))) for _ in range(400)]
    item = _text(pick, words, 25)
    rows = [(i, _text(pick, words, 60), "en", f"s{i % 2}", 0) for i in range(80)]
    rows += [(100, rows[7][1], "en", "s0", 0), (101, "$$$ %%% " * 40, "en", "s0", 0), (102, None, None, None, None),
             (103, f"{_text(pick, words, 20)} {item} {_text(pick, words, 20)}", "en", "s1", 0)]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    made = corpus_pipeline.run(spark, folder)
    assert made.columns == [*docs.columns, "shard"]
    copies = {r.doc_id: r["count"] for r in made.groupBy("doc_id").count().collect()}
    assert not {100, 101, 102, 103} & set(copies) and 7 in copies
    assert set(copies) <= set(range(80)) and set(copies.values()) <= {1, 2}
    words_of = {r.source: r.n for r in made.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    size = 80 * 60
    # Weights 3 and 1 of one and a half times the words, but no source more than twice its own.
    assert abs(words_of["s0"] - size) <= 60 and abs(words_of["s1"] - size / 2) <= 60
    assert made.where("shard < 0 or shard > 39").count() == 0
