"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to reach it, document rates
are chosen that stay closest to one in relative entropy, with no rate over the allowed
number of copies. Such rates have the form min(copies, exp(m * words)) with one multiplier
m for each source, found by Newton's method on the convex dual. Spark sums the first and
second derivative over all documents in each iteration; the driver holds one number per
source. Rates are then rounded into whole copies so that each source ends near its target.

Null and empty texts have no word and are taken once. A null source is a source of its
own, sorted last. Repeated rows are documents like others, equal results come out for
equal input in any order, and an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.keys import gapless_ids
from stockroom.llm.rows import repeat_rows, with_row_key
from stockroom.llm.text_arrays import Texts, annotate, fresh_name
from stockroom.session import ensure_checkpoint_dir

TOTAL_SHARE = 1.5  # words of the mix for each word of the collection
MAX_COPIES = 2
WEIGHTS = (3.0, 1.0, 2.0)
ITERATIONS = 40
TOLERANCE = 1e-4  # of a source's target; rounding evens out the rest

WORDS = T.StructType([T.StructField("words", T.LongType())])


def word_counts(texts: Texts) -> np.ndarray:
    starts, _ = texts.word_spans()
    return np.bincount(texts.owners(starts), minlength=len(texts)).astype(np.int64)


def share_out(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, none above ``most`` times its size; what is over goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    left = min(total, most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def weights_in_turn(sources: Sequence[str | None]) -> list[float]:
    """The standard weights, dealt to the sources in their order again and again."""
    return [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sources))]


def multipliers(histogram: DataFrame, sources: pd.DataFrame, most: float) -> dict[str, float]:
    """The multiplier of each source (infinite where every document has the highest rate).

    ``histogram`` has ``source_key``, ``size`` and ``found`` (documents of that size);
    ``sources`` has ``source_key``, ``words``, ``docs`` and ``target``.
    """
    spark = histogram.sparkSession
    state = {}
    for key, words, docs, target in sources[["source_key", "words", "docs", "target"]].itertuples(index=False):
        if words:
            full = target >= most * words * (1 - TOLERANCE)
            state[key] = {"m": math.inf if full else 0.0, "lo": -math.inf, "hi": math.inf, "target": target,
                          "scale": docs / words, "done": full}
    for _ in range(ITERATIONS):
        going = [(k, float(s["m"])) for k, s in state.items() if not s["done"]]
        if not going:
            break
        # One row per source.
        now = F.broadcast(spark.createDataFrame(going, "source_key string, m double"))
        rate = F.least(F.lit(float(most)), F.exp(F.least(F.col("m") * F.col("size"), F.lit(50.0))))
        taken = F.col("found") * F.col("size") * rate
        sums = histogram.join(now, "source_key").groupBy("source_key").agg(
            F.sum(taken).alias("taken"), F.sum(F.when(rate < most, taken * F.col("size")).otherwise(0.0)).alias("slope"))
        for row in sums.collect():
            s = state[row["source_key"]]
            gap = s["target"] - row["taken"]
            s["done"] = abs(gap) <= TOLERANCE * s["target"]
            if s["done"]:
                continue
            s["lo" if gap > 0 else "hi"] = s["m"]
            step = s["m"] + gap / row["slope"] if row["slope"] > 0 else math.nan
            if not s["lo"] < step < s["hi"]:  # outside what is known to hold the root: halve or double instead
                if math.isinf(s["hi"]):
                    step = max(2 * s["m"], s["scale"])
                elif math.isinf(s["lo"]):
                    step = min(2 * s["m"], -s["scale"])
                else:
                    step = (s["lo"] + s["hi"]) / 2
            s["m"] = step
    return {k: s["m"] for k, s in state.items()}


def round_copies(sizes: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies for all documents of each size together, for one source.

    Goes from the longest documents to the shortest and hands on what each size has taken
    too much or too little, so the sum ends within half of a short document of the target.
    """
    ordered = sizes.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, found, rate in ordered[["size", "found", "rate"]].itertuples(index=False):
        owed += found * size * rate
        n = min(most * found, max(0, math.floor(owed / size + 0.5)))
        owed -= n * size
        copies.append(n)
    return ordered.assign(copies=copies)[["source_key", "size", "first", "found", "copies"]]


def _planned(docs: DataFrame, text_col: str, id_col: str, source_col: str, carry: Sequence[str],
             weigh: Callable[[Sequence[str | None]], Sequence[float]], total_share: float, most: int) -> DataFrame:
    """Id, ``carry``, ``size``, ``source_size``, ``target`` and ``copies`` of every document."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    made = annotate(docs, text_col, [id_col, source_col, *carry], fresh_name(docs, "words"), WORDS,
                    lambda t: {"words": word_counts(t)})
    made = made.toDF("id", "source", *[f"carried{i}" for i in range(len(carry))], "words")
    # Narrow rows, kept so that the texts are read once. The key stands for the source where null can't.
    key = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    rows = made.withColumns({"size": F.col("words.words"), "source_key": key}).drop("words", "source").checkpoint()

    found = rows.groupBy("source_key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")).toPandas()
    found["source"] = [k[1:] if k else None for k in found["source_key"]]
    found = found.assign(last=found["source"].isna(), text=found["source"].fillna("")).sort_values(["last", "text"])
    names = [None if last else text for last, text in zip(found["last"], found["text"], strict=True)]
    words = [int(w) for w in found["words"]]
    found["target"] = share_out(words, weigh(names), total_share * sum(words), most)

    # Documents of one source and size are alike, so what follows works on their number. They are
    # numbered in one order over all tasks, which deals the copies out within them however many they are.
    tie = F.xxhash64("id")
    numbered = gapless_ids(rows.withColumn("tie", tie), ["source_key", "size", "tie", "id"], "number").drop("tie")
    histogram = (numbered.where("size > 0").groupBy("source_key", "size")
                 .agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("found")).checkpoint())
    rates = multipliers(histogram, found, most)
    schema = "source_key string, words long, target double, m double"
    # One row per source.
    of_source = spark.createDataFrame(
        [(k, int(w), float(t), float(rates.get(k, 0.0))) for k, w, t in
         zip(found["source_key"], found["words"], found["target"], strict=True)], schema)
    rate = F.when(F.col("m") == math.inf, F.lit(float(most))).otherwise(
        F.least(F.lit(float(most)), F.exp(F.least(F.col("m") * F.col("size"), F.lit(50.0)))))
    # One group per source, with a row for each length that occurs in it.
    plan = (histogram.join(F.broadcast(of_source), "source_key").withColumn("rate", rate)
            .select("source_key", "size", "first", "found", "rate").groupBy("source_key")
            .applyInPandas(lambda g: round_copies(g, most),
                           "source_key string, size long, first long, found long, copies long").checkpoint())
    # The first few documents of a size take one copy more, where its copies don't divide evenly.
    own = F.floor(F.col("copies") / F.col("found")) + F.when(
        F.col("number") - F.col("first") < F.col("copies") % F.col("found"), 1).otherwise(0)
    return (numbered.join(plan, ["source_key", "size"], "left").join(F.broadcast(of_source), "source_key")
            .select(F.col("id").alias(id_col), *[F.col(f"carried{i}").alias(c) for i, c in enumerate(carry)], "size",
                    F.col("words").alias("source_size"), "target", F.coalesce(own, F.lit(1)).cast("long").alias("copies")))


def balance(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
            weigh: Callable[[Sequence[str | None]], Sequence[float]] = weights_in_turn,
            total_share: float = TOTAL_SHARE, most: int = MAX_COPIES) -> DataFrame:
    """One row per document: id, ``size`` in words, ``source_size``, the source's ``target`` and ``copies``.

    ``weigh`` gets the sources by code point, null last, and returns a weight for each.
    """
    return _planned(docs, text_col, id_col, source_col, [], weigh, total_share, most)


def mix(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
        weigh: Callable[[Sequence[str | None]], Sequence[float]] = weights_in_turn,
        total_share: float = TOTAL_SHARE, most: int = MAX_COPIES) -> DataFrame:
    """The mixed collection: the rows of ``docs``, each as often as :func:`balance` gives it copies."""
    keyed, keys = with_row_key(docs, id_col, text_col, source_col)
    planned = _planned(keyed, text_col, id_col, source_col, keys, weigh, total_share, most)
    counts = planned.groupBy(*keys).agg(F.count(F.lit(1)).alias("found"), F.sum("copies").alias("times"))
    return repeat_rows(keyed, keys, counts)
