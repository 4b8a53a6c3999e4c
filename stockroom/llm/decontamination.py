"""Benchmark decontamination: find passages of test items in documents, also edited ones.

Every run of three words of a test item is a seed. A rare one, which few documents have, joins
the passage around it to the item by itself; a common one only together with another seed in
the same place relative to the item. Joined passages are aligned with the item by
Smith-Waterman, which allows for replaced, added and left-out words. The alignment score, as
a share of what an unchanged copy would reach, decides. A copy without three unchanged words
in a row isn't found, nor one whose only such run is common.

Words are runs of letters and digits without regard to the case of A-Z. Null and empty
documents match nothing, nor do items with fewer words than a seed. Repeated rows match alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.text_arrays import Texts, annotate, fresh_name, quoted, spans, text_slices, window_hashes

SEED_WORDS = 3
RARE_SHARE = 0.001  # of the documents that may have a rare seed, one at least
SLIP = 2  # words by which two seeds may differ in their place relative to the item
MATCH, MISMATCH, GAP = 2.0, -1.0, -1.0
PASSAGE_WORDS = 30  # of a longer item, a copied passage of this length counts as much as the whole
MIN_SIMILARITY = 0.5
BLOCK_BYTES = 8 << 20  # test items are sent to the tasks in blocks of about this size

_WORD = np.zeros(256, dtype=bool)
_WORD[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_WORD[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_FOUND = pa.struct([("item", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64())])
MATCHES = T.StructType([T.StructField("found", T.ArrayType(T.StructType([
    T.StructField("item", T.LongType()), T.StructField("similarity", T.DoubleType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType())])))])


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every word."""
    starts, ends = spans(_WORD[texts.data], texts.offsets)
    return Texts(_LOWER[texts.data], texts.offsets).hashes(starts, ends), texts.owners(starts)


class Seeds:
    """n-grams with a quick test for those that are none of them."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes  # ascending
        self.sieve = np.zeros(1 << 20, dtype=bool)
        self.sieve[(hashes >> np.uint64(44)).astype(np.int64)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``grams`` a seed stands, and which."""
        if not len(self.hashes):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        maybe = np.flatnonzero(self.sieve[(grams >> np.uint64(44)).astype(np.int64)])
        which = np.minimum(np.searchsorted(self.hashes, grams[maybe]), len(self.hashes) - 1)
        sure = self.hashes[which] == grams[maybe]
        return maybe[sure], which[sure]


class Items:
    """A block of test items: their words, and the places of each n-gram in them."""

    def __init__(self, texts: Sequence[str | None]) -> None:
        column = pa.array(texts, pa.string())
        pieces = [(lo, *word_hashes(t)) for lo, _, t in text_slices(column)]
        owner = np.concatenate([o + lo for lo, _, o in pieces]) if pieces else np.zeros(0, dtype=np.int64)
        words = np.concatenate([w for _, w, _ in pieces]) if pieces else np.zeros(0, dtype=np.uint64)
        self.bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        self.words = words
        self.place, self.gram = window_hashes(words, owner, SEED_WORDS)
        self.owner = owner[self.place]


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: score, and first and last aligned place in ``words``."""
    n = len(words)
    slope = GAP * np.arange(n + 1)
    row, begin = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(words == word, MATCH, MISMATCH)
        above = row + GAP
        now, start = above.copy(), begin.copy()
        better = diagonal >= now[1:]
        now[1:][better], start[1:][better] = diagonal[better], begin[:-1][better]
        fresh = now <= 0
        now[fresh], start[fresh] = 0.0, np.arange(n + 1)[fresh]
        # A gap in the item carries a score to the right at a constant cost per word: a running maximum.
        level = now - slope
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, np.arange(n + 1), 0))
        row, begin = top + slope, start[source]
        end = int(np.argmax(row))
        if row[end] > best[0]:
            best = (float(row[end]), int(begin[end]), end - 1)
    return best


def seed_counts(docs: DataFrame, text_col: str, seeds: Seeds) -> np.ndarray:
    """In how many documents each seed occurs."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.hashes), dtype=np.int64)
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                words, owner = word_hashes(texts)
                first, gram = window_hashes(words, owner, SEED_WORDS)
                at, which = seeds.find(gram)
                pairs = np.unique(which * len(texts) + owner[first[at]])
                total += np.bincount(pairs // len(texts), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["seed", "n"])

    # One row per seed of a block of items.
    found = docs.select(F.col(quoted(text_col)).cast("string")).mapInArrow(count, "seed long, n long").groupBy("seed").agg(
        F.sum("n").alias("n")).toArrow().to_pandas()
    total = np.zeros(len(seeds.hashes), dtype=np.int64)
    total[found["seed"]] = found["n"]
    return total


def find_items(texts: Texts, items: Items, seeds: Seeds, rare: np.ndarray, seed_places: np.ndarray,
               seed_bounds: np.ndarray, min_similarity: float) -> list[list[dict]]:
    """For each text, the items it contains, each with its best alignment."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    words, owner = word_hashes(texts)
    first, gram = window_hashes(words, owner, SEED_WORDS)
    at, which = seeds.find(gram)
    if not len(at):
        return found
    # A seed can stand in several items: one candidate for each.
    times = seed_bounds[which + 1] - seed_bounds[which]
    start = np.repeat(first[at], times)
    index = np.arange(len(start)) - np.repeat(np.cumsum(times) - times, times)
    place = seed_places[np.repeat(seed_bounds[which], times) + index]
    item = items.owner[place]
    shift = start - items.place[place] + items.bounds[item]  # where the item would begin in the text
    text = owner[start]
    order = np.lexsort((place, shift, item, text))
    text, item, shift, place = text[order], item[order], shift[order], place[order]
    length = items.bounds[item + 1] - items.bounds[item]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (shift[1:] - shift[:-1] > length[1:] // 2)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(order)) - 1
    joins = np.repeat(rare[which], times)[order]
    joins[1:] |= ~new[1:] & (shift[1:] - shift[:-1] <= SLIP) & (place[1:] != place[:-1])
    joined = np.logical_or.reduceat(joins, heads)
    heads, tails = heads[joined], tails[joined]
    text_lo = np.searchsorted(owner, np.arange(len(texts) + 1))
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for head, tail in zip(heads.tolist(), tails.tolist(), strict=True):
        d, i, n = int(text[head]), int(item[head]), int(length[head])
        lo = max(int(text_lo[d]), int(shift[head]) - n // 2)
        hi = min(int(text_lo[d + 1]), int(shift[tail]) + n + n // 2)
        wanted, near = items.words[items.bounds[i]:items.bounds[i + 1]], words[lo:hi]
        whole = MATCH * min(n, PASSAGE_WORDS)
        # No alignment scores more than a match for every word of the item that occurs here.
        if MATCH * np.isin(wanted, near).sum() / whole < min_similarity:
            continue
        score, a, b = align(wanted, near)
        similarity = min(1.0, score / whole)
        if similarity >= min_similarity and similarity > best.get((d, i), (0.0,))[0]:
            best[d, i] = (similarity, lo + a - int(text_lo[d]), lo + b - int(text_lo[d]))
    for (d, i), (similarity, a, b) in best.items():
        found[d].append({"item": i, "similarity": similarity, "first_word": a, "last_word": b})
    return found


def _blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """(ids, texts) of the test items, a bounded number of bytes at a time."""
    total = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = math.ceil(total / BLOCK_BYTES)
    part = F.pmod(F.xxhash64(item_col, text_col), F.lit(max(parts, 1)))
    for k in range(parts):
        rows = items.where(part == k).select(item_col, text_col).distinct().orderBy(item_col, text_col).collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def _searched(docs: DataFrame, texts: list, text_col: str, carry: Sequence[str], out: str,
              min_similarity: float) -> DataFrame:
    items = Items(texts)
    places = np.argsort(items.gram, kind="stable")
    hashes, bounds = np.unique(items.gram[places], return_index=True)
    bounds = np.append(bounds, len(places))
    seeds = Seeds(hashes)
    rare = seed_counts(docs, text_col, seeds) <= max(1, RARE_SHARE * docs.count())
    return annotate(docs, text_col, carry, out, MATCHES, lambda t: {
        "found": pa.array(find_items(t, items, seeds, rare, places, bounds, min_similarity), pa.list_(_FOUND))})


def matches(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "doc_id",
            item_col: str = "item_id", item_text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document and test item it contains: ids, ``similarity``, ``first_word`` and ``last_word``."""
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("item_id", items.schema[item_col].dataType),
                           T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType()),
                           T.StructField("last_word", T.LongType())])
    result = spark.createDataFrame([], schema)
    for ids, texts in _blocks(items, item_col, item_text_col):
        one = _searched(docs, texts, text_col, [id_col], fresh_name(docs, "found"), min_similarity).toDF("id", "m")
        names = T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", schema["item_id"].dataType)])
        named = spark.createDataFrame(list(enumerate(ids)), names)  # one block of items
        result = result.union(one.select("id", F.explode("m.found").alias("f")).join(
            F.broadcast(named), F.col("f.item") == F.col("item")).select(
                "id", "item_id", "f.similarity", "f.first_word", "f.last_word"))
    return result.withColumnRenamed("id", id_col)


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` without the documents that contain a test item; the other rows pass unchanged."""
    left = docs
    for _, texts in _blocks(items, item_col, item_text_col):
        out = fresh_name(docs, "found")
        left = _searched(left, texts, text_col, docs.columns, out, min_similarity).where(
            F.size(F.col(out)["found"]) == 0).drop(out)
    return left
