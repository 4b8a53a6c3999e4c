"""Hard negatives for contrastive training, searched with bounds along a spanning tree of anchors.

For an anchor and each of its positives (the best-scoring rows of its own label), the hard
negatives are the best rows of other labels whose score lies in a window below the
positive's. Scores are inner products. Anchors are joined into a spanning tree of short
edges. If x is a row and d the distance from an anchor to its parent in the tree, the two
scores of x differ by at most d * |x|; so the parent's score, or what is known of it, bounds
the child's. Only rows whose bounds reach into a window, and past what was found already, are
scored exactly.

Anchors are taken in blocks of bounded size, each searched against all rows. Every task hands
on only its best rows for each anchor.

Rows with a null id, label, vector or component take no part. Missing components of a shorter
vector count as zero. Repeated rows are rows of their own, but none is its own positive:
rows with the anchor's id are passed over. Equal scores go by id. Scores have to fit 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.text_arrays import quoted

POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # a hard negative's score, in percent of the positive's
BLOCK_ANCHORS = 1024
SLICE_ROWS = 1024
EXACT = 2.0**53  # below this, whole numbers are exact in floating point


def whole_vectors(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component; null if any is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    # Only finite numbers give zero when taken from themselves.
    sound = F.forall(wide, lambda x: F.coalesce(x - x == 0.0, F.lit(False)))
    return F.when(sound, F.transform(wide, lambda x: F.floor(F.lit(float(scale)) * x).cast("bigint")))


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in an order where parents come first, the parent of each (-1 for the first), and its distance."""
    n = len(vectors)
    near, parent = np.full(n, np.inf), np.full(n, -1)
    order, distance = np.zeros(n, dtype=np.int64), np.zeros(n)
    left = np.ones(n, dtype=bool)
    now = 0
    for k in range(n):
        order[k], left[now] = now, False
        distance[now] = near[now] if k else 0.0
        gap = np.sqrt(((vectors - vectors[now]) ** 2).sum(axis=1))
        closer = left & (gap < near)
        near[closer], parent[closer] = gap[closer], now
        now = int(np.argmin(np.where(left, near, np.inf)))
    return order, parent, distance


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, filled with zeros or cut to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    made = np.zeros((len(column), width), dtype=np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    fits = at < width
    made[row[fits], at[fits]] = values[fits]
    return made


class Anchors:
    """A block of anchors with their spanning tree."""

    def __init__(self, ids: np.ndarray, labels: list, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order, self.parent, self.distance = spanning_tree(vectors.astype(np.float64))

    def scan(self, ids: np.ndarray, labels: list, vectors: np.ndarray,
             ask: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
             tell: Callable[[int, np.ndarray, np.ndarray], None]) -> None:
        """Go over all anchors for some rows.

        ``ask`` gets an anchor and the bounds of every row's score, and says which rows are to be
        scored. ``tell`` gets these and their scores.
        """
        wide = vectors.astype(np.float64)
        norms = np.sqrt((wide**2).sum(axis=1))
        anchors = self.vectors.astype(np.float64)
        exact = norms.max(initial=0) * np.sqrt((anchors**2).sum(axis=1)).max(initial=0) < EXACT
        rows, known = (wide, anchors) if exact else (vectors, self.vectors)
        low, high = np.empty((2, len(self.ids), len(ids)))
        for a in self.order:
            p = self.parent[a]
            if p < 0:
                low[a], high[a] = -np.inf, np.inf
                wanted = np.arange(len(ids))
            else:
                reach = self.distance[a] * norms * (1 + 1e-9) + 1.0  # more than rounding can take off
                np.subtract(low[p], reach, out=low[a])
                np.add(high[p], reach, out=high[a])
                wanted = np.flatnonzero(ask(a, low[a], high[a]))
            if len(wanted):
                scores = (rows[wanted] @ known[a]).astype(np.int64)
                low[a][wanted] = high[a][wanted] = scores
                tell(a, wanted, scores)


class Top:
    """The best rows for one anchor or window, by score and then id."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.size else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        worth = scores >= self.least()
        scores, ids = np.append(self.scores, scores[worth]), np.append(self.ids, ids[worth])
        best = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[best], ids[best]


def _slices(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for k in range(0, batch.num_rows, SLICE_ROWS):
            some = batch.slice(k, SLICE_ROWS)
            yield some.column(0).to_numpy(), some.column(1).to_numpy(), matrix(some.column(2), width)


def _found(keys: list[tuple], tops: list[Top], names: list[str]) -> pa.RecordBatch:
    """One row per kept row: the key of its list, its id and its score."""
    sizes = [len(t.ids) for t in tops]
    columns = [np.repeat(np.array([k[i] for k in keys], dtype=np.int64), sizes) for i in range(len(names) - 2)]
    for values in ([t.ids for t in tops], [t.scores for t in tops]):
        columns.append(np.concatenate(values) if values else np.zeros(0, dtype=np.int64))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _positives(rows: DataFrame, anchors: Anchors, size: int) -> DataFrame:
    """(anchor, id, score): the best rows of each anchor's label, its place in the block standing for the anchor."""
    width = anchors.vectors.shape[1]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [Top(size) for _ in anchors.ids]
        for ids, labels, vectors in _slices(batches, width):
            def alike(a: int) -> np.ndarray:
                return (labels == anchors.labels[a]) & (ids != anchors.ids[a])

            def tell(a: int, at: np.ndarray, scores: np.ndarray) -> None:
                mine = alike(a)[at]
                tops[a].add(scores[mine], ids[at[mine]])

            anchors.scan(ids, labels, vectors, lambda a, low, high: alike(a) & (high >= tops[a].least()), tell)
        yield _found([(a,) for a in range(len(tops))], tops, ["anchor", "id", "score"])

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(work, "anchor long, id long, score long")
    return found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= size).drop("n")


def _negatives(rows: DataFrame, anchors: Anchors, positives: list[tuple[int, int, int]], size: int,
               window: tuple[int, int]) -> DataFrame:
    """(anchor, positive_id, positive_score, id, score) of the best rows within each positive's window."""
    width = anchors.vectors.shape[1]
    # Windows of an anchor, as (lowest score, highest score, place in positives). Without a positive score there is none.
    windows: dict[int, list[tuple[int, int, int]]] = {}
    for k, (a, _, score) in enumerate(positives):
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        if low <= high:
            windows.setdefault(a, []).append((low, high, k))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [Top(size) for _ in positives]
        for ids, labels, vectors in _slices(batches, width):
            def ask(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                open_ = np.zeros(len(ids), dtype=bool)
                for least, most, k in windows.get(a, []):
                    open_ |= (high >= max(least, tops[k].least())) & (low <= most)
                return open_ & (labels != anchors.labels[a])

            def tell(a: int, at: np.ndarray, scores: np.ndarray) -> None:
                other = labels[at] != anchors.labels[a]
                for least, most, k in windows.get(a, []):
                    fits = other & (scores >= least) & (scores <= most)
                    tops[k].add(scores[fits], ids[at[fits]])

            anchors.scan(ids, labels, vectors, ask, tell)
        yield _found(positives, tops, ["anchor", "positive_id", "positive_score", "id", "score"])

    return rows.mapInArrow(work, "anchor long, positive_id long, positive_score long, id long, score long")


def mine(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
         vector_col: str = "vector", positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW) -> DataFrame:
    """One row per anchor, positive and hard negative: ids, ``rank``, ``positive_score`` and ``negative_score``.

    Vectors are arrays of whole numbers (see :func:`whole_vectors`), ids and labels are numbers.
    ``is_anchor`` says which rows are anchors.
    """
    spark = rows.sparkSession
    columns = [F.col(quoted(c)).cast(t).alias(n) for c, t, n in (
        (id_col, "bigint", "id"), (label_col, "bigint", "label"), (vector_col, "array<bigint>", "vector"))]
    sound = F.forall("vector", lambda x: x.isNotNull())
    usable = rows.select(*columns, F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.coalesce(sound, F.lit(False)))
    every, chosen = usable.select("id", "label", "vector"), usable.where("anchor").drop("anchor").distinct()
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], schema)
    blocks = math.ceil(chosen.count() / BLOCK_ANCHORS)
    for k in range(blocks):
        some = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).orderBy("id", "label", "vector").toArrow()
        if not some.num_rows:
            continue
        lists = some.column("vector").combine_chunks()
        width = max(1, int(np.diff(lists.offsets.to_numpy()).max()))
        block = Anchors(some.column("id").to_numpy(), some.column("label").to_numpy(), matrix(lists, width))
        # A few rows for each anchor of the block.
        near = [tuple(r) for r in _positives(every, block, positives).orderBy("anchor", "id").collect()]
        names = spark.createDataFrame([(i, int(a)) for i, a in enumerate(block.ids)], "anchor long, anchor_id long")
        result = result.union(_negatives(every, block, near, negatives, window).join(F.broadcast(names), "anchor").select(
            "anchor_id", "positive_id", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
