"""Ranked lexical search over a length-stratified index.

How much a term counts falls with the length of the document, which enters as one whole
number, the normaliser m. Documents of equal m form a stratum. The index holds, for every
term, its postings by stratum and within it by how often the term occurs (tf), so the
weight of a (stratum, tf) pair is worked out once for all its documents. The highest tf
of each stratum bounds what a document there can score: strata are visited from the highest
bound down, until none can change the best results.

The index is a table of segments, one for each megabyte of text. A segment is searched
by itself and no posting is shuffled, so a word that most documents hold costs no task more
than its own documents. Queries are answered in blocks of bounded size.

Terms are runs of letters and digits without regard to the case of A-Z, compared by 64-bit
hashes. Null and empty texts have none: such documents are never found, such queries have no
results. Rows that repeat an id are documents of their own. Equal scores go by id, null last.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stockroom.llm.decontamination import word_hashes
from stockroom.llm.text_arrays import Texts, annotate, quoted, text_slices

LENGTH_PERCENT = 75  # how far the length of a document counts
TF_UNIT, LENGTH_UNIT = 1000, 8  # a term's share of the weight is tf / (tf + 0.008 m)
SEGMENT_BYTES = 1 << 20
BLOCK_BYTES = 1 << 20  # queries are answered in blocks of about this size
FIRST_VISIT = 1000  # documents in the strata that a search looks at first

COUNT = T.StructType([T.StructField("terms", T.LongType())])


def term_counts(texts: Texts) -> np.ndarray:
    return np.bincount(word_hashes(texts)[1], minlength=len(texts)).astype(np.int64)


def normalisers(n_terms: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """m of documents with ``n_terms`` terms, in a collection of so many documents and terms."""
    return 100 - LENGTH_PERCENT + (LENGTH_PERCENT * n_terms * documents) // terms


def segment(texts: Texts, documents: int, terms: int) -> dict[str, np.ndarray]:
    """The index of some texts, whose documents are numbered by stratum.

    A cell is a pair of stratum and tf that occurs. The postings of each term are sorted by cell.
    """
    words, owner = word_hashes(texts)
    n = np.bincount(owner, minlength=len(texts)).astype(np.int64)
    m = normalisers(n, documents, terms) if terms else n
    rows = np.flatnonzero(n)
    rows = rows[np.argsort(m[rows], kind="stable")]
    place = np.zeros(len(texts), dtype=np.int64)
    place[rows] = np.arange(len(rows))
    strata, first = np.unique(m[rows], return_index=True)
    term, which = np.unique(words, return_inverse=True)
    size = max(len(rows), 1)
    pair, tf = np.unique(which * size + place[owner], return_counts=True)
    which, at = pair // size, pair % size
    stratum = np.searchsorted(first, at, side="right") - 1
    most = int(tf.max(initial=0)) + 1
    cells, cell = np.unique(stratum * most + tf, return_inverse=True)
    order = np.lexsort((at, cell, which))
    return {
        "rows": rows, "strata": strata, "cell_stratum": cells // most, "cell_tf": cells % most,
        "term": term.view(np.int64), "term_docs": np.bincount(which, minlength=len(term)),
        "posting_cell": cell[order], "posting_doc": at[order],
    }


def build_index(docs: DataFrame, path: str, text_col: str = "text", id_col: str = "doc_id") -> None:
    """Index every row of ``docs`` under ``path``, which must not exist yet."""
    spark = docs.sparkSession
    counted = annotate(docs, text_col, [], "n", COUNT, lambda t: {"terms": term_counts(t)}).select("n.terms")
    totals = counted.agg(F.count(F.when(F.col("terms") > 0, 1)).alias("documents"),
                         F.coalesce(F.sum("terms"), F.lit(0)).alias("terms"))
    totals.write.parquet(f"{path}/totals")
    documents, terms = spark.read.parquet(f"{path}/totals").first()
    long, small = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType))] + [
        T.StructField(c, long if c in ("strata", "term") else small) for c in (
            "strata", "cell_stratum", "cell_tf", "term", "term_docs", "posting_cell", "posting_doc")])
    arrow = to_arrow_schema(schema)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, texts in text_slices(batch.column(1), SEGMENT_BYTES):
                made = segment(texts, documents, terms)
                values = [batch.column(0).take(pa.array(made.pop("rows") + lo))]
                values += [pa.array(v, f.type.value_type) for v, f in zip(made.values(), list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values], names=schema.names)

    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    texts.mapInArrow(work, schema).write.parquet(f"{path}/segments")


class Best:
    """The best results of one query so far, as (score, id) from the best down."""

    def __init__(self, size: int) -> None:
        self.size, self.found = size, []

    def least(self) -> int:
        """The score a document needs to be worth a look."""
        return self.found[-1][0] if len(self.found) == self.size else 1

    def add(self, scores: Sequence[int], ids: Sequence) -> None:
        both = self.found + list(zip(scores, ids, strict=True))
        self.found = sorted(both, key=lambda x: (-x[0], x[1] is None, x[1] or 0))[:self.size]


class Segment:
    """One segment as arrays, with what a term weighs in each cell but for the term's own weight."""

    def __init__(self, row: dict[str, pa.Array], wanted: np.ndarray) -> None:
        part = {k: v.to_numpy(zero_copy_only=False) for k, v in row.items() if k != "ids"}
        self.ids = row["ids"]
        self.order = np.empty(len(self.ids), dtype=np.int64)  # of ids, for equal scores
        self.order[pc.sort_indices(self.ids, null_placement="at_end").to_numpy()] = np.arange(len(self.ids))
        tf = part["cell_tf"].astype(np.int64)
        self.gain = TF_UNIT * 10**6 * tf // (TF_UNIT * tf + LENGTH_UNIT * part["strata"][part["cell_stratum"]])
        self.stratum, self.cell, self.doc = part["cell_stratum"], part["posting_cell"], part["posting_doc"]
        held = np.zeros(len(self.ids), dtype=np.int64)
        held[self.doc] = self.stratum[self.cell]
        self.stratum_docs = np.bincount(held, minlength=len(part["strata"]))
        self.places = np.append(0, np.cumsum(part["term_docs"]))
        # Terms are stored in the order of unsigned hashes.
        term = part["term"].view(np.uint64)
        at = np.minimum(np.searchsorted(term, wanted), max(len(term) - 1, 0))
        self.place_of = np.where(term[at] == wanted, at, -1) if len(term) else np.full(len(wanted), -1)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add what this segment has for one query: indexes of its terms among those wanted, and their weights."""
        at = self.place_of[terms]
        at, weights = at[at >= 0], weights[at >= 0]
        if not len(at):
            return
        lengths = self.places[at + 1] - self.places[at]
        posting = np.repeat(self.places[at] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        cell, owner = self.cell[posting], np.repeat(np.arange(len(at)), lengths)
        gain, stratum = self.gain[cell] * weights[owner], self.stratum[cell]
        # The last posting of a term in a stratum has its highest tf there.
        top = np.ones(len(cell), dtype=bool)
        top[:-1] = (stratum[1:] != stratum[:-1]) | (owner[1:] != owner[:-1])
        bound = np.zeros(len(self.stratum_docs), dtype=np.int64)
        np.add.at(bound, stratum[top], gain[top])
        order = np.argsort(-bound, kind="stable")
        reached = np.cumsum(self.stratum_docs[order])
        done, limit = 0, FIRST_VISIT
        while done < len(order):
            step = order[done:max(done + 1, int(np.searchsorted(reached, limit, side="right")))]
            done, limit = done + len(step), 4 * limit
            worth = step[bound[step] >= best.least()]
            if not len(worth):
                return
            visit = np.zeros(len(bound), dtype=bool)
            visit[worth] = True
            here = visit[stratum]
            self._score(self.doc[posting[here]], gain[here], best)

    def _score(self, docs: np.ndarray, gain: np.ndarray, best: Best) -> None:
        scores = np.zeros(len(self.ids), dtype=np.int64)
        np.add.at(scores, docs, gain)
        found = np.flatnonzero(scores >= best.least())
        if len(found) > best.size:
            found = found[np.lexsort((self.order[found], -scores[found]))[:best.size]]
        best.add(scores[found].tolist(), self.ids.take(pa.array(found)).to_pylist())


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {c: batch.column(i)[k].values for i, c in enumerate(batch.schema.names)}


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, pa.Array]]:
    """Ids and texts of the distinct queries, a bounded number of bytes at a time."""
    rows = queries.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = math.ceil(total / BLOCK_BYTES)
    for k in range(parts):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k).distinct().orderBy("id", "text").collect()
        if block:
            yield [r["id"] for r in block], pa.array([r["text"] for r in block], pa.string())


def search(spark: SparkSession, path: str, queries: DataFrame, size: int = 10, query_text_col: str = "text",
           query_id_col: str = "item_id", id_col: str = "doc_id") -> DataFrame:
    """The ``size`` best documents of the index at ``path`` for each query: query id, ``rank``, document id, ``score``.

    Only documents with a score above zero are results. Queries with the same id and text count once.
    """
    index = spark.read.parquet(f"{path}/segments")
    documents, _ = spark.read.parquet(f"{path}/totals").first()
    key = T.StructField("query", queries.schema[query_id_col].dataType)
    found = T.StructType([T.StructField("number", T.LongType()), T.StructField("doc", index.schema["ids"].dataType.elementType),
                          T.StructField("score", T.LongType())])
    result = spark.createDataFrame([], T.StructType([T.StructField("block", T.IntegerType()), key, *found]))
    for block, (ids, texts) in enumerate(_query_blocks(queries, query_id_col, query_text_col)):
        result = result.union(_searched(index, documents, texts, size, found).join(
            F.broadcast(spark.createDataFrame(list(enumerate(ids)), T.StructType([found["number"], key]))),  # one block
            "number").select(F.lit(block).alias("block"), "query", *found.names))
    order = Window.partitionBy("block", "number", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select(
        F.col("query").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")


def _searched(index: DataFrame, documents: int, texts: pa.Array, size: int, found: T.StructType) -> DataFrame:
    """For each task and query, the best documents the task has."""
    pieces = [(lo, *word_hashes(t)) for lo, _, t in text_slices(texts)]
    owner = np.concatenate([o + lo for lo, _, o in pieces])
    wanted, which = np.unique(np.concatenate([w for _, w, _ in pieces]), return_inverse=True)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for part in _segments(batches):
            term, docs = part["term"].to_numpy().view(np.uint64), part["term_docs"].to_numpy()
            at = np.minimum(np.searchsorted(term, wanted), max(len(term) - 1, 0))
            if len(term):
                total += np.where(term[at] == wanted, docs[at], 0)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["term", "docs"])

    # One row per term of the block.
    counts = index.select("term", "term_docs").mapInArrow(count, "term long, docs long").groupBy("term").agg(
        F.sum("docs").alias("docs")).toArrow().to_pandas()
    in_docs = np.zeros(len(wanted))
    in_docs[counts["term"]] = counts["docs"]
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * in_docs + 1))).astype(np.int64)
    pair, times = np.unique(owner * max(len(wanted), 1) + which, return_counts=True)
    terms = pair % max(len(wanted), 1)
    bounds = np.searchsorted(pair // max(len(wanted), 1), np.arange(len(texts) + 1))
    weights = weight[terms] * times
    arrow = to_arrow_schema(found)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in range(len(texts))]
        for part in _segments(batches):
            here = Segment(part, wanted)
            for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                here.search(terms[lo:hi], weights[lo:hi], best[k])
        rows = [(k, doc, score) for k, b in enumerate(best) for score, doc in b.found]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, arrow, strict=True)],
                                         names=found.names)

    return index.mapInArrow(work, found)
