"""Quality rules: keep documents that read like a trusted collection.

Every document gets the average log-likelihood ratio of its hashed byte n-grams
between two multinomials, one counted over a sample of trusted documents and one over the
whole collection. The average per n-gram makes long and short texts comparable, and one
fixed threshold decides on every document. Plain counts (words, symbols, repeated
lines, repeated passages) come with it and reject texts that are too short or mostly
repetition.

Null and empty texts have no word and are rejected. Repeated rows are judged alike.
Without trusted documents every ratio is zero and only the plain counts reject.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.text_arrays import Texts, annotate, mix, per_text, quoted, spans, text_slices, window_hashes

BUCKETS = 1 << 16
GRAM = 4  # bytes of an n-gram
TRUSTED_TEXTS = 20_000  # trusted documents that are counted
PRIOR = 20.0  # n-grams expected fewer times than this among trusted documents say little
THRESHOLD = -0.35  # average log-likelihood ratio below which a document is rejected

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

VERDICT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("log_ratio", T.DoubleType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
])


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte, for all but the last bytes."""
    n = max(0, len(data) - GRAM + 1)
    code = np.zeros(n, dtype=np.uint32)
    for k in range(GRAM):
        code = (code << np.uint32(8)) | data[k:k + n]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def gram_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams of ``text`` fall into each bucket, among all rows and among those that are ``trusted``.

    Each task sends one row per bucket it met, so what is shuffled to add them up does
    not depend on the length of the texts.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            trusted = batch.column(1).to_numpy(zero_copy_only=False)
            for lo, hi, some in text_slices(batch.column(0)):
                bucket = gram_buckets(some.data)
                inside = np.ones(len(some.data), dtype=bool)
                for k in range(1, GRAM):  # n-grams that reach into the next text
                    inside[some.offsets[some.offsets >= k] - k] = False
                inside = inside[:len(bucket)]
                total[0] += np.bincount(bucket[inside], minlength=BUCKETS)
                if trusted[lo:hi].any():
                    inside &= np.repeat(trusted[lo:hi], np.diff(some.offsets))[:len(bucket)]
                    total[1] += np.bincount(bucket[inside], minlength=BUCKETS)
        met = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(t[met]) for t in total)], names=["bucket", "n", "good"])

    # One row per bucket at most.
    found = texts.select("text", "trusted").mapInArrow(count, "bucket long, n long, good long").groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")).toArrow().to_pandas()
    total = np.zeros((2, BUCKETS))
    total[:, found["bucket"]] = found["n"], found["good"]
    return total[0], total[1]


def log_ratios(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
               trusted_texts: int | None = TRUSTED_TEXTS) -> np.ndarray:
    """Per bucket, the smoothed log ratio of its share among trusted documents to its share among all.

    All texts are counted. Those labelled as good are trusted, or about ``trusted_texts`` of
    them, chosen by a hash of the id.
    """
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("id")).distinct()
    good = good.withColumn("good", F.lit(True))
    if trusted_texts is not None:
        share = min(1.0, trusted_texts / max(good.count(), 1))
        # As many rows as the limit allows, so they can be broadcast and no text is moved.
        good = F.broadcast(good.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)))
    total, trusted = gram_counts(texts.join(good, "id", "left").withColumn("trusted", F.coalesce("good", F.lit(False))))
    expected = total * (trusted.sum() / max(total.sum(), 1))
    return np.log((trusted + PRIOR) / (expected + PRIOR)).astype(np.float32)


def measure(texts: Texts, ratios: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """The verdict on each text, with the counts behind it."""
    data, offsets = texts.data, texts.offsets
    n = len(texts)
    lo, hi = offsets[:-1], offsets[1:]
    dark = ~texts.is_space()
    starts, ends = texts.word_spans()
    owner = texts.owners(starts)
    n_words = np.bincount(owner, minlength=n).astype(np.int64)

    # lines: runs between line feeds; only lines with a word count
    line_lo, line_hi = spans(data != 10, offsets)
    worded = per_text(dark, line_lo, line_hi) > 0
    line_lo, line_hi = line_lo[worded], line_hi[worded]
    line_owner = texts.owners(line_lo)
    _, first_of_line = np.unique(_within(texts.hashes(line_lo, line_hi), line_owner), return_index=True)
    n_dup = np.bincount(line_owner, minlength=n) - np.bincount(line_owner[first_of_line], minlength=n)

    first, window = window_hashes(texts.hashes(starts, ends), owner, REPEAT_WINDOW)
    window = _within(window, owner[first])
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
        repeated = first[twice[place] == window]
        change[repeated] += 1
        np.add.at(change, repeated + REPEAT_WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0
    n_repeat = np.bincount(owner[covered], minlength=n).astype(np.int64)

    ratio = ratios[gram_buckets(data)].astype(np.float64)
    last = np.maximum(lo, hi - GRAM + 1)
    score = per_text(ratio, np.minimum(lo, len(ratio)), np.minimum(last, len(ratio))) / np.maximum(last - lo, 1)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": per_text(dark & ((data & 0xC0) != 0x80), lo, hi),
        "n_symbols": per_text(_SYMBOL[data], lo, hi),
        "n_dup_lines": n_dup.astype(np.int64),
        "n_repeat_words": n_repeat,
        "log_ratio": score,
        "base_failed": failed,
        "kept": ~failed & (score >= threshold),
    }


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes made distinct between texts, so that equal ones belong to one text."""
    return mix(hashes + owner.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def judge(docs: DataFrame, labels: DataFrame, text_col: str = "text", carry: Sequence[str] | None = None,
          out: str = "quality", threshold: float = THRESHOLD, trusted_texts: int | None = TRUSTED_TEXTS) -> DataFrame:
    """``docs`` with a struct column ``out`` that holds the verdict (``kept``) and all counts.

    ``labels`` has ``doc_id`` and ``quality`` (1: trusted). ``carry`` names the columns
    to pass on; without it all are. A column named like ``out`` is replaced. About
    ``trusted_texts`` trusted documents are counted, or all of them if it is None.
    """
    ratios = log_ratios(docs, labels, text_col, trusted_texts=trusted_texts)
    return annotate(docs, text_col, docs.columns if carry is None else carry, out, VERDICT, lambda t: measure(t, ratios, threshold))
