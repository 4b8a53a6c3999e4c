"""Language proportions of documents by mixture inference.

Each language is a distribution over hashed byte n-grams, counted over texts of known
language. A document is a mixture: every word comes from one of its languages, in unknown
proportions. Expectation-maximisation estimates the proportions, and the set of languages
is the one with the best penalised likelihood: one more language has to explain the words
so much better that it pays for its parameter. So a quotation in another language doesn't
change a document's main language, and noise doesn't add languages.

A text that is null or has no letter is undetermined (`und`, score 0). Ties go to the
language first by code point. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.text_arrays import Texts, annotate, per_text, text_slices

BUCKETS = 1 << 16
GRAM = 4
DOCS_PER_LANGUAGE = 4000  # texts learned from for each language, about
PRIOR = 2000.0  # weight, in n-grams, of the distribution over all languages within that of one
PENALTY = 2.0  # times half the logarithm of the number of words, for each language beyond the first
STEPS = 6
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_ASCII_LETTER = _LETTER.copy()
_LETTER[128:] = True

RESULT = T.StructType([
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("languages", T.MapType(T.StringType(), T.DoubleType())),
])


@dataclass
class Languages:
    names: list[str]  # by code point
    logs: np.ndarray  # bucket, language: log-probability divided by the n-gram's length


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte; n-grams at the very end are filled up with spaces."""
    code = np.zeros(len(data), dtype=np.uint32)
    padded = np.concatenate([data, np.full(GRAM, 32, dtype=np.uint8)])
    for k in range(GRAM):
        code = (code << np.uint32(8)) | padded[k:k + len(data)]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def learn(known: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          docs_per_language: int = DOCS_PER_LANGUAGE) -> Languages:
    """Count the n-grams of each language over a bounded sample of ``known``, chosen by a hash of the id."""
    known = known.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = known.groupBy(lang_col).count().collect()  # one row per language
    names = sorted(r[0] for r in sizes)
    if not names:
        return Languages([], np.zeros((BUCKETS, 0), dtype=np.float32))
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r[0], min(1.0, docs_per_language / r[1]))])
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < shares[F.col(lang_col)] * (1 << 20))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(names) * BUCKETS, dtype=np.int64)
        for batch in batches:
            language = pc.index_in(batch.column(1), pa.array(names)).to_numpy()
            for lo, hi, texts in text_slices(batch.column(0)):
                of_byte = np.repeat(language[lo:hi], np.diff(texts.offsets)).astype(np.int64)
                total += np.bincount(of_byte * BUCKETS + buckets(_LOWER[texts.data]), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["place", "n"])

    found = (chosen.select(F.col(text_col).cast("string"), F.col(lang_col)).mapInArrow(count, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow().to_pandas())  # languages times buckets at most
    counts = np.zeros(len(names) * BUCKETS)
    counts[found["place"]] = found["n"]
    counts = counts.reshape(len(names), BUCKETS)
    general = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).mean(axis=0) + 1e-7
    logs = np.log((counts + PRIOR * general) / (counts.sum(axis=1, keepdims=True) + PRIOR))
    return Languages(names, np.ascontiguousarray(logs.T / GRAM, dtype=np.float32))


def mixture(likely: np.ndarray, heads: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (document, language) of the ``allowed`` languages, and each document's log-likelihood.

    ``likely`` has the likelihood of each word in each language, scaled within the word;
    ``heads`` the first word of each document.
    """
    words = np.diff(np.append(heads, len(likely)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for step in range(STEPS + 1):
        joint = likely * np.repeat(share, words, axis=0).astype(np.float32)
        total = joint.sum(axis=1)
        if step == STEPS:
            break
        joint /= total[:, None]
        share = np.add.reduceat(joint, heads, axis=0, dtype=np.float64) / words[:, None]
        share = np.where(allowed, np.maximum(share, 1e-6), 0.0)
    return share, np.add.reduceat(np.log(total, dtype=np.float64), heads)


def proportions(texts: Texts, known: Languages) -> np.ndarray:
    """The share of each language in each text; all zero where no letter is found."""
    n, k = len(texts), len(known.names)
    result = np.zeros((n, k))
    data = _LOWER[texts.data]
    starts, ends = texts.word_spans()
    real = per_text(_LETTER[data], starts, ends) > 0
    starts, ends = starts[real], ends[real]
    if not len(starts) or not k:
        return result
    logs = known.logs[buckets(data)]
    # From the space before a word to its end.
    sums = np.zeros((len(data) + 1, k))
    np.cumsum(logs, axis=0, out=sums[1:], dtype=np.float64)
    word = (sums[ends] - sums[np.maximum(starts - 1, 0)]).astype(np.float32)
    likely = np.maximum(np.exp(word - word.max(axis=1, keepdims=True)), np.float32(1e-12))
    owner = texts.owners(starts)
    docs, heads = np.unique(owner, return_index=True)
    words = np.diff(np.append(heads, len(owner)))
    full, _ = mixture(likely, heads, np.ones((len(docs), k), dtype=bool))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    # Add languages by falling share for as long as the penalised likelihood grows.
    best = np.add.reduceat(np.log(likely, dtype=np.float64), heads, axis=0)
    first = best.argmax(axis=1)
    chosen, value = np.eye(k)[first], best.max(axis=1)
    rank = np.where(rank == rank[np.arange(len(docs)), first][:, None], -1, rank).argsort(axis=1).argsort(axis=1)
    going = np.arange(len(docs))
    for size in range(2, k + 1):
        picked = np.repeat(np.isin(np.arange(len(docs)), going), words)
        own_heads = np.cumsum(words[going]) - words[going]
        share, fit = mixture(likely[picked], own_heads, rank[going] < size)
        fit -= PENALTY * (size - 1) * np.log(words[going] + 1) / 2
        better = fit > value[going]
        going, share, fit = going[better], share[better], fit[better]
        if not len(going):
            break
        chosen[going], value[going] = share, fit
    result[docs] = chosen
    return result


def _has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    known = per_text(_ASCII_LETTER[_LOWER[texts.data]], texts.offsets[:-1], texts.offsets[1:]) > 0
    for i in np.flatnonzero(~known & (np.diff(texts.offsets) > 0)):
        text = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode("utf-8", "ignore")
        known[i] = any(c.isalpha() for c in text)
    return known


def identify(docs: DataFrame, known: Languages, text_col: str = "text", carry: Sequence[str] | None = None,
             out: str = "language") -> DataFrame:
    """``docs`` with a struct column ``out``: ``lang_pred``, its share as ``score``, and all ``languages`` found."""

    def work(texts: Texts) -> dict[str, np.ndarray | pa.Array]:
        share = proportions(texts, known)
        share[~_has_letter(texts)] = 0.0
        top = share.argmax(axis=1) if known.names else np.zeros(len(texts), dtype=np.int64)
        found = share.max(axis=1) if known.names else np.zeros(len(texts))
        names = [known.names[t] if f > 0 else UNDETERMINED for t, f in zip(top, found, strict=True)]
        held = [[(known.names[j], row[j]) for j in np.flatnonzero(row)] for row in share]
        return {"lang_pred": pa.array(names, pa.string()), "score": np.minimum(found, 1.0),
                "languages": pa.array(held, pa.map_(pa.string(), pa.float64()))}

    return annotate(docs, text_col, docs.columns if carry is None else carry, out, RESULT, work)
