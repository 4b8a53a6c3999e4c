"""Toxicity by a subsequence string kernel, learned from labelled texts.

Two strings are similar when they share subsequences of four characters; a subsequence
with gaps counts less, but it counts. An insult with a character put in, left out or
spelled with dots or spaces therefore stays similar to the plain one. A support vector
machine separates short stretches of toxic sentences from stretches of clean ones in the
space that Nyström's method spans from a number of landmark stretches.

The kernel is a scalar product over hashed subsequences, so the machine folds into one
weight per subsequence, and every stretch of a long text is scored in a few array
operations. A text is as toxic as its worst stretch.

Labels are known for whole texts only. A toxic text is first represented by the stretch
whose runs of characters speak most clearly for toxic texts, later by the stretch that the
machine itself finds worst; clean texts are represented by what looks worst in them.

Null and empty texts score like any text without an insult. Repeated rows score alike.
Without toxic or without clean labelled texts nothing is learned and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.text_arrays import Texts, annotate, text_slices

TOXIC_TEXTS, CLEAN_TEXTS = 3000, 6000  # labelled texts learned from at most
BITS = 20  # subsequences are hashed to 2**BITS weights
REACH = 6  # characters from the first to the last of a subsequence, at most
DECAY = 0.7  # for each character a subsequence passes over
STRETCH = 6  # subsequences of a stretch begin at this many neighbouring characters
LANDMARKS = 400
ROUNDS = 3
WITNESSES = 4  # stretches looked at in each text to learn from
SLACK = 0.002  # more errors among labelled texts that a lower limit may cost
DECISION = 0.7  # the score at the machine's decision limit

# Places of the later three characters, and the weight of the pattern; the first has no gap.
PATTERNS = sorted(((p, DECAY ** (p[2] - 3)) for p in combinations(range(1, REACH), 3)), key=lambda x: -x[1])
NORM = STRETCH * sum(w * w for _, w in PATTERNS)  # of a stretch without repetition
RUNS = (4, 7)  # lengths of the plain runs that give the first guess
PAD = STRETCH + max(RUNS)  # keeps stretches of one text clear of the next
WIDTH = STRETCH + REACH - 1  # characters that a stretch touches

_FACTORS = [np.uint32(f) for f in (2654435761, 2246822519, 3266489917, 668265263, 374761393, 1597334677, 3812015801)]
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True
_SIGN = ~_LETTER
_SIGN[[32, *range(48, 58)]] = False

SCORE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("margin", T.DoubleType())])


@dataclass
class Machine:
    weights: np.ndarray  # one per hashed subsequence
    limit: float  # sum over a stretch at which a text counts as toxic
    spread: float  # sum that moves the score by one unit of log-odds
    plain: bool = False  # weights are of plain runs of characters, not of subsequences


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one run of single-byte characters with padding between them, and where each begins.

    Lower case; the first byte of a longer character is left out, so most letters are one
    byte. White space is one space. Signs between two letters ("id-iot") are left out, and
    letters that stand alone in a row ("i d i o t") are joined.
    """
    keep = texts.data < 0xC0
    data = _FOLD[texts.data[keep]]
    places = np.concatenate([[0], np.cumsum(keep)])[texts.offsets]
    letter = np.concatenate([[False, False], _LETTER[data], [False, False]])
    alone = letter[2:-2] & ~letter[1:-3] & ~letter[3:-1]
    between = np.zeros(len(data), dtype=bool)
    between[1:-1] = (alone[:-2] & alone[2:]) | (_SIGN[data[1:-1]] & letter[2:-4] & letter[4:-2])
    space = data == 32
    between[1:] |= space[1:] & space[:-1]
    data, places = data[~between], np.concatenate([[0], np.cumsum(~between)])[places]
    size = np.diff(places)
    begins = places[:-1] + PAD * np.arange(len(size)) + 1
    padded = np.full(len(data) + PAD * len(size) + PAD, 32, dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins - places[:-1], size)] = data
    return padded, begins


def subsequences(data: np.ndarray, places: Sequence[int]) -> np.ndarray:
    """Hash of each character and those at these distances after it; the last characters have none."""
    n = len(data) - max(RUNS)
    code = data[:n] * _FACTORS[0]
    for k, place in enumerate(places):
        code += data[place:n + place] * _FACTORS[k + 1]
    return scramble(code)


def scramble(code: np.ndarray) -> np.ndarray:
    code = (code ^ (code >> np.uint32(15))) * np.uint32(2246822519)
    return code >> np.uint32(32 - BITS)


def stretch_sums(data: np.ndarray, machine: Machine) -> np.ndarray:
    """The weighted subsequences of the stretch that begins at each character."""
    wide = data.astype(np.uint32)
    own = np.zeros(len(data) - max(RUNS), dtype=np.float32)
    for places, weight in [(range(1, n), 1.0) for n in RUNS] if machine.plain else PATTERNS:
        own += machine.weights[subsequences(wide, places)] * np.float32(weight)
    sums = np.concatenate([[0.0], np.cumsum(own, dtype=np.float64)])
    return sums[STRETCH:] - sums[:-STRETCH]


def worst(texts: Texts, machine: Machine) -> np.ndarray:
    """The greatest sum of any stretch of each text."""
    data, begins = characters(texts)
    return np.maximum.reduceat(stretch_sums(data, machine), begins - 1)


def _mined(sample: DataFrame, machine: Machine) -> pd.DataFrame:
    """The worst stretches of each sampled text that lie apart: (toxic, rank, top, stretch).

    Rank -1 is a stretch from anywhere in the text.
    """

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for lo, hi, texts in text_slices(batch.column(0)):
                data, begins = characters(texts)
                sums, heads = stretch_sums(data, machine), begins - 1
                size = np.diff(np.append(heads, len(sums)))
                length = np.diff(np.append(begins, len(data) - PAD + 1)) - PAD
                places = [(-1, heads + (length * 0.618).astype(np.int64))]
                for rank in range(WITNESSES):
                    top = np.maximum.reduceat(sums, heads)
                    at = np.flatnonzero(sums == np.repeat(top, size))
                    at = at[np.searchsorted(at, heads)]
                    places.append((rank, at))
                    values = sums[at]
                    for step in range(-WIDTH, WIDTH):
                        sums[np.clip(at + step, 0, len(sums) - 1)] = -1e9
                    places[-1] = (rank, at, values)
                for rank, at, *values in places:
                    cut = [data[i:i + WIDTH].tobytes().ljust(WIDTH) for i in at.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(toxic[lo:hi]), pa.array(np.full(len(at), rank, dtype=np.int32)),
                         pa.array(values[0] if values else np.zeros(len(at))), pa.array(cut, pa.binary())],
                        names=["toxic", "rank", "top", "stretch"])

    mined = sample.mapInArrow(mine, "toxic int, rank int, top double, stretch binary").toArrow().to_pandas()
    mined["stretch"] = mined["stretch"].map(bytes)
    return mined.sort_values(["toxic", "rank", "top", "stretch"], ignore_index=True)


def _disturbed(stretches: list[bytes]) -> list[bytes]:
    """Each stretch with a character put in, at a place that follows from its position in the list."""
    return [(s[:p] + b"*" + s[p:])[:WIDTH] for i, s in enumerate(stretches) for p in (3 + i % (WIDTH - 5),)]


def _first_guess(sample: DataFrame, toxic: int, clean: int) -> Machine:
    """Weights of plain runs of characters: how much more often toxic texts contain them than clean ones."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BITS), dtype=np.int64)
        for batch in batches:
            label = batch.column(1).to_numpy()
            for lo, _, texts in text_slices(batch.column(0)):
                data, begins = characters(texts)
                wide = data.astype(np.uint32)
                codes = [subsequences(wide, range(1, n)).astype(np.int64) for n in RUNS]
                owner = np.maximum(np.searchsorted(begins, np.arange(len(codes[0])), side="right") - 1, 0)
                once = np.unique(np.concatenate([(owner << BITS) | code for code in codes]))
                for k in (0, 1):
                    seen[k] += np.bincount(once[label[lo + (once >> BITS)] == k] & ((1 << BITS) - 1), minlength=1 << BITS)
        met = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(seen[1][met]), pa.array(seen[0][met])],
                                         names=["code", "toxic", "clean"])

    found = (sample.mapInArrow(count, "code long, toxic long, clean long").groupBy("code")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 1").toArrow().to_pandas())
    weights = np.zeros(1 << BITS, dtype=np.float32)
    # The prior grows with the sample, so that what a few texts share by chance says little.
    share = (found["toxic"] + 0.5) / (toxic + 1), (found["clean"] + 0.5) / (clean + 1)
    weights[found["code"]] = np.log(share[0] / share[1]) * np.minimum(1.0, found["toxic"] / 3)
    return Machine(weights, 0.0, 1.0, plain=True)


def _features(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subsequences of each stretch, and the weight of each."""
    data = np.frombuffer(b"".join(stretches), dtype=np.uint8).reshape(-1, WIDTH).astype(np.uint32)
    codes, weights = [], []
    for pattern, weight in PATTERNS:
        for k in range(STRETCH):
            codes.append(scramble(sum(data[:, k + p] * f for p, f in zip((0, *pattern), _FACTORS))))
            weights.append(weight)
    return np.stack(codes, axis=1), np.array(weights, dtype=np.float32)


def _train(toxic: list[bytes], clean: list[bytes]) -> np.ndarray:
    """Weights of a support vector machine on Nyström features, folded to one per subsequence."""
    codes, weight = _features(toxic + clean)
    label = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    pick = np.random.RandomState(1)
    half = LANDMARKS // 2
    chosen = np.concatenate([pick.permutation(len(toxic))[:half], len(toxic) + pick.permutation(len(clean))[:half]])
    kernel = np.empty((len(codes), len(chosen)), dtype=np.float32)
    table = np.zeros(1 << BITS, dtype=np.float32)
    for j, c in enumerate(chosen):
        np.add.at(table, codes[c], weight)
        kernel[:, j] = table[codes] @ weight / NORM
        table[codes[c]] = 0.0
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    good = values > 1e-3
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.hstack([kernel @ root.astype(np.float32), np.ones((len(codes), 1), dtype=np.float32)])
    del kernel
    cost = 10.0 * np.where(label > 0, len(clean) / max(len(toxic), 1), 1.0)
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method for the squared hinge loss
        inside = np.flatnonzero(label * (x @ w) < 1)
        curve, slope = np.eye(len(w)), np.zeros(len(w))
        for rows in np.array_split(inside, len(inside) // 4096 + 1):  # in parts, to keep the driver small
            a = x[rows].astype(np.float64)
            curve += (a * cost[rows, None]).T @ a
            slope += a.T @ (cost[rows] * label[rows])
        new = np.linalg.solve(curve, slope)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    alpha = root @ w[:-1] / NORM
    folded = np.zeros(1 << BITS, dtype=np.float32)
    for j, c in enumerate(chosen):
        np.add.at(folded, codes[c], (alpha[j] * weight).astype(np.float32))
    return folded


def learn(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
          toxic_texts: int = TOXIC_TEXTS, clean_texts: int = CLEAN_TEXTS) -> Machine:
    """Fit the machine to a bounded sample of the labelled texts, chosen by a hash of the id.

    ``labels`` has the id and ``label_col`` (1: toxic, 0: clean). An id with both counts as toxic.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
             .groupBy(id_col).agg(F.max(label_col).cast("int").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    nothing = Machine(np.zeros(1 << BITS, dtype=np.float32), 1.0, 1e-3)
    if len(sizes) < 2:
        return nothing
    share = F.when(F.col("toxic") == 1, min(1.0, toxic_texts / sizes[1])).otherwise(min(1.0, clean_texts / sizes[0]))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))
    # The chosen ids are about as many as the two limits allow, so they can be broadcast.
    sample = (docs.select(id_col, F.col(text_col).cast("string").alias("text")).where("text is not null")
              .join(F.broadcast(chosen), id_col).select("text", "toxic").persist())
    if sample.select("toxic").distinct().count() < 2:  # labels without texts teach nothing
        sample.unpersist()
        return nothing
    machine = _first_guess(sample, min(toxic_texts, sizes[1]), min(clean_texts, sizes[0]))
    clean: set[bytes] = set()
    for _ in range(ROUNDS):
        mined = _mined(sample, machine)
        bad, good = mined[mined["toxic"] == 1], mined[mined["toxic"] == 0]
        clean |= {*good.loc[good["rank"] <= 0, "stretch"]}
        # Stretches of toxic texts that look worse than nearly all clean texts do; the rest teaches only noise.
        usual = good.loc[good["rank"] == 0, "top"].quantile(0.99)
        toxic = sorted({*bad.loc[(bad["rank"] >= 0) & (bad["top"] > usual), "stretch"]} - clean)
        if not toxic:
            break
        machine = Machine(_train(toxic + _disturbed(toxic), sorted(clean)), 0.0, 1.0)
    top = _mined(sample, machine)
    top = top[top["rank"] == 0]
    sample.unpersist()
    bad, good = top.loc[top["toxic"] == 1, "top"].to_numpy(), top.loc[top["toxic"] == 0, "top"].to_numpy()
    # The limit with the fewest errors. A disturbed insult scores lower than a plain one, so the lowest of
    # those about as good is taken, and between two neighbouring sums a place near the lower one.
    tries = np.unique(np.concatenate([bad, good]))
    tries = tries[:-1] + np.diff(tries) * 0.3 if len(tries) > 1 else tries
    errors = (np.searchsorted(np.sort(bad), tries) / max(len(bad), 1)
              + (len(good) - np.searchsorted(np.sort(good), tries)) / max(len(good), 1) * 2)
    limit = tries[errors <= errors.min() + SLACK][0]
    return Machine(machine.weights, float(limit), float(max(np.median(bad) - np.median(good), 1e-6) / 8))


def rate(docs: DataFrame, machine: Machine, text_col: str = "text", carry: Sequence[str] | None = None,
         out: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``out``: ``score`` from 0 to 1, at least 0.7 for toxic texts, and ``margin``."""
    offset = np.log(DECISION / (1 - DECISION))

    def work(texts: Texts) -> dict[str, np.ndarray]:
        margin = (worst(texts, machine) - machine.limit) / machine.spread
        return {"score": 1 / (1 + np.exp(-np.clip(margin + offset, -50, 50))), "margin": margin}

    return annotate(docs, text_col, docs.columns if carry is None else carry, out, SCORE, work)
