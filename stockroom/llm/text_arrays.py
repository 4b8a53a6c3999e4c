"""Texts of an Arrow batch as flat NumPy arrays: words, lines and 64-bit hashes without a loop over characters.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. All of these are single bytes in UTF-8, so the
work is done on the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20  # texts are worked on in slices of about this size; a longer text is a slice of its own

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[int, np.ndarray] = {}


class Texts:
    """The UTF-8 bytes of several texts laid end to end; ``offsets`` has one entry more than there are texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def is_space(self) -> np.ndarray:
        return _SPACE[self.data]

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word and the byte after its last."""
        return spans(~self.is_space(), self.offsets)

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """The index of the text each position lies in."""
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal ranges have equal hashes wherever they lie."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers(_BASE, n), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, n + 1)[starts])


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1024), base, dtype=np.uint64)
        have[0] = 1
        _powers[int(base)] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values; runs also end where a text ends."""
    n = len(inside)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = offsets[offsets < n]
    first[edge] = inside[edge]
    edge = offsets[offsets > 0] - 1
    last[edge] = inside[edge]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def window_hashes(word_hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``size`` words that lies within one text."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    first = np.flatnonzero(owner[:n] == owner[size - 1:])
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + word_hashes[first + k]
    return first, mix(total)


def per_text(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range of positions."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[ends] - sums[starts]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """(first row, row after the last, texts) for slices of about ``limit`` bytes; null counts as empty."""
    column = column.cast(pa.large_string())
    _, places, body = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        hi = min(hi, n)
        yield lo, hi, Texts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def annotate(df: DataFrame, text_col: str, carry: Sequence[str], out: str, fields: T.StructType,
             work: Callable[[Texts], dict[str, np.ndarray | pa.Array]]) -> DataFrame:
    """The ``carry`` columns of ``df`` and a struct column ``out`` that ``work`` computes from whole texts.

    ``work`` gets several texts at a time and returns one value per text for each of
    ``fields``. A carried column named like ``out`` is left out.
    """
    kept = [c for c in carry if c.lower() != out.lower()]
    columns = [df[quoted(c)].alias(f"c{i}") for i, c in enumerate(kept)]
    schema = T.StructType([T.StructField(f"c{i}", df.schema[c].dataType) for i, c in enumerate(kept)]
                          + [T.StructField("out", fields)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            parts = [work(piece) for _, _, piece in text_slices(texts)]
            if not parts:
                continue
            columns = [pa.concat_arrays([p[f] if isinstance(p[f], pa.Array) else pa.array(p[f]) for p in parts])
                       for f in fields.names]
            made = pa.StructArray.from_arrays(columns, names=fields.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=[f.name for f in schema])

    made = df.select(*columns, df[quoted(text_col)].cast("string").alias("text")).mapInArrow(run, schema)
    return made.toDF(*kept, out)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def quoted(name: str) -> str:
    """A column name as Spark takes it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"
