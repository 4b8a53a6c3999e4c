"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

A fingerprint has 64 bits, each the majority vote of one bit over the hashes of all word
shingles of a text. Texts whose fingerprints differ in a few bits are linked, and links
join documents into groups.

The index search works on distinct fingerprints. For a distance of k bits the 64 bits
are cut into k + 2 blocks; two linked fingerprints agree on at least two blocks, so it is
enough to compare fingerprints that share a pair of blocks. Inside such a set they are
sorted by Gray rank, which puts similar patterns side by side, and runs of neighbours are
summed up in nodes that hold the bits all members share. Comparing two nodes gives the
least number of bits in which any of their members can differ, and a pair of nodes over
the limit is dropped with all that lies below it.

Null and empty texts have the fingerprint zero and are linked like any other. A table
without rows gives no rows. Rows that repeat a document belong to its group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.components import connected_components
from stockroom.llm.rows import repeat_rows, with_row_key
from stockroom.llm.text_arrays import Texts, annotate, fresh_name
from stockroom.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
FANOUT = 8  # members of an index node
SET_LIMIT = 200_000  # a set of fingerprints with two equal blocks that is larger is cut further

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)

FINGERPRINT = T.StructType([T.StructField("bits", T.LongType())])


def fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit number."""
    n = len(texts)
    starts, ends = texts.word_spans()
    if not len(starts):
        return np.zeros(n, dtype=np.int64)
    # One space between words, so that every shingle is a range of the rewritten bytes.
    space = texts.is_space()
    keep = ~space
    keep[1:] |= space[1:] & ~space[:-1]
    place = np.cumsum(keep) - 1
    joined = np.where(space, np.uint8(32), _LOWER[texts.data])[keep].tobytes()
    owner = texts.owners(starts)
    count = np.bincount(owner, minlength=n)
    index = np.arange(len(starts)) - (np.cumsum(count) - count)[owner]
    # A text with fewer words than a shingle is one shingle of all its words.
    first = np.flatnonzero((index + shingle_words <= count[owner]) | (index == 0))
    last = first + np.minimum(shingle_words, count[owner[first]]) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(place[starts[first]].tolist(), (place[ends[last] - 1] + 1).tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8").view(np.uint8).reshape(-1, 8)
    owner = owner[first]
    votes = np.empty((n, 64), dtype=np.int64)
    for k in range(8):
        seen = np.bincount(owner * 256 + hashes[:, k], minlength=n * 256).reshape(n, 256)
        votes[:, 8 * k:8 * k + 8] = seen @ _BYTE_BITS
    ones = 2 * votes > np.bincount(owner, minlength=n)[:, None]
    return np.packbits(ones, axis=1, bitorder="little").view("<i8").ravel()


def block_masks(free: int, blocks: int) -> list[int]:
    """For each pair of ``blocks`` equal parts of the bits set in ``free``, the bits of that pair."""
    places = [i for i in range(64) if free >> i & 1]
    cuts = [sum(1 << i for i in places[len(places) * k // blocks:len(places) * (k + 1) // blocks])
            for k in range(blocks)]
    return [a | b for a, b in combinations(cuts, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(codes: DataFrame, max_bits: int = MAX_BITS, set_limit: int = SET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``codes`` (distinct longs in ``code``) within ``max_bits``.

    Not every close pair is listed: what one task links together hangs on one member.
    """
    every = (1 << 64) - 1
    masks = block_masks(every, max_bits + 2)
    finer = {m: [m | x for x in block_masks(every & ~m, max_bits + 2)] for m in masks}
    keyed = codes.select("code", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    keyed = keyed.withColumn("part", F.col("code").bitwiseAND(F.col("mask")))
    # A set over the limit is cut by the same rule once more, on the bits that may still differ. Sets
    # then agree on at least three quarters of the bits, so none can grow without bound.
    large = keyed.groupBy("mask", "part").count().where(F.col("count") > set_limit).select("mask", "part",
                                                                                           F.lit(True).alias("cut"))
    # One table lookup: from a mask to the finer ones that replace it.
    lookup = F.create_map(*[x for m, fs in finer.items()
                            for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in fs]))])
    cut = F.when(F.col("cut"), lookup[F.col("mask")]).otherwise(F.array("mask"))
    sets = (keyed.join(large, ["mask", "part"], "left").select("code", F.explode(cut).alias("mask"))
            .withColumn("part", F.col("code").bitwiseAND(F.col("mask"))).repartition("mask", "part"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not pairs:
            return
        code, mask = (np.concatenate(x).view(np.uint64) for x in zip(*pairs, strict=True))
        for m in np.unique(mask):
            a, b = star_links(code[mask == m], m, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return sets.select("code", "mask").mapInArrow(search, "a long, b long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def star_links(codes: np.ndarray, mask: np.uint64, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes equal under ``mask`` and at most ``max_bits`` apart, one for each joined code."""
    codes = codes[np.lexsort((gray_rank(codes & ~mask), codes & mask))]
    n = len(codes)
    levels = [(codes, np.full(n, ~np.uint64(0)))]  # of each node: a member, and the bits all members share
    while len(levels[-1][0]) > 64:
        value, shared = levels[-1]
        heads = np.arange(0, len(value), FANOUT)
        first = value[heads]
        differ = (value ^ np.repeat(first, np.diff(np.append(heads, len(value))))) | ~shared
        levels.append((first, ~np.bitwise_or.reduceat(differ, heads)))
    root = np.arange(n)
    top = len(levels[-1][0])
    left, right = np.triu_indices(top)
    stack = [(len(levels) - 1, left, right)]
    while stack:
        level, left, right = stack.pop()
        if len(left) > 1 << 15:
            half = len(left) // 2
            stack += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
            continue
        value, shared = levels[level]
        differ = (value[left] ^ value[right]) & shared[left] & shared[right]
        near = ((differ & mask) == 0) & (np.bitwise_count(differ) <= max_bits)
        left, right = left[near], right[near]
        if level == 0:
            _join(root, left, right)
            continue
        size = len(levels[level - 1][0])
        step = np.arange(FANOUT)
        below_left = (left[:, None, None] * FANOUT + step[None, :, None] + 0 * step[None, None, :]).ravel()
        below_right = (right[:, None, None] * FANOUT + step[None, None, :] + 0 * step[None, :, None]).ravel()
        real = (below_left <= below_right) & (below_right < size)
        if len(left):
            stack.append((level - 1, below_left[real], below_right[real]))
    joined = np.flatnonzero(root != np.arange(n))
    return codes[joined], codes[root[joined]]


def _join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees in ``root`` that the pairs connect; each entry then names its tree's first member."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up


def _grouped(docs: DataFrame, text_col: str, id_col: str, carry: Sequence[str], shingle_words: int, max_bits: int,
             set_limit: int) -> DataFrame:
    """Id, ``carry``, ``code``, ``root`` (the code that names the group) and ``component_id`` of each document."""
    ensure_checkpoint_dir(docs.sparkSession)
    made = annotate(docs, text_col, [id_col, *carry], fresh_name(docs, "simhash"), FINGERPRINT,
                    lambda t: {"bits": fingerprints(t, shingle_words)})
    # Narrow rows, kept so that the texts are read and hashed once.
    rows = made.select(id_col, *carry, F.col(f"`{made.columns[-1]}`.bits").alias("code")).checkpoint()
    codes = rows.groupBy("code").agg(F.min(id_col).alias("least"))
    nodes = connected_components(near_links(codes.select("code"), max_bits, set_limit))
    named = codes.join(nodes.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "root", F.coalesce("root", "code"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    # Kept so that the join below sees two plain tables, whose hot keys Spark splits at run time.
    of_code = named.join(least, "root").select("code", "root", "component_id").checkpoint()
    return rows.join(of_code, "code")


def group(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
          max_bits: int = MAX_BITS, set_limit: int = SET_LIMIT) -> DataFrame:
    """One row per document: its id, ``code`` (the fingerprint as a signed long) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over links. Null
    ids are passed over; a group that has no other gets null.
    """
    grouped = _grouped(docs, text_col, id_col, [], shingle_words, max_bits, set_limit)
    return grouped.select(id_col, "code", "component_id")


def keep_one(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
             max_bits: int = MAX_BITS, set_limit: int = SET_LIMIT) -> DataFrame:
    """``docs`` with one document left of each group, the one with the smallest id; repeated rows count as copies."""
    keyed, keys = with_row_key(docs, id_col, text_col)
    grouped = _grouped(keyed, text_col, id_col, keys, shingle_words, max_bits, set_limit)
    rows = grouped.groupBy("root", id_col, *keys).agg(F.count(F.lit(1)).alias("found"))
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), *keys, "found")).alias("first")
    picked = rows.groupBy("root").agg(first).select(*[f"first.{k}" for k in keys], "first.found", F.lit(1).alias("times"))
    return repeat_rows(keyed, keys, picked)
