"""Search, hard negatives and exact de-duplication against plain versions. All texts and vectors here are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockroom.llm import exact_dedup, hard_negatives, lexical_search
from stockroom.session import workspace

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = "stock pallet über Crate box-cutter 漢字 ß 42 ΑΒΓ Zone; shelf, bin_7 aisle".split()
SCHEMA = "doc_id long, text string, score string, `a.b` int"


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _ranked(docs: list[tuple], items: list[tuple], size: int) -> set[tuple]:
    """What search should return, one document and query at a time."""
    bags = [(i, Counter(_terms(t))) for i, t, *_ in docs]
    bags = [(i, b) for i, b in bags if b]
    n_docs, n_terms = len(bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    found = set()
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in _terms(text) if t in bag)
            if score > 0:
                scored.append((-score, i is None, i))
        found |= {(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scored)[:size])}
    return found


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(WORDS, k=pick.randint(1, 40))), "x", 1) for i in range(400)]
    long = " ".join(pick.choices(WORDS[3:], k=300_000))
    return rows + [(900, None, None, None), (901, "", "", 0), (902, " ;;\n", "x", 1), (903, rows[3][1], "x", 1),
                   (904, rows[3][1].replace(" ", " \t\n"), "y", 2), (905, long, "x", 1), (None, "Stock without an id", "x", 1)]


@pytest.mark.parametrize(("first_visit", "segment_bytes"), [(1000, 4 << 20), (1, 3000)])
def test_search_matches_a_plain_version(spark, texts, monkeypatch, first_visit, segment_bytes):
    monkeypatch.setattr(lexical_search, "FIRST_VISIT", first_visit)
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", segment_bytes)
    pick = random.Random(6)
    items = [(i, " ".join(pick.choices([*WORDS, "absent"], k=pick.randint(1, 12)))) for i in range(30)]
    items += [(50, None), (51, ""), (52, "absent"), (53, texts[3][1])]
    path = workspace(spark, "search")
    lexical_search.build_index(spark.createDataFrame(texts, SCHEMA).repartition(5), path)
    got = lexical_search.search(spark, path, spark.createDataFrame(items, "item_id long, text string"), size=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _ranked(texts, items, 7)


def test_search_in_several_blocks_of_queries(spark, texts, monkeypatch):
    path = workspace(spark, "search")
    lexical_search.build_index(spark.createDataFrame(texts[:50], SCHEMA), path)
    items = spark.createDataFrame([(i, WORDS[i]) for i in range(8)] * 2, "item_id long, text string")
    whole = set(map(tuple, lexical_search.search(spark, path, items).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 60)
    assert set(map(tuple, lexical_search.search(spark, path, items).collect())) == whole
    assert whole == _ranked(texts[:50], [(i, WORDS[i]) for i in range(8)], 10)


def test_search_of_empty_tables(spark, texts):
    items, none = spark.createDataFrame([(1, "stock")], "item_id long, text string"), workspace(spark, "search")
    lexical_search.build_index(spark.createDataFrame([], SCHEMA), none)
    assert lexical_search.search(spark, none, items).count() == 0
    path = workspace(spark, "search")
    lexical_search.build_index(spark.createDataFrame(texts[:5], SCHEMA), path)
    assert lexical_search.search(spark, path, items.limit(0)).count() == 0


def _mined(rows: list[tuple], positives: int, negatives: int) -> set[tuple]:
    sound = [r for r in rows if None not in r and None not in r[2]]
    found = set()
    for a, label, vector in sound:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, other) for i, other, v in sound)
        near = [(i, -s) for s, i, other in scored if other == label and i != a][:positives]
        for p, top in near:
            fits = [(i, -s) for s, i, other in scored if other != label and 30 * top <= -100 * s <= 90 * top]
            found |= {(a, p, k + 1, i, top, s) for k, (i, s) in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize(("block", "scale"), [(1024, 60), (7, 60), (1024, 2**29)])
def test_hard_negatives_match_a_plain_version(spark, monkeypatch, block, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 100)
    pick = random.Random(7)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(500):
        label = pick.randrange(4)
        rows.append((i, label, [math.floor(scale * (c + pick.gauss(0, 0.7))) for c in centres[label]]))
    rows += [(600, 1, rows[0][2]), (601, 2, rows[0][2]), (610, None, rows[0][2]), (620, 1, None), (630, 1, [1, None, 2]),
             (640, 3, [0] * 6), (650, 2, [5, 5]), (660, 0, []), (None, 1, rows[0][2])]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(4)
    got = [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 10 == 0, positives=3, negatives=6).collect()]
    assert len(got) == len(set(got)) and set(got) == _mined(rows, 3, 6)


def test_bounds_spare_most_exact_scores():
    import numpy as np

    pick = np.random.default_rng(1)
    centres = pick.integers(-200, 200, (8, 16))
    anchors = np.repeat(centres, 4, axis=0) + pick.integers(-3, 4, (32, 16))
    rows = np.repeat(centres, 50, axis=0) + pick.integers(-3, 4, (400, 16))
    block = hard_negatives.Anchors(np.arange(32), np.zeros(32), anchors)
    scored = []
    block.scan(np.arange(400), np.zeros(400), rows, lambda a, low, high: high >= (anchors[a] ** 2).sum() * 0.9,
               lambda a, at, scores: scored.append(len(at)) or np.testing.assert_array_equal(scores, rows[at] @ anchors[a]))
    assert sum(scored) < 32 * 400 / 2


def test_whole_vectors_are_floors_or_null(spark):
    rows = [([0.1, -0.1],), ([1.0, None],), ([float("nan")],), ([float("inf"), 1.0],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(hard_negatives.whole_vectors(F.col("v"), 256)).collect()
    assert [r[0] for r in got] == [[25, -26], None, None, None, None, []]


def test_no_rows_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine(none, F.col("vec_id") % 10 == 0).count() == 0


def _plain(text: str | None) -> str:
    return re.sub("[ \t-\r]+", " ", text or "")


def test_copies_match_a_plain_version(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA).repartition(5)
    groups = defaultdict(list)
    for i, text, *_ in texts:
        groups[_plain(text)].append(i)
    want = set()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want |= {(i, keep, len(ids), i == keep, digest) for i in ids}
    got = [tuple(r) for r in exact_dedup.find_copies(docs, workspace(spark, "digests"), "b1").collect()]
    assert len(got) == len(texts) and set(got) == want


def test_index_remembers_earlier_batches(spark):
    path = workspace(spark, "digests")
    first = spark.createDataFrame([(5, "a b", "x", 1), (6, "a  b", "x", 1), (7, "c", "x", 1)], SCHEMA)
    second = spark.createDataFrame([(1, "a\tb", "x", 1), (9, "d", "x", 1), (9, "d", "x", 1), (8, "e", "x", 1)], SCHEMA)
    assert {r.doc_id for r in exact_dedup.new_texts(first, path, "monday", buckets=3).collect()} == {5, 7}
    kept = exact_dedup.new_texts(second, path, "tuesday")
    assert kept.columns == second.columns
    assert sorted(r.doc_id for r in kept.collect()) == [8, 9]  # the repeated row stays once
    seen = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.find_copies(second, path, "wednesday").collect()}
    assert seen == {1: (5, False), 9: (9, False), 8: (8, False)}
    # A batch that is added again, as after a failure, is judged as before, and the index doesn't grow.
    index = spark.table(exact_dedup.open_index(spark, path))
    assert {r.doc_id for r in exact_dedup.new_texts(first, path, "monday").collect()} == {5, 7}
    assert index.count() == 4 and index.select("digest").distinct().count() == 4


def test_index_joins_without_moving_its_rows(spark):
    path = workspace(spark, "digests")
    exact_dedup.find_copies(spark.range(100).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")),
                            path, "b1", buckets=4)
    index = spark.table(exact_dedup.open_index(spark, path))
    new = spark.range(50, 150).select(F.unhex(exact_dedup.text_digest(F.col("id"))).alias("digest"))
    fresh = new.join(index.hint("merge"), "digest", "left_anti")
    assert fresh.count() == 50
    plan = fresh._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan


def test_no_documents_no_copies(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(none, workspace(spark, "digests"), "b1").count() == 0
    assert exact_dedup.new_texts(none, workspace(spark, "digests"), "b1").count() == 0
