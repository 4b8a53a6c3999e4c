"""Training-data operators against brute-force versions, round trips and held-out texts. All texts here are made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stockroom.llm import (chat, decontamination, html_text, language, mixing, quality, sharding, simhash, token_files,
                           toxicity)
from stockroom.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string, n_words int"

ENGLISH = "the quick brown fox jumps over a lazy dog while seven old men watch from their warm little house".split()
GERMAN = "der schnelle braune Fuchs springt über den faulen Hund während sieben alte Männer aus ihrem Haus schauen".split()


def _odd_rows(seed: int = 3) -> list[tuple]:
    """Documents with nulls, blanks, copies, a very long text and columns named like those the operators add."""
    pick = random.Random(seed)
    rows = [(i, " ".join(pick.choices(ENGLISH if i % 2 else GERMAN, k=pick.randint(1, 60))), "en" if i % 2 else "de",
             f"s{i % 3}", "x", 1) for i in range(60)]
    text = rows[5][1]
    return rows + [(100, None, None, None, None, None), (101, "", "en", None, None, None), (102, " \t\n", "en", "s1", "", 0),
                   (103, text, "en", "s0", "x", 1), (103, text, "en", "s0", "x", 1), (None, "no id here", "en", "s2", "x", 1),
                   (104, " ".join(pick.choices(ENGLISH, k=400_000)), "en", "s1", "x", 1), (105, "é漢 \x85|\x1c b", "fr", "s1", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int")


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in ((w, windows.count(w)) for w in set(windows)) if n > 1} if len(windows) < 3000 else None
    covered = set()
    if often is not None:
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_a_plain_count(spark, labels):
    pick = random.Random(1)
    texts = ["".join(pick.choices(["a", "bb", "é", " ", " ", "\n", "\t", "\x0b", "#", "漢"], k=pick.randint(0, 80)))
             for _ in range(300)] + [None, "", "a b c d e f a b c d e"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.judge(rows, labels).collect():
        q = r["quality"]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == _counts(r["text"])
        assert q.base_failed == (q.n_words < 10 or 100 * q.n_repeat_words > 20 * q.n_words)
        assert not (q.kept and q.base_failed)


def test_quality_rejects_what_trusted_texts_lack(spark):
    pick = random.Random(2)
    good = [" ".join(pick.sample(ENGLISH, 15)) for _ in range(400)]
    bad = ["".join(f"{w}%%%$$$ " for w in pick.sample(ENGLISH, 15)) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    known = spark.createDataFrame([(i, 1) for i in range(0, 400, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge(rows, known).where("quality.kept").collect()}
    assert kept == set(range(400))


def test_every_trusted_document_counts(spark):
    rows = spark.range(25_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    known = rows.select("doc_id", F.lit(1).alias("quality"))
    judged = quality.judge(rows, known, trusted_texts=None)
    # Where all are trusted, no n-gram is more frequent among the trusted.
    assert judged.where("quality.log_ratio != 0").count() == 0
    assert quality.judge(rows, known).where("quality.log_ratio != 0").count() > 0  # a sample is off by a little
    assert quality.judge(rows, known).agg(F.max(F.abs("quality.log_ratio"))).first()[0] < 0.1


def _fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version(docs):
    small = docs.where("doc_id is null or doc_id <> 104")
    texts = {(r.doc_id, _fingerprint(r.text)) for r in small.collect()}
    assert {(r.doc_id, r.code % 2**64) for r in simhash.group(small).collect()} == texts


def _roots(codes: np.ndarray, bits: int) -> list[int]:
    root = list(range(len(codes)))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i, code in enumerate(codes):
        for j in np.flatnonzero(np.bitwise_count(codes ^ code) <= bits):
            a, b = find(i), find(int(j))
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(codes))]


@pytest.mark.parametrize("set_limit", [simhash.SET_LIMIT, 1])
def test_index_finds_every_group(spark, set_limit):
    pick = np.random.default_rng(0)
    codes = pick.integers(0, 2**63, 60, dtype=np.uint64)
    for _ in range(5):  # chains and clusters of codes that differ in a few bits
        flips = [np.uint64(1) << pick.integers(0, 64, len(codes)).astype(np.uint64) for _ in range(2)]
        codes = np.unique(np.concatenate([codes, (codes ^ flips[0] ^ flips[1])[:80]]))
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    found = {r.node: r.root for r in connected_components(simhash.near_links(frame, 2, set_limit)).collect()}
    names = [found.get(int(c), int(c)) for c in codes.view(np.int64)]
    pairs = set(zip(names, _roots(codes, 2), strict=True))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(ids) - {None})
    assert 5 in ids and 103 not in ids and 100 in ids and 101 not in ids


def _score(a: list, b: list) -> float:
    rows = [[0.0] * (len(b) + 1)]
    for x in a:
        rows.append([0.0])
        for j, y in enumerate(b):
            rows[-1].append(max(0, rows[-2][j] + (2 if x == y else -1), rows[-2][j + 1] - 1, rows[-1][j] - 1))
    return max(map(max, rows))


def test_alignment_matches_the_plain_table():
    pick = np.random.default_rng(1)
    for _ in range(200):
        a, b = pick.integers(0, 4, pick.integers(1, 12)), pick.integers(0, 4, pick.integers(1, 20))
        assert decontamination.align(a, b)[0] == _score(a.tolist(), b.tolist())


def test_whole_and_edited_items_are_found(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [pick.choices(words, k=30) for _ in range(20)]
    rows, want = [], set()
    for k, item in enumerate(items):
        edited = ["new" if j % 6 == 5 else w for j, w in enumerate(item)]
        for i, part in ((k, item), (100 + k, edited), (200 + k, [])):
            rows.append((i, " ".join(pick.choices(words, k=40) + part + pick.choices(words, k=40)).title()))
            if part:
                want.add((i, k))
    rows += [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*((k, " ".join(t)) for k, t in enumerate(items)), (50, None), (51, "a b")],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.matches(docs, bench).collect()} == want
    left = {r.doc_id for r in decontamination.without_items(docs, bench).collect()}
    assert left == {r[0] for r in rows} - {i for i, _ in want}
    assert decontamination.matches(docs, bench.limit(0)).count() == 0


def test_items_are_found_wherever_the_edits_fall(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [pick.choices(words, k=pick.randint(20, 40)) for _ in range(20)]
    rows = [(4 * k + at, " ".join(pick.choices(words, k=30) + ["new" if j % 4 == at else w for j, w in enumerate(item)]))
            for k, item in enumerate(items) for at in range(4)]
    rows += [(1000 + k, " ".join(item)) for k, item in enumerate(items)]  # whole copies elsewhere
    found = decontamination.matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string"))
    want = {(i, i // 4) for i in range(80)} | {(1000 + k, k) for k in range(20)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_a_common_run_of_words_needs_company(spark):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(3000)]
    item = ["as", "far", "as", *pick.choices(words, k=5)]
    # Similar enough to the item, but only one run of three words is whole.
    near = ["as", "far", "as", "x", item[4], item[5], "y", item[7]]
    rows = [(i, " ".join(["as far as", *pick.choices(words, k=20)])) for i in range(50)]
    rows += [(100, " ".join(near)), (101, " ".join(["then", *item]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.matches(docs, bench).collect()} == {101}
    few = docs.where("doc_id >= 100").union(spark.range(5000).selectExpr("id + 1000", "'other'"))
    assert {r.doc_id for r in decontamination.matches(few, bench).collect()} == {100, 101}


def test_mix_meets_its_targets(docs):
    rows = mixing.balance(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    for target in {r.target for r in rows if r.source_size}:
        taken = sum(r["size"] * r.copies for r in rows if r.target == target)
        longest = max(r["size"] for r in rows if r.target == target)
        assert abs(taken - target) <= max(0.02 * target, longest / 2)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.balance(docs.repartition(7)).collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_shares_stop_at_the_limit():
    assert mixing.share_out([10, 100, 100], [3, 1, 2], 150, 2) == pytest.approx([20, 130 / 3, 260 / 3])
    assert mixing.share_out([10, 0], [1, 1], 100, 2) == [20, 0]


def test_shards_are_even_and_few_rows_move(spark, tmp_path):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    path = str(tmp_path / "map")
    first = sharding.shard_rows(rows, path, 10, slots=512)
    before = {r.doc_id: r.shard for r in first.collect()}
    sizes = [r[1] for r in first.groupBy("shard").agg(F.sum(F.length("text") + 16)).collect()]
    assert len(sizes) == 10 and max(sizes) < 1.02 * min(sizes)
    after = {r.doc_id: r.shard for r in sharding.shard_rows(rows, path, 11, slots=512).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.15 * len(before) and 10 in after.values()
    assert sharding.latest_map(spark, path).select("version").distinct().first()[0] == 2


def test_places_in_a_shard_have_no_gaps(docs, tmp_path):
    rows = sharding.numbered_rows(docs, str(tmp_path / "map"), 4, slots=64).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))


def test_toxic_texts_are_told_from_clean_ones(spark):
    pick = random.Random(5)  # the insults are made-up words
    rows = []
    for i in range(600):
        words = pick.choices(ENGLISH, k=40)
        if i % 4 == 0:
            words[pick.randrange(40)] = pick.choice(["grubnik", "zolfart", "wexmup"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.learn(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    held = toxicity.rate(docs.where("doc_id >= 400"), machine).collect()
    assert sum((r.toxicity.score >= 0.7) == bool(r.toxic) for r in held) >= 0.98 * len(held)
    spelled = [("the old z o l f a r t house",), ("the old grub-nik house",), ("the old zolxfart house",), ("the old house",),
               (None,), ("",)]
    odd = toxicity.rate(spark.createDataFrame(spelled, "text string"), machine).collect()
    assert [r.toxicity.score >= 0.7 for r in odd] == [True, True, True, False, False, False]


def test_languages_and_their_shares(spark, docs):
    known = language.learn(docs.where("doc_id < 60"))
    both = " ".join(ENGLISH * 3 + GERMAN * 2)
    rows = [(1, " ".join(ENGLISH)), (2, " ".join(GERMAN)), (3, both), (4, None), (5, "12 !! →"), (6, "")]
    found = {r.doc_id: r.language for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert set(found[1].languages) == {"en"} and 0.5 < found[3].languages["en"] < 0.7
    assert language.identify(docs, known).count() == docs.count()


def _repair_cost(given, taken):
    cost = chat.LINK[chat.START, taken[0]] + sum(chat.LINK[a, b] for a, b in itertools.pairwise(taken))
    return cost + sum(0 if g == t else chat.GUESS if g < 0 and t > 0 else chat.RELABEL for g, t in zip(given, taken, strict=True))


def test_roles_are_repaired_at_least_cost():
    pick = random.Random(0)
    for _ in range(150):
        given = [pick.randint(-1, 2) for _ in range(pick.randint(1, 6))]
        least = min(_repair_cost(given, t) for t in itertools.product(range(3), repeat=len(given)))
        assert _repair_cost(given, chat.repair(given)) == pytest.approx(least)


def test_a_long_conversation_is_repaired_across_tasks(spark):
    pick = random.Random(1)  # made-up chat turns
    rows = [(1, i, pick.choice(["user", "assistant", "system", None, " Human"]), f"t{i} <|x") for i in range(300)]
    rows += [(2, 0, "assistant", "hello"), (None, None, "user", None)]
    made = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    made = made.orderBy("position").collect()
    given = [chat.role_number(r[2]) for r in rows[:300]]
    taken = [chat.ROLES.index(r.role) for r in made if r.conv_id == 1]
    assert _repair_cost(given, taken) == pytest.approx(_repair_cost(given, chat.repair(given)))
    whole = "".join(r.rendered for r in made if r.conv_id == 1)
    turn = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.S)
    roles = [r for r, _ in turn.findall(whole)]
    assert turn.sub("", whole) == "" and all(a != b for a, b in itertools.pairwise(roles))
    assert re.findall(r"t\d+", whole) == [f"t{i}" for i in range(300)]
    assert "".join(r.rendered for r in made if r.conv_id == 2) == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")


def test_token_counts_do_not_depend_on_blocks(spark, tmp_path):
    pick, end = np.random.default_rng(2), 9
    want = []
    for name in ("a", "b"):
        sizes = [int(n) for n in pick.integers(0, 40, 50)] + [300, 5]
        ids = np.concatenate([np.append(pick.integers(0, 9, n), end) for n in sizes]).astype("<u2")
        (tmp_path / name).write_bytes((ids[:-1] if name == "b" else ids).tobytes())
        want += [(name, k, n) for k, n in enumerate(sizes)]
    (tmp_path / "empty").write_bytes(b"")
    for size in (32, 1 << 20):
        rows = token_files.count_tokens(spark, str(tmp_path), end, block_bytes=size).collect()
        assert sorted((r.path[-1], r.place, r.tokens) for r in rows) == want


def test_common_lines_are_a_longest_common_subsequence():
    pick = random.Random(2)
    for _ in range(500):
        a, b = (pick.choices("abcd", k=pick.randint(0, 10)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
        places, rest = sorted(html_text.common_lines(a, b)), iter(b)
        assert len(places) == table[-1][-1] and all(a[i] in rest for i in places)


def test_page_text_is_what_neighbours_do_not_share(spark):
    page = "<html><body><div>Shop of Ann</div><nav><a>Home {0}</a></nav><p>Text <b>{0}</b>&amp;\n more</p><br>End {0}</body>"
    article = "<main><header>Top</header><article><p>Same</p><p>Own {0}</p><div class='comments'>Hm</div></article></main>"
    rows = [(i, f"http://a.example/p/{i}", page.format(i)) for i in range(3)]
    rows += [(i, f"http://b.example/p/{i}?x=1", article.format(i)) for i in (3, 4)]
    rows += [(5, None, None), (6, "::", ""), (7, "x", "<script>1<2</script>a < b<p>c")]
    texts = {r.page_id: (r.text, r.n_chars) for r in html_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = [*(f"Text {i}& more End {i}" for i in range(3)), "Same Own 3", "Same Own 4", "", "", "a < b c"]
    assert texts == {i: (t, len(t)) for i, t in enumerate(want)}


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='has-sidebar'><div id='search'><article><p>Own</p></article></div><nav>Home</nav></div>", "Own"),
    ("<div class='page header-fixed'><main><p>Own</p><div class='sidebar'>Menu</div></main></div>", "Own"),
    ("<article><p>Own</p><div class='comments'><article>Hm</article></div></article>", "Own"),
    ("<main id='search'><article class='comments-open'>Own</article><article class='comment'>Hm</article></main>", "Own"),
    ("<aside><article>Advert</article></aside><article>Own</article>", "Own"),
    ("<article>Own <svg width='1'/>text<p>more <math /> here</p></article>", "Own text more here"),
    ("<article>Own <svg width='1'><text>Logo</text></svg>text</article>", "Own text"),
    ("<body><form action='/page'><article><p>Own</p></article><div class='menu'>Home</div></form></body>", "Own"),
    ("<form><div class='nav'>Home</div><p>Own text of a page within a form</p></form>Imprint", "Own text of a page within a form Imprint"),
    ("<p>Own text of a page</p><form>Your name <button>Send</button></form>", "Own text of a page"),
    ("<article><p>Own<p class='advert'>Buy <b>now</b><p>text</p></article>", "Own text"),
])
def test_layout_classes_and_empty_drawings_hide_no_article(page, text):
    *_, kept = html_text.candidates(html_text.page_lines(page))
    assert " ".join(kept) == text


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_copies_of_a_page_lose_the_template_in_any_task(spark, tasks):
    page = "<body><div>Shop of Ann</div><p>Text {}</p><div>Open daily</div></body>"
    texts = [0, 0, 0, 0, 0, 1, 2, 2, 2, 2, 2, 2, 3]
    rows = [(100 * h + i, f"http://{h}.example/{i:02}", page.format(t)) for h in range(3) for i, t in enumerate(texts)]
    rows += [(900 + i, f"http://z.example/{i}", page.format(0)) for i in range(5)]  # nothing to compare with
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = {100 * h + i: f"Text {t}" for h in range(3) for i, t in enumerate(texts)}
    assert {r.page_id: r.text for r in found} == want | {900 + i: "Shop of Ann Text 0 Open daily" for i in range(5)}


def test_empty_tables_and_clashing_columns(spark, docs, labels):
    none = docs.limit(0)
    bench = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    known = language.learn(none)
    machine = toxicity.learn(none, labels)
    for made in (quality.judge(none, labels), simhash.group(none), simhash.keep_one(none), mixing.balance(none),
                 mixing.mix(none), decontamination.matches(none, bench), language.identify(none, known),
                 toxicity.rate(none, machine)):
        assert made.count() == 0
    clash = docs.withColumnsRenamed({"score": "quality", "n_words": "row_key"})
    assert simhash.keep_one(clash).columns == clash.columns
    assert decontamination.without_items(clash, bench).count() == docs.count()
    assert quality.judge(clash, labels, out="verdict").columns == [*clash.columns, "verdict"]


def test_pages_without_article_elements_lose_only_the_template(spark):
    pick = random.Random(3)
    quote = "This passage stands in both"
    rows, want = [], {}
    for i in range(12):
        own = [" ".join(pick.choices(ENGLISH, k=12)) for _ in range(5)]
        body = [*own[:3], quote, *own[3:]] if i % 3 else own
        text = "".join(f"<p>{t}</p>" for t in body)
        rows.append((i, f"http://a.example/{i:02}", f"<div>Ann's shop</div><div class='x{i}'>{text}</div><div>Open daily</div>"))
        want[i] = " ".join(body)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract(pages).collect()} == want


@pytest.mark.parametrize("toxic", [{0}, {1}, {0, 1}])
def test_labels_without_texts_teach_nothing(spark, toxic):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string").where(F.lit(len(toxic) == 1))
    other = {0, 1} - toxic or toxic
    known = [(1, t) for t in toxic] + [(2 + i, t) for i, t in enumerate(other)]
    machine = toxicity.learn(docs, spark.createDataFrame(known, "doc_id long, toxic int"))
    scores = [r.toxicity.score for r in toxicity.rate(spark.createDataFrame([("some text",), (None,)], "text string"), machine).collect()]
    assert all(0 <= s < 0.7 for s in scores)


def test_equal_rows_of_two_sources_are_mixed_apart(spark):
    rows = spark.createDataFrame([(1, "a b c", "s0"), (1, "a b c", "s1")], "doc_id long, text string, source string")
    want = {(r.source, r.copies) for r in mixing.balance(rows.withColumn("doc_id", F.col("source"))).join(
        rows.drop("doc_id"), F.col("doc_id") == F.col("source")).collect()}
    found = {(r.source, r["count"]) for r in mixing.mix(rows).groupBy("source").count().collect()}
    assert found == {(s, n) for s, n in want if n}


def test_any_column_name_passes(spark, labels, tmp_path):
    names = ["doc_id", "text", "source", "a.b", "__slot", "slot", "x`y"]
    docs = spark.createDataFrame([(i, f"{w} b c d", "s", i, i, i, i) for i, w in enumerate(ENGLISH)], names)
    docs = docs.union(docs.limit(1))
    assert simhash.keep_one(docs).columns == names and mixing.mix(docs).columns == names
    assert quality.judge(docs, labels).columns == [*names, "quality"]
    sharded = sharding.shard_rows(docs, str(tmp_path / "map"), 3)
    assert sharded.columns == [*names, "shard"] and sharded.count() == docs.count()


def test_the_smallest_of_rows_with_one_id_and_text_stays(spark):
    rows = [(1, "a b c d", x) for x in "zyxw"]
    made = [simhash.keep_one(spark.createDataFrame(r, "doc_id long, text string, note string")).collect() for r in (rows, rows[::-1])]
    assert [[r.note for r in m] for m in made] == [["w"], ["w"]]
