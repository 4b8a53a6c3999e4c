"""Main text of web pages by comparing each page with its neighbour in URL order.

Pages of a host are sorted by URL path, so pages made from one template come to lie next
to each other. The text lines of two neighbours are aligned by their longest common
subsequence, and lines that both have are taken for the template's and deleted. What is
left still has menus or notices that differ from page to page; these are known by the
elements they stand in. A shared line with the page's own lines before and after it in the
same element is a passage that both pages quote, and stays. So do lines inside an article
element.

A null or empty page gives an empty text. A null URL counts as an empty one. Neighbours with
the same lines are copies: all of them are compared with the nearest page of the host that
differs, the one before them if there is one. Repeated rows are pages like others.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import compress, groupby, islice
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stockroom.llm.text_arrays import quoted

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                 r"""|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements whose content is never text of the page.
UNSEEN = {"script", "style", "title", "noscript", "template", "textarea", "svg", "iframe", "object", "select", "math"}
# Elements, and words in a class, id or role, that mark what surrounds an article.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
AROUND_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "consent", "disclaimer", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "complementary", "contentinfo", "search", "alert",
}
ARTICLE = {"article", "main"}
ARTICLE_WORDS = {"articlebody", "main"}  # as a role or itemprop
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

HASH_BYTES = 8  # of a line, for comparing pages
STRETCHES = 4  # of neighbouring pages, for each shuffle partition


class Line(NamedTuple):
    text: str
    article: bool  # inside an article element
    around: bool  # inside a menu, footer, advert or the like
    parent: int  # where the element that holds the line begins; paragraphs don't count


def attributes_of(given: str) -> dict[str, str]:
    """The attributes that matter here, from what stands in a tag."""
    return {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(given)}


def marks_of(given: str, keys: tuple[str, ...]) -> set[str]:
    """The words in some attributes of a tag."""
    attributes = attributes_of(given) if given else {}
    return {w for k in keys for w in re.split(r"[^a-z0-9]+", attributes.get(k, ""))}


def page_lines(page: str | None) -> list[Line]:
    """The visible lines of a page in order, with references decoded and white space made single.

    A class or id doesn't mark an element that turns out to enclose an article: there it tells
    of the layout, as in "has-sidebar". Nor does it mark a main element or the first article
    itself. Articles within an article are comments or teasers and change nothing. A form marks
    nothing either if it encloses an article or most of the page.
    """
    lines: list[tuple[str, bool, tuple[int, ...], int]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, tuple[int, ...]]] = []
    article = met = False  # inside an article, after the start of one
    around: tuple[int, ...] = ()  # what marks this place: where the element with the class or id begins, or -1
    layout: set[int] = set()  # those of them that enclose an article
    forms: set[int] = set()  # those of them that are forms
    opened: list[int] = []  # where each element of the stack begins
    paragraph: tuple[int, ...] = ()  # what marks the paragraph that is open

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, article, around + paragraph, opened[-1] if opened else 0))
        parts.clear()

    page = page or ""
    at = 0
    while found := TAG.search(page, at):
        parts.append(page[at:found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:  # a comment or declaration
            continue
        if name not in INLINE:
            end_line()
            paragraph = ()
        if found[1] or found[4]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                if parts and stack[depth][1:] != (article, around):
                    end_line()
                _, article, around = stack[depth]
                del stack[depth:], opened[depth:]
        elif name in ("svg", "math") and (found[3] or found[6] or "").endswith("/"):
            continue  # empty
        elif name in UNSEEN:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name == "p":  # often left open, so it ends where another block begins or ends
            if AROUND_WORDS & marks_of(found[3] or found[6] or "", ("class", "id", "role")):
                paragraph = (-1,)
        elif name not in VOID:
            before = (article, around)
            given = found[3] or found[6] or ""
            named, role = (marks_of(given, keys) & AROUND_WORDS for keys in (("class", "id"), ("role",)))
            attributes = attributes_of(given)
            roles = {attributes.get("role"), attributes.get("itemprop")}
            main = name == "main" or bool(roles & ARTICLE_WORDS)
            inside = main or name in ARTICLE
            if main or inside and all(x[0] != "article" for x in stack):
                layout.update(x for x in around if x >= 0)
            # A class of the page's root or of its main part says nothing about what is in it.
            whole = name in ("html", "body") or main or inside and not met
            if name == "form" and not role:
                mark: tuple[int, ...] = (found.start(),)
                forms.add(found.start())
            elif name in AROUND or name not in ("html", "body") and role:
                mark = (-1,)
            else:
                mark = (found.start(),) if named and not whole else ()
            if parts and (mark or inside and not article):
                end_line()
            stack.append((name, *before))
            opened.append(found.start())
            around, article, met = around + mark, article or inside, met or inside and not main
    parts.append(page[at:])
    end_line()
    for form in forms:
        inside = sum(len(text) for text, _, marks, _ in lines if form in marks)
        if 2 * inside > sum(len(text) for text, *_ in lines):
            layout.add(form)
    return [Line(text, sure, not layout.issuperset(marks), parent) for text, sure, marks, parent in lines]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Rows of the usual table are bit patterns. Only every so many are kept and the others
    made again on the way back, so long pages need little memory.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(a)) - 1
    gap = isqrt(len(b)) + 1

    def step(row: int, line: str) -> int:
        hit = row & places.get(line, 0)
        return (row + hit | row - hit) & every

    row, kept = every, []
    for j, line in enumerate(b):
        if j % gap == 0:
            kept.append(row)
        row = step(row, line)
    shared: set[int] = set()
    i = len(a)  # the part of a that is still open
    for block in range(len(kept) - 1, -1, -1):
        rows = [kept[block]]
        for line in b[block * gap:(block + 1) * gap]:
            rows.append(step(rows[-1], line))
        for j in range(len(rows) - 2, -1, -1):
            # A zero bit marks a place where the subsequence grows. Go back to the last one at or before i.
            grown = ~rows[j + 1] & ((1 << i) - 1)
            if not grown:
                break
            last = grown.bit_length() - 1
            if ~rows[j] >> last & 1:
                continue  # it grew there without this line of b
            shared.add(last)
            i = last
    return shared


def line_hashes(lines: list[Line]) -> bytes:
    """The hashes of all lines, end to end."""
    return b"".join(blake2b(x.text.encode(), digest_size=HASH_BYTES).digest() for x in lines)


def candidates(lines: list[Line]) -> tuple[list[int], list[int], list[str]]:
    """Places, parents and texts of the lines that may be main text.

    Those of an article are sure, and have neither place nor parent.
    """
    article = [x.text for x in lines if x.article and not x.around]
    if article:
        return [], [], article
    left = [(i, x.parent, x.text) for i, x in enumerate(lines) if not x.around]
    return [i for i, _, _ in left], [p for _, p, _ in left], [t for _, _, t in left]


def own_lines(places: list[int], parents: list[int], shared: set[int]) -> list[bool]:
    """Which candidates stay when those at the ``shared`` places are the template's, but for quoted passages.

    All stay where the other page has every one of them, as an extended copy has.
    """
    if shared.issuperset(places):
        return [True] * len(places)
    first, last = {}, {}  # places of the page's own lines in each element
    for place, parent in zip(places, parents, strict=True):
        if place not in shared:
            first.setdefault(parent, place)
            last[parent] = place
    return [place not in shared or first.get(parent, place) < place < last.get(parent, place)
            for place, parent in zip(places, parents, strict=True)]


def shared_lines(page: bytes, other: bytes | None) -> set[int]:
    """Places of the lines of a page that another one has too, both given by their line hashes."""
    a, b = ([x[i:i + HASH_BYTES] for i in range(0, len(x), HASH_BYTES)] for x in (page, other or b""))
    return common_lines(a, b)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Neighbouring pages of one host with the same lines, as far as they lie in one stretch."""
    held: list[dict] = []
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            for row in batch.slice(k, 500).to_pylist():
                if held and any(row[c] != held[0][c] for c in ("part", "host", "lines")):
                    yield held
                    held = []
                if held:  # copies share their texts, so a long run needs little memory
                    row |= {c: held[-1][c] for c in ("host", "lines", "places", "parents", "texts") if row[c] == held[-1][c]}
                held.append(row)
    if held:
        yield held


def outer_neighbours(edges: list[tuple[int, str, bytes]]) -> dict[int, tuple[bytes | None, bytes | None]]:
    """For each stretch, the nearest differing page of the host before its first page and after its last one.

    ``edges`` has stretch, host and line hashes of the first two and the last two runs of each, in order.
    """
    def nearest(pages: list[tuple[int, str, bytes]]) -> dict[int, bytes | None]:
        found: dict[int, bytes | None] = {}
        other = last = None  # the latest page, and the latest that differs from it
        for part, *page in pages:
            if page != last:
                other, last = last, page
            found.setdefault(part, other[1] if other and other[0] == page[0] else None)
        return found

    before, after = nearest(edges), nearest(edges[::-1])
    return {part: (before[part], after[part]) for part in before}


def stretch_limits(keys: DataFrame, number: int) -> list[tuple]:
    """The first key of each of about ``number`` equal stretches of the sorted keys, without the first stretch."""
    cut = keys.repartitionByRange(number, *keys.columns).groupBy(F.spark_partition_id())
    return sorted(sort_key(*r) for r in cut.agg(F.min(F.struct(*keys.columns)).alias("first")).select("first.*").collect())[1:]


def sort_key(host: str, path: str, url: str, page_id: object) -> tuple:
    """What sorts pages as Spark does, with a null id first."""
    return host, path, url, page_id is not None, page_id or 0


def extract(pages: DataFrame, html_col: str = "html", url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """Id, URL, ``text`` and ``n_chars`` of every page.

    The sorted pages are cut into stretches of equal length, so a host with very many pages is
    spread over tasks. The pages at the ends of the stretches are handed on as line hashes,
    so the result doesn't depend on where the cuts lie. Whole texts are moved once.
    """
    spark = pages.sparkSession
    url = F.coalesce(F.col(quoted(url_col)), F.lit(""))
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)([^?#]*)"
    placed = pages.select(F.lower(F.regexp_extract(url, pattern, 1)).alias("host"),
                          F.regexp_extract(url, pattern, 2).alias("path"), url.alias("full"), F.col(quoted(id_col)).alias("id"),
                          F.col(quoted(url_col)).alias("url"), F.col(quoted(html_col)).alias("html"))
    order = placed.columns[:4]
    number = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One key per stretch.
    limits = stretch_limits(placed.select(*order), STRETCHES * number)

    page_id, numbers = T.StructField("id", pages.schema[id_col].dataType), T.ArrayType(T.IntegerType())
    edge = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("host", T.StringType()),
                         T.StructField("path", T.StringType()), T.StructField("full", T.StringType()), page_id,
                         T.StructField("lines", T.BinaryType())])
    parsed = T.StructType([*edge, T.StructField("url", T.StringType()), T.StructField("places", numbers),
                           T.StructField("parents", numbers), T.StructField("texts", T.ArrayType(T.StringType()))])

    def stretches(schema: T.StructType) -> DataFrame:
        """The pages with the columns of ``schema``, each stretch in one task and in order."""
        arrow = to_arrow_schema(schema)

        def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
                rows = []
                for row in batch.to_pylist():
                    lines = page_lines(row.pop("html"))
                    places, parents, texts = candidates(lines)
                    rows.append(row | {"part": bisect_right(limits, sort_key(*(row[c] for c in order))),
                                       "lines": line_hashes(lines), "places": places, "parents": parents, "texts": texts})
                yield pa.RecordBatch.from_pylist(rows, arrow)

        return placed.mapInArrow(parse, schema).repartition(number, "part").sortWithinPartitions("part", *order, "lines")

    edge_arrow = to_arrow_schema(edge)

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first two and the last two runs of each stretch."""
        rows = (row for batch in batches for k in range(0, batch.num_rows, 500) for row in batch.slice(k, 500).to_pylist())
        for _, stretch in groupby(rows, key=lambda row: row["part"]):
            found: list[dict] = []
            for row in stretch:
                if not found or (row["host"], row["lines"]) != (found[-1]["host"], found[-1]["lines"]):
                    if len(found) == 4:
                        del found[2]
                    found.append(row)
            yield pa.RecordBatch.from_pylist(found, edge_arrow)

    # Four rows per stretch at most, without texts.
    known = stretches(edge).mapInArrow(ends, edge).orderBy("part", *order).select("part", "host", "lines").collect()
    outer = outer_neighbours([(r["part"], r["host"], bytes(r["lines"])) for r in known])
    result = T.StructType([page_id, T.StructField("url", T.StringType()), T.StructField("text", T.StringType())])
    result_arrow = to_arrow_schema(result)

    def text_rows(run: list[dict], other: bytes | None) -> Iterator[dict]:
        shared = shared_lines(run[0]["lines"], other) if any(row["places"] for row in run) else set()
        for row in run:
            texts = row["texts"]
            if row["places"]:
                texts = compress(texts, own_lines(row["places"], row["parents"], shared))
            yield {"id": row["id"], "url": row["url"], "text": " ".join(texts)}

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for part, runs in groupby(_runs(batches), key=lambda run: run[0]["part"]):
            run = next(runs)
            before, after = outer[part]
            for following in runs:
                same_host = run[0]["host"] == following[0]["host"]
                yield from text_rows(run, before if before is not None else following[0]["lines"] if same_host else None)
                before = run[0]["lines"] if same_host else None
                run = following
            yield from text_rows(run, before if before is not None else after)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = compared(batches)
        while some := list(islice(rows, 500)):
            yield pa.RecordBatch.from_pylist(some, result_arrow)

    made = stretches(parsed).mapInArrow(work, result)
    return made.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                       F.length("text").cast("long").alias("n_chars"))
