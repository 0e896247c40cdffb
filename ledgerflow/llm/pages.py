"""Main text of web pages: what differs from the page with the nearest URL.

Pages of a site repeat their frame.  The pages of a host are ordered by URL path, and each is aligned
with the neighbour whose path it shares the longest prefix with.  Lines that both hold, by longest
common subsequence, belong to the frame and are deleted.

Markup settles what a comparison can't.  Lines inside an ``article`` or ``main`` element stay even when
two articles share them; then nothing outside is text of the article.  Lines in elements that are
never text (menus, footers, forms, scripts and so on, by tag, role or class) go on every page.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.words import text_slices
from ledgerflow.sources.tables import table_path

# Elements whose content is never article text.
FRAME_TAGS = set("head script style noscript template svg canvas iframe object nav menu footer aside form select "
                 "button textarea dialog".split())
FRAME_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu".split())
# Words in a class or id that mark such content.
FRAME_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
                  "pagination popup promo promoted related share sharing sidebar signup social sponsor sponsored "
                  "subscribe toolbar widget".split())
# Words that say nothing of the content when they stand beside one of these.
LAYOUT_WORDS = set("area bar block box button buttons container inner item items link links list panel section wrap wrapper".split())
TEXT_TAGS = {"article", "main"}
RAW_TAGS = "script|style|textarea|template|noscript|iframe|svg"
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                  "strike strong sub sup time tt u var wbr img".split())
SPACE_TAGS = {"br", "td", "th"}

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({RAW_TAGS})\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
_MARKS = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

FRAME, OPEN, TEXT = 0, 1, 2  # what markup says of a line
# Pages that share this part of their lines are copies of each other, not two texts in one frame.
COPY = 0.8


def _names_frame(name: str, in_text: bool) -> bool:
    """Whether a class or id marks a frame; inside an article only one that can't mean a part of its text.

    There "header" can be its title, and "share-price" is no share button.
    """
    words = set(re.split(r"[^a-z]+", name)) - {""}
    if in_text:
        return "header" not in words and not words.isdisjoint(FRAME_WORDS) and words <= FRAME_WORDS | LAYOUT_WORDS
    return not words.isdisjoint(FRAME_WORDS)


def _is_frame(tag: str, attributes: str, in_text: bool) -> bool:
    if tag in FRAME_TAGS or tag == "header" and not in_text:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in _MARKS.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in FRAME_ROLES:
            return True
        if name in ("class", "id") and any(_names_frame(word, in_text) for word in value.split()):
            return True
    return False


def page_lines(page: str) -> list[tuple[str, int]]:
    """The text of each block of a page in order, with what its markup says of it."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    opened: list[tuple[str, int]] = []  # open elements, with what held outside them
    state, at = OPEN, 0

    def flush() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            lines.append((line, state))
        parts.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in SPACE_TAGS:
            parts.append(" ")
        elif tag not in INLINE_TAGS:
            flush()
        if tag in VOID_TAGS:
            continue
        if not token[2]:
            inside = FRAME if state == FRAME or _is_frame(tag, token[4], state == TEXT) else (
                TEXT if tag in TEXT_TAGS else state)
            if inside != state:
                flush()
            if not token[4].endswith("/"):
                opened.append((tag, state))
                state = inside
        else:
            depth = next((i for i in reversed(range(len(opened))) if opened[i][0] == tag), None)
            if depth is not None:
                if opened[depth][1] != state:
                    flush()
                state = opened[depth][1]
                del opened[depth:]
    parts.append(page[at:])
    flush()
    return lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    # Equal beginnings and ends always belong to one.
    top = end = 0
    shorter = min(len(own), len(other))
    while top < shorter and own[top] == other[top]:
        top += 1
    while end < shorter - top and own[-1 - end] == other[-1 - end]:
        end += 1
    same = {*range(top), *range(len(own) - end, len(own))}
    own, other = own[top:len(own) - end], other[top:len(other) - end]
    places = defaultdict(list)
    for i, line in enumerate(other):
        places[line].append(i)
    ends: list[int] = []  # smallest last place in other of a common subsequence of each length
    links: list[tuple] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            length = bisect_left(ends, j)
            link = (i, links[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[length], links[length] = j, link
    link = links[-1] if links else None
    while link:
        same.add(top + link[0])
        link = link[1]
    return same


def main_text(lines: list[tuple[str, int]], other: list[tuple[str, int]] | None) -> tuple[str, int]:
    """The article of a page, and how many of its lines the page ``other`` shares."""
    shared = shared_lines([t for t, _ in lines], [t for t, _ in other]) if other else set()
    frame = shared if len(shared) < COPY * len(lines) else set()
    if any(state == TEXT for _, state in lines):
        kept = [text for text, state in lines if state == TEXT]
    else:
        kept = [text for i, (text, state) in enumerate(lines) if state == OPEN and i not in frame]
    return "\n".join(kept), len(shared)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col, url_col, text`` and ``n_shared``, lines shared with the nearest page.

    A null or empty page has an empty text.  A page without URL, or alone on its host, is judged by
    its markup.  Tasks hold runs of the URL order, so the first and last page of a run are compared
    with the neighbour inside it.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract(url_col, r"^[^/]*//[^/?#]*([^?#]*)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"),
                        F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    types = [to_arrow_type(rows.schema["id"].dataType), pa.string(), pa.string(), pa.int64()]
    line = pa.list_(pa.struct([("text", pa.string()), ("state", pa.int32())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                lines = [[{"text": t, "state": s} for t, s in page_lines(page or "")] for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(lines, line)],
                                                 ["id", "url", "host", "path", "lines"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pages() -> Iterator[dict]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield row | {"lines": [(x["text"], x["state"]) for x in row["lines"]]}

        def near(page: dict, other: dict | None) -> int:
            if other is None or not page["host"] or other["host"] != page["host"]:
                return -1
            return len(commonprefix([page["path"], other["path"]]))

        def judged() -> Iterator[tuple]:
            before, page = None, None
            for after in chain(pages(), [None]):
                if page is not None:
                    other = max((before, after), key=lambda x: near(page, x))
                    text, n = main_text(page["lines"], other["lines"] if near(page, other) >= 0 else None)
                    yield page["id"], page["url"], text, n
                before, page = page, after

        def packed(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)],
                                              [id_col, url_col, "text", "n_shared"])

        done: list[tuple] = []
        for row in judged():
            done.append(row)
            if len(done) == 500:
                yield packed(done)
                done = []
        if done:
            yield packed(done)

    parsed = rows.mapInArrow(parse, f"id {kind}, url string, host string, path string, "
                                    "lines array<struct<text:string,state:int>>")
    ordered = parsed.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
    return ordered.mapInArrow(compare, f"`{id_col}` {kind}, `{url_col}` string, text string, n_shared bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_pages(spark.read.parquet(table_path(tables_dir, "pages")))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared")
