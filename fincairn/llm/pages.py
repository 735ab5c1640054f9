"""Extract the main text of web pages.

Menus, adverts and reader comments that markup names go first, and so does text outside a marked article.  What is
left is compared with the page's neighbours: pages of a host are sorted by URL path, lines are aligned by longest
common subsequence, and what pages with otherwise different text share is template text that goes.  Copies of a
page share its article too, so they are no evidence of a template.  Articles may repeat a sentence of others, so
inside a marked article more pages have to agree.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, repeat
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|iframe|textarea|select|svg|title|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-zA-Z!?][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""", re.S | re.I | re.X)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("nav header footer aside form button dialog menu head".split())
#: Elements that hold the article, whatever their class says about the page.
HOLDERS = MAIN | {"html", "body"}
#: Names in class, id or role that mark an element as no part of the article.
HINTS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo
    cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies share
    sharing sidebar social sponsored subscribe widget ad-banner ad-container ad-slot comment-list comments-area cookie-banner
    cookie-notice main-menu main-nav main-navigation nav-menu related-posts share-buttons site-footer site-nav social-links
    widget-area""".split())
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")

#: How many pages before and after a page are looked through for some with other text.
REACH = 8
#: How many pages with other text must share a line before it counts as template text inside a marked article.
AGREEING = 8


class Line(NamedTuple):
    text: str
    main: bool


def _beside(tag: str, attributes: str) -> bool:
    """Whether an element is no part of the article, by its tag or a whole name in its class, id or role."""
    if tag in ASIDE or tag in HOLDERS or "=" not in attributes:
        return tag in ASIDE
    return any(name.lower() in ("class", "id", "role") and not HINTS.isdisjoint(value.strip("\"'").lower().split())
               for name, value in ATTRIBUTE.findall(attributes))


def page_lines(source: str) -> list[Line]:
    """The text blocks of a page in order, without elements beside the article, and whether each lies in a marked article."""
    lines: list[Line] = []
    parts: list[str] = []
    main = 0
    closing, depth = "", 0  # the element beside the article that we are in, and how often its tag is open

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, main > 0))

    for token in TOKEN.finditer(source):
        if (text := token["text"]) is not None:
            if not closing:
                parts.append(text)
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            if token["raw"] and token["raw"].lower() == "title":
                close()
            continue
        if tag not in INLINE:
            close()
        if token["end"]:
            if tag == closing:
                depth -= 1
                closing = closing if depth else ""
            elif tag in MAIN:
                main = max(main - 1, 0)
            continue
        if tag in VOID:
            continue
        if tag == "body" or tag in MAIN and not main:
            # An unclosed head, menu or advert before the article does not swallow it.
            closing, depth = "", 0
        main += tag in MAIN
        if closing:
            depth += tag == closing
        elif _beside(tag, token["more"]):
            closing, depth = tag, 1
    close()
    return lines


def _common(a: list[int], b: list[int]) -> list[int]:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``, row by row in one big integer."""
    where: dict[int, int] = {}
    for place, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << place
    full = (1 << len(b)) - 1
    row = full
    for line in a:
        hit = row & where.get(line, 0)
        row = (row + hit | row - hit) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return [0, *np.cumsum(1 - bits.astype(np.int64)).tolist()]


def shared_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``; memory stays linear in both."""
    found, work = [], [(0, a, b)]
    while work:
        first, a, b = work.pop()
        while a and b and a[0] == b[0]:
            found.append(first)
            first, a, b = first + 1, a[1:], b[1:]
        while a and b and a[-1] == b[-1]:
            found.append(first + len(a) - 1)
            a, b = a[:-1], b[:-1]
        if not a or not b:
            continue
        if len(a) == 1:
            found += [first] if a[0] in b else []
            continue
        half = len(a) // 2
        left, right = _common(a[:half], b), _common(a[half:][::-1], b[::-1])[::-1]
        cut = max(range(len(b) + 1), key=lambda k: left[k] + right[k])
        work += [(first, a[:half], b[:cut]), (first + half, a[half:], b[cut:])]
    return sorted(found)


def template_lines(lines: list[Line], others: Iterable[list[Line]], least: int = 1, most: int = 2) -> set[int]:
    """Places of the lines that the ``most`` nearest pages with otherwise different text share, or all such pages.

    With fewer than ``least`` such pages there is no template.  Pages that share more than half of their joint
    text are copies of each other.  Lines in marked articles are only compared with each other.
    """
    main = any(x.main for x in lines)
    own, size = [hash(x.text) for x in lines], sum(len(x.text) for x in lines)
    template, seen = set(own), 0
    for other in others:
        if seen == most or not template:
            break
        shared = shared_lines(own, [hash(x.text) for x in other if x.main == main])
        common = sum(len(lines[n].text) for n in shared)
        if other and 2 * common <= size + sum(len(x.text) for x in other) - common:
            template &= {own[n] for n in shared}
            seen += 1
    return {n for n, line in enumerate(own) if line in template} if seen >= least else set()


def main_text(lines: list[Line], others: Iterable[list[Line]] = ()) -> str:
    """The lines of the marked article, or all without one, but for template text by the ``others``, nearest first."""
    if article := [line for line in lines if line.main]:
        lines, template = article, template_lines(article, ([x for x in other if x.main] for other in others), AGREEING, AGREEING)
    else:
        template = template_lines(lines, others)
    return "\n".join(line.text for n, line in enumerate(lines) if n not in template)


def with_neighbours(pages: Iterable, reach: int = REACH) -> Iterator[tuple]:
    """Each page with those up to ``reach`` places before and after it, nearest first."""
    window = deque([None] * (2 * reach + 1), 2 * reach + 1)
    for page in chain(pages, repeat(None, reach)):
        window.append(page)
        if window[reach] is not None:
            around = (window[reach + step * side] for step in range(1, reach + 1) for side in (-1, 1))
            yield window[reach], [x for x in around if x is not None]


def extract_pages(pages: DataFrame, source: str = "html", url: str = "url", id_column: str = "page_id") -> DataFrame:
    """Per page: id, url and ``text``, its blocks joined by line feeds; empty if there are none.

    White space inside a block becomes one space.  Null pages count as empty, null URLs as one host.  The
    nearest pages are the neighbours in URL order that share the longest beginning of the URL; the first and
    last pages of a partition have fewer neighbours, so a large host needs no single task.
    """
    address = F.regexp_replace(F.coalesce(F.lower(url), F.lit("")), r"^[a-z]+://|[?#].*$|/+$", "")
    slim = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), F.col(source).alias("html"), address.alias("address"))
    ordered = slim.repartitionByRange("address", "id").sortWithinPartitions("address", "id")

    def near(page, other):
        """Characters that two addresses of one host share; 0 for other hosts."""
        if page[2].split("/", 1)[0] != other[2].split("/", 1)[0]:
            return 0
        return len(commonprefix([page[2], other[2]])) + 1

    def blocks(batches):
        def read():
            for batch in batches:
                for start in range(0, len(batch), 100):
                    rows = batch.slice(start, 100)
                    for key, at, text, place in zip(*(rows.column(n).to_pylist() for n in range(4)), strict=True):
                        yield key, at, place, page_lines(text or "")

        for _, group in groupby(enumerate(with_neighbours(read())), lambda item: item[0] // 100):
            done = []
            for _, (page, around) in group:
                others = (x[3] for x in sorted((x for x in around if near(page, x)), key=lambda x: -near(page, x)))
                done.append((page[0], page[1], main_text(page[3], others)))
            ids, urls, texts = zip(*done, strict=True)
            yield pa.record_batch([pa.array(ids, id_arrow), pa.array(urls, pa.string()), pa.array(texts, pa.string())], [id_column, "url", "text"])

    id_arrow = slim.select("id").limit(0).toArrow().schema.field(0).type
    id_type = slim.schema[0].dataType.simpleString()
    return ordered.mapInArrow(blocks, f"`{id_column}` {id_type}, url string, text string")
