"""Main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. For each, what speaks for content and for
boilerplate is weighed: the elements around it, their names, links and length.
The balance ties a block to one of two terminals. Blocks that follow each other
or share a parent are tied as well, the more strongly the closer they stand in
the document tree. The cheapest cut that separates the terminals labels all
blocks at once, so a short paragraph between long ones stays, and a lone
sentence among links goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose text is never shown as text of the page.
UNREAD = frozenset("head script style noscript template svg math iframe object canvas select textarea button".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not end a block of text.
INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                    "s samp small span strike strong sub sup time tt u var wbr").split())
#: A new one of these ends an open one, up to the next list or table.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table body".split())

#: Elements, roles and words in a class or id that frame a page.
MAIN = frozenset("article main".split())
FRAME = frozenset("nav footer aside menu dialog".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu".split())
FRAME_WORDS = frozenset((
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner teaser "
    "cookie cookies consent gdpr notice alert popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead sidebar aside widget footer "
    "comment comments respond reply replies disqus share sharing social related recommended "
    "newsletter subscribe subscription signup login search copyright disclaimer").split())

#: Weights of the evidence, in hundredths; above zero for content.
PRIOR, FRAMED, IN_MAIN, HEADING, LINKED, A_WORD, MOST_WORDS = 50, -1500, 400, 100, -500, 10, 300
#: Tie of two blocks with the same parent; it falls with the steps between them.
TIE = 150


class _Blocks(HTMLParser):
    """Text blocks of a page with their evidence, and the ties between them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.evidence: list[int] = []
        self.ties: list[tuple[int, int, int]] = []
        # Open elements: name, number, inside main content, inside a frame, inside a form, unread.
        self.open: list[tuple[str, int, bool, bool, bool, bool]] = [("", 0, False, False, False, False)]
        self.elements, self.low, self.depth = 0, 1, 1
        self.latest: dict[int, int] = {}
        self.in_link, self.linked = False, 0
        self.held: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "a":
                self.in_link = any(name == "href" for name, _ in attrs)
            if tag == "br":
                self.held.append(" ")
            if not attrs or tag in VOID:
                return
        else:
            self.end_block()
            self._close_siblings(tag)
            if tag in VOID:
                return
        _, _, main, framed, form, unread = self.open[-1]
        named = dict(attrs)
        words = set(re.findall(r"[a-z]+", re.sub(
            r"(?<=[a-z])(?=[A-Z])", " ", f"{named.get('class') or ''} {named.get('id') or ''}").lower()))
        if tag in MAIN or named.get("role") in MAIN:
            main, form = True, False
        if tag not in ("html", "body"):
            framed = (framed or tag in FRAME or named.get("role") in FRAME_ROLES or not words.isdisjoint(FRAME_WORDS)
                      or "hidden" in named or not main and (tag == "header" or "header" in words))
        self.elements += 1
        if tag in INLINE and framed != self.open[-1][3]:
            self.end_block()
        self.open.append((tag, self.elements, main, framed, form or tag == "form", unread or tag in UNREAD))

    def _close_siblings(self, tag: str) -> None:
        ended = SIBLINGS.get(tag, set()) | {"p"}
        for place in range(len(self.open) - 1, 0, -1):
            name = self.open[place][0]
            if name in ended:
                self._close(place)
            elif name in SCOPES or name not in INLINE and name not in SIBLINGS:
                break

    def _close(self, place: int) -> None:
        del self.open[place:]
        self.low = min(self.low, place)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.end_block()
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                if self.open[place][3] != self.open[place - 1][3]:
                    self.end_block()
                self._close(place)
                break
            if tag in INLINE and self.open[place][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][5]:
            self.held.append(data)
            if self.in_link:
                self.linked += len(data)

    def end_block(self) -> None:
        """Close the block of text that is being read, if it has any."""
        raw, linked = "".join(self.held), self.linked
        self.held, self.linked = [], 0
        words = raw.split()
        if not words:
            return
        name, parent, main, framed, form, _ = self.open[-1]
        here, depth = len(self.texts), len(self.open)
        self.texts.append(" ".join(words))
        self.evidence.append(
            PRIOR + FRAMED * (framed or form) + IN_MAIN * main + HEADING * (name in ("h1", "h2", "h3"))
            + LINKED * linked // len(raw) + min(MOST_WORDS, A_WORD * len(words)))
        low = min(self.low, depth)
        if here:
            self.ties.append((here - 1, here, TIE // (1 + self.depth - low + depth - low)))
        # The parent of a paragraph is the element around it.
        around = self.open[-2][1] if len(self.open) > 1 else parent
        if self.latest.get(around, here - 1) < here - 1:
            self.ties.append((self.latest[around], here, TIE // 3))
        self.latest[around] = here
        self.low = self.depth = depth


def content_side(evidence: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """The blocks on the content side of a minimum cut (ties between labels go to content).

    Evidence above zero is the capacity from the content terminal, below zero to
    the other one. Flow runs along shortest paths, a whole layer of them at once.
    """
    if min(evidence, default=0) >= 0 or max(evidence) < 0:
        return [e >= 0 for e in evidence]
    left = list(evidence)
    ends, room, edges = [], [], [[] for _ in evidence]
    for a, b, tie in ties:  # an edge and its way back have neighbouring numbers
        edges[a].append(len(ends))
        edges[b].append(len(ends) + 1)
        ends += b, a
        room += tie, tie
    while True:
        # Steps to the nearest block that can still pass flow to the boilerplate terminal.
        steps = [0 if e < 0 else -1 for e in left]
        queue = [i for i, e in enumerate(left) if e < 0]
        for i in queue:
            for edge in edges[i]:
                if room[edge ^ 1] > 0 and steps[ends[edge]] < 0:
                    steps[ends[edge]] = steps[i] + 1
                    queue.append(ends[edge])
        sources = [i for i, e in enumerate(left) if e > 0 and steps[i] > 0]
        if not sources:
            return [s < 0 for s in steps]
        tried = [0] * len(left)
        for source in sources:
            path, at = [], source
            while left[source] > 0:
                if left[at] < 0 and path:
                    flow = min(left[source], -left[at], min(room[edge] for edge in path))
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    left[source] -= flow
                    left[at] += flow
                    path, at = [], source
                elif tried[at] < len(edges[at]):
                    edge = edges[at][tried[at]]
                    if room[edge] > 0 and steps[ends[edge]] == steps[at] - 1:
                        path.append(edge)
                        at = ends[edge]
                    else:
                        tried[at] += 1
                elif path:
                    at = ends[path.pop() ^ 1]
                    tried[at] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The content blocks of one page, a line each."""
    page, html = _Blocks(), html or ""
    last = html.rfind("<")
    if re.match(r"<[/!a-zA-Z][^>]*\Z", html[last:]):  # a page that was cut off inside a tag
        html = html[:last]
    page.feed(html)
    page.close()
    page.end_block()
    kept = content_side(page.evidence, page.ties)
    return "\n".join(text for text, keep in zip(page.texts, kept) if keep)


def extract_main_text(pages: DataFrame, html: str = "html", key: str = "page_id", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row per page: ``key``, the ``keep`` columns, ``text`` and ``n_chars``.

    White space inside a block becomes one space, character references are
    decoded, and blocks stand in page order, one a line. A NULL or empty page,
    or one without content, has an empty text. Pages are read whole, repeated
    rows one by one, and other columns not at all.
    """
    rows = pages.select(key, *keep, F.coalesce(F.col(html), F.lit("")).alias("_html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("_html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*batch.schema.names[:-1], "text", "n_chars"])

    fields = rows.schema.fields[:-1] + [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return rows.mapInArrow(extract, T.StructType(fields))
