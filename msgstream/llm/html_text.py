"""Main text of web pages: page structure, and comparison with the page of the nearest URL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from msgstream.llm.common import whole, written
from msgstream.llm.running import in_order, with_running

#: Elements whose text is no part of the page's.
LEFT_OUT = frozenset("head script style noscript template button select textarea iframe svg".split())
#: Elements that are no main text themselves, but may be wrapped around it.
BESIDE = frozenset("nav header footer aside form menu dialog".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others start a new line.
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big canvas cite code data del dfn em embed font i img input ins kbd label map mark meter nobr object output "
    "picture progress q rb rp rt rtc ruby s samp slot small source span strike strong sub sup time track tt u var video wbr".split()
)
#: Elements that say where the main text is.
MAIN = frozenset(["article", "main"])
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: For elements whose end tag may be omitted: the open elements that their start ends, and those it does not reach out of.
IMPLIED_ENDS = {
    "li": (["li"], ["ul", "ol", "menu", "table", "article", "main"]),
    "dt": (["dt", "dd"], ["dl", "table", "article", "main"]),
    "dd": (["dt", "dd"], ["dl", "table", "article", "main"]),
    "option": (["option"], ["select", "datalist"]),
    "optgroup": (["option", "optgroup"], ["select"]),
    "td": (["td", "th"], ["tr", "table"]),
    "th": (["td", "th"], ["tr", "table"]),
    "tr": (["tr", "td", "th"], ["table"]),
} | {x: (["thead", "tbody", "tfoot", "tr", "td", "th"], ["table"]) for x in ("thead", "tbody", "tfoot")}
#: Classes, ids and roles of menus, adverts, notices, sidebars and reader comments.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement ad-banner ad-container ad-slot banner sponsor sponsored promo cookie cookies cookie-banner cookie-consent "
    "cookie-notice consent notice popup modal newsletter newsletter-signup subscribe nav navbar navigation main-nav site-nav main-menu menu "
    "breadcrumb breadcrumbs sidebar widget widget-area footer site-footer page-footer header site-header page-header share share-buttons "
    "social social-links social-share related related-posts related-articles comment comments comment-list comments-area comments-section respond "
    "disqus disqus_thread".split()
)
#: Elements that a class, id or role does not make boilerplate.
TITLES = frozenset("html body h1 h2 h3 h4 h5 h6".split())


class PageLines(HTMLParser):
    """Splits a page into lines of text, each with the number of its article, in page order, without what its structure leaves out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in open each tag is
        self.rows: list[tuple[list[tuple[str, int]], int]] = []
        self.parts: list[tuple[str, int]] = []
        self.out = False
        self.main = self.mains = 0  # the outermost article or main element that is open, counted from 1, and how many there were
        self.beside: list[tuple[int, int, bool]] = []  # boilerplate elements: the one around it, how many are around, and whether it is a plain form
        self.inner = -1  # the innermost of them that is open
        self.article: tuple[int, int] | None = None  # the least enclosed article or main element: how many are around, and the innermost

    def end_line(self) -> None:
        if self.parts:
            self.rows.append((self.parts, self.main))
            self.parts = []

    def lines(self, forms: bool = True) -> list[tuple[str, int]]:
        """The lines so far, without text in boilerplate, but for what is around the article. ``forms`` says if plain forms count."""
        around = set()
        at = self.article[1] if self.article else -1
        while at >= 0:
            around.add(at)
            at = self.beside[at][0]
        out = {-1: False}
        for at, (outer, _, form) in enumerate(self.beside):
            out[at] = out[outer] or (at not in around and (forms or not form))
        texts = ((" ".join("".join([x for x, inner in parts if not out[inner]]).split()), main) for parts, main in self.rows)
        return [x for x in texts if x[0]]

    def last(self, *tags: str) -> int:
        """The place of the innermost open element with one of the tags, or -1."""
        return max(self.places[tag][-1] if self.places[tag] else -1 for tag in tags)

    def close_from(self, at: int) -> None:
        """End an open element and all that is open inside it."""
        _, self.out, self.main, self.inner = self.open[at]
        for tag, *_ in self.open[at:]:
            self.places[tag].pop()
        del self.open[at:]

    def close_implied(self, tag: str) -> None:
        """End the elements that the start of another one ends."""
        ends, within = IMPLIED_ENDS.get(tag, ([], []))
        found = [at for at in map(self.last, ends) if at > self.last(*within)]
        if found:
            self.close_from(min(found))
        if tag in ENDS_PARAGRAPH and self.last("p") > self.last("table", "td", "th", "caption", "button", "object", "template"):
            self.close_from(self.last("p"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        self.close_implied(tag)
        if tag in VOID:
            return
        self.places[tag].append(len(self.open))
        self.open.append((tag, self.out, self.main, self.inner))
        names = {x for name, value in attrs if value and name in ("class", "id", "role") for x in value.lower().split()}
        named = tag not in TITLES and not names.isdisjoint(BOILERPLATE)
        if named or tag in BESIDE:
            self.beside.append((self.inner, self.beside[self.inner][1] + 1 if self.inner >= 0 else 1, tag == "form" and not named))
            self.inner = len(self.beside) - 1
        self.out = self.out or tag in LEFT_OUT
        if tag in MAIN and not self.out:
            depth = self.beside[self.inner][1] if self.inner >= 0 else 0
            if self.article is None or depth < self.article[0]:
                self.article = (depth, self.inner)
        if tag in MAIN and not self.main:
            self.main = self.mains = self.mains + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        at = self.last(tag)
        if at >= 0 and (tag not in INLINE or at > self.last(*MAIN)):
            self.close_from(at)

    def handle_data(self, data: str) -> None:
        if not self.out:
            self.parts.append((data, self.inner))


def all_lines(html: str | None) -> list[tuple[str, int]]:
    """The lines of a page that its structure does not rule out, each with the number of its article or main element, or 0."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines() or parser.lines(forms=False)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """``all_lines``, but of a page with an article or main element only what is in it."""
    lines = all_lines(html)
    return [x for x in lines if x[1]] or lines


def _rows(a: list[Hashable], b: list[Hashable]) -> Iterator[int]:
    """For every beginning of ``b``, a number with a 0 where one more line of ``a`` makes the common subsequence longer."""
    where: defaultdict[Hashable, int] = defaultdict(int)
    for at, line in enumerate(a):
        where[line] |= 1 << at
    every = (1 << len(a)) - 1
    row = every
    yield row
    for line in b:
        matches = row & where.get(line, 0)
        row = (row + matches | row - matches) & every
        yield row


def _lengths(a: list[Hashable], b: list[Hashable]) -> np.ndarray:
    """The length of the longest common subsequence of ``b`` and every beginning of ``a``."""
    size = len(a)
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(size // 8 + 1, "little"), np.uint8), bitorder="little")[:size]
    return np.concatenate([[0], np.cumsum(bits == 0)])


def common_lines(a: list[Hashable], b: list[Hashable], most_bits: int = 2**28) -> set[int]:
    """Places in ``a`` of a longest common subsequence of two lists of lines, or of their hashes.

    All places of ``a`` are compared at once, as the bits of one number. Pages
    too long to keep these numbers for every line are divided where the two
    halves of ``b`` share most with the parts of ``a``.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    shared, a, b = set(range(start)), a[start:], b[start:]
    if len(a) * len(b) > most_bits and len(b) > 1:
        half = len(b) // 2
        before = _lengths(a, b[:half])
        after = _lengths(a[::-1], b[half:][::-1])[::-1]
        cut = int(np.argmax(before + after))
        found = common_lines(a[:cut], b[:half], most_bits) | {cut + x for x in common_lines(a[cut:], b[half:], most_bits)}
        return shared | {start + x for x in found}
    rows = list(_rows(a, b))
    i, j = len(a), len(b)
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
        elif not rows[j - 1] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            shared.add(start + i)
    return shared


def _marked(html: str | None) -> str:
    """A page's lines in one string, each behind the number of its article, or 0, and a tab."""
    return "\n".join([f"{main}\t{line}" for line, main in all_lines(html)])


def _text(marked: str, shared: Iterable[int] | None) -> str:
    """The text of a page, given the places of the lines that it shares with its neighbour.

    Without article, these are all lines but the shared ones. Otherwise they are
    the lines of the articles that have one of their own, or of all articles if none has.
    """
    lines = [x.split("\t") for x in marked.split("\n")] if marked else []
    template = set() if shared is None else set(shared)
    own = [x for at, x in enumerate(lines) if at not in template]
    articles = {main for main, _ in lines} - {"0"}
    if articles:
        articles = articles.intersection([main for main, _ in own]) or articles
        own = [x for x in lines if x[0] in articles]
    return " ".join([line for _, line in own])


def shared_lines(pages: DataFrame) -> DataFrame:
    """The places of the lines that each page shares with its neighbour, as ``(page, shared)``.

    ``pages`` needs ``page``, a struct that tells pages apart, ``host``, ``path``
    and ``lines``, hashes of the page's lines. Pages without host have no row,
    and neither has a host's only page. Only hashes are sorted and compared.
    """

    @F.pandas_udf("array<int>")
    def shared(own: pd.Series, neighbour: pd.Series) -> pd.Series:
        return pd.Series([sorted(common_lines(x.tolist(), y.tolist())) for x, y in zip(own, neighbour)], dtype=object)

    ordered = in_order(pages.filter("host <> ''").dropDuplicates(["page"]), "host", "path", "page")
    places = written(with_running(ordered, "host", sums={"place": F.lit(1)}).select("host", "place", "page", "lines"), "page-places")
    near = places.select("host", F.col("place").alias("near"), F.col("lines").alias("near_lines"))
    pairs = places.withColumn("near", F.when(F.col("place") == 1, 2).otherwise(F.col("place") - 1)).join(near, ["host", "near"])
    return pairs.select("page", shared("lines", "near_lines").alias("shared"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, as ``(page_id, url, text)``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored
    and a null page has the empty text. Menus, headers, footers, sidebars,
    notices, adverts, forms, comments, scripts and styles are left out by
    element or by class. Of articles and main elements, the one with the fewest
    of these around it, or the first of several, is kept whatever it is in; so
    a form or a sidebar around the whole page does no harm, and teasers and
    comments that are articles themselves are left out.

    Every page is then compared with the page before it of the same host in the
    order of paths, or the first one with the second. The lines of their longest
    common subsequence are the template that the site repeats, and are deleted.
    What the page marks as its article puts this right: an article with a line
    of its own is kept whole, as neighbours may quote the same passage, and text
    around it is left out. An article that the neighbour repeats whole belongs
    to the template, unless the page has no other.

    Equal paths follow in the order of ``page_id``, then of a hash of the page;
    equal rows count as one page. A page without another one of its host, or
    without URL, shares no lines. How pages are partitioned makes no difference.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "[?#].*$", "")
    host = F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/]*)", 1))
    path = F.regexp_replace(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/]*", "")

    @F.pandas_udf("string")
    def marked(html: pd.Series) -> pd.Series:
        return html.map(_marked)

    @F.pandas_udf("string")
    def text(lines: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([_text(x, y) for x, y in zip(lines, shared)], dtype=object)

    page = F.struct("page_id", F.xxhash64("html", "url").alias("hash")).alias("page")
    read = pages.select("page_id", "url", page, marked(whole("html")).alias("marked"))
    hashes = F.transform(F.split("marked", "\n"), lambda x: F.xxhash64(F.split_part(x, F.lit("\t"), F.lit(2))))
    shared = shared_lines(read.select("page", host.alias("host"), path.alias("path"), hashes.alias("lines")))
    return read.join(shared, "page", "left").select("page_id", "url", text("marked", "shared").alias("text"))
