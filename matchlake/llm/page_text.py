"""Main text of web pages from text-to-tag ratios over parser events.

The standard library's streaming parser turns a page into lines, one for each
block of text, with the number of tags met on the way. A line's ratio is its
characters per tag; article text has long lines with few tags, menus and lists
of links the opposite. The logarithms of the ratios are smoothed with a
Gaussian, so that a short paragraph between long ones stays high, and lines
above a threshold taken from their spread and mean form the content cluster.

The cluster says where the article is; it then takes all of it. If most of its
text lies in an ``article`` or ``main`` element, or in several side by side,
every line of those belongs to the text; otherwise every line of the smallest
container around the whole cluster does. Elements that are never content (menus,
scripts, asides) give no lines at all. Forms and elements whose class or id
names an advert, a notice, a sidebar, reader comments and the like give none
either, unless they turn out to be wrappers: those that hold most of the page's
text are content, and so is an article inside one. Reader comments never are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

SMOOTHING = 1.5  # standard deviation of the Gaussian, in lines

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead "
    "tr ul".split()
)
# Elements that hold a run of blocks, not one paragraph or list.
_CONTAINERS = frozenset("article body center div form main section td".split())
# Elements that never hold article text.
_NEVER = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
# Names in a class, id or role that mark an element as something other than the article, alone or together
# with words for its place or shape, as in "cookie-notice" or "mainNav".
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies footer gdpr login menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "teaser toolbar widget".split()
)
_REPLIES = frozenset(
    "comment commentlist comments commentslist discussion disqus livefyre replies reply respond response responses "
    "talkback".split()
)
_PLACES = frozenset(
    "area articles bar block bottom box btn button buttons container form global group header icons inner item items "
    "left links list main outer panel posts primary reader readers right secondary section site slot stories the thread "
    "top unit user users wrap wrapper".split()
)
_MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())  # their ids name a topic to link to
# A paragraph left open ends where one of these begins outside it.
_SCOPES = frozenset("button caption html object table td th".split())


@dataclass
class _Line:
    text: str
    tags: int
    home: int  # number of the enclosing article or main element, 0 outside any
    element: int  # number of the innermost element, 0 for the page


@dataclass
class _Open:
    tag: str = ""
    left_out: bool = False
    home: int = 0
    number: int = 0
    within: int = 0  # 1 inside a marked element, 2 inside reader comments


class _Lines(HTMLParser):
    """Collects the lines of a page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.parents = [0]  # of every element; 0 is the page itself
        self.containers = [True]
        self._marks = [0]  # 1 for marked elements, 2 for reader comments, -1 where an article starts content again
        self._has_article = False  # outside marked elements
        self._open: list[_Open] = []
        self._blocks: list[tuple[list[tuple[str, int]], int, _Open]] = []  # pieces of text, tags before, place
        self._counts: Counter[str] = Counter()  # open elements by tag, so that no search is in vain
        self._text: list[tuple[str, int]] = []  # each with its element
        self._tags = 0
        self.home_parents = [-1]  # the element around each article or main element; none for text outside

    def _top(self) -> _Open:
        return self._open[-1] if self._open else _Open()

    def _end_line(self) -> None:
        if any(not piece.isspace() for piece, _ in self._text):
            self._blocks.append((self._text, self._tags, self._top()))
            self._tags = 0
        self._text = []

    def _surroundings(self) -> list[bool]:
        """For every element, whether its text is left out for a mark on it or around it.

        Beside an article, a long notice of one block is no wrapper.
        """
        sizes, blocks = [0] * len(self.parents), [0] * len(self.parents)
        for pieces, _, place in self._blocks:
            blocks[place.number] += 1
            for piece, element in pieces:
                sizes[element] += len(piece)
        for element in range(len(sizes) - 1, 0, -1):  # parents come before their children
            sizes[self.parents[element]] += sizes[element]
            blocks[self.parents[element]] += blocks[element]
        out = [False]
        for element in range(1, len(sizes)):
            mark = self._marks[element]
            wraps = mark == 1 and 2 * sizes[element] > sizes[0] and (not self._has_article or blocks[element] > 1)
            out.append(mark >= 0 and (out[self.parents[element]] or (mark > 0 and not wraps)))
        return out

    def _close_to(self, index: int) -> None:
        self._counts.subtract(e.tag for e in self._open[index:])
        del self._open[index:]

    def _close_open(self, tag: str, scopes: frozenset[str]) -> None:
        """Close the innermost ``tag`` if no scope lies further in."""
        for i in range(len(self._open) - 1, -1, -1) if self._counts[tag] else ():
            if self._open[i].tag == tag:
                return self._close_to(i)
            if self._open[i].tag in scopes:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in _BLOCKS:
            self._end_line()
            self._close_open("p", _SCOPES)
            if tag == "li":
                self._close_open("li", frozenset(("ul", "ol", "menu")))
        elif tag in ("br", "td", "th"):
            self._text.append((" ", self._top().number))
        if tag in _VOID:
            return
        top = self._top()
        left_out, home, within, mark = top.left_out, top.home, top.within, _mark(tag, attrs)
        if tag in ("article", "main") and not left_out:
            if within == 1 and not mark and not self._has_article:
                mark, within = -1, 0
            elif not within and not home:
                mark = 0
            self._has_article |= tag == "article" and not top.within and not mark
            if not home:
                home = len(self.home_parents)
                self.home_parents.append(top.number)
        elif tag in ("html", "body"):
            mark = 0
        else:
            left_out = left_out or tag in _NEVER or (tag == "header" and not home)
            mark = mark or int(tag == "form")
        self._open.append(_Open(tag, left_out, home, len(self.parents), max(within, mark)))
        self._marks.append(mark)
        self.parents.append(top.number)
        self.containers.append(tag in _CONTAINERS)
        self._counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag not in ("p", "div", "span", "a", "li"):  # those stay open in HTML
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCKS:
            self._end_line()
        for i in range(len(self._open) - 1, -1, -1) if self._counts[tag] else ():
            if self._open[i].tag == tag:
                return self._close_to(i)
            if self._open[i].tag in ("article", "main", "table") and tag not in _BLOCKS:
                return None  # a stray inline end tag closes nothing further out
        return None

    def handle_data(self, data: str) -> None:
        top = self._top()
        if not top.left_out:
            self._text.append((data, top.number))

    def close(self) -> None:
        super().close()
        self._end_line()
        out, tags = self._surroundings(), 0
        for pieces, before, place in self._blocks:
            tags += before
            text = " ".join("".join(piece for piece, element in pieces if not out[element]).split())
            if text:
                self.lines.append(_Line(text, tags, place.home, place.number))
                tags = 0


def _mark(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """2 for an element named after reader comments, 1 for other marks, 0 for none.

    A name counts as a whole: "related-links" is a mark, "related-work" is not.
    """
    mark = 0
    for attribute, value in attrs:
        if attribute in ("class", "role") or (attribute == "id" and tag not in _PROSE):
            for name in (value or "").split():
                words = {word.lower() for word in _MARK_WORD.findall(name) if not word.isdigit()}
                if words <= _MARKS | _REPLIES | _PLACES:
                    mark = max(mark, 2 if words & _REPLIES else int(bool(words & _MARKS)))
    return mark


def content_cluster(ratios: np.ndarray) -> np.ndarray:
    """Which lines are content: smoothed log ratio at or above the spread of all and half their mean.

    Logarithms keep one very long line from setting the threshold for all others.
    Smoothing also lifts the lines next to a long one, so a line only counts
    if it lies between two with a high ratio of their own, or is one. Pages
    without any are content throughout.
    """
    reach = int(3 * SMOOTHING) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    ratios = np.log1p(ratios)
    padded = np.pad(ratios, reach, mode="edge")
    smooth = np.convolve(padded, kernel / kernel.sum(), mode="valid")
    least = min(max(smooth.std(), smooth.mean() / 2), smooth.max())
    own = np.flatnonzero((smooth >= least) & (ratios >= least))
    if len(own) == 0:
        return np.ones(len(ratios), bool)
    places = np.arange(len(ratios))
    return (smooth >= least) & (places >= own[0]) & (places <= own[-1])


def _around(page: _Lines, content: np.ndarray) -> list[_Line]:
    """Every line of the smallest container with more than one line that holds all lines marked in ``content``."""
    held, marked = [0] * len(page.parents), [0] * len(page.parents)
    for line, chosen in zip(page.lines, content, strict=True):
        held[line.element] += 1
        marked[line.element] += int(chosen)
    for element in range(len(held) - 1, 0, -1):  # parents come before their children
        held[page.parents[element]] += held[element]
        marked[page.parents[element]] += marked[element]
    holds_all = (e for e in range(len(held) - 1, 0, -1) if page.containers[e] and held[e] > 1 and marked[e] == marked[0])
    top = next(holds_all, 0)
    inside = [top == 0]
    for element in range(1, len(held)):
        inside.append(element == top or inside[page.parents[element]])
    return [line for line in page.lines if inside[line.element]]


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; empty for a null page or one without text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = parser.lines
    if not lines:
        return ""
    content = content_cluster(np.array([len(line.text) / max(1, line.tags) for line in lines]))
    weight: Counter[int] = Counter()  # of the cluster's text, by the element around its articles
    homes = set()
    for line, chosen in zip(lines, content, strict=True):
        if chosen:
            weight[parser.home_parents[line.home]] += len(line.text)
            homes.add(line.home)
    around = max(weight, key=lambda element: (weight[element], element >= 0, -element))
    if around >= 0:
        return "\n".join(line.text for line in lines if line.home in homes and parser.home_parents[line.home] == around)
    return "\n".join(line.text for line in _around(parser, content))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without ``html`` and with the page's main ``text``.

    The whole page is read. White space inside a block becomes one space,
    character references are decoded, and blocks are joined by a line feed.
    Null and empty pages, and pages without text, give the empty text. A column
    of ``pages`` named ``text`` is replaced; the others pass through unchanged,
    and repeated rows stay.
    """
    others = [c for c in pages.drop("text").columns if c.lower() != html.lower()]
    pages = pages.select(*(pages[c] for c in others), pages[html].alias("text"))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(h if isinstance(h, str) else None) for h in frame["text"]]
            yield frame.assign(text=pd.Series(texts, index=frame.index, dtype=object))

    return pages.mapInPandas(extract, StructType([*pages.schema.fields[:-1], StructField("text", StringType())]))
