"""Main text of web pages by the distribution of text over lines.

The markup is stripped so that each block element gives one line.  Containers that say
what they are (menus, footers, forms, adverts, comments and so on) give no lines, unless a form, or
one that is only named so, holds most of the page's text.  The text lengths are then
summed over a sliding window of lines: the main text begins where the sum surges and ends where
it dives for good, and every line between the two is kept, however short.  Text of links
outside an ``article`` or ``main`` element does not count towards the sums; text inside one counts more.
Short lines next to the main text belong to it if they share its article or container, as do headings before it.

Defined results for odd input: null, empty or text-free pages give an empty text; tags
that are never closed end with their parent, and a tag without its bracket takes the rest of the page, as in a browser;
repeated rows each get their own row.  The time for a page grows with its length alone.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
DENSE = 80
ARTICLE_WEIGHT = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|$)"
    # A quote opens a value only right after the equals sign.
    r"|<[!?][^>]*+(?:>|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|$)", re.S | re.I)
_BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
              "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table "
              "tbody td tfoot th thead tr ul".split())
_NESTED = _BLOCKS - set("dd dt h1 h2 h3 h4 h5 h6 hr li p tbody td tfoot th thead tr".split()) | {"a", "button", "select"}
_SKIPPED = {"nav", "footer", "aside", "menu", "dialog", "head", "button", "select"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_KINDS = (r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|copyright|disqus|footer|login|masthead|menu"
          r"|nav(?:bar|igation)?|newsletter|notices?|popup|promo[a-z]*|related|replies|share|sharing|sidebar|social|sponsor[a-z]*"
          r"|subscribe|widget)")
# Names that say what the container is, such as "site-footer" or "comment-list", not what it has, such as "with-sidebar".
_ASIDE = re.compile(
    rf"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary)[-_])?{_KINDS}"
    rf"(?:[-_](?:{_KINDS}|area|bar|block|box|container|inner|items?|links?|list|posts?|section|slot|text|wrap|wrapper|[0-9]+))*", re.I)
_PAGE_HEADER = re.compile(r"(?:(?:site|global|top)[-_])?header", re.I)


class Line(NamedTuple):
    """A line of a page: its text, the length of that outside links, and where it stands."""

    text: str
    size: int
    article: int  # container of the outermost article or main element around it, 0 if there is none
    heading: bool
    container: int


def _is_aside(tag: str, attributes: str, inside: bool) -> bool:
    """Whether a container says that it does not hold the main text."""
    if tag == "form":
        return True
    if tag in ("html", "body", "main", "article", "a"):
        return False
    names = [name for value in _NAMED.findall(attributes) for name in value.strip("\"'").split()]
    return any(_ASIDE.fullmatch(n) or (not inside and _PAGE_HEADER.fullmatch(n)) for n in names)


def _weight(line: Line) -> int:
    return (ARTICLE_WEIGHT - 1) * line.size + len(line.text) if line.article else line.size


class Page:
    """The lines of a page and the containers they stand in; container 0 is the page itself."""

    def __init__(self, page: str):
        self.lines: list[Line] = []
        self.parents = [0]
        self.asides = [0]  # the nearest container, from each one upwards, that is named as an aside
        self._read(page)
        self.last_inside = list(range(len(self.parents)))  # highest number of a container within each one
        for container in range(len(self.parents) - 1, 0, -1):
            parent = self.parents[container]
            self.last_inside[parent] = max(self.last_inside[parent], self.last_inside[container])

    def _read(self, page: str) -> None:
        open_tags: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]  # tag, skipped, outermost article, container
        opened: Counter[str] = Counter()
        parts: list[str] = []
        linked = 0
        heading = False

        def flush() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                self.lines.append(Line(text, max(len(text) - linked, 0), open_tags[-1][2], heading, open_tags[-1][3]))
            parts.clear()
            linked = 0

        at = 0
        for m in _TOKEN.finditer(page):
            if m.start() > at and not open_tags[-1][1]:
                parts.append(page[at:m.start()])
                linked += (m.start() - at) * any(t[0] == "a" for t in open_tags[-3:])
            at = m.end()
            tag = (m[3] or "").lower()
            if tag in _BLOCKS:
                flush()
                heading = tag in _HEADINGS and not m[2]
            elif tag == "br":
                parts.append(" ")
            if tag in _NESTED and not m[2]:
                _, skipped, article, container = open_tags[-1]
                skipped = skipped or tag in _SKIPPED or (tag == "header" and not article)
                if not m[4].endswith("/"):
                    if tag in _BLOCKS and tag not in ("html", "body") and not skipped:
                        self.parents.append(container)
                        self.asides.append(len(self.asides) if _is_aside(tag, m[4], article > 0) else self.asides[container])
                        container = len(self.parents) - 1
                        if tag in ("article", "main"):
                            article = article or container
                    open_tags.append((tag, skipped, 0 if skipped else article, container))
                    opened[tag] += 1
            elif tag in _NESTED and opened[tag]:
                closed = ""
                while closed != tag:
                    closed = open_tags.pop()[0]
                    opened[closed] -= 1
        if at < len(page) and not open_tags[-1][1]:
            parts.append(page[at:])
        flush()

    def own_lines(self) -> list[Line]:
        """The lines outside asides.  An aside with a dense text, longer than the rest of the page, is none."""
        text, weight = [0] * len(self.parents), [0] * len(self.parents)
        for line in self.lines:
            text[line.container] += line.size
            weight[line.container] += _weight(line)
        for container in range(len(self.parents) - 1, 0, -1):  # parents have smaller numbers
            text[self.parents[container]] += text[container]
            weight[self.parents[container]] += weight[container]
        dropped = [False] * len(self.parents)
        for container in range(1, len(self.parents)):
            aside = self.asides[container] == container and text[container] <= max(weight[0] - weight[container], DENSE)
            dropped[container] = aside or dropped[self.parents[container]]
        return [line for line in self.lines if not dropped[line.container]]

    def together(self, line: Line, border: Line) -> bool:
        """Whether ``line`` stands in the article of ``border``, in its container or in the one around that, short of the whole page."""
        if border.article:
            return line.article == border.article
        shared = self.parents[border.container] or border.container
        return line.size > 0 and (shared <= line.container <= self.last_inside[shared] if shared else line.container == 0)


def _dense(sizes: list[int], level: float) -> list[int]:
    """The lines that fill a dense window by themselves or with their neighbours."""
    sums = [sum(sizes[i:i + WINDOW]) for i in range(len(sizes))]
    dense = [i for i, n in enumerate(sizes) if n and max(sums[max(i - WINDOW + 1, 0):i + 1]) >= level]
    return [i for i in dense if sizes[i] >= level / WINDOW] or dense


def main_text(page: str | None) -> str:
    """The kept lines, joined by line breaks."""
    whole = Page(page or "")
    lines = whole.own_lines()
    inside = [_weight(line) if line.article else 0 for line in lines]
    outside = [0 if line.article else line.size for line in lines]
    peak = max((sum(sizes[i:i + WINDOW]) for sizes in (inside, outside) for i in range(len(sizes))), default=0)
    level = min(DENSE * (ARTICLE_WEIGHT if any(inside) else 1), peak / 2)
    # Where articles hold most of the text, only a long text outside counts too.
    dense = _dense(inside, level) + _dense(outside, DENSE * ARTICLE_WEIGHT if sum(inside) >= sum(outside) else level)
    if not dense:
        return ""
    first, last = min(dense), max(dense)
    while first and ((lines[first - 1].heading and lines[first - 1].size) or whole.together(lines[first - 1], lines[first])):
        first -= 1
    while last + 1 < len(lines) and whole.together(lines[last + 1], lines[last]):
        last += 1
    return "\n".join(line.text for line in lines[first:last + 1])


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and its number of code points ``n_chars``."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("text"))

    def extract(frames):
        for frame in frames:
            yield frame.assign(text=pd.Series([main_text(p) for p in frame["text"]], index=frame.index, dtype=object))

    return rows.mapInPandas(extract, rows.schema).withColumn("n_chars", F.length("text").cast("long"))
