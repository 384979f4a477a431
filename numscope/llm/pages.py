"""Main text of web pages by tag-path ratios.

Each block of text belongs to a path of tags from the root.  Article
paragraphs share a path with much text and punctuation per block; menus and
footers have paths with little of both.  The ratios of neighbouring paths are
smoothed and fused into one score, in which paths through an ``article`` or
``main`` element count more if such elements hold most of the page's prose, and
less if they are only teasers beside it.  Paths that reach a share of the
page's best score mark the content, and the element they stand in is taken
whole.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parts of a tag never give characters back (*+), so a tag that is never closed
# costs one look at it.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^<>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^<>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|<[/!?]?[a-z][^<]*+"  # a tag that is cut off
    r"|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
SIDE_TAGS = frozenset("nav footer aside form button select option dialog menu".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice "
    "notification alert popup modal newsletter subscribe signup comment comments reply replies respond disqus "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer toolbar pagination pager "
    "related recommended share sharing social widget login search complementary contentinfo".split())
HEADER_NAMES = frozenset(["header", "masthead"])  # side parts of a page, but not of an article
LAYOUT_NAMES = frozenset("has with without no open closed enabled disabled layout".split())
NAME_PARTS = re.compile(r"[-_]+")
CONTENT_TAGS = frozenset(["article", "main"])
ENDS_ALSO = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
THRESHOLD = 0.1  # share of the best path's score that marks content
ARTICLE = 10.0  # most that an article or main element raises or lowers a score by


@dataclass
class Page:
    """Blocks of text in page order, each with the number of its element.
    Element 0 is the root.  Of every element: its parent, the number of its tag
    path, and the outermost article or main element around it (0: none)."""

    blocks: list[tuple[int, str]] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    paths: list[int] = field(default_factory=lambda: [0])
    articles: list[int] = field(default_factory=lambda: [0])


def text_blocks(text: str) -> Page:
    """The page's text without side parts such as menus and adverts."""
    page, numbers = Page(), {}
    stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, in a side part
    open_: Counter[str] = Counter()
    parts: list[str] = []

    def close_block() -> None:
        if parts and not stack[-1][2]:
            block = " ".join(html.unescape("".join(parts)).split())
            if block:
                page.blocks.append((stack[-1][1], block))
        parts.clear()

    for m in TOKEN.finditer(text):
        if m["text"]:
            parts.append(m["text"])
            continue
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in VOID:
            continue
        if m["end"]:
            if open_[tag] or tag not in INLINE:
                close_block()
            while open_[tag]:
                closed = stack.pop()[0]
                open_[closed] -= 1
                if closed == tag:
                    break
            continue
        side = _is_side(tag, m["attributes"], any(open_[t] for t in CONTENT_TAGS))
        if tag in INLINE and not side:
            continue
        close_block()
        if stack[-1][0] in ENDS_ALSO.get(tag, ENDS_ALSO["p"] if tag not in INLINE else ()):
            open_[stack.pop()[0]] -= 1
        _, parent, in_side = stack[-1]
        element = len(page.parents)
        page.parents.append(parent)
        page.paths.append(numbers.setdefault((page.paths[parent], tag), len(numbers) + 1))
        page.articles.append(page.articles[parent] or (element if tag in CONTENT_TAGS else 0))
        stack.append((tag, element, side or in_side))
        open_[tag] += 1
    close_block()
    return page


def _is_side(tag: str, attributes: str, in_content: bool) -> bool:
    """Whether an element is a side part by its tag or by a word in a class
    name, id or role, such as ``site-footer``.  Names with a word of layout,
    such as ``has-sidebar``, and all names on the page's frame and on articles
    tell of something else than what the element is."""
    if tag in SIDE_TAGS or (tag == "header" and not in_content):
        return True
    if not attributes or tag in CONTENT_TAGS or tag in ("html", "body"):
        return False
    names = " ".join([v.strip("\"'") for v in NAMES.findall(attributes)]).lower().split()
    words = [NAME_PARTS.split(name) for name in names]
    return (any(not SIDE_NAMES.isdisjoint(w) and LAYOUT_NAMES.isdisjoint(w) for w in words)
            or not (in_content or HEADER_NAMES.isdisjoint(names)))


def path_scores(page: Page) -> dict[int, float]:
    """Fused score of every tag path: the geometric mean of its text length
    and punctuation per block, each smoothed over neighbouring paths, times
    the weight of article and main elements for paths through one."""
    length: dict[int, int] = defaultdict(int)
    marks: dict[int, int] = defaultdict(int)
    count: dict[int, int] = defaultdict(int)
    for element, text in page.blocks:
        path = page.paths[element]
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        count[path] += 1
    paths = list(count)  # in page order

    def smooth(ratio: list[float]) -> list[float]:
        padded = [ratio[0], *ratio, ratio[-1]]
        return [(a + 4 * b + c) / 6 for a, b, c in zip(padded, padded[1:], padded[2:])]

    by_length = smooth([length[p] / count[p] for p in paths])
    by_marks = smooth([(marks[p] + 0.5) / count[p] for p in paths])
    marked = {page.paths[e] for e, _ in page.blocks if page.articles[e]}
    inside = sum([marks[p] for p in marked])
    weight = article_weight(inside, sum(marks.values()) - inside, len({page.articles[e] for e, _ in page.blocks} - {0}))
    return {p: math.sqrt(a * b) * (weight if p in marked else 1) for p, a, b in zip(paths, by_length, by_marks)}


def article_weight(inside: int, outside: int, elements: int) -> float:
    """Weight of article and main elements, by the punctuation inside and
    outside of them.  A single element is never taken for a teaser."""
    share = (inside + 1) / (inside + outside + 1)
    weight = ARTICLE ** max(-1.0, min(1.0, 4 * share - 2))
    return weight if elements > 1 else max(1.0, weight)


def main_text(text: str | None) -> str:
    """The page's main text: its content blocks in order, joined by a space.

    Null, empty and text-free pages give an empty string."""
    page = text_blocks(text or "")
    if not page.blocks:
        return ""
    scores = path_scores(page)
    least = THRESHOLD * max(scores.values())
    # The element around a content path is taken whole, with its headings and
    # lists: the outermost article or main element, or else the parent.
    taken = {page.articles[e] or page.parents[e] for e, _ in page.blocks if scores[page.paths[e]] >= least}
    inside = [0 in taken]
    for element, parent in enumerate(page.parents[1:], 1):
        inside.append(element in taken or inside[parent])
    return " ".join([block for e, block in page.blocks if inside[e]])


@F.pandas_udf(T.StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    """Main text of each whole page; an empty string if there is none."""
    return pd.Series([main_text(p) for p in pages], dtype=object)
