"""Main text of web pages by line-block distribution.

Markup is stripped and the page written one block element per line. The length
of each line counts towards a sliding window of lines; the main text runs from
where the window sums surge to where they dive. Menus, footers and other elements
that never hold a text are left out. Weaker marks only change weights: lines in an
article weigh more, lines in an element whose class names furniture (adverts,
comments, sidebars and the like) weigh less.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.tables import read_corpus

WINDOW_LINES = 3
SURGE_SHARE = 0.25  # of the page's highest window sum
ARTICLE_WEIGHT = 2.0
FURNITURE_WEIGHT = 0.01  # for each element around a line that is furniture by its class

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_MARKS = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr br".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav footer aside button menu dialog head".split())
_CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th",
                   "option": "option"}
# Words of class, id and role values that mark furniture.
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar side footer masthead toolbar comment comments respond disqus replies "
    "cookie cookies consent notice notices gdpr popup modal overlay newsletter subscribe signup login search share "
    "sharing social related recommended widget pagination pager contentinfo complementary alert".split())
_SITE_HEADER_WORDS = frozenset("header site-header page-header topbar".split())


class Line(NamedTuple):
    """A block of a page: its text, the elements around it that may be furniture, and its article (0 for none)."""

    text: str
    doubts: tuple[int, ...]
    article: int


def _is_furniture(name: str, rest: str, in_article: bool) -> bool:
    """Whether an element never holds the main text; a header inside an article belongs to the article."""
    return name in _FURNITURE or (name == "header" and not in_article) or bool(_HIDDEN.search(rest))


def _may_be_furniture(name: str, rest: str, in_article: bool) -> bool:
    """Whether an element looks like furniture, though it may also wrap the main text."""
    if name == "form":
        return True
    if name in ("body", "html", "article", "main") or not rest:
        return False
    values = " ".join(a or b or c for a, b, c in _MARKS.findall(rest)).lower()
    words = set(re.split(r"[^a-z]+", values))
    return bool(words & _FURNITURE_WORDS) or (not in_article and bool(set(values.split()) & _SITE_HEADER_WORDS))


def page_lines(page: str) -> list[Line]:
    """The blocks of a page outside its furniture; one without such text is an empty line."""
    lines: list[Line] = []
    # Element, whether in furniture, elements that may be furniture, article.
    open_: list[tuple[str, bool, tuple[int, ...], int]] = [("", False, (), 0)]
    parts: list[str] = []
    at = 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        lines.append(Line(text, *open_[-1][2:]))
        parts.clear()

    def close(depth: int) -> None:
        del open_[depth:]

    for token in _TOKENS.finditer(page):
        if not open_[-1][1]:
            parts.append(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in _INLINE:
            end_line()
        if token["close"]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                close(depth)
            continue
        if name in _EMPTY or token["rest"].endswith("/"):
            continue
        ended = _CLOSED_BY_NEXT.get(name, "").split()
        if ended:
            depth = next((i for i in range(len(open_) - 1, 0, -1)
                          if open_[i][0] not in _INLINE), 0)
            if depth and open_[depth][0] in ended:
                close(depth)
        _, furniture, doubts, article = open_[-1]
        furniture = furniture or _is_furniture(name, token["rest"], article > 0)
        if not furniture and _may_be_furniture(name, token["rest"], article > 0):
            doubts = (*doubts, at)
        open_.append((name, furniture, doubts, article or at * (name in ("article", "main"))))
    if not open_[-1][1]:
        parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None, window: int = WINDOW_LINES, surge: float = SURGE_SHARE) -> str:
    """The main text of a page, one line per block; empty if it has none.

    The highest window sum shows where the text is. Lines in elements that may be
    furniture and do not hold that place are left out, however long. The others form stretches, parted by gaps of two windows without
    text and by the bounds of articles. The text runs from the first to the last
    stretch that surges to at least ``surge`` of the highest sum or shares its article.
    """
    lines = page_lines(page or "")
    weights = np.array([len(line.text) * FURNITURE_WEIGHT ** len(line.doubts) for line in lines])
    if not weights.any():
        return ""
    articles = np.array([line.article for line in lines])
    raised = np.where(articles > 0, ARTICLE_WEIGHT, 1.0) * weights
    first = max(0, int(np.convolve(raised, np.ones(window)).argmax()) - window + 1)
    top = first + int(raised[first:first + window].argmax())
    around = lines[top].doubts
    weights[[line.doubts != around[:len(line.doubts)] for line in lines]] = 0
    text_at = np.flatnonzero(weights)
    parted = (np.diff(text_at) > 2 * window) | (np.diff(articles[text_at]) != 0)
    stretches = np.split(text_at, np.flatnonzero(parted) + 1)
    sums = [np.convolve(weights[s[0]:s[-1] + 1], np.ones(window)).max() for s in stretches]
    bar = surge * weights[first:first + window].sum()
    high = [s for s, most in zip(stretches, sums) if most >= bar or articles[s[0]] == articles[top] > 0]
    return "\n".join(lines[i].text for i in text_at if high[0][0] <= i <= high[-1][-1])


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html), whole pages read.

    Pages that are null, empty or have no main text give an empty text.
    Repeated rows stay and other columns are dropped.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the pages in ``folder``."""
    return main_texts(read_corpus(spark, folder, "pages", "page_id", "url", "html"))
