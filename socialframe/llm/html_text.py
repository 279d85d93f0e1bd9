"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block element becomes one line. Text lengths
are summed over sliding windows of lines: the sum surges where text begins and
dives where it ends, and all text between a surge and its dive is kept, with the
short lines directly before it. Links weigh nothing, and lines inside menus,
forms, notices and the like are left out, unless nearly all text of the page is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from socialframe.llm.batches import text_slices

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title|select)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACES = frozenset("br img td th wbr".split())
ARTICLES = frozenset(("article", "main"))
# Elements that never hold article text; a header may hold the title where it stands inside an article.
ASIDE = frozenset("nav header footer aside form button menu dialog".split())
# A class, id or role marks such an element if it is made of these words ...
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "replies respond share sharing sidebar social sponsored subscribe toolbar widget".split())
# ... and of these, which say where or what kind of box it is. Other words tell of a subject, as in "social-impact".
BOX_WORDS = frozenset(
    "area articles bar block bottom box buttons consent container content form global header inner item left links list "
    "main media mobile outer page pages panel post posts primary reader right secondary section signup site stories "
    "thread top user wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sharing|"
    r"sidebar|social|sponsored|subscribe|toolbar|widget)(?![a-z])", re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# A line that opens like this outside a marked article is the small print below the page.
SMALL_PRINT = re.compile(r"(?:©|\(c\)|copyright\b|all rights reserved)", re.IGNORECASE)

WINDOW = 3
SURGE = 80


def _names_aside(attributes: str) -> bool:
    for name in " ".join(map("".join, NAMES.findall(attributes))).split():
        words = {word.lower() for word in NAME_PARTS.findall(name)}
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | BOX_WORDS:
            return True
    return False


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE and not (tag == "header" and in_article):
        return True
    # The name of a heading is a link target made from its text.
    return bool(attributes) and tag not in ("html", "body", "main") and tag not in HEADINGS and _names_aside(attributes)


class _Asides:
    """The menus, forms, notices and the like that are open at a place of the page."""

    def __init__(self):
        self.open: list[list] = []
        self.count = 0

    def begin(self, tag: str) -> None:
        """Open an aside. Those that are one by their tag have the number 0, as they never wrap a page."""
        self.count += 1
        self.open.append([tag, 1, self.count if tag == "form" or tag not in ASIDE else 0])

    def follow(self, tag: str, ends: bool) -> bool:
        """Take note of a tag; true if it ends an aside."""
        for k, (aside, depth, _) in enumerate(self.open):
            if tag == aside:
                # Paragraphs and list items also end where the next one begins.
                depth = depth - 1 if ends else 0 if tag in ("p", "li") else depth + 1
            elif aside == "p" and tag in BLOCKS:
                depth = 0
            self.open[k][1] = depth
            if not depth:
                del self.open[k:]
                return ends and tag == aside
        return False


def page_lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """``(text, characters outside links, inside an article, heading)`` of every block with text, asides left out.

    Forms and elements named like asides that hold nearly all text wrap the page, and stay.
    """
    lines: list[tuple[str, int, bool, bool, tuple[int, ...]]] = []
    parts: list[str] = []
    linked = in_link = articles = at = 0
    heading, asides, skipped = False, _Asides(), _Asides()

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            within = tuple(number for *_, number in asides.open)
            lines.append((text, max(0, len(text) - linked), articles > 0, heading, within))
        parts.clear()
        linked = 0

    for match in MARKUP.finditer(page):
        if not skipped.open and match.start() > at:
            parts.append(page[at:match.start()])
            linked += in_link and match.start() - at
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        ends = bool(match["end"])
        # Inline asides are cut out of their line.
        if skipped.open and (skipped.follow(tag, ends) or skipped.open):
            continue
        if tag in BLOCKS:
            close()
            heading = not ends and tag in HEADINGS
        elif tag in SPACES:
            parts.append(" ")
        if asides.open and asides.follow(tag, ends):
            continue
        if tag == "a":
            in_link = 0 if ends else 1
        if not ends and tag not in VOID and _is_aside(tag, match["attributes"], articles > 0):
            if tag in BLOCKS:
                asides.begin(tag)
            else:
                parts.append(" ")
                skipped.begin(tag)
        elif tag in ARTICLES:
            articles = max(0, articles + (-1 if ends else 1))
    if not skipped.open:
        parts.append(page[at:])
    close()

    weights: dict[tuple[int, ...], int] = {}
    for _, free, _, _, within in lines:
        weights[within] = weights.get(within, 0) + free
    wrappers = max((within for within in weights if all(within)), key=weights.get, default=())
    weight = weights.get(wrappers, 0)
    kept = set(wrappers if 2 * weight > sum(weights.values()) and 4 * weights.get((), 0) < weight else ())
    return [line[:4] for line in lines if kept.issuperset(line[4])]


def _runs(weights: list[int], lengths: list[int]) -> Iterator[range]:
    """The lines from every surge of the weights to the next dive, with the short lines directly before them."""
    sums = [0, *accumulate(weights)]
    windows = [sums[min(k + WINDOW, len(weights))] - sums[k] for k in range(len(weights))]
    k = dive = 0
    while k < len(weights):
        if windows[k] <= SURGE:
            k += 1
            continue
        first = k
        # A title, a byline and a date are too short to surge.
        while first > dive and lengths[first - 1]:
            first -= 1
        while not (weights[first] or lengths[first]):
            first += 1
        while k < len(weights) and windows[k]:
            k += 1
        dive = k
        yield range(first, dive)


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; an empty string where there is none."""
    lines = page_lines(page or "")
    lengths = [0 if SMALL_PRINT.match(text) and not inside else free for text, free, inside, _ in lines]
    marks = [inside for _, _, inside, _ in lines]
    # Marks around little of the text belong to teasers and the like, and do not count.
    if 2 * sum(compress(lengths, marks)) < sum(lengths):
        marks = [False] * len(lines)
    # Inside a marked article even a short line surges; text outside of it has to by its own length.
    articles = [length + SURGE + 1 if inside else 0 for length, inside in zip(lengths, marks)]
    others = [0 if inside else length for length, inside in zip(lengths, marks)]
    # The short lines before a run belong to it only on its side of the mark, but for a title right before an article.
    inner = [length if inside or heading else 0 for length, inside, (*_, heading) in zip(lengths, marks, lines)]
    kept = sorted({k for weights, near in ((articles, inner), (others, others)) for run in _runs(weights, near) for k in run})
    if not kept:
        # A page without any surge is short throughout; all its text outside links is kept.
        texts = [k for k, length in enumerate(lengths) if length]
        kept = range(texts[0], texts[-1] + 1) if texts else []
    return "\n".join(lines[k][0] for k in kept)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of every whole page in ``text_col``, in place of the markup.

    Character references are decoded and white space inside a block becomes one
    space. A null page gives an empty text. A column already named ``text_col``
    is replaced.
    """
    others = [n for n in pages.columns if n not in (html_col, text_col)]
    names = [f"c{k}" for k in range(len(others))]
    packed = pages.select(*(F.col(f"`{n}`").alias(a) for n, a in zip(others, names)), F.col(html_col).alias("html"))
    schema = ", ".join([*(f"{a} {packed.schema[a].dataType.simpleString()}" for a in names), "text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, len(names)):
                texts = [main_text(page.as_py()) for page in part.column(len(names))]
                yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], [*names, "text"])

    return packed.mapInArrow(run, schema).select(
        *(F.col(a).alias(n) for n, a in zip(others, names)), F.col("text").alias(text_col))
