"""Main text of made-up pages whose tags and names look like menus and notices, but are not."""

from __future__ import annotations

import pytest

from socialframe.llm.html_text import extract_text, main_text

STORY = "A sentence of some length that tells a story about things. " * 3
LINE = STORY.strip()
PAGES = {
    "headings named after their text": (
        f'<article><p>{STORY}</p><h2 id="social-impact">Social impact</h2><p>{STORY}</p><h2 id="comments">Comments</h2>'
        f"<p>{STORY}</p></article>", [LINE, "Social impact", LINE, "Comments", LINE]),
    "a section about related work": (
        f'<article><p>{STORY}</p><section id="related-work"><h3>Related work</h3><p>{STORY}</p></section></article>',
        [LINE, "Related work", LINE]),
    "a page inside one form": (
        f"<form><nav>Menu of things</nav><div><h1>Title</h1><p>{STORY}</p><p>{STORY}</p></div></form>", ["Title", LINE, LINE]),
    "a page named after its sidebar": (
        f'<div class="l-sidebar-right page"><div class="sidebar">Side text</div><p>{STORY}</p><p>{STORY}</p></div>', [LINE, LINE]),
    "short lines before an article": (
        f"<div>Call us: 555-1234</div><div>You are here</div><article><h1>Title</h1><p>{STORY}</p></article>", ["Title", LINE]),
    "more comments than text": (
        f'<article><p>{STORY}</p></article><div id="comments" class="comments-area">{f"<p>{STORY}</p>" * 3}</div>', [LINE]),
    "an advert within a line": (f'<p>{STORY}start <span class="ad">Buy!</span> end</p><p>{STORY}</p>', [f"{LINE} start end", LINE]),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, lines = PAGES[name]
    assert main_text(page).split("\n") == lines


def test_an_existing_text_column_is_replaced(spark):
    pages = spark.createDataFrame([(1, f"<p>{STORY}</p>", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, LINE), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0
