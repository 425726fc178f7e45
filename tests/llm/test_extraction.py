"""Tests for main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import jobs
from starmart.llm.extraction import composite_density, main_text
from tests.llm.support import index_by_id, generate_text, read_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
THIRD = generate_text(3, 70)
ARTICLE_HTML = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"{FIRST}\nYes.\n{SECOND}"
LINKS_HTML = "".join(
    f'<li><a href="/{number}">Section {number}</a></li>' for number in range(12)
)
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(seed, 90)}</p></div>" for seed in range(10, 16)
)
ATTRIBUTED_COMMENTS_HTML = "".join(
    f"<li><img><p><b>Kim</b> said<p>{generate_text(seed, 90)}</li>"
    for seed in range(20, 26)
)
HTML_FRAGMENTS = "<p> </p> <a> </a> <div> </div> <li> <td> <nav> <article> <ul> <style> <![ <!- & < x".split()
HTML_FRAGMENTS += ["<h1>x</h1>", "<h2>Comments</h2>", "<div role=main>", "<b>", FIRST]

PAGES = {
    "unnamed boxes": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><h1>Title</h1><div>{ARTICLE_HTML}</div></div>"
        f"<div>Copyright by nobody. <a href=/>Imprint</a></div><div>{generate_text(9, 12)}</div>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "longer comments": (
        f'<div class="post">{ARTICLE_HTML}</div><div id="readerComments">{COMMENTS_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "longer unnamed comments": (
        f"<article><h1>Title</h1><p>Yes.</p></article><div>{COMMENTS_HTML}</div>",
        "Title\nYes.",
    ),
    "a box in the main role": (
        f'<div role="main"><p>Yes.</p></div><div>{COMMENTS_HTML}</div>',
        "Yes.",
    ),
    "announced comments": (
        f"<div><h1>Title</h1>{ARTICLE_HTML}<h3>6 Kommentare:</h3>{COMMENTS_HTML}</div>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "a section about comments": (
        f"<div><h1>Title</h1>{ARTICLE_HTML}<h2>Comments</h2><p>{THIRD}</p></div>",
        f"Title\n{ARTICLE_TEXT}\nComments\n{THIRD}",
    ),
    "signed posts": (
        f"<div><div><h1>Title</h1>{ARTICLE_HTML}</div></div><div><h3>Your say</h3><ol>{ATTRIBUTED_COMMENTS_HTML}</ol></div>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "steps that look like posts": (
        f"<div><h1>Title</h1>{ARTICLE_HTML}<ol><li><b>One</b><p>{THIRD}<li><b>Two</b><p>{FIRST}</ol>",
        f"Title\n{ARTICLE_TEXT}\nOne\n{THIRD}\nTwo\n{FIRST}",
    ),
    "furniture inside": (
        f'<article><header><h1>Title</h1></header><div class="ad-slot">Buy</div>{ARTICLE_HTML}'
        f"<form><p>Sign up</p></form><ul>{LINKS_HTML}</ul><p hidden>No</p><footer>Tags</footer>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "uneven sections": (
        f"<nav>{LINKS_HTML}</nav><div><section>{ARTICLE_HTML}</section><section><h2>End</h2></section></div>",
        f"{ARTICLE_TEXT}\nEnd",
    ),
    "two parts": (
        f"<ul>{LINKS_HTML}</ul><div><div>{ARTICLE_HTML}</div><ul>{LINKS_HTML}</ul><div><p>{THIRD}</p></div></div>",
        f"{ARTICLE_TEXT}\n{THIRD}",
    ),
    "a box for each paragraph": (
        f"<ul>{LINKS_HTML}</ul><div><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div>",
        ARTICLE_TEXT,
    ),
    "layout table": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST}<br><br>{SECOND}</table>",
        f"{FIRST}\n{SECOND}",
    ),
    "wrapped in a form": (
        f'<form><div class="has-sidebar"><main>{ARTICLE_HTML}</main><aside>{THIRD}</aside></div></form>',
        ARTICLE_TEXT,
    ),
    "lists and quotes": (
        f"<header>Site</header><div><h2>Title</h2><ul><li>{FIRST}<li>{SECOND}</ul>"
        "<blockquote>Quite.</blockquote></div>",
        f"Title\n{FIRST}\n{SECOND}\nQuite.",
    ),
    "inline markup": (
        "<title>No</title><script>a='<p>no</p>'</script><p> A&amp;B\n\t<b>bo</b>ld <!-- no -->"
        '<a href="/">li&#110;k</a>&nbsp;&#x1F600;<p>Next',
        "A&B bold link 😀\nNext",
    ),
    "bare text": ("just  text", "just text"),
    "only furniture": (f"<nav>{LINKS_HTML}</nav><footer>{FIRST}</footer>", ""),
    "nothing": ("", ""),
    "very deep": ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    "very long": ("<p>line</p>" * 20_000, "\n".join(["line"] * 20_000)),
    "very many boxes": (
        "<div>" + "<div><p>line</p></div>" * 5000,
        "\n".join(["line"] * 5000),
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_links_and_tags_lower_text_density():
    baseline = composite_density(600, 3, 0, 0, 0.2)
    assert baseline > composite_density(600, 3, 200, 2, 0.2) > 0
    assert composite_density(600, 3, 600, 3, 0.2) == 0
    assert baseline > composite_density(600, 30, 0, 0, 0.2)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    actual = index_by_id(jobs.page_texts(spark, data_dir))
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
