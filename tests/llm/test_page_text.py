"""What counts as main text on pages made up here."""

from __future__ import annotations

import pytest

from shipflow.llm import html_text


def main_text(page):
    return [text for _, text in html_text.main_blocks(html_text.page_blocks(page))[1]]


@pytest.mark.parametrize(
    "name", ["comment-list", "user-comments", "site-footer", "ad-container", "newsletter-signup", "sidebar-left", "main-nav", "cookie_notice", "comment"]
)
def test_parts_beside_the_text_are_left_out(name):
    assert main_text(f'<body><p>Story</p><div class="{name}"><p>Beside</p></div><p>End</p></body>') == ["Story", "End"]
    assert main_text(f"<body><div><p>Story</p></div><section id={name}>Beside</section></body>") == ["Story"]


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "article-header", "category-social", "lead", "badge", "download"])
def test_names_that_tell_of_something_else_keep_the_text(name):
    assert main_text(f'<body class="has-sidebar"><div class="{name}"><h1>Title</h1><p>Story</p></div></body>') == ["Title", "Story"]
    assert main_text(f'<article class="{name}"><p>Story</p></article>') == ["Story"]


def test_a_comment_may_be_an_article_element():
    assert main_text('<article><p>Story</p></article><article class="comment"><p>First!</p></article>') == ["Story"]


def test_quotes_count_only_around_a_value():
    assert main_text("<p title=it's>One don't stop</p>") == ["One don't stop"]
    assert main_text("<p title=it's>One</p>") == ["One"]
    assert main_text("<p title = 'a > b' data-x=\"c > 'd\">One</p><p a='>Two</p>") == ["One", "Two"]
    assert main_text("<p " + "a= " * 20_000 + ">Long</p>") == ["Long"]


def test_headings_that_all_pages_share_stay(spark):
    """The notice, which no name tells, goes as part of the template; only aligning the pages can show that."""
    page = "<article><h2>Summary</h2><p>Story {0}</p><p>Read in the app</p><p>More on {0}</p></article>"
    rows = [(n, "http://news.example/a", page.format(n)) for n in range(8)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {n: f"Summary\nStory {n}\nMore on {n}" for n in range(8)}
