"""Main text of whole pages: names around the text, labels that the cut changes, odd tables.  The pages are made up."""

import pytest

from tessera.llm.main_text import extract_main_text, main_text, parse_blocks, preference

FIRST = "<p>The harbour opened again on Monday after two weeks of repairs to the outer wall.</p>"
LAST = "<p>Ferries will run every hour until the end of the season, the harbour master said.</p>"
PLAIN = " ".join(b.text for b in parse_blocks(FIRST + LAST))


@pytest.mark.parametrize("name", ["main-menu", "post-comments", "article-sidebar", "story-ad", "mainMenu", "entry_related"])
def test_last_known_word_of_a_name_decides(name):
    around = f"<div class='{name}'><p>Ten things that you should know before you buy a boat this year.</p></div>"
    assert main_text(f"<body>{around}{FIRST}{LAST}</body>") == PLAIN


@pytest.mark.parametrize("name", ["post-content", "post comments-open", "sidebar-article", "entry"])
def test_names_of_the_text_keep_it(name):
    assert main_text(f"<body><div class='{name}'>{FIRST}{LAST}</div></body>") == PLAIN


def test_cut_keeps_a_linked_line_between_paragraphs():
    linked = "<p><a href='/r'>Read the full report</a></p>"
    page = f"<main>{FIRST}{linked}{LAST}</main>"
    assert preference(parse_blocks(page)[1]) < 0
    assert "Read the full report" in main_text(page)


def test_cut_drops_a_stray_word_between_links():
    links = "<li><a href='/a'>Boats for sale</a></li><li><a href='/b'>Tide tables</a></li>"
    page = f"<div>{FIRST}{LAST}</div><div><ul>{links}<li>More</li>{links}</ul></div>"
    assert preference(parse_blocks(page)[4]) > 0
    assert main_text(page) == PLAIN


def test_depth_does_not_matter():
    deep = "<div>" * 3000 + FIRST + LAST + "</div>" * 3000
    assert main_text(deep) == PLAIN


def test_table_with_null_empty_and_repeated_pages(spark):
    page = f"<nav>Home</nav>{FIRST}{LAST}"
    rows = [(1, page, "x"), (1, page, "x"), (2, None, None), (3, "", "y"), (None, "<p></p>", "z")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    got = sorted(map(tuple, extract_main_text(pages).select("page_id", "main_text").collect()), key=str)
    assert got == sorted([(1, PLAIN), (1, PLAIN), (2, ""), (3, ""), (None, "")], key=str)
    assert extract_main_text(pages.limit(0)).isEmpty()
