"""Tests that the full article text is extracted without boilerplate across a range of page layouts."""

import html
import re

import pytest

from starwright.llm import queries
from starwright.llm.html_extraction import extract_main_text, extract_article_text
from starwright.operators.sizing import local_table
from tests.llm.support import read_rows
from tests.support import rows_of

FIRST_PARAGRAPH = "The river rose, slowly at first, and by evening it had covered the lower fields, the road and the bridge."
SECOND_PARAGRAPH = "Nobody was hurt, the council said, although several barns, a mill and a school will have to be rebuilt."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = (
    "<ul>"
    + "<li><a href='/'>A long, long, long title of some other story that is not this one</a>"
    * 9
    + "</ul>"
)
USER_COMMENTS = (
    "<p>I, for one, think, and have always thought, that this, too, is a scandal, a real one.</p>"
    * 9
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>{USER_COMMENTS}</footer>",
        f"<div>{LINKS}</div><div>{BODY}</div><div>All rights reserved</div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<td>Weather</table>",
        f"<main><div class=post>{BODY}</div><section id=readerComments><article>{USER_COMMENTS}</article></section></main>",
        f"<div><div class=part><p>{FIRST_PARAGRAPH}<p>Yes.</div><div class=ad>Buy</div><div class=part><p>{SECOND_PARAGRAPH}</div></div>",
        f"<body class=has-sidebar><div class=cookie-notice>{USER_COMMENTS}</div><div>{BODY}</div><aside>{USER_COMMENTS}</aside>",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><form><p>Join</form><p>Yes.<ul><li>{SECOND_PARAGRAPH}</ul>{LINKS}</article>",
        f"<form><main>{BODY}<div hidden>{USER_COMMENTS}</div><script>x = '</p>'</script><!-- no --></main></form>",
        f"<title>Flood</title><div>{FIRST_PARAGRAPH}<br><br>Yes.<br>\n<br/>{SECOND_PARAGRAPH}<span class=share>Share</span></div>",
        "<div>" * 5000 + BODY,
    ],
    ids=range(10),
)
def test_extracts_article_across_layouts(page):
    assert (
        extract_article_text(page) == f"{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"
    )


MISLEADING_PAGES = {
    "topics": f"<nav>{LINKS}</nav><article class='post category-social tag-cookies comments-open'>{BODY}</article>",
    "has": f"<div class='page hasSidebar'><div class=content>{BODY}</div><div class=sidebar>{USER_COMMENTS}</div></div>",
    "with": f"<div id=content-with-sidebar><div>{BODY}</div><div class=sidebar-with-links>{USER_COMMENTS}</div></div>",
    "frame": f"<div class=content-sidebar-wrap><article>{BODY}</article><aside>{USER_COMMENTS}</aside></div>",
    "teasers": f"<div>{BODY}</div><div class=sidebar-wrap><article>{USER_COMMENTS}</article></div>",
    "page form": f"<form><div>{LINKS}</div><article>{BODY}</article></form>",
    "comment list": f"<div>{BODY}</div><ol class=commentlist><li>{USER_COMMENTS}</ol>",
    "comments after": f"<article>{BODY}</article><section><h2>Kommentare</h2>{USER_COMMENTS}</section>",
    "comments within": f"<article>{BODY}<div><h3>Reader comments (9)</h3>{USER_COMMENTS}</div></article>",
    "outside main": f"<main>{BODY}</main><div>{USER_COMMENTS}</div>",
    "empty main": f"<main></main><div>{BODY}</div>",
    "dialog": f"<div role=dialog>{USER_COMMENTS}</div><div>{BODY}</div>",
}


@pytest.mark.parametrize("name", MISLEADING_PAGES)
def test_ignores_misleading_attributes_and_long_boilerplate(name):
    assert (
        extract_article_text(MISLEADING_PAGES[name])
        == f"{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"
    )


def test_preserves_article_section_titled_comments():
    page = f"<article><p>{FIRST_PARAGRAPH}</p><section><h2>Comments</h2><p>{SECOND_PARAGRAPH}</p></section></article>"
    assert (
        extract_article_text(page)
        == f"{FIRST_PARAGRAPH}\n\nComments\n\n{SECOND_PARAGRAPH}"
    )


def test_decodes_character_references_of_any_length():
    assert (
        extract_article_text(f"<p>&#{'9' * 5000}; &#{'0' * 5000}233; &#{'0' * 5000};")
        == "\ufffd é \ufffd"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b\n\t&#233;&nbsp;<b>c</b>d &lt;p&gt;<br>e <a href=x>f</a>",
            "a&b é cd <p> e f",
        ),
        (
            "<article><header><h1>Title</h1><p>By us</p></header><p>Text</p></article>",
            "Title\n\nText",
        ),
        (
            "<article><p><b>one<br><p>two</i></p></div><![odd]><h2>three</h3>four",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        (f"<nav>{LINKS}</nav><footer>Bye</footer>", ""),
        (LINKS, ""),
        ("plain text", "plain text"),
    ],
    ids=range(6),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article_text(page) == text


def test_extracts_exact_article_text_from_realistic_pages(spark, data_dir):
    def get_expected_text(page):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    corpus_dir = f"{data_dir}/sf0.1"
    pages = sorted(read_rows(corpus_dir, "pages", "page_id", "url", "html"))
    expected = [
        (page_id, url, get_expected_text(page), len(get_expected_text(page)))
        for page_id, url, page in pages
    ]
    assert rows_of(queries.page_texts(spark, corpus_dir)) == expected


def test_extract_main_text_handles_edge_case_rows(spark):
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (1, "", "old"),
        (2, "<p>word " * 50_000, "old"),
    ]
    pages = local_table(spark, rows, "page_id long, html string, text string")
    assert rows_of(extract_main_text(pages)) == [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, "\n\n".join(["word"] * 50_000)),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
