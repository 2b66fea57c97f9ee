"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import in_order, read_table_rows
from tests.support import frame
from vitalstream.llm.html_extraction import extract_main_text, get_main_text
from vitalstream.llm.html_tree import parse
from vitalstream.llm.jobs import page_main_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The harbour, quiet for years, filled with boats again, and the town council took notice of it at last."
SECOND = "Fishers say that the catch, though small, is the best in a decade, and they expect more by the spring."
COMMENT_TEXT = "I read this twice, and frankly, I doubt it, because my uncle, who fishes, says otherwise, every single day."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>"
LINKS_HTML = "".join(
    f'<a href="/{n}">Another story, number {n}, that you may like</a> '
    for n in range(12)
)


def extract_text(page: str) -> str:
    return get_main_text(parse(page))


@pytest.mark.parametrize(
    "page",
    [
        f"<header><p>{COMMENT_TEXT}</p></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<div class='post'>{ARTICLE_HTML}</div><div id=userComments>{f'<p>{COMMENT_TEXT}</p>' * 9}</div>",
        f"<main>{ARTICLE_HTML}<section class='comment-list'><article><p>{COMMENT_TEXT * 5}</p></article></section></main>",
        f"<article><p>{FIRST_PARAGRAPH}</p><div class='ad-slot'>Buy now</div><aside>{COMMENT_TEXT}</aside><p>{SECOND}</p></article>",
        f"<article>{ARTICLE_HTML}<ul><li>{LINKS_HTML}</ul><form><p>Sign up, today</p><input></form><p hidden>Loading</p></article>",
        f"<div class='cookie-notice'>{COMMENT_TEXT * 4}</div><div class='page has-sidebar'><div>{ARTICLE_HTML}</div></div>",
        f"<form><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
        f"<div><div class=part><div><p>{FIRST_PARAGRAPH}</p></div></div><div class=part><div><p>{SECOND}</p></div></div></div>",
        f"<DIV>{FIRST_PARAGRAPH}<BR><BR>{SECOND}</DIV>",
        f"<title>Title</title><script>a = '</p><p>x'</script><style>p{{}}</style><!-- <p>{COMMENT_TEXT}</p> -->{ARTICLE_HTML}",
        f"<article><p><b>{FIRST_PARAGRAPH}<br><p title='a > b'>{SECOND}</span></article><footer>{COMMENT_TEXT}",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND}"


def test_preserves_all_article_content():
    page = (
        f"<article><header><h1>Boats</h1></header><section>{ARTICLE_HTML}</section><section><h2 id=related-work>Work</h2>"
        "<p>Yes.</p><ul><li>one<li>two</ul><blockquote>Said so</blockquote><p><a href=/x>A link</a></p>"
        "</section></article>"
    )
    assert extract_text(page).split("\n") == [
        "Boats",
        FIRST_PARAGRAPH,
        SECOND,
        "Work",
        "Yes.",
        "one",
        "two",
        "Said so",
        "A link",
    ]


@pytest.mark.parametrize(("tag", "n_comments"), [("div", 6), ("article", 60)])
def test_prefers_short_titled_article_over_longer_unmarked_comments(tag, n_comments):
    comments = f"<div class=x2><p>{COMMENT_TEXT}</p></div>" * n_comments
    page = f"<div class=page-with-sidebar><{tag} class=x0><h1>Boats</h1>{ARTICLE_HTML}</{tag}><div class=x1>{comments}"
    assert extract_text(page) == f"Boats\n{FIRST_PARAGRAPH}\n{SECOND}"


def test_ranks_containers_by_comma_count_and_link_density():
    text_without_commas = FIRST_PARAGRAPH.replace(",", " ")
    assert (
        extract_text(
            f"<div class=a><p>{text_without_commas}</p></div><div class=b><p>{FIRST_PARAGRAPH}</p></div>"
        )
        == FIRST_PARAGRAPH
    )
    assert (
        extract_text(
            f"<div class=a><p><a href=/>{SECOND * 2}</a></p></div><div class=b><p>{FIRST_PARAGRAPH}</p></div>"
        )
        == FIRST_PARAGRAPH
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> caf&eacute;\n\t&amp;lt; <b>bo</b>ld &#x1F600; 1 < 2 &lt;p&gt;</p>"
    assert extract_text(page) == "café &lt; bold 😀 1 < 2 <p>"


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "<a href='", "<!--", "</p>", "<", "&#1", "<li><i>"]
)
def test_pathological_markup_does_not_hang_or_overflow_stack(piece):
    assert (
        extract_text(
            f"<article><h1>Title</h1></article><footer>{piece * 50_000}&#{'9' * 5000};"
        )
        == "Title"
    )


def test_handles_edge_case_pages(spark):
    long_text = "\n".join([FIRST_PARAGRAPH] * 5000)
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<nav>Menu</nav>"),
        (3, "u", "😀"),
        (3, "u", "😀"),
    ]
    pages = frame(
        spark, PAGES_SCHEMA, [*rows, (4, "u", "<p>" + long_text.replace("\n", "<p>"))]
    ).withColumn("text", F.lit(1))
    expected_texts = ["", "", "", "😀", "😀"]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ] + [(4, "u", long_text, len(long_text))]
    assert in_order(extract_main_text(pages)) == in_order(expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_pages_match_article_element_text(spark, sample_tables):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("</?b>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_table_rows(sample_tables, "pages", "page_id", "html")
    }
    assert (
        dict(page_main_text(spark, sample_tables).select("page_id", "text").collect())
        == expected
    )
