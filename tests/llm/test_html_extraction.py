"""Tests for main-text extraction on synthetic and sample HTML pages."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratingflow.llm.html_extraction import extract_main_text, main_text
from ratingflow.llm.queries import page_texts, read_corpus_table
from tests.llm.texts import LONG_TEXT, generate_prose
from tests.support import collect_sorted_rows

PARAGRAPHS = [generate_prose(60, seed) for seed in range(4)]
ARTICLE_HTML = (
    "<h1>The title</h1>"
    + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
    + "<ul><li>One<li>Two</ul><p>End"
)
EXPECTED_TEXT = "\n".join(["The title", *PARAGRAPHS, "One", "Two", "End"])
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}, and more.</a></li>" for n in range(60))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div class='c{n}'><p>{generate_prose(90, 50 + n)}</p></div>" for n in range(9)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments">{COMMENTS_HTML}</section></main><aside><p>{generate_prose(400, 9)}</aside><footer>Legal.</footer>""",
    "meaningless names": f"""<div class="xq">{MENU_HTML}</div><div class="zk"><p>{generate_prose(20, 7)}</p></div>
        <div class="mm"><div class="pv">{ARTICLE_HTML}</div>
        <div class="rr"><h3>More</h3><p>{generate_prose(25, 8)}</p>{MENU_HTML}</div></div>
        <div class="tt">All rights reserved.</div>""",
    "table": f"<table><tr><td class=l><div>{MENU_HTML}</div><td class=r><div>{ARTICLE_HTML}</div></table><div>Imprint.</div>",
    "misleading wrappers": f"""<body class="sidebar"><form><div class="ad-margins"><div class="has-comments">{ARTICLE_HTML}
        </div></div></form><form><p>{generate_prose(30, 3)}<button>Send</button></form>""",
    "furniture within": f"""<article><div class="shareBar">Share it, now.</div>{ARTICLE_HTML}
        <div class="ad">{generate_prose(30, 4)}</div>
        <p hidden>Unseen.</p><div style="display: none"><p>Unseen too.</div><footer>Tags.</footer></article>""",
    "title apart": "<article><header><h1>The title</h1><p>By someone.</p></header><div>"
    + ARTICLE_HTML.removeprefix("<h1>The title</h1>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<p>a&amp;b &lt;p&gt; &#x41;&#066;&eacute;&nbsp;&amp;lt;", "a&b <p> ABé &lt;"),
        ("<P> un<b>bro</B>ken \n\t <a href=x>link</a><br>next", "unbroken link\nnext"),
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='>'>z",
            "z",
        ),
        (
            "<nav><a>Home</a></nav><article></article><footer>Long, long, legal text.</footer>",
            "",
        ),
        ("<div>A notice, which is longer.</div><article><p>Hi</p></article>", "Hi"),
        ("<div class=a><p>Tie.</p></div><div class=b><p>Two.</p></div>", "Tie.\nTwo."),
        ("</div></p><p>stray<script>never closed", "stray"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(10),
)
def test_handles_markup_and_character_references(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &#;a1",
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "<a>",
                "<!--",
                "<div",
                "</body>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_input(parts):
    text = main_text("".join(parts))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a ", "</b>", "<p x='", "<!--", "<span>", "<script "]
)
def test_parses_pathological_pages_in_linear_time(unit):
    start = time.process_time()
    main_text(unit * 30_000)
    assert time.process_time() - start < 5


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        parts = re.split(
            "</?(?:article|h1|p|br)>",
            re.search("(?s)<article>.*</article>", page)[0].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = collect_sorted_rows(read_corpus_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(table):
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<p>{LONG_TEXT}"),
        (2, "u", f"<p>{LONG_TEXT}"),
    ]
    pages = table(
        "page_id bigint, url string, html string, text int, carried int",
        *((*row, 0, 0) for row in rows),
    )
    assert collect_sorted_rows(extract_main_text(pages)) == [
        (None, None, ""),
        (1, "u", ""),
        *[(2, "u", LONG_TEXT)] * 2,
    ]
    assert extract_main_text(pages.limit(0)).count() == 0
