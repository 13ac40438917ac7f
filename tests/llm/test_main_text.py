"""Tests for main text extraction, using synthetic HTML pages with known article text."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screentally.llm.jobs import run_page_texts
from screentally.llm.main_text import extract_main_text, with_main_text
from tests.support import assert_rows, create_df, get_physical_plan

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower road, the mill and two barns stood in it."
SECOND_PARAGRAPH = "Nobody was hurt, the council said, though the school will stay closed until next week."
COMMENT_TEXT = "I was there, and honestly, it was worse, much worse, than anything they say here, trust me."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Another story, with a long title, {n}</a>' for n in range(9)
)
COMMENT_THREAD = f"<div><b>Reader</b><p>{COMMENT_TEXT}</p></div>" * 12


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>{COMMENT_TEXT}",
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><p>All rights kept.</p></div>",
        f'<div class="post">{BODY}</div><div id="readerComments">{COMMENT_THREAD}</div>',
        f'<article>{BODY}<section class="comments">{COMMENT_THREAD}</section></article>',
        f"<main><article>{BODY}</article><div>{COMMENT_THREAD[:len(COMMENT_THREAD) // 2]}</div></main>",
        f'<div class="cookie-bar"><p>{COMMENT_TEXT}</div><div class="with-sidebar"><div>{BODY}</div>'
        f'<div class="sidebar"><p>{COMMENT_TEXT * 9}</p></div></div>',
        f"<div>{BODY}</div><div>{COMMENT_THREAD[:len(COMMENT_THREAD) // 3]}</div>",
        f"<div>{BODY}</div><div>{f'<article><p>{COMMENT_TEXT}</article>' * 3}</div>",
        f'<form><div class="post has-sidebar tag-social">{BODY.replace("h1", "h2")}</div></form>',
        f"<h2>Flood</h2><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><h3>More</h3><ul>{LINKS}</ul><p>Since 1999.",
        f'<div class="a">Welcome</div><div class="b">Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</div><div class="c">Bye',
        f'<main>{BODY}<div class="comments"><h1>Comments</h1>{COMMENT_THREAD}</div></main>',
        f"<header><h1>Site</h1><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</header><div>{BODY.replace('h1', 'h2')}</div>",
        f"<div><div><p>Flood</div><div><p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</div></div><div><ul>{LINKS}</ul></div>",
        f"<form><table><tr><td><ul>{LINKS}</ul><td>{BODY}</table></form>",
        f'<article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}<div class="ad">{COMMENT_TEXT}</div></div>'
        f"<aside>{COMMENT_TEXT}</aside><p>{SECOND_PARAGRAPH}<ul>{LINKS}</ul><form><p>{COMMENT_TEXT}<input></form></article>",
        f"<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</p></section><section><p>{SECOND_PARAGRAPH}</section></div>",
        f"<div><div>Flood</div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div><ul>{LINKS}</ul></div>",
        f"<div>Flood<br><br>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</div><div>Buy now</div>",
        f'<title>Site</title><style>p{{}}</style><script>a="</p><p>{COMMENT_TEXT}"</script><!-- <p>x -->'
        f'{BODY}<p hidden>{COMMENT_TEXT}<div style="display: none">{COMMENT_TEXT}</div><svg><text>x</svg><a href="',
    ],
)
def test_extracts_article_across_page_layouts(page):
    assert extract_main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b &lt;p&gt;\n\t&#233;&#x4E2D;&nbsp; &amp;amp; &zz;",
            "a&b <p> é中 &amp; &zz;",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>, and more<p>next",
            "unbroken link, and more next",
        ),
        (
            "<article><p><b>bold<br><p>pl</b>ain<ul><li>a<li>b</ul></article>",
            "bold plain a b",
        ),
        (
            "<article><table><tr><td>1<td>2<tr><td>3</table><pre> x\n y</pre></article>",
            "1 2 3 x y",
        ),
        ("just text <![odd[ x ]]> 1 < 2", "just text 1 < 2"),
        (
            f"<nav>{LINKS}</nav><div class=ad>{COMMENT_TEXT}</div><article></article><footer>{COMMENT_TEXT}",
            "",
        ),
        (f"<ul>{LINKS}</ul>", ""),
    ],
)
def test_text_is_decoded_and_joined(page, text):
    assert extract_main_text(page) == text


MARKUP = "< </ > <p> </p> <div> </div> </a> <li> <h1> <svg> </svg> <article> <nav> <b> </b> <td>"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*MARKUP.split(), "<a href>", "<!--", "<![", "&#", "x,", " word"]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_deeply_nested_long_and_duplicate_pages(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (1, None),
        (None, ""),
        (2, "<div>" * 20_000 + FIRST_PARAGRAPH),
        (3, long_page),
        (4, BODY),
        (4, BODY),
    ]
    pages_df = create_df(
        spark, "page_id int, html string, text int", [(*row, 0) for row in rows]
    )
    expected_texts = [
        "",
        "",
        FIRST_PARAGRAPH,
        " ".join([FIRST_PARAGRAPH] * 20_000),
        *[f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"] * 2,
    ]
    assert_rows(
        with_main_text(pages_df),
        [(*row, text) for row, text in zip(rows, expected_texts)],
    )
    assert "Exchange" not in get_physical_plan(with_main_text(pages_df))
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, sources):
    expected = []
    for page in pq.read_table(f"{sources['large']}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(run_page_texts(spark, sources["large"]), expected)
