"""Tests for main text extraction, using synthetic pages with known article text."""

import random
from html import escape

import pyarrow as pa
import pytest

from flightmill.llm.html_blocks import parse_page
from flightmill.llm.html_extraction import extract_main_text, main_text
from flightmill.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_padded_df, generate_prose, add_conflicting_columns

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

HTML_TEMPLATES = {
    "semantic.example": (
        "<html><head><title>{noise}</title><script>if (a<b) x='</p>'</script></head><body>"
        "<header><h1>{noise}</h1></header><nav><ul><li><a href=/>Home<li>{noise}</ul></nav>"
        "<main><article id=post-{number}>{article}<aside>{noise}</aside></article>"
        "<section id=comments><p>{noise}<p>{noise}</section></main><footer>{noise}"
    ),
    "classes.example": (
        '<body class="has-sidebar"><div class="cookieBanner">{noise}</div><div class="wrap">'
        '<div class="entry-content c{number}">{article}<div class="ad ad-3">{noise}</div>'
        '<form><input value="a>b">{noise}</form></div><div id="sidebar">{noise}</div></div>'
    ),
    "tables.example": (
        "<TABLE><TR><TD class=l><a href=a>{noise}</a><TD class=m>{article}"
        "<TR><TD>fine print</TABLE>"
    ),
}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x1F600; &amp;amp; R&D", "a&b <p> é😀 &amp; R&D"),
        (
            "<p> one\n\ttwo <b>th</b>ree<br>four</p><p></p><h2>five</h2>",
            "one two three four five",
        ),
        ("1 < 2 <!-- <p>no</p> --> and 3 > 2<style>p{}</style>", "1 < 2 and 3 > 2"),
        ("<article><p><b>open<p class=ad>no<p>shut</b></article>after", "open shut"),
        (
            "<article><header><h1>Title</h1>by someone</header>Text</article>",
            "Title Text",
        ),
        (
            "<article><h1>T</h1><div><div>Deep inside.</div></div></article>",
            "T Deep inside.",
        ),
        ("<p hidden>a<p style='display: none'>b<p>c<svg/>d<button>e</button>", "cd"),
        ("</div></p>stray<script>never closed", "stray"),
        ("<div>" * 30_000 + "deep", "deep"),
        ("text" + "<a " * 100_000, "text"),
        ("<nav>only a menu</nav>", ""),
        (
            "<div><h1>Title</h1><div class=x><p>A longer body.</div></div>.",
            "Title A longer body.",
        ),
        (
            "<div class=col-8><p>The article.</div><div class=col-4><p>Tip</div>",
            "The article.",
        ),
        (
            "<div><a>Home</a></div><div><p>First.<p>Second.</div><div>1999</div>",
            "First. Second.",
        ),
        (
            "<div><div>The long paragraph.</div><div>End</div></div>",
            "The long paragraph. End",
        ),
        ("<form>Search<main>Article</main>Send</form>", "Article"),
    ],
    ids=range(16),
)
def test_extracts_main_text_from_single_page(html, text):
    assert main_text(parse_page(html)) == (text, False)


@pytest.mark.parametrize("broadcast_limit", [-1, 10**6])
def test_extracts_articles_from_all_templates(spark, configure, broadcast_limit):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng, pages, expected = random.Random(1), [], []
    for page_id, (host, template) in enumerate(list(HTML_TEMPLATES.items()) * 10):
        blocks = [
            f"{generate_prose(rng, 30)} <&>" for _ in range(rng.choice([1, 3, 3_000]))
        ]
        article = "".join(f"<p>{escape(block)}</p>" for block in blocks)
        html = template.format(
            number=100 + page_id, article=article, noise=generate_prose(rng, 80)
        )
        pages.append((page_id, f"https://{host}/{page_id}", html))
        expected.append((*pages[-1][:2], " ".join(blocks), True))
    result = extract_main_text(
        add_conflicting_columns(create_padded_df(spark, pages, PAGE_SCHEMA))
    )
    assert_same_rows(result, expected)


def test_host_consensus_overrides_per_page_heuristic(spark):
    def make_page(article, teaser):
        return f'<div class="box-1">{article}</div><div class="more">{teaser}</div>'

    typical = make_page("A long article.", "Teaser")
    misleading = make_page("Short.", "A long teaser.")
    cases = [
        *[(1, "http://site.example/a", typical, "A long article.", True)] * 3,
        (2, "https://user@SITE.example:8080?b", misleading, "Short.", True),
        (
            3,
            "http://site.example/c",
            "<section>Other layout.</section>",
            "Other layout.",
            False,
        ),
        (4, "http://site.example/d", None, "", False),
        (5, "http://other.example/", misleading, "A long teaser.", False),
        (None, None, misleading, "A long teaser.", False),
        (6, "not a url", "", "", False),
    ]
    result = extract_main_text(
        create_padded_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert_same_rows(result, [(*case[:2], *case[3:]) for case in cases])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_padded_df(spark, [], PAGE_SCHEMA)).isEmpty()
