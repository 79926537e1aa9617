"""Test main-text extraction on synthetic pages and on sample pages with their semantic markup removed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.html_tokens import tokenize
from holdfast.llm.main_text import (
    DEFAULT_WEIGHTS,
    ContentModel,
    max_sum_region,
    train_content_model,
)
from holdfast.llm.queries import page_main_texts, read_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df, with_clashing_columns

PAGE_SCHEMA = "page_id long, html string, text string"
ARTICLE_TEXT = " ".join(f"word{i}" for i in range(40))
BOILERPLATE_TEXT = "chatter " * 300
MENU_HTML = "<ul>" + '<li><a href="/">Home page</a></li>' * 5 + "</ul>"

EXAMPLES = {
    "references and white space": (
        "<article><h1>A &amp; B</h1><p> x\n\t y&nbsp;&#x263A; &lt;p&gt;<p>un<b>bro</b>ken<br>line</article>",
        "A & B x y ☺ <p> unbroken line",
    ),
    "furniture around an article": (
        f"<title>T</title><header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div>{BOILERPLATE_TEXT}</div>"
        f"<article><header><h1>Title</h1></header><p>Short.</p></article><aside>{BOILERPLATE_TEXT}</aside>"
        f'<section id="comments"><article><p>{BOILERPLATE_TEXT}</p></article></section><footer>Imprint</footer>',
        "Title Short.",
    ),
    "furniture inside an article": (
        f'<article><p>One</p><div class="adSlot">{MENU_HTML}</div><form><button>Go</button></form>'
        '<script>if (a<b) x="</p>"</script><style>p{}</style><!-- note --><p hidden>No</p><p>two</p></article>',
        "One two",
    ),
    "lists, tables and links": (
        "<article><ul><li><a>a</a><li>b</ul><table><tr><td>c<td>d</table><pre>e\n  f</pre></article>",
        "a b c d e f",
    ),
    "a teaser beside the article": (
        f"<main><article><h1>Title</h1><p>Body.</p></article><article><p>{ARTICLE_TEXT}</p></article></main>",
        "Title Body.",
    ),
    "teasers beside other content": (
        f"<main><h1>Title</h1><p>{ARTICLE_TEXT}</p></main><div><article><p>Read this as well.</p></article></div>",
        f"Title {ARTICLE_TEXT}",
    ),
    "content named by its class": (
        f'<div class="cookie-notice"><p>{BOILERPLATE_TEXT}</p></div><div class="post-body has-sidebar"><h2>Title</h2>'
        f"<div>{ARTICLE_TEXT}</div><div>End.</div></div><div><p>{BOILERPLATE_TEXT}</p></div>",
        f"Title {ARTICLE_TEXT} End.",
    ),
    "no hints at all": (
        f"<div>{MENU_HTML}</div><div><h1>The title</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p></div><div>{MENU_HTML}Imprint</div>",
        f"The title {ARTICLE_TEXT} {ARTICLE_TEXT}",
    ),
    "a form around the page": (
        f"<form><nav>{MENU_HTML}</nav><main><p>{ARTICLE_TEXT}</p></main></form>",
        ARTICLE_TEXT,
    ),
    "an article's misleading class": (
        '<article class="comments-open"><h1>Title</h1>Body</article>',
        "Title Body",
    ),
    "broken markup": (
        '</div></p><![if x]><article><p class="ad">Buy<p><b>One<p>two</i> three',
        "One two three",
    ),
    "bare text": ("just some words", "just some words"),
    "only furniture": (
        f"<nav>{MENU_HTML}</nav><article></article><footer><p>{BOILERPLATE_TEXT}</p></footer>",
        "",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


def extract_article_text(page: str) -> str:
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


@pytest.fixture(scope="module")
def trained(spark, sample) -> ContentModel:
    return train_content_model(
        read_table(spark, sample, "pages").filter("page_id % 2 = 0")
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_region_matches_brute_force(scores):
    start, end = max_sum_region(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_examples_with_default_and_learned_weights(trained, name):
    page, expected = EXAMPLES[name]
    assert [model.main_text(page) for model in (ContentModel(), trained)] == [
        expected,
        expected,
    ]


def test_words_score_positive_and_tags_negative(trained):
    tokens = [token for page, _ in EXAMPLES.values() for token in tokenize(page)]
    assert all(trained.score(token) > 0 for token in tokens if token.words)
    assert all(trained.score(token) < 0 for token in tokens if token.text is None)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <article> <nav> </nav> <li> <a> <h1> <![ <!-- &#9999999; < x".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(ContentModel().main_text("".join(fragments)), str)


def test_learned_weights_generalize_to_held_out_pages_without_semantic_markup(
    spark, sample, trained
):
    correct_chars = extracted_chars = expected_chars = 0
    for (page,) in (
        read_table(spark, sample, "pages")
        .filter("page_id % 2 = 1")
        .select("html")
        .collect()
    ):
        text = trained.main_text(
            re.sub(r"\b(article|nav|footer)>", "div>", page).replace(' class="ad"', "")
        )
        article = extract_article_text(page)
        correct_chars += min(len(text), len(article)) * (
            text in article or article in text
        )
        extracted_chars = extracted_chars + len(text)
        expected_chars = expected_chars + len(article)
    assert (
        correct_chars / extracted_chars > 0.98 and correct_chars / expected_chars > 0.98
    )


def test_extracts_article_from_every_sample_page(spark, sample):
    pages = read_table(spark, sample, "pages").collect()
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(page_main_texts(spark, sample), expected)


def test_extract_preserves_edge_case_rows(spark):
    long_page = "<div>" * 5000 + "<article>" + f"<p>{ARTICLE_TEXT}</p>" * 5000
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        *[(2, "<article>x</article>", "old")] * 2,
        (3, long_page, "old"),
    ]
    pages_df = with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA))
    extracted_df = train_content_model(pages_df).extract(pages_df)
    assert extracted_df.columns == pages_df.columns
    expected = [
        (None, ""),
        (1, ""),
        (2, "x"),
        (2, "x"),
        (3, " ".join([ARTICLE_TEXT] * 5000)),
    ]
    assert_same_rows(extracted_df.select("page_id", "text"), expected)


def test_training_on_empty_input_keeps_default_weights(spark):
    model = train_content_model(make_df(spark, [], PAGE_SCHEMA))
    assert model.weights == DEFAULT_WEIGHTS
    assert model.extract(make_df(spark, [], PAGE_SCHEMA)).collect() == []
