"""Test that extraction returns the full article text without boilerplate. All pages are synthetic."""

import html
import re

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, read_sample_rows
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.queries import main_texts

LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
BOILERPLATE_HTML = (
    f'<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div id="cookieNotice">We use cookies</div>'
    '<script>let a = "</p><p>no";</script><style>p > b {}</style><!-- <p>old</p> --><aside>Teaser</aside>'
    '<form><input value="a>b"><label>Search</label></form><div hidden>Hidden</div><footer>&copy; Site</footer>'
)


def assert_extracts(spark, cases):
    """Check the output columns and extracted text for each (url, html, expected text) tuple in `cases`."""
    rows = [(url, page_html, text, "old", 1) for url, page_html, text in cases]
    result_df = extract_main_text(
        create_df(
            spark, "url string, html string, wanted string, text string, host int", rows
        )
    )
    assert result_df.columns == [
        "url",
        "html",
        "wanted",
        "host",
        "text",
        "content_path",
    ]
    assert_same_rows(
        result_df.select("url", "wanted", "text"),
        [(url, text, text) for url, _, text in cases],
    )


def test_extracts_main_text_from_varied_page_layouts(spark):
    long_text = generate_text(1, 40_000)
    comments = f'<section class="comments"><article><p>{generate_text(2, 300)}</p></article></section>'
    article = (
        "<article><h1>A</h1><p>b<b>c</b>\n d<br>e<p>&lt;f&gt;&nbsp;&#233;</article>"
    )
    code_docs = '<h1>T</h1><h2 class="part-header">U</h2><pre><span class="comment"># x</span></pre>'
    n_repeats = 20_000
    cases = [
        (f'<article class="has-comments">{code_docs}</article>{comments}', "T U # x"),
        (f"{BOILERPLATE_HTML}{article}{comments}", "A bc d e <f> é"),
        (
            f'<main><p>one<div class="ad-slot">Buy</div>two<ul>{LINKS}</ul><p><a>three</a></main>',
            "one two three",
        ),
        (
            f"<article><header><h1>Title</h1></header><div><p>{generate_text(3, 9)}</div></article>",
            f"Title {generate_text(3, 9)}",
        ),
        (
            f'<form><div class="with-sidebar"><h1>T</h1><p>{long_text}</p></div></form>',
            f"T {long_text}",
        ),
        (
            f"<table><tr><td><ul>{LINKS}</ul><td><P>Cell one<P>and two</table>",
            "Cell one and two",
        ),
        (
            "<div><p>List</p><ul><li>first item<li>second item</ul></div>",
            "List first item second item",
        ),
        (
            f"<div><h1>Title</h1><div><p>{generate_text(4, 30)}</div></div><p>Imprint</p>",
            f"Title {generate_text(4, 30)}",
        ),
        (f"&#{'9' * n_repeats};&#{'0' * n_repeats}65;", "\ufffdA"),
        ("1 < 2 and </b> plain", "1 < 2 and plain"),
        (
            "<div>" * n_repeats
            + "deep"
            + "</i>" * n_repeats
            + "<a " * n_repeats
            + "<!--" * n_repeats,
            "deep" + " ".join(["<a"] * n_repeats),
        ),
        ('<p>cut off<script>var a = "', "cut off"),
        (BOILERPLATE_HTML, ""),
        ("", ""),
        (None, ""),
        (None, ""),
    ]
    assert_extracts(
        spark,
        [
            (url, *case)
            for i, case in enumerate(cases)
            for url in (None, f"http://h{i}.test/")
        ],
    )


def test_host_content_path_takes_precedence_when_replies_are_longer_than_article(
    spark, as_if_large
):
    def build_page(page_id, article, replies):
        return f'<div class="c-{page_id} wrap"><div class="x">{article}</div><div class="y">{replies}</div></div>'

    typical_cases = [
        (
            f"http://big.test/{i}",
            build_page(i, generate_text(i, 200), generate_text(-i, 20)),
            generate_text(i, 200),
        )
        for i in range(1, 40)
    ]
    short_article_page = build_page(77, "Brief note", generate_text(77, 200))
    override_cases = [
        ("https://BIG.test/short", short_article_page, "Brief note"),
        ("http://big.test/none", build_page(78, "", "Reply"), ""),
    ]
    fallback_cases = [
        ("http://other.test/", short_article_page, generate_text(77, 200))
    ]
    fallback_cases += [("http://big.test/odd", "<main>Own layout</main>", "Own layout")]
    assert_extracts(spark, typical_cases + override_cases + fallback_cases)


def test_query_on_sample_data(spark, medium_data):
    expected = []
    for page_id, url, page_html in read_sample_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        article = re.search("(?s)<article>(.*)</article>", page_html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(main_texts(spark, medium_data), expected)
