"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fathomark.llm import queries, site_templates
from fathomark.llm.html_blocks import parse_page
from fathomark.sources.workspace import literal_table
from tests.llm.support import prose, collect_records, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
FRAGMENTS = "< > </ <p> </p> <div> </div> <li> <a> <svg> <script> <!-- <![ &# x = \" ' <?".split()


def extract_by_markup(page: str) -> list[str]:
    texts, contexts, _ = parse_page(page)
    return [
        texts[block]
        for block in site_templates.select_content_blocks(contexts, range(len(texts)))
    ]


def extract(spark, rows) -> list[str]:
    pages = literal_table(
        spark, [(n, *row) for n, row in enumerate(rows)], PAGES_SCHEMA
    )
    result = site_templates.extract_main_text(with_conflicting_columns(pages))
    return [
        row["text"]
        for row in sorted(collect_records(result), key=lambda row: row["page_id"])
    ]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p> a\n <b>b</b>c&nbsp;&lt;d&#62;<br>e <p>f", ["a bc <d> e", "f"]),
        (
            '<title>t</title><style>p{}</style><script>s="</p>"</script><!-- c -->x',
            ["x"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            "<p>o</p><main>m<article><h1>T</h1>a<aside>s</aside>b</article></main>",
            ["T", "a", "b"],
        ),
        ("<header>h</header><nav>n</nav><p>a</p><form>f</form><footer>z", ["a"]),
        (
            "<article><header><h1>T</h1>by me</header>a<footer>tags</footer></article>",
            ["T", "a"],
        ),
        (
            '<article>a</article><div id="comments"><article>a longer reply</article></div>',
            ["a"],
        ),
        (
            '<div class="cookieNotice">c</div><div class="ad-slot">x</div><p class="lead">a',
            ["a"],
        ),
        (
            '<div class="has-sidebar"><h1>T</h1>text<div class="sidebar">s</div>',
            ["T", "text"],
        ),
        (
            '<p>a<span hidden>x<p>y</p></span><i style="display: none"></i> b<button>c',
            ["a b"],
        ),
        ('<p>a<span class="ad"> buy <span>now</span>!</span> b', ["a b"]),
        (
            '<div><a href="/">Home</a> | <a>Blog</a></div>See <a>it</a> now',
            ["See it now"],
        ),
        ("a<![if x]>b<![?>c < d" + "<a " * 100_000, ["abc < d"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("a &#" + "1" * 5000 + "; b", ["a � b"]),
    ],
    ids=lambda value: str(value)[:40],
)
def test_selects_content_blocks_by_markup(page, blocks):
    assert extract_by_markup(page) == blocks


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_parse_page_handles_arbitrary_strings(page):
    texts, _, subtrees = parse_page(page)
    assert all(text == " ".join(text.split()) != "" for text in texts)
    assert all(0 <= subtree.first < subtree.end <= len(texts) for subtree in subtrees)


def test_removes_recurring_subtrees_without_boilerplate_markup(spark, any_limits):
    def make_plain_page(n):
        teaser = f"<div>Offer number {n % 8}</div>"
        return f'<div data-n="{n}"><p>Our site</p></div><p>{prose(n)}</p>{teaser}<p>Thank you</p>'

    def make_article_page(n):
        return f"<article><p>A saying</p><p>{prose(n)}</p><div><p>Follow us</p></div></article>"

    rows = [(f"https://Plain.example:8080/{n}", make_plain_page(n)) for n in range(48)]
    rows += [("http://other.example/", make_plain_page(0)), (None, make_plain_page(0))]
    rows += [(f"//declared.example?p={n}", make_article_page(n)) for n in range(3)]
    rows += [("https://copies.example/", "<p>One story</p><p>told twice</p>")] * 6
    unfiltered_text = f"Our site\n\n{prose(0)}\n\nOffer number 0\n\nThank you"
    assert extract(spark, rows) == [
        *map(prose, range(48)),
        *[unfiltered_text] * 2,
        *(f"A saying\n\n{prose(n)}" for n in range(3)),
        *["One story\n\ntold twice"] * 6,
    ]


def test_edge_case_pages(spark):
    paragraphs = [prose(n) for n in range(3000)]
    rows = [
        ("", None),
        ("no url", ""),
        (None, "<nav>n</nav>"),
        ("//host", "<p>".join(paragraphs)),
    ]
    assert extract(spark, rows) == ["", "", "", "\n\n".join(paragraphs)]
    assert extract(spark, []) == []
    duplicates_df = site_templates.extract_main_text(
        literal_table(spark, [(None, None, "x")] * 2, PAGES_SCHEMA)
    )
    assert duplicates_df.collect() == [(None, None, "x", 0)] * 2


def test_page_main_text_query(spark, larger_data_dir):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = pq.read_table(f"{larger_data_dir}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    actual = (
        queries.page_main_text(spark, larger_data_dir)
        .drop("n_template_blocks")
        .collect()
    )
    assert sorted(actual) == sorted(expected)
