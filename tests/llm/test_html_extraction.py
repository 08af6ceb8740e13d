"""Test main text extraction on synthetic HTML, both per page and with host-level voting."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallario.llm import corpus, queries
from tallario.llm.html_blocks import Page
from tallario.llm.html_extraction import extract_main_text, find_top_content_paths
from tallario.workspace import literal_table
from tests.llm.support import read_shared_rows, with_clashing_columns
from tests.support import shared_delivery_path

PAGE_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x = "</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Logo</h1></header><div id="cookieNotice">We use cookies.</div>
<nav><a href="/?a>b">Home</a></nav><div class="wrap with-sidebar"><main><article class="post tag-social">
<header><h1>Fish &amp; chips</h1><span>By someone</span></header><div class="entry-content"><p>First <b>bold</b>
   paragraph.<div class="ad-slot">Buy now</div><p>Second, with a <a href=x>link</a><button>Share</button>.</p>
<!-- <p>old --><ul><li>one<li>two</ul><form><p>Your email</p><input></form><p hidden>secret</p></div>
<section class="comments"><article><p>A reader writes at much greater length than the author ever did, and goes on.</p>
</article></section></article></main><aside><p>More stories</p></aside></div><footer>&copy; 2020</footer>"""


def make_non_semantic_page(article: str, comments: str, page_number: int) -> str:
    return f'<div class="a-{page_number} b"><h1>Title</h1><p>{article}</p></div><div class="c"><p>{comments}</p></div>'


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            BOILERPLATE_PAGE,
            "Fish & chips\nFirst bold paragraph.\nSecond, with a link.\none\ntwo",
        ),
        ("", ""),
        ("plain 1 < 2 &#x1F600;&nbsp;&eacute;", "plain 1 < 2 😀 é"),
        ("<ARTICLE><P><b>open<br><p>cut &lt;p&gt; off<a hre", "open\ncut <p> off"),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        (
            "<form><div><h1>Wrapped</h1><p>in one form</p></div></form>",
            "Wrapped\nin one form",
        ),
        (
            "<div><h1>Top</h1><div class=x><p>long body</p></div><div class=x>end</div></div>",
            "Top\nlong body\nend",
        ),
        (
            "<ul><li><a href=a>Home</a></ul><p>Loose prose</p></div></span>",
            "Loose prose",
        ),
        (
            "<table><tr><td><a>Home</a><td><p>The story</p><h2 id=related>Kin</h2><td>Ads</table>",
            "The story\nKin",
        ),
        ("&#" + "0" * 5_000 + "65;&#" + "9" * 5_000, "A\ufffd"),
        ("<div>" * 3_000 + "deep" + "</div>" * 3_000, "deep"),
        ("<article>" + "<p>long" * 50_000, "\n".join(["long"] * 50_000)),
    ],
    ids=range(12),
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).main_text() == text


@pytest.mark.parametrize("depth", [300, 5_000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    markup = "<nav>Menu</nav><p>The story</p><p hidden>Unseen</p><div class=advert>Buy</div><footer>Imprint</footer>"
    assert Page("<div>" * depth + markup).main_text() == "The story"
    assert (
        Page("<div>" * depth + BOILERPLATE_PAGE).main_text()
        == Page(BOILERPLATE_PAGE).main_text()
    )


def test_voted_path_selects_deeply_nested_article():
    typical_page = Page(
        "<div>" * 300 + make_non_semantic_page("A full article.", "Nice", 1)
    )
    comment_heavy_page = Page(
        "<div>" * 300
        + make_non_semantic_page("Brief.", "Remark after remark. " * 20, 2)
    )
    assert (
        comment_heavy_page.main_text([typical_page.best_container().path])
        == "Title\nBrief."
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;!-x", *"<p> </p> <div </div> <script <li> <svg> <a>".split()]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = Page("".join(fragments)).main_text()
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_host_voting_selects_article_over_long_comments(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    comment_heavy_html = make_non_semantic_page(
        "Brief.", "Remark after remark. " * 20, 0
    )
    rows = [
        (
            n,
            f"https://Example.org:80/{n}",
            make_non_semantic_page("A full article.", "Nice", n),
        )
        for n in range(1, 600)
    ]
    rows += [
        (0, "http://example.org/", comment_heavy_html),
        (-1, None, comment_heavy_html),
        (-2, "http://example.org", "<p>Other</p>"),
    ]
    rows += [(-3, "http://example.org", None), (None, "::", ""), rows[0]]
    pages_df = with_clashing_columns(literal_table(spark, rows, PAGE_SCHEMA))
    actual = extract_main_text(pages_df).collect()
    text_by_id = {row.page_id: row.text for row in actual}
    assert len(actual) == len(rows) and text_by_id[-1].startswith("Remark")
    assert [text_by_id[n] for n in (0, 1, -2, -3, None)] == [
        "Title\nBrief.",
        "Title\nA full article.",
        "Other",
        "",
        "",
    ]
    assert find_top_content_paths(pages_df).select(
        "host", "spelled", "votes"
    ).collect() == [("example.org", "body/div.a.b", 600)]


def test_empty_input(spark):
    assert extract_main_text(literal_table(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_returns_each_article(spark):
    expected = []
    for page in read_shared_rows("sf0.01", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        queries.page_texts(spark, shared_delivery_path("sf0.01")).collect()
    ) == sorted(expected)
