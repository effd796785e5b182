import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framelake.llm import dom, queries
from framelake.llm.site_style import extract_main_text, style_tree
from tests.llm.corpus import generate_text

# No semantic tags or class names, so only the style tree can identify the boilerplate.
NON_SEMANTIC_TEMPLATE = """<div><div>Home | News | About</div><div class=q>We use biscuits.</div></div>
<div><h1>{0}</h1><p>{1}<p>{2}</p><div class=z>Tell your friends!</div></div>
<div>Offer {offer}</div><div><a href=/next>{link}</a></div><table><tr><td>(c) The site</table>"""

SEMANTIC_PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style>
<script>var a = "</p><p>No";</script><body class="has-sidebar">
<header><h1>No</h1></header><div id="cookie-bar">No</div><div>No</div>
<main><article><header><h1><a href="/">Caf&eacute; &amp;  co</a></h1></header>
<p title="a > b">One <b>bo</b>ld&#33;<br>1 < 2<span class="ad">No <span>no</span> no</span>
 on<!-- No --><p>Two<ul><li>x<li>y</ul><form>No<input></form><div hidden>No</div>
<section class="comments"><article><p>No</p></article></section></article>
<aside>No</aside></main><footer>No"""

HTML_FRAGMENTS = "<p> </p> <div> </div> <svg> </svg> <a\thref> <li> < > x & \x1c".split(
    " "
)


def pages(spark, pages_by_host):
    rows = [
        (host and f"https://{host}/page", page)
        for host in pages_by_host
        for page in pages_by_host[host]
    ]
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], queries.TABLE_SCHEMAS["pages"]
    )


def collect_main_text(pages_df):
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def test_removes_boilerplate_using_entropy_only(spark):
    articles = [
        (generate_text(-i, 5), generate_text(i, 40), "A line that all share.")
        for i in range(1, 40)
    ]
    articles += articles[:1] * 20
    site_pages = [
        NON_SEMANTIC_TEMPLATE.format(*a, offer=i % 3, link=generate_text(i, 4))
        for i, a in enumerate(articles)
    ]
    pages_df = pages(spark, {"a.example": site_pages})
    assert collect_main_text(pages_df) == ["\n\n".join(article) for article in articles]

    # Duplicates of the first article count as three pages, one per distinct offer.
    cookie_notice = style_tree(pages_df).filter("label = 'div.q[0]'").first()
    assert (
        cookie_notice.pages,
        cookie_notice.content,
        cookie_notice.presentation,
        cookie_notice.kept,
    ) == (41, 0, 0, False)


def test_excludes_unmarked_comments_and_site_header(spark):
    comments_template = (
        "<div><h1>{}</h1><p>{}</p></div><div class=k><div><p>{}</p></div></div>"
    )
    header_template = (
        "<div><h1>The site</h1><p>Its motto</p></div><div><h2>{}</h2><p>{}</p></div>"
    )
    page_texts = [
        (generate_text(-i, 5), generate_text(i, 60), generate_text(100 + i, 20))
        for i in range(1, 6)
    ]
    pages_by_host = {
        host: [template.format(*parts) for parts in page_texts]
        for host, template in (
            ("a.example", comments_template),
            ("b.example", header_template),
        )
    }
    assert collect_main_text(pages(spark, pages_by_host)) == 2 * [
        "\n\n".join(parts[:2]) for parts in page_texts
    ]


def test_handles_small_sites_and_edge_case_pages(spark):
    duplicate_page = f"<div><p>{generate_text(1)}</p></div>"
    pages_by_host = {
        "one.example": [SEMANTIC_PAGE],
        "copies.example": [duplicate_page, duplicate_page],
        "long.example": ["<div>" * 5000 + generate_text(2, 50_000)],
        None: [None, "", "<nav>Only a menu</nav>", "bare text"],
    }
    pages_df = pages(spark, pages_by_host).withColumns(
        {name: F.lit(1) for name in ("text", "site", "blocks")}
    )
    semantic_text = "Café & co\n\nOne bold! 1 < 2 on\n\nTwo\n\nx\n\ny"
    null_host_texts = ["", "", "", "bare text"]
    assert collect_main_text(pages_df) == [
        semantic_text,
        generate_text(1),
        generate_text(1),
        generate_text(2, 50_000),
        *null_host_texts,
    ]

    null_id_df = pages_df.filter("page_id = 1").withColumn(
        "page_id", F.lit(None).cast("long")
    )
    assert collect_main_text(null_id_df.union(null_id_df)) == [generate_text(1)] * 2
    assert collect_main_text(pages_df.limit(0)) == []


def test_main_texts_query_returns_article_text(spark, data_dir):
    actual = {
        row.page_id: row.text for row in queries.main_texts(spark, data_dir).collect()
    }
    for page in queries.read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)).split()
            for part in article.split("<p>")
        )
        assert actual[page.page_id] == "\n\n".join(
            " ".join(block) for block in blocks if block
        )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<![x ", '<p a="', "&#9", "9", "</div>", "<script>"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    assert dom.Page("text<p>&#" + piece * 100_000).blocks[0].text == "text"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_parses_arbitrary_markup(fragments):
    assert all(
        0 <= block.unlinked_share <= 1 for block in dom.Page("".join(fragments)).blocks
    )
