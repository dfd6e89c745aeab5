"""Test that extraction returns the full article without boilerplate. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from balcao.llm.html_extraction import extract_main_text, extract_page_text
from balcao.session import literal_table
from tests.llm.corpus import collect_ordered, prose

BLOCKS = ["A title", *(" ".join(prose(n, 40)) for n in range(4)), "Short."]
TEXT = "\n\n".join(BLOCKS)
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
FILLER_TEXT = " ".join(prose(9, 400))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
TEASERS = "".join(
    f'<div><a href="/{n}">Another story</a><p>In brief.</p></div>' for n in range(6)
)
NOTICE = f"<div>{FILLER_TEXT[:500]}</div>"
COMMENTS_HTML = (
    f'<div><a href="/reader">A reader</a><p>{FILLER_TEXT[:400]}</p></div>' * 9
)

LAYOUTS = {
    "declared": f"""
        <head><title>Site</title><style>p {{}}</style><script>x = "</p><p>no";</script></head>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div id="cookieBar">{FILLER_TEXT}</div>
        <main><article><header>{TITLE}</header><div class="ad-slot">Buy now</div><div>{BODY}</div>
        <form><label>Mail</label></form><!-- <p>no</p> --><p hidden>no</p><ul>{LINKS}</ul></article>
        <section class="comments"><article><p>{FILLER_TEXT}</p><p>{FILLER_TEXT}</p></article></section>
        </main><aside><p>{FILLER_TEXT}</p></aside><footer>{FILLER_TEXT}</footer>""",
    "nameless": f"""
        <div><div><a href="/">Home</a></div><div>Free delivery today</div>
        <div><div>{TITLE}{BODY}</div><div>{TEASERS}</div></div>
        <div>All rights reserved</div></div>""",
    "title apart": f"<div>{TEASERS}</div><div>{TITLE}<div>{BODY}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td>{TEASERS}<td>{TITLE}{BODY}<tr><td>Imprint</table>",
    "misnamed wrappers": f'<form><div class="sidebar-left"><div>{TITLE}{BODY}</div></div></form>',
    "nameless comments": f"<article>{TITLE}{BODY}</article><div>{f'<p>{FILLER_TEXT}</p>' * 3}</div>",
    "unclosed": "<div>" + TITLE + BODY.replace("<p>", "<p><b>").replace("</p>", "<br>"),
    "bare": TITLE + BODY,
    "sections": f"""
        <div>Notice</div><div>{TITLE}<p>{BLOCKS[1]}</p><section><p>{BLOCKS[2]}</p><p>{BLOCKS[3]}</p>
        <p>{BLOCKS[4]}</p></section><section><p>{BLOCKS[5]}</p></section></div><p>Imprint</p>""",
    "line breaks": f"<div>Notice</div><div>{'<br><br>'.join(BLOCKS)}</div><div>Imprint</div>",
    "boxes of remarks": f"<main><div>{TITLE}{BODY}</div><div>{COMMENTS_HTML}</div></main>",
    "long notices": f"{NOTICE * 3}<div>{TITLE}{BODY}</div>{NOTICE * 3}",
    "comments inside": f"""
        <article>{TITLE}{BODY}<article><p>{FILLER_TEXT}</p></article>
        <div><h3>2 comments</h3>{COMMENTS_HTML}</div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == TEXT


def test_includes_second_region_that_meets_threshold():
    html = f"<div><div>{TITLE}{BODY}</div></div><div>{TEASERS}</div><div><div>{BODY}</div></div>"
    assert extract_page_text(html) == "\n\n".join([*BLOCKS, *BLOCKS[1:]])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<p> a\n\t<i>b</i>c&nbsp;&amp;amp; &lt;d&gt; &#233;&#x1F600; </p>",
            "a bc &amp; <d> é😀",
        ),
        ("<div>a<p>b</p>c<br>d<br> <br>e</div>", "a\n\nb\n\nc d\n\ne"),
        (
            '<article><p><a href="/">A link</a><ul><li>b<li>c</ul></article>',
            "A link\n\nb\n\nc",
        ),
        ("<p>1 < 2</b></div><![junk]><p>b<script>never closed", "1 < 2\n\nb"),
        ('<pre>a = 1 <span class="comment"># one</span></pre>', "a = 1 # one"),
        ("<nav>Only a menu</nav>", ""),
    ],
)
def test_handles_blocks_whitespace_and_html_entities(html, text):
    assert extract_page_text(html) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <main> <h1> </a> <td> <li> <br> <!-- < > & x".split()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, " ", "<a href=x>"]) | st.text(max_size=3),
        max_size=40,
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<a b="', "<a b=  ", "<div><h2>", "<script>", "9"]
)
def test_parses_long_malformed_markup_in_one_pass(piece):
    assert extract_page_text(f"<p>kept &#{piece * 20_000}").startswith("kept")


def test_handles_null_deeply_nested_long_and_duplicate_pages(spark):
    htmls = [None, "<div>" * 20_000 + "deep", BODY * 3000, BODY, BODY]
    pages = literal_table(
        spark, enumerate(htmls), "page_id long, html string"
    ).coalesce(1)
    actual = collect_ordered(
        extract_main_text(pages.withColumn("text", lit(1))), "text"
    )
    assert actual == [
        "",
        "deep",
        "\n\n".join(BLOCKS[1:] * 3000),
        *["\n\n".join(BLOCKS[1:])] * 2,
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
