"""Tests for HTML text extraction on synthetic pages in common layouts and on stored pages."""

import html
import re
import time

import pytest

from studylake.llm.html.extraction import extract_main_text, extract_page_text
from studylake.llm.queries import page_texts
from studylake.llm.tables import PAGES_SCHEMA
from tests.llm.corpus import collect_by_id, generate_text, split_words


def generate_sentence(seed, length):
    return " ".join(split_words(generate_text(seed, length)))


TITLE, FIRST, SHORT, SECOND, LAST = BLOCKS = [
    generate_sentence(*case) for case in enumerate([5, 60, 2, 45, 3])
]
PARTS = {
    "heading": TITLE,
    "first": FIRST,
    "short": SHORT,
    "title": f"<h1>{TITLE}</h1>",
    "start": f"<p>{FIRST}</p><p>{SHORT}</p>",
    "end": f"<p>{SECOND}</p><p>{LAST}</p>",
    "links": "".join(
        f'<li><a href="/{i}">{generate_sentence(i, 4)}</a></li>' for i in range(6)
    ),
    "note": generate_sentence("note", 25),
    "talk": "".join(
        f"<div><b>reader</b><p>{generate_sentence(seed, 70)}</p></div>"
        for seed in "abcd"
    ),
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS[1:]),
    "breaks": "<br><br>".join(BLOCKS[1:]),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{note}</p></header><nav>{links}</nav><main><article>
        <header>{title}</header>{start}<aside>{note}</aside>{end}<footer>{note}</footer></article>
        <section>{talk}</section></main><footer>{note}</footer>""",
    "named": """<div id="header">{note}</div><div class="cookieNotice">{note}</div>
        <div id="content">{title}{start}<div class="ad-slot">{note}</div>{end}
        <div id="comments">{talk}</div></div><div class="sidebar"><p>{note}</p></div>""",
    "unnamed": """<div><div>{note}</div><ul>{links}</ul><div>{title}{start}{end}</div>
        <div>{talk}</div><div>{note}</div></div>""",
    "unnamed_siblings": """<div><p>{note}</p></div><div>{title}{start}{end}</div>{talk}
        <div><p>{note}</p></div>""",
    "obscure_classes": """<div class="x1"><p>{note}</p></div><div class="x2">{title}
        <div class="x3">{start}</div><div class="x4">{note}</div><div class="x3">{end}</div></div>
        <div class="x5">{talk}</div>""",
    "links_within": "<div>{title}{start}<ul>{links}</ul>{end}</div><p>{note}</p>",
    "table": """<table><tr><td colspan=2>{note}<tr><td><ul>{links}</ul><td>{title}{breaks}
        <tr><td>{note}</table>""",
    "divs_as_paragraphs": "<div>{note}</div><div>{title}{divs}</div><div>{note}</div>",
    "sections": "<main>{title}<section>{start}</section><section>{end}</section></main>{talk}",
    "form_around_all": """<form><div class="menu">{links}</div><div>{title}{start}{end}</div>
        <div class="footer">{note}</div></form>""",
    "misleading_wrapper": """<p>Skip</p><div class="has-sidebar"><div>{title}{start}{end}</div>
        <div class="sidebar">{note}</div></div>""",
    "header_in_main": "<main><header>{title}</header>{start}{end}</main><footer>{note}</footer>",
    "header_in_post": """<header>{note}</header><div><header>{title}</header>{start}{end}</div>
        <div id="comments">{talk}{talk}</div>""",
    "comments_as_articles": """<div class="post">{title}{start}{end}</div>
        <div><article><p>{note}</p></article></div>""",
    "flat": """<ul>{links}</ul>{title}{start}<form><p>{note}</p><input></form>{end}
        <ul>{links}</ul>{note}""",
    "hidden": """<div>{title}{start}<p hidden>{note}</p><div style="display: none">{note}</div>
        <script>a = "<p>{note}</p>"</script><!-- <p>{note}</p> -->{end}</div>""",
    "topics_as_classes": """{title}<div class="post tag-social category-menu">{start}{end}</div>
        <div class="footer">{note}</div>""",
    "states_as_classes": """<article>{title}<div class="has-comments no-sidebar">{start}</div>
        <div class="ad-free">{end}</div></article>""",
    "anchors": """<article>{title}<p>{first}</p><h2 id="related-work"><a href="#w">{short}</a></h2>
        <section id="side-effects">{end}</section><section id="related-posts">{note}</section>""",
    "highlighted_code": """<article>{title}<p>{first}</p>
        <pre><code><span class="comment">{short}</span></code></pre>{end}</article>""",
    "title_before_article": "<main>{title}<article>{start}{end}</article></main>",
    "comments_under_a_heading": "<div>{title}{start}{end}<h3>4 Comments</h3>{talk}</div>",
    "comments_amid_article": """<article>{title}{start}<section><h3>Comments (4)</h3>{talk}
        </section>{end}</article>""",
    "comments_up_to_a_heading": """<article>{title}<p>{first}</p><h2>Reader comments</h2>{talk}
        <h2>{short}</h2>{end}</article>""",
    "comment_count_on_top": "<p>{note}</p><article>{title}<h4>4 comments</h4>{start}{end}",
    "joined_names": """<div><div class="cookiebar">{note}</div>{title}{start}
        <ins class="adsbygoogle">{note}</ins>{end}<ol class="commentlist"><li>{note}</ol>
        <div class="discussion">{talk}</div></div>""",
    "site_name_as_heading": """<div><h1>Site</h1><p>{note}</p></div>
        <div><h2><a href="/post">{heading}</a></h2>{start}{end}</div><div>{note}</div>""",
    "logo_as_heading": """<div><h1><a href="/">Site</a></h1><p>{note}</p></div>
        <div><p>{heading}</p>{start}{end}</div>""",
    "names_within_values": """<article>{title}<p data-note="display: none">{first}</p>
        <p title="the id=menu">{short}</p>{end}</article>""",
    "misnamed_around_main": """<div class="content-sidebar-wrap"><main>{title}{start}{end}</main>
        <div class="sidebar">{note}</div></div><div>{note} {note}</div>""",
    "misnamed_around_article": """<div>{note} {note}</div><div class="content-sidebar-wrap">
        <article>{title}{start}{end}</article><div class="sidebar">{note}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page_title = f"{TITLE} | Site" if layout == "site_name_as_heading" else "Site"
    page = f"<html><head><title>{page_title}</title></head><body>{LAYOUTS[layout].format(**PARTS)}</body>"
    assert extract_page_text(page).split("\n\n") == BLOCKS
    assert extract_page_text(page.replace("><", ">\n  <")).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;lt; &#233;&#x1F600;&nbsp;\n b</p>", "a&lt; é😀 b"),
        ("<P title='a>b'>un<B>bro</B>ken<br>line 1 < 2</P>", "unbroken line 1 < 2"),
        ('<p>see <a href="/x">this</a> page</p><p>cut <a hre', "see this page\n\ncut"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><th>c<td>d</table></article>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            '<article><h1><a href="/">Title</a></h1><p>Text</p></article>',
            "Title\n\nText",
        ),
        (
            '<p>Text</p><p>See <a href="/x">the whole report</a>.',
            "Text\n\nSee the whole report.",
        ),
        ("</div></p>bare text", "bare text"),
        ("<nav>menu</nav><script>never closed <p>text", ""),
        (f"<p>&#{'9' * 5000};</p>", "�"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x", "<", "<a b='", "<!--", "</p>", "&", "<p>a b", "<i class "]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 60_000)
    assert time.process_time() - start_time < 5


def test_handles_null_duplicate_and_long_pages(spark):
    long_text = generate_sentence(1, 80_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", f"<p>{long_text}</p>"),
        (None, "u", f"<p>{long_text}</p>"),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "'old' AS text"
    )
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (None, "u", long_text),
        (None, "u", long_text),
    ]
    assert [tuple(row) for row in extract_main_text(pages_df).collect()] == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_stored_page_text_matches_article_element(spark, large_tables):
    actual = collect_by_id(page_texts(spark, large_tables), "page_id")
    for page in spark.read.parquet(f"{large_tables}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected = "\n\n".join(filter(None, blocks))
        assert tuple(actual[page.page_id]) == (
            page.page_id,
            page.url,
            expected,
            len(expected),
        )
