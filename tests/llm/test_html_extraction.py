"""Tests for parsing malformed HTML and detecting per-host templates. All pages are synthetic."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, with_clashing_columns
from wavetally.llm.html_blocks import Page
from wavetally.llm.html_extraction import extract_main_text, find_templates

CASES = {
    "references": (
        "<p>a &amp;lt; &#x41;&#66; &copy;&nbsp;\n b &am</p>",
        "a &lt; AB © b &am",
    ),
    "huge reference": (f"<p>a &#{'9' * 5000}; b</p>", "a � b"),
    "inline": (
        "<p>un<b>broken</b> <a href='x>y'>word</a> 1 < 2</p><p> </p>",
        "unbroken word 1 < 2",
    ),
    "unclosed": (
        "<ARTICLE><p><b>1<br><p>2</b><ul><li>3<li>4</ul></span></div><i><p>5</i>6",
        "1\n2\n3\n4\n56",
    ),
    "scripts": (
        '<title>t</title><style>p{}</style><script>a="</p><p>x";</script><!-- <p>c --><p>text',
        "text",
    ),
    "unclosed script": ("<p>text</p><script>var a = '<p>x</p>';", "text"),
    "furniture": (
        "<header><h1>Site</h1></header><nav>menu</nav><div id='cookie-notice'>ok</div><div><p>text</p></div>"
        "<aside>more</aside><form><label>name</label></form><div role=contentinfo>c</div><footer>f</footer>",
        "text",
    ),
    "inside the article": (
        "<p>outside</p><article><header><h1>Title</h1></header><p>one <span class=ad>buy</span>two</p>"
        "<div class=topAdSlot>buy</div><p hidden>no</p><button>Share</button><p class=heading>three</p>"
        "<section class=comments><article><p>first!</p></article></section></article>",
        "Title\none two\nthree",
    ),
    "wrappers": (
        "<body class=no-ads><form><div class=has-sidebar><h1>T</h1><p>x</p><div id=sidebar>s",
        "T\nx",
    ),
    "wrapped article": (
        "<div class='with-sidebar'><article>text</article><div class=sidebar>s</div></div>",
        "text",
    ),
    "unmarked menu": (
        "<div><a href=a>Home</a> | <a href=b>News</a></div><p>Read <a href=c>this</a>",
        "Read this",
    ),
    "harmless names": (
        "<h2 id=social-ills>a</h2><p class=c7ad3>b</p><pre><i class=comment># c</i></pre>",
        "a\nb\n# c",
    ),
    "repeated lines": ("<main><p>again</p><p>again</p></main>", "again\nagain"),
    "table": ("<table><tr><td class=menu>m<td>a<tr><td>b</table>", "a\nb"),
    "no markup": ("plain  text", "plain text"),
}


@pytest.mark.parametrize(("html", "text"), CASES.values(), ids=CASES)
def test_extracts_main_text(html, text):
    assert Page(html).main_text() == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / = \" ' ! -- & ; p li td div article script a nav x".split() + [" "]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = Page("".join(fragments)).main_text()
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div class=ad>x",
        "<article><h1>x",
        "<a b='",
        "<b><li>x</li>",
        "<!--",
        "<p>x</p>",
    ],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    Page("<li><ul>" + piece * 50_000).main_text()
    assert time.process_time() - start_time < 10


def run_extraction(spark, rows):
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return extract_main_text(pages_df, find_templates(pages_df))


def test_removes_template_only_on_host_where_it_recurs(spark):
    def make_page(page_id):
        return f"<div class=x{page_id}><div>Our <i>motto</i></div></div><div><p>{generate_text(page_id, 30)}</div><div>Imprint</div>"

    url_prefixes = ["https://a.example/", "HTTP://user@A.example:8080/?q="]
    rows = [
        (page_id, f"{url_prefixes[page_id % 2]}{page_id}", make_page(page_id))
        for page_id in range(6)
    ]
    other_rows = [
        (6, "https://b.example/", make_page(6)),
        *((page_id, None, make_page(page_id)) for page_id in range(7, 12)),
    ]
    expected = [(page_id, url, generate_text(page_id, 30)) for page_id, url, _ in rows]
    expected += [
        (page_id, url, f"Our motto\n{generate_text(page_id, 30)}\nImprint")
        for page_id, url, _ in other_rows
    ]
    assert_same_rows(run_extraction(spark, rows + other_rows), expected)


def test_removes_article_boilerplate_but_keeps_common_lines_and_duplicate_content(
    spark,
):
    def make_lines(page_id):
        return [
            generate_text(min(page_id, 20), 30),
            *["A popular saying."] * (page_id % 3 > 0),
        ]

    def make_page(page_id):
        return f"<article><p>{'<p>'.join(make_lines(page_id))}<div>Thanks for reading us.</div></article>"

    rows = [
        (page_id, f"//a.example/{page_id}", make_page(page_id))
        for page_id in range(400)
    ]
    assert_same_rows(
        run_extraction(spark, rows),
        [(page_id, url, "\n".join(make_lines(page_id))) for page_id, url, _ in rows],
    )


def test_removes_unlabelled_template_from_each_section_of_large_host(spark):
    def make_page(page_id):
        section = page_id % 3
        return f"<h1>Desk {section}</h1><div><p>{generate_text(page_id, 30)}</div><p>Terms {section}<div>Imprint {section}</div>"

    rows = [
        (page_id, f"//a.example/{page_id}", make_page(page_id))
        for page_id in range(360)
    ]
    expected = [(page_id, url, generate_text(page_id, 30)) for page_id, url, _ in rows]
    rows.append((360, "//b.example/", make_page(0)))
    expected.append(
        (360, "//b.example/", f"Desk 0\n{generate_text(0, 30)}\nTerms 0\nImprint 0")
    )
    assert_same_rows(run_extraction(spark, rows), expected)


def test_keeps_frequent_line_in_article_tags_and_counts_duplicate_pages_once(spark):
    def make_html_and_text(page_id):
        if page_id < 150:
            return (
                f"<article><p>{generate_text(page_id, 30)}<p>A saying.</article>",
                f"{generate_text(page_id, 30)}\nA saying.",
            )
        text = generate_text(min(page_id, 400), 30)
        return f"<p>{text}{'<p>A saying.' * (page_id == 150)}", text

    rows = [
        (page_id, f"//a.example/{page_id}", *make_html_and_text(page_id))
        for page_id in range(550)
    ]
    assert_same_rows(
        run_extraction(spark, [row[:3] for row in rows]),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no address", "<p>a"),
        *[(3, "http://a.example", f"<p>{long_text}")] * 4,
    ]
    expected = [
        (1, None, ""),
        (2, "", ""),
        (None, "no address", "a"),
        *[(3, "http://a.example", long_text)] * 4,
    ]
    assert_same_rows(run_extraction(spark, rows), expected)
