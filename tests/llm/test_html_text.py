"""Tests for HTML-to-text rendering. The malformed markup is synthetic."""

import math
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offblock.llm.html_text import MAX_GROWTH_FACTOR, extract_text, render_page
from offblock.llm.queries import html_extraction


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<h1>A  title</h1><p>one <b> two</b><br>three<p>four",
            "A title\n\none two\nthree\n\nfour",
        ),
        ("<div>a</div>\n<div>b<div>c</div></div>d", "a\nb\nc\nd"),
        (
            "<ol start=9><li>a<li>b<ul><li>c<li>d<br>e</ul><li value=2>f</ol>",
            "9. a\n10. b\n    * c\n    * d\n      e\n2. f",
        ),
        ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
        ("<pre>\n a  b\n\n  c</pre>d", " a  b\n\n  c\n\nd"),
        (
            "<table><tr><th>name<th>n<tr><td>a<td>100<tr><td><td>7</table>",
            "name  n\na     100\n      7",
        ),
        (
            "<table><tr><td colspan=2>wide cell<td>x<tr><td>a<td>b<td>y</table>",
            "wide cell  x\na  b       y",
        ),
        ("<table><tr><td rowspan=2>a<br>b<td>c<tr><td>d</table>", "a  c\nb\n   d"),
        (
            "<table><caption>cap<tr><td>日本<td>x<tr><td>a<td>y</table>",
            "cap\n日本  x\na     y",
        ),
        ("<table><td>a<table><td>b<td>c</table><td>d</table>", "a     d\n\nb  c"),
        (
            '<title>t</title><script>"</p><p>"</script><style>p{}</style><!-- <p>c -->seen',
            "seen",
        ),
        (
            '<p hidden>a<p style="color:red; DISPLAY: none">b<p>c<template><p>d</template><svg/>e',
            "ce",
        ),
        ("<a href='x>y'>1 < 2 &amp; 3&nbsp;&copy;&#65;</a></div></p>", "1 < 2 & 3 ©A"),
        ("text<script>never closed", "text"),
        (
            '<p style="visibility:hidden">a<b style="visibility:visible">b</b><i>c</i>',
            "b",
        ),
        (
            '<p style="display:none;display:block">a<p style="display:none !important;display:block">b',
            "a",
        ),
        ('<p hidden style="display:block">a', "a"),
        (
            "<svg><desc>d</desc><path/><text>a<tspan>b</tspan></text>c<defs><text>e</text></defs></svg>f",
            "ab\nf",
        ),
        ("<html><body hidden><p>a", ""),
        (
            "<details><summary>a</summary>b<p>c</details><details open><summary>d</summary>e</details>",
            "a\nd\ne",
        ),
        ("<span><div hidden>a</span>b</div>c", "c"),
        ("<a hidden><div>a</a></div>b", "b"),
        (
            "<table><form><tr><td>a<td>b</tr></form><font><tr><td>ccc<td>d</table>",
            "a    b\nccc  d",
        ),
        (
            "<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d</table>",
            "a  b\n   c\nd",
        ),
        ("<table><tr><td rowspan=2>a<td>b<tr><tr><td>c</table>", "a  b\nc"),
        (
            "<ol reversed><li>a<li hidden>b<li>c</ol><ol reversed start=10><li>d<li>e</ol>",
            "2. a\n1. c\n\n10. d\n9. e",
        ),
        ("<ul><li><p>a</p><li><li><ul><li>b<br><br></ul></ul>c", "* a\n* * b\n\nc"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
    ],
)
def test_layout(page, text):
    assert render_page(page) == text


@pytest.mark.parametrize(
    "tag", ["<div>", "<table><td>", "<ul><li>", "<b>", "<blockquote>"]
)
def test_deep_nesting_preserves_visible_text(tag):
    assert render_page(f"{tag}x " * 3000).count("x") == 3000
    assert render_page(f"<div hidden>{tag * 3000}x") == ""


@pytest.mark.parametrize("tag", ["<div>", "<font>", "<table><td>"])
def test_nesting_depth_does_not_affect_layout_or_visibility(tag):
    inner = "<div hidden><b>x</b>y</div><ol><li>a<li>b</ol><table><tr><td>c<td>d<tr><td>eee<td>f</table>"
    assert (
        render_page(tag * 500 + inner)
        == render_page(inner)
        == "1. a\n2. b\n\nc    d\neee  f"
    )


def test_wide_cells_and_long_rowspans_stay_aligned():
    lines = render_page(
        f"<table><tr><td rowspan=60>{'w' * 70}<td>x{'<tr><td>x' * 60}</table>"
    ).split("\n")
    assert [line.index("x") for line in lines] == [72] * 60 + [0]


def test_table_exceeding_growth_limit_falls_back_to_stacked_cells():
    def make_page(size: int) -> str:
        return f"<table><tr>{('<td>' + 'w' * 60) * size}<td>{'x<br>' * size}</table><table><td>a<td>b"

    assert render_page(make_page(6200)).split("\n") == [
        *["w" * 60] * 6200,
        *["x"] * 6200,
        "",
        "a  b",
    ]
    assert (
        render_page(make_page(400), max_growth=math.inf).split("\n")[1]
        == " " * 62 * 400 + "x"
    )


@pytest.mark.parametrize(
    "part", ["<ul><li>x", "<table><td>x", "<tr><td rowspan=0 colspan=1000>x", "<p><b>x"]
)
def test_output_size_is_linear_in_input_size(part):
    page = "<table>" + part * 20_000
    text = render_page(page)
    assert text.count("x") == 20_000 and len(text) <= (MAX_GROWTH_FACTOR + 1) * len(
        page
    )


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<a b="', "<!--", "</i>", "&#" + "9" * 5000, "<td>x"]
)
def test_terminates_on_long_malformed_markup(junk):
    assert render_page("first " + junk * (200_000 // len(junk))).startswith("first")


@given(
    st.lists(
        st.sampled_from(
            [
                "x",
                " ",
                "<br>",
                *(
                    f"<{s}{t}>"
                    for s in ("", "/")
                    for t in "p b ul li table tr td pre dd".split()
                ),
            ]
        )
    )
)
def test_tag_soup_preserves_visible_text(parts):
    assert render_page("".join(parts)).count("x") == parts.count("x")


def test_handles_edge_case_rows_and_column_name_collision(spark):
    pages = spark.createDataFrame(
        [(None,), ("",), ("<p>a",), ("<p>a",)], "html string"
    ).withColumn("text", F.lit(1))
    assert [row["text"] for row in extract_text(pages).collect()] == ["", "", "a", "a"]
    assert extract_text(pages.limit(0)).collect() == []


def test_query_matches_stdlib_html_parser(spark, sample_dir):
    class VisibleTextParser(HTMLParser):
        text, is_hidden = "", False

        def handle_starttag(self, tag, attrs):
            self.is_hidden = tag in ("script", "style", "title")

        def handle_endtag(self, tag):
            self.is_hidden = False

        def handle_data(self, data):
            self.text += "" if self.is_hidden else data

    text_by_id = dict(
        html_extraction(spark, sample_dir).select("page_id", "text").collect()
    )
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        parser = VisibleTextParser()
        parser.feed(page["html"])
        parser.close()
        assert "".join(text_by_id[page["page_id"]].replace("*", "").split()) == "".join(
            parser.text.replace("*", "").split()
        )
