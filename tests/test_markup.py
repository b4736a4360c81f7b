"""Tests for parsing a single HTML page. The malformed markup here is synthetic."""

import random
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.functions import elements, links
from gleanery.functions.elements import own_text, rendered_text, stripped_text
from gleanery.functions.markup import build_outline
from gleanery.operators.extraction import extract
from gleanery.profiles import Profile


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression over the given string columns."""

    def evaluate_sql(sql, **columns):
        table = pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
        return [
            row[0] for row in spark.createDataFrame(table).selectExpr(sql).collect()
        ]

    return evaluate_sql


@pytest.fixture
def read(evaluate):
    def extract_matches(html, selector, extractor=rendered_text):
        sql = f"transform({elements.select_all('page', selector)}, one -> {extractor('one')})"
        return evaluate(sql, page=[build_outline(html)])[0]

    return extract_matches


@pytest.fixture
def resolve(evaluate):
    targets = links.resolve_hrefs("base", "array(href)")
    sql = (
        f"transform(array({links.parse_base_url('address')}), base -> {targets})[0][0]"
    )
    return lambda base_url, href: evaluate(sql, address=[base_url], href=[href])[0]


@pytest.mark.parametrize(
    ("html", "selector", "texts"),
    [
        ("<DIV dir=ltr CLASS='x  b\ta'>1</div><div class=a>2</div>", "div.a.b", ["1"]),
        ('<div class="A">1</div><div data-class="a">2</div>', ".a", []),
        ('<div class="a" class="b">1</div>', ".b", []),
        ('<div title="a>b" class="a">1</div>', ".a", ["1"]),
        ("<div><div><a>1</a></div></div><a>2</a>", "div a", ["1"]),
        ("<div>1<div>2</div>3</div>", "div", ["1\n2\n3", "2"]),
        ("<div>1</div>", "div div", []),
        ("<!-- <p>1</p> --><script>'<p>2'</script><style><p></style><p>3", "p", ["3"]),
        ("<!--><p>1<!-- <p>2", "p", ["1"]),
        ("<p>1<script>a<b", "p", ["1"]),
        ("<noscript><p>1</p></noscript><template><p>2</p></template>", "p", ["1"]),
        ("<p><b>1<p>2<div>3</div>", "p", ["1", "2"]),
        ("<div>1</p>2</br>3</div>", "div", ["1\n2\n3"]),
        (
            "<ul><li>1<ul><li>2<li>3</ul><li><p>4<li>5</ul>6",
            "li",
            ["1\n2\n3", "2", "3", "4", "5"],
        ),
        ("<h2>1</h3>2<h2>3<h4>4", "h2", ["1", "3"]),
        ("<a>1<a>2", "a", ["1", "2"]),
        ("<span><div>1</span>2</div>", "div", ["12"]),
        ("<div/>1</div>2", "div", ["1"]),
        ("<body><div>1</body></html>2", "div", ["12"]),
        ("<table><td>1<td>2<tr><td>3</table>4", "table tr", ["12", "3"]),
        ("<div><table><tr><td>1</div>2</table>3</div>4", "div", ["12\n3"]),
        ("<tr><td>1</td></tr>", "td", []),
        ("<p>1 < 2 &lt; 3&nbsp;&nbsp;&#xF1;&oacute; &amp", "p", ["1 < 2 < 3 ñó &"]),
        ("<p>\t a\r\n b <br> <br> c\x1f</p>", "p", ["a b\nc\x1f"]),
        ("<div>a<section>b</section><span>c</span></div>", "div", ["abc"]),
        ('<a href="1">1</a><a href="2>', "a", ["1"]),
        ("<p>1</p", "p", ["1"]),
        (f"<h2>T{'<span>' * 5000}</h2><div>footer</div>", "h2", ["T"]),
        ("<svg><title/><style/><title>i</title></svg><h2>T</h2>", "h2", ["T"]),
        ("<p>1<script/><p>2</script>3", "p", ["13"]),
        ("<li><a href=x><p>A</a> [12]", "li a", ["", "A"]),
        ("<li><a href=x><p>A</a> [12]", "li", ["A [12]"]),
        ("<a><table><td>1</a>2</table>", "a", ["12"]),
        (
            "<p>a <textarea><b>kept&amp;</textarea> <title>b</title>",
            "p",
            ["a <b>kept& b"],
        ),
        (f"<p>&#{'9' * 5000};", "p", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parsing_matches_browser_behavior(read, html, selector, texts):
    assert read(html, selector) == texts


def test_rendered_stripped_and_own_text(read):
    html = "<table><tr><td> 2019 <i>circa</i> -06 <!-- x --> a </b> b</td>"
    assert read(html, "td", rendered_text) == ["2019 circa -06 a b"]
    assert read(html, "td", stripped_text) == ["2019circa-06a  b"]
    assert read(html, "td", own_text) == ["2019-06a  b"]


def test_query_parameter_names_are_not_decoded_as_entities(read):
    html = '<a href="?a=1&amp;b&copy=2&region=3&#38;c&copy;&amp">'
    assert read(html, "a", elements.href) == ["?a=1&b&copy=2&region=3&c©&"]


def test_page_content_cannot_inject_outline_nodes(read):
    html = """<p class='x<.y' href='<@z'>&lt;)p 1;&lt;(a 9;&lt;"</p>"""
    assert read(html, "p") == ['<)p 1;<(a 9;<"'] and read(html, "p", elements.href) == [
        "<@z"
    ]
    assert read(html, "a") == read(html, ".x") == read(html, ".y") == []


def test_label_and_value_cells_require_exact_class_and_order(spark):
    html = """<table class="ds-includeSet-table"><tr><th>Campo
        <tr><td class="word-break">x<td class="label-cell"> a <td class="word-break big">y
            <td class="word-break">z <i>i</i>
        <tr><td class="label-cell big">b<td class="word-break">w</table>"""
    page = spark.createDataFrame(pa.table(dict(html=[html], address=[""])))
    assert list(map(tuple, extract(page, ["record_rows"]).first().record_rows)) == [
        ([], None, None, None),
        (["x", "a", "y", "zi"], " a ", "z i", "z"),
        (["b", "w"], None, None, None),
    ]


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>", "<b></i>", "<div><li>", "<b><td>", "<", "<a x='", "<!--", "&"]
    + ["<b><div></b>", "<a><div>", "<svg><title/>", "<title/>", "<title "],
)
def test_pathological_markup_parses_in_linear_time(read, unit):
    started = time.perf_counter()
    assert len(read("<main>" + unit * 50_000, "main")) == 1
    assert time.perf_counter() - started < 10


_MARKUP_FRAGMENTS = [
    *"<>'\"&x \n\0",
    "</",
    "<!--",
    "-->",
    "&#",
    "<a href=",
    "<script>",
    "</script>",
]
_MARKUP_FRAGMENTS += [
    "<p>",
    "</p>",
    "<li>",
    "<table>",
    "<td>",
    "</table>",
    "<b>",
    "</b>",
    "<a>",
    "</a>",
]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(_MARKUP_FRAGMENTS)).map("".join))
def test_outline_is_well_nested_for_any_markup(html):
    open_elements = []
    for bracket, element in re.findall(r"<([()])([^<]*)", build_outline(html)):
        if bracket == "(":
            open_elements.append(element)
        else:
            assert open_elements.pop() == element and element not in open_elements
    assert not open_elements


def test_rendered_text_normalizes_whitespace_for_any_markup(evaluate):
    pages = [
        build_outline("".join(random.Random(n).choices(_MARKUP_FRAGMENTS, k=n % 40)))
        for n in range(1000)
    ]
    matches_sql = f"{elements.select_all('page', 'p')} || {elements.select_all('page', 'table tr td')}"
    for text in sum(
        evaluate(
            f"transform({matches_sql}, one -> {rendered_text('one')})", page=pages
        ),
        [],
    ):
        assert text == text.strip() and "  " not in text and "\n\n" not in text


@pytest.mark.parametrize(
    ("href", "target"),
    [
        ("g", "http://a/b/c/g"),
        ("./g/", "http://a/b/c/g/"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("/x//ñ y?#", "http://a/x//ñ y?#"),
        (" https://h/a/./b/../c\n", "https://h/a/c"),
        ("mailto:a@example.org", "mailto:a@example.org"),
    ],
)
def test_links_resolve_without_reencoding(resolve, href, target):
    assert resolve("http://a/b/c/d;p?q#f", href) == target


def test_links_are_unchanged_without_absolute_base_url(resolve):
    assert [resolve(base_url, "../g") for base_url in (None, "b/c", "http://a")] == [
        "../g",
        "../g",
        "http://a/g",
    ]


def test_profile_rejects_unsupported_selectors():
    with pytest.raises(ValueError, match="title"):
        Profile(title="div > h1")
