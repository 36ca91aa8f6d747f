"""Tests for the HTML functions, using handwritten markup and a reference traversal of random element trees."""

import random
import re
from dataclasses import dataclass, field
from html import escape

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size

from deedhouse.functions import html


def apply(spark, pages, column_fn):
    df = spark.createDataFrame(
        pa.table({"n": range(len(pages)), "html": pa.array(pages, pa.string())})
    )
    preprocessed_df = df.withColumn("html", html.preprocess_html(col("html")))
    return [
        value
        for _, value in sorted(
            preprocessed_df.select("n", column_fn(col("html"))).collect()
        )
    ]


def test_visible_text(spark):
    expected = {
        "<!DOCTYPE html><p>a<b>b</b>\r\n\tc</p>": "ab c",
        "a<BR>b<br/> <br class=x>c": "a\nb\nc",
        "<table><tr><th>a</th><td>b</td></tr><tr><td>&nbsp;</td></tr><TR><TD>c</TD ></TR></table>": "a b\nc",
        "a<!-- <script> -->b<script>if (a<b) '</p><!--'</script>c<STYLE x='>'>p > b {}</STYLE >d": "abcd",
        "&amp;lt; &lt;b&gt; &quot;&apos; &#201;&#xe9;&#X1F3E0; &#38;amp;": "&lt; <b> \"' Éé🏠 &amp;",
        **{
            text: text
            for text in ["&copy; &AMP; &amp a & b", "&#; &#0; &#xD800; &#99999999999;"]
        },
        "a&#160;&#32; &#10;b $1 \\": "a b $1 \\",
        """<a title="x > y" data-b='<!--' id=z>link</a> 1 < 2 > 0""": "link 1 < 2 > 0",
        "<scripted>kept</scripted><bright>too": "kepttoo",
        "text <!-- never closed": "text",
        "": "",
        None: None,
    }
    assert apply(spark, list(expected), html.visible_text) == list(expected.values())


def test_id_and_class_matching_is_exact_and_case_sensitive(spark):
    page = """
        <i class="datum">1</i><i class="DatumHeader">2</i><i data-class="Datum">3</i><i title="class='Datum'">4</i>
        <I CLASS = 'wide  Datum'>5</I><i class=Datum>6</i><i title="a>b" class="Datum x">7</i>
        <i x="<i class=Datum>">8</i>
        <p id="Parcel Notes">9</p><p id="parcel">10</p><p hidden id=Parcel>11</p><p id="Parcel">12</p>"""
    assert apply(
        spark, [page], lambda page: html.find_elements_by_class(page, "Datum")
    ) == [["5", "6", "7"]]
    pages = [
        page,
        '<p id="Parcel"></p>',
        '<input id="Parcel"><p>after</p>',
        '<div id="Parcel">open',
        "<p>none</p>",
    ]
    assert apply(
        spark, pages, lambda page: html.find_element_by_id(page, "Parcel")
    ) == ["11", "", "", "open", None]


def test_very_long_pages_do_not_cause_overflow(spark):
    rows = "<tr><td><b>cell</b> &amp; more</td></tr>" * 30_000
    page = f'<form id="F"><table>{rows}</table><table><tr><td><center><table>{rows}</table></center></td></tr></table>'

    def count_rows(page):
        grid = html.find_element_by_path(
            page, "F", ["table", "tr", "td", "center", "table"]
        )
        return size(html.find_elements_by_tag(grid, "tr"))

    assert apply(spark, [page], count_rows) == [30_000]
    assert apply(spark, [page], html.visible_text) == [
        "\n".join(["cell & more"] * 60_000)
    ]


@pytest.mark.parametrize("depth", [1, 25, 100, 1000])
def test_handles_deep_nesting_before_and_inside_target(spark, depth):
    def nest(text, tag="div"):
        return f"<{tag}>" * depth + text + f"</{tag.upper()}>" * depth

    page = f'{nest("x")}<div id="Parcel" class="Datum">{nest("Elm")}</div>FOOTER'
    assert apply(
        spark,
        [page],
        lambda page: html.visible_text(html.find_element_by_id(page, "Parcel")),
    ) == ["Elm"]
    assert apply(
        spark,
        [page],
        lambda page: html.extract_visible_texts(
            html.find_elements_by_class(page, "Datum")
        ),
    ) == [["Elm"]]

    row = f"<tr><td>{nest('a', 'td')}</td><td>b</td></tr>"
    page = f'<form id="F">{nest("<table><tr><td>no</td></tr></table>")}<table>{row}</table></form>'
    assert apply(
        spark,
        [page],
        lambda page: html.row_cells(html.find_element_by_path(page, "F", ["table"])),
    ) == [["a", "b"]]


def test_void_element_has_no_content_regardless_of_tag_length(spark):
    page = f'<input value="{"x" * 20_000}" id="Parcel"><p>after</p>'
    assert apply(
        spark, [page], lambda page: html.find_element_by_id(page, "Parcel")
    ) == [""]


def test_handles_unmatched_and_missing_end_tags(spark):
    rows = [
        "</td><td><b>a</b></td></td><td>b</td>",
        "<td><b>a</b><td>b",
        "<td>1 <2 a<b c</td>",
    ]
    assert apply(spark, rows, html.row_cells) == [
        ["a", "b"],
        ["a", "b"],
        ["1 <2 a<b c"],
    ]


@dataclass
class Element:
    tag: str
    id: str | None = None
    classes: list[str] = field(default_factory=list)
    children: list = field(default_factory=list)

    def elements(self):
        return [child for child in self.children if isinstance(child, Element)]

    def walk(self):
        yield self
        for child in self.elements():
            yield from child.walk()

    def raw_text(self):
        inner_text = "".join(
            child.raw_text() if isinstance(child, Element) else child
            for child in self.children
        )
        return inner_text + {"tr": "\n", "br": "\n", "td": " "}.get(self.tag, "")

    def text(self):
        lines = (
            re.sub(" +", " ", line).strip() for line in self.raw_text().split("\n")
        )
        return "\n".join(filter(None, lines))


def random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.15:
        return rng.choice([Element("br"), "a", " b  c ", "<é>", "&amp;", "it's"])
    return Element(
        rng.choice(["div", "div", "span", "tr", "td"]),
        rng.choice([None, None, "Root", "root", "Root 2"]),
        rng.sample(["Datum", "DatumX", "datum", "wide"], rng.randint(0, 2)),
        [random_tree(rng, depth - 1) for _ in range(rng.randint(0, 3))],
    )


def render(rng, node):
    noise = rng.choice(
        [
            "",
            "",
            "",
            '<!-- <div id="Root"> -->',
            "<script>'<td class=Datum></div>'</script>",
        ]
    )
    if not isinstance(node, Element):
        return noise + escape(node).replace(" ", rng.choice([" ", "\n", "&nbsp;"]))
    case_fn = rng.choice([str.upper, str.lower])
    quote = rng.choice("\"'")
    title = rng.choice(["", "", "a>b", "<div id=Root>"])
    attributes = {"id": node.id, "class": " ".join(node.classes), "title": title}
    rendered_attrs = [
        f" {case_fn(name)}={quote}{value}{quote}"
        for name, value in attributes.items()
        if value
    ]
    start_tag = f"{noise}<{case_fn(node.tag)}{''.join(rng.sample(rendered_attrs, len(rendered_attrs)))}>"
    if node.tag == "br":
        return start_tag
    return (
        start_tag
        + "".join(render(rng, child) for child in node.children)
        + f"</{node.tag}>"
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    trees = [
        Element("body", children=[random_tree(rng, 6) for _ in range(3)])
        for _ in range(300)
    ]
    return trees, [render(rng, tree) for tree in trees]


def first_text(elements):
    return next((element.text() for element in elements), None)


def test_find_elements_by_class_matches_tree_traversal(spark, documents):
    trees, pages = documents
    expected = [
        [element.text() for element in tree.walk() if "Datum" in element.classes]
        for tree in trees
    ]
    assert (
        apply(
            spark,
            pages,
            lambda page: html.extract_visible_texts(
                html.find_elements_by_class(page, "Datum")
            ),
        )
        == expected
    )


def test_find_element_by_id_matches_tree_traversal(spark, documents):
    trees, pages = documents
    expected = [
        first_text(element for element in tree.walk() if element.id == "Root")
        for tree in trees
    ]
    assert (
        apply(
            spark,
            pages,
            lambda page: html.visible_text(html.find_element_by_id(page, "Root")),
        )
        == expected
    )


def test_find_element_by_path_matches_tree_traversal(spark, documents):
    trees, pages = documents
    path = ["div", "td"]

    def get_text_at_path(tree):
        matches = [element for element in tree.walk() if element.id == "Root"]
        for tag in path:
            matches = [
                child
                for element in matches
                for child in element.elements()
                if child.tag == tag
            ]
        return first_text(matches)

    expected = [get_text_at_path(tree) for tree in trees]
    assert any(expected)
    assert (
        apply(
            spark,
            pages,
            lambda page: html.visible_text(
                html.find_element_by_path(page, "Root", path)
            ),
        )
        == expected
    )
