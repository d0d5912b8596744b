"""Test the minimum cut against brute force, and text extraction on pages with known content."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from tabflow.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from tabflow.llm.min_cut import min_cut_source_side
from tabflow.llm.queries import page_texts
from tabflow.llm.tables import PAGES
from tests.llm import support
from tests.llm.support import sort_rows, prose, make_partitioned_df

# The pages below are synthetic test data.
FIRST, LAST, OTHER = (prose(seed, 40) + "." for seed in range(3))
BODY_HTML = (
    f"<h1>Title</h1><p>{FIRST}<p>Ok<h2>Part</h2><ul><li>one<li>two</ul><p>{LAST}</p>"
)
EXPECTED_TEXT = f"Title {FIRST} Ok Part one two {LAST}"
MENU_HTML = "<ul>" + '<li><a href="/">Section name</a></li>' * 5 + "</ul>"
LAYOUTS = {
    "semantic tags": (
        f"<head><title>Site</title><style>p{{}}</style><script>a='</p><p>x'</script></head>"
        f"<header><h1>Site</h1><p>{OTHER}</p></header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}"
        f"<footer>{OTHER}</footer></article><aside><p>{OTHER}</aside></main><footer>{OTHER}"
    ),
    "class names": (
        f'<body class="has-sidebar"><div id="cookieNotice"><p>{OTHER}</div>'
        f'<div class="post-content tag-social">{BODY_HTML}</div><div class="side-bar">{OTHER}</div>'
        f'<div id="comments">{f"<div class=content><p>{OTHER}</div>" * 6}</div>'
    ),
    "no markup": f"<div><div>{MENU_HTML}</div><div>{BODY_HTML}</div><div>{MENU_HTML}</div><div>© Site</div></div>",
    "meaningless names": (
        f'<body><div class="x1"><p>{OTHER}</div><div class="x2">{BODY_HTML}</div>'
        f'<div class="x3">{f"<div><b>Reader</b><p>{OTHER}</div>" * 4}</div><div>{OTHER}</div>'
    ),
    "a table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td><a href=/>Imprint</a></table>",
    "a form around all": f"<form><nav>{MENU_HTML}</nav><div>{BODY_HTML}</div><button>Send</button></form>",
    "inserts in the article": "<article>"
    + BODY_HTML.replace(
        "<h2>", f'<div class="ad">{OTHER}</div><p hidden>{OTHER}</p><h2>'
    )
    + f"<form><label>Mail</label></form><section><article><p>{OTHER}</article></section></article>",
    "a layout named after its sidebar": (
        f'<div class="sidebar-right"><div>{BODY_HTML.replace("h1>", "h2>")}</div>'
        f'<div class="sidebar"><p>{OTHER}</div></div>'
    ),
    "a title above the marked body": (
        f"<div>{MENU_HTML}</div><div>"
        + BODY_HTML.replace("</h1>", '</h1><div class="story">')
        + "</div>"
    ),
    "a wrapper around each part": (
        f"<div>{MENU_HTML}</div><div><h1>Title</h1><div><div><p>{FIRST}</div><div><p>Ok</div></div>"
        f"<div><h2>Part</h2><ul><li>one<li>two</ul><div><p>{LAST}</div></div></div><p>{OTHER}"
    ),
    "teasers beside it": f"<article>{BODY_HTML}</article><div><article><p>{OTHER}</article></div>",
}


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return fit_block_classifier(PAGES.read(spark, data_dir))


def test_min_cut_cost_matches_brute_force():
    rng = random.Random(7)
    for _ in range(150):
        terminals = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(10)]

        def cost(labels):
            terminal_cost = sum(
                abs(t) for t, label in zip(terminals, labels) if (t > 0) != label
            )
            return terminal_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            )

        assert cost(min_cut_source_side(terminals, edges)) == min(
            map(cost, product([0, 1], repeat=7))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout, trained):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT
    assert extract_page_text(LAYOUTS[layout], trained) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "comment",
    [
        '<div><a href="/u">Reader</a></div><p>{}</p><a href="#">Reply</a>',
        "<h4>Reader</h4><p>{}</p>",
        "<p>{}</p><span>by a reader, 2 days ago</span>",
        "<p><b>Reader</b> {}</p>",
    ],
)
def test_drops_unmarked_comments_even_when_longer_than_article(comment, trained):
    thread = f"<div>{comment.format(OTHER)}</div>" * 12
    page = f"<div>{MENU_HTML}</div><div><div>{BODY_HTML}</div><div><h3>12 answers</h3>{thread}</div></div>"
    assert extract_page_text(page) == extract_page_text(page, trained) == EXPECTED_TEXT


def test_keeps_labelled_sections_inside_article_tag():
    sections = f"<div><b>Step</b><p>{FIRST}</p></div>" * 4
    assert (
        extract_page_text(f"<article><h1>Title</h1>{sections}")
        == "Title" + f" Step {FIRST}" * 4
    )


def test_handles_inline_markup_entities_and_whitespace():
    page = "<article><p> A<b>b</b>c &amp;lt; &eacute;&#x41;\n\t<a href=#>d</a><br>e<!-- f --> 1 < 2"
    assert extract_page_text(page) == "Abc &lt; éA d e 1 < 2"


def test_query_extracts_article_from_each_sample_page(spark, data_dir):
    expected = []
    for page_id, url, page in support.read_sample_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(page_texts(spark, data_dir).collect()) == sort_rows(expected)


def test_edge_case_rows_and_conflicting_columns(spark):
    cases = [
        (None, FIRST, FIRST),
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU_HTML}</nav>", ""),
        (3, f"<nav>{MENU_HTML}</nav>", ""),
        (4, f"</div><![odd]><article><p>{FIRST} &#{'9' * 5_000};</i>", f"{FIRST} �"),
        (5, "<div>" * 20_000 + FIRST, FIRST),
        (
            6,
            "<article>" + "<p>Line.</p><p class=ad>Buy</p>" * 10_000,
            ("Line. " * 10_000).strip(),
        ),
    ]
    pages_df = make_partitioned_df(
        spark, [case[:2] for case in cases], "page_id long, html string"
    )
    input_df = support.add_conflicting_columns(pages_df, "text", "pos", "col")
    actual = extract_main_text(input_df, fit_block_classifier(input_df)).collect()
    support.assert_conflicting_columns_preserved(actual)
    assert sort_rows((r.page_id, r.text) for r in actual) == sort_rows(
        c[::2] for c in cases
    )


def test_empty_table(spark):
    empty_df = make_partitioned_df(spark, [], "page_id long, html string")
    assert np.array_equal(fit_block_classifier(empty_df), PRIOR_WEIGHTS)
    assert extract_main_text(empty_df).collect() == []
