"""Tests for HTML parsing, tree model inference and main-text extraction on held-out pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.html.extraction import (
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from ordermill.llm.html.layouts import compose_page, generate_synthetic_pages
from ordermill.llm.html.outline import TEXT_TAG, outline_of
from ordermill.llm.html.tree_model import FEATURE_BUCKETS, Forest, TreeModel
from tests.llm.corpora import generate_text, with_clashing_columns

# Hand-written page templates filled with a synthetic article, notices and reader comments.
BLOCKS = [
    "Harbour reopens after the storm",
    generate_text(1, 70),
    "Short one.",
    generate_text(2, 45),
    generate_text(3, 30),
]
PARTS = {
    "headline": BLOCKS[0],
    "paragraphs": "".join(f"<p>{block}</p>" for block in BLOCKS[1:]),
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS[1:]),
    "loose": "<br>\n<br>".join(BLOCKS[1:]),
    "links": "<ul>"
    + "".join(f'<li><a href="/">Section {n}</a></li>' for n in range(6))
    + "</ul>",
    "replies": "".join(
        f"<div><b>user{n}</b><p>{generate_text(10 + n, 90)}</p></div>" for n in range(7)
    ),
    "blurb": generate_text(20, 35),
}
PAGES = {
    "semantic": """<title>{headline} - Daily</title>
        <header><h1>Daily</h1><nav>{links}</nav></header>
        <main><article><header><h1>{headline}</h1></header>{paragraphs}<aside><p>{blurb}</p></aside>
        </article><section id="comments"><h2>7 comments</h2>{replies}</section></main>
        <footer><p>{blurb}</p></footer>""",
    "class names": """<body class="single has-sidebar">
        <div class="cookieNotice"><p>{blurb}</p></div>
        <div id="wrap"><div class="left-menu">{links}</div><div class="post"><h1>{headline}</h1>
        <div class="post-body">{paragraphs}<div class="ad-inline">{blurb}</div></div>
        <div class="comments">{replies}</div></div>
        <div class="sidebar"><p>{blurb}</p></div></div>""",
    "no hints": """<title>{headline}</title><div class="x1">{links}</div><div class="x2"><div>
        <h1>{headline}</h1>{divs}</div><div><h3>Readers say</h3>{replies}</div></div>
        <div class="x3"><p>{blurb}</p><form><input><button>Join</button></form></div>""",
    "table": """<table><tr><td colspan=2><a href="/">Daily</a><tr><td>{links}<td><h1>{headline}</h1>
        {paragraphs}<tr><td colspan=2>Copyright Daily. <a href="/c">Contact</a></table>""",
    "line breaks": """<div id="nav">{links}</div><div id="content"><h1>{headline}</h1>{loose}</div>
        <div id="footer">{blurb}</div>""",
    "flat": "<nav>{links}</nav><h1>{headline}</h1>{paragraphs}<footer>{blurb}</footer>",
    "fragment": "<h1>{headline}</h1>{paragraphs}",
}


@pytest.fixture(scope="module")
def model(session):
    return train_extractor(generate_synthetic_pages(session))


def extract_text_blocks(page):
    return [node.text for node in outline_of(page).nodes if node.tag == TEXT_TAG]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t &amp; &#233;&lt;p&gt;<p>b", ["a bold & é<p>", "b"]),
        ('<script>var t="</p><p>x";</script><!-- <p>y --><style>p{}</style>z', ["z"]),
        ("one<br>line<br/> <br>next<hr>last", ["one line", "next", "last"]),
        (
            '<div title="a>b">x<ul><li>y<li>z</ul>w</span></div></div>',
            ["x", "y", "z", "w"],
        ),
        ("<svg><title>icon</title><text>7</text></svg><svg/>shown", ["shown"]),
        pytest.param(
            "<p>cut off " + "<a " * 100_000, ["cut off"], id="unfinished tags"
        ),
        pytest.param(
            "1 < 2 &#" + "9" * 5_000, ["1 < 2 \ufffd"], id="overlong reference"
        ),
    ],
)
def test_parses_text_blocks(page, blocks):
    assert extract_text_blocks(page) == blocks


@given(
    st.lists(
        st.sampled_from([*'<>/&#;![]-= "ap', "<p>", "<li>", "</a>", "<![", "<svg>"])
    )
)
def test_arbitrary_input_parses_to_valid_tree(model, fragments):
    outline = outline_of("".join(fragments))
    assert all(node.parent < index for index, node in enumerate(outline.nodes))
    assert len(predict_main_texts([outline], model)) == 1


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 1, 1, 0, 4, 6, 6])
    depths = np.array([0, 1, 2, 2, 1, 2, 0, 1])
    features = Ragged.of_lengths(np.arange(8), [1] * 8)
    forest = Forest(parents, depths, np.array([0, 0, 1, 1, 0, 1, 0, 1]), features)
    model = TreeModel(rng.normal(size=FEATURE_BUCKETS), rng.normal(size=(2, 2, 2)))

    states = np.array(list(product([0, 1], repeat=8)))
    pair_counts = np.zeros((len(states), 2, 2, 2))
    for child in np.flatnonzero(depths):
        pair_counts[
            range(256),
            forest.is_leaf[child],
            states[:, parents[child]],
            states[:, child],
        ] += 1
    probs = np.exp(
        states @ model.weights[:8] + np.tensordot(pair_counts, model.coupling, 3)
    )
    probs /= probs.sum()

    assert model.marginals(forest) == pytest.approx(probs @ states)
    weights_grad, coupling_grad = model.gradient(forest, states[100])
    assert weights_grad[:8] == pytest.approx(states[100] - probs @ states)
    assert coupling_grad == pytest.approx(
        pair_counts[100] - np.tensordot(probs, pair_counts, 1)
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_hand_written_pages(model, layout):
    [text] = predict_main_texts([outline_of(PAGES[layout].format(**PARTS))], model)
    assert text.splitlines() == BLOCKS


def test_held_out_accuracy(model):
    pages, expected = zip(*map(compose_page, range(10**6, 10**6 + 300)))
    actual = set(
        "\n".join(predict_main_texts(list(map(outline_of, pages)), model)).split()
    )
    expected = set("\n".join(expected).split())
    assert len(actual & expected) > 0.98 * max(len(actual), len(expected))


def test_training_labels_determine_extracted_text(spark):
    def make_page(n):
        return f"<article><p>{generate_text(n, 40)}</p></article><aside><p>{generate_text(-n - 99, 9)}</p></aside>"

    rows = [(make_page(n), generate_text(-n - 99, 9)) for n in range(40)] + [
        (None, "x"),
        ("<p>y", None),
    ]
    aside_model = train_extractor(
        spark.createDataFrame(rows, "html string, main_text string"), 30
    )
    assert predict_main_texts([outline_of(make_page(50))], aside_model) == [
        generate_text(-149, 9)
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    paragraphs = [generate_text(n, 60) for n in range(3_000)]
    rows = [
        (1, "u", None, ""),
        (1, "u", None, ""),
        (None, None, "", ""),
        (2, "u", f"<nav>{PARTS['links']}</nav>", ""),
        (3, "u", "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        (
            4,
            "u",
            "<div>" * 3_000 + PAGES["fragment"].format(**PARTS),
            "\n".join(BLOCKS),
        ),
        (5, "u", generate_text(1, 50), generate_text(1, 50)),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    pages_df = with_clashing_columns(pages_df)
    assert extract_main_text(pages_df, model).collect() == [
        (*row[:2], row[3]) for row in rows
    ]
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_extracts_article_text_from_sample_pages(spark, shop):
    expected = []
    for page in (
        queries.read_corpus_table(spark, shop, "pages").orderBy("page_id").collect()
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert queries.page_texts(spark, shop).orderBy("page_id").collect() == expected
