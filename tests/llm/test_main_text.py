"""Tests for HTML leaf blocks, the conditional random field and extraction from synthetic pages."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertrail.llm.crf import ChainModel, marginals
from ordertrail.llm.html_blocks import parse_page
from ordertrail.llm.main_text import (
    block_labels,
    extract_main_text,
    main_text,
    train_extractor,
)
from tests.comparison import assert_same_multiset, to_tuples
from tests.llm.corpus import create_pages_df, generate_text

TITLE = "Tides explained"
PARAGRAPHS = [
    generate_text(1, 60) + ".",
    "Short one.",
    generate_text(2, 35) + ".",
    generate_text(3, 80) + ".",
]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
MENU = '<ul><li><a href="/">Home</a><li><a href="/sea">Sea</a></ul>'
BOILERPLATE = f"<p>{generate_text(4, 45)}.</p><p>{generate_text(5, 12)}.</p>"
HTML_FRAGMENTS = "<p> </p> <li> <ul> <td> <tr> <b> </b> <a> </a> <svg> </svg> <h1> </body> < ' x &".split()

# Layouts that do not appear in the training data.
LAYOUTS = {
    "semantic": f"<header>{MENU}</header><main><article>{ARTICLE}</article><aside>{BOILERPLATE}</aside>"
    f"</main><form>{BOILERPLATE}</form><footer>{BOILERPLATE}</footer>",
    "classes": f'<div class="siteNav">{MENU}</div><div id="cookie-bar">{generate_text(6, 20)}.</div>'
    f'<div class="post-body">{ARTICLE}</div><div class="user_comments">{BOILERPLATE * 5}</div>',
    "clutter inside": f'<article>{ARTICLE}<div class="sponsored">{BOILERPLATE}</div>'
    f'<div id="comments">{BOILERPLATE}</div></article>',
    "anonymous": f"<div>{MENU}</div><div><div>{ARTICLE}</div><div>{BOILERPLATE}</div></div>"
    "<div>&copy; Nobody</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{generate_text(7, 9)}</table>",
}


@pytest.fixture(scope="module")
def model(spark) -> ChainModel:
    return train_extractor(
        create_pages_df(spark, [(1, None, None), (None, None, "<main><p>Only</p>")])
    )


def blocks(html: str) -> list[str]:
    return [block.text for block in parse_page(html).blocks]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a <b>b</b>c\n d<br>e<p>f", ["a bc d e", "f"]),
        ("<div>a<p>b</p>c</div>d", ["a", "b", "c", "d"]),
        ('<script>var t="</p>";</script><STYLE>p{}</STYLE><!-- <p>x -->y', ["y"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#xE9; &copy 1 < 2", ["<b> &amp; éé © 1 < 2"]),
        ('<p title="a>b">c<span hidden>d</span><i style="display: none">e</i>', ["c"]),
        ("<title>t</title><svg><text>s</text></svg><select><option>o</select>x", ["x"]),
        ("<b><p>a</b>b</p><![odd]>c<a href=", ["ab", "c"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_blocks_contain_only_visible_text(html, expected):
    assert blocks(html) == expected


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>", "</p>", "<script ", "<li><b>"]
)
def test_parses_pathological_markup_in_one_pass(piece):
    assert blocks("x" + piece * 50_000) == ["x"]


@settings(deadline=None, max_examples=300)
@given(pieces=st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_main_text_returns_string_for_malformed_html(model, pieces):
    assert isinstance(main_text("".join(pieces), model), str)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    labellings = np.array(list(product([False, True], repeat=7)))
    same_label = labellings[:, 1:] == labellings[:, :-1]
    for _ in range(30):
        unary_scores = rng.normal(size=7)
        couplings = rng.normal(size=2)
        links = rng.integers(2, size=7)
        scores = labellings @ unary_scores + same_label @ couplings[links[1:]]
        crf = ChainModel(
            dict(zip("abcdefg", unary_scores.tolist())), couplings.tolist()
        )
        assert crf.decode("abcdefg", links) == list(labellings[scores.argmax()])
        probs = np.exp(scores) / np.exp(scores).sum()
        node_marginals, edge_marginals = marginals(
            unary_scores[:, None], couplings[links][:, None]
        )
        assert node_marginals.ravel() == pytest.approx(probs @ labellings)
        assert edge_marginals.ravel() == pytest.approx(probs @ same_label)


def test_explicit_labels_override_semantic_markup():
    def parse_labels(html: str) -> list:
        return block_labels(parse_page(html))

    assert parse_labels("<article>a<nav>b</nav></article><div>c</div>") == [
        True,
        False,
        False,
    ]
    assert parse_labels('<article>a</article><div data-label="main">c</div>') == [
        False,
        True,
    ]
    assert parse_labels("<div>a</div>") == []


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    html = (
        f"<html><head><title>{TITLE} - Seafarer</title></head><body>{LAYOUTS[layout]}"
    )
    assert main_text(html, model).split("\n\n") == [TITLE, *PARAGRAPHS]


def test_extracts_edge_case_pages_without_truncation(spark, model):
    paragraphs = [generate_text(seed, 40) for seed in range(3000)]
    long_page = (4, "u", "<article><p>" + "<p>".join(paragraphs))
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", f"<nav>{MENU}</nav>"),
        long_page,
        long_page,
    ]
    assert_same_multiset(
        to_tuples(extract_main_text(create_pages_df(spark, rows), model).toArrow()),
        [
            (1, None, ""),
            (None, "u", ""),
            (3, "u", ""),
            *[(4, "u", "\n\n".join(paragraphs))] * 2,
        ],
    )
