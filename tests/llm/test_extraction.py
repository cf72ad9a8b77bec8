"""Tests for leaf blocks, the BiLSTM labeller and main text extraction on unseen pages. Inline pages are synthetic."""

import html
import re

import numpy as np
import pytest

from hearthscope.llm.bilstm import BiLstm
from hearthscope.llm.extraction import (
    extract_main_text,
    load_labeller,
    predict_main_blocks,
    save_labeller,
    train_labeller,
)
from hearthscope.llm.html_blocks import extract_leaf_blocks
from hearthscope.llm.layouts import SyntheticPageGenerator
from tests.llm.corpora import collect_sorted, generate_text, with_conflicting_columns

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower fields had turned into a lake."
SECOND_PARAGRAPH = "Nobody was hurt. The council meets on Friday to decide who will pay for the new dam."
ARTICLE_HTML = (
    f"<h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
)
MENU_HTML = '<ul><li><a href="/">Front page</a><li><a href="/w">World</a><li><a href="/s">Sport</a></ul>'
COMMENT_HTML = (
    "<p>I have lived here for thirty years and have never seen anything like it.</p>"
)
SAMPLE_PAGES = [
    f"<header><h1>The Daily Example</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>3 thoughts</h2><article>{COMMENT_HTML}</article></section></main>'
    f"<aside><h3>About the author</h3><p>{generate_text(1, 30)}</p></aside><footer><p>Printed on recycled pixels.</p></footer>",
    f'<body class="has-sidebar"><div id="cookieBar">We value your privacy. <button>OK</button></div>'
    f'<div class="top-menu">{MENU_HTML}</div><div class="wrap"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="comment-list"><div>{COMMENT_HTML}</div></div><div id="sidebar"><p>{generate_text(2, 20)}</p></div></div>'
    '<div id="footer">Example Ltd, 1 High Street</div>',
    f'<article><header><h1>Flood in the valley</h1></header><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Boots on sale.</div>'
    f'<p>{SECOND_PARAGRAPH}</p><form><label>Get our letter</label><input></form><div class="comments">{COMMENT_HTML}</div></article>',
    f'<div class="with-sidebar"><article class="has-comments">{ARTICLE_HTML}<ol id="commentlist"><li>{COMMENT_HTML}</ol></article>',
    f'<form id="page"><div class="header">Daily</div><div class="content">{ARTICLE_HTML}</div><div class="footer">End</div>',
    f"<article>{ARTICLE_HTML}</article><div>{COMMENT_HTML}</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div>",
    ARTICLE_HTML,
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def main_text(page, labeller):
    return " ".join(
        block.text
        for block in predict_main_blocks([extract_leaf_blocks(page)], labeller)[0]
    )


@pytest.fixture(scope="module")
def labeller(spark, sample_data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "labeller.npz")
    save_labeller(
        spark,
        path,
        train_labeller(spark.read.parquet(str(sample_data / "sf0.001/pages.parquet"))),
    )
    return load_labeller(spark, path)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>un<b>brok</b>en <i>words</i><br>\n and&nbsp;lines<p>next",
            ["unbroken words and lines", "next"],
        ),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &bogus; 1 < 2",
            ["<p> &amp; éé &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT ><style>p{}</style>a<!-- <p>b --><![if x]>c',
            ["ac"],
        ),
        (
            '<p title="a > b" class=x>a</p><p hidden>b</p><div style="display: none"><p>c</div>d',
            ["a", "d"],
        ),
        ("<svg><g><text>a</svg><svg/>b</i></div>c<a href='", ["b", "c"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div><b>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_clean_blocks_from_edge_case_markup(page, expected):
    assert [block.text for block in extract_leaf_blocks(page)] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 5, 1]
    network = BiLstm(4, width=5, n_units=3)
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }
    features = rng.normal(size=(9, 4))
    labels = rng.random(9) < 0.5

    def loss():
        logits = network.logits(network.embed(features), lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(features, lengths, labels).items():
        direction = rng.normal(size=gradient.shape)
        base_loss = loss()
        network.weights[name] += 1e-7 * direction
        assert (loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3, abs=1e-7
        )


def test_network_uses_long_range_context_in_both_directions():
    rng, examples = np.random.default_rng(0), []
    for _ in range(600):
        start, stop = sorted(rng.choice(30, 2, replace=False))
        features = np.zeros((30, 1), np.float32)
        features[[start, stop]] = 1
        examples.append((features, (np.arange(30) >= start) & (np.arange(30) <= stop)))
    network = BiLstm(1)
    network.fit(examples[:500], epochs=12)
    correct = [
        (network.logits(network.embed(features), [30]) > 0) == labels
        for features, labels in examples[500:]
    ]
    assert np.mean(correct) > 0.99


@pytest.mark.parametrize("page", SAMPLE_PAGES, ids=range(len(SAMPLE_PAGES)))
def test_extracts_article_from_unseen_sites(labeller, page):
    assert (
        main_text(page, labeller)
        == f"Flood in the valley {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_labels_blocks_accurately_on_unseen_layouts(labeller):
    generator = SyntheticPageGenerator(
        [generate_text(seed, 80, "br") for seed in range(200)], seed=99
    )
    blocks, labels = zip(*(generator.labelled_page() for _ in range(300)))
    predicted_ids = {
        id(block) for page in predict_main_blocks(blocks, labeller) for block in page
    }
    correct = [
        (id(block) in predicted_ids) == label
        for page in zip(blocks, labels)
        for block, label in zip(*page)
    ]
    assert np.mean(correct) > 0.985


def test_extracts_exact_article_text_from_unseen_sample_pages(
    spark, sample_data, labeller
):
    pages_df = spark.read.parquet(str(sample_data / "sf0.1/pages.parquet"))
    for row in (
        extract_main_text(pages_df, labeller).join(pages_df, "page_id").collect()
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == " ".join(html.unescape(article).split())


def test_extraction_handles_edge_case_rows(spark, labeller):
    paragraphs = [generate_text(seed, 12) for seed in range(10_000)]
    long_page = (
        f"<nav>{MENU_HTML}</nav><article>"
        + "".join(f"<p>{text}" for text in paragraphs)
        + "</article><footer>end"
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU_HTML}</nav>"),
        (4, "u", long_page),
        *[(None, "u", FIRST_PARAGRAPH)] * 2,
    ]
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (3, "u", ""),
        (4, "u", " ".join(paragraphs)),
        *[(None, "u", FIRST_PARAGRAPH)] * 2,
    ]
    assert collect_sorted(
        row[:3] for row in extract_main_text(pages(spark, rows), labeller).collect()
    ) == collect_sorted(expected)
    assert extract_main_text(pages(spark, []), labeller).collect() == []


def test_empty_input_still_trains_usable_labeller(spark):
    synthetic_labeller = train_labeller(pages(spark, []), n_layouts=600)
    assert (
        main_text(SAMPLE_PAGES[0], synthetic_labeller)
        == f"Flood in the valley {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_learns_site_specific_class_names_from_ground_truth(spark):
    def make_page(seed):
        parts = [
            f'<div class="zx">{generate_text(seed, 20)}</div>',
            f'<div class="qq">{generate_text(-seed - 1000, 20)}</div>',
        ]
        return "".join(parts[:: 1 if seed % 2 else -1]), generate_text(seed, 20)

    training_df = spark.createDataFrame(
        list(map(make_page, range(100))), "html string, truth string"
    )
    site_labeller = train_labeller(
        training_df, main_text_col="truth", n_layouts=0, epochs=20
    )
    assert [main_text(make_page(seed)[0], site_labeller) for seed in (500, 501)] == [
        make_page(seed)[1] for seed in (500, 501)
    ]
