"""Tests for HTML block parsing, LSTM gradients and extraction on held-out synthetic pages."""

import html
import re

import numpy as np
import pytest

from candlehouse.llm import queries
from candlehouse.llm.block_features import block_features
from candlehouse.llm.block_labeller import BlockLabeller
from candlehouse.llm.html_blocks import extract_leaf_blocks
from candlehouse.llm.html_extraction import (
    default_labeller,
    extract_main_text,
    fit_labeller,
    main_texts,
)
from candlehouse.llm.page_layouts import generate_synthetic_pages
from tests.helpers import get_executed_plan, collect_sorted
from tests.llm.samples import random_text, table, with_conflicting_columns

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
# Hand-written layouts that the training page generator never produces.
LAYOUTS = [
    "<header><h1>Daily Site</h1><nav><ul>{links}</ul></nav></header><main><article>{article}"
    "</article><section id=comments><h2>Comments</h2><article><p>{other}</p></article></section>"
    "</main><aside><p>{other}</p></aside><footer><p>{other}</p></footer>",
    '<div class="cookie-banner">{other}</div><div id="topMenu"><ul>{links}</ul></div>'
    '<div class="wrap"><div class="post-body">{article}</div><div class="sidebar-right">'
    '<p>{other}</p></div></div><div class="comment-thread"><p>{other}</p><p>{other}</p></div>',
    '<div class="x1"><ul>{links}</ul></div><div class="x2">{article}</div>'
    '<div class="x3"><ul>{links}</ul></div><div class="x4">&copy; 2031 Some Site</div>',
    "<table><tr><td><ul>{links}</ul></td><td>{article}</td></tr></table>"
    "<form><p>{other}</p><input name=mail></form>",
    "<article>{article}<div class='ad'>{other}</div><aside>{other}</aside></article>",
    "<form id=pageForm><ul>{links}</ul><div>{article}</div><footer>{other}</footer></form>",
    '<div class="has-sidebar"><div class="post comments-open">{article}</div>'
    '<div class="sidebar">{other}</div></div>',
    "{article}",
]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;e<P>&lt;f&gt; &amp;amp; &#233;",
            ["a bc d e", "<f> &amp; é"],
        ),
        (
            '<script>x="</p>"</SCRIPT >a<style>p{}</style><!-- <p>b --><title>c</title>',
            ["a"],
        ),
        (
            '<div title="a>b" data-x=it\'s>1 < 2<br>3</div></span></div>4',
            ["1 < 2", "3", "4"],
        ),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><svg><text>c</text></svg>d',
            ["d"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + '<a b="' * 50_000, ["deep"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000}; &#0; &#128578;", ["A \ufffd \ufffd 🙂"]),
    ],
    ids=range(7),
)
def test_extracts_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    features = block_features(
        [extract_leaf_blocks(page) for page, _ in generate_synthetic_pages(3, seed=1)]
    )
    rng = np.random.default_rng(0)
    labeller = BlockLabeller()
    labels = rng.integers(2, size=len(features.paths))
    labeller.weights = {
        n: rng.normal(0, 0.2, w.shape) for n, w in labeller.weights.items()
    }
    for name, gradient in labeller.gradients(features, labels).items():
        base_weights, losses = labeller.weights[name], []
        delta = 1e-6 * rng.normal(size=base_weights.shape)
        for labeller.weights[name] in (
            base_weights + delta,
            base_weights - delta,
            base_weights,
        ):
            scores = labeller.scores(features)
            losses.append(np.mean(np.logaddexp(0, scores) - labels * scores))
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_held_out_extraction_is_accurate_and_independent_of_batching():
    pages, expected = zip(*generate_synthetic_pages(300, seed=99))
    actual = main_texts(pages, default_labeller())
    assert actual[:20] == [
        main_texts([page], default_labeller())[0] for page in pages[:20]
    ]
    num_errors = sum(
        len(set(a.splitlines()) ^ set(b.splitlines())) for a, b in zip(actual, expected)
    )
    assert num_errors < 0.02 * sum(len(extract_leaf_blocks(page)) for page in pages)


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_from_hand_written_layouts(layout):
    lines = [
        "A headline",
        f"{random_text(1, 60)}.",
        "Short.",
        f"{random_text(2, 35)}.",
        f"{random_text(3, 20)}.",
    ]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    page = layout.format(article=article, links=LINKS, other=f"{random_text(4, 40)}.")
    assert main_texts([page], default_labeller()) == ["\n".join(lines)]


@pytest.mark.parametrize("depth", [30, 3000])
@pytest.mark.parametrize("container", ["section id=comments", "aside", "footer"])
def test_excludes_boilerplate_containers_at_any_nesting_depth(container, depth):
    lines = ["A headline", f"{random_text(1, 60)}.", f"{random_text(2, 35)}."]
    article = f"<h1>{lines[0]}</h1><p>{lines[1]}<p>{lines[2]}"
    replies = "".join(f"<p>{random_text(n, 50)}.</p>" for n in range(3, 6))
    nesting = "<div>" * depth
    page = f"<article>{nesting}{article}</article><{container}>{nesting}{replies}"
    assert main_texts([page], default_labeller()) == ["\n".join(lines)]


def test_nested_paths_share_inherited_features():
    depth = 5000
    features = block_features(
        [extract_leaf_blocks("".join(f"<x-{n}>text" for n in range(depth)))]
    )
    path, num_features = features.paths[-1], 0
    while path >= 0:
        path, num_features = (
            features.path_parents[path],
            num_features + features.path_sizes[path],
        )
    assert num_features == depth + 1 and len(features.path_slots) == 2 * depth


def test_labeller_learns_main_text_from_custom_labels(spark):
    def make_page(n):
        return f"<article><p>{random_text(n, 30)}</p></article><aside>{random_text(-n, 9)}</aside>"

    examples = [(make_page(n), random_text(-n, 9)) for n in range(1, 200)] + [
        (None, "a"),
        ("<p>a", None),
    ]
    labeller = fit_labeller(
        table(spark, "html string, text string", examples), most_pages=150
    )
    assert main_texts([make_page(999)], labeller) == [random_text(-999, 9)]


def test_handles_nulls_long_pages_duplicates_and_conflicting_columns(spark):
    lines = [f"{random_text(n, 12)} 🙂." for n in range(15_000)]
    long_page = f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(lines)}</article><footer>x</footer>"
    nav_only_page = f"<nav><ul>{LINKS}</ul></nav>"
    rows = [
        (1, None),
        (2, ""),
        (3, nav_only_page),
        (4, long_page),
        (4, long_page),
        (None, ""),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, html string", rows), "TEXT"
    )
    full_text = "\n".join(lines)
    expected = [
        (i, full_text, len(full_text)) if i == 4 else (i, "", 0) for i, _ in rows
    ]
    assert (
        collect_sorted(extract_main_text(pages_df), "page_id", "text", "n_chars")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_extracts_article_text_from_each_page(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_sorted(queries.read_table(spark, data_dir, "pages"))
    result_df = queries.html_extraction(spark, data_dir)
    assert collect_sorted(result_df) == [
        (i, url, extract_article(p), len(extract_article(p))) for i, url, p in pages
    ]
    assert get_executed_plan(result_df).count("extract(") == 1
