"""Test BagMinHash and near-duplicate clustering against brute-force pairwise comparison.

All texts built here are synthetic.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from candlehouse.llm import queries
from candlehouse.llm.bag_minhash import ShingleBags
from candlehouse.llm.components import find_connected_components
from candlehouse.llm.frames import MAX_BROADCAST_IDS_CONF
from candlehouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.helpers import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
    apply_random_edits,
    words_of,
)


def bag(text, width=5):
    words = words_of(text)
    return Counter(
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    )


def brute_force_clusters(texts):
    bags, cluster_ids = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = (bags[a] & bags[b]).total()
        if 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


@pytest.mark.parametrize(
    "left, right",
    [
        ("a " * 3, "a " * 7),
        ("a " * 1000 + "b", "a " * 600 + "b " * 50),
        ("a b c d e f", "c d e f g h"),
        (random_text(1, 3000, 300), random_text(2, 2000, 300)),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    num_hashes = 20_000
    left_bag = bag(left, 1)
    right_bag = bag(right, 1)
    exact_jaccard = (left_bag & right_bag).total() / (left_bag | right_bag).total()
    signatures = ShingleBags(pa.array([left, right]), 1).signatures(num_hashes)
    assert (
        abs(np.mean(signatures[0] == signatures[1]) - exact_jaccard)
        < 4 * (0.25 / num_hashes) ** 0.5
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array([*EDGE_CASE_TEXTS, random_text(1, 5000), "echo " * 500])
    unbatched = [
        ShingleBags(texts[n : n + 1], 5).signatures(125)[0] for n in range(len(texts))
    ]
    assert (ShingleBags(texts, 5).signatures(125) == unbatched).all()


def test_overlaps_are_exact():
    texts = [random_text(n % 3, 1000 * n, 9) for n in range(8)]
    expected = np.array(
        [[(bag(a) & bag(b)).total() for b in texts[4:]] for a in texts[:4]]
    )
    assert (ShingleBags(pa.array(texts), 5).cross_overlaps(4) == expected).all()
    assert (
        ShingleBags(pa.array(texts), 5).pair_overlaps() == expected.diagonal()
    ).all()


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 300), 500]
    ]
    assert (
        collect_sorted(find_connected_components(table(spark, "a long, b long", edges)))
        == expected
    )


def test_clusters_match_brute_force_with_broadcast_disabled(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_BROADCAST_IDS_CONF: "0"}
    )
    base = random_text("base", 150)
    passage = random_text("passage", 100)
    chain = [random_text("chain", 200)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], 3, step))
    variants = [apply_random_edits(base, 1 + n % 4, n) for n in range(120)]
    shared_prefix_texts = [f"{passage} {random_text(n, 5 + n)}" for n in range(40)]
    boundary = [random_text("edge", size) for size in (104, 84)] + [
        random_text("off", n) for n in (104, 83)
    ]
    weighted = ["a b c d e f " * copies for copies in (10, 11, 30)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *variants,
        *shared_prefix_texts,
        *boundary,
        *weighted,
        *[random_text(0, 60)] * 50,
    ]
    texts += [
        random_text("long", 30_000),
        apply_random_edits(random_text("long", 30_000), 100, 0),
    ]
    random.Random(5).shuffle(texts)
    clusters_df = find_near_duplicate_clusters(
        documents(spark, texts), SimilarityConfig(tile_shingles=8000)
    )
    assert collect_sorted(clusters_df) == brute_force_clusters(texts)


@pytest.mark.parametrize("most_ids", ["0", "1000"])
def test_handles_duplicates_null_ids_and_conflicting_columns(
    spark, configure, most_ids
):
    configure({MAX_BROADCAST_IDS_CONF: most_ids})
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 1, 0)),
        (3, other_text),
        (None, text),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "root", "content"
    )
    expected = [(1, text), (3, other_text), (None, text)]
    assert collect_sorted(drop_near_duplicates(docs_df)) == [
        (*row, "mine", "mine", "mine") for row in expected
    ]


def test_handles_empty_input_and_all_null_ids(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    null_ids_df = table(spark, "doc_id long, text string", [(None, "a")] * 2)
    assert (
        collect_sorted(find_near_duplicate_clusters(null_ids_df)) == [(None, None)] * 2
    )


def test_query_matches_brute_force(spark, data_dir):
    doc_ids, texts = zip(
        *collect_sorted(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (doc_ids[doc_idx], doc_ids[root_idx])
        for doc_idx, root_idx in brute_force_clusters(texts)
    ]
    assert collect_sorted(queries.near_duplicates(spark, data_dir)) == expected
