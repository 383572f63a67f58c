"""Test that data mixing meets its targets in expectation. All texts built here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from candlehouse.llm import queries
from candlehouse.llm.domain_classifier import fit_domain_classifier
from candlehouse.llm.frames import MAX_BROADCAST_IDS_CONF
from candlehouse.llm.mixing import (
    fit_mixture,
    mix_documents,
    assign_sampling_rates,
    tempered_source_weights,
)
from candlehouse.llm.words import Words
from tests.helpers import get_executed_plan, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
DOMAINS = ("law", "math", "news")


def make_domain_text(seed, **word_counts):
    return " ".join(
        random_text((seed, domain), count, 200, domain)
        for domain, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(n, make_domain_text(n, **{DOMAINS[n % 3]: 200}), None) for n in range(60)]
    labels = [(n, DOMAINS[n % 3]) for n in range(60)] + [
        (None, "law"),
        (1, None),
        (2, "other"),
    ]
    labels_df = table(spark, "doc_id long, domain string", labels)
    return fit_domain_classifier(
        table(spark, SCHEMA, rows), labels_df, DOMAINS, most_examples=45
    )


@pytest.fixture(scope="module")
def corpus(spark):
    domain_mixes = [{"news": 128}] * 5 + [
        {"law": 64},
        {"math": 96},
        {"news": 64, "law": 32, "math": 32},
    ]
    rows = [
        (n, make_domain_text(n, **domain_mixes[n % 8]), "hot" if n % 3 else "cold")
        for n in range(2400)
    ]
    return table(spark, SCHEMA, rows)


def test_posteriors_are_soft_for_mixed_texts(classifier):
    texts = [
        make_domain_text("new", math=50),
        make_domain_text("new", law=64, news=192),
        None,
    ]
    posteriors = classifier.posteriors(Words(pa.array(texts)))
    assert posteriors[:2] == pytest.approx(
        np.array([[0, 1, 0], [0.25, 0, 0.75]]), abs=0.01
    )
    assert posteriors[2].sum() == pytest.approx(1)


def test_classifier_deduplicates_labelled_rows(spark):
    def fit_classifier(doc_ids):
        docs_df = table(
            spark,
            SCHEMA,
            [(n, make_domain_text(n, **{DOMAINS[n % 3]: 50}), None) for n in doc_ids],
        )
        labels_df = table(
            spark, "doc_id long, domain string", [(n, DOMAINS[n % 3]) for n in doc_ids]
        )
        return fit_domain_classifier(docs_df, labels_df, DOMAINS, most_examples=30)

    baseline = fit_classifier(range(30))
    with_duplicates = fit_classifier([*range(30), *[4] * 200])
    assert (with_duplicates.priors == baseline.priors).all()
    assert (with_duplicates.likelihoods == baseline.likelihoods).all()


@pytest.mark.parametrize("weights", [(1, 1, 2), (10, 9, 1)])
def test_rates_are_nonnegative_and_meet_domain_and_source_targets(
    corpus, classifier, weights
):
    mixture = fit_mixture(
        corpus,
        classifier,
        dict(zip(DOMAINS, weights)),
        {"hot": 1, "cold": 1},
        total_tokens=2e5,
    )
    [batch] = (
        assign_sampling_rates(corpus, mixture).toArrow().combine_chunks().to_batches()
    )
    words = Words(batch["text"])
    sources = ("hot", "cold", None)
    source_one_hot = [
        [source == name for name in sources] for source in batch["source"].to_pylist()
    ]
    token_counts = words.counts
    memberships = np.hstack([classifier.posteriors(words), source_one_hot])
    expected_by_source = dict(mixture.sources.select("source", "expected").collect())
    expected = [*mixture.expected, *map(expected_by_source.get, sources)]
    rates = batch["rate"].to_numpy()
    copies = batch["copies"].to_numpy()
    targets = [*(2e5 * weight / sum(weights) for weight in weights), 1e5, 1e5, 0]
    assert rates.min() >= 0 and np.abs(copies - rates).max() < 1
    assert (token_counts * rates) @ memberships == pytest.approx(targets, abs=200)
    assert (token_counts * rates) @ memberships == pytest.approx(expected, abs=1)
    assert (token_counts * copies) @ memberships == pytest.approx(targets, abs=6000)
    sampled_ids = sorted(np.repeat(batch["doc_id"].to_numpy(), copies))
    assert [
        i
        for (i,) in collect_sorted(
            mix_documents(corpus.repartition(7), mixture), "doc_id"
        )
    ] == sampled_ids


@pytest.mark.parametrize("most_broadcast", ["2000000", "0"])
def test_meets_per_source_targets_with_hundreds_of_sources(
    spark, classifier, configure, most_broadcast
):
    configure(
        {
            MAX_BROADCAST_IDS_CONF: most_broadcast,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    sizes = {
        None: 16,
        "large": 100,
        **{f"site{n}": (1, 4, 9)[n % 3] for n in range(300)},
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = table(
        spark,
        SCHEMA,
        [(n, make_domain_text(n, news=32), name) for n, name in enumerate(sources)],
    )
    mixture = fit_mixture(
        docs_df, classifier, {"news": 1}, tempered_source_weights(docs_df)
    )
    scale = len(sources) / sum(size**0.5 for size in sizes.values())
    rates = dict(
        assign_sampling_rates(docs_df, mixture).select("source", "rate").collect()
    )
    assert rates == pytest.approx(
        {name: scale / n**0.5 for name, n in sizes.items()}, abs=1e-5
    )


def test_balances_conflicting_source_and_domain_targets(spark, classifier):
    rows = [(n, make_domain_text(n, law=32), "court") for n in range(10)]
    rows += [
        (n, make_domain_text(n, news=32), ("paper", None)[n % 2]) for n in range(10, 20)
    ]
    docs_df = table(spark, SCHEMA, rows)
    source_weights = {"court": 1, "absent": 5, None: 1}
    mixture = fit_mixture(docs_df, classifier, {"law": 3, "news": 1}, source_weights)
    rates = dict(
        assign_sampling_rates(docs_df, mixture).select("source", "rate").collect()
    )
    assert rates == pytest.approx({"court": 1.25, "paper": 0.75, None: 0.75})


def test_infeasible_targets_hit_rate_cap_and_report_shortfall(corpus, classifier):
    mixture = fit_mixture(corpus, classifier, {"law": 1}, most_copies=2)
    assert mixture.expected[0] < mixture.wanted[0] / 2
    rates_df = assign_sampling_rates(corpus, mixture).where("posterior > 0.9")
    assert set(collect_sorted(rates_df.where("domain = 'law'"), "rate")) == {(2,)}


def test_handles_nulls_long_texts_duplicates_and_conflicting_columns(spark, classifier):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, make_domain_text(1, law=100_000), "a")] + [
        (20, make_domain_text(2, news=50_000), "b")
    ] * 2
    docs_df = with_conflicting_columns(
        table(spark, SCHEMA, rows), "rate", "copies", "copy", "count"
    )
    source_weights = dict(tempered_source_weights(docs_df, 1).collect())
    assert source_weights == {"a": 1, "b": 2, None: len(EDGE_CASE_TEXTS)}
    mixture = fit_mixture(docs_df, classifier, {"news": 1})
    assert (
        collect_sorted(
            assign_sampling_rates(docs_df, mixture).where("doc_id < 4"), "rate"
        )
        == [(0,)] * 4
    )
    mixed_df = mix_documents(docs_df, mixture).where("source IS NOT NULL")
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted(mixed_df, "doc_id", "copies") == [(20, "mine")] * 4


def test_handles_empty_corpus_and_empty_labels(spark, corpus):
    untrained_classifier = fit_domain_classifier(
        corpus, table(spark, "doc_id long, domain string", []), DOMAINS
    )
    rates_df = assign_sampling_rates(
        corpus, fit_mixture(corpus, untrained_classifier, dict.fromkeys(DOMAINS, 1))
    )
    assert set(collect_sorted(rates_df, "domain", "copies")) == {("law", 1)}
    empty_df = corpus.limit(0)
    assert (
        mix_documents(
            empty_df, fit_mixture(empty_df, untrained_classifier, {"law": 1})
        ).count()
        == 0
    )


def test_query_classifies_unlabelled_documents_and_meets_target_weights(
    spark, data_dir
):
    result_df = queries.source_mixing(spark, data_dir)
    assert get_executed_plan(result_df).count("rate(") == 1
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classified_df = result_df.join(docs_df.select("doc_id", "lang"), "doc_id")
    held_out_pdf = classified_df.join(labels_df, "doc_id", "left_anti").toPandas()
    assert (held_out_pdf.domain == held_out_pdf.lang).mean() > 0.9
    rates_pdf = result_df.toPandas()
    shares = (rates_pdf.rate * rates_pdf.n_tokens).groupby(
        rates_pdf.domain
    ).sum() / rates_pdf.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.03)
