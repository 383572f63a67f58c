"""A naive Bayes classifier that estimates the fraction of a text belonging to each domain."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.arrays import sizes_to_offsets, segment_positions, iter_row_chunks
from candlehouse.llm.frames import PassthroughColumns
from candlehouse.llm.words import Words

_FEATURE_BITS = 16
_SMOOTHING = 0.1
_PASSAGE_WORDS = 32


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model holding each domain's log prior and hashed word log likelihoods."""

    domains: tuple[str, ...]
    priors: np.ndarray
    likelihoods: np.ndarray

    def posteriors(self, words: Words) -> np.ndarray:
        """Return one row of domain posteriors per text, averaged over passages by word count.

        Naive Bayes is overconfident on long texts, so passages are classified separately. A text
        split evenly between two domains then scores 0.5 for each.
        """
        num_passages = np.maximum(-(-words.counts // _PASSAGE_WORDS), 1)
        starts = np.repeat(
            words.bounds[:-1], num_passages
        ) + _PASSAGE_WORDS * segment_positions(num_passages)
        sizes = np.diff(starts, append=len(words))
        features = _features(words)
        passage_ids = np.repeat(np.arange(len(sizes)), sizes)
        log_likelihoods = [
            np.bincount(passage_ids, row[features], len(sizes))
            for row in self.likelihoods
        ]
        scores = np.column_stack(log_likelihoods) + self.priors
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        weighted = odds * (np.maximum(sizes, 1) / odds.sum(axis=1))[:, None]
        totals = np.add.reduceat(weighted, sizes_to_offsets(num_passages)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    *,
    most_examples: int = 20_000,
) -> DomainClassifier:
    """Fit on the documents that ``labels`` (``doc_id``, ``domain``) assigns to one of ``domains``.

    At most ``most_examples`` labels are used, sampled by a hash of ``doc_id``. Labels are
    deduplicated, as are texts within a domain. A domain with no examples is never predicted; if
    there are no examples at all, all domains are equally likely.
    """
    domain_names = F.array(*map(F.lit, domains))
    encoded_labels = PassthroughColumns(labels, "doc_id", "domain").rows.select(
        "doc_id", (F.array_position(domain_names, F.col("domain")) - 1).alias("domain")
    )
    sample = encoded_labels.filter("domain >= 0 AND doc_id IS NOT NULL").distinct()
    sample = sample.orderBy(F.xxhash64("doc_id"), "domain").limit(most_examples)
    examples = PassthroughColumns(docs, "doc_id", "text").rows.join(
        F.broadcast(sample), "doc_id"
    )
    shape = (len(domains), 1 << _FEATURE_BITS)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64).ravel()
        for chunk in iter_row_chunks(batches, "text"):
            words = Words(chunk["text"])
            domain_ids = np.repeat(chunk["domain"].to_numpy(), words.counts)
            np.add.at(counts, domain_ids << _FEATURE_BITS | _features(words), 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = (
        examples.select("domain", "text")
        .distinct()
        .mapInArrow(count_features, "cell long, n long")
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()

    totals = counts.sum(axis=1)
    with np.errstate(divide="ignore"):
        log_priors = np.log(totals / totals.sum()) if totals.any() else totals
    log_likelihoods = np.log(
        (counts + _SMOOTHING) / (totals[:, None] + _SMOOTHING * shape[1])
    )
    return DomainClassifier(tuple(domains), log_priors, log_likelihoods)


def _features(words: Words) -> np.ndarray:
    return (words.hashes >> 64 - _FEATURE_BITS).view(np.int64)
