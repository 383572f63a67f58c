"""Resample a corpus to match target token proportions by domain and source.

Each document has a hard assignment to its source and a soft assignment to domains, given by a
classifier's posteriors. Its sampling rate is its expected number of copies. Starting from uniform
rates, projected gradient descent fits nonnegative rates that minimize the squared error between
the expected and target token totals.

A gradient step updates each rate by the dot product of the document's posteriors and a short
vector, plus a per-source term. Per-document rates are therefore never stored: tasks replay the
steps on their partitions, and Spark aggregates the totals. The number of sources is unbounded, so
their targets and terms stay in a DataFrame that is joined to the documents. Tokens are words
delimited by ASCII whitespace.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlehouse.llm.arrays import to_binary_array, flatten_bytes, iter_row_chunks
from candlehouse.llm.domain_classifier import DomainClassifier
from candlehouse.llm.frames import (
    MAX_BROADCAST_IDS_CONF,
    PassthroughColumns,
    broadcast,
    with_struct_fields,
)
from candlehouse.llm.words import Words
from candlehouse.session import create_small_df
from candlehouse.sources.scratch import materialize

# Eigenvalues below this fraction of the largest are treated as zero when inverting the moments.
_EIGENVALUE_CUTOFF = 1e-4
# A broadcast join reserves a whole memory page on each executor, even for a tiny table.
_MAX_INLINED_CELLS = 1000


@dataclass(frozen=True)
class SamplingRates:
    """Per-document sampling rates, represented as a shared initial rate and gradient steps."""

    start: float
    steps: tuple[np.ndarray, ...] = ()
    most: float = np.inf

    def of(self, posteriors: np.ndarray, source_terms: pa.Array) -> np.ndarray:
        """Compute rates by replaying the steps, clipping to the allowed range after each."""
        terms = (
            source_terms.flatten().to_numpy().reshape(len(posteriors), len(self.steps))
        )
        rates = prev_rates = np.full(len(posteriors), min(self.start, self.most), float)
        for i, step in enumerate(self.steps):
            updated = (
                _with_momentum(rates, prev_rates, i) + posteriors @ step + terms[:, i]
            )
            rates, prev_rates = np.clip(updated, 0, self.most), rates
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates with their target and expected token totals.

    ``wanted`` (the targets) and ``expected`` follow the classifier's domain order. ``sources`` has
    columns of the same names for each ``source``, plus ``terms``, with one entry per gradient step.
    Its null source also covers all sources not listed in the weights.
    """

    classifier: DomainClassifier
    sources: DataFrame
    rates: SamplingRates = SamplingRates(1.0)
    wanted: tuple[float, ...] = ()
    expected: tuple[float, ...] = ()


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str | None, float] | None = None,
    *,
    total_tokens: float | None = None,
    most_copies: float = np.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates using the ``text`` and ``source`` columns of all documents.

    Weights are relative, and missing weights count as zero. Source weights are a mapping or a
    DataFrame of ``source`` and ``weight``, in which duplicates are summed. The source ``None``
    covers null and unlisted sources; without ``source_weights``, sources are ignored. Weights are
    normalized over the domains and sources present in the corpus. ``total_tokens`` defaults to the
    corpus's token count.

    Fitting stops early when each domain's absolute error and the summed absolute source errors are
    at most ``tolerance * total_tokens``, or when progress stalls because the targets are
    infeasible. Compare the result's target and expected totals to tell these cases apart.
    """
    weights_df = _weight_table(docs, source_weights)
    n_domains = len(classifier.domains)
    if (
        min([0, *domain_weights.values()]) < 0
        or not weights_df.filter("weight < 0").isEmpty()
    ):
        raise ValueError("weights must not be negative")
    doc_stats = _compute_doc_stats(docs, classifier, weights_df)
    sources = _source_moments(doc_stats, weights_df, n_domains)

    tokens = F.col("tokens")
    domain_pairs = [(i, j) for i in range(n_domains) for j in range(n_domains)]
    shares = [_per_token(F.col("sums")[domain]) for domain in range(n_domains)]
    weight = F.when(tokens > 0, F.col("weight")).otherwise(0.0)
    sums, between_moments, total_weight = sources.agg(
        _sum_arrays("sums", n_domains + len(domain_pairs)),
        F.array(*(F.sum(tokens * shares[i] * shares[j]) for i, j in domain_pairs)),
        F.sum(weight),
    ).first()
    domain_tokens, moments = np.split(np.array(sums), [n_domains])
    total = float(domain_tokens.sum() if total_tokens is None else total_tokens)
    rates = (
        SamplingRates(total / domain_tokens.sum(), most=most_copies)
        if domain_tokens.any()
        else SamplingRates(1.0)
    )
    initial_rate = float(min(rates.start, most_copies))
    sources = sources.select(
        "source",
        "tokens",
        F.array(*shares).alias("shares"),
        (total * weight / (total_weight or 1)).alias("wanted"),
        (tokens * initial_rate).alias("expected"),
        (tokens * initial_rate).alias("earlier"),
        F.array().cast("array<double>").alias("terms"),
    )
    if not domain_tokens.any():
        return Mixture(classifier, sources)

    weights = np.where(
        domain_tokens >= 1, [domain_weights.get(d, 0) for d in classifier.domains], 0.0
    )
    targets = total * weights / (weights.sum() or 1)
    inverse, conflicts = _invert_moments(
        domain_tokens,
        *np.reshape([moments, between_moments], (2, n_domains, n_domains)),
    )
    expected = prev_expected = domain_tokens * initial_rate
    _, source_error, _, source_residual = _compute_convergence_stats(
        sources, n_domains, 0
    )
    while (n_steps := len(rates.steps)) < max_steps:
        if max(np.abs(targets - expected).max(), source_error) <= tolerance * total:
            break
        residual = (
            targets - _with_momentum(expected, prev_expected, n_steps) - source_residual
        )
        rates = replace(rates, steps=(*rates.steps, inverse @ residual))
        sources = _apply_gradient_step(
            doc_stats, sources, rates, (conflicts - inverse) @ residual
        )
        sums, source_error, source_change, source_residual = _compute_convergence_stats(
            sources, n_domains, n_steps + 1
        )
        expected, prev_expected = np.array(sums), expected
        if (
            max(np.abs(expected - prev_expected).max(), source_change)
            < tolerance * total / 10
        ):
            break
    return Mixture(classifier, sources, rates, tuple(targets), tuple(expected))


def assign_sampling_rates(
    docs: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add ``n_tokens``, the most likely ``domain``, its ``posterior``, ``rate`` and ``copies``.

    ``copies`` is the rate stochastically rounded using a hash of the seed, ``doc_id`` and ``text``,
    so it is deterministic across reruns and duplicate rows. Null IDs are hashed like any other.
    Null and empty texts have no tokens and a rate of 0. Ties resolve to the first listed domain.
    Empty input produces empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, (mixture.classifier, mixture.rates))

    def compute_rates(texts: pa.Array, terms: pa.Array) -> pa.Array:
        (classifier, rates), results = broadcast_model.value, []
        for chunk in iter_row_chunks(
            [pa.record_batch({"text": texts, "terms": terms})], "text"
        ):
            words = Words(chunk["text"])
            posteriors = classifier.posteriors(words)
            fields = {
                "n_tokens": words.counts,
                "domain": pa.array(classifier.domains).take(posteriors.argmax(axis=1)),
                "posterior": posteriors.max(axis=1).round(6),
                "rate": (
                    rates.of(posteriors, chunk["terms"]) * (words.counts > 0)
                ).round(6),
            }
            results.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(results)

    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    df = _join_sources(passthrough.rows, mixture.sources.select("source", "terms"))
    [default_terms] = mixture.sources.filter("source IS NULL").select("terms").first()
    terms = F.coalesce(
        "terms", F.array(*map(F.lit, default_terms)).cast("array<double>")
    )
    schema = "struct<n_tokens: long, domain: string, posterior: double, rate: double>"
    fields = F.arrow_udf(compute_rates, schema)("text", terms)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) / 2.0**52
    )
    fields = fields.withField("copies", F.floor(fields["rate"] + uniform_draw))
    rates_df = with_struct_fields(df, fields, "doc_id", "text", "terms")
    return passthrough.restore(
        rates_df, "n_tokens", "domain", "posterior", "rate", "copies"
    )


def mix_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row unchanged ``copies`` times, as computed by ``assign_sampling_rates``."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    rates_df = assign_sampling_rates(passthrough.rows, mixture, seed)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return passthrough.restore(rates_df.withColumn("copy", copies))


def tempered_source_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Downweight large sources by raising their document counts to a power below 1.

    Returns one row per ``source``, including null, with its ``weight``.
    """
    df = PassthroughColumns(docs, "source").rows.select(F.col("source").cast("string"))
    return df.groupBy("source").agg((F.count("*") ** exponent).alias("weight"))


def _with_momentum[T: (np.ndarray, Column)](current: T, previous: T, n_steps: int) -> T:
    """Apply Nesterov's look-ahead. It is linear, so it works on both rates and their totals."""
    return current + (current - previous) * (n_steps - 1) / (n_steps + 2)


def _weight_table(docs: DataFrame, weights: DataFrame | Mapping | None) -> DataFrame:
    """Return the total ``weight`` per listed ``source``, always including a row for null."""
    spark = docs.sparkSession
    schema = StructType().add("source", "string").add("weight", "double")
    if not isinstance(weights, DataFrame):
        weights = create_small_df(
            spark, [(None, 1.0)] if weights is None else weights.items(), schema
        )
    df = weights.select(F.col("source").cast("string"), F.col("weight").cast("double"))
    df = df.fillna(0.0).union(create_small_df(spark, [(None, 0.0)], schema))
    return materialize(df.groupBy("source").agg(F.sum("weight").alias("weight")))


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join ``sources``, renaming its join key to ``named``. Unmatched rows get nulls.

    A table no larger than ``spark.candlehouse.mostBroadcastIds`` IDs is broadcast, or inlined as a
    map if tiny. Larger tables use a shuffle join, where adaptive execution splits skewed sources.
    """
    row_size = 4 + F.octet_length("source") / 8
    row_size += F.size("terms") if "terms" in sources.columns else 0
    table_size = sources.agg(F.sum(row_size)).first()[0] or 0
    can_broadcast = table_size <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_IDS_CONF, "2000000")
    )
    lookup_df = sources.withColumnRenamed("source", "named")
    source = F.col("source").cast("string")
    if can_broadcast and table_size <= _MAX_INLINED_CELLS:
        entries = F.collect_list(
            F.struct(F.array("named"), F.struct(*lookup_df.columns))
        )
        matched = F.try_element_at(
            lookup_df.agg(F.map_from_entries(entries)).scalar(), F.array(source)
        )
        return df.withColumns({name: matched[name] for name in lookup_df.columns})
    join_condition = source.eqNullSafe(F.col("named"))
    return df.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df, join_condition, "left"
    )


def _compute_doc_stats(
    docs: DataFrame, classifier: DomainClassifier, weights_df: DataFrame
) -> DataFrame:
    """Materialize each document's source (null if unlisted), token count and posteriors."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "text"):
            words = Words(chunk["text"])
            stats = np.column_stack([words.counts, classifier.posteriors(words)])
            packed = to_binary_array(
                stats.ravel(), np.arange(len(stats) + 1) * stats.shape[1]
            )
            yield pa.record_batch({"source": chunk["source"], "numbers": packed})

    df = PassthroughColumns(docs, "text", "source").rows.select(
        "text", F.col("source").cast("string")
    )
    df = _join_sources(
        df.mapInArrow(compute_stats, "source string, numbers binary"), weights_df
    )
    return materialize(df.select(F.col("named").alias("source"), "numbers"))


def _source_moments(
    doc_stats: DataFrame, weights_df: DataFrame, n_domains: int
) -> DataFrame:
    """Return each source's ``weight``, ``tokens`` and token ``sums`` by domain, then domain pair."""

    def compute_moments(_: pa.RecordBatch, posteriors: np.ndarray) -> np.ndarray:
        outer_products = posteriors[:, :, None] * posteriors[:, None, :]
        return np.hstack([posteriors, outer_products.reshape(-1, n_domains**2)])

    sums = _sum_by_source(
        doc_stats, weights_df, n_domains, compute_moments, n_domains + n_domains**2
    )
    return materialize(
        sums.withColumn("tokens", sum(F.col("sums")[i] for i in range(n_domains)))
    )


def _invert_moments(
    domain_tokens: np.ndarray, moments: np.ndarray, between_moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices that map the domain residual to a step and to its infeasible component.

    Residuals are preconditioned by the inverse moments of all memberships, which makes the optimal
    step size exactly 1. Sources are disjoint, so they can be eliminated independently, leaving the
    within-source domain moments. Where those vanish, the source determines the domain, and
    conflicts between their targets are resolved by least squares.
    """
    scale = np.where(domain_tokens >= 1, np.maximum(domain_tokens, 1) ** -0.5, 0)
    cholesky_factor = np.linalg.cholesky(
        np.eye(len(domain_tokens)) + between_moments * np.outer(scale, scale)
    )
    basis = np.linalg.solve(cholesky_factor, np.diag(scale)).T
    eigvals, eigvecs = np.linalg.eigh(basis.T @ (moments - between_moments) @ basis)
    # The dominant direction raises all rates equally. Its eigenvalue is 2, one per target type.
    above_cutoff = eigvals > 2 * _EIGENVALUE_CUTOFF
    range_basis = basis @ eigvecs[:, above_cutoff]
    null_basis = basis @ eigvecs[:, ~above_cutoff]
    return (
        range_basis / eigvals[above_cutoff] @ range_basis.T,
        null_basis @ null_basis.T,
    )


def _compute_convergence_stats(sources: DataFrame, n_domains: int, n_steps: int) -> Row:
    """Return the last step's domain totals and summed source errors, changes and per-domain residuals."""
    residual = _residual(n_steps)
    expected = F.col("expected")
    return sources.agg(
        _sum_arrays("sums", n_domains) if n_steps else F.lit(None),
        F.sum(F.abs(F.col("wanted") - expected)),
        F.sum(F.abs(expected - F.col("earlier"))),
        F.array(*(F.sum(residual * F.col("shares")[i]) for i in range(n_domains))),
    ).first()


def _apply_gradient_step(
    doc_stats: DataFrame, sources: DataFrame, rates: SamplingRates, offsets: np.ndarray
) -> DataFrame:
    """Append each source's term for the last step of ``rates`` and recompute its token totals.

    The term cancels the source's residual and uses ``offsets`` to compensate for the domain step.
    """
    term = _per_token(_residual(len(rates.steps) - 1))
    term += sum(
        F.col("shares")[i] * offset for i, offset in enumerate(offsets.tolist())
    )
    sources = sources.drop("sums").withColumn("terms", F.array_append("terms", term))

    def compute_expected_copies(
        chunk: pa.RecordBatch, posteriors: np.ndarray
    ) -> np.ndarray:
        return posteriors * rates.of(posteriors, chunk["terms"])[:, None]

    df = _join_sources(doc_stats, sources.select("source", "terms")).drop("named")
    sums = _sum_by_source(
        df, sources, len(offsets), compute_expected_copies, len(offsets)
    )
    expected = sum(F.col("sums")[i] for i in range(len(offsets)))
    return materialize(
        sums.withColumns({"earlier": F.col("expected"), "expected": expected})
    )


def _sum_by_source(
    doc_stats: DataFrame,
    sources: DataFrame,
    n_domains: int,
    factor_fn: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    width: int,
) -> DataFrame:
    """Add ``sums`` to each source: the token-weighted sums of its documents' ``width`` factors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "numbers"):
            stats = (
                flatten_bytes(chunk["numbers"])[0]
                .view(float)
                .reshape(-1, n_domains + 1)
            )
            encoded_sources = pc.dictionary_encode(
                chunk["source"], null_encoding="encode"
            )
            sums = np.zeros((len(encoded_sources.dictionary), width))
            weighted_factors = stats[:, :1] * factor_fn(chunk, stats[:, 1:])
            np.add.at(sums, encoded_sources.indices.to_numpy(), weighted_factors)
            sums_array = pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * width, sums.ravel()
            )
            yield pa.record_batch(
                {"summed": encoded_sources.dictionary, "sums": sums_array}
            )

    partial_sums = doc_stats.mapInArrow(
        compute_partial_sums, "summed string, sums array<double>"
    )
    totals = partial_sums.groupBy("summed").agg(
        _sum_arrays("sums", width).alias("sums")
    )
    joined = sources.join(totals, F.col("source").eqNullSafe(F.col("summed")), "left")
    zeros = F.array_repeat(F.lit(0.0), width)
    return joined.select(*sources.columns, F.coalesce("sums", zeros).alias("sums"))


def _residual(n_steps: int) -> Column:
    return F.col("wanted") - _with_momentum(
        F.col("expected"), F.col("earlier"), n_steps
    )


def _per_token(amount: Column) -> Column:
    return F.coalesce(F.try_divide(amount, "tokens"), F.lit(0.0))


def _sum_arrays(name: str, width: int) -> Column:
    return F.array(*(F.sum(F.col(name)[i]) for i in range(width)))
