"""Detect anomalous asset-days with an isolation forest (Liu, Ting and Zhou, ICDM 2008).

MLlib has no isolation forest, so this module distributes sampling, tree building and scoring with
Spark. Scoring needs no shuffle. Model size depends only on the hyperparameters: about 600 kB.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.numbers import hash_sample_condition, or_zero
from candlehouse.schemas import ANOMALY_FLAG, DAY_KEY
from candlehouse.sources.scratch import materialize

FEATURES = ("daily_return", "volatility_7d", "rsi_14", "volume_zscore")

# Decimal places to round scores to. Rounding bounds their cardinality, so the anomaly threshold is
# an exact, deterministic percentile at any row count.
SCORE_PLACES = 6

_TREE_SCHEMA = (
    "tree long, feature array<int>, threshold array<double>, path array<double>"
)


def expected_path_length(num_samples: int) -> float:
    """Return the mean depth at which random splits isolate one of ``num_samples`` points."""
    if num_samples < 2:
        return 0.0
    return (
        2 * sum(1 / n for n in range(1, num_samples))
        - 2 * (num_samples - 1) / num_samples
    )


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest, one heap-ordered row per tree: node ``n`` has children ``2n``, ``2n + 1``.

    Nodes that don't split have an infinite threshold, so every point takes the same number of
    steps and tree traversal can be vectorized over a batch.
    """

    features: Sequence[str]
    feature: np.ndarray
    threshold: np.ndarray
    # Path length assigned to points that reach each node of the last level.
    path: np.ndarray
    sample_size: int

    def score(self) -> Column:
        """Return the isolation score in (0, 1]; higher is more anomalous. Null features are 0."""
        trees = list(zip(self.feature, self.threshold, self.path))
        num_leaves = self.path.shape[1]
        expected_total = len(trees) * (expected_path_length(self.sample_size) or 1)

        @F.pandas_udf("double")
        def isolation_score(*feature_cols: pd.Series) -> pd.Series:
            points = np.column_stack(feature_cols).ravel()
            offsets = np.arange(0, len(points), len(feature_cols))
            total_length = np.zeros(len(offsets))
            for feature, threshold, path_lengths in trees:
                node = np.ones(len(offsets), dtype=np.intp)
                for _ in range(num_leaves.bit_length() - 1):
                    goes_right = points.take(
                        offsets + feature.take(node)
                    ) > threshold.take(node)
                    node += node + goes_right
                total_length += path_lengths.take(node - num_leaves)
            return pd.Series(np.exp2(-total_length / expected_total))

        return F.round(
            isolation_score(*_zero_fill_features(self.features)), SCORE_PLACES
        )


def _zero_fill_features(features: Sequence[str]) -> list[Column]:
    return [or_zero(name).alias(name) for name in features]


def _make_tree_builder(
    features: Sequence[str], sample_size: int, seed: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that builds a tree level by level from its first ``sample_size`` draws."""
    depth = math.ceil(math.log2(sample_size))
    path_adjustment = np.array(
        [expected_path_length(n) for n in range(sample_size + 1)]
    )

    def build_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree"][0].as_py()
        sample = candidates.sort_by("draw").slice(0, sample_size)
        points = np.column_stack([sample[name].to_numpy() for name in features])
        rng = np.random.default_rng([seed, tree_id])
        feature = np.zeros(2**depth, dtype=np.int32)
        threshold = np.full(2**depth, np.inf)
        # Track each point's node index in the current level and the split count above each node.
        node_idx = np.zeros(len(points), dtype=np.intp)
        split_counts = np.zeros(1)
        for width in (2**level for level in range(depth)):
            mins = np.full((width, len(features)), np.inf)
            maxs = -mins
            np.minimum.at(mins, node_idx, points)
            np.maximum.at(maxs, node_idx, points)
            # Split each node on a random non-constant feature, at a random value in its range.
            splittable = maxs > mins
            nodes = np.flatnonzero(splittable.any(axis=1))
            feature_idx = np.argmax(
                splittable[nodes] * (1 + rng.random((len(nodes), len(features)))), 1
            )
            frac = rng.random(len(nodes))
            split_values = (1 - frac) * mins[nodes, feature_idx] + frac * maxs[
                nodes, feature_idx
            ]
            feature[width + nodes], threshold[width + nodes] = feature_idx, split_values
            feature_values = points[np.arange(len(points)), feature[width + node_idx]]
            node_idx = 2 * node_idx + (feature_values > threshold[width + node_idx])
            split_counts = np.repeat(split_counts + splittable.any(axis=1), 2)
        path_lengths = (
            split_counts + path_adjustment[np.bincount(node_idx, minlength=2**depth)]
        )
        record = {
            "tree": tree_id,
            "feature": feature,
            "threshold": threshold,
            "path": path_lengths,
        }
        return pa.Table.from_pylist([record])

    return build_tree


def fit_forest(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = DAY_KEY,
    num_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> IsolationForest | None:
    """Fit an isolation forest on rows with unique ``keys``. Return None if the input is empty.

    Samples are drawn from the whole input by hashing the keys, so they are independent of row order
    and partitioning. Each tree is oversampled about 2x from a pool twice the size of all samples
    combined, and keeps the candidates with the lowest ``draw`` hash.
    """
    row_count = df.count()
    if not row_count:
        return None
    samples_per_tree = min(sample_size, row_count)
    candidates_per_tree = 2 * sample_size + 64
    pool_size = min(row_count, candidates_per_tree * num_trees)
    pool_df = df.where(
        hash_sample_condition(pool_size / row_count, seed, *keys)
    ).select(F.xxhash64(*keys).alias("identity"), *_zero_fill_features(features))
    candidates_df = (
        pool_df.selectExpr("*", f"explode(sequence(0, {num_trees - 1})) AS tree")
        .where(
            hash_sample_condition(
                min(1, candidates_per_tree / pool_size), seed, "tree", "identity"
            )
        )
        .withColumn("draw", F.expr(f"xxhash64(identity, tree, {seed})"))
    )
    build_tree = _make_tree_builder(features, samples_per_tree, seed)
    trees = sorted(
        candidates_df.groupBy("tree").applyInArrow(build_tree, _TREE_SCHEMA).collect()
    )
    _, feature, threshold, path_lengths = map(np.array, zip(*trees))
    return IsolationForest(features, feature, threshold, path_lengths, samples_per_tree)


def flag_anomalies(
    daily_df: DataFrame, features: Sequence[str] = FEATURES, contamination: float = 0.01
) -> DataFrame:
    """Add ``anomaly_score`` and set ``is_market_anomaly_ml`` on the top ``contamination`` fraction.

    A single forest is fit on all symbols. The input is scanned three times, so materialize it.
    """
    forest = fit_forest(daily_df, features)
    score = forest.score() if forest else F.lit(None).cast("double")
    scored_df = materialize(daily_df.withColumn("anomaly_score", score))
    counts_df = scored_df.groupBy("anomaly_score").count()
    threshold_df = counts_df.agg(
        F.percentile("anomaly_score", 1 - contamination, F.col("count"))
    )
    return scored_df.withColumn(
        ANOMALY_FLAG, F.col("anomaly_score") > threshold_df.scalar()
    )
