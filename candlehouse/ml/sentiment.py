"""Predict the next day's sentiment band from today's indicators, with an MLlib random forest."""

import logging
import math
from uuid import uuid4

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.functions.labels import BAND_NAMES, band_attribute
from candlehouse.functions.numbers import hash_sample_condition, or_zero
from candlehouse.functions.windows import ORDERED_WINDOW
from candlehouse.schemas import DATE, DAY_KEY, DOUBLE, LONG, PREDICTION, columns
from candlehouse.session import create_small_df
from candlehouse.sources.files import VersionedManifest

log = logging.getLogger(__name__)

Model = RandomForestClassificationModel

FEATURES = ("daily_return", "volatility_7d", "rsi_14", "volume_zscore", "fng_value")
NO_PREDICTION = "unknown"
LOW_EXAMPLE_THRESHOLD = 100

_BAND_ARRAY_EXPR = f"array({', '.join(map(repr, BAND_NAMES))})"
_EVALUATION_SCHEMA = columns(
    cutoff_date=DATE,
    train_rows=LONG,
    test_rows=LONG,
    accuracy=DOUBLE,
    majority_accuracy=DOUBLE,
    persistence_accuracy=DOUBLE,
)


def with_target(daily_df: DataFrame) -> DataFrame:
    """Add ``target``: the sentiment band of the symbol's next row, regardless of date gaps."""
    return daily_df.withColumn(
        "target", F.expr(f"lead(fng_classification) {ORDERED_WINDOW}")
    )


def filter_complete_examples(daily_df: DataFrame) -> DataFrame:
    """Drop rows with a null target or with indicators still in their warm-up period."""
    return daily_df.dropna(subset=["target", "daily_return", "volatility_7d", "rsi_14"])


def training_examples(daily_df: DataFrame) -> DataFrame:
    """Return the key, features and target of every row usable for training."""
    return filter_complete_examples(with_target(daily_df)).select(
        *DAY_KEY, *FEATURES, "target"
    )


def with_holdout(
    examples_df: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``is_test`` to mark a random holdout set. The split is deterministic per row key."""
    return examples_df.withColumn(
        "is_test", hash_sample_condition(test_fraction, *DAY_KEY, seed)
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``_features`` vector, imputing missing values as 0 for both training and scoring."""
    return df.withColumn("_features", array_to_vector(F.array(*map(or_zero, FEATURES))))


def fit_classifier(
    examples_df: DataFrame,
    num_trees: int = 100,
    max_depth: int = 5,
    seed: int = 42,
    rows_per_task: int = 10_000,
) -> Model | None:
    """Fit a random forest on all the given examples. Return None if the input is empty.

    Each task processes about ``rows_per_task`` rows. Increase it for hundreds of millions of rows.
    """
    row_count = examples_df.count()
    if row_count < LOW_EXAMPLE_THRESHOLD:
        log.warning("only %d examples to train on", row_count)
    if not row_count:
        return None
    # MLlib seeds its bagging per partition. Repartition and sort by key to make the model
    # independent of input partitioning, row order and cluster size.
    num_partitions = math.ceil(row_count / rows_per_task)
    train_df = examples_df.repartition(num_partitions, *DAY_KEY).sortWithinPartitions(
        *DAY_KEY
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(BAND_NAMES)}}
    label_index = F.expr(f"double(array_position({_BAND_ARRAY_EXPR}, target) - 1)")
    label = label_index.alias("_label", metadata=label_metadata)
    classifier = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_class",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
    )
    return classifier.fit(_with_feature_vector(train_df).select("_features", label))


def predict(df: DataFrame, model: Model | None, name: str = PREDICTION) -> DataFrame:
    """Add the predicted next sentiment band as column ``name``, or 'unknown' without a model."""
    if model is None:
        return df.withColumn(name, F.lit(NO_PREDICTION))
    prediction_only_params = {model.rawPredictionCol: "", model.probabilityCol: ""}
    scored_df = model.transform(_with_feature_vector(df), prediction_only_params)
    return scored_df.select(
        *df.columns, F.expr(f"{_BAND_ARRAY_EXPR}[int(_class)] AS {name}")
    )


def holdout_accuracy(scored_df: DataFrame) -> float | None:
    """Return the accuracy of ``predicted`` on ``is_test`` rows, or None if there are none."""
    return (
        scored_df.filter("is_test")
        .selectExpr("avg(int(predicted = target))")
        .first()[0]
    )


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per band from the ``target`` and ``predicted`` columns."""
    outcomes_df = scored_df.selectExpr(
        "predicted = target AS hit",
        "stack(2, target, true, predicted, false) AS (band, is_actual)",
    )
    counts_df = outcomes_df.groupBy("band").agg(
        F.expr("count_if(is_actual) AS actual"),
        F.expr("count_if(NOT is_actual) AS predicted"),
        F.expr("count_if(is_actual AND hit) AS correct"),
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(correct, predicted) AS precision",
        "try_divide(correct, actual) AS recall",
        "2 * correct / (actual + predicted) AS f1",
    )


def evaluate_temporal_split(examples_df: DataFrame, num_splits: int = 5) -> DataFrame:
    """Test on the latest ``1 / num_splits`` of the dates (rounded up) after training on the rest.

    A random split leaks labels, because all symbols share a day's target. A temporal split avoids
    that. The model is compared with majority-class and persistence (same as today) baselines.
    Returns one row, or no rows if the train or test set is empty.
    """
    # Safe to collect: at most five rows per calendar day, regardless of the number of symbols.
    label_counts = examples_df.groupBy("date", "target").count().collect()
    dates = sorted({day for day, _, _ in label_counts})
    if len(dates) < 2:
        return create_small_df(examples_df.sparkSession, [], _EVALUATION_SCHEMA)
    cutoff = dates[-math.ceil(len(dates) / num_splits)]
    train_counts = {
        band: sum(
            count
            for day, target, count in label_counts
            if day < cutoff and target == band
        )
        for band in sorted(BAND_NAMES)
    }
    is_train = F.col("date") < cutoff
    scored_df = predict(
        examples_df.filter(~is_train),
        fit_classifier(examples_df.filter(is_train)),
        "predicted",
    )
    predictions_by_metric = {
        "accuracy": F.col("predicted"),
        "majority_accuracy": F.lit(max(train_counts, key=train_counts.get)),
        "persistence_accuracy": band_attribute("fng_value", "fng_classification"),
    }
    return scored_df.agg(
        F.lit(cutoff).alias("cutoff_date"),
        F.lit(sum(train_counts.values())).cast(LONG).alias("train_rows"),
        F.count("*").alias("test_rows"),
        *(
            F.avg(prediction.eqNullSafe(F.col("target")).cast("int")).alias(metric)
            for metric, prediction in predictions_by_metric.items()
        ),
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save and publish a new model version. Concurrent scoring jobs keep using the previous one."""
    manifest = VersionedManifest(spark, path)
    model_id = uuid4().hex
    revision, _ = manifest.read()
    model.write().save(f"{path}/data/{model_id}")
    manifest.publish(revision, {"model": model_id})


def load_model(spark: SparkSession, path: str) -> Model | None:
    """Load the latest model under ``path``, or None if there is none. Raise if it is corrupt."""
    _, metadata = VersionedManifest(spark, path).read()
    return Model.load(f"{path}/data/{metadata['model']}") if metadata else None
