"""Training job that fits, evaluates and saves the classifier used by the transform job."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlehouse.catalog import DIM_ASSET, DIM_SENTIMENT, DIM_TIME
from candlehouse.ml import sentiment
from candlehouse.operators.facts import denormalize
from candlehouse.sources.scratch import materialize
from candlehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """All examples with ``is_test`` and the saved model's ``predicted``, plus holdout accuracy."""

    examples: DataFrame
    accuracy: float | None


def fit_and_save_model(
    warehouse: Warehouse, examples: DataFrame
) -> sentiment.Model | None:
    """Fit a model on the training split, save it and return the reloaded copy.

    If the training split is empty, return None and leave any previously saved model in place.
    """
    model = sentiment.fit_classifier(examples.filter("NOT is_test"))
    if model is None:
        return None
    sentiment.save_model(warehouse.spark, model, warehouse.model_path)
    return sentiment.load_model(warehouse.spark, warehouse.model_path)


def train_from_snapshot(warehouse: Warehouse) -> TrainingResult:
    """Train on the latest snapshot's daily fact, holding out 20% of the examples."""
    daily_facts = denormalize(
        warehouse.snapshots.read(), (DIM_TIME, DIM_SENTIMENT, DIM_ASSET)
    )
    examples = materialize(
        sentiment.with_holdout(sentiment.training_examples(daily_facts))
    )
    model = fit_and_save_model(warehouse, examples)
    scored = sentiment.predict(
        examples if model else examples.filter("false"), model, "predicted"
    )
    accuracy = sentiment.holdout_accuracy(scored)
    log.info("hold-out accuracy: %s", accuracy)
    return TrainingResult(scored, accuracy)
