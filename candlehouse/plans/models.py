"""Plans for the anomaly and sentiment models, and cube queries over their outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.catalog import FACT_DAILY
from candlehouse.jobs.load import load_snapshot
from candlehouse.jobs.train import (
    TrainingResult,
    fit_and_save_model,
    train_from_snapshot,
)
from candlehouse.ml import anomalies, sentiment
from candlehouse.operators import cube, cube_views
from candlehouse.operators.facts import to_denormalized_schema
from candlehouse.plans.common import (
    MAJOR_SYMBOLS,
    build_daily_indicators,
    build_daily_with_sentiment,
    build_transformed_warehouse,
)
from candlehouse.schemas import ANOMALY_FLAG, DAY_KEY, DIM_ASSET, PREDICTION
from candlehouse.session import create_small_df, run_concurrently
from candlehouse.sources.scratch import materialize
from candlehouse.sources.warehouse import Warehouse


def _build_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = build_daily_indicators(spark, data_dir).select(
        *DAY_KEY, "close", *anomalies.FEATURES
    )
    return anomalies.flag_anomalies(materialize(features_df))


def _build_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.with_holdout(
        sentiment.with_target(build_daily_with_sentiment(spark, data_dir))
    )


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    required_columns = (
        *DAY_KEY,
        "close",
        "fng_label",
        *sentiment.FEATURES,
        "target",
        "is_test",
    )
    return materialize(_build_labelled_days(spark, data_dir).select(*required_columns))


def _train_and_store_model(days: DataFrame) -> sentiment.Model | None:
    return fit_and_save_model(
        Warehouse.scratch(days.sparkSession), sentiment.filter_complete_examples(days)
    )


def _build_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = _build_features(spark, data_dir)
    return sentiment.predict(features_df, _train_and_store_model(features_df))


def _with_model_outputs(days: DataFrame) -> DataFrame:
    flagged_df, model = run_concurrently(
        days.sparkSession,
        lambda: anomalies.flag_anomalies(days),
        lambda: _train_and_store_model(days),
    )
    return sentiment.predict(flagged_df, model)


def _run_training(spark: SparkSession, data_dir: str) -> TrainingResult:
    empty_assets = create_small_df(spark, [], DIM_ASSET)
    return train_from_snapshot(
        build_transformed_warehouse(
            spark, data_dir, hourly=False, models=False, listed=empty_assets
        )
    )


def _build_mart(days: DataFrame) -> DataFrame:
    return cube.to_mart(to_denormalized_schema(days))


def market_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset-day's isolation score and flag the most anomalous 1%."""
    scored_df = _build_anomaly_flags(spark, data_dir).fillna(
        0, list(anomalies.FEATURES)
    )
    return scored_df.select(
        *DAY_KEY, *anomalies.FEATURES, "anomaly_score", ANOMALY_FLAG
    )


def sentiment_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples: daily indicators labelled with the symbol's next-row band."""
    return sentiment.training_examples(build_daily_with_sentiment(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the examples."""
    examples = sentiment.with_holdout(sentiment_training_set(spark, data_dir))
    return examples.select(*DAY_KEY, "target", "is_test")


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, returning per-example predictions and holdout accuracy."""
    examples, accuracy = _run_training(spark, data_dir)
    accuracy_col = F.lit(accuracy).cast("double").alias("accuracy")
    return examples.select(*DAY_KEY, "target", "is_test", "predicted", accuracy_col)


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per sentiment band on the holdout set."""
    test_df = sentiment.filter_complete_examples(
        _build_predictions(spark, data_dir)
    ).filter("is_test")
    return sentiment.classification_report(
        test_df.withColumnRenamed(PREDICTION, "predicted")
    )


def evaluate_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's accuracy with two baselines on a temporal train/test split."""
    return sentiment.evaluate_temporal_split(
        materialize(sentiment_training_set(spark, data_dir))
    )


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next sentiment band for each asset-day using the saved classifier."""
    return _build_predictions(spark, data_dir).select(*DAY_KEY, "fng_value", PREDICTION)


def fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier, rerun the transform with it, then load and return the daily fact."""
    warehouse = build_transformed_warehouse(spark, data_dir, hourly=False, models=False)
    train_from_snapshot(warehouse)
    load_snapshot(
        build_transformed_warehouse(spark, data_dir, hourly=False, warehouse=warehouse)
    )
    return warehouse.read(FACT_DAILY.name)


def ml_anomaly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's return, volatility and price on anomalous and normal days."""
    return cube_views.ml_anomaly_impact(
        _build_mart(_build_anomaly_flags(spark, data_dir))
    )


def ml_anomaly_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anomaly impact by asset and quarter of the year."""
    return cube_views.ml_anomaly_by_quarter(
        _build_mart(_build_anomaly_flags(spark, data_dir))
    )


def anomaly_return_matrix(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = MAJOR_SYMBOLS
) -> DataFrame:
    """Compare ``symbols`` on anomalous and normal days, using one model fitted on all symbols."""
    return cube_views.anomaly_return_matrix(
        _build_mart(_build_anomaly_flags(spark, data_dir)), symbols
    )


def prediction_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the predicted next-day band against the current band for each asset."""
    return cube_views.prediction_vs_label(
        _build_mart(_build_predictions(spark, data_dir))
    )


def prediction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cube by predicted band, current band, anomaly flag, asset and quarter."""
    return cube_views.prediction_impact(
        _build_mart(_with_model_outputs(_build_features(spark, data_dir)))
    )


def prediction_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return by predicted and current band, weighting assets equally."""
    return cube_views.prediction_return_matrix(
        _build_mart(_build_predictions(spark, data_dir))
    )
