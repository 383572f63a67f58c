"""Statistical profiles of the unrounded daily rows and of the intraday bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlehouse.jobs.profile import profile_snapshot
from candlehouse.operators import profiling
from candlehouse.operators.bars import get_latest_bars
from candlehouse.operators.sentiment import get_latest_scores
from candlehouse.plans.common import (
    MAJOR_SYMBOLS,
    build_daily_indicators,
    build_daily_with_sentiment,
    build_transformed_warehouse,
)
from candlehouse.schemas import FACT_DAILY
from candlehouse.sources.inputs import read_input


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a new snapshot's profiles and return row counts, dates and mean volatility by symbol."""
    return profile_snapshot(build_transformed_warehouse(spark, data_dir, models=False))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per daily fact column, omitting fully populated columns."""
    daily_df = build_daily_with_sentiment(spark, data_dir)
    fact_columns = [name for name in FACT_DAILY.names if name in daily_df.columns]
    return profiling.missing_profile(daily_df.select(fact_columns))


def describe_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of close, return, volatility, RSI and volume per symbol."""
    return profiling.describe(build_daily_indicators(spark, data_dir))


def indicator_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of return (60 bins) and RSI (40 bins) per symbol."""
    return profiling.histograms(build_daily_indicators(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect return outliers per symbol using the interquartile range (IQR) rule."""
    return profiling.iqr_outliers(build_daily_indicators(spark, data_dir))


def volatility_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of volatility per symbol."""
    return profiling.box_stats(build_daily_indicators(spark, data_dir), "volatility_7d")


def monthly_volatility_matrix(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = MAJOR_SYMBOLS
) -> DataFrame:
    """Pivot mean volatility by month and asset."""
    return profiling.monthly_volatility_matrix(
        build_daily_indicators(spark, data_dir), symbols
    )


def label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per provider-supplied sentiment label."""
    staged_scores = read_input(spark, data_dir, "staged_sentiment")
    return profiling.label_frequency(get_latest_scores(staged_scores))


def return_by_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean return by symbol and sentiment band."""
    return profiling.return_by_band_matrix(build_daily_with_sentiment(spark, data_dir))


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of days with anomalous volume per symbol."""
    return profiling.anomaly_rate(build_daily_indicators(spark, data_dir))


def sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between sentiment score and same-day return per symbol."""
    return profiling.sentiment_correlation(build_daily_with_sentiment(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of eight daily features per symbol."""
    return profiling.correlation_matrix(build_daily_with_sentiment(spark, data_dir))


def describe_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize close and volume per symbol over all intraday bars, with approximate quartiles."""
    bars = get_latest_bars(read_input(spark, data_dir, "staged_bars"))
    return profiling.describe_approx(bars, ["close", "volume"]).drop("std")


def market_return_tails_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and 1% tails of all symbols' returns, per month and overall."""
    return profiling.monthly_tails_approx(
        build_daily_indicators(spark, data_dir), "daily_return"
    )
