"""Queries for latest bars, daily bars and each indicator family."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse.operators import bars, indicators
from candlehouse.operators.indicators import add_indicators
from candlehouse.plans.common import build_daily_bars, build_daily_with_sentiment
from candlehouse.schemas import BAR_KEY, BAR_VALUES, DAY_KEY, OHLCV
from candlehouse.sources.inputs import read_input


def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar from overlapping, revised and late-arriving batches."""
    latest_df = bars.get_latest_bars(read_input(spark, data_dir, "staged_bars"))
    return latest_df.select(*BAR_KEY, "run_ts", *BAR_VALUES, "date")


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one OHLCV bar per symbol and UTC day."""
    return build_daily_bars(spark, data_dir).select(*DAY_KEY, *OHLCV)


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their 7-row rolling standard deviation."""
    daily_df = add_indicators(build_daily_bars(spark, data_dir), indicators.returns())
    return daily_df.select(*DAY_KEY, "daily_return", "volatility_7d")


def moving_average_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-row and 30-row moving averages of the close and the resulting trend label."""
    daily_df = add_indicators(build_daily_bars(spark, data_dir), indicators.trend())
    return daily_df.select(*DAY_KEY, "ma7", "ma30", "trend_label")


def rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index and its oversold/overbought signal."""
    daily_df = add_indicators(build_daily_bars(spark, data_dir), indicators.rsi())
    return daily_df.select(*DAY_KEY, "rsi_14", "rsi_signal")


def volume_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-row rolling volume z-scores and flag days beyond two standard deviations."""
    daily_df = add_indicators(
        build_daily_bars(spark, data_dir), indicators.volume_zscore()
    )
    return daily_df.select(*DAY_KEY, "volume", "volume_zscore", "is_volume_anomaly")


def rebased_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each symbol's close to 100 on its first day, making assets of any price comparable."""
    daily_df = add_indicators(
        build_daily_bars(spark, data_dir), indicators.rebased_price()
    )
    return daily_df.select(*DAY_KEY, "close", "rebased")


def rolling_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 30-row rolling correlation between returns and sentiment score."""
    correlation = indicators.rolling_correlation("fng_value", "daily_return")
    return add_indicators(
        build_daily_with_sentiment(spark, data_dir), correlation
    ).select(*DAY_KEY, "pairs", "r")
