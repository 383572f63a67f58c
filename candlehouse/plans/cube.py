"""Cube queries and pivots over the stored, rounded daily fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlehouse.jobs import reporting
from candlehouse.operators import cube, cube_views
from candlehouse.operators.facts import to_denormalized_schema
from candlehouse.plans.common import (
    LEAD_SYMBOL,
    MAJOR_SYMBOLS,
    build_daily_warehouse,
    build_daily_indicators,
    build_daily_with_sentiment,
    with_names,
)
from candlehouse.schemas import OHLCV

MART_LEVELS = (
    *("symbol", "date", "name", "category"),
    *("year", "quarter", "month", "week", "day_of_week", "day_name", "is_weekend"),
    *("fng_classification", "fng_label", "trend_label", "rsi_signal"),
)
MART_VALUES = (
    *(*OHLCV, "fng_value", "daily_return", "ma7", "ma30"),
    *("volatility_7d", "rsi_14", "volume_zscore", "is_volume_anomaly"),
)


def _build_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.to_mart(to_denormalized_schema(build_daily_indicators(spark, data_dir)))


def _build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.to_mart(
        to_denormalized_schema(build_daily_with_sentiment(spark, data_dir))
    )


def cube_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and join its daily fact to all four dimensions to build the cube mart."""
    return reporting.mart(build_daily_warehouse(spark, data_dir)).select(
        *MART_LEVELS, *MART_VALUES
    )


def cube_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(cube.MEASURES),
    levels: Sequence[str] = ("category", "year", "month", "is_weekend"),
    where: str | None = None,
) -> DataFrame:
    """Aggregate measures by levels; defaults to all ten by category, month and weekend flag."""
    return cube.cube_query(
        with_names(_build_mart(spark, data_dir), data_dir), measures, levels, where
    )


def cube_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up by asset, year, quarter, month and sentiment band, including the grand total."""
    return cube_views.market_rollup(_build_mart(spark, data_dir))


def cube_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five dashboard widgets in one pass, each at its own grain."""
    return cube_views.dashboard(_build_mart(spark, data_dir))


def volatility_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average volatility and return per asset and calendar quarter, across all years."""
    return cube_views.volatility_by_quarter(_build_price_mart(spark, data_dir))


def return_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average return and volatility per asset and band; days without a score have a null band."""
    return cube_views.return_by_sentiment(_build_mart(spark, data_dir))


def trend_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bullish, bearish and neutral days per asset, year and quarter."""
    return cube_views.trend_by_period(_build_price_mart(spark, data_dir))


def trend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per asset, trend and calendar quarter, across all years."""
    return cube_views.trend_by_quarter(_build_price_mart(spark, data_dir))


def trend_for_asset(
    spark: SparkSession, data_dir: str, symbol: str = LEAD_SYMBOL
) -> DataFrame:
    """Count one asset's days per trend, year and quarter. The filter is pushed down to the scan."""
    return cube_views.trend_for_asset(_build_price_mart(spark, data_dir), symbol)


def volume_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume and mean return per asset and sentiment band."""
    return cube_views.volume_by_sentiment(_build_mart(spark, data_dir))


def rsi_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily rows by asset, RSI signal and trend."""
    return cube_views.rsi_by_trend(_build_price_mart(spark, data_dir))


def pivot_by_symbol(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = MAJOR_SYMBOLS
) -> DataFrame:
    """Pivot volatility by quarter, and return and volume by band, to a column per given symbol."""
    return cube_views.pivot_by_symbol(_build_mart(spark, data_dir), symbols)


def pivot_trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each asset's bearish, bullish and neutral days by quarter, RSI signal and overall."""
    return cube_views.pivot_trend_counts(_build_price_mart(spark, data_dir))
