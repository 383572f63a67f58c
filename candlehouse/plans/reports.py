"""Reports on the stored, rounded facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.jobs.summaries import read_summary, reconcile_summary, refresh_summary
from candlehouse.operators import reports
from candlehouse.operators.facts import to_denormalized_schema
from candlehouse.operators.rows import shuffle_before_sort
from candlehouse.plans.common import (
    LEAD_SYMBOL,
    MAJOR_SYMBOLS,
    build_daily_warehouse,
    build_daily_indicators,
    build_daily_with_sentiment,
    with_names,
)
from candlehouse.sources.inputs import read_input, read_inputs
from candlehouse.sources.warehouse import Warehouse, register_views

RETURNS_BY_BAND = """
SELECT band.fng_label,
       asset.symbol,
       double(round(sum(fact.daily_return) / count(*), 6)) AS avg_return,
       round(stddev_samp(fact.daily_return), 6) AS return_std,
       count(*) AS n
FROM fact_market_daily AS fact
JOIN dim_sentiment AS band USING (sentiment_key)
JOIN dim_asset AS asset USING (asset_key)
WHERE fact.daily_return IS NOT NULL
GROUP BY band.fng_label, asset.symbol
ORDER BY min(band.fng_min), asset.symbol
"""


def _build_stored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_denormalized_schema(build_daily_indicators(spark, data_dir))


def _build_days_with_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_names(_build_stored_days(spark, data_dir), data_dir)


def _sort_report(report_df: DataFrame, *sort_keys: str) -> DataFrame:
    return shuffle_before_sort(report_df, *sort_keys).orderBy(*sort_keys)


def monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average volatility per asset and month."""
    monthly_df = reports.monthly_volatility(_build_days_with_assets(spark, data_dir))
    return _sort_report(monthly_df, "year", "month", "symbol")


def sentiment_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns and volatility per asset and sentiment band, ordered from fear to greed."""
    band_stats_df = reports.sentiment_vs_return(
        to_denormalized_schema(build_daily_with_sentiment(spark, data_dir))
    )
    return _sort_report(band_stats_df, "fng_min", "symbol")


def asset_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each asset's all-time price range, return, volatility and volume anomaly count."""
    return _sort_report(
        reports.asset_performance(_build_days_with_assets(spark, data_dir)), "symbol"
    )


def asset_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by mean daily return and include each asset's volume anomaly rate."""
    performance_df = reports.asset_performance(_build_days_with_assets(spark, data_dir))
    return reports.asset_ranking(performance_df).orderBy("place")


def period_averages(
    spark: SparkSession,
    data_dir: str,
    first_key: int = 20240601,
    last_key: int = 20241231,
) -> DataFrame:
    """Return per-asset averages for a date range, with indicators computed on the full history."""
    averages_df = reports.period_averages(
        _build_stored_days(spark, data_dir), first_key, last_key
    )
    return _sort_report(averages_df, "symbol")


def anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days flagged as volume anomalies for each asset."""
    return _sort_report(
        reports.anomaly_days(_build_stored_days(spark, data_dir)), "date_key", "symbol"
    )


def anomaly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count volume anomaly days per asset and calendar month."""
    monthly_df = reports.anomaly_calendar(_build_stored_days(spark, data_dir))
    return _sort_report(monthly_df, "year", "month", "symbol")


def rsi_signal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of days each asset was oversold, neutral or overbought."""
    return _sort_report(
        reports.rsi_signal_share(_build_stored_days(spark, data_dir)),
        "symbol",
        "rsi_signal",
    )


def compare_assets(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = MAJOR_SYMBOLS[:2]
) -> DataFrame:
    """Compare monthly volatility and returns for the given symbols, using the stored summary."""
    warehouse = Warehouse.scratch(spark)
    refresh_summary(
        warehouse, "monthly_volatility", _build_days_with_assets(spark, data_dir)
    )
    monthly_df = reports.compare_assets(
        read_summary(warehouse, "monthly_volatility"), symbols
    )
    return monthly_df.orderBy("year", "month", "symbol")


def monthly_direct_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored monthly summary with a direct star join, labeling each row's source."""
    warehouse = build_daily_warehouse(spark, data_dir)
    refresh_summary(warehouse, "monthly_volatility")
    return reconcile_summary(warehouse, "monthly_volatility").orderBy(
        "year", "month", "symbol"
    )


def sentiment_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the warehouse for the mean and standard deviation of returns per band and asset."""
    register_views(build_daily_warehouse(spark, data_dir).read_all())
    return spark.sql(RETURNS_BY_BAND)


def hourly_totals(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Return the row count and mean close of the stored hourly bars, overall and for ``year``."""
    in_year = reports.date_key_between(year * 10000 + 101, year * 10000 + 1231)
    hourly_df = read_input(spark, data_dir, "stored_hourly_facts")
    return reports.hourly_totals(hourly_df, {"all": F.lit(True), str(year): in_year})


def asset_daily_profile(
    spark: SparkSession,
    data_dir: str,
    symbol: str = LEAD_SYMBOL,
    first_key: int = 20250101,
    last_key: int = 20250630,
) -> DataFrame:
    """Return one asset's mean hourly close and total volume for each day in a date range."""
    hourly_df, assets_df = read_inputs(
        spark, data_dir, "stored_hourly_facts", "asset_list"
    )
    predicate = reports.matches_symbol(assets_df, symbol) & reports.date_key_between(
        first_key, last_key
    )
    return reports.daily_profile(hourly_df.filter(predicate)).orderBy("date_key")
