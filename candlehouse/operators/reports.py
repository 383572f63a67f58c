"""Warehouse aggregations and reports.

``days`` is always the stored daily fact with its dimension attributes, from ``denormalize`` or
``to_denormalized_schema``. Its measures are decimals, so means are exact before rounding.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.numbers import exact_mean, percent
from candlehouse.functions.windows import SYMBOL_WINDOW
from candlehouse.operators.rows import shuffle_before_sort, add_row_numbers


def date_key_between(first_key: int, last_key: int) -> Column:
    """Build a predicate that ``date_key`` is within an inclusive yyyyMMdd range."""
    return F.col("date_key").between(first_key, last_key)


def matches_symbol(assets_df: DataFrame, symbol: str) -> Column:
    """Build an ``asset_key`` predicate for a symbol. Unlike a join, it is pushed into the scan."""
    asset_key_df = assets_df.filter(F.col("symbol") == symbol).agg(F.min("asset_key"))
    return F.col("asset_key") == asset_key_df.scalar()


def _year_month_columns() -> list[Column]:
    return [F.expr("int(year) AS year"), F.expr("int(month) AS month")]


def monthly_volatility(days: DataFrame) -> DataFrame:
    """Compute monthly averages per asset over days with non-null volatility."""
    return (
        days.filter("volatility_7d IS NOT NULL")
        .groupBy(*_year_month_columns(), "symbol", "name")
        .agg(
            exact_mean("volatility_7d", 6).alias("avg_volatility_7d"),
            exact_mean("daily_return", 6).alias("avg_daily_return"),
            exact_mean("rsi_14", 4).alias("avg_rsi_14"),
            exact_mean("close", 4).alias("avg_close"),
            F.expr("count(*) AS trading_days"),
        )
    )


def sentiment_vs_return(days: DataFrame) -> DataFrame:
    """Aggregate return and volatility by asset and band, excluding null bands and null returns."""
    band_bounds = F.expr("int(fng_min) AS fng_min"), F.expr("int(fng_max) AS fng_max")
    return (
        days.filter("sentiment_key IS NOT NULL AND daily_return IS NOT NULL")
        .groupBy("fng_label", *band_bounds, "symbol")
        .agg(
            exact_mean("daily_return", 6).alias("avg_return"),
            F.expr("round(stddev_samp(daily_return), 6) AS stddev_return"),
            exact_mean("volatility_7d", 6).alias("avg_volatility"),
            F.expr("count(*) AS observation_count"),
        )
    )


def asset_performance(days: DataFrame) -> DataFrame:
    """Compute each asset's all-time price range, averages and volume anomaly count."""
    return days.groupBy("symbol", "name").agg(
        F.expr("double(round(min(close), 4)) AS min_close"),
        F.expr("double(round(max(close), 4)) AS max_close"),
        exact_mean("close", 4).alias("avg_close"),
        exact_mean("daily_return", 6).alias("avg_daily_return"),
        exact_mean("volatility_7d", 6).alias("avg_volatility"),
        F.expr("count_if(is_volume_anomaly) AS anomaly_days"),
        F.expr("count(*) AS total_trading_days"),
    )


def period_averages(days: DataFrame, first_key: int, last_key: int) -> DataFrame:
    """Compute each asset's unrounded mean close, return and volatility over a date range."""
    return (
        days.filter(date_key_between(first_key, last_key))
        .groupBy("symbol")
        .agg(
            exact_mean("close").alias("avg_close"),
            exact_mean("daily_return").alias("avg_return"),
            exact_mean("volatility_7d").alias("avg_volatility"),
        )
    )


def anomaly_days(days: DataFrame) -> DataFrame:
    """Return days with a volume anomaly, filtering on the flag rather than the rounded z-score."""
    anomalies_df = days.filter("is_volume_anomaly")
    return anomalies_df.selectExpr(
        "date_key", "symbol", "double(volume_zscore) AS volume_zscore"
    )


def anomaly_calendar(days: DataFrame) -> DataFrame:
    """Count volume anomalies per asset and month, omitting months with none."""
    by_asset_month = days.filter("is_volume_anomaly").groupBy(
        *_year_month_columns(), "symbol"
    )
    return by_asset_month.agg(F.expr("count(*) AS anomaly_count"))


def rsi_signal_share(days: DataFrame) -> DataFrame:
    """Return the count and percentage of each asset's days per RSI signal."""
    counts_df = days.groupBy("symbol", "rsi_signal").agg(F.expr("count(*) AS days"))
    return counts_df.withColumn("pct", percent("days", f"sum(days) {SYMBOL_WINDOW}"))


def compare_assets(monthly: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Select volatility, return and day count for ``symbols`` from ``monthly_volatility``."""
    return monthly.filter(F.col("symbol").isin(*symbols)).select(
        "year",
        "month",
        "symbol",
        "avg_volatility_7d",
        "avg_daily_return",
        "trading_days",
    )


def asset_ranking(performance: DataFrame) -> DataFrame:
    """Rank all rows of ``asset_performance`` by mean return, descending with nulls first."""
    metrics_df = performance.withColumn(
        "anomaly_pct", percent("anomaly_days", "total_trading_days")
    )
    order_by = [F.desc_nulls_first("avg_daily_return"), "symbol"]
    ranked_df = add_row_numbers(
        shuffle_before_sort(metrics_df, "symbol"), order_by, "place"
    )
    return ranked_df.select("place", *metrics_df.columns)


def hourly_totals(hourly_df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Compute the bar count and mean close for each named filter in a single scan."""
    close_cols = {
        f"_close{i}": F.when(condition, F.col("close"))
        for i, condition in enumerate(filters.values())
    }
    agg_structs = [
        F.struct(
            F.lit(scope).alias("scope"),
            F.count_if(condition).alias("row_count"),
            exact_mean(close_col).alias("avg_close"),
        )
        for (scope, condition), close_col in zip(filters.items(), close_cols)
    ]
    return (
        hourly_df.withColumns(close_cols)
        .agg(F.array(*agg_structs).alias("rows"))
        .select(F.inline("rows"))
    )


def daily_profile(hourly_df: DataFrame) -> DataFrame:
    """Aggregate hourly facts to a mean close and exact total volume per day."""
    return hourly_df.groupBy("date_key").agg(
        exact_mean("close").alias("avg_hourly_close"),
        F.expr("sum(volume) AS total_volume"),
    )


def control_totals(hourly_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute counts, time ranges and exact sums to reconcile hourly facts after a rewrite."""
    return hourly_df.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(datetime_utc) AS first_time"),
        F.expr("max(datetime_utc) AS last_time"),
        F.expr("sum(close) AS sum_close"),
        F.expr("sum(volume) AS total_volume"),
    )
