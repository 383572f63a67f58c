"""Standard cube views. Each takes the denormalized table built by ``cube.to_mart``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.labels import BANDS, TRENDS, display_label
from candlehouse.operators.cube import (
    aggregate_by_grains,
    cube_query,
    cube_rollup,
    pivot,
    stack_measures,
)
from candlehouse.schemas import ANOMALY_FLAG, PREDICTION

WIDGET_GRAINS = {
    "volatility_by_period": ("symbol", "year", "quarter"),
    "sentiment_by_trend": ("symbol", "fng_label", "trend_label"),
    "trend_return_by_period": ("symbol", "trend_label", "year", "quarter"),
    "volume_by_sentiment_quarter": ("symbol", "fng_label", "quarter"),
    "rsi_by_trend_quarter": ("symbol", "rsi_signal", "trend_label", "quarter"),
}

_BEHAVIOUR_MEASURES = ("avg_daily_return", "avg_volatility_7d")
_IMPACT_MEASURES = (*_BEHAVIOUR_MEASURES, "avg_close", "days")


def market_rollup(mart: DataFrame) -> DataFrame:
    """Compute the market total and subtotals by asset, year, quarter, month and sentiment band."""
    levels = ["symbol", "year", "quarter", "month", "fng_label"]
    return cube_rollup(mart, ["days", "total_volume", *_BEHAVIOUR_MEASURES], levels)


def dashboard(mart: DataFrame) -> DataFrame:
    """Aggregate the dashboard measures at each of the five ``WIDGET_GRAINS`` in one pass."""
    measures = [
        "days",
        "total_volume",
        *_BEHAVIOUR_MEASURES,
        "avg_rsi_14",
        "avg_fng_value",
    ]
    return aggregate_by_grains(mart, measures, WIDGET_GRAINS, "widget")


def volatility_by_quarter(mart: DataFrame) -> DataFrame:
    """Average volatility and return by asset and quarter across years, weighting days equally."""
    return cube_query(
        mart, ["avg_volatility_7d", "avg_daily_return"], ["symbol", "quarter"]
    )


def return_by_sentiment(mart: DataFrame) -> DataFrame:
    """Average return and volatility by band and asset. Days without a score form a null band."""
    measures = ["avg_daily_return", "avg_fng_value", "avg_volatility_7d"]
    return cube_query(mart, measures, ["fng_label", "symbol"])


def trend_by_period(mart: DataFrame) -> DataFrame:
    """Count days by asset, trend, year and quarter."""
    return cube_query(mart, ["days"], ["symbol", "trend_label", "year", "quarter"])


def trend_by_quarter(mart: DataFrame) -> DataFrame:
    """Count days by asset, trend and quarter across all years."""
    return cube_query(mart, ["days"], ["symbol", "trend_label", "quarter"])


def trend_for_asset(mart: DataFrame, symbol: str) -> DataFrame:
    """Return the ``trend_by_period`` counts for a single asset."""
    return cube_query(
        mart, ["days"], ["trend_label", "year", "quarter"], F.col("symbol") == symbol
    )


def volume_by_sentiment(mart: DataFrame) -> DataFrame:
    """Compute total volume and mean return by asset and sentiment band."""
    return cube_query(
        mart, ["total_volume", "avg_daily_return", "days"], ["symbol", "fng_label"]
    )


def rsi_by_trend(mart: DataFrame) -> DataFrame:
    """Compute day count, mean RSI and mean return by asset, RSI signal and trend."""
    measures = ["days", "avg_rsi_14", "avg_daily_return"]
    return cube_query(mart, measures, ["symbol", "rsi_signal", "trend_label"])


def pivot_by_symbol(mart: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot volatility by quarter, and return and volume by band, into one column per symbol."""
    measures = [*_BEHAVIOUR_MEASURES, "total_volume"]
    grains = {"quarter": ("symbol", "quarter"), "band": ("symbol", "fng_label")}
    filtered_df = mart.filter(F.col("symbol").isin(*symbols))
    unpivoted_df = (
        stack_measures(
            aggregate_by_grains(filtered_df, measures, grains, "grain"), measures
        )
        .filter("grain = IF(measure = 'avg_volatility_7d', 'quarter', 'band')")
        .withColumn("member", F.expr("coalesce(quarter, fng_label)"))
        .filter("member IS NOT NULL")
    )
    return pivot(unpivoted_df, ["measure", "member"], "symbol", symbols, F.max("value"))


def pivot_trend_counts(mart: DataFrame) -> DataFrame:
    """Pivot each asset's day counts on trend, broken down by quarter, by RSI signal and overall."""
    stack_expr = "stack(3, 'quarter', quarter, 'rsi_signal', rsi_signal, 'all', 'all')"
    unpivoted_df = mart.selectExpr(
        "symbol", "trend_label", f"{stack_expr} AS (breakdown, member)"
    )
    group_cols = ["breakdown", "symbol", "member"]
    return pivot(
        unpivoted_df, group_cols, "trend_label", TRENDS, F.count(F.lit(1))
    ).fillna(0)


def ml_anomaly_impact(mart: DataFrame) -> DataFrame:
    """Compare each asset's measures on days flagged by the anomaly model with its other days."""
    return cube_query(mart, _IMPACT_MEASURES, [ANOMALY_FLAG, "symbol"])


def ml_anomaly_by_quarter(mart: DataFrame) -> DataFrame:
    """Break down ``ml_anomaly_impact`` by quarter across all years."""
    return cube_query(mart, _IMPACT_MEASURES, [ANOMALY_FLAG, "symbol", "quarter"])


def anomaly_return_matrix(mart: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot the return and volatility from ``ml_anomaly_impact`` into one column per symbol.

    Also includes a mean return that weights quarters equally.
    """
    filtered_df = mart.filter(F.col("symbol").isin(*symbols))
    levels = [ANOMALY_FLAG, "symbol"]
    unweighted_mean = F.expr("avg(avg_daily_return) AS mean_of_quarter_returns")
    quarter_means_df = (
        ml_anomaly_by_quarter(filtered_df).groupBy(levels).agg(unweighted_mean)
    )
    agg_df = cube_query(filtered_df, _BEHAVIOUR_MEASURES, levels).join(
        quarter_means_df, levels
    )
    unpivoted_df = stack_measures(
        agg_df, [*_BEHAVIOUR_MEASURES, "mean_of_quarter_returns"]
    )
    return pivot(
        unpivoted_df, ["measure", ANOMALY_FLAG], "symbol", symbols, F.max("value")
    )


def prediction_vs_label(mart: DataFrame) -> DataFrame:
    """Aggregate measures by predicted next-day band, current band and asset."""
    measures = [*_BEHAVIOUR_MEASURES, "avg_fng_value", "days"]
    return cube_query(mart, measures, [PREDICTION, "fng_label", "symbol"])


def prediction_impact(mart: DataFrame) -> DataFrame:
    """Aggregate measures by predicted band, current band, anomaly flag, asset and quarter."""
    return cube_query(
        mart,
        _IMPACT_MEASURES,
        [PREDICTION, "fng_label", ANOMALY_FLAG, "symbol", "quarter"],
    )


def prediction_return_matrix(mart: DataFrame) -> DataFrame:
    """Pivot mean return into one row per predicted band and one column per current band.

    Assets are weighted equally, regardless of their day counts.
    """
    agg_df = prediction_vs_label(mart).filter("avg_daily_return IS NOT NULL")
    labelled_df = agg_df.withColumn("predicted_label", display_label(PREDICTION))
    band_labels = [band.fng_label for band in BANDS]
    return pivot(
        labelled_df,
        ["predicted_label"],
        "fng_label",
        band_labels,
        F.avg("avg_daily_return"),
    )
