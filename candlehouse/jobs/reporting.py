"""Run reports, cube views and profiles on a loaded warehouse without reprocessing the bars."""

import logging
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.catalog import DIM_ASSET, DIMENSIONS, FACT_DAILY
from candlehouse.jobs.star_access import read_hourly, read_star
from candlehouse.jobs.summaries import read_summary
from candlehouse.operators import cube, cube_views, profiling, reports
from candlehouse.operators.facts import denormalize
from candlehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Report = Callable[..., DataFrame]


def stored_days(warehouse: Warehouse) -> DataFrame:
    """Read and denormalize the stored daily fact, falling back to the latest snapshot."""
    tables, source = read_star(warehouse, (*DIMENSIONS, FACT_DAILY))
    log.info("reading the star from the %s", source)
    return denormalize(tables)


def mart(warehouse: Warehouse) -> DataFrame:
    """Return the wide data mart used by cube queries."""
    return cube.to_mart(stored_days(warehouse))


def unrounded_days(warehouse: Warehouse) -> DataFrame:
    """Read and denormalize the latest snapshot's unrounded daily fact."""
    return denormalize(warehouse.snapshots.read())


def hourly_totals(
    warehouse: Warehouse, first_key: int = 0, last_key: int = 99991231
) -> DataFrame:
    """Return the hourly fact's row count and mean close for a date range (default: all dates)."""
    hourly_facts = read_hourly(warehouse, first_key, last_key)
    return reports.hourly_totals(hourly_facts, {"range": F.lit(True)}).drop("scope")


def asset_daily_profile(
    warehouse: Warehouse, symbol: str, first_key: int, last_key: int
) -> DataFrame:
    """Return an asset's mean hourly close and total volume for each day in a date range."""
    symbol_filter = reports.matches_symbol(warehouse.read(DIM_ASSET.name), symbol)
    return reports.daily_profile(
        read_hourly(warehouse, first_key, last_key).filter(symbol_filter)
    )


# The remaining reports are operators, grouped by the function that reads their input.
_REPORTS_BY_READER: dict[Callable[[Warehouse], DataFrame], tuple[Report, ...]] = {
    stored_days: (
        reports.monthly_volatility,
        reports.sentiment_vs_return,
        reports.asset_performance,
        reports.period_averages,
        reports.anomaly_days,
        reports.anomaly_calendar,
        reports.rsi_signal_share,
    ),
    partial(read_summary, name="monthly_volatility"): (reports.compare_assets,),
    partial(read_summary, name="asset_performance"): (reports.asset_ranking,),
    mart: (
        cube.cube_query,
        cube.cube_rollup,
        cube_views.market_rollup,
        cube_views.dashboard,
        cube_views.volatility_by_quarter,
        cube_views.return_by_sentiment,
        cube_views.trend_by_period,
        cube_views.trend_by_quarter,
        cube_views.trend_for_asset,
        cube_views.volume_by_sentiment,
        cube_views.rsi_by_trend,
        cube_views.pivot_by_symbol,
        cube_views.pivot_trend_counts,
        cube_views.ml_anomaly_impact,
        cube_views.ml_anomaly_by_quarter,
        cube_views.anomaly_return_matrix,
        cube_views.prediction_vs_label,
        cube_views.prediction_impact,
        cube_views.prediction_return_matrix,
    ),
    unrounded_days: (
        profiling.describe,
        profiling.missing_profile,
        profiling.histograms,
        profiling.box_stats,
        profiling.iqr_outliers,
        profiling.anomaly_rate,
        profiling.monthly_volatility_matrix,
        profiling.monthly_tails_approx,
        profiling.return_by_band_matrix,
        profiling.sentiment_correlation,
        profiling.correlation_matrix,
    ),
}


def _bind_reader(reader: Callable[[Warehouse], DataFrame], operator: Report) -> Report:
    return lambda warehouse, **parameters: operator(reader(warehouse), **parameters)


REPORTS: dict[str, Report] = {
    "hourly_totals": hourly_totals,
    "asset_daily_profile": asset_daily_profile,
    **{
        op.__name__: _bind_reader(reader, op)
        for reader, operators in _REPORTS_BY_READER.items()
        for op in operators
    },
}


def run_report(warehouse: Warehouse, name: str, /, **parameters: Any) -> DataFrame:
    """Run the named report from ``REPORTS`` with the given parameters."""
    return REPORTS[name](warehouse, **parameters)
