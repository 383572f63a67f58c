"""Profiling job that computes statistical profiles of the latest snapshot."""

from functools import partial

from pyspark.sql import DataFrame

from candlehouse.catalog import DIM_ASSET, DIM_TIME, FACT_DAILY, FACT_HOURLY
from candlehouse.jobs.star_access import read_latest_snapshot
from candlehouse.jobs.transform import SCORES
from candlehouse.operators import profiling
from candlehouse.operators.facts import denormalize
from candlehouse.session import run_concurrently
from candlehouse.sources.warehouse import Warehouse


def profile_snapshot(warehouse: Warehouse) -> DataFrame:
    """Write each profile to a ``profile_<name>`` table and return a per-symbol summary."""
    snapshot = read_latest_snapshot(warehouse)
    daily_facts = denormalize(snapshot, (DIM_ASSET,))
    profiles = {
        "missing": profiling.missing_profile(snapshot[FACT_DAILY.name]),
        "statistics": profiling.describe(daily_facts),
        "return_outliers": profiling.iqr_outliers(daily_facts),
        "anomaly_rate": profiling.anomaly_rate(daily_facts),
        "sentiment_correlation": profiling.sentiment_correlation(daily_facts),
        "label_frequency": profiling.label_frequency(snapshot[SCORES]),
    }
    writes = (
        partial(warehouse.store, f"profile_{name}", df) for name, df in profiles.items()
    )
    run_concurrently(warehouse.spark, *writes)
    facts_with_dates = denormalize(snapshot, (DIM_TIME, DIM_ASSET))
    return profiling.dataset_summary(facts_with_dates, snapshot[FACT_HOURLY.name])
