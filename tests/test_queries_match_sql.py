"""Check every named query that has a SQL equivalent against that SQL's result in DuckDB."""

import inspect
from importlib import import_module

import pytest

from tests.helpers import assert_matches_sql, create_duckdb

TOPICS = (
    "ingestion",
    "indicators",
    "star",
    "operations",
    "reports",
    "cube",
    "profiling",
    "models",
    "streams",
)
SORT_KEYS = {
    "monthly_volatility": ("year", "month", "symbol"),
    "sentiment_vs_return": ("fng_min", "symbol"),
    "asset_performance": ("symbol",),
    "asset_ranking": ("place",),
    "period_averages": ("symbol",),
    "anomaly_days": ("date_key",),
    "anomaly_calendar": ("year", "month", "symbol"),
    "rsi_signal_share": ("symbol", "rsi_signal"),
    "compare_assets": ("year", "month", "symbol"),
    "sentiment_return_stats": ("fng_label", "symbol"),
    "asset_daily_profile": ("date_key",),
    "label_frequency": ("days",),
}


def find_query_sql_pairs():
    for topic in TOPICS:
        plan_module = import_module(f"candlehouse.plans.{topic}")
        sql_module = import_module(f"candlehouse.plans.{topic}_sql")
        for name, query in inspect.getmembers(plan_module, inspect.isfunction):
            if query.__module__ == plan_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def database(data_dir):
    return create_duckdb(data_dir)


@pytest.mark.parametrize(("query", "sql"), list(find_query_sql_pairs()))
def test_query_matches_sql(spark, data_dir, database, query, sql):
    actual = query(spark, data_dir).toArrow()

    assert actual.num_rows > 0
    assert_matches_sql(actual, database, sql)
    if sort_keys := SORT_KEYS.get(query.__name__):
        expected = database.sql(sql).to_arrow_table()
        assert (
            actual.select(sort_keys).to_pydict()
            == expected.select(sort_keys).to_pydict()
        )
