"""Test the named approximate quantile queries against the exact ranks of their estimates."""

import pytest

from candlehouse.plans import profiling
from candlehouse.plans.indicators_sql import CURRENT_BARS, RETURNS_AND_VOLATILITY
from tests.helpers import create_duckdb

QUANTILES = {"p01": 0.01, "q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
RANK_ERROR = 0.001


def assert_quantiles(row, values):
    estimates = {
        quantile: row[name] for name, quantile in QUANTILES.items() if name in row
    }
    assert row["n"] == len(values)
    if values.empty:
        assert set(estimates.values()) == {None}
        return
    estimates_with_bounds = [values.min(), *estimates.values(), values.max()]
    assert estimates_with_bounds == sorted(estimates_with_bounds)
    for quantile, estimate in estimates.items():
        assert (values < estimate).sum() <= (quantile + RANK_ERROR) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - RANK_ERROR) * len(values) - 1


def test_bar_statistics_are_computed_per_symbol(spark, data_dir):
    bars = (
        create_duckdb(data_dir)
        .sql(f"SELECT symbol, close, volume FROM ({CURRENT_BARS})")
        .df()
    )
    rows = profiling.describe_bars_approx(spark, data_dir).toArrow().to_pylist()
    assert len(rows) == 2 * bars.symbol.nunique()
    for row in rows:
        values = bars[bars.symbol == row["symbol"]][row["column_name"]].dropna()
        assert_quantiles(row, values)
        expected = (
            [None] * 3 if values.empty else [values.mean(), values.min(), values.max()]
        )
        assert [row["mean"], row["min_value"], row["max_value"]] == pytest.approx(
            expected
        )


def test_return_tails_are_estimated_per_month_and_overall(spark, data_dir):
    daily = create_duckdb(data_dir).sql(RETURNS_AND_VOLATILITY)
    returns = (
        daily.select("strftime(date, '%Y-%m') AS period, daily_return").df().dropna()
    )
    groups = {
        "all": returns.daily_return,
        **dict(list(returns.groupby("period").daily_return)),
    }
    rows = profiling.market_return_tails_approx(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["period"] for row in rows) == sorted(groups)
    for row in rows:
        assert_quantiles(row, groups[row["period"]])
