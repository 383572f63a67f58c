"""Tests for report rounding, ranking and empty inputs, and for the cube operators."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlehouse import schemas
from candlehouse.functions.numbers import exact_mean, percent
from candlehouse.operators import cube, reports
from tests.helpers import frame, collect_sorted


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["0.000001", "0.000002"], 0.000002),
        (["-0.000002", "-0.000003", None], -0.000003),
        (["0.010000", *["0"] * 20_000], 0.0),
        ([None], None),
    ],
    ids=["tie", "negative tie", "just under a tie", "no values"],
)
def test_exact_mean_avoids_double_rounding(spark, values, expected):
    df = frame(
        spark, "x decimal(10,6)", ({"x": value and Decimal(value)} for value in values)
    )
    assert df.agg(exact_mean("x", 6)).first()[0] == expected


def test_percent_supports_half_up_and_half_even_rounding(spark):
    percentages_df = spark.range(1).select(
        percent("1", "32"), percent("1", "32", ties_to_even=True)
    )
    assert tuple(percentages_df.first()) == (3.13, 3.12)


def test_ranking_puts_null_returns_first_and_breaks_ties_by_symbol(spark):
    schema = "symbol string, avg_daily_return double, anomaly_days long, total_trading_days long"
    returns = {"a": 0.1, "B": 0.1, "C": None, "D": -0.5, "E": 0.2}
    records = (
        {
            "symbol": symbol,
            "avg_daily_return": mean,
            "anomaly_days": 1,
            "total_trading_days": 3,
        }
        for symbol, mean in returns.items()
    )
    ranking_df = reports.asset_ranking(frame(spark, schema, records))
    assert collect_sorted(ranking_df, "place", "symbol", "anomaly_pct") == [
        (rank, symbol, 33.33) for rank, symbol in enumerate("CEBaD", start=1)
    ]


def test_hourly_totals_return_one_row_per_scope_for_empty_input(spark):
    scopes = {"all": F.lit(True), "2025": reports.date_key_between(20250101, 20251231)}
    totals_df = reports.hourly_totals(frame(spark, schemas.FACT_HOURLY, []), scopes)
    assert collect_sorted(totals_df) == [("2025", 0, None), ("all", 0, None)]


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        ("A", "Fear", 1.0),
        ("A", "Fear", 3.0),
        ("A", None, 8.0),
        ("a", "Greed", None),
    ]
    records = (dict(zip(("symbol", "fng_label", "close"), row)) for row in rows)
    return frame(spark, "symbol string, fng_label string, close double", records)


def test_cube_query_applies_requested_measures_levels_and_filter(mart):
    result_df = cube.cube_query(
        mart, ["avg_close", "days"], ["fng_label"], "symbol = 'A'"
    )
    assert collect_sorted(result_df) == [("Fear", 2.0, 2), (None, 8.0, 1)]
    assert collect_sorted(cube.cube_query(mart, ["days"])) == [(4,)]
    with pytest.raises(ValueError, match="median_close"):
        cube.cube_query(mart, ["median_close"])


def test_rollup_depth_distinguishes_subtotals_from_null_group_keys(mart):
    assert collect_sorted(
        cube.cube_rollup(mart, ["avg_close"], ["symbol", "fng_label"])
    ) == [
        (0, None, None, 4.0),
        (1, "A", None, 4.0),
        (1, "a", None, None),
        (2, "A", "Fear", 2.0),
        (2, "A", None, 8.0),
        (2, "a", "Greed", None),
    ]


def test_multi_grain_aggregation_matches_separate_queries(mart):
    grains = {
        "one": ["symbol", "fng_label"],
        "same": ["fng_label", "symbol"],
        "total": [],
    }
    combined_df = cube.aggregate_by_grains(mart, ["days"], grains, "grain")
    for name, levels in grains.items():
        expected_df = cube.cube_query(mart, ["days"], levels)
        assert collect_sorted(
            combined_df.filter(F.col("grain") == name), *expected_df.columns
        ) == collect_sorted(expected_df)


def test_pivot_matches_values_exactly_and_leaves_empty_cells_null(mart):
    pivot_df = cube.pivot(mart, ["fng_label"], "symbol", ["A", "B-USD"], F.avg("close"))
    assert pivot_df.columns == ["fng_label", "a", "b_usd"]
    assert collect_sorted(pivot_df) == [("Fear", 2.0, None), (None, 8.0, None)]
    with pytest.raises(ValueError, match="distinct column names"):
        cube.pivot(mart, ["fng_label"], "symbol", ["A", "a"], F.avg("close"))
