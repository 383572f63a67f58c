"""Tests for star schema dimensions, facts, type casts, row numbering and constraints."""

import random
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from candlehouse import schemas
from candlehouse.functions.labels import trend_key
from candlehouse.functions.numbers import to_decimal
from candlehouse.operators import dimensions
from candlehouse.operators.bars import get_latest_bars
from candlehouse.operators.facts import build_hourly_fact
from candlehouse.operators.rows import cast_to_schema, add_row_numbers
from tests.helpers import asset_list, utc_time, day, frame, collect_sorted, staged_bars


def symbols(spark, *names):
    return frame(spark, "symbol string", ({"symbol": name} for name in names))


def test_time_dimension_uses_iso_weeks_and_calendar_years(spark):
    dates_df = frame(spark, "date date", [{"date": day(-2)}, {"date": day(4)}])
    assert collect_sorted(dimensions.build_time_dimension(dates_df, dates_df)) == [
        (20241230, day(-2), 2024, 4, 12, 1, 0, "Monday", False),
        (20250105, day(4), 2025, 1, 1, 1, 6, "Sunday", True),
    ]


def test_computed_trend_keys_match_dimension_keys(spark):
    trend_dim_df = dimensions.build_trend_dimension(spark)
    rows = collect_sorted(
        trend_dim_df.withColumn("computed", trend_key("trend_label", "rsi_signal"))
    )
    assert [(key, computed_key) for key, _, _, computed_key in rows] == [
        (n, n) for n in range(1, 10)
    ]
    assert [row[1:3] for row in rows] == sorted(row[1:3] for row in rows)


def test_new_symbols_are_appended_in_code_point_order(spark):
    listed_assets = [
        {"asset_key": 7, "symbol": "M", "name": " Em ", "category": "Stablecoin"}
    ]
    observed_symbols_df = symbols(spark, "é", "b", "M ", "B", "b", "😀", "～")
    assert collect_sorted(
        dimensions.asset_dimension(
            frame(spark, schemas.DIM_ASSET, listed_assets), observed_symbols_df
        )
    ) == [
        (7, "M", " Em ", "Stablecoin"),
        *(
            (n, s, s, "Cryptocurrency")
            for n, s in enumerate(["B", "M ", "b", "é", "～", "😀"], 8)
        ),
    ]


def test_asset_keys_start_at_one_when_asset_list_is_empty(spark):
    assets_df = dimensions.asset_dimension(asset_list(spark), symbols(spark, "B", "A"))
    assert collect_sorted(assets_df, "asset_key", "symbol") == [(1, "A"), (2, "B")]


def test_existing_asset_keys_are_preserved_when_asset_list_changes(spark):
    existing_df = asset_list(spark, "A", "SEEN", "DROPPED")
    reconciled_df = dimensions.reconcile_asset_dimension(
        asset_list(spark, "A", "NEW", "SEEN", "FREE"), existing_df
    )
    assets_df = dimensions.asset_dimension(reconciled_df, symbols(spark, "0"))
    assert dict(collect_sorted(assets_df, "symbol", "asset_key")) == {
        "A": 1,
        "SEEN": 2,
        "DROPPED": 3,
        "FREE": 4,
        "0": 5,
        "NEW": 6,
    }


def test_hourly_fact_does_not_truncate_timestamps(spark):
    bars_df = get_latest_bars(
        staged_bars(spark, {"datetime_utc": utc_time(0, 23.75), "close": 1.0})
    )
    fact_df = build_hourly_fact(bars_df, asset_list(spark, "Z", "A"))
    assert collect_sorted(fact_df, "asset_key", "date_key", "datetime_utc", "hour") == [
        (2, 20250101, utc_time(0, 23.75), 23)
    ]


def test_prices_round_from_shortest_repr_and_unrepresentable_values_become_null(spark):
    expected_prices = {
        1.5e-8: "2E-8",
        -1.5e-8: "-2E-8",
        1.000000005: "1.00000001",
        4.9e-9: "0",
    }
    closes = [*expected_prices, 1e10, -1e10, 1e300, inf, nan, None]
    df = frame(
        spark,
        "n int, close double",
        ({"n": n, "close": c} for n, c in enumerate(closes)),
    )
    actual_prices = [
        close for _, close in collect_sorted(cast_to_schema(df, schemas.FACT_HOURLY))
    ]
    assert actual_prices == [*map(Decimal, expected_prices.values()), *[None] * 6]


@pytest.mark.parametrize(
    "kind", [schemas.PRICE, schemas.VOLUME, schemas.RATIO], ids=str
)
def test_to_decimal_matches_try_cast_at_ties_and_across_magnitudes(spark, kind):
    components_df = spark.range(300_000).selectExpr(
        "floor((rand(1) - 0.5) * power(10, id % 19)) AS units",
        "array(0.5D, 0.5 + 1e-9, 0.5 - 1e-13, rand(2), 0D, 1e20)[int(id % 6)] AS rest",
    )
    doubles_df = components_df.selectExpr(f"(units + rest) / 1e{kind.scale} AS x")
    assert doubles_df.filter(
        ~to_decimal("x", kind).eqNullSafe(F.col("x").try_cast(kind))
    ).isEmpty()


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(1).sample(range(10**6), 3000)
    df = frame(spark, "value int", ({"value": value} for value in [*values, None]))
    numbered_df = add_row_numbers(df, [F.desc_nulls_first("value")], "n")
    expected = enumerate([None, *sorted(values, reverse=True)], start=1)
    assert collect_sorted(numbered_df, "n", "value") == list(expected)
