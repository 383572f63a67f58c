"""Check profiling statistics against known results and approximate quantiles against exact ranks."""

import random
from bisect import bisect_left, bisect_right

from candlehouse.operators import profiling
from tests.helpers import day, frame, collect_sorted


def make_values_df(spark, **values_by_symbol):
    records = (
        {"symbol": symbol, "date": day(n % 59), "x": value}
        for symbol, values in values_by_symbol.items()
        for n, value in enumerate(values)
    )
    return frame(spark, "symbol string, date date, x double", records)


def assert_quantiles(values, probabilities, estimates):
    sorted_values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for probability, estimate in zip(probabilities.values(), estimates, strict=True):
        assert bisect_left(sorted_values, estimate) <= (probability + 0.001) * count + 1
        assert (
            bisect_right(sorted_values, estimate) >= (probability - 0.001) * count - 1
        )


def test_describe_interpolates_quartiles_and_includes_all_null_symbols(spark):
    summary_df = profiling.describe(
        make_values_df(spark, A=[1, 2, None, 3, 10], B=[5], C=[None]), ["x"]
    )
    assert collect_sorted(summary_df.drop("column_name")) == [
        ("A", 4, 4, 4.0825, 1, 1.75, 2.5, 4.75, 10),
        ("B", 1, 5, None, 5, 5, 5, 5, 5),
        ("C", 0, *[None] * 7),
    ]


def test_values_on_iqr_bounds_are_not_outliers(spark):
    daily_df = make_values_df(
        spark, A=[1, 2, 3, 10], FENCE=[-2, 1, 2, 3, 6], FLAT=[0.1] * 7, NONE=[None]
    )
    assert collect_sorted(profiling.box_stats(daily_df, "x")) == [
        ("A", 4, 1.75, 2.5, 4.75, 1, 3, 1),
        ("FENCE", 5, 1, 2, 3, -2, 6, 0),
        ("FLAT", 7, 0.1, 0.1, 0.1, 0.1, 0.1, 0),
    ]
    assert collect_sorted(profiling.iqr_outliers(daily_df, "x"))[0] == ("A", 4, 1, 25)


def test_histograms_include_max_in_last_bin_and_widen_range_for_constants(spark):
    bins_df = profiling.histograms(
        make_values_df(spark, A=[0, 6, 12], B=[3, 3], C=[None]), {"x": 4}
    )
    assert collect_sorted(bins_df.drop("column_name")) == [
        *(("A", n, count, 0, 12, 6) for n, count in enumerate([1, 0, 1, 1], start=1)),
        *(
            ("B", n, count, 2.5, 3.5, 3)
            for n, count in enumerate([0, 0, 2, 0], start=1)
        ),
    ]


def test_only_columns_with_nulls_are_reported(spark):
    assert collect_sorted(
        profiling.missing_profile(make_values_df(spark, A=[None, *range(31)]))
    ) == [("x", 1, 3.12)]
    assert profiling.missing_profile(make_values_df(spark)).isEmpty()


def test_correlation_is_null_for_constants_and_numerically_stable_for_large_values(
    spark,
):
    pairs_by_symbol = {
        "CONSTANT": [(n, 0.1) for n in range(7)],
        "FAR": [(n, 1e9 - n) for n in range(7)] + [(None, 0.0), (99, None)],
        "NONE": [(1, None)],
        "ONE": [(1, 1.0)],
    }
    records = (
        {"symbol": symbol, "fng_value": score, "daily_return": daily_return}
        for symbol, pairs in pairs_by_symbol.items()
        for score, daily_return in pairs
    )
    daily_df = frame(
        spark, "symbol string, fng_value int, daily_return double", records
    )
    assert collect_sorted(profiling.sentiment_correlation(daily_df)) == [
        ("CONSTANT", 7, None),
        ("FAR", 7, -1),
        ("NONE", 0, None),
        ("ONE", 1, None),
    ]
    assert collect_sorted(
        profiling.correlation_matrix(daily_df, ["fng_value", "daily_return"])
    ) == [
        (symbol, "daily_return", "fng_value", n, r)
        for symbol, n, r in [("CONSTANT", 7, None), ("FAR", 7, -1), ("ONE", 1, None)]
    ]


def test_approx_quartiles_are_within_error_bounds(spark):
    rng = random.Random(1)
    hot_key_values = [round(rng.lognormvariate(0, 2), 2) for _ in range(60_000)]
    bars_df = make_values_df(spark, HOT=[*hot_key_values, None], NONE=[None], ONE=[7])
    columns = ("symbol", "n", "min_value", "max_value", *profiling.QUARTILES)
    hot_key_row, *other_rows = collect_sorted(
        profiling.describe_approx(bars_df, ["x"]), *columns
    )

    assert hot_key_row[:4] == (
        "HOT",
        len(hot_key_values),
        min(hot_key_values),
        max(hot_key_values),
    )
    assert_quantiles(hot_key_values, profiling.QUARTILES, hot_key_row[4:])
    assert other_rows == [("NONE", 0, *[None] * 5), ("ONE", 1, *[7] * 5)]


def test_approx_tail_quantiles_aggregate_across_symbols_per_month_and_overall(spark):
    rng = random.Random(2)
    returns = [rng.choice([0, rng.gauss(0, 1)]) for _ in range(30_000)]
    returns_by_period = {
        "2025-01": [value for n, value in enumerate(returns) if n % 59 < 31] + [-50],
        "2025-02": [value for n, value in enumerate(returns) if n % 59 >= 31],
        "all": [*returns, -50],
    }
    tails_df = profiling.monthly_tails_approx(
        make_values_df(spark, A=returns, B=[-50, None]), "x"
    )
    for (period, values), row in zip(
        returns_by_period.items(), collect_sorted(tails_df), strict=True
    ):
        assert row[:2] == (period, len(values))
        assert_quantiles(values, profiling.TAIL_QUANTILES, row[2:])
