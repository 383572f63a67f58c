"""Test indicators against worked examples and row-by-row reference implementations."""

import random
import statistics
from fractions import Fraction

import pytest

from candlehouse.operators import indicators
from candlehouse.operators.indicators import add_indicators, with_indicators
from tests.helpers import assert_close, day, frame, collect_sorted

DAILY_SCHEMA = "symbol string, date date, close double, volume double, score int"


def make_series_df(spark, step=1, **columns):
    rows = enumerate(zip(*columns.values()))
    records = (
        {"symbol": "A", "date": day(n * step), **dict(zip(columns, row))}
        for n, row in rows
    )
    return frame(spark, DAILY_SCHEMA, records)


def collect_in_date_order(df, *columns):
    return [row[1:] for row in collect_sorted(df, "date", *columns)]


def random_walk(length, seed, gaps=0.1):
    """Generate random-walk closing prices with missing values and constant-price periods."""
    rng = random.Random(seed)
    price = 100.0
    closes = []
    for n in range(length):
        if n % 200 < 170:
            price = round(max(1, price + rng.gauss(0, 2)), 3)
        closes.append(None if rng.random() < gaps else price)
    return closes


def recursive_rsi(closes, period=14):
    alpha, averages, n_obs, weight, result = 1 / period, None, 0, 1.0, []
    for prev_close, close in zip([None, *closes], closes):
        weight *= 1 - alpha
        if prev_close is not None and close is not None:
            gain_loss = (max(close - prev_close, 0), max(prev_close - close, 0))
            averages = [
                (
                    (weight * prev_avg + alpha * change) / (weight + alpha)
                    if n_obs
                    else change
                )
                for prev_avg, change in zip(averages or gain_loss, gain_loss)
            ]
            n_obs, weight = n_obs + 1, 1.0
        is_defined = n_obs >= period and averages[1] > 0
        result.append((100 * averages[0] / sum(averages) if is_defined else None,))
    return result


def get_window_values(values, end, size):
    return [
        value for value in values[max(0, end - size + 1) : end + 1] if value is not None
    ]


@pytest.mark.parametrize("step", [1, 10])
def test_windows_count_rows_not_days(spark, step):
    df = with_indicators(make_series_df(spark, step, close=[100, 110, 99]))
    assert_close(
        collect_in_date_order(df, "daily_return", "ma7", "volatility_7d"),
        [(None, 100, None), (0.1, 105, None), (-0.1, 103, 0.02**0.5)],
    )


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([100, None, 110], [None, 0, 0.1]),
        ([None, 0, 5], [None, None, None]),
        ([1e-300, 1e300], [None, None]),
    ],
)
def test_returns_forward_fill_missing_closes_and_are_never_infinite(
    spark, closes, expected
):
    df = add_indicators(make_series_df(spark, close=closes), indicators.returns())
    assert_close(
        collect_in_date_order(df, "daily_return"), [(value,) for value in expected]
    )


def test_constant_series_has_neutral_trend_zero_volatility_and_null_rsi(spark):
    df = with_indicators(make_series_df(spark, close=[0.1] * 40, volume=[0.1] * 40))
    rows = collect_in_date_order(
        df, "trend_label", "volatility_7d", "rsi_14", "volume_zscore"
    )
    assert set(rows[2:]) == {("neutral", 0, None, None)}


@pytest.mark.parametrize(
    "close", [123456789012345.67, 9.87654321e21, 1.23456789e25, 1.1e300]
)
def test_constant_series_has_neutral_trend_at_any_magnitude(spark, close):
    df = with_indicators(make_series_df(spark, close=[close] * 40, volume=[1.0] * 40))
    assert {row.trend_label for row in df.collect()} == {"neutral"}


def test_smallest_increase_in_large_close_is_bullish(spark):
    df = with_indicators(
        make_series_df(spark, close=[1e15] * 39 + [1e15 + 0.125], volume=[1.0] * 40)
    )
    assert df.orderBy("date").tail(1)[0].trend_label == "bullish"


def test_trend_matches_exact_fractions(spark):
    closes = random_walk(400, seed=1)
    exact_closes = [None if close is None else Fraction(str(close)) for close in closes]
    expected = []
    for n in range(len(closes)):
        fast, slow = (
            statistics.mean(get_window_values(exact_closes, n, size))
            for size in (7, 30)
        )
        label = "neutral" if fast == slow else "bullish" if fast > slow else "bearish"
        expected.append((float(fast), float(slow), label))

    df = add_indicators(make_series_df(spark, close=closes), indicators.trend())
    assert_close(collect_in_date_order(df, "ma7", "ma30", "trend_label"), expected)


def test_trend_is_neutral_for_null_closes_and_handles_extreme_values(spark):
    closes = [None] * 3 + [1.0] * 8 + [1e200] + [None] * 7
    df = add_indicators(make_series_df(spark, close=closes), indicators.trend())
    labels = [label for (label,) in collect_in_date_order(df, "trend_label")]
    assert labels == ["neutral"] * 11 + ["bullish"] * 7 + ["neutral"]


def test_rsi_is_null_without_losses_and_zero_without_gains(spark):
    def compute_signals(closes):
        df = add_indicators(make_series_df(spark, close=closes), indicators.rsi())
        return collect_in_date_order(df, "rsi_14", "rsi_signal")

    rising = compute_signals(range(1, 21))
    falling = compute_signals(range(20, 0, -1))
    assert rising == [(None, "neutral")] * 20
    assert falling == [(None, "neutral")] * 14 + [(0, "oversold")] * 6


def test_rsi_is_initialized_from_first_price_change(spark):
    df = add_indicators(
        make_series_df(spark, close=[100, *range(99, 113)]), indicators.rsi()
    )
    assert collect_in_date_order(df, "rsi_14")[14][0] == pytest.approx(
        100 * (1 - (13 / 14) ** 13)
    )


@pytest.mark.parametrize(
    ("closes", "period"),
    [
        pytest.param(random_walk(500, seed=2, gaps=0.3), 14, id="many gaps"),
        pytest.param(random_walk(36_500, seed=3), 14, id="a century"),
        pytest.param(random_walk(5_000, seed=4), 2, id="fast decay"),
        pytest.param(
            random_walk(50, 5) + [None] * 20_000 + random_walk(50, 6), 14, id="long gap"
        ),
    ],
)
def test_rsi_matches_recursive_reference(spark, closes, period):
    df = add_indicators(make_series_df(spark, close=closes), indicators.rsi(period))
    assert_close(
        collect_in_date_order(df, f"rsi_{period}"), recursive_rsi(closes, period)
    )


def test_volume_zscore_requires_five_rows_and_nonzero_variance(spark):
    late_spike, early_spike = (
        collect_in_date_order(
            add_indicators(
                make_series_df(spark, volume=volumes), indicators.volume_zscore()
            ),
            "volume_zscore",
            "is_volume_anomaly",
        )
        for volumes in ([10] * 5 + [100], [10] * 4 + [100])
    )
    assert_close(late_spike, [(None, False)] * 5 + [(5 / 6**0.5, True)])
    assert_close(early_spike, [(None, False)] * 4 + [(4 / 5**0.5, False)])


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([50, None, 75], [100, None, 150]),
        ([None, 5], [None, None]),
        ([0, 5], [None, None]),
    ],
)
def test_rebased_price_uses_first_close_or_is_null(spark, closes, expected):
    df = add_indicators(make_series_df(spark, close=closes), indicators.rebased_price())
    assert collect_in_date_order(df, "rebased") == [(value,) for value in expected]


def test_rolling_correlation_matches_per_window_reference(spark):
    closes = random_walk(260, seed=7)
    rng = random.Random(8)
    scores = [rng.choice([None, *range(9)]) for _ in closes]
    pairs = [None if None in pair else pair for pair in zip(scores, closes)]
    expected = []
    for n in range(len(pairs)):
        window = get_window_values(pairs, n, 30)
        is_defined = len(window) >= 5 and all(
            len(set(series)) > 1 for series in zip(*window)
        )
        expected.append(
            (len(window), statistics.correlation(*zip(*window)) if is_defined else None)
        )

    correlation = indicators.rolling_correlation("score", "close")
    df = add_indicators(make_series_df(spark, close=closes, score=scores), correlation)
    assert_close(collect_in_date_order(df, "pairs", "r"), expected, slack=1e-9)


def test_indicators_have_no_lookahead_bias(spark):
    closes = random_walk(120, seed=9)
    volumes = random_walk(120, seed=10, gaps=0)
    full_df = with_indicators(make_series_df(spark, close=closes, volume=volumes))
    prefix_df = with_indicators(
        make_series_df(spark, close=closes[:80], volume=volumes[:80])
    )
    assert collect_sorted(full_df)[:80] == collect_sorted(prefix_df)


def test_rejects_indicators_with_conflicting_columns(spark):
    with pytest.raises(ValueError, match="one after the other"):
        add_indicators(
            make_series_df(spark, close=[1]), indicators.rsi(7), indicators.rsi(14)
        )
