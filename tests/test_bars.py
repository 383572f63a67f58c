"""Test deduplicating bars to their latest version and aggregating them into daily bars."""

from math import fsum, inf, nan

from candlehouse.operators.bars import get_latest_bars, daily_bars
from candlehouse.schemas import OHLCV
from tests.helpers import utc_time, day, collect_sorted, staged_bars


def test_dedup_keeps_entire_first_row_of_latest_run(spark):
    bars = staged_bars(
        spark,
        {"run_ts": "r2", "close": 2.0},
        {"run_ts": "r2", "open": 3.0, "close": 3.0},
        {"run_ts": "r1", "open": 1.0, "close": 1.0},
    )
    assert collect_sorted(get_latest_bars(bars), "run_ts", "open", "close") == [
        ("r2", None, 2.0)
    ]


def test_empty_bar_does_not_overwrite_earlier_version(spark):
    bars = staged_bars(
        spark,
        {"run_ts": "r1", "close": 1.0},
        {"run_ts": "r2", "open": nan, "high": inf, "low": -inf, "adj_close": 5.0},
    )
    assert collect_sorted(get_latest_bars(bars), "run_ts", "close") == [("r1", 1.0)]


def test_keeps_zero_and_negative_values_and_nulls_non_finite_values(spark):
    bars = staged_bars(
        spark, {"open": 0.0, "high": inf, "low": -1.0, "close": nan, "volume": 1.5}
    )
    assert collect_sorted(get_latest_bars(bars), *OHLCV) == [
        (0.0, None, -1.0, None, 1.5)
    ]


def test_symbols_are_compared_without_normalization(spark):
    symbols = ["A", "A ", "a", "Ä"]
    bars = staged_bars(
        spark, *({"symbol": symbol, "volume": 1.0} for symbol in symbols)
    )
    assert collect_sorted(get_latest_bars(bars), "symbol") == [
        (symbol,) for symbol in symbols
    ]


def test_open_and_close_ignore_nulls_independently(spark):
    hourly = [(None, None, None, None, 5), (10, 13, 9, 12, 7), (12, 15, 11, None, None)]
    records = (
        {"datetime_utc": utc_time(0, n), **dict(zip(OHLCV, bar))}
        for n, bar in enumerate(hourly)
    )
    daily_df = daily_bars(get_latest_bars(staged_bars(spark, *records)))
    assert collect_sorted(daily_df, *OHLCV, "bars") == [(10, 15, 9, 12, 12, 3)]


def test_days_end_at_utc_midnight_and_missing_volume_sums_to_zero(spark):
    pre_epoch_offset = -30_000
    times = [utc_time(0, 23.999), utc_time(1), utc_time(pre_epoch_offset, 23.5)]
    bars = staged_bars(spark, *({"datetime_utc": time, "close": 1.0} for time in times))
    assert collect_sorted(daily_bars(get_latest_bars(bars)), "date", "volume") == [
        (day(pre_epoch_offset), 0),
        (day(0), 0),
        (day(1), 0),
    ]


def test_daily_volume_is_independent_of_partitioning(spark):
    volumes = [0.1, 1234.567, 1e-5, 3e9, 0.3] * 4
    records = (
        {"datetime_utc": utc_time(offset, hour), "volume": volume}
        for offset in range(60)
        for hour, volume in enumerate(volumes)
    )
    bars = get_latest_bars(staged_bars(spark, *records)).repartition(7, "datetime_utc")
    assert set(collect_sorted(daily_bars(bars), "volume")) == {(fsum(volumes),)}
