"""Technical indicators over daily bars.

An indicator is a short list of steps, each mapping column names to SQL. ``add_indicators`` applies
several together. All are window expressions over the same partitioning, so any combination costs
one shuffle, needs no Python workers, and is pruned where a query doesn't use it.
"""

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.windows import (
    PRECEDING_ROWS_WINDOW,
    ORDERED_WINDOW,
    CUMULATIVE_WINDOW,
    trailing_window,
)

# Steps may reference columns from earlier steps. Underscore-prefixed columns are temporary.
Indicator = Sequence[Mapping[str, str]]

# RSI weights are rescaled each time they have grown by e**500, well before a double overflows.
_ERA_GROWTH = 500


def add_indicators(daily_df: DataFrame, *indicators: Indicator) -> DataFrame:
    """Add indicators to rows that are unique per ``symbol`` and ``date``.

    Steps at the same index across indicators share one pass over the sorted rows. Temporary
    columns are dropped at the end.
    """
    temp_cols = set()
    for steps in zip_longest(*indicators, fillvalue={}):
        columns = {name: F.expr(sql) for step in steps for name, sql in step.items()}
        if len(columns) < sum(map(len, steps)):
            raise ValueError(
                "indicators that share column names must be added one after the other"
            )
        temp_cols.update(name for name in columns if name.startswith("_"))
        daily_df = daily_df.withColumns(columns)
    return daily_df.drop(*temp_cols)


def with_indicators(daily_df: DataFrame) -> DataFrame:
    """Add all indicators of the daily fact table, using their default periods."""
    return add_indicators(daily_df, returns(), trend(), volume_zscore(), rsi())


def returns(window_size: int = 7) -> Indicator:
    """Define ``daily_return`` and its rolling sample stddev, ``volatility_<window_size>d``.

    Volatility is not annualized. Missing closes are forward-filled. A previous close of zero gives
    null, never infinity.
    """
    ratio = f"try_divide(last(close, true) {CUMULATIVE_WINDOW}, last(close, true) {PRECEDING_ROWS_WINDOW})"
    return [
        {"daily_return": f"IF(abs({ratio}) < double('inf'), {ratio} - 1, NULL)"},
        {
            f"volatility_{window_size}d": f"stddev(daily_return) {trailing_window(window_size)}"
        },
    ]


def trend(fast: int = 7, slow: int = 30) -> Indicator:
    """Define the moving averages ``ma<fast>`` and ``ma<slow>``, and the resulting ``trend_label``.

    Floating-point means of a flat series differ by rounding error, which would give false trends.
    The label therefore compares cross-multiplied sums of the closes in integer units of 1e-8. These
    sums are exact, so they can be computed as differences of one running total, which is far
    cheaper than summing each window. Closes of 1e22 or more overflow the decimal type and fall back
    to comparing doubles; a flat window is still neutral.
    """
    if not 1 <= fast < slow < 10_000:
        raise ValueError(f"need 1 <= fast < slow < 10000, not {fast} and {slow}")

    def rolling_sum(cumulative_col: str, window_size: int) -> str:
        return f"({cumulative_col} - lag({cumulative_col}, {window_size}, 0) {ORDERED_WINDOW})"

    scaled_close = (
        "CAST(try_cast(close AS DECIMAL(30, 8)) * 100000000 AS DECIMAL(30, 0))"
    )
    return [
        {
            f"ma{fast}": f"avg(close) {trailing_window(fast)}",
            f"ma{slow}": f"avg(close) {trailing_window(slow)}",
            "_total": f"sum(coalesce({scaled_close}, 0)) {CUMULATIVE_WINDOW}",
            "_closes": f"count(close) {CUMULATIVE_WINDOW}",
            "_huge": f"count_if(abs(close) >= 1e22) {CUMULATIVE_WINDOW}",
            "_flat": f"min(close) {trailing_window(slow)} = max(close) {trailing_window(slow)}",
        },
        {
            "_fast": f"{rolling_sum('_total', fast)} * CAST({rolling_sum('_closes', slow)} AS DECIMAL(4, 0))",
            "_slow": f"{rolling_sum('_total', slow)} * CAST({rolling_sum('_closes', fast)} AS DECIMAL(4, 0))",
            "_exact": f"{rolling_sum('_huge', slow)} = 0",
        },
        {"trend_label": f"""
                CASE WHEN _flat THEN 'neutral'
                     WHEN IF(_exact, _fast > _slow, ma{fast} > ma{slow}) THEN 'bullish'
                     WHEN IF(_exact, _fast < _slow, ma{fast} < ma{slow}) THEN 'bearish'
                     ELSE 'neutral' END"""},
    ]


def volume_zscore(
    window_size: int = 30, min_rows: int = 5, threshold: float = 2
) -> Indicator:
    """Define the rolling ``volume_zscore``, and ``is_volume_anomaly`` for ``abs(z) > threshold``.

    The z-score is null if the window has fewer than ``min_rows`` volumes or they are all equal.
    """
    window = trailing_window(window_size)
    zscore = f"try_divide(volume - avg(volume) {window}, stddev(volume) {window})"
    return [
        {"volume_zscore": f"IF(count(volume) {window} >= {min_rows}, {zscore}, NULL)"},
        {"is_volume_anomaly": f"coalesce(abs(volume_zscore) > {threshold}, false)"},
    ]


def rsi(period: int = 14, oversold: float = 30, overbought: float = 70) -> Indicator:
    """Define the relative strength index ``rsi_<period>`` and its ``rsi_signal``.

    Gains and losses are exponentially smoothed over the full history, starting from the first
    change. With ``a = 1 / period``, a change ``x`` that comes ``gap`` rows after the previous one
    updates an average to ``(w * average + a * x) / (w + a)``, where ``w = (1 - a) ** gap``. The RSI
    is null until ``period`` changes have been observed, and while the average loss is zero.

    The recurrence is computed without a loop. Instead of decaying all earlier changes at every
    step, each change is scaled by the inverse of the cumulative decay. The averages become running
    sums with a common factor that cancels in their ratio. To prevent overflow, the sums restart in
    each ``_era`` partition (about 18 years of daily rows) and carry over the previous partition's
    total. Older changes have a weight below 1e-217.
    """
    if period < 2:
        raise ValueError(f"the period must be at least 2, not {period}")
    rsi_col = f"rsi_{period}"
    alpha = f"(1 / {period})"
    decay = f"(1 - 1 / {period})"
    divisor = f"(power({decay}, _gap) + {alpha})"
    log_growth = f"IF(_change IS NULL, NULL, ln({divisor}) - _gap * ln({decay}))"
    weight = f"coalesce({alpha} / {divisor}, 1) * exp(_growth % {_ERA_GROWTH})"
    era_window = (
        "OVER (PARTITION BY symbol, _era ORDER BY date ROWS UNBOUNDED PRECEDING)"
    )
    prev_era_window = "OVER (PARTITION BY symbol ORDER BY _era RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"

    def add_carryover(sum_col: str) -> str:
        return f"{sum_col} + coalesce(max({sum_col}) {prev_era_window}, 0) * exp(-{_ERA_GROWTH})"

    return [
        {
            "_change": f"close - lag(close) {ORDERED_WINDOW}",
            "_row": f"count(1) {CUMULATIVE_WINDOW}",
        },
        {
            "_seen": f"count(_change) {CUMULATIVE_WINDOW}",
            "_gap": f"_row - max(IF(_change IS NULL, NULL, _row)) {PRECEDING_ROWS_WINDOW}",
        },
        {"_growth": f"coalesce(sum({log_growth}) {CUMULATIVE_WINDOW}, 0)"},
        {
            "_era": f"bigint((_growth - _growth % {_ERA_GROWTH}) / {_ERA_GROWTH})",
            "_weighted": f"_change * {weight}",
        },
        {
            "_gains": f"sum(greatest(_weighted, 0)) {era_window}",
            "_losses": f"sum(greatest(-_weighted, 0)) {era_window}",
        },
        {"_gains": add_carryover("_gains"), "_losses": add_carryover("_losses")},
        {
            rsi_col: f"IF(_seen >= {period} AND _losses > 0, 100 - 100 / (1 + _gains / _losses), NULL)"
        },
        {"rsi_signal": f"""
                CASE WHEN {rsi_col} < {oversold} THEN 'oversold'
                     WHEN {rsi_col} > {overbought} THEN 'overbought'
                     ELSE 'neutral' END"""},
    ]


def rebased_price() -> Indicator:
    """Define ``rebased``: the close indexed to 100 on the symbol's first day.

    If the first close is null or zero, the result is null; there is no fallback to a later close.
    """
    return [{"rebased": f"try_divide(close, first(close) {CUMULATIVE_WINDOW}) * 100"}]


def rolling_correlation(
    x: str, y: str, window_size: int = 30, min_pairs: int = 5
) -> Indicator:
    """Define ``r``, the rolling Pearson correlation of two columns, and its sample size ``pairs``.

    Only rows where both values are non-null count as pairs. ``r`` is null while a column is
    constant, where the built-in ``corr`` would fail on a division by zero.
    """
    window = trailing_window(window_size)
    stddev_product = f"stddev_pop(_x) {window} * stddev_pop(_y) {window}"
    correlation = f"try_divide(covar_pop(_x, _y) {window}, {stddev_product})"
    return [
        {
            "_x": f"IF({y} IS NULL, NULL, double({x}))",
            "_y": f"IF({x} IS NULL, NULL, double({y}))",
        },
        {"pairs": f"count(_x) {window}", "_correlation": correlation},
        {"r": f"IF(pairs >= {min_pairs}, _correlation, NULL)"},
    ]
