"""DuckDB SQL for the exact statistical profiles."""

from itertools import combinations

from candlehouse.functions.labels import BAND_NAMES
from candlehouse.operators.profiling import CORRELATION_COLUMNS
from candlehouse.plans.cube_sql import IS_MAJOR, pivot_major_symbols_sql
from candlehouse.plans.indicators_sql import CURRENT_SCORES, DAILY_WITH_INDICATORS
from candlehouse.plans.star_sql import UNROUNDED_DAYS


def _round_half_even_sql(expr: str, scale: int) -> str:
    """Return SQL that rounds a double half to even, using its shortest decimal representation."""
    as_decimal = f"CAST(CAST(if(abs({expr}) < 1e13, {expr}, NULL) AS VARCHAR) AS DECIMAL(38, 20))"
    floored = f"floor({as_decimal} * {10**scale})"
    remainder = f"({as_decimal} * {10**scale} - {floored})"
    should_round_up = f"{remainder} > 0.5 OR ({remainder} = 0.5 AND {floored} % 2 != 0)"
    rounded = f"({floored} + if({should_round_up}, 1, 0))::DOUBLE / {10**scale}"
    return f"if(abs({expr}) BETWEEN 1e13 AND 1e308, {expr}, {rounded})"


def _percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half to even at two decimal places.

    Scaling before rounding detects ties reliably, because 0.5 is exact in binary.
    """
    return f"round_even(10000 * {numerator} / {denominator}, 0) / 100"


PROFILE_DATASET = f"""
SELECT symbol, count(*) AS daily_rows, sum(bars)::BIGINT AS hourly_rows,
       min(date) AS first_date, max(date) AS last_date,
       {_round_half_even_sql("avg(volatility_7d)", 4)} AS avg_volatility,
       (sum(count(*)) OVER ())::BIGINT AS total_daily_rows,
       (sum(sum(bars)) OVER ())::BIGINT AS total_hourly_rows
FROM ({DAILY_WITH_INDICATORS}) GROUP BY symbol
"""

MISSING_PROFILE = f"""
SELECT column_name, count(*) - count(value) AS missing, {_percent_sql("missing", "count(*)")} AS pct
FROM ({UNROUNDED_DAYS})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sentiment_key, open, high, low, close, fng_value, daily_return, ma7, ma30, volatility_7d,
    rsi_14, volume_zscore
))
GROUP BY column_name HAVING missing > 0
"""

DESCRIBE_BY_SYMBOL = f"""
SELECT symbol, column_name, count(value) AS n,
       {_round_half_even_sql("avg(value)", 4)} AS mean,
       {_round_half_even_sql("stddev_samp(value)", 4)} AS std,
       {_round_half_even_sql("min(value)", 4)} AS min_value,
       {_round_half_even_sql("quantile_cont(value, 0.25)", 4)} AS q1,
       {_round_half_even_sql("quantile_cont(value, 0.5)", 4)} AS median,
       {_round_half_even_sql("quantile_cont(value, 0.75)", 4)} AS q3,
       {_round_half_even_sql("max(value)", 4)} AS max_value
FROM ({DAILY_WITH_INDICATORS})
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (close, daily_return, volatility_7d, rsi_14, volume)
)
GROUP BY symbol, column_name
"""

INDICATOR_HISTOGRAMS = f"""
WITH series AS (
    SELECT symbol, column_name, list(value) AS sample, avg(value) AS mean,
           if(column_name = 'rsi_14', 40, 60) AS bins,
           min(value) - if(min(value) = max(value), 0.5, 0) AS range_low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS range_high
    FROM ({DAILY_WITH_INDICATORS}) UNPIVOT (value FOR column_name IN (daily_return, rsi_14))
    GROUP BY symbol, column_name
)
SELECT symbol, column_name, bin::INTEGER AS bin,
       len([x FOR x IN sample
            IF least(floor(bins * (x - range_low) / (range_high - range_low)) + 1, bins) = bin])
           AS n,
       range_low, range_high, mean
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin FROM series)
"""


def _box_stats_sql(name: str) -> str:
    return f"""
SELECT symbol, len(sample) AS n, q1, median, q3,
       list_min(inside) AS whisker_low, list_max(inside) AS whisker_high,
       len(sample) - len(inside) AS outliers
FROM (
    SELECT *, 1.5 * (q3 - q1) AS reach,
           [x FOR x IN sample IF x BETWEEN q1 - reach AND q3 + reach] AS inside
    FROM (
        SELECT symbol, list({name}) AS sample, quantile_cont({name}, 0.25) AS q1,
               quantile_cont({name}, 0.5) AS median, quantile_cont({name}, 0.75) AS q3
        FROM ({DAILY_WITH_INDICATORS}) WHERE {name} IS NOT NULL GROUP BY symbol
    )
)
"""


IQR_OUTLIERS = f"""
SELECT symbol, n, outliers, {_percent_sql("outliers", "n")} AS pct FROM ({_box_stats_sql("daily_return")})
"""

VOLATILITY_BOX_STATS = _box_stats_sql("volatility_7d")

MONTHLY_VOLATILITY_MATRIX = f"""
SELECT strftime(date, '%Y-%m') AS year_month,
       {pivot_major_symbols_sql(_round_half_even_sql("avg(volatility_7d) {only}", 4))}
FROM ({DAILY_WITH_INDICATORS}) WHERE {IS_MAJOR} GROUP BY year_month
"""

LABEL_FREQUENCY = f"""
SELECT provider_label, count(*) AS days FROM ({CURRENT_SCORES})
WHERE provider_label != '' GROUP BY ALL ORDER BY days DESC
"""

_BAND_MEANS = ", ".join(
    _round_half_even_sql(f"avg(daily_return) FILTER (fng_classification = '{band}')", 4)
    + f" AS {band}"
    for band in BAND_NAMES
)

RETURN_BY_BAND_MATRIX = f"""
SELECT symbol, {_BAND_MEANS} FROM ({UNROUNDED_DAYS})
WHERE fng_value IS NOT NULL AND daily_return IS NOT NULL GROUP BY symbol
"""

ANOMALY_RATE = f"""
SELECT symbol, count(*) FILTER (is_volume_anomaly) AS anomaly_days, count(*) AS total_days,
       {_percent_sql("anomaly_days", "total_days")} AS pct
FROM ({DAILY_WITH_INDICATORS}) GROUP BY symbol
"""

SENTIMENT_CORRELATION = f"""
SELECT symbol, count(fng_value + daily_return) AS pairs,
       {_round_half_even_sql("corr(fng_value, daily_return)", 4)} AS r
FROM ({UNROUNDED_DAYS}) GROUP BY symbol
"""

_CORRELATION_PAIRS = ", ".join(
    f"struct_pack(feature_a := '{a}', feature_b := '{b}', correlation := corr({a}, {b}))"
    for b, a in combinations(CORRELATION_COLUMNS, 2)
)

CORRELATION_MATRIX = f"""
SELECT symbol, feature_a, feature_b, n, {_round_half_even_sql("correlation", 2)} AS r
FROM (
    SELECT symbol, count(*) AS n, unnest([{_CORRELATION_PAIRS}], recursive := true) FROM ({UNROUNDED_DAYS})
    WHERE {" + ".join(CORRELATION_COLUMNS)} IS NOT NULL GROUP BY symbol
)
"""
