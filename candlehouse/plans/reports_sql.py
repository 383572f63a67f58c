"""DuckDB SQL for the reports. Ratios are rounded exactly using integer arithmetic."""

from candlehouse.plans.star_sql import STORED_DAYS


def _rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero."""
    magnitude = f"(2 * abs({numerator}) * {10**scale} + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(sign({numerator}) * ({magnitude}))::DOUBLE / {10**scale}"


def _decimal_mean_sql(column: str, scale: int) -> str:
    scaled_sum = f"CAST(sum({column}) * {10**8} AS HUGEINT)"
    return _rounded_ratio_sql(scaled_sum, f"(count({column}) * {10**8})", scale)


MONTHLY_VOLATILITY = f"""
SELECT year, month, symbol, name,
       {_decimal_mean_sql("volatility_7d", 6)} AS avg_volatility_7d,
       {_decimal_mean_sql("daily_return", 6)} AS avg_daily_return,
       {_decimal_mean_sql("rsi_14", 4)} AS avg_rsi_14,
       {_decimal_mean_sql("close", 4)} AS avg_close,
       count(*) AS trading_days
FROM ({STORED_DAYS}) WHERE volatility_7d IS NOT NULL
GROUP BY year, month, symbol, name ORDER BY year, month, symbol
"""

SENTIMENT_VS_RETURN = f"""
SELECT fng_label, fng_min, fng_max, symbol,
       {_decimal_mean_sql("daily_return", 6)} AS avg_return,
       round(stddev_samp(daily_return), 6) AS stddev_return,
       {_decimal_mean_sql("volatility_7d", 6)} AS avg_volatility,
       count(*) AS observation_count
FROM ({STORED_DAYS}) WHERE sentiment_key IS NOT NULL AND daily_return IS NOT NULL
GROUP BY fng_label, fng_min, fng_max, symbol ORDER BY fng_min, symbol
"""

ASSET_PERFORMANCE = f"""
SELECT symbol, name,
       round(min(close), 4)::DOUBLE AS min_close, round(max(close), 4)::DOUBLE AS max_close,
       {_decimal_mean_sql("close", 4)} AS avg_close,
       {_decimal_mean_sql("daily_return", 6)} AS avg_daily_return,
       {_decimal_mean_sql("volatility_7d", 6)} AS avg_volatility,
       count(*) FILTER (is_volume_anomaly) AS anomaly_days, count(*) AS total_trading_days
FROM ({STORED_DAYS}) GROUP BY symbol, name ORDER BY symbol
"""

ASSET_RANKING = f"""
SELECT row_number() OVER (ORDER BY avg_daily_return DESC NULLS FIRST, symbol) AS place, *,
       {_rounded_ratio_sql("100 * anomaly_days", "total_trading_days", 2)} AS anomaly_pct
FROM ({ASSET_PERFORMANCE}) ORDER BY place
"""

PERIOD_AVERAGES = f"""
SELECT symbol, avg(close) AS avg_close, avg(daily_return) AS avg_return,
       avg(volatility_7d) AS avg_volatility
FROM ({STORED_DAYS}) WHERE date_key BETWEEN 20240601 AND 20241231 GROUP BY symbol ORDER BY symbol
"""

ANOMALY_DAYS = f"""
SELECT date_key, symbol, volume_zscore::DOUBLE AS volume_zscore
FROM ({STORED_DAYS}) WHERE is_volume_anomaly ORDER BY date_key, symbol
"""

ANOMALY_CALENDAR = f"""
SELECT year, month, symbol, count(*) AS anomaly_count
FROM ({STORED_DAYS}) WHERE is_volume_anomaly GROUP BY ALL ORDER BY year, month, symbol
"""

RSI_SIGNAL_SHARE = f"""
SELECT symbol, rsi_signal, days, {_rounded_ratio_sql("100 * days", "total", 2)} AS pct
FROM (
    SELECT symbol, rsi_signal, count(*) AS days, sum(count(*)) OVER (PARTITION BY symbol) AS total
    FROM ({STORED_DAYS}) GROUP BY symbol, rsi_signal
)
ORDER BY symbol, rsi_signal
"""

COMPARE_ASSETS = f"""
SELECT year, month, symbol, avg_volatility_7d, avg_daily_return, trading_days
FROM ({MONTHLY_VOLATILITY}) WHERE symbol IN ('AVQOR-USD', 'BEXUL-USD') ORDER BY year, month, symbol
"""

MONTHLY_DIRECT_VS_STORED = f"SELECT *, 'both' AS found_in FROM ({MONTHLY_VOLATILITY})"

SENTIMENT_RETURN_STATS = f"""
SELECT fng_label, symbol, avg_return, stddev_return AS return_std, observation_count AS n
FROM ({SENTIMENT_VS_RETURN}) ORDER BY fng_min, symbol
"""

HOURLY_TOTALS = """
SELECT 'all' AS scope, count(*) AS row_count, avg(close) AS avg_close FROM stored_hourly_facts
UNION ALL
SELECT '2025', count(*), avg(close) FROM stored_hourly_facts
WHERE date_key BETWEEN 20250101 AND 20251231
"""

ASSET_DAILY_PROFILE = """
SELECT date_key, avg(close) AS avg_hourly_close, sum(volume)::DECIMAL(34, 2) AS total_volume
FROM stored_hourly_facts JOIN asset_list USING (asset_key)
WHERE symbol = 'AVQOR-USD' AND date_key BETWEEN 20250101 AND 20250630
GROUP BY date_key ORDER BY date_key
"""
