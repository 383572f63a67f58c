"""DuckDB SQL for the cube mart, its queries and its pivots."""

from candlehouse.operators.cube import column_name
from candlehouse.plans.common import MAJOR_SYMBOLS
from candlehouse.plans.star_sql import STORED_DAYS

IS_MAJOR = f"symbol IN {MAJOR_SYMBOLS}"


def pivot_major_symbols_sql(agg_template: str) -> str:
    """Build a column per major symbol, replacing ``{only}`` with that symbol's FILTER clause."""
    return ", ".join(
        agg_template.format(only=f"FILTER (symbol = '{symbol}')")
        + f" AS {column_name(symbol)}"
        for symbol in MAJOR_SYMBOLS
    )


def _avg_columns_sql(*names: str) -> str:
    return ", ".join(f"avg({name}) AS avg_{name}" for name in names)


CUBE_MART = f"""
SELECT symbol, date, name, category, year::VARCHAR AS year, 'Q' || quarter(date) AS quarter, month,
       week(date)::INTEGER AS week, (isodow(date) - 1)::INTEGER AS day_of_week,
       dayname(date) AS day_name, isodow(date) > 5 AS is_weekend,
       fng_classification, fng_label, trend_label, rsi_signal,
       open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close,
       volume::DOUBLE AS volume, fng_value::DOUBLE AS fng_value,
       daily_return::DOUBLE AS daily_return, ma7::DOUBLE AS ma7, ma30::DOUBLE AS ma30,
       volatility_7d::DOUBLE AS volatility_7d, rsi_14::DOUBLE AS rsi_14,
       volume_zscore::DOUBLE AS volume_zscore, is_volume_anomaly
FROM ({STORED_DAYS})
"""

_WITH_MART = f"WITH mart AS MATERIALIZED ({CUBE_MART})"

CUBE_QUERY = f"""
SELECT category, year, month, is_weekend, count(*) AS days,
       {_avg_columns_sql("close", "daily_return", "volatility_7d", "rsi_14", "fng_value")},
       sum(volume) AS total_volume, max(daily_return) AS max_daily_return,
       min(daily_return) AS min_daily_return, max(volatility_7d) AS max_volatility_7d
FROM ({CUBE_MART}) GROUP BY ALL
"""

CUBE_ROLLUP = f"""
SELECT (5 - bit_count(grouping(symbol, year, quarter, month, fng_label)))::INTEGER AS depth,
       symbol, year, quarter, month, fng_label, count(*) AS days, sum(volume) AS total_volume,
       {_avg_columns_sql("daily_return", "volatility_7d")}
FROM ({CUBE_MART}) GROUP BY ROLLUP (symbol, year, quarter, month, fng_label) HAVING count(*) > 0
"""

CUBE_DASHBOARD = f"""
{_WITH_MART},
members AS (
    SELECT 'volatility_by_period' AS widget, * EXCLUDE (fng_label, trend_label, rsi_signal)
    FROM mart
    UNION ALL BY NAME
    SELECT 'sentiment_by_trend' AS widget, * EXCLUDE (year, quarter, rsi_signal) FROM mart
    UNION ALL BY NAME
    SELECT 'trend_return_by_period' AS widget, * EXCLUDE (fng_label, rsi_signal) FROM mart
    UNION ALL BY NAME
    SELECT 'volume_by_sentiment_quarter' AS widget, * EXCLUDE (year, trend_label, rsi_signal)
    FROM mart
    UNION ALL BY NAME
    SELECT 'rsi_by_trend_quarter' AS widget, * EXCLUDE (year, fng_label) FROM mart
)
SELECT widget, symbol, year, quarter, fng_label, trend_label, rsi_signal, count(*) AS days,
       sum(volume) AS total_volume, {_avg_columns_sql("daily_return", "volatility_7d", "rsi_14", "fng_value")}
FROM members GROUP BY ALL
"""

VOLATILITY_BY_QUARTER = f"""
SELECT symbol, quarter, {_avg_columns_sql("volatility_7d", "daily_return")} FROM ({CUBE_MART}) GROUP BY ALL
"""

RETURN_BY_SENTIMENT = f"""
SELECT fng_label, symbol, {_avg_columns_sql("daily_return", "fng_value", "volatility_7d")}
FROM ({CUBE_MART}) GROUP BY ALL
"""

TREND_BY_PERIOD = f"""
SELECT symbol, trend_label, year, quarter, count(*) AS days FROM ({CUBE_MART}) GROUP BY ALL
"""

TREND_BY_QUARTER = f"""
SELECT symbol, trend_label, quarter, count(*) AS days FROM ({CUBE_MART}) GROUP BY ALL
"""

TREND_FOR_ASSET = (
    f"SELECT * EXCLUDE (symbol) FROM ({TREND_BY_PERIOD}) WHERE symbol = 'AVQOR-USD'"
)

VOLUME_BY_SENTIMENT = f"""
SELECT symbol, fng_label, sum(volume) AS total_volume, {_avg_columns_sql("daily_return")}, count(*) AS days
FROM ({CUBE_MART}) GROUP BY ALL
"""

RSI_BY_TREND = f"""
SELECT symbol, rsi_signal, trend_label, count(*) AS days, {_avg_columns_sql("rsi_14", "daily_return")}
FROM ({CUBE_MART}) GROUP BY ALL
"""

PIVOT_BY_SYMBOL = f"""
{_WITH_MART}
SELECT 'avg_volatility_7d' AS measure, quarter AS member,
       {pivot_major_symbols_sql("avg(volatility_7d) {only}")}
FROM mart WHERE {IS_MAJOR} GROUP BY quarter
UNION ALL
SELECT 'avg_daily_return', fng_label, {pivot_major_symbols_sql("avg(daily_return) {only}")}
FROM mart WHERE {IS_MAJOR} AND fng_label IS NOT NULL GROUP BY fng_label
UNION ALL
SELECT 'total_volume', fng_label, {pivot_major_symbols_sql("sum(volume) {only}")}
FROM mart WHERE {IS_MAJOR} AND fng_label IS NOT NULL GROUP BY fng_label
"""

PIVOT_TREND_COUNTS = f"""
{_WITH_MART}
SELECT breakdown, symbol, member,
       count(*) FILTER (trend_label = 'bearish') AS bearish,
       count(*) FILTER (trend_label = 'bullish') AS bullish,
       count(*) FILTER (trend_label = 'neutral') AS neutral
FROM (
    SELECT 'quarter' AS breakdown, symbol, quarter AS member, trend_label FROM mart
    UNION ALL SELECT 'rsi_signal', symbol, rsi_signal, trend_label FROM mart
    UNION ALL SELECT 'all', symbol, 'all', trend_label FROM mart
)
GROUP BY ALL
"""
