"""DuckDB SQL for latest bars, daily bars and indicators. RSI uses the recursive definition."""

from candlehouse.schemas import BAR_VALUES

BAR_DATE = "CAST(make_timestamp(epoch_us(datetime_utc)) AS DATE)"

_FINITE_VALUES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in BAR_VALUES
)

FINITE_BARS = (
    f"SELECT line_id, run_ts, datetime_utc, symbol, {_FINITE_VALUES} FROM staged_bars"
)

USABLE_BARS = f"""
SELECT *, {BAR_DATE} AS date FROM ({FINITE_BARS})
WHERE coalesce(open, high, low, close, volume) IS NOT NULL
"""

CURRENT_BARS = f"""
SELECT symbol, datetime_utc, run_ts, open, high, low, close, adj_close, volume, date
FROM ({USABLE_BARS})
QUALIFY row_number() OVER (PARTITION BY symbol, datetime_utc ORDER BY run_ts DESC, line_id) = 1
"""

CURRENT_SCORES = """
SELECT date, fng_value, fng_classification AS provider_label FROM staged_sentiment
QUALIFY row_number() OVER (PARTITION BY date ORDER BY run_ts DESC, line_id) = 1
"""


def daily_bars_sql(bars_query: str) -> str:
    """Build SQL that aggregates the latest bars returned by ``bars_query`` into daily bars."""
    return f"""
SELECT symbol, date,
       first(open ORDER BY datetime_utc) FILTER (open IS NOT NULL) AS open,
       max(high) AS high,
       min(low) AS low,
       last(close ORDER BY datetime_utc) FILTER (close IS NOT NULL) AS close,
       coalesce(sum(volume), 0) AS volume,
       count(*) AS bars
FROM ({bars_query}) GROUP BY symbol, date
"""


def indicators_sql(daily_bars_query: str) -> str:
    """Build SQL that adds all indicators to the rows returned by ``daily_bars_query``."""
    return f"""
WITH RECURSIVE
days AS MATERIALIZED (
    SELECT *,
           row_number() OVER series AS step,
           close - lag(close) OVER series AS change,
           last_value(close IGNORE NULLS) OVER series AS carried,
           CAST(CAST(close AS VARCHAR) AS DECIMAL(30, 8)) AS exact_close
    FROM ({daily_bars_query}) WINDOW series AS (PARTITION BY symbol ORDER BY date)
),
smoothed (symbol, step, gain, loss, seen, weight) AS (
    SELECT symbol, step, NULL::DOUBLE, NULL::DOUBLE, 0, 13 / 14 FROM days WHERE step = 1
    UNION ALL
    SELECT days.symbol, days.step,
           CASE WHEN change IS NULL THEN gain WHEN seen = 0 THEN greatest(change, 0)
                ELSE (weight * gain + greatest(change, 0) / 14) / (weight + 1 / 14) END,
           CASE WHEN change IS NULL THEN loss WHEN seen = 0 THEN greatest(-change, 0)
                ELSE (weight * loss + greatest(-change, 0) / 14) / (weight + 1 / 14) END,
           seen + if(change IS NULL, 0, 1),
           if(change IS NULL, weight, 1) * 13 / 14
    FROM smoothed JOIN days ON days.symbol = smoothed.symbol AND days.step = smoothed.step + 1
),
returns AS (
    SELECT *,
           carried / nullif(lag(carried) OVER (PARTITION BY symbol ORDER BY date), 0) - 1
               AS daily_return,
           if(seen >= 14 AND loss > 0, 100 - 100 / (1 + gain / loss), NULL) AS rsi_14
    FROM days JOIN smoothed USING (symbol, step)
),
framed AS (
    SELECT *,
           stddev_samp(daily_return) OVER short AS volatility_7d,
           list_sum(list(close) OVER short) / count(close) OVER short AS ma7,
           list_sum(list(close) OVER long) / count(close) OVER long AS ma30,
           sign(sum(exact_close) OVER short * count(close) OVER long
                - sum(exact_close) OVER long * count(close) OVER short) AS lead,
           if(step >= 5 AND min(volume) OVER long < max(volume) OVER long,
              (volume - avg(volume) OVER long) / stddev_samp(volume) OVER long, NULL)
               AS volume_zscore
    FROM returns
    WINDOW short AS (PARTITION BY symbol ORDER BY date ROWS 6 PRECEDING),
           long AS (PARTITION BY symbol ORDER BY date ROWS 29 PRECEDING)
)
SELECT symbol, date, open, high, low, close, volume, bars,
       daily_return, volatility_7d, ma7, ma30, rsi_14, volume_zscore,
       coalesce(abs(volume_zscore) > 2, false) AS is_volume_anomaly,
       CASE lead WHEN 1 THEN 'bullish' WHEN -1 THEN 'bearish' ELSE 'neutral' END AS trend_label,
       CASE WHEN rsi_14 < 30 THEN 'oversold' WHEN rsi_14 > 70 THEN 'overbought' ELSE 'neutral' END
           AS rsi_signal
FROM framed
"""


DAILY_BARS_WITH_COUNTS = daily_bars_sql(CURRENT_BARS)
DAILY_WITH_INDICATORS = indicators_sql(DAILY_BARS_WITH_COUNTS)

DAILY_BARS = f"SELECT * EXCLUDE (bars) FROM ({DAILY_BARS_WITH_COUNTS})"

RETURNS_AND_VOLATILITY = (
    f"SELECT symbol, date, daily_return, volatility_7d FROM ({DAILY_WITH_INDICATORS})"
)

MOVING_AVERAGE_TREND = (
    f"SELECT symbol, date, ma7, ma30, trend_label FROM ({DAILY_WITH_INDICATORS})"
)

RSI_SIGNALS = f"SELECT symbol, date, rsi_14, rsi_signal FROM ({DAILY_WITH_INDICATORS})"

VOLUME_ZSCORES = f"""
SELECT symbol, date, volume, volume_zscore, is_volume_anomaly FROM ({DAILY_WITH_INDICATORS})
"""

REBASED_PRICE = f"""
SELECT symbol, date, close,
       close / nullif(first_value(close) OVER (PARTITION BY symbol ORDER BY date), 0) * 100
           AS rebased
FROM ({DAILY_BARS})
"""

ROLLING_SENTIMENT_CORRELATION = f"""
SELECT symbol, date, pairs, if(pairs >= 5 AND isfinite(correlation), correlation, NULL) AS r
FROM (
    SELECT symbol, date,
           count(fng_value + daily_return) OVER recent AS pairs,
           corr(fng_value, daily_return) OVER recent AS correlation
    FROM ({DAILY_WITH_INDICATORS}) LEFT JOIN ({CURRENT_SCORES}) USING (date)
    WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 29 PRECEDING)
)
"""
