"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from candlehouse.plans.indicators_sql import (
    DAILY_BARS_WITH_COUNTS,
    CURRENT_SCORES,
    DAILY_WITH_INDICATORS,
)
from candlehouse.plans.ingestion_sql import VALIDATED_CHARTS, chart_bars_sql

STREAM_INGEST_PAYLOADS = f"""
SELECT symbol, datetime_utc, run_ts, open, high, low, close, adj_close, volume
FROM ({chart_bars_sql(VALIDATED_CHARTS)})
QUALIFY row_number() OVER (
    PARTITION BY symbol, datetime_utc ORDER BY run_ts DESC, chunk_idx, place
) = 1
"""

STREAM_DAILY_BARS = f"""
SELECT days.*, fng_value FROM ({DAILY_BARS_WITH_COUNTS}) AS days LEFT JOIN ({CURRENT_SCORES}) USING (date)
"""

STREAM_INDICATOR_ALERTS = f"""
SELECT symbol, date, volume_zscore, is_volume_anomaly, rsi_14, rsi_signal
FROM ({DAILY_WITH_INDICATORS}) WHERE is_volume_anomaly OR rsi_signal != 'neutral'
"""

STREAM_QUALITY_MONITOR = """
SELECT run_ts, symbol, count(*) AS row_count,
       sum(len([x FOR x IN [open, high, low, close, volume] IF x < 0]))::BIGINT AS negative_cells,
       sum(len([x FOR x IN [close, volume] IF x IS NULL OR isnan(x)]))::BIGINT AS missing_cells,
       count(*) - count(DISTINCT datetime_utc) AS surplus_rows
FROM staged_bars GROUP BY run_ts, symbol
"""
