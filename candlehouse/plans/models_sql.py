"""DuckDB SQL for the classifier's training set. Model outputs have no SQL equivalent."""

from candlehouse.plans.star_sql import UNROUNDED_DAYS

SENTIMENT_TRAINING_SET = f"""
SELECT symbol, date, daily_return, volatility_7d, rsi_14, volume_zscore, fng_value,
       lead(fng_classification) OVER (PARTITION BY symbol ORDER BY date) AS target
FROM ({UNROUNDED_DAYS})
QUALIFY target IS NOT NULL AND daily_return + volatility_7d + rsi_14 IS NOT NULL
"""
