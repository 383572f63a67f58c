"""DuckDB SQL for the dimension tables, fact tables and constraint checks."""

from pyspark.sql.types import DecimalType, StructType

from candlehouse import schemas
from candlehouse.plans.indicators_sql import (
    CURRENT_BARS,
    CURRENT_SCORES,
    DAILY_BARS,
    DAILY_WITH_INDICATORS,
)

DATE_KEY = "CAST(strftime(date, '%Y%m%d') AS INTEGER)"

BANDS = """
SELECT * FROM (VALUES
    (1, 'extreme_fear', 'Extreme Fear', 0, 24),
    (2, 'fear', 'Fear', 25, 49),
    (3, 'neutral', 'Neutral', 50, 54),
    (4, 'greed', 'Greed', 55, 74),
    (5, 'extreme_greed', 'Extreme Greed', 75, 100)
) AS bands (sentiment_key, fng_classification, fng_label, fng_min, fng_max)
"""


def _decimal_cast_sql(name: str, decimal_type: DecimalType) -> str:
    """Return SQL that casts a double column to a decimal, or to null on overflow.

    Casting via VARCHAR rounds from the shortest decimal representation, but needs an explicit
    range check.
    """
    in_range_value = f"if(abs({name}) < 1e{decimal_type.precision - decimal_type.scale}, {name}, NULL)"
    return (
        f"TRY_CAST(CAST({in_range_value} AS VARCHAR) AS {decimal_type.simpleString()})"
    )


def _build_decimal_casts(schema: StructType) -> dict[str, str]:
    decimal_fields = (
        field for field in schema if isinstance(field.dataType, DecimalType)
    )
    return {
        field.name: _decimal_cast_sql(field.name, field.dataType)
        for field in decimal_fields
    }


_HOURLY_CASTS = _build_decimal_casts(schemas.FACT_HOURLY)
_DAILY_CASTS = _build_decimal_casts(schemas.FACT_DAILY) | {
    "fng_value": "TRY_CAST(fng_value AS SMALLINT)"
}


def _apply_casts_sql(query: str, casts: dict[str, str]) -> str:
    replacements = ", ".join(f"{cast} AS {name}" for name, cast in casts.items())
    return f"SELECT * REPLACE ({replacements}) FROM ({query})"


def cast_to_daily_fact_sql(daily_query: str) -> str:
    """Return SQL that casts a query's unrounded daily rows to the daily fact column types."""
    return _apply_casts_sql(daily_query, _DAILY_CASTS)


def _any_cast_failed_sql(casts: dict[str, str]) -> str:
    return " OR ".join(
        f"({name} IS NOT NULL AND {cast} IS NULL)" for name, cast in casts.items()
    )


_BANDED_SCORES = f"""
SELECT * FROM ({CURRENT_SCORES}) LEFT JOIN ({BANDS})
ON fng_value IS NOT NULL AND least(greatest(fng_value, 0), 100) BETWEEN fng_min AND fng_max
"""

SENTIMENT_BANDS = f"SELECT * EXCLUDE (fng_min, fng_max) FROM ({_BANDED_SCORES})"

DIM_TIME = f"""
SELECT {DATE_KEY} AS date_key, date,
       year(date)::SMALLINT AS year, quarter(date)::SMALLINT AS quarter,
       month(date)::SMALLINT AS month, week(date)::SMALLINT AS week,
       (isodow(date) - 1)::SMALLINT AS day_of_week, dayname(date) AS day_name,
       isodow(date) > 5 AS is_weekend
FROM (SELECT date FROM ({CURRENT_BARS}) UNION SELECT date FROM staged_sentiment)
"""

DIM_ASSET = f"""
SELECT asset_key, symbol, coalesce(name, symbol) AS name,
       coalesce(category, 'Cryptocurrency') AS category
FROM asset_list QUALIFY asset_key = min(asset_key) OVER (PARTITION BY symbol)
UNION ALL
SELECT (SELECT coalesce(max(asset_key), 0) FROM asset_list) + row_number() OVER (ORDER BY symbol),
       symbol, symbol, 'Cryptocurrency'
FROM (SELECT symbol FROM ({CURRENT_BARS}) EXCEPT SELECT symbol FROM asset_list)
"""

_UNROUNDED_HOURLY = f"""
SELECT asset_key, datetime_utc, {DATE_KEY} AS date_key,
       hour(make_timestamp(epoch_us(datetime_utc)))::SMALLINT AS hour,
       open, high, low, close, adj_close, volume
FROM ({CURRENT_BARS}) JOIN ({DIM_ASSET}) USING (symbol)
"""

FACT_HOURLY = _apply_casts_sql(_UNROUNDED_HOURLY, _HOURLY_CASTS)

SEQUENCE_KEYS = f"""
SELECT 'hourly' AS grain, symbol, datetime_utc AS period_start,
       row_number() OVER (ORDER BY asset_key, datetime_utc) AS row_no
FROM ({CURRENT_BARS}) JOIN ({DIM_ASSET}) USING (symbol)
UNION ALL
SELECT 'daily', symbol, to_timestamp(epoch(date)), row_number() OVER (ORDER BY symbol, date)
FROM ({DAILY_BARS})
"""

TREND_KEY = """
3 * (list_position(['bearish', 'bullish', 'neutral'], trend_label) - 1)
    + list_position(['neutral', 'overbought', 'oversold'], rsi_signal)
"""

# Daily facts denormalized with their dimension attributes, before and after rounding.
UNROUNDED_DAYS = f"""
SELECT *, {DATE_KEY} AS date_key, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       {TREND_KEY} AS trend_key
FROM ({DAILY_WITH_INDICATORS})
JOIN ({DIM_ASSET}) USING (symbol)
LEFT JOIN ({_BANDED_SCORES}) USING (date)
"""
STORED_DAYS = cast_to_daily_fact_sql(UNROUNDED_DAYS)

_DAILY_COLUMNS = """
symbol, date_key, asset_key, sentiment_key, trend_key, open, high, low, close, volume, fng_value,
daily_return, ma7, ma30, volatility_7d, rsi_14, volume_zscore, is_volume_anomaly
"""

BUILD_STAR = f"SELECT {_DAILY_COLUMNS} FROM ({UNROUNDED_DAYS})"

LOAD_STAR = f"SELECT {_DAILY_COLUMNS} FROM ({STORED_DAYS})"

# The star schema's keys are unique and complete by construction, so only the constraints that can
# be violated are evaluated here.
CHECK_CONSTRAINTS = f"""
WITH found (table_name, rule, violations) AS (
    SELECT 'dim_asset', 'length', count(*) FROM ({DIM_ASSET})
    WHERE length(symbol) > 20 OR length(name) > 100 OR length(category) > 50
    UNION ALL
    SELECT 'fact_hourly', 'overflow', count(*) FROM ({_UNROUNDED_HOURLY})
    WHERE {_any_cast_failed_sql(_HOURLY_CASTS)}
    UNION ALL
    SELECT 'fact_daily', 'overflow', count(*) FROM ({BUILD_STAR}) WHERE {_any_cast_failed_sql(_DAILY_CASTS)}
    UNION ALL
    SELECT 'stored_hourly_facts', 'unique', count(*) - count(DISTINCT (asset_key, datetime_utc))
    FROM stored_hourly_facts
    UNION ALL
    SELECT 'stored_hourly_facts', 'foreign_key', count(*) FROM stored_hourly_facts
    WHERE date_key NOT IN (SELECT date_key FROM ({DIM_TIME}))
       OR asset_key NOT IN (SELECT asset_key FROM ({DIM_ASSET}))
),
checked AS (
    SELECT table_name, unnest(['unique', 'not_null', 'foreign_key', 'length', 'overflow']) AS rule
    FROM unnest(['dim_time', 'dim_asset', 'dim_sentiment', 'dim_trend', 'fact_hourly',
                 'fact_daily', 'stored_hourly_facts']) AS names (table_name)
)
SELECT table_name, rule, coalesce(violations, 0) AS violations
FROM checked LEFT JOIN found USING (table_name, rule)
"""
