"""DuckDB SQL for the expected final state of the daily job, backfills, audits and migrations."""

from candlehouse.plans.indicators_sql import (
    CURRENT_BARS,
    DAILY_WITH_INDICATORS,
    USABLE_BARS,
    daily_bars_sql,
    indicators_sql,
)
from candlehouse.plans.ingestion_sql import (
    EXTRACT_PRICES,
    EXTRACT_SENTIMENT,
    FETCHED_PRICES,
    QUALITY_GATE,
    RANGE_INGEST,
)
from candlehouse.plans.star_sql import (
    BANDS,
    DATE_KEY,
    DIM_ASSET,
    FACT_HOURLY,
    LOAD_STAR,
    TREND_KEY,
    cast_to_daily_fact_sql,
)
from candlehouse.schemas import FACT_DAILY_WITHOUT_MODELS, OHLCV

_DAILY_VALUES = ", ".join(FACT_DAILY_WITHOUT_MODELS.names[3:])


def _validated_runs_sql(prices_query: str) -> str:
    return f"""
WITH prices AS MATERIALIZED ({prices_query}),
scores AS MATERIALIZED ({EXTRACT_SENTIMENT}),
good_runs AS (
    SELECT run_ts FROM extract_runs
    INTERSECT
    SELECT run_ts FROM prices GROUP BY ALL HAVING min(least(open, high, low, close, volume)) >= 0
    INTERSECT
    SELECT run_ts FROM scores GROUP BY ALL HAVING bool_and(fng_value BETWEEN 0 AND 100)
),
loaded AS MATERIALIZED (SELECT * FROM prices SEMI JOIN good_runs USING (run_ts))
"""


_VALIDATED_RUNS = _validated_runs_sql(EXTRACT_PRICES)
_STATUS = "if(run_ts IN (SELECT run_ts FROM good_runs), 'SUCCESS', 'FAILED') AS status"
_RUN_METRICS = """
       (SELECT count(*) FROM prices WHERE run_ts = run.run_ts) AS rows_extracted_ohlcv,
       (SELECT count(*) FROM scores WHERE run_ts = run.run_ts) AS rows_extracted_fng,
       (SELECT count(DISTINCT (symbol, date)) FROM loaded WHERE run_ts = run.run_ts)
           AS rows_transformed,
       (SELECT count(DISTINCT (symbol, datetime_utc)) FROM loaded WHERE run_ts <= run.run_ts)
           AS hourly_total,
       (SELECT count(DISTINCT (symbol, date)) FROM loaded WHERE run_ts <= run.run_ts) AS daily_total
FROM extract_runs AS run
WHERE run_ts IN (SELECT run_ts FROM chart_payloads UNION SELECT run_ts FROM sentiment_payloads)
"""

DAILY_WAREHOUSE_RUN = (
    f"{_VALIDATED_RUNS} SELECT run_ts, run_id, {_STATUS}, {_RUN_METRICS}"
)

_NEGATIVE_VALUES = " ".join(
    f"WHEN run_ts IN (SELECT run_ts FROM prices WHERE {name} < 0) THEN '{name}_non_negative'"
    for name in OHLCV
)

FETCH_AND_LOAD = f"""
{_validated_runs_sql(FETCHED_PRICES)},
fetches AS MATERIALIZED ({RANGE_INGEST})
SELECT run_ts, run_id, {_STATUS},
       CASE WHEN run_ts NOT IN (SELECT run_ts FROM prices) THEN 'bars_present'
            {_NEGATIVE_VALUES}
            WHEN run_ts NOT IN (SELECT run_ts FROM scores) THEN 'scores_present'
            WHEN run_ts NOT IN (SELECT run_ts FROM good_runs) THEN 'score_in_range'
       END AS failed_check,
       (SELECT coalesce(sum(chunks), 0) FROM fetches WHERE run_ts = run.run_ts)::BIGINT AS requests,
       (SELECT count(*) FROM fetches WHERE run_ts = run.run_ts AND fetches.status != 'ok')
           AS failed_symbols,
{_RUN_METRICS}
"""

BACKFILL_THEN_DAILY_RUN = f"""
{_VALIDATED_RUNS},
released AS MATERIALIZED (SELECT run_ts FROM ({QUALITY_GATE}) WHERE passed),
all_bars AS (
    FROM (FROM loaded UNION ALL BY NAME FROM ({USABLE_BARS}) SEMI JOIN released USING (run_ts))
    QUALIFY row_number() OVER (
        PARTITION BY symbol, datetime_utc ORDER BY run_ts DESC, line_id NULLS FIRST) = 1
),
all_scores AS (
    SELECT date, fng_value
    FROM (
        FROM scores SEMI JOIN good_runs USING (run_ts)
        UNION ALL BY NAME
        FROM staged_sentiment SEMI JOIN released USING (run_ts)
    )
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY run_ts DESC, line_id NULLS FIRST) = 1
),
all_days AS (
    SELECT *, {TREND_KEY} AS trend_key FROM ({indicators_sql(daily_bars_sql("FROM all_bars"))})
    LEFT JOIN all_scores USING (date) LEFT JOIN ({BANDS}) ON fng_value BETWEEN fng_min AND fng_max
)
SELECT symbol, {DATE_KEY} AS date_key, {_DAILY_VALUES}, bars FROM ({cast_to_daily_fact_sql("FROM all_days")})
"""

_LOADED_BARS = """
SELECT * FROM loaded QUALIFY run_ts = max(run_ts) OVER (PARTITION BY symbol, datetime_utc)
"""
_LOADED_DAYS = f"""
SELECT * FROM ({indicators_sql(daily_bars_sql(_LOADED_BARS))})
LEFT JOIN (
    SELECT date, arg_max(fng_value, run_ts) AS fng_value
    FROM scores SEMI JOIN good_runs USING (run_ts) GROUP BY date
) USING (date)
"""

RESUME_WAREHOUSE_RUN = f"""
{_VALIDATED_RUNS}
SELECT symbol, {DATE_KEY} AS date_key, close, volume, daily_return, rsi_14, fng_value, bars
FROM ({cast_to_daily_fact_sql(_LOADED_DAYS)})
"""

AUDIT_RUNS = f"""
SELECT audit_key, run_id, execution_date_utc, status, rows_extracted_ohlcv, rows_extracted_fng,
       rows_transformed, error_message
FROM audit_history
UNION ALL
SELECT (SELECT coalesce(max(audit_key), 0) FROM audit_history)
           + row_number() OVER (ORDER BY run_ts),
       run_id, execution_date_utc, if(passed, 'SUCCESS', 'FAILED'),
       (SELECT count(*) FROM staged_bars WHERE run_ts = run.run_ts),
       (SELECT count(*) FROM staged_sentiment WHERE run_ts = run.run_ts),
       (SELECT count(DISTINCT (symbol, date)) FROM ({USABLE_BARS})
        WHERE run_ts = run.run_ts AND passed),
       coalesce(failed_check, '')
FROM extract_runs AS run JOIN ({QUALITY_GATE}) USING (run_ts)
"""

BACKFILL_RUNS = f"""
WITH gate AS MATERIALIZED ({QUALITY_GATE}),
versions AS (
    SELECT run_ts, [open, high, low, close, adj_close, volume] AS bar,
           lag(bar) OVER (PARTITION BY symbol, datetime_utc ORDER BY run_ts) AS previous
    FROM ({USABLE_BARS}) WHERE run_ts IN (SELECT run_ts FROM gate WHERE passed)
),
changes AS (
    SELECT run_ts, passed, count(bar) - count(previous) AS inserted,
           count(previous) FILTER (previous IS DISTINCT FROM bar) AS revised,
           count(previous) FILTER (previous IS NOT DISTINCT FROM bar) AS unchanged
    FROM gate LEFT JOIN versions USING (run_ts) GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (ORDER BY run_ts))::BIGINT AS stored_rows FROM changes
"""

INCREMENTAL_DAILY_REFRESH = f"""
WITH touched AS (
    SELECT symbol, min(date) AS since FROM ({CURRENT_BARS})
    WHERE run_ts = (SELECT max(run_ts) FROM staged_bars) GROUP BY symbol
),
earlier AS (
    SELECT DISTINCT symbol, date, true AS known FROM ({USABLE_BARS})
    WHERE run_ts < (SELECT max(run_ts) FROM staged_bars)
)
SELECT symbol, date, close, volume, daily_return, volatility_7d, ma7, ma30, rsi_14, volume_zscore,
       known IS NULL AS is_new
FROM ({DAILY_WITH_INDICATORS}) JOIN touched USING (symbol) LEFT JOIN earlier USING (symbol, date)
WHERE date >= since
"""

_SPAN = "count(*) AS row_count, min(datetime_utc) AS first_time, max(datetime_utc) AS last_time"

PARTITION_HOURLY_BY_YEAR = f"""
SELECT floor(date_key / 10000)::INTEGER AS year, asset_key, {_SPAN},
       sum(close)::DECIMAL(28, 8) AS sum_close, sum(volume)::DECIMAL(34, 2) AS total_volume
FROM stored_hourly_facts GROUP BY ALL
"""

CLUSTER_FACTS = f"""
SELECT asset_key, date_key, {_SPAN}, sum(volume)::DECIMAL(34, 2) AS total_volume
FROM stored_hourly_facts GROUP BY ALL
"""

UPSERT_HOURLY_FACTS = f"""
WITH batch AS MATERIALIZED ({FACT_HOURLY}),
stored AS (
    SELECT * FROM stored_hourly_facts
    QUALIFY fact_key = max(fact_key) OVER (PARTITION BY asset_key, datetime_utc)
)
SELECT batch.*, if(fact_key IS NULL, 'inserted', 'updated') AS action
FROM batch LEFT JOIN stored USING (asset_key, datetime_utc)
UNION ALL BY NAME
SELECT * EXCLUDE (fact_key), 'kept' AS action
FROM stored ANTI JOIN batch USING (asset_key, datetime_utc)
"""

MAINTAIN_HOURLY_FACT = f"""
WITH merged AS (
    SELECT floor(date_key / 10000)::INTEGER AS year, asset_key, {_SPAN},
           sum(close)::DECIMAL(28, 8) AS sum_close, sum(volume)::DECIMAL(34, 2) AS total_volume
    FROM ({UPSERT_HOURLY_FACTS}) GROUP BY ALL
)
SELECT year, asset_key, coalesce(migrated.row_count, 0) AS migrated_rows,
       coalesce(merged.row_count, 0) AS row_count, merged.* EXCLUDE (year, asset_key, row_count)
FROM ({PARTITION_HOURLY_BY_YEAR}) AS migrated FULL JOIN merged USING (year, asset_key)
"""

UPGRADE_WAREHOUSE = f"""
WITH wanted AS MATERIALIZED ({DIM_ASSET}),
used AS (SELECT asset_key FROM stored_assets UNION SELECT asset_key FROM stored_daily_facts),
assets AS MATERIALIZED (
    SELECT older.asset_key, symbol, coalesce(wanted.name, older.name) AS name
    FROM stored_assets AS older LEFT JOIN wanted USING (symbol)
    UNION ALL
    SELECT (SELECT coalesce(max(asset_key), 0) FROM used) + row_number() OVER (ORDER BY symbol),
           symbol, name
    FROM wanted ANTI JOIN stored_assets USING (symbol)
),
stored AS (
    FROM stored_daily_facts QUALIFY fact_key = max(fact_key) OVER (PARTITION BY asset_key, date_key)
),
batch AS MATERIALIZED (
    SELECT lowest AS asset_key, date_key, {_DAILY_VALUES} FROM ({LOAD_STAR})
    JOIN (SELECT symbol, min(asset_key) AS lowest FROM assets GROUP BY symbol) USING (symbol)
),
merged AS (
    SELECT batch.*, if(fact_key IS NULL, 'inserted', 'updated') AS action
    FROM batch LEFT JOIN stored USING (asset_key, date_key)
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM stored ANTI JOIN batch USING (asset_key, date_key)
)
SELECT asset_key, date_key, symbol, name, {_DAILY_VALUES},
       if(action = 'kept', NULL, 'unknown') AS predicted_fng_label_tomorrow, action
FROM merged LEFT JOIN assets USING (asset_key)
"""
