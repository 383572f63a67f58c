"""DuckDB SQL for fetch requests, raw payloads, CSV exports, snapshots and data quality checks."""

from candlehouse.plans.indicators_sql import BAR_DATE, FINITE_BARS
from candlehouse.schemas import BAR_VALUES, OHLCV

PLAN_FETCH_CHUNKS = """
WITH chunks AS (
    SELECT *, unnest(range(CAST(ceil((end_date - start_date) / step) AS BIGINT)))::INTEGER AS n
    FROM (SELECT *, if(chunk_days >= 1, chunk_days, 59) AS step FROM extract_runs)
)
SELECT run_ts, unnest((SELECT list(DISTINCT symbol) FROM asset_list)) AS symbol, n AS chunk_idx,
       start_date + n * step AS chunk_start,
       least(chunk_start + step, end_date) AS chunk_end,
       epoch(chunk_start)::BIGINT AS period1, epoch(chunk_end)::BIGINT AS period2
FROM chunks
"""

_RESULT_PATH = "$.chart.result[0]"
_JSON_PATHS = {
    "times": f"{_RESULT_PATH}.timestamp",
    **{name: f"{_RESULT_PATH}.indicators.quote[0].{name}" for name in OHLCV},
    "adj_close": f"{_RESULT_PATH}.indicators.adjclose[0].adjclose",
}


def _json_type_sql(path: str) -> str:
    return f"coalesce(json_type(document, '{path}'), 'NULL')"


def _type_mismatch_sql(name: str) -> str:
    allowed_types = "'NULL', 'BIGINT', 'UBIGINT'" + (
        "" if name == "times" else ", 'DOUBLE'"
    )
    element_types = f"json_type(document, '{_JSON_PATHS[name]}[*]')"
    is_array_or_null = f"{_json_type_sql(_JSON_PATHS[name])} IN ('NULL', 'ARRAY')"
    return (
        f"NOT ({is_array_or_null} AND list_has_all([{allowed_types}], {element_types}))"
    )


def _extract_array_sql(name: str) -> str:
    array_type = "BIGINT[]" if name == "times" else "DOUBLE[]"
    return f"TRY_CAST(json_extract(document, '{_JSON_PATHS[name]}') AS {array_type}) AS {name}"


VALIDATED_CHARTS = f"""
SELECT run_ts, symbol, chunk_idx, {", ".join(map(_extract_array_sql, _JSON_PATHS))},
       CASE WHEN document IS NULL THEN 'fetch_failed'
            WHEN {_json_type_sql(_JSON_PATHS["times"])} != 'ARRAY'
              OR {_json_type_sql(f"{_RESULT_PATH}.indicators.quote[0]")} != 'OBJECT'
              OR {_json_type_sql(f"{_RESULT_PATH}.indicators.adjclose")} NOT IN ('NULL', 'ARRAY')
              OR {_json_type_sql(f"{_RESULT_PATH}.indicators.adjclose[0]")} NOT IN ('NULL', 'OBJECT')
              OR json_extract(document, '{_RESULT_PATH}.indicators.adjclose') = '[]'
              OR {" OR ".join(map(_type_mismatch_sql, _JSON_PATHS))} THEN 'bad_structure'
            WHEN {" OR ".join(f"len({name}) != len(times)" for name in BAR_VALUES)}
              THEN 'length_mismatch' END AS reason
FROM (
    SELECT DISTINCT run_ts, symbol, chunk_idx, if(json_valid(payload), payload, NULL) AS document
    FROM chart_payloads
)
"""

REJECTED_PAYLOADS = f"""
SELECT run_ts, symbol, chunk_idx, reason FROM ({VALIDATED_CHARTS}) WHERE reason IS NOT NULL
"""


def chart_bars_sql(charts_query: str) -> str:
    """Build SQL that extracts all non-empty bars from valid payloads.

    ``charts_query`` must return the columns of ``VALIDATED_CHARTS``.
    """
    return f"""
SELECT * FROM (
    SELECT run_ts, symbol, chunk_idx, place, to_timestamp(times[place]) AS datetime_utc,
           {", ".join(f"{name}[place] AS {name}" for name in BAR_VALUES)}
    FROM (SELECT *, generate_subscripts(times, 1) AS place FROM ({charts_query}) WHERE reason IS NULL)
)
WHERE datetime_utc IS NOT NULL AND coalesce(open, high, low, close, volume) IS NOT NULL
"""


def _staged_bars_sql(charts_query: str) -> str:
    fully_fetched_query = f"""
SELECT * FROM ({charts_query})
QUALIFY count(*) FILTER (reason = 'fetch_failed') OVER (PARTITION BY run_ts, symbol) = 0
"""
    return f"""
SELECT * EXCLUDE (chunk_idx, place), {BAR_DATE} AS date FROM ({chart_bars_sql(fully_fetched_query)})
QUALIFY row_number() OVER (PARTITION BY run_ts, symbol, datetime_utc ORDER BY chunk_idx, place) = 1
"""


EXTRACT_PRICES = _staged_bars_sql(VALIDATED_CHARTS)

_FETCH_RESPONSES = f"""
SELECT * REPLACE (if(answered, reason, 'fetch_failed') AS reason)
FROM ({PLAN_FETCH_CHUNKS})
LEFT JOIN (SELECT *, true AS answered FROM ({VALIDATED_CHARTS})) USING (run_ts, symbol, chunk_idx)
WHERE run_ts IN (SELECT run_ts FROM chart_payloads)
"""

FETCHED_PRICES = _staged_bars_sql(_FETCH_RESPONSES)

RANGE_INGEST = f"""
WITH answers AS MATERIALIZED ({_FETCH_RESPONSES}),
asked AS (
    SELECT run_ts, symbol, count(*) AS chunks, count(reason) AS rejected,
           count(*) FILTER (reason = 'fetch_failed') > 0 AS failed
    FROM answers GROUP BY ALL
),
delivered AS (
    SELECT run_ts, symbol, count(DISTINCT datetime_utc) AS n
    FROM ({chart_bars_sql("SELECT * FROM answers")}) GROUP BY ALL
)
SELECT run_ts, symbol,
       CASE WHEN failed THEN 'fetch_failed' WHEN n IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       chunks, if(failed, 0, rejected) AS skipped_chunks, if(failed, 0, coalesce(n, 0)) AS bars
FROM asked LEFT JOIN delivered USING (run_ts, symbol)
"""

EXTRACT_SENTIMENT = """
WITH lists AS (
    SELECT DISTINCT run_ts,
           json_extract(if(json_valid(payload), payload, NULL), '$.data[*]') AS list
    FROM sentiment_payloads
),
records AS (
    SELECT run_ts, place, record ->> 'value' AS score, record ->> 'timestamp' AS seconds,
           record ->> 'value_classification' AS label
    FROM (SELECT run_ts, unnest(list) AS record, generate_subscripts(list, 1) AS place FROM lists)
),
usable AS MATERIALIZED (
    SELECT * FROM records
    WHERE regexp_full_match(score, ' *[+-]?[0-9]+ *') AND TRY_CAST(score AS INTEGER) IS NOT NULL
      AND regexp_full_match(seconds, ' *[+-]?[0-9]+ *')
      AND TRY_CAST(seconds AS BIGINT) BETWEEN -62135596800 AND 253402300799
)
SELECT run_ts, CAST(make_timestamp(seconds::BIGINT * 1000000) AS DATE) AS date,
       score::INTEGER AS fng_value,
       replace(lower(coalesce(label, '')), ' ', '_') AS fng_classification
FROM usable QUALIFY row_number() OVER (PARTITION BY run_ts, date ORDER BY place) = 1
"""

EXTRACT_FEEDS = f"""
SELECT run_ts, feed, symbol, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT run_ts, 'ohlcv' AS feed, symbol, date FROM ({EXTRACT_PRICES})
    UNION ALL
    SELECT run_ts, 'fng', '', date FROM ({EXTRACT_SENTIMENT})
)
GROUP BY ALL
"""

ARCHIVE_PAYLOADS = """
SELECT run_ts, feed, count(*) AS documents, count(*) - count(payload) AS unanswered,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS bytes
FROM (
    SELECT run_ts, 'ohlcv' AS feed, payload FROM chart_payloads
    UNION ALL
    SELECT run_ts, 'fng', payload FROM sentiment_payloads
)
GROUP BY run_ts, feed
"""

FAILED_SERIES = f"""
SELECT run_ts, 'ohlcv' AS feed, symbol,
       if(bool_or(reason = 'fetch_failed'), 'fetch_failed', 'no_data') AS reason
FROM ({VALIDATED_CHARTS}) ANTI JOIN ({EXTRACT_PRICES}) USING (run_ts, symbol) GROUP BY run_ts, symbol
UNION
SELECT run_ts, 'fng', '', 'no_usable_record'
FROM sentiment_payloads ANTI JOIN ({EXTRACT_SENTIMENT}) USING (run_ts)
UNION
SELECT run_ts, 'fng', '', 'no_document'
FROM chart_payloads ANTI JOIN sentiment_payloads USING (run_ts)
UNION
SELECT run_ts, 'ohlcv', '', 'no_document'
FROM sentiment_payloads ANTI JOIN chart_payloads USING (run_ts)
"""


def _parse_number_sql(position: int, name: str) -> str:
    text = f"trim(fields[{position}], ' ')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '[-+.0-9eE]+') AND isfinite({value})"
    return f"if(status = 'ok' AND {is_number}, {value}, NULL) AS {name}"


SCAN_BAR_CSV = f"""
WITH split AS (
    SELECT line, [if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
               AS fields
    FROM bar_csv_lines
    WHERE line NOT IN ('', 'datetime_utc,symbol,open,high,low,close,adj_close,volume,date')
),
judged AS (
    SELECT *, try_strptime(fields[1], '%Y-%m-%dT%H:%M:%SZ') AS instant,
           CASE WHEN len(fields) != 9 THEN 'bad_shape'
                WHEN fields[2] != '' AND strftime(instant, '%Y-%m-%dT%H:%M:%SZ') = fields[1]
                THEN 'ok' ELSE 'bad_key' END AS status
    FROM split
)
SELECT status, if(status = 'ok', fields[2], NULL) AS symbol,
       if(status = 'ok', to_timestamp(epoch(instant)), NULL) AS datetime_utc,
       {", ".join(_parse_number_sql(position, name) for position, name in enumerate(BAR_VALUES, start=3))},
       if(status = 'ok', instant::DATE, NULL) AS date, if(status = 'ok', NULL, line) AS bad_line
FROM judged
"""

LATEST_SNAPSHOT = f"{FINITE_BARS} WHERE run_ts = (SELECT max(run_ts) FROM staged_bars)"


def _quality_check_sql(
    check_no: int, name: str, violations_expr: str, table: str = "staged_bars"
) -> str:
    return f"""
SELECT run_ts, {check_no} AS check_no, '{name}' AS check_name,
       if({check_no} = 8, 'warning', 'error') AS severity,
       (SELECT {violations_expr} FROM {table} WHERE {table}.run_ts = runs.run_ts)::BIGINT AS violations
FROM runs
"""


_CHECKS = [
    _quality_check_sql(1, "bars_present", "count(*) = 0"),
    *(
        _quality_check_sql(
            check_no, f"{name}_non_negative", f"count(*) FILTER ({name} < 0)"
        )
        for check_no, name in enumerate(OHLCV, start=2)
    ),
    _quality_check_sql(
        7, "bars_unique", "count(*) - count(DISTINCT (symbol, datetime_utc))"
    ),
    _quality_check_sql(
        8,
        "close_volume_filled",
        "2 * count(*) - count(*) FILTER (NOT isnan(close)) - count(*) FILTER (NOT isnan(volume))",
    ),
    _quality_check_sql(9, "scores_present", "count(*) = 0", "staged_sentiment"),
    _quality_check_sql(
        10,
        "score_in_range",
        "count(*) - count(*) FILTER (fng_value BETWEEN 0 AND 100)",
        "staged_sentiment",
    ),
]

QUALITY_REPORT = f"""
WITH runs AS (SELECT run_ts FROM staged_bars UNION SELECT run_ts FROM staged_sentiment)
{"UNION ALL".join(_CHECKS)}
"""

QUALITY_GATE = f"""
SELECT run_ts, NOT bool_or(blocks) AS passed,
       arg_min(check_name, check_no) FILTER (blocks) AS failed_check,
       coalesce(arg_min(n, check_no) FILTER (blocks), 0) AS violations,
       max(n) FILTER (severity = 'warning') AS warnings
FROM (
    SELECT * RENAME (violations AS n), severity = 'error' AND violations > 0 AS blocks
    FROM ({QUALITY_REPORT})
)
GROUP BY run_ts
"""
