"""Test data builders and assertions for comparing query results."""

import datetime as dt
import json
import math
from collections.abc import Callable, Iterable, Sequence
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlehouse import schemas
from candlehouse.catalog import TableSpec
from candlehouse.session import create_small_df
from candlehouse.sources.inputs import INPUT_SCHEMAS
from candlehouse.sources.warehouse import Warehouse

FIRST_DAY = dt.date(2025, 1, 1)


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after 2025-01-01."""
    return FIRST_DAY + dt.timedelta(days=offset)


def utc_time(offset: int, hours: float = 0) -> dt.datetime:
    """Return the UTC timestamp ``hours`` after midnight on ``day(offset)``."""
    return dt.datetime.combine(day(offset), dt.time(), dt.UTC) + dt.timedelta(
        hours=hours
    )


def frame(
    spark: SparkSession, schema: StructType | str, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_df(
        spark, [tuple(map(record.get, schema.names)) for record in records], schema
    )


def staged_bars(spark: SparkSession, *records: dict) -> DataFrame:
    """Create staged bars in arrival order, defaulting to a single run, symbol and timestamp."""
    defaults = {"run_ts": "r1", "symbol": "A", "datetime_utc": utc_time(0)}
    numbered = (
        {"line_id": n, **defaults, **record} for n, record in zip(count(1), records)
    )
    return frame(spark, schemas.STAGED_BARS, numbered)


def staged_scores(spark: SparkSession, *records: dict) -> DataFrame:
    """Create staged scores in arrival order, defaulting to a single run and date."""
    defaults = {"run_ts": "r1", "date": day(0)}
    numbered = (
        {"line_id": n, **defaults, **record} for n, record in zip(count(1), records)
    )
    return frame(spark, schemas.STAGED_SCORES, numbered)


def asset_list(spark: SparkSession, *symbols: str) -> DataFrame:
    """Create an asset dimension with sequential surrogate keys starting at 1."""
    records = (
        {"asset_key": key, "symbol": symbol}
        for key, symbol in enumerate(symbols, start=1)
    )
    return frame(spark, schemas.DIM_ASSET, records)


def chart(
    timestamps: Sequence[dt.datetime | float | None],
    adjclose: object = None,
    **quote: object,
) -> str:
    """Build a mock JSON response from the price feed."""
    epoch_seconds = [
        int(ts.timestamp()) if isinstance(ts, dt.datetime) else ts for ts in timestamps
    ]
    indicators = {"quote": [quote], "adjclose": adjclose}
    return json.dumps(
        {"chart": {"result": [{"timestamp": epoch_seconds, "indicators": indicators}]}}
    )


def make_sentiment_payload(scores: dict[int, int]) -> str:
    """Build a mock JSON response from the sentiment feed, given scores keyed by day offset."""
    records = [
        {"value": str(score), "timestamp": str(int(utc_time(offset).timestamp()))}
        for offset, score in scores.items()
    ]
    return json.dumps({"data": records})


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting ``columns``. Timestamps are UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    # Sort by non-float columns first so floating-point error can't reorder keyed rows.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return _arrow_to_tuples(
        table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def assert_close(
    actual: Sequence[tuple], expected: Sequence[tuple], slack: float = 1e-12
) -> None:
    """Assert rows are equal, with floats within a 1e-9 relative or ``slack`` absolute tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float | int):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=slack)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if left != right
        and not (len(left) == len(right) and all(map(values_match, left, right)))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def create_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def assert_matches_sql(
    actual: pa.Table, conn: duckdb.DuckDBPyConnection, sql: str, slack: float = 1e-12
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the SQL query result."""
    expected = conn.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_close(collect_sorted(actual), collect_sorted(expected), slack)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan")[0]


def capture_written_rows(
    warehouse: Warehouse, spec: TableSpec, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return all rows in the Parquet files it adds to the table."""
    table_dir = Path(warehouse.root, "tables", spec.name)
    existing_files = set(table_dir.rglob("*.parquet"))
    action()
    new_files = set(table_dir.rglob("*.parquet")) - existing_files
    return [
        row for file in new_files for row in pq.ParquetFile(file).read().to_pylist()
    ]
