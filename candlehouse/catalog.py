"""Warehouse table definitions: schemas, keys, partitioning and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

from candlehouse import schemas
from candlehouse.schemas import (
    BAR_KEY,
    BOOL,
    DATE,
    DAY_KEY,
    DOUBLE,
    INSTANT,
    INT,
    LONG,
    TEXT,
)

# Maps each partition column, outermost first, to the SQL expression that derives it.
PartitionSpec = Mapping[str, str]
UNPARTITIONED: PartitionSpec = {}
BY_RUN: PartitionSpec = {"run_ts": "run_ts"}
BY_YEAR: PartitionSpec = {"year": "int(floor(date_key / 10000))"}
BY_YEAR_AND_MONTH: PartitionSpec = {
    **BY_YEAR,
    "month": "int(pmod(floor(date_key / 100), 100))",
}
BY_MONTH_OF_DATE: PartitionSpec = {"year": "year(date)", "month": "month(date)"}


@dataclass(frozen=True)
class TableSpec:
    """The definition of a warehouse table."""

    name: str
    schema: StructType
    # The merge keys used to match rows in an upsert.
    keys: tuple[str, ...] = ()
    layout: PartitionSpec = field(default_factory=dict)
    # The sort order within a partition, if different from ``keys``.
    order: tuple[str, ...] = ()
    # The surrogate key column, assigned a unique number on insert and never updated.
    surrogate: str | None = None
    # The business key, if different from ``keys``.
    natural_key: tuple[str, ...] = ()
    # Maximum text lengths that consumers expect, in code points. Violations are only reported.
    max_lengths: Mapping[str, int] = field(default_factory=dict)


DIM_TIME = TableSpec("dim_time", schemas.DIM_TIME, ("date_key",), natural_key=("date",))
DIM_ASSET = TableSpec(
    "dim_asset",
    schemas.DIM_ASSET,
    ("asset_key",),
    natural_key=("symbol",),
    max_lengths={"symbol": 20, "name": 100, "category": 50},
)
DIM_SENTIMENT = TableSpec(
    "dim_sentiment",
    schemas.DIM_SENTIMENT,
    ("sentiment_key",),
    natural_key=("fng_classification",),
)
DIM_TREND = TableSpec(
    "dim_trend",
    schemas.DIM_TREND,
    ("trend_key",),
    natural_key=("trend_label", "rsi_signal"),
)
# Sub-partitioned by month so that a daily load scans one month of bars instead of a full year.
FACT_HOURLY = TableSpec(
    "fact_market_hourly",
    schemas.FACT_HOURLY,
    ("asset_key", "datetime_utc"),
    BY_YEAR_AND_MONTH,
    order=("asset_key", "date_key", "datetime_utc"),
    surrogate="fact_key",
)
# A globally sorted copy of the hourly fact, for reading full time series.
HOURLY_BY_ASSET = replace(FACT_HOURLY, name="hourly_by_asset", layout=UNPARTITIONED)
FACT_DAILY = TableSpec(
    "fact_market_daily",
    schemas.FACT_DAILY,
    ("asset_key", "date_key"),
    BY_YEAR,
    surrogate="fact_key",
)
DIMENSIONS = (DIM_TIME, DIM_ASSET, DIM_SENTIMENT, DIM_TREND)
FACTS = (FACT_HOURLY, FACT_DAILY)
STAR = (*DIMENSIONS, *FACTS)

AUDIT = TableSpec("fact_etl_audit", schemas.AUDIT, ("audit_key",))

BAR_HISTORY = TableSpec("bar_history", schemas.BAR_HISTORY, BAR_KEY, BY_MONTH_OF_DATE)
DAY_HISTORY = TableSpec("day_history", schemas.DAY_HISTORY, DAY_KEY, BY_MONTH_OF_DATE)
SCORE_HISTORY = TableSpec("score_history", schemas.STAGED_SCORES, ("date",))
BACKFILL_LOG = TableSpec(
    "backfill_log",
    schemas.columns(
        run_ts=TEXT,
        passed=BOOL,
        inserted=LONG,
        revised=LONG,
        unchanged=LONG,
        stored_rows=LONG,
    ),
    ("run_ts",),
)

# Tables maintained by streaming jobs.
LIVE_DAYS = TableSpec(
    "live_days",
    schemas.columns(schemas.DAILY_BARS, fng_value=INT),
    DAY_KEY,
    BY_MONTH_OF_DATE,
)
ALERTS = TableSpec(
    "alerts",
    schemas.columns(
        symbol=TEXT,
        date=DATE,
        volume_zscore=DOUBLE,
        is_volume_anomaly=BOOL,
        rsi_14=DOUBLE,
        rsi_signal=TEXT,
    ),
    DAY_KEY,
    BY_MONTH_OF_DATE,
)
SEEN_BARS = TableSpec(
    "seen_bars",
    schemas.columns(run_ts=TEXT, symbol=TEXT, datetime_utc=INSTANT),
    ("run_ts", *BAR_KEY),
    BY_RUN,
)
QUALITY_COUNTS = TableSpec(
    "quality_counts",
    schemas.columns(
        run_ts=TEXT,
        symbol=TEXT,
        row_count=LONG,
        negative_cells=LONG,
        missing_cells=LONG,
        surplus_rows=LONG,
    ),
    ("run_ts", "symbol"),
    BY_RUN,
)
STREAM_QUARANTINE = TableSpec(
    "stream_quarantine",
    schemas.REJECTED_CHARTS,
    ("run_ts", "symbol", "chunk_idx"),
    BY_RUN,
)
MALFORMED_LINES = TableSpec("malformed_lines", schemas.MALFORMED_LINES)
