"""Explicit schemas for every input, staged file and stored table. Schemas are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOL = BooleanType()
DOUBLE = DoubleType()
SHORT = ShortType()
INT = IntegerType()
LONG = LongType()
DATE, INSTANT = DateType(), TimestampType()
PRICE = DecimalType(18, 8)
VOLUME = DecimalType(24, 2)
RATIO = DecimalType(10, 6)

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
BAR_VALUES = (*OHLC, "adj_close", "volume")
BAR_KEY = ("symbol", "datetime_utc")
DAY_KEY = ("symbol", "date")


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_BAR_DOUBLES = dict.fromkeys(BAR_VALUES, DOUBLE)

# Inputs. "fng" is the market-wide fear and greed score, from 0 to 100.
CHART_PAYLOADS = columns(symbol=TEXT, run_ts=TEXT, chunk_idx=INT, payload=TEXT)
SENTIMENT_PAYLOADS = columns(run_ts=TEXT, payload=TEXT)
STAGED_BARS = columns(
    line_id=LONG, run_ts=TEXT, datetime_utc=INSTANT, symbol=TEXT, **_BAR_DOUBLES
)
STAGED_SCORES = columns(
    line_id=LONG, run_ts=TEXT, date=DATE, fng_value=INT, fng_classification=TEXT
)
CSV_LINES = columns(line_id=LONG, file_name=TEXT, line=TEXT)
EXTRACT_RUNS = columns(
    run_ts=TEXT,
    run_id=TEXT,
    execution_date_utc=INSTANT,
    start_date=DATE,
    end_date=DATE,
    chunk_days=INT,
)

# Extraction outputs. The run is encoded in the directory name, not stored as a column in the files.
CHART_RESPONSES = columns(CHART_PAYLOADS, error=TEXT)
SENTIMENT_RESPONSES = columns(SENTIMENT_PAYLOADS, error=TEXT)
EXTRACTED_BARS = columns(
    run_ts=TEXT, datetime_utc=INSTANT, symbol=TEXT, **_BAR_DOUBLES, date=DATE
)
EXTRACTED_SCORES = columns(
    run_ts=TEXT, date=DATE, fng_value=INT, fng_classification=TEXT
)
REJECTED_CHARTS = columns(CHART_PAYLOADS, reason=TEXT)
SKIPPED_SCORES = columns(run_ts=TEXT, position=INT, record=TEXT, reason=TEXT)
FAILED_SYMBOLS = columns(run_ts=TEXT, symbol=TEXT, reason=TEXT)
MALFORMED_LINES = columns(folder=TEXT, source_file=TEXT, status=TEXT, bad_line=TEXT)

# Unrounded history, from which indicators are recomputed.
BAR_HISTORY = columns(STAGED_BARS, date=DATE)
DAILY_BARS = columns(symbol=TEXT, date=DATE, **dict.fromkeys(OHLCV, DOUBLE), bars=LONG)
DAY_HISTORY = columns(
    DAILY_BARS,
    daily_return=DOUBLE,
    volatility_7d=DOUBLE,
    ma7=DOUBLE,
    ma30=DOUBLE,
    trend_label=TEXT,
    volume_zscore=DOUBLE,
    is_volume_anomaly=BOOL,
    rsi_14=DOUBLE,
    rsi_signal=TEXT,
)

# Star schema dimension and fact tables.
DIM_TIME = columns(
    date_key=INT,
    date=DATE,
    year=SHORT,
    quarter=SHORT,
    month=SHORT,
    week=SHORT,
    day_of_week=SHORT,
    day_name=TEXT,
    is_weekend=BOOL,
)
DIM_ASSET = columns(asset_key=LONG, symbol=TEXT, name=TEXT, category=TEXT)
DIM_SENTIMENT = columns(
    sentiment_key=INT,
    fng_classification=TEXT,
    fng_label=TEXT,
    fng_min=SHORT,
    fng_max=SHORT,
)
DIM_TREND = columns(trend_key=INT, trend_label=TEXT, rsi_signal=TEXT)
FACT_HOURLY = columns(
    fact_key=LONG,
    date_key=INT,
    asset_key=LONG,
    datetime_utc=INSTANT,
    hour=SHORT,
    **dict.fromkeys((*OHLC, "adj_close"), PRICE),
    volume=VOLUME,
)
FACT_DAILY_WITHOUT_MODELS = columns(
    fact_key=LONG,
    date_key=INT,
    asset_key=LONG,
    sentiment_key=INT,
    trend_key=INT,
    **dict.fromkeys(OHLC, PRICE),
    volume=VOLUME,
    fng_value=SHORT,
    daily_return=RATIO,
    ma7=PRICE,
    ma30=PRICE,
    volatility_7d=RATIO,
    rsi_14=DecimalType(8, 4),
    volume_zscore=RATIO,
    is_volume_anomaly=BOOL,
)
MODEL_COLUMNS = columns(is_market_anomaly_ml=BOOL, predicted_fng_label_tomorrow=TEXT)
ANOMALY_FLAG, PREDICTION = MODEL_COLUMNS.names
FACT_DAILY = columns(FACT_DAILY_WITHOUT_MODELS, MODEL_COLUMNS)
LEGACY_MONTHLY_VOLATILITY = columns(
    symbol=TEXT,
    year=INT,
    month=INT,
    name=TEXT,
    avg_volatility_7d=RATIO,
    avg_daily_return=RATIO,
    avg_rsi_14=DecimalType(8, 4),
    avg_close=DecimalType(14, 4),
    trading_days=LONG,
)

# Audit log. The last three columns are null for rows migrated from a legacy log.
AUDIT_HISTORY = columns(
    audit_key=LONG,
    run_id=TEXT,
    execution_date_utc=INSTANT,
    status=TEXT,
    duration_seconds=DecimalType(10, 2),
    rows_extracted_ohlcv=LONG,
    rows_extracted_fng=LONG,
    rows_transformed=LONG,
    error_message=TEXT,
    created_at=INSTANT,
)
AUDIT = columns(AUDIT_HISTORY, run_ts=TEXT, hourly_total=LONG, daily_total=LONG)
