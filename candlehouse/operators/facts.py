"""Build the star schema's hourly and daily fact tables, and denormalize the daily fact."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from candlehouse import schemas
from candlehouse.catalog import DIMENSIONS, FACT_DAILY, TableSpec
from candlehouse.functions.dates import calendar_parts, date_key, utc_hour
from candlehouse.functions.labels import trend_key
from candlehouse.operators.rows import cast_to_schema


def with_asset_key(df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Look up ``asset_key`` by symbol, unless the column already exists."""
    if "asset_key" in df.columns:
        return df
    return df.join(assets_df.select("symbol", "asset_key"), "symbol", "left")


def _with_dimension_keys(df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Add the asset and date keys. Only the asset key needs a join; others derive from the row."""
    return with_asset_key(df, assets_df).withColumn("date_key", date_key("date"))


def build_hourly_fact(bars: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Build unrounded hourly fact rows from the latest bars, adding dimension keys and UTC hour."""
    keyed_df = _with_dimension_keys(bars, assets_df).withColumn(
        "hour", utc_hour("datetime_utc")
    )
    return keyed_df.select(schemas.FACT_HOURLY.names[1:])


def build_daily_fact(daily_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Build unrounded daily fact rows from indicators and sentiment. Model columns are optional."""
    keyed_df = _with_dimension_keys(daily_df, assets_df).withColumn(
        "trend_key", trend_key("trend_label", "rsi_signal")
    )
    return keyed_df.select(
        [name for name in schemas.FACT_DAILY.names if name in keyed_df.columns]
    )


def with_fact_key(fact_df: DataFrame) -> DataFrame:
    """Prepend a unique surrogate ``fact_key``, which may have gaps. Apply right before writing."""
    return fact_df.selectExpr("monotonically_increasing_id() + 1 AS fact_key", "*")


def denormalize(
    tables: Mapping[str, DataFrame], dimensions: Sequence[TableSpec] = DIMENSIONS
) -> DataFrame:
    """Left-join the daily fact to its dimensions. A null foreign key gives null attributes."""
    joined_df = tables[FACT_DAILY.name]
    for dimension in dimensions:
        joined_df = joined_df.join(tables[dimension.name], list(dimension.keys), "left")
    return joined_df


def to_denormalized_schema(daily_df: DataFrame) -> DataFrame:
    """Convert daily rows to what ``denormalize`` would return after a load, with no write or join.

    Values are rounded to the warehouse types. Labels and flags keep their computed values.
    """
    return cast_to_schema(daily_df, schemas.FACT_DAILY).withColumns(
        calendar_parts("date")
    )
