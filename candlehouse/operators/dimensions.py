"""Build the four dimension tables of the star schema.

The asset dimension grows with the data, so joins to it have no broadcast hint. Spark broadcasts it
while its measured size allows, and otherwise uses a shuffle join and splits skewed partitions.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse import schemas
from candlehouse.functions.dates import calendar_parts
from candlehouse.functions.labels import BANDS, TREND_KEYS
from candlehouse.operators.rows import deduplicate_by_key, add_row_numbers
from candlehouse.session import create_small_df

DEFAULT_CATEGORY = "Cryptocurrency"


def build_time_dimension(*dfs: DataFrame) -> DataFrame:
    """Build the time dimension from the inputs' distinct ``date`` values. Gaps are not filled."""
    dates_df = reduce(DataFrame.union, (df.select("date") for df in dfs)).distinct()
    return dates_df.withColumns(calendar_parts("date")).select(schemas.DIM_TIME.names)


def build_sentiment_dimension(spark: SparkSession) -> DataFrame:
    """Build the sentiment dimension from the five bands and their bounds."""
    return create_small_df(spark, BANDS, schemas.DIM_SENTIMENT).coalesce(1)


def build_trend_dimension(spark: SparkSession) -> DataFrame:
    """Build the trend dimension from all nine combinations of trend and RSI signal."""
    rows = [(key, *pair) for pair, key in TREND_KEYS.items()]
    return create_small_df(spark, rows, schemas.DIM_TREND).coalesce(1)


def dedup_by_symbol(assets_df: DataFrame) -> DataFrame:
    """Deduplicate assets by symbol, keeping the entire row with the lowest ``asset_key``."""
    order_by = "asset_key NULLS LAST, name NULLS LAST, category NULLS LAST"
    return deduplicate_by_key(assets_df, ("symbol",), order_by)


def _with_defaults(assets_df: DataFrame) -> DataFrame:
    return assets_df.withColumns(
        {
            "name": F.expr("coalesce(name, symbol)"),
            "category": F.expr(f"coalesce(category, '{DEFAULT_CATEGORY}')"),
        }
    )


def with_asset_attributes(df: DataFrame, listed: DataFrame) -> DataFrame:
    """Look up ``name`` and ``category``, falling back to the symbol and ``DEFAULT_CATEGORY``."""
    return _with_defaults(
        df.join(dedup_by_symbol(listed).drop("asset_key"), "symbol", "left")
    )


def asset_dimension(listed: DataFrame, seen: DataFrame) -> DataFrame:
    """Build the asset dimension with one row per symbol in ``listed`` or ``seen``.

    Listed surrogate keys are preserved. Symbols without one get sequential keys after the current
    maximum, in code point order.
    """
    assets_df = listed.unionByName(
        seen.select("symbol").distinct(), allowMissingColumns=True
    )
    null_keys_first = [F.asc_nulls_first("asset_key"), "symbol"]
    numbered_df = add_row_numbers(dedup_by_symbol(assets_df), null_keys_first, "place")
    max_key = numbered_df.selectExpr("coalesce(max(asset_key), 0)").scalar()
    keyed_df = numbered_df.withColumn(
        "asset_key", F.coalesce("asset_key", max_key + F.col("place"))
    )
    return _with_defaults(keyed_df).select(schemas.DIM_ASSET.names)


def reconcile_asset_dimension(listed: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Reconcile the current asset list with the existing dimension, whose keys never change.

    The list supplies names and categories. A newly listed symbol whose key collides with an
    existing one gets a null key, for ``asset_dimension`` to assign.
    """
    combined_df = existing_df.withColumn("stored", F.lit(True)).unionByName(
        listed.withColumn("stored", F.lit(False))
    )
    key_exists = "bool_or(stored) OVER (PARTITION BY asset_key)"
    candidates_df = combined_df.withColumn(
        "claim", F.expr(f"IF(stored OR NOT {key_exists}, asset_key, NULL)")
    )
    return candidates_df.groupBy("symbol").agg(
        F.expr("coalesce(min(claim) FILTER (WHERE stored), min(claim)) AS asset_key"),
        F.expr("min_by(name, struct(stored, asset_key)) AS name"),
        F.expr("min_by(category, struct(stored, asset_key)) AS category"),
    )


def merge_legacy_assets(
    existing_df: DataFrame, incoming_df: DataFrame, max_reserved_key: int
) -> DataFrame:
    """Upsert incoming assets into a dimension whose keys came from a different asset list.

    Existing rows keep their key and symbol, and matched rows take the incoming name and category.
    New symbols get keys above all existing keys and ``max_reserved_key``, in code point order.
    """
    attributes_df = incoming_df.drop("asset_key")
    max_key = existing_df.selectExpr(
        f"greatest(max(asset_key), {max_reserved_key:d}L)"
    ).scalar()
    new_df = add_row_numbers(
        attributes_df.join(existing_df, "symbol", "left_anti"), ["symbol"], "place"
    )
    dfs = (
        existing_df.join(attributes_df, "symbol", "left_anti"),
        existing_df.select("asset_key", "symbol").join(attributes_df, "symbol"),
        new_df.withColumn("asset_key", max_key + F.col("place")),
    )
    return reduce(DataFrame.union, (df.select(schemas.DIM_ASSET.names) for df in dfs))
