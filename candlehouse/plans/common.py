"""Daily datasets shared by most queries, built directly from the staged inputs."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse.jobs.load import load_snapshot
from candlehouse.jobs.transform import rebuild_star
from candlehouse.operators.bars import get_latest_bars, daily_bars
from candlehouse.operators.dimensions import with_asset_attributes
from candlehouse.operators.indicators import with_indicators
from candlehouse.operators.sentiment import attach_sentiment, get_latest_scores
from candlehouse.sources.inputs import read_input, read_inputs
from candlehouse.sources.snapshots import list_run_timestamps
from candlehouse.sources.warehouse import Warehouse

# Default assets for comparison reports, with the market leader first.
MAJOR_SYMBOLS = ("AVQOR-USD", "BEXUL-USD", "CYRVO-USD", "DOLQI-USD", "EZMUR-USD")
LEAD_SYMBOL = MAJOR_SYMBOLS[0]


def build_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest version of each staged bar into one bar per symbol and day."""
    return daily_bars(get_latest_bars(read_input(spark, data_dir, "staged_bars")))


def build_daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unrounded daily bars with all indicators."""
    return with_indicators(build_daily_bars(spark, data_dir))


def build_daily_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unrounded daily bars with all indicators and same-day sentiment."""
    scores_df = get_latest_scores(read_input(spark, data_dir, "staged_sentiment"))
    return attach_sentiment(build_daily_indicators(spark, data_dir), scores_df)


def with_names(daily_df: DataFrame, data_dir: str) -> DataFrame:
    """Add each symbol's name and category."""
    return with_asset_attributes(
        daily_df, read_input(daily_df.sparkSession, data_dir, "asset_list")
    )


def build_transformed_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    hourly: bool = True,
    models: bool = True,
    listed: DataFrame | None = None,
    warehouse: Warehouse | None = None,
) -> Warehouse:
    """Snapshot all staged runs under the latest run timestamp, in a new warehouse by default."""
    bars_df, scores_df = read_inputs(spark, data_dir, "staged_bars", "staged_sentiment")
    if listed is None:
        listed = read_input(spark, data_dir, "asset_list")
    warehouse = warehouse or Warehouse.scratch(spark)
    run_ts = max(list_run_timestamps(bars_df, scores_df), default="empty")
    rebuild_star(
        warehouse, run_ts, bars_df, scores_df, listed, hourly=hourly, models=models
    )
    return warehouse


def build_daily_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load the dimensions and daily fact table into a new warehouse, without model outputs."""
    warehouse = build_transformed_warehouse(spark, data_dir, hourly=False, models=False)
    load_snapshot(warehouse)
    return warehouse
