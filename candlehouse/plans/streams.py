"""Replay a full input table through each streaming job in batches, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse import catalog
from candlehouse.jobs.history import read_bars
from candlehouse.operators.charts import REQUEST_KEY
from candlehouse.operators.sentiment import get_latest_scores
from candlehouse.schemas import BAR_KEY, BAR_VALUES
from candlehouse.sources.inputs import read_input
from candlehouse.sources.warehouse import Warehouse
from candlehouse.streaming import live_tables
from candlehouse.streaming.inbox import replay


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw chart payloads in arbitrary order and return the current bars."""
    warehouse = Warehouse.scratch(spark)
    job = partial(live_tables.ingest_payloads, warehouse)
    replay(read_input(spark, data_dir, "chart_payloads"), F.hash(*REQUEST_KEY), job)
    return read_bars(warehouse).select(*BAR_KEY, "run_ts", *BAR_VALUES)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged bars and return the daily bars with their sentiment scores."""
    warehouse = Warehouse.scratch(spark)
    scores_df = get_latest_scores(read_input(spark, data_dir, "staged_sentiment"))
    job = partial(
        live_tables.maintain_daily_bars, warehouse, read_scores=lambda: scores_df
    )
    replay(read_input(spark, data_dir, "staged_bars"), F.col("line_id"), job)
    return warehouse.table(catalog.LIVE_DAYS).read()


def stream_indicator_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged bars and return the volume anomaly, oversold and overbought alerts."""
    warehouse = Warehouse.scratch(spark)
    job = partial(live_tables.maintain_alerts, warehouse)
    replay(read_input(spark, data_dir, "staged_bars"), F.col("line_id"), job)
    return warehouse.table(catalog.ALERTS).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged bars and return data quality violation counts per run and symbol."""
    warehouse = Warehouse.scratch(spark)
    job = partial(live_tables.monitor_quality, warehouse)
    replay(read_input(spark, data_dir, "staged_bars"), F.col("line_id"), job)
    return warehouse.table(catalog.QUALITY_COUNTS).read()
