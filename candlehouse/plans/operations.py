"""Warehouse operations: the daily job, crash recovery, backfills, audits and migrations."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse import catalog
from candlehouse.jobs import history, maintenance
from candlehouse.jobs.audit import audit_staged_runs
from candlehouse.jobs.backfill import backfill, replay_bars
from candlehouse.jobs.daily_run import DailyRun, FetchedFeeds
from candlehouse.jobs.extract import fetch_outcomes
from candlehouse.jobs.load import load_snapshot
from candlehouse.jobs.summaries import refresh_summaries
from candlehouse.jobs.transform import snapshot_history
from candlehouse.operators.bars import get_latest_bars, filter_usable_bars
from candlehouse.operators.facts import denormalize, build_hourly_fact, with_asset_key
from candlehouse.operators.reports import control_totals
from candlehouse.plans.common import build_transformed_warehouse
from candlehouse.plans.star import DAILY_COLUMNS, HOURLY_COLUMNS, dim_asset, fact_hourly
from candlehouse.schemas import AUDIT_HISTORY, DAY_KEY, PREDICTION
from candlehouse.session import run_concurrently
from candlehouse.sources.feeds import recorded_source
from candlehouse.sources.inputs import read_input, read_inputs
from candlehouse.sources.scratch import materialize
from candlehouse.sources.snapshots import list_run_timestamps
from candlehouse.sources.warehouse import Warehouse

_AUDIT_METRICS = (
    "rows_extracted_ohlcv",
    "rows_extracted_fng",
    "rows_transformed",
    "hourly_total",
    "daily_total",
)


class _SimulatedCrash(BaseException):
    """Simulates a process crash. Extends ``BaseException`` to bypass the job's error handling."""


def _read_daily_with_bar_counts(warehouse: Warehouse) -> DataFrame:
    """Read the daily fact with asset symbols and the hourly row count for each asset-day."""
    star_tables = {spec.name: warehouse.table(spec).read() for spec in catalog.STAR}
    join_keys = list(catalog.FACT_DAILY.keys)
    bar_counts = (
        star_tables[catalog.FACT_HOURLY.name]
        .groupBy(join_keys)
        .agg(F.expr("count(*) AS bars"))
    )
    return denormalize(star_tables, [catalog.DIM_ASSET]).join(
        bar_counts, join_keys, "left"
    )


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw payloads to warehouse load and return audit metrics per run."""
    warehouse = Warehouse.scratch(spark)
    DailyRun.from_folder(warehouse, data_dir).catch_up()
    return (
        warehouse.table(catalog.AUDIT)
        .read()
        .select("run_ts", "run_id", "status", *_AUDIT_METRICS)
    )


def fetch_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end, fetching from recorded feeds, and return metrics per run."""
    job = DailyRun.from_folder(Warehouse.scratch(spark), data_dir)
    recorded_payloads = job.feeds.chart_payloads, job.feeds.sentiment_payloads
    fetched_feeds = FetchedFeeds(*map(recorded_source, recorded_payloads))
    replace(job, schedule=job.feeds.due(job.schedule), feeds=fetched_feeds).catch_up()

    fetches_by_run = fetch_outcomes(job.warehouse).groupBy("run_ts")
    fetch_counts = fetches_by_run.agg(
        F.expr("sum(chunks) AS asked"), F.expr("count_if(status != 'ok') AS bad")
    )
    audit_df = job.warehouse.table(catalog.AUDIT).read()
    return audit_df.join(fetch_counts, "run_ts", "left").selectExpr(
        "run_ts",
        "run_id",
        "status",
        "nullif(error_message, '') AS failed_check",
        "coalesce(asked, 0) AS requests",
        "coalesce(bad, 0) AS failed_symbols",
        *_AUDIT_METRICS,
    )


def backfill_then_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and load staged runs, then process raw payloads and return the final daily fact."""
    job = DailyRun.from_folder(Warehouse.scratch(spark), data_dir)
    staged_inputs = read_inputs(spark, data_dir, "staged_bars", "staged_sentiment")
    for latest_run_ts in list_run_timestamps(backfill(job.warehouse, *staged_inputs))[
        -1:
    ]:
        snapshot_history(job.warehouse, latest_run_ts, job.assets)
        load_snapshot(job.warehouse)
        refresh_summaries(job.warehouse)
    job.catch_up()
    return (
        _read_daily_with_bar_counts(job.warehouse)
        .select(*DAILY_COLUMNS, "bars")
        .drop("asset_key")
    )


def resume_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between the last passing run's two fact loads, then restart the job.

    Returns the final daily fact with the hourly row count for each asset-day.
    """
    job = DailyRun.from_folder(Warehouse.scratch(spark), data_dir)
    passing_runs = [
        run.run_ts for run in job.stage(job.pending()) if run.status == "SUCCESS"
    ]

    def crash_after_hourly_load(run_ts: str, table: str) -> None:
        if run_ts == passing_runs[-1] and table == catalog.FACT_HOURLY.name:
            raise _SimulatedCrash

    with suppress(_SimulatedCrash):
        replace(job, on_loaded=crash_after_hourly_load).catch_up()

    warehouse = Warehouse(spark, job.warehouse.root)
    DailyRun.from_folder(warehouse, data_dir).catch_up()
    return _read_daily_with_bar_counts(warehouse).select(
        "symbol",
        "date_key",
        "close",
        "volume",
        "daily_return",
        "rsi_14",
        "fng_value",
        "bars",
    )


def audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all staged runs, including failures, to the existing audit log and return the log."""
    warehouse = Warehouse.scratch(spark)
    audit_table = warehouse.table(catalog.AUDIT)
    audit_table.append(read_input(spark, data_dir, "audit_history"))
    audit_staged_runs(
        warehouse,
        *read_inputs(
            spark, data_dir, "extract_runs", "staged_bars", "staged_sentiment"
        ),
    )
    return (
        audit_table.read()
        .select(AUDIT_HISTORY.names)
        .drop("duration_seconds", "created_at")
    )


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staged runs through the quality gate into an empty bar table.

    Returns the change counts for each run.
    """
    staged_inputs = read_inputs(spark, data_dir, "staged_bars", "staged_sentiment")
    return replay_bars(Warehouse.scratch(spark), *staged_inputs)


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prior runs, apply the latest run incrementally and return the daily rows it rewrote."""
    staged_bars = read_input(spark, data_dir, "staged_bars")
    is_latest_run = F.col("run_ts") == F.lit(
        staged_bars.agg(F.max("run_ts")).first()[0]
    )
    prior_bars = staged_bars.filter(~is_latest_run)
    latest_run_bars = staged_bars.filter(is_latest_run)
    warehouse = Warehouse.scratch(spark)
    daily_table = warehouse.table(catalog.DAY_HISTORY)

    history.apply_bars(warehouse, prior_bars)
    existing_keys = daily_table.read().selectExpr(*DAY_KEY, "false AS is_new")
    history.apply_bars(warehouse, latest_run_bars)

    refresh_start_dates = (
        filter_usable_bars(latest_run_bars)
        .groupBy("symbol")
        .agg(F.expr("min(date) AS since"))
    )
    refreshed_df = (
        daily_table.read().join(refresh_start_dates, "symbol").filter("date >= since")
    )
    return refreshed_df.join(existing_keys, list(DAY_KEY), "left").selectExpr(
        *DAY_KEY,
        "close",
        "volume",
        "daily_return",
        "volatility_7d",
        "ma7",
        "ma30",
        "rsi_14",
        "volume_zscore",
        "coalesce(is_new, true) AS is_new",
    )


def _compute_yearly_totals(warehouse: Warehouse) -> DataFrame:
    year = F.expr(catalog.BY_YEAR["year"]).alias("year")
    return control_totals(warehouse.read(catalog.FACT_HOURLY.name), year, "asset_key")


def partition_hourly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the legacy hourly fact by year and return control totals per year and asset."""
    warehouse = Warehouse.scratch(spark)
    legacy_df = read_input(spark, data_dir, "stored_hourly_facts")
    maintenance.partition_hourly(warehouse, legacy_df, catalog.BY_YEAR)
    return _compute_yearly_totals(warehouse)


def cluster_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the legacy hourly fact by asset and time, returning control totals per asset-day."""
    warehouse = Warehouse.scratch(spark)
    legacy_df = read_input(spark, data_dir, "stored_hourly_facts")
    maintenance.copy_hourly_by_asset(warehouse, legacy_df)
    totals = control_totals(
        warehouse.read(catalog.HOURLY_BY_ASSET.name), "asset_key", "date_key"
    )
    return totals.drop("sum_close")


def upsert_hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current bars into the legacy hourly fact and return each row with its merge action."""
    warehouse = Warehouse.scratch(spark)
    legacy_df = read_input(spark, data_dir, "stored_hourly_facts")
    batch, _ = run_concurrently(
        spark,
        lambda: materialize(fact_hourly(spark, data_dir)),
        lambda: maintenance.partition_hourly(warehouse, legacy_df),
    )
    return maintenance.merge_hourly(warehouse, batch).select(*HOURLY_COLUMNS, "action")


def maintain_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition and cluster the legacy hourly fact, then upsert two batches.

    Returns control totals per year and asset.
    """
    warehouse = Warehouse.scratch(spark)
    legacy_df, staged_bars = read_inputs(
        spark, data_dir, "stored_hourly_facts", "staged_bars"
    )
    maintenance.partition_hourly(warehouse, legacy_df, catalog.BY_YEAR)
    maintenance.cluster_hourly(warehouse)
    join_keys = ["year", "asset_key"]
    migrated_counts = _compute_yearly_totals(warehouse).selectExpr(
        *join_keys, "row_count AS migrated_rows"
    )

    assets = dim_asset(spark, data_dir)
    bars = materialize(
        with_asset_key(get_latest_bars(staged_bars), assets).drop("line_id", "symbol")
    )
    is_latest_run = F.col("run_ts") == F.lit(
        staged_bars.agg(F.max("run_ts")).first()[0]
    )
    for batch in (bars.filter(~is_latest_run), bars.filter(is_latest_run)):
        maintenance.merge_hourly(warehouse, build_hourly_fact(batch, assets))
    totals = migrated_counts.join(_compute_yearly_totals(warehouse), join_keys, "full")
    return totals.fillna(0, ["migrated_rows", "row_count"])


def upgrade_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy warehouse and load the current star schema into it.

    Returns each daily fact row with its merge action.
    """
    warehouse = Warehouse.scratch(spark)
    legacy_tables = ("stored_assets", "stored_daily_facts", "stored_monthly_volatility")
    maintenance.take_over(warehouse, *read_inputs(spark, data_dir, *legacy_tables))
    daily_df = maintenance.upgrade(
        build_transformed_warehouse(spark, data_dir, warehouse=warehouse)
    )
    enriched_df = daily_df.join(
        warehouse.read(catalog.DIM_ASSET.name), "asset_key", "left"
    )
    ordered_columns = dict.fromkeys(
        ["asset_key", "date_key", "symbol", "name", *DAILY_COLUMNS]
    )
    return enriched_df.select(*ordered_columns, PREDICTION, "action")
