"""Ingestion plans: fetch requests, raw payloads, CSV exports, snapshots and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse.jobs import extract
from candlehouse.operators import charts, quality
from candlehouse.operators.bars import sanitize_bars
from candlehouse.schemas import STAGED_BARS
from candlehouse.sources.feeds import recorded_source
from candlehouse.sources.inputs import read_input, read_inputs
from candlehouse.sources.scratch import create_scratch_folder
from candlehouse.sources.snapshots import RunSnapshots, read_latest, list_run_timestamps
from candlehouse.sources.warehouse import Warehouse


def plan_fetch_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's date range into non-overlapping requests for every listed symbol."""
    return charts.plan_requests(
        *read_inputs(spark, data_dir, "extract_runs", "asset_list")
    )


def range_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all planned chunks from the recorded feed and return the outcome per run and symbol."""
    schedule, assets, payloads = read_inputs(
        spark, data_dir, "extract_runs", "asset_list", "chart_payloads"
    )
    recorded_runs = schedule.join(
        payloads.select("run_ts").distinct(), "run_ts", "left_semi"
    )
    warehouse = Warehouse.scratch(spark)
    return extract.fetch_prices(
        warehouse, recorded_runs, assets, recorded_source(payloads)
    )


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid price payloads and return their request keys and rejection reasons."""
    payloads = read_input(spark, data_dir, "chart_payloads")
    quarantine = Warehouse.scratch(spark).rejected_charts
    quarantine.write(
        charts.rejected_charts(charts.parse_charts(payloads)),
        list_run_timestamps(payloads),
    )
    return quarantine.read().select(*charts.REQUEST_KEY, "reason")


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage price payloads as CSV and read back one bar per run, symbol and timestamp."""
    payloads = read_input(spark, data_dir, "chart_payloads")
    warehouse = Warehouse.scratch(spark)
    extract.stage_prices(warehouse, payloads, list_run_timestamps(payloads))
    bars = warehouse.staged_bars.read()
    return bars.select("run_ts", "symbol", *bars.drop("run_ts", "symbol").columns)


def extract_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sentiment payloads as CSV and read back one score per run and date."""
    payloads = read_input(spark, data_dir, "sentiment_payloads")
    warehouse = Warehouse.scratch(spark)
    extract.stage_scores(warehouse, payloads, list_run_timestamps(payloads))
    return warehouse.staged_scores.read()


def archive_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both feeds' raw payloads by run and return the archived counts and sizes."""
    feeds = read_inputs(spark, data_dir, "chart_payloads", "sentiment_payloads")
    warehouse = Warehouse.scratch(spark)
    extract.archive_feeds(warehouse, *feeds, list_run_timestamps(*feeds))
    return extract.archive_summary(warehouse)


def _build_extracted_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    feeds = read_inputs(spark, data_dir, "chart_payloads", "sentiment_payloads")
    warehouse = Warehouse.scratch(spark)
    extract.extract_feeds(warehouse, *feeds, list_run_timestamps(*feeds))
    return warehouse


def extract_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and stage both feeds, returning the row count and date range per run and series."""
    return extract.delivery_summary(_build_extracted_warehouse(spark, data_dir))


def failed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and stage both feeds, returning each symbol or feed with no data and the reason."""
    return extract.failed_series(_build_extracted_warehouse(spark, data_dir))


def scan_bar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived CSV lines to files and parse them as bars, flagging malformed lines."""
    export_dir = f"{create_scratch_folder(spark, 'exports')}/files"
    read_input(spark, data_dir, "bar_csv_lines").select("line").write.text(export_dir)
    return extract.scan_exports(Warehouse.scratch(spark), export_dir, "\n").drop(
        "source_file"
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one snapshot of staged bars per run and read the latest complete snapshot."""
    bars = read_input(spark, data_dir, "staged_bars")
    snapshot_dir = create_scratch_folder(spark, "snapshots")
    RunSnapshots(spark, snapshot_dir, STAGED_BARS).write(
        sanitize_bars(bars), list_run_timestamps(bars)
    )
    return read_latest(spark, snapshot_dir, STAGED_BARS)


def _compute_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_tallies(
        *read_inputs(spark, data_dir, "staged_bars", "staged_sentiment")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the ten data quality checks per staged run."""
    return quality.quality_report(_compute_quality_counts(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged run's quality gate result and its first blocking check, if any."""
    gate_results = quality.gate_verdicts(_compute_quality_counts(spark, data_dir))
    return gate_results.select(
        "run_ts", "passed", "failed_check", "violations", "warnings"
    )
