"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from candlehouse import catalog, schemas
from candlehouse.jobs import (
    extract,
    load,
    maintenance,
    summaries,
    train,
    transform,
    validate,
)
from candlehouse.jobs.backfill import backfill
from candlehouse.jobs.daily_run import DailyRun
from candlehouse.jobs.profile import profile_snapshot
from candlehouse.jobs.reporting import REPORTS, run_report
from candlehouse.session import build_session
from candlehouse.sources.inputs import read_input, read_inputs
from candlehouse.sources.snapshots import list_run_timestamps
from candlehouse.sources.tables import KeyViolationError
from candlehouse.sources.warehouse import Warehouse, register_views
from candlehouse.streaming import live_tables
from candlehouse.streaming.inbox import read_inbox_stream

log = logging.getLogger(__name__)

# A command returns an exit status, a DataFrame to show or write, or None.
Command = Callable[[SparkSession, Namespace], int | DataFrame | None]


def _run_pipeline(spark: SparkSession, args: Namespace) -> int:
    """Take one run, or all pending ones, from raw documents to the audited warehouse."""
    job = DailyRun.from_folder(Warehouse(spark, args.warehouse), args.data)
    statuses = {args.run: job.process(args.run)} if args.run else job.catch_up()
    for run_ts, status in statuses.items():
        print(run_ts, status)
    return int("FAILED" in statuses.values())


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive and stage both feeds of a run."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = read_inputs(spark, args.data, "chart_payloads", "sentiment_payloads")
    extract.extract_feeds(warehouse, *feeds, [args.run], args.symbols)
    return extract.delivery_summary(warehouse, [args.run])


def _retry_symbols(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract some symbols of a run again, leaving the other symbols and the scores alone."""
    warehouse = Warehouse(spark, args.warehouse)
    payloads = read_input(spark, args.data, "chart_payloads")
    extract.retry_symbols(warehouse, payloads, [args.run], args.symbols)
    return extract.delivery_summary(warehouse, [args.run])


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Check a staged run, and fail with its first error."""
    validate.validate_run(Warehouse(spark, args.warehouse), args.run)


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Check a staged run, add it to the history and write its star snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    validate.validate_run(warehouse, args.run)
    transform.transform_run(
        warehouse, args.run, read_input(spark, args.data, "asset_list")
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay the runs of the staged input tables and write a snapshot of the whole history."""
    warehouse = Warehouse(spark, args.warehouse)
    changes = backfill(
        warehouse, *read_inputs(spark, args.data, "staged_bars", "staged_sentiment")
    )
    for latest_run_ts in list_run_timestamps(changes)[-1:]:
        transform.snapshot_history(
            warehouse, latest_run_ts, read_input(spark, args.data, "asset_list")
        )
    return changes.orderBy("run_ts")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Upsert the newest snapshot, and with it every transformed run, into the warehouse."""
    load.load_snapshot(Warehouse(spark, args.warehouse), args.run)


def _refresh_summaries(spark: SparkSession, args: Namespace) -> None:
    """Recompute one stored summary, or all of them."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.summary:
        summaries.refresh_summary(warehouse, args.summary)
    else:
        summaries.refresh_summaries(warehouse)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and store the sentiment classifier on the newest snapshot."""
    result = train.train_from_snapshot(Warehouse(spark, args.warehouse))
    print("hold-out accuracy", result.accuracy)


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the statistical profiles of the newest snapshot."""
    return profile_snapshot(Warehouse(spark, args.warehouse))


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Change the hourly fact's layout, or give an old daily fact its model columns."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.migration == "model-columns":
        print("added", maintenance.add_model_columns(warehouse))
        return
    if args.old_facts:
        legacy_facts = spark.read.schema(schemas.FACT_HOURLY).parquet(args.old_facts)
        maintenance.partition_hourly(warehouse, legacy_facts)
    elif args.migration == "partition-hourly":
        hourly_facts = warehouse.read(catalog.FACT_HOURLY.name)
        maintenance.partition_hourly(
            warehouse, hourly_facts, catalog.FACT_HOURLY.layout
        )
    else:
        maintenance.cluster_hourly(warehouse)


def _import_legacy_warehouse(spark: SparkSession, args: Namespace) -> int:
    """Start an empty warehouse from the assets, daily facts and summary of an older one."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.stored_tables():
        log.error("%s already has tables", args.warehouse)
        return 1
    legacy_tables = ("stored_assets", "stored_daily_facts", "stored_monthly_volatility")
    maintenance.take_over(warehouse, *read_inputs(spark, args.data, *legacy_tables))
    maintenance.add_model_columns(warehouse)
    return 0


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Fold every table's corrections and small writes into their partitions."""
    for name, count in maintenance.compact_tables(
        Warehouse(spark, args.warehouse)
    ).items():
        print(name, count)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    scores_warehouse = Warehouse(spark, args.scores_from or args.warehouse)
    scores = scores_warehouse.table(catalog.SCORE_HISTORY)
    daily_bars_job = partial(live_tables.maintain_daily_bars, read_scores=scores.read)
    job, schema = {
        "payloads": (live_tables.ingest_payloads, schemas.CHART_PAYLOADS),
        "daily-bars": (daily_bars_job, schemas.STAGED_BARS),
        "alerts": (live_tables.maintain_alerts, schemas.STAGED_BARS),
        "quality": (live_tables.monitor_quality, schemas.STAGED_BARS),
    }[args.stream]
    job(
        warehouse, read_inbox_stream(spark, args.inbox, schema), every=args.every
    ).awaitTermination()


def _list_superseded_dirs(spark: SparkSession, args: Namespace) -> None:
    """List the tables' data folders that are no longer in use, for storage housekeeping."""
    for table in Warehouse(spark, args.warehouse).stored_tables():
        for data_dir in table.superseded_folders():
            print(data_dir)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, cube view or profile on the warehouse."""
    return run_report(Warehouse(spark, args.warehouse), args.report, **args.parameters)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    register_views(Warehouse(spark, args.warehouse).read_all())
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    return args.query(spark, args.data)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"candlehouse.plans.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ArgumentTypeError(f"candlehouse.plans has no query {name}") from error


_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--data": {"required": True, "help": "the folder of input tables"},
    "--output": {
        "help": "a new folder to write the result to as Parquet, instead of showing it"
    },
    "--run": {"help": "a run stamp, such as 20260705T020000"},
    "--symbols": {"nargs": "+", "help": "stage only these symbols"},
    "--summary": {"choices": list(summaries.SUMMARIES)},
    "--old-facts": {
        "help": "Parquet hourly facts that are to replace the warehouse's own"
    },
    "--inbox": {
        "required": True,
        "help": "the folder in which documents or staged bars arrive",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', once caught up"
    },
    "--scores-from": {
        "help": "another warehouse, whose scores the daily bars are to get"
    },
    "--parameters": {
        "type": json.loads,
        "default": {},
        "help": "the report's, as a JSON object",
    },
    "report": {
        "choices": list(REPORTS),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "run": {"help": "a run stamp, such as 20260705T020000"},
    "symbols": {"nargs": "+", "help": "the symbols to extract again"},
    "statement": {"help": "a query in Spark SQL"},
    "query": {
        "type": _resolve_query,
        "help": "a module and name: reports.monthly_volatility",
    },
    "migration": {"choices": ["partition-hourly", "cluster-hourly", "model-columns"]},
    "stream": {"choices": ["payloads", "daily-bars", "alerts", "quality"]},
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "run": (_run_pipeline, ("--warehouse", "--data", "--run")),
    "extract": (_extract, ("run", "--warehouse", "--data", "--symbols", "--output")),
    "retry": (_retry_symbols, ("run", "symbols", "--warehouse", "--data", "--output")),
    "validate": (_validate, ("run", "--warehouse")),
    "transform": (_transform, ("run", "--warehouse", "--data")),
    "backfill": (_backfill, ("--warehouse", "--data", "--output")),
    "load": (_load, ("--warehouse", "--run")),
    "refresh": (_refresh_summaries, ("--warehouse", "--summary")),
    "train": (_train, ("--warehouse",)),
    "profile": (_profile, ("--warehouse", "--output")),
    "migrate": (_migrate, ("migration", "--warehouse", "--old-facts")),
    "take-over": (_import_legacy_warehouse, ("--warehouse", "--data")),
    "compact": (_compact, ("--warehouse",)),
    "stream": (
        _stream,
        ("stream", "--warehouse", "--inbox", "--every", "--scores-from"),
    ),
    "superseded": (_list_superseded_dirs, ("--warehouse",)),
    "report": (_report, ("report", "--warehouse", "--parameters", "--output")),
    "sql": (_sql, ("statement", "--warehouse", "--output")),
    "query": (_query, ("query", "--data", "--output")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="candlehouse", description="A market-data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if data is invalid or missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlehouse").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (validate.DataQualityError, KeyViolationError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if not isinstance(result, DataFrame):
        return result or 0
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0
