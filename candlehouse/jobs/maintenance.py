"""Migrations and maintenance for warehouse tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse import catalog
from candlehouse.catalog import FACT_DAILY, FACT_HOURLY, PartitionSpec, TableSpec
from candlehouse.functions.dates import date_key, utc_date
from candlehouse.jobs.load import load_snapshot
from candlehouse.jobs.summaries import refresh_summaries, store_summary
from candlehouse.ml.sentiment import predict
from candlehouse.operators.dimensions import build_time_dimension
from candlehouse.schemas import ANOMALY_FLAG, MODEL_COLUMNS
from candlehouse.session import run_concurrently
from candlehouse.sources.warehouse import Warehouse


def partition_hourly(
    warehouse: Warehouse,
    hourly_facts: DataFrame,
    partition_spec: PartitionSpec | None = None,
) -> None:
    """Overwrite the hourly fact with the given rows as is, partitioned by ``date_key`` year.

    If ``partition_spec`` is omitted, the table keeps its partitioning (initially year and month).
    Duplicate bars from earlier loads remain until the next merge or load deduplicates them.
    """
    with_date_key = hourly_facts.withColumn(
        "_day", utc_date("datetime_utc")
    ).withColumn("_key", date_key("_day"))
    month_mismatch = "_key DIV 100 != date_key DIV 100"
    warehouse.table(FACT_HOURLY).adopt(
        with_date_key, layout=partition_spec, misfiled=month_mismatch
    )


def cluster_hourly(warehouse: Warehouse) -> None:
    """Rewrite each hourly fact partition sorted by asset and time, without changing any rows.

    Parquet statistics then enable data skipping by asset or date. Ranges are balanced by row count
    with ``fact_key`` as the tiebreaker, so a large asset, or even one bar's duplicates, spans files.
    """
    warehouse.table(FACT_HOURLY).replace(warehouse.read(FACT_HOURLY.name))


def copy_hourly_by_asset(warehouse: Warehouse, hourly_facts: DataFrame) -> None:
    """Write the given rows as is to an unpartitioned table, globally sorted by asset and time."""
    sort_cols = (*FACT_HOURLY.order, FACT_HOURLY.surrogate)
    clustered = hourly_facts.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    warehouse.table(catalog.HOURLY_BY_ASSET).replace(clustered, arranged=True)


def compact_tables(warehouse: Warehouse) -> dict[str, int]:
    """Compact corrections and small files, and return the rewritten partition count per table."""
    return {
        table.spec.name: len(table.compact()) for table in warehouse.stored_tables()
    }


def merge_hourly(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert bars into the hourly fact and return the table with each row's merge ``action``.

    Existing bars are deduplicated first, keeping the last loaded. The action is 'inserted',
    'updated' or 'kept'. The batch is read more than once, so it should be materialized.
    """
    previous_max_key = _get_last_fact_key(warehouse, FACT_HOURLY)
    warehouse.table(FACT_HOURLY).upsert(batch)
    return _with_merge_actions(warehouse, FACT_HOURLY, batch, previous_max_key)


def take_over(
    warehouse: Warehouse,
    assets: DataFrame,
    daily_facts: DataFrame,
    monthly_volatility: DataFrame,
) -> None:
    """Bootstrap an empty warehouse from legacy tables with a different asset list and schema.

    Legacy asset keys are preserved and never reassigned to a new symbol, including orphan keys
    that appear only in the facts.
    """
    max_asset_key = (
        assets.select("asset_key")
        .union(daily_facts.select("asset_key"))
        .agg(F.max("asset_key"))
    )
    metadata = {"reserved_keys": max_asset_key.first()[0] or 0}
    date_parts = "date_key DIV 10000, date_key DIV 100 % 100, date_key % 100"
    date_keys = daily_facts.select("date_key").distinct()
    dates = date_keys.selectExpr(
        f"date(try_make_timestamp_ntz({date_parts}, 0, 0, 0)) AS date"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(catalog.DIM_ASSET).replace(assets, marks=metadata),
        lambda: warehouse.table(catalog.DIM_TIME).replace(
            build_time_dimension(dates.dropna())
        ),
        lambda: warehouse.table(replace(FACT_DAILY, schema=daily_facts.schema)).adopt(
            daily_facts
        ),
        lambda: store_summary(warehouse, "monthly_volatility", monthly_volatility),
    )


def upgrade(warehouse: Warehouse) -> DataFrame:
    """Migrate to the current schema, load the latest snapshot and refresh the summaries.

    Returns the daily fact with each row's merge ``action``, as in ``merge_hourly``.
    """
    add_model_columns(warehouse)
    previous_max_key = _get_last_fact_key(warehouse, FACT_DAILY)
    load_snapshot(warehouse)
    refresh_summaries(warehouse)
    loaded_facts = warehouse.snapshots.read()[FACT_DAILY.name]
    return _with_merge_actions(warehouse, FACT_DAILY, loaded_facts, previous_max_key)


def _get_last_fact_key(warehouse: Warehouse, spec: TableSpec) -> int:
    return warehouse.table(spec).marks().get("last_key", 0)


def _with_merge_actions(
    warehouse: Warehouse, spec: TableSpec, batch: DataFrame, previous_max_key: int
) -> DataFrame:
    """Add the merge ``action``. Inserts are identified by ``fact_key`` and skip the batch join."""
    facts = warehouse.table(spec).read()
    is_new = F.col("fact_key") > previous_max_key
    batch_keys = batch.selectExpr(*spec.keys, "'updated' AS action")
    existing = (
        facts.filter(~is_new)
        .join(batch_keys, list(spec.keys), "left")
        .fillna("kept", ["action"])
    )
    merged = existing.unionByName(
        facts.filter(is_new).withColumn("action", F.lit("inserted"))
    )
    return merged.select(*spec.schema.names, "action")


def add_model_columns(warehouse: Warehouse) -> list[str]:
    """Add any missing model columns to the daily fact and return their names."""
    return warehouse.table(FACT_DAILY).add_columns(MODEL_COLUMNS)


def mark_latest_days_unscored(warehouse: Warehouse) -> None:
    """Reset only the model columns of each asset's latest day to their unscored defaults."""
    table = warehouse.table(FACT_DAILY)
    latest_days = (
        table.read().groupBy("asset_key").agg(F.expr("max(date_key) AS date_key"))
    )
    batch = predict(latest_days.withColumn(ANOMALY_FLAG, F.lit(False)), model=None)
    table.upsert(batch, checked=True)
