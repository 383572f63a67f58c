"""Read the warehouse's star schema for analysis, falling back to the latest snapshot."""

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.catalog import DIM_ASSET, FACT_HOURLY, STAR, TableSpec
from candlehouse.jobs.history import read_bars
from candlehouse.operators.facts import build_hourly_fact
from candlehouse.operators.rows import conform_to_schema
from candlehouse.session import run_concurrently
from candlehouse.sources.snapshots import NoSnapshotError
from candlehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StarReadResult(NamedTuple):
    """Star schema tables keyed by name, and their source: 'warehouse' or 'snapshot'."""

    tables: dict[str, DataFrame]
    source: str


def read_hourly(
    warehouse: Warehouse,
    first_key: int,
    last_key: int,
    asset_keys: Collection[int] | None = None,
    spec: TableSpec = FACT_HOURLY,
) -> DataFrame:
    """Read hourly facts for an inclusive ``date_key`` range, optionally filtered by asset."""
    df = warehouse.table(spec).read_days(first_key, last_key)
    return (
        df
        if asset_keys is None
        else df.filter(F.col("asset_key").isin(list(asset_keys)))
    )


def read_latest_snapshot(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the latest snapshot. If it is incremental, rebuild the full hourly fact from history."""
    tables = warehouse.snapshots.read()
    if warehouse.snapshots.history() is not None:
        tables[FACT_HOURLY.name] = build_hourly_fact(
            read_bars(warehouse), tables[DIM_ASSET.name]
        )
    return tables


def read_star(
    warehouse: Warehouse, specs: Sequence[TableSpec] = STAR
) -> StarReadResult:
    """Read star schema tables. If any is unreadable, read them all from the latest snapshot.

    The two sources are never mixed because their keys may be inconsistent. Counting rows opens
    every Parquet footer, which detects corrupt and truncated files without scanning the data.
    """
    try:
        tables = {spec.name: warehouse.read(spec.name) for spec in specs}
        run_concurrently(warehouse.spark, *(df.count for df in tables.values()))
        return StarReadResult(tables, "warehouse")
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        log.warning("falling back on the newest snapshot: %s", error)
    snapshot = read_latest_snapshot(warehouse)
    if missing_tables := [spec.name for spec in specs if spec.name not in snapshot]:
        raise NoSnapshotError(f"the newest snapshot lacks {missing_tables}")
    conformed = {
        spec.name: conform_to_schema(snapshot[spec.name], spec.schema) for spec in specs
    }
    return StarReadResult(conformed, "snapshot")
