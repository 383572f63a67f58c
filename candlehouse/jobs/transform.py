"""Transform bars and scores into a star schema snapshot with four dimensions and two fact tables.

Snapshot values are unrounded. An additional ``scores`` table keeps the provider's original labels.
"""

from functools import partial

from pyspark.sql import DataFrame

from candlehouse import catalog
from candlehouse.functions.dates import utc_date
from candlehouse.jobs import history
from candlehouse.ml.anomalies import flag_anomalies
from candlehouse.ml.sentiment import load_model, predict
from candlehouse.operators import dimensions
from candlehouse.operators.bars import (
    get_latest_bars,
    daily_bars,
    newest_by_day,
    newest_by_month,
    filter_usable_bars,
)
from candlehouse.operators.facts import (
    build_daily_fact,
    build_hourly_fact,
    with_asset_key,
    with_fact_key,
)
from candlehouse.operators.indicators import with_indicators
from candlehouse.operators.sentiment import attach_sentiment, get_latest_scores
from candlehouse.session import run_concurrently
from candlehouse.sources.scratch import materialize
from candlehouse.sources.warehouse import Warehouse

SCORES = "scores"


class _SnapshotWriter:
    """Writes each table of a snapshot once, then reads it back to build downstream tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._draft = warehouse.snapshots.draft()
        self._assets: DataFrame | None = None

    def write_lookups(self, scores: DataFrame) -> None:
        self._draft.write(
            SCORES, scores.select("date", "fng_value", "fng_classification")
        )
        self._draft.write(
            catalog.DIM_SENTIMENT.name,
            dimensions.build_sentiment_dimension(self._spark),
        )
        self._draft.write(
            catalog.DIM_TREND.name, dimensions.build_trend_dimension(self._spark)
        )

    def write_assets(self, listed: DataFrame, observed_symbols: DataFrame) -> DataFrame:
        """Write the asset dimension and return one row per symbol for fact key lookups."""
        table = self._warehouse.table(catalog.DIM_ASSET)
        name = catalog.DIM_ASSET.name
        if (max_reserved_key := table.marks().get("reserved_keys")) is not None:
            incoming = dimensions.asset_dimension(listed, observed_symbols)
            merged = dimensions.merge_legacy_assets(
                table.read(), incoming, max_reserved_key
            )
            self._assets = dimensions.dedup_by_symbol(self._draft.write(name, merged))
        else:
            if table.exists():
                listed = dimensions.reconcile_asset_dimension(listed, table.read())
            self._assets = self._draft.write(
                name, dimensions.asset_dimension(listed, observed_symbols)
            )
        return self._assets

    def write_hourly(self, bars: DataFrame, assets: DataFrame) -> DataFrame:
        return self._draft.write(
            catalog.FACT_HOURLY.name, with_fact_key(build_hourly_fact(bars, assets))
        )

    def write_daily(self, daily_df: DataFrame, models: bool) -> None:
        scores = self._draft.tables[SCORES]
        assets = self._assets

        def write_time_dimension() -> None:
            self._draft.write(
                catalog.DIM_TIME.name, dimensions.build_time_dimension(daily_df, scores)
            )

        def write_daily_fact() -> None:
            enriched = attach_sentiment(
                flag_anomalies(daily_df) if models else daily_df, scores
            )
            if models:
                enriched = predict(
                    enriched, load_model(self._spark, self._warehouse.model_path)
                )
            self._draft.write(
                catalog.FACT_DAILY.name,
                with_fact_key(build_daily_fact(enriched, assets)),
            )

        run_concurrently(self._spark, write_time_dimension, write_daily_fact)

    def publish(self, run_ts: str, **revisions: int | None) -> None:
        self._warehouse.snapshots.publish(run_ts, self._draft, **revisions)


def rebuild_star(
    warehouse: Warehouse,
    run_ts: str,
    staged_bars: DataFrame,
    staged_scores: DataFrame,
    listed: DataFrame,
    *,
    hourly: bool = True,
    models: bool = True,
) -> None:
    """Build a snapshot from scratch from any number of staged runs.

    ``hourly=False`` omits the hourly fact and ``models=False`` omits the two model columns. Loading
    the snapshot leaves omitted tables and columns unchanged. History tables are not updated: to
    bootstrap a warehouse for incremental daily runs, use a backfill and ``snapshot_history``.
    """
    writer = _SnapshotWriter(warehouse)

    def build_daily_from_hourly_fact() -> DataFrame:
        # The written fact also acts as a checkpoint, so bars are deduplicated only once.
        assets = writer.write_assets(listed, filter_usable_bars(staged_bars))
        dedup_by_month = partial(newest_by_month, series="asset_key")
        bars = get_latest_bars(with_asset_key(staged_bars, assets), dedup_by_month)
        facts = writer.write_hourly(bars, assets)
        daily_df = daily_bars(
            facts.withColumn("date", utc_date("datetime_utc")), "asset_key"
        )
        with_symbol = daily_df.join(
            assets.select("asset_key", "symbol"), "asset_key"
        ).drop("asset_key")
        return materialize(with_indicators(with_symbol))

    def build_daily_from_staged_bars() -> DataFrame:
        bars = get_latest_bars(staged_bars, newest_by_day)
        daily_df = materialize(with_indicators(daily_bars(bars)))
        writer.write_assets(listed, daily_df)
        return daily_df

    daily_df, _ = run_concurrently(
        warehouse.spark,
        build_daily_from_hourly_fact if hourly else build_daily_from_staged_bars,
        lambda: writer.write_lookups(get_latest_scores(staged_scores)),
    )
    writer.write_daily(daily_df, models)
    writer.publish(run_ts)


def transform_run(warehouse: Warehouse, run_ts: str, listed: DataFrame) -> None:
    """Merge a validated run's staged data into the history tables and publish its snapshot."""
    staged_revision = _staged_revision(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: history.apply_bars(warehouse, warehouse.staged_bars.read([run_ts])),
        lambda: history.store_scores(warehouse, warehouse.staged_scores.read([run_ts])),
    )
    snapshot_history(warehouse, run_ts, listed, staged_revision)


def is_transformed(warehouse: Warehouse, run_ts: str) -> bool:
    """Return whether the run has a snapshot and no data has been staged since."""
    return warehouse.snapshots.staged(run_ts) == _staged_revision(warehouse)


def _staged_revision(warehouse: Warehouse) -> int:
    return warehouse.staged_bars.revision() + warehouse.staged_scores.revision()


def snapshot_history(
    warehouse: Warehouse,
    run_ts: str,
    listed: DataFrame,
    staged_revision: int | None = None,
) -> None:
    """Build the snapshot needed to sync the warehouse tables with the history tables.

    The hourly fact is incremental: it holds every bar changed since the last load, by any run or
    backfill in any order. The daily fact covers the full history, because the anomaly model is
    refitted and the flag for any day may change.
    """
    writer = _SnapshotWriter(warehouse)
    loaded_revision = warehouse.table(catalog.FACT_HOURLY).marks().get("history", 0)
    bars, history_revision = warehouse.table(catalog.BAR_HISTORY).read_since(
        loaded_revision
    )
    daily_df = warehouse.table(catalog.DAY_HISTORY).read()
    assets, _ = run_concurrently(
        warehouse.spark,
        lambda: writer.write_assets(listed, daily_df),
        lambda: writer.write_lookups(warehouse.table(catalog.SCORE_HISTORY).read()),
    )
    run_concurrently(
        warehouse.spark,
        lambda: writer.write_hourly(bars, assets),
        lambda: writer.write_daily(daily_df, models=True),
    )
    writer.publish(run_ts, history=history_revision, staged=staged_revision)
