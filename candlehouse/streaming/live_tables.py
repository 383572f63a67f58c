"""Streaming jobs that maintain warehouse tables.

A bar can be corrected months later, so no watermark could safely expire state. State is therefore
kept in partitioned tables rather than on the executors, and each micro-batch reads only the months
or runs it affects. Batches are idempotent, which gives exactly-once results across restarts.

Each job processes the available data and stops, or keeps running if given a trigger interval in
``every`` (such as '5 minutes'). All jobs except the quality monitor write to the bar history, so
each needs its own warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlehouse import catalog
from candlehouse.functions.dates import utc_date
from candlehouse.jobs import history
from candlehouse.operators import charts
from candlehouse.operators.bars import filter_usable_bars
from candlehouse.operators.quality import bar_faults
from candlehouse.operators.sentiment import attach_sentiment
from candlehouse.session import run_concurrently
from candlehouse.sources.scratch import materialize
from candlehouse.sources.warehouse import Warehouse


def _start_query(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{warehouse.root}/streams/{name}")


def ingest_payloads(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest raw price payloads into the bar history and quarantine the rejected ones.

    Each payload is validated independently, since its symbol's other chunks may not have arrived.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        parsed_df = charts.parse_charts(batch).persist()
        bars = charts.chart_bars(parsed_df).withColumn("date", utc_date("datetime_utc"))
        quarantine = warehouse.table(catalog.STREAM_QUARANTINE)
        try:
            run_concurrently(
                warehouse.spark,
                lambda: history.store_bars(warehouse, bars),
                lambda: quarantine.upsert(
                    charts.rejected_charts(parsed_df), checked=True
                ),
            )
        finally:
            parsed_df.unpersist()

    return _start_query(warehouse, "ingest_payloads", payloads, process_batch, every)


def maintain_daily_bars(
    warehouse: Warehouse,
    staged: DataFrame,
    read_scores: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert daily bars, enriched with each date's sentiment score, from a stream of staged bars.

    Scores are reloaded for every micro-batch so that a long-running stream picks up new ones.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        bars = history.store_bars(warehouse, filter_usable_bars(batch))
        daily_df = attach_sentiment(
            history.touched_days(warehouse, bars), read_scores()
        )
        table = warehouse.table(catalog.LIVE_DAYS)
        table.upsert(
            materialize(daily_df.select(table.spec.schema.names)), checked=True
        )

    return _start_query(warehouse, "daily_bars", staged, process_batch, every)


def maintain_alerts(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain daily volume anomaly, oversold and overbought alerts from a stream of staged bars.

    Only recomputed days are evaluated. Their alerts are inserted, updated or deleted.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        alerts = warehouse.table(catalog.ALERTS)
        daily_df = history.apply_bars(warehouse, batch).select(alerts.spec.schema.names)
        has_no_alert = "NOT is_volume_anomaly AND rsi_signal = 'neutral'"
        alerts.upsert(daily_df, withdraws=has_no_alert, checked=True)

    return _start_query(warehouse, "alerts", staged, process_batch, every)


def update_quality_counts(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Add a batch of staged bars to the running data quality counts, exactly once.

    Each table records its last committed batch ID. Counts are committed first because they must be
    computed against the bars seen before this batch, even on a retry after a failure between the
    two commits.
    """
    counts_table = warehouse.table(catalog.QUALITY_COUNTS)
    seen_table = warehouse.table(catalog.SEEN_BARS)
    partitions = counts_table.partitions_of(batch)
    seen_df = seen_table.read(partitions).withColumn("seen", F.lit(True))
    faults_df = bar_faults(batch).join(seen_df, list(seen_table.spec.keys), "left")
    metadata = {"batch": batch_id}
    if counts_table.marks().get("batch", -1) < batch_id:
        cols = counts_table.spec.schema.names
        keys = counts_table.spec.keys
        increments_df = faults_df.withColumn(
            "surplus_rows", F.expr("row_count - IF(seen, 0, 1)")
        )
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}") for name in cols if name not in keys
        )
        totals_df = (
            counts_table.read(partitions)
            .union(increments_df.select(cols))
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        counts_table.replace_partitions(totals_df, partitions, marks=metadata)
    if seen_table.marks().get("batch", -1) < batch_id:
        seen_table.append(faults_df.filter("seen IS NULL"), marks=metadata)


def monitor_quality(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track counts of negative, missing and duplicate values per run and symbol as bars arrive."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        update_quality_counts(warehouse, batch, batch_id)

    return _start_query(warehouse, "quality", staged, process_batch, every)
