"""Tests for streaming jobs with late data, duplicates and failures. All test data is synthetic."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candlehouse import catalog
from candlehouse.plans import streams_sql
from candlehouse.sources.inputs import read_input
from candlehouse.sources.tables import Table
from candlehouse.streaming import live_tables
from candlehouse.streaming.inbox import read_inbox_stream, replay
from tests.helpers import (
    assert_matches_sql,
    utc_time,
    day,
    collect_sorted,
    capture_written_rows,
    create_duckdb,
    staged_bars,
    staged_scores,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a batch to the inbox, then run a job from its checkpoint until it has caught up."""
    inbox_path = str(tmp_path / "inbox")

    def append_and_run(job, batch_df):
        batch_df.coalesce(1).write.mode("append").parquet(inbox_path)
        job(read_inbox_stream(spark, inbox_path, batch_df.schema)).awaitTermination()

    return append_and_run


def test_revised_bar_updates_daily_aggregate_with_score_at_processing_time(
    spark, warehouse, deliver
):
    score_snapshots = iter(
        [staged_scores(spark), staged_scores(spark, {"fng_value": 30})]
    )
    job = partial(
        live_tables.maintain_daily_bars,
        warehouse,
        read_scores=lambda: next(score_snapshots),
    )
    first_day_bars = [
        {"high": 99.0, "volume": 10.0},
        {"datetime_utc": utc_time(0, 1), "high": 5.0, "volume": 1.0},
    ]
    deliver(
        job,
        staged_bars(spark, *first_day_bars, {"datetime_utc": utc_time(1), "high": 7.0}),
    )
    deliver(job, staged_bars(spark, {"run_ts": "r2", "high": 4.0, "volume": 2.0}))

    daily_df = warehouse.read(catalog.LIVE_DAYS.name)
    assert collect_sorted(daily_df, "date", "high", "volume", "bars", "fng_value") == [
        (day(0), 5, 3, 2, 30),
        (day(1), 7, 0, 1, None),
    ]


def test_late_bar_retracts_alert_in_later_month_without_rewriting_others(
    spark, warehouse, deliver
):
    job = partial(live_tables.maintain_alerts, warehouse)
    volumes = {0: 10, 1: 10, 2: 10, 3: 10, 4: 10, 45: 100}
    bars = (
        {"symbol": symbol, "datetime_utc": utc_time(day_offset), "volume": volume}
        for symbol in "AB"
        for day_offset, volume in volumes.items()
    )
    deliver(job, staged_bars(spark, *bars))
    assert (
        collect_sorted(warehouse.read(catalog.ALERTS.name), "date") == [(day(45),)] * 2
    )

    late_df = staged_bars(spark, {"run_ts": "r2", "volume": 100.0})
    written_rows = capture_written_rows(
        warehouse, catalog.ALERTS, partial(deliver, job, late_df)
    )
    assert [row["symbol"] for row in written_rows] == ["A"]
    assert collect_sorted(warehouse.read(catalog.ALERTS.name), "symbol") == [("B",)]


def test_rows_are_counted_exactly_once_after_failure_between_writes(
    spark, warehouse, deliver, monkeypatch
):
    def fail_append(*_, **__):
        raise OSError("executor lost")

    job = partial(live_tables.monitor_quality, warehouse)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_append)
        deliver(job, staged_bars(spark, {"low": -1.0}, {"close": 1.0, "volume": 1.0}))
    deliver(job, staged_bars(spark, {"close": 1.0}, {"run_ts": "r2", "close": 1.0}))

    assert collect_sorted(warehouse.read(catalog.QUALITY_COUNTS.name)) == [
        ("r1", "A", 3, 1, 3, 2),
        ("r2", "A", 1, 0, 1, 0),
    ]


def test_seen_bars_table_can_be_compacted_between_batches(spark, warehouse, deliver):
    job = partial(live_tables.monitor_quality, warehouse)
    seen_bars_table = warehouse.table(catalog.SEEN_BARS)
    for day_offset in (0, 1):
        deliver(job, staged_bars(spark, {"datetime_utc": utc_time(day_offset)}))
    assert (
        seen_bars_table.compact() == {("r1",)}
        and len(seen_bars_table.read().inputFiles()) == 1
    )

    deliver(job, staged_bars(spark, {"datetime_utc": utc_time(1)}))
    counts_df = warehouse.read(catalog.QUALITY_COUNTS.name)
    assert collect_sorted(counts_df, "row_count", "surplus_rows") == [(3, 1)]


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            live_tables.maintain_alerts,
            catalog.ALERTS,
            streams_sql.STREAM_INDICATOR_ALERTS,
        ),
        (
            live_tables.monitor_quality,
            catalog.QUALITY_COUNTS,
            streams_sql.STREAM_QUALITY_MONITOR,
        ),
    ],
    ids=["alerts", "quality"],
)
def test_out_of_order_stream_matches_in_order_result(
    spark, data_dir, warehouse, job, table, sql
):
    queries = []

    def start_query(stream_df):
        queries.append(job(warehouse, stream_df))
        return queries[-1]

    replay(
        read_input(spark, data_dir, "staged_bars"),
        F.hash("line_id"),
        start_query,
        deliveries=4,
    )
    assert [query.lastProgress["batchId"] for query in queries] == [0, 1, 2, 3]
    assert_matches_sql(
        warehouse.read(table.name).toArrow(), create_duckdb(data_dir), sql
    )
