"""Tests for the shuffle, scan and storage costs of write jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from candlehouse import catalog, schemas
from candlehouse.jobs import maintenance
from candlehouse.jobs.transform import rebuild_star
from candlehouse.operators import dimensions
from candlehouse.operators.bars import (
    get_latest_bars,
    newest_by_day,
    newest_by_month,
    filter_usable_bars,
)
from candlehouse.operators.facts import build_hourly_fact
from candlehouse.operators.rows import conform_to_schema
from candlehouse.sources import tables
from candlehouse.sources.scratch import materialize
from tests.helpers import asset_list, get_executed_plan, collect_sorted, staged_scores
from tests.test_scaling import get_shuffle_row_counts

HOURLY, DAILY = catalog.FACTS
NUM_HOURS = 24 * 50


@pytest.fixture
def last_write(configure, monkeypatch):
    """Return a lookup for the last DataFrame written to a path containing a given substring.

    Also disables adaptive query execution.
    """
    configure({"spark.sql.adaptive.enabled": "false"})
    writes = []

    def make_spy(write_method):
        def record_write(writer, path, *args, **options):
            writes.append((path, writer._df))
            return write_method(writer, path, *args, **options)

        return record_write

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return lambda substring: next(
        df for path, df in reversed(writes) if substring in path
    )


def make_hourly_bars(spark, start=0, end=NUM_HOURS, run_ts="r1"):
    """Build one staged bar for symbol '0' per hour in [start, end), offset from 2025-01-01 UTC."""
    bars_df = spark.range(start, end, numPartitions=2).selectExpr(
        "id AS line_id",
        f"'{run_ts}' AS run_ts",
        "string(id DIV 1000000) AS symbol",
        "timestamp_seconds(1735689600 + id * 3600) AS datetime_utc",
        "double(id) AS close",
    )
    return conform_to_schema(bars_df, schemas.STAGED_BARS)


def run_star_rebuild(spark, warehouse, **options):
    assets_df = asset_list(spark, "0")
    rebuild_star(
        warehouse,
        "r1",
        make_hourly_bars(spark),
        staged_scores(spark),
        assets_df,
        **options,
    )


def make_hourly_facts(spark, start=0, end=NUM_HOURS):
    bars_df = filter_usable_bars(make_hourly_bars(spark, start, end))
    return materialize(build_hourly_fact(bars_df, asset_list(spark, "0")))


def count_large_shuffles(df):
    """Count the shuffles in a query that move more than a sixth of the bars."""
    return sum(count > NUM_HOURS // 6 for count in get_shuffle_row_counts(df))


@pytest.mark.parametrize("date_key", [20250101, 19991231])
def test_merge_shuffles_bars_once(spark, warehouse, last_write, configure, date_key):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_df = make_hourly_facts(spark, 0, 10).withColumn(
        "date_key", F.lit(date_key)
    )
    maintenance.partition_hourly(warehouse, existing_df)
    merged_df = maintenance.merge_hourly(warehouse, make_hourly_facts(spark, 4))

    assert count_large_shuffles(last_write(HOURLY.name)) == 1
    action_counts = collect_sorted(merged_df.groupBy("action").count())
    assert action_counts == [("inserted", NUM_HOURS - 10), ("kept", 4), ("updated", 6)]


def make_skewed_bars(spark):
    same_timestamp = F.expr("timestamp_seconds(line_id DIV 1000000)")
    return make_hourly_bars(spark, 0, 400_000).withColumn(
        "datetime_utc", same_timestamp
    )


def test_skewed_bars_are_deduplicated_before_range_partitioning(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    latest_df = get_latest_bars(make_skewed_bars(spark), newest_by_month)
    assert max(get_shuffle_row_counts(latest_df)) == 2
    assert collect_sorted(latest_df, "line_id") == [(0,)]


def test_tables_and_snapshots_use_zstd_compression(spark, warehouse):
    snapshot_df = warehouse.snapshots.draft().write(
        HOURLY.name, make_hourly_facts(spark)
    )
    warehouse.table(HOURLY).replace(snapshot_df)
    footers = map(pq.read_metadata, Path(warehouse.root).rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_daily_aggregation_shuffles_bars_once(
    spark, warehouse, last_write, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        "candlehouse.jobs.transform.materialize",
        lambda daily_df: captured_dfs.append(daily_df) or materialize(daily_df),
    )
    run_star_rebuild(spark, warehouse, hourly=False, models=False)
    assert get_shuffle_row_counts(captured_dfs[0]) == [50, NUM_HOURS]
    assert collect_sorted(last_write(DAILY.name), "close") == [
        (n,) for n in range(23, NUM_HOURS, 24)
    ]


def test_skewed_day_is_deduplicated_before_shuffle(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert get_shuffle_row_counts(
        get_latest_bars(make_skewed_bars(spark), newest_by_day)
    ) == [2]


def test_read_does_not_shuffle_bars_without_later_corrections(
    spark, warehouse, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    existing_df = make_hourly_facts(spark, 0, 10).withColumn("close", F.lit(-1.0))
    maintenance.partition_hourly(warehouse, existing_df, catalog.BY_YEAR)
    maintenance.merge_hourly(warehouse, make_hourly_facts(spark))

    assert max(get_shuffle_row_counts(warehouse.read(HOURLY.name))) == 10
    assert collect_sorted(warehouse.read(HOURLY.name), "close") == [
        (n,) for n in range(NUM_HOURS)
    ]


def test_raw_archive_file_is_splittable_by_row_group(spark, warehouse):
    # Synthetic payloads: 20 MB of digits that compress poorly.
    documents_df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "'A' AS symbol",
        "'r1' AS run_ts",
        "int(id) AS chunk_idx",
        "to_json(transform(sequence(1, 1000), n -> xxhash64(id, n))) AS payload",
    )
    warehouse.raw_charts.write(documents_df, ["r1"])
    (footer,) = map(pq.read_metadata, Path(warehouse.root).rglob("*.parquet"))
    assert footer.num_rows == 1000 and footer.num_row_groups > 1


def test_large_staged_shard_is_split_into_multiple_files(spark, warehouse):
    warehouse.staged_bars.write(
        filter_usable_bars(make_hourly_bars(spark, 0, 100_001)).coalesce(1), ["r1"]
    )
    staged_df = warehouse.staged_bars.read()
    assert (staged_df.count(), len(staged_df.inputFiles())) == (100_001, 2)


def test_wide_schema_rounding_uses_rint_and_matches_decimal_cast(spark):
    dtypes = {field.name: field.dataType for field in DAILY.schema}
    dtypes = {
        name: dtype for name, dtype in dtypes.items() if dtype.typeName() == "decimal"
    }
    edge_cases = "double('nan'), double('inf'), NULL, 1e30, -0D, 9999.9999995D, 1.000000005D, -2.675D"
    values_expr = f"explode(array({edge_cases}, id * 5e-9, id * -5e-7, id * 5e-5, id * 5e-3, tan(id))) AS value"
    df = (
        spark.range(500)
        .selectExpr(values_expr)
        .selectExpr(*(f"value AS {name}" for name in dtypes))
    )

    rounded_df = conform_to_schema(df, DAILY.schema).select(*dtypes)
    expected_df = df.select(
        *(F.col(name).try_cast(dtype) for name, dtype in dtypes.items())
    )
    assert collect_sorted(rounded_df) == collect_sorted(expected_df)
    assert "rint(" in get_executed_plan(rounded_df)


def test_asset_dimension_reads_symbols_from_daily_aggregates(
    spark, warehouse, monkeypatch
):
    build_dimension = dimensions.asset_dimension
    row_counts = []
    monkeypatch.setattr(
        dimensions,
        "asset_dimension",
        lambda assets_df, observed_df: row_counts.append(observed_df.count())
        or build_dimension(assets_df, observed_df),
    )
    run_star_rebuild(spark, warehouse, hourly=False, models=False)
    assert row_counts == [50]
