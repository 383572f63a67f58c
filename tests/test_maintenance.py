"""Test fact table migrations, clustering and merges."""

from dataclasses import replace
from decimal import Decimal
from functools import partial
from operator import itemgetter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from candlehouse import catalog, schemas
from candlehouse.jobs import maintenance
from candlehouse.jobs.star_access import read_hourly
from tests.helpers import (
    utc_time,
    get_executed_plan,
    frame,
    collect_sorted,
    capture_written_rows,
    staged_bars,
    staged_scores,
)

HOURLY_TABLE = catalog.FACT_HOURLY.name


def make_fact_row(fact_key, day_offset, asset_key=1, **overrides):
    time = utc_time(day_offset)
    keys = {
        "fact_key": fact_key,
        "asset_key": asset_key,
        "date_key": int(f"{time:%Y%m%d}"),
    }
    return {**keys, "datetime_utc": time, "hour": 0, **overrides}


def test_partitions_by_year_and_prunes_partitions_on_range_reads(spark, warehouse):
    records = [
        make_fact_row(1, 0),
        make_fact_row(2, 0),
        make_fact_row(3, 200),
        make_fact_row(4, 5000),
        make_fact_row(5, 0, date_key=19991231),
    ]
    source_df = frame(spark, schemas.FACT_HOURLY, records)
    maintenance.partition_hourly(warehouse, source_df, catalog.BY_YEAR)
    maintenance.partition_hourly(warehouse, warehouse.read(HOURLY_TABLE))

    assert collect_sorted(warehouse.read(HOURLY_TABLE)) == collect_sorted(source_df)
    assert warehouse.table(catalog.FACT_HOURLY).partitions() == {
        (1999,),
        (2025,),
        (2038,),
    }
    range_df = read_hourly(warehouse, 20250101, 20250630)
    assert collect_sorted(range_df, "fact_key") == [(1,), (2,)]
    assert all("/year=2025/" in file for file in range_df.inputFiles())


def test_skewed_year_is_written_by_multiple_tasks(spark, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [make_fact_row(n, 0 if n < 700 else n) for n in range(800)]
    maintenance.partition_hourly(warehouse, frame(spark, schemas.FACT_HOURLY, records))
    files = (urlparse(file).path for file in warehouse.read(HOURLY_TABLE).inputFiles())
    assert max(pq.read_metadata(file).num_rows for file in files) < 200


def test_range_reads_prune_month_partitions(spark, warehouse):
    source_df = frame(
        spark, schemas.FACT_HOURLY, [make_fact_row(n, 20 * n - 50) for n in range(7)]
    )
    maintenance.partition_hourly(warehouse, source_df, catalog.BY_YEAR_AND_MONTH)
    range_df = read_hourly(warehouse, 20241222, 20250131)
    assert collect_sorted(range_df, "date_key") == [
        (20241222,),
        (20250111,),
        (20250131,),
    ]
    assert len(range_df.inputFiles()) == 2


def test_clustering_writes_sorted_disjoint_files_and_splits_skewed_asset(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [
        make_fact_row(n, n * 7 % 90, asset_key=n % 10) if n % 2 else make_fact_row(n, 0)
        for n in range(800)
    ]
    source_df = frame(spark, schemas.FACT_HOURLY, records)
    maintenance.copy_hourly_by_asset(warehouse, source_df)

    spec = catalog.HOURLY_BY_ASSET
    clustered_df = warehouse.read(spec.name)
    rows_per_file = [
        pq.ParquetFile(urlparse(file).path).read(spec.order).to_pylist()
        for file in sorted(clustered_df.inputFiles())
    ]
    sort_keys = [itemgetter(*spec.order)(row) for rows in rows_per_file for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert max(map(len, rows_per_file)) < 200
    assert collect_sorted(clustered_df) == collect_sorted(source_df)

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(read_hourly(warehouse, 20250101, 20250131, [3, 5], spec))
    assert (
        "In(asset_key, [3,5])" in plan and "LessThanOrEqual(date_key,20250131)" in plan
    )


@pytest.mark.parametrize("stored_date_key", [20250101, 19991231])
def test_merge_matches_existing_bars_in_any_partition(
    spark, warehouse, stored_date_key
):
    existing_rows = [
        make_fact_row(3, 0, close=Decimal(1)),
        make_fact_row(9, 0, close=Decimal(2), date_key=stored_date_key),
        make_fact_row(4, 400, close=Decimal(3)),
        make_fact_row(5, 400, close=Decimal(4)),
    ]
    maintenance.partition_hourly(
        warehouse, frame(spark, schemas.FACT_HOURLY, existing_rows)
    )
    batch_df = frame(
        spark,
        schemas.FACT_HOURLY,
        [make_fact_row(5, 0), make_fact_row(9, 1, close=Decimal(5))],
    )

    merged_df = maintenance.merge_hourly(warehouse, batch_df)
    *matched, (new_key, *new_values) = collect_sorted(
        merged_df, "fact_key", "date_key", "close", "action"
    )
    assert matched == [(5, 20260205, 4, "kept"), (9, 20250101, None, "updated")]
    assert new_key > 9 and new_values == [20250102, 5, "inserted"]
    maintenance.merge_hourly(warehouse, batch_df)
    assert collect_sorted(warehouse.read(HOURLY_TABLE)) == collect_sorted(
        merged_df.drop("action")
    )


def test_migrations_preserve_year_partitions_and_later_merges_are_incremental(
    spark, warehouse
):
    records = [make_fact_row(n, 4 * n - 200, n % 3) for n in range(100)]
    records += [
        make_fact_row(200, -200, 0, close=Decimal(7)),
        make_fact_row(201, 1, date_key=20230505),
    ]
    source_df = frame(spark, schemas.FACT_HOURLY, records)
    table = warehouse.table(catalog.FACT_HOURLY)
    maintenance.partition_hourly(warehouse, source_df, catalog.BY_YEAR)
    maintenance.cluster_hourly(warehouse)
    assert collect_sorted(table.read()) == collect_sorted(source_df)
    assert table.partitions() == {(2023,), (2024,), (2025,)}

    def merge_and_get_written_keys(record):
        batch_df = frame(spark, schemas.FACT_HOURLY, [record])
        merge = partial(maintenance.merge_hourly, warehouse, batch_df)
        return sorted(
            row["fact_key"]
            for row in capture_written_rows(warehouse, table.spec, merge)
        )

    assert merge_and_get_written_keys(make_fact_row(0, 0, 2, close=Decimal(1))) == [
        50,
        200,
    ]
    assert merge_and_get_written_keys(make_fact_row(0, 0, 2, close=Decimal(2))) == [50]
    assert merge_and_get_written_keys(make_fact_row(0, 1)) == [201, 201]
    assert merge_and_get_written_keys(make_fact_row(0, 1)) == []
    keys = collect_sorted(warehouse.read(HOURLY_TABLE), *table.spec.keys)
    assert len(keys) == len(set(keys)) == 101
    assert read_hourly(warehouse, 20230101, 20231231).isEmpty()

    rows_before = collect_sorted(table.read())
    assert maintenance.compact_tables(warehouse) == {HOURLY_TABLE: 3}
    assert collect_sorted(table.read()) == rows_before and table.partitions() == {
        (2024,),
        (2025,),
    }


def test_model_columns_are_added_once_and_filled_on_latest_days_only(spark, warehouse):
    old_spec = replace(catalog.FACT_DAILY, schema=schemas.FACT_DAILY_WITHOUT_MODELS)
    records = [
        make_fact_row(1, -1, close=Decimal(1)),
        make_fact_row(2, 0, close=Decimal(2)),
        make_fact_row(3, -1, 2),
    ]
    warehouse.table(old_spec).replace(frame(spark, old_spec.schema, records))
    rows_before = collect_sorted(warehouse.read(old_spec.name))

    assert maintenance.add_model_columns(warehouse) == schemas.MODEL_COLUMNS.names
    assert maintenance.add_model_columns(warehouse) == []
    maintenance.mark_latest_days_unscored(warehouse)

    model_values = [(None, None), (False, "unknown"), (False, "unknown")]
    assert collect_sorted(warehouse.read(old_spec.name)) == [
        row + values for row, values in zip(rows_before, model_values)
    ]
