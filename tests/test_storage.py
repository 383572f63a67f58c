"""Tests for table storage, snapshots and scratch space."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from candlehouse.catalog import BY_YEAR, TableSpec
from candlehouse.schemas import DOUBLE, INT, LONG, STAGED_BARS, TEXT, columns
from candlehouse.sources import files as file_access
from candlehouse.sources import tables
from candlehouse.sources.files import ConcurrentWriteError, VersionedManifest
from candlehouse.sources.scratch import create_scratch_folder
from candlehouse.sources.snapshots import NoSnapshotError, RunSnapshots, read_latest
from candlehouse.sources.tables import KeyViolationError
from tests.helpers import (
    get_executed_plan,
    frame,
    collect_sorted,
    capture_written_rows,
    staged_bars,
)

PRICES_SPEC = TableSpec(
    "prices",
    columns(fact_key=LONG, date_key=INT, close=DOUBLE, note=TEXT),
    ("date_key",),
    BY_YEAR,
    surrogate="fact_key",
)


def closes(spark, close_by_date):
    records = (
        {"date_key": key, "close": close} for key, close in close_by_date.items()
    )
    return frame(spark, "date_key int, close double", records)


def inject_failure(df):
    """Return a DataFrame that raises when evaluated, simulating a mid-job failure."""
    return df.repartition(2).withColumn("close", F.raise_error("lost").cast("double"))


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(PRICES_SPEC)
    initial_df = closes(spark, {20240101: 1.0, 20250101: 2.0, 20250102: 3.0})
    table.upsert(initial_df.withColumn("note", F.lit("first")))
    return table


def test_upsert_updates_only_supplied_columns_and_is_idempotent(spark, table):
    original_keys = collect_sorted(table.read(), "date_key", "fact_key")
    batch_df = closes(spark, {20250101: None, 20250102: 3.5, 20250103: 4.0})
    table.upsert(batch_df)
    rows_after_upsert = collect_sorted(table.read())
    table.upsert(batch_df)

    assert collect_sorted(table.read()) == rows_after_upsert
    assert collect_sorted(table.read(), "date_key", "close", "note") == [
        (20240101, 1.0, "first"),
        (20250101, None, "first"),
        (20250102, 3.5, "first"),
        (20250103, 4.0, None),
    ]
    assert collect_sorted(table.read(), "date_key", "fact_key")[:3] == original_keys
    assert len({row[0] for row in rows_after_upsert}) == 4


@pytest.mark.parametrize("most_broadcast_days", [0, 100])
def test_upsert_writes_only_changed_rows(
    spark, table, warehouse, monkeypatch, most_broadcast_days
):
    def upsert_and_get_written_keys(close_by_date):
        rows = capture_written_rows(
            warehouse, PRICES_SPEC, lambda: table.upsert(closes(spark, close_by_date))
        )
        return [row["date_key"] for row in rows]

    monkeypatch.setattr(tables, "_MOST_BROADCAST_DAYS", most_broadcast_days)
    assert upsert_and_get_written_keys({20250101: 2.0}) == []
    assert upsert_and_get_written_keys(
        {20240101: 1.0, 20250101: 9.0, 20250102: 3.0}
    ) == [20250101]
    assert [
        close for _, close in collect_sorted(table.read(), "date_key", "close")
    ] == [1, 9, 3]
    assert "Join" not in get_executed_plan(table.read({(2024,)}))


def test_random_upserts_deletes_and_compactions_match_reference_dict(spark, warehouse):
    table, rng, expected = warehouse.table(PRICES_SPEC), random.Random(8), {}
    for step in range(12):
        date_keys = rng.sample([20240101, 20240102, 20250101, 20250102], 3)
        batch = {key: rng.choice([1.0, 2.0, None]) for key in date_keys}
        table.upsert(closes(spark, batch), withdraws="close IS NULL", checked=True)
        expected = {key: close for key, close in (expected | batch).items() if close}
        if step % 6 == 5:
            assert table.compact() and not table.compact()
            assert "Join" not in get_executed_plan(table.read())
        assert collect_sorted(
            warehouse.read(PRICES_SPEC.name), "date_key", "close"
        ) == sorted(expected.items())


def test_upsert_rejects_invalid_keys_and_unknown_columns(spark, table):
    batch_df = closes(spark, {20250101: 1.0})
    for invalid_df in (batch_df.union(batch_df), closes(spark, {None: 1.0})):
        with pytest.raises(KeyViolationError):
            table.upsert(invalid_df)
    with pytest.raises(ValueError, match="no columns"):
        table.upsert(batch_df.withColumn("typo", F.lit(1)))


def test_readers_have_snapshot_isolation_from_failed_and_successful_writes(
    spark, table
):
    snapshot_df = table.read()
    expected = collect_sorted(table.read())
    batch_df = closes(spark, {20250101: 9.0})
    with pytest.raises(Exception, match="lost"):
        table.replace(inject_failure(batch_df))
    assert collect_sorted(table.read()) == expected

    table.replace(batch_df)
    assert collect_sorted(table.read(), "close") == [(9.0,)]
    assert collect_sorted(snapshot_df) == expected


def test_add_columns_is_idempotent_and_does_not_rewrite_files(table):
    original_files = table.read().inputFiles()
    assert table.add_columns(columns(note=TEXT, rank=INT)) == ["rank"]
    assert table.add_columns(columns(note=TEXT, rank=INT)) == []
    assert collect_sorted(table.read(), "rank") == [(None,)] * 3
    assert sorted(table.read().inputFiles()) == sorted(original_files)


def test_replacing_partition_with_empty_batch_drops_it(spark, table):
    table.replace_partitions(closes(spark, {}), {(2025,)})
    assert table.partitions() == {(2024,)}


def test_superseded_folders_contain_exactly_the_unreferenced_files(
    spark, table, warehouse
):
    for close in (8.0, 9.0):
        table.upsert(closes(spark, {20250101: close}))
    table.compact()

    all_files = set(Path(warehouse.root).rglob("*.parquet"))
    folders = map(Path, table.superseded_folders())
    superseded_files = {
        file for folder in folders for file in folder.rglob("*.parquet")
    }
    assert len(superseded_files) == 3
    assert all_files - superseded_files == {
        Path(urlparse(file).path) for file in table.read().inputFiles()
    }


def test_manifest_rejects_concurrent_write_from_same_revision(spark, tmp_path):
    manifest = VersionedManifest(spark, str(tmp_path))
    manifest.publish(0, {"writer": 1})
    with pytest.raises(ConcurrentWriteError):
        manifest.publish(0, {"writer": 2})
    assert manifest.read() == (1, {"writer": 1})


def test_manifest_read_makes_constant_number_of_filesystem_calls(
    spark, tmp_path, monkeypatch
):
    manifest = VersionedManifest(spark, str(tmp_path))
    original_locate = file_access._locate
    calls = []
    call_counts = []
    monkeypatch.setattr(
        file_access,
        "_locate",
        lambda *args: calls.append(args) or original_locate(*args),
    )
    monkeypatch.delattr(file_access, "list_names")
    (tmp_path / "revisions").mkdir()
    for latest_revision in (1, 9000):
        for revision in range(2, latest_revision):
            (tmp_path / "revisions" / f"{revision:010d}.json").write_text("{}")
        manifest.publish(latest_revision - 1, {"is": "newest"})
        calls.clear()
        assert manifest.read() == (latest_revision, {"is": "newest"})
        call_counts.append(len(calls))
    assert call_counts == [4, 4]


@pytest.mark.parametrize("hint", ["[1]", "[2", ""])
def test_manifest_read_tolerates_stale_or_truncated_hint(spark, tmp_path, hint):
    manifest = VersionedManifest(spark, str(tmp_path))
    for revision in range(3):
        manifest.publish(revision, {"after": revision})
    file_access._write_bytes(spark, f"{tmp_path}/revisions/_hint", hint.encode())
    assert manifest.read() == (3, {"after": 2})


def test_read_latest_returns_lexicographically_last_complete_snapshot(spark, tmp_path):
    snapshots = RunSnapshots(spark, str(tmp_path), STAGED_BARS)
    snapshots.write(staged_bars(spark, {"run_ts": "9"}, {"run_ts": "10"}), ["9", "10"])
    snapshots.write(staged_bars(spark, {"run_ts": "10", "close": 5.0}), ["10"])
    with pytest.raises(Exception, match="lost"):
        snapshots.write(inject_failure(staged_bars(spark, {"run_ts": "99"})), ["99"])

    assert collect_sorted(read_latest(spark, str(tmp_path), STAGED_BARS), "run_ts") == [
        ("9",)
    ]
    assert collect_sorted(snapshots.read(), "run_ts", "close") == [
        ("10", 5.0),
        ("9", None),
    ]


def test_read_latest_falls_back_to_csv_only_when_parquet_is_missing(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(NoSnapshotError):
        read_latest(spark, path, STAGED_BARS)

    newer_df = staged_bars(spark, {"run_ts": "r2", "close": 1.5})
    RunSnapshots(spark, path, STAGED_BARS, "csv").write(newer_df, ["r2"])
    assert collect_sorted(read_latest(spark, path, STAGED_BARS)) == collect_sorted(
        newer_df
    )

    RunSnapshots(spark, path, STAGED_BARS).write(staged_bars(spark, {}), ["r1"])
    assert collect_sorted(read_latest(spark, path, STAGED_BARS), "run_ts") == [("r1",)]


def test_star_snapshot_is_not_visible_until_published(spark, warehouse):
    draft = warehouse.snapshots.draft()
    draft.write("prices", closes(spark, {20250101: 1.0}))
    with pytest.raises(NoSnapshotError):
        warehouse.snapshots.read()

    warehouse.snapshots.publish("r1", draft)
    assert collect_sorted(warehouse.snapshots.read()["prices"]) == [(20250101, 1.0)]


def test_scratch_folder_is_created_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    settings = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default: settings.get(key, default)
    )
    assert Path(create_scratch_folder(spark, "test")).parent == tmp_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,512]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
