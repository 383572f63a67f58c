"""File-based tables with atomic commits and merge-on-read upserts.

Plain Parquet has no ``MERGE`` and can't be overwritten while it is being read, so every change is a
regular Spark write to a new folder, followed by an atomic update of the table's manifest. An upsert
writes only the changed rows: new keys as ``added`` rows, and updates and deletes as corrections,
which readers apply with an anti-join until ``compact`` merges them. Data files are never deleted,
so a DataFrame that was read earlier keeps its contents.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlehouse.catalog import PartitionSpec, TableSpec
from candlehouse.functions.dates import utc_date
from candlehouse.operators.rows import (
    cast_to_schema,
    get_changed_rows,
    conform_to_schema,
    deduplicate_by_key,
)
from candlehouse.schemas import INSTANT, INT, TEXT, columns
from candlehouse.session import create_small_df
from candlehouse.sources.files import VersionedManifest, list_names
from candlehouse.sources.scratch import PARQUET_OPTIONS, materialize

Partition = tuple[int | str, ...]
CommitMetadata = Mapping[str, Any]

# Maximum number of a batch's day hashes (8 bytes each) to broadcast when filtering stored rows.
_MOST_BROADCAST_DAYS = 2_000_000
# For batches up to this row count, looking for a cheaper plan costs more than it saves.
_FEW_ROWS = 100_000
# A partition isn't worth filtering unless its ratio of stored rows to batch rows exceeds this.
_MOST_UNFILTERED = 3
_UNNAMED_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    # Multiline CSV isn't splittable: each file is read by a single task, regardless of size.
    "maxRecordsPerFile": "100000",
    # The remaining options round-trip strings exactly, including whitespace, quotes and newlines.
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_OPTIONS = {"parquet": PARQUET_OPTIONS, "csv": _CSV_OPTIONS}


class KeyViolationError(ValueError):
    """Raised when rows have duplicate, null or unknown keys."""


@dataclass(frozen=True)
class _Revision:
    """Table state recorded in one version of the manifest."""

    number: int
    schema: StructType
    layout: PartitionSpec
    keys: Sequence[str]
    folders: list[str]
    marks: CommitMetadata

    def partition(self, folder: str) -> Partition:
        """Parse partition values from a path like ``write=.../change=added/year=2025/month=3``."""
        values = [unquote(part.partition("=")[2]) for part in folder.split("/")[2:]]
        return tuple(
            (
                value.replace(_UNNAMED_PARTITION, "")
                if name in self.schema.names
                else int(value)
            )
            for name, value in zip(self.layout, values)
        )

    def partitions(self) -> set[Partition]:
        return {self.partition(folder) for folder in self.folders}

    def only(self, partitions: Collection[Partition]) -> "_Revision":
        return replace(
            self, folders=[f for f in self.folders if self.partition(f) in partitions]
        )

    def without(self, partitions: Collection[Partition]) -> "_Revision":
        return self.only(self.partitions() - set(partitions))


class Table:
    """A table stored under ``path``. Reads as empty, with its declared schema, until first written.

    Writes accept ``marks``: small commit metadata published atomically with the data, such as the
    batches it includes. This lets a restarted job tell exactly what has already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        file_format: str = "parquet",
    ) -> None:
        self.spark, self.spec = spark, spec
        self._data = f"{path}/data"
        self._format = file_format
        self._pointer = VersionedManifest(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def revision(self) -> int:
        """Return the revision number, which increases with every commit."""
        return self._current().number

    def marks(self) -> CommitMetadata:
        """Return the latest value of every commit metadata key."""
        return self._current().marks

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain data."""
        return self._current().partitions()

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of ``df`` map to."""
        return set(_count_by_partition(df, self._current().layout, F.count("*")))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        current = self._current()
        return self._rows(current if partitions is None else current.only(partitions))

    def read_days(self, start_key: int, end_key: int) -> DataFrame:
        """Read an inclusive ``date_key`` range, pruning partitions before any files are listed."""
        current = self._current()
        start, end = (divmod(key // 100, 100) for key in (start_key, end_key))
        depth = len(current.layout)
        partitions = {
            part
            for part in current.partitions()
            if start[:depth] <= part <= end[:depth]
        }
        in_range = F.col("date_key").between(start_key, end_key)
        return self._rows(current.only(partitions)).filter(in_range)

    def read_around(self, batch: DataFrame) -> DataFrame:
        """Read a superset of the rows matching a batch's keys, comparing timestamps by UTC day.

        Partitions that the batch covers densely are read in full. The others, such as months that
        only receive late-arriving bars, are filtered to the batch's days to minimize the shuffle.
        """
        current = self._current()
        batch_counts = _count_by_partition(batch, current.layout, F.count("*"))
        misfiled_partitions = set(map(tuple, current.marks.get("strays", ())))
        affected = current.only(misfiled_partitions | set(batch_counts))
        if sum(batch_counts.values()) <= min(_FEW_ROWS, _MOST_BROADCAST_DAYS):
            return self._rows_on_days(affected, batch)
        sparse = self._sparsely_covered(
            affected.without(misfiled_partitions), batch, batch_counts
        )
        dense_df = self._rows(affected.without(sparse))
        if not sparse:
            return dense_df
        sparse_batch = batch.filter(_in_partitions(sparse, current.layout))
        return dense_df.union(self._rows_on_days(affected.only(sparse), sparse_batch))

    def without_repeats(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the batch rows that an upsert would insert or update.

        Intended for batches that mostly duplicate stored data. Batch keys must be unique. Each day
        of each series is compared by row count and a 64-bit hash of its typed values, which avoids
        shuffling full rows.
        """
        current = self._current()
        if not current.folders or not set(batch.columns) <= set(current.schema.names):
            return batch
        num_rows = batch.count()
        if (
            num_rows <= _FEW_ROWS
            or self._scan(current, current.folders).count() < num_rows // 2
        ):
            return batch
        cols = [name for name in batch.columns if name != self.spec.surrogate]
        # xxhash64 skips nulls, so hash a null indicator for each column as well.
        day_hash = _hash_keys_by_day(current)
        row_hash = F.xxhash64(*cols, *map(F.isnull, cols))
        incoming_df, stored_df = (
            df.select(
                day_hash.alias("_day"),
                row_hash.alias("digest"),
                F.lit(side).alias("side"),
            )
            for side, df in (
                (1, cast_to_schema(batch, current.schema)),
                (-1, self.read_around(batch)),
            )
        )
        differs = F.expr(
            "max(side) = 1 AND (sum(side) != 0 OR bit_xor(digest) != 0) AS differs"
        )
        changed_days = materialize(
            incoming_df.union(stored_df).groupBy("_day").agg(differs).filter("differs")
        )
        if changed_days.count() > min(num_rows // 2, _MOST_BROADCAST_DAYS):
            return batch
        return materialize(
            batch.join(
                F.broadcast(changed_days), day_hash == F.col("_day"), "left_semi"
            )
        )

    def read_since(self, revision: int) -> tuple[DataFrame, int]:
        """Return the current rows written after ``revision``, and the current revision number."""
        current = self._current()
        new_folders = [
            folder
            for folder in current.folders
            if folder > _format_write_prefix(revision + 1)
        ]
        return self._rows(replace(current, folders=new_folders)), current.number

    def replace(
        self,
        df: DataFrame,
        *,
        layout: PartitionSpec | None = None,
        arranged: bool = False,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the whole table. If ``arranged`` is set, write ``df`` without a shuffle."""
        current = self._current()
        layout = current.layout if layout is None else layout
        empty = replace(current, schema=self.spec.schema, layout=layout, folders=[])
        self._add(empty, df, marks, arranged)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        *,
        arranged: bool = False,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Drop the given partitions and append ``df`` in a single commit."""
        self._add(self._current().without(partitions), df, marks, arranged)

    def append(self, df: DataFrame, *, marks: CommitMetadata | None = None) -> None:
        """Append rows without reading or rewriting existing data."""
        self._add(self._current(), df, marks)

    def adopt(
        self, df: DataFrame, *, layout: PartitionSpec | None = None, misfiled: str = ""
    ) -> None:
        """Overwrite the table with external data as is, allowing duplicate keys.

        The next upsert first deduplicates by key, keeping the row with the highest surrogate key.
        ``misfiled`` is a SQL predicate for rows stored in a different partition than their keys
        imply. Upserts also search those partitions for matches.
        """
        layout = self._current().layout if layout is None else layout
        misfiled_partitions = sorted(
            _count_by_partition(df.filter(misfiled or "false"), layout, F.count("*"))
        )
        self.replace(
            df, layout=layout, marks={"may_repeat": True, "strays": misfiled_partitions}
        )

    def upsert(
        self,
        batch: DataFrame,
        *,
        update_condition: str = "true",
        withdraws: str = "false",
        checked: bool = False,
        in_ranges: bool = False,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Insert new rows and update the supplied columns of rows with matching keys.

        Only changed rows are written, regardless of batch size. A matched row, exposed as the
        struct ``old``, is updated if the SQL predicate ``update_condition`` is true, and deleted
        instead if ``withdraws`` is true. Duplicate or null keys are rejected; set ``checked`` to
        skip this validation if the caller has already done it. The batch is read several times.
        Set ``in_ranges`` if it is already range-partitioned by partition columns and keys, to load
        an empty table without a shuffle.
        """
        current = self._current()
        if unknown_cols := set(batch.columns) - set(current.schema.names):
            raise ValueError(f"{self.spec.name} has no columns {sorted(unknown_cols)}")
        if self.spec.surrogate:
            batch = batch.drop(self.spec.surrogate)
        batch = cast_to_schema(batch, current.schema)
        if not checked:
            _require_unique_keys(batch, self.spec)
        if current.marks.get("may_repeat"):
            self._add(
                current, self._collapsed(current), {"may_repeat": False}, is_change=True
            )
            current = self._current()
        if current.folders:
            changes_df = self._changes(current, batch, update_condition, withdraws)
            self._add(current, changes_df, marks, in_ranges=True, is_change=True)
        else:
            self._add(
                current, batch.filter(f"NOT ({withdraws})"), marks, in_ranges=in_ranges
            )

    def compact(self) -> set[Partition]:
        """Rewrite partitions that have corrections or multiple writes, and return them."""
        current = self._current()
        counts = Counter(
            map(current.partition, current.folders + _get_correction_folders(current))
        )
        to_compact = {partition for partition, count in counts.items() if count > 1}
        if to_compact:
            self._add(
                current.without(to_compact), self._rows(current.only(to_compact)), None
            )
        return to_compact

    def add_columns(self, schema: StructType) -> list[str]:
        """Add any missing nullable columns and return their names. No data is rewritten."""
        current = self._current()
        missing = StructType(
            [field for field in schema if field.name not in current.schema.names]
        )
        if missing.names:
            self._publish(replace(current, schema=columns(current.schema, missing)))
        return missing.names

    def superseded_folders(self) -> list[str]:
        """List data folders from earlier or failed writes that the current revision doesn't use.

        They are safe to delete once all jobs that started before this call have finished.
        """
        active = {PurePosixPath(folder) for folder in self._current().folders}
        parents = {
            PurePosixPath(),
            *(parent for folder in active for parent in folder.parents),
        }
        existing = {
            parent / name
            for parent in parents
            for name in list_names(self.spark, f"{self._data}/{parent}")
        }
        return sorted(
            f"{self._data}/{folder}" for folder in existing - parents - active
        )

    def _current(self) -> _Revision:
        number, manifest = self._pointer.read()
        if not number:
            return _Revision(
                0, self.spec.schema, self.spec.layout, self.spec.keys, [], {}
            )
        return _Revision(
            number, **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _publish(self, revision: _Revision) -> None:
        manifest = {**vars(revision), "schema": revision.schema.jsonValue()}
        self._pointer.publish(manifest.pop("number"), manifest)

    def _scan(self, revision: _Revision, folders: Collection[str]) -> DataFrame:
        """Read the raw rows in the given folders, including ``write`` and partition columns."""
        derived_cols = {
            name: INT for name in revision.layout if name not in revision.schema.names
        }
        schema = columns(revision.schema, write=TEXT, change=TEXT, **derived_cols)
        if not folders:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.load(
            [f"{self._data}/{folder}" for folder in sorted(folders)],
            format=self._format,
            schema=schema,
            basePath=self._data,
            **_OPTIONS[self._format],
        )

    def _rows(
        self,
        revision: _Revision,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read rows with corrections applied. Folders with no later corrections skip the join."""
        cols = revision.schema.names
        corrections = _get_correction_folders(revision)
        last_correction = {
            revision.partition(folder): _get_write_id(folder)
            for folder in sorted(corrections)
        }
        added_folders = set(revision.folders) - set(corrections)
        base_folders = {
            f
            for f in added_folders
            if _get_write_id(f) < last_correction.get(revision.partition(f), "")
        }
        unaffected_df = prefilter(self._scan(revision, added_folders - base_folders))
        if not corrections:
            return unaffected_df.selectExpr(*cols)
        base_df, corrections_df = (
            prefilter(self._scan(revision, folders))
            for folders in (base_folders, corrections)
        )
        join_keys = list(dict.fromkeys([*revision.keys, *revision.layout]))
        keys_match = " AND ".join(f"base.{name} = later.{name}" for name in join_keys)
        is_superseded = F.expr(f"{keys_match} AND base.write < later.write")
        unchanged_df = base_df.alias("base").join(
            corrections_df.alias("later"), is_superseded, "left_anti"
        )
        updated_df = deduplicate_by_key(corrections_df, join_keys, "write DESC").filter(
            "change = 'revised'"
        )
        return unaffected_df.union(unchanged_df).union(updated_df).selectExpr(*cols)

    def _rows_on_days(self, revision: _Revision, batch: DataFrame) -> DataFrame:
        day_hash = _hash_keys_by_day(revision)
        batch_days = F.broadcast(batch.select(day_hash.alias("_day")).distinct())
        return self._rows(
            revision,
            lambda df: df.join(batch_days, day_hash == F.col("_day"), "left_semi"),
        )

    def _sparsely_covered(
        self,
        affected: _Revision,
        batch: DataFrame,
        batch_counts: Mapping[Partition, int],
    ) -> set[Partition]:
        """Select partitions the batch covers sparsely, up to the broadcast limit on day hashes."""
        layout = affected.layout
        stored_df = self._scan(affected, affected.folders)
        stored_counts = _count_by_partition(
            stored_df, {name: name for name in layout}, F.count("*")
        )
        day_counts = {
            part: n
            for part, n in batch_counts.items()
            if stored_counts.get(part, 0) > n * _MOST_UNFILTERED
        }
        if sum(day_counts.values()) > _MOST_BROADCAST_DAYS:
            # Row counts greatly overestimate days for dense bars, so count distinct days instead.
            sparse_batch = batch.filter(_in_partitions(day_counts, layout))
            day_counts = _count_by_partition(
                sparse_batch, layout, F.count_distinct(_hash_keys_by_day(affected))
            )
        candidates = sorted(day_counts, key=day_counts.get)
        totals = accumulate(map(day_counts.get, candidates))
        return {
            part
            for part, total in zip(candidates, totals)
            if total <= _MOST_BROADCAST_DAYS
        }

    def _changes(
        self,
        current: _Revision,
        batch: DataFrame,
        update_condition: str,
        withdraws: str,
    ) -> DataFrame:
        """Return the rows an upsert must write, range-partitioned and tagged by ``change`` type."""
        may_change_partition = current.marks.get("strays") and current.layout
        match_layout = None if may_change_partition else current.layout
        change_type = F.expr(
            f"IF({withdraws}, 'withdrawn', IF(old IS NULL, 'added', 'revised'))"
        )
        changes_df = get_changed_rows(
            self.read_around(batch), batch, current.keys, update_condition, match_layout
        )
        changes_df = changes_df.withColumn("change", change_type).filter(
            "old IS NOT NULL OR change = 'added'"
        )
        if not may_change_partition:
            return changes_df
        # If an update moves a row to another partition, also write a tombstone to the old one.
        partition_expr = f"array({', '.join(current.layout.values())})"
        is_old_expr = (
            "explode(IF(old IS NULL, array(false), array(false, true))) AS _is_old"
        )
        exploded_df = changes_df.selectExpr(
            "*", f"{partition_expr} AS _home", is_old_expr
        ).selectExpr(
            *(
                f"IF(_is_old, old.{name}, {name}) AS {name}"
                for name in current.schema.names
            ),
            "IF(_is_old, 'withdrawn', change) AS change",
            "_home",
            "_is_old",
        )
        return exploded_df.filter(f"NOT _is_old OR {partition_expr} != _home")

    def _collapsed(self, current: _Revision) -> DataFrame:
        """Build corrections that deduplicate keys within and across partitions."""
        keys = current.keys
        surrogate = self.spec.surrogate
        df = _with_partition_columns(self._rows(current), current.layout)
        grouped = df.groupBy(*keys, *current.layout)
        latest_df = grouped.agg(
            F.count("*").alias("n"), F.max(surrogate).alias(surrogate)
        )
        key_window = f"OVER (PARTITION BY {', '.join(keys)})"
        changes_df = latest_df.selectExpr(
            surrogate,
            f"sum(n) {key_window} AS copies",
            f"IF({surrogate} = max({surrogate}) {key_window}, 'revised', 'withdrawn') AS change",
        )
        return df.join(materialize(changes_df.filter("copies > 1")), surrogate)

    def _add(
        self,
        base: _Revision,
        df: DataFrame,
        marks: CommitMetadata | None,
        arranged: bool = False,
        *,
        in_ranges: bool = False,
        is_change: bool = False,
    ) -> None:
        """Write ``df`` to a new folder, then commit it together with the folders of ``base``."""
        surrogate = self.spec.surrogate
        marks = {**base.marks, **(marks or {})}
        write_id = f"{_format_write_prefix(base.number + 1)}-{uuid4().hex}"
        schema, layout, folders = base.schema, base.layout, [f"{write_id}/change=added"]
        if is_change:
            schema = columns(schema, change=TEXT)
            layout = {"change": "change", **layout}
            folders = [write_id]
        df = _with_partition_columns(conform_to_schema(df, schema), layout)
        if not arranged:
            df = _repartition_and_sort(
                df, layout, replace(self.spec, keys=base.keys), in_ranges
            )
        if surrogate:
            new_key_expr = (
                f"{marks.get('last_key', 0)}L + 1 + monotonically_increasing_id()"
            )
            df = df.withColumn(
                surrogate, F.expr(f"coalesce({surrogate}, {new_key_expr})")
            )

        target = f"{self._data}/{folders[0]}"
        df.write.save(
            target, self._format, partitionBy=list(layout), **_OPTIONS[self._format]
        )
        for _ in layout:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in list_names(self.spark, f"{self._data}/{folder}")
            ]
        if surrogate and folders:
            max_key = self._scan(base, folders).agg(F.max(surrogate)).first()[0]
            marks["last_key"] = max(max_key or 0, marks.get("last_key", 0))
        if folders or marks != base.marks or not is_change:
            self._publish(replace(base, folders=base.folders + folders, marks=marks))


def _format_write_prefix(revision: int) -> str:
    """Return a revision's folder name prefix, zero-padded so that folders sort in write order."""
    return f"write={revision:010d}"


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _get_correction_folders(revision: _Revision) -> list[str]:
    return [
        folder for folder in revision.folders if folder.split("/")[1] != "change=added"
    ]


def _hash_keys_by_day(revision: _Revision) -> Column:
    """Hash the key columns, with timestamps truncated to the UTC day."""
    is_timestamp = {
        name: revision.schema[name].dataType == INSTANT for name in revision.keys
    }
    return F.xxhash64(
        *(utc_date(name) if is_timestamp[name] else name for name in revision.keys)
    )


def _count_by_partition(
    df: DataFrame, layout: PartitionSpec, count_expr: Column
) -> dict[Partition, int]:
    """Collect a count per table partition. The result is small: a few entries per month or run."""
    grouped = df.groupBy(*map(F.expr, layout.values()))
    return {
        tuple(partition): count
        for *partition, count in grouped.agg(count_expr).collect()
    }


def _in_partitions(partitions: Collection[Partition], layout: PartitionSpec) -> Column:
    partition_key = F.concat_ws(
        "/", *(F.expr(f"string({sql})") for sql in layout.values())
    )
    return partition_key.isin(
        ["/".join(map(str, partition)) for partition in partitions]
    )


def _with_partition_columns(df: DataFrame, layout: PartitionSpec) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in layout.items()})


def _repartition_and_sort(
    df: DataFrame, layout: PartitionSpec, spec: TableSpec, in_ranges: bool
) -> DataFrame:
    """Repartition evenly across write tasks, unless ``in_ranges`` is set, and sort within each.

    Ranges are balanced by row count, so a skewed month spans many tasks while small ones share one.
    Each file also covers a narrow key range, which enables data skipping when reading one asset.
    """
    sort_cols = [
        *layout,
        *(spec.order or spec.keys),
        *([spec.surrogate] if spec.surrogate else []),
    ]
    if not in_ranges:
        df = (
            df.repartitionByRange(*sort_cols)
            if layout
            else df.hint("rebalance", *sort_cols)
        )
    return df.sortWithinPartitions(*sort_cols) if sort_cols else df


def _require_unique_keys(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``KeyViolationError`` with an example if any key is duplicated or contains a null."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in spec.keys)
    violation = (
        df.groupBy(*spec.keys).count().filter(f"count > 1 OR {has_null_key}").first()
    )
    if violation:
        raise KeyViolationError(
            f"{spec.name}: repeated or null key {violation.asDict()}"
        )
