"""Per-run snapshots. A snapshot becomes visible only after it is fully written."""

from collections.abc import Collection
from itertools import product
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlehouse.catalog import BY_RUN, PartitionSpec, TableSpec
from candlehouse.operators.rows import conform_to_schema
from candlehouse.schemas import TEXT, columns
from candlehouse.session import create_small_df
from candlehouse.sources.files import VersionedManifest
from candlehouse.sources.scratch import write_and_read_back
from candlehouse.sources.tables import Partition, Table


class NoSnapshotError(FileNotFoundError):
    """Raised when there is no complete snapshot to read."""


def list_run_timestamps(*tables: DataFrame) -> list[str]:
    """Return the distinct run timestamps across all tables, oldest first."""
    timestamps_df = tables[0].select("run_ts")
    for table in tables[1:]:
        timestamps_df = timestamps_df.union(table.select("run_ts"))
    return sorted(row.run_ts for row in timestamps_df.distinct().collect())


class RunSnapshots:
    """Snapshots of a dataset, one per ``run_ts``, stored as Parquet or as CSV with a header.

    ``layout`` can further partition each run by a function of the symbol, so that reading or
    replacing a subset of symbols only opens their shards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        layout: PartitionSpec = BY_RUN,
    ) -> None:
        spec = TableSpec(path, schema, layout=layout)
        self._table = Table(spark, f"{path}/{file_format}", spec, file_format)
        self._is_csv = file_format == "csv"

    def runs(self) -> list[str]:
        """Return the runs that have a complete (possibly empty) snapshot, oldest first."""
        return self._table.marks().get("runs", [])

    def revision(self) -> int:
        """Return the revision number, which increases with every write."""
        return self._table.revision()

    def write(
        self,
        df: DataFrame,
        runs: Collection[str],
        symbols: Collection[str] | None = None,
    ) -> None:
        """Write or overwrite the given runs in one pass, optionally only for ``symbols``."""
        df = df.filter(F.col("run_ts").isin(list(runs)))
        partitions = self._find(runs, symbols)
        if symbols is not None:
            is_selected = F.col("symbol").isin(list(symbols))
            retained_df = self._read(partitions).filter(~is_selected)
            df = retained_df.union(
                conform_to_schema(df.filter(is_selected), retained_df.schema)
            )
        if len(layout := self._table.spec.layout) > 1:
            # Rebalance so that each task doesn't write a small file for every shard.
            sharded_df = df.withColumns(
                {name: F.expr(sql) for name, sql in layout.items()}
            )
            df = sharded_df.hint("rebalance", *layout)
        metadata = {"runs": sorted({*self.runs(), *runs})}
        self._table.replace_partitions(df, partitions, arranged=True, marks=metadata)

    def read(
        self,
        runs: Collection[str] | None = None,
        symbols: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the given runs and symbols (default: all). Runs without a snapshot yield no rows."""
        df = self._read(self._find(self.runs() if runs is None else runs, symbols))
        return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))

    def _find(
        self, runs: Collection[str], symbols: Collection[str] | None
    ) -> set[Partition]:
        if symbols is None:
            return {
                partition
                for partition in self._table.partitions()
                if partition[0] in runs
            }
        rows_and_schema = product(runs, symbols), columns(run_ts=TEXT, symbol=TEXT)
        return self._table.partitions_of(
            create_small_df(self._table.spark, *rows_and_schema)
        )

    def _read(self, partitions: Collection[Partition]) -> DataFrame:
        # CSV fields and partition folder names can't distinguish an empty string from null.
        return self._table.read(partitions).fillna(
            "", None if self._is_csv else ["run_ts"]
        )


def read_latest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest Parquet snapshot by run timestamp, falling back to the latest CSV one."""
    for file_format in ("parquet", "csv"):
        snapshots = RunSnapshots(spark, path, schema, file_format)
        if runs := snapshots.runs():
            return snapshots.read(runs[-1:])
    raise NoSnapshotError(f"no complete snapshot under {path}")


class PendingSnapshot:
    """A star schema snapshot that has not been published yet."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.tables: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream tables can reuse the result."""
        self.tables[name] = write_and_read_back(df, f"{self.folder}/{name}")
        return self.tables[name]


class StarSnapshots:
    """Output of the transform step: a set of Parquet tables per run, published atomically.

    A snapshot is either rebuilt from staged rows or taken from the stored history. In the latter
    case, the hourly fact table contains only the bars that had not been loaded at that point.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._pointer = VersionedManifest(spark, path)

    def staged(self, run_ts: str) -> int | None:
        """Return the revision of the staged files that a run was last transformed from, if any."""
        return self._pointer.read()[1].get(run_ts, {}).get("staged")

    def draft(self) -> PendingSnapshot:
        """Start a snapshot. Readers don't see it until it is published."""
        return PendingSnapshot(f"{self._path}/data/{uuid4().hex}")

    def publish(
        self,
        run_ts: str,
        draft: PendingSnapshot,
        *,
        history: int | None = None,
        staged: int | None = None,
    ) -> None:
        """Publish a draft as a run's snapshot, replacing any previous snapshot of that run.

        ``history`` is the bar history revision the snapshot was taken from. If set, the latest
        run's history snapshot is replaced too, since a late-arriving run would leave it stale.
        ``staged`` is the revision of the staged files that the run was transformed from, if any.
        """
        schemas = {name: df.schema.jsonValue() for name, df in draft.tables.items()}
        VersionedManifest(self._spark, draft.folder).publish(0, schemas)
        revision, snapshots = self._pointer.read()
        latest_run = (
            run_ts
            if history is None
            else max([run_ts, *_list_history_snapshots(snapshots)])
        )
        entry = {"folder": draft.folder.rpartition("/")[2], "history": history}
        snapshots[latest_run] = {**snapshots.get(latest_run, {}), **entry}
        snapshots[run_ts] = {**entry, "staged": staged}
        self._pointer.publish(revision, snapshots)

    def history(self, run_ts: str | None = None) -> int | None:
        """Return the history revision of a run's snapshot (default: the latest run), if any."""
        return self._entry(run_ts)["history"]

    def including(self, run_ts: str | None = None) -> str | None:
        """Return the run whose snapshot is up to date and includes the given run's data."""
        is_rebuilt = self.history(run_ts) is None
        return (
            run_ts
            if is_rebuilt
            else max(_list_history_snapshots(self._pointer.read()[1]))
        )

    def read(self, run_ts: str | None = None) -> dict[str, DataFrame]:
        """Read the tables of a run's snapshot (default: the latest run), keyed by name."""
        folder = f"{self._path}/data/{self._entry(run_ts)['folder']}"
        return {
            name: self._spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{folder}/{name}"
            )
            for name, schema in VersionedManifest(self._spark, folder).read()[1].items()
        }

    def _entry(self, run_ts: str | None) -> dict:
        snapshots = self._pointer.read()[1]
        target_run = max(snapshots, default=None) if run_ts is None else run_ts
        if target_run not in snapshots:
            raise NoSnapshotError(
                f"no complete snapshot of {target_run or 'any run'} in {self._path}"
            )
        return snapshots[target_run]


def _list_history_snapshots(snapshots: dict[str, dict]) -> list[str]:
    return [
        run_ts for run_ts, entry in snapshots.items() if entry["history"] is not None
    ]
