"""Storage layout of a warehouse under a single root folder."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlehouse import schemas
from candlehouse.catalog import BY_RUN, FACTS, TableSpec
from candlehouse.sources.files import VersionedManifest, list_names
from candlehouse.sources.scratch import create_scratch_folder
from candlehouse.sources.snapshots import RunSnapshots, StarSnapshots
from candlehouse.sources.tables import Table


class Warehouse:
    """Access to a warehouse's raw archive, quarantine, staged files, snapshots, tables and model.

    Each run's price payloads and staged bars are hash-partitioned into ``symbol_shards`` shards, so
    that a symbol can be read or retried on its own. The first extraction fixes the shard count.
    """

    def __init__(self, spark: SparkSession, root: str, symbol_shards: int = 4) -> None:
        self.spark, self.root = spark, root.rstrip("/")

        def open_snapshots(
            folder: str, schema: StructType, **options: Any
        ) -> RunSnapshots:
            return RunSnapshots(spark, f"{self.root}/{folder}", schema, **options)

        sharded = {**BY_RUN, "shard": f"pmod(hash(symbol), {symbol_shards:d})"}
        self.raw_charts = open_snapshots(
            "raw/charts", schemas.CHART_RESPONSES, layout=sharded
        )
        self.raw_sentiment = open_snapshots(
            "raw/sentiment", schemas.SENTIMENT_RESPONSES
        )
        self.rejected_charts = open_snapshots(
            "quarantine/charts", schemas.REJECTED_CHARTS
        )
        self.failed_symbols = open_snapshots(
            "quarantine/symbols", schemas.FAILED_SYMBOLS
        )
        self.skipped_scores = open_snapshots(
            "quarantine/scores", schemas.SKIPPED_SCORES
        )
        self.staged_bars = open_snapshots(
            "staged/bars", schemas.EXTRACTED_BARS, file_format="csv", layout=sharded
        )
        self.staged_scores = open_snapshots(
            "staged/scores", schemas.EXTRACTED_SCORES, file_format="csv"
        )
        self.finished_runs = VersionedManifest(spark, f"{self.root}/finished")
        self.snapshots = StarSnapshots(spark, f"{self.root}/snapshots")
        self.model_path = f"{self.root}/models/sentiment"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint folder, kept until the app exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it has been written yet."""
        return Table(self.spark, f"{self.root}/tables/{spec.name}", spec)

    def store(self, name: str, df: DataFrame) -> None:
        """Create or replace a derived table, such as a summary, using the schema of ``df``."""
        self.table(TableSpec(name, df.schema)).replace(df, arranged=True)

    def read(self, name: str) -> DataFrame:
        """Read a table by name. Raise ``FileNotFoundError`` if it has never been written."""
        table = self._named(name)
        if not table.exists():
            raise FileNotFoundError(f"the warehouse at {self.root} has no table {name}")
        return table.read()

    def stored_tables(self) -> list[Table]:
        """List all tables that have been written."""
        tables = map(self._named, list_names(self.spark, f"{self.root}/tables"))
        return [table for table in tables if table.exists()]

    def read_all(self) -> dict[str, DataFrame]:
        """Read all stored tables, keyed by name."""
        return {table.spec.name: table.read() for table in self.stored_tables()}

    def _named(self, name: str) -> Table:
        """Look up a table by name.

        The manifest stores the schema, keys and layout. Only fact tables need their full spec.
        """
        fact_specs = {spec.name: spec for spec in FACTS}
        return self.table(fact_specs.get(name) or TableSpec(name, StructType()))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a named temporary view for ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
