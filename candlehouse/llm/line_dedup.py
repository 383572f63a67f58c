"""Incrementally deduplicate lines across documents, one batch at a time.

A line's dedup key is the line with surrounding whitespace trimmed and A-Z lowercased. The 128-bit
hashes of all keys seen so far are stored in levels of sorted runs, as in an LSM tree. Each run is a
bucketed Parquet table, so a batch is shuffled once into those buckets and sort-merge joined with
the runs in their stored order. Compaction also works per bucket, so runs are never shuffled.
"""

import string
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm.frames import (
    WHITE_SPACE,
    PassthroughColumns,
    configured,
    text_or_empty,
    shuffle_partitions,
)
from candlehouse.sources.files import VersionedManifest
from candlehouse.sources.scratch import materialize, create_scratch_folder

MIN_CHARS = 10
# Let Spark reuse the sort order and bucketing of stored runs. These settings don't affect results.
_BUCKETED_SCAN_CONF = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.unionOutputPartitioning": "true",
}


class LineIndex:
    """Index from each line hash seen so far to its owning document, persisted under ``path``.

    Lines with keys shorter than ``min_chars`` code points are never removed. Once a level has
    ``fanout`` runs, they are compacted into one run at the next level, so each batch joins against
    a logarithmic number of runs. ``buckets`` and ``min_chars`` are fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        min_chars: int = MIN_CHARS,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._path = path
        self._fanout = fanout
        self._pointer = VersionedManifest(spark, path)
        manifest = self._pointer.read()[1]
        self._min_chars = manifest.get("min_chars", min_chars)
        self._buckets = manifest.get("buckets", buckets or shuffle_partitions(spark))

    def levels(self) -> list[list[str]]:
        """Return the current run names grouped by level, smallest runs first."""
        return self._pointer.read()[1].get("levels", [[]])

    def deduplicate(self, docs_df: DataFrame, batch_id: str) -> DataFrame:
        """Add a batch of documents to the index and return it deduplicated, as in ``dedup_lines``.

        Lines from earlier batches take precedence. Replaying a batch, for example after a crash,
        is idempotent: it returns the original result and leaves the index unchanged.
        """
        lines_df = materialize(_hashed_lines(docs_df, self._min_chars))
        return _keep_owned_lines(docs_df, lines_df, self.claim(lines_df, batch_id))

    def claim(self, lines_df: DataFrame, batch_id: str) -> DataFrame:
        """Store and return each ``line_hash`` not yet in the index, with its minimum ``doc_id``."""
        revision, manifest = self._pointer.read()
        levels = manifest.get("levels", [[]])
        batch_runs = manifest.get("batches", {})
        if batch_id not in batch_runs:
            with configured(self._spark, _BUCKETED_SCAN_CONF):
                batch_runs[batch_id] = self._write(self.unseen(lines_df))
                levels[0].append(batch_runs[batch_id])
                self._compact(levels)
            settings = {"min_chars": self._min_chars, "buckets": self._buckets}
            self._pointer.publish(
                revision, {**settings, "levels": levels, "batches": batch_runs}
            )
        return self._read(batch_runs[batch_id])

    def unseen(self, lines_df: DataFrame) -> DataFrame:
        """Return the rows ``claim`` would store. Duplicates are combined before the shuffle."""
        valid_df = lines_df.filter("doc_id IS NOT NULL")
        owners_df = valid_df.groupBy("line_hash").agg(
            F.min("doc_id").cast("long").alias("doc_id")
        )
        owners_df = owners_df.repartition(self._buckets, "line_hash")
        for level in reversed(self.levels()):
            for run in level:
                owners_df = owners_df.join(
                    self._read(run).hint("merge"), "line_hash", "left_anti"
                )
        return owners_df

    def _compact(self, levels: list[list[str]]) -> None:
        level = 0
        while len(levels[level]) >= self._fanout:
            # The filter drops no rows, but Spark doesn't align the buckets of unfiltered scans.
            run_dfs = (
                self._read(run).filter("doc_id IS NOT NULL") for run in levels[level]
            )
            merged_df = reduce(DataFrame.union, run_dfs)
            levels[level], level = [], level + 1
            if level == len(levels):
                levels.append([])
            levels[level].append(self._write(merged_df))

    def _write(self, owners_df: DataFrame) -> str:
        run = uuid4().hex
        writer = owners_df.write.bucketBy(self._buckets, "line_hash").sortBy(
            "line_hash"
        )
        with self._catalog_entry() as table:
            writer.saveAsTable(table, format="parquet", path=f"{self._path}/runs/{run}")
        return run

    def _read(self, run: str) -> DataFrame:
        location = f"{self._path}/runs/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (line_hash BINARY, doc_id BIGINT) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only tracks bucketing for catalog tables. These tables are external, so dropping
        them leaves their files in place.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def dedup_lines(
    docs_df: DataFrame, *, min_chars: int = MIN_CHARS, batches: int = 4
) -> DataFrame:
    """Keep each line only in the document with the smallest ``doc_id`` that contains its key.

    Documents are added to a new ``LineIndex`` in ``batches`` ascending id ranges. ``text`` is
    rewritten, and ``n_lines`` (before deduplication) and ``n_dropped`` are added.

    The owning document keeps all its copies of a line, and rows with the same id share ownership.
    Null or empty text counts as one empty line and is left unchanged. Rows with a null id are
    neither indexed nor deduplicated. Empty input returns an empty DataFrame, and processing time
    per document is linear in its length.
    """
    spark = docs_df.sparkSession
    index = LineIndex(spark, create_scratch_folder(spark, "lines"), min_chars=min_chars)
    lines_df = materialize(_hashed_lines(docs_df, min_chars))
    owner_dfs = [
        index.claim(lines_df.filter(in_range), str(batch_id))
        for batch_id, in_range in enumerate(_id_ranges(lines_df, batches))
    ]
    return _keep_owned_lines(docs_df, lines_df, reduce(DataFrame.union, owner_dfs))


def _id_ranges(lines_df: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split the ids into ascending ranges with roughly equal line counts."""
    quantiles = [i / num_ranges for i in range(num_ranges)]
    bounds = (
        lines_df.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    )
    bound_checks = (F.col("doc_id") >= bound for bound in sorted(set(bounds[1:])))
    return [
        lower & ~upper
        for lower, upper in pairwise([F.lit(True), *bound_checks, F.lit(False)])
    ]


def _hashed_lines(docs_df: DataFrame, min_chars: int) -> DataFrame:
    """Hash each line eligible for removal. ``version`` distinguishes texts with the same id."""
    valid_df = PassthroughColumns(docs_df, "doc_id", "text").rows.filter(
        "doc_id IS NOT NULL"
    )
    lines_df = valid_df.withColumn("version", F.xxhash64("text")).select(
        "doc_id", "version", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    dedup_key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return lines_df.filter(F.length(stripped) >= min_chars).select(
        "doc_id", "version", "place", F.unhex(F.md5(dedup_key)).alias("line_hash")
    )


def _keep_owned_lines(
    docs_df: DataFrame, lines_df: DataFrame, owners_df: DataFrame
) -> DataFrame:
    """Remove lines owned by other documents from each text.

    Every join key includes ``doc_id``, so frequent lines don't create hot keys.
    """
    dropped_df = (
        lines_df.join(owners_df, ["doc_id", "line_hash"], "left_anti")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("place").alias("dropped"))
    )
    passthrough = PassthroughColumns(docs_df, "doc_id", "text")
    joined_df = (
        passthrough.rows.withColumn("version", F.xxhash64("text"))
        .join(dropped_df, ["doc_id", "version"], "left")
        .withColumn("lines", F.split(text_or_empty("text"), "\n"))
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    result_df = joined_df.withColumns(
        {
            "text": F.when(F.isnull("dropped"), F.col("text")).otherwise(deduped_text),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
        }
    )
    return passthrough.restore(result_df, "n_lines", "n_dropped")
