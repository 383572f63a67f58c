"""Clean and deduplicate overlapping batches of intraday bars, and aggregate them to daily bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.dates import utc_date
from candlehouse.functions.numbers import finite_or_null, deterministic_sum
from candlehouse.operators.rows import has_key_skew, deduplicate_by_key
from candlehouse.schemas import BAR_KEY, BAR_VALUES, DAY_KEY, OHLCV

# Deduplication order: prefer the latest run, then the first record within that run.
LATEST_FIRST = "run_ts DESC, line_id"

_MONTH = "trunc(date, 'month')"


def sanitize_bars(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with nulls."""
    return bars.withColumns({name: finite_or_null(name) for name in BAR_VALUES})


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Drop bars whose OHLCV values are all null."""
    return bars.filter(" OR ".join(f"{name} IS NOT NULL" for name in OHLCV))


def filter_usable_bars(bars: DataFrame) -> DataFrame:
    """Sanitize bars, keep those with at least one finite OHLCV value, and add the UTC ``date``."""
    return drop_empty_bars(sanitize_bars(bars)).withColumn(
        "date", utc_date("datetime_utc")
    )


def newest_versions(bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar. Duplicates are reduced map-side before the shuffle."""
    return deduplicate_by_key(bars, BAR_KEY, LATEST_FIRST)


def newest_by_day(bars: DataFrame) -> DataFrame:
    """Like ``newest_versions``, but partitioned by symbol and date so a rollup needs no shuffle.

    Falls back to partitioning by the full bar key if the day key is skewed.
    """
    if has_key_skew(bars, DAY_KEY):
        return newest_versions(bars)
    return _dedup_within_partitions(bars.repartition(*DAY_KEY), *DAY_KEY)


def newest_by_month(bars: DataFrame, series: str = "symbol") -> DataFrame:
    """Like ``newest_versions``, but range-partitioned by month, ``series`` and timestamp.

    This matches the table layout. It takes one shuffle, or two if the bar key is skewed and
    duplicates must be removed first.
    """
    if has_key_skew(bars, BAR_KEY):
        bars = newest_versions(bars)
    with_month_df = bars.withColumn("_month", F.expr(_MONTH)).drop("date")
    partitioned_df = with_month_df.repartitionByRange("_month", series, "datetime_utc")
    latest_df = _dedup_within_partitions(partitioned_df, "_month", series)
    return latest_df.withColumn("date", utc_date("datetime_utc")).select(bars.columns)


def _dedup_within_partitions(bars: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the latest version of bars already partitioned by ``partition_cols``, with no shuffle.

    Sorting is fastest when the leading sort key is numeric and nearly unique.
    """
    sort_prefix = "shiftleft(bigint(hash(symbol)), 32) ^ unix_seconds(datetime_utc)"
    return deduplicate_by_key(
        bars,
        list(dict.fromkeys([sort_prefix, *partition_cols, *BAR_KEY])),
        LATEST_FIRST,
    )


def get_latest_bars(
    staged_df: DataFrame, dedup_fn: Callable[[DataFrame], DataFrame] = newest_versions
) -> DataFrame:
    """Return the latest non-empty record for each bar, without merging fields across versions.

    The choice of ``dedup_fn`` affects only how the result is partitioned.
    """
    return dedup_fn(filter_usable_bars(staged_df))


def daily_bars(bars: DataFrame, series: str = "symbol") -> DataFrame:
    """Aggregate to one row per ``series`` and date, with the bar count in the ``bars`` column.

    Open and close are the day's first and last non-null values. Volume is summed deterministically,
    because a z-score would otherwise flag floating-point noise as an anomaly. All aggregates
    combine map-side, so each day shuffles one row per map task regardless of its bar count.
    """
    return bars.groupBy(series, "date").agg(
        F.expr("min_by(open, IF(open IS NULL, NULL, datetime_utc)) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, IF(close IS NULL, NULL, datetime_utc)) AS close"),
        F.coalesce(deterministic_sum("volume"), F.lit(0.0)).alias("volume"),
        F.expr("count(*) AS bars"),
    )
