"""Assign row numbers within hot keys so that skewed groups can be split across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.operators.rows import add_row_numbers
from candlehouse.sources.scratch import materialize


def rank_within_hot_keys(
    df: DataFrame, key: str, order_by: Sequence[Column], most: int
) -> DataFrame:
    """Add ``place``, a zero-based row number within each key that has more than ``most`` rows.

    Rows are numbered by ``order_by``, and duplicate rows get distinct numbers. Rows of all other
    keys get 0, and null is treated as a regular key. The numbering is materialized, so unlike with
    a random salt, a retried task distributes its rows the same way. Hot keys are range-partitioned
    for sorting and are never collected in a single task.
    """
    key_counts = df.groupBy(F.col(key).alias("crowd")).count()
    hot_keys = materialize(key_counts.filter(F.col("count") > most).select("crowd"))
    unnumbered = df.withColumn("place", F.lit(0).cast("long"))
    if hot_keys.isEmpty():
        return unnumbered

    join_condition = F.col(key).eqNullSafe(F.col("crowd"))
    hot_rows = df.join(hot_keys, join_condition, "left_semi")
    hot_rows = materialize(
        hot_rows.withColumn("serial", F.monotonically_increasing_id())
    )
    ranked = add_row_numbers(hot_rows, [key, *order_by, "serial"], "rank")
    min_ranks = ranked.groupBy(F.col(key).alias("crowd")).agg(
        F.min("rank").alias("first_rank")
    )
    rank_in_key = (F.col("rank") - F.col("first_rank")).alias("place")
    numbered = ranked.join(materialize(min_ranks), join_condition).select(
        *df.columns, rank_in_key
    )
    return unnumbered.join(hot_keys, join_condition, "left_anti").union(numbered)
