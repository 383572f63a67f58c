"""Generic DataFrame operations: deduplication, schema conformance, upserts and row numbering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from candlehouse.functions.numbers import to_decimal
from candlehouse.schemas import DOUBLE, INT, LONG, columns
from candlehouse.session import create_small_df
from candlehouse.sources.scratch import materialize

# Above this limit, whole-stage codegen produces a method too large for the JVM to compile.
_MAX_BINARY_ROUNDINGS = 6
# Rows per key that would cause a straggler task, and how many of those are expected in the sample.
_CROWD_ROWS, _CROWD_SAMPLE = 200_000, 100


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the entire first row per key, ordered by the SQL expression ``order_by``.

    Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle. Each map
    task emits one row per key, so heavily duplicated keys do not cause skew.
    """
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def has_key_skew(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key is too large for one task. Used to choose a plan."""
    sample_df = df.select(*keys).sample(_CROWD_SAMPLE / _CROWD_ROWS, seed=0)
    return (
        not sample_df.groupBy(*keys)
        .count()
        .filter(F.col("count") >= _CROWD_SAMPLE)
        .isEmpty()
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns declared in ``schema``, leaving other columns unchanged.

    Doubles are rounded from their shortest decimal representation, with ties away from zero.
    Non-finite or out-of-range values become null; no rows are dropped.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    target_types = {
        f.name: f.dataType
        for f in schema
        if source_types.get(f.name, f.dataType) != f.dataType
    }
    casts = {
        name: F.expr(f"try_cast({name} AS {target_types[name].simpleString()})")
        for name in target_types
    }
    cols_to_round = [
        n
        for n in target_types
        if source_types[n] == DOUBLE and isinstance(target_types[n], DecimalType)
    ]
    exceeds_codegen_limit = len(cols_to_round) > _MAX_BINARY_ROUNDINGS
    casts.update(
        {
            name: to_decimal(name, target_types[name], apart=exceeds_codegen_limit)
            for name in cols_to_round
        }
    )
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing columns with null."""
    missing_cols = {
        name: F.lit(None) for name in schema.names if name not in df.columns
    }
    return cast_to_schema(
        df.withColumns(missing_cols) if missing_cols else df, schema
    ).selectExpr(*schema.names)


def get_changed_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_condition: str = "true",
    partition_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the rows an upsert would insert or update, with the target row as struct ``old``.

    A matched row takes all source columns, including nulls, and keeps its target-only columns.
    It is updated only if the SQL ``update_condition`` holds. Keys must be unique on both sides.

    Both sides are range-partitioned and sorted together so each source row follows its match.
    One shuffle therefore both matches rows and prepares them for writing. ``partition_exprs`` maps
    names to SQL expressions that precede the keys in the sort order; matched rows must share them.
    """
    union_df = target_df.withColumn("_sent", F.lit(False)).unionByName(
        source_df.withColumn("_sent", F.lit(True)), allowMissingColumns=True
    )
    partition_cols = {
        name: F.expr(sql) for name, sql in (partition_exprs or {}).items()
    }
    range_keys = list(dict.fromkeys([*partition_cols, *keys]))
    window_sql = f"OVER (PARTITION BY {', '.join(range_keys)} ORDER BY _sent)"
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in keys)
    lag_fields = ", ".join(
        f"'{name}', lag({name}) {window_sql}" for name in target_df.columns
    )
    old_row = F.expr(
        f"IF({keys_not_null} AND NOT lag(_sent) {window_sql}, named_struct({lag_fields}), NULL)"
    )
    paired_df = (
        union_df.withColumns(partition_cols)
        .repartitionByRange(*range_keys)
        .withColumn("old", old_row)
    )
    is_unchanged = " AND ".join(f"{name} <=> old.{name}" for name in source_df.columns)
    return paired_df.filter(
        f"_sent AND (old IS NULL OR NOT ({is_unchanged}) AND ({update_condition}))"
    ).selectExpr(
        *(
            name if name in source_df.columns else f"old.{name}"
            for name in target_df.columns
        ),
        "old",
    )


def shuffle_before_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Insert a shuffle boundary between an expensive stage and a global sort.

    A global sort samples its input first, which would otherwise run the expensive stage twice.
    """
    return df.hint("rebalance", *keys)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers from 1 using all executors. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialized once to fix their partition assignment.
    Only per-partition statistics are collected, then broadcast back as partition offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, cumulative_count = [], 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, cumulative_count + 1 - first_id))
        cumulative_count += row_count
    offsets_df = create_small_df(
        df.sparkSession, offsets, columns(_range=INT, _shift=LONG)
    )
    numbered_df = partitioned_df.join(F.broadcast(offsets_df), "_range").withColumn(
        name, F.expr("_id + _shift")
    )
    return numbered_df.drop("_range", "_id", "_shift")
