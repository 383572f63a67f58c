"""OLAP cube operations on a denormalized table: aggregations, rollups and pivots of measures."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MEASURES = {
    "days": "count(*)",
    "avg_close": "avg(close)",
    "avg_daily_return": "avg(daily_return)",
    "avg_volatility_7d": "avg(volatility_7d)",
    "avg_rsi_14": "avg(rsi_14)",
    "avg_fng_value": "avg(fng_value)",
    "total_volume": "sum(volume)",
    "max_daily_return": "max(daily_return)",
    "min_daily_return": "min(daily_return)",
    "max_volatility_7d": "max(volatility_7d)",
}

# Expressions that convert the star schema's numeric and boolean attributes to cube levels.
_LEVEL_EXPRS = {
    "year": "string(year)",
    "quarter": "concat('Q', quarter)",
    "month": "int(month)",
    "week": "int(week)",
    "day_of_week": "int(day_of_week)",
    "fng_value": "double(fng_value)",
    "is_market_anomaly_ml": (
        "CASE is_market_anomaly_ml WHEN true THEN 'True' WHEN false THEN 'False' END"
    ),
}


def to_mart(daily_df: DataFrame) -> DataFrame:
    """Build the mart from denormalized daily rows: format levels and cast decimals to doubles."""
    decimal_cols = [
        field.name
        for field in daily_df.schema
        if isinstance(field.dataType, DecimalType)
    ]
    level_exprs = {
        name: sql for name, sql in _LEVEL_EXPRS.items() if name in daily_df.columns
    }
    column_exprs = {**{name: f"double({name})" for name in decimal_cols}, **level_exprs}
    return daily_df.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def _aggregates(measures: Sequence[str]) -> list[Column]:
    unknown = [name for name in measures if name not in MEASURES]
    if unknown or not measures:
        raise ValueError(f"choose measures from {list(MEASURES)}, not {unknown}")
    return [F.expr(f"{MEASURES[name]} AS {name}") for name in measures]


def cube_query(
    mart: DataFrame,
    measures: Sequence[str],
    levels: Sequence[str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Aggregate measures by levels over rows matching ``where``. Nulls form their own group."""
    filtered_df = mart if where is None else mart.filter(where)
    return filtered_df.groupBy(*levels).agg(*_aggregates(measures))


def cube_rollup(
    mart: DataFrame, measures: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Compute all subtotals along a hierarchy in one pass.

    ``depth`` is the number of grouped levels, which distinguishes subtotals from null members.
    """
    depth = F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    rollup_df = mart.rollup(*levels).agg(depth, *_aggregates(measures))
    return rollup_df.select("depth", *levels, *measures)


def aggregate_by_grains(
    mart: DataFrame,
    measures: Sequence[str],
    grains: Mapping[str, Sequence[str]],
    grain_col: str,
) -> DataFrame:
    """Aggregate measures at several named grains in one pass. ``grain_col`` holds the grain name.

    Levels that a grain doesn't use are null. Grains with the same levels are computed once.
    """
    levels = list(dict.fromkeys(level for grain in grains.values() for level in grain))
    grain_names: dict[tuple[str, ...], list[str]] = {}
    for name, grain in grains.items():
        grain_names.setdefault(
            tuple(level for level in levels if level in grain), []
        ).append(name)

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, level in enumerate(reversed(levels)) if level not in grain
        )

    agg_df = mart.groupingSets([list(grain) for grain in grain_names], *levels).agg(
        F.grouping_id().alias("_grain"), *_aggregates(measures)
    )
    names_by_id = F.map_from_arrays(
        F.lit([grouping_id(grain) for grain in grain_names]),
        F.lit(list(grain_names.values())),
    )
    return agg_df.select(
        F.explode(names_by_id[F.expr("int(_grain)")]).alias(grain_col),
        *levels,
        *measures,
    )


def stack_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot measure columns into rows of ``measure`` and ``value``."""
    levels = [name for name in df.columns if name not in measures]
    return df.unpivot(levels, list(measures), "measure", "value")


def column_name(member: str) -> str:
    """Convert a member to a column name: 'Extreme Fear' -> extreme_fear, 'ABC-USD' -> abc_usd."""
    return re.sub(r"\W", "_", member).lower()


def pivot(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    members: Sequence[str],
    agg_expr: Column,
) -> DataFrame:
    """Pivot an aggregate into one column per listed member of ``pivot_col``; empty cells are null.

    Members must be explicit, because a high-cardinality level like symbol gives too many columns.
    """
    names = [column_name(member) for member in members]
    if len(set(names)) < len(names):
        raise ValueError(
            f"the members {list(members)} don't give distinct column names"
        )
    filtered_df = df.filter(F.col(pivot_col).isin(*members))
    return (
        filtered_df.groupBy(*group_cols)
        .pivot(pivot_col, list(members))
        .agg(agg_expr)
        .toDF(*group_cols, *names)
    )
