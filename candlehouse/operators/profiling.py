"""Statistical profiles of unrounded daily data, with approximate quantiles for large groups.

Exact quartiles are computed only per symbol on daily rows, where the date range bounds group size.
Intraday bars and market-wide groups are unbounded, so they use mergeable quantile sketches.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.labels import BAND_NAMES
from candlehouse.functions.numbers import percent
from candlehouse.functions.windows import SYMBOL_WINDOW
from candlehouse.operators.cube import pivot

SUMMARY_COLUMNS = ("close", "daily_return", "volatility_7d", "rsi_14", "volume")
CORRELATION_COLUMNS = (
    "close",
    "daily_return",
    "ma7",
    "ma30",
    "volatility_7d",
    "rsi_14",
    "fng_value",
    "volume_zscore",
)
HISTOGRAM_BINS = {"daily_return": 60, "rsi_14": 40}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
TAIL_QUANTILES = {"p01": 0.01, **QUARTILES, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def _unpivot_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot columns to rows. Unlike ``unpivot``, ``stack`` preserves partitioning by symbol."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in names)
    return rows.selectExpr(
        "symbol", f"stack({len(names)}, {stack_args}) AS (column_name, value)"
    )


def _quantile_array_sql(quantiles: Mapping[str, float]) -> str:
    return (
        f"array({', '.join(f'{probability}D' for probability in quantiles.values())})"
    )


def _named(quantiles: Mapping[str, float]) -> list[str]:
    return [f"quantiles[{index}] AS {name}" for index, name in enumerate(quantiles)]


def _compute_summary_stats(
    rows: DataFrame, names: Sequence[str], quartiles_sql: str
) -> DataFrame:
    """Summarize each column per symbol. ``{}`` in ``quartiles_sql`` is the column placeholder."""
    stats_sql = ", ".join(
        f"""struct('{name}' AS column_name, count({name}) AS n, avg({name}) AS mean,
                   stddev({name}) AS std, min({name}) AS min_value, max({name}) AS max_value,
                   {quartiles_sql.format(name)} AS quantiles)""" for name in names
    )
    summary_df = rows.groupBy("symbol").agg(F.expr(f"array({stats_sql}) AS figures"))
    return summary_df.selectExpr("symbol", "inline(figures)").selectExpr(
        "symbol",
        "column_name",
        "n",
        "mean",
        "std",
        "min_value",
        *_named(QUARTILES),
        "max_value",
    )


def describe(days: DataFrame, names: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Return summary statistics with exact quartiles per symbol and column, to 4 decimals."""
    stats_df = _compute_summary_stats(
        days, names, f"percentile({{}}, {_quantile_array_sql(QUARTILES)})"
    )
    return stats_df.withColumns(
        {name: F.expr(f"bround({name}, 4)") for name in stats_df.columns[3:]}
    )


def describe_approx(bars_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return unrounded ``describe`` statistics with approximate quartiles, for any group size."""
    quartiles_sql = (
        f"percentile_approx({{}}, {_quantile_array_sql(QUARTILES)}, {SKETCH_ACCURACY})"
    )
    return _compute_summary_stats(bars_df, names, quartiles_sql)


def monthly_tails_approx(days: DataFrame, name: str) -> DataFrame:
    """Estimate a column's quartiles, p01 and p99 across symbols, per month and overall ('all')."""
    values_df = days.filter(f"{name} IS NOT NULL").selectExpr(
        name, "explode(array(date_format(date, 'yyyy-MM'), 'all')) AS period"
    )
    quantiles_df = values_df.groupBy("period").agg(
        F.expr("count(*) AS n"),
        F.expr(
            f"percentile_approx({name}, {_quantile_array_sql(TAIL_QUANTILES)}, {SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    return quantiles_df.selectExpr("period", "n", *_named(TAIL_QUANTILES))


def missing_profile(rows: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    null_counts_sql = ", ".join(
        f"'{name}', count(*) - count(`{name}`)" for name in rows.columns
    )
    counts_df = rows.selectExpr(
        "count(*) AS total", f"map({null_counts_sql}) AS nulls"
    ).selectExpr("total", "explode(nulls) AS (column_name, missing)")
    null_pct = percent("missing", "total", ties_to_even=True)
    return counts_df.filter("missing > 0").withColumn("pct", null_pct).drop("total")


def histograms(days: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS) -> DataFrame:
    """Compute equal-width histograms over each symbol's value range, including empty bins.

    ``bins`` maps each column to its bin count. The last bin includes the maximum value, and the
    range of a constant series is padded by 0.5 on each side.
    """
    window_sql = "OVER (PARTITION BY symbol, column_name)"
    padding_sql = f"IF(min(value) {window_sql} = max(value) {window_sql}, 0.5D, 0D)"
    bin_count_cases = " ".join(
        f"WHEN '{name}' THEN {count}" for name, count in bins.items()
    )
    values_df = (
        _unpivot_columns(days, list(bins))
        .filter("value IS NOT NULL")
        .selectExpr(
            "*",
            f"CASE column_name {bin_count_cases} END AS bins",
            f"min(value) {window_sql} - {padding_sql} AS range_low",
            f"max(value) {window_sql} + {padding_sql} AS range_high",
            f"avg(value) {window_sql} AS mean",
        )
    )
    group_cols = ["symbol", "column_name", "bins", "range_low", "range_high", "mean"]
    bin_index = F.expr(
        "int(least(width_bucket(value, range_low, range_high, bins), bins)) AS bin"
    )
    bin_counts_df = (
        values_df.groupBy(*group_cols, bin_index)
        .count()
        .groupBy(*group_cols)
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
    )
    return bin_counts_df.selectExpr(
        "*", "explode(sequence(1, bins)) AS bin"
    ).selectExpr(
        "symbol",
        "column_name",
        "bin",
        "coalesce(try_element_at(counts, bin), 0) AS n",
        "range_low",
        "range_high",
        "mean",
    )


def box_stats(days: DataFrame, name: str, reach: float = 1.5) -> DataFrame:
    """Compute a column's box plot quartiles, whiskers and outlier count per symbol.

    ``reach`` is the IQR multiplier for the Tukey fences. Values on a fence are not outliers.
    """
    values_df = days.filter(f"{name} IS NOT NULL").selectExpr(
        "symbol",
        f"{name} AS value",
        f"percentile({name}, {_quantile_array_sql(QUARTILES)}) {SYMBOL_WINDOW} AS quantiles",
    )
    within_fences = (
        f"value BETWEEN q1 - {reach} * (q3 - q1) AND q3 + {reach} * (q3 - q1)"
    )
    return (
        values_df.selectExpr("symbol", "value", *_named(QUARTILES))
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS n"),
            *(F.expr(f"min({quartile}) AS {quartile}") for quartile in QUARTILES),
            F.expr(f"min(value) FILTER (WHERE {within_fences}) AS whisker_low"),
            F.expr(f"max(value) FILTER (WHERE {within_fences}) AS whisker_high"),
            F.expr(f"count_if(NOT {within_fences}) AS outliers"),
        )
    )


def iqr_outliers(days: DataFrame, name: str = "daily_return") -> DataFrame:
    """Return the count and percentage of IQR outliers per symbol."""
    counts_df = box_stats(days, name).select("symbol", "n", "outliers")
    return counts_df.withColumn("pct", percent("outliers", "n", ties_to_even=True))


def anomaly_rate(days: DataFrame) -> DataFrame:
    """Return the percentage of days with a volume anomaly per symbol."""
    counts_df = days.groupBy("symbol").agg(
        F.expr("count_if(is_volume_anomaly) AS anomaly_days"),
        F.expr("count(*) AS total_days"),
    )
    return counts_df.withColumn(
        "pct", percent("anomaly_days", "total_days", ties_to_even=True)
    )


def label_frequency(scores_df: DataFrame) -> DataFrame:
    """Count days per provider-assigned sentiment label, most frequent first."""
    labels_df = scores_df.selectExpr("fng_classification AS provider_label").filter(
        "provider_label != ''"
    )
    return (
        labels_df.groupBy("provider_label")
        .agg(F.expr("count(*) AS days"))
        .orderBy(F.desc("days"))
    )


def monthly_volatility_matrix(days: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot mean volatility to a row per month and a column per given symbol, to 4 decimals."""
    with_month_df = days.withColumn("year_month", F.date_format("date", "yyyy-MM"))
    return pivot(
        with_month_df,
        ["year_month"],
        "symbol",
        symbols,
        F.expr("bround(avg(volatility_7d), 4)"),
    )


def return_by_band_matrix(days: DataFrame) -> DataFrame:
    """Pivot mean return to a row per symbol and a column per sentiment band, to 4 decimals."""
    returns_df = days.filter("daily_return IS NOT NULL")
    avg_return = F.expr("bround(avg(daily_return), 4)")
    return pivot(returns_df, ["symbol"], "fng_classification", BAND_NAMES, avg_return)


def _center_columns(days: DataFrame, names: Sequence[str]) -> DataFrame:
    """Mean-center columns per symbol over complete rows; a null in one column nulls them all.

    Constant columns yield exact zeros, which subtracting a floating-point mean would not guarantee.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in names)
    masked_df = days.selectExpr(
        "symbol",
        *(f"IF({is_complete}, double({name}), NULL) AS {name}" for name in names),
    )

    def deviation_sql(name: str) -> str:
        is_constant = f"min({name}) {SYMBOL_WINDOW} = max({name}) {SYMBOL_WINDOW}"
        return (
            f"{name} - IF({is_constant}, {name}, avg({name}) {SYMBOL_WINDOW}) AS {name}"
        )

    return masked_df.selectExpr("symbol", *map(deviation_sql, names))


def _pearson_corr_sql(x: str, y: str, scale: int) -> str:
    """Build correlation SQL for two centered columns. Unlike ``corr``, it never divides by zero."""
    denominator = f"sqrt(sum({x} * {x})) * sqrt(sum({y} * {y}))"
    return f"bround(try_divide(sum({x} * {y}), {denominator}), {scale})"


def sentiment_correlation(days: DataFrame) -> DataFrame:
    """Correlate the sentiment score with the same-day return per symbol, to 4 decimals."""
    correlation = F.expr(_pearson_corr_sql("fng_value", "daily_return", 4))
    by_symbol = _center_columns(days, ("fng_value", "daily_return")).groupBy("symbol")
    return by_symbol.agg(F.expr("count(fng_value) AS pairs"), correlation.alias("r"))


def correlation_matrix(
    days: DataFrame, names: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Return each symbol's lower-triangle correlation matrix over complete rows, to 2 decimals."""
    cells_sql = ", ".join(
        f"struct('{feature_a}' AS feature_a, '{feature_b}' AS feature_b,"
        f" count({names[0]}) AS n, {_pearson_corr_sql(feature_a, feature_b, 2)} AS r)"
        for feature_b, feature_a in combinations(names, 2)
    )
    matrices_df = (
        _center_columns(days, names)
        .groupBy("symbol")
        .agg(F.expr(f"array({cells_sql}) AS cells"))
    )
    return matrices_df.selectExpr("symbol", "inline(cells)").filter("n > 0")


def dataset_summary(days: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Return row counts, date range and mean volatility per asset, plus both fact table totals."""
    asset_stats_df = days.groupBy("asset_key", "symbol").agg(
        F.expr("count(*) AS daily_rows"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr("bround(avg(volatility_7d), 4) AS avg_volatility"),
    )
    return asset_stats_df.join(
        hourly_df.groupBy("asset_key").count(), "asset_key", "left"
    ).select(
        "symbol",
        "daily_rows",
        F.expr("coalesce(count, 0) AS hourly_rows"),
        "first_date",
        "last_date",
        "avg_volatility",
        days.selectExpr("count(*)").scalar().alias("total_daily_rows"),
        hourly_df.selectExpr("count(*)").scalar().alias("total_hourly_rows"),
    )
