"""Read input tables, each stored as a ``<name>.parquet`` file or directory in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse import schemas

INPUT_SCHEMAS = {
    "asset_list": schemas.DIM_ASSET,
    "audit_history": schemas.AUDIT_HISTORY,
    "bar_csv_lines": schemas.CSV_LINES,
    "chart_payloads": schemas.CHART_PAYLOADS,
    "extract_runs": schemas.EXTRACT_RUNS,
    "sentiment_payloads": schemas.SENTIMENT_PAYLOADS,
    "staged_bars": schemas.STAGED_BARS,
    "staged_sentiment": schemas.STAGED_SCORES,
    "stored_assets": schemas.DIM_ASSET,
    "stored_daily_facts": schemas.FACT_DAILY_WITHOUT_MODELS,
    "stored_hourly_facts": schemas.FACT_HOURLY,
    "stored_monthly_volatility": schemas.LEGACY_MONTHLY_VOLATILITY,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_input(spark, data_dir, name) for name in names]
