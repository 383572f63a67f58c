"""Parse market-wide sentiment scores from raw documents and assign each trading day a band."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.dates import epoch_to_timestamp, utc_date
from candlehouse.functions.documents import parse_document
from candlehouse.functions.labels import SentimentBand, band_attribute, snake_case
from candlehouse.operators.bars import LATEST_FIRST
from candlehouse.operators.rows import deduplicate_by_key

# Read records as strings first so that one malformed record doesn't invalidate the whole array.
DOCUMENT_SCHEMA = "struct<data: array<string>>"
RECORD_SCHEMA = "struct<value: string, value_classification: string, timestamp: string>"


def _parse_integer(field: str, data_type: str) -> Column:
    """Parse digits with an optional sign and surrounding spaces as an integer, or return null."""
    return F.when(
        F.col(field).rlike(r"^ *[+-]?[0-9]+ *\z"), F.col(field).try_cast(data_type)
    )


def parse_score_records(payloads_df: DataFrame) -> DataFrame:
    """Parse documents into one row per record, flagged ``usable`` if it has a date and a score.

    A document with no records produces a single unusable row with a null ``position``.
    """
    document = parse_document(F.col("payload"), DOCUMENT_SCHEMA)
    exploded_df = payloads_df.select("run_ts", document.alias("parsed")).selectExpr(
        "run_ts",
        "posexplode_outer(IF(parsed.well_formed, parsed.document.data, NULL))"
        " AS (position, record)",
    )
    parsed_df = exploded_df.withColumn(
        "_fields", F.from_json("record", RECORD_SCHEMA)
    ).withColumns(
        {
            "_seconds": _parse_integer("_fields.timestamp", "bigint"),
            "fng_value": _parse_integer("_fields.value", "int"),
            "fng_classification": snake_case("_fields.value_classification"),
        }
    )
    with_date_df = parsed_df.withColumn(
        "_time", epoch_to_timestamp("_seconds")
    ).withColumn("date", utc_date("_time"))
    is_usable = F.expr("date IS NOT NULL AND fng_value IS NOT NULL")
    return with_date_df.withColumn("usable", is_usable).drop(
        "_fields", "_seconds", "_time"
    )


def get_scores_per_run(records_df: DataFrame) -> DataFrame:
    """Return one score per run and date, keeping the first usable record by array position."""
    deduped_df = deduplicate_by_key(
        records_df.filter("usable"), ("run_ts", "date"), "position"
    )
    return deduped_df.select("run_ts", "date", "fng_value", "fng_classification")


def get_skipped_records(records_df: DataFrame) -> DataFrame:
    """Return skipped records with a reason, plus one row for each run with no usable record."""
    skipped_df = records_df.filter("NOT usable AND position IS NOT NULL").selectExpr(
        "run_ts",
        "position",
        "record",
        "IF(date IS NULL, 'bad_timestamp', 'bad_value') AS reason",
    )
    runs_df = records_df.groupBy("run_ts").agg(F.expr("bool_or(usable) AS delivered"))
    failed_runs_df = runs_df.filter("NOT delivered").selectExpr(
        "run_ts", "'no_usable_record' AS reason"
    )
    return skipped_df.distinct().unionByName(failed_runs_df, allowMissingColumns=True)


def get_latest_scores(staged_df: DataFrame) -> DataFrame:
    """Return the latest record for each date, even if its score is null."""
    return deduplicate_by_key(staged_df, ("date",), LATEST_FIRST)


def with_sentiment_band(df: DataFrame) -> DataFrame:
    """Add sentiment band attributes derived from ``fng_value``, ignoring the provider's label."""
    return df.withColumns(
        {name: band_attribute("fng_value", name) for name in SentimentBand._fields}
    )


def attach_sentiment(daily_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Left join sentiment scores on date and add their bands. Scores are never forward-filled.

    ``scores_df`` has one row per date, so the broadcast is at most 366 rows per year.
    """
    return with_sentiment_band(
        daily_df.join(
            F.broadcast(scores_df.select("date", "fng_value")), "date", "left"
        )
    )
