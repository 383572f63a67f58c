"""Read and validate CSV exports of bars produced by external tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.functions.dates import utc_date
from candlehouse.operators.bars import sanitize_bars
from candlehouse.schemas import BAR_VALUES, TEXT, columns

FIELDS = ("datetime_utc", "symbol", *BAR_VALUES, "date")
HEADER = ",".join(FIELDS)

# Read fields as strings because Spark's casts accept non-numeric values such as '1d'.
_LINE_SCHEMA = columns(**dict.fromkeys(FIELDS, TEXT), misshapen=TEXT)
_LINE_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_QUOTED_FIELD_PATTERN = r'"[^"]*"'
# At about twice this many fields, the CSV parser fails the task instead of flagging the line.
_TOO_MANY_FIELDS = 10_000


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    return F.when(
        F.col(column).rlike(pattern), F.expr(f"try_cast({column} AS {data_type})")
    )


def parse_bar_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column into bar columns and a ``status``, skipping headers and empty lines.

    The status is ``bad_shape`` if the line does not have nine fields, ``bad_key`` if it lacks a
    symbol or a valid timestamp, and ``ok`` otherwise. Invalid rows have null bar columns and keep
    the raw text in ``bad_line``. Invalid numeric values become null.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    field_count = F.size(
        F.split(
            F.regexp_replace("line", _QUOTED_FIELD_PATTERN, ""), ",", _TOO_MANY_FIELDS
        )
    )
    is_parsable = (F.octet_length("line") < _TOO_MANY_FIELDS) | (
        field_count < _TOO_MANY_FIELDS
    )
    record = F.from_csv(
        F.when(is_parsable, F.col("line")), _LINE_SCHEMA.toDDL(), _LINE_OPTIONS
    )
    parsed_df = lines_df.filter(~F.col("line").isin("", HEADER)).withColumn(
        "fields", record
    )
    timestamped_df = parsed_df.withColumn(
        "time", _cast_if_matches("fields.datetime_utc", _TIMESTAMP_PATTERN, "timestamp")
    )
    validated_df = timestamped_df.selectExpr(
        "*",
        "CASE WHEN fields IS NULL OR fields.misshapen IS NOT NULL THEN 'bad_shape'"
        " WHEN time IS NULL OR fields.symbol IS NULL THEN 'bad_key' ELSE 'ok' END AS status",
    ).withColumns(
        {
            name: F.expr(f"IF(status = 'ok', {name}, NULL)")
            for name in ("fields", "time")
        }
    )
    bars_df = validated_df.select(
        *passthrough_columns,
        "status",
        "fields.symbol",
        F.col("time").alias("datetime_utc"),
        *(
            _cast_if_matches(f"fields.{name}", _NUMBER_PATTERN, "double").alias(name)
            for name in BAR_VALUES
        ),
        utc_date("time").alias("date"),
        F.expr("IF(status = 'ok', NULL, line) AS bad_line"),
    )
    return sanitize_bars(bars_df)


def read_bar_csv(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Read a folder of CSV files, parse each line with ``parse_bar_lines`` and add ``source_file``.

    Reading as text keeps large files splittable and preserves malformed lines verbatim.
    """
    lines_df = spark.read.text(folder, lineSep=line_separator)
    return parse_bar_lines(
        lines_df.selectExpr("_metadata.file_path AS source_file", "value AS line")
    )
