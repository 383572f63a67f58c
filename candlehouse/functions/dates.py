"""UTC date and time expressions, based on epoch seconds to ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({ts_col}) / 86400) AS INT))"
    )


def utc_hour(ts_col: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.expr(f"CAST(pmod(unix_seconds({ts_col}), 86400) DIV 3600 AS SMALLINT)")


def midnight_epoch_seconds(date_col: str) -> Column:
    """Return the start of a UTC day in epoch seconds."""
    return F.expr(f"unix_date({date_col}) * 86400L")


def epoch_to_timestamp(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.expr(
        f"IF({seconds} BETWEEN -62135596800 AND 253402300799, timestamp_seconds({seconds}), NULL)"
    )


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return the calendar attributes of a date. Weeks are ISO weeks and Monday is day 0."""
    return {
        "date_key": date_key(date_col),
        "year": F.expr(f"CAST(year({date_col}) AS SMALLINT)"),
        "quarter": F.expr(f"CAST(quarter({date_col}) AS SMALLINT)"),
        "month": F.expr(f"CAST(month({date_col}) AS SMALLINT)"),
        "week": F.expr(f"CAST(weekofyear({date_col}) AS SMALLINT)"),
        "day_of_week": F.expr(f"CAST(weekday({date_col}) AS SMALLINT)"),
        "day_name": F.expr(f"date_format({date_col}, 'EEEE')"),
        "is_weekend": F.expr(f"weekday({date_col}) >= 5"),
    }
