"""Test parsing of CSV exports. The malformed lines are synthetic."""

from candlehouse.sources.bar_csv import HEADER, parse_bar_lines
from tests.helpers import utc_time, day, frame, collect_sorted


def line(time="2025-01-01T23:00:00Z", symbol="A", close="1"):
    return f"{time},{symbol},,,,{close},,,ignored"


def parse(spark, lines, *columns):
    records = ({"n": n, "line": text} for n, text in enumerate(lines))
    lines_df = frame(spark, "n int, line string", records)
    return [row[1:] for row in collect_sorted(parse_bar_lines(lines_df), "n", *columns)]


def test_numbers_parse_as_finite_decimals_or_null(spark):
    valid = {" 1.5 ": 1.5, '"2"': 2, "-1.25E+3": -1250, ".5": 0.5, "+5.": 5}
    invalid = [
        "",
        " ",
        "n/a",
        '"1,234.5"',
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1d",
        "0x10",
        "1_0",
    ]
    closes = parse(
        spark, [line(close=text) for text in [*valid, *invalid]], "status", "close"
    )
    assert closes == [
        ("ok", value) for value in [*valid.values(), *[None] * len(invalid)]
    ]


def test_key_values_are_preserved_exactly(spark):
    lines = [line(symbol=" ä "), line('"2025-01-01T23:00:00Z"', '"A,""B"""')]
    assert parse(spark, lines, "symbol", "datetime_utc", "date", "bad_line") == [
        (" ä ", utc_time(0, 23), day(0), None),
        ('A,"B"', utc_time(0, 23), day(0), None),
    ]


def test_malformed_lines_keep_only_raw_text(spark):
    bad_timestamps = [
        "2025-02-30T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T23:59:60Z",
        "2025-1-1T00:00:00Z",
        "2025-01-01 00:00:00",
        " 2025-01-01T00:00:00Z",
        "",
    ]
    bad_keys = [
        *map(line, bad_timestamps),
        line(symbol=""),
        line(symbol='""'),
        HEADER + " ",
    ]
    bad_shapes = [" ", "a,b", line() + ",", line(symbol='"A'), "," * 30_000]
    parsed = parse(
        spark, bad_keys + bad_shapes, "status", "bad_line", "symbol", "close", "date"
    )
    assert parsed == [
        (status, text, None, None, None)
        for status, texts in (("bad_key", bad_keys), ("bad_shape", bad_shapes))
        for text in texts
    ]


def test_long_quoted_field_is_not_split(spark):
    symbol = "," * 30_000
    assert parse(spark, [line(symbol=f'"{symbol}"')], "status", "symbol") == [
        ("ok", symbol)
    ]
