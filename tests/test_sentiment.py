"""Tests for sentiment payload parsing, scores and bands. All payloads are synthetic."""

import json

from candlehouse import schemas
from candlehouse.functions.labels import display_label
from candlehouse.operators import sentiment
from tests.helpers import (
    utc_time,
    day,
    frame,
    make_sentiment_payload,
    collect_sorted,
    staged_scores,
)


def epoch_seconds(day_offset, hours=0):
    return int(utc_time(day_offset, hours).timestamp())


def make_duplicated_records(spark, **payloads):
    """Parse two copies of each payload to simulate duplicate delivery."""
    rows = [
        {"run_ts": run_ts, "payload": payload} for run_ts, payload in payloads.items()
    ]
    return sentiment.parse_score_records(
        frame(spark, schemas.SENTIMENT_PAYLOADS, rows * 2)
    )


def test_only_integer_scores_are_valid(spark):
    valid_scores = {"41": 41, 42: 42, " +007 ": 7, "-3": -3, "140": 140}
    invalid_scores = [
        "41.5",
        41.0,
        "x",
        "",
        None,
        True,
        "4 1",
        "41\n",
        "1e2",
        "٤١",
        str(2**31),
        [41],
    ]
    data = [
        {"value": v, "timestamp": epoch_seconds(n)}
        for n, v in enumerate([*valid_scores, *invalid_scores])
    ]
    records_df = make_duplicated_records(spark, r1=json.dumps({"data": data}))

    assert collect_sorted(
        sentiment.get_scores_per_run(records_df), "date", "fng_value"
    ) == [(day(n), score) for n, score in enumerate(valid_scores.values())]
    assert collect_sorted(sentiment.get_skipped_records(records_df), "reason") == [
        ("bad_value",)
    ] * len(invalid_scores)


def test_keeps_first_valid_record_per_utc_date(spark):
    data = [
        5,
        None,
        {"value": "1", "timestamp": "yesterday"},
        {"value": "2", "timestamp": 10**15},
        {"value": "x", "timestamp": epoch_seconds(0)},
        {"value": "3", "timestamp": str(epoch_seconds(0, 23))},
        {"value": "4", "timestamp": epoch_seconds(0)},
    ]
    scores_df = sentiment.get_scores_per_run(
        make_duplicated_records(spark, r1=json.dumps({"data": data}))
    )
    assert collect_sorted(scores_df) == [("r1", day(0), 3, "")]


def test_labels_are_lowercased_but_not_trimmed(spark):
    labels = {
        "Very Calm": "very_calm",
        "EXTREME  FEAR": "extreme__fear",
        "Übermut ": "übermut_",
    }
    data = [
        {"value": 1, "timestamp": epoch_seconds(n), "value_classification": label}
        for n, label in enumerate(labels)
    ]
    scores_df = sentiment.get_scores_per_run(
        make_duplicated_records(spark, r1=json.dumps({"data": data}))
    )
    assert [row[-1] for row in collect_sorted(scores_df)] == list(labels.values())


def test_runs_without_valid_records_are_reported(spark):
    valid_payload = make_sentiment_payload({0: 50})
    records_df = make_duplicated_records(
        spark,
        cut=valid_payload[:-1],
        empty='{"data": []}',
        good=valid_payload,
        none=None,
        odd="[]",
    )
    assert collect_sorted(sentiment.get_scores_per_run(records_df), "run_ts") == [
        ("good",)
    ]
    assert collect_sorted(
        sentiment.get_skipped_records(records_df), "run_ts", "reason"
    ) == [(run_ts, "no_usable_record") for run_ts in ("cut", "empty", "none", "odd")]


def test_sentiment_band_boundaries(spark):
    expected_keys = {
        -5: 1,
        0: 1,
        24: 1,
        25: 2,
        49: 2,
        50: 3,
        54: 3,
        55: 4,
        74: 4,
        75: 5,
        140: 5,
        None: None,
    }
    scores_df = frame(
        spark, "fng_value int", ({"fng_value": score} for score in expected_keys)
    )
    assert (
        dict(
            collect_sorted(
                sentiment.with_sentiment_band(scores_df), "fng_value", "sentiment_key"
            )
        )
        == expected_keys
    )


def test_keeps_record_from_latest_run_even_if_score_is_null(spark):
    records = [{"fng_value": 1}, {"run_ts": "r2"}, {"run_ts": "r2", "fng_value": 3}]
    staged_df = staged_scores(spark, *records)
    assert collect_sorted(
        sentiment.get_latest_scores(staged_df), "run_ts", "fng_value"
    ) == [("r2", None)]


def test_scores_are_not_forward_filled(spark):
    dates_df = frame(spark, "date date", [{"date": day(0)}, {"date": day(1)}])
    enriched_df = sentiment.attach_sentiment(
        dates_df, staged_scores(spark, {"fng_value": 80})
    )
    assert collect_sorted(enriched_df, "date", "fng_label") == [
        (day(0), "Extreme Greed"),
        (day(1), None),
    ]


def test_display_labels_pass_unknown_names_through(spark):
    names_df = frame(
        spark, "name string", [{"name": "extreme_fear"}, {"name": "unknown"}]
    )
    assert collect_sorted(names_df.select(display_label("name").alias("label"))) == [
        ("Extreme Fear",),
        ("unknown",),
    ]
