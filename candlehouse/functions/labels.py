"""Labels and dimension keys for sentiment bands, trends and momentum signals."""

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SentimentBand(NamedTuple):
    """A row of the sentiment dimension."""

    sentiment_key: int
    fng_classification: str
    fng_label: str
    fng_min: int
    fng_max: int


# The five bands of the fear and greed score, with inclusive bounds.
BANDS = (
    SentimentBand(1, "extreme_fear", "Extreme Fear", 0, 24),
    SentimentBand(2, "fear", "Fear", 25, 49),
    SentimentBand(3, "neutral", "Neutral", 50, 54),
    SentimentBand(4, "greed", "Greed", 55, 74),
    SentimentBand(5, "extreme_greed", "Extreme Greed", 75, 100),
)
BAND_NAMES = tuple(band.fng_classification for band in BANDS)

TRENDS = ("bearish", "bullish", "neutral")
RSI_SIGNALS = ("neutral", "overbought", "oversold")
TREND_KEYS = {
    pair: key for key, pair in enumerate(product(TRENDS, RSI_SIGNALS), start=1)
}


def band_attribute(score: str, attribute: str) -> Column:
    """Return an attribute of a score's band, clamping out-of-range scores and preserving nulls."""
    *lower_bands, top_band = BANDS
    cases = [
        f"WHEN {score} <= {band.fng_max} THEN {getattr(band, attribute)!r}"
        for band in lower_bands
    ]
    cases.append(f"WHEN {score} IS NOT NULL THEN {getattr(top_band, attribute)!r}")
    return F.expr(f"CASE {' '.join(cases)} END")


def snake_case(label: str) -> Column:
    """Normalize a provider's label to snake_case. Null becomes an empty string."""
    return F.expr(f"replace(lower(coalesce({label}, '')), ' ', '_')")


def display_label(name: str) -> Column:
    """Map a band name to its display label, leaving unrecognized values unchanged."""
    cases = " ".join(
        f"WHEN {band.fng_classification!r} THEN {band.fng_label!r}" for band in BANDS
    )
    return F.expr(f"CASE {name} {cases} ELSE {name} END")


def trend_key(trend: str, signal: str) -> Column:
    """Return the trend dimension key for a trend and RSI signal pair."""
    cases = " ".join(
        f"WHEN {trend} = {pair[0]!r} AND {signal} = {pair[1]!r} THEN {key}"
        for pair, key in TREND_KEYS.items()
    )
    return F.expr(f"CASE {cases} END")
