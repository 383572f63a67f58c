"""Tests for ranking rows within hot keys."""

import pytest
from pyspark.sql import functions as F

from candlehouse.llm.crowds import rank_within_hot_keys
from tests.helpers import collect_sorted
from tests.llm.samples import table

SCHEMA = "key long, value string"


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_ranks_only_hot_keys_and_handles_ties_and_null_keys(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    values_by_key = {1: "ba", 2: "cab", 3: "z" * 500, None: "baab"}
    df = table(
        spark,
        SCHEMA,
        [(key, value) for key in values_by_key for value in values_by_key[key]],
    )
    expected = [
        (key, value, rank if len(values_by_key[key]) > 2 else 0)
        for key in values_by_key
        for rank, value in enumerate(sorted(values_by_key[key]))
    ]
    assert (
        collect_sorted(rank_within_hot_keys(df, "key", [F.col("value")], most=2))
        == expected
    )


def test_handles_empty_input(spark):
    ranked_df = rank_within_hot_keys(
        table(spark, SCHEMA, []), "key", [F.col("value")], most=1
    )
    assert ranked_df.columns == ["key", "value", "place"] and ranked_df.count() == 0
