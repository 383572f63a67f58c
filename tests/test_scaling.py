"""Tests for the physical plan properties needed to handle large and skewed data."""

import re

import pytest
from candlehouse.operators.bars import get_latest_bars
from candlehouse.operators.facts import build_hourly_fact
from candlehouse.operators.rows import conform_to_schema
from candlehouse.plans import cube, indicators, ingestion, profiling, reports
from candlehouse.schemas import BAR_HISTORY, CHART_PAYLOADS, STAGED_BARS
from tests.helpers import utc_time, get_executed_plan, staged_bars

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


def get_shuffle_row_counts(df):
    """Run the query and return the row count written to each shuffle. AQE must be disabled."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
    return counts


def test_bars_are_deduplicated_before_shuffle(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(0, 100_000, numPartitions=4).selectExpr(
        "id AS line_id",
        "string(id % 3) AS run_ts",
        "string(id DIV 100000) AS symbol",
        "timestamp_seconds(id DIV 100000) AS datetime_utc",
        "double(id) AS close",
    )
    assert get_shuffle_row_counts(
        get_latest_bars(conform_to_schema(duplicates_df, STAGED_BARS))
    ) == [4]


def test_hot_symbol_uses_skew_join_when_assets_cannot_be_broadcast(spark, configure):
    configure(SKEW_JOIN_CONF)
    bars_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 1000)) AS symbol",
        "timestamp_seconds(id) AS datetime_utc",
    )
    assets_df = spark.range(1000).selectExpr("id AS asset_key", "string(id) AS symbol")
    assert "skew=true" in get_executed_plan(
        build_hourly_fact(conform_to_schema(bars_df, BAR_HISTORY), assets_df)
    )


@pytest.mark.parametrize(
    "query",
    [cube.rsi_by_trend, profiling.correlation_matrix, profiling.indicator_histograms],
    ids=lambda query: query.__name__,
)
def test_indicators_and_downstream_aggregations_share_one_shuffle_of_daily_rows(
    spark, data_dir, query
):
    plan = get_executed_plan(query(spark, data_dir))
    shuffle_keys = re.findall(r"hashpartitioning\((.*?), 8", re.sub(r"#\w+", "", plan))
    assert [keys for keys in shuffle_keys if keys != "date"] == [
        "symbol",
        "symbol, date",
        "symbol, datetime_utc",
    ]
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_unused_indicators_and_columns_are_pruned(spark, data_dir):
    plan = get_executed_plan(reports.anomaly_days(spark, data_dir))
    assert plan.count("Window [") == 2
    assert "adj_close" not in plan
    assert "max(high" not in get_executed_plan(indicators.rsi_signals(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (cube.trend_for_asset, "EqualTo(symbol,AVQOR-USD)"),
        (cube.pivot_by_symbol, "In(symbol, [AVQOR-USD,"),
        (profiling.monthly_volatility_matrix, "In(symbol, [AVQOR-USD,"),
        (reports.asset_daily_profile, "LessThanOrEqual(date_key,20250630)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, query, pushed):
    assert pushed in get_executed_plan(query(spark, data_dir))


def test_fetch_chunk_planning_uses_equi_join(spark, data_dir):
    plan = get_executed_plan(ingestion.plan_fetch_chunks(spark, data_dir))
    assert not re.search("Cartesian|NestedLoop", plan)
