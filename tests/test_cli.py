"""Test the CLI commands in the order they would run on a new warehouse. Inputs are synthetic."""

from candlehouse import schemas
from candlehouse.cli import main
from tests.helpers import (
    asset_list,
    utc_time,
    chart,
    day,
    frame,
    make_sentiment_payload,
    collect_sorted,
    staged_bars,
    staged_scores,
)


def write_inputs(spark, input_dir):
    closes = (
        {"datetime_utc": utc_time(n), "close": 50.0 + n * 7 % 11} for n in range(40)
    )
    scores = ({"date": day(n), "fng_value": 60} for n in range(40))
    prices = {
        "r2": chart([utc_time(40)], close=[60]),
        "r3": chart([utc_time(41)], close=[-1]),
    }
    chart_rows = (
        {"run_ts": r, "symbol": "A", "chunk_idx": 0, "payload": p}
        for r, p in prices.items()
    )
    sentiment_rows = (
        {"run_ts": run, "payload": make_sentiment_payload({40: 5})} for run in prices
    )
    tables = {
        "asset_list": asset_list(spark, "A"),
        "staged_bars": staged_bars(spark, *closes),
        "staged_sentiment": staged_scores(spark, *scores),
        "extract_runs": frame(
            spark, schemas.EXTRACT_RUNS, [{"run_ts": "r3", "run_id": "nightly"}]
        ),
        "chart_payloads": frame(spark, schemas.CHART_PAYLOADS, chart_rows),
        "sentiment_payloads": frame(spark, schemas.SENTIMENT_PAYLOADS, sentiment_rows),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{input_dir}/{name}.parquet")


def test_backfill_train_and_incremental_load_end_to_end(spark, tmp_path, capsys):
    write_inputs(spark, tmp_path / "data")
    data = f"--data={tmp_path}/data"
    warehouse = f"--warehouse={tmp_path}/warehouse"
    last_day_sql = """
        SELECT rsi_14 IS NOT NULL AS has_rsi, predicted_fng_label_tomorrow,
               (SELECT count(*) FROM fact_market_hourly) AS bars,
               (SELECT sum(total_trading_days) FROM mv_asset_performance) AS days,
               (SELECT sum(missing_cells) FROM quality_counts) AS missing
        FROM fact_market_daily WHERE date_key = 20250210
    """
    steps = [
        (["load", warehouse], 1),
        (["refresh", warehouse], 1),
        (["backfill", data, warehouse], 0),
        (["load", warehouse], 0),
        (["take-over", data, warehouse], 1),
        (["migrate", "partition-hourly", warehouse], 0),
        (["migrate", "cluster-hourly", warehouse], 0),
        (["migrate", "model-columns", warehouse], 0),
        (["train", warehouse], 0),
        (["validate", "r2", warehouse], 1),
        (["extract", "r2", data, warehouse], 0),
        (["retry", "r2", "A", data, warehouse], 0),
        (["transform", "r2", data, warehouse], 0),
        (["load", warehouse], 0),
        (["refresh", warehouse], 0),
        (["run", data, warehouse], 1),
        (["transform", "r3", data, warehouse], 1),
        (
            [
                "stream",
                "quality",
                f"--inbox={tmp_path}/data/staged_bars.parquet",
                warehouse,
            ],
            0,
        ),
        (["compact", warehouse], 0),
        (["sql", last_day_sql, warehouse, f"--output={tmp_path}/answer"], 0),
        (["profile", warehouse, f"--output={tmp_path}/profile"], 0),
        (["report", "trend_for_asset", '--parameters={"symbol": "A"}', warehouse], 0),
        (["superseded", warehouse], 0),
        (["query", "star.dim_asset", data], 0),
    ]
    for argv, exit_code in steps:
        assert main(argv) == exit_code, argv

    assert collect_sorted(spark.read.parquet(f"{tmp_path}/answer")) == [
        (True, "greed", 41, 41, 40)
    ]
    profile = spark.read.parquet(f"{tmp_path}/profile")
    assert collect_sorted(profile, "daily_rows", "hourly_rows") == [(41, 41)]
    stdout = capsys.readouterr().out
    assert "r3 FAILED" in stdout and "Cryptocurrency" in stdout
    assert "/tables/fact_market_daily/data/write=" in stdout
