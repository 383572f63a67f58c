"""Check queries on model output against DuckDB, using the same predictions in both engines."""

import pytest

from candlehouse.functions.labels import BANDS
from candlehouse.plans import models
from candlehouse.plans.cube_sql import CUBE_MART, IS_MAJOR, pivot_major_symbols_sql
from candlehouse.plans.indicators_sql import DAILY_WITH_INDICATORS
from candlehouse.plans.models_sql import SENTIMENT_TRAINING_SET
from candlehouse.plans.star_sql import DATE_KEY, LOAD_STAR, SENTIMENT_BANDS
from candlehouse.schemas import ANOMALY_FLAG as FLAG
from candlehouse.schemas import FACT_DAILY, PREDICTION
from tests.helpers import assert_matches_sql, collect_sorted, create_duckdb

AVG_METRICS_SQL = (
    "avg(daily_return) AS avg_daily_return, avg(volatility_7d) AS avg_volatility_7d"
)
IMPACT_AGGREGATION_SQL = f"{AVG_METRICS_SQL}, avg(close) AS avg_close, count(*) AS days FROM mart GROUP BY ALL"
ANOMALY_BY_QUARTER_SQL = f"SELECT {FLAG}, symbol, quarter, {IMPACT_AGGREGATION_SQL}"
PREDICTION_VS_LABEL_SQL = f"""
SELECT {PREDICTION}, fng_label, symbol, {AVG_METRICS_SQL}, avg(fng_value) AS avg_fng_value, count(*) AS days
FROM mart GROUP BY ALL
"""
DISPLAY_LABELS = {band.fng_classification: band.fng_label for band in BANDS}
BAND_PIVOT_COLUMNS_SQL = ", ".join(
    f"avg(avg_daily_return) FILTER (fng_label = '{label}') AS {name}"
    for name, label in DISPLAY_LABELS.items()
)


def build_pivot_sql(measure, column, relation):
    pivot_columns = pivot_major_symbols_sql(f"avg({column}) {{only}}")
    group_columns = f"'{measure}' AS measure, {FLAG}"
    return f"SELECT {group_columns}, {pivot_columns} FROM {relation} WHERE {IS_MAJOR} GROUP BY ALL"


EXPECTED_SQL = {
    "ml_anomaly_impact": f"SELECT {FLAG}, symbol, {IMPACT_AGGREGATION_SQL}",
    "ml_anomaly_by_quarter": ANOMALY_BY_QUARTER_SQL,
    "prediction_vs_label": PREDICTION_VS_LABEL_SQL,
    "prediction_impact": f"SELECT {PREDICTION}, fng_label, {FLAG}, symbol, quarter, {IMPACT_AGGREGATION_SQL}",
    "anomaly_return_matrix": " UNION ALL ".join(
        [
            build_pivot_sql("avg_daily_return", "daily_return", "mart"),
            build_pivot_sql("avg_volatility_7d", "volatility_7d", "mart"),
            build_pivot_sql(
                "mean_of_quarter_returns",
                "avg_daily_return",
                f"({ANOMALY_BY_QUARTER_SQL})",
            ),
        ]
    ),
    "prediction_return_matrix": f"""
        SELECT (MAP {DISPLAY_LABELS})[{PREDICTION}] AS predicted_label, {BAND_PIVOT_COLUMNS_SQL}
        FROM ({PREDICTION_VS_LABEL_SQL}) WHERE fng_label IS NOT NULL AND avg_daily_return IS NOT NULL GROUP BY ALL
    """,
}


@pytest.fixture(scope="module")
def database(spark, data_dir):
    database = create_duckdb(data_dir)
    database.register("flags", models.market_anomalies(spark, data_dir).toArrow())
    database.register(
        "predictions", models.predict_sentiment(spark, data_dir).toArrow()
    )
    database.register("split", models.holdout_split(spark, data_dir).toArrow())
    database.execute(f"""
        CREATE TABLE mart AS
        SELECT days.*, if({FLAG}, 'True', 'False') AS {FLAG}, {PREDICTION}
        FROM ({CUBE_MART}) AS days
        JOIN flags USING (symbol, date) JOIN predictions USING (symbol, date)
    """)
    return database


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_model_query_matches_sql(spark, data_dir, database, name):
    assert_matches_sql(
        getattr(models, name)(spark, data_dir).toArrow(), database, EXPECTED_SQL[name]
    )


def test_daily_fact_has_full_schema_and_saved_model_predictions(
    spark, data_dir, database
):
    fact = models.fact_daily(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT fact.* EXCLUDE (symbol), {FLAG} = 'True' AS {FLAG}, {PREDICTION}
        FROM ({LOAD_STAR}) AS fact JOIN mart ON fact.symbol = mart.symbol AND date_key = {DATE_KEY}
    """
    assert fact.column_names == FACT_DAILY.names
    assert len(fact["fact_key"].drop_null().unique()) == fact.num_rows
    assert_matches_sql(fact.drop_columns("fact_key"), database, expected_sql)


def test_temporal_evaluation_has_expected_split_and_baselines(
    spark, data_dir, database
):
    result = models.evaluate_by_date(spark, data_dir).toArrow()
    expected_sql = f"""
        WITH examples AS MATERIALIZED (
            SELECT *, dense_rank() OVER (ORDER BY date DESC)
                <= ceil(count(DISTINCT date) OVER () / 5) AS is_late
            FROM ({SENTIMENT_TRAINING_SET}) LEFT JOIN ({SENTIMENT_BANDS}) USING (date)),
        commonest AS (
            SELECT target FROM examples WHERE NOT is_late
            GROUP BY ALL ORDER BY count(*) DESC, target LIMIT 1)
        SELECT min(date) AS cutoff_date,
               (SELECT count(*) FROM examples WHERE NOT is_late) AS train_rows,
               count(*) AS test_rows,
               count_if(target = (FROM commonest)) / count(*) AS majority_accuracy,
               count_if(target = fng_classification) / count(*) AS persistence_accuracy
        FROM examples WHERE is_late
    """
    assert_matches_sql(result.drop_columns("accuracy"), database, expected_sql)
    [metrics] = result.to_pylist()
    assert metrics["accuracy"] >= metrics["majority_accuracy"] + 0.1


def test_flags_about_one_percent_of_days_mostly_in_distribution_tails(database):
    features = ("daily_return", "volatility_7d", "rsi_14", "volume_zscore")
    imputed_columns = ", ".join(f"coalesce({name}, 0) AS {name}" for name in features)
    model_inputs = database.sql(
        f"SELECT symbol, date, {', '.join(features)} FROM flags"
    ).to_arrow_table()
    assert_matches_sql(
        model_inputs,
        database,
        f"SELECT symbol, date, {imputed_columns} FROM ({DAILY_WITH_INDICATORS})",
    )

    scored_pdf = database.sql("FROM flags").df()
    values = scored_pdf[list(features)]
    is_flagged = scored_pdf[FLAG]
    is_in_tail = (
        (values <= values.quantile(0.01)) | (values >= values.quantile(0.99))
    ).any(axis=1)
    assert is_flagged.equals(
        scored_pdf.anomaly_score > scored_pdf.anomaly_score.quantile(0.99)
    )
    assert is_flagged.mean() == pytest.approx(0.01, abs=0.0005)
    assert is_in_tail[is_flagged].mean() >= 0.8


def test_training_uses_same_dataset_split_and_model_as_other_queries(
    spark, data_dir, database
):
    training_result = models.train_sentiment_model(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT symbol, date, target, is_test, {PREDICTION} AS predicted,
               avg((predicted = target)::INTEGER) FILTER (is_test) OVER () AS accuracy
        FROM ({SENTIMENT_TRAINING_SET})
        JOIN split USING (symbol, date, target) JOIN predictions USING (symbol, date)
    """
    assert_matches_sql(training_result, database, expected_sql)

    holdout_pdf = training_result.to_pandas().query("is_test")
    assert (
        holdout_pdf.accuracy.iloc[0]
        > holdout_pdf.target.value_counts(normalize=True).max() + 0.1
    )
    report = collect_sorted(
        models.evaluate_classifier(spark, data_dir), "band", "actual", "correct"
    )
    correct_by_band = (holdout_pdf.predicted == holdout_pdf.target).groupby(
        holdout_pdf.target
    )
    assert report == [
        (band, len(is_correct), is_correct.sum())
        for band, is_correct in correct_by_band
    ]
