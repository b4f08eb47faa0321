"""Test the forecast on synthetic signals and held-out data."""

import numpy as np
import pandas as pd
import pytest

from pulsemill.functions.times import QUARTER_HOUR
from pulsemill.jobs.alerts import backtest_forecast, study_forecast
from pulsemill.plans import forecasts
from pulsemill.plans.defaults import LAST_WEEK, NOW
from pulsemill.plans.monitoring_sql import SEGMENT_INTRADAY_GRID, THRESHOLD_ANOMALIES
from pulsemill.sources.warehouse import Warehouse
from tests.support import at, frame, run_sql, to_sorted_tuples

SERIES_SCHEMA = "metric INT, ts TIMESTAMP_NTZ, value DOUBLE"
DAYS = np.arange(15 * 96) / 96
SIGNAL = 500 * np.exp(
    0.02 * DAYS + 0.6 * np.sin(2 * np.pi * DAYS) + 0.1 * np.cos(DAYS * 0.8976)
)


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def history(folder):
    return run_sql(folder, THRESHOLD_ANOMALIES).to_pandas()


def series_frame(spark, *series):
    start = at("2022-07-01")
    points = [
        (metric_id, start + n * QUARTER_HOUR, value)
        for metric_id, values in enumerate(series)
        for n, value in enumerate(values)
    ]
    return frame(spark, points, SERIES_SCHEMA)


def make_noisy_series(seed):
    return np.random.default_rng(seed).poisson(SIGNAL).astype(float)


def is_within_interval(predictions, column="value"):
    assert (predictions.yhat_lower <= predictions.yhat).all() and (
        predictions.yhat <= predictions.yhat_upper
    ).all()
    return predictions[column].between(predictions.yhat_lower, predictions.yhat_upper)


def test_alert_run_forecast_is_close_to_seasonal_median(spark, folder, history):
    results = forecasts.forecast_alert_run(spark, folder).toPandas().set_index("metric")
    latest = history[history.ts == history.ts.max()].set_index("metric")
    columns = ["ts", "value", "diff"]
    assert results[columns].to_dict() == latest[columns].to_dict()
    seasonal_lags = history[
        history.ts.isin(history.ts.max() - pd.to_timedelta(range(1, 8), "D"))
    ]
    assert (
        (results.yhat / seasonal_lags.groupby("metric").value.median() - 1).abs() < 0.3
    ).all()
    assert (results.is_alert == ~is_within_interval(results)).all()
    pct_errors = 100 * (results.value - results.yhat).abs() / results.value
    assert results.error_pct.to_numpy() == pytest.approx(
        pct_errors.to_numpy(), abs=0.005
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_holdout_study_fits_better_than_mean_baseline(spark, samples, scale):
    predictions = forecasts.forecast_holdout_study(
        spark, str(samples / scale)
    ).toPandas()
    assert list(predictions.ts[predictions.held_out]) == [predictions.ts.max()]
    training = predictions[~predictions.held_out]
    rmse = np.sqrt((training.error**2).mean())
    assert is_within_interval(training, "y").mean() >= 0.7
    assert (training.yhat_upper - training.yhat_lower).mean() <= 4 * rmse
    assert rmse <= training.y.std() * (0.5 if training.y.mean() >= 50 else 1)


def test_holdout_study_writes_accuracy_and_chart_tables(spark, folder, out):
    predictions = study_forecast(
        Warehouse(spark, folder), NOW, out, "views", held_out=8
    ).toPandas()
    holdout = predictions[predictions.held_out]
    (scores,) = to_sorted_tuples(
        spark.read.parquet(f"{out}/holdout_accuracy"), "points", "mae", "mape"
    )
    expected = 8, holdout.error.abs().mean(), holdout.pct_error.abs().round(2).mean()
    assert scores == pytest.approx(expected)
    chart = spark.read.parquet(f"{out}/holdout_chart").toPandas()
    assert list(chart.ts) == sorted(predictions.ts)[-100:]
    assert list(chart.yhat.notna()) == [False] * 92 + [True] * 8


def test_backtest_outperforms_training_mean_and_writes_scores(
    spark, folder, history, out
):
    results = backtest_forecast(Warehouse(spark, folder), LAST_WEEK, out).toPandas()
    accuracy = spark.read.parquet(f"{out}/backtest_accuracy").toPandas()
    assert len(accuracy) == 6 * 7
    for metric, predictions in results.groupby("metric"):
        actuals = history[history.metric == metric].set_index("ts").value.sort_index()
        assert sorted(predictions.ts) == list(
            actuals["2022-07-14":"2022-07-20"].dropna().index
        )
        abs_errors = (predictions.value - predictions.yhat).abs()
        scores = accuracy[accuracy.metric == metric]
        assert np.average(scores.mae, weights=scores.points) == pytest.approx(
            abs_errors.mean()
        )
        assert 0.7 <= is_within_interval(predictions).mean() <= 0.9
        days = predictions.ts.dt.normalize()
        training_means = {
            d: actuals[d - pd.Timedelta(days=14) : d - QUARTER_HOUR].mean()
            for d in set(days)
        }
        if metric != "ctr":
            assert (
                abs_errors.mean()
                <= 0.6 * (predictions.value - days.map(training_means)).abs().mean()
            )


def test_forecast_outperforms_seasonal_baseline_on_traffic_metrics(spark, folder):
    forecast_mae = dict(
        to_sorted_tuples(forecasts.forecast_accuracy(spark, folder), "metric", "mae")
    )
    baseline_mae = dict(
        to_sorted_tuples(
            forecasts.seasonal_baseline_accuracy(spark, folder), "metric", "mae"
        )
    )
    assert all(
        forecast_mae[metric] < baseline_mae[metric]
        for metric in baseline_mae.keys() - {"ctr"}
    )


def test_each_segment_is_forecast_separately(spark, folder):
    expected_sql = f"""
        WITH message_actions AS (FROM main.message_actions LIMIT 0),
        evenings AS (FROM ({SEGMENT_INTRADAY_GRID}) WHERE ts::TIME = '18:45' AND ts >= '2022-07-14')
        SELECT dimension, dimension_value, metric, arg_max(value, ts),
            median(value) FILTER (ts < '2022-07-21')
        FROM (UNPIVOT evenings ON feed_users, likes, views INTO NAME metric VALUE value)
        GROUP BY ALL"""
    rows = to_sorted_tuples(forecasts.segment_forecast_alerts(spark, folder))
    for row, (*expected, median) in zip(
        rows, to_sorted_tuples(run_sql(folder, expected_sql)), strict=True
    ):
        *_, value, yhat, lower, upper, coverage, is_alert = row
        assert list(row[:4]) == expected
        assert lower <= yhat <= upper and coverage >= 0.7
        assert is_alert == (not lower <= value <= upper)
        assert median < 200 or yhat == pytest.approx(median, rel=0.4)
