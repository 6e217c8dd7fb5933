"""Daily series, features, holdout split, metrics and the boosted-tree backtest."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from salestar.operators import forecasting


def _fact(spark, values: dict[int, float], start=dt.date(2017, 1, 1)):
    rows = []
    for i, v in values.items():
        d = start + dt.timedelta(days=i)
        rows.append((d.year * 10000 + d.month * 100 + d.day, v))
    return spark.createDataFrame(rows, "order_date_key int, sales double").withColumn(
        "sales", F.col("sales").cast("decimal(14,2)")
    )


@pytest.fixture(scope="module")
def sixty_days(spark):
    # Sixty days with sales i + 1 on day i, and no sales at all on day 30.
    return _fact(spark, {i: i + 1.0 for i in range(60) if i != 30})


def test_series_fills_gaps(sixty_days):
    series = forecasting.daily_sales_series(sixty_days).orderBy("order_date").collect()
    assert len(series) == 60
    assert series[30]["sales"] == 0.0 and series[29]["sales"] == 30.0


def test_feature_values(sixty_days):
    feats = forecasting.forecast_features(sixty_days).orderBy("order_date").collect()
    assert len(feats) == 32
    first = feats[0]
    assert first["order_date"] == dt.date(2017, 1, 29)
    assert (first["trend"], first["day_of_week"], first["lag_1"], first["lag_7"], first["lag_14"]) == (28, 6, 28.0, 22.0, 15.0)
    assert first["rolling_7"] == pytest.approx(25.0) and first["rolling_28"] == pytest.approx(14.5)
    feb1 = [r for r in feats if r["order_date"] == dt.date(2017, 2, 1)][0]
    assert feb1["lag_1"] == 0.0 and feb1["rolling_7"] == pytest.approx(165 / 7)


def test_features_never_see_the_future(spark, sixty_days):
    base = {r["order_date"]: r for r in forecasting.forecast_features(sixty_days).collect()}
    changed_values = {i: i + 1.0 for i in range(60) if i != 30}
    changed_values[45] = 10_000.0
    changed = {r["order_date"]: r for r in forecasting.forecast_features(_fact(spark, changed_values)).collect()}
    cutoff = dt.date(2017, 1, 1) + dt.timedelta(days=45)
    for day, row in base.items():
        if day <= cutoff:
            other = changed[day].asDict()
            for name in forecasting.FEATURES:
                assert row[name] == other[name], (day, name)


def test_holdout_sizes(spark, sixty_days):
    assert [forecasting.holdout_size(n) for n in (8, 39, 40, 149, 150, 400)] == [7, 7, 8, 29, 30, 30]
    split = forecasting.chronological_split(forecasting.forecast_features(sixty_days)).orderBy("order_date").collect()
    assert sum(r["is_test"] for r in split) == 7
    assert all(r["is_test"] for r in split[-7:]) and not any(r["is_test"] for r in split[:-7])


def test_too_short_series_fails(spark):
    short = _fact(spark, {i: 1.0 for i in range(35)})
    with pytest.raises(ValueError):
        forecasting.chronological_split(forecasting.forecast_features(short))


def test_metrics_and_overview(spark):
    rows = [(dt.date(2017, 1, d), a, p, abs(a - p)) for d, a, p in [(1, 10.0, 12.0), (2, 20.0, 18.0), (3, 30.0, 35.0)]]
    forecast = spark.createDataFrame(rows, "order_date date, sales double, predicted_sales double, absolute_error double")
    m = forecasting.forecast_metrics(forecast).first()
    assert m["mae"] == pytest.approx(3.0) and m["rmse"] == pytest.approx(math.sqrt(11)) and m["test_rows"] == 3
    o = forecasting.forecast_overview(forecast).first()
    assert (o["test_rows"], o["actual_sales"], o["forecast_sales"]) == (3, 60.0, 65.0)
    assert o["rmse"] >= o["mae"]
    empty = forecasting.forecast_overview(forecast, dt.date(2018, 1, 1), dt.date(2018, 2, 1)).first()
    assert empty["test_rows"] == 0 and empty["mae"] is None and empty["actual_sales"] is None


def _weekly(day: dt.date) -> float:
    """A made-up weekly pattern of sales."""
    return 1000.0 + (900.0 if day.weekday() >= 5 else 0.0) + 40.0 * day.weekday()


def test_forecast_ahead_follows_a_weekly_pattern(spark):
    start = dt.date(2020, 1, 6)
    days = [start + dt.timedelta(days=i) for i in range(200)]
    fact = _fact(spark, {i: _weekly(d) for i, d in enumerate(days[:170])}, start)
    rows = forecasting.forecast_ahead(fact, maxIter=60, stepSize=0.1).collect()
    assert [(r["order_date"], r["days_ahead"]) for r in rows] == [(d, i + 1) for i, d in enumerate(days[170:])]
    assert rows[0]["lag_1"] == _weekly(days[169]) and rows[0]["lag_14"] == _weekly(days[156])
    assert rows[0]["rolling_28"] == pytest.approx(sum(map(_weekly, days[142:170])) / 28)
    assert all(b["lag_1"] == a["predicted_sales"] for a, b in zip(rows, rows[1:]))
    mean = sum(map(_weekly, days[:170])) / 170
    error = sum(abs(r["predicted_sales"] - _weekly(r["order_date"])) for r in rows)
    assert error < 0.5 * sum(abs(mean - _weekly(d)) for d in days[170:])


def test_model_beats_training_mean_on_weekly_pattern(spark):
    # A made-up series with a strong weekly pattern and mild noise.
    rng = random.Random(7)
    start = dt.date(2020, 1, 6)
    values = {}
    for i in range(160):
        weekday = (start + dt.timedelta(days=i)).weekday()
        values[i] = 1000.0 + (900.0 if weekday >= 5 else 0.0) + 40.0 * weekday + rng.uniform(-50, 50)
    split = forecasting.chronological_split(forecasting.forecast_features(_fact(spark, values, start)))
    result = forecasting.backtest(split).collect()
    train_mean = split.where("NOT is_test").agg(F.avg("sales")).first()[0]
    model_mae = sum(r["absolute_error"] for r in result) / len(result)
    mean_mae = sum(abs(r["sales"] - train_mean) for r in result) / len(result)
    assert len(result) == forecasting.holdout_size(160 - 28)
    assert model_mae < mean_mae


def test_leaf_size_follows_the_noise_of_the_series(spark):
    # Made-up series: one is a weekly pattern alone, the other noise alone.
    rng, start = random.Random(3), dt.date(2020, 1, 6)
    weekly = {i: _weekly(start + dt.timedelta(days=i)) for i in range(200)}
    noise = {i: rng.expovariate(1 / 1000.0) for i in range(200)}
    features = [forecasting.forecast_features(_fact(spark, values, start)).checkpoint() for values in (weekly, noise)]
    regular, random_days = map(forecasting.choose_leaf_share, features)
    assert regular < random_days
    assert forecasting.choose_leaf_share(features[0].orderBy("order_date").limit(8)) == max(forecasting.LEAF_SHARES)
