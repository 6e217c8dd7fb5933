"""Daily sales series, forecast features, chronological split and a boosted-tree backtest.

The series has one row per calendar day, so its size is bounded by the date
range, not by the fact: windows over it may run unpartitioned. Per-product
series (the store model) partition their windows by product; every product's
series has the same calendar length, so no partition is skewed.

The model is MLlib's ``GBTRegressor`` over a ``VectorAssembler`` of the nine
features; it is a one-day-ahead backtest -- features are built before the
split, so a test row sees the actuals of earlier test days.
"""

from __future__ import annotations

from datetime import timedelta
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.functions.calendar import key_to_date
from salestar.operators.modeling import STAR_SQL

FEATURES = [
    "day_of_week",
    "month",
    "quarter",
    "trend",
    "lag_1",
    "lag_7",
    "lag_14",
    "rolling_7",
    "rolling_28",
]
LAGS = (1, 7, 14)
ROLLING = (7, 28)
WARM_UP_DAYS = 28
MIN_FEATURE_ROWS = 8  # 36 series days: 28 warm-up, 7 test and 1 training day

# Boosted-tree settings of the backtest: squared error, 400 rounds of depth-5
# trees, learning rate 0.05, row and feature sampling 0.85, seed 42.
GBT_PARAMS = {
    "maxIter": 400,
    "maxDepth": 5,
    "stepSize": 0.05,
    "subsamplingRate": 0.85,
    "featureSubsetStrategy": "0.85",
    "seed": 42,
    "lossType": "squared",
}


# Least shares of the training days that a leaf may hold; the more noise, the larger the best one.
LEAF_SHARES = (0.0, 0.03, 0.1, 0.3)
# While leaf sizes are compared, fewer and larger steps replace the 400 small ones.
COMPARISON_PARAMS = {"maxIter": 40, "stepSize": 0.2}
COMPARISON_ORIGINS = 2


def holdout_size(n: int) -> int:
    """Number of latest rows held out for testing: min(30, max(7, n // 5))."""
    return min(30, max(7, n // 5))


def dense_calendar(dates: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One row per day from the first to the last date of ``dates`` (both included)."""
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("order_date")
    )


def daily_sales_series(fact: DataFrame) -> DataFrame:
    """Total sales per order day as double, 0 on days without facts, first to last order day."""
    per_day = fact.groupBy("order_date_key").agg(F.sum("sales").alias("s")).select(
        key_to_date(F.col("order_date_key")).alias("order_date"), "s"
    )
    calendar = dense_calendar(per_day)
    return calendar.join(per_day, "order_date", "left").select(
        "order_date", F.coalesce(F.col("s").cast("double"), F.lit(0.0)).alias("sales")
    )


def calendar_features(series: DataFrame, value: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Calendar, lag and trailing-mean features; drops the warm-up days of each series.

    ``trend`` is the day number from the first day of the whole calendar. A
    feature never reads the day's own or later values.
    """
    w = Window.partitionBy(*keys).orderBy("order_date") if keys else Window.orderBy("order_date")
    first_day = series.agg(F.min("order_date").alias("first_day"))
    with_trend = series.crossJoin(F.broadcast(first_day)).withColumn(
        "trend", F.datediff("order_date", "first_day")
    )
    cols = [
        *keys,
        "order_date",
        F.col(value).cast("double").alias(value),
        F.weekday("order_date").alias("day_of_week"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
        F.col("trend").cast("int").alias("trend"),
    ]
    for n in LAGS:
        cols.append(F.lag(F.col(value).cast("double"), n).over(w).alias(f"lag_{n}"))
    for n in ROLLING:
        frame = w.rowsBetween(-n, -1)
        mean = F.avg(F.col(value).cast("double")).over(frame)
        full = F.count(F.col(value)).over(frame) == n
        cols.append(F.when(full, mean).alias(f"rolling_{n}"))
    return with_trend.select(*cols).where(F.col("trend") >= WARM_UP_DAYS).dropna(
        subset=[f"lag_{n}" for n in LAGS] + [f"rolling_{n}" for n in ROLLING]
    )


def forecast_features(fact: DataFrame) -> DataFrame:
    """Features of the total daily sales series without warm-up rows (trend starts at 28)."""
    return calendar_features(daily_sales_series(fact), "sales")


def chronological_split(features: DataFrame) -> DataFrame:
    """Mark the latest ``holdout_size(n)`` dates as test rows; needs at least 8 feature rows."""
    stats = features.agg(F.count(F.lit(1)).alias("n"), F.max("order_date").alias("last")).first()
    n = int(stats["n"])
    if n < MIN_FEATURE_ROWS:
        raise ValueError(
            f"forecast needs at least {MIN_FEATURE_ROWS + WARM_UP_DAYS} days of sales; got {n + WARM_UP_DAYS if n else 'fewer'}"
        )
    h = holdout_size(n)
    # The feature rows are consecutive days, so the h latest dates start h - 1 days before the last.
    cutoff = F.date_sub(F.lit(stats["last"]), h - 1)
    return features.withColumn("is_test", F.col("order_date") >= cutoff)


def fit_forecaster(train: DataFrame, label: str, **params):
    """Fit VectorAssembler + GBTRegressor on the nine features."""
    settings = {**GBT_PARAMS, **params}
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction", **settings)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def choose_leaf_share(train: DataFrame, label: str = "sales", shares: tuple[float, ...] = LEAF_SHARES) -> float:
    """The least leaf size whose forecasts are best on later days of ``train`` itself.

    From each of several origins, every candidate learns from the days before
    and forecasts the block of days after it; the smallest mean absolute error
    wins, and the larger leaf if two are equal. Fewer than 12 days have no
    room for this and get the largest leaf.
    """
    bounds = train.agg(F.count("*").alias("n"), F.max("order_date").alias("last")).first()
    block = bounds["n"] // (3 * COMPARISON_ORIGINS)
    if block < 2:
        return max(shares)

    def error(trial: tuple[float, int]) -> float:
        share, back = trial
        origin = bounds["last"] - timedelta(days=block * back)
        model = fit_forecaster(train.where(F.col("order_date") <= F.lit(origin)), label, minWeightFractionPerNode=share, **COMPARISON_PARAMS)
        after = train.where((F.col("order_date") > F.lit(origin)) & (F.col("order_date") <= F.lit(origin + timedelta(days=block))))
        return model.transform(after).agg(F.avg(F.abs(F.col(label) - F.col("prediction")))).first()[0]

    trials = [(share, back) for share in shares for back in range(1, COMPARISON_ORIGINS + 1)]
    with ThreadPool(len(trials)) as pool:  # small Spark jobs, which leave most of a cluster idle one by one
        errors = pool.map(inheritable_thread_target(train.sparkSession)(error), trials)
    totals = {share: sum(e for (s, _), e in zip(trials, errors) if s == share) for share in shares}
    return min(shares, key=lambda share: (totals[share], -share))


def backtest(split: DataFrame, label: str = "sales", keys: tuple[str, ...] = (), **params) -> DataFrame:
    """Train on rows with is_test false, predict the test rows; absolute error per row."""
    train = split.where(~F.col("is_test")).cache()
    model = fit_forecaster(train, label, **params)
    test = split.where(F.col("is_test"))
    scored = model.transform(test)
    train.unpersist()
    return scored.select(
        *keys,
        "order_date",
        F.col(label),
        F.col("prediction").alias(f"predicted_{label}"),
        F.abs(F.col(label) - F.col("prediction")).alias("absolute_error"),
    )


AHEAD_SCHEMA = T.StructType(
    [T.StructField("order_date", T.DateType()), T.StructField("days_ahead", T.IntegerType())]
    + [T.StructField(name, T.DoubleType()) for name in [*FEATURES[4:], "predicted_sales"]]
)


def forecast_ahead(fact: DataFrame, days: int = 30, **params) -> DataFrame:
    """Predicted total sales of the ``days`` after the last order date, with the lags and means they rest on.

    The model learns from all feature rows. Each day's prediction joins the
    series before the next day is predicted. Beyond the fact itself, only the last
    28 daily totals are needed. Fewer than 36 days of sales raise ``ValueError``.
    """
    spark = fact.sparkSession
    features = chronological_split(forecast_features(fact)).drop("is_test").checkpoint(eager=True)
    model = fit_forecaster(features, "sales", **{"minWeightFractionPerNode": choose_leaf_share(features), **params})
    last = features.agg(F.max(F.struct("order_date", "trend"))).first()[0]
    recent = daily_sales_series(fact).orderBy(F.desc("order_date")).limit(WARM_UP_DAYS).collect()
    series = [r["sales"] for r in reversed(recent)]
    # The trees are asked one row at a time, without a Spark job for each day.
    trees = model.stages[-1]
    rows = []
    for ahead in range(1, days + 1):
        day = last["order_date"] + timedelta(days=ahead)
        row = {
            "order_date": day,
            "days_ahead": ahead,
            "day_of_week": day.weekday(),
            "month": day.month,
            "quarter": (day.month + 2) // 3,
            "trend": last["trend"] + ahead,
            **{f"lag_{n}": series[-n] for n in LAGS},
            **{f"rolling_{n}": sum(series[-n:]) / n for n in ROLLING},
        }
        row["predicted_sales"] = trees.predict(Vectors.dense([float(row[name]) for name in FEATURES]))
        series.append(row["predicted_sales"])
        rows.append(row)
    return spark.createDataFrame([tuple(r[name] for name in AHEAD_SCHEMA.names) for r in rows], AHEAD_SCHEMA)


def forecast_metrics(result: DataFrame, label: str = "sales") -> DataFrame:
    """mae, rmse and test_rows over backtest rows."""
    err = F.col(label) - F.col(f"predicted_{label}")
    return result.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def forecast_overview(forecast: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Actual vs predicted over a period: test_rows, actual_sales, forecast_sales, mae, rmse."""
    rows = forecast
    if start_date is not None:
        rows = rows.where(F.col("order_date") >= F.lit(start_date))
    if end_date is not None:
        rows = rows.where(F.col("order_date") <= F.lit(end_date))
    err = F.col("sales") - F.col("predicted_sales")
    return rows.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum("sales").alias("actual_sales"),
        F.sum("predicted_sales").alias("forecast_sales"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests as an oracle.
# ---------------------------------------------------------------------------


_SERIES_SQL = (
        STAR_SQL
        + ", pd AS (SELECT CAST(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS order_date, "
        "sum(sales) AS s FROM fact GROUP BY 1), "
        "cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) "
        "AS order_date FROM pd), "
        "series AS (SELECT cal.order_date, coalesce(CAST(pd.s AS DOUBLE), 0.0) AS sales FROM cal "
        "LEFT JOIN pd USING (order_date)), "
        "feat0 AS (SELECT order_date, sales, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week, "
        "CAST(month(order_date) AS INTEGER) AS month, CAST(quarter(order_date) AS INTEGER) AS quarter, "
        "CAST(order_date - min(order_date) OVER () AS INTEGER) AS trend, "
        "lag(sales, 1) OVER w AS lag_1, lag(sales, 7) OVER w AS lag_7, lag(sales, 14) OVER w AS lag_14, "
        "avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7, "
        "avg(sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rolling_28 "
        "FROM series WINDOW w AS (ORDER BY order_date)), "
        "feat AS (SELECT * FROM feat0 WHERE trend >= 28)"
)

DAILY_SALES_SERIES_SQL = "WITH " + _SERIES_SQL + " SELECT * FROM series"
FORECAST_FEATURES_SQL = "WITH " + _SERIES_SQL + " SELECT * FROM feat"
FORECAST_HOLDOUT_SPLIT_SQL = (
    "WITH "
    + _SERIES_SQL
    + ", n AS (SELECT count(*) AS n FROM feat), "
    "r AS (SELECT order_date, sales, row_number() OVER (ORDER BY order_date DESC) AS k FROM feat) "
    "SELECT order_date, sales, k <= least(30, greatest(7, n // 5)) AS is_test FROM r CROSS JOIN n"
)
