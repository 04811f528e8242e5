"""Demand forecasting: daily product series, lag and rolling features, a
holdout split, three forecasters and their scores.

Every feature is a window partitioned by product and ordered by date; all of
them share one shuffle. A series holds at most one row per day, so no window
partition grows with the number of stores or sales rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.boosting import BoostedTrees, fit_boosted_trees

LAGS = (1, 7, 14, 28)
ROLLING = (7, 14, 30)
FEATURES = ["lag_1", "lag_7", "lag_14", "lag_28", "roll_mean_7", "roll_mean_14", "roll_mean_30",
            "day_of_week", "month"]
FORECAST_COLUMNS = ["date", "product_id", "actual_demand", "forecast_demand"]


def product_daily_demand(sales: DataFrame, key: str = "product_id") -> DataFrame:
    """Units per product and date over all stores; days without sales are absent."""
    return sales.groupBy(key, "date").agg(F.sum("quantity").cast("long").alias("quantity"))


def _series(key: str) -> Window:
    return Window.partitionBy(key).orderBy("date")


def lag_features(daily: DataFrame, lags: Sequence[int] = LAGS, key: str = "product_id") -> DataFrame:
    """Quantity k rows earlier in the same series (rows, not calendar days)."""
    w = _series(key)
    return daily.select(key, "date", "quantity",
                        *[F.lag("quantity", k).over(w).alias(f"lag_{k}") for k in lags])


def rolling_features(daily: DataFrame, windows: Sequence[int] = ROLLING, key: str = "product_id") -> DataFrame:
    """Mean of the k rows before each row in its series (current row excluded);
    NULL until k earlier rows exist."""
    w = _series(key)
    cols = []
    for k in windows:
        frame = w.rowsBetween(-k, -1)
        cols.append(F.when(F.count("quantity").over(frame) == k, F.avg("quantity").over(frame))
                    .alias(f"roll_mean_{k}"))
    return daily.select(key, "date", "quantity", *cols)


def feature_table(daily: DataFrame, key: str = "product_id") -> DataFrame:
    """Lags, rolling means, weekday (Monday = 0) and month for every complete
    row. Lags and rolling means are computed in one projection over one window
    specification, so the series is shuffled and sorted once."""
    w = _series(key)
    cols = [F.lag("quantity", k).over(w).alias(f"lag_{k}") for k in LAGS]
    for k in ROLLING:
        frame = w.rowsBetween(-k, -1)
        cols.append(F.when(F.count("quantity").over(frame) == k, F.avg("quantity").over(frame))
                    .alias(f"roll_mean_{k}"))
    feats = daily.select("date", key, "quantity", *cols,
                         F.weekday("date").cast("int").alias("day_of_week"),
                         F.month("date").cast("int").alias("month"))
    return feats.dropna(subset=FEATURES)


def holdout_split(features: DataFrame, days: int = 60, key: str = "product_id") -> DataFrame:
    """Label rows 'train' up to the cutoff (latest date minus ``days``) and
    'test' after it; one cutoff for all series."""
    cutoff = F.date_sub(features.select(F.max("date")).scalar(), days)
    return features.withColumn("split", F.when(F.col("date") <= cutoff, "train").otherwise("test"))


def _test_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "test")


def moving_average_forecast(split: DataFrame, key: str = "product_id") -> DataFrame:
    """Each test row's forecast is its 30-row trailing mean (which sees actual
    values inside the test period)."""
    return _test_rows(split).select("date", key, F.col("quantity").alias("actual_demand"),
                                    F.col("roll_mean_30").alias("forecast_demand"))


def smoothing_forecast(split: DataFrame, alpha: float = 0.3, key: str = "product_id") -> DataFrame:
    """Simple exponential smoothing of each series' training rows, starting from
    the first value; the final level forecasts all of the series' test rows.

    The recursion is written as its closed form: the final level is
    sum(alpha (1 - alpha)^age y) over rows after the first, plus
    (1 - alpha)^(n - 1) times the first value, where age counts rows back from
    the newest. That is one window and one grouped sum per series.
    """
    train = split.filter(F.col("split") == "train").select(key, "date", "quantity")
    w = Window.partitionBy(key)
    aged = (train.withColumn("_age", F.row_number().over(w.orderBy(F.col("date").desc())) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(w)))
    weight = F.when(F.col("_age") == F.col("_n") - 1, F.pow(F.lit(1 - alpha), F.col("_age"))) \
        .otherwise(F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("_age")))
    level = aged.groupBy(key).agg(F.sum(weight * F.col("quantity")).alias("forecast_demand"))
    return (_test_rows(split).select("date", key, F.col("quantity").alias("actual_demand"))
            .join(level, key, "left").select("date", key, "actual_demand", "forecast_demand"))


def boosted_model(split: DataFrame, trees: int = 300, depth: int = 5, rate: float = 0.05,
                  min_leaf_rows: int = 30, bins: int = 256) -> BoostedTrees:
    """Fit one global gradient-boosted tree model on the training rows.

    The trees have no L2 leaf penalty, so a minimum leaf size regularises them
    instead; 256 bins keep split points on the demand features fine. Nothing in the
    training is random.
    """
    train = split.filter(F.col("split") == "train").select(*FEATURES, "quantity")
    return fit_boosted_trees(train, FEATURES, "quantity", trees, depth, rate, min_leaf_rows, bins)


def boosted_forecast(model: BoostedTrees, split: DataFrame, key: str = "product_id") -> DataFrame:
    """Forecast every test row with a fitted model."""
    return _test_rows(split).select("date", key, F.col("quantity").alias("actual_demand"), model.predict().alias("forecast_demand"))


def forecast_metrics(predictions: DataFrame) -> DataFrame:
    """MAE, RMSE and WAPE pooled over rows with a forecast; rows without one are
    counted in ``excluded``."""
    has = F.col("forecast_demand").isNotNull()
    err = F.when(has, F.col("forecast_demand") - F.col("actual_demand"))
    return predictions.agg(
        F.count(F.when(has, 1)).cast("long").alias("n"),
        F.count(F.when(~has, 1)).cast("long").alias("excluded"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.try_divide(F.sum(F.abs(err)), F.sum(F.when(has, F.abs(F.col("actual_demand"))).cast("double")))
        .alias("wape"))


def compare_models(predictions: dict[str, DataFrame], baseline: str = "moving_average") -> DataFrame:
    """Metrics per model and each model's WAPE gain over ``baseline``."""
    scored = None
    for name, pred in predictions.items():
        m = forecast_metrics(pred).select(F.lit(name).alias("model"), "n", "mae", "rmse", "wape")
        scored = m if scored is None else scored.unionByName(m)
    base = scored.filter(F.col("model") == baseline).select("wape").scalar()
    gain = F.when(base.isNotNull() & (base != 0), (base - F.col("wape")) / base)
    return scored.withColumn("wape_gain", gain)


def feature_importance(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    """One importance per feature, summing to 1: its share of the squared error that the trees take away."""
    return spark.createDataFrame(list(model.importances().items()), "feature string, importance double")


def save_model(model: BoostedTrees, path: str) -> None:
    model.save(SparkSession.active(), path)


def load_model(path: str) -> BoostedTrees:
    return BoostedTrees.load(SparkSession.active(), path, FEATURES)
