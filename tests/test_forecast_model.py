"""The boosted model beats the moving average, reloads to the same forecasts,
and reports importances for all nine features."""

import math
import os

from pyspark.sql import functions as F

from shelfwise import catalog
from shelfwise.operators import forecast


def test_boosted_model(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    split = catalog._split(spark, folder).checkpoint(eager=True)
    model = forecast.boosted_model(split)
    boosted = forecast.boosted_forecast(model, split)
    scores = {r.model: r for r in forecast.compare_models({
        "moving_average": forecast.moving_average_forecast(split), "boosted": boosted}).collect()}
    assert scores["boosted"].n == split.filter("split = 'test'").count()
    assert scores["boosted"].wape <= scores["moving_average"].wape
    forecast.save_model(model, os.path.join(scratch, "model"))
    again = forecast.boosted_forecast(forecast.load_model(os.path.join(scratch, "model")), split)
    pairs = boosted.alias("a").join(again.alias("b"), ["product_id", "date"]).select(
        F.col("a.forecast_demand").alias("x"), F.col("b.forecast_demand").alias("y")).collect()
    assert pairs and all(math.isclose(p.x, p.y, rel_tol=1e-9, abs_tol=1e-12) for p in pairs)
    imp = forecast.feature_importance(spark, model).collect()
    assert sorted(r.feature for r in imp) == sorted(forecast.FEATURES)
    assert all(r.importance >= 0 for r in imp) and math.isclose(sum(r.importance for r in imp), 1.0)
