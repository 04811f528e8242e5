"""Planning forecasts: daily demand per store and product for weeks ahead.

The forecast of a day is the store-product's recent level times what is known of
the day ahead: its weekday, its month and the discount planned for it. Level and
effects are learned from every day since the product's launch, days without demand
included, in two grouped passes, so that the model is a small table of effects and
one row per store-product however long the history is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio
from shelfwise.operators.derive import active_promotion_days
from shelfwise.operators.quality import PAIR
from shelfwise.operators.trends import launched_demand
from shelfwise.plans.storage import stage

LEVEL_DAYS = 30
HORIZON_DAYS = 60


@dataclass
class StoreDemandModel:
    """What each kind of day does to demand, and the usual demand of each store-product, product and of all."""

    uplift: float  # added share of demand for each whole unit of discount
    weekdays: list[float]
    months: list[float]
    usual: float
    pairs: DataFrame
    products: DataFrame

    def effect(self) -> Column:
        """Expected demand of a day over the usual one, from its ``date`` and ``discount_pct``."""
        return _day_effect(self.uplift, self.weekdays, self.months)

    def forecast(self, days: DataFrame) -> DataFrame:
        """``days`` (date, store_id, product_id, discount_pct, launch_date) with ``forecast_demand``.

        A store-product without history takes its product's usual demand in a store,
        else the usual demand of all. Before its launch a product has none.
        """
        level = F.coalesce("pair_level", "product_level", F.lit(self.usual))
        known = days.join(self.pairs.select(*PAIR, F.col("level").alias("pair_level")), PAIR, "left").join(
            self.products.select("product_id", F.col("level").alias("product_level")), "product_id", "left")
        return known.withColumn("forecast_demand", F.when(F.col("date") < F.col("launch_date"), 0.0).otherwise(
            F.greatest(level * self.effect(), F.lit(0.0)))).drop("pair_level", "product_level")


def _day_effect(uplift: float, weekdays: list[float], months: list[float]) -> Column:
    discount = F.coalesce(F.col("discount_pct").cast("double"), F.lit(0.0))
    at = lambda factors, place: F.get(F.array(*[F.lit(f) for f in factors]), place)
    return (1 + F.lit(uplift) * discount) * at(weekdays, F.weekday("date")) * at(months, F.month("date") - 1)


def with_discounts(days: DataFrame, promotions: DataFrame) -> DataFrame:
    """``days`` with the ``discount_pct`` of the promotion active on each, NULL when none is."""
    active = active_promotion_days(promotions).select("product_id", "date", "discount_pct")
    return days.join(active, ["product_id", "date"], "left")


def _factors(cells: list[Row], unit: str, size: int) -> list[float]:
    """Demand over the store-products' own means for each weekday or month; 1 where nothing is known."""
    asked, usual = [0.0] * size, [0.0] * size
    for cell in cells:
        if cell["usual"] is not None:
            asked[cell[unit]] += cell["asked"]
            usual[cell[unit]] += cell["usual"]
    return [a / u if a and u else 1.0 for a, u in zip(asked, usual)]


def fit_store_demand(demand: DataFrame, promotions: DataFrame, product: DataFrame, last_day: Column) -> StoreDemandModel:
    """Learn from all known demand up to ``last_day``."""
    days = with_discounts(launched_demand(demand, product).where(F.col("date") <= last_day), promotions)
    plain, discount = F.coalesce(F.col("discount_pct"), F.lit(0)) == 0, F.col("discount_pct").cast("double")
    usual = F.avg(F.when(plain, F.col("demand"))).over(Window.partitionBy(*PAIR))
    cells = days.withColumn("usual", usual).groupBy((F.month("date") - 1).alias("month"), F.weekday("date").alias("weekday")).agg(
        F.sum(F.when(plain, F.col("demand"))).cast("double").alias("asked"), F.sum(F.when(plain, F.col("usual"))).alias("usual"),
        F.sum(F.when(~plain, F.col("usual") * discount * (F.col("demand") - F.col("usual")))).alias("gain"),
        F.sum(F.when(~plain, F.pow(F.col("usual") * discount, F.lit(2)))).alias("weight")).collect()
    gain, weight = (sum(cell[name] or 0.0 for cell in cells) for name in ("gain", "weight"))
    weekdays, months = _factors(cells, "weekday", 7), _factors(cells, "month", 12)
    uplift = max(gain / weight, 0.0) if weight else 0.0

    recent, effect = F.col("date") > F.date_sub(last_day, LEVEL_DAYS), _day_effect(uplift, weekdays, months)
    sums = days.withColumns({"recent": recent, "effect": effect}).groupBy(*PAIR).agg(
        F.sum("demand").alias("asked"), F.sum("effect").alias("expected"),
        F.sum(F.when(F.col("recent"), F.col("demand"))).alias("recent_asked"), F.sum(F.when(F.col("recent"), F.col("effect"))).alias("recent_expected"))
    pairs = sums.select(*PAIR, F.coalesce(ratio("recent_asked", "recent_expected"), ratio("asked", "expected")).alias("level"),
                        F.col("recent_expected").isNotNull().alias("stocked"))
    products = pairs.groupBy("product_id").agg(F.avg("level").alias("level"))
    average = products.agg(F.avg("level")).first()[0]
    return StoreDemandModel(uplift, weekdays, months, average or 0.0, pairs, products)


def save_store_model(model: StoreDemandModel, path: str) -> None:
    """Write the model as three tables under ``path``, replacing an earlier one."""
    pairs = stage(model.pairs, f"{path}/pairs")
    stage(pairs.groupBy("product_id").agg(F.avg("level").alias("level")), f"{path}/products")
    effects = [(model.uplift, model.weekdays, model.months, model.usual)]
    stage(pairs.sparkSession.createDataFrame(effects, "uplift double, weekdays array<double>, months array<double>, usual double").coalesce(1), f"{path}/effects")


def load_store_model(spark: SparkSession, path: str) -> StoreDemandModel:
    pairs, products, effects = (spark.read.parquet(f"{path}/{name}") for name in ("pairs", "products", "effects"))
    return StoreDemandModel(*effects.first(), pairs, products)


def holdout_forecast(model: StoreDemandModel, demand: DataFrame, promotions: DataFrame, product: DataFrame, last_day: Column) -> DataFrame:
    """Known demand after ``last_day`` beside its forecast, which uses nothing learned later."""
    days = demand.where(F.col("date") > last_day).dropDuplicates(["date", *PAIR]).where("demand IS NOT NULL")
    days = with_discounts(days, promotions).join(product.select("product_id", "launch_date"), "product_id", "left")
    return model.forecast(days).select("date", *PAIR, F.col("demand").alias("actual_demand"), "forecast_demand")


def coming_days(model: StoreDemandModel, promotions: DataFrame, product: DataFrame, last_day: Column, days: int = HORIZON_DAYS) -> DataFrame:
    """Forecasts for the ``days`` after ``last_day`` of every store-product with demand rows in the last ``LEVEL_DAYS``."""
    ahead = F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", days))).alias("date")
    rows = model.pairs.where("stocked").withColumn("last_day", last_day).select(*PAIR, ahead)
    rows = with_discounts(rows, promotions).join(product.select("product_id", "launch_date"), "product_id", "left")
    return model.forecast(rows).select("date", *PAIR, "forecast_demand")
