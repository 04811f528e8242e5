"""What-if projection of every product under every scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.distributions import normal_quantile_udf

ELASTICITY = 1.5
HORIZON_DAYS = 30


def scenario_projection(sales: DataFrame, product: DataFrame, scenarios: DataFrame,
                        elasticity: float = ELASTICITY, days: int = HORIZON_DAYS) -> DataFrame:
    """Demand, safety stock, reorder point, price, revenue and profit per
    (product, scenario).

    The per-product mean and sample deviation of daily units are computed once
    (per store-day rows, not chain-wide). The result is by definition the
    product of products and scenarios, of any number; Spark picks the join. Normal
    quantiles are computed once per scenario row rather than per output row.
    """
    stats = (sales.groupBy("product_id")
             .agg(F.avg(F.col("quantity").cast("double")).alias("_m"),
                  F.stddev_samp(F.col("quantity").cast("double")).alias("_s"))
             .join(product.select("product_id", F.col("selling_price").cast("double").alias("_list"),
                                  F.col("cost_price").cast("double").alias("_cost")), "product_id", "inner"))
    sc = scenarios.select("scenario_id", "demand_growth", "discount", "lead_time",
                          normal_quantile_udf(F.col("service_level")).alias("_z"))
    crossed = stats.crossJoin(sc)
    demand = F.col("_m") * (1 + F.col("demand_growth")) * (1 + F.lit(elasticity) * F.col("discount"))
    safety = F.col("_z") * F.col("_s") * F.sqrt(F.col("lead_time").cast("double"))
    price = F.col("_list") * (1 - F.col("discount"))
    out = crossed.select("product_id", "scenario_id", demand.alias("demand"), safety.alias("safety_stock"),
                         F.col("lead_time"), price.alias("price"), "_cost")
    return out.select(
        "product_id", F.col("scenario_id").cast("int"), "demand", "safety_stock",
        (F.col("demand") * F.col("lead_time") + F.col("safety_stock")).alias("reorder_point"), "price",
        (F.lit(float(days)) * F.col("demand") * F.col("price")).alias("revenue"),
        (F.lit(float(days)) * F.col("demand") * (F.col("price") - F.col("_cost"))).alias("profit"))
