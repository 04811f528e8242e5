"""The business questions and the supplier scorecard.

Every report aggregates its fact table before joining a dimension, so joins see
one row per product, promotion or supplier instead of one per sale. ``sales``
arguments are analysis sales (clean, NULL promotion id when none); ``inventory``
arguments are raw stock snapshots, deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import count_true, ratio, round_money_ratio, round_ratio
from shelfwise.operators.quality import PAIR, STOCK_KEY, snapshots_with_sales, stock_snapshots
from shelfwise.session import checkpoint_root

DEFAULT_GROWTH_SPLIT = "2024-07-01"
DEFAULT_RISING_SPLIT = "2024-10-01"


def _mean_rounded(total: str, count: str, scale: int) -> F.Column:
    return round_ratio(total, count, scale)


def high_revenue_low_margin(sales: DataFrame, n: int = 15) -> DataFrame:
    """Products above the mean product revenue, lowest margin first (top ``n``)."""
    per_product = sales.groupBy("product_id").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit"))
    # written once, as both the mean and the report read it
    checkpoint_root(sales.sparkSession)
    per_product = per_product.checkpoint()
    mean_revenue = per_product.select(F.avg("total_revenue")).scalar()
    return (per_product.filter(F.col("total_revenue") > mean_revenue)
            .withColumn("margin_pct", round_money_ratio("total_profit", "total_revenue", 4))
            .orderBy(F.col("margin_pct").asc_nulls_last(), F.col("product_id").asc())
            .limit(n))


def store_stockout_rates(inventory: DataFrame) -> DataFrame:
    """Share of each store's snapshots flagged as stockouts, highest first."""
    return (stock_snapshots(inventory).groupBy("store_id")
            .agg(count_true(F.col("stockout_flag")).alias("_so"), F.count(F.lit(1)).alias("_n"))
            .select("store_id", round_ratio("_so", "_n", 4).alias("stockout_rate"))
            .orderBy(F.col("stockout_rate").desc_nulls_last(), F.col("store_id").asc()))


def overstocked_products(inventory: DataFrame, sales: DataFrame, n: int = 15, precision: int = 3) -> DataFrame:
    """Products with the most stock held per unit sold.

    Snapshots are matched with sales on (date, store, product); a snapshot
    matching k sales rows weighs k in the mean, as in a left join. Both sides
    meet in one grouped aggregate rather than a join, so the stock table is
    shuffled once.
    """
    joined = snapshots_with_sales(inventory.select(*STOCK_KEY, "closing_stock"), sales)
    weight = F.greatest(F.col("_sales_rows"), F.lit(1))
    per_product = joined.groupBy("product_id").agg(
        F.sum(F.col("closing_stock").cast("long") * weight).alias("_stock"),
        F.sum(F.when(F.col("closing_stock").isNotNull(), weight)).alias("_w"),
        F.sum("_units").cast("long").alias("units_sold"))
    mean_stock = F.try_divide(F.col("_stock").cast("decimal(20,0)"), F.col("_w").cast("decimal(20,0)"))
    return (per_product.select(
        "product_id",
        round_ratio("_stock", "_w", 1).alias("avg_inventory"),
        "units_sold",
        F.round(F.try_divide(mean_stock, F.col("units_sold").cast("decimal(20,0)")), precision)
        .cast("double").alias("inventory_to_sales_ratio"))
        .orderBy(F.col("inventory_to_sales_ratio").desc_nulls_first(), F.col("product_id").asc())
        .limit(n))


def _around(split: str, window_days: int | None) -> tuple[F.Column, F.Column]:
    """Whether ``date`` lies before or from ``split`` on, at most ``window_days`` away if given."""
    day = F.lit(split).cast("date")
    before, after = F.col("date") < day, F.col("date") >= day
    if window_days is None:
        return before, after
    return before & (F.col("date") >= F.date_sub(day, window_days)), after & (F.col("date") < F.date_add(day, window_days))


def category_growth(sales: DataFrame, product: DataFrame, split: str = DEFAULT_GROWTH_SPLIT,
                    window_days: int | None = None) -> DataFrame:
    """Category revenue before and from ``split`` and its growth, fastest first;
    ``window_days`` compares two equal periods around it."""
    before, after = _around(split, window_days)
    sales = sales if window_days is None else sales.filter(before | after)
    per_product = sales.groupBy("product_id").agg(
        F.sum(F.when(before, F.col("revenue"))).alias("_h1"),
        F.sum(F.when(after, F.col("revenue"))).alias("_h2"))
    per_cat = (per_product.join(product.select("product_id", "category"), "product_id", "inner")
               .groupBy("category")
               .agg(F.coalesce(F.sum("_h1"), F.lit(0)).cast("decimal(24,2)").alias("h1_revenue"),
                    F.coalesce(F.sum("_h2"), F.lit(0)).cast("decimal(24,2)").alias("h2_revenue")))
    return (per_cat.withColumn(
        "growth_pct", round_money_ratio(F.col("h2_revenue") - F.col("h1_revenue"), "h1_revenue", 4))
        .orderBy(F.col("growth_pct").desc_nulls_first(), F.col("category").asc_nulls_last()))


def promotion_roi(promotions: DataFrame, sales: DataFrame, n: int | None = 15) -> DataFrame:
    """Profit on each promotion's tagged sales against its marketing cost (not an
    incremental lift); the ``n`` best returns first, or all promotions unordered."""
    per_promo = (sales.filter(F.col("promotion_id").isNotNull())
                 .groupBy("promotion_id").agg(F.sum("profit").alias("promo_period_profit")))
    joined = per_promo.join(promotions.select("promotion_id", "product_id", "marketing_cost"), "promotion_id")
    roi = F.when(F.col("marketing_cost") != 0, round_money_ratio(
        F.col("promo_period_profit") - F.col("marketing_cost"), "marketing_cost", 3))
    returns = joined.select("promotion_id", "product_id", "marketing_cost",
                            F.col("promo_period_profit").cast("decimal(24,2)"), roi.alias("roi"))
    if n is None:
        return returns
    return returns.orderBy(F.col("roi").desc_nulls_first(), F.col("promotion_id").asc()).limit(n)


def supplier_performance(deliveries: DataFrame, supplier: DataFrame) -> DataFrame:
    """Delivery scorecard per supplier.

    On time means delivered on or before the promised date (unrecorded counts as
    late); fill rate is received over ordered; variability is the sample spread
    of days late; defect rate is defects over received. Rates are fractions.
    """
    late_days = F.datediff(F.col("actual_date"), F.col("promised_date"))
    per_supplier = deliveries.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        count_true(F.col("actual_date") <= F.col("promised_date")).alias("_on_time"),
        F.sum("quantity_received").alias("_received"),
        F.sum("quantity_ordered").alias("_ordered"),
        F.sum("defect_units").alias("_defects"),
        F.stddev_samp(late_days).alias("_spread"))
    return (per_supplier.join(supplier.select("supplier_id", "supplier_name"), "supplier_id", "inner")
            .select("supplier_id", "supplier_name", F.col("total_deliveries").cast("long"),
                    round_ratio("_on_time", "total_deliveries", 4).alias("on_time_delivery_pct"),
                    round_ratio("_received", "_ordered", 4).alias("fill_rate"),
                    F.round(F.col("_spread"), 2).alias("lead_time_variability_days"),
                    round_ratio("_defects", "_received", 4).alias("defect_rate")))


def supplier_ranking(deliveries: DataFrame, supplier: DataFrame) -> DataFrame:
    """Suppliers from least to most punctual."""
    return supplier_performance(deliveries, supplier).orderBy(
        F.col("on_time_delivery_pct").asc_nulls_last(), F.col("supplier_id").asc())


def rising_demand(sales: DataFrame, inventory: DataFrame, split: str = DEFAULT_RISING_SPLIT,
                  n: int = 15, window_days: int | None = None) -> DataFrame:
    """Products selling more units from ``split`` on than before it, with their
    mean stock (all stores) from ``split`` on. Falling stock is not tested.
    ``window_days`` compares two equal periods around the split."""
    prior, recent = _around(split, window_days)
    demand = (sales.groupBy("product_id")
              .agg(F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)).cast("long").alias("recent_demand"),
                   F.coalesce(F.sum(F.when(prior, F.col("quantity"))), F.lit(0)).cast("long").alias("prior_demand"))
              .filter(F.col("recent_demand") > F.col("prior_demand")))
    stock = (stock_snapshots(inventory).filter(recent).groupBy("product_id")
             .agg(ratio(F.sum("closing_stock"), F.count("closing_stock")).alias("recent_avg_stock")))
    return (demand.join(stock, "product_id", "left")
            .select("product_id", "recent_demand", "prior_demand", "recent_avg_stock")
            .orderBy(F.col("recent_demand").desc(), F.col("product_id").asc())
            .limit(n))


def high_inventory_low_sales(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Stores by mean stock held, with their sales revenue (NULL when none)."""
    stock = (stock_snapshots(inventory).groupBy("store_id")
             .agg(F.sum("closing_stock").alias("_s"), F.count("closing_stock").alias("_n"))
             .select("store_id", _mean_rounded("_s", "_n", 1).alias("avg_inventory")))
    revenue = sales.groupBy("store_id").agg(F.sum("revenue").cast("decimal(24,2)").alias("revenue"))
    return (stock.join(revenue, "store_id", "left")
            .orderBy(F.col("avg_inventory").desc_nulls_last(), F.col("revenue").asc_nulls_last(),
                     F.col("store_id").asc()))


def inventory_kpis(inventory: DataFrame) -> DataFrame:
    """Per store and product: mean closing stock, units sold and stockout rate."""
    return (stock_snapshots(inventory).groupBy(*PAIR)
            .agg(F.sum("closing_stock").alias("_s"), F.count("closing_stock").alias("_n"),
                 F.sum("sold").cast("long").alias("total_units_sold"),
                 count_true(F.col("stockout_flag")).alias("_so"), F.count(F.lit(1)).alias("_rows"))
            .select(*PAIR, _mean_rounded("_s", "_n", 1).alias("avg_inventory"), "total_units_sold",
                    round_ratio("_so", "_rows", 4).alias("stockout_rate")))


def supplier_cost_reliability(deliveries: DataFrame, product: DataFrame, supplier: DataFrame) -> DataFrame:
    """Each supplier's unweighted mean product cost beside its on-time share."""
    cost = (product.join(supplier.select(F.col("supplier_id").alias("primary_supplier_id")),
                         "primary_supplier_id", "left_semi")
            .groupBy(F.col("primary_supplier_id").alias("supplier_id"))
            .agg(ratio(F.sum("cost_price"), F.count("cost_price")).alias("cost_price")))
    perf = supplier_performance(deliveries, supplier).select("supplier_id", "on_time_delivery_pct")
    return (perf.join(cost, "supplier_id", "inner")
            .orderBy(F.col("on_time_delivery_pct").desc_nulls_last(), F.col("supplier_id").asc()))
