"""Dashboard measures: headline KPIs, sales breakdowns, discount performance,
per-store inventory risk and supplier coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import count_true, ratio
from shelfwise.operators.quality import stock_snapshots
from shelfwise.operators.replenish import OVERSTOCK


def executive_kpis(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Revenue, profit, margin and units from clean sales; mean stock and
    stockout rate from snapshots. Two global aggregates of one row each."""
    stock = stock_snapshots(inventory).agg(
        ratio(F.sum("closing_stock"), F.count("closing_stock")).alias("avg_stock"),
        ratio(count_true(F.col("stockout_flag")), F.count(F.lit(1))).alias("stockout_rate"))
    head = sales.agg(F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
                     F.sum("profit").cast("decimal(24,2)").alias("profit"),
                     F.sum("quantity").cast("long").alias("units"))
    return head.crossJoin(stock).select(
        "revenue", "profit", F.try_divide(F.col("profit"), F.col("revenue")).cast("double").alias("margin"),
        "units", "avg_stock", "stockout_rate")


def sales_breakdown(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Units, revenue, profit and margin by product, store, category and month,
    from one scan expanded into four grouping sets."""
    base = (sales.join(product.select("product_id", "category"), "product_id", "left")
            .select("product_id", "store_id", "category", F.date_format("date", "yyyy-MM").alias("month"),
                    "quantity", "revenue", "profit"))
    dims = ["product_id", "store_id", "category", "month"]
    agg = base.groupingSets([[d] for d in dims], *dims).agg(
        F.grouping_id(*dims).alias("_gid"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("profit").cast("decimal(24,2)").alias("profit"))
    # grouping_id sets a bit for every column not grouped; the first column is the high bit
    names = {"product_id": "product", "store_id": "store", "category": "category", "month": "month"}
    dimension = None
    value = None
    for i, d in enumerate(dims):
        gid = sum(1 << (len(dims) - 1 - j) for j in range(len(dims)) if j != i)
        cond = F.col("_gid") == gid
        dimension = F.when(cond, F.lit(names[d])) if dimension is None else dimension.when(cond, F.lit(names[d]))
        value = F.when(cond, F.col(d)) if value is None else value.when(cond, F.col(d))
    return agg.select(dimension.alias("dimension"), value.alias("value"), "units", "revenue", "profit",
                      F.try_divide(F.col("profit"), F.col("revenue")).cast("double").alias("margin"))


def discount_performance(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per discount level: rows, units, revenue, profit, distinct promotions and
    their marketing cost, each promotion counted once per level. Sales are
    reduced to (level, promotion) before the promotion table is joined."""
    per_promo = sales.groupBy("discount_pct", "promotion_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_units"),
        F.sum("revenue").alias("_rev"), F.sum("profit").alias("_profit"))
    costs = promotions.select("promotion_id", "marketing_cost").filter(F.col("promotion_id").isNotNull())
    costs = costs.groupBy("promotion_id").agg(F.sum("marketing_cost").alias("_mc"))
    joined = per_promo.join(costs, "promotion_id", "left")
    return joined.groupBy("discount_pct").agg(
        F.sum("_rows").cast("long").alias("rows"), F.sum("_units").cast("long").alias("units"),
        F.sum("_rev").cast("decimal(24,2)").alias("revenue"), F.sum("_profit").cast("decimal(24,2)").alias("profit"),
        F.count("promotion_id").cast("long").alias("promotions"),
        F.coalesce(F.sum("_mc"), F.lit(0)).cast("decimal(24,2)").alias("marketing_cost"))


def inventory_risk(decisions: DataFrame) -> DataFrame:
    """Per store: pairs out of stock, below the reorder point (funded or not),
    overstocked and to be ordered."""
    return decisions.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        count_true(F.col("closing_stock") <= 0).cast("long").alias("out_of_stock"),
        count_true(F.col("closing_stock") < F.col("reorder_point")).cast("long").alias("below_reorder_point"),
        count_true(F.col("decision") == OVERSTOCK).cast("long").alias("overstocked"),
        count_true(F.col("decision").startswith("ORDER")).cast("long").alias("to_order"))


def supplier_coverage(product: DataFrame) -> DataFrame:
    """Products per (primary supplier, category); NULL is its own group."""
    return product.groupBy("primary_supplier_id", "category").agg(F.count(F.lit(1)).cast("long").alias("products"))
