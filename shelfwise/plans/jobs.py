"""Batch jobs: each reads source tables, runs operators and writes its outputs.

Shared inputs (clean sales, stock snapshots, the forecast split) are written
once as Parquet and read back, so stages reuse them and a lost executor
recomputes from a written table rather than from the raw extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import forecast, kpis, quality, replenish, reports, stats, stock, store_forecast
from shelfwise.plans import load as star_load
from shelfwise.plans.storage import exists, is_done, mark_done, stage
from shelfwise.session import checkpoint_root
from shelfwise.sources import tables as io


def _count_rows(spark: SparkSession, pairs: list[tuple[str, DataFrame]], name_col: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias(name_col), "rows")
             for n, df in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_cleaning_run(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Audit raw sales, orders and stock, then write the cleaned sales table.
    Outputs are replaced on every run, so a rerun leaves identical content."""
    audit = quality.quality_report(raw["fact_sales"], raw["fact_orders"], raw["fact_inventory"])
    io.write_table(audit.coalesce(1), f"{out}/audit", "csv")
    return stage(quality.clean_sales(raw["fact_sales"]), f"{out}/clean_sales")


REPORTS = ["high_revenue_low_margin", "store_stockout_rates", "overstocked_products", "category_growth",
           "promotion_roi", "supplier_ranking", "rising_demand", "high_inventory_low_sales"]


def business_reports(sales: DataFrame, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    inv, product = raw["fact_inventory"], raw["dim_product"]
    return {
        "high_revenue_low_margin": reports.high_revenue_low_margin(sales),
        "store_stockout_rates": reports.store_stockout_rates(inv),
        "overstocked_products": reports.overstocked_products(inv, sales),
        "category_growth": reports.category_growth(sales, product),
        "promotion_roi": reports.promotion_roi(raw["fact_promotions"], sales),
        "supplier_ranking": reports.supplier_ranking(raw["fact_supplier_deliveries"], raw["dim_supplier"]),
        "rising_demand": reports.rising_demand(sales, inv),
        "high_inventory_low_sales": reports.high_inventory_low_sales(inv, sales),
    }


def business_report_export(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                           sales: DataFrame | None = None) -> DataFrame:
    """Write each business report as a headed CSV in its row order; return the
    number of rows written per report, counted from the written files."""
    sales = sales if sales is not None else stage(quality.analysis_sales(raw["fact_sales"]), f"{out}/_sales")
    written = []
    for name, df in business_reports(sales, raw).items():
        path = f"{out}/{name}"
        io.write_single_csv_report(df, path)
        written.append((name, spark.read.options(**io.CSV_OPTIONS).csv(path)))
    return _count_rows(spark, written, "report")


def exploratory_report(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                       sales: DataFrame | None = None) -> DataFrame:
    """Summaries, histogram, daily trend with its rolling mean, a plotting
    sample, correlations and the promotion t-test, saved side by side."""
    sales = sales if sales is not None else stage(quality.analysis_sales(raw["fact_sales"]), f"{out}/_sales")
    daily = stats.daily_demand(sales)
    parts = {
        "describe": stats.describe(sales),
        "histogram": stats.histogram(sales),
        "daily_demand": daily,
        "rolling_demand": stats.rolling_demand(daily),
        "sample_rows": stats.sample_rows(sales),
        "correlation_matrix": stats.correlation_matrix(sales),
        "welch_test": stats.welch_test(sales),
    }
    written = [(name, stage(df, f"{out}/{name}")) for name, df in parts.items()]
    return _count_rows(spark, written, "output")


def demand_forecast_run(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                        sales: DataFrame | None = None) -> DataFrame:
    """Features, holdout, three forecasters and their scores; saves the boosted
    model, the forecast file and the feature importances. Of the sales, only
    the daily demand is written, which both the cutoff and the features read."""
    sales = sales if sales is not None else quality.analysis_sales(raw["fact_sales"])
    daily = stage(forecast.product_daily_demand(sales), f"{out}/daily_demand")
    split = stage(forecast.holdout_split(forecast.feature_table(daily)), f"{out}/features")
    checkpoint_root(spark)
    model = forecast.boosted_model(split)
    forecast.save_model(model, f"{out}/model")
    reloaded = forecast.load_model(f"{out}/model")
    predictions = {
        "moving_average": stage(forecast.moving_average_forecast(split), f"{out}/forecast_moving_average"),
        "smoothing": stage(forecast.smoothing_forecast(split), f"{out}/forecast_smoothing"),
        "boosted": stage(forecast.boosted_forecast(reloaded, split), f"{out}/forecast"),
    }
    stage(forecast.feature_importance(spark, model), f"{out}/feature_importance")
    return stage(forecast.compare_models(predictions), f"{out}/scores")


def replenishment_plan_run(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                           sales: DataFrame | None = None) -> DataFrame:
    """Write the inventory policy and the order recommendations, and report
    budget and capacity use."""
    sales = sales if sales is not None else stage(quality.analysis_sales(raw["fact_sales"]), f"{out}/_sales")
    product = raw["dim_product"]
    policy = stage(replenish.inventory_policy(sales, product, raw["dim_supplier"]), f"{out}/inventory_policy")
    allocation = stage(replenish.allocate_orders(policy, product), f"{out}/order_recommendations")
    stage(replenish.allocation_summary(allocation, product), f"{out}/allocation_summary")
    return policy.join(allocation, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "reorder_point", "EOQ", "recommended_order_qty")


def decision_engine_run(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                        plan_dir: str | None = None) -> DataFrame:
    """Join the written policy and recommendations (computed when ``plan_dir``
    holds none) with the latest stock; write one action per store and product."""
    if plan_dir is None or not exists(spark, f"{plan_dir}/order_recommendations/_SUCCESS"):
        plan_dir = f"{out}/plan"
        replenishment_plan_run(spark, raw, plan_dir)
    policy = spark.read.parquet(f"{plan_dir}/inventory_policy")
    allocation = spark.read.parquet(f"{plan_dir}/order_recommendations")
    decisions = replenish.decide(policy, allocation, replenish.latest_stock(raw["fact_inventory"]))
    return stage(decisions, f"{out}/decisions")


def order_schedule_run(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Write when each store must next order each product, and the orders that are due now."""
    schedule = stage(stock.order_schedule(*[raw[name] for name in ("fact_demand", "fact_inventory", "fact_orders", "fact_supplier_deliveries",
                                                                   "dim_product", "dim_supplier")]), f"{out}/order_schedule")
    io.write_table(schedule.where("days_until_order = 0"), f"{out}/orders_due", "csv")
    return schedule


def store_transfers_run(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the transfers between stores that spare stock allows before anything is bought."""
    policy = replenish.inventory_policy(quality.analysis_sales(raw["fact_sales"]), raw["dim_product"], raw["dim_supplier"])
    return stage(stock.store_transfers(policy, replenish.latest_stock(raw["fact_inventory"])), f"{out}/store_transfers")


def store_demand_forecast_run(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                              days: int = store_forecast.HORIZON_DAYS) -> DataFrame:
    """Test the planning forecast on the last ``days``, then learn from all days and forecast as many ahead.

    Writes both models, the test forecasts with their scores, and the plan.
    """
    demand, promotions, product = raw["fact_demand"], raw["fact_promotions"], raw["dim_product"]
    last = F.lit(demand.agg(F.max("date")).first()[0]).cast("date")
    cutoff = F.date_sub(last, days)

    def fitted(last_day: F.Column, name: str) -> store_forecast.StoreDemandModel:
        store_forecast.save_store_model(store_forecast.fit_store_demand(demand, promotions, product, last_day), f"{out}/{name}")
        return store_forecast.load_store_model(spark, f"{out}/{name}")

    tested = stage(store_forecast.holdout_forecast(fitted(cutoff, "test_model"), demand, promotions, product, cutoff), f"{out}/test_forecast")
    stage(forecast.forecast_metrics(tested), f"{out}/scores")
    io.write_table(store_forecast.coming_days(fitted(last, "model"), promotions, product, last, days), f"{out}/plan", "parquet")
    return tested


def supplier_analytics_run(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Export the delivery scorecard and relate product cost to reliability."""
    deliveries, supplier = raw["fact_supplier_deliveries"], raw["dim_supplier"]
    io.write_single_csv_report(reports.supplier_ranking(deliveries, supplier), f"{out}/supplier_performance")
    return stage(reports.supplier_cost_reliability(deliveries, raw["dim_product"], supplier),
                 f"{out}/supplier_cost_reliability")


def dashboard_refresh(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                      sales: DataFrame | None = None) -> DataFrame:
    """Refresh the tables behind the sales, promotion, inventory, supplier and
    forecast dashboards; returns rows written per table."""
    sales = sales if sales is not None else stage(quality.analysis_sales(raw["fact_sales"]), f"{out}/_sales")
    inv, product, promos = raw["fact_inventory"], raw["dim_product"], raw["fact_promotions"]
    daily = stats.daily_demand(sales)
    split = forecast.holdout_split(forecast.feature_table(forecast.product_daily_demand(sales)))
    tables = {
        "executive_kpis": kpis.executive_kpis(sales, inv),
        "sales_breakdown": kpis.sales_breakdown(sales, product),
        "discount_performance": kpis.discount_performance(sales, promos),
        "promotion_roi": reports.promotion_roi(promos, sales, n=None),
        "inventory_kpis": reports.inventory_kpis(inv),
        "store_stockout_rates": reports.store_stockout_rates(inv),
        "supplier_performance": reports.supplier_performance(raw["fact_supplier_deliveries"], raw["dim_supplier"]),
        "supplier_coverage": kpis.supplier_coverage(product),
        "daily_demand": stats.rolling_demand(daily),
        "forecast_vs_actual": forecast.smoothing_forecast(split),
    }
    written = [(name, stage(df, f"{out}/{name}")) for name, df in tables.items()]
    return _count_rows(spark, written, "table")


STAGES = ["audit", "clean", "load", "business_reports", "exploratory_report", "forecast", "replenishment_plan",
          "supplier_report", "decisions"]


def end_to_end_refresh(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Run every stage in order, each writing its outputs before the next
    starts and marking itself finished. A rerun after a stop skips finished
    stages and continues from the first unfinished one. Later stages read the
    written clean sales, except the load, which has to quarantine raw rows."""
    def run(name: str, fn) -> None:
        marker = f"{out}/_stages/{name}"
        if is_done(spark, marker):
            return
        fn(f"{out}/{name}")
        mark_done(spark, marker, name)

    run("audit", lambda p: io.write_table(
        quality.quality_report(raw["fact_sales"], raw["fact_orders"], raw["fact_inventory"]).coalesce(1), p, "csv"))
    run("clean", lambda p: quality.clean_sales(raw["fact_sales"]).write.mode("overwrite").parquet(p))
    clean = spark.read.parquet(f"{out}/clean")
    run("load", lambda p: star_load.star_schema_load(spark, raw, p).write.mode("overwrite").parquet(f"{p}/summary"))
    sales = clean.withColumn("promotion_id", F.nullif(F.col("promotion_id"), F.lit("")))
    run("business_reports", lambda p: business_report_export(spark, raw, p, sales)
        .write.mode("overwrite").parquet(f"{p}/_summary"))
    run("exploratory_report", lambda p: exploratory_report(spark, raw, p, sales)
        .write.mode("overwrite").parquet(f"{p}/_summary"))
    run("forecast", lambda p: demand_forecast_run(spark, raw, p, sales))
    run("replenishment_plan", lambda p: replenishment_plan_run(spark, raw, p, sales)
        .write.mode("overwrite").parquet(f"{p}/_summary"))
    run("supplier_report", lambda p: supplier_analytics_run(spark, raw, p))
    run("decisions", lambda p: decision_engine_run(spark, raw, p, plan_dir=f"{out}/replenishment_plan"))
    return spark.read.parquet(f"{out}/decisions/decisions")
