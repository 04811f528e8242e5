"""Jobs and streams as ready-to-run queries over a folder of source tables.

Each function takes a session and the folder of ``{table}.parquet`` files,
runs the job and returns its result table. A job's outputs lie under the
session's checkpoint root, in one folder for each source folder: running it
again replaces them, and a stream goes on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.operators import derive, quality, reports
from shelfwise.plans import jobs, mart
from shelfwise.plans import load as star_load
from shelfwise.plans.storage import is_done, list_dirs, mark_done, stage
from shelfwise.session import job_folder, work_folder
from shelfwise.sources import star
from shelfwise.sources import tables as io
from shelfwise.streaming import sales as sales_stream
from shelfwise.streaming import stock as stock_stream


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: io.load(spark, folder, name) for name in schemas.SOURCE_SCHEMAS}


def _with_demand(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _raw(spark, folder) | {"fact_demand": io.load(spark, folder, "fact_demand")}


def register_star(spark: SparkSession, folder: str) -> DataFrame:
    """Register the star schema's nine tables and two views; the cleaned facts are
    written first, so SQL statements read tables and not the cleaning steps."""
    raw, out = _raw(spark, folder), work_folder(spark, "registered")
    inventory = stage(quality.stock_snapshots(raw["fact_inventory"]), f"{out}/fact_inventory")
    tables = {
        "dim_supplier": raw["dim_supplier"],
        "dim_product": raw["dim_product"],
        "dim_store": raw["dim_store"],
        "dim_date": derive.calendar(spark),
        "fact_promotions": raw["fact_promotions"],
        "fact_sales": stage(star.load_sales(quality.clean_sales(raw["fact_sales"])), f"{out}/fact_sales"),
        "fact_inventory": inventory,
        "fact_orders": raw["fact_orders"],
        "fact_supplier_deliveries": raw["fact_supplier_deliveries"],
    }
    views = {
        "v_supplier_performance": reports.supplier_performance(raw["fact_supplier_deliveries"], raw["dim_supplier"]),
        "v_inventory_kpis": reports.inventory_kpis(inventory),
    }
    return star.register_star(spark, tables, views)


def sales_cleaning_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sales_cleaning_run(spark, _raw(spark, folder), job_folder(spark, "sales_cleaning", folder))


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    return star_load.star_schema_load(spark, _raw(spark, folder), job_folder(spark, "star_schema", folder))


def business_report_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.business_report_export(spark, _raw(spark, folder), job_folder(spark, "business_reports", folder))


def exploratory_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.exploratory_report(spark, _raw(spark, folder), job_folder(spark, "exploratory_report", folder))


def demand_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.demand_forecast_run(spark, _raw(spark, folder), job_folder(spark, "demand_forecast", folder))


def replenishment_plan_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.replenishment_plan_run(spark, _raw(spark, folder), job_folder(spark, "replenishment_plan", folder))


def decision_engine_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.decision_engine_run(spark, _raw(spark, folder), job_folder(spark, "decision_engine", folder))


def order_schedule_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.order_schedule_run(spark, _with_demand(spark, folder), job_folder(spark, "order_schedule", folder))


def store_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.store_transfers_run(spark, _raw(spark, folder), job_folder(spark, "store_transfers", folder))


def store_demand_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.store_demand_forecast_run(spark, _with_demand(spark, folder), job_folder(spark, "store_demand_forecast", folder))


def sales_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    sales, product = (io.load(spark, folder, name) for name in ("fact_sales", "dim_product"))
    return mart.sales_mart_refresh(spark, sales, product, job_folder(spark, "sales_mart", folder))


def supplier_analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.supplier_analytics_run(spark, _raw(spark, folder), job_folder(spark, "supplier_analytics", folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.dashboard_refresh(spark, _raw(spark, folder), job_folder(spark, "dashboards", folder))


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage from raw tables to decisions. A call after a stop goes on with
    the unfinished run; a call after a finished run starts a new one."""
    base = job_folder(spark, "refresh", folder)
    runs = [int(name.removeprefix("run-")) for name in list_dirs(spark, base) if name.startswith("run-")]
    run = max(runs, default=0)
    if is_done(spark, f"{base}/run-{run}/_finished"):
        run += 1
    decisions = jobs.end_to_end_refresh(spark, _raw(spark, folder), f"{base}/run-{run}")
    mark_done(spark, f"{base}/run-{run}/_finished", "refresh")
    return decisions


def sales_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "sales_ingest", folder)
    sales_stream.run_sales_ingest(sales_stream.raw_sales_stream(spark, folder), out).awaitTermination()
    return sales_stream.clean_table(spark, out)


def daily_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "daily_revenue", folder)
    sales_stream.run_daily_revenue(sales_stream.raw_sales_stream(spark, folder), out).awaitTermination()
    return sales_stream.daily_revenue(spark, out)


def stockout_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "stockout_alerts", folder)
    stock_stream.run_stockout_alerts(stock_stream.inventory_stream(spark, folder), out).awaitTermination()
    return stock_stream.alerts_table(spark, out)


def stock_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "current_stock", folder)
    stock_stream.run_snapshot_upsert(stock_stream.inventory_stream(spark, folder), out).awaitTermination()
    return stock_stream.current_stock(spark, out)
