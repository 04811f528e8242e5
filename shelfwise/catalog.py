"""Ready-to-run queries over a folder of source tables.

Each function takes a session and the folder holding ``{table}.parquet`` files
and returns the query's DataFrame, reading the tables with their declared
schemas. Jobs that write files use a fresh folder under the session's
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import approx, backtest, derive, drivers, forecast, kpis, quality, replenish, reports, scenarios, stats, stock, trends
from shelfwise.session import checkpoint_root, work_folder
from shelfwise.sources import tables as io
from shelfwise.sources.star import load_sales as stage_sales


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return io.load(spark, folder, name)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.analysis_sales(_t(spark, folder, "fact_sales"))


def _star(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: _t(spark, folder, n) for n in names}


# --- sources and sinks -----------------------------------------------------

def read_table(spark: SparkSession, folder: str) -> DataFrame:
    return io.read_tables_summary(spark, folder)


def load_sales(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "sales_table")
    stage_sales(quality.clean_sales(_t(spark, folder, "fact_sales"))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "write_table")
    promotions = _t(spark, folder, "fact_promotions")
    io.write_table(promotions, out, "csv")
    io.write_table(promotions, out, "csv")
    return io.read_table(spark, out, "fact_promotions", fmt="csv")


# --- data quality ----------------------------------------------------------

def dedupe_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_sales(_t(spark, folder, "fact_sales"))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.clean_sales(_t(spark, folder, "fact_sales"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_t(spark, folder, "fact_sales"), _t(spark, folder, "fact_orders"),
                                  _t(spark, folder, "fact_inventory"))


def inject_faults(spark: SparkSession, folder: str) -> DataFrame:
    return quality.inject_faults(_sales(spark, folder))


def sanity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sanity_metrics(_sales(spark, folder), _t(spark, folder, "fact_inventory"))


def check_rules(spark: SparkSession, folder: str) -> DataFrame:
    names = ["dim_supplier", "dim_product", "dim_store", "fact_promotions", "fact_sales", "fact_orders"]
    return quality.check_rules(_star(spark, folder, names))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.schemas import STAR_TABLES
    return quality.check_primary_key(_star(spark, folder, STAR_TABLES))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.schemas import STAR_TABLES
    return quality.check_foreign_key(_star(spark, folder, STAR_TABLES))


# --- derivations -----------------------------------------------------------

def attach_promotions(spark: SparkSession, folder: str) -> DataFrame:
    rows = quality.stock_snapshots(_t(spark, folder, "fact_inventory"), quality.PRODUCT_DAY).select(*quality.STOCK_KEY)
    return derive.attach_promotions(rows, _t(spark, folder, "fact_promotions")).select(
        "date", "store_id", "product_id", "promotion_id", "discount_pct")


def price_sales(spark: SparkSession, folder: str) -> DataFrame:
    return derive.price_sales(derive.sales_movements(_t(spark, folder, "fact_inventory")),
                              _t(spark, folder, "fact_promotions"), _t(spark, folder, "dim_product"))


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    moves = derive.stock_movements(_t(spark, folder, "fact_inventory"), _sales(spark, folder))
    return derive.stock_ledger(moves)


def reorder_signals(spark: SparkSession, folder: str) -> DataFrame:
    return derive.reorder_signals(_t(spark, folder, "fact_inventory"), replenish.demand_stats(_sales(spark, folder)))


def orders_from_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return derive.orders_from_receipts(_t(spark, folder, "fact_inventory"), _t(spark, folder, "dim_product"),
                                       _t(spark, folder, "dim_supplier"))


# --- business reports ------------------------------------------------------

def high_revenue_low_margin(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_revenue_low_margin(_sales(spark, folder))


def store_stockout_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_stockout_rates(_t(spark, folder, "fact_inventory"))


def overstocked_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overstocked_products(_t(spark, folder, "fact_inventory"), _sales(spark, folder))


def category_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_growth(_sales(spark, folder), _t(spark, folder, "dim_product"))


def promotion_roi(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promotion_roi(_t(spark, folder, "fact_promotions"), _sales(spark, folder))


def supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_performance(_t(spark, folder, "fact_supplier_deliveries"),
                                        _t(spark, folder, "dim_supplier"))


def supplier_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_ranking(_t(spark, folder, "fact_supplier_deliveries"), _t(spark, folder, "dim_supplier"))


def rising_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rising_demand(_sales(spark, folder), _t(spark, folder, "fact_inventory"))


def high_inventory_low_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_inventory_low_sales(_t(spark, folder, "fact_inventory"), _sales(spark, folder))


def inventory_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_kpis(_t(spark, folder, "fact_inventory"))


def supplier_cost_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_cost_reliability(_t(spark, folder, "fact_supplier_deliveries"),
                                             _t(spark, folder, "dim_product"), _t(spark, folder, "dim_supplier"))


# --- stock against orders, sales and deliveries ------------------------------

def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_reconciliation(_t(spark, folder, "fact_inventory"), _sales(spark, folder), _t(spark, folder, "fact_orders"),
                                      _t(spark, folder, "fact_supplier_deliveries"))


def stock_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_at_order_time(_t(spark, folder, "fact_orders"), _t(spark, folder, "fact_supplier_deliveries"),
                                     _t(spark, folder, "fact_inventory"))


def stockout_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stockout_episodes(_t(spark, folder, "fact_inventory"))


def supplier_lead_time_survival(spark: SparkSession, folder: str) -> DataFrame:
    return trends.supplier_lead_time_survival(_t(spark, folder, "fact_orders"), _t(spark, folder, "fact_supplier_deliveries"))


def demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return trends.demand_shifts(_t(spark, folder, "fact_demand"), _t(spark, folder, "dim_product"))


# --- demand against stock, and trends ---------------------------------------

def stockout_lost_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.stockout_lost_sales(_t(spark, folder, "fact_demand"), _t(spark, folder, "fact_inventory"),
                                      _t(spark, folder, "dim_product"))


def promotion_lift(spark: SparkSession, folder: str) -> DataFrame:
    return trends.promotion_lift(_sales(spark, folder), _t(spark, folder, "fact_promotions"))


def supplier_lead_time_drift(spark: SparkSession, folder: str) -> DataFrame:
    return trends.supplier_lead_time_drift(_t(spark, folder, "fact_supplier_deliveries"))


def year_over_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.year_over_year_growth(_sales(spark, folder), _t(spark, folder, "dim_product"))


def rising_demand_falling_stock(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rising_demand_falling_stock(_t(spark, folder, "fact_demand"), _t(spark, folder, "fact_inventory"))


def discount_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return trends.discount_elasticity(_t(spark, folder, "fact_demand"), _t(spark, folder, "fact_promotions"),
                                      _t(spark, folder, "dim_product"))


def replenishment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.replenishment_backtest(*[_t(spark, folder, name) for name in ("fact_demand", "fact_inventory", "dim_product", "dim_supplier")])


def demand_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.demand_drivers(_t(spark, folder, "fact_demand"), _t(spark, folder, "fact_promotions"),
                                  _t(spark, folder, "dim_product"))


def custom_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Key, references and rules of the demand table, which no declared schema covers."""
    return quality.check_table(
        _t(spark, folder, "fact_demand"), key=["date", "store_id", "product_id"],
        references={"store_id": (_t(spark, folder, "dim_store"), "store_id"),
                    "product_id": (_t(spark, folder, "dim_product"), "product_id")},
        not_null=["demand"], checks={"demand": "demand >= 0"})


# --- exploratory statistics ------------------------------------------------

def describe(spark: SparkSession, folder: str) -> DataFrame:
    return stats.describe(_sales(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.histogram(_sales(spark, folder))


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    return stats.daily_demand(_sales(spark, folder))


def rolling_demand(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rolling_demand(stats.daily_demand(_sales(spark, folder)))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return stats.sample_rows(_sales(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(_sales(spark, folder))


def welch_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.welch_test(_sales(spark, folder))


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_quantity_quantiles(_sales(spark, folder))


def approx_assortment_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_assortment_breadth(_sales(spark, folder))


# --- forecasting -----------------------------------------------------------

def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.product_daily_demand(_sales(spark, folder))


def _split(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    daily = _daily(spark, folder).checkpoint()  # written once, as both the cutoff and the features read it
    return forecast.holdout_split(forecast.feature_table(daily))


def product_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.lag_features(_daily(spark, folder))


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.rolling_features(_daily(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.feature_table(_daily(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).select("product_id", "date", "quantity", "split")


def moving_average_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.moving_average_forecast(_split(spark, folder))


def smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.smoothing_forecast(_split(spark, folder))


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_metrics(forecast.smoothing_forecast(_split(spark, folder)))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    split = _split(spark, folder)
    return forecast.compare_models({"moving_average": forecast.moving_average_forecast(split),
                                    "smoothing": forecast.smoothing_forecast(split)})


def _fitted(spark: SparkSession, folder: str):
    split = _split(spark, folder).checkpoint(eager=True)
    return split, forecast.boosted_model(split)


def boosted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    split, model = _fitted(spark, folder)
    return forecast.boosted_forecast(model, split)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    _, model = _fitted(spark, folder)
    return forecast.feature_importance(spark, model)


def forecast_output(spark: SparkSession, folder: str) -> DataFrame:
    split, model = _fitted(spark, folder)
    path = work_folder(spark, "demand_model")
    forecast.save_model(model, f"{path}/model")
    predictions = forecast.boosted_forecast(forecast.load_model(f"{path}/model"), split)
    io.write_table(predictions, f"{path}/forecast", "csv")
    columns = "date date, product_id string, actual_demand long, forecast_demand double"
    return spark.read.schema(columns).options(**io.READ_CSV_OPTIONS).csv(f"{path}/forecast")


# --- replenishment ---------------------------------------------------------

def _policy(spark: SparkSession, folder: str) -> DataFrame:
    return replenish.inventory_policy(_sales(spark, folder), _t(spark, folder, "dim_product"),
                                      _t(spark, folder, "dim_supplier"))


def demand_stats(spark: SparkSession, folder: str) -> DataFrame:
    return replenish.demand_stats(_sales(spark, folder))


def safety_stock(spark: SparkSession, folder: str) -> DataFrame:
    return replenish.safety_stock(replenish.demand_stats(_sales(spark, folder)), _t(spark, folder, "dim_product"),
                                  _t(spark, folder, "dim_supplier"))


def reorder_point(spark: SparkSession, folder: str) -> DataFrame:
    return _policy(spark, folder).select("store_id", "product_id", "D_avg", "sigma_D", "base_lead_time_days",
                                         "safety_stock", "reorder_point")


def economic_order_qty(spark: SparkSession, folder: str) -> DataFrame:
    return _policy(spark, folder)


def allocate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return replenish.allocate_orders(_policy(spark, folder), _t(spark, folder, "dim_product"))


def allocation_summary(spark: SparkSession, folder: str) -> DataFrame:
    product = _t(spark, folder, "dim_product")
    return replenish.allocation_summary(replenish.allocate_orders(_policy(spark, folder), product), product)


def latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    return replenish.latest_stock(_t(spark, folder, "fact_inventory"))


def decide(spark: SparkSession, folder: str) -> DataFrame:
    policy = _policy(spark, folder)
    allocation = replenish.allocate_orders(policy, _t(spark, folder, "dim_product"))
    return replenish.decide(policy, allocation, replenish.latest_stock(_t(spark, folder, "fact_inventory")))


def scenario_projection(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.scenario_projection(_sales(spark, folder), _t(spark, folder, "dim_product"),
                                         _t(spark, folder, "scenarios"))


# --- dashboard measures ----------------------------------------------------

def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.executive_kpis(_sales(spark, folder), _t(spark, folder, "fact_inventory"))


def sales_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_breakdown(_sales(spark, folder), _t(spark, folder, "dim_product"))


def discount_performance(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.discount_performance(_sales(spark, folder), _t(spark, folder, "fact_promotions"))


def inventory_risk(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.inventory_risk(decide(spark, folder))


def supplier_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.supplier_coverage(_t(spark, folder, "dim_product"))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "approx", "derive", "forecast", "kpis", "quality", "replenish",
    "reports", "scenarios", "stats", "stock", "trends", "work_folder", "checkpoint_root", "io", "stage_sales", "annotations"}]
