"""Declared schemas of the star schema's tables, their keys, defaults and rules."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(14, 2)
FRACTION = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DIM_SUPPLIER = _schema(
    ("supplier_id", T.StringType()),
    ("supplier_name", T.StringType()),
    ("category", T.StringType()),
    ("base_lead_time_days", T.IntegerType()),
    ("defect_rate_base", FRACTION),
)

DIM_PRODUCT = _schema(
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("brand", T.StringType()),
    ("cost_price", MONEY),
    ("selling_price", MONEY),
    ("launch_date", T.DateType()),
    ("primary_supplier_id", T.StringType()),
)

DIM_STORE = _schema(
    ("store_id", T.StringType()),
    ("city", T.StringType()),
    ("region", T.StringType()),
    ("store_type", T.StringType()),
    ("floor_area", T.IntegerType()),
)

DIM_DATE = _schema(
    ("date", T.DateType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("week", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("is_weekend", T.BooleanType()),
    ("is_holiday", T.BooleanType()),
)

FACT_PROMOTIONS = _schema(
    ("promotion_id", T.StringType()),
    ("product_id", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("discount_pct", FRACTION),
    ("campaign_type", T.StringType()),
    ("marketing_cost", MONEY),
    ("channel", T.StringType()),
)

# The loaded sales table; the raw extract adds loaded_at (arrival time).
FACT_SALES = _schema(
    ("transaction_id", T.LongType()),
    ("date", T.DateType()),
    ("store_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("selling_price", MONEY),
    ("discount_pct", FRACTION),
    ("revenue", AMOUNT),
    ("cost", AMOUNT),
    ("profit", AMOUNT),
    ("promotion_id", T.StringType()),
)
RAW_SALES = T.StructType(FACT_SALES.fields + [T.StructField("loaded_at", T.TimestampType(), True)])

FACT_INVENTORY = _schema(
    ("date", T.DateType()),
    ("store_id", T.StringType()),
    ("product_id", T.StringType()),
    ("opening_stock", T.IntegerType()),
    ("received", T.IntegerType()),
    ("sold", T.IntegerType()),
    ("closing_stock", T.IntegerType()),
    ("stockout_flag", T.BooleanType()),
)

# Units asked for, served or not. Not part of the star schema, so it has no load rules.
FACT_DEMAND = _schema(
    ("date", T.DateType()),
    ("store_id", T.StringType()),
    ("product_id", T.StringType()),
    ("demand", T.IntegerType()),
)

FACT_ORDERS = _schema(
    ("order_id", T.StringType()),
    ("supplier_id", T.StringType()),
    ("store_id", T.StringType()),
    ("product_id", T.StringType()),
    ("order_date", T.DateType()),
    ("quantity_ordered", T.IntegerType()),
    ("expected_delivery", T.DateType()),
)

FACT_SUPPLIER_DELIVERIES = _schema(
    ("order_id", T.StringType()),
    ("supplier_id", T.StringType()),
    ("promised_date", T.DateType()),
    ("actual_date", T.DateType()),
    ("quantity_ordered", T.IntegerType()),
    ("quantity_received", T.IntegerType()),
    ("defect_units", T.IntegerType()),
)

SCENARIOS = _schema(
    ("scenario_id", T.IntegerType()),
    ("demand_growth", T.DoubleType()),
    ("discount", T.DoubleType()),
    ("lead_time", T.IntegerType()),
    ("service_level", T.DoubleType()),
)

# Source tables as stored (sales with their arrival time).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "dim_supplier": DIM_SUPPLIER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "fact_promotions": FACT_PROMOTIONS,
    "fact_sales": RAW_SALES,
    "fact_inventory": FACT_INVENTORY,
    "fact_orders": FACT_ORDERS,
    "fact_supplier_deliveries": FACT_SUPPLIER_DELIVERIES,
    "scenarios": SCENARIOS,
}

# Declared (loaded) tables.
DECLARED_SCHEMAS: dict[str, T.StructType] = {
    **SOURCE_SCHEMAS,
    "fact_sales": FACT_SALES,
    "dim_date": DIM_DATE,
    "fact_demand": FACT_DEMAND,
}

STAR_TABLES = [
    "dim_supplier",
    "dim_product",
    "dim_store",
    "fact_promotions",
    "fact_sales",
    "fact_inventory",
    "fact_orders",
    "fact_supplier_deliveries",
]

PRIMARY_KEYS: dict[str, list[str]] = {
    "dim_supplier": ["supplier_id"],
    "dim_product": ["product_id"],
    "dim_store": ["store_id"],
    "dim_date": ["date"],
    "fact_promotions": ["promotion_id"],
    "fact_sales": ["transaction_id"],
    "fact_inventory": ["date", "store_id", "product_id"],
    "fact_orders": ["order_id"],
    "fact_supplier_deliveries": ["order_id"],
}

# Column defaults of the declared tables (a column absent from an extract takes these).
DEFAULTS: dict[str, dict[str, object]] = {
    "dim_supplier": {"defect_rate_base": 0},
    "fact_sales": {"discount_pct": 0},
    "fact_inventory": {"stockout_flag": False},
    "fact_supplier_deliveries": {"defect_units": 0},
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("dim_product", "primary_supplier_id", "dim_supplier", "supplier_id"),
    ("fact_promotions", "product_id", "dim_product", "product_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "promotion_id", "fact_promotions", "promotion_id"),
    ("fact_inventory", "store_id", "dim_store", "store_id"),
    ("fact_inventory", "product_id", "dim_product", "product_id"),
    ("fact_orders", "supplier_id", "dim_supplier", "supplier_id"),
    ("fact_orders", "store_id", "dim_store", "store_id"),
    ("fact_orders", "product_id", "dim_product", "product_id"),
    ("fact_supplier_deliveries", "order_id", "fact_orders", "order_id"),
    ("fact_supplier_deliveries", "supplier_id", "dim_supplier", "supplier_id"),
]

# NOT NULL rules beyond the keys.
NOT_NULL_RULES: list[tuple[str, str]] = [
    ("dim_supplier", "supplier_name"),
    ("dim_product", "product_name"),
]

# Maximum text lengths (characters) of the declared VARCHAR columns.
MAX_LENGTH_RULES: list[tuple[str, str, int]] = [
    ("dim_supplier", "supplier_id", 10),
    ("dim_supplier", "supplier_name", 100),
    ("dim_supplier", "category", 50),
    ("dim_product", "product_id", 10),
    ("dim_product", "product_name", 150),
    ("dim_product", "category", 50),
    ("dim_product", "subcategory", 50),
    ("dim_product", "brand", 50),
    ("dim_store", "store_id", 10),
    ("dim_store", "city", 50),
    ("dim_store", "region", 20),
    ("dim_store", "store_type", 20),
    ("fact_promotions", "promotion_id", 10),
    ("fact_promotions", "campaign_type", 50),
    ("fact_promotions", "channel", 50),
    ("fact_orders", "order_id", 15),
]

# CHECK rules as SQL predicates; a NULL result passes, as in SQL.
CHECK_RULES: list[tuple[str, str, str]] = [
    ("dim_supplier", "base_lead_time_days", "base_lead_time_days >= 0"),
    ("dim_product", "cost_price", "cost_price >= 0"),
    ("dim_product", "selling_price", "selling_price >= 0"),
    ("fact_sales", "quantity", "quantity >= 0"),
    ("fact_orders", "quantity_ordered", "quantity_ordered > 0"),
    ("fact_promotions", "end_date", "end_date >= start_date"),
]
