"""Plan checks: fact-sized work stays in the JVM and never funnels into one partition."""

import os

import pytest

from shelfwise import catalog

FACT_QUERIES = ["clean_sales", "stock_ledger", "inventory_kpis", "price_sales", "attach_promotions",
                "reorder_signals", "load_sales", "overstocked_products", "sales_breakdown", "daily_demand"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_no_python_and_no_single_partition(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan or name in {"load_sales"}


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(catalog.rising_demand(spark, os.path.join(data_root, "sf0.001")))
    stock_scan = [line for line in plan.splitlines() if "FileScan" in line and "closing_stock" in line][0]
    assert "GreaterThanOrEqual(date,2024-10-01)" in stock_scan
    assert "opening_stock" not in stock_scan.split("ReadSchema")[1]
