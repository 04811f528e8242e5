"""Every query that SQL can state agrees with its SQL statement run in DuckDB."""

import os

import pytest

import parity
from shelfwise import catalog
from shelfwise.operators import sql_definitions
from shelfwise.plans import catalog as jobs

ORDERED = {"high_revenue_low_margin", "store_stockout_rates", "overstocked_products", "category_growth",
           "promotion_roi", "supplier_ranking", "rising_demand", "high_inventory_low_sales",
           "supplier_cost_reliability", "daily_demand", "histogram"}
NAMES = sorted(n[:-4].lower() for n in dir(sql_definitions) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folder, name):
    con = parity.duck(folder)
    sql = getattr(sql_definitions, name.upper() + "_SQL")
    query = getattr(catalog, name, None) or getattr(jobs, name)
    problems = parity.compare(query(spark, folder), con, sql, ordered=name in ORDERED, tol=1e-7)
    assert not problems, problems
