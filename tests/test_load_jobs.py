"""The sales mart for any batch size and after a stop, and the load of CSV extracts."""

import datetime as dt
import os

import pytest

from shelfwise.operators.quality import clean_sales
from shelfwise.plans import catalog, extracts, mart
from shelfwise.sources import tables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_mart_is_the_same_for_any_batches(spark, data_root, scratch, monkeypatch):
    sales, product = (tables.load(spark, os.path.join(data_root, "sf0.001"), name) for name in ("fact_sales", "dim_product"))
    sales = sales.where("date < '2024-05-01'")
    wanted = rows_of(mart.restate(sales, product))
    assert rows_of(mart.sales_mart_refresh(spark, sales, product, f"{scratch}/whole", 1000)) == wanted
    real, calls = mart.mark_done, []

    def stopped(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        real(*args)

    monkeypatch.setattr(mart, "mark_done", stopped)
    with pytest.raises(RuntimeError):
        mart.sales_mart_refresh(spark, sales, product, f"{scratch}/parts", 40)
    assert rows_of(mart.sales_mart_refresh(spark, sales, product, f"{scratch}/parts", 55)) == wanted
    first = dt.date(2024, 1, 1)
    mart.take_batch(spark, sales, product, f"{scratch}/parts", first, first + dt.timedelta(days=39))  # taken again
    assert rows_of(mart.sales_mart(spark, f"{scratch}/parts")) == wanted
    assert rows_of(mart.sales_mart_refresh(spark, sales.limit(0), product, f"{scratch}/none")) == []


def test_jobs_write_their_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    schedule = catalog.order_schedule_run(spark, folder)
    base = os.path.dirname(schedule.inputFiles()[0].removeprefix("file://"))
    assert "days_until_order" in open(next(os.path.join(base, "../orders_due", f) for f in os.listdir(os.path.join(base, "../orders_due")) if f.endswith(".csv"))).readline()
    tested = catalog.store_demand_forecast_run(spark, folder)
    base = os.path.join(os.path.dirname(tested.inputFiles()[0].removeprefix("file://")), "..")
    plan = spark.read.parquet(f"{base}/plan")
    assert plan.select("date").distinct().count() == 60 and plan.where("forecast_demand IS NULL").isEmpty()
    assert set(spark.read.parquet(f"{base}/scores").columns) >= {"mae", "rmse", "wape"}
    assert os.path.exists(f"{base}/model/effects/_SUCCESS")
