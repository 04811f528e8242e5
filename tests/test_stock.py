"""Stock, ordering and demand-shift queries on small made-up rows with results worked out by hand."""

import os
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import forecast, quality, stock, store_forecast, trends
from shelfwise.sources import tables

DAY = date(2025, 3, 3)


def day(n):
    return DAY + timedelta(days=n)


def snapshots(spark, rows):
    return spark.createDataFrame([(day(n), *rest) for n, *rest in rows], schemas.FACT_INVENTORY)


def test_one_planted_fault_for_each_check(spark):
    held = snapshots(spark, [(0, "S", "A", 10, 0, 2, 8, False), (0, "S", "A", 10, 0, 2, 8, False), (1, "S", "A", 8, 5, 1, 11, False),  # balance: 12
                             (2, "S", "A", 10, 0, 0, 10, False), (4, "S", "A", 99, 0, 4, 95, None), (5, "S", "A", 95, 7, None, 1, None)])
    sold = spark.createDataFrame([(day(0), "S", "A", 2), (day(1), "S", "A", 1), (day(4), "S", "A", 3), (day(4), "S", "A", None), (day(5), "S", "A", 9), (day(6), "S", "B", 2)],
                                 "date date, store_id string, product_id string, quantity int")
    orders = spark.createDataFrame([(o, "U", "S", "A", day(-5), 5, day(1)) for o in ("O1", "O2", "O3")], schemas.FACT_ORDERS)
    came = spark.createDataFrame([("O1", "U", day(1), day(1), 5, 5, 0), ("O2", "U", day(1), day(5), 5, 6, 0), ("O3", "U", day(1), None, 5, 5, 0),
                                  ("O9", "U", day(1), day(1), 5, 50, 0)], schemas.FACT_SUPPLIER_DELIVERIES)
    found = {((r["date"] - DAY).days, r["product_id"], r["check_name"]): (r["recorded"], r["expected"])
             for r in stock.stock_reconciliation(held, sold, orders, came).collect()}
    assert found == {(1, "A", "balance"): (11, 12), (2, "A", "continuity"): (10, 11), (4, "A", "sales"): (4, 3), (5, "A", "receipts"): (7, 6),
                     (6, "B", "sales"): (None, 2)}


def test_stockout_runs(spark):
    rows = [(n, "S", "A", 0, 0, 0, 0, flag) for n, flag in enumerate([True, True, None, True, False, True]) if n != 4] + [(9, "S", "A", 0, 0, 0, 0, True)]
    found = stock.stockout_episodes(snapshots(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [("S", "A", day(0), day(1), 2, False), ("S", "A", day(3), day(9), 3, True)]


def test_transfers_equal_a_plain_loop(spark):
    draw = random.Random(6)
    stores = [(f"S{i:02}", p, float(draw.randint(0, 30)) + draw.choice([0, 0.5]), draw.randint(0, 60), day(draw.choice([0, 0, 0, -7, -8])))
              for i in range(25) for p in ("A", "B", "C")]
    wanted = {}
    for p in ("A", "B", "C"):
        give, take = [], []
        for store, product, point, closing, seen in stores:
            if product == p:
                stale = seen == day(-8)
                give.append([-(closing if stale else max(int(np.floor(closing - point)), 0)), store])
                take.append([-(0 if stale else max(int(np.ceil(point - closing)), 0)), store])
        give, take = sorted(g for g in give if g[0]), sorted(t for t in take if t[0])
        while give and take:
            units = min(-give[0][0], -take[0][0])
            wanted[p, give[0][1], take[0][1]] = units
            for side in (give, take):
                side[0][0] += units
                if not side[0][0]:
                    side.pop(0)
    latest = spark.createDataFrame([(s, p, d, c) for s, p, _, c, d in stores], "store_id string, product_id string, date date, closing_stock int")
    policy = spark.createDataFrame([(s, p, r) for s, p, r, _, _ in stores], "store_id string, product_id string, reorder_point double")
    assert {tuple(r)[:3]: r["units"] for r in stock.store_transfers(policy, latest).collect()} == wanted


def plain_shifts(values, start=0):
    best = None
    for cut in range(28, len(values) - 27):
        low, high = values[:cut], values[cut:]
        q = sum((v - np.mean(part)) ** 2 for part in (low, high) for v in part)
        if best is None or q < best[0] - 1e-9:
            best = q, cut
    if best:
        q, cut = best
        low, high = values[:cut], values[cut:]
        if np.mean(low) != np.mean(high) and abs(np.mean(low) - np.mean(high)) >= 5 * np.sqrt(q / (len(values) - 2) * (1 / len(low) + 1 / len(high))):
            return plain_shifts(low, start) + [start + cut] + plain_shifts(high, start + cut)
    return []


def test_shifts_equal_a_plain_search():
    draw = np.random.default_rng(1)
    for levels in ([3], [3, 9], [2, 2, 8, 1], [0, 5], [4, 4.5]):
        values = np.concatenate([draw.poisson(level, 60) for level in levels]).astype(float)
        assert trends.level_shifts(values) == plain_shifts(values.tolist())
        assert trends.level_shifts(2 * values) == trends.level_shifts(values)
    assert trends.level_shifts(np.full(200, 0.1)) == [] and trends.level_shifts(np.repeat([1.0, 2.0], 30)) == [30]


def test_a_planted_shift_is_dated(spark):
    rows = [(day(n), "S", p, 7 if p == "A" and n >= 50 else 2) for n in range(100) for p in ("A", "B")] + [(day(0), "S", "A", 2), (day(3), "S", "C", 1)]
    product = spark.createDataFrame([("A", "a", None, None, None, None, None, None, None)], schemas.DIM_PRODUCT)
    found = trends.demand_shifts(spark.createDataFrame(rows, schemas.FACT_DEMAND), product).collect()
    assert [tuple(r) for r in found] == [("S", "A", day(50), 2.0, 7.0)]


def test_the_same_rows_get_faults_in_any_partitioning(spark, data_root):
    sales = quality.analysis_sales(tables.load(spark, os.path.join(data_root, "sf0.01"), "fact_sales")).persist()
    digests = {quality.inject_faults(sales.repartition(n)).agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first() for n in (1, 7, 40)}
    assert len(digests) == 1
    sales.unpersist()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_planning_forecast_keeps_up_with_the_recent_mean(spark, data_root, size):
    demand, promotions, product = (tables.load(spark, os.path.join(data_root, size), name) for name in ("fact_demand", "fact_promotions", "dim_product"))
    cutoff = F.date_sub(F.lit(demand.agg(F.max("date")).first()[0]), 60)
    model = store_forecast.fit_store_demand(demand, promotions, product, cutoff)
    found = store_forecast.holdout_forecast(model, demand, promotions, product, cutoff).persist()
    assert found.where("forecast_demand IS NULL OR forecast_demand < 0").isEmpty()
    recent = demand.where((F.col("date") > F.date_sub(cutoff, 30)) & (F.col("date") <= cutoff)).distinct().groupBy("store_id", "product_id").agg(F.avg("demand").alias("mean"))
    both = found.join(recent, ["store_id", "product_id"])
    error = lambda name: forecast.forecast_metrics(both.select("actual_demand", F.col(name).alias("forecast_demand"))).first()["rmse"]
    assert error("forecast_demand") <= error("mean")
    found.unpersist()
