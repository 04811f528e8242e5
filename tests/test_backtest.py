"""The replayed ordering policy against a plain loop over made-up days."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from shelfwise import schemas
from shelfwise.operators import backtest
from shelfwise.operators.stock import SERVICE_Z

FIRST = date(2025, 1, 1)


def test_replay_equals_a_plain_loop(spark):
    draws = np.random.default_rng(4)
    day = lambda n: FIRST + timedelta(days=n)
    units = {(n, store): int(draws.poisson(6)) for store in ("S1", "S2") for n in range(100 if store == "S1" else 80) if n % 9}
    units[99, "S1"] = 7
    product = spark.createDataFrame([("P1", "Soap", "Care", None, None, Decimal(6), Decimal(10), None, "V1")], schemas.DIM_PRODUCT)
    names = schemas.DIM_SUPPLIER.fieldNames()
    supplier = spark.createDataFrame([tuple({"supplier_id": "V1", "base_lead_time_days": 4}.get(name) for name in names)], schemas.DIM_SUPPLIER)
    asked = [(day(n), store, "P1", value) for (n, store), value in units.items()]
    stock = [(day(n), store, "P1", 5, 0, 5, closing, None) for n, store, closing in
             ((58, "S1", 3), (59, "S1", 40), (59, "S2", -2), (60, "S1", 10), (61, "S1", 20), (90, "S2", 1000))]
    found = backtest.replenishment_backtest(
        spark.createDataFrame(asked + asked[:5], schemas.FACT_DEMAND), spark.createDataFrame(stock, schemas.FACT_INVENTORY), product, supplier, 40).collect()
    assert {r["store_id"] for r in found} == {"S1", "S2"}
    for row in found:
        store = row["store_id"]
        before = [value for (n, other), value in units.items() if other == store and n <= 59]
        point = np.mean(before) * 4 + SERVICE_Z * np.std(before, ddof=1) * 2
        amount = math.ceil(math.sqrt(2 * 365 * np.mean(before) * 500 / (0.15 * 6)))
        held, due, lost, orders, levels = {"S1": 40, "S2": 0}[store], None, 0, 0, []
        for n in range(60, 100 if store == "S1" else 80):
            wanted = units.get((n, store), 0)
            lost, held = lost + max(wanted - held, 0), max(held - wanted, 0)
            if due == n:
                held, due = held + amount, None
            if held < point and due is None:
                due, orders = n + 4, orders + 1
            levels.append(held)
        assert (row["lost_units"], row["orders"], row["mean_stock"]) == (lost, orders, pytest.approx(np.mean(levels)))
        assert row["demand"] == sum(value for (n, other), value in units.items() if other == store and n > 59)
        actual = sum(max(units.get((n, "S1"), 0) - 5, 0) for n in (60, 61)) if store == "S1" else 0
        assert (row["actual_lost_units"], row["actual_mean_stock"]) == (actual, 15 if store == "S1" else None)
