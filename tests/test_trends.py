"""Demand, promotion and growth queries on small made-up rows with results worked out by hand."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from shelfwise import schemas
from shelfwise.operators import drivers, quality, trends

DAY = date(2025, 3, 3)


def day(n):
    return DAY + timedelta(days=n)


@pytest.fixture()
def product(spark):
    rows = [("P1", "Soap", "Care", None, None, Decimal(6), Decimal(10), day(0), None),
            ("P2", "Tea", None, None, None, Decimal(1), None, None, None)]
    return spark.createDataFrame(rows, schemas.DIM_PRODUCT)


def demand(spark, rows):
    return spark.createDataFrame([(day(n), store, item, units) for n, store, item, units in rows], schemas.FACT_DEMAND)


def stock(spark, rows):
    return spark.createDataFrame([(day(n), store, item, opening, 0, sold, closing, None)
                                  for n, store, item, opening, sold, closing in rows], schemas.FACT_INVENTORY)


def sales(spark, rows):
    return spark.createDataFrame([(i, day(n), store, item, units, Decimal(10), Decimal(0), Decimal(10 * units), Decimal(0),
                                   Decimal(profit), None) for i, (n, store, item, units, profit) in enumerate(rows)], schemas.FACT_SALES)


def test_lost_sales_count_only_known_days(spark, product):
    asked = demand(spark, [(0, "S1", "P1", 9), (0, "S1", "P1", 9), (1, "S1", "P1", 3), (2, "S1", "P1", None), (0, "S1", "P2", 5), (3, "S1", "P1", 8)])
    held = stock(spark, [(0, "S1", "P1", 4, 4, 0), (1, "S1", "P1", 3, 3, 0), (2, "S1", "P1", 0, 0, 0), (3, "S1", "P1", None, 2, 0),
                         (0, "S1", "P2", 2, 2, 0), (0, "S2", "P9", 2, 2, 0)])
    found = sorted(map(tuple, trends.stockout_lost_sales(asked, held, product).collect()))
    assert found == [("S1", "P1", 1, 5, Decimal("50.00")), ("S1", "P2", 1, 3, None), ("S2", "P9", 0, 0, None)]


def test_promotion_lift_uses_surrounding_unpromoted_days(spark):
    rows = [(n, "S1", "P1", 2, 4) for n in range(0, 10)] + [(10, "S1", "P1", 6, 5), (11, "S2", "P1", 6, 5), (12, "S1", "P1", 2, 4)]
    promotions = [("PR1", "P1", day(10), day(11), Decimal("0.1"), None, Decimal(1), None), ("PR2", "P1", day(40), day(41), Decimal("0.1"), None, None, None)]
    (found,) = trends.promotion_lift(sales(spark, rows), spark.createDataFrame(promotions, schemas.FACT_PROMOTIONS)).collect()
    assert tuple(found) == ("PR1", "P1", 2, 11, 6.0, 2.0, 2.0, 2.0, 1.0)


def test_supplier_drift_leaves_out_deliveries_not_due(spark):
    rows = [("O1", "A", day(0), day(2), 1, 1, 0), ("O2", "A", day(1), day(0), 1, 1, 0), ("O3", "A", day(2), None, 1, None, None),
            ("O4", "A", day(60), None, 1, None, None), ("O5", "B", day(2), None, 1, None, None)]
    found = trends.supplier_lead_time_drift(spark.createDataFrame(rows, schemas.FACT_SUPPLIER_DELIVERIES)).collect()
    assert sorted(map(tuple, found), key=str) == [("A", date(2025, 3, 1), 3, 1 / 3, 0.5), ("B", date(2025, 3, 1), 1, 0.0, None)]


def test_years_of_52_weeks(spark, product):
    rows = [(0, "S1", "P1", 5, 1), (-363, "S1", "P1", 1, 1), (-364, "S1", "P1", 2, 1), (-728, "S1", "P1", 9, 9), (-1, "S1", "P2", 1, 1)]
    found = sorted(map(tuple, trends.year_over_year_growth(sales(spark, rows), product).collect()), key=str)
    assert found == [("S1", "Care", Decimal(60), Decimal(20), Decimal(2), Decimal(1), 2.0), ("S1", None, Decimal(10), Decimal(0), Decimal(1), Decimal(0), None)]


def test_rising_demand_with_falling_stock(spark):
    asked = demand(spark, [(0, "S1", "P1", 9), (-2, "S1", "P1", 4), (0, "S1", "P2", 9), (-2, "S1", "P2", 4), (-4, "S1", "P1", 99)])
    held = stock(spark, [(-1, "S1", "P1", 0, 0, 2), (-2, "S1", "P1", 0, 0, 5), (-1, "S1", "P2", 0, 0, 5), (-2, "S1", "P2", 0, 0, 2)])
    assert [tuple(r) for r in trends.rising_demand_falling_stock(asked, held, window_days=2).collect()] == [("P1", 9, 4, 2.0, 5.0)]


def test_discount_elasticity_is_the_fitted_slope(spark, product):
    rows = [(n, "S1", "P1", 10) for n in range(4)] + [(n, "S1", "P1", 14) for n in (4, 5)] + [(-1, "S1", "P1", 500), (0, "S1", "P2", 1)]
    promotions = [("PR1", "P1", day(4), day(5), Decimal("0.2"), None, None, None)]
    found = {r["product_id"]: r for r in trends.discount_elasticity(
        demand(spark, rows), spark.createDataFrame(promotions, schemas.FACT_PROMOTIONS), product).collect()}
    assert found["P1"]["days"] == 6 and found["P1"]["promoted_days"] == 2
    assert found["P1"]["base_demand"] == pytest.approx(10) and found["P1"]["elasticity"] == pytest.approx(2)
    assert found["P2"]["base_demand"] is None and found["P2"]["elasticity"] is None


def test_drivers_equal_a_fit_over_all_rows(spark, product):
    """A year of two products, one sold ten times as much, against a plain least-squares fit."""
    noise = np.random.default_rng(3).integers(0, 5, (2, 366))
    promoted = lambda n, item: 0.2 if item == "P1" and 40 <= n < 90 else 0.0
    units = {(n, item): int((20 + 30 * promoted(n, item) + 8 * (day(n).weekday() > 4) + noise[i, n]) * (1, 10)[i])
             for n in range(366) for i, item in enumerate(("P1", "P2"))}
    asked = demand(spark, [(n, "S1", item, value) for (n, item), value in units.items()])
    promotions = spark.createDataFrame([("PR1", "P1", day(40), day(89), Decimal("0.2"), None, None, None)], schemas.FACT_PROMOTIONS)
    found = {r["driver"]: r for r in drivers.demand_drivers(asked, promotions, product).collect()}

    means = {item: np.mean([value for (_, other), value in units.items() if other == item]) for item in ("P1", "P2")}
    holidays = {(1, 26), (8, 15), (10, 2), (10, 24), (11, 1), (12, 25)}
    x = np.array([[1, promoted(n, item), day(n).weekday() > 4, (day(n).month, day(n).day) in holidays,
                   *(day(n).month == month for month in range(2, 13))] for n, item in units], float)
    y = np.array([value / means[item] for (_, item), value in units.items()])
    effects, (rest,), *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rest / (len(y) - 15))
    assert len(found) == 14 and list(found)[:4] == ["discount", "weekend", "holiday", "month_02"]
    for i, row in enumerate(found.values(), 1):
        assert row["active_days"] == np.count_nonzero(x[:, i])
        assert row["effect"] == pytest.approx(effects[i], abs=1e-9) and row["std_error"] == pytest.approx(errors[i])


def test_drivers_that_the_days_cannot_tell_apart(spark, product):
    promotions = spark.createDataFrame([], schemas.FACT_PROMOTIONS)
    for rows, weekends in ((([(n, "S1", "P1", 5 + n) for n in range(20)]), 5), ([], 0)):
        found = drivers.demand_drivers(demand(spark, rows), promotions, product).collect()
        assert len(found) == 14 and all(r["effect"] is None and r["std_error"] is None for r in found)
        assert [r["active_days"] for r in found if r["driver"] == "weekend"] == [weekends]


def test_checks_on_any_table(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "a", None), (2, None, -1), (None, "B", 3)], "id int, code string, n int")
    codes = spark.createDataFrame([("a",), ("b",)], "code string")
    found = quality.check_table(rows, ["id", "code"], {"code": (codes, "code")}, ["n"], {"n": "n >= 0"}).collect()
    assert sorted(map(tuple, found)) == [("check", "n", 1), ("key", "id,code", 3), ("not_null", "n", 1), ("reference", "code", 1)]
