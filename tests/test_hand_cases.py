"""Small worked examples with known answers, built in the test."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from shelfwise import schemas
from shelfwise.operators import forecast, quality, replenish, reports, scenarios

D = dt.date
TS = dt.datetime


def _sales(spark, rows):
    """Rows of (transaction_id, date, store, product, quantity, price, discount, promotion, loaded_at)."""
    data = []
    for tid, day, store, product, qty, price, disc, promo, loaded in rows:
        p = None if price is None else Decimal(str(price))
        rev = None if p is None or qty is None else p * qty
        data.append((tid, day, store, product, qty, p, None if disc is None else Decimal(str(disc)),
                     rev, rev, Decimal("0"), promo, loaded))
    return spark.createDataFrame(data, schemas.RAW_SALES)


def test_clean_sales_dedupes_before_filtering(spark):
    day = D(2024, 1, 1)
    rows = [(1, day, "S1", "P1", 2, 0, 0.1, "", TS(2024, 1, 2)),
            (1, day, "S1", "P1", 2, 10, 0.1, "", TS(2024, 1, 3)),
            (2, day, "S1", "P1", 0, 10, None, "", TS(2024, 1, 2)),
            (3, day, "S1", "P1", -4, -1, 0.1, "", TS(2024, 1, 2)),
            (4, day, "S1", "P1", 1, None, 0.1, "", TS(2024, 1, 2)),
            (5, day, "S1", "P1", 3, 10, 0.1, "", TS(2024, 1, 2))]
    sales = _sales(spark, rows)
    kept = quality.clean_sales(sales)
    assert sorted(r.transaction_id for r in kept.collect()) == [2, 5]
    assert [r.discount_pct for r in kept.filter("transaction_id = 2").collect()] == [Decimal("0.0000")]
    inv = spark.createDataFrame([], schemas.FACT_INVENTORY)
    orders = spark.createDataFrame([], schemas.FACT_ORDERS)
    report = {r["check"]: r["count"] for r in quality.quality_report(sales, orders, inv).collect()}
    assert report["raw_rows"] == 6
    assert report["duplicate_rows"] == 1
    assert report["invalid_price"] == 2
    assert report["negative_quantity"] == 1
    assert report["usable_exact"] == 2
    # idempotent
    assert quality.clean_sales(kept).count() == kept.count()


def _ledger_loop(initial, moves):
    out, opening = [], initial
    for demand, received in moves:
        sold = min(demand, opening)
        closing = opening - sold + received
        out.append((opening, sold, closing, demand > opening))
        opening = closing
    return out


def test_overstocked_product_without_sales_leads(spark):
    inv = spark.createDataFrame(
        [(D(2024, 1, 1), "S1", "A", 5, 0, 0, 50, False), (D(2024, 1, 1), "S1", "B", 5, 0, 2, 10, False)],
        schemas.FACT_INVENTORY)
    sales = quality.analysis_sales(_sales(spark, [(1, D(2024, 1, 1), "S1", "B", 2, 10, 0, "", TS(2024, 1, 2))]))
    got = reports.overstocked_products(inv, sales).collect()
    assert got[0].product_id == "A" and got[0].units_sold is None and got[0].inventory_to_sales_ratio is None
    assert got[1].product_id == "B" and got[1].inventory_to_sales_ratio == 5.0


def test_supplier_performance_worked_case(spark):
    rows = []
    for i, (late, ordered, received, defects) in enumerate([(-1, 10, 10, 0), (0, 10, 9, 1), (4, 20, 19, 1)]):
        rows.append((f"O{i}", "SUP1", D(2024, 1, 10), D(2024, 1, 10) + dt.timedelta(days=late),
                     ordered, received, defects))
    deliveries = spark.createDataFrame(rows, schemas.FACT_SUPPLIER_DELIVERIES)
    supplier = spark.createDataFrame([("SUP1", "One", None, 3, None)], schemas.DIM_SUPPLIER)
    r = reports.supplier_performance(deliveries, supplier).first()
    assert (r.on_time_delivery_pct, r.fill_rate, r.lead_time_variability_days, r.defect_rate) == \
        (0.6667, 0.95, 2.65, 0.0526)


def test_rolling_features_stay_in_their_series(spark):
    rows = []
    for i in range(3):
        rows += [("A", D(2024, 1, 1 + i), [1, 2, 3][i]), ("B", D(2024, 1, 1 + i), [10, 20, 30][i])]
    daily = spark.createDataFrame(rows, "product_id string, date date, quantity long")
    got = {(r.product_id, r.date.day): r.m for r in forecast.rolling_features(daily, windows=(2,))
           .withColumnRenamed("roll_mean_2", "m").collect()}
    assert [got[("A", d)] for d in (1, 2, 3)] == [None, None, 1.5]
    assert [got[("B", d)] for d in (1, 2, 3)] == [None, None, 15.0]


def test_smoothing_closed_form(spark):
    rows = [("A", D(2024, 1, 1 + i), q, "train") for i, q in enumerate([10, 20, 30])]
    rows.append(("A", D(2024, 2, 1), 5, "test"))
    split = spark.createDataFrame(rows, "product_id string, date date, quantity long, split string")
    got = forecast.smoothing_forecast(split).first()
    assert math.isclose(got.forecast_demand, 18.1, rel_tol=1e-12)


def test_smoothing_equals_recursion(spark):
    import random
    rnd = random.Random(3)
    ys = [rnd.randint(0, 50) for _ in range(80)]
    rows = [("A", D(2024, 1, 1) + dt.timedelta(days=i), q, "train") for i, q in enumerate(ys)]
    rows.append(("A", D(2025, 1, 1), 1, "test"))
    level = ys[0]
    for y in ys[1:]:
        level = 0.3 * y + 0.7 * level
    split = spark.createDataFrame(rows, "product_id string, date date, quantity long, split string")
    assert math.isclose(forecast.smoothing_forecast(split).first().forecast_demand, level, rel_tol=1e-12)


def test_forecast_metrics_worked_case(spark):
    df = spark.createDataFrame([(10, 12.0), (20, 16.0), (5, None)], "actual_demand long, forecast_demand double")
    r = forecast.forecast_metrics(df).first()
    assert (r.n, r.excluded) == (2, 1)
    assert math.isclose(r.mae, 3) and math.isclose(r.rmse, 3.162278, abs_tol=1e-6) and math.isclose(r.wape, 0.2)


def test_policy_worked_case(spark):
    sales = spark.createDataFrame([("S1", "P1", q) for q in (8, 10, 12)], "store_id string, product_id string, quantity int")
    product = spark.createDataFrame([("P1", "x", None, None, None, Decimal("100"), Decimal("150"), None, "SUP1")],
                                    schemas.DIM_PRODUCT)
    supplier = spark.createDataFrame([("SUP1", "One", None, 4, None)], schemas.DIM_SUPPLIER)
    r = replenish.inventory_policy(sales, product, supplier).first()
    assert math.isclose(r.safety_stock, 6.579415, abs_tol=1e-6)
    assert math.isclose(r.reorder_point, 46.579415, abs_tol=1e-6)
    assert math.isclose(r.EOQ, 493.288286, abs_tol=1e-6)


def _groups(spark, rows):
    return spark.createDataFrame(rows, "m double, c double, U double")


@pytest.mark.parametrize("budget,capacity,xs,objective", [
    (35, 100, (10, 3, 0), 90), (1000, 12, (2, 10, 0), 112), (45, 12, (5, 7, 0), 100)])
def test_allocation_regimes(spark, budget, capacity, xs, objective):
    groups = _groups(spark, [(6.0, 2.0, 10.0), (10.0, 5.0, 10.0), (-1.0, 1.0, 10.0)]).filter("m > 0")
    plan = {(r.m, r.c): r.x for r in replenish.solve_allocation(groups, budget, capacity).collect()}
    got = (plan.get((6.0, 2.0), 0.0), plan.get((10.0, 5.0), 0.0), 0.0)
    assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(got, xs))
    assert math.isclose(6 * got[0] + 10 * got[1], objective, abs_tol=1e-6)


def _brute_force_lp(items, budget, capacity):
    """Best objective over all vertices of the allocation polytope (two
    constraints plus bounds: at most two variables strictly between bounds)."""
    import itertools
    n = len(items)
    best = 0.0
    for basics in itertools.chain([()], itertools.combinations(range(n), 1), itertools.combinations(range(n), 2)):
        others = [i for i in range(n) if i not in basics]
        for fixed in itertools.product([0, 1], repeat=len(others)):
            x = [0.0] * n
            for i, f in zip(others, fixed):
                x[i] = items[i][2] * f
            cost = sum(x[i] * items[i][1] for i in others)
            units = sum(x[i] for i in others)
            candidates = []
            if len(basics) == 0:
                candidates.append(x[:])
            elif len(basics) == 1:
                (b,) = basics
                for val in ([(budget - cost) / items[b][1]] if items[b][1] > 0 else []) + [capacity - units]:
                    y = x[:]
                    y[b] = val
                    candidates.append(y)
            else:
                a, b = basics
                det = items[a][1] * 1 - items[b][1] * 1
                if abs(det) > 1e-12:
                    rb, ru = budget - cost, capacity - units
                    xa = (rb - items[b][1] * ru) / det
                    xb = ru - xa
                    y = x[:]
                    y[a], y[b] = xa, xb
                    candidates.append(y)
            for y in candidates:
                if all(-1e-9 <= y[i] <= items[i][2] + 1e-9 for i in range(n)) and \
                        sum(y[i] * items[i][1] for i in range(n)) <= budget + 1e-6 and sum(y) <= capacity + 1e-6:
                    best = max(best, sum(y[i] * items[i][0] for i in range(n)))
    return best


def test_allocation_matches_brute_force(spark):
    import random
    rnd = random.Random(11)
    for _ in range(6):
        items = [(float(rnd.randint(1, 20)), float(rnd.randint(1, 10)), float(rnd.randint(1, 8))) for _ in range(6)]
        items = list({(m, c): (m, c, u) for m, c, u in items}.values())
        budget, capacity = float(rnd.randint(10, 120)), float(rnd.randint(5, 30))
        plan = replenish.solve_allocation(_groups(spark, items), budget, capacity).collect()
        obj = sum(r.x * r.m for r in plan)
        assert sum(r.x * r.c for r in plan) <= budget * (1 + 1e-6) + 1e-9
        assert sum(r.x for r in plan) <= capacity * (1 + 1e-6) + 1e-9
        assert math.isclose(obj, _brute_force_lp(items, budget, capacity), rel_tol=1e-6, abs_tol=1e-9)


def test_decide_rules(spark):
    cases = [(9, 7.9), (9, 0.4), (9, 0.0), (10, 5.0), (25, 0.0), (26, 0.0)]
    policy = spark.createDataFrame([("S1", f"P{i}", 10.0) for i in range(len(cases))],
                                   "store_id string, product_id string, reorder_point double")
    latest = spark.createDataFrame([("S1", f"P{i}", s) for i, (s, _) in enumerate(cases)],
                                   "store_id string, product_id string, closing_stock int")
    alloc = spark.createDataFrame([("S1", f"P{i}", x) for i, (_, x) in enumerate(cases)],
                                  "store_id string, product_id string, recommended_order_qty double")
    got = {r.product_id: r.decision for r in replenish.decide(policy, alloc, latest).collect()}
    assert [got[f"P{i}"] for i in range(len(cases))] == [
        "ORDER 7 UNITS", "ORDER 0 UNITS", "HOLD", "HOLD", "HOLD", "REDUCE FUTURE ORDERS (overstock)"]


def test_scenario_worked_case(spark):
    sales = spark.createDataFrame([("P1", q) for q in (8.0, 10.0, 12.0)], "product_id string, quantity double")
    # mean 10 and sample standard deviation 2
    product = spark.createDataFrame([("P1", "x", None, None, None, Decimal("100"), Decimal("200"), None, "SUP1")],
                                    schemas.DIM_PRODUCT)
    sc = spark.createDataFrame([(1, 0.1, 0.15, 5, 0.95)], schemas.SCENARIOS)
    r = scenarios.scenario_projection(sales, product, sc).first()
    assert math.isclose(r.demand, 13.475) and math.isclose(r.revenue, 68722.5) and math.isclose(r.profit, 28297.5)
    assert math.isclose(r.safety_stock, 7.356009, abs_tol=1e-6)
    assert math.isclose(r.reorder_point, 74.731009, abs_tol=1e-6)
