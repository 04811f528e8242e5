"""Replenishment: demand statistics, safety stock, reorder points, order
quantities, the budget allocation and one decision per store and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.distributions import normal_quantile
from shelfwise.functions.ordering import running_total
from shelfwise.operators.quality import PAIR
from shelfwise.session import checkpoint_root

ORDER_COST = 500.0
HOLDING_RATE = 0.15
DEFAULT_BUDGET = 2_000_000.0
DEFAULT_CAPACITY = 100_000.0
OVERSTOCK = "REDUCE FUTURE ORDERS (overstock)"


def demand_stats(sales: DataFrame, keys: tuple[str, ...] = ("store_id", "product_id")) -> DataFrame:
    """Mean and sample standard deviation of daily units over days with a sale
    (NULL deviation for a single day)."""
    return sales.groupBy(*keys).agg(F.avg(F.col("quantity").cast("double")).alias("D_avg"),
                                    F.stddev_samp(F.col("quantity").cast("double")).alias("sigma_D"))


def safety_stock(stats: DataFrame, product: DataFrame, supplier: DataFrame, service: float = 0.95) -> DataFrame:
    """z x sigma x sqrt(L), L the primary supplier's base lead time and z the
    normal quantile of ``service`` (a literal, computed once)."""
    z = normal_quantile(service)
    joined = (stats.join(product.select("product_id", "primary_supplier_id", "cost_price"), "product_id", "inner")
              .join(supplier.select(F.col("supplier_id"), "base_lead_time_days"),
                    F.col("primary_supplier_id") == F.col("supplier_id"), "inner"))
    return joined.select(
        "store_id", "product_id", "D_avg", "sigma_D", "primary_supplier_id", "cost_price", "supplier_id",
        "base_lead_time_days",
        (F.lit(z) * F.col("sigma_D") * F.sqrt(F.col("base_lead_time_days").cast("double"))).alias("safety_stock"))


def reorder_point(policy: DataFrame) -> DataFrame:
    """Adds D_avg x L + safety stock (NULL with the safety stock)."""
    return policy.withColumn("reorder_point",
                             F.col("D_avg") * F.col("base_lead_time_days") + F.col("safety_stock"))


def economic_order_qty(policy: DataFrame, order_cost: float = ORDER_COST,
                       holding_rate: float = HOLDING_RATE) -> DataFrame:
    """Adds annual demand, holding cost and EOQ = sqrt(2 x annual x order cost /
    holding); NULL when holding cost is NULL or 0."""
    out = (policy.withColumn("annual_demand", F.lit(365.0) * F.col("D_avg"))
           .withColumn("holding_cost", F.lit(holding_rate) * F.col("cost_price").cast("double")))
    eoq = F.sqrt(F.try_divide(F.lit(2.0 * order_cost) * F.col("annual_demand"), F.col("holding_cost")))
    return out.withColumn("EOQ", F.when(F.col("holding_cost") != 0, eoq))


def inventory_policy(sales: DataFrame, product: DataFrame, supplier: DataFrame, service: float = 0.95) -> DataFrame:
    """The full policy: statistics, safety stock, reorder point and EOQ."""
    return economic_order_qty(reorder_point(safety_stock(demand_stats(sales), product, supplier, service)))


# ---------------------------------------------------------------------------
# Allocation: maximise sum x m subject to sum x c <= budget, sum x <= capacity,
# 0 <= x <= u. Candidates sharing (m, c) are interchangeable, so the problem is
# solved over (m, c) groups and shared back. With a capacity price mu the
# budget-only problem is a fractional knapsack filled in (m - mu) / c order; its
# unit use falls as mu rises, so mu is bisected when both limits bind, and the
# two bracketing plans are blended to use the capacity exactly.
# ---------------------------------------------------------------------------

def allocation_candidates(policy: DataFrame, product: DataFrame, cap: float = 2.0) -> DataFrame:
    """Every policy row with margin m, unit cost c and bound u = cap x EOQ."""
    prices = product.select("product_id", F.col("selling_price").alias("_sell"), F.col("cost_price").alias("_cp"))
    return (policy.select(*PAIR, "EOQ").join(prices, "product_id", "left")
            .select(*PAIR, (F.col("_sell") - F.col("_cp")).cast("double").alias("m"),
                    F.col("_cp").cast("double").alias("c"),
                    (F.lit(cap) * F.col("EOQ")).alias("u")))


def _groups(cands: DataFrame) -> DataFrame:
    live = cands.filter(F.col("m").isNotNull() & F.col("c").isNotNull() & F.col("u").isNotNull()
                        & (F.col("m") > 0) & (F.col("c") >= 0) & (F.col("u") > 0))
    return live.groupBy("m", "c").agg(F.sum("u").alias("U"))


def _budget_fill(groups: DataFrame, mu: float, budget: float) -> DataFrame:
    live = groups.filter(F.col("m") > F.lit(mu))
    key = F.when(F.col("c") == 0, F.lit(-1.0e308)).otherwise(-(F.col("m") - F.lit(mu)) / F.col("c"))
    staged = live.withColumn("_key", key).withColumn("_spend", F.col("U") * F.col("c"))
    ranked = running_total(staged, "_spend", "_key", tiebreak=["c", "m"], name="_cum")
    before = F.col("_cum") - F.col("_spend")
    x = (F.when(F.col("c") == 0, F.col("U"))
         .when(F.col("_cum") <= F.lit(budget), F.col("U"))
         .when(before < F.lit(budget), (F.lit(budget) - before) / F.col("c"))
         .otherwise(F.lit(0.0)))
    return ranked.select("m", "c", "U", F.greatest(F.lit(0.0), F.least(F.col("U"), x)).alias("x"))


def _capacity_fill(groups: DataFrame, capacity: float) -> DataFrame:
    staged = groups.withColumn("_key", -F.col("m"))
    ranked = running_total(staged, "U", "_key", tiebreak=["c"], name="_cum")
    before = F.col("_cum") - F.col("U")
    x = F.when(F.col("_cum") <= F.lit(capacity), F.col("U")).otherwise(F.lit(capacity) - before)
    return ranked.select("m", "c", "U", F.greatest(F.lit(0.0), F.least(F.col("U"), x)).alias("x"))


def _totals(plan: DataFrame) -> tuple[float, float]:
    row = plan.agg(F.coalesce(F.sum("x"), F.lit(0.0)).alias("units"),
                   F.coalesce(F.sum(F.col("x") * F.col("c")), F.lit(0.0)).alias("cost")).first()
    return float(row["units"]), float(row["cost"])


def solve_allocation(groups: DataFrame, budget: float, capacity: float, tol: float = 1e-12,
                     max_steps: int = 60) -> DataFrame:
    """Optimal units per (m, c) group as (m, c, U, x)."""
    plan = _budget_fill(groups, 0.0, budget)
    units, _ = _totals(plan)
    if units <= capacity * (1 + tol):
        return plan
    plan = _capacity_fill(groups, capacity)
    _, cost = _totals(plan)
    if cost <= budget * (1 + tol):
        return plan
    hi = float(groups.agg(F.max("m")).first()[0])
    lo = 0.0
    units_lo, units_hi = units, 0.0
    for _ in range(max_steps):
        if hi - lo <= tol * max(1.0, hi):
            break
        mid = (lo + hi) / 2
        u_mid, _ = _totals(_budget_fill(groups, mid, budget))
        if u_mid > capacity:
            lo, units_lo = mid, u_mid
        else:
            hi, units_hi = mid, u_mid
    theta = 1.0 if units_lo == units_hi else (capacity - units_hi) / (units_lo - units_hi)
    plan_lo = _budget_fill(groups, lo, budget).select("m", "c", F.col("x").alias("x_lo"))
    plan_hi = _budget_fill(groups, hi, budget).select("m", "c", F.col("x").alias("x_hi"))
    blended = (groups.join(plan_lo, ["m", "c"], "left").join(plan_hi, ["m", "c"], "left")
               .select("m", "c", "U", (F.lit(theta) * F.coalesce(F.col("x_lo"), F.lit(0.0))
                                       + F.lit(1 - theta) * F.coalesce(F.col("x_hi"), F.lit(0.0))).alias("x")))
    return blended


def allocate_orders(policy: DataFrame, product: DataFrame, budget: float = DEFAULT_BUDGET,
                    capacity: float = DEFAULT_CAPACITY, cap: float = 2.0) -> DataFrame:
    """Real-valued order quantities maximising margin within the budget and the
    warehouse capacity, 0 <= x <= cap x EOQ. Every candidate is returned, zeros
    included; ties are shared in (store, product) order."""
    cands = allocation_candidates(policy, product, cap)
    groups = _groups(cands).persist()
    try:
        checkpoint_root(policy.sparkSession)
        solved = solve_allocation(groups, budget, capacity).select("m", "c", "U", "x").checkpoint(eager=True)
    finally:
        groups.unpersist()
    full = solved.filter(F.col("x") >= F.col("U")).select("m", "c", F.lit(True).alias("_full"))
    part = solved.filter((F.col("x") > 0) & (F.col("x") < F.col("U"))).select("m", "c", F.col("x").alias("_gx"))
    marked = cands.join(full, ["m", "c"], "left")
    # Only groups filled part-way need an order among their candidates.
    within = Window.partitionBy("m", "c").orderBy(*PAIR).rowsBetween(Window.unboundedPreceding, 0)
    shared = (cands.join(part, ["m", "c"], "inner").filter(F.col("u") > 0)
              .withColumn("_before", F.sum("u").over(within) - F.col("u"))
              .select(*PAIR, F.greatest(F.lit(0.0), F.least(F.col("u"), F.col("_gx") - F.col("_before")))
                      .alias("_px")))
    live = (F.col("m") > 0) & (F.col("c") >= 0) & (F.col("u") > 0)
    return (marked.join(shared, PAIR, "left")
            .select(*PAIR, F.when(live & F.col("_full").isNotNull(), F.col("u"))
                    .otherwise(F.coalesce(F.col("_px"), F.lit(0.0))).cast("double").alias("recommended_order_qty")))


def allocation_summary(allocation: DataFrame, product: DataFrame, budget: float = DEFAULT_BUDGET,
                       capacity: float = DEFAULT_CAPACITY) -> DataFrame:
    """Spend, units, objective and the share of budget and capacity used."""
    prices = product.select("product_id", (F.col("selling_price") - F.col("cost_price")).cast("double").alias("m"),
                            F.col("cost_price").cast("double").alias("c"))
    x = F.col("recommended_order_qty")
    tot = allocation.join(prices, "product_id", "left").agg(
        F.coalesce(F.sum(x * F.col("c")), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total_units"),
        F.coalesce(F.sum(F.when(x > 0, x * F.col("m"))), F.lit(0.0)).alias("objective"))
    return tot.select("total_cost", "total_units", "objective",
                      F.round(F.lit(100.0) * F.col("total_cost") / F.lit(budget), 2).alias("budget_used_pct"),
                      F.round(F.lit(100.0) * F.col("total_units") / F.lit(capacity), 2).alias("capacity_used_pct"))


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Each store-product's own latest snapshot (a partial ``max_by`` per pair;
    identical repeated snapshots give the same row)."""
    latest = inventory.groupBy(*PAIR).agg(F.max_by(F.struct("date", "closing_stock"), "date").alias("s"))
    return latest.select(*PAIR, "s.date", "s.closing_stock")


def decide(policy: DataFrame, allocation: DataFrame, latest: DataFrame, overstock: float = 2.5) -> DataFrame:
    """First matching rule: below the reorder point and funded gives
    'ORDER n UNITS' (n = floor(x)); above ``overstock`` x the reorder point gives
    'REDUCE FUTURE ORDERS (overstock)'; otherwise 'HOLD'."""
    joined = (policy.select(*PAIR, "reorder_point")
              .join(latest.select(*PAIR, "closing_stock"), PAIR, "inner")
              .join(allocation.select(*PAIR, "recommended_order_qty"), PAIR, "inner"))
    x = F.col("recommended_order_qty")
    decision = (F.when((F.col("closing_stock") < F.col("reorder_point")) & (x > 0),
                       F.format_string("ORDER %d UNITS", F.floor(x).cast("long")))
                .when(F.col("closing_stock") > F.lit(overstock) * F.col("reorder_point"), F.lit(OVERSTOCK))
                .otherwise(F.lit("HOLD")))
    return joined.select(*PAIR, F.col("closing_stock").cast("int"), "reorder_point", decision.alias("decision"))
