"""Demand against stock, promotion lift and growth over equal periods."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import count_true, ratio
from shelfwise.operators.derive import active_promotion_days
from shelfwise.operators.quality import PAIR, PRODUCT_DAY, STOCK_KEY, spread, stock_snapshots

BASELINE_DAYS = 28
YEAR_DAYS = 364  # 52 weeks, so that both years hold each weekday as often
SHIFT_ROWS = 28  # on either side of a shift, at least
SHIFT_ERRORS = 5  # standard errors between the means before and after a shift


def demand_days(demand: DataFrame, by: list[str] = PAIR) -> DataFrame:
    """Daily demand per store and product with repeated rows once, partitioned like the stock snapshots."""
    return spread(demand, by).dropDuplicates(STOCK_KEY)


def launched_demand(demand: DataFrame, product: DataFrame) -> DataFrame:
    """Known daily demand since each product's launch; all of it where the launch or the product is unknown."""
    launch = product.select("product_id", "launch_date")
    return demand_days(demand).where("demand IS NOT NULL").join(launch, "product_id", "left").where(
        "launch_date IS NULL OR date >= launch_date").drop("launch_date")


def lost_demand() -> F.Column:
    """Units lost on a day whose demand exceeded the opening stock; NULL on other days and where a figure is unknown."""
    return F.when(F.col("demand") > F.col("opening_stock"), F.col("demand") - F.col("sold"))


def stockout_lost_sales(demand: DataFrame, inventory: DataFrame, product: DataFrame) -> DataFrame:
    """Units and list-price revenue lost per stocked store-product because demand exceeded the opening stock.

    A day counts only if demand, opening stock and units sold are all known.
    """
    days = stock_snapshots(inventory).join(demand_days(demand), STOCK_KEY, "left")
    lost = lost_demand()
    per_pair = days.groupBy(*PAIR).agg(F.count(lost).alias("stockout_days"),
                                       F.coalesce(F.sum(lost), F.lit(0)).cast("long").alias("lost_units"))
    return per_pair.join(product.select("product_id", "selling_price"), "product_id", "left").select(
        *PAIR, "stockout_days", "lost_units", (F.col("lost_units") * F.col("selling_price")).cast("decimal(24,2)").alias("lost_revenue"))


def promotion_lift(sales: DataFrame, promotions: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Units and profit on each promotion's own days against unpromoted days around it, and the return on its cost.

    A day belongs to the promotion that is active on it. The baseline is the
    product's days without any promotion in the ``baseline_days`` before the start
    and after the end. Only days between a product's first and last sale count;
    those without a sale have no units and no profit.
    """
    daily = sales.groupBy("product_id", "date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.coalesce(F.sum("profit"), F.lit(0)).alias("profit"))
    span = daily.groupBy("product_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = (span.select("product_id", F.explode(F.sequence("first", "last")).alias("date"))
            .join(daily, ["product_id", "date"], "left").fillna(0, ["units", "profit"])
            .join(active_promotion_days(promotions).select("product_id", "date", F.col("promotion_id").alias("active")),
                  ["product_id", "date"], "left"))
    around = promotions.where("end_date >= start_date").select("promotion_id", "product_id", "marketing_cost", F.explode(
        F.sequence(F.date_sub("start_date", baseline_days), F.date_add("end_date", baseline_days))).alias("date"),
        F.col("date").between(F.col("start_date"), F.col("end_date")).alias("inside"))
    own, plain = F.col("active") == F.col("promotion_id"), F.col("active").isNull() & ~F.col("inside")
    found = around.join(days, ["product_id", "date"]).groupBy("promotion_id", "product_id", "marketing_cost").agg(
        count_true(own).alias("promo_days"), count_true(plain).alias("baseline_days"),
        F.avg(F.when(own, F.col("units"))).alias("units_per_day"), F.avg(F.when(plain, F.col("units"))).alias("baseline_units_per_day"),
        F.sum(F.when(own, F.col("profit"))).cast("double").alias("own_profit"),
        ratio(F.sum(F.when(plain, F.col("profit"))), F.count(F.when(plain, 1))).alias("baseline_profit"))
    gained = F.col("own_profit") - F.col("promo_days") * F.col("baseline_profit")
    return (found.where("promo_days > 0").withColumn("incremental_profit", gained)
            .select("promotion_id", "product_id", "promo_days", "baseline_days", "units_per_day", "baseline_units_per_day",
                    (ratio("units_per_day", "baseline_units_per_day") - 1).alias("lift"), "incremental_profit",
                    ratio(F.col("incremental_profit") - F.col("marketing_cost"), "marketing_cost").alias("incremental_roi")))


def supplier_lead_time_drift(deliveries: DataFrame) -> DataFrame:
    """Deliveries, on-time share and mean days late per supplier and month of the promised date.

    Deliveries promised after the last recorded arrival are not due yet and are
    left out; an arrival that was never recorded counts as late.
    """
    due = deliveries.where(F.col("promised_date") <= deliveries.select(F.max("actual_date")).scalar())
    return due.groupBy("supplier_id", F.trunc("promised_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        ratio(count_true(F.col("actual_date") <= F.col("promised_date")), F.count(F.lit(1))).alias("on_time_share"),
        F.avg(F.datediff("actual_date", "promised_date")).alias("mean_days_late"))


def _periods(last: F.Column, days: int) -> tuple[F.Column, F.Column]:
    """Whether ``date`` lies in the ``days`` up to ``last``, and in as many days before them."""
    age = F.datediff(last, F.col("date"))
    return age.between(0, days - 1), age.between(days, 2 * days - 1)


def year_over_year_growth(sales: DataFrame, product: DataFrame, days: int = YEAR_DAYS) -> DataFrame:
    """Revenue and profit per store and category over the latest ``days`` against as many days before."""
    per_day = sales.groupBy("date", *PAIR).agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    recent, prior = _periods(sales.select(F.max("date")).scalar(), days)
    total = lambda period, value: F.coalesce(F.sum(F.when(period, F.col(value))), F.lit(0)).cast("decimal(24,2)")
    found = per_day.where(recent | prior).join(product.select("product_id", "category"), "product_id").groupBy("store_id", "category").agg(
        total(recent, "revenue").alias("revenue"), total(prior, "revenue").alias("prior_revenue"),
        total(recent, "profit").alias("profit"), total(prior, "profit").alias("prior_profit"))
    return found.withColumn("revenue_growth", ratio(F.col("revenue") - F.col("prior_revenue"), "prior_revenue"))


def rising_demand_falling_stock(demand: DataFrame, inventory: DataFrame, window_days: int = 90) -> DataFrame:
    """Products whose demand rose while their mean stock fell, over two periods of ``window_days`` up to the last day of demand."""
    recent, prior = _periods(demand.select(F.max("date")).scalar(), window_days)
    asked = demand_days(demand).groupBy("product_id").agg(
        *[F.coalesce(F.sum(F.when(period, F.col("demand"))), F.lit(0)).cast("long").alias(name)
          for period, name in ((recent, "recent_demand"), (prior, "prior_demand"))])
    held = stock_snapshots(inventory).groupBy("product_id").agg(
        *[F.avg(F.when(period, F.col("closing_stock"))).alias(name)
          for period, name in ((recent, "recent_avg_stock"), (prior, "prior_avg_stock"))])
    return asked.join(held, "product_id").where("recent_demand > prior_demand AND recent_avg_stock < prior_avg_stock")


def discounted_days(demand: DataFrame, promotions: DataFrame, product: DataFrame) -> DataFrame:
    """Mean demand per store (``y``) and discount (``d``) of each product and date.

    Days before the launch and days with an unknown demand or discount are left out.
    """
    daily = (demand_days(demand, PRODUCT_DAY).where("demand IS NOT NULL").groupBy("product_id", "date").agg(F.avg("demand").alias("y"))
             .join(product.select("product_id", "launch_date"), "product_id")
             .where("launch_date IS NULL OR date >= launch_date"))
    active = active_promotion_days(promotions)
    return daily.join(active, ["product_id", "date"], "left").select("product_id", "date", "y", F.when(
        F.col("promotion_id").isNull(), F.lit(0.0)).otherwise(F.col("discount_pct").cast("double")).alias("d")).where("d IS NOT NULL")


def discount_elasticity(demand: DataFrame, promotions: DataFrame, product: DataFrame) -> DataFrame:
    """Least-squares response of each product's mean daily demand per store to its discount.

    With demand = base x (1 + elasticity x discount), ``base_demand`` is the fitted
    intercept and ``elasticity`` the slope over it.
    """
    days = discounted_days(demand, promotions, product)
    fitted = days.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"), count_true(F.col("d") > 0).alias("promoted_days"),
        F.when(F.min("d") < F.max("d"), F.regr_slope("y", "d")).alias("slope"),
        F.when(F.min("d") < F.max("d"), F.regr_intercept("y", "d")).alias("base_demand"))
    return fitted.select("product_id", "days", "promoted_days", "base_demand", ratio("slope", "base_demand").alias("elasticity"))


def supplier_lead_time_survival(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per supplier: the share of orders that take longer than each number of days.

    Orders still open count as long as they have been open, which averages of
    finished deliveries leave out. Orders received on an unknown date, with an
    arrival before the order date or without a supplier are left out.
    """
    both = orders.withColumnRenamed("supplier_id", "ordered_from").join(
        deliveries.select("order_id", "supplier_id", "actual_date", "quantity_received"), "order_id", "left")
    today = F.greatest(orders.select(F.max("order_date")).scalar(), deliveries.select(F.max("actual_date")).scalar())
    lasted = both.where("actual_date IS NOT NULL OR quantity_received IS NULL").select(
        F.coalesce("supplier_id", "ordered_from").alias("supplier_id"), F.col("actual_date").isNotNull().alias("here"),
        F.datediff(F.coalesce("actual_date", today), "order_date").alias("days"))
    counts = lasted.where("supplier_id IS NOT NULL AND days >= 0").groupBy("supplier_id", "days").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("here").alias("arrived"))
    supplier = Window.partitionBy("supplier_id")
    left = F.sum("orders").over(supplier.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0))
    curve = counts.withColumn("at_risk", left).where("arrived > 0")
    share = F.product(1 - F.col("arrived") / F.col("at_risk")).over(supplier.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    curve = curve.withColumn("open_share", share)
    median = F.min(F.when(F.col("open_share") <= 0.5 + 1e-9, F.col("days"))).over(supplier)
    return curve.select("supplier_id", "days", "at_risk", "arrived", "open_share", median.alias("median_days"))


def level_shifts(values: np.ndarray, rows: int = SHIFT_ROWS, errors: float = SHIFT_ERRORS) -> list[int]:
    """Where a series moves to a new level: the best split of the whole, then of each side, until none stands out."""
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    found, parts = [], [(0, len(values))]
    while parts:
        start, end = parts.pop()
        cuts = np.arange(start + rows, end - rows + 1)
        if not len(cuts):
            continue
        before, after = cuts - start, end - cuts
        low, high = sums[cuts] - sums[start], sums[end] - sums[cuts]
        whole = squares[end] - squares[start]
        rest = np.maximum(whole - low * low / before - high * high / after, 0.0)
        best = int(np.flatnonzero(rest <= rest.min() + 1e-11 * whole)[0])  # equal but for rounding: the earliest
        gap = abs(low[best] / before[best] - high[best] / after[best])
        error = np.sqrt(rest[best] / (end - start - 2) * (1 / before[best] + 1 / after[best]))
        if gap > 1e-9 * np.sqrt(whole / (end - start)) and gap >= errors * error:
            found.append(int(cuts[best]))
            parts += [(start, int(cuts[best])), (int(cuts[best]), end)]
    return sorted(found)


def demand_shifts(demand: DataFrame, product: DataFrame, rows: int = SHIFT_ROWS, errors: float = SHIFT_ERRORS) -> DataFrame:
    """Dates on which a product's demand in a store moved to a new level, with the mean demand before and after.

    A series holds one value a day, so that it fits into one row; batches of whole series are searched together.
    """
    @F.pandas_udf("array<struct<at int, before double, after double>>")
    def shifts(series: pd.Series) -> pd.Series:
        found = []
        for values in series:
            values = np.asarray(values, float)
            at = level_shifts(values, rows, errors)
            means = [float(part.mean()) for part in np.split(values, at)]
            found.append([{"at": a, "before": means[i], "after": means[i + 1]} for i, a in enumerate(at)])
        return pd.Series(found, dtype=object)

    series = launched_demand(demand, product).groupBy(*PAIR).agg(F.array_sort(F.collect_list(F.struct("date", "demand"))).alias("days"))
    found = series.select(*PAIR, "days.date", F.explode(shifts(F.col("days.demand").cast("array<double>"))).alias("shift"))
    return found.select(*PAIR, F.get("date", F.col("shift.at")).alias("shift_date"), F.col("shift.before").alias("mean_before"),
                        F.col("shift.after").alias("mean_after"))
