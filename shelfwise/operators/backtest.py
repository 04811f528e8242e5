"""Replay of the ordering policy on demand that it has not seen."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.quality import PAIR, STOCK_KEY, stock_snapshots
from shelfwise.operators.replenish import latest_stock
from shelfwise.operators.stock import order_terms
from shelfwise.operators.trends import demand_days, launched_demand, lost_demand

BACKTEST_DAYS = 365


def replenishment_backtest(demand: DataFrame, inventory: DataFrame, product: DataFrame, supplier: DataFrame,
                           days: int = BACKTEST_DAYS) -> DataFrame:
    """Lost units and mean stock per store and product, had the policy placed the orders of the last ``days``.

    Reorder points and quantities come from earlier demand only. Each day demand is
    served first, then a due order arrives, then a new one is placed if none is open.
    ``actual_lost_units`` and ``actual_mean_stock`` tell what happened on the same days.
    Store-products without a policy, a stock before the first day or later demand are
    left out.
    """
    cutoff = F.date_sub(demand.select(F.max("date")).scalar(), days)
    policy = order_terms(demand.where(F.col("date") <= cutoff), product, supplier).where("reorder_point IS NOT NULL AND order_qty IS NOT NULL")
    held = latest_stock(inventory.where(F.col("date") <= cutoff)).where("closing_stock IS NOT NULL").select(
        *PAIR, F.greatest("closing_stock", F.lit(0)).cast("double").alias("stock"))
    later = launched_demand(demand.where(F.col("date") > cutoff), product).withColumn("day", F.datediff("date", cutoff)).groupBy(*PAIR).agg(
        F.max("date").alias("last"), F.max("day").alias("length"), F.sum("demand").cast("long").alias("demand"),
        F.map_from_entries(F.collect_list(F.struct("day", F.col("demand").cast("double")))).alias("by_day"))
    dense = F.transform(F.sequence(F.lit(1), "length"), lambda day: F.coalesce(F.element_at("by_day", day), F.lit(0.0)))

    @F.pandas_udf("struct<lost_units long, orders long, mean_stock double>")
    def replayed(asked: pd.Series, stock: pd.Series, point: pd.Series, amount: pd.Series, lead: pd.Series) -> pd.DataFrame:
        stock, point, amount = stock.to_numpy(copy=True), point.to_numpy(), np.ceil(amount.to_numpy())
        wait, length = np.maximum(lead.to_numpy(), 1), asked.map(len).to_numpy()
        due, lost, orders, held = np.full(len(stock), np.inf), np.zeros(len(stock)), np.zeros(len(stock)), np.zeros(len(stock))
        table = np.zeros((length.max(initial=0), len(stock)))
        for i, values in enumerate(asked):
            table[:len(values), i] = values
        for day, wanted in enumerate(table):  # all store-products of the batch at once
            running = day < length
            served = np.minimum(stock, wanted)
            lost += wanted - served
            arrived = due <= day
            stock += np.where(arrived, amount, 0) - served
            due[arrived] = np.inf
            placed = running & (stock < point) & np.isinf(due)
            due[placed] = day + wait[placed]
            orders += placed
            held += np.where(running, stock, 0)
        return pd.DataFrame({"lost_units": lost.astype("int64"), "orders": orders.astype("int64"), "mean_stock": held / length})

    runs = policy.join(held, PAIR).join(later, PAIR).select(
        *PAIR, "demand", replayed(dense, "stock", "reorder_point", "order_qty", "lead").alias("run"))
    ends = later.select(*PAIR, "last")
    happened = (stock_snapshots(inventory.where(F.col("date") > cutoff)).join(demand_days(demand.where(F.col("date") > cutoff)), STOCK_KEY, "left")
                .join(ends, PAIR).where("date <= last").groupBy(*PAIR)
                .agg(F.sum(lost_demand()).alias("lost"), F.avg("closing_stock").alias("actual_mean_stock")))
    return runs.join(happened, PAIR, "left").select(
        *PAIR, "demand", "run.lost_units", "run.orders", "run.mean_stock", F.coalesce("lost", F.lit(0)).cast("long").alias("actual_lost_units"),
        "actual_mean_stock")
