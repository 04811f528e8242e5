"""Stock against orders, sales and deliveries: reconciliation, stockout runs,
stock at order time, order schedules and transfers between stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio
from shelfwise.operators.quality import PAIR, STOCK_KEY, spread, stock_snapshots
from shelfwise.operators.replenish import HOLDING_RATE, ORDER_COST, latest_stock
from shelfwise.operators.trends import launched_demand

SERVICE_Z = 1.6448536269514722  # normal quantile of a 95% service level
DELISTED_AFTER_DAYS = 7
SNAPSHOT_FIGURES = ["opening_stock", "received", "sold", "closing_stock"]


def stock_reconciliation(inventory: DataFrame, sales: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every snapshot figure that disagrees with the other figures of the day, the day before, sales or deliveries.

    'balance' recomputes the closing stock, 'continuity' compares the opening stock
    with the closing stock one calendar day earlier, 'sales' and 'receipts' compare
    with the day's clean sales and arrived deliveries. A check whose snapshot figure
    is unknown is skipped. Days with sales or receipts but no snapshot are listed
    with an unknown recorded figure.

    Snapshots, sales and arrivals are stacked and grouped once, partitioned by
    (store, product), which the look at the day before reuses.
    """
    def stacked(rows: DataFrame, **values: Column) -> DataFrame:
        columns = {**dict.fromkeys([*SNAPSHOT_FIGURES, "sales", "receipts"], F.lit(None)), "snapshot": F.lit(None), **values}
        return rows.select(*STOCK_KEY, *[value.cast("boolean" if name == "snapshot" else "long").alias(name) for name, value in columns.items()])

    arrived = deliveries.where("actual_date IS NOT NULL").select("order_id", F.col("actual_date").alias("date"), "quantity_received")
    arrived = arrived.join(orders.select("order_id", *PAIR), "order_id")
    rows = (stacked(inventory, snapshot=F.lit(True), **{c: F.col(c) for c in SNAPSHOT_FIGURES})
            .unionByName(stacked(sales, sales=F.col("quantity"))).unionByName(stacked(arrived, receipts=F.col("quantity_received"))))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    days = spread(rows, PAIR, sized_by=inventory).groupBy(*STOCK_KEY).agg(
        F.max("snapshot").alias("snapshot"), *[F.first(c, ignorenulls=True).alias(c) for c in SNAPSHOT_FIGURES], total("sales"), total("receipts"))
    before = F.lag(F.struct("date", "closing_stock")).over(Window.partitionBy(*PAIR).orderBy("date"))
    days = days.withColumn("before", before)

    def check(name: str, recorded: str, expected: Column, needed: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), F.when(needed, F.col(recorded)).alias("recorded"),
                        F.when(needed | F.col("snapshot").isNull(), expected).alias("expected"))

    known = {c: F.col(c).isNotNull() for c in SNAPSHOT_FIGURES}
    balance = F.col("opening_stock") - F.col("sold") + F.col("received")
    yesterday = F.when(F.col("before.date") == F.date_sub("date", 1), F.col("before.closing_stock"))
    checks = F.array(
        check("balance", "closing_stock", F.when(F.col("snapshot"), balance), known["closing_stock"] & balance.isNotNull()),
        check("continuity", "opening_stock", F.when(F.col("snapshot"), yesterday), known["opening_stock"] & yesterday.isNotNull()),
        check("sales", "sold", F.col("sales"), known["sold"]), check("receipts", "received", F.col("receipts"), known["received"]))
    wrong = F.filter(checks, lambda c: F.coalesce(c.recorded != c.expected, c.recorded.isNull() & (c.expected != 0), F.lit(False)))
    return days.select(*STOCK_KEY, F.inline(wrong))


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Every unbroken run of stockout snapshots per store and product, and whether it lasts to the latest one.

    A snapshot without a stockout, or with an unknown flag, ends a run; a day without a snapshot doesn't.
    """
    series = Window.partitionBy(*PAIR).orderBy("date")
    out = F.coalesce(F.col("stockout_flag"), F.lit(False))
    days = stock_snapshots(inventory.select(*STOCK_KEY, "stockout_flag")).select(
        *STOCK_KEY, out.alias("out"), F.count_if(~out).over(series).alias("run"), F.lead("date").over(series).isNull().alias("latest"))
    return days.where("out").groupBy(*PAIR, "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("stockout_days"),
        F.max("latest").alias("ongoing")).drop("run")


def stock_at_order_time(orders: DataFrame, deliveries: DataFrame, inventory: DataFrame) -> DataFrame:
    """The latest snapshot on or before each order's date, and the stockout days from then until its goods arrived.

    An as-of join without a join: snapshots and the orders' dates are stacked per
    store and product and read in date order, carrying the last snapshot and the
    number of stockouts so far.
    """
    dated = orders.join(deliveries.select("order_id", "actual_date"), "order_id", "left")
    moments = dated.select("order_id", *PAIR, "order_date", "actual_date", F.explode(F.array(
        F.struct(F.col("order_date").alias("date"), F.lit(False).alias("arrival")),
        F.struct(F.col("actual_date").alias("date"), F.lit(True).alias("arrival")))).alias("at")).where("at.date IS NOT NULL")
    moments = moments.select("order_id", *PAIR, "order_date", "at.date", "at.arrival")
    held = inventory.select(*STOCK_KEY, "closing_stock", "stockout_flag").dropDuplicates(STOCK_KEY).withColumn(
        "snapshot", F.struct("date", "closing_stock"))
    # a day's snapshot counts for the orders of that day
    so_far = Window.partitionBy(*PAIR).orderBy("date", F.col("order_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    read = held.unionByName(moments, allowMissingColumns=True).select(
        "*", F.last("snapshot", ignorenulls=True).over(so_far).alias("last"), F.count_if(F.coalesce("stockout_flag", F.lit(False))).over(so_far).alias("stockouts"))
    placed, arrived = F.coalesce(~F.col("arrival"), F.lit(False)), F.coalesce(F.col("arrival"), F.lit(False))
    return read.where("order_id IS NOT NULL").groupBy("order_id", *PAIR, "order_date").agg(
        F.max(F.when(placed, F.col("last.date"))).alias("stock_date"), F.max(F.when(placed, F.col("last.closing_stock"))).alias("closing_stock"),
        (F.max(F.when(arrived, F.col("stockouts"))) - F.max(F.when(placed, F.col("stockouts")))).alias("days")).select(
        "order_id", *PAIR, "order_date", "stock_date", "closing_stock", F.when(F.col("days") < 0, 0).otherwise(F.col("days")).cast("long").alias("stockout_days"))


def order_terms(demand: DataFrame, product: DataFrame, supplier: DataFrame) -> DataFrame:
    """Mean demand, lead time, reorder point and order quantity of each store-product with a known product and supplier."""
    rates = launched_demand(demand, product).groupBy(*PAIR).agg(F.avg("demand").alias("mean"), F.stddev_samp("demand").alias("spread"))
    terms = product.join(supplier.select(F.col("supplier_id").alias("primary_supplier_id"), "base_lead_time_days"), "primary_supplier_id").select(
        "product_id", F.col("cost_price").cast("double").alias("cost"), F.col("base_lead_time_days").cast("double").alias("lead"))
    point = F.col("mean") * F.col("lead") + F.lit(SERVICE_Z) * F.col("spread") * F.sqrt("lead")
    amount = F.sqrt(ratio(F.lit(2 * 365 * ORDER_COST) * F.col("mean"), F.lit(HOLDING_RATE) * F.col("cost")))
    return rates.join(terms, "product_id").select(*PAIR, "mean", "lead", point.alias("reorder_point"), amount.alias("order_qty"))


def order_schedule(demand: DataFrame, inventory: DataFrame, orders: DataFrame, deliveries: DataFrame, product: DataFrame,
                   supplier: DataFrame) -> DataFrame:
    """When each store must next order each product and how much, from stock on hand and on order.

    Demand counts every day since the product's launch, days without demand
    included. An order is open while its delivery is missing or has no received
    quantity. ``days_until_order`` counts from the latest snapshot and is 0 where
    the stock position has reached the reorder point. Store-products without a
    known product, supplier or snapshot are left out.
    """
    received = deliveries.where("quantity_received IS NOT NULL").select("order_id")
    still_open = orders.join(received, "order_id", "left_anti").groupBy(*PAIR).agg(F.sum("quantity_ordered").alias("on_order"))
    known = (order_terms(demand, product, supplier).join(latest_stock(inventory).withColumnRenamed("closing_stock", "on_hand"), PAIR)
             .join(still_open, PAIR, "left").withColumn("on_order", F.coalesce("on_order", F.lit(0)).cast("long")))
    days = ratio(F.col("on_hand") + F.col("on_order") - F.col("reorder_point"), "mean")
    return known.select(*PAIR, "on_hand", "on_order", "reorder_point", "order_qty", F.when(days < 0, 0.0).otherwise(days).alias("days_until_order"))


def store_transfers(policy: DataFrame, latest: DataFrame, delisted_after_days: int = DELISTED_AFTER_DAYS) -> DataFrame:
    """Units of each product that stores with spare stock send to stores below their reorder point.

    ``policy`` has each store-product's ``reorder_point``, ``latest`` its latest
    snapshot. The largest surplus gives first and the largest shortage takes first,
    ties in store order. A store whose snapshots ended over ``delisted_after_days``
    before the latest of all no longer sells the product and gives all it has.

    Givers and takers of a product are laid end to end on one line of units. Each
    piece between two neighbouring ends belongs to one giver and one taker, so that
    no pair of stores has to be tried.
    """
    stale = F.datediff(latest.select(F.max("date")).scalar(), F.col("date")) > delisted_after_days
    gap = F.col("closing_stock") - F.col("reorder_point")
    spare = F.greatest(F.when(stale, F.col("closing_stock")).otherwise(F.floor(gap)), F.lit(0)).cast("long")
    missing = F.greatest(F.when(stale, 0).otherwise(F.ceil(-gap)), F.lit(0)).cast("long")
    pairs = latest.join(policy.select(*PAIR, "reorder_point"), PAIR).where("reorder_point IS NOT NULL AND closing_stock IS NOT NULL")
    sides = F.array(F.struct(F.lit(True).alias("gives"), spare.alias("units")), F.struct(F.lit(False).alias("gives"), missing.alias("units")))
    sides = pairs.select(*PAIR, F.inline(sides)).where("units > 0")
    line = Window.partitionBy("product_id", "gives").orderBy(F.desc("units"), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = sides.repartition("product_id").withColumn("end", F.sum("units").over(line))
    along = Window.partitionBy("product_id").orderBy("end", "gives")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    owner = lambda gives: F.first(F.when(F.col("gives") == gives, F.col("store_id")), ignorenulls=True).over(onward)
    return ends.select("product_id", owner(True).alias("from_store_id"), owner(False).alias("to_store_id"),
                       (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).alias("units")).where(
        "units > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")
