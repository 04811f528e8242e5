"""Long tables are spread over many tasks, so that one task takes a small share."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import quality, reports, trends

DAYS = 400


@pytest.fixture()
def days(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 1000)
    rows = spark.range(100 * DAYS).select(
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % DAYS).cast("int")).alias("date"),
        F.concat(F.lit("S"), F.floor(F.col("id") / DAYS) % 10).alias("store_id"), F.concat(F.lit("P"), F.floor(F.col("id") / DAYS / 10)).alias("product_id"),
        F.lit(3).alias("demand"), F.lit(7).alias("closing_stock"), F.lit(1).alias("quantity"))
    return rows.unionByName(rows.limit(50))


@pytest.mark.parametrize("step", [
    quality.stock_snapshots,
    trends.demand_days,
    lambda rows: quality.stock_snapshots(rows, quality.PRODUCT_DAY),
    lambda rows: quality.snapshots_with_sales(rows.select(*quality.STOCK_KEY, "closing_stock"), rows),
], ids=["snapshots", "demand", "snapshots by product and day", "snapshots with sales"])
def test_no_task_takes_a_large_share_of_a_long_table(days, step):
    sizes = [r["count"] for r in step(days).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100 * DAYS
    assert max(sizes) <= 4 * quality.TASK_ROWS


def test_sales_are_sorted_only_after_they_are_spread(days):
    sales = days.select("date", "store_id", "product_id", F.lit(1).alias("transaction_id"), "quantity",
                        F.lit(2).alias("selling_price"), F.lit(0).alias("discount_pct"))
    kept = quality.dedupe_sales(sales)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100 * DAYS and max(sizes) <= 4 * quality.TASK_ROWS
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]


def test_stockout_rates_of_a_long_table(days):
    flagged = days.withColumn("stockout_flag", F.col("date") < "2024-01-11")
    rates = reports.store_stockout_rates(flagged).collect()
    assert [(r.store_id, r.stockout_rate) for r in rates] == [(f"S{i}", 10 / DAYS) for i in range(10)]
