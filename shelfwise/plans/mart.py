"""A daily sales table per store and category, kept up to date from arriving raw sales.

Each batch of arrival days writes its rows and the restated dates under its own
name, so that taking a batch again replaces what it wrote, and a date's figures are
those of the latest batch that touched it. Dates that a batch does not touch are
neither read nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.quality import clean_sales
from shelfwise.plans.storage import is_done, list_dirs, mark_done

BATCH_DAYS = 90
RECEIVED = ["date", "store_id", "product_id", "transaction_id", "quantity", "selling_price", "discount_pct", "revenue", "profit", "loaded_at"]


def arrival_day() -> Column:
    """UTC date of ``loaded_at`` in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))


def _until(day: dt.date) -> Column:
    """The first moment after ``day`` in UTC."""
    return F.timestamp_seconds(F.lit(((day - dt.date(1970, 1, 1)).days + 1) * 86_400))


def take_batch(spark: SparkSession, sales: DataFrame, product: DataFrame, out: str, first: dt.date, last: dt.date) -> None:
    """Take the sales that arrived from ``first`` to ``last`` and restate every date they touch.

    The batch's own rows are stored by month, so that later batches read only the
    months of the dates which they restate.
    """
    name = f"until={last:%Y%m%d}"
    # compared as they are stored, so that the file scan skips other arrivals
    arrived = sales.where((F.col("loaded_at") >= _until(first - dt.timedelta(days=1))) & (F.col("loaded_at") < _until(last)))
    (arrived.select(*RECEIVED, F.date_format("date", "yyyyMM").alias("month")).repartition("month", F.pmod(F.hash("date"), F.lit(8)))
     .write.mode("overwrite").partitionBy("month").parquet(f"{out}/received/{name}"))
    months = [folder for folder in list_dirs(spark, f"{out}/received/{name}") if folder.startswith("month=")]
    earlier = [batch for batch in list_dirs(spark, f"{out}/received") if batch <= name]
    stored = [f"{out}/received/{batch}/{month}" for batch in earlier
              for month in set(months) & set(list_dirs(spark, f"{out}/received/{batch}"))]
    if stored:
        received = spark.read.parquet(*stored)
        touched = spark.read.parquet(f"{out}/received/{name}").select("date").distinct()
        restate(received.join(touched, "date", "left_semi"), product).write.mode("overwrite").parquet(f"{out}/mart/{name}")
    mark_done(spark, f"{out}/_taken/{name}", name)


def restate(received: DataFrame, product: DataFrame) -> DataFrame:
    """Daily figures per store and category of raw sales; unknown products share the NULL category."""
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    rows = clean_sales(received).join(product.select("product_id", "category"), "product_id", "left")
    return rows.withColumn("arrived", arrival_day()).groupBy("date", "store_id", "category").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"), total("revenue", "decimal(24,2)"), total("profit", "decimal(24,2)"),
        F.count_distinct("arrived").alias("arrival_days"), F.max("arrived").alias("last_arrival"))


def sales_mart(spark: SparkSession, out: str) -> DataFrame:
    """The stored table as of the last finished batch."""
    written = [name for name in list_dirs(spark, f"{out}/_taken") if is_done(spark, f"{out}/_taken/{name}")]
    written = [f"{out}/mart/{name}" for name in written if name in set(list_dirs(spark, f"{out}/mart"))]
    versions = spark.read.option("basePath", f"{out}/mart").parquet(*written)
    latest = versions.groupBy("date").agg(F.max("until").alias("until"))
    return versions.join(latest, ["date", "until"]).drop("until")


def sales_mart_refresh(spark: SparkSession, sales: DataFrame, product: DataFrame, out: str, batch_days: int = BATCH_DAYS) -> DataFrame:
    """Take all arrivals that no finished batch has taken yet, oldest first, ``batch_days`` at a time.

    After a stop it goes on with the unfinished batch. The result is the same for
    any ``batch_days``.
    """
    taken = [name.removeprefix("until=") for name in list_dirs(spark, f"{out}/_taken") if is_done(spark, f"{out}/_taken/{name}")]
    first, last = sales.select(F.min(arrival_day()), F.max(arrival_day())).first()
    if taken:
        first = dt.datetime.strptime(max(taken), "%Y%m%d").date() + dt.timedelta(days=1)
    while last and first <= last:
        end = min(first + dt.timedelta(days=batch_days - 1), last)
        take_batch(spark, sales, product, out, first, end)
        first = end + dt.timedelta(days=1)
    if not list_dirs(spark, f"{out}/mart"):
        return restate(sales.limit(0), product)
    return sales_mart(spark, out)
