"""Streaming ingest of raw sales and streaming daily revenue per store.

Both run as Structured Streaming queries whose micro-batches are written with
``foreachBatch``. Each batch writes only its own ``batch_id=N`` partitions with
dynamic partition overwrite, so a batch replayed after a failure replaces its
own earlier attempt: together with the query checkpoint this gives exactly-once
output across restarts. A sales key's first copy is decided against what earlier
batches wrote for the same days (clean rows and quarantine); tables are
partitioned by month, so older months are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.functions.ordering import first_by_order
from shelfwise.operators.quality import SALES_KEY, first_copy_order
from shelfwise.plans.storage import exists
from shelfwise.session import checkpoint_root

CLEAN_COLUMNS = [f.name for f in schemas.RAW_SALES.fields]
PARTITIONS = [T.StructField("month", T.StringType()), T.StructField("batch_id", T.LongType())]
CLEAN = T.StructType(schemas.RAW_SALES.fields + PARTITIONS)
QUARANTINE = T.StructType([*schemas.RAW_SALES.fields, T.StructField("reason", T.StringType()), *PARTITIONS])


def raw_sales_stream(spark: SparkSession, folder: str, pattern: str = "fact_sales*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Raw sales in ``folder`` as a stream, oldest file first. A table may be one
    file or a folder of part files."""
    reader = spark.readStream.schema(schemas.RAW_SALES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows, partitioned by the month of ``date`` and the batch."""
    (df.withColumn("month", F.date_format("date", "yyyy-MM")).withColumn("batch_id", F.lit(batch_id))
     .sortWithinPartitions("date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "batch_id").parquet(path))


def not_written_before(rows: DataFrame, batch_id: int, stored: dict[str, T.StructType], key: list[str]) -> DataFrame:
    """The rows whose ``key`` is in none of the ``stored`` tables (path to schema) from an earlier batch.

    Only the stored days between the rows' first and last date are read.
    """
    spark = rows.sparkSession
    first, last = rows.agg(F.min("date"), F.max("date")).first()
    for path, schema in stored.items():
        if first is not None and exists(spark, path):
            seen = spark.read.schema(schema).parquet(path).filter(
                (F.col("batch_id") < batch_id) & F.col("date").between(first, last)
                & F.col("month").between(f"{first:%Y-%m}", f"{last:%Y-%m}"))
            rows = rows.join(seen.select(*key), key, "left_anti")
    return rows


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Process one micro-batch of raw sales; returns its new clean rows.

    Within the batch the first copy per key wins (earliest arrival); keys
    already decided by earlier batches are dropped however late they come.
    First copies with a missing or non-positive price or a negative quantity
    go to the quarantine with a reason; the rest, with a missing discount read
    as 0, are appended to the clean table.
    """
    spark = batch.sparkSession
    first = first_by_order(batch, SALES_KEY, first_copy_order(batch))
    new = not_written_before(first, batch_id, {f"{out}/clean": CLEAN, f"{out}/quarantine": QUARANTINE}, SALES_KEY)
    reason = (F.when(F.col("selling_price").isNull(), F.lit("missing_price"))
              .when(F.col("selling_price") <= 0, F.lit("non_positive_price"))
              .when(F.col("quantity") < 0, F.lit("negative_quantity")))
    # a checkpoint, not a cache: Spark would fill a cache anew after each write to the tables it reads
    checkpoint_root(spark)
    staged = new.withColumn("reason", reason).checkpoint()
    write_batch(staged.filter(F.col("reason").isNotNull()), f"{out}/quarantine", batch_id)
    clean = (staged.filter(F.col("reason").isNull()).drop("reason")
             .withColumn("discount_pct", F.coalesce(F.col("discount_pct"), F.lit(0).cast(schemas.FRACTION))))
    write_batch(clean, f"{out}/clean", batch_id)
    return (spark.read.schema(CLEAN).parquet(f"{out}/clean").filter(F.col("batch_id") == batch_id)
            .select(*CLEAN_COLUMNS))


def run_sales_ingest(stream: DataFrame, out: str, available_now: bool = True):
    """Start the ingest query; with ``available_now`` it processes what is
    there and stops. Returns the StreamingQuery."""
    writer = (stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clean_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(CLEAN).parquet(f"{out}/clean").select(*CLEAN_COLUMNS)


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(f"{out}/quarantine").drop("month", "batch_id")


# --- daily revenue per store ---------------------------------------------------

_SUMS = "date date, store_id string, units long, revenue decimal(24,2), rows long, late_dropped long, batch_id long"


def _close_micros(lateness_days: int) -> F.Column:
    """When a (date, store) window closes, in microseconds since 1970: midnight
    UTC after the day, plus the allowed lateness, whatever the session's time zone."""
    return (F.unix_date("date") + 1 + lateness_days).cast("long") * 86_400_000_000


def revenue_batch(batch: DataFrame, batch_id: int, out: str, lateness_days: int = 7) -> None:
    """One micro-batch of the daily revenue stream.

    New clean rows (as in the ingest) are reduced to per-(date, store)
    partial sums of counted rows and of rows that arrived after their window
    closed. Windows whose close time passed during this batch (by the latest
    arrival time seen so far) are finalised and appended once to ``windows``.
    """
    spark = batch.sparkSession
    clean = ingest_batch(batch, batch_id, f"{out}/sales")
    counted = F.unix_micros("loaded_at") < _close_micros(lateness_days)
    partial = clean.groupBy("date", "store_id").agg(
        F.sum(F.when(counted, F.col("quantity"))).cast("long").alias("units"),
        F.sum(F.when(counted, F.col("revenue"))).cast("decimal(24,2)").alias("revenue"),
        F.count(F.when(counted, 1)).cast("long").alias("rows"),
        F.count(F.when(~counted, 1)).cast("long").alias("late_dropped"))
    progress = batch.agg(F.max(F.unix_micros("loaded_at")).alias("latest"))
    for df, name in ((partial, "partials"), (progress, "progress")):
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/{name}"))
    marks = spark.read.schema("latest long, batch_id long").parquet(f"{out}/progress")
    before = marks.filter(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
    now = marks.filter(F.col("batch_id") <= batch_id).agg(F.max("latest")).first()[0]
    if now is None:
        return
    close = _close_micros(lateness_days)
    closing = close <= F.lit(now)
    if before is not None:
        closing = closing & (close > F.lit(before))
    partials = spark.read.schema(_SUMS).parquet(f"{out}/partials").filter(F.col("batch_id") <= batch_id)
    finished = _sum_partials(partials.filter(closing))
    (finished.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/windows"))


def _sum_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("date", "store_id").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("late_dropped").cast("long").alias("late_dropped"))


def run_daily_revenue(stream: DataFrame, out: str, lateness_days: int = 7, available_now: bool = True):
    writer = (stream.writeStream.foreachBatch(lambda df, bid: revenue_batch(df, bid, out, lateness_days))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    """The result over the whole stream so far: every (date, store) with a
    clean row, with counted units, revenue and rows and the late rows dropped,
    including rows that arrived after their window was appended."""
    return _sum_partials(spark.read.schema(_SUMS).parquet(f"{out}/partials"))


def finalised_windows(spark: SparkSession, out: str) -> DataFrame:
    """Windows as appended when they closed (each exactly once)."""
    return spark.read.schema(_SUMS).parquet(f"{out}/windows")
