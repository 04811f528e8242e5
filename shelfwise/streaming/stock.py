"""Streaming stockout alerts and the current-stock table.

Both merge micro-batches with ``foreachBatch`` and can be stopped and restarted.
An alert is new if no earlier batch wrote one for the same snapshot; only stored
alerts of the batch's own days are compared, so late snapshots still raise
theirs and no state grows with the stream.

The current-stock table is merged per micro-batch: each batch's latest
snapshot per store-product is merged with the previous version. Two versions
take turns on disk, so a replayed batch rewrites its own version and storage
stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.operators.quality import PAIR, STOCK_KEY
from shelfwise.plans.storage import exists
from shelfwise.streaming.sales import PARTITIONS, not_written_before, write_batch

SNAPSHOT_COLUMNS = [f.name for f in schemas.FACT_INVENTORY.fields]
ALERT_COLUMNS = [*STOCK_KEY, "opening_stock", "sold", "closing_stock"]
ALERTS = T.StructType([schemas.FACT_INVENTORY[c] for c in ALERT_COLUMNS] + PARTITIONS)
CURRENT = T.StructType(schemas.FACT_INVENTORY.fields + [T.StructField("merged_batch", T.LongType())])


def inventory_stream(spark: SparkSession, folder: str, pattern: str = "fact_inventory*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Stock snapshots in ``folder`` as a stream; a table may be one file or a folder of part files."""
    reader = spark.readStream.schema(schemas.FACT_INVENTORY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def alert_batch(snapshots: DataFrame, batch_id: int, out: str) -> None:
    """Write one alert per (date, store, product) whose snapshot is flagged and has
    no alert yet; a NULL flag raises none and a repeated snapshot raises one."""
    alerts = snapshots.filter(F.col("stockout_flag")).dropDuplicates(STOCK_KEY).select(*ALERT_COLUMNS)
    write_batch(not_written_before(alerts, batch_id, {f"{out}/alerts": ALERTS}, STOCK_KEY), f"{out}/alerts", batch_id)


def run_stockout_alerts(stream: DataFrame, out: str, available_now: bool = True):
    writer = (stream.writeStream.foreachBatch(lambda df, bid: alert_batch(df, bid, out))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def alerts_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{out}/alerts").select(*ALERT_COLUMNS)


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge snapshots into a table keyed by (store, product): a snapshot
    replaces the stored row only if its date is later. The batch is first
    reduced to its latest snapshot per key (a partial aggregate)."""
    latest = (updates.groupBy(*PAIR).agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), "date").alias("s"))
              .select("s.*"))
    if current is None:
        return latest
    cur = current.select(*SNAPSHOT_COLUMNS).alias("cur")
    new = latest.alias("new")
    joined = cur.join(new, [F.col("cur.store_id") == F.col("new.store_id"),
                            F.col("cur.product_id") == F.col("new.product_id")], "full_outer")
    take_new = F.col("cur.store_id").isNull() | (
        F.col("new.store_id").isNotNull() & F.coalesce(F.col("new.date") > F.col("cur.date"), F.lit(False)))
    return joined.select(*[F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"cur.{c}")).alias(c)
                           for c in SNAPSHOT_COLUMNS])


def _version(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of the table, of those merged before a batch if given."""
    versions = [spark.read.schema(CURRENT).parquet(path) for path in (f"{out}/current/0", f"{out}/current/1")
                if exists(spark, f"{path}/_SUCCESS")]
    merged = [(row[0], df) for df in versions if (row := df.select("merged_batch").first())]
    merged = [(batch, df) for batch, df in merged if before is None or batch < before]
    return max(merged, key=lambda version: version[0])[1] if merged else None


def upsert_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    merged = merge_latest(_version(batch.sparkSession, out, before=batch_id), batch)
    merged.withColumn("merged_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/current/{batch_id % 2}")


def run_snapshot_upsert(stream: DataFrame, out: str, available_now: bool = True):
    writer = (stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, out))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_stock(spark: SparkSession, out: str) -> DataFrame:
    current = _version(spark, out)
    current = spark.createDataFrame([], CURRENT) if current is None else current
    return current.select(*PAIR, *[c for c in SNAPSHOT_COLUMNS if c not in PAIR])
