"""Streams stopped part-way and restarted end with the batch results."""

import os

import pyarrow.parquet as pq
import pyarrow.compute as pc

from shelfwise import catalog
from shelfwise.operators import quality
from shelfwise.sources import tables
from shelfwise.streaming import sales as sales_stream
from shelfwise.streaming import stock as stock_stream


def _split_by(path, column, parts, dest, prefix):
    """Cut a table into ``parts`` files in ``column`` order, as arrivals."""
    table = pq.read_table(path)
    table = table.take(pc.sort_indices(table, [(column, "ascending")])) if column else table
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"{prefix}_{i:02d}.parquet"))


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_sales_ingest_restart_equals_clean_sales(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    incoming = os.path.join(scratch, "incoming")
    _split_by(os.path.join(src, "fact_sales.parquet"), "loaded_at", 4, os.path.join(scratch, "all"), "fact_sales")
    os.makedirs(incoming)
    out = os.path.join(scratch, "out")
    files = sorted(os.listdir(os.path.join(scratch, "all")))
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(os.path.join(scratch, "all", f), os.path.join(incoming, f))
        q = sales_stream.run_sales_ingest(sales_stream.raw_sales_stream(spark, incoming, files_per_batch=1), out)
        q.awaitTermination()
    got = sales_stream.clean_table(spark, out)
    expected = quality.clean_sales(tables.load(spark, src, "fact_sales"))
    assert _multiset(got) == _multiset(expected)
    # every quarantined key is a first copy that failed a check
    bad = sales_stream.quarantine_table(spark, out)
    assert bad.filter("reason is null").count() == 0


def test_daily_revenue_stream_matches_batch_rule(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    _split_by(os.path.join(src, "fact_sales.parquet"), "loaded_at", 3, os.path.join(scratch, "in"), "fact_sales")
    out = os.path.join(scratch, "rev")
    sales_stream.run_daily_revenue(sales_stream.raw_sales_stream(spark, os.path.join(scratch, "in"),
                                                                 files_per_batch=1), out).awaitTermination()
    got = sales_stream.daily_revenue(spark, out)
    clean = quality.clean_sales(tables.load(spark, src, "fact_sales"))
    clean.createOrReplaceTempView("clean_rows")
    expected = spark.sql("""
        SELECT date, store_id,
               coalesce(sum(CASE WHEN loaded_at < to_timestamp(date_add(date, 8)) THEN quantity END), 0) AS units,
               coalesce(sum(CASE WHEN loaded_at < to_timestamp(date_add(date, 8)) THEN revenue END), 0) AS revenue,
               count(CASE WHEN loaded_at < to_timestamp(date_add(date, 8)) THEN 1 END) AS rows,
               count(CASE WHEN loaded_at >= to_timestamp(date_add(date, 8)) THEN 1 END) AS late_dropped
        FROM clean_rows GROUP BY date, store_id""")
    assert _multiset(got) == _multiset(expected)
    windows = sales_stream.finalised_windows(spark, out)
    assert windows.count() == windows.select("date", "store_id").distinct().count()


def test_stockout_alerts_once_across_restart(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    _split_by(os.path.join(src, "fact_inventory.parquet"), None, 3, os.path.join(scratch, "all"), "fact_inventory")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out = os.path.join(scratch, "alerts")
    files = sorted(os.listdir(os.path.join(scratch, "all")))
    for batch in (files[:1], files[1:]):
        for f in batch:
            os.link(os.path.join(scratch, "all", f), os.path.join(incoming, f))
        stock_stream.run_stockout_alerts(stock_stream.inventory_stream(spark, incoming), out).awaitTermination()
    got = stock_stream.alerts_table(spark, out)
    inv = tables.load(spark, src, "fact_inventory")
    expected = (inv.filter("stockout_flag = true").dropDuplicates(["date", "store_id", "product_id"])
                .select("date", "store_id", "product_id", "opening_stock", "sold", "closing_stock"))
    assert _multiset(got) == _multiset(expected)


def test_snapshot_upsert_equals_latest_stock(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    _split_by(os.path.join(src, "fact_inventory.parquet"), None, 3, os.path.join(scratch, "in"), "fact_inventory")
    out = os.path.join(scratch, "current")
    stock_stream.run_snapshot_upsert(stock_stream.inventory_stream(spark, os.path.join(scratch, "in"),
                                                                   files_per_batch=1), out).awaitTermination()
    got = stock_stream.current_stock(spark, out).select("store_id", "product_id", "date", "closing_stock")
    expected = catalog.latest_stock(spark, src)
    assert _multiset(got) == _multiset(expected)


def _sale(key, day, arrived, price=5, quantity=2):
    from datetime import date, datetime
    from decimal import Decimal
    return (key, date(2025, 1, day), "S1", "P1", quantity, Decimal(price), None, Decimal(10), Decimal(1), Decimal(9), "",
            datetime.fromisoformat(arrived))


def test_batches_without_rejects_or_rows_and_other_time_zones(spark, scratch):
    from shelfwise import schemas
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    table = os.path.join(folder, "fact_sales.parquet")  # a table stored as a folder of part files
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        # made-up sales: none is rejected first, then none at all, then a repeat, a bad price and a late row
        for rows in ([_sale(1, 1, "2025-01-02T00:00:00")], [], [_sale(1, 1, "2025-01-03T00:00:00"), _sale(2, 1, "2025-01-03T00:00:00", 0),
                                                               _sale(3, 1, "2025-01-20T00:00:00")]):
            spark.createDataFrame(rows, schemas.RAW_SALES).coalesce(1).write.mode("append").parquet(table)
            sales_stream.run_daily_revenue(sales_stream.raw_sales_stream(spark, folder, files_per_batch=1), out).awaitTermination()
        (row,) = sales_stream.daily_revenue(spark, out).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["units"], row["rows"], row["late_dropped"]) == (2, 1, 1)
    assert sales_stream.quarantine_table(spark, f"{out}/sales").count() == 1


def test_streams_read_files_and_folders_alike(spark, data_root, scratch):
    single = os.path.join(data_root, "sf0.001")
    for name in ("fact_sales", "fact_inventory"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    from shelfwise.plans import catalog as jobs
    for job in (jobs.sales_stream_ingest, jobs.daily_revenue_stream, jobs.stockout_alert_stream, jobs.stock_snapshot_upsert):
        assert _multiset(job(spark, scratch)) == _multiset(job(spark, single))
