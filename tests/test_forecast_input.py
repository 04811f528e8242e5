"""Forecasts read the raw sales once: later steps start from the written daily demand."""

from pyspark.sql import functions as F

from shelfwise import catalog, schemas


def test_holdout_split_starts_from_written_daily_demand(spark, scratch):
    known = {"transaction_id": F.col("id"), "date": F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")),
             "store_id": F.lit("S1"), "product_id": F.lit("P1"), "quantity": F.col("id") % 9, "selling_price": F.lit(2)}
    spark.range(200).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.SOURCE_SCHEMAS["fact_sales"]]) \
        .write.parquet(f"{scratch}/fact_sales.parquet")
    split = catalog._split(spark, scratch)
    assert "parquet" not in split._jdf.queryExecution().executedPlan().toString()
    assert {r.split: r["count"] for r in split.groupBy("split").count().collect()} == {"train": 110, "test": 60}
