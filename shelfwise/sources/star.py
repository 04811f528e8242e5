"""Staging sales into the declared table and registering the star schema for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.sources.tables import conform

def load_sales(clean: DataFrame) -> DataFrame:
    """Stage clean sales: declared types, an empty promotion id becomes NULL, and
    transaction ids are replaced by new ones. Those are unique but follow the
    partitions, so write the result before reading it more than once."""
    staged = clean.withColumns({"promotion_id": F.nullif(F.col("promotion_id"), F.lit("")),
                                "transaction_id": F.monotonically_increasing_id()})
    return conform(staged, "fact_sales")


def register_star(spark: SparkSession, tables: dict[str, DataFrame], views: dict[str, DataFrame]) -> DataFrame:
    """Register tables and views under their names, replacing earlier ones, and
    return one (name, kind, rows) row per name."""
    parts = []
    for kind, frames in (("table", tables), ("view", views)):
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
            parts.append(spark.table(name).agg(F.count(F.lit(1)).cast("long").alias("rows"))
                         .select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_columns(table: str) -> list[str]:
    return [f.name for f in schemas.DECLARED_SCHEMAS[table].fields]
