"""Loading the star schema from CSV extracts with header lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans.load import PARENT_ORDER
from shelfwise.plans.storage import stage
from shelfwise.sources.star import load_sales
from shelfwise.sources.tables import conform, read_table


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, filled values, exact number of different values, and characters of text.

    All columns are counted in one pass over the table.
    """
    counts, cells = [F.count(F.lit(1)).alias("rows")], []
    for i, field in enumerate(df.schema.fields):
        column, is_text = F.col(f"`{field.name}`"), isinstance(field.dataType, T.StringType)
        counts += [F.count(column).alias(f"filled{i}"), F.count_distinct(column).alias(f"distinct{i}")]
        counts += [F.coalesce(F.sum(F.char_length(column)), F.lit(0)).alias(f"characters{i}")] if is_text else []
        cells.append(F.struct(F.lit(field.name).alias("column_name"), F.col("rows"), F.col(f"filled{i}").alias("filled"),
                              F.col(f"distinct{i}").alias("distinct_values"),
                              (F.col(f"characters{i}") if is_text else F.lit(None)).cast("long").alias("characters")))
    return df.agg(*counts).select(F.inline(F.array(*cells)))


def load_extracts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load every table from ``folder``/{table} and write it to ``out``/{table}; returns a profile of the loaded columns.

    Columns are matched by header name, every text survives as it is, and a value
    that does not fit its declared type fails the load. In sales an empty promotion
    id becomes NULL, and transaction ids are replaced by new ones.
    """
    profiles = []
    for table in PARENT_ORDER:
        rows = read_table(spark, f"{folder}/{table}", table, fmt="csv")
        loaded = stage(load_sales(rows) if table == "fact_sales" else conform(rows, table), f"{out}/{table}")
        profiles.append(profile_columns(loaded).select(F.lit(table).alias("table_name"), "*"))
    result = profiles[0]
    for profile in profiles[1:]:
        result = result.unionByName(profile)
    return result
