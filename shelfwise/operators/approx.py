"""Approximate summaries for fast distribution and assortment views at scale.

Quantiles use mergeable Greenwald-Khanna summaries; distinct counts use a
two-stage aggregate. Partial results combine map-side and no group's values are
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_quantity_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: row count and approximate 5/25/50/75/95% quantiles of daily
    units. Every reported value occurs in the data; its rank error is at most
    1/accuracy of the product's rows."""
    q = F.percentile_approx("quantity", list(QUANTILES), accuracy)
    out = sales.filter(F.col("quantity").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    names = ["q05", "q25", "q50", "q75", "q95"]
    return out.select("product_id", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_assortment_breadth(sales: DataFrame) -> DataFrame:
    """Distinct products sold per store and month, with the row count.

    Counted exactly with a two-stage aggregate: (store, month, product) triples
    are deduplicated map-side and shuffled once, which costs about what
    shuffling HyperLogLog sketches would, since the triples are far fewer than
    the sales rows, and it keeps small counts exact.
    """
    month = F.trunc("date", "month")
    triples = sales.groupBy("store_id", month.alias("month"), "product_id").agg(F.count(F.lit(1)).alias("_r"))
    return triples.groupBy("store_id", "month").agg(
        F.count("product_id").cast("long").alias("products"),
        F.sum("_r").cast("long").alias("rows"))
