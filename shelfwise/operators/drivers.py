"""What drives demand: one regression that separates discounts, weekends, holidays and months."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.trends import discounted_days

HOLIDAYS = ("01-26", "08-15", "10-02", "10-24", "11-01", "12-25")  # month and day
DRIVERS = {  # SQL expressions over a date and its discount d
    "discount": "d",
    "weekend": "dayofweek(date) IN (1, 7)",
    "holiday": f"date_format(date, 'MM-dd') IN {HOLIDAYS}",
} | {f"month_{month:02}": f"month(date) = {month}" for month in range(2, 13)}  # compared with January


def demand_drivers(demand: DataFrame, promotions: DataFrame, product: DataFrame) -> DataFrame:
    """Effect of each driver on demand, as a share of the product's usual day, with its standard error.

    An ordinary least-squares fit over all days of all products. Every product's
    demand is divided by its own mean, so that large products count no more than
    small ones. The fit needs only sums of products of the drivers, which are taken
    over one row per date and discount. Effects are NULL where the days can't tell
    the drivers apart, and errors where there are no more days than coefficients.
    """
    mean = F.avg("y").over(Window.partitionBy("product_id"))
    usual = discounted_days(demand, promotions, product).withColumn("mean", mean).where("mean != 0").withColumn("y", F.col("y") / F.col("mean"))
    groups = usual.groupBy("date", "d").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"), F.sum(F.col("y") * F.col("y")).alias("yy"))
    rows = groups.select("n", "y", "yy", F.lit(1.0).alias("base"), *[F.expr(driver).cast("double").alias(name) for name, driver in DRIVERS.items()])
    names = ["base", *DRIVERS]
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    sums = rows.agg(
        F.array(*[total(F.col("n") * F.col(a) * F.col(b)) for a, b in combinations_with_replacement(names, 2)]).alias("xx"),
        F.array(*[total(F.col("y") * F.col(name)) for name in names]).alias("xy"), total(F.col("yy")).alias("yy"),
        F.array(*[F.coalesce(F.sum(F.when(F.col(name) != 0, F.col("n"))), F.lit(0)) for name in DRIVERS]).alias("active"))

    @F.pandas_udf("array<struct<effect double, std_error double>>")
    def fitted(xx: pd.Series, xy: pd.Series, yy: pd.Series) -> pd.Series:
        found = []
        for products, targets, squares in zip(xx, xy, yy):
            size = len(targets)
            matrix = np.zeros((size, size))
            matrix[np.triu_indices(size)] = products
            matrix += np.triu(matrix, 1).T
            days, scale = matrix[0, 0], np.sqrt(np.diag(matrix))
            result = [{"effect": None, "std_error": None}] * (size - 1)
            if scale.all():
                scaled = matrix / np.outer(scale, scale)
                if np.linalg.eigvalsh(scaled)[0] > 1e-10:
                    inverse = np.linalg.inv(scaled) / np.outer(scale, scale)
                    effects = inverse @ targets
                    spread = max(squares - effects @ targets, 0.0) / (days - size) if days > size else None
                    result = [{"effect": float(effects[i]), "std_error": None if spread is None else float(np.sqrt(spread * inverse[i, i]))}
                              for i in range(1, size)]
            found.append(result)
        return pd.Series(found, dtype=object)

    names = F.array(*map(F.lit, DRIVERS))
    lines = sums.select(F.explode(F.arrays_zip(names.alias("driver"), F.col("active"), fitted("xx", "xy", "yy").alias("fit"))).alias("line"))
    return lines.select("line.driver", F.col("line.active").alias("active_days"), "line.fit.effect", "line.fit.std_error")
