"""Global positions and running totals without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Both helpers here split the order into levels: totals per coarse group are small
tables whose running offsets are cheap, and the fine ordering runs in a window
partitioned by the coarse group, so each task holds one group only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def sequence_positions(df: DataFrame, order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ascending ``order_cols`` order.

    ``order_cols`` must identify rows uniquely. The first column should be coarse
    and bounded (a date): its per-value counts are accumulated in one small
    window. The second level counts (first, second) groups and accumulates them
    within each first-column value; rows are numbered within (first, second).
    """
    order_cols = list(order_cols)
    c0 = order_cols[0]
    level1 = order_cols[:2]
    rest = order_cols[2:] if len(order_cols) > 2 else order_cols[1:]

    per0 = df.groupBy(c0).agg(F.count(F.lit(1)).alias("_n0"))
    off0 = per0.select(
        c0, (F.sum("_n0").over(Window.orderBy(c0).rowsBetween(_UNBOUNDED, 0)) - F.col("_n0")).alias("_off0"))

    if len(order_cols) > 2:
        per1 = df.groupBy(*level1).agg(F.count(F.lit(1)).alias("_n1"))
        w1 = Window.partitionBy(c0).orderBy(order_cols[1]).rowsBetween(_UNBOUNDED, 0)
        off1 = per1.select(*level1, (F.sum("_n1").over(w1) - F.col("_n1")).alias("_off1"))
        numbered = df.withColumn(
            "_rn", F.row_number().over(Window.partitionBy(*level1).orderBy(*rest)))
        out = _null_safe_join(_null_safe_join(numbered, off0, [c0]), off1, level1)
        pos = F.col("_off0") + F.col("_off1") + F.col("_rn")
        return out.withColumn(name, pos.cast("long")).drop("_off0", "_off1", "_rn")

    numbered = df.withColumn("_rn", F.row_number().over(Window.partitionBy(c0).orderBy(*rest)))
    out = _null_safe_join(numbered, off0, [c0])
    return out.withColumn(name, (F.col("_off0") + F.col("_rn")).cast("long")).drop("_off0", "_rn")


def running_total(
    df: DataFrame,
    value: str,
    key: str,
    tiebreak: Sequence[str] = (),
    by: Sequence[str] = (),
    buckets: int | None = None,
    name: str = "running",
) -> DataFrame:
    """Add ``name`` = inclusive running sum of ``value`` in ascending (key, *tiebreak) order.

    Runs within each ``by`` group. Approximate quantiles of the numeric ``key``
    cut each group into about ``buckets`` ranges (default: the session's shuffle
    partitions, 64 at least); equal keys always share a range,
    so the result is exact whatever the cuts. Range totals are accumulated over a
    table of ``buckets`` rows per group, and the fine running sum is a window
    partitioned by range.
    """
    by = list(by)
    buckets = buckets or max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / buckets for i in range(1, buckets)]
    cuts_expr = F.percentile_approx(F.col(key).cast("double"), probs, 10000).alias("_cuts")
    if by:
        cuts = df.groupBy(*by).agg(cuts_expr)
        staged = _null_safe_join(df, cuts, by)
    else:
        staged = df.withColumn("_cuts", df.select(cuts_expr).scalar())
    keyc = F.col(key).cast("double")
    staged = staged.withColumn(
        "_bucket", F.size(F.filter(F.coalesce(F.col("_cuts"), F.array().cast("array<double>")),
                                   lambda c: c < keyc))).drop("_cuts")
    grp = by + ["_bucket"]
    totals = staged.groupBy(*grp).agg(F.sum(value).alias("_bt"))
    wb = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("_bucket")
    offsets = totals.select(*grp, (F.sum("_bt").over(wb.rowsBetween(_UNBOUNDED, 0)) - F.col("_bt")).alias("_boff"))
    win = Window.partitionBy(*grp).orderBy(F.col(key), *[F.col(t) for t in tiebreak]).rowsBetween(_UNBOUNDED, 0)
    within = staged.withColumn("_within", F.sum(value).over(win))
    out = _null_safe_join(within, offsets, grp)
    return out.withColumn(name, F.col("_boff") + F.col("_within")).drop("_bucket", "_boff", "_within")


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` in ``order`` (row_number = 1).

    Catalyst turns the rank filter into a per-partition group limit before the
    shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
