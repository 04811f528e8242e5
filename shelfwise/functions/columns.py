"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(20,0)"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, scale: int) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as a double.

    The division is done in decimals (18 fractional digits for integer inputs),
    so the rounding is that of the exact quotient rather than of a binary double.
    NULL when the denominator is 0 or NULL.
    """
    n, d = col_or_name(num), col_or_name(den)
    return F.round(F.try_divide(n.cast(_EXACT), d.cast(_EXACT)), scale).cast("double")


def round_money_ratio(num: Column | str, den: Column | str, scale: int) -> Column:
    """Ratio of two money sums (decimals), rounded half away from zero, as a double."""
    return F.round(F.try_divide(col_or_name(num), col_or_name(den)), scale).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded num / den as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_or_name(num).cast("double"), col_or_name(den).cast("double"))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round a double half away from zero to ``scale`` places (Spark's ``round``)."""
    return F.round(col_or_name(c), scale)


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def uniform01(seed: int, tag: str, *cols: Column | str) -> Column:
    """A deterministic pseudo-random double in [0, 1) from a seed, a tag and key columns.

    Depends only on the values, never on partitioning or row order, so the same
    seed and input always select the same rows.
    """
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[col_or_name(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
