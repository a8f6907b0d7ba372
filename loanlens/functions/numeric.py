"""Numeric column expressions with explicit infinity and division rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POS_INF = float("inf")
NEG_INF = float("-inf")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_infinite(c: Column) -> Column:
    return c.isin(POS_INF, NEG_INF)


def finite_or_null(c: Column) -> Column:
    """NULL in place of +/-Infinity and NaN."""
    return F.when(~is_infinite(c) & ~F.isnan(c), c)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~is_infinite(c) & ~F.isnan(c)


def divide(a: Column, b: Column) -> Column:
    """a / b in double arithmetic; NULL when b is 0 or either side is NULL."""
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def ratio_keep_inf(a: Column, b: Column) -> Column:
    """a / b, where x/0 is a signed infinity and 0/0 is NULL."""
    a, b = a.cast("double"), b.cast("double")
    return (
        F.when(b != 0, a / b)
        .when((b == 0) & (a > 0), F.lit(POS_INF))
        .when((b == 0) & (a < 0), F.lit(NEG_INF))
    )


def floor_years(days: Column) -> Column:
    """floor(-days / 365) as a whole number, rounding toward negative infinity."""
    return F.floor(-days.cast("double") / F.lit(365.0)).cast("long")


def clip(c: Column, lower: float, upper: float) -> Column:
    """Clip to [lower, upper] keeping NULL as NULL (``least``/``greatest`` would not)."""
    return F.when(c < lower, F.lit(lower)).when(c > upper, F.lit(upper)).otherwise(c)


def seeded_hash(seed: int | str, *cols: Column | str) -> Column:
    """A reproducible pseudo-random 53-bit key for a row, fixed by ``seed``.

    Depends only on the row's values, never on partitioning or order, so a
    sample or split drawn with it is the same on every run and cluster size.
    The 53-bit range keeps it exact when handled as a double.
    """
    return F.xxhash64(F.lit(str(seed)), *cols).bitwiseAND(F.lit((1 << 53) - 1))
