"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they stay inside whole-stage
codegen; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional point and fraction
# (or a point and fraction alone), optional exponent, with ASCII spaces allowed
# around it. Text such as '2,500', '1.2.3' or 'Infinity' does not match.
DECIMAL_TEXT_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_token(c: Column, tokens: Iterable[str]) -> Column:
    """True when the whole cell equals one of ``tokens`` exactly."""
    return c.isin(list(tokens))


def nullify_tokens(c: Column, tokens: Iterable[str]) -> Column:
    return F.when(is_token(c, tokens), F.lit(None).cast(T.StringType())).otherwise(c)


def nullify_zero(c: Column, dtype: T.DataType) -> Column:
    return F.when(c == 0, F.lit(None).cast(dtype)).otherwise(c)


def is_decimal_text(c: Column) -> Column:
    """True for null or for text that reads as a decimal number."""
    return c.isNull() | c.rlike(DECIMAL_TEXT_PATTERN)


def parse_decimal(c: Column) -> Column:
    """Text to double after trimming ASCII spaces; null stays null."""
    return F.trim(c).try_cast(T.DoubleType())


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or null when the denominator is zero or null."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast(T.DoubleType())).otherwise(num / den)


def pearson(x: Column, y: Column) -> Column:
    """Pearson coefficient over rows where both are known; null if either is constant.

    Built from Spark's numerically stable central-moment aggregates rather than
    raw power sums, so large prices do not cancel catastrophically.
    """
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x.cast("double"))
    yy = F.when(both, y.cast("double"))
    sx = F.stddev_samp(xx)
    sy = F.stddev_samp(yy)
    cov = F.covar_samp(xx, yy)
    return F.when((F.count(xx) < 2) | (sx == 0) | (sy == 0), F.lit(None).cast("double")).otherwise(
        cov / (sx * sy)
    )


def double_array(values: Iterable[float]) -> Column:
    """A constant array; one literal, which the optimizer folds, keeps long plans short."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                              T.FloatType, T.DoubleType, T.DecimalType))


def integral_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
