"""Numeric column helpers with the null and rounding rules of the features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r4(col: Column, places: int = 4) -> Column:
    """Round half to even at ``places`` decimals, as ``rint(x * 10^p) / 10^p``.

    ``bround`` rounds the decimal text of a double, which differs from the
    binary value on many ties; scaling then ``rint`` matches NumPy.  Adding
    0.0 turns a negative zero into zero.  NULL stays NULL.
    """
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(col.isNull(), F.lit(None)).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL, so that comparisons and ``coalesce`` treat it as missing."""
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def zero_fill(col: Column) -> Column:
    """NULL or NaN becomes 0.0 (the zero fill of the feature matrix)."""
    return F.coalesce(nan_to_null(col.cast("double")), F.lit(0.0))


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL divisor, also under ANSI mode."""
    return F.try_divide(num.cast("double"), den.cast("double"))
