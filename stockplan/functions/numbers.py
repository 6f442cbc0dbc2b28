"""Null-aware arithmetic used by the stock and ordering formulas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL, so it can never pass a ``> 0`` test or poison an average."""
    return F.when(~F.isnan(col), col)


def whole_units(col: Column) -> Column:
    """Null and NaN become 0, then the value is truncated toward zero to a long."""
    return F.coalesce(nan_to_null(col.cast("double")), F.lit(0.0)).cast("long")


def truncate_long(col: Column) -> Column:
    """Truncate toward zero to a long; null, NaN and out-of-range values give null."""
    return col.try_cast("long")


def row_sum(cols: Sequence[Column]) -> Column:
    """Add across columns, a null operand counting as 0."""
    out = F.lit(0)
    for c in cols:
        out = out + F.coalesce(c, F.lit(0))
    return out


def strict_sum(cols: Sequence[Column]) -> Column:
    """Add across columns; null when any operand is null."""
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def ratio(a: Column, b: Column) -> Column:
    """a / b as a double; null when b is 0 or either side is null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def percentage_weight(y: Column) -> Column:
    """Weight of a percentage error: 1 / y², or 0 when y is 0."""
    y = y.cast("double")
    return F.when(y == 0, F.lit(0.0)).otherwise(F.lit(1.0) / (y * y))
