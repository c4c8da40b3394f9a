"""Bivariate aggregates that return null for a constant series, not an error or numerical noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variation(column: str) -> Column:
    """Return whether `column` has at least two distinct values.

    Compares min and max, because the computed variance of a constant is not reliably zero.
    """
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two columns, which must not contain nulls."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y), clamp(coefficient, 1.0))


def slope(x: str, y: str) -> Column:
    """Return the least-squares regression slope of `y` on `x`."""
    return F.when(has_variation(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def clamp(value: Column, limit: float) -> Column:
    """Clamp `value` to `[-limit, limit]`, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
