"""Rates, ratios and statistics that return null when undefined."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    get,
    greatest,
    least,
    lit,
    nanvl,
    shiftright,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

from epiledger.functions.columns import ColumnOrName, all_of, as_column

PER_CENT = 100
PER_100K = 100_000
PER_MILLION = 1_000_000


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN passes null checks and sorts above every number."""
    return nanvl(value, lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def all_finite(values: Iterable[ColumnOrName]) -> Column:
    """Return whether all values are non-null and finite."""
    return all_of(is_finite(value) for value in values)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = as_column(value)
    return when(value > 0, value)


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def per_capita(
    count: ColumnOrName, population: ColumnOrName, per: int = PER_100K
) -> Column:
    """Return the rate for every ``per`` people, or null if the population is zero."""
    return try_divide(count, population) * per


def pearson(col1: ColumnOrName, col2: ColumnOrName) -> Column:
    """Compute the Pearson correlation as an aggregate over rows where both values are non-null.

    Returns null for a constant column, where Spark's ``corr`` raises in ANSI mode or returns
    floating-point noise.
    """
    col1, col2 = as_column(col1), as_column(col2)
    x = when(col2.isNotNull(), col1)
    y = when(col1.isNotNull(), col2)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, nan_to_null(correlation))


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a null-free array, averaging the middle two values for even sizes."""
    ordered = sort_array(values)
    size = F.size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2
