"""Generic helpers for columns of any type."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type, which can hold NaN."""
    return isinstance(field.dataType, DoubleType | FloatType)


def is_missing(field: StructField) -> Column:
    """Return whether the field is null or NaN. Empty strings do not count as missing."""
    column = col(field.name)
    return column.isNull() | isnan(column) if is_floating(field) else column.isNull()


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as a comma-separated string, in mapping order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
