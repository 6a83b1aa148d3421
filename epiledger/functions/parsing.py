"""Strict parsers for numeric and date strings. Malformed input returns null.

A plain cast is too lenient for the source files: it accepts ``1d`` and ``0x1p3`` as numbers and
``2021`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

from epiledger.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NAN_PATTERN = r"\A *NaN *\z"


def _cast_if_matches(text: ColumnOrName, pattern: str, sql_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(sql_type))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding spaces."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a double with an optional decimal point and exponent, ignoring surrounding spaces."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a number such as ``48,5``. Thousands separators, as in ``1.234,5``, yield null."""
    return parse_number(replace(text, lit(","), lit(".")))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def is_nan_literal(text: ColumnOrName) -> Column:
    """Return whether the string is ``NaN``, which some sources use for a missing number."""
    return as_column(text).rlike(_NAN_PATTERN)
