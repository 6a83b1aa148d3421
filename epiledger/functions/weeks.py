"""ISO week helpers for ``YYYY-WW`` labels and epoch week numbers, which do not reset each year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    make_date,
    substring,
    unix_date,
    weekofyear,
    when,
)

from epiledger.functions.columns import ColumnOrName, as_column

# Week 0 contains 1970-01-01, a Thursday, so the Thursday of week n is epoch day 7n.
_MONDAY_TO_THURSDAY = 3


def date_to_week_label(day: date) -> str:
    """Return the ISO week label for a date, e.g. ``2020-53`` for 2021-01-01."""
    year, week, _ = day.isocalendar()
    return f"{year:04d}-{week:02d}"


def date_to_week_number(day: ColumnOrName) -> Column:
    """Return the epoch week number for a date column."""
    return floor((unix_date(day) + _MONDAY_TO_THURSDAY) / 7).cast("int")


def parse_week_label(label: ColumnOrName) -> Column:
    """Parse ``YYYY-WW`` to an epoch week number, or null if invalid (``2021-7``, ``2021-53``)."""
    label = as_column(label)
    year = substring(label, 1, 4).try_cast("int")
    week_of_year = substring(label, 6, 2).try_cast("int")
    # 4 January is always in ISO week 1, and a week belongs to the year of its Thursday.
    week = date_to_week_number(make_date(year, lit(1), lit(4))) + week_of_year - 1
    is_well_formed = label.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}\z")
    return when(is_well_formed & (F.year(_thursday(week)) == year), week)


def format_week_label(week: ColumnOrName) -> Column:
    """Format an epoch week number as a ``YYYY-WW`` label."""
    thursday = _thursday(week)
    year = lpad(F.year(thursday).cast("string"), 4, "0")
    return concat(year, lit("-"), lpad(weekofyear(thursday).cast("string"), 2, "0"))


def year_week(day: ColumnOrName) -> Column:
    """Return the ``YYYY-WW`` label for a date column."""
    return format_week_label(date_to_week_number(day))


def week_start_date(week: ColumnOrName) -> Column:
    """Return the first day (Monday) of an epoch week."""
    return date_sub(_thursday(week), _MONDAY_TO_THURSDAY)


def week_end_date(week: ColumnOrName) -> Column:
    """Return the last day (Sunday) of an epoch week."""
    return date_add(week_start_date(week), 6)


def value_at_week_offset(
    value: ColumnOrName, offset: int, window: WindowSpec
) -> Column:
    """Return the value exactly ``offset`` calendar weeks later, or earlier if negative.

    Unlike ``lag``, returns null if that week is missing. ``window`` must be ordered by epoch week.
    """
    return F.max(value).over(window.rangeBetween(offset, offset))


def _thursday(week: ColumnOrName) -> Column:
    return date_from_unix_date(as_column(week) * 7)
