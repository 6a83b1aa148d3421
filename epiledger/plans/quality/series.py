"""Time series checks and repair: inconsistent totals, gaps, spikes and invalid readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    size,
    when,
)

from epiledger.functions.measures import array_median, is_finite, nan_to_null
from epiledger.functions.weeks import format_week_label, value_at_week_offset
from epiledger.operators.latest import max_subquery
from epiledger.plans.inputs import FULLY_VACCINATED, by_week, filter_valid_weeks

_SERIES = ("country", "indicator")


def find_cumulative_mismatches(weekly: DataFrame) -> DataFrame:
    """Find weeks whose cumulative count is not the previous week's plus the weekly count."""
    total = col("cumulative_count")
    previous_total = col("previous_cumulative")
    return (
        filter_valid_weeks(weekly)
        .withColumn(
            "previous_cumulative", value_at_week_offset(total, -1, by_week(*_SERIES))
        )
        .select(*_SERIES, "year_week", "weekly_count", total, previous_total)
        .withColumn("difference", total - previous_total - col("weekly_count"))
        .withColumn("total_fell", total < previous_total)
        .filter(col("difference") != 0)
    )


def reporting_gaps(weekly: DataFrame) -> DataFrame:
    """Find runs of weeks with no count, from a series' first count to the table's last week.

    ``is_open`` flags a gap that reaches the table's last week: the series has stopped reporting.
    """
    max_week = max_subquery(
        filter_valid_weeks(weekly.select("year_week").distinct()), "week"
    )
    next_reported_week = lead("week").over(by_week(*_SERIES))
    reported_week = col("week")
    gap_end = col("last_silent")
    return (
        filter_valid_weeks(weekly)
        .filter(col("weekly_count").isNotNull())
        .withColumn("next_report", next_reported_week)
        .withColumn("last_silent", coalesce(col("next_report") - 1, max_week))
        .filter(gap_end > reported_week)
        .select(
            *_SERIES,
            format_week_label(reported_week + 1).alias("first_week"),
            format_week_label(gap_end).alias("last_week"),
            (gap_end - reported_week).alias("weeks"),
            col("next_report").isNull().alias("is_open"),
        )
    )


def repair_series(weekly: DataFrame) -> DataFrame:
    """Rebuild each series with consistent counts for every week from its first total to its last.

    Later values correct earlier ones, so a cumulative total is ``lowered`` to the smallest later
    total if it exceeds it. Weeks without a valid total are ``filled`` by linear interpolation, and
    the rest stay as ``published``. ``repaired_count`` is the week-over-week increase in the total
    and is never negative.
    """
    published_total, total, previous_total = map(
        col, ["cumulative_count", "total", "earlier_total"]
    )
    descending_window = Window.partitionBy(*_SERIES).orderBy(desc("week"))
    reported_week = col("week")
    calendar_week = col("each_week")

    def interpolate_total(week: Column) -> Column:
        fraction = (week - col("earlier_week")) / (reported_week - col("earlier_week"))
        return when(week == reported_week, total).otherwise(
            previous_total + (total - previous_total) * fraction
        )

    status = (
        when(calendar_week < reported_week, "filled")
        .when(total < published_total, "lowered")
        .otherwise("published")
    )
    week_range = sequence(
        coalesce(col("earlier_week") + 1, reported_week), reported_week
    )
    return (
        filter_valid_weeks(weekly)
        .filter(is_finite(published_total) & (published_total >= 0))
        .withColumn("total", F.min(published_total).over(descending_window))
        .withColumn("earlier_total", lead(total).over(descending_window))
        .withColumn("earlier_week", lead(reported_week).over(descending_window))
        .withColumn("each_week", explode(week_range))
        .select(
            *_SERIES,
            format_week_label(calendar_week).alias("year_week"),
            status.alias("status"),
            interpolate_total(calendar_week).alias("repaired_total"),
            (
                interpolate_total(calendar_week) - interpolate_total(calendar_week - 1)
            ).alias("repaired_count"),
        )
    )


def find_count_spikes(
    weekly: DataFrame,
    radius_weeks: int = 3,
    min_neighbours: int = 4,
    factor: float = 5,
    min_count: float = 50,
) -> DataFrame:
    """Find negative counts and counts above ``factor`` times the median of neighbouring weeks."""
    series_window = by_week(*_SERIES)
    weekly_count = col("weekly_count")
    neighbours = concat(
        collect_list(weekly_count).over(series_window.rangeBetween(-radius_weeks, -1)),
        collect_list(weekly_count).over(series_window.rangeBetween(1, radius_weeks)),
    )
    median = when(size("neighbours") >= min_neighbours, array_median("neighbours"))
    is_spike = (weekly_count >= min_count) & (
        weekly_count > factor * col("neighbour_median")
    )
    return (
        filter_valid_weeks(weekly)
        .filter(weekly_count.isNotNull())
        .withColumn("neighbours", neighbours)
        .withColumn("neighbour_median", median)
        .withColumn("kind", when(weekly_count < 0, "negative").when(is_spike, "spike"))
        .filter(col("kind").isNotNull())
        .select(*_SERIES, "year_week", "kind", weekly_count, "neighbour_median")
    )


def find_invalid_readings(vaccinations: DataFrame) -> DataFrame:
    """Find fully vaccinated counts that decrease or exceed the number of people with any dose."""
    reading = col(FULLY_VACCINATED)
    previous_reading = lag(reading).over(Window.partitionBy("location").orderBy("date"))
    violation_flags = {
        "fell": reading < col("previous_reading"),
        "exceeds_vaccinated": reading > col("people_vaccinated"),
    }
    return (
        vaccinations.dropna(subset=["location", "date"])
        .groupBy("location", "date")
        .agg(
            F.max(nan_to_null(reading)).alias(FULLY_VACCINATED),
            F.max(nan_to_null("people_vaccinated")).alias("people_vaccinated"),
        )
        .filter(reading.isNotNull())
        .withColumn("previous_reading", previous_reading)
        .select("location", "date", reading, "previous_reading", "people_vaccinated")
        .withColumns(
            {name: coalesce(flag, lit(False)) for name, flag in violation_flags.items()}
        )
        .filter(col("fell") | col("exceeds_vaccinated"))
    )
