"""Resample irregular vaccination readings to weekly or daily time series."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    max_by,
    sequence,
)

from epiledger.functions.weeks import (
    week_start_date,
    format_week_label,
    date_to_week_number,
    year_week,
)
from epiledger.plans.inputs import FULLY_VACCINATED, get_daily_readings


def build_reporting_calendar(vaccinations: DataFrame) -> DataFrame:
    """Return each reading date with its ISO week and the number of reporting locations."""
    daily_counts = (
        get_daily_readings(vaccinations)
        .groupBy("date")
        .agg(count("*").alias("locations"))
    )
    return daily_counts.select(
        "date", year_week("date").alias("year_week"), "locations"
    )


def get_weekly_readings(vaccinations: DataFrame) -> DataFrame:
    """Return the latest reading per location and ISO week, omitting weeks without readings."""
    return (
        get_daily_readings(vaccinations)
        .groupBy("location", date_to_week_number("date").alias("week"))
        .agg(
            count("*").cast("int").alias("days_reported"),
            F.max("date").alias("reading_date"),
            max_by(FULLY_VACCINATED, "date").alias(FULLY_VACCINATED),
        )
        .select(
            "location",
            format_week_label("week").alias("year_week"),
            week_start_date("week").alias("week_start"),
            "days_reported",
            "reading_date",
            FULLY_VACCINATED,
        )
    )


def forward_fill_daily(vaccinations: DataFrame, through: date) -> DataFrame:
    """Forward-fill each location's readings daily up to ``through``, with their age in days."""
    next_reading_date = lead("date").over(
        Window.partitionBy("location").orderBy("date")
    )
    fill_end_exclusive = coalesce(next_reading_date, lit(through + timedelta(days=1)))
    return (
        get_daily_readings(vaccinations.filter(col("date") <= through))
        .withColumn("days_held", datediff(fill_end_exclusive, "date"))
        .withColumn("days_stale", explode(sequence(lit(0), col("days_held") - 1)))
        .withColumn("date", date_add("date", "days_stale"))
        .select("location", "date", FULLY_VACCINATED, "days_stale")
    )
