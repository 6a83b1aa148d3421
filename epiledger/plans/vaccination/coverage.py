"""Vaccination coverage: fully vaccinated people as a share of the country file's population."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    year,
)

from epiledger.functions.measures import PER_CENT, per_capita
from epiledger.operators.latest import max_subquery
from epiledger.operators.ranking import with_running_totals
from epiledger.plans.inputs import (
    FULLY_VACCINATED,
    get_daily_readings,
    filter_populated_countries,
    get_latest_readings,
)
from epiledger.scratch import checkpoint_dataframe


def with_coverage(
    countries: DataFrame, vaccinations: DataFrame, as_of: date
) -> DataFrame:
    """Add each country's latest reading on or before ``as_of`` and an uncapped ``coverage_pct``."""
    readings = get_latest_readings(vaccinations, as_of).withColumnRenamed(
        "location", "country"
    )
    return countries.join(readings, "country", "left").withColumn(
        "coverage_pct", coverage_pct()
    )


def get_countries_with_coverage(
    countries: DataFrame, vaccinations: DataFrame, as_of: date
) -> DataFrame:
    """Return coverage for countries with a positive population and a vaccination reading."""
    country_coverage = with_coverage(
        filter_populated_countries(countries), vaccinations, as_of
    )
    return country_coverage.filter(col(FULLY_VACCINATED).isNotNull())


def coverage_pct() -> Column:
    """Return the fully vaccinated count as a percentage of ``population``."""
    return per_capita(FULLY_VACCINATED, "population", PER_CENT)


def milestones(
    countries: DataFrame,
    vaccinations: DataFrame,
    thresholds_pct: Sequence[int] = (30, 50, 80),
) -> DataFrame:
    """Return when each country first reached each threshold, and days since its first reading."""

    def build_milestone(threshold: int) -> Column:
        meets_threshold = col(FULLY_VACCINATED) * PER_CENT >= float(threshold) * col(
            "population"
        )
        reached_on = F.min(when(meets_threshold, col("date")))
        return struct(
            lit(threshold).alias("threshold_pct"),
            reached_on.alias("reached_on"),
            datediff(reached_on, F.min("date")).alias("days_taken"),
        )

    return (
        _join_country_readings(countries, vaccinations)
        .groupBy("country")
        .agg(
            array(*[build_milestone(threshold) for threshold in thresholds_pct]).alias(
                "milestones"
            )
        )
        .select("country", inline("milestones"))
    )


def compute_regional_coverage(
    countries: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Compute month-end coverage per region, over the countries that have reported by then."""
    month = col("month")
    monthly = checkpoint_dataframe(
        _join_country_readings(countries, vaccinations)
        .withColumn("month", year("date") * 12 + F.month("date"))
        .groupBy("country", "region", "population", month)
        .agg(
            F.max("date").alias("date"),
            max_by(FULLY_VACCINATED, "date").alias(FULLY_VACCINATED),
        )
    )
    next_month = lead(month).over(Window.partitionBy("country").orderBy(month))
    fill_end_month = coalesce(col("next_month") - 1, max_subquery(monthly, "month"))
    return (
        monthly.withColumn("next_month", next_month)
        .withColumn("months_held", fill_end_month - month)
        .withColumn("age", explode(sequence(lit(0), "months_held")))
        .groupBy("region", last_day(add_months("date", "age")).alias("month_end"))
        .agg(
            count("*").alias("countries"),
            F.sum("population").alias("population"),
            F.sum(FULLY_VACCINATED).alias(FULLY_VACCINATED),
        )
        .withColumn("coverage_pct", coverage_pct())
    )


def allocate_courses(country_coverage: DataFrame, supply_pct: float = 5) -> DataFrame:
    """Allocate courses for ``supply_pct`` of the total population to maximize minimum coverage.

    Uses water-filling: every country below ``floor_pct`` is raised exactly to it. Spreading the
    supply over the k least covered countries gives a candidate floor. Adding the next country
    lowers that floor as long as its coverage is below it, so ``floor_pct`` is the minimum over k.
    """
    population = col("population").cast("double")
    running_totals = with_running_totals(
        country_coverage.select("country", "population", "coverage_pct"),
        ["coverage_pct", "country"],
        {
            "people_so_far": population,
            "coverage_so_far": population * col("coverage_pct"),
        },
    )
    supply = supply_pct * max_subquery(running_totals, "people_so_far")
    candidate_floor = (col("coverage_so_far") + supply) / col("people_so_far")
    floor_pct = (
        running_totals.select(candidate_floor.alias("level"))
        .agg(F.min("level"))
        .scalar()
    )
    shortfall_pct = greatest(col("floor_pct") - col("coverage_pct"), lit(0.0))
    return running_totals.select(
        "country", "population", "coverage_pct", floor_pct.alias("floor_pct")
    ).withColumn("courses", population * shortfall_pct / PER_CENT)


def _join_country_readings(countries: DataFrame, vaccinations: DataFrame) -> DataFrame:
    readings = get_daily_readings(vaccinations).withColumnRenamed("location", "country")
    return readings.join(filter_populated_countries(countries), "country")
