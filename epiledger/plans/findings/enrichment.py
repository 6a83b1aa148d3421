"""Join country attributes, case counts and vaccinations on the exact country name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, try_divide, when

from epiledger.functions.measures import positive_or_null, per_capita
from epiledger.functions.weeks import week_end_date
from epiledger.operators.latest import asof_join
from epiledger.plans.inputs import (
    CASES,
    DEATHS,
    filter_valid_weeks,
    get_daily_readings,
    filter_populated_countries,
    get_latest_totals,
)
from epiledger.plans.vaccination.coverage import coverage_pct, with_coverage


def with_totals(countries: DataFrame, weekly: DataFrame) -> DataFrame:
    """Add each country's latest ``cases`` and ``deaths``, ``cases_per_100k`` and ``fatality``."""
    return countries.join(get_latest_totals(weekly), "country", "left").withColumns(
        {
            "cases_per_100k": per_capita(CASES, "population"),
            "fatality": try_divide(DEATHS, CASES),
        }
    )


def enrich_countries(
    countries: DataFrame, weekly: DataFrame, vaccinations: DataFrame, as_of: date
) -> DataFrame:
    """Add the latest totals and coverage to every country. Missing values remain null."""
    return with_coverage(with_totals(countries, weekly), vaccinations, as_of)


def build_outcomes(
    countries: DataFrame, weekly: DataFrame, vaccinations: DataFrame, as_of: date
) -> DataFrame:
    """Enrich populated countries for analysis. ``fatality`` is null unless cases are positive."""
    enriched = enrich_countries(
        filter_populated_countries(countries), weekly, vaccinations, as_of
    )
    return enriched.withColumn("fatality", col(DEATHS) / positive_or_null(CASES))


def pivot_cases_and_deaths(weekly: DataFrame, measure: str) -> DataFrame:
    """Pivot ``measure`` into cases and deaths for each country and ISO week with a cases row."""
    indicator = col("indicator")
    return (
        filter_valid_weeks(weekly.filter(indicator.isin(CASES, DEATHS)))
        .groupBy("country", "year_week", "week")
        .agg(
            F.max(when(indicator == CASES, col(measure))).alias(CASES),
            F.max(when(indicator == DEATHS, col(measure))).alias(DEATHS),
            bool_or(indicator == CASES).alias("has_cases"),
        )
        .filter("has_cases")
        .drop("has_cases")
    )


def with_weekly_coverage(
    weeks: DataFrame, countries: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Add country attributes and coverage as of each Sunday, keeping only populated countries."""
    readings = get_daily_readings(vaccinations).withColumnsRenamed(
        {"location": "country", "date": "reading_date"}
    )
    return (
        asof_join(weeks, readings, "country", week_end_date("week"), "reading_date")
        .join(filter_populated_countries(countries), "country")
        .withColumn("coverage_pct", coverage_pct())
    )


def build_weekly_panel(
    countries: DataFrame, weekly: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Return each country's cumulative totals, fatality and coverage as of each week's end."""
    totals = pivot_cases_and_deaths(weekly, "cumulative_count")
    return with_weekly_coverage(totals, countries, vaccinations).select(
        "country",
        "year_week",
        "region",
        "gdp__per_capita",
        CASES,
        DEATHS,
        per_capita(CASES, "population").alias("cases_per_100k"),
        (col(DEATHS) / positive_or_null(CASES)).alias("fatality"),
        "reading_date",
        "coverage_pct",
    )
