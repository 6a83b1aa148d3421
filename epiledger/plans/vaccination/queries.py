"""Vaccination queries that run against a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epiledger.plans.dates import AS_OF
from epiledger.plans.inputs import get_current_countries
from epiledger.plans.vaccination import coverage, series
from epiledger.sources.datasets import Datasets


def date_to_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO week and number of reporting locations for each vaccination reading date."""
    return series.build_reporting_calendar(Datasets(spark, data_dir).vaccinations)


def vaccinations_by_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample vaccination readings to the ISO weeks used by the case counts."""
    return series.get_weekly_readings(Datasets(spark, data_dir).vaccinations)


def vaccination_daily_fill(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forward-fill vaccination readings into a daily series without gaps."""
    return series.forward_fill_daily(Datasets(spark, data_dir).vaccinations, as_of)


def coverage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each country first reached 30, 50 and 80 percent full vaccination coverage."""
    datasets = Datasets(spark, data_dir)
    return coverage.milestones(
        get_current_countries(datasets.sheet), datasets.vaccinations
    )


def region_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully vaccinated share of each region's population at each month end."""
    datasets = Datasets(spark, data_dir)
    return coverage.compute_regional_coverage(
        get_current_countries(datasets.sheet), datasets.vaccinations
    )


def allocate_vaccinations(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Allocate a limited supply of vaccine courses to maximize the minimum national coverage."""
    datasets = Datasets(spark, data_dir)
    country_coverage = coverage.get_countries_with_coverage(
        get_current_countries(datasets.sheet), datasets.vaccinations, as_of
    )
    return coverage.allocate_courses(country_coverage)
