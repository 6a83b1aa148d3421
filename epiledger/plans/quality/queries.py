"""Entry points that run the data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiledger.operators import profiling
from epiledger.plans.inputs import get_current_countries
from epiledger.plans.quality import keys, names, series, snapshots
from epiledger.schemas import COUNTRIES, VACCINATIONS, WEEKLY
from epiledger.sources.datasets import Datasets

_DECLARED_KEYS = {
    "weekly_feed": WEEKLY.key,
    "weekly_store": WEEKLY.key,
    "country_sheet": COUNTRIES.key,
    "vaccinations": VACCINATIONS.key,
}


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incomplete or duplicate primary keys in the incoming datasets."""
    data = Datasets(spark, data_dir)
    return keys.check_incoming(data.feed, data.sheet, data.vaccinations).violations


def filter_any_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with missing values and list the affected columns."""
    incomplete = profiling.find_incomplete_rows(Datasets(spark, data_dir).store)
    return incomplete.select(*WEEKLY.key, "missing_columns", "missing_count")


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names that the joins drop because one of the three datasets lacks them."""
    data = Datasets(spark, data_dir)
    return names.find_unmatched_names(data.sheet, data.store, data.vaccinations)


def suggest_country_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches between unmatched names in the weekly counts and the country file."""
    data = Datasets(spark, data_dir)
    return names.suggest_name_matches(data.sheet, data.store)


def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's aliases, linked transitively by shared country codes."""
    data = Datasets(spark, data_dir)
    return names.group_country_aliases(data.feed, data.vaccinations)


def population_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries whose feed population differs from the country file's by more than 10%."""
    data = Datasets(spark, data_dir)
    return names.find_population_mismatches(
        get_current_countries(data.sheet), data.store
    )


def cumulative_count_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks whose cumulative count is not the previous week's plus the weekly count."""
    return series.find_cumulative_mismatches(Datasets(spark, data_dir).store)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of weeks with no count in each series, including series that stopped reporting."""
    return series.reporting_gaps(Datasets(spark, data_dir).store)


def repair_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with gaps filled, non-decreasing totals and consistent weekly counts."""
    return series.repair_series(Datasets(spark, data_dir).store)


def weekly_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backlog spikes and negative corrections in the weekly counts."""
    return series.find_count_spikes(Datasets(spark, data_dir).store)


def vaccination_reading_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fully vaccinated counts that decrease or exceed the number of people with any dose."""
    return series.find_invalid_readings(Datasets(spark, data_dir).vaccinations)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing value counts and approximate distinct counts per snapshot and column."""
    feed = Datasets(spark, data_dir).feed
    return profiling.estimate_column_cardinalities(feed, "snapshot_date", WEEKLY.fields)


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries and sources that account for a large share of a snapshot's rows."""
    return snapshots.find_heavy_hitters(Datasets(spark, data_dir).feed)


def approx_snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of all keys seen to date that each snapshot contains."""
    return snapshots.completeness(Datasets(spark, data_dir).feed)
