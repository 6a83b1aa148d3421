"""Shared preprocessing for the country, weekly and vaccination datasets.

Each function reduces its input before any window or join. Regardless of how often a country
reports, it ends up with one row, one row per ISO week and indicator, or one row per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from epiledger.functions.measures import nan_to_null
from epiledger.functions.weeks import parse_week_label
from epiledger.operators.bundles import BUCKET_COLUMN, BucketingStrategy
from epiledger.operators.cleaning import clean, nans_to_nulls, with_updated_at
from epiledger.operators.latest import latest_per_key
from epiledger.operators.screening import filter_valid_records, validate_records
from epiledger.schemas import COUNTRIES, WEEKLY

CASES = "cases"
DEATHS = "deaths"
FULLY_VACCINATED = "people_fully_vaccinated"

# Use this weekly key in windows and joins over bucketed rows to avoid another shuffle.
BUCKETED_KEY = (BUCKET_COLUMN, *WEEKLY.key)


def clean_country_rows(raw_countries: DataFrame, load_date: date) -> DataFrame:
    """Clean the country rows and add the load date. Duplicate countries are kept."""
    return with_updated_at(clean(raw_countries, COUNTRIES).drop("line_id"), load_date)


def get_current_countries(raw_countries: DataFrame) -> DataFrame:
    """Return one cleaned row per non-empty country name, keeping the last one in the file."""
    cleaned = clean(raw_countries, COUNTRIES).filter(col("country") != "")
    return latest_per_key(cleaned, COUNTRIES.key, ["line_id"]).drop("line_id")


def filter_populated_countries(countries: DataFrame) -> DataFrame:
    """Keep countries with a positive population, as required for per-capita rates."""
    return countries.filter(col("population") > 0)


def deduplicate_snapshots(
    feed: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid record for each key in each snapshot.

    The output is clustered by ``BUCKETED_KEY``. ``existing`` adds one extra row for each of its
    keys. Those rows must have no snapshot date, or one that does not appear in the feed.
    """
    records = filter_valid_records(validate_records(feed, WEEKLY))
    if existing is not None:
        records = records.unionByName(existing, allowMissingColumns=True)
    return BucketingStrategy.of(records, WEEKLY.key).latest(
        records, ["record_id"], per=["snapshot_date"]
    )


def filter_valid_weeks(weekly: DataFrame) -> DataFrame:
    """Keep rows with a valid ISO week, add the ``week`` number and replace NaN with null."""
    parsed = nans_to_nulls(weekly).withColumn("week", parse_week_label("year_week"))
    return parsed.filter(col("week").isNotNull())


def filter_valid_counts(weekly: DataFrame, *indicators: str) -> DataFrame:
    """Keep rows for ``indicators`` with a valid ISO week and a non-null, non-negative count."""
    counts = filter_valid_weeks(weekly.filter(col("indicator").isin(*indicators)))
    return counts.filter(col("weekly_count") >= 0).select(
        "country", "indicator", "year_week", "week", "weekly_count"
    )


def by_week(*partition_cols: str) -> WindowSpec:
    """Return a window ordered by the ``week`` column that :func:`filter_valid_weeks` adds."""
    return Window.partitionBy(*partition_cols).orderBy("week")


def get_latest_totals(weekly: DataFrame) -> DataFrame:
    """Return the latest non-null cumulative ``cases`` and ``deaths`` for each country."""
    total = nan_to_null("cumulative_count")
    latest_totals = [
        max_by(total, when(col("indicator") == name, col("year_week"))).alias(name)
        for name in (CASES, DEATHS)
    ]
    non_null = weekly.filter(col("indicator").isin(CASES, DEATHS) & total.isNotNull())
    return non_null.groupBy("country").agg(*latest_totals)


def get_daily_readings(vaccinations: DataFrame) -> DataFrame:
    """Return the maximum reported fully vaccinated count per location and date."""
    max_count = F.max(FULLY_VACCINATED).alias(FULLY_VACCINATED)
    return (
        _drop_incomplete_readings(vaccinations)
        .groupBy("location", "date")
        .agg(max_count)
    )


def get_latest_readings(
    vaccinations: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each location's latest reading and its date up to ``as_of``. Supports streaming."""
    readings = _drop_incomplete_readings(vaccinations)
    if as_of:
        readings = readings.filter(col("date") <= as_of)
    latest = F.max(struct(col("date").alias("reading_date"), FULLY_VACCINATED))
    return (
        readings.groupBy("location")
        .agg(latest.alias("latest"))
        .select("location", "latest.*")
    )


def _drop_incomplete_readings(vaccinations: DataFrame) -> DataFrame:
    return vaccinations.dropna(subset=["location", "date", FULLY_VACCINATED])
