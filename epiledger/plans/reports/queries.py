"""Entry points that build the cases view and its reports from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epiledger.functions.measures import PER_100K, PER_MILLION, per_capita
from epiledger.functions.weeks import date_to_week_label
from epiledger.operators.cleaning import nans_to_nulls
from epiledger.operators.latest import filter_to_max
from epiledger.plans.dates import FIRST_LOAD_DATE, LAST_LOAD_DATE, REPORT_DAY
from epiledger.plans.inputs import CASES, get_current_countries, clean_country_rows
from epiledger.plans.reports import publishing, rates, regions
from epiledger.plans.reports.view import VIEW_NAME, cases_view, define_cases_view
from epiledger.schemas import LOAD_DATE, WEEKLY
from epiledger.sources.datasets import Datasets
from epiledger.sources.warehouse import Warehouse


def country_cases_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed country with the latest load's case counts and cases per 100,000.

    Also registers the result as the temporary view ``country_cases``.
    """
    data = Datasets(spark, data_dir)
    # Force a shuffle, or Spark re-parses a country's numeric columns for every joined week.
    countries = clean_country_rows(data.sheet, LAST_LOAD_DATE).hint("rebalance")
    view = cases_view(countries, data.store)
    view.createOrReplaceTempView(VIEW_NAME)
    return view


def highest_rate(
    spark: SparkSession, data_dir: str, *, day: date = REPORT_DAY
) -> DataFrame:
    """Return a week's top country by cases per 100,000, with both nulls first and nulls last."""
    view = _build_cases_view(spark, data_dir)
    week = date_to_week_label(day)
    return rates.get_highest_rates(view, week, nulls="both").drop("position")


def lowest_rates(
    spark: SparkSession, data_dir: str, *, day: date = REPORT_DAY
) -> DataFrame:
    """Return the ten countries with the fewest cases per 100,000 in a week."""
    return rates.lowest_rates(
        _build_cases_view(spark, data_dir), date_to_week_label(day)
    )


def top_rates_among_richest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's ten highest rates among the top 20 countries by GDP per capita."""
    return rates.top_rates_among_richest(
        _build_cases_view(spark, data_dir), nulls="both"
    )


def richest_then_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's top 20 countries, ranked by GDP per capita and then case rate."""
    return rates.rank_by_gdp_then_rate(_build_cases_view(spark, data_dir), nulls="both")


def region_totals(
    spark: SparkSession, data_dir: str, *, day: date = REPORT_DAY
) -> DataFrame:
    """Aggregate cases per million and population density by region for one week."""
    return regions.region_totals(
        _build_cases_view(spark, data_dir), date_to_week_label(day)
    )


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate records in the cases view, with their counts."""
    data = Datasets(spark, data_dir)
    return publishing.find_duplicate_records(
        clean_country_rows(data.sheet, LAST_LOAD_DATE), data.store
    )


def weekly_rate_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest and ten lowest case rates for each week."""
    return rates.rank_weekly_rates(_build_cases_view(spark, data_dir))


def region_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly new cases and deaths per million people, by region and worldwide."""
    data = Datasets(spark, data_dir)
    return regions.compute_weekly_rollup(get_current_countries(data.sheet), data.store)


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded files, write the five reports, and return the region totals."""
    data = Datasets(spark, data_dir)
    reports = publishing.load_and_publish_reports(
        data.feed_files,
        data.country_files,
        Warehouse.scratch(spark),
        FIRST_LOAD_DATE,
        REPORT_DAY,
    )
    return reports["region_totals"].read().drop("weighted_cases_per_1000000")


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of the stored case counts: their latest load date and latest week."""
    max_exprs = [F.max(name).alias(name) for name in (LOAD_DATE, "year_week")]
    return _read_stored_cases(spark, data_dir).agg(*max_exprs)


def filter_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load's case counts, including rows with no matching country in the view."""
    latest_load = filter_to_max(_read_stored_cases(spark, data_dir), LOAD_DATE)
    return latest_load.select("country", "year_week", "cumulative_count", LOAD_DATE)


def filter_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null rates for the view's latest week, the input to the GDP reports."""
    return rates.get_latest_week_rates(_build_cases_view(spark, data_dir))


def filter_predicates(
    spark: SparkSession, data_dir: str, *, day: date = REPORT_DAY
) -> DataFrame:
    """Return the non-null rates for one week, the input to the lowest rates report."""
    return rates.get_rates_for_week(
        _build_cases_view(spark, data_dir), date_to_week_label(day)
    ).dropna(subset=rates.RATE)


def rate_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored cumulative counts per 100,000 and per million, using the feed's population."""
    return nans_to_nulls(Datasets(spark, data_dir).store).select(
        *WEEKLY.key,
        per_capita("cumulative_count", "population", PER_100K).alias("per_100k"),
        per_capita("cumulative_count", "population", PER_MILLION).alias("per_million"),
    )


def _read_stored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return nans_to_nulls(Datasets(spark, data_dir).store).filter(
        col("indicator") == CASES
    )


def _build_cases_view(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Datasets(spark, data_dir)
    return cases_view(clean_country_rows(data.sheet, LAST_LOAD_DATE), data.store)
