"""Cross-dataset analysis queries that run against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epiledger.plans.dates import AS_OF
from epiledger.plans.findings import comparisons, enrichment
from epiledger.plans.inputs import get_current_countries, filter_populated_countries
from epiledger.plans.vaccination.coverage import get_countries_with_coverage
from epiledger.sources.datasets import Datasets


def enrich_vaccinations(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return one row per country with its attributes, latest cases and deaths, and coverage."""
    data = Datasets(spark, data_dir)
    countries = get_current_countries(data.sheet)
    return enrichment.enrich_countries(
        countries, data.store, data.vaccinations, as_of
    ).select(
        "country",
        "region",
        "population",
        "gdp__per_capita",
        "pop_density_per_sq_mi",
        "cases",
        "deaths",
        "reading_date",
        "people_fully_vaccinated",
        "coverage_pct",
        "cases_per_100k",
        "fatality",
    )


def weekly_enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's cases, deaths, fatality and coverage as of each week's end."""
    data = Datasets(spark, data_dir)
    return enrichment.build_weekly_panel(
        get_current_countries(data.sheet), data.store, data.vaccinations
    )


def gdp_vs_coverage(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return coverage for the richest and poorest country, and its correlation with GDP."""
    coverage = _load_country_coverage(spark, data_dir, as_of)
    return comparisons.compare_extremes(
        coverage, "gdp__per_capita", "coverage_pct", k=1
    ).drop("position")


def density_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case rates for the top and bottom two countries by density, and the correlation."""
    data = Datasets(spark, data_dir)
    totals = enrichment.with_totals(
        filter_populated_countries(get_current_countries(data.sheet)), data.store
    )
    return comparisons.compare_extremes(
        totals, "pop_density_per_sq_mi", "cases_per_100k", k=2
    )


def fatality_vs_coverage(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return coverage for the top and bottom three countries by fatality, and the correlation."""
    return comparisons.compare_extremes(
        _load_outcomes(spark, data_dir, as_of), "fatality", "coverage_pct", k=3
    )


def coverage_by_gdp_quintile(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute average coverage by GDP per capita quintile."""
    by_quantile = comparisons.coverage_by_wealth(
        _load_country_coverage(spark, data_dir, as_of), groups=5
    )
    return by_quantile.withColumnRenamed("quantile", "quintile")


def fatality_by_coverage_band(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute case fatality rates for coverage under 30, from 30 to 80, and over 80 percent."""
    return comparisons.fatality_by_band(_load_outcomes(spark, data_dir, as_of))


def attribute_correlations(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Correlate each numeric country attribute with case rate, fatality and coverage."""
    return comparisons.compute_correlations(_load_outcomes(spark, data_dir, as_of))


def vulnerable_countries(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return countries with coverage under 30 percent and case fatality above the global rate."""
    return comparisons.find_vulnerable_countries(_load_outcomes(spark, data_dir, as_of))


def _load_country_coverage(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    data = Datasets(spark, data_dir)
    return get_countries_with_coverage(
        get_current_countries(data.sheet), data.vaccinations, as_of
    )


def _load_outcomes(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    data = Datasets(spark, data_dir)
    return enrichment.build_outcomes(
        get_current_countries(data.sheet), data.store, data.vaccinations, as_of
    )
