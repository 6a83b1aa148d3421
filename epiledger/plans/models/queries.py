"""Entry points that run the models on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epiledger.plans.dates import AS_OF, FIRST_TEST_WEEK, ROLLOUT_START
from epiledger.plans.findings.enrichment import build_outcomes
from epiledger.plans.inputs import get_current_countries
from epiledger.plans.models import (
    attributes,
    forecasts,
    grouping,
    uptake,
    vaccine_effect,
)
from epiledger.plans.vaccination.coverage import get_countries_with_coverage
from epiledger.sources.datasets import Datasets


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest socioeconomic peers to use as a comparison group."""
    return grouping.find_nearest_peers(
        get_current_countries(Datasets(spark, data_dir).sheet)
    )


def cluster_countries(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Group countries into five clusters by vaccination coverage, GDP per capita and case rate."""
    data = Datasets(spark, data_dir)
    countries = get_current_countries(data.sheet)
    return grouping.clusters(
        build_outcomes(countries, data.store, data.vaccinations, as_of)
    )


def coverage_regression(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare each country's vaccination coverage with the value predicted from its attributes."""
    data = Datasets(spark, data_dir)
    coverage_df = get_countries_with_coverage(
        get_current_countries(data.sheet), data.vaccinations, as_of
    )
    return attributes.predict_coverage(coverage_df)


def impute_missing_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's GDP per capita, imputing missing values from its other attributes."""
    return attributes.impute_gdp(get_current_countries(Datasets(spark, data_dir).sheet))


def forecast_weekly_cases(
    spark: SparkSession, data_dir: str, *, first_test_week: str = FIRST_TEST_WEEK
) -> DataFrame:
    """Forecast each country's cases one week ahead over the held-out test period."""
    return forecasts.forecast_cases(Datasets(spark, data_dir).store, first_test_week)


def predict_case_surge(
    spark: SparkSession, data_dir: str, *, first_test_week: str = FIRST_TEST_WEEK
) -> DataFrame:
    """Predict the probability that a country's weekly cases are up at least 50% in two weeks."""
    return forecasts.surge_warnings(Datasets(spark, data_dir).store, first_test_week)


def fit_uptake_curves(
    spark: SparkSession, data_dir: str, *, start: date = ROLLOUT_START
) -> DataFrame:
    """Estimate the plateau, midpoint and pace of each vaccination rollout."""
    return uptake.fit_logistic_curves(Datasets(spark, data_dir).vaccinations, start)


def coverage_effect_on_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log case fatality on coverage with country and week fixed effects."""
    data = Datasets(spark, data_dir)
    countries = get_current_countries(data.sheet)
    return vaccine_effect.estimate_coverage_effect(
        countries, data.store, data.vaccinations
    )


def estimate_deaths_averted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's weekly deaths averted by vaccination, with a 95% interval."""
    data = Datasets(spark, data_dir)
    countries = get_current_countries(data.sheet)
    return vaccine_effect.deaths_averted(
        countries, data.store, data.vaccinations, ROLLOUT_START
    )
