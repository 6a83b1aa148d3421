"""Entry points that run the outbreak analyses on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiledger.plans.inputs import get_current_countries
from epiledger.plans.outbreaks import trends, waves
from epiledger.sources.datasets import Datasets


def true_14_day_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's 14-day cases per 100,000 and the ratio to the previous 14 days."""
    data = Datasets(spark, data_dir)
    return trends.compute_14_day_rates(get_current_countries(data.sheet), data.store)


def smooth_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each country's weekly cases into level and trend components."""
    return trends.smooth_cases(Datasets(spark, data_dir).store)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly quantiles of the published 14-day rate across countries."""
    return trends.compute_rate_percentiles(Datasets(spark, data_dir).store)


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's outbreak waves with their duration, peak and total cases."""
    data = Datasets(spark, data_dir)
    return waves.find_waves(get_current_countries(data.sheet), data.store)


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in weeks between cases and deaths for each country."""
    return waves.compute_death_lag_correlations(Datasets(spark, data_dir).store)
