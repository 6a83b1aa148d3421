"""Counts and rates aggregated by region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from epiledger.functions.measures import PER_100K, PER_MILLION, per_capita
from epiledger.plans.inputs import CASES, DEATHS, filter_populated_countries
from epiledger.plans.reports.rates import RATE


def region_totals(view: DataFrame, week: str) -> DataFrame:
    """Sum population densities and case rates by region for one week of the cases view.

    A sum of national rates grows with the number of countries, so the population-weighted rate
    is also returned, as ``weighted_cases_per_1000000``.
    """
    has_rate = col(RATE).isNotNull()
    total_cases = F.sum(when(has_rate, col("cumulative_count")))
    total_population = F.sum(when(has_rate, col("population").cast("double")))
    return (
        view.filter(col("year_week") == week)
        .groupBy("region")
        .agg(
            F.sum("pop_density_per_sq_mi").alias("total_pop_density"),
            (F.sum(RATE) * (PER_MILLION / PER_100K)).alias(
                "total_cumulative_cases_per_1000000"
            ),
            per_capita(total_cases, total_population, PER_MILLION).alias(
                "weighted_cases_per_1000000"
            ),
        )
    )


def compute_weekly_rollup(countries: DataFrame, weekly: DataFrame) -> DataFrame:
    """Compute weekly new cases and deaths per million people, by region and worldwide."""
    group_columns = ["year_week", "indicator"]
    sum_columns = ["countries", "population", "weekly_count"]
    counts = weekly.filter(col("indicator").isin(CASES, DEATHS)).dropna(
        subset="weekly_count"
    )
    # Pre-aggregate by region so the world-level rollup does not duplicate every weekly row.
    regions = (
        counts.select("country", *group_columns, "weekly_count")
        .join(filter_populated_countries(countries), "country")
        .groupBy("region", *group_columns)
        .agg(
            count("*").alias("countries"),
            F.sum("population").alias("population"),
            F.sum("weekly_count").alias("weekly_count"),
        )
    )
    level = when(grouping("region") == 1, "world").otherwise("region")
    return (
        regions.groupingSets(
            [["region", *group_columns], group_columns], "region", *group_columns
        )
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in sum_columns])
        .select("level", "region", *group_columns, *sum_columns)
        .withColumn(
            "per_million", per_capita("weekly_count", "population", PER_MILLION)
        )
    )
