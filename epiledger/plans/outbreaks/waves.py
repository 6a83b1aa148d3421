"""Case wave detection and the lag between cases and deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from epiledger.functions.measures import pearson
from epiledger.functions.weeks import format_week_label, value_at_week_offset
from epiledger.plans.inputs import (
    CASES,
    DEATHS,
    by_week,
    filter_valid_weeks,
    filter_populated_countries,
    filter_valid_counts,
)


def find_waves(
    countries: DataFrame,
    weekly: DataFrame,
    people_per_case: int = 1000,
    min_weeks: int = 3,
) -> DataFrame:
    """Find runs of consecutive weeks with at least one new case per ``people_per_case`` people."""
    weekly_count = col("weekly_count")
    high_incidence_weeks = (
        filter_valid_weeks(weekly.filter(col("indicator") == CASES))
        .select("country", "week", weekly_count)
        .join(filter_populated_countries(countries), "country")
        .filter(weekly_count * people_per_case >= col("population"))
    )
    # Gaps and islands: week minus row number is constant within a run of consecutive weeks.
    runs = (
        high_incidence_weeks.withColumn(
            "run", col("week") - row_number().over(by_week("country"))
        )
        .groupBy("country", "run")
        .agg(
            format_week_label(F.min("week")).alias("first_week"),
            format_week_label(F.max("week")).alias("last_week"),
            count("*").cast("int").alias("weeks"),
            F.sum(weekly_count).alias("total_cases"),
            format_week_label(min_by("week", struct(-weekly_count, "week"))).alias(
                "peak_week"
            ),
            F.max(weekly_count).alias("peak_count"),
        )
        .filter(col("weeks") >= min_weeks)
    )
    wave_number = row_number().over(Window.partitionBy("country").orderBy("run"))
    return runs.withColumn("run", wave_number).withColumnRenamed("run", "wave")


def compute_death_lag_correlations(
    weekly: DataFrame, max_lag: int = 6, min_pairs: int = 20
) -> DataFrame:
    """Correlate cases with deaths ``lag_weeks`` later, for each country and lag.

    ``is_best`` flags the lag with the highest correlation per country. Ties go to the shortest lag.
    """
    is_cases = col("indicator") == CASES
    deaths = when(~is_cases, col("weekly_count"))
    deaths_by_lag = [
        value_at_week_offset(deaths, lag, by_week("country"))
        for lag in range(max_lag + 1)
    ]
    rank_window = Window.partitionBy("country").orderBy(
        F.round("correlation", 9).desc(), "lag_weeks"
    )
    return (
        filter_valid_counts(weekly, CASES, DEATHS)
        .withColumn("later_deaths", array(*deaths_by_lag))
        .filter(is_cases)
        .select("*", posexplode("later_deaths").alias("lag_weeks", "deaths"))
        .filter(col("deaths").isNotNull())
        .groupBy("country", "lag_weeks")
        .agg(
            count("*").alias("pairs"),
            pearson("weekly_count", "deaths").alias("correlation"),
        )
        .filter((col("pairs") >= min_pairs) & col("correlation").isNotNull())
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
