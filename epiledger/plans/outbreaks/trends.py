"""Rates and trends of the weekly case counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    percentile_approx,
    sort_array,
    struct,
)

from epiledger.functions.arrays import scan
from epiledger.functions.measures import positive_or_null, per_capita
from epiledger.functions.weeks import value_at_week_offset
from epiledger.plans.inputs import (
    CASES,
    by_week,
    filter_valid_weeks,
    filter_populated_countries,
    filter_valid_counts,
)


def compute_14_day_rates(countries: DataFrame, weekly: DataFrame) -> DataFrame:
    """Compute rolling 14-day cases, the rate per 100,000 and the ratio to the prior 14 days."""
    country_window = by_week("country")
    weekly_count = col("weekly_count")
    cases_14_day = col("cases_14_day")
    return (
        filter_valid_weeks(weekly.filter(col("indicator") == CASES))
        .select("country", "year_week", "week", weekly_count)
        .join(filter_populated_countries(countries), "country")
        .withColumn(
            "cases_14_day",
            weekly_count + value_at_week_offset(weekly_count, -1, country_window),
        )
        .select(
            "country",
            "year_week",
            cases_14_day,
            per_capita(cases_14_day, "population").alias("rate_per_100k"),
            (
                cases_14_day
                / positive_or_null(
                    value_at_week_offset(cases_14_day, -2, country_window)
                )
            ).alias("fortnight_ratio"),
        )
    )


def smooth_cases(
    weekly: DataFrame, level_weight: float = 0.5, trend_weight: float = 0.25
) -> DataFrame:
    """Apply Holt's linear smoothing to each country's cases, accounting for missing weeks.

    Returns the ``level`` and weekly ``trend``. Each step depends on the previous one, so a
    country's rows are collected into one array and scanned in order. The array is bounded at one
    element per calendar week.
    """

    def build_state(row: Column, level: Column, trend: Column) -> Column:
        return struct(row.alias("row"), level.alias("level"), trend.alias("trend"))

    def init_state(row: Column) -> Column:
        return build_state(row, row["weekly_count"], lit(0.0))

    def update_state(state: Column, row: Column) -> Column:
        gap_weeks = row["week"] - state["row"]["week"]
        forecast = state["level"] + gap_weeks * state["trend"]
        level = level_weight * row["weekly_count"] + (1 - level_weight) * forecast
        trend = (
            trend_weight * (level - state["level"]) / gap_weeks
            + (1 - trend_weight) * state["trend"]
        )
        return build_state(row, level, trend)

    return (
        filter_valid_counts(weekly, CASES)
        .groupBy("country")
        .agg(collect_list(struct("week", "year_week", "weekly_count")).alias("rows"))
        .withColumn("rows", sort_array("rows"))
        .select("country", inline(scan(col("rows"), init_state, update_state)))
        .select("country", "row.year_week", "row.weekly_count", "level", "trend")
    )


def compute_rate_percentiles(
    weekly: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of the published 14-day rate per indicator and week.

    The relative rank error is at most ``1 / accuracy``.
    """
    estimates = percentile_approx(
        "rate_14_day", [p / 100 for p in percentiles], accuracy
    )
    return (
        weekly.dropna(subset="rate_14_day")
        .groupBy("indicator", "year_week")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumns({f"p{p}": col("estimates")[i] for i, p in enumerate(percentiles)})
        .drop("estimates")
    )
