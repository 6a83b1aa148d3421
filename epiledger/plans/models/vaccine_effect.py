"""Estimates of the effect of vaccination coverage on case fatality, and of deaths averted.

Both estimates regress log fatality on coverage with country and week fixed effects. This controls
for time-invariant differences between countries and for shocks common to all of them. It does not
control for confounders that changed within a country alongside its rollout.
"""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    datediff,
    expm1,
    greatest,
    last,
    least,
    lit,
    log,
    min_by,
    struct,
    try_divide,
    when,
)

from epiledger.functions.measures import (
    PER_CENT,
    all_finite,
    clip,
    is_finite,
    per_capita,
)
from epiledger.functions.weeks import week_end_date, value_at_week_offset
from epiledger.operators.fixed_effects import PanelFit, fit_two_way_fixed_effects
from epiledger.plans.findings.enrichment import (
    pivot_cases_and_deaths,
    with_weekly_coverage,
)
from epiledger.plans.inputs import (
    CASES,
    DEATHS,
    FULLY_VACCINATED,
    by_week,
    get_daily_readings,
    filter_valid_counts,
)
from epiledger.scratch import checkpoint_dataframe

# Below these weekly counts, the ratio of deaths to cases is mostly noise.
MIN_CASES = 100
MIN_DEATHS = 1

BEFORE_ROLLOUT = "before_rollout"
REPORTED = "reported"
INTERPOLATED = "interpolated"
IMPUTED = "imputed"


def estimate_coverage_effect(
    countries: DataFrame, weekly: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Return one row whose ``slope`` is the change in log fatality from 0% to 100% coverage."""
    counts_df = pivot_cases_and_deaths(weekly, "weekly_count").filter(
        _meets_min_counts()
    )
    fit = _fit_fatality(with_weekly_coverage(counts_df, countries, vaccinations))
    return weekly.sparkSession.range(1, numPartitions=1).select(
        lit(fit.observations).cast("bigint").alias("observations"),
        lit(fit.units).cast("bigint").alias("countries"),
        lit(fit.periods).cast("bigint").alias("weeks"),
        lit(fit.slope).cast("double").alias("slope"),
    )


def deaths_averted(
    countries: DataFrame,
    weekly: DataFrame,
    vaccinations: DataFrame,
    rollout_start: date,
    lag_weeks: int = 2,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate each country's weekly deaths averted by vaccination, with a confidence interval.

    Fatality is a week's deaths divided by the cases ``lag_weeks`` earlier. Reported deaths are
    rescaled to the model's counterfactual fatality at zero coverage. Case counts are held fixed,
    so infections prevented by vaccination are not counted. The interval reflects the uncertainty
    of the slope, clustered by country, and that of any unreported coverage.

    If the slope is identified, every row has an estimate. ``coverage_source`` is one of:
        before_rollout: Coverage is zero before ``rollout_start``.
        reported: The country's latest reading.
        interpolated: Linear interpolation from 0 at ``rollout_start`` to the country's first
            reading. The interval allows for any coverage between the two.
        imputed: The country has no readings, so that week's mean across other countries is used.
            The interval allows for their full range.
    Only ``before_rollout`` and ``reported`` rows are used to fit the model.
    """
    is_deaths = col("indicator") == DEATHS
    count = col("weekly_count")
    counts_df = (
        filter_valid_counts(weekly, CASES, DEATHS)
        .withColumn(
            CASES,
            value_at_week_offset(
                when(~is_deaths, count), -lag_weeks, by_week("country")
            ),
        )
        .filter(is_deaths & is_finite(count))
        .select("country", "year_week", "week", CASES, count.alias(DEATHS))
    )
    coverage_df = with_weekly_coverage(counts_df, countries, vaccinations)
    panel_df = checkpoint_dataframe(
        _with_early_coverage(coverage_df, vaccinations, rollout_start).select(
            *counts_df.columns,
            "coverage_source",
            "coverage_pct",
            "least_pct",
            "most_pct",
        )
    )
    is_observed = col("coverage_source").isin(BEFORE_ROLLOUT, REPORTED)
    fit = _fit_fatality(panel_df.filter(is_observed & _meets_min_counts()))
    slope = lit(fit.slope).cast("double")
    margin = lit(fit.standard_error).cast("double") * NormalDist().inv_cdf(
        (1 + confidence) / 2
    )

    def estimate_averted(slope: Column, coverage_col: str = "coverage_pct") -> Column:
        return col(DEATHS) * expm1(-slope * col(coverage_col) / PER_CENT)

    bound_estimates = [
        estimate_averted(slope_bound, coverage_col)
        for slope_bound in (slope - margin, slope + margin)
        for coverage_col in ("least_pct", "most_pct")
    ]
    return _with_imputed_coverage(panel_df).select(
        "country",
        "year_week",
        "coverage_pct",
        "coverage_source",
        DEATHS,
        (col(DEATHS) + estimate_averted(slope)).alias("deaths_without_vaccination"),
        estimate_averted(slope).alias("deaths_averted"),
        least(*bound_estimates).alias("deaths_averted_low"),
        greatest(*bound_estimates).alias("deaths_averted_high"),
    )


def _with_early_coverage(
    panel_df: DataFrame, vaccinations: DataFrame, start: date
) -> DataFrame:
    """Interpolate coverage before a country's first reading and add lower and upper bounds."""
    first_readings_df = (
        get_daily_readings(vaccinations)
        .groupBy(col("location").alias("country"))
        .agg(
            F.min("date").alias("first_date"),
            min_by(FULLY_VACCINATED, "date").alias("first"),
        )
    )
    elapsed_days = datediff(week_end_date("week"), lit(start))
    reported_pct = clip("coverage_pct", 0, PER_CENT)
    first_pct = clip(per_capita("first", "population", PER_CENT), 0, PER_CENT)
    interpolated_pct = first_pct * try_divide(
        elapsed_days, datediff("first_date", lit(start))
    )
    known_pct = when(elapsed_days < 0, 0.0).otherwise(reported_pct)
    source = (
        when(elapsed_days < 0, BEFORE_ROLLOUT)
        .when(reported_pct.isNotNull(), REPORTED)
        .when(first_pct.isNotNull(), INTERPOLATED)
        .otherwise(IMPUTED)
    )
    return panel_df.join(first_readings_df, "country", "left").withColumns(
        {
            "coverage_source": source,
            "coverage_pct": coalesce(known_pct, interpolated_pct),
            "least_pct": coalesce(known_pct, when(first_pct.isNotNull(), 0.0)),
            "most_pct": coalesce(known_pct, first_pct),
        }
    )


def _with_imputed_coverage(panel_df: DataFrame) -> DataFrame:
    """Impute missing coverage and bounds from other countries' forward-filled weekly statistics."""
    aggregates = {"coverage_pct": avg, "least_pct": F.min, "most_pct": F.max}
    # The unpartitioned window and the broadcast hold only one row per calendar week.
    window = Window.orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_cols = [
        last(name, ignorenulls=True).over(window).alias(name) for name in aggregates
    ]
    weekly_stats_df = (
        panel_df.groupBy("week")
        .agg(
            *[
                agg_func("coverage_pct").alias(name)
                for name, agg_func in aggregates.items()
            ]
        )
        .select("week", struct(*filled_cols).alias("others"))
    )
    return panel_df.join(broadcast(weekly_stats_df), "week").withColumns(
        {name: coalesce(name, col("others")[name], lit(0.0)) for name in aggregates}
    )


def _meets_min_counts() -> Column:
    return (col(CASES) >= MIN_CASES) & (col(DEATHS) >= MIN_DEATHS)


def _fit_fatality(panel_df: DataFrame) -> PanelFit:
    observations_df = panel_df.withColumns(
        {
            "coverage": col("coverage_pct") / PER_CENT,
            "log_fatality": log(try_divide(DEATHS, CASES)),
        }
    ).filter(all_finite(["coverage", "log_fatality"]))
    return fit_two_way_fixed_effects(
        observations_df, "country", "week", x="coverage", y="log_fatality"
    )
