"""Test models against held-out weeks, synthetic effects and reference solutions."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from epiledger.plans.dates import FIRST_TEST_WEEK, ROLLOUT_START
from epiledger.plans.inputs import get_current_countries
from epiledger.plans.models import (
    attributes,
    forecasts,
    grouping,
    queries,
    uptake,
    vaccine_effect,
)
from epiledger.plans.shared_sql import ENRICHED, READINGS, SHEET, WEEKS
from epiledger.sources.datasets import Datasets
from tests.builders import (
    NAN,
    countries,
    create_df,
    make_vaccination_row,
    store,
    make_stored_row,
    collect_sorted_rows,
    vaccinations,
    make_week_labels,
)
from tests.comparing import assert_same_table, run_sql

CASES_CTE = f"WITH {WEEKS}, cases AS (FROM weeks WHERE indicator = 'cases' AND weekly_count >= 0)"

parametrize_datasets = pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])


def table(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def count_at_offset_sql(days: int, direction: str) -> str:
    """Return SQL for the country's count exactly ``days`` days ``PRECEDING`` or ``FOLLOWING``."""
    bound = f"INTERVAL {days} DAY {direction}"
    window = f"PARTITION BY country ORDER BY monday RANGE BETWEEN {bound} AND {bound}"
    return f"max(weekly_count) OVER ({window})"


def test_clusters_are_compact_and_converged(spark, sample_dir):
    result = table(queries.cluster_countries(spark, sample_dir), "country")
    features = result.drop(columns="cluster")
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert distances[np.arange(len(points)), result.cluster].sum() <= 0.45 * points.size


@pytest.mark.parametrize(("coverage", "clusters"), [(5, {0}), (9, {0, 1})])
def test_fewer_countries_than_clusters(spark, coverage, clusters):
    schema = "country string, coverage_pct double, gdp__per_capita double, cases_per_100k double"
    invalid_rows = [("C", 5, 0, 1), ("D", 5, 1, -1), ("E", math.inf, 1, 1)]
    df = create_df(
        spark, schema, [("A", 5, 1, 1), ("B", coverage, 1, 1), *invalid_rows]
    )
    assignments = dict(collect_sorted_rows(grouping.clusters(df), "country", "cluster"))
    assert (set(assignments), set(assignments.values())) == ({"A", "B"}, clusters)


@parametrize_datasets
def test_coverage_regression_matches_numpy_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    observations = run_sql(
        f"""WITH {ENRICHED}
        SELECT country, coverage_pct, 1.0::DOUBLE, ln(gdp__per_capita), ln(pop_density_per_sq_mi),
               literacy, birthrate
        FROM outcomes WHERE gdp__per_capita > 0 AND pop_density_per_sq_mi > 0 ORDER BY country""",
        data_dir,
    ).drop_null()
    y = observations["coverage_pct"].to_numpy()
    design = np.column_stack(observations.columns[2:])
    fitted = design @ np.linalg.lstsq(design, y, rcond=None)[0]

    result = table(queries.coverage_regression(spark, data_dir), "country")
    assert list(result.index) == observations["country"].to_pylist()
    assert result.expected_pct.to_numpy() == pytest.approx(fitted)
    assert result.r_squared.to_numpy() == pytest.approx(
        1 - np.var(y - fitted) / np.var(y)
    )


def test_gdp_imputation_is_accurate_without_target_leakage(spark, sample_dir):
    result = table(queries.impute_missing_gdp(spark, sample_dir), "country")
    log_gdp = np.log(result.dropna())
    assert (
        (log_gdp.estimated_gdp - log_gdp.known_gdp) ** 2
    ).mean() <= 0.3 * log_gdp.known_gdp.var()
    assert np.isfinite(np.log(result.estimated_gdp)).all()
    assert result.filled_gdp.equals(result.known_gdp.fillna(result.estimated_gdp))

    country = log_gdp.index[0]
    outlier_gdp = when(col("country") == country, 1e12).otherwise(
        col("gdp__per_capita")
    )
    countries_df = get_current_countries(Datasets(spark, sample_dir).sheet)
    perturbed = table(
        attributes.impute_gdp(countries_df.withColumn("gdp__per_capita", outlier_gdp)),
        "country",
    )
    assert perturbed.estimated_gdp[country] == pytest.approx(
        result.estimated_gdp[country], rel=1e-9
    )


@pytest.mark.parametrize("folds", [1, 5])
@pytest.mark.parametrize(
    ("known", "estimates"),
    [
        ([None, NAN, -1.0], [None, None, None]),
        ([100.0, 0.0, math.inf], [None, 100, 100]),
        ([100.0, 900.0], [900, 100]),
    ],
)
def test_gdp_imputation_with_few_valid_values(spark, folds, known, estimates):
    rows = [
        {"country": name, "gdp__per_capita": gdp} for name, gdp in zip("ABC", known)
    ]
    imputed = collect_sorted_rows(attributes.impute_gdp(countries(spark, *rows), folds))
    assert [row[2] for row in imputed] == pytest.approx(estimates)


def test_forecasts_outperform_previous_week_baseline(spark, sample_dir):
    result = queries.forecast_weekly_cases(spark, sample_dir)
    expected_sql = f"""{CASES_CTE}
        SELECT country, year_week, {count_at_offset_sql(7, "PRECEDING")} AS previous_count,
               weekly_count AS actual_count
        FROM cases
        QUALIFY year_week >= '{FIRST_TEST_WEEK}' AND previous_count >= 50
            AND {" + ".join(count_at_offset_sql(days, "PRECEDING") for days in (14, 21, 28))} IS NOT NULL"""
    assert_same_table(result.drop("predicted_count"), run_sql(expected_sql, sample_dir))

    log_counts = np.log1p(table(result, "country", "year_week"))
    mae = log_counts.sub(log_counts.actual_count, axis=0).abs().mean(skipna=False)
    assert mae.predicted_count < 0.95 * mae.previous_count


def test_surge_warnings_rank_surges_higher(spark, sample_dir):
    result = queries.predict_case_surge(spark, sample_dir)
    expected_sql = f"""{CASES_CTE}
        SELECT country, year_week, weekly_count,
               {count_at_offset_sql(14, "FOLLOWING")} >= 1.5 * weekly_count AS surged
        FROM cases
        QUALIFY year_week >= '{FIRST_TEST_WEEK}' AND weekly_count >= 50 AND surged IS NOT NULL
            AND {count_at_offset_sql(7, "PRECEDING")} + {count_at_offset_sql(14, "PRECEDING")} IS NOT NULL"""
    assert_same_table(result.drop("probability"), run_sql(expected_sql, sample_dir))

    scored = table(result, "country", "year_week")
    positives = scored.probability[scored.surged]
    negatives = scored.probability[~scored.surged]
    assert scored.probability.between(0, 1).all()
    assert (positives.to_numpy()[:, None] > negatives.to_numpy()).mean() >= 0.65


@pytest.mark.parametrize(
    ("model", "first_unseen_week", "prediction"),
    [
        (forecasts.forecast_cases, "2022-27", "predicted_count"),
        (forecasts.surge_warnings, "2022-28", "probability"),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, sample_dir, model, first_unseen_week, prediction
):
    weekly_df = Datasets(spark, sample_dir).store
    before = table(model(weekly_df, FIRST_TEST_WEEK), "year_week", "country").loc[
        FIRST_TEST_WEEK
    ]
    target_country = before.index[0]
    # Perturb other countries from the first test week onward to detect training on those weeks.
    cutoff = when(col("country") == target_country, first_unseen_week).otherwise(
        FIRST_TEST_WEEK
    )
    factor = when(col("year_week") >= cutoff, 3).otherwise(1)
    perturbed_df = weekly_df.withColumn("weekly_count", col("weekly_count") * factor)
    after = table(model(perturbed_df, FIRST_TEST_WEEK), "year_week", "country").loc[
        FIRST_TEST_WEEK
    ]
    assert after[prediction][target_country] == pytest.approx(
        before[prediction][target_country], rel=1e-6
    )


def test_predictions_without_any_training_weeks(spark):
    weeks = make_week_labels(date(2023, 1, 2), 5)
    weekly_df = store(
        spark, *[make_stored_row("Arvo", week=week, weekly_count=80) for week in weeks]
    )
    forecast_df = forecasts.forecast_cases(weekly_df, FIRST_TEST_WEEK)
    assert collect_sorted_rows(forecast_df, "year_week", "predicted_count") == [
        (weeks[4], pytest.approx(80))
    ]
    warnings_df = forecasts.surge_warnings(weekly_df, FIRST_TEST_WEEK)
    assert collect_sorted_rows(warnings_df, "year_week", "probability") == [
        (weeks[2], 0.5)
    ]


def test_uptake_fit_recovers_known_parameters_and_stays_finite_on_degenerate_curves(
    spark,
):
    curves = {
        "planted": lambda day: 5e6 / (1 + math.exp(-(day - 210) / 25)),
        "flat": lambda day: 7.0,
        "falling": lambda day: 100.0 - day,
        "jump": lambda day: float(day == 390),
        "endless": lambda day: math.inf if day == 100 else 1.0,
        "nobody": lambda day: 0.0,
        "too few": lambda day: 1.0 if day < 190 else None,
    }
    rows = [
        make_vaccination_row(name, ROLLOUT_START + timedelta(day), curve(day))
        for name, curve in curves.items()
        for day in range(0, 400, 10)
    ]
    fits = table(
        uptake.fit_logistic_curves(vaccinations(spark, *rows, *rows), ROLLOUT_START),
        "location",
    )
    parameters = fits[["plateau", "midpoint_day", "pace_days"]]

    assert fits.readings.to_dict() == dict.fromkeys(list(curves)[:5], 40)
    assert list(parameters.loc["planted"]) == pytest.approx([5e6, 210, 25])
    assert np.isfinite(parameters).all(axis=None)
    assert (parameters[["plateau", "pace_days"]] > 0).all(axis=None)


def test_uptake_fit_converges_on_early_stage_rollout(spark):
    # The problem is ill-conditioned, so the fit needs many iterations to converge.
    curve = {day: 1e6 / (1 + math.exp(-(day - 2000) / 700)) for day in range(0, 100, 4)}
    rows = [
        make_vaccination_row("slow", ROLLOUT_START + timedelta(day), value)
        for day, value in curve.items()
    ]
    fit = uptake.fit_logistic_curves(vaccinations(spark, *rows), ROLLOUT_START).first()
    assert (fit.plateau, fit.midpoint_day, fit.pace_days) == pytest.approx(
        (1e6, 2000, 700), 1e-3
    )


def test_uptake_curves_fit_most_rollouts_and_report_rmse(spark, sample_dir):
    fits = table(queries.fit_uptake_curves(spark, sample_dir), "location")
    points = run_sql(
        f"WITH {READINGS} SELECT *, date - DATE '{ROLLOUT_START}' AS day FROM readings",
        sample_dir,
    ).to_pandas()
    points = points.join(fits, on="location", how="inner")
    fitted = points.plateau / (
        1 + np.exp(-(points.day - points.midpoint_day) / points.pace_days)
    )
    rmse = ((fitted - points.people_fully_vaccinated) ** 2).groupby(
        points.location
    ).mean() ** 0.5

    assert fits.rmse.to_dict() == pytest.approx(rmse.to_dict())
    assert len(fits) >= 50 and (fits.rmse <= 0.05 * fits.max_reading).mean() >= 0.85


@parametrize_datasets
def test_coverage_effect_matches_dummy_variable_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    panel = run_sql(
        f"""WITH {SHEET}, {WEEKS}, {READINGS}
        SELECT n.country, c.year_week, r.people_fully_vaccinated / n.population AS x,
               ln(d.weekly_count / c.weekly_count) AS y
        FROM inhabited n
        JOIN weeks c ON c.country = n.country AND c.indicator = 'cases' AND c.weekly_count >= 100
        JOIN weeks d ON d.country = n.country AND d.indicator = 'deaths' AND d.weekly_count >= 1
                    AND d.monday = c.monday
        ASOF JOIN readings r ON r.location = n.country AND c.monday + 6 >= r.date""",
        data_dir,
    ).to_pandas()
    design = pd.get_dummies(panel.drop(columns="y"), dtype=float)
    slope = np.linalg.lstsq(design, panel.y, rcond=None)[0][0]
    assert queries.coverage_effect_on_fatality(spark, data_dir).collect() == [
        (
            len(panel),
            panel.country.nunique(),
            panel.year_week.nunique(),
            pytest.approx(slope, 1e-9),
        )
    ]


def test_deaths_averted_recovers_known_effect(spark):
    first_monday = date(2021, 1, 4)
    weeks = make_week_labels(first_monday, 30)
    country_rows = []
    weekly_rows = []
    vaccination_rows = []
    expected_averted = 0.0
    for country_id in range(40):
        # Pair countries with opposite noise so it cancels and the effect is recovered exactly.
        rng = np.random.default_rng(country_id // 2)
        sign = (-1) ** country_id
        name = f"Land {country_id}"
        final_coverage = rng.uniform(0.1, 0.9)
        country_rows.append({"country": name, "population": 1000})
        cases = rng.uniform(5000, 9000, len(weeks))
        for index, week in enumerate(weeks):
            coverage = final_coverage * max(index - 2, 0) / len(weeks)
            baseline_deaths = (
                cases[index - 2] * 0.01 * (1 + country_id % 3) * (1.5 + math.sin(index))
            )
            baseline_deaths *= rng.lognormal(0, 0.05) ** sign
            deaths = baseline_deaths * math.exp(-1.2 * coverage)
            expected_averted += baseline_deaths - deaths
            weekly_rows.append(
                make_stored_row(name, week=week, weekly_count=cases[index])
            )
            weekly_rows.append(
                make_stored_row(
                    name, week=week, weekly_count=deaths, indicator="deaths"
                )
            )
            if index >= 2:
                vaccination_rows.append(
                    make_vaccination_row(
                        name, first_monday + timedelta(weeks=index), 1000 * coverage
                    )
                )

    estimates = vaccine_effect.deaths_averted(
        countries(spark, *country_rows),
        store(spark, *weekly_rows),
        vaccinations(spark, *vaccination_rows),
        rollout_start=first_monday + timedelta(weeks=1),
    )
    estimates = table(estimates, "year_week", "country")
    totals = estimates.sum(numeric_only=True)
    assert totals.deaths_averted == pytest.approx(expected_averted, rel=1e-9)
    assert totals.deaths_averted_low < expected_averted < totals.deaths_averted_high
    assert (estimates.loc[weeks[:3]].deaths_averted == 0).all()
    sources = estimates.xs("Land 0", level="country").coverage_source
    assert list(sources[:3]) == ["before_rollout", "interpolated", "reported"]


def test_missing_coverage_is_filled_and_flagged(spark):
    weeks = make_week_labels(date(2021, 1, 4), 3)
    names = ["Early", "Late", "Never"]
    weekly_rows = [
        make_stored_row(name, week=week, weekly_count=5, indicator="deaths")
        for name in names
        for week in weeks
    ]
    weekly_rows.append(
        make_stored_row("Never", week="2021-40", weekly_count=5, indicator="deaths")
    )
    estimates = vaccine_effect.deaths_averted(
        countries(spark, *[{"country": name, "population": 100} for name in names]),
        store(spark, *weekly_rows),
        vaccinations(
            spark,
            make_vaccination_row("Early", date(2021, 1, 15), 30),
            make_vaccination_row("Late", date(2021, 2, 1), 40),
        ),
        rollout_start=date(2021, 1, 12),
    )
    assert collect_sorted_rows(
        estimates, "country", "year_week", "coverage_pct", "coverage_source"
    )[3:] == [
        ("Late", "2021-01", 0, "before_rollout"),
        ("Late", "2021-02", 10, "interpolated"),
        ("Late", "2021-03", 24, "interpolated"),
        ("Never", "2021-01", 0, "before_rollout"),
        ("Never", "2021-02", 20, "imputed"),
        ("Never", "2021-03", 27, "imputed"),
        ("Never", "2021-40", 27, "imputed"),
    ]


@parametrize_datasets
def test_weekly_estimates_are_non_null_and_within_bounds(spark, request, data):
    result = queries.estimate_deaths_averted(spark, request.getfixturevalue(data))
    estimates = table(result, "country", "year_week")
    assert estimates.notna().all(axis=None) and estimates.coverage_source.nunique() == 4
    tolerance = 1e-9 * estimates.deaths
    low = estimates.deaths_averted_low - tolerance
    high = estimates.deaths_averted_high + tolerance
    assert estimates.deaths_averted.between(low, high).all()
