"""Boundary tests for the analyses, using inputs whose results can be calculated by hand."""

from __future__ import annotations

from datetime import date

import pytest

from epiledger.plans.findings import comparisons, enrichment
from epiledger.plans.inputs import get_current_countries
from epiledger.plans.outbreaks import trends, waves
from epiledger.plans.quality import names
from epiledger.plans.quality import series as faults
from epiledger.plans.vaccination import coverage, series
from epiledger.schemas import SHEET_SCHEMA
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

ABSENT = object()


def make_consecutive_weekly_rows(*counts: object, **fields) -> list[dict]:
    """Build consecutive weekly rows for Arvo. The third week is 2020-53, the fourth 2021-01."""
    weeks = zip(make_week_labels(date(2020, 12, 14), len(counts)), counts)
    return [
        make_stored_row("Arvo", None, w, weekly_count=n, **fields)
        for w, n in weeks
        if n != ABSENT
    ]


@pytest.fixture(scope="module")
def arvo(spark):
    return countries(spark, {"country": "Arvo", "population": 10_000})


def test_current_countries_keeps_latest_row_even_with_null_fields(spark):
    rows = [(1, "Arvo", "NORTH", 500), (2, "\tArvo ", None, None), (3, " ", "SOUTH", 7)]
    current_df = get_current_countries(create_df(spark, SHEET_SCHEMA, rows))
    assert collect_sorted_rows(current_df, "country", "region", "population") == [
        ("Arvo", None, None)
    ]


def test_cumulative_check_spans_year_boundary_but_not_gaps(spark):
    counts = [
        ("2020-53", 100, 5),
        ("2021-01", 90, 5),
        ("2021-03", 999, 5),
        ("2021-04", 1004, 5),
    ]
    rows = [
        make_stored_row("Arvo", total, week, weekly_count=n)
        for week, total, n in counts
    ]
    mismatches_df = faults.find_cumulative_mismatches(store(spark, *rows))
    assert collect_sorted_rows(
        mismatches_df, "year_week", "difference", "total_fell"
    ) == [("2021-01", -15, True)]


def test_reporting_gaps_extend_to_latest_valid_week_across_series(spark):
    rows = make_consecutive_weekly_rows(None, 1, NAN, ABSENT, 1)
    other_rows = [
        make_stored_row("Borda", week="2021-04"),
        make_stored_row("Borda", week="2021-53"),
    ]
    assert collect_sorted_rows(
        faults.reporting_gaps(store(spark, *rows, *other_rows))
    ) == [
        ("Arvo", "cases", "2020-53", "2021-01", 2, False),
        ("Arvo", "cases", "2021-03", "2021-04", 2, True),
    ]


@pytest.mark.parametrize(("count", "flags"), [(75, []), (76, [("spike", 15)])])
def test_flags_spikes_above_five_times_neighbour_median(spark, count, flags):
    weekly_df = store(
        spark, *make_consecutive_weekly_rows(0, 10, ABSENT, count, 20, None, 40, 45)
    )
    assert (
        collect_sorted_rows(
            faults.find_count_spikes(weekly_df), "kind", "neighbour_median"
        )
        == flags
    )


def test_14_day_rate_requires_both_weeks(spark, arvo):
    rates_df = trends.compute_14_day_rates(
        arvo, store(spark, *make_consecutive_weekly_rows(1, 2, -2, 8, ABSENT, 5))
    )
    assert collect_sorted_rows(
        rates_df, "year_week", "cases_14_day", "fortnight_ratio"
    ) == [
        ("2020-51", None, None),
        ("2020-52", 3, None),
        ("2020-53", 0, None),
        ("2021-01", 6, 2),
        ("2021-03", None, None),
    ]


def test_smoothing_carries_trend_across_gaps(spark):
    smoothed_df = trends.smooth_cases(
        store(spark, *make_consecutive_weekly_rows(8, 16, ABSENT, 30))
    )
    assert collect_sorted_rows(smoothed_df, "level", "trend") == [
        (8, 0),
        (12, 1),
        (22, 2),
    ]


def test_waves_span_year_boundary_and_end_at_missing_count(spark, arvo):
    rows = make_consecutive_weekly_rows(9, 10, 30, 30, NAN, 50, 50, ABSENT, 10, 10, 11)
    assert collect_sorted_rows(waves.find_waves(arvo, store(spark, *rows))) == [
        ("Arvo", 1, "2020-52", "2021-01", 3, 70, "2020-53", 30),
        ("Arvo", 2, "2021-06", "2021-08", 3, 31, "2021-08", 11),
    ]


def test_best_lag_breaks_ties_by_shortest_lag(spark):
    cycle = [10, 50, 20, 90]
    cases = make_consecutive_weekly_rows(*cycle * 8)
    deaths = make_consecutive_weekly_rows(90, *cycle * 8, indicator="deaths")
    lags_df = waves.compute_death_lag_correlations(
        store(spark, *cases, *deaths)
    ).filter("correlation > 0.999")
    assert collect_sorted_rows(lags_df, "lag_weeks", "is_best") == [
        (1, True),
        (5, False),
    ]


@pytest.mark.parametrize(
    ("in_feed", "reported"), [(11_000, 0), (11_001, 1), (-(2**63), 1)]
)
def test_reports_population_mismatches_above_ten_percent(
    spark, arvo, in_feed, reported
):
    weekly_df = store(
        spark,
        make_stored_row("Arvo", population=in_feed),
        make_stored_row("Arvo", week="2023-01"),
    )
    assert names.find_population_mismatches(arvo, weekly_df).count() == reported


def test_decreased_reading_is_forward_filled_without_resetting_milestone(spark, arvo):
    readings = [(1, 100), (2, 3000), (2, 2000), (3, 50), (9, None)]
    vaccinations_df = vaccinations(
        spark,
        *[make_vaccination_row("Arvo", date(2021, 3, day), n) for day, n in readings],
    )
    filled_df = series.forward_fill_daily(vaccinations_df, through=date(2021, 3, 4))
    assert [row[2:] for row in collect_sorted_rows(filled_df)] == [
        (100, 0),
        (3000, 0),
        (50, 0),
        (50, 1),
    ]
    assert collect_sorted_rows(
        coverage.milestones(arvo, vaccinations_df, [30, 31])
    ) == [
        ("Arvo", 30, date(2021, 3, 2), 1),
        ("Arvo", 31, None, None),
    ]


def test_weekly_panel_uses_latest_reading_as_of_sunday(spark, arvo):
    sunday = date(2020, 12, 27)
    monday = date(2020, 12, 28)
    vaccinations_df = vaccinations(
        spark,
        make_vaccination_row("Arvo", sunday, 100),
        make_vaccination_row("Arvo", monday, 200),
    )
    panel_df = enrichment.build_weekly_panel(
        arvo, store(spark, *make_consecutive_weekly_rows(1, 1, 1)), vaccinations_df
    )
    assert collect_sorted_rows(
        panel_df, "year_week", "reading_date", "coverage_pct"
    ) == [
        ("2020-51", None, None),
        ("2020-52", sunday, 1),
        ("2020-53", monday, 2),
    ]


@pytest.mark.parametrize(
    ("supply_pct", "floor_pct", "courses"),
    [(1, 5, [5, 0, 0]), (10, 20, [20, 30, 0]), (80, 104, [104, 282, 14])],
)
def test_allocation_raises_lowest_coverage_countries_to_common_floor(
    spark, supply_pct, floor_pct, courses
):
    rows = [("A", 100, 0), ("B", 300, 10), ("C", 100, 90)]
    coverage_df = create_df(
        spark, "country string, population bigint, coverage_pct double", rows
    )
    allocation = collect_sorted_rows(coverage.allocate_courses(coverage_df, supply_pct))
    assert [row[3:] for row in allocation] == [
        (floor_pct, amount) for amount in courses
    ]


def test_middle_coverage_band_includes_both_bounds(spark):
    schema = "country string, coverage_pct double, cases double, deaths double, fatality double"
    rows = [
        ("A", 30, 4, 1, 0.25),
        ("B", 80, 12, 9, 0.75),
        ("C", 80.1, 2, 1, 0.5),
        ("D", None),
    ]
    assert collect_sorted_rows(
        comparisons.fatality_by_band(create_df(spark, schema, rows))
    ) == [
        ("30_to_80", 2, 16, 10, 0.625, 0.5),
        ("over_80", 1, 2, 1, 0.5, 0.5),
    ]
