"""Test the cases view and its reports on small inputs whose results can be verified by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from epiledger.plans.reports import publishing, queries, rates, regions
from epiledger.plans.reports.view import cases_view
from tests.builders import (
    DAY_1,
    countries,
    feed,
    store,
    make_stored_row,
    collect_sorted_rows,
)

COUNTRY_COLUMNS = (
    "country",
    "region",
    "population",
    "pop_density_per_sq_mi",
    "gdp__per_capita",
)
COUNTRY_ROWS = [
    ("Arvo", "NORTH", 1000, 48.0, 50_000),
    ("Borda", "NORTH", 4000, 2.5, 30_000),
    ("Corin", "SOUTH", 2000, 100.25, None),
    ("Dovia", "SOUTH", 500, None, 1000),
    ("Elbar", "WEST", 800, 7.0, 9000),
]
WEEKLY_ROWS = [
    make_stored_row("Arvo", 10),
    make_stored_row("Arvo", 1, indicator="deaths", updated_at=DAY_1),
    make_stored_row("Borda", 20),
    make_stored_row("Corin", 60),
    make_stored_row("Dovia", None),
    make_stored_row("Arvo", 15, "2020-32"),
    make_stored_row("Borda", 200, "2020-32"),
    make_stored_row("Corin", 70, "2020-32"),
    make_stored_row("World", 999, "2020-33"),
]


@pytest.fixture(scope="module")
def listed(spark):
    return countries(spark, *[dict(zip(COUNTRY_COLUMNS, row)) for row in COUNTRY_ROWS])


@pytest.fixture(scope="module")
def view(spark, listed):
    return cases_view(listed, store(spark, *WEEKLY_ROWS))


def collect_ranked_rates(report_df) -> list[tuple]:
    return (
        report_df.orderBy("position").select("country", F.round(rates.RATE)).collect()
    )


def test_view_contains_exactly_the_reference_countries(view):
    assert view.count() == 8
    assert collect_sorted_rows(view.filter("year_week IS NULL"), "country") == [
        ("Elbar",)
    ]
    assert view.filter("country = 'World'").isEmpty()


def test_registered_view_can_be_queried_by_name(spark, sample_dir):
    df = queries.country_cases_view(spark, sample_dir)
    assert spark.sql("SELECT count(*) FROM country_cases").first()[0] == df.count() > 0


def test_highest_rates_respect_null_ordering(view):
    assert collect_ranked_rates(rates.get_highest_rates(view, "2020-31")) == [
        ("Dovia", None)
    ]
    assert collect_ranked_rates(
        rates.get_highest_rates(view, "2020-31", nulls="last")
    ) == [("Corin", 3000)]


def test_lowest_rates_exclude_nulls(view):
    lowest = rates.lowest_rates(view, "2020-31")
    assert collect_ranked_rates(lowest) == [
        ("Borda", 500),
        ("Arvo", 1000),
        ("Corin", 3000),
    ]


def test_latest_week_considers_only_reference_countries(view):
    assert collect_ranked_rates(rates.top_rates_among_richest(view, 2, 1)) == [
        ("Corin", 3500)
    ]
    assert collect_ranked_rates(rates.top_rates_among_richest(view, 2, 1, "last")) == [
        ("Borda", 5000)
    ]
    assert [
        row.country for row in collect_ranked_rates(rates.rank_by_gdp_then_rate(view))
    ] == [
        "Corin",
        "Arvo",
        "Borda",
    ]


def test_region_totals(view):
    assert collect_sorted_rows(regions.region_totals(view, "2020-31")) == [
        ("NORTH", 50.5, 15_000, 6000),
        ("SOUTH", 100.25, 30_000, 30_000),
    ]


def test_duplicate_countries_produce_duplicate_records(spark, listed):
    weekly_df = store(spark, *WEEKLY_ROWS)
    assert publishing.find_duplicate_records(listed, weekly_df).isEmpty()
    duplicated_df = listed.union(listed.filter("country IN ('Borda', 'Elbar')"))
    assert collect_sorted_rows(
        publishing.find_duplicate_records(duplicated_df, weekly_df),
        "country",
        "year_week",
        "count",
    ) == [
        ("Borda", "2020-31", 2),
        ("Borda", "2020-32", 2),
        ("Elbar", None, 2),
    ]
