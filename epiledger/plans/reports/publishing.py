"""Publish the five standard reports to the warehouse."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from epiledger.concurrency import side_by_side
from epiledger.functions.weeks import date_to_week_label
from epiledger.operators.constraints import find_duplicate_rows
from epiledger.plans.loads.full import initial_load
from epiledger.plans.reports import rates, regions
from epiledger.plans.reports.view import Scope, cases_view, define_cases_view
from epiledger.schemas import COUNTRIES, WEEKLY
from epiledger.sources.tables import StoredTable
from epiledger.sources.warehouse import Warehouse

NAMESPACE = "reports"


def find_duplicate_records(
    countries: DataFrame, weekly: DataFrame, scope: Scope = "latest_load"
) -> DataFrame:
    """Return the duplicate rows of the cases view, with their ``count``.

    The weekly table has one row per key, so a view row is duplicated exactly as often as its
    country row. Counting country duplicates first avoids grouping the whole view by every column.
    """
    duplicates = cases_view(find_duplicate_rows(countries), weekly, scope)
    return duplicates.select(
        *[name for name in duplicates.columns if name != "count"], "count"
    )


def publish_reports(warehouse: Warehouse, report_date: date) -> dict[str, StoredTable]:
    """Define the cases view over the stored tables and overwrite the five report tables."""
    view = warehouse.spark.table(define_cases_view(warehouse))
    countries = warehouse.table(COUNTRIES).read()
    weekly = warehouse.table(WEEKLY).read()
    week = date_to_week_label(report_date)
    reports = {
        "highest_rate": rates.get_highest_rates(view, week),
        "lowest_rates": rates.lowest_rates(view, week),
        "top_rates_among_richest": rates.top_rates_among_richest(view),
        "region_totals": regions.region_totals(view, week),
        "duplicates": find_duplicate_records(countries, weekly, scope="all"),
    }
    tables = {
        name: warehouse.table_like(df, NAMESPACE, name) for name, df in reports.items()
    }
    side_by_side(
        warehouse.spark,
        [partial(tables[name].write, reports[name]) for name in reports],
    )
    return tables


def load_and_publish_reports(
    feed_files: DataFrame,
    country_files: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    report_date: date,
) -> dict[str, StoredTable]:
    """Run the full pipeline: load both tables from the downloaded files, then publish reports."""
    initial_load(feed_files, country_files, warehouse, run_date)
    return publish_reports(warehouse, report_date)
