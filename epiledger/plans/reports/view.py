"""The cases view: every country with its case counts and its cases per 100,000 people."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from epiledger.schemas import COUNTRIES, WEEKLY
from epiledger.sources.warehouse import Warehouse

VIEW_NAME = "country_cases"

Scope = Literal["latest_load", "all"]

# Written as SQL because the catalog stores a view as text.
_VIEW_SQL_TEMPLATE = """
    WITH cases AS (
        SELECT country, nanvl(cumulative_count, NULL) AS cumulative_count, year_week, indicator
        FROM {{weekly}}
        WHERE indicator = 'cases' AND {in_scope}
    )
    SELECT countries.*, cases.cumulative_count, cases.year_week, cases.indicator,
           try_divide(cases.cumulative_count, countries.population) * 100000 AS cases_per_100k
    FROM {{countries}} AS countries
    LEFT JOIN cases ON countries.country = cases.country
"""

_SCOPE_FILTERS = {
    "latest_load": "updated_at = (SELECT max(updated_at) FROM {weekly} WHERE indicator = 'cases')",
    "all": "true",
}


def cases_view(
    countries: DataFrame, weekly: DataFrame, scope: Scope = "latest_load"
) -> DataFrame:
    """Left join countries to their weekly case counts; a country without counts appears once.

    ``latest_load`` includes only the weeks written by the latest load of cases. Daily loads set
    ``updated_at`` only on changed rows, so use ``all`` for an incrementally loaded table.
    """
    return weekly.sparkSession.sql(
        _build_view_sql(scope), countries=countries, weekly=weekly
    )


def define_cases_view(warehouse: Warehouse, scope: Scope = "all") -> str:
    """Create or replace the view over the stored tables, and return its name.

    The view references the tables by name, so it reflects subsequent loads.
    """
    countries = warehouse.table(COUNTRIES)
    weekly = warehouse.table(WEEKLY)
    countries.register()
    weekly.register()
    name = warehouse.sql_name(WEEKLY.namespace, VIEW_NAME)
    query = _build_view_sql(scope).format(countries=countries.name, weekly=weekly.name)
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return name


def _build_view_sql(scope: Scope) -> str:
    if scope not in _SCOPE_FILTERS:
        raise ValueError(f"scope must be one of {list(_SCOPE_FILTERS)}, not {scope!r}")
    return _VIEW_SQL_TEMPLATE.format(in_scope=_SCOPE_FILTERS[scope])
