"""DuckDB reference queries for the cases view and its reports."""

from epiledger.plans.loads.sql import (
    DAILY_INCREMENTAL_LOAD,
    INITIAL_LOAD,
    INITIAL_LOAD_COUNTRIES,
)
from epiledger.plans.shared_sql import SHEET, STORE

_RATE = "w.cumulative_count / nullif(c.population, 0) * 100000"

_VIEW = f"""{SHEET}, {STORE},
latest_cases AS (
    SELECT * FROM store WHERE indicator = 'cases' QUALIFY updated_at = max(updated_at) OVER ()
),
cases_view AS (
    SELECT c.* EXCLUDE (line_id), DATE '2023-10-20' AS updated_at,
           w.cumulative_count, w.year_week, w.indicator, {_RATE} AS cases_per_100k
    FROM sheet c LEFT JOIN latest_cases w ON c.country = w.country
)"""

_LATEST_WEEK = f"""{_VIEW},
latest_week AS (
    SELECT *, (gdp__per_capita IS NULL) = (null_order = 'first') AS goes_first
    FROM (
        SELECT unnest(['first', 'last']) AS null_order, country, cases_per_100k, gdp__per_capita
        FROM cases_view
        WHERE year_week = (SELECT max(year_week) FROM cases_view) AND cases_per_100k IS NOT NULL
    )
)"""

_GDP_ORDER = "goes_first DESC, gdp__per_capita DESC"

COUNTRY_CASES_VIEW = f"WITH {_VIEW} SELECT * FROM cases_view"

HIGHEST_RATE = f"""
WITH {_VIEW},
rates AS (SELECT country, cases_per_100k, year_week FROM cases_view WHERE year_week = '2020-31')
(
    SELECT 'first' AS null_order, * FROM rates
    ORDER BY cases_per_100k DESC NULLS FIRST, country LIMIT 1
)
UNION ALL
(SELECT 'last', * FROM rates ORDER BY cases_per_100k DESC NULLS LAST, country LIMIT 1)
"""

LOWEST_RATES = f"""
WITH {_VIEW}
SELECT (row_number() OVER (ORDER BY cases_per_100k, country))::INT AS position,
       country, cases_per_100k, year_week
FROM cases_view WHERE year_week = '2020-31' AND cases_per_100k IS NOT NULL
QUALIFY position <= 10
"""

TOP_RATES_AMONG_RICHEST = f"""
WITH {_LATEST_WEEK},
richest AS (
    SELECT * FROM latest_week
    QUALIFY row_number() OVER (
        PARTITION BY null_order ORDER BY {_GDP_ORDER}, country, cases_per_100k DESC
    ) <= 20
)
SELECT null_order, (row_number() OVER ranking)::INT AS position,
       country, cases_per_100k, gdp__per_capita
FROM richest
WINDOW ranking AS (PARTITION BY null_order ORDER BY cases_per_100k DESC, country, {_GDP_ORDER})
QUALIFY position <= 10
"""

RICHEST_THEN_RATE = f"""
WITH {_LATEST_WEEK}
SELECT null_order, (row_number() OVER ranking)::INT AS position,
       country, cases_per_100k, gdp__per_capita
FROM latest_week
WINDOW ranking AS (PARTITION BY null_order ORDER BY {_GDP_ORDER}, cases_per_100k DESC, country)
QUALIFY position <= 20
"""

REGION_TOTALS = f"""
WITH {_VIEW}
SELECT region, sum(pop_density_per_sq_mi) AS total_pop_density,
       sum(cases_per_100k) * 10 AS total_cumulative_cases_per_1000000,
       sum(cumulative_count) FILTER (cases_per_100k IS NOT NULL)
           / nullif(sum(population) FILTER (cases_per_100k IS NOT NULL), 0)
           * 1000000 AS weighted_cases_per_1000000
FROM cases_view WHERE year_week = '2020-31' GROUP BY region
"""

FIND_DUPLICATES = f"""
WITH {_VIEW} SELECT *, count(*) AS count FROM cases_view GROUP BY ALL HAVING count(*) > 1
"""

WEEKLY_RATE_RANKINGS = f"""
WITH {_VIEW},
ranked AS (
    SELECT year_week, country, cases_per_100k,
           row_number() OVER (PARTITION BY year_week ORDER BY cases_per_100k DESC, country) AS down,
           row_number() OVER (PARTITION BY year_week ORDER BY cases_per_100k, country) AS up
    FROM cases_view WHERE cases_per_100k IS NOT NULL
)
SELECT year_week, 'highest' AS side, down::INT AS position, country, cases_per_100k
FROM ranked WHERE down <= 10
UNION ALL
SELECT year_week, 'lowest', up::INT, country, cases_per_100k FROM ranked WHERE up <= 10
"""

REGION_WEEKLY_ROLLUP = f"""
WITH {SHEET}, {STORE}
SELECT if(grouping(region) = 1, 'world', 'region') AS level, region, year_week, indicator,
       count(*) AS countries, sum(c.population)::BIGINT AS population,
       sum(w.weekly_count) AS weekly_count,
       sum(w.weekly_count) / sum(c.population) * 1000000 AS per_million
FROM inhabited c JOIN store w USING (country)
WHERE indicator IN ('cases', 'deaths') AND w.weekly_count IS NOT NULL
GROUP BY year_week, indicator, ROLLUP (region)
"""

FILES_TO_REPORTS = f"""
SELECT region, sum(pop_density_per_sq_mi) AS total_pop_density,
       sum({_RATE}) * 10 AS total_cumulative_cases_per_1000000
FROM ({INITIAL_LOAD_COUNTRIES}) c JOIN ({INITIAL_LOAD}) w USING (country)
WHERE indicator = 'cases' AND year_week = '2020-31' GROUP BY region
"""

REFRESH_VIEW_AFTER_LOAD = f"""
WITH {SHEET},
current_cases AS (
    SELECT * FROM ({DAILY_INCREMENTAL_LOAD})
    WHERE indicator = 'cases' AND cumulative_count IS NOT NULL
    QUALIFY year_week = max(year_week) OVER (PARTITION BY country)
)
SELECT country, year_week, cumulative_count, {_RATE} AS cases_per_100k
FROM countries c LEFT JOIN current_cases w USING (country)
"""

GLOBAL_MAX = """
SELECT max(updated_at) AS updated_at, max(year_week) AS year_week
FROM weekly_store WHERE indicator = 'cases'
"""

FILTER_LATEST_LOAD = f"""
WITH {_VIEW} SELECT country, year_week, cumulative_count, updated_at FROM latest_cases
"""

FILTER_LATEST_PERIOD = f"""
WITH {_LATEST_WEEK}
SELECT country, cases_per_100k, gdp__per_capita FROM latest_week WHERE null_order = 'first'
"""

FILTER_PREDICATES = f"""
WITH {_VIEW}
SELECT country, cases_per_100k, year_week
FROM cases_view WHERE year_week = '2020-31' AND cases_per_100k IS NOT NULL
"""

RATE_PER_CAPITA = f"""
WITH {STORE}
SELECT country, year_week, indicator,
       cumulative_count / nullif(population, 0) * 100000 AS per_100k, per_100k * 10 AS per_million
FROM store
"""
