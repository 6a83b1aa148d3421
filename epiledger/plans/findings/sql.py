"""DuckDB SQL equivalents of the cross-dataset analysis queries."""

from __future__ import annotations

from epiledger.plans.shared_sql import ENRICHED, READINGS, SHEET, WEEKS, nan_to_null
from epiledger.schemas import NUMERIC_ATTRIBUTES


def _compare_extremes_sql(rank_col: str, compare_col: str, k: int) -> str:
    return f"""
        WITH {ENRICHED},
        kept AS (
            SELECT country, {rank_col}, {compare_col}, count(*) OVER () AS countries,
                   {nan_to_null(f"corr({rank_col}, {compare_col}) OVER ()")} AS correlation,
                   row_number() OVER (ORDER BY {rank_col} DESC, country) AS down,
                   row_number() OVER (ORDER BY {rank_col}, country) AS up
            FROM outcomes WHERE {rank_col} IS NOT NULL AND {compare_col} IS NOT NULL
        )
        SELECT 'highest' AS side, down::INT AS position, * EXCLUDE (down, up)
        FROM kept WHERE down <= {k}
        UNION ALL
        SELECT 'lowest', up::INT, * EXCLUDE (down, up) FROM kept WHERE up <= {k}
    """


ENRICH_VACCINATIONS = f"""
WITH {ENRICHED}
SELECT country, region, population, gdp__per_capita, pop_density_per_sq_mi, cases, deaths,
       reading_date, people_fully_vaccinated, coverage_pct, cases_per_100k,
       deaths / nullif(cases, 0) AS fatality
FROM enriched
"""

WEEKLY_ENRICHED_PANEL = f"""
WITH {SHEET}, {WEEKS}, {READINGS}
SELECT c.country, w.year_week, c.region, c.gdp__per_capita,
       w.cumulative_count AS cases, d.cumulative_count AS deaths,
       cases / c.population * 100000 AS cases_per_100k,
       if(cases > 0, deaths / cases, NULL) AS fatality,
       r.date AS reading_date, r.people_fully_vaccinated / c.population * 100 AS coverage_pct
FROM inhabited c
JOIN weeks w ON w.country = c.country AND w.indicator = 'cases'
LEFT JOIN weeks d ON d.country = c.country AND d.monday = w.monday AND d.indicator = 'deaths'
ASOF LEFT JOIN readings r ON r.location = c.country AND w.monday + 6 >= r.date
"""

GDP_VS_COVERAGE = f"""
SELECT * EXCLUDE (position) FROM ({_compare_extremes_sql("gdp__per_capita", "coverage_pct", 1)})
"""

DENSITY_VS_CASES = _compare_extremes_sql("pop_density_per_sq_mi", "cases_per_100k", 2)

FATALITY_VS_COVERAGE = _compare_extremes_sql("fatality", "coverage_pct", 3)

COVERAGE_BY_GDP_QUINTILE = f"""
WITH {ENRICHED},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY gdp__per_capita, country) - 1 AS r, count(*) OVER () AS n
    FROM outcomes WHERE gdp__per_capita IS NOT NULL AND coverage_pct IS NOT NULL
)
SELECT (5 * r // n + 1)::INT AS quintile, count(*) AS countries,
       min(gdp__per_capita) AS min_gdp, max(gdp__per_capita) AS max_gdp,
       avg(coverage_pct) AS mean_coverage_pct,
       sum(people_fully_vaccinated) / sum(population) * 100 AS weighted_coverage_pct
FROM ranked GROUP BY quintile
"""

FATALITY_BY_COVERAGE_BAND = f"""
WITH {ENRICHED}
SELECT CASE WHEN coverage_pct < 30 THEN 'under_30' WHEN coverage_pct > 80 THEN 'over_80'
            ELSE '30_to_80' END AS band,
       count(*) AS countries, sum(cases) AS total_cases, sum(deaths) AS total_deaths,
       sum(deaths) / sum(cases) AS pooled_fatality, median(fatality) AS median_fatality
FROM outcomes WHERE coverage_pct IS NOT NULL AND fatality IS NOT NULL GROUP BY band
"""

ATTRIBUTE_CORRELATIONS = f"WITH {ENRICHED}" + " UNION ALL ".join(
    f"""
    SELECT '{attribute}' AS attribute, '{outcome}' AS outcome,
           count({attribute} + {outcome}) AS countries,
           {nan_to_null(f"corr({attribute}, {outcome})")} AS correlation
    FROM outcomes
    """
    for attribute in NUMERIC_ATTRIBUTES
    for outcome in ("cases_per_100k", "fatality", "coverage_pct")
)

VULNERABLE_COUNTRIES = f"""
WITH {ENRICHED}
SELECT country, region, coverage_pct, fatality,
       sum(deaths) OVER () / sum(cases) OVER () AS world_fatality,
       population - people_fully_vaccinated AS unprotected_people
FROM outcomes WHERE fatality IS NOT NULL
QUALIFY fatality > world_fatality AND coverage_pct < 30
"""
