"""DuckDB reference queries for the vaccination analyses."""

from epiledger.plans.shared_sql import ENRICHED, READINGS, SHEET

DATE_TO_YEAR_WEEK = f"""
WITH {READINGS}
SELECT date, strftime(date, '%G-%V') AS year_week, count(*) AS locations FROM readings GROUP BY date
"""

VACCINATIONS_BY_YEAR_WEEK = f"""
WITH {READINGS}
SELECT location, strftime(date, '%G-%V') AS year_week, date_trunc('week', date)::DATE AS week_start,
       count(*)::INT AS days_reported, max(date) AS reading_date,
       arg_max(people_fully_vaccinated, date) AS people_fully_vaccinated
FROM readings GROUP BY ALL
"""

VACCINATION_DAILY_FILL = f"""
WITH {READINGS},
days AS (
    SELECT location,
           unnest(generate_series(min(date), DATE '2023-10-25', INTERVAL 1 DAY))::DATE AS date
    FROM readings GROUP BY location
)
SELECT d.location, d.date, r.people_fully_vaccinated, (d.date - r.date)::INT AS days_stale
FROM days d ASOF JOIN readings r ON r.location = d.location AND d.date >= r.date
"""

COVERAGE_MILESTONES = f"""
WITH {SHEET}, {READINGS},
targets AS (SELECT country, population, unnest([30, 50, 80]) AS threshold_pct FROM inhabited)
SELECT country, threshold_pct,
       min(date) FILTER (people_fully_vaccinated * 100 >= threshold_pct * population::HUGEINT)
           AS reached_on,
       (reached_on - min(date))::INT AS days_taken
FROM targets JOIN readings ON location = country GROUP BY country, threshold_pct
"""

REGION_COVERAGE_BY_MONTH = f"""
WITH {SHEET}, {READINGS},
kept AS (SELECT * FROM readings WHERE location IN (SELECT country FROM inhabited)),
months AS (
    SELECT country, region, population, last_day(unnest((
        SELECT generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)
        FROM kept
    ))) AS month_end
    FROM inhabited
)
SELECT region, month_end, count(*) AS countries, sum(m.population)::BIGINT AS population,
       sum(r.people_fully_vaccinated) AS people_fully_vaccinated,
       sum(r.people_fully_vaccinated) / sum(m.population) * 100 AS coverage_pct
FROM months m ASOF JOIN kept r ON r.location = m.country AND m.month_end >= r.date
GROUP BY region, month_end
"""

ALLOCATE_VACCINATIONS = f"""
WITH RECURSIVE {ENRICHED},
covered AS MATERIALIZED (
    SELECT country, population, coverage_pct FROM outcomes WHERE coverage_pct IS NOT NULL
),
bisection(step, low, high) AS (
    SELECT 0, min(coverage_pct), max(coverage_pct) + 5 FROM covered
    UNION ALL
    SELECT step + 1, if(too_high, low, (low + high) / 2), if(too_high, (low + high) / 2, high)
    FROM (
        SELECT *, (
            SELECT sum(population * greatest(0, (low + high) / 2 - coverage_pct))
                   > 5 * sum(population)
            FROM covered
        ) AS too_high
        FROM bisection WHERE step < 80
    )
),
levelled AS (SELECT *, (SELECT arg_max(low, step) FROM bisection) AS floor_pct FROM covered)
SELECT *, population * greatest(0, floor_pct - coverage_pct) / 100 AS courses FROM levelled
"""
