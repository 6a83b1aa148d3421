"""DuckDB SQL equivalents of the exact (non-approximate) outbreak analyses."""

from epiledger.plans.shared_sql import SHEET, WEEKS

TRUE_14_DAY_RATE = f"""
WITH {SHEET}, {WEEKS},
cases AS (SELECT * FROM weeks WHERE indicator = 'cases'),
fortnights AS (
    SELECT w.country, w.year_week, w.monday, w.weekly_count + p.weekly_count AS total
    FROM cases w LEFT JOIN cases p ON p.country = w.country AND p.monday = w.monday - 7
)
SELECT f.country, f.year_week, f.total AS cases_14_day,
       f.total / c.population * 100000 AS rate_per_100k,
       if(p.total > 0, f.total / p.total, NULL) AS fortnight_ratio
FROM fortnights f
JOIN inhabited c ON c.country = f.country
LEFT JOIN fortnights p ON p.country = f.country AND p.monday = f.monday - 14
"""

SMOOTH_CASE_TREND = f"""
WITH RECURSIVE {WEEKS},
series AS MATERIALIZED (
    SELECT country, year_week, weekly_count, row_number() OVER in_order AS step,
           (monday - lag(monday) OVER in_order) / 7 AS gap
    FROM weeks WHERE indicator = 'cases' AND weekly_count >= 0
    WINDOW in_order AS (PARTITION BY country ORDER BY monday)
),
smoothed(step, country, year_week, weekly_count, level, trend) AS (
    SELECT step, country, year_week, weekly_count, weekly_count, 0::DOUBLE
    FROM series WHERE step = 1
    UNION ALL
    SELECT s.step, s.country, s.year_week, s.weekly_count,
           0.5 * s.weekly_count + 0.5 * (p.level + s.gap * p.trend) AS next_level,
           0.25 * (next_level - p.level) / s.gap + 0.75 * p.trend
    FROM smoothed p JOIN series s ON s.country = p.country AND s.step = p.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
"""

OUTBREAK_WAVES = f"""
WITH {SHEET}, {WEEKS},
high AS (
    SELECT country, year_week, monday, weekly_count,
           lag(monday) OVER (PARTITION BY country ORDER BY monday) IS DISTINCT FROM monday - 7
               AS starts
    FROM weeks JOIN inhabited c USING (country)
    WHERE indicator = 'cases' AND weekly_count * 1000 >= c.population
),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY country ORDER BY monday) AS run FROM high)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY run))::INT AS wave,
       min(year_week) AS first_week, max(year_week) AS last_week, count(*)::INT AS weeks,
       sum(weekly_count) AS total_cases,
       first(year_week ORDER BY weekly_count DESC, monday) AS peak_week,
       max(weekly_count) AS peak_count
FROM runs GROUP BY country, run HAVING count(*) >= 3
"""

CASE_DEATH_LAG = f"""
WITH {WEEKS},
cases AS (
    SELECT *, unnest(range(7))::INT AS lag_weeks
    FROM weeks WHERE indicator = 'cases' AND weekly_count >= 0
),
lags AS (
    SELECT c.country, lag_weeks, count(*) AS pairs,
           corr(c.weekly_count, d.weekly_count) AS correlation
    FROM cases c JOIN weeks d ON d.country = c.country AND d.monday = c.monday + 7 * lag_weeks
    WHERE d.indicator = 'deaths' AND d.weekly_count >= 0
    GROUP BY c.country, lag_weeks
    HAVING pairs >= 20 AND count(DISTINCT c.weekly_count) > 1 AND count(DISTINCT d.weekly_count) > 1
)
SELECT *, row_number() OVER best_first = 1 AS is_best FROM lags
WINDOW best_first AS (PARTITION BY country ORDER BY round(correlation, 9) DESC, lag_weeks)
"""
