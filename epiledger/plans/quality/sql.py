"""DuckDB SQL equivalents of the exact data quality checks."""

from __future__ import annotations

from epiledger.plans.shared_sql import KEY, SHEET, STORE, WEEKS, nan_to_null, trimmed
from epiledger.schemas import COUNTRIES, VACCINATIONS, WEEKLY


def _table_definition(table: str, key_columns: tuple[str, ...]) -> str:
    return f"""
        SELECT '{table}' AS table_name, ordinal_position::INT AS position, column_name,
               CASE data_type WHEN 'BIGINT' THEN 'INTEGER' WHEN 'DOUBLE' THEN 'NUMERIC'
                              WHEN 'TIMESTAMP' THEN 'TIMESTAMP' WHEN 'BOOLEAN' THEN 'BOOLEAN'
                              ELSE 'TEXT' END AS sql_type,
               missing_count, missing_count > 0 AS nullable, column_name IN {list(key_columns)} AS is_key
        FROM information_schema.columns
        JOIN (
            UNPIVOT (
                SELECT count(CASE
                    WHEN COLUMNS(*) IS NULL THEN 1
                    WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan' THEN 1
                END)
                FROM {table}
            ) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
        ) USING (column_name)
        WHERE columns.table_name = '{table}'
    """


def _normalize_name(name: str) -> str:
    normalized = f"replace(lower(strip_accents({name})), '&', 'and')"
    return rf"regexp_replace({normalized}, '[^\pL\p{{Nd}}]', '', 'g')"


PROFILE_SCHEMA = " UNION ALL ".join(
    [
        _table_definition("weekly_feed", WEEKLY.key),
        _table_definition("weekly_store", WEEKLY.key),
        _table_definition("country_sheet", COUNTRIES.key),
        _table_definition("vaccinations", VACCINATIONS.key),
    ]
)

CHECK_CONSTRAINTS = f"""
WITH keyed(table_name, parts) AS (
    SELECT 'weekly_feed', [{trimmed("country")}, year_week, indicator, snapshot_date::TEXT]
    FROM weekly_feed
    UNION ALL SELECT 'country_sheet', [{trimmed("country")}] FROM country_sheet
    UNION ALL SELECT 'vaccinations', [iso_code, location, date::TEXT] FROM vaccinations
),
counted AS (SELECT *, count(*) AS row_count FROM keyed GROUP BY ALL)
SELECT table_name,
       CASE WHEN len(list_filter(parts, lambda part: part <> '')) < len(parts) THEN 'not_null'
            WHEN row_count > 1 THEN 'unique' END AS rule,
       parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, parts[4] AS key_4, row_count
FROM counted WHERE rule IS NOT NULL
"""

_MISSING_COLUMNS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in WEEKLY.schema.names
)

FILTER_ANY_NULL = f"""
WITH {STORE}
SELECT {KEY}, concat_ws(',', {_MISSING_COLUMNS}) AS missing_columns,
       len(string_split(missing_columns, ','))::INT AS missing_count
FROM store WHERE missing_columns <> ''
"""

UNMATCHED_COUNTRIES = f"""
WITH names(country, origin) AS (
    SELECT {trimmed("country")}, 'sheet' FROM country_sheet
    UNION ALL SELECT country, 'weekly' FROM weekly_store
    UNION ALL SELECT location, 'vaccination' FROM vaccinations
)
SELECT country, count(*) FILTER (origin = 'sheet') AS sheet_rows,
       count(*) FILTER (origin = 'weekly') AS weekly_rows,
       count(*) FILTER (origin = 'vaccination') AS vaccination_rows
FROM names WHERE country <> '' GROUP BY country HAVING count(DISTINCT origin) < 3
"""

SUGGEST_COUNTRY_MATCHES = f"""
WITH {SHEET},
only_weekly AS (
    SELECT country AS weekly_name, {_normalize_name("country")} AS folded
    FROM (SELECT country FROM weekly_store EXCEPT SELECT country FROM sheet)
),
only_sheet AS (
    SELECT country AS sheet_name, {_normalize_name("country")} AS folded
    FROM (SELECT country FROM sheet EXCEPT SELECT country FROM weekly_store)
)
SELECT weekly_name, sheet_name, levenshtein(w.folded, s.folded)::INT AS distance
FROM only_weekly w JOIN only_sheet s ON levenshtein(w.folded, s.folded) <= 1
WHERE w.folded <> '' AND s.folded <> ''
"""

COUNTRY_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT {trimmed("country")} AS name, nullif({trimmed("country_code")}, '') AS code
    FROM (
        SELECT country, country_code FROM weekly_feed
        UNION SELECT location, iso_code FROM vaccinations
    )
    WHERE name <> ''
),
reaches(country, name) AS (
    SELECT name, name FROM links
    UNION
    SELECT r.country, b.name
    FROM reaches r JOIN links a ON a.name = r.name JOIN links b ON b.code = a.code
)
SELECT country, min(name) AS group_name, count(DISTINCT name) AS name_count,
       count(DISTINCT code) AS code_count
FROM reaches JOIN links USING (name) GROUP BY country
"""

POPULATION_MISMATCHES = f"""
WITH {SHEET},
latest AS (
    SELECT * FROM weekly_store WHERE indicator = 'cases' AND population IS NOT NULL
    QUALIFY year_week = max(year_week) OVER (PARTITION BY country)
)
SELECT country, year_week, c.population AS sheet_population, w.population AS feed_population,
       w.population / c.population AS ratio
FROM inhabited c JOIN latest w USING (country)
WHERE abs(w.population::HUGEINT - c.population) * 10 > c.population
"""

CUMULATIVE_COUNT_BREAKS = f"""
WITH {WEEKS}
SELECT w.country, w.indicator, w.year_week, w.weekly_count, w.cumulative_count,
       p.cumulative_count AS previous_cumulative,
       w.cumulative_count - p.cumulative_count - w.weekly_count AS difference,
       w.cumulative_count < p.cumulative_count AS total_fell
FROM weeks w
JOIN weeks p ON p.country = w.country AND p.indicator = w.indicator AND p.monday = w.monday - 7
WHERE difference <> 0
"""

REPORTING_GAPS = f"""
WITH {WEEKS},
reports AS (SELECT country, indicator, monday FROM weeks WHERE weekly_count IS NOT NULL),
starts AS (SELECT country, indicator, min(monday) AS started FROM reports GROUP BY ALL),
silent AS (
    SELECT country, indicator, monday, year_week,
           monday - 7 * (row_number() OVER (PARTITION BY country, indicator ORDER BY monday))::INT
               AS run
    FROM starts JOIN calendar ON monday > started AND monday <= (SELECT max(monday) FROM weeks)
    ANTI JOIN reports USING (country, indicator, monday)
)
SELECT country, indicator, min(year_week) AS first_week, max(year_week) AS last_week,
       count(*)::INT AS weeks, max(monday) = (SELECT max(monday) FROM weeks) AS is_open
FROM silent GROUP BY country, indicator, run
"""

WEEKLY_COUNT_SPIKES = f"""
WITH {WEEKS},
compared AS (
    SELECT w.country, w.indicator, w.year_week, w.weekly_count,
           if(count(n.weekly_count) >= 4, median(n.weekly_count), NULL) AS neighbour_median
    FROM weeks w
    LEFT JOIN weeks n ON n.country = w.country AND n.indicator = w.indicator
                     AND n.monday <> w.monday AND n.monday BETWEEN w.monday - 21 AND w.monday + 21
    GROUP BY ALL
)
SELECT country, indicator, year_week, if(weekly_count < 0, 'negative', 'spike') AS kind,
       weekly_count, neighbour_median
FROM compared
WHERE weekly_count < 0 OR (weekly_count >= 50 AND weekly_count > 5 * neighbour_median)
"""

VACCINATION_READING_FAULTS = f"""
WITH days AS (
    SELECT location, date, max({nan_to_null("people_fully_vaccinated")}) AS reading,
           max({nan_to_null("people_vaccinated")}) AS people_vaccinated
    FROM vaccinations WHERE location IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL HAVING reading IS NOT NULL
),
paired AS (
    SELECT *, lag(reading) OVER (PARTITION BY location ORDER BY date) AS previous_reading FROM days
)
SELECT location, date, reading AS people_fully_vaccinated, previous_reading, people_vaccinated,
       (reading < previous_reading) IS TRUE AS fell,
       (reading > people_vaccinated) IS TRUE AS exceeds_vaccinated
FROM paired WHERE fell OR exceeds_vaccinated
"""

REPAIR_WEEKLY_SERIES = f"""
WITH {WEEKS},
reports AS (
    SELECT country, indicator, monday, cumulative_count,
           min(cumulative_count) OVER (PARTITION BY country, indicator ORDER BY monday DESC)
               AS total
    FROM weeks WHERE isfinite(cumulative_count) AND cumulative_count >= 0
),
spans AS (
    SELECT country, indicator, min(monday) AS low, max(monday) AS high FROM reports GROUP BY ALL
),
grid AS (FROM spans JOIN calendar ON monday BETWEEN low AND high),
totals AS (
    SELECT g.country, g.indicator, g.year_week,
           CASE WHEN b.monday < g.monday THEN 'filled'
                WHEN b.total < b.cumulative_count THEN 'lowered' ELSE 'published' END AS status,
           b.total + (a.total - b.total) * (g.monday - b.monday) / greatest(a.monday - b.monday, 1)
               AS repaired_total
    FROM grid g
    ASOF JOIN reports b
      ON b.country = g.country AND b.indicator = g.indicator AND g.monday >= b.monday
    ASOF JOIN reports a
      ON a.country = g.country AND a.indicator = g.indicator AND g.monday <= a.monday
)
SELECT *, repaired_total - lag(repaired_total) OVER series AS repaired_count
FROM totals WINDOW series AS (PARTITION BY country, indicator ORDER BY year_week)
"""
