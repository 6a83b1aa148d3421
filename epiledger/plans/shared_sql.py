"""DuckDB expressions and common table expressions shared by the ``sql`` modules.

The queries favor clarity over scalability, using joins and sorts more freely than the Spark
jobs do. They read each dataset through a view of the same name.
"""

from __future__ import annotations

from epiledger.schemas import COUNTRIES, WEEKLY

KEY = ", ".join(WEEKLY.key)
FIELDS = ", ".join(WEEKLY.fields)

WHITESPACE_CHARS = r"\pZ\t\n\v\f\r\x{85}"


def trimmed(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def number(text: str) -> str:
    """Return SQL that parses a decimal-point number, yielding null if invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def integer(text: str) -> str:
    """Return SQL that parses a 64-bit integer, yielding null if invalid."""
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN try_cast({text} AS INT8) END"


def decimal_comma(text: str) -> str:
    """Return SQL that parses a decimal-comma number, yielding null if invalid."""
    return number(f"replace({text}, ',', '.')")


def differs(left: str, right: str) -> str:
    """Return a null-safe predicate for whether two aliased weekly rows differ in non-key fields."""
    predicate = " OR ".join(
        f"{left}.{name} IS DISTINCT FROM {right}.{name}" for name in WEEKLY.values
    )
    return f"({predicate})"


def _sheet_column(name: str) -> str:
    overrides = {"country": trimmed(name), "gdp__per_capita": nan_to_null(name)}
    expr = (
        decimal_comma(name)
        if name in COUNTRIES.decimal_comma
        else overrides.get(name, name)
    )
    return f"{expr} AS {name}"


_COUNTS = ", ".join(
    f"{nan_to_null(name)} AS {name}"
    for name in ("weekly_count", "cumulative_count", "rate_14_day")
)

STORE = f"store AS (SELECT * REPLACE ({_COUNTS}) FROM weekly_store)"

FEED = f"""feed AS (
    SELECT * REPLACE ({trimmed("country")} AS country, {_COUNTS}) FROM weekly_feed
)"""

HAS_KEY = "coalesce(country <> '' AND year_week <> '' AND indicator <> '', false)"

DEDUPLICATED_FEED = f"""{FEED},
winners AS (
    SELECT * FROM feed WHERE {HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY {KEY}, snapshot_date ORDER BY record_id DESC) = 1
),
newest AS (SELECT * FROM winners WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed))"""

SHEET = f"""sheet AS (
    SELECT line_id, {", ".join(map(_sheet_column, COUNTRIES.fields))} FROM country_sheet
),
countries AS (
    SELECT * FROM sheet WHERE country <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY country)
),
inhabited AS (SELECT * FROM countries WHERE population > 0)"""

# Stored rows with a valid ISO week, joined to the week's start date (Monday).
WEEKS = f"""{STORE},
calendar AS (
    SELECT day::DATE AS monday, strftime(day, '%G-%V') AS year_week
    FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 7 DAY) AS days(day)
),
weeks AS (SELECT * FROM store JOIN calendar USING (year_week))"""

READINGS = """readings AS (
    SELECT location, date, max(people_fully_vaccinated) AS people_fully_vaccinated
    FROM vaccinations
    WHERE location IS NOT NULL AND date IS NOT NULL AND NOT isnan(people_fully_vaccinated)
    GROUP BY ALL
)"""

ENRICHED = f"""{SHEET}, {STORE}, {READINGS},
totals AS (
    SELECT country, indicator, cumulative_count FROM store WHERE cumulative_count IS NOT NULL
    QUALIFY year_week = max(year_week) OVER (PARTITION BY country, indicator)
),
last_readings AS (
    SELECT * FROM readings WHERE date <= DATE '2023-10-25'
    QUALIFY date = max(date) OVER (PARTITION BY location)
),
enriched AS (
    SELECT n.*, c.cumulative_count AS cases, d.cumulative_count AS deaths,
           r.date AS reading_date, r.people_fully_vaccinated,
           r.people_fully_vaccinated / nullif(n.population, 0) * 100 AS coverage_pct,
           cases / nullif(n.population, 0) * 100000 AS cases_per_100k
    FROM countries n
    LEFT JOIN totals c ON c.country = n.country AND c.indicator = 'cases'
    LEFT JOIN totals d ON d.country = n.country AND d.indicator = 'deaths'
    LEFT JOIN last_readings r ON r.location = n.country
),
outcomes AS (
    SELECT *, CASE WHEN cases > 0 THEN deaths / cases END AS fatality
    FROM enriched WHERE population > 0
)"""
