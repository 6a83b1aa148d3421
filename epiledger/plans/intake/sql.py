"""DuckDB SQL equivalents of the intake queries."""

from __future__ import annotations

from epiledger.plans.shared_sql import (
    FEED,
    FIELDS,
    SHEET,
    WHITESPACE_CHARS,
    decimal_comma,
    integer,
    number,
    trimmed,
)
from epiledger.schemas import BIGINT, COUNTRIES, DOUBLE, WEEKLY


def normalized_column_name(expr: str) -> str:
    """Build SQL that normalizes a header field to a column name."""
    sanitized = rf"regexp_replace({expr}, '[^\pL\pN_{WHITESPACE_CHARS}]', '', 'g')"
    return f"replace({trimmed(f'lower({sanitized})')}, ' ', '_')"


def csv_lines(table: str) -> str:
    """Build a subquery that splits each CSV line into ``fields``. Line 1 is the header."""
    return rf"""(
        SELECT file_id, line_number, list_transform(
                   regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               ) AS fields,
               list_transform(fields, lambda f: nullif(nullif(f, ''), 'NA')) AS present
        FROM (
            SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
            FROM (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM {table})
            WHERE body <> ''
        )
        WHERE line_number = 1 OR line <> ''
    )"""


def json_text(name: str) -> str:
    """Build SQL that extracts a field of ``item`` as text, mapping an unquoted NaN to null."""
    return f"CASE WHEN (item -> '{name}')::TEXT <> 'NaN' THEN item ->> '{name}' END"


_JSON_STRING = r'"(?:[^"\\]|\\.)*"'
_READERS = {BIGINT: integer, DOUBLE: number}
_JSON_FIELDS = ", ".join(
    _READERS.get(field.dataType, str)(json_text(field.name)) + f" AS {field.name}"
    for field in WEEKLY.input_schema
)

JSON_RECORDS = f"""arrays AS MATERIALIZED (
    SELECT file_id, json_extract(document, '$[*]') AS items
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM feed_files)
    WHERE json_type(document) = 'ARRAY'
      AND regexp_replace(body, '{_JSON_STRING}', '', 'g') NOT LIKE '%Infinity%'
      AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
      AND NOT list_has_any(json_type(document, '$[*].*'), ['OBJECT', 'ARRAY'])
),
records AS (
    SELECT file_id, position, {_JSON_FIELDS}, item
    FROM (
        SELECT file_id, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
        FROM arrays
    )
)"""

SCAN_JSON_RECORDS = f"WITH {JSON_RECORDS} SELECT * EXCLUDE (item) FROM records"

INFER_CSV_SCHEMA = f"""
WITH widths(table_name, width) AS (VALUES ('country_files', 20), ('vaccination_files', 8)),
positions AS (SELECT *, unnest(range(1, width + 1))::INT AS position FROM widths),
lines AS (
    SELECT 'country_files' AS origin, * FROM {csv_lines("country_files")}
    UNION ALL
    SELECT 'vaccination_files', * FROM {csv_lines("vaccination_files")}
),
cells AS (
    SELECT table_name, position, file_id, present[position] AS cell
    FROM positions
    LEFT JOIN lines ON origin = table_name AND len(fields) = width AND line_number > 1
)
SELECT table_name, position, count(cell) AS value_count,
       count(file_id) - count(cell) AS missing_count,
       count(cell) - count({number("cell")}) AS text_count,
       CASE WHEN text_count > 0 OR value_count = 0 THEN 'string'
            WHEN count({integer("cell")}) = value_count THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM cells GROUP BY table_name, position
"""

NORMALIZE_COLUMN_NAMES = f"""
WITH headers AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS raw_name
    FROM {csv_lines("country_files")} WHERE line_number = 1
),
named AS (SELECT *, {normalized_column_name("raw_name")} AS column_name FROM headers)
SELECT *, CASE WHEN column_name = '' THEN 'empty'
               WHEN count(*) OVER (PARTITION BY file_id, column_name) > 1 THEN 'collision'
          END AS problem
FROM named
"""

PARSE_DECIMAL_COMMA = f"""
SELECT line_id, column_name, written, {decimal_comma("written")} AS parsed
FROM (
    UNPIVOT country_sheet ON {", ".join(COUNTRIES.decimal_comma)}
    INTO NAME column_name VALUE written
)
"""

TRIM_KEYS = f"""
SELECT country AS written, count(*) AS row_count, {trimmed("country")} AS country
FROM weekly_feed GROUP BY written
"""

CLEAN_TABLE = f"WITH {SHEET} SELECT * EXCLUDE (line_id), DATE '2023-10-20' AS updated_at FROM sheet"

PROJECT_COLUMNS = f"""
SELECT {FIELDS} FROM weekly_feed WHERE snapshot_date = (SELECT max(snapshot_date) FROM weekly_feed)
"""

STAMP_LOAD_DATE = f"""
WITH {FEED}
SELECT {FIELDS}, snapshot_date AS updated_at FROM feed
WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed)
"""
