"""DuckDB SQL equivalents of the load and audit queries."""

from __future__ import annotations

from epiledger.plans.intake.sql import (
    JSON_RECORDS,
    csv_lines,
    json_text,
    normalized_column_name,
)
from epiledger.plans.shared_sql import (
    FEED,
    FIELDS,
    HAS_KEY,
    KEY,
    SHEET,
    STORE,
    DEDUPLICATED_FEED,
    decimal_comma,
    differs,
    integer,
    nan_to_null,
    number,
    trimmed,
)
from epiledger.schemas import (
    BIGINT,
    COUNTRIES,
    DATE,
    DOUBLE,
    TEXT,
    VACCINATIONS,
    WEEKLY,
    TableSpec,
)


def _parse_date(text: str) -> str:
    return rf"CASE WHEN {text} ~ '\d\d\d\d-\d\d-\d\d' THEN try_cast({text} AS DATE) END"


def _validated_csv_query(table: str, spec: TableSpec) -> str:
    """Build a query for typed records with their ``file_id`` and validation error (``fault``)."""
    columns, parse_failures = [], []
    for position, field in enumerate(spec.input_schema, start=1):
        parse = {BIGINT: integer, DOUBLE: number, DATE: _parse_date}.get(
            field.dataType, str
        )
        if field.name in spec.decimal_comma:
            parse = decimal_comma
        elif field.name in spec.trimmed:
            parse = trimmed
        columns.append(f"{parse(f'present[{position}]')} AS {field.name}")
        parse_failures.append(
            f"({field.name} IS NULL AND present[{position}] IS NOT NULL)"
        )
    is_key_missing = " OR ".join(
        f"coalesce({key_col}::TEXT, '') = ''" for key_col in spec.key
    )
    return f"""
        SELECT file_id, {", ".join(columns)},
               CASE WHEN len(fields) <> {len(columns)} THEN 'field_count'
                    WHEN {" OR ".join(parse_failures)} THEN 'unreadable_value'
                    WHEN {is_key_missing} THEN 'missing_key' END AS fault
        FROM {csv_lines(table)} WHERE line_number > 1
    """


_HAS_INVALID_NUMBER = " OR ".join(
    f"({name} IS NULL AND trim({json_text(name)}, ' ') <> 'NaN')"
    for name in WEEKLY.values
)

_VALIDATED_FEED = f"""
    WITH {JSON_RECORDS}
    SELECT file_id, {FIELDS}, CASE WHEN {_HAS_INVALID_NUMBER} THEN 'unreadable_value'
                                   WHEN NOT {HAS_KEY} THEN 'missing_key' END AS fault
    FROM (SELECT * REPLACE ({trimmed("country")} AS country) FROM records)
"""

_VALID_COUNTRY_FILES = f"""
    SELECT file_id FROM {csv_lines("country_files")}
    WHERE line_number = 1
      AND list_transform(fields, lambda f: {normalized_column_name("f")}) = {COUNTRIES.fields}
"""

_VALIDATION_QUERIES = {
    WEEKLY.name: _VALIDATED_FEED,
    COUNTRIES.name: f"""
        FROM ({_validated_csv_query("country_files", COUNTRIES)}) WHERE file_id IN ({_VALID_COUNTRY_FILES})
    """,
    VACCINATIONS.name: _validated_csv_query("vaccination_files", VACCINATIONS),
}


def _conflict_free_query(spec: TableSpec) -> str:
    """Build a query that deduplicates valid records and drops keys with conflicting values."""
    return f"""
        WITH sound AS (FROM ({_VALIDATION_QUERIES[spec.name]}) WHERE fault IS NULL)
        FROM (SELECT DISTINCT {", ".join(spec.fields)} FROM sound)
        QUALIFY count(*) OVER (PARTITION BY {", ".join(spec.key)}) = 1
    """


INITIAL_LOAD = (
    f"SELECT *, DATE '2020-09-07' AS updated_at FROM ({_conflict_free_query(WEEKLY)})"
)

INITIAL_LOAD_COUNTRIES = f"""
SELECT *, DATE '2020-09-07' AS updated_at FROM ({_conflict_free_query(COUNTRIES)})
"""

VACCINATION_LOAD = _conflict_free_query(VACCINATIONS)


def _rejects_query(
    table: str, spec: TableSpec, bad_file_reason: str, valid_files_sql: str
) -> str:
    """Build a query for the rejected files and records in a table of raw downloads."""
    distinct_count = f"count(DISTINCT ({', '.join(spec.values)}))"
    return f"""
        SELECT '{table}' AS table_name, 'file' AS unit, file_id,
               CASE WHEN coalesce(body, '') = '' THEN 'empty_file'
                    WHEN file_id NOT IN ({valid_files_sql}) THEN '{bad_file_reason}' END AS reason
        FROM {table}
        UNION ALL
        SELECT '{table}', 'record', file_id, coalesce(fault, CASE
            WHEN {distinct_count} OVER (PARTITION BY fault, {", ".join(spec.key)}) > 1
            THEN 'conflicting_key' END)
        FROM ({_VALIDATION_QUERIES[spec.name]})
    """


LOAD_QUARANTINE = f"""
SELECT table_name, reason, unit, count(*) AS rejected, count(DISTINCT file_id) AS file_count
FROM (
    {_rejects_query("feed_files", WEEKLY, "bad_json", f"WITH {JSON_RECORDS} SELECT file_id FROM arrays")}
    UNION ALL
    {_rejects_query("country_files", COUNTRIES, "bad_header", _VALID_COUNTRY_FILES)}
    UNION ALL
    {_rejects_query("vaccination_files", VACCINATIONS, "", "SELECT file_id FROM vaccination_files")}
)
WHERE reason IS NOT NULL GROUP BY ALL
"""


def _unpivot_by_header(table: str, key: tuple[str, ...]) -> str:
    return f"""
        WITH headers AS (
            SELECT file_id, list_transform(fields, lambda f: {normalized_column_name("f")}) AS names
            FROM {csv_lines(table)} WHERE line_number = 1
        ),
        usable AS (
            FROM headers
            WHERE list_has_all(names, {list(key)}) AND list_unique(names) = len(names)
              AND NOT list_contains(names, '')
        ),
        records AS MATERIALIZED (
            SELECT names, present,
                   list_transform({list(key)}, lambda k: present[list_position(names, k)]) AS key
            FROM {csv_lines(table)} JOIN usable USING (file_id)
            WHERE line_number > 1 AND len(fields) = len(names) AND list_count(key) = len(key)
        ),
        cells AS (
            SELECT key, column_name, present[list_position(names, column_name)] AS cell
            FROM records, (SELECT DISTINCT unnest(names) AS column_name FROM usable)
            WHERE column_name NOT IN {list(key)}
        ),
        types AS (
            SELECT column_name, CASE
                WHEN count(cell) = 0 OR count({number("cell")}) < count(cell) THEN 'string'
                WHEN count({integer("cell")}) = count(cell) THEN 'bigint'
                ELSE 'double' END AS inferred_type
            FROM cells GROUP BY column_name
        ),
        typed AS (
            SELECT DISTINCT key, column_name, inferred_type,
                   if(inferred_type = 'bigint', {integer("cell")}, NULL) AS bigint_value,
                   if(inferred_type = 'double', {number("cell")}, NULL) AS double_value,
                   if(inferred_type = 'string', cell, NULL) AS string_value
            FROM cells JOIN types USING (column_name)
        )
        SELECT '{table}' AS table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
               * EXCLUDE (key)
        FROM typed QUALIFY count(*) OVER (PARTITION BY key) = (SELECT count(*) FROM types)
    """


LOAD_BY_HEADER = f"""
({_unpivot_by_header("vaccination_files", VACCINATIONS.key)})
UNION ALL
({_unpivot_by_header("country_files", COUNTRIES.key)})
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN n.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in WEEKLY.values
)

_CHANGES = f"""{STORE}, {DEDUPLICATED_FEED},
changes AS (
    SELECT n.*, if(s.country IS NULL, 'insert', 'update') AS change_type,
           if(s.country IS NULL, NULL, concat_ws(',', {_CHANGED_COLUMNS})) AS changed_columns
    FROM newest n LEFT JOIN store s USING ({KEY})
    WHERE s.country IS NULL OR {differs("n", "s")}
),
loaded AS (
    SELECT {FIELDS}, snapshot_date AS updated_at, change_type FROM changes
    UNION ALL
    SELECT {FIELDS}, updated_at, NULL FROM store ANTI JOIN changes USING ({KEY})
)"""

DETECT_CHANGES = (
    f"WITH {_CHANGES} SELECT {FIELDS}, change_type, changed_columns FROM changes"
)

DAILY_INCREMENTAL_LOAD = f"WITH {_CHANGES} SELECT {FIELDS}, updated_at FROM loaded"

PARTITIONED_UPSERT = f"""
WITH {_CHANGES}
SELECT year_week, count(*) AS row_count,
       count(*) FILTER (change_type = 'insert') AS inserted,
       count(*) FILTER (change_type = 'update') AS updated,
       inserted + updated > 0 AS rewritten,
       sum(weekly_count) FILTER (indicator = 'cases') AS weekly_cases
FROM loaded GROUP BY year_week
"""

_OUTCOMES = f"""{STORE}, {DEDUPLICATED_FEED},
states AS (
    SELECT {FIELDS}, snapshot_date FROM winners
    UNION ALL
    SELECT {FIELDS}, DATE '0001-01-01' FROM store
),
outcomes AS (
    SELECT n.*, CASE WHEN s.country IS NULL THEN 'insert'
                     WHEN {differs("n", "s")} THEN 'update' END AS change_type
    FROM winners n
    ASOF LEFT JOIN states s
      ON n.country = s.country AND n.year_week = s.year_week AND n.indicator = s.indicator
     AND n.snapshot_date > s.snapshot_date
)"""

CATCH_UP_LOAD = f"""
WITH {_OUTCOMES},
last_changes AS (
    SELECT {FIELDS}, snapshot_date AS updated_at FROM outcomes WHERE change_type IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY {KEY})
)
SELECT * FROM last_changes
UNION ALL
SELECT {FIELDS}, updated_at FROM store ANTI JOIN last_changes USING ({KEY})
"""

LOAD_AUDIT = f"""
WITH {_OUTCOMES},
fates AS (
    SELECT snapshot_date, if({HAS_KEY}, 'accepted', 'rejected') AS fate FROM feed
    UNION ALL
    SELECT snapshot_date, coalesce(change_type, 'unchanged') FROM outcomes
),
counts AS (
    SELECT snapshot_date,
           count(*) FILTER (fate = 'accepted') AS accepted,
           count(*) FILTER (fate = 'rejected') AS rejected,
           count(*) FILTER (fate = 'insert') AS inserted,
           count(*) FILTER (fate = 'update') AS updated,
           count(*) FILTER (fate = 'unchanged') AS unchanged
    FROM fates GROUP BY snapshot_date
)
SELECT snapshot_date, accepted + rejected AS rows_read, rejected,
       accepted - inserted - updated - unchanged AS superseded, inserted, updated, unchanged
FROM counts
"""

_STORED_COLUMNS = ", ".join(
    f"s.{name} AS {name}_x"
    for name in WEEKLY.fields
    if name not in ("country", "year_week")
)

JOIN_SNAPSHOTS_LEFT = f"""
WITH {STORE}, {FEED}
SELECT f.* EXCLUDE (snapshot_date, landed_at), {_STORED_COLUMNS}
FROM feed f LEFT JOIN store s ON f.country = s.country AND f.year_week = s.year_week
WHERE f.snapshot_date = (SELECT max(snapshot_date) FROM feed)
"""

SCAN_PREVIOUS_LOAD = (
    f"WITH {STORE} SELECT {FIELDS} FROM store WHERE updated_at = '2023-10-20'"
)

WITHDRAWN_KEYS = f"""
WITH {STORE}, {FEED}
SELECT s.country, s.year_week, s.indicator, s.cumulative_count, s.updated_at,
       max(f.snapshot_date) AS last_seen
FROM store s LEFT JOIN feed f USING ({KEY})
GROUP BY ALL
HAVING last_seen IS DISTINCT FROM (SELECT max(snapshot_date) FROM feed) OR last_seen IS NULL
"""

_HAS_NULL = " OR ".join(f"{name} IS NULL" for name in WEEKLY.values)

NULL_RULE_CHANGE_AUDIT = f"""
WITH {STORE}, {DEDUPLICATED_FEED},
oldest AS (
    SELECT *, {_HAS_NULL} AS has_null FROM winners
    WHERE snapshot_date = (SELECT min(snapshot_date) FROM feed)
),
baseline AS (
    SELECT country, year_week, {_HAS_NULL} AS has_null FROM store
    WHERE updated_at = (SELECT min(snapshot_date) - 1 FROM feed)
),
judged AS (
    SELECT n.country, n.year_week, n.indicator,
           bool_or(n.has_null OR b.has_null IS NOT FALSE) AS is_sent,
           bool_or(s.country IS NULL OR {differs("n", "s")}) AS is_changed
    FROM oldest n
    LEFT JOIN store s USING ({KEY})
    LEFT JOIN baseline b ON b.country = n.country AND b.year_week = n.year_week
    GROUP BY ALL
)
SELECT year_week, count(*) AS key_count,
       count(*) FILTER (is_sent) AS sent,
       count(*) FILTER (is_changed) AS changed,
       count(*) FILTER (is_changed AND NOT is_sent) AS missed,
       count(*) FILTER (is_sent AND NOT is_changed) AS needless
FROM judged GROUP BY year_week
"""

REVISION_HISTORY = f"""
WITH {DEDUPLICATED_FEED},
starts AS (
    SELECT n.* FROM winners n
    ASOF LEFT JOIN winners s
      ON n.country = s.country AND n.year_week = s.year_week AND n.indicator = s.indicator
     AND n.snapshot_date > s.snapshot_date
    WHERE s.country IS NULL OR {differs("n", "s")}
)
SELECT {FIELDS}, (row_number() OVER history)::INT AS version, snapshot_date AS valid_from,
       lead(snapshot_date) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY {KEY} ORDER BY snapshot_date)
"""

ARCHIVE_SNAPSHOTS = """
SELECT snapshot_date, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
       count(DISTINCT country) AS country_count,
       coalesce(sum(length(note)), 0)::BIGINT AS note_chars
FROM weekly_feed GROUP BY snapshot_date
"""

SINK_TABLE = f"""
WITH {SHEET} SELECT * EXCLUDE (line_id), DATE '2023-10-20' AS updated_at FROM countries
"""

SINK_UPSERT = f"""
WITH {STORE}, {DEDUPLICATED_FEED}
SELECT {FIELDS}, snapshot_date AS updated_at FROM newest
UNION ALL
SELECT {FIELDS}, updated_at FROM store ANTI JOIN newest USING ({KEY})
"""

_MEASURES = ", ".join(
    f"{nan_to_null(field.name)} AS {field.name}"
    for field in VACCINATIONS.schema
    if field.dataType == DOUBLE
)

CREATE_TABLE_FROM_FRAME = f"""
WITH cleaned AS (
    SELECT DISTINCT * REPLACE ({_MEASURES}) FROM vaccinations
    WHERE iso_code <> '' AND location <> '' AND date IS NOT NULL
)
SELECT * FROM cleaned QUALIFY count(*) OVER (PARTITION BY iso_code, location, date) = 1
"""

JDBC_ROUNDTRIP = f"""
WITH {STORE}
SELECT country, year_week, population, note, cumulative_count, updated_at
FROM store WHERE indicator = 'cases'
"""

JDBC_DAILY_LOAD = f"""
WITH {STORE}, {DEDUPLICATED_FEED},
sent AS (
    SELECT n.* FROM winners n
    ANTI JOIN store s
      ON n.country = s.country AND n.year_week = s.year_week AND n.indicator = s.indicator
     AND s.updated_at = n.snapshot_date - 1 AND NOT {differs("n", "s")}
    WHERE n.snapshot_date = (SELECT min(snapshot_date) FROM feed)
)
SELECT {FIELDS}, snapshot_date AS updated_at FROM sent
UNION ALL
SELECT {FIELDS}, updated_at FROM store ANTI JOIN sent USING ({KEY})
"""


def _describe_table_query(spec: TableSpec, source_sql: str) -> str:
    checksum_templates = {TEXT: "length({})", DATE: "{} - DATE '1970-01-01'"}
    columns = [f"""struct_pack(
            column_name := '{field.name}', "position" := {position},
            nullable := count({field.name}) < count(*),
            key_position := list_position({list(spec.key)}, '{field.name}'),
            row_count := count(*), value_count := count({field.name}),
            total := coalesce(
                sum({checksum_templates.get(field.dataType, "abs({})").format(field.name)}), 0
            )::DOUBLE
        )""" for position, field in enumerate(spec.schema, start=1)]
    return f"""
        SELECT '{spec.name}' AS table_name, unnest(described, recursive := true)
        FROM (SELECT [{", ".join(columns)}] AS described FROM ({source_sql}))
    """


DATABASE_TABLE_DEFINITIONS = f"""
{_describe_table_query(WEEKLY, INITIAL_LOAD)}
UNION ALL
{_describe_table_query(COUNTRIES, INITIAL_LOAD_COUNTRIES)}
UNION ALL
{_describe_table_query(VACCINATIONS, VACCINATION_LOAD)}
"""
