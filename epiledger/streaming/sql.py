"""DuckDB reference queries for the streaming jobs' tables once all input has been processed."""

from epiledger.plans.intake.sql import JSON_RECORDS
from epiledger.plans.loads.sql import CATCH_UP_LOAD
from epiledger.plans.shared_sql import (
    FEED,
    FIELDS,
    HAS_KEY,
    KEY,
    READINGS,
    SHEET,
    DEDUPLICATED_FEED,
    trimmed,
)

STREAM_INCREMENTAL_LOAD = CATCH_UP_LOAD

STREAM_REVISION_ALERTS = f"""
WITH {DEDUPLICATED_FEED}
SELECT {KEY}, snapshot_date, lag(snapshot_date) OVER history AS previous_date,
       lag(cumulative_count) OVER history AS previous_count, cumulative_count
FROM winners WHERE cumulative_count IS NOT NULL
WINDOW history AS (PARTITION BY {KEY} ORDER BY snapshot_date)
QUALIFY 10 * abs(cumulative_count - previous_count) > abs(previous_count)
"""

STREAM_LATE_SNAPSHOTS = f"""
WITH {DEDUPLICATED_FEED}
SELECT {FIELDS}, snapshot_date, record_id FROM winners
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY {KEY})
"""

STREAM_ARRIVAL_MONITOR = f"""
WITH {FEED}
SELECT date_trunc('hour', landed_at) AS hour_start, snapshot_date,
       count(DISTINCT record_id) AS record_count,
       count(DISTINCT record_id) FILTER (landed_at >= snapshot_date + 2) AS late_count,
       count(DISTINCT record_id) FILTER (NOT {HAS_KEY}) AS keyless_count
FROM feed GROUP BY ALL
"""

STREAM_REGION_TOTALS = f"""
WITH {SHEET}
SELECT region, year_week, count(*) AS countries, sum(cumulative_count) AS cases,
       sum(cumulative_count) / sum(c.population) * 1000000 AS cases_per_1000000
FROM ({STREAM_LATE_SNAPSHOTS}) JOIN inhabited c USING (country)
WHERE indicator = 'cases' AND cumulative_count IS NOT NULL GROUP BY region, year_week
"""

STREAM_VACCINATION_COVERAGE = f"""
WITH {SHEET}, {READINGS}
SELECT location, date AS reading_date, people_fully_vaccinated,
       people_fully_vaccinated / population * 100 AS coverage_pct
FROM readings LEFT JOIN inhabited ON country = location
QUALIFY date = max(date) OVER (PARTITION BY location)
"""

STREAM_FEED_FILES = f"""
WITH {JSON_RECORDS},
cleaned AS (SELECT * REPLACE ({trimmed("country")} AS country) FROM records)
SELECT file_id, file_name, if(file_id IN (SELECT file_id FROM arrays), 'loaded', 'rejected') status,
       count(position) AS record_count, count(position) FILTER (NOT {HAS_KEY}) AS keyless_count
FROM feed_files LEFT JOIN cleaned USING (file_id) GROUP BY file_id, file_name
"""
