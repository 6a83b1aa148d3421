"""DuckDB SQL equivalent of the peer search, using brute-force pairwise distances."""

from epiledger.plans.shared_sql import SHEET

_FEATURES = ["log_gdp", "literacy", "phones_per_1000", "birthrate", "infant_deaths"]

_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"
    for name in _FEATURES
)

SIMILAR_COUNTRIES = f"""
WITH {SHEET},
described AS (
    SELECT *, ln(if(gdp__per_capita > 0, gdp__per_capita, NULL)) AS log_gdp,
           infant_mortality_per_1000_births AS infant_deaths
    FROM countries
),
scaled AS (
    SELECT country, [{_SCORES}] AS point FROM described WHERE isfinite({" + ".join(_FEATURES)})
),
pairs AS (
    SELECT a.country, b.country AS peer, list_distance(a.point, b.point) AS distance
    FROM scaled a JOIN scaled b ON a.country <> b.country
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY distance, peer))::INT AS position,
       peer, distance
FROM pairs QUALIFY position <= 5
"""
