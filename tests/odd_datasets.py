"""Small edge-case datasets for tests. All data, including the malformed records, is synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from epiledger.schemas import COUNTRIES, VACCINATIONS, WEEKLY
from epiledger.sources.datasets import SCHEMAS
from tests.builders import (
    COUNTRY_HEADER,
    NAN,
    NBSP,
    create_arrow_table,
    make_document_rows,
    make_week_labels,
)

_COUNTRY_NAMES = [
    "Arvo",
    "arvo",
    "Borda",
    "Côte Brûlée",
    "Dovia & Elbar",
    'Fal, "The"',
    "Zed",
    "Ébor",
]
_COUNTRY_NAMES += ["Gorn", "Hale", "Isk", "Long" * 80]
_WEEKLY_ONLY_COUNTRIES = ["", " Arvo", "World (total)", "Marnia", "Sao Tiro and Pel"]
_SHEET_ONLY_COUNTRIES = [None, " ", "Marnja", "Marna", "São Tiro & Pel", "Quiet"]

_WEEKS = make_week_labels(date(2020, 7, 1), 45)
_MALFORMED_WEEKS = [
    "",
    " ",
    "2021-7",
    "2021-W17",
    "2021-53",
    "2020-00",
    "2020-31 ",
    "1/2=%",
    "1" * 300,
]
_SNAPSHOT_DATES = [date(2023, 10, day) for day in (21, 22, 24, 25)]


def write_datasets(output_dir: Path, datasets: dict[str, list[dict]]) -> str:
    """Write each dataset to ``output_dir`` as Parquet. Omitted datasets are written empty."""
    for name, schema in SCHEMAS.items():
        # Disable Parquet min/max statistics, which cause DuckDB to skip NaN rows.
        table = create_arrow_table(schema, datasets.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


def generate_edge_case_datasets(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    stored_rows = _generate_stored_rows(rng)
    country_rows = _generate_country_rows(rng)
    vaccination_rows = _generate_vaccination_rows(rng)
    feed_rows = _generate_feed_rows(rng, stored_rows)
    renamed_header = COUNTRY_HEADER.replace("Climate", "Other").replace(
        "Crops (%)", '"(%)"'
    )
    return {
        "weekly_store": stored_rows,
        "weekly_feed": feed_rows,
        "country_sheet": country_rows,
        "vaccinations": vaccination_rows,
        "feed_files": _generate_json_files(
            rng, stored_rows + rng.sample(feed_rows, 150)
        ),
        "country_files": _generate_csv_files(
            rng,
            country_rows,
            COUNTRIES.fields,
            [COUNTRY_HEADER, COUNTRY_HEADER.upper(), renamed_header],
        ),
        "vaccination_files": _generate_csv_files(
            rng,
            vaccination_rows,
            VACCINATIONS.fields,
            [",".join(VACCINATIONS.fields)] * 3,
        ),
    }


def _choose_with_edge_cases(
    rng: Random, default: object, *edge_cases: object, edge_case_rate: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _add_random_padding(rng: Random, name: str | None) -> str | None:
    paddings = ["", "", " ", "\t", NBSP, "\N{IDEOGRAPHIC SPACE}\n"]
    return name and rng.choice(paddings) + name + rng.choice(paddings)


def _generate_weekly_values(rng: Random) -> dict:
    return {
        "country_code": _choose_with_edge_cases(rng, None, "", " ", "Arvo"),
        "continent": _choose_with_edge_cases(rng, "North", None, ""),
        "population": _choose_with_edge_cases(
            rng, rng.choice([90_000, 110_000, 110_001]), None, 0, -5
        ),
        "source": _choose_with_edge_cases(rng, "Desk", None, " Desk", ""),
        "note": _choose_with_edge_cases(
            rng, "ok", None, "", "報告 \N{GRINNING FACE}", 'a "b",\\c'
        ),
        "weekly_count": _choose_with_edge_cases(
            rng, rng.randint(8, 40) * 10.0, None, NAN, -7.0, 0.0, 9e3
        ),
        "cumulative_count": _choose_with_edge_cases(
            rng, rng.randint(9, 12) * 100.0, None, NAN, 0.0, -3.0
        ),
        "rate_14_day": _choose_with_edge_cases(
            rng, round(rng.uniform(0, 50), 2), None, NAN, -0.5
        ),
    }


def _generate_stored_rows(rng: Random) -> list[dict]:
    countries = _COUNTRY_NAMES + _WEEKLY_ONLY_COUNTRIES
    keys = [
        (country, week, indicator)
        for country in countries
        for week in _WEEKS
        for indicator in ("cases", "deaths")
    ]
    keys = [key for key in keys if rng.random() < 0.93]
    keys += [(rng.choice(countries), week, "deaths") for week in _MALFORMED_WEEKS]
    keys += [("World (total)", "2099-01x", "cases"), ("Zed", "2020-1", "cases")]
    keys += [("Borda", "2020-31", indicator) for indicator in ("Cases", "cases ", "")]
    update_dates = [date(2023, 10, 20), date(2023, 10, 19), date(2021, 1, 1)]
    return [
        {
            **dict(zip(WEEKLY.key, key)),
            **_generate_weekly_values(rng),
            "updated_at": _choose_with_edge_cases(rng, *update_dates),
        }
        for key in keys
    ]


def _generate_feed_rows(rng: Random, stored_rows: list[dict]) -> list[dict]:
    feed_rows = []
    for snapshot_index, snapshot_date in enumerate(_SNAPSHOT_DATES):
        rows = [row for row in stored_rows if rng.random() < 0.8]
        rows += [{**row, "year_week": "2023-42"} for row in rng.sample(stored_rows, 10)]
        rows += [
            {**rng.choice(stored_rows), key_column: None} for key_column in WEEKLY.key
        ]
        # Simulate data skew: one hot key makes up a third of each snapshot.
        rows += [stored_rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
        for row_index, row in enumerate(rows):
            updates = _choose_with_edge_cases(
                rng,
                {},
                _generate_weekly_values(rng),
                dict([_generate_weekly_values(rng).popitem()]),
            )
            delay = timedelta(
                hours=_choose_with_edge_cases(rng, rng.uniform(23, 30), 47.99, 48, 110)
            )
            ingestion_metadata = {
                "record_id": row_index - 10_000 * snapshot_index,
                "snapshot_date": snapshot_date,
                "landed_at": datetime(
                    snapshot_date.year, snapshot_date.month, snapshot_date.day
                )
                + delay,
            }
            feed_rows.append(
                {
                    **row,
                    **updates,
                    **ingestion_metadata,
                    "country": _add_random_padding(rng, row["country"]),
                }
            )
    return feed_rows + rng.choices(feed_rows, k=300)


def _generate_country_rows(rng: Random) -> list[dict]:
    def generate_row(name: str | None) -> dict:
        decimal_strings = {
            column: f"{rng.uniform(1, 99):.1f}".replace(".", ",")
            for column in COUNTRIES.decimal_comma
        }
        edge_cases = [
            None,
            "",
            " 7 ",
            "-0,5",
            "1.234,5",
            "unknown",
            "-",
            "1d",
            "NaN",
            "1e2",
        ]
        return {
            "country": name,
            "region": _choose_with_edge_cases(
                rng, rng.choice(["NORTH ", "SOUTH"]), None, "NORTH", ""
            ),
            "population": _choose_with_edge_cases(
                rng, rng.choice([100_000, 200_000]), None, 0, -100_000
            ),
            "area_sq_mi": _choose_with_edge_cases(rng, rng.randint(1, 900), None),
            "gdp__per_capita": _choose_with_edge_cases(
                rng, rng.randint(1, 6) * 100.0, None, NAN, 0.0
            ),
            "climate": rng.choice(["2", "1,5", None]),
            **{
                column: _choose_with_edge_cases(rng, text, *edge_cases)
                for column, text in decimal_strings.items()
            },
        }

    rows = [
        generate_row(name)
        for name in _COUNTRY_NAMES + _SHEET_ONLY_COUNTRIES + _COUNTRY_NAMES[:2]
    ]
    rows += rng.sample(rows, 5) + [rows[len(_COUNTRY_NAMES)]]
    return [
        {**row, "line_id": line_id, "country": _add_random_padding(rng, row["country"])}
        for line_id, row in enumerate(rows)
    ]


def _generate_vaccination_rows(rng: Random) -> list[dict]:
    rows = []
    for location_index, location in enumerate(
        [*_COUNTRY_NAMES[:-2], "Borda ", "", None, "Elsewhere"]
    ):
        max_vaccinated = rng.choice([20_000, 30_000, 60_000, 80_000, 170_000])
        for _ in range(40):
            day_offset = _choose_with_edge_cases(
                rng, rng.randint(0, 150), 1058, 1059, 1070
            )
            fully_vaccinated = float(max_vaccinated * min(day_offset, 100) // 100)
            rows.append(
                {
                    "iso_code": _choose_with_edge_cases(
                        rng, f"C{location_index}", None, "", f" C{location_index // 3}"
                    ),
                    "location": location,
                    "date": _choose_with_edge_cases(
                        rng, date(2020, 12, 1) + timedelta(day_offset), None
                    ),
                    "total_vaccinations": _choose_with_edge_cases(
                        rng, 2 * fully_vaccinated, None
                    ),
                    "people_vaccinated": _choose_with_edge_cases(
                        rng, fully_vaccinated, None, NAN, fully_vaccinated - 1
                    ),
                    "people_fully_vaccinated": _choose_with_edge_cases(
                        rng, fully_vaccinated, None, NAN, fully_vaccinated / 2
                    ),
                    "total_boosters": None,
                    "note": _choose_with_edge_cases(rng, None, ' a "b", c ', "#"),
                }
            )
    return rows + rng.choices(rows, k=60)


def _generate_json_files(rng: Random, rows: list[dict]) -> list[dict]:
    def build_record(row: dict) -> dict:
        fields = {
            name: row[name] for name in rng.sample(WEEKLY.fields, len(WEEKLY.fields))
        }
        edge_cases = [
            {"weekly_count": "pending"},
            {"population": 1.5},
            {"population": "70"},
        ]
        edge_cases += [{"rate_14_day": "1e-2"}, {"Country": "x"}, {"note": "] } ["}]
        fields |= _choose_with_edge_cases(rng, {}, *edge_cases)
        return {name: value for name, value in fields.items() if rng.random() < 0.99}

    bodies = [
        json.dumps([build_record(row) for row in rows[start::4]], indent=start or None)
        for start in range(4)
    ]
    record_json = json.dumps(build_record(rows[0]))
    malformed_bodies = [
        None,
        "",
        "<html>",
        bodies[0][:-1],
        record_json,
        f"[{record_json}] x",
        f"[{record_json}, 1]",
        "[null]",
    ]
    malformed_bodies += [
        f'[{record_json}, {{"country": tru}}, {record_json}]',
        '[{"note": {"a": 1}}]',
    ]
    return make_document_rows([*bodies, bodies[0], " [ ]\n", "[{}]", *malformed_bodies])


def _generate_csv_files(
    rng: Random, rows: list[dict], fields: list[str], headers: list[str]
) -> list:
    def build_csv(header: str, sample_fraction: float) -> str:
        line_ending = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=line_ending, quoting=rng.choice([0, csv.QUOTE_ALL])
        )
        for row in rng.sample(rows, int(len(rows) * sample_fraction)):
            null_value = rng.choice(["", "NA"])
            cells = [
                null_value if row[field] is None else str(row[field]).replace("\n", "")
                for field in fields
            ]
            malformed_rows = [
                cells[:-1],
                [*cells, ""],
                [],
                [*cells[:2], "2021-02-30", *cells[3:]],
            ]
            writer.writerow(_choose_with_edge_cases(rng, cells, *malformed_rows))
        return header + line_ending + buffer.getvalue()

    return make_document_rows(
        [*(build_csv(header, 0.7) for header in headers), None, "", headers[0]]
    )
