"""End-to-end CLI tests, from input files to reports. The malformed files are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date

import pytest

from epiledger.cli import main
from epiledger.schemas import VACCINATIONS, WEEKLY
from epiledger.sources.jdbc import Database
from epiledger.streaming import downloads, figures
from tests.builders import (
    COUNTRY_HEADER,
    DAY_1,
    DAY_2,
    feed,
    make_feed_row,
    collect_sorted_rows,
)
from tests.odd_datasets import write_datasets


def counts(**totals: float) -> str:
    key = {"year_week": "2020-31", "indicator": "cases"}
    return json.dumps(
        [{"country": c, **key, "cumulative_count": n} for c, n in totals.items()]
    )


@pytest.fixture
def run(warehouse):
    def run_command(*args: object) -> int:
        warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        return main([*map(str, args), *warehouse_args])

    return run_command


@pytest.fixture
def loaded(run, warehouse, tmp_path):
    """Return a warehouse populated by the initial load."""
    feed_path = tmp_path / "first.json"
    countries_path = tmp_path / "countries.csv"
    feed_path.write_text(counts(Arvo=10, Borda=20))
    lines = [f"{name} ,NORTH,1000" + "," * 17 for name in ("Arvo", "Borda")]
    countries_path.write_text("\n".join([COUNTRY_HEADER, *lines]))
    assert (
        run(
            "initial-load",
            "--feed",
            feed_path,
            "--countries",
            countries_path,
            "--run-date",
            DAY_1,
        )
        == 0
    )
    return warehouse


def test_reports_include_unchanged_and_updated_rows_after_daily_load(
    spark, run, loaded, tmp_path
):
    feed_path = tmp_path / "second.json"
    feed_path.write_text(counts(Arvo=30, Borda=20))
    assert run("daily-load", "--feed", feed_path, "--run-date", DAY_2) == 0
    assert run("daily-load", "--feed", feed_path, "--run-date", DAY_1) == 1
    assert run("reports") == 0

    report_df = spark.table(loaded.sql_name("reports", "lowest_rates"))
    assert collect_sorted_rows(report_df, "position", "country") == [
        (1, "Borda"),
        (2, "Arvo"),
    ]
    tables_df = spark.sql(f"SHOW TABLES IN {loaded.sql_name('reports')}").filter(
        "NOT isTemporary"
    )
    assert tables_df.count() == 5


def test_json_lines_load_keeps_last_record_per_key_across_file_splits(
    spark, run, loaded, tmp_path
):
    lines = [counts(Arvo=total)[1:-1] for total in range(2000)]
    path = tmp_path / "second.jsonl"
    path.write_text("\n".join([*lines[:900], "", '{"country": "Bor', *lines[900:]]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert (
            run("daily-load", "--feed", path, "--json-lines", "--run-date", DAY_2) == 0
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_rows(loaded.table(WEEKLY).read(), "cumulative_count") == [
        (20,),
        (1999,),
    ]
    assert loaded.quarantine(WEEKLY).read().count() == 1


def test_sql_command_queries_view_and_quarantine_table(spark, run, loaded, tmp_path):
    statement = f"""
        SELECT max(cases_per_100k) AS rate FROM {loaded.prefix}counts.country_cases
        WHERE NOT EXISTS (SELECT * FROM {loaded.prefix}counts.weekly_quarantine)
    """
    assert run("sql", statement, "--out", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(2000,)]


def test_html_error_page_fails_daily_load_and_is_quarantined(run, loaded, tmp_path):
    (tmp_path / "second.json").write_text("<html>")
    assert (
        run("daily-load", "--feed", tmp_path / "second.json", "--run-date", DAY_2) == 1
    )
    assert loaded.table(WEEKLY).applied_through() != DAY_2
    assert collect_sorted_rows(loaded.quarantine(WEEKLY).read(), "raw_input") == [
        ("<html>",)
    ]


def test_loads_parquet_feed_in_batch_and_streaming_modes(
    spark, run, loaded, tmp_path, capsys
):
    weekly_table = loaded.table(WEEKLY)
    initial_load_path = f"{weekly_table.path}/write={weekly_table.version().write_id}"
    feed(spark, make_feed_row(1, DAY_2, "Arvo", 50)).write.parquet(
        str(tmp_path / "feed")
    )
    assert run("catch-up", "--feed", tmp_path / "feed") == 0
    assert run("stream", "region-totals", "--landing", tmp_path / "feed") == 0
    assert collect_sorted_rows(weekly_table.read(), "cumulative_count") == [
        (20,),
        (50,),
    ]
    assert collect_sorted_rows(loaded.table(figures.REGION_TOTALS).read()) == [
        ("NORTH", "2020-31", 1, 50, 5e4)
    ]

    capsys.readouterr()
    assert run("superseded") == 0
    superseded_paths = capsys.readouterr().out.splitlines()
    assert [path for path in superseded_paths if "/weekly/" in path] == [
        initial_load_path
    ]


def test_streams_downloads_from_landing_directory(run, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    for name, body in [("a.json", counts(Arvo=1, Borda=2)), ("b.json", "[{")]:
        (tmp_path / "in" / name).write_text(body)
        assert run("stream", "downloads", "--landing", tmp_path / "in") == 0
    log_df = warehouse.table(downloads.FILES).read()
    assert collect_sorted_rows(log_df, "status", "record_count") == [
        ("loaded", 2),
        ("rejected", 0),
    ]


def test_rejects_mostly_malformed_file(run, warehouse, tmp_path):
    (tmp_path / "v.csv").write_text("a,b\n1,2\n")
    assert run("vaccination-load", "--files", tmp_path / "v.csv") == 1
    assert not warehouse.table(VACCINATIONS).exists()
    assert run("reports") == 1


def test_table_load_infers_schema_of_arbitrary_csv(spark, run, warehouse, tmp_path):
    path = tmp_path / "wide.csv"
    path.write_text(
        "ISO Code,Date,Beds (per 1000)\nA,2021-01-02,1.5\nB,2021-01-02,NA\n"
    )
    assert (
        run(
            "table-load", "health", "beds", "--files", path, "--key", "iso_code", "date"
        )
        == 0
    )
    df = spark.table(warehouse.sql_name("health", "beds"))
    assert df.columns == ["iso_code", "date", "beds_per_1000"]
    assert collect_sorted_rows(df) == [
        ("A", date(2021, 1, 2), 1.5),
        ("B", date(2021, 1, 2), None),
    ]


def test_publishes_table_to_database(spark, run, loaded):
    database = Database.embedded(spark)
    assert run("publish", "countries", "--url", database.url) == 0
    assert collect_sorted_rows(database.read(spark, "countries", ["country"])) == [
        ("Arvo",),
        ("Borda",),
    ]


def test_incremental_publish_upserts_only_changed_rows(spark, run, loaded, tmp_path):
    database = Database.embedded(spark)
    assert run("publish", "weekly", "--url", database.url, "--constraints") == 0
    (tmp_path / "second.json").write_text(counts(Arvo=30, Borda=20))
    assert (
        run("daily-load", "--feed", tmp_path / "second.json", "--run-date", DAY_2) == 0
    )
    assert (
        run("publish", "weekly", "--url", database.url, "--changed-since", DAY_2) == 0
    )
    published_df = database.read(
        spark, "weekly", ["country", "cumulative_count", "updated_at"]
    )
    assert collect_sorted_rows(published_df) == [
        ("Arvo", 30, DAY_2),
        ("Borda", 20, DAY_1),
    ]


def test_table_load_aligns_csv_columns_by_name(spark, run, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text("k,a,b\nx,1,2\nbroken\n")
    (tmp_path / "in" / "2.csv").write_text("k,b,a\ny,3,4\n")
    assert (
        run("table-load", "misc", "both", "--files", tmp_path / "in", "--key", "k") == 0
    )
    assert collect_sorted_rows(spark.table(warehouse.sql_name("misc", "both"))) == [
        ("x", 1, 2),
        ("y", 4, 3),
    ]


def test_check_command_validates_keys_per_dataset(spark, tmp_path):
    country_rows = [
        {"line_id": 1, "country": "Arvo"},
        {"line_id": 2, "country": "Arvo "},
    ]
    datasets = {
        "country_sheet": country_rows,
        "weekly_feed": [make_feed_row(1, DAY_1, "Arvo", 1)],
    }
    check_args = ["check", "--data", write_datasets(tmp_path, datasets)]
    assert main(check_args) == 1
    assert main([*check_args, "--only", "weekly_feed", "vaccinations"]) == 0


def test_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "lowest_rates: The ten countries" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    query_args = [
        "query",
        "lowest_rates",
        "--data",
        sample_dir,
        "--set",
        "day=2021-01-01",
    ]
    assert main([*query_args, "--out", output_path]) == 0
    assert (
        collect_sorted_rows(spark.read.parquet(output_path), "year_week")
        == [("2020-53",)] * 10
    )
