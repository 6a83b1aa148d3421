"""Streaming jobs produce the same tables regardless of batch boundaries or batch replays."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import day, lit, pmod

from epiledger.plans.inputs import get_current_countries
from epiledger.plans.intake.sql import SCAN_JSON_RECORDS
from epiledger.schemas import FEED_SCHEMA, WEEKLY
from epiledger.sources.datasets import Datasets
from epiledger.sources.files import stream_parquet
from epiledger.sources.tables import StoredTable
from epiledger.streaming import arrivals, downloads, figures, snapshots, sql
from epiledger.streaming.job import StreamJob
from tests.builders import (
    DAY_1,
    DAY_2,
    feed,
    make_feed_row,
    make_vaccination_row,
    collect_sorted_rows,
    vaccinations,
)
from tests.comparing import assert_same_table, run_sql


@pytest.fixture
def data(spark, odd_dir) -> Datasets:
    return Datasets(spark, odd_dir)


def crash_before_commit(job: StreamJob) -> None:
    """Run a job that fails after writing a batch but before Spark commits it to the checkpoint."""

    def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.process(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, process=process_then_fail).run()


def run_with_restarts(
    make_job, batches: Iterable[DataFrame], base_dir: Path
) -> DataFrame:
    """Write each batch to the landing directory and restart the job, replaying the second batch."""
    for batch_index, batch_df in enumerate(batches):
        batch_df.write.parquet(str(base_dir / "landing" / str(batch_index)))
        job = make_job(
            stream_parquet(
                batch_df.sparkSession, str(base_dir / "landing"), batch_df.schema
            )
        )
        if batch_index == 1:
            crash_before_commit(job)
        job.run()
    return job.run().read().drop("load_id", "shard")


def split_into_unordered_batches(df: DataFrame) -> list[DataFrame]:
    return [df.filter(pmod(F.hash("*"), lit(3)) == bucket) for bucket in range(3)]


def split_with_duplicate_batch(df: DataFrame) -> list[DataFrame]:
    batches = split_into_unordered_batches(df)
    return [*batches, batches[0]]


def split_by_snapshot(df: DataFrame) -> list[DataFrame]:
    """Split into three batches: one snapshot, two snapshots, and the latest plus a replayed one."""
    return [
        df.filter(day("snapshot_date").isin(days))
        for days in ([21], [22, 24], [22, 25])
    ]


def test_revision_alerts(data, warehouse, tmp_path):
    make_job = partial(snapshots.revision_alerts, warehouse=warehouse)
    result_df = run_with_restarts(make_job, split_by_snapshot(data.feed), tmp_path)
    assert_same_table(result_df, run_sql(sql.STREAM_REVISION_ALERTS, data.folder))


def test_revision_alerts_recover_from_failure_between_writes(
    spark, warehouse, tmp_path, monkeypatch
):
    feed_df = feed(
        spark,
        make_feed_row(1, DAY_1, "Arvo", 100),
        make_feed_row(2, DAY_2, "Arvo", 111),
    )
    feed_df.write.parquet(str(tmp_path / "landing"))
    stream_df = stream_parquet(spark, str(tmp_path / "landing"), feed_df.schema)
    job = snapshots.revision_alerts(stream_df, warehouse)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(StoredTable, "write")
        job.run()
    assert collect_sorted_rows(
        job.run().read(), "previous_count", "cumulative_count"
    ) == [(100, 111)]


@pytest.mark.parametrize(
    ("make_job", "spec"),
    [
        (snapshots.incremental_load, WEEKLY),
        (snapshots.revision_alerts, snapshots.LAST_TOTALS),
    ],
    ids=["load", "alerts"],
)
def test_quarantines_late_row_but_not_replayed_batch(
    spark, warehouse, tmp_path, make_job, spec
):
    first_df = feed(spark, make_feed_row(1, DAY_1, "Arvo", 1))
    second_df = feed(
        spark, make_feed_row(2, DAY_2, "Arvo", 2), make_feed_row(3, DAY_1, "Borda", 3)
    )
    run_with_restarts(
        partial(make_job, warehouse=warehouse), [first_df, second_df], tmp_path
    )
    ((reason, raw_input),) = collect_sorted_rows(
        warehouse.quarantine(spec).read(), "reject_reason", "raw_input"
    )
    assert reason == "late_snapshot" and "Borda" in raw_input


@pytest.mark.parametrize(
    "name", ["latest_figures", "region_totals", "vaccination_coverage"]
)
def test_single_row_update_rewrites_one_partition(
    spark, data, warehouse, tmp_path, monkeypatch, name
):
    countries_df = get_current_countries(data.sheet).withColumn("population", lit(1))
    make_job = partial(getattr(figures, name), warehouse=warehouse)
    if name != "latest_figures":
        make_job = partial(make_job, countries=countries_df)
    if name == "vaccination_coverage":
        initial_df = data.vaccinations
        updates_df = vaccinations(
            spark, make_vaccination_row("Arvo", date(2030, 1, 1), 7)
        )
    else:
        stale_row = make_feed_row(2, date(2000, 1, 1), "Arvo", 8, week="2020-32")
        initial_df = data.feed
        updates_df = feed(
            spark, make_feed_row(1, date(2030, 1, 1), "Arvo", 7), stale_row
        )
    initial_df.write.parquet(str(tmp_path / "landing" / "all"))
    job = make_job(stream_parquet(spark, str(tmp_path / "landing"), initial_df.schema))
    files_before = set(job.run().read().inputFiles())

    statements, original_sql = [], SparkSession.sql

    def spy_on_sql(session, statement):
        statements.append(statement)
        return original_sql(session, statement)

    monkeypatch.setattr(SparkSession, "sql", spy_on_sql)
    updates_df.write.parquet(str(tmp_path / "landing" / "news"))
    files_after = set(job.run().read().inputFiles())
    assert (
        len(files_before) > 10
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert (
        sum(
            statement.count("PARTITION (")
            for statement in statements
            if job.table.name in statement
        )
        == 1
    )


def test_region_totals_recover_from_failure_before_figures_upsert(
    data, warehouse, monkeypatch
):
    countries_df = get_current_countries(data.sheet)
    job = figures.region_totals(data.stream("weekly_feed"), countries_df, warehouse)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(StoredTable, "upsert")
        job.run()
    assert_same_table(job.run().read(), run_sql(sql.STREAM_REGION_TOTALS, data.folder))


def test_latest_figures(data, warehouse, tmp_path):
    make_job = partial(figures.latest_figures, warehouse=warehouse)
    result_df = run_with_restarts(
        make_job, split_with_duplicate_batch(data.feed), tmp_path
    )
    assert_same_table(result_df, run_sql(sql.STREAM_LATE_SNAPSHOTS, data.folder))
    assert not warehouse.quarantine(figures.LATEST_FIGURES).read().isEmpty()


def test_ingests_late_file_with_old_modification_time(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    feed(spark, make_feed_row(1, DAY_2, "Arvo", 1)).write.parquet(
        str(landing_dir / "new")
    )
    job = figures.latest_figures(
        stream_parquet(spark, str(landing_dir), FEED_SCHEMA), warehouse
    )
    job.run()
    feed(spark, make_feed_row(2, DAY_1, "Borda", 1)).write.parquet(
        str(landing_dir / "old")
    )
    for file in (landing_dir / "old").iterdir():
        os.utime(file, (10**9, 10**9))
    assert collect_sorted_rows(job.run().read(), "country") == [("Arvo",), ("Borda",)]


def test_region_totals(data, warehouse, tmp_path):
    countries_df = get_current_countries(data.sheet)
    make_job = partial(
        figures.region_totals, countries=countries_df, warehouse=warehouse
    )
    result_df = run_with_restarts(
        make_job, split_with_duplicate_batch(data.feed), tmp_path
    )
    assert_same_table(result_df, run_sql(sql.STREAM_REGION_TOTALS, data.folder))


def test_vaccination_coverage(data, warehouse, tmp_path):
    countries_df = get_current_countries(data.sheet)
    make_job = partial(
        figures.vaccination_coverage, countries=countries_df, warehouse=warehouse
    )
    result_df = run_with_restarts(
        make_job, split_with_duplicate_batch(data.vaccinations), tmp_path
    )
    assert_same_table(result_df, run_sql(sql.STREAM_VACCINATION_COVERAGE, data.folder))


def test_arrival_monitor(data, warehouse, tmp_path):
    make_job = partial(arrivals.arrival_monitor, warehouse=warehouse)
    result_df = run_with_restarts(
        make_job, split_with_duplicate_batch(data.feed), tmp_path
    )
    assert_same_table(result_df, run_sql(sql.STREAM_ARRIVAL_MONITOR, data.folder))


def test_arrival_monitor_handles_dst_gap(spark, warehouse, tmp_path):
    landed_at = datetime(2024, 3, 10, 2, 30)
    ids = [0, 63, 64, -1, 2**63 - 1, -(2**63)]
    feed_df = feed(
        spark,
        *[
            make_feed_row(row_id, DAY_1, "Arvo", 1, landed_at=landed_at)
            for row_id in ids * 2
        ],
    )
    result_df = run_with_restarts(
        partial(arrivals.arrival_monitor, warehouse=warehouse), [feed_df], tmp_path
    )
    assert collect_sorted_rows(result_df) == [
        (datetime(2024, 3, 10, 2), DAY_1, 6, 6, 0)
    ]


def test_downloads_are_ingested_exactly_once(data, warehouse, tmp_path):
    make_job = partial(downloads.ingest_downloads, warehouse=warehouse)
    log_df = run_with_restarts(
        make_job, split_into_unordered_batches(data.feed_files), tmp_path
    )
    assert_same_table(log_df, run_sql(sql.STREAM_FEED_FILES, data.folder))
    records_df = warehouse.table(downloads.RECORDS).read().drop("load_id")
    assert_same_table(records_df, run_sql(SCAN_JSON_RECORDS, data.folder))
    quarantine_df = warehouse.quarantine(downloads.RECORDS).read()
    assert collect_sorted_rows(quarantine_df, "file_name") == collect_sorted_rows(
        log_df.filter("status = 'rejected'"), "file_name"
    )
