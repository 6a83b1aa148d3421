"""Test that full-snapshot jobs read large files in splits small enough to fit in task memory."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    input_file_block_length,
    raise_error,
    spark_partition_id,
    when,
)

from epiledger.registry import get_all_queries
from epiledger.schemas import WEEKLY
from epiledger.sources.datasets import SCHEMAS, Datasets
from epiledger.streaming.job import StreamJob
from tests.builders import (
    DAY_1,
    DAY_2,
    create_arrow_table,
    make_feed_row,
    make_stored_row,
    collect_sorted_rows,
)

QUERIES = get_all_queries()
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MIB = 2**20


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory) -> str:
    """Write a 20 MiB store file and a 40 MiB feed file whose second snapshot updates every row."""
    data_dir = tmp_path_factory.mktemp("large")
    note = "x" * (MIB // 10)
    totals = {DAY_1: 1, DAY_2: 2}
    records = [
        (day, f"Arvo {n}", total) for day, total in totals.items() for n in range(200)
    ]
    datasets = {
        "weekly_store": [
            make_stored_row(f"Arvo {n}", 1, note=note) for n in range(200)
        ],
        "weekly_feed": [
            make_feed_row(n, *row, note=note) for n, row in enumerate(records)
        ],
    }
    write_options = {
        "compression": "none",
        "use_dictionary": False,
        "row_group_size": 20,
    }
    for name, rows in datasets.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows),
            data_dir / f"{name}.parquet",
            **write_options,
        )
    return str(data_dir)


@pytest.fixture(autouse=True)
def no_core_is_idle(spark):
    """Simulate a many-file input, where Spark does not split files just to increase parallelism."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)


@pytest.fixture
def large_splits_fail(monkeypatch) -> None:
    """Fail any task that reads full rows from a split larger than 16 MiB."""
    original_read = DataFrameReader.parquet

    def read_with_split_check(reader, *paths, **options):
        df = original_read(reader, *paths, **options)
        size_check = when(
            input_file_block_length() > 16 * MIB, raise_error("Large split")
        )
        has_note = "note" in df.columns
        return (
            df.withColumn("note", size_check.otherwise(col("note"))) if has_note else df
        )

    monkeypatch.setattr(DataFrameReader, "parquet", read_with_split_check)


@pytest.mark.parametrize("own_limit", ["128m", "4m"])
def test_audit_reads_small_splits_and_restores_session_config(
    spark, large_dir, large_splits_fail, own_limit
):
    spark.conf.set(MAX_PARTITION_BYTES_KEY, own_limit)
    audit = QUERIES["load_audit"](spark, large_dir)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own_limit
    assert collect_sorted_rows(audit) == [
        (DAY_1, 200, 0, 0, 0, 0, 200),
        (DAY_2, 200, 0, 0, 0, 200, 0),
    ]


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("revision_history", 400),
    ],
)
def test_load_reads_small_splits(spark, large_dir, large_splits_fail, name, count):
    assert QUERIES[name](spark, large_dir).count() == count


@pytest.mark.parametrize(("own_limit", "splits"), [("128m", 3), ("9m", 5)])
def test_micro_batch_reads_small_splits(spark, large_dir, warehouse, own_limit, splits):
    spark.conf.set(MAX_PARTITION_BYTES_KEY, own_limit)
    stream_df = Datasets(spark, large_dir).stream("weekly_feed")
    partition_counts = []

    def process_batch(batch_df: DataFrame, _: int) -> None:
        partition_counts.append(
            batch_df.select(spark_partition_id()).distinct().count()
        )

    StreamJob(
        stream_df,
        process_batch,
        warehouse.progress_folder("splits"),
        warehouse.table(WEEKLY),
    ).run()
    assert partition_counts == [splits]
