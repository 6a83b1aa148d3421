"""Streaming ingestion of downloaded JSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, when, zeroifnull

from epiledger.functions.columns import any_of
from epiledger.functions.text import is_empty, trim
from epiledger.operators.screening import rejected
from epiledger.schemas import BIGINT, INT, TEXT, WEEKLY, TableSpec, schema_of
from epiledger.sources.json_documents import parse_arrays, typed_records
from epiledger.sources.staging import staged
from epiledger.sources.warehouse import Warehouse
from epiledger.streaming.job import StreamJob, batch_partition_value

RECORDS = TableSpec(
    "landing",
    "records",
    schema_of(
        schema_of(file_id=BIGINT, position=INT), WEEKLY.input_schema, load_id=TEXT
    ),
    partition_by="load_id",
)

FILES = TableSpec(
    "landing",
    "files",
    schema_of(
        file_id=BIGINT,
        file_name=TEXT,
        status=TEXT,
        record_count=BIGINT,
        keyless_count=BIGINT,
        load_id=TEXT,
    ),
    partition_by="load_id",
)


def ingest_downloads(documents: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append records exactly once, quarantine malformed files, and log each file's status."""
    records_table = warehouse.table(RECORDS)
    files_table = warehouse.table(FILES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = batch_partition_value(batch_id)
        with staged(batch_df) as parsed_df:
            records_table.replace_partition(
                load_id, typed_records(parsed_df, WEEKLY.input_schema)
            )
            warehouse.set_aside(RECORDS, load_id, rejected(parsed_df))
            files_table.replace_partition(
                load_id, _build_file_log_entries(parsed_df).hint("rebalance")
            )

    checkpoint_path = warehouse.progress_folder("ingest_downloads")
    return StreamJob(
        parse_arrays(documents, WEEKLY.fields),
        process_batch,
        checkpoint_path,
        files_table,
    )


def _build_file_log_entries(parsed_df: DataFrame) -> DataFrame:
    def has_incomplete_key(record: Column) -> Column:
        key_values = [
            trim(record[k]) if k in WEEKLY.trimmed else record[k] for k in WEEKLY.key
        ]
        return any_of(is_empty(value) for value in key_values)

    return parsed_df.select(
        "file_id",
        "file_name",
        when(col("reject_reason").isNull(), "loaded")
        .otherwise("rejected")
        .alias("status"),
        zeroifnull(array_size("records")).alias("record_count"),
        zeroifnull(array_size(F.filter("records", has_incomplete_key))).alias(
            "keyless_count"
        ),
    )
