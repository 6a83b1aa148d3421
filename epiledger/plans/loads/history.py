"""Raw snapshot archive and revision history, which preserve data the daily load overwrites."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
)

from epiledger.functions.id_sets import bitmap_bit_mask, bitmap_word_index
from epiledger.operators.bundles import limit_split_size
from epiledger.operators.changes import build_version_history
from epiledger.plans.inputs import BUCKETED_KEY, deduplicate_snapshots
from epiledger.schemas import DATE, FEED_SCHEMA, INT, WEEKLY, TableSpec, schema_of
from epiledger.sources.tables import StoredTable, TableExistsError
from epiledger.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

ARCHIVE = TableSpec("history", "snapshots", FEED_SCHEMA, partition_by="snapshot_date")

REVISIONS = TableSpec(
    "history",
    "revisions",
    schema_of(WEEKLY.input_schema, version=INT, valid_from=DATE, valid_to=DATE),
    key=(*WEEKLY.key, "version"),
)


def rebuild_archive(feed: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Overwrite the archive with the earliest raw snapshot, then append the remaining ones."""
    archive = warehouse.table(ARCHIVE)
    archive.create()
    earliest_date = lit(feed.agg(F.min("snapshot_date")).first()[0])
    archive.write(feed.filter(col("snapshot_date") == earliest_date), "replace")
    archive.write(feed.filter(col("snapshot_date") > earliest_date), "append")
    return archive


def create_archive_if_missing(feed: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Archive the feed if no archive exists. An existing archive is left unchanged."""
    archive = warehouse.table(ARCHIVE)
    try:
        archive.write(feed, "fail")
    except TableExistsError as exc:
        _log.info("Archive left as it is: %s", exc)
    return archive


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Count rows, distinct records, distinct countries and note characters per snapshot."""
    # Rows sharing a record_id are duplicates, so no record is counted under two countries.
    bitmap_words = archive.groupBy(
        "snapshot_date", "country", bitmap_word_index("record_id")
    ).agg(
        count("*").alias("row_count"),
        bit_or(bitmap_bit_mask("record_id")).alias("records"),
        F.sum(length("note")).alias("note_chars"),
    )
    return bitmap_words.groupBy("snapshot_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(bit_count("records")).alias("record_count"),
        count_distinct("country").alias("country_count"),
        coalesce(F.sum("note_chars"), lit(0)).alias("note_chars"),
    )


def rebuild_revisions(feed: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Write every published version of each record with its validity range (SCD Type 2).

    A key missing from a snapshot keeps its current version. Reverting to earlier values creates a
    new version.
    """
    table = warehouse.table(REVISIONS)
    with limit_split_size(warehouse.spark):
        table.write(
            build_version_history(
                deduplicate_snapshots(feed),
                BUCKETED_KEY,
                WEEKLY.values,
                "snapshot_date",
            )
        )
    return table
