"""Streaming jobs that process full snapshots.

A snapshot may span many files, which must land atomically: write them to a staging directory and
move it into place. A batch may contain several snapshots. Rows from a snapshot no newer than the
last one applied can no longer be applied in order, and are quarantined as ``late_snapshot``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from epiledger.functions.measures import nan_to_null
from epiledger.plans.inputs import BUCKETED_KEY, deduplicate_snapshots
from epiledger.plans.loads.daily import catch_up
from epiledger.plans.loads.late import quarantine_late_rows
from epiledger.schemas import DATE, DOUBLE, TEXT, WEEKLY, TableSpec, schema_of
from epiledger.sources import filesystem
from epiledger.sources.staging import staged
from epiledger.sources.warehouse import Warehouse
from epiledger.streaming.job import StreamJob, batch_partition_value

_log = logging.getLogger(__name__)

_KEY_AND_DATE = schema_of(
    country=TEXT, year_week=TEXT, indicator=TEXT, snapshot_date=DATE
)

LAST_TOTALS = TableSpec(
    "monitoring",
    "last_totals",
    schema_of(_KEY_AND_DATE, cumulative_count=DOUBLE),
    key=WEEKLY.key,
)

ALERTS = TableSpec(
    "monitoring",
    "revision_alerts",
    schema_of(
        _KEY_AND_DATE,
        previous_date=DATE,
        previous_count=DOUBLE,
        cumulative_count=DOUBLE,
        load_id=TEXT,
    ),
    partition_by="load_id",
)


def incremental_load(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Run the daily load for each incoming snapshot, using the snapshot date as the run date."""
    checkpoint_dir = warehouse.progress_folder("incremental_load")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _quarantine_late_rows_once(
            batch_df, batch_id, warehouse, WEEKLY, checkpoint_dir
        )
        loads = catch_up(batch_df, warehouse)
        _log.info("Batch %d: %s", batch_id, loads or "no newer snapshot")

    return StreamJob(feed, process_batch, checkpoint_dir, warehouse.table(WEEKLY))


def revision_alerts(
    feed: DataFrame, warehouse: Warehouse, one_part_in: float = 10
) -> StreamJob:
    """Append an alert when a cumulative count's relative revision exceeds ``1 / one_part_in``."""
    alerts_table = warehouse.table(ALERTS)
    last_totals_table = warehouse.table(LAST_TOTALS)
    checkpoint_dir = warehouse.progress_folder("revision_alerts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _quarantine_late_rows_once(
            batch_df, batch_id, warehouse, LAST_TOTALS, checkpoint_dir
        )
        last_applied_date = last_totals_table.applied_through()
        pending_df = (
            batch_df.filter(col("snapshot_date") > last_applied_date)
            if last_applied_date
            else batch_df
        )
        deduplicated_df = deduplicate_snapshots(pending_df, last_totals_table.read())
        totals_df = deduplicated_df.dropna(subset="cumulative_count")
        with staged(
            _compute_alerts_and_last_totals(totals_df, one_part_in)
        ) as flagged_df:
            latest_date = flagged_df.agg(F.max("snapshot_date")).first()[0]
            if latest_date == last_applied_date:
                return
            # Write alerts first: until the totals are persisted, a retry produces the same alerts.
            alerts_table.replace_partition(
                latest_date.isoformat(), flagged_df.filter("is_alert").hint("rebalance")
            )
            last_totals_table.write(
                flagged_df.filter("is_last"), applied_through=latest_date
            )

    return StreamJob(feed, process_batch, checkpoint_dir, alerts_table)


def _quarantine_late_rows_once(
    batch_df: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    spec: TableSpec,
    checkpoint_dir: str,
) -> None:
    """Quarantine rows from snapshots no newer than the last one applied before this batch.

    A marker file in the checkpoint directory records completion. Without it, a retried batch would
    treat the snapshots applied by its first attempt as late.
    """
    spark = warehouse.spark
    batch_label = batch_partition_value(batch_id)
    marker_path = f"{checkpoint_dir}/screened/{batch_label}"
    if filesystem.list_names(spark, marker_path):
        return
    quarantine_late_rows(batch_df, warehouse, spec, batch_label)
    filesystem.create_text(spark, marker_path, "")


def _compute_alerts_and_last_totals(
    totals_df: DataFrame, one_part_in: float
) -> DataFrame:
    history_window = Window.partitionBy(*BUCKETED_KEY).orderBy("snapshot_date")
    change = nan_to_null(col("cumulative_count") - col("previous_count"))
    return (
        totals_df.select(
            *LAST_TOTALS.fields,
            lag("snapshot_date").over(history_window).alias("previous_date"),
            lag("cumulative_count").over(history_window).alias("previous_count"),
            lead("snapshot_date").over(history_window).isNull().alias("is_last"),
        )
        .withColumn("is_alert", F.abs(change) * one_part_in > F.abs("previous_count"))
        .filter(col("is_alert") | col("is_last"))
    )
