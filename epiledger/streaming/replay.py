"""Replay a stored feed through a streaming job in its original arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, unix_date, width_bucket, zeroifnull

from epiledger.operators.bundles import limit_split_size
from epiledger.sources import filesystem
from epiledger.sources.files import stream_parquet
from epiledger.sources.tables import StoredTable
from epiledger.streaming.job import StreamJob


def by_snapshot() -> Column:
    """Return a batch key that replays one snapshot at a time, oldest first."""
    return col("snapshot_date")


def by_arrival(feed: DataFrame, num_batches: int = 3) -> Column:
    """Return a batch key that splits the feed's arrival dates into equal-width buckets."""
    arrival_day = unix_date(to_date("landed_at"))
    first_day, last_day = feed.agg(
        zeroifnull(F.min(arrival_day)), zeroifnull(F.max(arrival_day))
    ).first()
    return width_bucket(
        arrival_day, lit(first_day), lit(last_day + 1), lit(num_batches)
    )


def replay(
    feed: DataFrame, batch_key: Column, job_factory: Callable[[DataFrame], StreamJob]
) -> StoredTable:
    """Write the feed unchanged, one ``batch_key`` value at a time, and run the job after each.

    Every run restarts from the job's checkpoint, as it would under a scheduler. The job must be
    new, because a checkpoint is tied to its source directory.

    Each batch is selected with a filter, which skips the row groups of other snapshots. A single
    partitioned write would force every task to sort all the rows in its files.
    """
    spark = feed.sparkSession
    batch_values = (
        feed.select(batch_key.alias("delivery"))
        .distinct()
        .orderBy("delivery")
        .collect()
    )
    with limit_split_size(spark), filesystem.temporary_folder(spark) as landing_dir:
        job = job_factory(stream_parquet(spark, landing_dir, feed.schema))
        for batch_index, (value,) in enumerate(batch_values):
            feed.filter(batch_key.eqNullSafe(value)).write.parquet(
                f"{landing_dir}/{batch_index}"
            )
            job.run()
    return job.table
