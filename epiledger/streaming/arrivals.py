"""Monitoring for the scheduled fetch: hourly counts of incoming and late records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    datediff,
    hour,
    lit,
    timestamp_add,
    to_date,
    when,
)

from epiledger.functions.id_sets import bitmap_bit_mask, bitmap_word_index
from epiledger.operators.cleaning import trim_columns
from epiledger.operators.constraints import is_key_incomplete
from epiledger.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TIMESTAMP,
    WEEKLY,
    TableSpec,
    schema_of,
)
from epiledger.sources.staging import staged
from epiledger.sources.warehouse import Warehouse
from epiledger.streaming.job import StreamJob

# Bitmap of the record IDs seen so far, stored as 64-bit words with one bit per ID.
SEEN_RECORDS = TableSpec(
    "monitoring",
    "seen_records",
    schema_of(
        landing_day=DATE,
        hour=INT,
        snapshot_date=DATE,
        keyless=BOOLEAN,
        word=BIGINT,
        bits=BIGINT,
    ),
    key=("landing_day", "hour", "snapshot_date", "keyless", "word"),
    partition_by="landing_day",
)

ARRIVALS = TableSpec(
    "monitoring",
    "arrivals",
    schema_of(
        hour_start=TIMESTAMP,
        snapshot_date=DATE,
        record_count=BIGINT,
        late_count=BIGINT,
        keyless_count=BIGINT,
    ),
    key=("hour_start", "snapshot_date"),
)


def arrival_monitor(
    feed: DataFrame, warehouse: Warehouse, late_after_hours: int = 48
) -> StreamJob:
    """Count distinct records per landing hour and snapshot.

    Setting a bit is idempotent, so a record is counted once no matter how often or how late it is
    redelivered. Duplicates are combined before the shuffle, and each batch only touches its own
    landing-day partitions. Streaming deduplication would instead shuffle every copy of a record to
    one task, and either keep all IDs in state or drop rows older than the watermark.
    """
    seen_table = warehouse.table(SEEN_RECORDS)
    arrivals_table = warehouse.table(ARRIVALS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(_merge_bitmaps(batch_df)) as bitmaps_df:
            days = [
                str(day)
                for (day,) in bitmaps_df.select("landing_day").distinct().collect()
            ]
            seen_table.merge(
                bitmaps_df,
                lambda existing_df, new_df: _merge_bitmaps(
                    existing_df.unionByName(new_df)
                ),
            )
        updated_df = seen_table.read(partitions=days)
        arrivals_table.upsert(
            _count_hourly_arrivals(updated_df, late_after_hours), check_key=False
        )

    return StreamJob(
        _build_record_bitmaps(feed),
        process_batch,
        warehouse.progress_folder("arrival_monitor"),
        arrivals_table,
    )


def _build_record_bitmaps(feed: DataFrame) -> DataFrame:
    return trim_columns(feed, WEEKLY.trimmed).select(
        to_date("landed_at").alias("landing_day"),
        hour("landed_at").alias("hour"),
        "snapshot_date",
        is_key_incomplete(WEEKLY.key).alias("keyless"),
        bitmap_word_index("record_id").alias("word"),
        bitmap_bit_mask("record_id").alias("bits"),
    )


def _merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.groupBy(*SEEN_RECORDS.key).agg(bit_or("bits").alias("bits"))


def _count_hourly_arrivals(bitmaps_df: DataFrame, late_after_hours: int) -> DataFrame:
    def count_records(condition: Column) -> Column:
        return F.sum(when(condition, bit_count("bits")).otherwise(0))

    # Add hours to the date, since truncating the timestamp would apply the session time zone.
    hour_start = timestamp_add("HOUR", col("hour"), col("landing_day").cast(TIMESTAMP))
    delay_hours = datediff("landing_day", "snapshot_date") * 24 + col("hour")
    return bitmaps_df.groupBy(hour_start.alias("hour_start"), "snapshot_date").agg(
        count_records(lit(True)).alias("record_count"),
        count_records(delay_hours >= late_after_hours).alias("late_count"),
        count_records(col("keyless")).alias("keyless_count"),
    )
