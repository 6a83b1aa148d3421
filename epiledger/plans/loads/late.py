"""Handle late-arriving rows whose snapshot has already been applied.

The table may already contain newer values for their keys, so they cannot be applied in order.
They are quarantined as ``late_snapshot`` so that users can see which rows were skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from epiledger.schemas import TIMESTAMP, WEEKLY, TableSpec
from epiledger.sources import filesystem
from epiledger.sources.warehouse import Warehouse

LATE_SNAPSHOT = "late_snapshot"


def quarantine_late_rows(
    incoming: DataFrame, warehouse: Warehouse, spec: TableSpec, load_id: str
) -> int:
    """Quarantine incoming rows whose snapshot was already applied, and return their count."""
    late_rows = incoming.filter(
        col("snapshot_date") <= warehouse.table(spec).applied_through()
    )
    if count := late_rows.count():
        raw_input = to_json(struct("*")).alias("raw_input")
        reason = lit(LATE_SNAPSHOT).alias("reject_reason")
        warehouse.set_aside(spec, load_id, late_rows.select(reason, raw_input))
    return count


def quarantine_new_late_rows(feed: DataFrame, warehouse: Warehouse) -> int:
    """Quarantine late rows added to the feed since the last call, and return their count.

    Call before each catch-up load, with the same DataFrame. Rows are new if their ``landed_at`` is
    after the saved watermark, so the first call only records the watermark. An interrupted call is
    safe to retry.
    """
    spark = warehouse.spark
    progress_dir = warehouse.progress_folder("catch_up")
    marker_files = [
        name
        for name in filesystem.list_names(spark, progress_dir)
        if name.startswith("late-")
    ]
    load_id = f"late-{len(marker_files):010d}"
    if marker_files:
        watermark = filesystem.read_text(spark, f"{progress_dir}/{marker_files[-1]}")
        feed = feed.filter(col("landed_at") > lit(watermark).cast(TIMESTAMP))
    new_watermark = feed.agg(F.max("landed_at").cast("string")).first()[0]
    if not new_watermark:
        return 0
    count = (
        quarantine_late_rows(feed, warehouse, WEEKLY, load_id) if marker_files else 0
    )
    filesystem.create_text(spark, f"{progress_dir}/{load_id}", new_watermark)
    return count
