"""Lightweight checks on each feed snapshot. Only fixed-size sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
)

from epiledger.operators.cleaning import trim_columns
from epiledger.operators.constraints import is_key_incomplete
from epiledger.operators.profiling import distinct_sketch, find_frequent_values
from epiledger.schemas import WEEKLY


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find countries and sources that account for at least ``min_share`` of a snapshot's rows."""
    columns = ["country", "source"]
    frequent_values = find_frequent_values(
        trim_columns(feed, columns), "snapshot_date", columns, min_share
    )
    return frequent_values.withColumnRenamed("group_rows", "snapshot_rows")


def completeness(feed: DataFrame) -> DataFrame:
    """Estimate each snapshot's distinct keys as a share of all keys seen up to that snapshot.

    The publisher resends every key each day, so a low share indicates a truncated download.
    """
    has_key = col("has_key")
    sketches = (
        trim_columns(feed, WEEKLY.trimmed)
        .withColumn("has_key", ~is_key_incomplete(WEEKLY.key))
        .groupBy("snapshot_date")
        .agg(
            count_if(has_key).alias("accepted_rows"),
            distinct_sketch(WEEKLY.key, has_key).alias("keys"),
        )
    )
    # The unpartitioned window is safe because it holds only one sketch per day.
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy("snapshot_date"))
    return sketches.select(
        "snapshot_date",
        "accepted_rows",
        hll_sketch_estimate("keys").alias("keys_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far_estimate"),
    ).withColumn("completeness", try_divide("keys_estimate", "keys_so_far_estimate"))
