"""Select the latest records per table, per key, or as of a point in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, row_number, struct


def max_subquery(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery, which is null for empty input."""
    return df.agg(F.max(column)).scalar()


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where a column equals its maximum, with predicate pushdown to the Parquet scan."""
    return df.filter(col(column) == max_subquery(df, column))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Each task keeps one row per key before the shuffle, so heavily duplicated keys do not cause
    partition skew.
    """
    latest_first = Window.partitionBy(*key_cols).orderBy(
        *[desc(name) for name in order_by]
    )
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def asof_join(
    left: DataFrame, right: DataFrame, by: str, left_time: Column, right_time: str
) -> DataFrame:
    """Join each left row to the latest right row at or before it with the same ``by`` key.

    Both sides are unioned and forward-filled per key to avoid a range join. ``right`` must be
    unique by key and time. Each key is processed by one task, so aggregate both sides to daily or
    weekly grain first to bound the size of each window partition.
    """
    value_cols = [name for name in right.columns if name != by]
    events = right.dropna(subset=[by, right_time]).select(
        by, col(right_time).alias("_time"), struct(*value_cols).alias("_event")
    )
    is_left = col("_event").isNull()
    fill_window = (
        Window.partitionBy(by)
        .orderBy("_time", is_left)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.withColumn("_time", left_time)
        .unionByName(events, allowMissingColumns=True)
        .withColumn("_match", last("_event", ignorenulls=True).over(fill_window))
        .filter(is_left)
        .select(*left.columns, "_match.*")
    )
