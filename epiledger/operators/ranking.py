"""Top-k, running totals, ranks and medians without sorting a whole table in a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from epiledger.functions.columns import ColumnOrName
from epiledger.scratch import checkpoint_dataframe

HIGHEST = "highest"
LOWEST = "lowest"


def top_k_rows(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits at most ``k`` rows."""
    # Spark warns about unpartitioned windows, but this one only processes k rows.
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark also applies the limit before the shuffle, so large groups do not cause partition skew.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def top_and_bottom_k(
    df: DataFrame, measure: str, tie_break: str, k: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top and bottom ``k`` rows by non-null ``measure`` in one pass, adding ``side``."""
    exploded_df = df.filter(col(measure).isNotNull()).withColumn(
        "side", explode(lit([HIGHEST, LOWEST]))
    )
    sort_key = when(col("side") == HIGHEST, -col(measure)).otherwise(col(measure))
    return top_k_per_group(exploded_df, [*group_by, "side"], [sort_key, tie_break], k)


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total for each amount, including the current row.

    The table is range-partitioned by ``order_by``. Each partition is summed independently and
    offset by the preceding partitions' totals, which needs one row per partition. End ``order_by``
    with a unique column so that a skewed value can be split across partitions.
    """
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*order_by)
        .withColumns(dict(amounts))
        .withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    preceding_totals = [
        coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
        for name in amounts
    ]
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select("_range", struct(*preceding_totals).alias("_offset"))
    )
    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: col("_offset")[name] + F.sum(name).over(local_window) for name in amounts
    }
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumns(totals)
        .drop("_range", "_offset")
    )


def with_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a global row number, starting at 1, as the ``rank`` column."""
    return with_running_totals(df, order_by, {"rank": lit(1)})


def exact_medians(
    df: DataFrame, group_col: str, value_col: str, tie_break: str
) -> DataFrame:
    """Compute the exact ``median`` of each group.

    Spark's ``median`` buffers all of a group's values in one task. This ranks rows across the
    cluster instead, and selects only the middle one or two rows of each group.
    """
    non_null_df = df.filter(col(value_col).isNotNull()).select(
        group_col, value_col, tie_break
    )
    ranked_df = with_rank(non_null_df, [group_col, value_col, tie_break])
    bounds_sum = F.min("rank") + F.max("rank")
    median_ranks = (
        ranked_df.groupBy(group_col)
        .agg(
            array(shiftright(bounds_sum, 1), shiftright(bounds_sum + 1, 1)).alias(
                "_middle"
            )
        )
        .select(explode("_middle").alias("rank"))
    )
    return (
        ranked_df.join(median_ranks, "rank")
        .groupBy(group_col)
        .agg(avg(value_col).alias("median"))
    )
