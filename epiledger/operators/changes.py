"""Change detection, upserts and version history for keyed rows.

Values are compared column by column with null-safe equality. A row hash is not enough: Spark's
hashes skip nulls, so a value that moves to the next column would go undetected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from epiledger.functions.columns import any_of, names_where
from epiledger.operators.skew import salted_join

INSERT = "insert"
UPDATE = "update"


def classify_changes(
    source: DataFrame, target: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``change_type`` and ``changed_columns`` to ``source``. Expects one row per key.

    ``change_type`` is ``insert`` for a key not in ``target``, ``update`` if any of ``value_cols``
    differs, and null otherwise. ``changed_columns`` lists the columns that an update changes.
    """
    target_values = col("_stored")
    change_flags = {
        name: ~col(name).eqNullSafe(target_values[name]) for name in value_cols
    }
    change_type = when(target_values.isNull(), INSERT).when(
        any_of(change_flags.values()), UPDATE
    )
    # Use a sort-merge join: both sides are table-sized, but can look broadcastable when compressed.
    baseline = target.select(*key, struct(*value_cols).alias("_stored")).hint("merge")
    return (
        source.join(baseline, list(key), "left")
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_columns",
            when(col("change_type") == UPDATE, names_where(change_flags)),
        )
        .select(*source.columns, "change_type", "changed_columns")
    )


def find_changes(
    source: DataFrame, target: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that :func:`classify_changes` marks as inserts or updates."""
    return classify_changes(source, target, key, value_cols).filter(
        col("change_type").isNotNull()
    )


def upsert_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` by key. Nulls in ``source`` overwrite existing values."""
    unmatched = target.join(source, list(key), "left_anti")
    return source.select(*target.columns).unionByName(unmatched)


def merge_changes(
    source: DataFrame, target: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Upsert new and changed rows into ``target``, and mark each with its ``change_type``.

    A single join does both. A row with unchanged ``value_cols`` keeps all its ``target`` values.
    """
    non_key_cols = [name for name in target.columns if name not in key]
    new, old = col("_new"), col("_old")
    is_changed = new.isNotNull() & any_of(
        ~new[name].eqNullSafe(old[name]) for name in value_cols
    )
    baseline = target.select(*key, struct(*non_key_cols).alias("_old")).hint("merge")
    return (
        source.select(*key, struct(*non_key_cols).alias("_new"))
        .join(baseline, list(key), "full")
        .withColumn("change_type", when(old.isNull(), INSERT).when(is_changed, UPDATE))
        .withColumn("_row", when(col("change_type").isNull(), old).otherwise(new))
        .select(*key, "_row.*", "change_type")
        .select(*target.columns, "change_type")
    )


def left_join_with_suffix(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffix: str = "_x"
) -> DataFrame:
    """Left join, appending ``suffix`` to non-key ``right`` columns that also exist in ``left``."""
    left_cols = set(left.columns) - set(on)
    renamed = right.toDF(
        *[name + suffix if name in left_cols else name for name in right.columns]
    )
    right_cols = [name for name in renamed.columns if name not in on]
    return salted_join(left, renamed, on, "left").select(*left.columns, *right_cols)


def compare_with_previous(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``change_type`` by comparing each row with the previous row for its key.

    Expects one row per key and ``time_col`` value.
    """
    history_window = Window.partitionBy(*key).orderBy(time_col)
    current = col("_values")
    previous = col("_previous")
    change_type = when(previous.isNull(), INSERT).when(current != previous, UPDATE)
    other_cols = [name for name in df.columns if name not in value_cols]
    return (
        df.select(*other_cols, struct(*value_cols).alias("_values"))
        .withColumn("_previous", lag(current).over(history_window))
        .select(*other_cols, "_values.*", change_type.alias("change_type"))
    )


def build_version_history(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with ``version``, ``valid_from`` and ``valid_to``.

    Consecutive rows of a key with equal values collapse into one version.
    """
    history_window = Window.partitionBy(*key).orderBy(time_col)
    return (
        compare_with_previous(df, key, value_cols, time_col)
        .filter(col("change_type").isNotNull())
        .select(
            *key,
            *value_cols,
            row_number().over(history_window).alias("version"),
            col(time_col).alias("valid_from"),
            lead(time_col).over(history_window).alias("valid_to"),
        )
    )
