"""Checks for primary key constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from epiledger.functions.columns import any_of
from epiledger.functions.text import is_empty


class ConstraintError(ValueError):
    """Raised when rows violate a table constraint. No data is written."""


def is_key_incomplete(key_cols: Sequence[str]) -> Column:
    """Return whether any key column is null or empty."""
    return any_of(is_empty(name) for name in key_cols)


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return incomplete (rule ``not_null``) and duplicate (``unique``) keys with row counts."""
    rule = when(is_key_incomplete(key_cols), "not_null").when(
        col("row_count") > 1, "unique"
    )
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .withColumn("rule", rule)
        .filter(col("rule").isNotNull())
    )


def require_valid_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise :class:`ConstraintError` unless every row has a complete, unique key."""
    violation_counts = dict(
        find_key_violations(df, key_cols).groupBy("rule").count().collect()
    )
    if violation_counts:
        raise ConstraintError(
            f"Key {tuple(key_cols)} has {violation_counts.get('not_null', 0)} incomplete"
            f" and {violation_counts.get('unique', 0)} repeated values."
        )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return duplicate rows with their ``count``. Nulls compare as equal."""
    return df.groupBy(*df.columns).count().filter(col("count") > 1)
