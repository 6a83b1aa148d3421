"""Salted join that preserves parallelism when join keys are skewed.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
which is not the case right after an aggregation. Salting works for any input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# A key is hot above 1 / _MAX_HOT_KEYS of all rows, which caps the number of hot keys and salts.
_MAX_HOT_KEYS = 1000

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
_MIN_HOT_ROWS = 500


def detect_hot_keys(
    df: DataFrame, key_hashes: Sequence[Column], min_rows: int
) -> tuple[int, list[dict[int, int]]]:
    """Return the row count and each hash column's hot keys with estimated counts, in one pass."""
    sketch_args = lit(_MAX_HOT_KEYS), lit(10 * _MAX_HOT_KEYS)
    sketches = [
        call_function("approx_top_k", key_hash, *sketch_args) for key_hash in key_hashes
    ]
    row_count, *top_keys = df.agg(count("*"), *sketches).first()
    threshold = _hot_key_threshold(row_count, min_rows)
    return row_count, [
        {key: n for key, n in counts if n > threshold} for counts in top_keys
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``left`` to spread them across tasks.

    A sketch detects hot keys in one pass over ``left``. Their left rows are distributed across
    salts and their right rows replicated per salt. The sketch affects performance, never results.
    """
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            f"Both sides must hold {list(on)} in the same types, to hash them alike"
        )
    key_hash = xxhash64(*on)
    row_count, (hot_keys,) = detect_hot_keys(left, [key_hash], _MIN_HOT_ROWS)
    if not hot_keys:
        return left.join(right, list(on), how)

    threshold = _hot_key_threshold(row_count, _MIN_HOT_ROWS)
    num_salts = when(
        key_hash.isin(list(hot_keys)), math.ceil(max(hot_keys.values()) / threshold)
    ).otherwise(1)
    # The partition ID spreads exact duplicates and, unlike a random salt, is stable across retries.
    salt = pmod(F.hash(spark_partition_id(), *left.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        left.withColumn("_salt", salt)
        .join(right.withColumn("_salt", all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def _hot_key_threshold(row_count: int, min_rows: int) -> float:
    return max(row_count / _MAX_HOT_KEYS, min_rows)
