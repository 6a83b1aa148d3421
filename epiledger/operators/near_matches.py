"""Exact similarity join for strings with an edit distance of at most 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    col,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    when,
    xxhash64,
    zeroifnull,
)


def join_within_one_edit(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Join rows whose ``on`` strings are at most one edit apart, adding the edit ``distance``.

    Each string is split into a prefix and suffix, optionally dropping one character at the split.
    Two strings are within one edit if and only if they share a split. Joining on splits therefore
    finds every match without extra candidate pairs, even for strings with a long common prefix.
    """
    # Force a sort-merge join: Spark estimates size before the explode and may broadcast too much.
    matches = (
        _build_split_hashes(left, on, "_left_id")
        .join(
            _build_split_hashes(right, on, "_right_id").hint("merge"), ["_at", "_cut"]
        )
        .groupBy("_left_id", "_right_id")
        .agg(F.min("_at").alias("_at"))
    )
    output_cols = [name for name in (*left.columns, *right.columns) if name != on]
    left = left.withColumn("_left_id", xxhash64(on)).withColumnRenamed(on, "_left")
    right = right.withColumn("_right_id", xxhash64(on)).withColumnRenamed(on, "_right")
    distance = _edit_distance_at(col("_left"), col("_right"), col("_at"))
    return (
        matches.join(left, "_left_id")
        .join(right, "_right_id")
        .select(*output_cols, distance.alias("distance"))
        # The join keys are hashes, so drop false positives caused by hash collisions.
        .dropna(subset="distance")
    )


def _edit_distance_at(left: Column, right: Column, pos: Column) -> Column:
    """Return 0 for equal strings, 1 for a single edit at zero-based ``pos``, or null otherwise."""
    suffix_length = greatest(length(left), length(right)) - pos - 1
    is_single_edit = (
        (F.abs(length(left) - length(right)) <= 1)
        & (F.left(left, pos) == F.left(right, pos))
        & (F.right(left, suffix_length) == F.right(right, suffix_length))
    )
    return when(left == right, 0).when(is_single_edit, 1)


def _build_split_hashes(df: DataFrame, on: str, id_col: str) -> DataFrame:
    """Return the hash of each distinct string with the position and hash of each of its splits.

    Prefix characters are hashed with their offset from the start, suffix characters with their
    offset from the end. A split's hash is the XOR of these, so a running XOR gives all in one pass.
    """
    chars = array_append(regexp_extract_all(on, lit("(?s)."), 0), lit(None))
    char, pos = col("_character"), col("_at")
    prefix_hash = when(char.isNotNull(), xxhash64(pos, char)).otherwise(0)
    suffix_hash = when(char.isNotNull(), xxhash64(pos - col("_size"), char)).otherwise(
        0
    )

    string_window = Window.partitionBy(id_col)
    prefix_window = string_window.orderBy("_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_delta = zeroifnull(
        bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(prefix_window)
    )
    split_hashes = array("_kept", col("_kept").bitwiseXOR(suffix_hash))
    return (
        df.select(xxhash64(on).alias(id_col), on, length(on).alias("_size"))
        .dropDuplicates([id_col])
        .select(id_col, "_size", posexplode(chars).alias("_at", "_character"))
        .withColumn(
            "_kept", bit_xor(suffix_hash).over(string_window).bitwiseXOR(prefix_delta)
        )
        .select(id_col, "_at", explode(split_hashes).alias("_cut"))
    )
