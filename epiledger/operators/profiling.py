"""Data profiling: column types, missing values, and value statistics from fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
    xxhash64,
)

from epiledger.functions.columns import any_of, is_missing, names_where
from epiledger.functions.parsing import parse_date, parse_integer, parse_number
from epiledger.functions.text import is_empty

# Maps Spark types to SQL DDL types. Unlisted types default to TEXT.
_SQL_TYPES = {
    "bigint": "INTEGER",
    "double": "NUMERIC",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}

# 2^14 registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def describe_columns(df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Derive a table definition from the data in one pass, with one row per column."""
    descriptions = [
        struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(_SQL_TYPES.get(field.dataType.simpleString(), "TEXT")).alias(
                "sql_type"
            ),
            count_if(is_missing(field)).alias("missing_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return (
        df.agg(array(*descriptions).alias("columns"))
        .select(inline("columns"))
        .withColumn("nullable", col("missing_count") > 0)
        .withColumn("is_key", col("column_name").isin(list(key_cols)))
    )


def infer_text_column_types(
    df: DataFrame, columns: Sequence[str], infer_dates: bool = False
) -> DataFrame:
    """Return each string column's narrowest type and counts, by its ``position`` in ``columns``.

    A column is ``bigint`` if all values are integers, ``double`` if all are numeric and ``string``
    otherwise. Decimal-comma numbers count as strings, as do dates unless ``infer_dates`` is set.
    """
    cells = array(*columns).cast("array<string>")
    values_df = df.select(
        posexplode(cells).alias("index", "value"), lit(True).alias("seen")
    )
    positions_df = df.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias("index")
    )
    non_null_count = col("value_count")
    inferred_type = (
        when(non_null_count == 0, "string")
        .when(col("date_count") == non_null_count, "date")
        .when(col("text_count") > 0, "string")
        .when(col("integer_count") == non_null_count, "bigint")
        .otherwise("double")
    )
    return (
        values_df.unionByName(positions_df, allowMissingColumns=True)
        .groupBy((col("index") + 1).alias("position"))
        .agg(
            count("value").alias("value_count"),
            (count("seen") - count("value")).alias("missing_count"),
            (count("value") - count(parse_number("value"))).alias("text_count"),
            count(parse_integer("value")).alias("integer_count"),
            count(when(lit(infer_dates), parse_date("value"))).alias("date_count"),
        )
        .withColumn("inferred_type", inferred_type)
        .drop("integer_count", "date_count")
    )


def find_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return rows containing a null or NaN, adding ``missing_columns`` and ``missing_count``."""
    missing_flags = {field.name: is_missing(field) for field in df.schema}
    return df.filter(any_of(missing_flags.values())).withColumns(
        {
            "missing_columns": names_where(missing_flags),
            "missing_count": sum(flag.cast("int") for flag in missing_flags.values()),
        }
    )


def distinct_sketch(columns: Sequence[str], condition: Column) -> Column:
    """Aggregate the value combinations of matching rows into a mergeable HyperLogLog sketch."""
    # Hash first to support all data types and empty strings, which the sketch would skip.
    return hll_sketch_agg(when(condition, xxhash64(*columns)), _REGISTER_BITS)


def estimate_column_cardinalities(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the exact ``missing_count`` and non-missing ``distinct_estimate`` per group and column."""

    def profile_column(name: str) -> Column:
        missing = is_missing(df.schema[name])
        return struct(
            lit(name).alias("column_name"),
            count_if(missing).alias("missing_count"),
            hll_sketch_estimate(distinct_sketch([name], ~missing)).alias(
                "distinct_estimate"
            ),
        )

    profiles = array(*[profile_column(name) for name in columns])
    return (
        df.groupBy(group_col)
        .agg(profiles.alias("columns"))
        .select(group_col, inline("columns"))
    )


def find_frequent_values(
    df: DataFrame, group_col: str, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the values of each string column that occur in at least ``share`` of a group's rows.

    Uses a frequent-items sketch instead of exact counts. All values at or above ``share`` are
    reported, and none below half of it. Null and empty values are excluded.
    """
    # At most 2 / share values reach a frequency of share / 2. Tracking 20 times as many bounds the
    # estimation error at share / 10, well within the margin of the filter threshold below.
    top_k = math.ceil(2 / share)
    sketches = [
        call_function("approx_top_k", col(name), lit(top_k), lit(20 * top_k))
        for name in columns
    ]
    return (
        df.groupBy(group_col)
        .agg(
            count("*").alias("group_rows"),
            map_from_arrays(lit(list(columns)), array(*sketches)).alias("sketches"),
        )
        .select(group_col, "group_rows", explode("sketches").alias("field", "items"))
        .select(
            group_col,
            "field",
            inline("items").alias("value", "row_estimate"),
            "group_rows",
        )
        .filter(
            ~is_empty("value")
            & (col("row_estimate") >= 0.75 * share * col("group_rows"))
        )
    )
