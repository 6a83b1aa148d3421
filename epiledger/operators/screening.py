"""Validate incoming records and split them into valid and rejected sets.

Validation adds two columns, both null for valid records: ``reject_reason`` identifies the failure
and ``raw_input`` preserves the original record. The file readers populate them in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from epiledger.functions.columns import any_of
from epiledger.functions.parsing import is_nan_literal
from epiledger.operators.cleaning import (
    clean,
    standardize_names,
    build_text_conversions,
)
from epiledger.operators.constraints import is_key_incomplete
from epiledger.schemas import TEXT, TableSpec

FAILED_DOWNLOAD = "failed_download"
EMPTY_FILE = "empty_file"
UNREADABLE_VALUE = "unreadable_value"
MISSING_KEY = "missing_key"
CONFLICTING_KEY = "conflicting_key"

_REJECT_COLUMNS = ("reject_reason", "raw_input")


def validate_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean records for a table and flag those with an unparseable value or an incomplete key."""
    df = standardize_names(df)
    if "reject_reason" not in df.columns:
        df = df.withColumns(dict.fromkeys(_REJECT_COLUMNS, lit(None).cast(TEXT)))
    raw_record = col("_arrived")
    parse_failed = any_of(
        col(name).isNull()
        & raw_record[name].isNotNull()
        & ~(is_nan_literal(raw_record[name]) & spec.nan_is_missing)
        for name in build_text_conversions(df, spec.input_schema)
    )
    reason = when(parse_failed, UNREADABLE_VALUE).when(
        is_key_incomplete(spec.key), MISSING_KEY
    )
    raw_input = coalesce("raw_input", to_json(raw_record))
    input_cols = [name for name in df.columns if name not in _REJECT_COLUMNS]
    return (
        clean(df.withColumn("_arrived", struct(*input_cols)), spec)
        .withColumn("reject_reason", coalesce("reject_reason", reason))
        .withColumn("raw_input", when(col("reject_reason").isNotNull(), raw_input))
        .drop("_arrived")
    )


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.filter(col("reject_reason").isNull()).drop(*_REJECT_COLUMNS)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the records and files that failed validation."""
    return validated_df.filter(col("reject_reason").isNotNull())


def deduplicate_by_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key, setting ``key_conflict`` if the key's records differ.

    Records are identical if and only if their minimum equals their maximum. Both are partially
    aggregated before the shuffle, so hot keys do not cause skew.
    """
    values = struct(*spec.values)
    return (
        df.groupBy(*spec.key)
        .agg(
            F.min(values).alias("_least"),
            (F.min(values) != F.max(values)).alias("key_conflict"),
        )
        .select(*spec.key, "_least.*", "key_conflict")
    )


def find_conflicting_records(
    df: DataFrame, conflicting_keys: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return all records whose key is in ``conflicting_keys``, marked as rejected.

    Read both inputs directly from files so that Spark can split skewed join partitions.
    """
    return df.join(conflicting_keys, list(spec.key), "left_semi").withColumns(
        {
            "reject_reason": lit(CONFLICTING_KEY),
            "raw_input": to_json(struct(*spec.fields)),
        }
    )
