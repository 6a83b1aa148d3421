"""Row-level cleaning of source data. No step requires a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_date, lit
from pyspark.sql.types import StructType

from epiledger.functions import parsing
from epiledger.functions.columns import is_floating
from epiledger.functions.measures import nan_to_null
from epiledger.functions.text import WHITE_SPACE, trim
from epiledger.schemas import BIGINT, DATE, DOUBLE, LOAD_DATE, TEXT, TableSpec

_PARSERS = {
    BIGINT: parsing.parse_integer,
    DOUBLE: parsing.parse_number,
    DATE: parsing.parse_date,
}


def standard_column_name(header: str) -> str:
    """Standardize a column name in Python, like :func:`epiledger.functions.text.standard_name`."""
    sanitized = "".join(
        char for char in header if char.isalnum() or char in "_" + WHITE_SPACE
    )
    return sanitized.strip(WHITE_SPACE).lower().replace(" ", "_")


def standardize_names(rows: DataFrame) -> DataFrame:
    """Standardize all column names. Raises if a resulting name is empty or duplicated."""
    names = [standard_column_name(header) for header in rows.columns]
    name_counts = Counter(names)
    invalid_headers = [
        header
        for header, name in zip(rows.columns, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise ValueError(
            f"These headers give empty or colliding column names: {invalid_headers}"
        )
    return rows if names == rows.columns else rows.toDF(*names)


def build_text_conversions(
    rows: DataFrame, schema: StructType, decimal_comma: Iterable[str] = ()
) -> dict[str, Column]:
    """Build a parse expression for each string column that has another type in ``schema``."""
    conversions = {}
    for field in schema:
        if field.dataType == TEXT or rows.schema[field.name].dataType != TEXT:
            continue
        if field.name in decimal_comma:
            conversions[field.name] = parsing.parse_decimal_comma(field.name)
        elif field.dataType in _PARSERS:
            conversions[field.name] = _PARSERS[field.dataType](field.name)
        else:
            conversions[field.name] = col(field.name).try_cast(field.dataType)
    return conversions


def convert_text(
    rows: DataFrame, schema: StructType, decimal_comma: Iterable[str] = ()
) -> DataFrame:
    """Parse string columns into the types in ``schema``. Unparseable values become null."""
    return rows.withColumns(build_text_conversions(rows, schema, decimal_comma))


def trim_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing whitespace from the given string columns."""
    return rows.withColumns({name: trim(name) for name in columns})


def nans_to_nulls(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, so missing values are always null."""
    return rows.withColumns(
        {
            field.name: nan_to_null(field.name)
            for field in rows.schema
            if is_floating(field)
        }
    )


def with_updated_at(rows: DataFrame, run_date: date | None = None) -> DataFrame:
    """Set ``updated_at`` to ``run_date``, defaulting to the current date."""
    return rows.withColumn(LOAD_DATE, lit(run_date) if run_date else current_date())


def clean(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform source rows to the table's column names and types. Extra columns pass through."""
    return (
        standardize_names(rows)
        .transform(nans_to_nulls)
        .transform(convert_text, spec.input_schema, spec.decimal_comma)
        .transform(trim_columns, spec.trimmed)
    )
