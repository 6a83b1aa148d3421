"""Helpers for comparing a DataFrame with DuckDB reference results from the same files."""

from __future__ import annotations

import importlib
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from epiledger.registry import SUBJECTS, get_subject_queries
from epiledger.sources.datasets import SCHEMAS


def get_sql_statements() -> dict[str, str]:
    """Map each query name to the matching constant, if any, in its subject's ``sql`` module."""
    statements = {}
    for subject in SUBJECTS:
        constants = vars(importlib.import_module(f"epiledger.{subject}.sql"))
        query_names = [
            name for name in get_subject_queries(subject) if name.upper() in constants
        ]
        statements |= {name: constants[name.upper()] for name in query_names}
    return statements


def run_sql(statement: str, data_dir: str) -> pa.Table:
    # Disable spilling so that a runaway query fails instead of filling the disk.
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "4GB"}
    ) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual = result_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
