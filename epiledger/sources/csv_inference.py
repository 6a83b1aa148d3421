"""Schema inference for CSV downloads: column names from headers, and types from values."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from epiledger.operators.cleaning import convert_text
from epiledger.operators.profiling import infer_text_column_types
from epiledger.operators.screening import filter_valid_records
from epiledger.schemas import BIGINT, DATE, DOUBLE, LOAD_DATE, TEXT, schema_of
from epiledger.sources.csv_documents import columns_in_headers, records_by_header

_TYPES = {dtype.simpleString(): dtype for dtype in (TEXT, BIGINT, DOUBLE, DATE)}

# Metadata columns added by readers and loads.
_RESERVED_NAMES = {
    *"file_id file_name position reject_reason raw_input key_conflict".split(),
    LOAD_DATE,
}
_SAFE_NAME_PATTERN = re.compile(r"(?!header_[0-9]+\Z)[a-z0-9][a-z0-9_]*")


def make_safe_column_names(names: Iterable[str]) -> dict[str, str]:
    """Map each header name to itself, or to ``header_<position>`` if it is unsafe or reserved."""
    return {
        name: (
            name
            if _SAFE_NAME_PATTERN.fullmatch(name) and name not in _RESERVED_NAMES
            else f"header_{position}"
        )
        for position, name in enumerate(names, start=1)
    }


def infer_column_types(
    records: DataFrame, columns: Sequence[str], infer_dates: bool = False
) -> dict[str, DataType]:
    """Infer the narrowest type that fits all values of each string column."""
    inferred_types = (
        infer_text_column_types(records, columns, infer_dates)
        .select("position", "inferred_type")
        .collect()
    )
    return {
        columns[position - 1]: _TYPES[type_name]
        for position, type_name in sorted(inferred_types)
    }


def parse_with_inferred_types(documents: DataFrame) -> DataFrame:
    """Parse all valid files into typed records, using the union of their header columns."""
    columns = make_safe_column_names(columns_in_headers(documents))
    records = filter_valid_records(records_by_header(documents, columns))
    return convert_text(
        records, schema_of(**infer_column_types(records, list(columns.values())))
    )
