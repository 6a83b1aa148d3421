"""Preview how the loads would parse their input, at record and cell level."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from epiledger.functions.parsing import parse_decimal_comma
from epiledger.functions.text import trim
from epiledger.operators.screening import rejected
from epiledger.schemas import COUNTRIES, WEEKLY
from epiledger.scratch import checkpoint_dataframe
from epiledger.sources.catalog import quoted_name
from epiledger.sources.json_documents import parse_arrays, typed_records
from epiledger.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def scan_downloads(feed_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse the JSON downloads into typed records and quarantine malformed downloads."""
    parsed = checkpoint_dataframe(parse_arrays(feed_files, WEEKLY.fields))
    warehouse.set_aside(WEEKLY, "scan", rejected(parsed))
    _log.info(
        "Downloads that could not be parsed are in %s",
        warehouse.quarantine(WEEKLY).name,
    )
    return typed_records(parsed, WEEKLY.input_schema)


def parse_decimal_comma_cells(raw_countries: DataFrame) -> DataFrame:
    """Return each non-null decimal-comma cell with its ``parsed`` value (null if invalid)."""
    cells = raw_countries.unpivot(
        "line_id", list(COUNTRIES.decimal_comma), "column_name", "written"
    )
    return cells.dropna(subset="written").withColumn(
        "parsed", parse_decimal_comma("written")
    )


def count_name_variants(feed: DataFrame) -> DataFrame:
    """Count feed rows per raw country name (``written``) and add the trimmed name."""
    variants = feed.groupBy(col("country").alias("written")).agg(
        count("*").alias("row_count")
    )
    return variants.withColumn("country", trim("written"))


def unpivot_table(df: DataFrame, key: Sequence[str], num_key_cols: int) -> DataFrame:
    """Unpivot to one row per key and non-key column, so tables of any schema can be unioned.

    Key values go into ``num_key_cols`` numbered columns, padded with nulls. Each cell value goes
    into the value column for its data type.
    """
    dtypes = ("bigint", "double", "string")
    key_exprs = [
        *[col(quoted_name(part)) for part in key],
        *[lit(None)] * (num_key_cols - len(key)),
    ]

    def build_cell(name: str, column_type: str) -> Column:
        values = [
            col(quoted_name(name)) if dtype == column_type else lit(None)
            for dtype in dtypes
        ]
        return struct(lit(name), lit(column_type), *values).cast(cell_type)

    value_fields = ", ".join(f"{dtype}_value: {dtype}" for dtype in dtypes)
    cell_type = f"struct<column_name: string, inferred_type: string, {value_fields}>"
    cells = array(
        *[build_cell(name, dtype) for name, dtype in df.dtypes if name not in key]
    )
    key_cols = [
        part.cast("string").alias(f"key_{i}") for i, part in enumerate(key_exprs, 1)
    ]
    nested = df.select(*key_cols, cells.cast(f"array<{cell_type}>").alias("cells"))
    return nested.select("*", inline("cells")).drop("cells")
