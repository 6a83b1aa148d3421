"""Batch and streaming readers for raw downloaded or landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_replace,
    trim,
    xxhash64,
)
from pyspark.sql.types import StructType

from epiledger.schemas import TIMESTAMP
from epiledger.sources.csv_documents import CSV_DIALECT

# By default a file stream silently skips a file that is a week older than the newest it has seen.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file under ``path``, so a load can accept or reject each file as a whole.

    A task holds an entire file in memory, which suits many files of up to tens of megabytes each.
    For larger files, use :func:`read_json_lines` or :func:`read_csv`, which split them.
    """
    return _as_documents(spark.read.text(path, **_WHOLE_FILE_OPTIONS))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files of any size, treating each line as a single-record document.

    Malformed lines can then be rejected individually. ``file_name`` ends with the offset of the
    line's file split, so ``file_name`` and ``file_id`` together preserve line order.
    """
    offset = lpad(col("_metadata.file_block_start").cast("string"), 15, "0")
    lines = spark.read.text(path, recursiveFileLookup=True).filter(trim("value") != "")
    return lines.select(
        monotonically_increasing_id().alias("file_id"),
        concat_ws("@", "_metadata.file_path", offset).alias("file_name"),
        concat(lit("["), _strip_bom(), lit("]")).alias("body"),
    )


def stream_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream files arriving in ``source_dir``, one row per file as in :func:`read_documents`."""
    return _as_documents(
        spark.readStream.options(**_NO_AGE_LIMIT_OPTIONS).text(
            source_dir, **_WHOLE_FILE_OPTIONS
        )
    )


def stream_parquet(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving in ``source_dir`` or its subdirectories.

    Leave ``max_batch_bytes`` unset for jobs that need complete snapshots, as it can split a
    snapshot across micro-batches.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **_NO_AGE_LIMIT_OPTIONS
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(source_dir)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files of any size that share a header, inferring the schema unless provided.

    Fails on a malformed record, or on a file whose column names or order differ.
    """
    strict_options = {"mode": "FAILFAST", "enforceSchema": False}
    return spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=schema is None,
        **strict_options,
        **CSV_DIALECT,
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    lines: bool = False,
) -> DataFrame:
    """Read files that each contain a JSON array of records, or JSON Lines if ``lines`` is true.

    Only JSON Lines files can be split across tasks. The schema is inferred unless provided, and a
    malformed record fails the read.
    """
    return spark.read.json(path, schema, multiLine=not lines, mode="FAILFAST")


def _strip_bom() -> Column:
    return regexp_replace("value", _BYTE_ORDER_MARK, "")


def _as_documents(files: DataFrame) -> DataFrame:
    return files.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").cast(TIMESTAMP).alias("landed_at"),
        _strip_bom().alias("body"),
    )
