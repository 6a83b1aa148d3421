"""Materialized intermediate results for jobs that read a DataFrame several times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from epiledger.sources.filesystem import temporary_folder


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in shared scratch storage, and delete the files on exit.

    Unlike a cache, the copy survives executor loss and uses no executor memory or disk. Spark also
    knows its actual size when planning joins, and reads it with only as many tasks as needed.
    """
    spark = rows.sparkSession
    with temporary_folder(spark) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")
