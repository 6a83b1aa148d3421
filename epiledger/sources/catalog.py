"""Manage the catalog entries that let SQL queries and views resolve stored tables by name.

Every table is external, so dropping an entry never deletes its data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from epiledger.schemas import TableSpec
from epiledger.sources import filesystem


def quoted_name(*parts: str) -> str:
    """Build a qualified SQL identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def new_temp_table_name(namespace: str) -> str:
    """Return a unique table name for a temporary catalog entry."""
    return quoted_name(namespace, f"draft_{uuid.uuid4().hex}")


def quote_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {quote_literal(location)}"
    )


def drop_namespace(spark: SparkSession, name: str) -> None:
    """Drop a namespace with its tables and views. Raise if that would delete files."""
    if not spark.catalog.databaseExists(name):
        return
    location = dict(spark.sql(f"DESCRIBE NAMESPACE {name}").collect())["Location"]
    if filesystem.list_names(spark, location):
        raise ValueError(
            f"Namespace {name} owns the files in {location}; drop it by hand."
        )
    spark.sql(f"DROP NAMESPACE {name} CASCADE")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raise for any other table type."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is taken by a view or a managed table; drop it by hand."
        )
    spark.sql(f"DROP TABLE {name}")


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's storage location, or an empty string if there is none."""
    if not spark.catalog.tableExists(name):
        return ""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {label: value for label, value, _ in details}.get("Location", "")


def register_table(
    spark: SparkSession,
    namespace: str,
    spec: TableSpec,
    location: str,
    partitions: Mapping[str, str],
) -> None:
    """Register an external Parquet table and its partition locations, if any.

    The table is built under a staging name first, so readers never see it with missing partitions.
    """
    name = quoted_name(namespace, spec.name)
    staging_name = new_temp_table_name(namespace)
    spark.sql(
        f"CREATE TABLE {staging_name} {_build_table_ddl(spec)} LOCATION {quote_literal(location)}"
    )
    _add_partitions(spark, staging_name, spec.partition_by, partitions)
    drop_table(spark, name)
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def update_table_location(
    spark: SparkSession,
    namespace: str,
    spec: TableSpec,
    location: str,
    partitions: Mapping[str, str],
    listed: Mapping[str, str],
) -> None:
    """Update a table's locations without dropping it, altering only the changed partitions.

    ``listed`` holds the currently registered partitions. The table location is updated last, so
    an interrupted job leaves an entry that is still detected as stale.
    """
    name = quoted_name(namespace, spec.name)
    column = spec.partition_by
    new_partitions = {
        value: path for value, path in partitions.items() if value not in listed
    }
    _add_partitions(spark, name, column, new_partitions)
    for value, path in listed.items():
        if value not in partitions:
            spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {_partition_clause(column, value)}"
            )
        elif partitions[value] != path:
            new_location = quote_literal(partitions[value])
            spark.sql(
                f"ALTER TABLE {name} {_partition_clause(column, value)} SET LOCATION {new_location}"
            )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_literal(location)}")


def _partition_clause(column: str, value: str) -> str:
    return f"PARTITION ({quoted_name(column)} = {quote_literal(value)})"


def _add_partitions(
    spark: SparkSession, name: str, column: str | None, folders: Mapping[str, str]
) -> None:
    clauses = [
        f"{_partition_clause(column, value)} LOCATION {quote_literal(path)}"
        for value, path in folders.items()
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


def _build_table_ddl(spec: TableSpec) -> str:
    columns = ", ".join(
        f"{quoted_name(f.name)} {f.dataType.simpleString()}" for f in spec.schema
    )
    clauses = [f"({columns}) USING parquet"]
    if spec.partition_by:
        clauses.append(f"PARTITIONED BY ({quoted_name(spec.partition_by)})")
    if spec.buckets:
        key = ", ".join(map(quoted_name, spec.key))
        clauses.append(f"CLUSTERED BY ({key}) INTO {spec.buckets} BUCKETS")
    return " ".join(clauses)
