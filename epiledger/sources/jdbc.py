"""Atomic writes to a relational database and parallel reads from it over JDBC.

Spark tasks commit independently, so they never write directly to the target table. They load a
staging table, which a single database transaction then swaps in, appends or upserts. A failed write
leaves the target table unchanged and is safe to retry.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, lit, octet_length, struct
from pyspark.sql.types import StructField, StructType

from epiledger.operators.constraints import ConstraintError, require_valid_key
from epiledger.schemas import TEXT
from epiledger.scratch import is_local_session, new_scratch_path
from epiledger.sources import filesystem
from epiledger.sources.jdbc_session import ColumnDefinition, JdbcSession, transaction
from epiledger.sources.tables import TableExistsError, WriteMode

URL_SETTING = "spark.epiledger.jdbc.url"

# Minimum VARCHAR width for key columns, since some databases cannot index unbounded text.
# The column is widened to fit longer keys.
_KEY_WIDTH = 1024


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC.

    Attributes:
        url: The JDBC URL.
        properties: Additional JDBC options, such as the user and password.
        connections: The maximum number of tasks that may connect concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database at ``spark.epiledger.jdbc.url``, or a new embedded one if unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database for local runs, visible only to this process."""
        if not is_local_session(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        folder = new_scratch_path(spark)
        filesystem.make_folder(spark, folder)
        path = urlparse(folder).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
        # Avoid lock escalation: parallel writers never get a table lock, and trying slows them.
        spark._jvm.System.setProperty("derby.locks.escalationThreshold", str(10**9))
        return cls(f"jdbc:derby:{path}/database;create=true", connections=4)

    def write(
        self,
        df: DataFrame,
        table: str,
        key: Sequence[str],
        mode: WriteMode = "replace",
        constraints: bool = False,
    ) -> None:
        """Write ``df`` to a table. If it exists, replace it, append or fail according to ``mode``.

        A new table has exactly the columns of ``df`` and an index on ``key``, which must not
        contain nulls. With ``constraints``, ``key`` becomes the primary key and every column
        without nulls is declared NOT NULL.
        """
        if mode not in ("replace", "append", "fail"):
            raise ValueError(f"Unknown write mode {mode!r}")
        spark = df.sparkSession
        exists = bool(self.columns(spark, table))
        if exists and mode == "fail":
            raise TableExistsError(f"{table} exists already")
        with self._staged(df, table, key, constraints) as staging, self.connect(
            spark
        ) as session:
            if exists and mode == "append":
                session.execute(_build_insert_sql(session, staging, table))
            else:
                session.drop(table)
                session.rename(staging, table)

    def upsert(self, df: DataFrame, table: str, key: Sequence[str]) -> None:
        """Upsert ``df`` into an existing table by ``key``. Nulls overwrite existing values.

        Only the rows in ``df`` are transferred. Incomplete or duplicate keys fail the write.
        """
        require_valid_key(df, key)
        with self._staged(df, table, key) as staging, self.connect(
            df.sparkSession
        ) as session:
            target_columns = _index_by_name(session.columns(table))
            join_condition = " AND ".join(
                _exact_match_predicate(
                    session,
                    f"sent.{session.quoted(name)}",
                    table,
                    target_columns[name.lower()],
                )
                for name in key
            )
            session.execute(
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} sent WHERE {join_condition})",
                _build_insert_sql(session, staging, table),
            )

    def read(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str],
        equals: Mapping[str, str | date] | None = None,
    ) -> DataFrame:
        """Read ``columns`` from the rows matching ``equals``, pushing both down to the database.

        Each connection reads one range of an indexed column. A table without an index is read
        as a single partition.
        """
        with self.connect(spark) as session:
            columns_by_name = _index_by_name(session.columns(table))
            filters = [
                _literal_match_predicate(session, columns_by_name[name.lower()], value)
                for name, value in (equals or {}).items()
            ]
            ranges = _build_partition_predicates(
                session, table, columns_by_name, self.connections
            )
        predicates = [
            " AND ".join([f"({predicate})", *filters]) for predicate in ranges
        ]
        options = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        ).select(*columns)

    def columns(self, spark: SparkSession, table: str) -> list[ColumnDefinition]:
        """Fetch a table's column definitions, or return an empty list if it does not exist."""
        with self.connect(spark) as session:
            return session.columns(table)

    def connect(self, spark: SparkSession) -> AbstractContextManager[JdbcSession]:
        """Open a transaction for running statements directly in the database."""
        return transaction(spark, self.url, self.properties)

    @contextmanager
    def _staged(
        self,
        df: DataFrame,
        target_table: str,
        key: Sequence[str],
        constraints: bool = False,
    ) -> Iterator[str]:
        """Load ``df`` into an indexed staging table, which is dropped on exit unless renamed.

        Losing an executor just after it commits causes its rows to be written twice. The row
        count is therefore validated, and the load is retried once on a mismatch.
        """
        spark = df.sparkSession
        name = f"staging_{uuid.uuid4().hex[:16]}"
        staging = "".join(target_table.rpartition(".")[:2]) + name
        expected_count, schema, key_types = _infer_table_definition(
            df, key, constraints
        )
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        type_options = {"createTableColumnTypes": key_types} if key_types else {}

        def load_and_count() -> int:
            spark.createDataFrame([], schema).limit(0).write.jdbc(
                self.url, staging, "overwrite", options | type_options
            )
            df.write.jdbc(self.url, staging, "append", options)
            with self.connect(spark) as session:
                return session.count(staging)

        try:
            if (
                load_and_count() != expected_count
                and load_and_count() != expected_count
            ):
                raise RuntimeError(
                    f"Twice, other than {expected_count} rows arrived for {target_table}"
                )
            with self.connect(spark) as session:
                key_columns = ", ".join(map(session.quoted, key))
                if constraints:
                    session.execute(
                        f"ALTER TABLE {staging} ADD PRIMARY KEY ({key_columns})"
                    )
                else:
                    session.execute(
                        f"CREATE INDEX {name}_key ON {staging} ({key_columns})"
                    )
            yield staging
        finally:
            with self.connect(spark) as session:
                session.drop(staging)


def _infer_table_definition(
    df: DataFrame, key: Sequence[str], constraints: bool
) -> tuple[int, StructType, str]:
    """Compute the row count, schema with nullability, and key column types in a single pass."""
    text_keys = [name for name in key if df.schema[name].dataType == TEXT]
    row_count, non_null_counts, widths = df.agg(
        count("*"),
        struct(*[count(name).alias(name) for name in df.columns]),
        array(
            *[
                greatest(F.max(octet_length(name)), lit(_KEY_WIDTH))
                for name in text_keys
            ]
        ),
    ).first()
    if any(non_null_counts[name] < row_count for name in key):
        raise ConstraintError(f"Key {tuple(key)} has null values.")
    fields = [
        StructField(
            column.name,
            column.dataType,
            non_null_counts[column.name] < row_count or not constraints,
        )
        for column in df.schema
    ]
    key_types = ", ".join(
        f"`{name}` VARCHAR({width})" for name, width in zip(text_keys, widths)
    )
    return row_count, StructType(fields), key_types


def _index_by_name(columns: list[ColumnDefinition]) -> dict[str, ColumnDefinition]:
    if not columns:
        raise FileNotFoundError("The database has no such table")
    return {column.name.lower(): column for column in columns}


def _build_insert_sql(session: JdbcSession, staging: str, table: str) -> str:
    source_names = [column.name for column in session.columns(staging)]
    target_columns = session.columns(table)
    column_list = ", ".join(
        session.quoted(_index_by_name(target_columns)[name.lower()].name)
        for name in source_names
    )
    return f"INSERT INTO {table} ({column_list}) SELECT * FROM {staging}"


def _is_text(column: ColumnDefinition) -> bool:
    return re.search("(?i)char|text|clob", column.sql_type) is not None


def _exact_match_predicate(
    session: JdbcSession, source: str, table: str, column: ColumnDefinition
) -> str:
    """Build an exact-match predicate. Some databases pad ``=`` operands or reject CLOBs."""
    target = f"{table}.{session.quoted(column.name)}"
    if not _is_text(column):
        return f"{source} = {target}"
    operand = (
        f"CAST({target} AS VARCHAR(4000))"
        if "CLOB" in column.sql_type.upper()
        else target
    )
    return f"{source} = {operand} AND LENGTH({source}) = LENGTH({target})"


def _literal_match_predicate(
    session: JdbcSession, column: ColumnDefinition, value: str | date
) -> str:
    """Build a predicate for a date or exact string. LIKE without wildcards avoids space padding."""
    if isinstance(value, date):
        return f"{session.quoted(column.name)} = {{d '{value.isoformat()}'}}"
    pattern = re.sub(r"[!%_]", r"!\g<0>", value)
    return f"{session.quoted(column.name)} LIKE {session.literal(pattern)} ESCAPE '!'"


def _build_partition_predicates(
    session: JdbcSession,
    table: str,
    columns_by_name: Mapping[str, ColumnDefinition],
    num_partitions: int,
) -> list[str]:
    """Build predicates that split a table into roughly equal ranges, in database sort order."""
    name = session.indexed_column(table)
    if not name:
        return ["1 = 1"]
    column = session.quoted(name)
    row_count = session.count(table)
    query = f"SELECT {column} FROM {table} ORDER BY {column}"
    offsets = [row_count * i // num_partitions for i in range(1, num_partitions)]
    quantiles = [
        session.value(f"{query} OFFSET {n} ROWS FETCH FIRST 1 ROWS ONLY")
        for n in offsets
    ]
    is_numeric = re.search(
        "(?i)int|dec|num|double|float|real", columns_by_name[name.lower()].sql_type
    )
    distinct = [value for value in dict.fromkeys(quantiles) if value is not None]
    bounds = distinct if is_numeric else [session.literal(value) for value in distinct]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]
