"""The warehouse directory for stored tables, quarantine tables and streaming checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epiledger.schemas import BIGINT, INT, TEXT, TableSpec, schema_of
from epiledger.scratch import new_scratch_path
from epiledger.sources import catalog, filesystem
from epiledger.sources.tables import StoredTable

_PROVENANCE_SCHEMA = schema_of(file_id=BIGINT, file_name=TEXT, position=INT)
_QUARANTINE_SCHEMA = schema_of(
    _PROVENANCE_SCHEMA, reject_reason=TEXT, raw_input=TEXT, load_id=TEXT
)


class Warehouse:
    """Tables under ``<root>/<namespace>/<table>``, named ``<prefix><namespace>.<table>`` in SQL.

    The prefix prevents name collisions between warehouses that share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for a trial run."""
        return cls(
            spark, new_scratch_path(spark), prefix=f"trial_{uuid.uuid4().hex[:12]}_"
        )

    def sql_name(self, namespace: str, *name: str) -> str:
        """Return the qualified SQL name of a namespace, or of a table or view in it."""
        return catalog.quoted_name(self.prefix + namespace, *name)

    def create_namespace(self, namespace: str, reset: bool = False) -> None:
        """Create a namespace. ``reset`` first drops it, its tables and views, but keeps files."""
        name = self.sql_name(namespace)
        if reset:
            catalog.drop_namespace(self.spark, name)
            for table in self._tables_in(namespace):
                table.drop()
        catalog.create_namespace(self.spark, name, f"{self.root}/{namespace}/_managed")

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec``, whether or not it has been written yet."""
        self.create_namespace(spec.namespace)
        path = f"{self.root}/{spec.namespace}/{spec.name}"
        return StoredTable(self.spark, spec, path, self.prefix + spec.namespace)

    def table_like(self, df: DataFrame, namespace: str, name: str) -> StoredTable:
        """Return a table with no key and a nullable copy of the schema of ``df``."""
        return self.table(TableSpec(namespace, name, df.schema.toNullable()))

    def quarantine(self, spec: TableSpec) -> StoredTable:
        """Return the quarantine table of rejected files and records, partitioned by ``load_id``."""
        name = f"{spec.name}_quarantine"
        return self.table(
            TableSpec(spec.namespace, name, _QUARANTINE_SCHEMA, partition_by="load_id")
        )

    def set_aside(self, spec: TableSpec, load_id: str, rejected_df: DataFrame) -> None:
        """Quarantine the rejected rows of one load. Rerunning the load overwrites its entries."""
        self.set_aside_each(
            spec, [load_id], rejected_df.withColumn("load_id", lit(load_id))
        )

    def set_aside_each(
        self, spec: TableSpec, load_ids: Sequence[str], rejected_df: DataFrame
    ) -> None:
        """Like :meth:`set_aside`, for several loads in one write. Each row needs a ``load_id``."""
        missing_provenance = {
            (f.name, f.dataType.simpleString()) for f in _PROVENANCE_SCHEMA
        } - set(rejected_df.dtypes)
        quarantine_df = rejected_df.withColumns(
            {name: lit(None) for name, _ in missing_provenance}
        )
        rebalanced_df = quarantine_df.select(*_QUARANTINE_SCHEMA.names).hint(
            "rebalance"
        )
        self.quarantine(spec).replace_partitions(load_ids, rebalanced_df)

    def tables(self) -> list[StoredTable]:
        """List every table written to this warehouse, including dropped tables."""
        namespaces = filesystem.list_names(self.spark, self.root)
        return [
            table for namespace in namespaces for table in self._tables_in(namespace)
        ]

    def register_all(self) -> None:
        """Register all existing tables in this session's catalog, which may have started empty."""
        for table in self.tables():
            if table.exists():
                self.create_namespace(table.spec.namespace)
                table.register()

    def staging_folder(self) -> AbstractContextManager[str]:
        """Create a staging folder for :meth:`StoredTable.adopt` that is deleted on exit."""
        return filesystem.temporary_folder(self.spark, f"{self.root}/_staging")

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its output tables."""
        return f"{self.root}/_streams/{stream_name}"

    def _tables_in(self, namespace: str) -> list[StoredTable]:
        folder = f"{self.root}/{namespace}"
        candidates = [
            StoredTable.found_at(
                self.spark, f"{folder}/{name}", self.prefix + namespace
            )
            for name in filesystem.list_names(self.spark, folder)
        ]
        return [table for table in candidates if table]
