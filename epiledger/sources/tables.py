"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and an interrupted overwrite loses data.
Each write therefore goes to a new folder and is committed by a small version file that lists the
table's folders. Until that file exists, readers and reruns see the previous version.

A table supports one writer at a time. Cleanup of old folders is left to the deployment's retention
policy; see :meth:`StoredTable.superseded_folders`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from epiledger.operators.changes import upsert_rows
from epiledger.operators.constraints import require_valid_key
from epiledger.schemas import TableSpec, schema_of
from epiledger.sources import catalog, filesystem
from epiledger.sources.versions import Version

WriteMode = Literal["replace", "append", "fail"]

# Partition values that are unsafe as folder names, such as empty or very long strings, go to
# Spark's default (null) partition. The original value is preserved in a separate column.
_PARTITION_VALUE_PATTERN = r"\A[0-9A-Za-z][0-9A-Za-z_-]{0,63}\z"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_VALUE_COLUMN = "unfiled_value"


class TableExistsError(RuntimeError):
    """Raised when a write in ``fail`` mode targets an existing table."""


@dataclass(frozen=True)
class StoredTable:
    """A table stored under ``path`` and registered in the catalog under ``namespace``."""

    spark: SparkSession
    spec: TableSpec
    path: str
    namespace: str

    @classmethod
    def found_at(
        cls, spark: SparkSession, path: str, namespace: str
    ) -> StoredTable | None:
        """Load a table from its metadata at ``path``, or return None if it was never written."""
        version = Version.latest(spark, path)
        if not version.schema:
            return None
        *_, spec_namespace, name = path.split("/")
        schema_and_key = (StructType.fromJson(version.schema), tuple(version.key))
        layout = {"partition_by": version.partition_by, "buckets": version.buckets}
        return cls(
            spark,
            TableSpec(spec_namespace, name, *schema_and_key, **layout),
            path,
            namespace,
        )

    @property
    def name(self) -> str:
        """The table's qualified SQL name."""
        return catalog.quoted_name(self.namespace, self.spec.name)

    def version(self) -> Version:
        """Return the latest committed version."""
        latest = Version.latest(self.spark, self.path)
        return latest if latest.write_id else self._blank(latest.number)

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        return self.version().write_id is not None

    def applied_through(self) -> date | None:
        """Return the date of the last snapshot applied to the table, if any."""
        iso_date = self.version().applied_through
        return date.fromisoformat(iso_date) if iso_date else None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result.

        The result is empty if the table does not exist. Passing ``partitions`` avoids listing
        the files of all other partitions.
        """
        return self._read(self.version(), partitions)

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the partitions that ``df`` maps to, or None if the table is unpartitioned."""
        partition_col = self.version().partition_by
        return _collect_partition_names(df, partition_col) if partition_col else None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        base = self.version()
        if not base.write_id:
            write_id = base.next_write_id()
            filesystem.make_folder(self.spark, self._folder(write_id))
            self._publish(replace(base, write_id=write_id))

    def write(
        self,
        df: DataFrame,
        mode: WriteMode = "replace",
        applied_through: date | None = None,
    ) -> None:
        """Bulk-write ``df``. If the table exists, replace it, append or fail according to ``mode``.

        An append rewrites the affected partitions, so a failed append leaves no partial data.
        Partition tables that grow by appends on a column that identifies each batch.
        """
        if mode not in ("replace", "append", "fail"):
            raise ValueError(f"Unknown write mode {mode!r}")
        base = self.version()
        if mode == "replace" or not base.write_id:
            empty_version = self._blank(base.number)
            self._publish(
                self._save(self._arranged(df, empty_version), empty_version),
                applied_through,
            )
        elif mode == "fail":
            raise TableExistsError(f"{self.name} exists already")
        else:
            self.merge(df, DataFrame.unionByName, applied_through)

    def adopt(self, folder: str, applied_through: date | None = None) -> None:
        """Replace the table's contents with Parquet files the job has staged in the warehouse.

        The folder is moved into place without a rewrite, unless the table is partitioned or
        bucketed.
        """
        empty_version = self._blank(self.version().number)
        if empty_version.partition_by or empty_version.buckets:
            df = self.spark.read.schema(self.spec.schema).parquet(folder)
            self.write(df, applied_through=applied_through)
            return
        write_id = empty_version.next_write_id()
        filesystem.make_folder(self.spark, self.path)
        filesystem.move(self.spark, folder, self._folder(write_id))
        self._publish(replace(empty_version, write_id=write_id), applied_through)

    def upsert(
        self, df: DataFrame, applied_through: date | None = None, check_key: bool = True
    ) -> None:
        """Insert rows with new keys and overwrite rows with existing keys. Nothing is deleted.

        Incomplete or duplicate keys fail the write. Callers that have already ensured the keys in
        ``df`` are complete and unique can skip this validation with ``check_key=False``.
        """
        key = self.spec.key
        if not key:
            raise ValueError(f"{self.name} has no key to upsert by")
        if check_key:
            require_valid_key(df, key)
        self.merge(
            df,
            lambda existing_df, new_df: upsert_rows(existing_df, new_df, key),
            applied_through,
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        applied_through: date | None = None,
    ) -> None:
        """Replace the existing rows with ``merge_fn(existing_df, df)``.

        For a partitioned table, only the partitions present in ``df`` are read and rewritten.
        """
        base, df = self.version(), self._conformed(df)
        affected_partitions = (
            _collect_partition_names(df, base.partition_by) if base.partitions else None
        )
        existing_df = self._read(base, affected_partitions)
        if base.buckets:
            # Repartition the new rows to match the buckets, so existing rows need no shuffle.
            merged_df = merge_fn(existing_df, self._arranged(df, base))
        else:
            merged_df = self._arranged(merge_fn(existing_df, df), base)
        self._publish(self._save(merged_df, base), applied_through)

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, so that replaying a batch is idempotent."""
        self.replace_partitions(
            [value], df.withColumn(self.spec.partition_by, lit(value))
        )

    def replace_partitions(self, values: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``. Any that receive no rows are emptied."""
        base = self.version()
        retained = {
            name: write_id
            for name, write_id in base.partitions.items()
            if name not in values
        }
        self._publish(self._save(df, replace(base, partitions=retained)))

    def mark_applied(self, snapshot_date: date) -> None:
        """Mark a snapshot as applied without changing any rows."""
        self.create()
        self._publish(self.version(), snapshot_date)

    def drop(self) -> None:
        """Drop the table. Its folders are retained and count as superseded."""
        self._publish(Version(self.version().number))

    def register(self) -> None:
        """Register the table in this session's catalog. Every write does this automatically."""
        version = self.version()
        if not version.write_id:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        self._register(version)

    def superseded_folders(self) -> list[str]:
        """List folders superseded by the latest version, safe to delete once no job reads them."""
        version = self.version()
        superseded = []
        for write_id in filesystem.list_partition_values(
            self.spark, self.path, "write"
        ):
            folder, partition_col = self._folder(write_id), version.partition_by
            if write_id in version.partitions.values():
                values = filesystem.list_partition_values(
                    self.spark, folder, partition_col
                )
                stale = [
                    value
                    for value in values
                    if version.partitions.get(value) != write_id
                ]
                superseded += [f"{folder}/{partition_col}={value}" for value in stale]
            elif write_id != version.write_id and not version.may_be_followed_by(
                write_id
            ):
                superseded.append(folder)
        return superseded

    def _blank(self, number: int) -> Version:
        return Version(
            number, partition_by=self.spec.partition_by, buckets=self.spec.buckets
        )

    def _arranged(self, df: DataFrame, version: Version) -> DataFrame:
        """Cluster rows by bucket or partition to avoid small files.

        The rebalance hint also splits large partitions.
        """
        if version.buckets:
            return df.repartition(version.buckets, *self.spec.key)
        return (
            df.hint("rebalance", version.partition_by) if version.partition_by else df
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.spec.schema.names).to(self.spec.schema)

    def _file_schema(self, version: Version) -> StructType:
        schema = self.spec.schema
        partition_col = version.partition_by
        return (
            schema_of(schema, **{_UNSAFE_VALUE_COLUMN: schema[partition_col].dataType})
            if partition_col
            else schema
        )

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/write={write_id}"

    def _partition_folders(self, version: Version) -> dict[str, str]:
        return {
            value: f"{self._folder(write_id)}/{version.partition_by}={value}"
            for value, write_id in version.partitions.items()
        }

    def _read(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        if version.write_id and version.buckets:
            # Spark only gets bucketing metadata from the catalog.
            self._register(version)
            return self.spark.table(self.name)
        schema = self.spec.schema
        partition_col = version.partition_by
        reader = self.spark.read.schema(self._file_schema(version))
        if version.write_id and not partition_col:
            return reader.parquet(self._folder(version.write_id))
        folders = self._partition_folders(version)
        selected = [
            value for value in folders if partitions is None or value in partitions
        ]
        if not selected:
            null_columns = [lit(None).cast(f.dataType).alias(f.name) for f in schema]
            return self.spark.range(1).select(*null_columns).limit(0)
        df = reader.option("basePath", self.path).parquet(
            *[folders[value] for value in selected]
        )
        if _DEFAULT_PARTITION in selected:
            # A union preserves partition pruning, which coalescing the columns would prevent.
            restored_df = df.filter(col(partition_col).isNull()).withColumn(
                partition_col, col(_UNSAFE_VALUE_COLUMN)
            )
            df = df.filter(col(partition_col).isNotNull()).unionByName(restored_df)
        return df.select(*schema.names)

    def _save(self, df: DataFrame, base: Version) -> Version:
        """Write ``df`` to a new folder and return a copy of ``base`` updated to reference it."""
        df = self._conformed(df)
        write_id = base.next_write_id()
        partition_col = base.partition_by
        output_path = self._folder(write_id)
        new_partitions = {}
        if partition_col:
            safe_value = _safe_partition_value(partition_col)
            df = df.withColumns(
                {
                    partition_col: safe_value,
                    _UNSAFE_VALUE_COLUMN: when(safe_value.isNull(), df[partition_col]),
                }
            )
            df.write.parquet(output_path, partitionBy=partition_col)
            values = filesystem.list_partition_values(
                self.spark, output_path, partition_col
            )
            new_partitions = dict.fromkeys(values, write_id)
        elif base.buckets:
            temp_table = catalog.new_temp_table_name(self.namespace)
            writer = df.write.bucketBy(base.buckets, *self.spec.key)
            writer.saveAsTable(temp_table, format="parquet", path=output_path)
            catalog.drop_table(self.spark, temp_table)
        else:
            df.write.parquet(output_path)
        return replace(
            base, write_id=write_id, partitions=base.partitions | new_partitions
        )

    def _publish(self, pending: Version, applied_through: date | None = None) -> None:
        version = replace(
            pending,
            number=pending.number + 1,
            schema=self.spec.schema.jsonValue(),
            key=self.spec.key,
        )
        if applied_through:
            version = replace(version, applied_through=applied_through.isoformat())
        version.save(self.spark, self.path)
        self._register(version)

    def _register(self, version: Version) -> None:
        if not version.write_id:
            catalog.drop_table(self.spark, self.name)
            return
        folder = self._folder(version.write_id)
        catalog_location = catalog.get_table_location(self.spark, self.name)
        if catalog_location == folder:
            return
        physical_spec = replace(
            self.spec,
            schema=self._file_schema(version),
            partition_by=version.partition_by,
            buckets=version.buckets,
        )
        catalog_args = (
            self.spark,
            self.namespace,
            physical_spec,
            folder,
            self._partition_folders(version),
        )
        # A catalog entry more than one version behind may be partially updated, so recreate it.
        previous = Version.numbered(self.spark, self.path, version.number - 1)
        if previous.shape == version.shape and catalog_location == self._folder(
            previous.write_id
        ):
            catalog.update_table_location(
                *catalog_args, listed=self._partition_folders(previous)
            )
        else:
            catalog.register_table(*catalog_args)


def _safe_partition_value(column: str) -> Column:
    return when(col(column).cast("string").rlike(_PARTITION_VALUE_PATTERN), col(column))


def _collect_partition_names(df: DataFrame, column: str) -> set[str]:
    names_df = df.select(
        coalesce(_safe_partition_value(column).cast("string"), lit(_DEFAULT_PARTITION))
    )
    return {name for (name,) in names_df.distinct().collect()}
