"""Numbered metadata files that list the data folders of each table version."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from epiledger.sources import filesystem


@dataclass(frozen=True)
class Version:
    """Metadata for one committed version of a table.

    Attributes:
        number: The version number, starting at 1, or 0 if the table has never been written.
        write_id: The ID of the latest write, whose folder holds all data for an unpartitioned
            table. None if the table does not exist.
        schema: The schema in Spark's JSON format, for readers that do not have the table spec.
        key: The key columns, also for readers that do not have the table spec.
        partition_by: The partition column, fixed when the table is created or replaced.
        buckets: The number of buckets, fixed when the table is created or replaced.
        partitions: Maps each partition value to the ID of the write holding its current files.
        applied_through: The date of the last snapshot applied to the table, in ISO format.
    """

    number: int = 0
    write_id: str | None = None
    schema: dict | None = None
    key: Sequence[str] = ()
    partition_by: str | None = None
    buckets: int | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    applied_through: str | None = None

    @classmethod
    def latest(cls, spark: SparkSession, table_path: str) -> Version:
        """Load the latest version committed under ``table_path``."""
        folder = f"{table_path}/_versions"
        files = [
            name for name in filesystem.list_names(spark, folder) if name[0].isdigit()
        ]
        return cls.numbered(
            spark, table_path, int(files[-1].split(".")[0]) if files else 0
        )

    @classmethod
    def numbered(cls, spark: SparkSession, table_path: str, number: int) -> Version:
        """Load a version by number. Version 0 is the empty initial state."""
        if not number:
            return cls()
        return cls(
            **json.loads(
                filesystem.read_text(spark, _version_file_path(table_path, number))
            )
        )

    @property
    def shape(self) -> tuple:
        """The schema, key, partition column and bucket count."""
        return self.schema, tuple(self.key), self.partition_by, self.buckets

    def save(self, spark: SparkSession, table_path: str) -> None:
        """Commit this version. Raises if another writer has already committed the same number."""
        payload = json.dumps(asdict(self), indent=1)
        filesystem.create_text(
            spark, _version_file_path(table_path, self.number), payload
        )

    def next_write_id(self) -> str:
        """Generate an ID for a write based on this version, unique to each attempt."""
        return f"{self.number + 1:06d}-{uuid.uuid4().hex[:8]}"

    def may_be_followed_by(self, write_id: str) -> bool:
        """Return whether a write could still be in progress and become the next version."""
        return int(write_id.split("-")[0]) > self.number


def _version_file_path(table_path: str, number: int) -> str:
    return f"{table_path}/_versions/{number:010d}.json"
