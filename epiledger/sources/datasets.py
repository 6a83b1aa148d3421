"""Batch and streaming readers for a directory of Parquet datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epiledger.schemas import (
    DOCUMENT_SCHEMA,
    FEED_SCHEMA,
    SHEET_SCHEMA,
    VACCINATIONS,
    WEEKLY,
)

SCHEMAS = {
    "weekly_feed": FEED_SCHEMA,
    "weekly_store": WEEKLY.schema,
    "country_sheet": SHEET_SCHEMA,
    "vaccinations": VACCINATIONS.schema,
    "feed_files": DOCUMENT_SCHEMA,
    "country_files": DOCUMENT_SCHEMA,
    "vaccination_files": DOCUMENT_SCHEMA,
}


@dataclass(frozen=True)
class Datasets:
    """Reads ``<folder>/<name>.parquet``, a file or directory, with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a dataset."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a dataset with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, max_batch_bytes: int = 2**40) -> DataFrame:
        """Read a dataset as a file stream, in micro-batches of up to 1 TiB by default."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        # A file stream needs a directory or a glob pattern, and the dataset may be a single file.
        return reader.schema(SCHEMAS[name]).parquet(f"{self.folder}/{{{name}}}.parquet")

    @property
    def feed(self) -> DataFrame:
        """All raw snapshots of the weekly counts."""
        return self.read("weekly_feed")

    @property
    def store(self) -> DataFrame:
        """The weekly table written by previous loads, with one row per key."""
        return self.read("weekly_store")

    @property
    def sheet(self) -> DataFrame:
        """Raw rows of the country file."""
        return self.read("country_sheet")

    @property
    def vaccinations(self) -> DataFrame:
        """Vaccination totals by location and date, including duplicates."""
        return self.read("vaccinations")

    @property
    def feed_files(self) -> DataFrame:
        """JSON downloads of the weekly counts."""
        return self.read("feed_files")

    @property
    def country_files(self) -> DataFrame:
        """CSV downloads of the country attributes."""
        return self.read("country_files")

    @property
    def vaccination_files(self) -> DataFrame:
        """CSV downloads of the vaccination totals."""
        return self.read("vaccination_files")
