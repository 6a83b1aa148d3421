"""A content-addressed web archive.

Each distinct payload is stored once, keyed by its SHA-256. A second table stores each record's
exact headers and payload digest, and a join reconstructs the original records. Payloads are
bucketed by digest, so they are shuffled once on write, and reads shuffle only the headers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    nullif,
    octet_length,
    raise_error,
    regexp_substr,
    sha2,
    struct,
    when,
)

from epiledger.llm import warc
from epiledger.llm.corpus import NULL_ID_SENTINEL, materialize
from epiledger.operators.skew import salted_join
from epiledger.sources import catalog, filesystem


@dataclass(frozen=True)
class WarcArchive:
    """A write-once archive in the directory ``path``, readable only after the write completes."""

    spark: SparkSession
    path: str

    def write_pages(
        self, pages: DataFrame, date: datetime, min_revisit_bytes: int = 100
    ) -> None:
        """Archive one record, dated ``date``, for each row of ``page_id``, ``url`` and ``html``.

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among pages sharing a
        payload of at least ``min_revisit_bytes``, the one with the smallest id becomes a response
        record and the others become revisit records. A null id sorts last. Exact duplicate rows
        produce identical records, and other columns are ignored.
        """
        payload = coalesce(pages["html"].cast("string"), lit("")).cast("binary")
        captures = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            payload.alias("payload"),
        ).withColumn("digest", sha2("payload", 256))
        page_id, url, digest, payload_size = map(
            col, ["page_id", "url", "digest", "size"]
        )
        record_id = warc.build_record_id(page_id, url, digest)

        metadata = materialize(
            captures.withColumn("size", octet_length("payload")).drop("payload")
        )
        sort_key = struct(
            coalesce(page_id, lit(NULL_ID_SENTINEL)), record_id.alias("id")
        )
        originals = (
            metadata.filter(payload_size >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min(sort_key)["id"].alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        refers_to = nullif(col("original"), record_id)
        headers = salted_join(metadata, originals, ["digest"], "left").select(
            warc.build_page_headers(
                record_id, url, digest, payload_size, refers_to, date
            ).alias("head"),
            "digest",
            refers_to.isNotNull().alias("is_revisit"),
        )
        self._write(headers, captures)

    def write_records(self, records: DataFrame) -> None:
        """Archive existing records of any type, such as those from ``warc.read_warc_files``.

        A null ``head`` or ``payload`` is treated as empty. Raises if a record declares a
        hexadecimal SHA-256 that does not match its payload.
        """
        head, payload = (coalesce(name, lit(b"")) for name in ("head", "payload"))
        digest_field = lower(warc.get_header_field(head, "WARC-Payload-Digest"))
        declared_digest = regexp_substr(
            digest_field, lit(r"(?<=\Asha256:)[0-9a-f]{64}")
        )
        has_revisit_type = warc.get_header_field(head, "WARC-Type").eqNullSafe(
            "revisit"
        )
        is_revisit = (
            has_revisit_type
            & declared_digest.isNotNull()
            & (octet_length(payload) == 0)
        )
        digest = when(is_revisit, declared_digest).otherwise(
            _verified_digest(payload, declared_digest)
        )
        hashed_records = records.select(head, payload, digest, is_revisit).toDF(
            "head", "payload", "digest", "is_revisit"
        )
        self._write(
            hashed_records.drop("payload"), hashed_records.filter(~col("is_revisit"))
        )

    def records(self) -> DataFrame:
        """Return every record's original ``head`` and ``payload``, and its resolved ``content``.

        A revisit record has an empty payload. Its content comes from the referenced record, or is
        null if that is in another archive. Raises if a stored payload is missing or corrupt.
        """
        is_verified = _verified_digest(col("payload"), col("digest")).isNotNull()
        content = when(is_verified, col("payload")).alias("content")
        contents = self._payloads().select("digest", content)
        missing_error = raise_error(
            concat(lit("The archive lacks the payload "), "digest")
        )
        payload = when(col("is_revisit"), b"").otherwise(
            coalesce("content", missing_error)
        )
        headers = self.spark.read.parquet(f"{self.path}/heads")
        return salted_join(headers, contents, ["digest"], "left").select(
            "head",
            payload.alias("payload"),
            when(col("is_revisit"), col("content")).otherwise(payload).alias("content"),
        )

    def pages(self) -> DataFrame:
        """Return ``page_id``, ``url``, ``content``, ``record_type`` and ``refers_to`` per record.

        All columns except ``content`` are parsed from the record's headers.
        """
        head = col("head")
        return self.records().select(
            warc.parse_page_id(warc.get_header_field(head, "WARC-Record-ID")).alias(
                "page_id"
            ),
            warc.get_header_field(head, "WARC-Target-URI").alias("url"),
            "content",
            warc.get_header_field(head, "WARC-Type").alias("record_type"),
            warc.parse_page_id(warc.get_header_field(head, "WARC-Refers-To")).alias(
                "refers_to"
            ),
        )

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        # With one bucket per shuffle partition, the deduplication shuffle also buckets the payloads.
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        distinct_payloads = payloads.select("digest", "payload").dropDuplicates(
            ["digest"]
        )
        headers.write.parquet(f"{self.path}/heads", compression="zstd")
        with self._catalog_entry() as table_name:
            distinct_payloads.write.bucketBy(num_buckets, "digest").sortBy(
                "digest"
            ).saveAsTable(
                table_name,
                format="parquet",
                path=self._payload_folder,
                compression="zstd",
            )
        filesystem.create_text(self.spark, f"{self.path}/_buckets", str(num_buckets))

    def _payloads(self) -> DataFrame:
        num_buckets = int(filesystem.read_text(self.spark, f"{self.path}/_buckets"))
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} (digest STRING, payload BINARY) USING parquet"
                f" CLUSTERED BY (digest) SORTED BY (digest) INTO {num_buckets} BUCKETS"
                f" LOCATION {catalog.quote_literal(self._payload_folder)}"
            )
            return self.spark.table(table_name)

    @property
    def _payload_folder(self) -> str:
        return filesystem.qualify_path(self.spark, f"{self.path}/payloads")

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table, and drop the table on exit.

        Spark reads bucketing metadata only from its catalog.
        """
        table_name = f"warc_payloads_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            catalog.drop_table(self.spark, table_name)


def _verified_digest(payload: Column, expected: Column) -> Column:
    """Return the payload's SHA-256. Raises if ``expected`` is not null and does not match."""
    actual = sha2(payload, 256)
    mismatch_error = raise_error(
        concat(lit("A payload does not have its digest "), expected)
    )
    return when(actual != expected, mismatch_error).otherwise(
        coalesce(expected, actual)
    )
