"""Helpers for reading a corpus, building document keys and materializing intermediate tables."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, nullif, xxhash64

from epiledger.scratch import new_scratch_path

# Composite document key used within operators: the document id, plus a text hash that
# distinguishes different texts with the same id. Neither column is ever null.
DOC_KEY_COLUMNS = ["doc", "variant"]

# Replaces a null id in the key. As the maximum long value, it sorts after every real id.
NULL_ID_SENTINEL = 2**63 - 1

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MiB, unless a limit is already configured.

    Each task holds several copies of a batch outside the JVM heap, where Spark cannot spill them.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2**23)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the Arrow batch limit and read the file or directory ``<data_dir>/<name>.parquet``."""
    limit_batch_bytes(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_doc_key(docs: DataFrame) -> list[Column]:
    """Build the ``DOC_KEY_COLUMNS`` expressions from the ``doc_id`` and ``text`` columns."""
    return [
        coalesce(docs["doc_id"].cast("long"), lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(docs["text"].cast("string")).alias("variant"),
    ]


def decode_doc_id(doc: Column) -> Column:
    """Convert the ``doc`` key column back to a document id, mapping the sentinel to null."""
    return nullif(doc, lit(NULL_ID_SENTINEL))


def filter_by_key(
    docs: DataFrame, keys: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Semi-join or anti-join ``docs`` to ``keys`` on the document key, preserving its columns."""
    keys = materialize(keys.select(*DOC_KEY_COLUMNS))
    doc, variant = build_doc_key(docs)
    return docs.join(keys, (doc == keys["doc"]) & (variant == keys["variant"]), how)


def text_or_empty(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to compressed Parquet in the shared scratch directory and read it back.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
