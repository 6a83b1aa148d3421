"""Corpus pipeline: language filtering, deduplication, decontamination, PII masking, tokenisation.

Each stage takes a Spark session, the previous stage's output and the dataset directory. Its result
is materialized as Parquet in shared storage, so losing an executor does not recompute earlier
stages. All stages except the last preserve their input columns, regardless of column names.
Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from epiledger.llm.bpe import BytePairCodec
from epiledger.llm.corpus import limit_batch_bytes, read_table, materialize
from epiledger.llm.decontamination import drop_contaminated
from epiledger.llm.language import fit_language_model, filter_by_language_confidence
from epiledger.llm.pii import mask_pii
from epiledger.llm.simhash import drop_near_duplicates
from epiledger.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and filter by its confidence.

    A document is dropped if its text is null, has no letters, has no language reaching 50%
    probability, or consists mostly of letters that its language does not use. A null ``lang``
    does not exclude a row, and duplicate rows are either all kept or all dropped.
    """
    limit_batch_bytes(spark)
    return filter_by_language_confidence(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id (nulls last) in each cluster.

    Duplicate rows form one cluster, as do all null and blank texts.
    """
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item.

    Each row is checked independently. Null and empty texts are kept.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``.

    No rows are dropped. Rows with null text or no PII are unchanged.
    """
    limit_batch_bytes(spark)
    return mask_pii(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, with digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    limit_batch_bytes(spark)
    return BytePairCodec.load(spark).encode(docs, digests=True)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii_masking", mask_personal_data),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a folder's documents into clean token ids."
    )
    parser.add_argument("--data", required=True, help="folder of the Parquet datasets")
    parser.add_argument("--out", required=True, help="new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)
