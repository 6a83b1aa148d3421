"""Queries that run each operator on its full input table in a directory of Parquet datasets.

Large outputs, such as token ids and span lists, are reported as digests for comparison across runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from epiledger.llm.bpe import BytePairCodec
from epiledger.llm.corpus import read_table
from epiledger.llm.decontamination import PositionalIndex
from epiledger.llm.html_extraction import extract_main_text
from epiledger.llm.language import fit_language_model, identify_languages
from epiledger.llm.pii import find_pii
from epiledger.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    generate_labelled_samples,
)
from epiledger.llm.simhash import find_near_duplicate_groups
from epiledger.llm.suffix_dedup import remove_repeated_passages
from epiledger.llm.top_k import quantise, top_k
from epiledger.llm.warc_archive import WarcArchive
from epiledger.scratch import new_scratch_path


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return BytePairCodec.load(spark).encode(docs, digests=True).drop("token_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages, keeping the first occurrence, and report where they repeat."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("has_repeats", col("n_repeated_words") > 0)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its transitive near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared scratch directory and summarise the records read back."""
    archive = WarcArchive(spark, new_scratch_path(spark))
    archive.write_pages(
        read_table(spark, data_dir, "pages"), datetime.now(timezone.utc)
    )
    return archive.pages().select(
        "page_id",
        octet_length("content").cast("long").alias("payload_bytes"),
        sha2("content", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: match counts for the known patterns, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = find_secrets(docs, fit_secret_model(generate_labelled_samples(docs)))
    return _build_span_report(spans_df, ["assign", "access", "hex"])


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing layout elements and host-level boilerplate."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by ten-word passages from the benchmark."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return index.contamination(read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: match counts for the four main kinds, and all spans."""
    spans_df = find_pii(read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, ["email", "ip", "card", "phone"])


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the ``base_kinds`` spans, plus all spans formatted as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
