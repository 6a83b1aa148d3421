"""Benchmark decontamination with a positional inverted index, using only built-in Spark functions.

The corpus is indexed once, and the index can be reused for any number of benchmarks. For each
window of benchmark words, the candidate start positions are the postings of its rarest term minus
that term's offset. Candidates are intersected with the postings of the second rarest term, and the
few that remain are checked against all other terms.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    asc_nulls_first,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from epiledger.functions.id_sets import bitmap_bit_mask, bitmap_word_index
from epiledger.llm.corpus import (
    DOC_KEY_COLUMNS,
    filter_by_key,
    decode_doc_id,
    build_doc_key,
    materialize,
)
from epiledger.operators.skew import salted_join
from epiledger.scratch import new_scratch_path
from epiledger.sources.filesystem import temporary_folder

# Maximum in-memory size of the broadcast side of a join. Larger tables are shuffled.
MAX_BROADCAST_BYTES = 2**25
_ROW_OVERHEAD_BYTES = 64

# Candidate documents are broadcast as a bitmap of this size, regardless of their number.
_FILTER_BITS = 2**26

# Anything but ASCII punctuation, whitespace and control characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel token appended to every text. It never equals a word, and its position is the word count.
_END_OF_TEXT = ""

_POSTINGS_SCHEMA = "term long, doc long, variant long, position int"


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted inverted index with ``postings`` of (term hash, document key, 0-based position)."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index every word of ``docs`` at a new ``path``, by default in the scratch directory.

        Each task writes a segment sorted by term. This avoids a shuffle and keeps the postings of
        very frequent terms distributed across all segments.
        """
        path = path or new_scratch_path(docs.sparkSession)
        words = array_append(_tokenize(docs["text"]), _END_OF_TEXT)
        (
            docs.select(*build_doc_key(docs), words.alias("words"))
            .select(
                *DOC_KEY_COLUMNS, posexplode_outer("words").alias("position", "word")
            )
            .select(_hash_term(col("word")).alias("term"), *DOC_KEY_COLUMNS, "position")
            .sortWithinPartitions("term")
            .write.parquet(path)
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load the index that ``build`` wrote to ``path``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def matches(
        self, benchmark: DataFrame, window_words: int = 10, slop: int = 0
    ) -> DataFrame:
        """Find occurrences of each window of ``window_words`` consecutive words in benchmark items.

        A shorter, non-empty item forms a single window. In a proximity match, every term is within
        ``slop`` positions of its expected position relative to the rarest term. Each row contains
        the document key, ``item_id``, ``start``, ``length`` and ``distance``, the largest such
        displacement (0 for an exact phrase match).
        """
        if window_words < 1 or slop < 0:
            raise ValueError(
                "window_words must be positive and slop must not be negative"
            )
        windows = materialize(_build_benchmark_windows(benchmark, window_words))
        window_terms = materialize(self._slots_by_rarity(windows))
        rarity = col("rarity")

        candidates = _broadcast_or_salted_join(
            self.postings, window_terms.filter(rarity == 1), ["term"]
        ).select(
            *DOC_KEY_COLUMNS,
            "window",
            (col("position") - col("offset")).alias("start"),
            "length",
        )
        candidates = candidates.withColumn("distance", lit(0))
        # A window with too few terms for a stage rechecks its last-ranked term.
        second_terms = window_terms.filter(rarity == least(lit(2), "length"))
        remaining_terms = window_terms.filter(rarity >= least(lit(3), "length"))
        candidates = materialize(
            _intersect_postings(candidates, second_terms, self.postings, slop)
        )
        matched = materialize(
            _intersect_postings(
                candidates,
                remaining_terms,
                _prefilter_postings(self.postings, candidates),
                slop,
            )
        )
        window_items = windows.select("window", "item_id").distinct()
        return _broadcast_or_salted_join(matched, window_items, ["window"]).drop(
            "window"
        )

    def contamination(
        self, benchmark: DataFrame, window_words: int = 10, slop: int = 2
    ) -> DataFrame:
        """Return benchmark contamination metrics, with one output row per indexed row.

        ``n_words`` is the word count and ``n_hit`` is the number of words covered by exact window
        matches. ``items`` lists the ids of items with an exact match, as sorted strings, and
        ``near_items`` lists those with only proximity matches.

        Null texts have no words. Rows with a null or duplicate ``doc_id`` are each evaluated on
        their own text. Duplicate items count once; an item with a null id contributes to ``n_hit``
        but is not listed.
        """
        is_exact = col("distance") == 0
        end = col("start") + col("length")
        doc_window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
        preceding_frame = doc_window_spec.rowsBetween(Window.unboundedPreceding, -1)
        first_uncovered = greatest(
            "start", F.max(when(is_exact, end)).over(preceding_frame)
        )
        item_id = col("item_id").cast("string")
        hits = (
            self.matches(benchmark, window_words, slop)
            .withColumn(
                "new_words",
                when(is_exact & (end > first_uncovered), end - first_uncovered),
            )
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                F.sum("new_words").alias("n_hit"),
                collect_set(when(is_exact, item_id)).alias("items"),
                collect_set(item_id).alias("all_items"),
            )
        )
        near_items = array_except("all_items", "items")
        return (
            self.postings.filter(col("term") == _hash_term(lit(_END_OF_TEXT)))
            .join(materialize(hits), DOC_KEY_COLUMNS, "left")
            .select(
                decode_doc_id(col("doc")).alias("doc_id"),
                col("position").cast("long").alias("n_words"),
                coalesce("n_hit", lit(0)).alias("n_hit"),
                sort_array(coalesce("items", array())).alias("items"),
                sort_array(coalesce(near_items, array())).alias("near_items"),
            )
        )

    def _slots_by_rarity(self, windows: DataFrame) -> DataFrame:
        """Return each window's terms with their ``offset`` and ``rarity`` rank (1 is rarest)."""
        window_terms = windows.drop("item_id").distinct()
        term_postings = _broadcast_or_salted_join(
            self.postings, windows.select("term").distinct(), ["term"]
        )
        frequencies = materialize(term_postings.groupBy("term").count())
        rarest_first = Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return (
            salted_join(window_terms, frequencies, ["term"], "left")
            .withColumn("rarity", row_number().over(rarest_first))
            .drop("count")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows of ``docs`` that contain an exact benchmark window, leaving the rest unchanged.

    Each row is evaluated on its own text, even with a null or duplicate id. Null texts are kept.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        matches = PositionalIndex.build(docs, f"{temp_dir}/index").matches(
            benchmark, window_words
        )
    return filter_by_key(docs, matches.select(*DOC_KEY_COLUMNS).distinct(), "left_anti")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        coalesce(text.cast("string"), lit("")), lit(_WORD_PATTERN), 0
    )


def _hash_term(word: Column) -> Column:
    """Lowercase only A to Z and hash the word to a 64-bit value, which Spark can radix-sort."""
    uppercase = string.ascii_uppercase
    # Both branches give the same result for an ASCII word, but the first is much faster.
    lowercased = when(octet_length(word) == length(word), lower(word))
    return xxhash64(lowercased.otherwise(translate(word, uppercase, uppercase.lower())))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item, window and term. Identical windows share a ``window`` hash."""
    terms = col("terms")
    window_starts = sequence(lit(1), greatest(size(terms) - window_words + 1, lit(1)))
    return (
        benchmark.select(
            "item_id", transform(_tokenize(col("text")), _hash_term).alias("terms")
        )
        .filter(size(terms) > 0)
        .withColumn("first", explode(window_starts))
        .select("item_id", F.slice(terms, col("first"), window_words).alias("terms"))
        .select(
            "item_id",
            xxhash64(terms).alias("window"),
            size(terms).alias("length"),
            posexplode(terms).alias("offset", "term"),
        )
    )


def _intersect_postings(
    candidates: DataFrame, window_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates whose ``window_terms`` all occur within ``slop`` of their expected positions.

    The join key includes a narrow position bucket, so a term that is frequent in a long document
    is only compared at nearby positions.
    """
    bucket_width = 8 * slop + 1
    required_count = count("*").over(Window.partitionBy("window")).alias("needed")
    expected_pos = col("start") + col("offset")
    buckets = sequence(
        floor((expected_pos - slop) / bucket_width),
        floor((expected_pos + slop) / bucket_width),
    )
    expected_terms = _broadcast_or_salted_join(
        candidates,
        window_terms.select("window", "offset", "term", required_count),
        ["window"],
    )
    term_postings = _broadcast_or_salted_join(
        postings, window_terms.select("term").distinct(), ["term"]
    )
    displacement = F.abs(col("position") - expected_pos)
    candidate_key = [*DOC_KEY_COLUMNS, "window", "start", "length", "needed"]
    return (
        expected_terms.withColumn("block", explode(buckets))
        .join(
            term_postings.withColumn(
                "block", floor(col("position") / bucket_width)
            ).distinct(),
            [*DOC_KEY_COLUMNS, "term", "block"],
        )
        .filter(displacement <= slop)
        .groupBy(*candidate_key, "offset")
        .agg(F.min(greatest("distance", displacement)).alias("distance"))
        .groupBy(*candidate_key)
        .agg(F.max("distance").alias("distance"), count("*").alias("found"))
        .filter(col("found") == col("needed"))
        .drop("found", "needed")
    )


def _prefilter_postings(postings: DataFrame, candidate_docs: DataFrame) -> DataFrame:
    """Filter postings to ``candidate_docs`` with a hash bitmap, allowing a few false positives."""
    bit_index = pmod(xxhash64(*DOC_KEY_COLUMNS), lit(_FILTER_BITS))
    word_index = bitmap_word_index(bit_index)
    bit_mask = bitmap_bit_mask(bit_index)
    bitmap = candidate_docs.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return postings.join(broadcast(bitmap), is_set, "left_semi")


def _broadcast_or_salted_join(
    df: DataFrame, table: DataFrame, on: list[str]
) -> DataFrame:
    """Inner-join ``table``, broadcasting it if its estimated size allows and salting otherwise."""
    row_bytes = octet_length(concat_ws("", *table.columns)) + _ROW_OVERHEAD_BYTES
    if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(table), on)
    return salted_join(df, table, on)
