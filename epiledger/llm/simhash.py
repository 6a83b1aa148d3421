"""Near-duplicate document detection using SimHash.

Fingerprints are computed map-side and deduplicated to one node per fingerprint before the trie
join. Spark then computes connected components over the resulting edges, so no single process ever
holds an entire group.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct
from xxhash import xxh64_intdigest

from epiledger.llm.corpus import (
    DOC_KEY_COLUMNS,
    filter_by_key,
    decode_doc_id,
    build_doc_key,
    materialize,
)
from epiledger.llm.hamming_join import FINGERPRINT_BITS, hamming_links
from epiledger.operators.components import connected_components
from epiledger.operators.skew import salted_join

HASH_SEED = 42

# Keeps each batch's per-bit counts within 16 bits.
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than one shingle
    is treated as a single shingle. Null texts and texts with no words return 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            "int64",
        )

    return simhash(text.cast("string").cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, dropping other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. All texts without words
    share one component. Rows with null or duplicate ids are grouped by their own text.
    """
    components = _with_component_roots(docs, shingle_words, max_distance)
    return components.select(
        decode_doc_id(col("doc")).alias("doc_id"),
        "fingerprint",
        decode_doc_id(col("root.doc")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. If several rows share both that
    id and the text, an arbitrary one is kept.
    """
    canonical_keys = materialize(
        _with_component_roots(docs, shingle_words, max_distance)
        .filter(col("doc") == col("root.doc"))
        .groupBy("root", "doc")
        .agg(F.min("variant").alias("variant"), (count("*") > 1).alias("repeated"))
    )
    unique_docs = filter_by_key(
        docs, canonical_keys.filter(~col("repeated")), "left_semi"
    )
    duplicate_docs = filter_by_key(
        docs, canonical_keys.filter(col("repeated")), "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's smallest node as ``root``."""
    fingerprint_col = fingerprint(docs["text"], shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(*build_doc_key(docs), fingerprint_col))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    )
    roots = (
        nodes.withColumn("node", struct("doc", "fingerprint"))
        .join(connected_components(hamming_links(nodes, max_distance)), "node", "left")
        .select("fingerprint", coalesce("root", "node").alias("root"))
    )
    return salted_join(fingerprints, roots, ["fingerprint"]).select(
        *DOC_KEY_COLUMNS, "fingerprint", "root"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes)
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
