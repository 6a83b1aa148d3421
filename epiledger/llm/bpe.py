"""Byte-level BPE that encodes text in overlapping chunks and decodes by concatenating token bytes.

Text is split into overlapping chunks, which are pre-tokenised in parallel. A regex scan that starts
inside a pre-token is initially misaligned, but once it reaches a boundary from the previous chunk's
scan, all later boundaries match. Chunks are joined at that sync point, so the segments between
sync points contain only complete pre-tokens and can be encoded independently.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.types import ArrayType

from epiledger.llm.batches import slice_by_bytes
from epiledger.llm.bpe_merges import SINGLE_BYTES, BpeMerger, build_pair_table
from epiledger.llm.corpus import (
    DOC_KEY_COLUMNS,
    decode_doc_id,
    build_doc_key,
    text_or_empty,
)
from epiledger.schemas import BIGINT, INT, TEXT, schema_of

# Pre-tokenisation regex. BPE merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 2**26
# Each task clears its cache of encoded pre-tokens when it exceeds either limit.
_MAX_CACHED_PIECES = 2**18
_MAX_CACHED_CHARS = 2**22
_DIGEST_SCHEMA = schema_of(n_tokens=BIGINT, ids_sha256=TEXT, decoded_sha256=TEXT)


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token id is also its merge rank."""

    ranks: Broadcast
    pairs: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> BytePairCodec:
        """Load a local vocabulary file with one ``<base64 token> <rank>`` entry per line.

        ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        fields = Path(path).read_bytes().split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        if any(byte not in ranks for byte in SINGLE_BYTES):
            raise ValueError(
                f"{path} lacks a single byte, so it cannot encode every text"
            )
        return cls(*map(spark.sparkContext.broadcast, [ranks, build_pair_table(ranks)]))

    def encode(
        self,
        docs: DataFrame,
        chunk_chars: int = 2**16,
        overlap: int = 256,
        digests: bool = False,
    ) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for each row's full ``text``, without special tokens.

        The ids do not depend on ``chunk_chars`` or ``overlap``. Null and empty texts produce no
        tokens. Each input row yields one output row, even if its id is null or duplicated. Other
        columns are dropped. Texts that fit in one chunk need no alignment and are never shuffled.

        With ``digests``, also decode the ids and add ``n_tokens``, ``ids_sha256`` (over the ids as
        little-endian 32-bit integers) and ``decoded_sha256``, which must match the text's hash.
        """
        if not 4 <= overlap <= chunk_chars:
            raise ValueError("overlap must be between 4 and chunk_chars")
        texts = docs.select(
            *build_doc_key(docs), text_or_empty(docs["text"]).alias("text")
        )
        fits_one_chunk = octet_length("text") <= chunk_chars
        short_df = texts.filter(fits_one_chunk).select("doc", "text")
        long_df = self._encode_in_chunks(
            texts.filter(~fits_one_chunk), chunk_chars, overlap
        )
        if digests:
            # Encoding and hashing share one Python worker, which halves a task's non-JVM memory.
            long_df = long_df.mapInArrow(
                self._with_digests, schema_of(long_df.schema, _DIGEST_SCHEMA)
            )
            short_df = short_df.mapInArrow(
                lambda b: self._with_digests(self._with_ids(b)), long_df.schema
            )
        else:
            short_df = short_df.mapInArrow(self._with_ids, long_df.schema)
        encoded_df = short_df.union(long_df).withColumn(
            "doc", decode_doc_id(F.col("doc"))
        )
        return encoded_df.withColumnRenamed("doc", "doc_id")

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes. Return null for a null array or any null or unknown id."""

        @arrow_udf("binary")
        def decode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab = self._tokens_by_id()
            return (_concat_token_bytes(id_lists, vocab) for id_lists in batches)

        return decode_tokens(token_ids)

    def _encode_in_chunks(
        self, texts: DataFrame, chunk_chars: int, overlap: int
    ) -> DataFrame:
        chunks = _split_overlapping_chunks(texts, chunk_chars, overlap)
        segments = _merge_chunks_into_segments(chunks, chunk_chars, overlap)
        encoded_schema = schema_of(
            segments.drop("text").schema, token_ids=ArrayType(INT)
        )
        sorted_segments = sort_array(collect_list(struct("stretch", "token_ids")))
        return (
            segments.mapInArrow(self._with_ids, encoded_schema)
            .groupBy(*DOC_KEY_COLUMNS, "copies")
            .agg(flatten(sorted_segments["token_ids"]).alias("token_ids"))
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select("doc", "token_ids")
        )

    def _with_ids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``token_ids``. Texts must start and end on pre-token boundaries."""
        merger, cache, cached_chars = (
            BpeMerger(self.ranks.value, self.pairs.value),
            {},
            0,
        )
        for rows in (
            batch[span] for batch in batches for span in slice_by_bytes(batch["text"])
        ):
            if len(cache) > _MAX_CACHED_PIECES or cached_chars > _MAX_CACHED_CHARS:
                cache, cached_chars = {}, 0
            pieces_by_row = [
                PRE_TOKEN_PATTERN.findall(text) for text in rows["text"].to_pylist()
            ]
            cache_misses = set(chain.from_iterable(pieces_by_row)).difference(cache)
            cache.update(merger.packed_ids(cache_misses))
            cached_chars += sum(map(len, cache_misses))
            packed = [
                b"".join(map(cache.__getitem__, pieces)) for pieces in pieces_by_row
            ]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed), np.int32)
            )
            yield rows.drop_columns("text").append_column("token_ids", ids)

    def _with_digests(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocab = self._tokens_by_id()
        for batch in batches:
            id_lists = batch["token_ids"]
            packed = (np.asarray(ids.values, "<i4") for ids in id_lists)
            decoded = _concat_token_bytes(id_lists, vocab).to_pylist()
            digests = [
                [sha256(value).hexdigest() for value in col]
                for col in (packed, decoded)
            ]
            columns = [
                *batch.columns,
                id_lists.value_lengths().cast(pa.int64()),
                *digests,
            ]
            yield pa.record_batch(columns, batch.schema.names + _DIGEST_SCHEMA.names)

    def _tokens_by_id(self) -> pa.Array:
        by_id = {rank: token for token, rank in self.ranks.value.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )


def _split_overlapping_chunks(
    texts: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split texts into numbered, overlapping chunks and shuffle them across partitions.

    Chunks from duplicate rows are deduplicated, with the row count stored in ``copies``.
    """
    pattern = rf"(?s)(?=(.{{1,{chunk_chars + overlap}}}+)).{{1,{chunk_chars}}}+"
    chunks = posexplode(regexp_extract_all("text", lit(pattern))).alias("chunk", "text")
    copies = count("*").alias("copies")
    return (
        texts.select(*DOC_KEY_COLUMNS, chunks)
        .groupBy(*DOC_KEY_COLUMNS, "chunk", "text")
        .agg(copies)
    )


def _merge_chunks_into_segments(
    chunks: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return the text segments between sync points, merging chunks whose overlap contains none.

    With ``PRE_TOKEN_PATTERN``, false boundaries can only occur within three characters of a scan's
    start, or before the last pre-token of a truncated scan. Neither can become a sync point. Nor
    can a boundary after whitespace, since that split depends on a character outside the segment.
    """
    boundaries_type = pa.struct(
        {"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}
    )

    def find_overlap_boundaries(text: str) -> dict[str, list[int]]:
        offsets = list(
            accumulate(map(len, PRE_TOKEN_PATTERN.findall(text)[:-2]), initial=0)
        )
        head, tail = (
            offsets[: bisect_left(offsets, overlap)],
            offsets[bisect_left(offsets, chunk_chars) :],
        )
        tail = [
            offset - chunk_chars for offset in tail if not text[offset - 1].isspace()
        ]
        return {"head": head, "tail": tail}

    @arrow_udf("struct<head: array<int>, tail: array<int>>")
    def pre_tokenise(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_overlap_boundaries(text.as_py()) for text in texts], boundaries_type
        )

    chunk_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("chunk")
    shared_offsets = array_intersect(
        lag("cuts.tail").over(chunk_window), F.col("cuts.head")
    )
    start = coalesce("seam", lit(0))
    end = chunk_chars + coalesce(lead("seam").over(chunk_window), lit(0))
    sorted_chunks = sort_array(collect_list(struct("chunk", "text")))
    return (
        chunks.withColumn("cuts", pre_tokenise("text"))
        .withColumn("seam", array_min(shared_offsets))
        .withColumn("stretch", count("seam").over(chunk_window))
        .withColumn("text", substring("text", start + 1, end - start))
        .repartition(*DOC_KEY_COLUMNS, "stretch")
        .groupBy(*DOC_KEY_COLUMNS, "stretch", "copies")
        .agg(array_join(sorted_chunks["text"], "").alias("text"))
    )


def _concat_token_bytes(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))
    nested = pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokens, mask=id_lists.is_null()
    )
    return pc.binary_join(nested, b"")
