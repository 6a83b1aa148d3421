"""Remove repeated passages with a sparse suffix array.

A window is ``min_words`` consecutive words, and its minimiser is the ``seed_words``-gram inside it
with the smallest hash. Equal windows have equal minimisers, so only the suffixes at minimisers are
kept, about one in sixteen. They are bucketed by seed hash, sorted, and compared with adjacent
suffixes, and the matches are extended to the left and right until they span a window. This finds
every repeated window.

Two optimisations limit shuffle size and skew. A suffix in a singleton bucket cannot match anything,
so its context is never shuffled. An oversized bucket, caused by a passage shared by many documents,
is split by whole-window digest, so that duplicates are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    make_valid_utf8,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from epiledger.llm.batches import slice_by_bytes, rebatch_by_group
from epiledger.llm.corpus import (
    DOC_KEY_COLUMNS,
    decode_doc_id,
    build_doc_key,
    materialize,
)
from epiledger.llm.sequences import find_true_runs, spread, token_hashes, window_hashes
from epiledger.operators.skew import salted_join

_WINDOW_BATCH_SIZE = 2**15

_KEY_FIELDS = dict.fromkeys(DOC_KEY_COLUMNS, pa.int64())
# An anchor is the minimiser of ``windows`` consecutive windows, starting at word index ``first``.
# ``lead`` is the anchor's offset from ``first``, in words.
_ANCHOR_FIELDS = {
    "seed": pa.int64(),
    "first": pa.int32(),
    "windows": pa.int32(),
    "lead": pa.int32(),
}
_ANCHOR_SCHEMA = pa.schema(_KEY_FIELDS | _ANCHOR_FIELDS)
_SUFFIX_SCHEMA = pa.schema(_KEY_FIELDS | _ANCHOR_FIELDS | {"context": pa.binary()})
_WINDOW_SCHEMA = pa.schema(_KEY_FIELDS | {"start": pa.int32(), "digest": pa.binary()})
_FIRST_OCCURRENCE_SCHEMA = pa.schema(
    _KEY_FIELDS | {"start": pa.int32(), "repeated": pa.bool_()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "text": pa.string(),
        "n_repeated_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "passages": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 20, max_bucket: int = 256
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` words, keeping only the first occurrence.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id``
    and then by position, so repeats within a document are also removed, and a periodic text is
    reduced to one period. Neither ``seed_words`` nor ``max_bucket``, the maximum number of suffixes
    in an unsplit bucket, affects the result.

    Returns one row per input row, with only these columns:
        doc_id: The input id. A null id sorts last.
        text: The text with later occurrences removed. Null, empty and short texts are unchanged.
        n_repeated_words: Number of words in repeated passages, including first occurrences.
        n_removed_words: Number of those words that were removed.
        passages: ``(start, end)`` of the repeated spans, as code point offsets into the input text.

    Rows with the same id and text count as repeats, but neither is treated as the later occurrence.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words")
    processor = _DedupBatchProcessor(min_words, seed_words)
    texts = docs.select(
        *build_doc_key(docs), make_valid_utf8(docs["text"].cast("string")).alias("text")
    )

    anchors = materialize(
        texts.mapInArrow(processor.anchors, from_arrow_schema(_ANCHOR_SCHEMA))
    )
    bucket_sizes = anchors.groupBy("seed").count().where(col("count") > 1)
    anchor = struct(*_ANCHOR_FIELDS)
    is_oversized = col("count") > max_bucket
    shared_anchors = materialize(
        salted_join(anchors, bucket_sizes, ["seed"])
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_set(when(~is_oversized, anchor)).alias("sortable"),
            collect_set(when(is_oversized, anchor)).alias("crowded"),
        )
    )

    def get_texts_with_anchors(anchor_col: str) -> DataFrame:
        return texts.join(
            shared_anchors.where(size(anchor_col) > 0).select(
                *DOC_KEY_COLUMNS, anchor_col
            ),
            DOC_KEY_COLUMNS,
        )

    suffix_occurrences = (
        get_texts_with_anchors("sortable")
        .mapInArrow(processor.suffixes, from_arrow_schema(_SUFFIX_SCHEMA))
        .repartition("seed")
        .sortWithinPartitions("seed", *DOC_KEY_COLUMNS, "first")
        .mapInArrow(
            processor.compare_neighbours, from_arrow_schema(_FIRST_OCCURRENCE_SCHEMA)
        )
    )
    window_occurrences = (
        get_texts_with_anchors("crowded")
        .mapInArrow(processor.windows, from_arrow_schema(_WINDOW_SCHEMA))
        .groupBy("digest")
        .agg(
            F.min(struct(*DOC_KEY_COLUMNS, "start")).alias("place"),
            (count("*") > 1).alias("repeated"),
        )
        .select("place.*", "repeated")
    )
    first_occurrences = (
        suffix_occurrences.unionByName(window_occurrences)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_list(when(col("repeated"), col("start"))).alias("first_copies"),
            collect_list(when(~col("repeated"), col("start"))).alias("unique"),
        )
    )
    return (
        texts.join(shared_anchors, DOC_KEY_COLUMNS, "left")
        .join(first_occurrences, DOC_KEY_COLUMNS, "left")
        .mapInArrow(processor.rewrite, from_arrow_schema(_RESULT_SCHEMA))
        .select(decode_doc_id(col("doc")).alias("doc_id"), *_RESULT_SCHEMA.names[1:])
    )


@dataclass(frozen=True)
class _DedupBatchProcessor:
    """Executor-side deduplication steps. Each public method is a ``mapInArrow`` function."""

    min_words: int
    seed_words: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the minimisers of each text."""
        for batch in _split_batches(batches):
            minimisers = [
                self._minimisers(_tokenize(text)) for text in batch["text"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(minimisers)),
                [len(doc_minimisers) for doc_minimisers in minimisers],
            )
            columns = [
                *batch.select(DOC_KEY_COLUMNS).take(row_indices).columns,
                *np.concatenate(minimisers).T,
            ]
            yield pa.record_batch(columns, _ANCHOR_SCHEMA.names).cast(_ANCHOR_SCHEMA)

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each sortable anchor with the words its windows span, the only context compared."""
        for batch in _split_batches(batches):
            suffix_rows = []
            for row in batch.to_pylist():
                words = _tokenize(row["text"])
                for anchor in row["sortable"]:
                    end = anchor["first"] + anchor["windows"] + self.min_words - 1
                    context = b" ".join(words[anchor["first"] : end])
                    suffix_rows.append(row | anchor | {"context": context})
            yield pa.RecordBatch.from_pylist(suffix_rows, _SUFFIX_SCHEMA)

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a 128-bit digest of every window whose anchor is in an oversized bucket."""
        for batch in _split_batches(batches):
            row_indices, starts, digests = [], [], []
            for row_index, row in enumerate(batch.to_pylist()):
                words, doc_starts = _tokenize(row["text"]), _window_starts(
                    row["crowded"]
                )
                row_indices += [row_index] * len(doc_starts)
                starts += doc_starts
                passages = (
                    b" ".join(words[start : start + self.min_words])
                    for start in doc_starts
                )
                digests += map(xxh3_128_digest, passages)
            columns = [
                *batch.select(DOC_KEY_COLUMNS).take(row_indices).columns,
                starts,
                digests,
            ]
            yield pa.record_batch(columns, schema=_WINDOW_SCHEMA)

    def compare_neighbours(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the first occurrence of each distinct window.

        The input must be sorted by seed, document key and position. After a lexicographic sort,
        suffixes that match up to the end of a window are adjacent. A stable sort on the preceding
        word extends every suffix one word to the left and preserves that invariant.
        """
        max_offset = self.min_words - self.seed_words
        for batch in rebatch_by_group(batches, ["seed"]):
            left_padding = max_offset - batch["lead"].to_numpy()
            word_ids = _build_word_id_matrix(
                batch["context"].combine_chunks(),
                left_padding,
                max_offset + self.min_words,
            )
            keys = batch.select(DOC_KEY_COLUMNS)
            base_positions = batch["first"].to_numpy() - left_padding
            order = np.lexsort(word_ids[:, max_offset:].T[::-1])
            for offset in range(max_offset, -1, -1):
                order = order[np.argsort(word_ids[order, offset], kind="stable")]
                windows = word_ids[order, offset : offset + self.min_words]
                group_starts = np.flatnonzero(
                    np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
                )
                is_complete = (windows[group_starts, 0] >= 0) & (
                    windows[group_starts, -1] >= 0
                )
                first_indices = np.minimum.reduceat(order, group_starts)[is_complete]
                is_repeated = np.diff(group_starts, append=len(order))[is_complete] > 1
                columns = [
                    *keys.take(first_indices).columns,
                    base_positions[first_indices] + offset,
                    is_repeated,
                ]
                yield from pa.table(
                    columns, schema=_FIRST_OCCURRENCE_SCHEMA
                ).to_batches()

    def rewrite(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text with the later occurrences of repeated windows removed."""
        empty_stats = {"n_repeated_words": 0, "n_removed_words": 0, "passages": []}
        for batch in _split_batches(batches):
            results = [
                row
                | (
                    empty_stats
                    if row["sortable"] is None
                    else self._without_copies(row)
                )
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    def _minimisers(self, words: list[bytes]) -> np.ndarray:
        """Return one row of ``_ANCHOR_FIELDS`` per minimiser. Ties go to the leftmost seed."""
        if len(words) < self.min_words:
            return np.empty((0, len(_ANCHOR_FIELDS)), np.int64)
        seeds = window_hashes(token_hashes(words), self.seed_words)
        window_seeds = sliding_window_view(seeds, self.min_words - self.seed_words + 1)
        chunks = np.array_split(
            window_seeds, len(window_seeds) // _WINDOW_BATCH_SIZE + 1
        )
        min_positions = np.concatenate(
            [chunk.argmin(axis=1) for chunk in chunks]
        ) + np.arange(len(window_seeds))
        positions, first_windows, window_counts = np.unique(
            min_positions, return_index=True, return_counts=True
        )
        return np.column_stack(
            [seeds[positions], first_windows, window_counts, positions - first_windows]
        )

    def _without_copies(self, row: dict) -> dict:
        """Return one document's deduplicated text, word counts and repeated spans.

        A window of a shared anchor is a duplicate unless it was reported as a first occurrence.
        """
        text = row["text"]
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        word_starts, word_ends = find_true_runs(
            (code_points != ord(" "))
            & ((code_points < ord("\t")) | (code_points > ord("\r")))
        )
        is_duplicate = np.zeros(len(word_starts), bool)
        is_duplicate[_window_starts(row["sortable"] + row["crowded"])] = True
        is_duplicate[row["unique"] or []] = False
        repeated_mask = spread(is_duplicate, self.min_words)
        is_duplicate[row["first_copies"] or []] = False
        removed_mask = spread(is_duplicate, self.min_words)

        cut_offsets = np.append(word_starts, len(text))[
            np.column_stack(find_true_runs(removed_mask)).ravel()
        ]
        retained_spans = np.concatenate([[0], cut_offsets, [len(text)]]).reshape(-1, 2)
        return {
            "text": "".join(text[start:end] for start, end in retained_spans),
            "n_repeated_words": repeated_mask.sum(),
            "n_removed_words": removed_mask.sum(),
            "passages": [
                (word_starts[start], word_ends[end - 1])
                for start, end in zip(*find_true_runs(repeated_mask))
            ],
        }


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def _tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _window_starts(anchors: list[dict]) -> list[int]:
    return [
        anchor["first"] + offset
        for anchor in anchors
        for offset in range(anchor["windows"])
    ]


def _build_word_id_matrix(
    contexts: pa.Array, left_padding: np.ndarray, width: int
) -> np.ndarray:
    """Encode each context as a row of word ids, padded with a negative value unique to that row."""
    words = pc.split_pattern(contexts, " ")
    ends = left_padding + words.value_lengths().to_numpy()
    col_indices = np.arange(width)
    word_ids = np.repeat(
        -1 - np.arange(len(words), dtype=np.int32)[:, None], width, axis=1
    )
    word_mask = (col_indices >= left_padding[:, None]) & (col_indices < ends[:, None])
    word_ids[word_mask] = words.flatten().dictionary_encode().indices.to_numpy()
    return word_ids
