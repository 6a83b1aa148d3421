"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and a task scores one tile (a query block
against a candidate block) at a time. Each pass merges the tiles' score histograms into a global one
per query, and narrows that query's range to the bin containing its kth highest score. Once the bin
width is 1 the kth score is known, and a final pass selects the candidates at or above it. Scores
are recomputed in each pass rather than stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from epiledger.llm.corpus import materialize

# Scores must stay below this so that the difference between any two fits in 64 bits.
_SCORE_LIMIT = 2**62
_DOUBLE_EXACT_INT_LIMIT = 2**53
_SCORE_BATCH_SIZE = 2**20


def quantise(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` of each component, or null if any is null, NaN or infinite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8192,
    bin_bits: int = 10,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is
    the inner product, with the shorter vector zero-padded. Ties go to the smaller id, and a query
    never matches its own id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, vector or component are dropped. Duplicate ids keep only their greatest
    vector. Raises if the vector norms are so large that scores might not fit in 62 bits. Neither
    ``block_rows`` nor ``bin_bits`` (``2 ** bin_bits`` bins per histogram) affects the result.
    """
    if min(k, block_rows, bin_bits) < 1:
        raise ValueError("k, block_rows and bin_bits must be positive")
    queries, query_count, query_norm = _prepare_vectors(queries)
    candidates, candidate_count, candidate_norm = _prepare_vectors(candidates)
    score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    if score_bound >= _SCORE_LIMIT:
        raise ValueError(
            "The vectors' inner products might overflow; quantise them more coarsely"
        )
    num_query_blocks = query_count // block_rows + 1
    num_candidate_blocks = candidate_count // block_rows + 1
    dtype = np.float64 if score_bound < _DOUBLE_EXACT_INT_LIMIT else np.int64

    def map_tiles(bounded_queries: DataFrame, func: Callable, schema: str) -> DataFrame:
        def score_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            results = [
                func(*scored)
                for scored in _score_candidates(query_table, candidate_table, dtype)
            ]
            return pa.concat_tables(results) if results else pa.table({})

        query_groups = _group_by_tile(
            bounded_queries,
            _assign_block(num_query_blocks),
            _explode_blocks(num_candidate_blocks),
        )
        candidate_groups = _group_by_tile(
            candidates,
            _explode_blocks(num_query_blocks),
            _assign_block(num_candidate_blocks),
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(score_tile, schema)

    bounded_queries = queries.withColumn("low", lit(-score_bound).cast("long"))
    for shift in reversed(range(0, (2 * score_bound).bit_length(), bin_bits)):
        histogram_func = partial(_build_histograms, k=k, shift=shift, bins=2**bin_bits)
        bins = map_tiles(
            bounded_queries, histogram_func, "vec_id long, low long, n long"
        )
        bounded_queries = queries.join(_find_kth_score_bin(bins, k), "vec_id")

    result_schema = "query_id long, vec_id long, score long"
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        map_tiles(bounded_queries, partial(_select_top_candidates, k=k), result_schema)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Return one null-free vector per id, along with the row count and the maximum L2 norm."""
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    valid_vectors = materialize(
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(is_valid)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_norm = valid_vectors.agg(F.count("*"), sqrt(F.max(squared_norm))).first()
    return valid_vectors, count, max_norm or 0.0


def _group_by_tile(
    df: DataFrame, query_block: Column, candidate_block: Column
) -> GroupedData:
    tile_cols = {"query_block": query_block, "candidate_block": candidate_block}
    return df.withColumns(tile_cols).groupBy(*tile_cols)


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _find_kth_score_bin(bins: DataFrame, k: int) -> DataFrame:
    """Return, per query, the lower edge of the lowest bin with fewer than ``k`` scores above it."""
    descending_window = Window.partitionBy("vec_id").orderBy(desc("low"))
    return (
        bins.groupBy("vec_id", "low")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(descending_window) - col("n"))
        .filter(col("above") < k)
        .groupBy("vec_id")
        .agg(F.min("low").alias("low"))
    )


def _score_candidates(
    query_table: pa.Table, candidate_table: pa.Table, dtype: type
) -> Iterator[tuple]:
    """Yield query ids, lower bounds, sorted candidate ids, and each score's excess over its bound.

    Self-matches get a negative excess, so they are excluded like any score below the bound.
    """
    if not query_table.num_rows or not candidate_table.num_rows:
        return
    candidate_table = candidate_table.sort_by("vec_id")
    query_matrix = _to_matrix(query_table, dtype)
    candidate_matrix = _to_matrix(candidate_table, dtype)
    common_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    query_ids = query_table["vec_id"].to_numpy()
    lows = query_table["low"].to_numpy()
    ids = candidate_table["vec_id"].to_numpy()
    batch_size = _SCORE_BATCH_SIZE // len(ids) + 1
    for row_slice in (
        slice(start, start + batch_size)
        for start in range(0, len(query_matrix), batch_size)
    ):
        scores = (
            query_matrix[row_slice, :common_dims] @ candidate_matrix[:, :common_dims].T
        ).astype(np.int64)
        excess = np.where(
            query_ids[row_slice, None] == ids, -1, scores - lows[row_slice, None]
        )
        yield query_ids[row_slice], lows[row_slice], ids, excess


def _to_matrix(table: pa.Table, dtype: type) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_histograms(
    query_ids: np.ndarray,
    lows: np.ndarray,
    ids: np.ndarray,
    excess: np.ndarray,
    k: int,
    shift: int,
    bins: int,
) -> pa.Table:
    """Count each query's scores in bins of width ``2 ** shift``, plus an overflow bin.

    Bins with at least ``k`` higher scores in this tile alone cannot hold the kth, and are omitted.
    """
    total_bins = bins + 2
    flat_indices = (
        np.clip(excess >> shift, -1, bins)
        + 1
        + total_bins * np.arange(len(lows))[:, None]
    )
    counts = np.bincount(
        flat_indices.ravel(), minlength=total_bins * len(lows)
    ).reshape(-1, total_bins)
    counts_above = len(ids) - counts.cumsum(axis=1)
    row_indices, bin_indices = np.nonzero(((counts > 0) & (counts_above < k))[:, 1:])
    edges = lows[row_indices] + (bin_indices << shift)
    return pa.table(
        {
            "vec_id": query_ids[row_indices],
            "low": edges,
            "n": counts[row_indices, bin_indices + 1],
        }
    )


def _select_top_candidates(
    query_ids: np.ndarray, lows: np.ndarray, ids: np.ndarray, excess: np.ndarray, k: int
) -> pa.Table:
    """Select candidates above each query's kth score, plus the ``k`` smallest ids tied with it."""
    is_tied = excess == 0
    row_indices, col_indices = np.nonzero(
        (excess > 0) | (is_tied & (is_tied.cumsum(axis=1) <= k))
    )
    scores = lows[row_indices] + excess[row_indices, col_indices]
    return pa.table(
        {
            "query_id": query_ids[row_indices],
            "vec_id": ids[col_indices],
            "score": scores,
        }
    )
