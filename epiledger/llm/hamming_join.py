"""Hamming distance self-join of 64-bit fingerprints using a binary trie.

Two copies of the trie are traversed together. Each node pair tracks the Hamming distance between
its paths, and is pruned along with its descendants once that exceeds ``max_distance``.

Spark partitions by the top levels of the trie. If the unmasked bits are split into
``max_distance + 1`` groups, two matching fingerprints must agree on all bits of at least one group.
Each group is therefore used in turn as the prefix, and only pairs within the same subtrie are
compared. A subtrie that is too large for one task is split recursively, without losing any links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from epiledger.llm.batches import find_group_starts, rebatch_by_group
from epiledger.llm.corpus import materialize
from epiledger.operators.skew import salted_join

FINGERPRINT_BITS = 64

# A subtrie contains the fingerprints for which fingerprint & mask == prefix.
_SUBTRIE_KEY = ["mask", "prefix"]
_NODE_PAIR_BATCH_SIZE = 2**14


def hamming_links(
    nodes: DataFrame, max_distance: int, max_subtrie: int = 2**16
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``nodes`` contains distinct ``fingerprint`` values, each with a ``doc``. Each edge has two
    structs of these fields, ``node`` and ``root``. Each subtrie emits only a spanning forest, so
    the edge count of a dense cluster is linear rather than quadratic in its size.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS - 1}")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, _SUBTRIE_KEY):
            yield from _build_spanning_forest(table, max_distance).to_batches()

    node_type = "struct<doc: long, fingerprint: long>"
    return (
        _assign_subtries(nodes.select("doc", "fingerprint"), max_distance, max_subtrie)
        .repartition(*_SUBTRIE_KEY)
        .sortWithinPartitions(*_SUBTRIE_KEY, "fingerprint")
        .mapInArrow(build_edges, f"node {node_type}, root {node_type}")
    )


def find_pairs_within_distance(
    keys: np.ndarray, starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for keys in the same trie within ``max_distance`` bits.

    ``keys`` must be unsigned and sorted within each trie; ``starts`` holds each trie's first index.
    A trie node is then an index range, which splits where the next bit changes from 0 to 1.
    """

    @cache
    def count_preceding_ones(bit: int) -> np.ndarray:
        return np.append(0, np.cumsum((keys >> np.uint64(bit)) & np.uint64(1))).astype(
            np.int32
        )

    ends = np.append(starts[1:], len(keys))
    pending = [
        (
            FINGERPRINT_BITS - 1,
            np.stack([starts, ends, starts, ends, np.zeros_like(starts)]),
        )
    ]
    while pending:
        bit, pairs = pending.pop()
        low_a, high_a, low_b, high_b, _ = pairs
        # If both nodes hold a single distinct key, compare the keys directly instead of descending.
        is_leaf_pair = (keys[low_a] == keys[high_a - 1]) & (
            keys[low_b] == keys[high_b - 1]
        )
        is_match = (
            is_leaf_pair
            & (low_a != low_b)
            & (np.bitwise_count(keys[low_a] ^ keys[low_b]) <= max_distance)
        )
        yield low_a[is_match], low_b[is_match]
        if is_leaf_pair.all():
            continue

        low_a, high_a, low_b, high_b, distances = pairs[:, ~is_leaf_pair]
        ones = count_preceding_ones(bit)
        mid_a = high_a - ones[high_a] + ones[low_a]
        mid_b = high_b - ones[high_b] + ones[low_b]
        children = np.hstack(
            [
                (low_a, mid_a, low_b, mid_b, distances),
                (mid_a, high_a, mid_b, high_b, distances),
                (low_a, mid_a, mid_b, high_b, distances + 1),
                (mid_a, high_a, low_b, mid_b, distances + 1),
            ]
        )
        low_a, high_a, low_b, high_b, distances = children
        is_candidate = (
            (low_a < high_a)
            & (low_b < high_b)
            & (low_a <= low_b)
            & (distances <= max_distance)
        )
        children, batch_size = children[:, is_candidate], _NODE_PAIR_BATCH_SIZE
        pending += [
            (bit - 1, children[:, i : i + batch_size])
            for i in range(0, is_candidate.sum(), batch_size)
        ]


def _assign_subtries(
    nodes: DataFrame, max_distance: int, max_subtrie: int
) -> DataFrame:
    """Replicate each node to every subtrie it must be compared in, splitting oversized subtries."""
    df, masks, assigned_dfs = nodes.withColumn("mask", lit(0).cast("long")), [0], []
    while True:
        extended_masks = [lit(_extend_mask(mask, max_distance + 1)) for mask in masks]
        mask = explode(
            map_from_arrays(lit(np.int64(masks)), array(*extended_masks))[col("mask")]
        )
        df = df.withColumn("mask", mask).withColumn(
            "prefix", expr("fingerprint & mask")
        )
        is_splittable = FINGERPRINT_BITS - bit_count("mask") > max_distance
        sizes_df = df.groupBy(*_SUBTRIE_KEY).count()
        oversized_df = materialize(
            sizes_df.filter((col("count") > max_subtrie) & is_splittable)
        )
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, assigned_dfs, df)
        flagged_df = materialize(salted_join(df, oversized_df, _SUBTRIE_KEY, "left"))
        assigned_dfs.append(flagged_df.filter(col("count").isNull()).drop("count"))
        df = flagged_df.filter(col("count").isNotNull()).drop("count")


def _extend_mask(mask: int, num_groups: int) -> np.ndarray:
    """Split the unset bits of ``mask`` into disjoint groups and return it extended by each one."""
    bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    unset_bits = bits[bits & mask == 0]
    return np.array(
        [
            mask | np.bitwise_or.reduce(unset_bits[group::num_groups])
            for group in range(num_groups)
        ]
    )


def _build_spanning_forest(table: pa.Table, max_distance: int) -> pa.Table:
    """Link each non-root node to the smallest node of its connected component in the subtrie."""
    # Flipping the sign bit maps Spark's signed order to the trie's unsigned order and preserves
    # Hamming distances.
    keys = table["fingerprint"].to_numpy().view(np.uint64) ^ np.uint64(
        1 << (FINGERPRINT_BITS - 1)
    )
    doc_order = np.argsort(table["doc"].to_numpy(), kind="stable")
    doc_ranks = np.argsort(doc_order)
    roots = np.arange(len(keys))
    for left, right in find_pairs_within_distance(
        keys, find_group_starts(table, _SUBTRIE_KEY), max_distance
    ):
        _union_sets(roots, doc_ranks[left], doc_ranks[right])
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    nodes = table.select(["doc", "fingerprint"]).to_struct_array().take(doc_order)
    nodes = nodes.cast(pa.struct({"doc": pa.int64(), "fingerprint": pa.int64()}))
    return pa.table(
        {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to its set's minimum."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
