from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lower
from xxhash import xxh64

from epiledger.llm import queries
from epiledger.llm.hamming_join import find_pairs_within_distance, hamming_links
from epiledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    create_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxh64(' '.join(shingle).encode(), 42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def generate_clustered_keys(seed, num_clusters, num_samples):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    bits_to_flip = (
        rng.sample(range(64), rng.randint(0, 5)) for _ in range(num_samples)
    )
    noise_masks = (sum(1 << bit for bit in bits) for bits in bits_to_flip)
    return sorted({rng.choice(centres) ^ mask for mask in noise_masks})


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        None,
        "",
        " \t\v",
        "One",
        "one TWO",
        "a b c d",
        "É é\xa0x y z",
        "a a a a a b",
    ]
    texts.append(generate_text(1, 70_000))
    result_df = documents(spark, enumerate(texts)).select(
        "text", fingerprint(col("text"))
    )
    assert {text: value % 2**64 for text, value in result_df.collect()} == {
        text: compute_reference_simhash(text) for text in texts
    }


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_join_finds_each_pair_within_distance_once(budget):
    first_keys = generate_clustered_keys(1, 3, 400)
    second_keys = generate_clustered_keys(1, 3, 50)
    keys = first_keys + second_keys
    batches = find_pairs_within_distance(
        np.array(keys, np.uint64), np.array([0, len(first_keys)]), budget
    )
    trie_ranges = [range(len(first_keys)), range(len(first_keys), len(keys))]
    assert sorted(pair for left, right in batches for pair in zip(left, right)) == [
        (a, b)
        for trie_range in trie_ranges
        for a, b in combinations(trie_range, 2)
        if distance(keys[a], keys[b]) <= budget
    ]


@pytest.mark.parametrize("max_subtrie", [10**6, 60])
def test_splitting_oversized_subtries_preserves_connected_components(
    spark, max_subtrie
):
    keys = [key - 2**63 for key in generate_clustered_keys(2, 2, 700)]
    nodes_df = create_df(spark, list(enumerate(keys)), doc="int64", fingerprint="int64")
    edges = (
        hamming_links(nodes_df, 3, max_subtrie).select("node.doc", "root.doc").collect()
    )
    ids = range(len(keys))
    brute_force_edges = [
        (a, b) for a, b in combinations(ids, 2) if distance(keys[a], keys[b]) <= 3
    ]
    assert find_connected_components(ids, edges) == find_connected_components(
        ids, brute_force_edges
    )
    assert len(edges) < len(brute_force_edges)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_text(1, 900)
    other_text = generate_text(2, 30)
    null_id_text = generate_text(3, 30)
    near_duplicate = text + " extra"
    assert (
        0
        < distance(
            compute_reference_simhash(text), compute_reference_simhash(near_duplicate)
        )
        <= 3
    )
    rows = [
        (7, None),
        (6, ""),
        (5, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (2, other_text),
        (None, other_text),
    ]
    rows += [(None, null_id_text), (None, null_id_text.upper())]
    docs = with_conflicting_columns(documents(spark, rows))
    assert to_multiset(
        find_near_duplicate_groups(docs).drop("fingerprint")
    ) == to_multiset(
        [
            (7, 6),
            (6, 6),
            (5, 2),
            (2, 2),
            (2, 2),
            (2, 2),
            (None, 2),
            (None, None),
            (None, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", lower("text"), "root")
    ) == to_multiset(
        (*row, "extra")
        for row in [(6, ""), (2, near_duplicate), (2, other_text), (None, null_id_text)]
    )


def test_large_duplicate_group_keeps_one_row(spark):
    rows = [
        (n, "the same page" if n % 2 else generate_text(n, 12)) for n in range(4000)
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated_df) == to_multiset([rows[1], *rows[::2]])


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert to_multiset(queries.simhash_groups(spark, sample_dir)) == to_multiset(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    )
