from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from epiledger.llm import decontamination, queries
from epiledger.llm.decontamination import PositionalIndex, drop_contaminated
from tests.llm.corpora import (
    to_multiset,
    documents,
    create_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return create_df(spark, list(rows), item_id="int64", text="string")


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(docs, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, tokens in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            item_ids_by_ngram[tokens[start : start + ngram_size]].add(item_id)
    indexed_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for size in indexed_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[tokens[start : start + size]]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0], ids=["broadcast", "shuffled"])
def test_exact_matches_equal_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    fragments = ["a ", "A, ", "b\n", "É-", "é_", "Xé ", "xé "]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 80))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, "".join(rng.choices(fragments, k=item_id % 9)))
        for item_id in range(2, 15)
    ]
    report_df = PositionalIndex.build(documents(spark, docs)).contamination(
        benchmark(spark, items), 4
    )
    assert to_multiset(report_df.drop("near_items")) == to_multiset(
        brute_force_contamination(docs, items, 4)
    )


def test_proximity_matches_report_their_distance(spark, tmp_path):
    texts = [
        "so one two rare four five",
        "one two rare and four five",
        "two one rare four x x five",
        "one two rare four x x x five",
        "one two four five one two four five",
    ]
    PositionalIndex.build(documents(spark, enumerate(texts)), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    benchmark_df = benchmark(spark, [(8, "one two rare four five"), (9, "never seen")])
    matches_df = index.matches(benchmark_df, slop=2).select(
        "doc", "item_id", "start", "length", "distance"
    )
    assert to_multiset(matches_df) == to_multiset(
        [(0, 8, 1, 5, 0), (1, 8, 0, 5, 1), (2, 8, 0, 5, 2)]
    )
    report_df = index.contamination(benchmark_df, slop=1).select(
        "doc_id", "n_hit", "items", "near_items"
    )
    assert to_multiset(report_df) == to_multiset(
        [
            (0, 5, ["8"], []),
            (1, 0, [], ["8"]),
            (2, 0, [], []),
            (3, 0, [], []),
            (4, 0, [], []),
        ]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    leaked_text = generate_text("leak", 12)
    null_id_text = generate_text("nameless", 10)
    first_half = leaked_text.split()[:6]
    second_half = leaked_text.split()[6:]
    docs = [
        (1, None),
        (2, ""),
        (3, leaked_text),
        (3, leaked_text),
        (3, "clean"),
        (None, leaked_text),
        (None, "clean"),
    ]
    docs += [
        (4, " ".join(first_half + ["x"] * 6)),
        (4, " ".join(["x"] * 6 + second_half)),
    ]
    docs += [(5, f"{generate_text(1, 100_000)} {null_id_text}"), (6, "la " * 3000)]
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (2, leaked_text),
        (3, None),
        (4, "?!"),
        (None, null_id_text),
    ]
    items.append((5, "la " * 11))
    corpus_df = with_conflicting_columns(documents(spark, docs))
    benchmark_df = with_conflicting_columns(benchmark(spark, items))
    expected = list(brute_force_contamination(docs, items, 10))
    report_df = PositionalIndex.build(corpus_df).contamination(benchmark_df)
    assert to_multiset(report_df.drop("near_items")) == to_multiset(expected)

    decontaminated_df = drop_contaminated(corpus_df, benchmark_df)
    assert decontaminated_df.columns == corpus_df.columns
    clean_docs = [doc for doc, (_, _, n_hit, _) in zip(docs, expected) if not n_hit]
    assert (
        to_multiset(decontaminated_df.select("doc_id", "text"))
        == to_multiset(clean_docs)
        and len(clean_docs) == 6
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    index = PositionalIndex.build(documents(spark, [(1, "a b")]))
    no_items_report_df = index.contamination(benchmark(spark, []))
    assert to_multiset(no_items_report_df) == to_multiset([(1, 2, 0, [], [])])
    index = PositionalIndex.build(documents(spark, []))
    no_docs_report_df = index.contamination(benchmark(spark, [(1, "a")]))
    assert no_docs_report_df.collect() == []


def test_sample_contamination_report_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *doc_stats,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            doc_stats[2] > 0,
        )
        for *doc_stats, item_ids in brute_force_contamination(docs, items, 10)
    ]
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert to_multiset(report_df.drop("n_near_items")) == to_multiset(expected)
    assert any(row[-1] for row in expected)
