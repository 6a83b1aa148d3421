from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from epiledger.llm import queries
from epiledger.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "text", "n_repeated_words", "n_removed_words"]


def brute_force_dedup(docs, window_size):
    """Yield the expected deduplicated rows by enumerating every sliding window of each document."""
    tokens_by_doc = {
        doc_id: re.findall(r"([^ \t-\r]+)([ \t-\r]*)", text) for doc_id, text in docs
    }
    window_index = defaultdict(list)
    for doc_id in sorted(tokens_by_doc):
        words = [word for word, _ in tokens_by_doc[doc_id]]
        for start in range(len(words) - window_size + 1):
            window_index[" ".join(words[start : start + window_size])].append(
                (doc_id, start)
            )
    first_positions = defaultdict(set)
    duplicate_positions = defaultdict(set)
    for occurrences in (
        occurrences for occurrences in window_index.values() if len(occurrences) > 1
    ):
        for rank, (doc_id, start) in enumerate(occurrences):
            (duplicate_positions if rank else first_positions)[doc_id].update(
                range(start, start + window_size)
            )
    for doc_id, tokens in tokens_by_doc.items():
        removed_positions = duplicate_positions[doc_id]
        text = "".join(
            word + whitespace
            for i, (word, whitespace) in enumerate(tokens)
            if i not in removed_positions
        )
        yield doc_id, text, len(
            duplicate_positions[doc_id] | first_positions[doc_id]
        ), len(removed_positions)


def test_keeps_only_first_occurrence_of_passage(spark):
    rows = [(2, "né a b\nc  d end"), (1, "start a b c d"), (3, "a b c other d")]
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows), min_words=4, seed_words=2)
    ) == to_multiset(
        [
            (1, "start a b c d", 4, 0, [(6, 13)]),
            (2, "né end", 4, 4, [(3, 11)]),
            (3, "a b c other d", 0, 0, []),
        ]
    )


@pytest.mark.parametrize(
    ("seed_words", "max_bucket"), [(3, 10**6), (6, 25), (1, 1), (12, 4)], ids=str
)
def test_finds_all_repeated_windows(spark, seed_words, max_bucket):
    # A two-word vocabulary produces many partial matches, seed ties and overlapping duplicates.
    rng = random.Random(seed_words)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 70)))) for n in range(50)]
    docs += [(50, "a " * 60), (51, "a b c " * 30)]
    result_df = remove_repeated_passages(
        documents(spark, docs), 12, seed_words, max_bucket
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_dedup(docs, 12)
    )


def test_fifty_word_threshold_applies_regardless_of_document_frequency(spark):
    docs = [
        (n, f"{generate_text(n, 30)} {n} {generate_text('hot', 50)} {n}")
        for n in range(1, 400)
    ]
    docs += [
        (n, f"{generate_text(n, 30)} {n} {generate_text('short', 49)} {n}")
        for n in (400, 401)
    ]
    docs += [(402, f"{generate_text('long', 80_000)} {generate_text('hot', 50)}")]
    result_df = remove_repeated_passages(documents(spark, docs))
    removed_counts = dict(result_df.select("doc_id", "n_removed_words").collect())
    assert removed_counts == {n: 0 if n in (1, 400, 401) else 50 for n, _ in docs}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b c"), (4, "a b c"), (4, "x y z")]
    rows += [(None, "p q r"), (9, "p q r")]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), 3, 2
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        [
            *[(1, None, 0, 0), (2, "", 0, 0), (3, " \n", 0, 0)],
            *[(4, "a b c", 3, 0), (4, "a b c", 3, 0), (4, "x y z", 0, 0)],
            *[(None, "", 3, 3), (9, "p q r", 3, 0)],
        ]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result_df = queries.repeated_passages(spark, sample_dir).select(
        *RESULT_COLUMNS, "has_repeats"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, row[2] > 0) for row in brute_force_dedup(docs, 50)
    )
