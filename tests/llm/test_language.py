from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epiledger.llm import language, queries
from epiledger.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    create_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    ("xx", "abab abba"),
    ("xx", "baba ab"),
    ("yy", "bcbc cab"),
    ("yy", None),
    (None, "abab abab abab"),
]


def create_labelled_df(spark, rows):
    return create_df(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_labelled_df(spark, TRAINING_ROWS))


def extract_ngrams(text):
    padded = " ".join(["", *(text or "").split(), ""])
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def compute_xx_posterior(text):
    """Return the naive Bayes posterior of language "xx", using unhashed n-grams."""
    counts_by_lang = {
        label: Counter(
            ngram
            for lang, sample in TRAINING_ROWS
            if lang == label
            for ngram in extract_ngrams(sample)
        )
        for label in ("xx", "yy")
    }
    vocabulary = set(counts_by_lang["xx"] + counts_by_lang["yy"])
    odds = 1.0
    for ngram in filter(vocabulary.__contains__, extract_ngrams(text)):
        p_xx, p_yy = (
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
            for counts in counts_by_lang.values()
        )
        odds *= p_xx / p_yy
    return odds / (1 + odds)


def test_scores_match_naive_bayes_without_hashing(spark, model):
    texts = ["ab", "bc", "cab ab", "b", "zz"]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        xx_posterior = compute_xx_posterior(row.text)
        assert row.lang_pred == ("xx" if xx_posterior >= 0.5 else "yy")
        assert math.isclose(row.score, max(xx_posterior, 1 - xx_posterior))


def test_ignores_case_and_punctuation(spark, model):
    docs = documents(spark, enumerate(["cab ab", "CAB!!\t 42 Ab***"]))
    assert len({row.score for row in identify_languages(docs, model).collect()}) == 1


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!\x00́"),
        (None, "abab"),
        (4, "bcbc"),
        (4, "bcbc"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = identify_languages(docs, model)
    assert to_multiset(
        result_df.select("doc_id", "lang_pred", F.round("score"))
    ) == to_multiset(
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (None, "xx", 1),
            (4, "yy", 1),
            (4, "yy", 1),
        ]
    )
    assert to_multiset(filter_by_language_confidence(docs, model)) == to_multiset(
        docs.filter("text IN ('abab', 'bcbc')")
    )


def test_long_text_is_not_truncated(spark, model):
    rows = [(1, "ab"), (2, "abab " * 150_000 + "bcbc " * 400_000), (3, "ab")]
    predictions = identify_languages(
        documents(spark, rows).coalesce(1), model
    ).collect()
    assert [row.lang_pred for row in predictions] == ["xx", "yy", "xx"]
    assert math.isclose(predictions[2].score, compute_xx_posterior("ab"))


def test_breaks_ties_alphabetically_and_filters_low_confidence(spark):
    tied_model = fit_language_model(
        create_labelled_df(spark, [("c", "same"), ("a", "same"), ("b", "same")])
    )
    docs = documents(spark, [(1, "same")])
    row = identify_languages(docs, tied_model).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(1 / 3))
    assert filter_by_language_confidence(docs, tied_model).isEmpty()


def test_rejects_text_in_unseen_script(spark, model):
    expected_ratios = {
        "abab baba": 1,
        "abab, ЖЖ 42": 2 / 3,
        "ab жжжж": 1 / 3,
        "жук лес " * 500: 0,
        "42": 0,
    }
    docs = documents(spark, enumerate(expected_ratios)).coalesce(1)
    predictions = identify_languages(docs, model).collect()
    assert {row.text: row.familiar_letters for row in predictions} == pytest.approx(
        expected_ratios
    )
    assert all(row.score >= 0.5 for row in predictions if row.text != "42")
    assert to_multiset(
        filter_by_language_confidence(docs, model).select("doc_id")
    ) == to_multiset([(0,), (1,)])


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    docs = documents(spark, [(1, "abab"), (2, "42")])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, empty_model).collect()
    } == {("und", 0.0)}
    assert to_multiset(filter_by_language_confidence(docs, empty_model)) == to_multiset(
        [(1, "abab")]
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_size_is_bounded_with_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2**16)
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 4 * n + i) for i in range(4)) for n in range(20)
    }
    multilingual_model = fit_language_model(
        create_labelled_df(
            spark,
            [
                (lang, generate_text(lang, 50, alphabet))
                for lang, alphabet in alphabets.items()
            ],
        )
    )
    assert multilingual_model.log_likelihoods.value.size <= 2**16
    held_out_df = create_labelled_df(
        spark,
        [
            (lang, generate_text(1, 20, alphabet))
            for lang, alphabet in alphabets.items()
        ],
    )
    assert (
        identify_languages(held_out_df, multilingual_model)
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
