"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from epiledger.llm import queries
from epiledger.llm.secret_scan import (
    SECRET_KINDS,
    find_secrets,
    fit_secret_model,
    generate_labelled_samples,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    create_df,
    read_sample_rows,
    with_conflicting_columns,
)

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}

IDENTIFIERS = [
    "internationalization_settings",
    "calculateMonthlyInvoiceTotal",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_RETRY_ATTEMPTS_EXCEEDED",
    "usr/local/share/applications",
    "how-to-bake-sourdough-bread-at-home",
    "counterrevolutionaries",
    "convertHtmlToMarkdownDocument",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_labelled_samples(documents(spark, [])))


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def test_known_secret_formats_match_reference_regexes(spark, model):
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    fragments += ["0123456", "abcdef01", "XYZ9XYZ", "token=", "passwd = '", "."]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(600)]
    results = find_secrets(documents(spark, enumerate(texts)), model).collect()
    for row in results:
        assert [
            span for span in row.spans if span.kind != "random"
        ] == find_reference_spans(row.text)
    assert {span.kind for row in results for span in row.spans} == set(SECRET_KINDS)


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=32)) for _ in range(200)]
    docs = documents(
        spark, enumerate(f"é {token} here" for token in keys + IDENTIFIERS)
    )
    results = find_secrets(docs, model).collect()
    flagged = {row.text[2:-5]: row.spans for row in results if row.spans}
    assert flagged.keys() <= set(keys)
    assert sum(
        spans == [("random", 2, 34)] for spans in flagged.values()
    ) >= 0.98 * len(keys)


@pytest.mark.parametrize("length", [12, 15, 19])
def test_detects_short_keys_outside_assignments(spark, model, length):
    rng = random.Random(length)
    alphabet = string.ascii_letters + string.digits
    # These keys are synthetic test data.
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(200)]
    result_df = find_secrets(
        documents(spark, enumerate(f"Bearer {key}" for key in keys)), model
    )
    detected_count = sum(
        row.spans == [("random", 7, 7 + length)] for row in result_df.collect()
    )
    assert detected_count >= 0.9 * len(keys)


def test_does_not_flag_short_words_or_numbers(spark, model):
    words = "Nevertheless strengthening Zwischenzeit getElementById max_retry_count well-known-fact"
    # The phone number, timestamp and card number are synthetic test data.
    numbers = "+1-555-013-4967 1697846399123 3782-822463-10005"
    result_df = find_secrets(
        documents(spark, enumerate(f"{words} {numbers}".split())), model
    )
    assert [row.text for row in result_df.collect() if row.spans] == []


def test_score_is_mean_log_likelihood_ratio(spark):
    rows = [("abab", True), ("aa!a", False), (None, True), ("ab", None), ("", False)]
    small_model = fit_secret_model(
        create_df(spark, rows, sample="string", is_secret="bool"), smoothing=1
    )
    aa_log_ratio = math.log((1 / 68) / (2 / 67))
    ab_log_ratio = math.log((3 / 68) / (1 / 67))
    score = spark.range(1).select(small_model.score(lit("aab"))).first()[0]
    assert score == pytest.approx((aa_log_ratio + ab_log_ratio) / 2, abs=1e-4)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    line = "password=abcdefghijkl"
    rows = [
        (1, None),
        (2, ""),
        (None, line),
        (3, line),
        (3, line),
        (4, f"{line} " * 20_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = find_secrets(docs, fit_secret_model(generate_labelled_samples(docs)))
    single_span = [("assign", 0, 21)]
    repeated_spans = [("assign", start, start + 21) for start in range(0, 440_000, 22)]
    assert to_multiset(result_df.select("doc_id", "spans")) == to_multiset(
        [
            (1, []),
            (2, []),
            (None, single_span),
            (3, single_span),
            (3, single_span),
            (4, repeated_spans),
        ]
    )


def test_handles_empty_input(spark, model):
    assert find_secrets(documents(spark, []), model).collect() == []


def test_sample_documents_match_reference_without_python_udf_or_shuffle(
    spark, sample_dir
):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    report_df = queries.secret_scan(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Exchange", report_df._jdf.queryExecution().toString()
    )
    rows = report_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
