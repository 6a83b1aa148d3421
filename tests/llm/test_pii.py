"""Tests for PII detection and masking. All addresses, numbers and accounts are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiledger.llm import queries
from epiledger.llm.pii import PiiScanner, find_pii, mask_pii, mask_spans
from tests.llm.corpora import (
    to_multiset,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

SCANNER = PiiScanner()


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    weighted = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


FRAGMENTS = [
    "@",
    ".",
    "+",
    "-",
    " ",
    "(",
    "a",
    "é",
    "٣",
    "0",
    "7",
    "25",
    "256",
    "1.2",
    "b.c",
    "+1 ",
]
FRAGMENTS += ["x@y.z", "10.0.0.1", "4111 1111 1111 1111", "0000", "555-0100"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in REFERENCE_RULES
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 ann.b+c@mail.example.org.", "😀 <EMAIL>."),
        ("192.0.2.1, not 192.0.2.256", "<IP>, not 192.0.2.256"),
        ("4111-1111-1111-1111, not 4111111111111112", "<CARD>, not 4111111111111112"),
        ("+1 (202) 555-0100, not +1 202", "<PHONE>, not +1 202"),
        (
            "at 2001:db8::8a2e:7334, not 12:30:45 or a::b",
            "at <IPV6>, not 12:30:45 or a::b",
        ),
        (
            "ftp://ann:pw@host/a and http://host/@b",
            "ftp://<URL_LOGIN>@host/a and http://host/@b",
        ),
        ("https://ann:pw@example.org/a", "https://<URL_LOGIN>/a"),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", "IBAN: <IBAN>."),
        ("IBAN: GB83 WEST 1234 5698 7654 32.", "IBAN: GB83 WEST 1234 5698 7654 32."),
        ("Social security number is 123-45-6789", "Social security number is <SSN>"),
        (
            "Account no.: 12345678, subacct 12345678",
            "Account no.: <ACCOUNT>, subacct 12345678",
        ),
        (
            "Tel. (202) 555-0100, hotel 202 555 0100",
            "Tel. <LOCAL_PHONE>, hotel 202 555 0100",
        ),
        (
            "version 3.14.15 of 2024-01-31 costs 12,50",
            "version 3.14.15 of 2024-01-31 costs 12,50",
        ),
    ],
)
def test_masking(text, expected):
    assert mask_spans(text, SCANNER.spans(text)) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111 12 27", "<EMBEDDED_CARD> 12 27"),
        ("5000 4111 1111 1111 1111", "5000 <EMBEDDED_CARD>"),
        ("4111111111111111 5555-5555-5555-4444", "<EMBEDDED_CARD> <EMBEDDED_CARD>"),
        ("192.0.2.1 4111111111111111", "<IP> <EMBEDDED_CARD>"),
        ("3782 822463 10005 or 378282246310005", "<EMBEDDED_CARD> or <EMBEDDED_CARD>"),
        ("+1 (202) 555-0100 192.0.2.1", "<EMBEDDED_PHONE> <IP>"),
        ("+1 202 555 0100. 123456 people", "<EMBEDDED_PHONE>. 123456 people"),
        ("+1 202 555 0100 4111111111111111", "<EMBEDDED_PHONE> <EMBEDDED_CARD>"),
    ],
)
def test_masks_pii_adjacent_to_other_digits(text, expected):
    assert mask_spans(text, SCANNER.spans(text)) == expected


@pytest.mark.parametrize(
    "text",
    [
        " ".join(map(str, range(1900, 2100))),
        "4111 1111 1111 1112 12 27",
        "99994111111111111111",
        "+12345678901234567890 1",
    ],
    ids=["years", "wrong_checksum", "inside_a_number", "long_signed_number"],
)
def test_ignores_non_pii_digit_sequences(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit",
    ["a", "a@", "1", "1.", "1:", "+1 ", "http://", "tel ", "9" * 5000 + "."],
    ids=len,
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * (200_000 // len(unit)) + "@")
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, long_text + "a@b.c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    email_spans = [("email", 0, 5)]
    long_text_spans = [("email", 2_000_000, 2_000_005)]
    assert to_multiset(find_pii(docs).select("doc_id", "spans")) == to_multiset(
        [
            (1, []),
            (2, []),
            (None, email_spans),
            (3, email_spans),
            (3, email_spans),
            (4, long_text_spans),
        ]
    )
    assert to_multiset(mask_pii(docs).select("doc_id", "text", "spans")) == to_multiset(
        (doc_id, text and text.replace("a@b.c", "<EMAIL>"), "extra")
        for doc_id, text in rows
    )


def test_handles_empty_input(spark):
    assert find_pii(mask_pii(documents(spark, []))).collect() == []


def test_sample_documents_match_reference_spans(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.pii_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.spans.startswith(serialized_spans)
