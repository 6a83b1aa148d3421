from __future__ import annotations

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, sha2

from epiledger.llm import queries
from epiledger.llm.bpe import PRE_TOKEN_PATTERN, BytePairCodec
from epiledger.llm.bpe_merges import BpeMerger, merge_bytes
from tests.llm.corpora import (
    to_multiset,
    documents,
    create_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *["'ll", "'s", "'", "l", "re", "the", "7", "!", "<|endoftext|>"],
    *[" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\x00"],
    *["é", "é", "语", "😀", "½"],
]


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.load(spark)


@pytest.fixture(scope="module")
def expected_ids(codec):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=codec.ranks.value,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x7FF)).map(
        "".join
    )
)
def test_merge_bytes_matches_tiktoken(codec, expected_ids, text):
    ids_per_pre_token = [
        merge_bytes(pre_token.encode(), codec.ranks.value)
        for pre_token in PRE_TOKEN_PATTERN.findall(text)
    ]
    assert [
        token_id for token_ids in ids_per_pre_token for token_id in token_ids
    ] == expected_ids(text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "a" * 31]) | st.text("abet ")).map("".join)
)
def test_batched_merge_matches_tiktoken(codec, expected_ids, text):
    pre_tokens = PRE_TOKEN_PATTERN.findall(text)
    packed_ids = dict(
        BpeMerger(codec.ranks.value, codec.pairs.value).packed_ids(pre_tokens)
    )
    assert list(
        memoryview(b"".join(map(packed_ids.get, pre_tokens))).cast("i")
    ) == expected_ids(text)


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(4, 4), (13, 9), (64, 32)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, codec, expected_ids, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 150))) for _ in range(150)]
    texts += ["a" * 500, " " * 300 + "x", "x" + "'" * 200 + "ll", "😀" * 99, "'ll" * 90]
    encoded_df = codec.encode(documents(spark, enumerate(texts)), chunk_chars, overlap)
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, expected_ids(text)) for doc_id, text in enumerate(texts)
    )


def test_round_trip_preserves_edge_case_and_long_documents(spark, codec, expected_ids):
    long_text = generate_text(1, 40_000)
    emoji_text = "a😀" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (4, long_text),
        (4, emoji_text),
    ]
    rows += [(None, long_text), (None, "short"), (5, "ab" * 40_000)]
    encoded_df = codec.encode(with_conflicting_columns(documents(spark, rows)))
    assert to_multiset(
        encoded_df.withColumn("bytes", codec.decode(col("token_ids")))
    ) == to_multiset(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    )


def test_digests_cover_full_text_when_chunked(spark, codec):
    docs_df = documents(spark, [(1, generate_text(1, 200)), (2, None)])
    chunked_df = codec.encode(docs_df, 64, 16, digests=True)
    assert to_multiset(chunked_df) == to_multiset(codec.encode(docs_df, digests=True))
    assert to_multiset(chunked_df.select("decoded_sha256")) == to_multiset(
        docs_df.fillna("").select(sha2("text", 256))
    )


def test_encode_handles_empty_input(spark, codec):
    assert codec.encode(documents(spark, []), digests=True).collect() == []


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, codec):
    lead_byte_id = codec.ranks.value[b"\xc3"]
    rows = [
        (1, [lead_byte_id]),
        (2, []),
        (3, None),
        (4, [lead_byte_id, None]),
        (5, [-1]),
        (6, [10**6]),
    ]
    ids_df = create_df(spark, rows, n="int64", ids=pa.list_(pa.int32()))
    decoded = dict(ids_df.select("n", codec.decode(col("ids"))).collect())
    assert decoded == {1: b"\xc3", 2: b"", 3: None, 4: None, 5: None, 6: None}


def test_load_rejects_vocabulary_missing_single_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a single byte"):
        BytePairCodec.load(spark, str(tmp_path / "ranks"))


def test_sample_document_digests_match_reference(spark, sample_dir, expected_ids):
    def make_expected_row(doc_id, text):
        token_ids = expected_ids(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        text_bytes = (text or "").encode()
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        )

    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        make_expected_row(*doc) for doc in docs
    )
