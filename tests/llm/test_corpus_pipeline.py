from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from epiledger.llm.bpe import BytePairCodec
from epiledger.llm.corpus import materialize
from tests.llm.corpora import (
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 15)
STORY = generate_text(1, 900)
CLEAN = generate_text(2, 50)
FOREIGN = generate_text(3, 50, "αβγδε")
# The email address is synthetic.
TEXT_WITH_EMAIL = generate_text(4, 50) + " ann@example.org"
TEXT_WITH_MASKED_EMAIL = generate_text(4, 50) + " <EMAIL>"
ROWS = [
    (1, STORY, "xx"),
    (2, STORY + " extra", "xx"),
    (3, CLEAN, "xx"),
    (3, CLEAN, "xx"),
    (4, FOREIGN, "yy"),
    (5, f"{generate_text(5, 50)} {QUESTION}", "xx"),
    (None, TEXT_WITH_EMAIL, None),
    (6, "12345 !!!", "xx"),
    (7, "", "xx"),
    (8, None, None),
]


def create_corpus_df(spark, rows):
    docs_df = create_df(spark, rows, doc_id="int64", text="string", lang="string")
    placeholder_columns = {
        "source": lit(None).cast("string"),
        "n_chars": lit(0).cast("long"),
    }
    return docs_df.withColumns(placeholder_columns)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_df(spark, [(1, QUESTION)], item_id="int64", text="string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, data_dir):
    create_corpus_df(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    decoded_text = BytePairCodec.load(spark).decode(col("token_ids")).cast("string")
    assert to_multiset(
        corpus_pipeline.run(spark, data_dir).select("doc_id", decoded_text)
    ) == to_multiset(
        [(1, STORY), (3, CLEAN), (4, FOREIGN), (None, TEXT_WITH_MASKED_EMAIL)]
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [1, 2, 3, 3, 4, 5, None]),
        ("simhash_near_dedup", [1, 3, 4, 5, None, 6, 7]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4, None, 6, 7, 8]),
        ("pii_masking", [1, 2, 3, 3, 4, 5, None, 6, 7, 8]),
        ("bpe_encoding", [1, 2, 3, 3, 4, 5, None, 6, 7, 8]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, data_dir, name, kept_ids
):
    docs_df = materialize(with_conflicting_columns(create_corpus_df(spark, ROWS)))
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    )
    assert to_multiset(result_df.select("doc_id")) == to_multiset(zip(kept_ids))
    if name != "bpe_encoding":
        assert result_df.schema == docs_df.schema
    if name == "pii_masking":
        masked_df = result_df.filter("n_chars != 0").select("text", "n_chars")
        assert to_multiset(masked_df) == to_multiset(
            [(TEXT_WITH_MASKED_EMAIL, len(TEXT_WITH_MASKED_EMAIL))]
        )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    create_corpus_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
