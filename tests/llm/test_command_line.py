from __future__ import annotations

from epiledger.llm.__main__ import main
from tests.llm.corpora import to_multiset, documents


def test_cli_runs_query_and_writes_output(spark, tmp_path):
    # The email address is synthetic.
    documents(spark, [(1, "to a@b.c")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["pii_scan", "--data", str(tmp_path), "--out", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(output_df.select("doc_id", "spans")) == to_multiset(
        [(1, "email:3:8")]
    )
