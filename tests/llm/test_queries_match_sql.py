"""Compare queries that have a SQL equivalent against DuckDB on the sample tables."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from epiledger.llm import queries, sql
from tests.comparing import assert_same_table


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_top_k, sql.EXACT_TOP_K),
        (queries.warc_round_trip, sql.WARC_ROUND_TRIP),
    ],
    ids=["exact_top_k", "warc_round_trip"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(statement))
    assert expected.num_rows
    assert_same_table(query(spark, sample_dir), expected)
