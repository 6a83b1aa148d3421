"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc variant count score lang_pred spans fingerprint root component_id term position start words
    window token_ids chunk copies digest payload size head host shards blocks low rank seed _salt
""".split() + ["odd.name"]


def create_df(
    spark: SparkSession, rows: Sequence[tuple], **column_types: str | pa.DataType
) -> DataFrame:
    """Create a DataFrame from the rows, with at most two partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types.items())
    )
    return spark.createDataFrame(table).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_df(spark, list(rows), doc_id="int64", text="string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, list(rows), page_id="int64", url="string", html="string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of nested tuples for order-independent comparison."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*[column.to_pylist() for column in table.columns]))


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )
