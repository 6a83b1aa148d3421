"""Co-locate each key's rows in bounded-size partitions with a single compact shuffle.

Rows that share their first key column, such as a country, repeat most of their values. They are
shuffled as one bucket, which compresses far better than rows partitioned by their full key.
Only hot keys are sorted before the shuffle. Map tasks are sized by compressed file size, and can
hold many millions of rows unless the job runs within :func:`limit_split_size`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when, xxhash64

from epiledger.operators.latest import latest_per_key
from epiledger.operators.skew import detect_hot_keys

BUCKET_COLUMN = "_bundle"

ROWS_PER_TASK = 400_000

# Rows can take 25 times as many bytes in memory as in Parquet.
SPLIT_BYTES = 16 * 2**20

# A key with fewer rows than this fits easily in one task, whatever its share of the data.
MIN_HOT_ROWS = 100_000

# Fewer rows than this do not justify the overhead of a task, even on an idle core.
_MIN_TASK_ROWS = 10_000


@dataclass(frozen=True)
class BucketingStrategy:
    """A plan for partitioning keyed rows across tasks. It affects performance only, not results.

    Attributes:
        key: The key columns.
        tasks: The number of shuffle partitions.
        hot_groups: Hashes of the first key column's values that are too frequent for one bucket.
        hot_keys: Hashes of the full keys that are too frequent to shuffle without pre-aggregation.
    """

    key: Sequence[str]
    tasks: int
    hot_groups: list[int]
    hot_keys: list[int]

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], more_rows: int = 0
    ) -> BucketingStrategy:
        """Build a strategy in one pass over the keys, allowing for ``more_rows`` extra rows."""
        hashes = [xxhash64(key[0]), xxhash64(*key)]
        total_rows, (hot_groups, hot_keys) = detect_hot_keys(df, hashes, MIN_HOT_ROWS)
        total_rows += more_rows
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(total_rows / ROWS_PER_TASK),
            min(parallelism, total_rows // _MIN_TASK_ROWS),
            2,
        )
        return cls(key, num_tasks, list(hot_groups), list(hot_keys))

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``BUCKET_COLUMN`` and repartition by it.

        A window partitioned by that column and the key needs no further shuffle.
        """
        group_hash = xxhash64(self.key[0])
        bucket = when(group_hash.isin(self.hot_groups), xxhash64(*self.key)).otherwise(
            group_hash
        )
        return df.withColumn(BUCKET_COLUMN, bucket).repartition(
            self.tasks, BUCKET_COLUMN
        )

    def latest(
        self, df: DataFrame, order_by: Sequence[str], per: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest row by ``order_by`` for each key and ``per`` value, in buckets."""
        group_cols = [*self.key, *per]
        if self.hot_keys:
            is_hot = xxhash64(*self.key).isin(self.hot_keys)
            latest_hot_rows = latest_per_key(df.filter(is_hot), group_cols, order_by)
            df = df.filter(~is_hot).unionByName(latest_hot_rows)
        return latest_per_key(self.deal(df), [BUCKET_COLUMN, *group_cols], order_by)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps input splits at ``SPLIT_BYTES``, in whole row groups.

    A task that shuffles into over 200 partitions holds all of its rows in memory until it ends.
    Splits are computed when a job runs, so the context must enclose the action. A copy written
    inside it also has small files. The setting is visible to the session's other threads, but does
    not affect results.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(spark.conf.get(setting)) <= SPLIT_BYTES:
        return nullcontext()
    return _override_conf(spark, setting, str(SPLIT_BYTES))


def allow_copartitioned_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lets co-partitioned DataFrames join without another shuffle.

    Outside it, a join on ``BUCKET_COLUMN`` and the key reshuffles both sides by all join keys. The
    setting is visible to the session's other threads, but does not affect results.
    """
    return _override_conf(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        # When contexts overlap, only the one that changed the setting restores it.
        if previous_value != value:
            spark.conf.set(setting, previous_value)
