"""Tests that full-snapshot jobs shuffle once and sort only within tasks of bounded size."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id, when

from epiledger.operators.bundles import ROWS_PER_TASK, BucketingStrategy
from epiledger.plans.loads.audits import count_load_outcomes
from epiledger.plans.loads.history import rebuild_revisions
from epiledger.streaming.figures import latest_figures
from epiledger.streaming.replay import by_snapshot, replay
from epiledger.streaming.snapshots import incremental_load, revision_alerts
from tests.builders import (
    DAY_1,
    DAY_2,
    feed,
    make_feed_row,
    store,
    make_stored_row,
    collect_sorted_rows,
)


@pytest.fixture
def snapshots(spark) -> DataFrame:
    records = [
        (DAY_1, "Arvo", 5),
        (DAY_1, " Arvo", 10),
        (DAY_2, "Arvo", 20),
        (DAY_2, "Borda", 1),
    ]
    return feed(spark, *[make_feed_row(n, *row) for n, row in enumerate(records)])


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of Parquet writes that select the latest record per key."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if re.search(r"record_id#\w+ DESC", plan := get_executed_plan(writer._df)):
            plans.append(plan)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_key_shuffles_and_sorts(plan: str) -> list[str]:
    """Return the plan's Exchange and Sort nodes on the row key, in bottom-up order."""
    nodes = re.findall(
        r"(Exchange|Sort) (?:hashpartitioning\(|\[)(?:_bundle|country)#", plan
    )
    return nodes[::-1]


def test_task_size_is_bounded_with_skewed_group_and_key(spark):
    row_id = col("id")
    group = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, -2)
        .otherwise(floor(row_id / 300))
    )
    item = when(row_id % 3 == 0, 0).otherwise(row_id)
    df = spark.range(1_800_000).select(group.alias("group"), item.alias("item"), "id")

    strategy = BucketingStrategy.of(df, ["group", "item"])
    latest_df = strategy.latest(df, ["id"])

    assert "row_number(), 1, Partial" in get_executed_plan(latest_df)
    partition_stats = (
        latest_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("id")).collect()
    )
    assert max(size for _, size, _ in partition_stats) < ROWS_PER_TASK
    assert sum(size for _, size, _ in partition_stats) == 1_200_001
    assert (
        sum(id_sum for _, _, id_sum in partition_stats)
        == sum(i for i in range(1_800_000) if i % 3) + 1_799_997
    )


def test_bucketing_colocates_groups_and_scales_tasks_with_row_count(spark):
    df = spark.range(1000).select((col("id") % 10).alias("group"), "id")
    partitioned_df = BucketingStrategy.of(df, df.columns).deal(df)
    assert partitioned_df.select("group", spark_partition_id()).distinct().count() == 10
    assert (
        BucketingStrategy.of(df, df.columns, more_rows=999 * ROWS_PER_TASK).tasks
        == 1000
    )


def test_batch_merges_with_stored_figures_in_one_shuffle(
    snapshots, warehouse, written_plans
):
    table = replay(
        snapshots, by_snapshot(), partial(latest_figures, warehouse=warehouse)
    )
    assert [get_key_shuffles_and_sorts(plan) for plan in written_plans] == [
        ["Exchange", "Sort"]
    ] * 2
    assert collect_sorted_rows(table.read(), "country", "cumulative_count") == [
        ("Arvo", 20),
        ("Borda", 1),
    ]


def test_audit_sorts_only_after_shuffle(spark, snapshots):
    audit_df = count_load_outcomes(snapshots, store(spark, make_stored_row("Arvo", 10)))
    assert get_key_shuffles_and_sorts(get_executed_plan(audit_df)) == [
        "Exchange",
        "Sort",
    ]
    assert collect_sorted_rows(audit_df) == [
        (DAY_1, 2, 0, 1, 0, 0, 1),
        (DAY_2, 2, 0, 0, 1, 1, 0),
    ]


def test_revisions_use_one_shuffle_and_one_sort(snapshots, warehouse, written_plans):
    history_df = rebuild_revisions(snapshots, warehouse).read()
    assert [get_key_shuffles_and_sorts(plan) for plan in written_plans] == [
        ["Exchange", "Sort"]
    ]
    assert collect_sorted_rows(
        history_df, "country", "version", "cumulative_count", "valid_to"
    ) == [
        ("Arvo", 1, 10, DAY_2),
        ("Arvo", 2, 20, None),
        ("Borda", 1, 1, None),
    ]


def test_alerts_use_one_shuffle_and_one_sort_per_batch(
    snapshots, warehouse, written_plans
):
    table = replay(
        snapshots, by_snapshot(), partial(revision_alerts, warehouse=warehouse)
    )
    assert [get_key_shuffles_and_sorts(plan) for plan in written_plans] == [
        ["Exchange", "Sort"]
    ] * 2
    assert collect_sorted_rows(
        table.read(), "country", "previous_count", "cumulative_count"
    ) == [("Arvo", 10, 20)]
