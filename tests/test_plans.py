"""Test the physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from epiledger.registry import get_all_queries

QUERIES = get_all_queries()


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable automatic broadcast joins so Spark plans as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def earlier_plans(spark, monkeypatch) -> list[str]:
    """Capture the plans of checkpoints and Parquet writes, which the final query plan omits."""
    df_class, plans = type(spark.range(1)), []
    original_checkpoint = df_class.checkpoint
    original_write = DataFrameWriter.parquet

    def spy_checkpoint(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    def spy_write(writer, *args, **options):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "scan_json_records",
        "load_audit",
        "join_snapshots_left",
        "top_rates_among_richest",
        "find_duplicates",
        "reporting_gaps",
        "suggest_country_matches",
        "smooth_case_trend",
        "region_coverage_by_month",
        "allocate_vaccinations",
        "weekly_enriched_panel",
        "attribute_correlations",
        "vulnerable_countries",
        "similar_countries",
    ],
)
def test_no_cross_join_forced_broadcast_or_python_udf(
    spark, sample_dir, earlier_plans, name
):
    plans = [get_query_plan(QUERIES[name](spark, sample_dir)), *earlier_plans]
    assert not re.findall("Cartesian|Broadcast|EvalPython", "".join(plans))


def test_report_uses_predicate_pushdown_column_pruning_and_top_k_sort(
    spark, sample_dir
):
    plan = get_query_plan(QUERIES["lowest_rates"](spark, sample_dir))
    assert "EqualTo(year_week,2020-31)" in plan and "EqualTo(indicator,cases)" in plan
    assert "ReadSchema: struct<country:string,population:bigint>" in plan
    assert "note" not in plan and "TakeOrderedAndProject" in plan


def test_weekly_rankings_apply_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(QUERIES["weekly_rate_rankings"](spark, sample_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name", ["case_death_lag", "weekly_count_spikes", "smooth_case_trend"]
)
def test_time_series_queries_shuffle_once(spark, sample_dir, name):
    assert (
        get_query_plan(QUERIES[name](spark, sample_dir)).count("hashpartitioning") == 1
    )
