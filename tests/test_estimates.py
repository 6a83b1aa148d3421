"""Tests comparing sketch-based estimates with exact counts."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, when

from epiledger.operators.profiling import find_frequent_values
from epiledger.plans.outbreaks.queries import approx_rate_quantiles
from epiledger.plans.quality import queries
from epiledger.schemas import WEEKLY
from tests.builders import collect_sorted_rows
from tests.comparing import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def snapshots(data_dir) -> dict:
    rows = run_sql(
        "SELECT * FROM weekly_feed ORDER BY snapshot_date", data_dir
    ).to_pylist()
    return {
        day: list(group)
        for day, group in groupby(rows, lambda row: row["snapshot_date"])
    }


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinalities(spark, data_dir, snapshots):
    profiles = queries.approx_column_cardinality(spark, data_dir).collect()
    assert len(profiles) == len(snapshots) * len(WEEKLY.fields)
    for day, column, missing_count, distinct_count in profiles:
        values = [row[column] for row in snapshots[day]]
        non_missing = [
            value for value in values if value is not None and value == value
        ]
        assert (missing_count, distinct_count) == (
            len(values) - len(non_missing),
            approx_count(len(set(non_missing))),
        )


def test_heavy_hitters_by_country_and_source(spark, data_dir, snapshots):
    estimates = queries.approx_heavy_reporters(spark, data_dir).collect()
    for day, rows in snapshots.items():
        for field in ("country", "source"):
            exact_counts = Counter(
                row[field].strip() for row in rows if (row[field] or "").strip()
            )
            heavy_hitters = {
                r.value: r
                for r in estimates
                if (r.snapshot_date, r.field) == (day, field)
            }
            assert {
                value for value, n in exact_counts.items() if n >= 0.02 * len(rows)
            } <= set(heavy_hitters)
            for value, row in heavy_hitters.items():
                assert row.snapshot_rows == len(rows)
                assert exact_counts[value] >= 0.01 * len(rows)
                assert abs(row.row_estimate - exact_counts[value]) <= 0.01 * len(rows)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 20, "just")
        .when(bucket < 29, "not")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(500_000, numPartitions=16).select(
        lit(1).alias("g"), value.alias("v")
    )
    frequent_values = collect_sorted_rows(
        find_frequent_values(df, "g", ["v"], share=0.02), "value", "row_estimate"
    )
    assert frequent_values == [("just", pytest.approx(10_000, abs=1000))]


def test_snapshot_completeness(spark, data_dir, snapshots):
    estimates = collect_sorted_rows(
        queries.approx_snapshot_completeness(spark, data_dir)
    )
    seen_keys = set()
    assert [row[0] for row in estimates] == list(snapshots)
    for day, accepted_count, key_count, cumulative_key_count, completeness in estimates:
        snapshot_keys = [
            ((row["country"] or "").strip(), row["year_week"], row["indicator"])
            for row in snapshots[day]
        ]
        valid_keys = [key for key in snapshot_keys if all(key)]
        seen_keys.update(valid_keys)
        assert accepted_count == len(valid_keys)
        assert (key_count, cumulative_key_count) == (
            approx_count(len(set(valid_keys))),
            approx_count(len(seen_keys)),
        )
        assert completeness == key_count / cumulative_key_count


def test_rate_quantiles(spark, data_dir):
    exact_rates = run_sql(
        "SELECT indicator, year_week, list(rate_14_day) AS rates FROM weekly_store"
        " WHERE NOT isnan(rate_14_day) GROUP BY ALL ORDER BY indicator, year_week",
        data_dir,
    )["rates"].to_pylist()
    estimates = collect_sorted_rows(approx_rate_quantiles(spark, data_dir))
    for rates, (_, _, count, *quantiles) in zip(exact_rates, estimates, strict=True):
        assert count == len(rates) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.1, 0.5, 0.9, 0.99], quantiles, strict=True):
            assert estimate in rates
            assert (
                sum(rate < estimate for rate in rates) <= (probability + 0.01) * count
            )
            assert (
                sum(rate <= estimate for rate in rates) >= (probability - 0.01) * count
            )
