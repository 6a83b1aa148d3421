"""Read-only audits of how the daily loads affect the weekly table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_sub,
    lit,
    when,
)

from epiledger.functions.columns import any_of
from epiledger.operators.changes import INSERT, UPDATE, classify_changes
from epiledger.operators.cleaning import clean, nans_to_nulls
from epiledger.operators.latest import max_subquery
from epiledger.operators.screening import EMPTY_FILE, FAILED_DOWNLOAD, validate_records
from epiledger.plans.inputs import CASES
from epiledger.plans.loads.daily import (
    REWRITTEN_WEEKS,
    final_records,
    successive_outcomes,
)
from epiledger.schemas import LOAD_DATE, WEEKLY
from epiledger.sources.csv_documents import UNEXPECTED_HEADER, WRONG_FIELD_COUNT
from epiledger.sources.json_documents import NOT_A_JSON_ARRAY
from epiledger.sources.warehouse import Warehouse

# Summary labels for quarantine reject reasons. Unmapped reasons are reported as is.
_REJECT_REASON_LABELS = {
    FAILED_DOWNLOAD: EMPTY_FILE,
    NOT_A_JSON_ARRAY: "bad_json",
    UNEXPECTED_HEADER: "bad_header",
    WRONG_FIELD_COUNT: "field_count",
}


def get_previous_load(existing: DataFrame, run_date: date) -> DataFrame:
    """Return the feed columns of the rows loaded the day before ``run_date``."""
    previous_load = existing.filter(col(LOAD_DATE) == run_date - timedelta(days=1))
    return nans_to_nulls(previous_load).select(*WEEKLY.fields)


def count_load_outcomes(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Count rejected, superseded, inserted, updated and unchanged rows per snapshot.

    For a large feed, materialize within :func:`epiledger.operators.bundles.limit_split_size`.
    """
    change_type = col("change_type")
    outcome_counts = (
        successive_outcomes(feed, existing)
        .groupBy(col(LOAD_DATE).alias("snapshot_date"))
        .agg(
            count_if(change_type == INSERT).alias("inserted"),
            count_if(change_type == UPDATE).alias("updated"),
            count_if(change_type.isNull()).alias("unchanged"),
        )
    )
    input_counts = (
        validate_records(feed, WEEKLY)
        .groupBy("snapshot_date")
        .agg(count("*").alias("rows_read"), count("reject_reason").alias("rejected"))
    )
    outcome_cols = ["inserted", "updated", "unchanged"]
    superseded = (
        col("rows_read") - col("rejected") - sum(col(name) for name in outcome_cols)
    )
    return (
        input_counts.join(outcome_counts, "snapshot_date", "left")
        .fillna(0, outcome_cols)
        .select(*input_counts.columns, superseded.alias("superseded"), *outcome_cols)
    )


def summarize_changes_by_week(warehouse: Warehouse) -> DataFrame:
    """Summarize rows, cases and daily load changes for each partition of the weekly table."""
    cases = F.sum(when(col("indicator") == CASES, col("weekly_count"))).alias(
        "weekly_cases"
    )
    rows_by_week = warehouse.table(WEEKLY).read().groupBy("year_week")
    changes_by_week = warehouse.table(REWRITTEN_WEEKS).read().groupBy("year_week")
    change_totals = [F.sum(name).alias(name) for name in ("inserted", "updated")]
    return (
        rows_by_week.agg(count("*").alias("row_count"), cases)
        .join(changes_by_week.agg(*change_totals), "year_week", "left")
        .withColumn("rewritten", col("inserted").isNotNull())
        .fillna(0, ["inserted", "updated"])
        .select(
            "year_week", "row_count", "inserted", "updated", "rewritten", "weekly_cases"
        )
    )


def count_rejects(quarantine: DataFrame) -> DataFrame:
    """Count ``rejected`` files or records, and the distinct files affected, per reject reason."""
    reason = col("reject_reason")
    labels = create_map(
        *[lit(text) for pair in _REJECT_REASON_LABELS.items() for text in pair]
    )
    return quarantine.groupBy(
        coalesce(labels[reason], reason).alias("reason"),
        when(col("position").isNull(), "file").otherwise("record").alias("unit"),
    ).agg(count("*").alias("rejected"), count_distinct("file_id").alias("file_count"))


def find_withdrawn_rows(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return existing rows missing from the latest snapshot, with their ``last_seen`` date."""
    feed_by_key = clean(feed, WEEKLY).groupBy(*WEEKLY.key)
    last_seen = col("last_seen")
    return (
        nans_to_nulls(existing)
        .join(
            feed_by_key.agg(F.max("snapshot_date").alias("last_seen")),
            list(WEEKLY.key),
            "left",
        )
        .filter(last_seen.isNull() | (last_seen < max_subquery(feed, "snapshot_date")))
        .select(*WEEKLY.key, "cumulative_count", LOAD_DATE, "last_seen")
    )


def audit_null_rule(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Evaluate a null-based change detection heuristic on the earliest snapshot, per week.

    Instead of comparing values, the heuristic joins the snapshot to the previous day's rows on
    country and week, and writes every joined row that contains a null. ``missed`` counts undetected
    revisions to complete rows, and ``needless`` counts writes of unchanged rows with a null.
    """
    run_date = feed.agg(F.min("snapshot_date")).scalar()
    existing = nans_to_nulls(existing)
    has_null = any_of(col(name).isNull() for name in WEEKLY.values)
    baseline = (
        existing.filter(col(LOAD_DATE) == date_sub(run_date, 1))
        .groupBy("country", "year_week")
        .agg(bool_or(has_null).alias("baseline_has_null"))
    )
    incoming = final_records(feed.filter(col("snapshot_date") == run_date))
    is_flagged = has_null | coalesce("baseline_has_null", lit(True))
    is_changed = col("change_type").isNotNull()
    return (
        classify_changes(incoming, existing, WEEKLY.key, WEEKLY.values)
        .join(baseline, ["country", "year_week"], "left")
        .groupBy("year_week")
        .agg(
            count("*").alias("key_count"),
            count_if(is_flagged).alias("sent"),
            count_if(is_changed).alias("changed"),
            count_if(is_changed & ~is_flagged).alias("missed"),
            count_if(is_flagged & ~is_changed).alias("needless"),
        )
    )
