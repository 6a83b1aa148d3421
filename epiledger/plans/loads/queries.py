"""Load and audit queries that run against a data directory.

Queries that write use their own scratch warehouse and do not modify the data directory.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epiledger.operators.bundles import limit_split_size
from epiledger.operators.changes import left_join_with_suffix
from epiledger.operators.cleaning import clean, nans_to_nulls
from epiledger.operators.latest import filter_to_max
from epiledger.plans.dates import FIRST_LOAD_DATE, LAST_LOAD_DATE
from epiledger.plans.inputs import CASES, deduplicate_snapshots
from epiledger.plans.intake.inspection import unpivot_table
from epiledger.plans.loads import audits, history
from epiledger.schemas import COUNTRIES, LOAD_DATE, VACCINATIONS, WEEKLY
from epiledger.scratch import checkpoint_dataframe
from epiledger.sources.datasets import Datasets
from epiledger.sources.jdbc import Database
from epiledger.sources.staging import staged
from epiledger.sources.warehouse import Warehouse

_NEXT_RUN_DATE = LAST_LOAD_DATE + timedelta(days=1)


def join_snapshots_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the latest snapshot to the existing rows on country and week."""
    data = Datasets(spark, data_dir)
    snapshot = clean(filter_to_max(data.feed, "snapshot_date"), WEEKLY)
    return left_join_with_suffix(
        snapshot.select("record_id", *WEEKLY.fields),
        nans_to_nulls(data.store).select(*WEEKLY.fields),
        on=["country", "year_week"],
    )


def scan_previous_load(
    spark: SparkSession, data_dir: str, *, run_date: date = _NEXT_RUN_DATE
) -> DataFrame:
    """Return the rows written by the previous day's load."""
    return audits.get_previous_load(Datasets(spark, data_dir).store, run_date)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, superseded, inserted, updated and unchanged rows per snapshot."""
    data = Datasets(spark, data_dir)
    with limit_split_size(spark):
        return checkpoint_dataframe(audits.count_load_outcomes(data.feed, data.store))


def withdrawn_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing rows that the source no longer sends, which upserts never delete."""
    data = Datasets(spark, data_dir)
    return audits.find_withdrawn_rows(data.feed, data.store)


def null_rule_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows a load would miss or rewrite by checking for nulls instead of comparing values."""
    data = Datasets(spark, data_dir)
    return audits.audit_null_rule(data.feed, data.store)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each record with its validity range."""
    feed = Datasets(spark, data_dir).feed
    return history.rebuild_revisions(feed, Warehouse.scratch(spark)).read()


def archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot archive, attempt to create it again (a no-op), and summarize it."""
    feed = Datasets(spark, data_dir).feed
    warehouse = Warehouse.scratch(spark)
    history.rebuild_archive(feed, warehouse)
    return history.summarize_archive(
        history.create_archive_if_missing(feed, warehouse).read()
    )


def jdbc_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    table: str = "epiledger_weekly",
) -> DataFrame:
    """Write the weekly table over JDBC and read back the case rows using predicate pushdown."""
    database = database or Database.of_session(spark)
    database.write(nans_to_nulls(Datasets(spark, data_dir).store), table, WEEKLY.key)
    columns = [
        "country",
        "year_week",
        "population",
        "note",
        "cumulative_count",
        "updated_at",
    ]
    case_rows = database.read(
        spark, table, [*columns, "indicator"], equals={"indicator": CASES}
    )
    # Filter again in Spark, because a case-insensitive database collation also matches "Cases".
    return case_rows.filter(col("indicator").rlike(rf"\A{CASES}\z")).select(*columns)
