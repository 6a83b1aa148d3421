"""Streaming jobs that maintain the latest figures, regardless of record arrival order.

The target tables are partitioned, and each batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from epiledger.concurrency import side_by_side
from epiledger.functions.measures import PER_MILLION, per_capita
from epiledger.operators.bundles import ROWS_PER_TASK, BucketingStrategy
from epiledger.operators.changes import upsert_rows
from epiledger.operators.screening import (
    filter_valid_records,
    rejected,
    validate_records,
)
from epiledger.plans.inputs import (
    CASES,
    filter_populated_countries,
    get_latest_readings,
)
from epiledger.plans.vaccination.coverage import coverage_pct
from epiledger.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    WEEKLY,
    TableSpec,
    schema_of,
)
from epiledger.scratch import checkpoint_dataframe
from epiledger.sources.staging import staged
from epiledger.sources.tables import StoredTable
from epiledger.sources.warehouse import Warehouse
from epiledger.streaming.job import StreamJob, batch_partition_value

_PUBLICATION_ORDER = schema_of(snapshot_date=DATE, record_id=BIGINT)

LATEST_FIGURES = TableSpec(
    "live",
    "figures",
    schema_of(WEEKLY.input_schema, _PUBLICATION_ORDER),
    key=WEEKLY.key,
    partition_by="year_week",
)

LATEST_CASES = TableSpec(
    "live",
    "cases",
    schema_of(
        _PUBLICATION_ORDER, country=TEXT, year_week=TEXT, cumulative_count=DOUBLE
    ),
    key=("country", "year_week"),
    partition_by="year_week",
)

REGION_TOTALS = TableSpec(
    "live",
    "region_totals",
    schema_of(
        region=TEXT,
        year_week=TEXT,
        countries=BIGINT,
        cases=DOUBLE,
        cases_per_1000000=DOUBLE,
    ),
    partition_by="year_week",
)

# The shard is a hash of the location.
COVERAGE = TableSpec(
    "live",
    "coverage",
    schema_of(
        location=TEXT,
        reading_date=DATE,
        people_fully_vaccinated=DOUBLE,
        coverage_pct=DOUBLE,
        shard=INT,
    ),
    key=("location", "shard"),
    partition_by="shard",
)


def latest_figures(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert the most recently published record per key, ignoring stale late arrivals."""
    table = warehouse.table(LATEST_FIGURES)

    def upsert_latest(records: DataFrame) -> None:
        with _filter_newer_records(table, records) as newer_df:
            if row_count := newer_df.count():
                # Well-compressed files can make millions of keys look small enough to broadcast.
                updates_df = (
                    newer_df.hint("merge") if row_count > ROWS_PER_TASK else newer_df
                )
                table.upsert(updates_df, check_key=False)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_records(batch_df, WEEKLY)
        writes = [
            lambda: warehouse.set_aside(
                LATEST_FIGURES, batch_partition_value(batch_id), rejected(validated_df)
            ),
            lambda: upsert_latest(filter_valid_records(validated_df)),
        ]
        side_by_side(warehouse.spark, writes)

    return StreamJob(
        feed, process_batch, warehouse.progress_folder("latest_figures"), table
    )


def region_totals(
    feed: DataFrame, countries: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Maintain cases per million by region and week.

    Revisions replace earlier values, which a running sum cannot handle. The latest value per
    country and week is therefore stored in a separate table, and revised weeks are re-aggregated.
    """
    cases_table = warehouse.table(LATEST_CASES)
    totals_table = warehouse.table(REGION_TOTALS)
    regions_df = checkpoint_dataframe(
        filter_populated_countries(countries).select("country", "region", "population")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with _filter_newer_records(cases_table, batch_df) as newer_df:
            if affected_weeks := totals_table.partitions_of(newer_df):
                # Write totals first: until the cases are upserted, a retry finds the same updates.
                revised_df = upsert_rows(
                    cases_table.read(affected_weeks), newer_df, LATEST_CASES.key
                )
                totals_table.replace_partitions(
                    affected_weeks, _compute_regional_totals(revised_df, regions_df)
                )
                cases_table.upsert(newer_df, check_key=False)

    valid_df = filter_valid_records(
        validate_records(feed.filter(col("indicator") == CASES), WEEKLY)
    )
    checkpoint_dir = warehouse.progress_folder("region_totals")
    return StreamJob(
        valid_df.select(*LATEST_CASES.fields),
        process_batch,
        checkpoint_dir,
        totals_table,
    )


def vaccination_coverage(
    vaccinations: DataFrame,
    countries: DataFrame,
    warehouse: Warehouse,
    shards: int = 64,
) -> StreamJob:
    """Maintain each location's latest reading and coverage, with one state row per location.

    ``shards`` must not change for the lifetime of the table.
    """
    table = warehouse.table(COVERAGE)
    locations_df = filter_populated_countries(countries).withColumnRenamed(
        "country", "location"
    )
    populations_df = checkpoint_dataframe(locations_df.select("location", "population"))
    derived_columns = {
        "coverage_pct": coverage_pct(),
        "shard": pmod(F.hash("location"), lit(shards)),
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df.join(populations_df, "location", "left")) as enriched_df:
            table.upsert(enriched_df.withColumns(derived_columns), check_key=False)

    checkpoint_dir = warehouse.progress_folder("vaccination_coverage")
    return StreamJob(
        get_latest_readings(vaccinations),
        process_batch,
        checkpoint_dir,
        table,
        "update",
    )


@contextmanager
def _filter_newer_records(
    table: StoredTable, records: DataFrame
) -> Iterator[DataFrame]:
    """Yield the latest record per key, unless the stored one was published at least as recently."""
    key = table.spec.key
    fields = table.spec.fields
    order_columns = _PUBLICATION_ORDER.names
    stored_df = table.read(table.partitions_of(records))
    candidates_df = records.select(*fields, lit(False).alias("_stored")).unionByName(
        stored_df.select(*key, *order_columns, lit(True).alias("_stored")),
        allowMissingColumns=True,
    )
    latest_df = BucketingStrategy.of(candidates_df, key).latest(
        candidates_df, [*order_columns, "_stored"]
    )
    with staged(latest_df.filter(~col("_stored")).select(*fields)) as newer_df:
        yield newer_df


def _compute_regional_totals(cases: DataFrame, regions: DataFrame) -> DataFrame:
    total_cases = F.sum("cumulative_count")
    return (
        cases.dropna(subset="cumulative_count")
        .join(regions, "country")
        .groupBy("region", "year_week")
        .agg(
            count("*").alias("countries"),
            total_cases.alias("cases"),
            per_capita(total_cases, F.sum("population"), PER_MILLION).alias(
                "cases_per_1000000"
            ),
        )
        .hint("rebalance", "year_week")
    )
