"""Queries that run individual parsing and cleaning steps against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epiledger.operators.cleaning import clean, with_updated_at
from epiledger.operators.latest import filter_to_max
from epiledger.plans.dates import LAST_LOAD_DATE
from epiledger.plans.inputs import clean_country_rows
from epiledger.plans.intake import inspection
from epiledger.schemas import COUNTRIES, VACCINATIONS, WEEKLY
from epiledger.sources.csv_inference import parse_with_inferred_types
from epiledger.sources.datasets import Datasets
from epiledger.sources.warehouse import Warehouse


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON downloads into typed, uncleaned records with their file and position."""
    return inspection.scan_downloads(
        Datasets(spark, data_dir).feed_files, Warehouse.scratch(spark)
    )


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the country CSV downloads, matching columns by header and inferring their types."""
    return parse_with_inferred_types(Datasets(spark, data_dir).country_files)


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of each decimal-comma cell in the country file."""
    return inspection.parse_decimal_comma_cells(Datasets(spark, data_dir).sheet)


def trim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw country name in the feed with its trimmed form."""
    return inspection.count_name_variants(Datasets(spark, data_dir).feed)


def clean_table(
    spark: SparkSession, data_dir: str, *, run_date: date = LAST_LOAD_DATE
) -> DataFrame:
    """Apply all cleaning steps to every row of the country file."""
    return clean_country_rows(Datasets(spark, data_dir).sheet, run_date)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw snapshot without the ingestion metadata columns."""
    return filter_to_max(Datasets(spark, data_dir).feed, "snapshot_date").select(
        *WEEKLY.fields
    )


def stamp_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the latest snapshot to match the weekly schema, using its date as the load date."""
    feed = Datasets(spark, data_dir).feed
    run_date = feed.agg(F.max("snapshot_date")).first()[0]
    snapshot = feed.filter(col("snapshot_date") == run_date).select(*WEEKLY.fields)
    return with_updated_at(clean(snapshot, WEEKLY), run_date)
