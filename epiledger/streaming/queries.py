"""Run each streaming job to completion on a dataset directory, using a temporary warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epiledger.plans.inputs import get_current_countries
from epiledger.sources.datasets import Datasets
from epiledger.sources.warehouse import Warehouse
from epiledger.streaming import arrivals, downloads, figures, snapshots
from epiledger.streaming.replay import by_arrival, by_snapshot, replay


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each cumulative count that a new snapshot revised by more than 10%."""
    job_factory = partial(snapshots.revision_alerts, warehouse=Warehouse.scratch(spark))
    return (
        replay(Datasets(spark, data_dir).feed, by_snapshot(), job_factory)
        .read()
        .drop("load_id")
    )


def stream_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently published record per key from an out-of-order feed."""
    feed = Datasets(spark, data_dir).feed
    job_factory = partial(figures.latest_figures, warehouse=Warehouse.scratch(spark))
    return replay(feed, by_arrival(feed), job_factory).read()


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct records per arrival hour, and how many were late or missing a key."""
    feed = Datasets(spark, data_dir).feed
    job_factory = partial(arrivals.arrival_monitor, warehouse=Warehouse.scratch(spark))
    return replay(feed, by_arrival(feed), job_factory).read()


def stream_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases per million by region and week, with revisions replacing earlier values."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    countries = get_current_countries(datasets.sheet)
    return (
        figures.region_totals(datasets.stream("weekly_feed"), countries, warehouse)
        .run()
        .read()
    )


def stream_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest vaccination coverage per location, handling late or duplicate readings."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    readings = datasets.stream("vaccinations")
    countries = get_current_countries(datasets.sheet)
    return (
        figures.vaccination_coverage(readings, countries, warehouse)
        .run()
        .read()
        .drop("shard")
    )


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion status and record count of each JSON download."""
    documents = Datasets(spark, data_dir).stream("feed_files")
    job = downloads.ingest_downloads(documents, Warehouse.scratch(spark))
    return job.run().read().drop("load_id")
