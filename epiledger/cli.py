"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from epiledger.operators.constraints import ConstraintError
from epiledger.plans.dates import REPORT_DAY
from epiledger.plans.loads import daily, full, late
from epiledger.plans.quality.keys import check_incoming
from epiledger.plans.reports.publishing import publish_reports
from epiledger.plans.reports.view import define_cases_view
from epiledger.registry import Query, get_all_queries
from epiledger.schemas import (
    COUNTRIES,
    FEED_SCHEMA,
    LOAD_DATE,
    VACCINATIONS,
    WEEKLY,
    TableSpec,
)
from epiledger.session import build_session
from epiledger.sources import files
from epiledger.sources.datasets import Datasets
from epiledger.sources.jdbc import Database
from epiledger.sources.json_documents import json_records
from epiledger.sources.staging import staged
from epiledger.sources.warehouse import Warehouse
from epiledger.streaming import arrivals, downloads, figures, snapshots
from epiledger.streaming.job import StreamJob

_TABLE_SPECS = {spec.name: spec for spec in (WEEKLY, COUNTRIES, VACCINATIONS)}

_FEED_STREAM_JOBS = {
    "incremental-load": snapshots.incremental_load,
    "revision-alerts": snapshots.revision_alerts,
    "latest-figures": figures.latest_figures,
    "arrival-monitor": arrivals.arrival_monitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if the input is rejected or a table is missing."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("epiledger").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ConstraintError, daily.StaleSnapshotError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _list(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: Namespace) -> None:
    """Run a built-in query on a folder of Parquet datasets."""
    query = get_all_queries()[options.name]
    kwargs = _parse_query_kwargs(query, options.set)
    _output_result(
        query(build_session(options.master), options.data, **kwargs), options
    )


def _sql(options: Namespace) -> None:
    """Run a SQL query over the stored tables and the cases view."""
    warehouse = _open_warehouse(options)
    warehouse.register_all()
    if warehouse.table(WEEKLY).exists() and warehouse.table(COUNTRIES).exists():
        define_cases_view(warehouse, options.scope)
    _output_result(warehouse.spark.sql(options.statement), options)


def _check(options: Namespace) -> None:
    """Fail if an incoming dataset violates its primary key constraint."""
    datasets = Datasets(build_session(options.master), options.data)
    check_incoming(datasets.feed, datasets.sheet, datasets.vaccinations).require(
        *options.only
    )


def _initial_load(options: Namespace) -> None:
    """Overwrite the weekly and country tables from JSON and CSV downloads."""
    warehouse = _open_warehouse(options)
    summaries = full.initial_load(
        _read_feed(options, warehouse),
        files.read_documents(warehouse.spark, options.countries),
        warehouse,
        options.run_date,
        reset=options.reset,
        layout=replace(
            WEEKLY, partition_by=options.partition_by, buckets=options.buckets
        ),
        max_rejected_share=options.max_rejected_share,
    )
    print(summaries)


def _vaccination_load(options: Namespace) -> None:
    """Overwrite the vaccination table from CSV downloads."""
    warehouse = _open_warehouse(options)
    threshold = options.max_rejected_share
    documents = files.read_documents(warehouse.spark, options.files)
    print(full.load_vaccinations(documents, warehouse, max_rejected_share=threshold))


def _table_load(options: Namespace) -> None:
    """Overwrite an arbitrary table from CSV or JSON files, inferring its schema."""
    warehouse = _open_warehouse(options)
    threshold = options.max_rejected_share
    target = (options.namespace, options.table)
    cleaning_kwargs = {"trimmed": options.trim, "decimal_comma": options.decimal_comma}
    if options.format == "csv":
        documents = files.read_documents(warehouse.spark, options.files)
        load_kwargs = {
            **cleaning_kwargs,
            "dates": True,
            "max_rejected_share": threshold,
        }
        _, summary = full.load_by_header(
            documents, options.key, warehouse, *target, **load_kwargs
        )
        print(summary)
        return
    if options.format == "large-csv":
        df = files.read_csv(warehouse.spark, options.files)
    else:
        df = files.read_json(
            warehouse.spark, options.files, lines=options.format == "jsonl"
        )
    spec = full.spec_for(df, *target, options.key, **cleaning_kwargs)
    print(full.replace_tables([(spec, df)], warehouse, max_rejected_share=threshold))


def _daily_load(options: Namespace) -> None:
    """Upsert new and changed rows from a daily JSON snapshot."""
    warehouse = _open_warehouse(options)
    snapshot = json_records(_read_feed(options, warehouse), WEEKLY.fields)
    order_by = ["file_name", "file_id", "position"]
    threshold = options.max_rejected_share
    with staged(snapshot) as staged_df:
        print(
            daily.daily_load(
                staged_df, warehouse, options.run_date, order_by, threshold
            )
        )


def _catch_up(options: Namespace) -> None:
    """Backfill the weekly table with all unprocessed snapshots from a Parquet feed."""
    warehouse = _open_warehouse(options)
    feed = warehouse.spark.read.schema(FEED_SCHEMA).parquet(options.feed)
    if late_count := late.quarantine_new_late_rows(feed, warehouse):
        print(f"Late rows sent to the quarantine: {late_count}")
    for summary in daily.catch_up(feed, warehouse):
        print(summary)


def _reports(options: Namespace) -> None:
    """Create the cases view, then write and display the five reports."""
    for name, table in publish_reports(_open_warehouse(options), options.day).items():
        print(name)
        table.read().show(truncate=40)


def _stream(options: Namespace) -> None:
    """Run a streaming job on files arriving in a landing folder."""
    _build_stream_job(options, _open_warehouse(options)).run(options.every)


def _publish(options: Namespace) -> None:
    """Export a stored table to a relational database, or upsert only its recent changes."""
    spec = _TABLE_SPECS[options.table]
    df = _stored(_open_warehouse(options), spec)
    database = Database(options.url)
    target = options.target or spec.name
    if options.changed_since:
        database.upsert(
            df.filter(df[LOAD_DATE] >= options.changed_since), target, spec.key
        )
    else:
        database.write(df, target, spec.key, options.mode, options.constraints)


def _superseded(options: Namespace) -> None:
    """List superseded table folders for a retention job to delete."""
    for table in _open_warehouse(options).tables():
        for folder in table.superseded_folders():
            print(folder)


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.explain:
        result.explain("formatted")
    elif options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=40)


def _parse_query_kwargs(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into kwargs, matching each default's type (date or string)."""
    defaults = query.__kwdefaults__ or {}
    allowed_names = [
        name for name, default in defaults.items() if isinstance(default, date | str)
    ]
    kwargs = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in allowed_names:
            raise SystemExit(
                f"{query.__name__} has no setting {name!r}, only {allowed_names}"
            )
        kwargs[name] = (
            date.fromisoformat(value) if isinstance(defaults[name], date) else value
        )
    return kwargs


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse, options.prefix)


def _read_feed(options: Namespace, warehouse: Warehouse) -> DataFrame:
    reader = files.read_json_lines if options.json_lines else files.read_documents
    return reader(warehouse.spark, options.feed)


def _stored(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    table = warehouse.table(spec)
    table.register()
    return table.read()


def _build_stream_job(options: Namespace, warehouse: Warehouse) -> StreamJob:
    spark = warehouse.spark
    landing_dir = options.landing
    if options.job == "downloads":
        return downloads.ingest_downloads(
            files.stream_documents(spark, landing_dir), warehouse
        )
    if options.job == "vaccination-coverage":
        vaccinations = files.stream_parquet(spark, landing_dir, VACCINATIONS.schema)
        return figures.vaccination_coverage(
            vaccinations, _stored(warehouse, COUNTRIES), warehouse
        )
    feed = files.stream_parquet(spark, landing_dir, FEED_SCHEMA)
    if options.job == "region-totals":
        return figures.region_totals(feed, _stored(warehouse, COUNTRIES), warehouse)
    return _FEED_STREAM_JOBS[options.job](feed, warehouse)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="epiledger")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--prefix", default="", help="prefix of the namespaces in the catalog"
    )
    feed_args = ArgumentParser(add_help=False)
    feed_args.add_argument("--feed", required=True, help="JSON file or folder")
    feed_args.add_argument(
        "--json-lines", action="store_true", help="one record per line, any size"
    )
    feed_args.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    quality_args = ArgumentParser(add_help=False)
    quality_args.add_argument(
        "--max-rejected-share",
        type=float,
        default=0.5,
        help="refuse the input above this share",
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--out", help="new folder for the whole result, instead of a preview"
    )
    output_args.add_argument(
        "--explain", action="store_true", help="show the plan instead"
    )

    add_command("list", _list)

    query = add_command("query", _query, output_args)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("--data", required=True, help="folder of the Parquet datasets")
    query.add_argument("--set", nargs="+", default=[], help="such as as_of=2022-06-30")

    sql = add_command("sql", _sql, warehouse_args, output_args)
    sql.add_argument("statement")
    sql.add_argument(
        "--scope", choices=["all", "latest_load"], default="all", help="of the view"
    )

    check = add_command("check", _check)
    check.add_argument("--data", required=True, help="folder of the Parquet datasets")
    check.add_argument(
        "--only",
        nargs="+",
        default=[],
        choices=["weekly_feed", "country_sheet", "vaccinations"],
    )

    initial = add_command(
        "initial-load", _initial_load, warehouse_args, feed_args, quality_args
    )
    initial.add_argument("--countries", required=True, help="CSV file or folder")
    initial.add_argument(
        "--reset", action="store_true", help="drop the namespaces first"
    )
    layout = initial.add_mutually_exclusive_group()
    layout.add_argument(
        "--partition-by", choices=["year_week"], help="keep a folder per week"
    )
    layout.add_argument("--buckets", type=int, help="hash the weekly rows by their key")

    vaccination = add_command(
        "vaccination-load", _vaccination_load, warehouse_args, quality_args
    )
    vaccination.add_argument("--files", required=True, help="CSV file or folder")

    table = add_command("table-load", _table_load, warehouse_args, quality_args)
    table.add_argument("namespace")
    table.add_argument("table")
    table.add_argument("--files", required=True, help="file or folder")
    table.add_argument(
        "--format", choices=["csv", "large-csv", "json", "jsonl"], default="csv"
    )
    table.add_argument("--key", nargs="+", required=True, metavar="COLUMN")
    table.add_argument("--trim", nargs="+", default=[], metavar="COLUMN")
    table.add_argument("--decimal-comma", nargs="+", default=[], metavar="COLUMN")

    add_command("daily-load", _daily_load, warehouse_args, feed_args, quality_args)

    catch_up = add_command("catch-up", _catch_up, warehouse_args)
    catch_up.add_argument(
        "--feed", required=True, help="Parquet file or folder of snapshots"
    )

    reports = add_command("reports", _reports, warehouse_args)
    reports.add_argument("--day", type=date.fromisoformat, default=REPORT_DAY)

    stream = add_command("stream", _stream, warehouse_args)
    stream.add_argument(
        "job",
        choices=[
            *_FEED_STREAM_JOBS,
            "region-totals",
            "vaccination-coverage",
            "downloads",
        ],
    )
    stream.add_argument("--landing", required=True, help="folder in which files appear")
    stream.add_argument(
        "--every", help="keep running and look this often, such as '10 minutes'"
    )

    publish = add_command("publish", _publish, warehouse_args)
    publish.add_argument("table", choices=_TABLE_SPECS)
    publish.add_argument("--url", required=True, help="JDBC address")
    publish.add_argument(
        "--target", help="name in the database, if not the table's own"
    )
    publish.add_argument(
        "--constraints", action="store_true", help="declare the key and NOT NULL"
    )
    write_mode = publish.add_mutually_exclusive_group()
    write_mode.add_argument(
        "--mode", choices=["replace", "append", "fail"], default="replace"
    )
    write_mode.add_argument(
        "--changed-since", type=date.fromisoformat, help="upsert from this day on"
    )

    add_command("superseded", _superseded, warehouse_args)
    return parser
