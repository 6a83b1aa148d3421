"""Builders for small test DataFrames. All countries and values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiledger.functions.weeks import date_to_week_label
from epiledger.schemas import (
    COUNTRIES,
    DOCUMENT_SCHEMA,
    FEED_SCHEMA,
    VACCINATIONS,
    WEEKLY,
)

NAN = float("nan")
NBSP = "\N{NO-BREAK SPACE}"

STORED_ON = date(2023, 10, 20)
DAY_1 = date(2023, 10, 21)
DAY_2 = date(2023, 10, 22)
DAY_3 = date(2023, 10, 24)

COUNTRY_HEADER = (
    "Country,Region,Population,Area (sq. mi.),Pop. Density (per sq. mi.),"
    "Coastline (coast/area ratio),Net migration,Infant mortality (per 1000 births),"
    "GDP ($ per capita),Literacy (%),Phones (per 1000),Arable (%),Crops (%),Other (%),"
    "Climate,Birthrate,Deathrate,Agriculture,Industry,Service"
)


def create_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from records, filling missing fields with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_week_labels(start_date: date, num_weeks: int) -> list[str]:
    return [
        date_to_week_label(start_date + timedelta(weeks=offset))
        for offset in range(num_weeks)
    ]


def make_stored_row(
    country: str, total: float | None = None, week: str = "2020-31", **fields
) -> dict:
    row = {
        "country": country,
        "year_week": week,
        "indicator": "cases",
        "cumulative_count": total,
    }
    return {**row, "updated_at": STORED_ON, **fields}


def make_feed_row(
    record_id: int,
    snapshot_date: date,
    country: str | None,
    total: float | None,
    **fields,
) -> dict:
    landed_at = datetime(
        snapshot_date.year, snapshot_date.month, snapshot_date.day, 23, 58
    )
    metadata = {
        "record_id": record_id,
        "snapshot_date": snapshot_date,
        "landed_at": landed_at,
    }
    return {**metadata, **make_stored_row(country, total, **fields)}


def store(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, WEEKLY.schema, rows)


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, FEED_SCHEMA, rows)


def countries(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, COUNTRIES.schema, rows)


def make_vaccination_row(
    location: str | None,
    reading_date: date | None,
    fully_vaccinated: float | None,
    **fields,
) -> dict:
    return {
        "location": location,
        "date": reading_date,
        "people_fully_vaccinated": fully_vaccinated,
        **fields,
    }


def vaccinations(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, VACCINATIONS.schema, rows)


def make_document_rows(bodies: Iterable[str | None], first_id: int = 1) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": f"file-{file_id}",
            "landed_at": datetime(2020, 9, 7),
            "body": body,
        }
        for file_id, body in enumerate(bodies, start=first_id)
    ]


def documents(spark: SparkSession, *bodies: str | None) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, make_document_rows(bodies))
