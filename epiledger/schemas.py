"""Schemas and table specifications for the three datasets."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

LOAD_DATE = "updated_at"


def schema_of(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by ``columns``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Schema, key, cleaning rules and storage layout of a table.

    Attributes:
        namespace: Catalog namespace that holds the table.
        name: Name of the table within the namespace.
        schema: Stored columns. Loads populate ``updated_at`` if present.
        key: Primary key columns.
        trimmed: String columns trimmed of leading and trailing whitespace on ingestion.
        decimal_comma: Numeric columns that use a decimal comma in the source, e.g. ``48,5``.
        nan_is_missing: Whether the string ``NaN`` is a missing value rather than a parse error.
        partition_by: Partition column. In a keyed table it must be part of the key, so that an
            update never moves a row to another partition.
        buckets: Number of hash buckets on the key. Mutually exclusive with ``partition_by``.
    """

    namespace: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    trimmed: tuple[str, ...] = ()
    decimal_comma: tuple[str, ...] = ()
    nan_is_missing: bool = False
    partition_by: str | None = None
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.key and self.partition_by and self.partition_by not in self.key:
            raise ValueError(
                f"{self.name} can only be partitioned by one of {self.key}"
            )
        if self.buckets and (self.partition_by or not self.key):
            raise ValueError(
                f"{self.name} needs a key and no partitions to be bucketed"
            )

    @property
    def input_schema(self) -> StructType:
        """The source schema, which excludes the load date."""
        return StructType([field for field in self.schema if field.name != LOAD_DATE])

    @property
    def fields(self) -> list[str]:
        """Names of the source columns."""
        return self.input_schema.names

    @property
    def values(self) -> list[str]:
        """Names of the non-key source columns, which a revision can change."""
        return [name for name in self.fields if name not in self.key]

    def partitioned(self, column: str) -> TableSpec:
        """Return a copy partitioned by ``column``. Upserts rewrite only the affected partitions."""
        return replace(self, partition_by=column)

    def bucketed(self, num_buckets: int) -> TableSpec:
        """Return a copy bucketed by key, so that joins on the key do not shuffle the table.

        Set ``num_buckets`` to match ``spark.sql.shuffle.partitions``.
        """
        return replace(self, buckets=num_buckets)


WEEKLY = TableSpec(
    namespace="counts",
    name="weekly",
    schema=schema_of(
        country=TEXT,
        country_code=TEXT,
        continent=TEXT,
        population=BIGINT,
        indicator=TEXT,
        year_week=TEXT,
        source=TEXT,
        note=TEXT,
        weekly_count=DOUBLE,
        cumulative_count=DOUBLE,
        rate_14_day=DOUBLE,
        updated_at=DATE,
    ),
    key=("country", "year_week", "indicator"),
    trimmed=("country",),
    nan_is_missing=True,
)

_COUNTRY_SCHEMA = schema_of(
    country=TEXT,
    region=TEXT,
    population=BIGINT,
    area_sq_mi=BIGINT,
    pop_density_per_sq_mi=DOUBLE,
    coastline_coastarea_ratio=DOUBLE,
    net_migration=DOUBLE,
    infant_mortality_per_1000_births=DOUBLE,
    gdp__per_capita=DOUBLE,
    literacy=DOUBLE,
    phones_per_1000=DOUBLE,
    arable=DOUBLE,
    crops=DOUBLE,
    other=DOUBLE,
    climate=TEXT,
    birthrate=DOUBLE,
    deathrate=DOUBLE,
    agriculture=DOUBLE,
    industry=DOUBLE,
    service=DOUBLE,
    updated_at=DATE,
)

COUNTRIES = TableSpec(
    namespace="geography",
    name="countries",
    schema=_COUNTRY_SCHEMA,
    key=("country",),
    trimmed=("country",),
    decimal_comma=tuple(
        field.name
        for field in _COUNTRY_SCHEMA
        if field.dataType == DOUBLE and field.name != "gdp__per_capita"
    ),
)

VACCINATIONS = TableSpec(
    namespace="counts",
    name="vaccinations",
    schema=schema_of(
        iso_code=TEXT,
        location=TEXT,
        date=DATE,
        total_vaccinations=DOUBLE,
        people_vaccinated=DOUBLE,
        people_fully_vaccinated=DOUBLE,
        total_boosters=DOUBLE,
        note=TEXT,
    ),
    key=("iso_code", "location", "date"),
)

NUMERIC_ATTRIBUTES = tuple(
    field.name for field in _COUNTRY_SCHEMA if field.dataType in (BIGINT, DOUBLE)
)

# Fetched snapshots of the weekly feed. record_id orders the records within a snapshot.
FEED_SCHEMA = schema_of(
    schema_of(record_id=BIGINT, snapshot_date=DATE, landed_at=TIMESTAMP),
    WEEKLY.input_schema,
)

# The country file's schema as inferred by a CSV reader: decimal-comma numbers are still strings.
SHEET_SCHEMA = schema_of(
    line_id=BIGINT,
    **{
        field.name: TEXT if field.name in COUNTRIES.decimal_comma else field.dataType
        for field in COUNTRIES.input_schema
    },
)

# Downloads, one row per file. The body is null if the download failed.
DOCUMENT_SCHEMA = schema_of(
    file_id=BIGINT, file_name=TEXT, landed_at=TIMESTAMP, body=TEXT
)
