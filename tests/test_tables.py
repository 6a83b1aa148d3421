"""Tests for stored tables: write modes, upserts, partitioning and write atomicity."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from epiledger.operators.constraints import ConstraintError
from epiledger.schemas import INT, TEXT, TableSpec, schema_of
from epiledger.sources import catalog, filesystem
from epiledger.sources.tables import TableExistsError
from epiledger.sources.warehouse import Warehouse
from tests.builders import DAY_1, DAY_2, create_df, collect_sorted_rows

UNPARTITIONED_SPEC = TableSpec(
    "shop", "stock", schema_of(week=TEXT, item=INT, amount=INT), ("week", "item")
)
PARTITIONED_SPEC = UNPARTITIONED_SPEC.partitioned("week")

parametrize_layouts = pytest.mark.parametrize(
    "spec",
    [UNPARTITIONED_SPEC, PARTITIONED_SPEC, UNPARTITIONED_SPEC.bucketed(3)],
    ids=["plain", "by_week", "bucketed"],
)


def stock(spark, *rows):
    return create_df(spark, UNPARTITIONED_SPEC.schema, rows)


def read_table_rows(table) -> list[tuple]:
    """Return the table's sorted rows, asserting that reads by path and by catalog name match."""
    rows = collect_sorted_rows(table.read())
    assert (
        collect_sorted_rows(table.spark.table(table.name), *UNPARTITIONED_SPEC.fields)
        == rows
    )
    return rows


@parametrize_layouts
def test_write_modes(spark, warehouse, spec):
    table = warehouse.table(spec)
    assert not table.exists() and table.read().isEmpty()
    table.create()
    assert table.exists() and read_table_rows(table) == []

    table.write(stock(spark, ("a", 1, 1), ("gone", 1, 1)))
    table.write(stock(spark, ("a", 2, 2)), "replace")
    table.write(stock(spark, ("a", 3, 3), ("b", 4, 4)), "append")
    table.create()
    with pytest.raises(TableExistsError):
        table.write(stock(spark, ("c", 5, 5)), "fail")
    assert read_table_rows(table) == [("a", 2, 2), ("a", 3, 3), ("b", 4, 4)]


@parametrize_layouts
def test_upsert_overwrites_with_nulls_and_preserves_unmatched_rows(
    spark, warehouse, spec
):
    table = warehouse.table(spec)
    table.write(stock(spark, ("a", 1, 1), ("a", 2, 2), ("b", 1, 3)))
    for _ in range(2):
        table.upsert(
            stock(spark, ("a", 1, None), ("c", 1, 4)).select("amount", "item", "week")
        )
        assert read_table_rows(table) == [
            ("a", 1, None),
            ("a", 2, 2),
            ("b", 1, 3),
            ("c", 1, 4),
        ]


@pytest.mark.parametrize("rows", [[("a", 1, 2), ("a", 1, 3)], [(None, 1, 2)]])
def test_upsert_rejects_duplicate_or_null_keys(spark, warehouse, rows):
    table = warehouse.table(UNPARTITIONED_SPEC)
    with pytest.raises(ConstraintError):
        table.upsert(stock(spark, *rows))
    assert not table.exists()


@parametrize_layouts
def test_failed_write_leaves_table_unchanged(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.write(stock(spark, ("a", 0, 0)), applied_through=DAY_1)
    amount_col = (
        when(col("id") == 3, raise_error("stopped")).otherwise(1).alias("amount")
    )
    failing_df = spark.range(4, numPartitions=4).select(
        lit("a").alias("week"), col("id").alias("item"), amount_col
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, applied_through=DAY_2)
    assert (read_table_rows(table), table.applied_through()) == ([("a", 0, 0)], DAY_1)
    assert table.superseded_folders() == []

    table.upsert(stock(spark, ("a", 1, 1)), applied_through=DAY_2)
    assert (read_table_rows(table), table.applied_through()) == (
        [("a", 0, 0), ("a", 1, 1)],
        DAY_2,
    )


@parametrize_layouts
def test_append_can_be_retried_after_failure_before_commit(
    spark, warehouse, spec, monkeypatch
):
    table = warehouse.table(spec)
    table.write(stock(spark, ("a", 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(filesystem, "create_text")
        table.write(stock(spark, ("a", 2, 2)), "append")
    assert read_table_rows(table) == [("a", 1, 1)]
    table.write(stock(spark, ("a", 2, 2)), "append")
    assert read_table_rows(table) == [("a", 1, 1), ("a", 2, 2)]


@parametrize_layouts
def test_table_stays_in_catalog_during_rewrite(spark, warehouse, spec, monkeypatch):
    table = warehouse.table(spec)
    table.write(stock(spark, ("a", 1, 1), ("b", 1, 1)))
    monkeypatch.delattr(catalog, "register_table")
    table.upsert(stock(spark, ("a", 1, 2)))
    table.mark_applied(DAY_1)
    table.write(stock(spark, ("a", 1, 3), ("c", 1, 3)))
    assert read_table_rows(table) == [("a", 1, 3), ("c", 1, 3)]


@parametrize_layouts
def test_register_refreshes_stale_catalog_entry(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.write(stock(spark, ("a", 1, 1), ("b", 1, 1)))
    other_catalog_table = Warehouse(
        spark, warehouse.root, prefix=f"other_{warehouse.prefix}"
    ).table(spec)
    other_catalog_table.write(stock(spark, ("a", 1, 2)))
    other_catalog_table.upsert(stock(spark, ("c", 1, 3)))
    table.register()
    assert read_table_rows(table) == [("a", 1, 2), ("c", 1, 3)]


def test_concurrent_write_conflict_raises_instead_of_losing_update(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)

    def merge_with_concurrent_write(_, updates_df):
        table.write(stock(spark, ("fast", 1, 1)))
        return updates_df

    with pytest.raises(FileExistsError):
        table.merge(stock(spark, ("slow", 1, 1)), merge_with_concurrent_write)
    assert read_table_rows(table) == [("fast", 1, 1)]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.table(PARTITIONED_SPEC).write(stock(spark, ("a", 1, 1), ("b", 1, 1)))
    # Partitioning is stored with the table, so later writers do not need to specify it.
    table = warehouse.table(UNPARTITIONED_SPEC)
    files_before = set(table.read().inputFiles())
    table.upsert(stock(spark, ("b", 1, 2)))
    files_after = set(table.read().inputFiles())

    assert [Path(file).parent.name for file in files_before & files_after] == ["week=a"]
    replaced_dirs = {
        Path(urlparse(file).path).parent for file in files_before - files_after
    }
    assert {
        Path(urlparse(folder).path) for folder in table.superseded_folders()
    } == replaced_dirs


def test_partition_values_support_arbitrary_strings(spark, warehouse):
    weeks = [
        "",
        " ",
        "007",
        "a/b=%",
        "報",
        "x" * 999,
        "__HIVE_DEFAULT_PARTITION__",
        "2020-31",
    ]
    table = warehouse.table(PARTITIONED_SPEC)
    table.write(stock(spark, *[(week, 1, 1) for week in weeks]))
    table.upsert(stock(spark, (" ", 1, 2)))
    assert collect_sorted_rows(table.read()) == [
        (week, 1, 2 if week == " " else 1) for week in sorted(weeks)
    ]


def test_keyed_table_rejects_non_key_partition_column():
    with pytest.raises(ValueError, match="can only be partitioned"):
        UNPARTITIONED_SPEC.partitioned("amount")


def test_replayed_batch_overwrites_its_partition(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    for week, rows in [("a", [(1, 1)]), ("b", [(2, 2)]), ("b", [(3, 3)]), ("a", [])]:
        table.replace_partition(week, create_df(spark, "item int, amount int", rows))
    assert read_table_rows(table) == [("b", 3, 3)]


@parametrize_layouts
def test_register_all_restores_table_in_new_catalog(spark, warehouse, spec):
    warehouse.table(spec).write(stock(spark, ("a", 1, 1)), applied_through=DAY_1)
    reopened_warehouse = Warehouse(
        spark, warehouse.root, prefix=f"again_{warehouse.prefix}"
    )
    reopened_warehouse.register_all()
    (table,) = reopened_warehouse.tables()
    assert table.spec == spec
    assert (read_table_rows(table), table.applied_through()) == ([("a", 1, 1)], DAY_1)


@parametrize_layouts
def test_namespace_reset_drops_tables_but_keeps_files(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.write(stock(spark, ("a", 1, 1)), applied_through=DAY_1)
    warehouse.create_namespace(spec.namespace, reset=True)
    warehouse.register_all()

    assert not table.exists() and not spark.catalog.tableExists(table.name)
    assert table.read().isEmpty() and table.applied_through() is None
    assert spark.read.parquet(*table.superseded_folders()).count() == 1
    table.upsert(stock(spark, ("b", 2, 2)))
    assert read_table_rows(table) == [("b", 2, 2)]


def test_preexisting_managed_tables_are_never_dropped(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="by hand"):
        warehouse.create_namespace(UNPARTITIONED_SPEC.namespace, reset=True)
    with pytest.raises(ValueError, match="by hand"):
        table.write(stock(spark))
    assert spark.table(table.name).count() == 3
