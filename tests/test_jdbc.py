"""Tests for JDBC reads and writes, using an embedded database and synthetic rows."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from epiledger.operators.constraints import ConstraintError
from epiledger.plans.loads import queries, sql
from epiledger.sources.jdbc import Database
from epiledger.sources.tables import TableExistsError
from tests.builders import feed, create_df, store, collect_sorted_rows

STOCK_SCHEMA = "name string, amount int"


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)


def execute(spark, database, *statements):
    with database.connect(spark) as session:
        session.execute(*statements)


def stock(spark, database):
    return collect_sorted_rows(database.read(spark, "t", ["name", "amount"]))


def test_read_filters_by_exact_match_and_preserves_long_text(spark, database):
    kinds = ["it's_1%", "it's_1% ", "it'sx1%", "it's_1", "IT'S_1%", None]
    rows = [(n, kind, "報" * 70_000) for n, kind in enumerate(kinds)]
    database.write(
        create_df(spark, "id int, kind string, note string", rows), "t", ["id"]
    )
    filtered_df = database.read(spark, "t", ["id", "note"], equals={"kind": kinds[0]})
    assert filtered_df.collect() == [(0, "報" * 70_000)]


def test_write_modes(spark, database):
    database.write(spark.range(9), "t", ["id"], "fail")
    database.write(spark.range(2), "t", ["id"], "replace")
    database.write(spark.range(1), "t", ["id"], "append")
    with pytest.raises(TableExistsError):
        database.write(spark.range(5), "t", ["id"], "fail")
    assert collect_sorted_rows(database.read(spark, "t", ["id"])) == [(0,), (0,), (1,)]


def test_write_leaves_no_duplicates_after_task_retry(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, options):
        if mode == "append":
            monkeypatch.undo()
            original_jdbc(writer, url, table, mode, options)
        original_jdbc(writer, url, table, mode, options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database.write(spark.range(2), "t", ["id"])
    assert DataFrameWriter.jdbc is original_jdbc
    assert collect_sorted_rows(database.read(spark, "t", ["id"])) == [(0,), (1,)]


def test_read_is_evenly_partitioned_without_dedicated_partition_column(spark, database):
    rows = [(f"it's {n:03d}", n) for n in range(100)]
    database.write(create_df(spark, STOCK_SCHEMA, rows), "t", ["name"])
    assert [column.name for column in database.columns(spark, "t")] == [
        "name",
        "amount",
    ]
    partition_counts_df = (
        database.read(spark, "t", ["name"]).groupBy(spark_partition_id()).count()
    )
    assert (
        collect_sorted_rows(partition_counts_df, "count")
        == [(25,)] * database.connections
    )
    assert stock(spark, database) == rows


def test_database_enforces_inferred_constraints(spark, database):
    df = create_df(
        spark, f"{STOCK_SCHEMA}, note string", [("a", 1, None), ("b", 2, "")]
    )
    for _ in range(2):
        database.write(df, "t", ["name"], constraints=True)
    constraints = [
        (c.name, c.nullable, c.key_position) for c in database.columns(spark, "t")
    ]
    assert constraints == [
        ("name", False, 1),
        ("amount", False, None),
        ("note", True, None),
    ]
    for values, expected_error in [
        ("'a', 3, NULL", "duplicate key"),
        ("'c', NULL, NULL", "NULL value"),
    ]:
        with pytest.raises(Py4JJavaError, match=expected_error):
            execute(spark, database, f"INSERT INTO t VALUES ({values})")


@pytest.mark.parametrize("text_type", ["VARCHAR(20)", "CLOB"])
def test_upsert_supports_externally_created_table(spark, database, text_type):
    values_sql = "(1, 'a'), (2, 'a '), (3, 'b')"
    execute(spark, database, f"CREATE TABLE t (amount INT, name {text_type})")
    execute(spark, database, f"INSERT INTO t VALUES {values_sql}")
    for _ in range(2):
        database.upsert(
            create_df(spark, STOCK_SCHEMA, [("a", None), ("c", 4)]), "t", ["name"]
        )
        assert stock(spark, database) == [("a", None), ("a ", 2), ("b", 3), ("c", 4)]


def test_failed_write_preserves_target_and_leaves_no_staging_tables(spark, database):
    database.write(
        create_df(spark, STOCK_SCHEMA, [("a", 1)]), "t", ["name"], constraints=True
    )
    with pytest.raises(ConstraintError):
        database.upsert(
            create_df(spark, STOCK_SCHEMA, [("a", 2), ("a", 3)]), "t", ["name"]
        )
    with pytest.raises(Py4JJavaError, match="NULL value"):
        database.upsert(create_df(spark, STOCK_SCHEMA, [("a", None)]), "t", ["name"])
    # The embedded database ignores trailing spaces, so "b" and "b " are duplicate primary keys.
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.write(
            create_df(spark, STOCK_SCHEMA, [("b", 1), ("b ", 2)]),
            "t",
            ["name"],
            constraints=True,
        )
    assert stock(spark, database) == [("a", 1)]
    with database.connect(spark) as session:
        assert (
            session.value("SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'")
            == "1"
        )
