"""Tests for JDBC reads and writes, using a Derby database embedded in the test JVM."""

import dataclasses

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import assert_true, col

from pacelake.plans.loading import LoadRejectedError, replace_table
from pacelake.plans.refresh import refresh
from pacelake.schemas import RESPONSES
from pacelake.sources.database import (
    Database,
    DerbyDialect,
    ReadPartitioning,
    create_embedded_database,
)
from tests.awkward_tables import TEXTS
from tests.made_up import activity, profile, response
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def old(spark):
    return frame(spark, [(5, 0.1 + 0.2), (None, None)], "id bigint, amount double")


@pytest.fixture
def database(spark, old):
    database = create_embedded_database(spark)
    assert replace_table(database, "sport.log", old).created
    return database


def assert_database_unchanged(database, old):
    assert collect_sorted_rows(database.read("sport.log")) == collect_sorted_rows(old)
    assert collect_sorted_rows(
        database.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    ) == [("log",)]
    # Check for connection leaks: only the connection running this query should be open.
    assert (
        database.query(
            "SELECT xid FROM syscs_diag.transaction_table WHERE type = 'UserTransaction'"
        ).count()
        == 1
    )


def test_text_and_quoted_identifiers_round_trip(spark, database):
    rows = [
        (n - 5, text, "🏃" * 20_000 if n == 0 else None, n % 2)
        for n, text in enumerate([*TEXTS, "🏃" * 40])
    ]
    new_df = frame(spark, rows, 'id int, `order` string, `a "b"` string, flag int')
    assert not replace_table(database, "sport.log", new_df).created
    stored_df = database.read("sport.log", ReadPartitioning("id", 0, 16))
    assert stored_df.dtypes == [
        ("id", "int"),
        ("order", "string"),
        ('a "b"', "string"),
        ("flag", "boolean"),
    ]
    assert stored_df.rdd.getNumPartitions() == database.connections
    assert collect_sorted_rows(stored_df) == rows


def test_refresh_loads_both_tables_into_database_schema(spark, warehouse, database):
    responses = [
        response(1, [activity(), None]),
        response(2, profile(), endpoint="athlete"),
    ]
    refresh(
        warehouse,
        frame(spark, responses, RESPONSES),
        target=dataclasses.replace(database, schema="sport"),
    )
    query = 'SELECT "athlete_full_name", "activity_name" FROM "sport"."activities" NATURAL JOIN "sport"."athletes"'
    assert collect_sorted_rows(database.query(query)) == [
        ("Sam O'Neil", "Rider's loop")
    ]
    assert warehouse.read("activities_quarantine").count() == 1
    assert not warehouse.exists("activities")


def test_exists_does_not_treat_underscore_as_wildcard(database):
    assert database.exists("sport.log")
    assert not database.exists("sport.l_g")
    assert not database.exists("log")


def test_rejects_empty_dataframe(database, old):
    with pytest.raises(LoadRejectedError):
        replace_table(database, "sport.log", old.limit(0))
    assert_database_unchanged(database, old)


def test_failed_insert_preserves_existing_table(spark, database, old):
    failing_df = spark.range(100, numPartitions=1).filter(
        assert_true(col("id") < 99, "link down").isNull()
    )
    with pytest.raises(Exception, match="link down"):
        database.replace("sport.log", failing_df, {"id": "BIGINT"})
    assert_database_unchanged(database, old)


def test_failure_after_drop_is_rolled_back(database, old, monkeypatch):
    monkeypatch.setattr(DerbyDialect, "publish", lambda *_: ["NOT SQL"])
    with pytest.raises(Py4JJavaError):
        replace_table(database, "sport.log", old.limit(1))
    assert_database_unchanged(database, old)


def test_duplicate_rows_from_task_retry_are_not_published(database, old, monkeypatch):
    original_insert = Database._insert
    duplicated_dfs = iter([old.union(old)])
    monkeypatch.setattr(
        Database,
        "_insert",
        lambda self, table, df: original_insert(self, table, next(duplicated_dfs, df)),
    )
    replace_table(database, "sport.log", old)
    assert_database_unchanged(database, old)


def test_query_preserves_column_names_and_is_read_only(database, old):
    result = database.query(
        'SELECT COUNT(*) AS "Rows", MAX("id") AS top FROM "sport"."log";'
    )
    assert (result.columns, collect_sorted_rows(result)) == (["Rows", "TOP"], [(2, 5)])
    with pytest.raises(ValueError, match="not a query"):
        database.query('DELETE FROM "sport"."log"').collect()
    assert_database_unchanged(database, old)


def test_postgresql_stages_with_final_types_and_renames(spark):
    dialect = Database(spark, "jdbc:postgresql://db/fitness").dialect
    column_types = {"order": "VARCHAR(3)", "amount": "FLOAT"}
    assert (
        dialect.create_staging("s.new", column_types)
        == 'CREATE TABLE "s"."new" ("order" VARCHAR(3), "amount" FLOAT)'
    )
    assert dialect.publish("s.new", "s.log", column_types) == [
        'ALTER TABLE "s"."new" RENAME TO "log"'
    ]


def test_repr_omits_credentials(spark):
    # The password is a dummy value.
    assert "hunter2" not in repr(
        Database(
            spark, "jdbc:postgresql://db/x?password=hunter2", {"password": "hunter2"}
        )
    )


@pytest.mark.parametrize("characters", [300, 600])
def test_rejects_oversized_serialized_value_before_connecting(spark, characters):
    unreachable_database = Database(spark, "jdbc:derby:no-such-database")
    with pytest.raises(LoadRejectedError, match="laps"):
        replace_table(
            unreachable_database,
            "log",
            frame(spark, [([1] * (characters // 2),)], "laps array<int>"),
        )


def test_load_fails_when_text_exceeds_declared_width(spark, database, old):
    with pytest.raises(Exception, match="too_wide:note"):
        database.replace(
            "sport.log",
            frame(spark, [("abc ",)], "note string"),
            {"note": "VARCHAR(3)"},
        )
    assert_database_unchanged(database, old)


def test_query_result_allows_duplicate_column_names(database):
    result = database.query(
        'SELECT * FROM "sport"."log" a JOIN "sport"."log" b ON a."id" = b."id"',
        ReadPartitioning("id", 0, 9),
    )
    assert (result.columns, collect_sorted_rows(result.toDF(*"abcd"))) == (
        ["id", "amount"] * 2,
        [(5, 0.1 + 0.2) * 2],
    )
