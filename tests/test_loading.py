from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import assert_true, col, expr, length

from pacelake.plans import loading
from pacelake.plans.erasure import erase_athletes
from pacelake.plans.loading import LoadRejectedError, replace_table
from pacelake.sources.warehouse import Warehouse
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def labels(spark):
    return frame(spark, [(5, "ab"), (5, "ab"), (6, None)], "id bigint, label string")


def test_load_conforms_values_to_declared_types(spark, warehouse):
    source_df = frame(
        spark,
        [
            (
                1,
                Decimal("1.10"),
                float("nan"),
                date(2024, 2, 29),
                datetime(2024, 3, 10, 2, 30, 0, 500_000),
                b"\n\xff",
            )
        ],
        "flag int, amount decimal(10,2), nothing double, day date, at timestamp_ntz, head binary",
    ).withColumns(
        {
            "laps": expr("array(61, null)"),
            "tags": expr("map('a', 1)"),
            "any": expr("parse_json('7')"),
        }
    )
    load_result = replace_table(warehouse, "t", source_df)
    assert collect_sorted_rows(warehouse.read("t")) == [
        (
            True,
            1.1,
            None,
            "2024-02-29",
            "2024-03-10 02:30:00.5",
            "0AFF",
            "[61,null]",
            '{"a":1}',
            "7",
        )
    ]
    assert warehouse.declared_types("t") == load_result.sql_types
    assert (
        list(load_result.sql_types.values())
        == ["BOOLEAN", "FLOAT"] + ["VARCHAR(255)"] * 7
    )


def test_load_replaces_rows_and_schema_with_reserved_or_special_identifiers(
    warehouse, labels
):
    assert replace_table(warehouse, "Order", labels).created
    assert not replace_table(
        warehouse, "order", labels.filter("id = 6").toDF("select", "a.b c")
    ).created
    assert warehouse.declared_types("ORDER") == {
        "select": "INTEGER",
        "a.b c": "VARCHAR(255)",
    }
    assert collect_sorted_rows(warehouse.read("order")) == [(6, None)]


def test_failed_write_preserves_table_and_leaves_no_orphan_version(
    spark, warehouse, labels
):
    replace_table(warehouse, "t", labels)
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("t", failing_df)
    assert collect_sorted_rows(warehouse.read("t")) == collect_sorted_rows(labels)
    assert warehouse.superseded("t") == []


def test_oversized_serialized_value_is_rejected_or_quarantined_without_truncation(
    spark, warehouse, labels
):
    initial_load = replace_table(warehouse, "t", labels)
    laps_df = frame(
        spark,
        [(255, [1] * 127), (256, [10] + [1] * 126)],
        "length int, laps array<int>",
    )
    with pytest.raises(LoadRejectedError):
        replace_table(warehouse, "t", laps_df)
    assert (
        warehouse.declared_types("t"),
        collect_sorted_rows(warehouse.read("t")),
    ) == (initial_load.sql_types, collect_sorted_rows(labels))

    loading.replace_with_quarantine(warehouse, "t", laps_df)
    assert collect_sorted_rows(warehouse.read("t").select(length("laps"))) == [(255,)]
    assert collect_sorted_rows(warehouse.read("t_quarantine").drop("laps")) == [
        (256, "too_wide:laps")
    ]


def test_empty_dataframe_is_rejected_unless_allowed(warehouse, labels):
    replace_table(warehouse, "t", labels)
    with pytest.raises(LoadRejectedError):
        replace_table(warehouse, "t", labels.limit(0))
    assert warehouse.read("t").count() == 3
    replace_table(warehouse, "t", labels.limit(0), allow_empty=True)
    assert warehouse.read("t").count() == 0


def test_replace_keeps_previous_version_readable_and_drops_older_versions(
    warehouse, labels
):
    warehouse.replace("t", labels)
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", snapshot_df.filter("id = 6"))
    assert (snapshot_df.count(), warehouse.read("t").count()) == (3, 1)
    warehouse.replace("t", labels)
    assert len(warehouse.superseded("t")) == 1


def test_replace_is_atomic_for_concurrent_readers(spark, warehouse):
    warehouse.replace("t", spark.range(100))
    with ThreadPoolExecutor(1) as pool:
        futures = [
            pool.submit(
                Warehouse(spark, warehouse.database).replace,
                "t",
                spark.range(row_count, numPartitions=7),
            )
            for row_count in (200, 300, 400, 500)
        ]
        counts = []
        while not futures[-1].done():
            counts.append(warehouse.read("t").count())
    assert [future.result() for future in futures] == [None] * 4
    assert counts == sorted(counts)
    assert set(counts) <= {100, 200, 300, 400, 500}


def test_versions_from_earlier_run_are_listed_but_not_dropped(
    spark, warehouse, labels, monkeypatch
):
    warehouse.replace("t", labels)
    monkeypatch.setattr("pacelake.sources.warehouse._PROCESS", "0" * 16)
    next_run_warehouse = Warehouse(spark, warehouse.database)
    for _ in range(3):
        next_run_warehouse.replace("t", labels.limit(1))
    next_run_warehouse.drop_own_versions("t")
    [version] = next_run_warehouse.superseded("t")
    assert next_run_warehouse.read(version).count() == 3


def test_unversioned_tables_and_attached_files_are_never_modified(
    warehouse, labels, tmp_path
):
    labels.write.saveAsTable(f"{warehouse.database}.plain")
    with pytest.raises(ValueError, match="plain table"):
        warehouse.replace("plain", labels)

    labels.write.parquet(f"{tmp_path}/files")
    original_files = sorted(tmp_path.rglob("*"))
    warehouse.attach("t", f"{tmp_path}/files")
    warehouse.append("t", labels)
    assert warehouse.read("t").count() == 6
    for _ in range(3):
        warehouse.replace("t", labels.limit(1))
    assert sorted(tmp_path.rglob("*")) == original_files


def test_append_matches_columns_by_name_and_quarantines_trailing_space_overflow(
    spark, warehouse, labels
):
    loading.create_with_text_widths(warehouse, "t", labels)
    incoming_df = frame(spark, [("🏃🏃", 2**40), ("ab ", 8)], "label string, id bigint")
    loading.append_with_quarantine(warehouse, "t", incoming_df)
    assert collect_sorted_rows(warehouse.read("t")) == [
        *collect_sorted_rows(labels),
        (2**40, "🏃🏃"),
    ]
    assert collect_sorted_rows(warehouse.read("t_quarantine")) == [
        ("ab ", 8, "too_wide:label")
    ]


def test_query_binds_parameters_and_preserves_column_names_and_row_order(
    spark, warehouse, labels
):
    warehouse.replace("t", labels)
    original_database = spark.catalog.currentDatabase()
    query = "WITH n AS (SELECT id AS `The Id` FROM t WHERE label IS DISTINCT FROM :text) FROM n ORDER BY 1 DESC;"
    result_df = warehouse.query(query, {"text": "' OR ''='"})
    assert (result_df.columns, [row[0] for row in result_df.collect()]) == (
        ["The Id"],
        [6, 5, 5],
    )
    assert spark.catalog.currentDatabase() == original_database


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW t",
        "WITH x AS (SELECT 1) INSERT INTO t SELECT 1, 'a'",
        "SELECT 1); DROP VIEW t; (SELECT 1",
        "SET a=b",
    ],
)
def test_query_is_read_only(warehouse, labels, statement):
    warehouse.replace("t", labels)
    with pytest.raises(ParseException):
        warehouse.query(statement)
    assert warehouse.read("t").count() == 3


def test_erasure_drops_superseded_versions_of_current_run_and_is_idempotent(
    spark, warehouse
):
    warehouse.replace(
        "t", frame(spark, [(1,), (1,), (2,), (None,)], "athlete_id bigint")
    )
    revoked_df = frame(spark, [(1,), (3,), (None,)], "athlete_id bigint")
    assert collect_sorted_rows(erase_athletes(warehouse, revoked_df, ["t"])) == [
        ("t", 4, 2, 1, 2)
    ]
    assert warehouse.superseded("t") == []
    assert collect_sorted_rows(erase_athletes(warehouse, revoked_df, ["t"])) == [
        ("t", 2, 0, 0, 2)
    ]
