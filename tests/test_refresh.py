import json

import pytest
from pyspark.sql.functions import col, raise_error, when

from pacelake.plans.incremental import IncrementalLoad
from pacelake.plans.refresh import (
    REJECTED_ACCOUNTS,
    RefreshRejectedError,
    refresh,
    refresh_accounts,
    refresh_from_folder,
    screened_once,
)
from pacelake.schemas import ACTIVITIES, RESPONSES
from pacelake.sources.json_files import write_bodies
from pacelake.sources.warehouse import Warehouse, create_scratch_warehouse
from tests.made_up import ABSENT, activity, profile, response, make_stored_activity
from tests.support import frame, collect_sorted_rows


def landed(spark, *rows):
    return frame(spark, rows, RESPONSES)


def ids(warehouse, table="activities"):
    return [row[0] for row in collect_sorted_rows(warehouse.read(table))]


def test_refresh_keeps_numeric_types_and_quarantines_rejected_rows(spark, warehouse):
    responses = landed(
        spark,
        response(1, [activity(id=1, distance=0), activity(name=ABSENT)]),
        response(2, "busy", status=429),
        response(3, profile(id=1), endpoint="athlete"),
    )
    assert refresh(warehouse, responses) == [
        ("activities", True, 1, 1),
        ("athletes", True, 0, 0),
    ]
    assert warehouse.declared_types("athletes") == {
        "athlete_id": "INTEGER",
        "athlete_full_name": "VARCHAR(10)",
    }
    assert warehouse.declared_types("activities")["activity_distance"] == "FLOAT"
    quarantine_df = warehouse.read("activities_quarantine").select(
        "response_id", "status", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (1, 200, "name:missing"),
        (2, 429, "http_status"),
    ]


def test_refresh_without_records_leaves_table_unchanged(spark, warehouse):
    refresh(warehouse, landed(spark, response(1, [activity(id=5)])))
    for responses in (
        landed(spark, response(2, []), response(3, None, status=None)),
        landed(spark),
    ):
        assert not any(result.replaced for result in refresh(warehouse, responses))
    assert ids(warehouse) == [5]
    assert not warehouse.exists("athletes")


def test_strict_refresh_validates_tables_independently_and_raises(spark, warehouse):
    refresh(
        warehouse,
        landed(
            spark,
            response(1, [activity(id=5)]),
            response(2, profile(id=5), endpoint="athlete"),
        ),
    )
    responses = landed(
        spark,
        response(3, [activity(id=6), 7]),
        response(4, profile(id=6), endpoint="athlete"),
    )
    with pytest.raises(
        RefreshRejectedError, match=r"activities \(0 bad responses, 1 invalid records\)"
    ):
        refresh(warehouse, responses, strict=True)
    assert (ids(warehouse), ids(warehouse, "athletes")) == ([5], [6])


def test_rejected_account_keeps_existing_rows_and_records_reason(spark, warehouse):
    warehouse.replace(
        "activities",
        frame(spark, [make_stored_activity(n, n) for n in (1, 2, 3, 4)], ACTIVITIES),
    )
    responses = landed(
        spark,
        response(1, [activity(id=11, athlete={"id": 1})], account_id=1),
        response(2, None, status=500, account_id=2, seconds=1),
        response(3, [activity(id=12, athlete={"id": 2})], account_id=2),
        response(4, [], account_id=3),
        response(
            5, [activity(id=14, athlete={"id": 4}), activity(type=ABSENT)], account_id=4
        ),
    )
    refresh_accounts(warehouse, responses)
    assert ids(warehouse) == [2, 3, 4, 11]
    assert collect_sorted_rows(warehouse.read(REJECTED_ACCOUNTS)) == [
        (2, 2, "bad_response", "http_status"),
        (3, 4, "empty_response", None),
        (4, 5, "invalid_record", "type:missing"),
    ]


def test_refresh_from_folder_reads_single_and_packed_bodies(spark, warehouse, tmp_path):
    (tmp_path / "pretty.json").write_text(
        json.dumps([activity(id=5), activity(id=6)], indent=2)
    )
    # Deliberately truncated so that only the first record is complete.
    (tmp_path / "cut.json").write_text(
        json.dumps([activity(id=7), activity(id=8)])[:-9]
    )
    packed_df = landed(
        spark, response(1, [activity(id=9)]), response(2, [activity(id=9)])
    )
    write_bodies(packed_df.coalesce(1), f"{tmp_path}/packed")
    refresh_from_folder(warehouse, str(tmp_path))
    assert ids(warehouse) == [5, 6, 9, 9]
    [(file_name, reason)] = collect_sorted_rows(
        warehouse.read("activities_quarantine").select("file_name", "reason")
    )
    assert (file_name.rpartition("/")[2], reason) == ("cut.json", "not_json")


def test_incremental_load_ingests_late_responses_once_and_recovers_from_failure(
    spark, tmp_path
):
    initial_df = landed(
        spark,
        response(8, [None, activity(id=1)]),
        response(9, "oops"),
        response(10, []),
    )
    with_late_df = initial_df.union(
        landed(spark, response(2, [activity(id=2)], seconds=-10_000_000))
    )
    failing_df = with_late_df.withColumn(
        "body", when(col("response_id") == 2, raise_error("lost")).otherwise("[]")
    )

    assert IncrementalLoad(spark, str(tmp_path)).run(initial_df) == 1
    with pytest.raises(Exception, match="lost"):
        IncrementalLoad(spark, str(tmp_path)).run(failing_df)
    assert [
        IncrementalLoad(spark, str(tmp_path)).run(with_late_df) for _ in range(2)
    ] == [2, 3]

    load = IncrementalLoad(spark, str(tmp_path))
    assert [row[:4] for row in collect_sorted_rows(load.records())] == [
        (2, 0, 2, 2),
        (8, 1, 1, 1),
    ]
    assert collect_sorted_rows(load.quarantine().select("response_id", "reason")) == [
        (8, "record:wrong_type"),
        (9, "not_json"),
    ]


def test_rerun_completes_refresh_that_failed_between_tables(
    spark, warehouse, monkeypatch
):
    def make_responses(record_id):
        return landed(
            spark,
            response(1, [activity(id=record_id)]),
            response(2, profile(id=record_id), endpoint="athlete"),
        )

    def failing_point(self, name, *args, original_point=Warehouse._point):
        if name == "athletes":
            raise ConnectionError("catalog down")
        original_point(self, name, *args)

    refresh(warehouse, make_responses(5))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_point", failing_point)
        refresh(warehouse, make_responses(6))
    assert (ids(warehouse), ids(warehouse, "athletes")) == ([6], [5])
    refresh(Warehouse(spark, warehouse.database), make_responses(6))
    assert (ids(warehouse), ids(warehouse, "athletes")) == ([6], [6])


def test_retries_reuse_cached_validation_and_match_uninterrupted_refresh(
    spark, warehouse, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def failing_point(self, name, *args, original_point=Warehouse._point):
        if name == failing_table:
            raise ConnectionError("catalog down")
        original_point(self, name, *args)

    repeated_rows = [
        response(1, [activity(), activity(id=None, name=None), 7]),
        response(2, profile(), endpoint="athlete"),
    ]
    rows = [
        *repeated_rows,
        *repeated_rows,
        response(3, None, status=None),
        response(4, []),
        response(5, "", endpoint=None),
    ]
    with screened_once(
        landed(spark, *rows).mapInArrow(count_rows, RESPONSES)
    ) as validated_dfs:
        for failing_table in ("activities", "athletes"):
            with monkeypatch.context() as patch, pytest.raises(ConnectionError):
                patch.setattr(Warehouse, "_point", failing_point)
                refresh(warehouse, validated_dfs)
            assert not warehouse.exists(failing_table)
        results = refresh(warehouse, validated_dfs)
    assert rows_read.value == len(rows) * len(validated_dfs)
    assert not any(df.storageLevel.useMemory for df in validated_dfs.values())

    baseline_warehouse = create_scratch_warehouse(spark)
    assert results == refresh(baseline_warehouse, landed(spark, *rows))
    assert (ids(warehouse), ids(warehouse, "athletes")) == (
        [None, None, 10_000_000_001, 10_000_000_001],
        [42, 42],
    )
    for table in (
        "activities",
        "athletes",
        "activities_quarantine",
        "athletes_quarantine",
    ):
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            baseline_warehouse.read(table)
        )


def test_empty_file_is_quarantined(warehouse, tmp_path):
    (tmp_path / "good.json").write_text(json.dumps([activity(id=5)]))
    (tmp_path / "empty.json").touch()
    assert refresh_from_folder(warehouse, str(tmp_path)) == ("activities", True, 1, 0)
