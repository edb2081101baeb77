"""Test streaming jobs per micro-batch: late data, updates, and crashes between sink write and checkpoint commit."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from pacelake.schemas import ACTIVITY_FEED, ATHLETES, RESPONSES
from pacelake.sources.batch_folders import AppendTable, MergedTable
from pacelake.streaming.activities import (
    CurrentActivities,
    NamedDeliveries,
    WeeklyTotals,
)
from pacelake.streaming.column_types import ColumnTypes
from pacelake.streaming.responses import (
    ActivityIngest,
    FetchErrorWindows,
    ResponsePairs,
)
from pacelake.streaming.state import deduplicate_per_batch, emit_version_changes
from tests.made_up import NOON, activity, make_activity_feed_row, response
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the source, runs a new job instance, and returns that instance.

    With `crash_after=n`, an initial run fails after its n-th write, before the batch is checkpointed.
    """

    def run_job(make_job, schema):
        job = make_job(spark, f"{tmp_path}/job")
        job.start(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox"),
            availableNow=True,
        ).awaitTermination()
        return job

    def append_and_run(make_job, schema, rows, crash_after=None):
        frame(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        if crash_after:
            original_commit, writes = AppendTable.commit, []

            def commit_and_crash(table, batch_df, batch_id):
                original_commit(table, batch_df, batch_id)
                writes.append(batch_id)
                if len(writes) == crash_after:
                    raise RuntimeError("power cut")

            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="power cut"
            ):
                patch.setattr(AppendTable, "commit", commit_and_crash)
                run_job(make_job, schema)
        return run_job(make_job, schema)

    return append_and_run


def test_ingest_writes_valid_and_rejected_records_exactly_once(deliver):
    send = partial(deliver, ActivityIngest, RESPONSES)
    send([response(2, [7, activity(id=5)])])
    job = send(
        [
            response(1, [activity(id=5)], seconds=-(10**7)),
            response(3, None, status=500),
        ],
        crash_after=1,
    )
    assert [row[:3] for row in collect_sorted_rows(job.read())] == [
        (1, 0, 5),
        (2, 1, 5),
    ]
    assert collect_sorted_rows(job.quarantine().select("response_id", "reason")) == [
        (2, "record:wrong_type"),
        (3, "http_status"),
    ]


def test_upsert_skips_stale_and_incomplete_versions(deliver):
    send = partial(deliver, CurrentActivities, ACTIVITY_FEED)
    assert collect_sorted_rows(
        send([make_activity_feed_row(5, name="first")]).read().select("activity_name")
    ) == [("first",)]
    job = send(
        [
            make_activity_feed_row(9, -1, name="older"),
            make_activity_feed_row(6, name=None),
            make_activity_feed_row(7, 9, athlete=None),
        ],
        crash_after=1,
    )
    assert collect_sorted_rows(job.read().select("activity_name", "delivery_id")) == [
        (None, 6)
    ]
    assert collect_sorted_rows(job.quarantine().select("delivery_id")) == [(7,)]


def test_deliveries_are_deduplicated_after_crash(spark, deliver):
    athletes_df = frame(spark, [(42, "Sam O'Neil")], ATHLETES)
    send = partial(deliver, partial(NamedDeliveries, names=athletes_df), ACTIVITY_FEED)
    send([make_activity_feed_row(1), make_activity_feed_row(1)], crash_after=1)
    job = send([make_activity_feed_row(1), make_activity_feed_row(2, athlete=None)])
    assert collect_sorted_rows(
        job.read().select("delivery_id", "athlete_full_name")
    ) == [(1, "Sam O'Neil"), (2, None)]


@pytest.mark.parametrize("crash_after", [None, 1])
def test_update_moves_activity_between_weekly_totals(deliver, crash_after):
    send = partial(deliver, WeeklyTotals, ACTIVITY_FEED)
    monday = date(2024, 3, 4)
    job = send([make_activity_feed_row(1, id=1), make_activity_feed_row(2, id=2)])
    assert collect_sorted_rows(job.read()) == [(42, "Ride", monday, 2, 41_000, 7200)]
    updates = [
        make_activity_feed_row(3, 5, id=1, type="Run", distance=9.9),
        make_activity_feed_row(4, 5, id=2, start_date_local=""),
    ]
    job = send([*updates, make_activity_feed_row(1, id=1)], crash_after=crash_after)
    assert collect_sorted_rows(job.read()) == [(42, "Run", monday, 1, 9, 3600)]


def test_weekly_totals_use_latest_version_regardless_of_batching(deliver):
    def run_batch(*versions, **options):
        rows = [
            make_activity_feed_row(delivery_id, seconds, distance=100.0 + delivery_id)
            for delivery_id, seconds in versions
        ]
        job = deliver(WeeklyTotals, ACTIVITY_FEED, rows, **options)
        return collect_sorted_rows(job.read().select("activity_count", "total_metres"))

    assert run_batch((-2, 0), (-1, 0), (9, -1), crash_after=1) == [(1, 99)]
    assert run_batch((-1, 0), (8, -1)) == [(1, 99)]
    assert run_batch((3, 0), (4, 0), crash_after=1) == [(1, 104)]
    assert run_batch((7, -1)) == [(1, 104)]
    assert run_batch((1, 0.000001), (5, 0)) == [(1, 101)]


def test_version_changes_use_native_state_store_without_pandas_udf(
    spark, tmp_path, capsys
):
    frame(
        spark, [make_activity_feed_row(n, id=n) for n in range(3)], ACTIVITY_FEED
    ).write.parquet(f"{tmp_path}/inbox")
    changes_df = emit_version_changes(
        spark.readStream.schema(ACTIVITY_FEED).parquet(f"{tmp_path}/inbox"), "id"
    )
    writer = (
        changes_df.writeStream.format("noop")
        .outputMode("update")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "InPandas" not in plan


def test_late_response_updates_sliding_windows(deliver):
    send = partial(deliver, FetchErrorWindows, RESPONSES)
    send([response(1, None), response(2, None, seconds=10**7)])
    windows = collect_sorted_rows(
        send([response(3, None, status=429, seconds=899)], crash_after=1).read()
    )
    assert windows[:4] == [
        (NOON - timedelta(minutes=m), "activities", 2, 1, 1, 0.5)
        for m in (45, 30, 15, 0)
    ]
    assert len(windows) == 8


def test_activity_response_joins_earliest_profile_regardless_of_arrival_order(deliver):
    def run_batch(rows, **options):
        job = deliver(ResponsePairs, RESPONSES, rows, **options)
        return collect_sorted_rows(
            job.read().select("response_id", "profile_response_id")
        )

    make_profile_response = partial(response, body=None, endpoint="athlete")
    assert run_batch(
        [make_profile_response(10, seconds=1100), response(1, None, seconds=499)]
    ) == [(1, None)]
    assert run_batch([response(2, None, seconds=500)], crash_after=1) == [
        (1, None),
        (2, 10),
    ]
    assert run_batch([make_profile_response(12, seconds=500, status=500)]) == [
        (1, None),
        (2, 10),
    ]
    assert run_batch([make_profile_response(11, seconds=700)], crash_after=1) == [
        (1, 11),
        (2, 11),
    ]


def test_types_widen_as_values_arrive(deliver):
    send = partial(deliver, ColumnTypes, "number bigint, text string")
    assert collect_sorted_rows(send([(1, None)]).read()) == [
        ("number", 1, "BOOLEAN"),
        ("text", 0, "VARCHAR(255)"),
    ]
    assert collect_sorted_rows(send([(2, "abc")], crash_after=1).read()) == [
        ("number", 2, "INTEGER"),
        ("text", 1, "VARCHAR(3)"),
    ]
    assert collect_sorted_rows(send([(0, None)]).read()) == [
        ("number", 3, "INTEGER"),
        ("text", 1, "VARCHAR(3)"),
    ]


def test_compaction_limits_batches_merged_on_read_and_preserves_results(
    spark, tmp_path
):
    table = MergedTable(
        spark,
        str(tmp_path),
        "n bigint",
        lambda df: df.agg(F.sum("n").alias("n")),
        compact_every=3,
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        table.commit(frame(spark, [(10**batch_id,)], "n bigint"), batch_id)
    assert collect_sorted_rows(table.read()) == [(1_111_111,)]
    assert collect_sorted_rows(table.changes_before(7)) == [(111_111,), (1_000_000,)]
    assert collect_sorted_rows(table.changes_before(5)) == [(111,), (1000,), (10_000,)]


@pytest.mark.parametrize(
    ("make_job", "schema", "rows"),
    [
        (
            WeeklyTotals,
            ACTIVITY_FEED,
            [make_activity_feed_row(n, n, id=n % 50) for n in range(51)],
        ),
        (
            ResponsePairs,
            RESPONSES,
            [response(n, None, seconds=n % 50 * 3600) for n in range(51)],
        ),
    ],
)
def test_late_row_updates_one_state_key_without_table_scan(
    spark, deliver, tmp_path, monkeypatch, make_job, schema, rows
):
    deliver(make_job, schema, rows[:-1])
    frame(spark, rows[-1:], schema).write.mode("append").parquet(f"{tmp_path}/inbox")
    monkeypatch.delattr(AppendTable, "_read")
    stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox")
    query = make_job(spark, f"{tmp_path}/job").start(stream, availableNow=True)
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert (state_operator.numRowsUpdated, state_operator.numRowsTotal) == (1, 50)


def test_skewed_key_is_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(5000, numPartitions=1).withColumn(
        "key", least("id", lit(1))
    )
    assert collect_sorted_rows(deduplicate_per_batch(skewed_df, "key", "id")) == [
        (0, 0),
        (4999, 1),
    ]
