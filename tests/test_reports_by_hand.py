"""Test reports and audits against hand-computed results on small synthetic inputs with ties, nulls and boundaries."""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from pacelake.jobs import all_jobs
from pacelake.sources.tables import DECLARED_SCHEMAS
from tests.made_up import (
    ABSENT,
    NOON,
    activity,
    make_activity_feed_row,
    response,
    make_stored_activity,
)
from tests.support import collect_sorted_rows

MONDAY = NOON.date()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on tables given as lists of rows and returns the sorted result."""

    def run_job(job_name, **tables):
        for name, rows in tables.items():
            schema = (
                to_arrow_schema(DECLARED_SCHEMAS[name])
                if name in DECLARED_SCHEMAS
                else None
            )
            records = [
                (
                    row
                    if isinstance(row, dict)
                    else dict(zip(schema.names, row, strict=True))
                )
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return collect_sorted_rows(all_jobs()[job_name](spark, str(tmp_path)))

    return run_job


def noon_plus_days(days):
    return NOON + timedelta(days=days)


def day(days):
    return noon_plus_days(days).date()


def noon_plus_seconds(seconds):
    return NOON + timedelta(seconds=seconds)


def make_activity_starting_at(latitude, longitude, athlete_id=1, **overrides):
    return make_stored_activity(
        1, athlete_id, begin_latitude=latitude, begin_longitude=longitude, **overrides
    )


def test_weekly_volume_ends_weeks_on_sunday_and_looks_back_exactly_one_week(run):
    rows = [
        *[make_stored_activity(1, 1, distance=100.0, duration_seconds=10)] * 2,
        make_stored_activity(2, 1, datetime(2024, 7, 7, 23, 59, 59), distance=-5.0),
        make_stored_activity(
            3, 1, datetime(2024, 7, 8), distance=7.0, duration_seconds=0
        ),
        make_stored_activity(4, 1, noon_plus_days(21)),
        make_stored_activity(5, 1, noon_plus_days(7), type="Run"),
        make_stored_activity(6, 1, "yesterday", distance=9.0),
    ]
    assert run("weekly_volume", stored_activities=rows) == [
        (1, None, MONDAY, 3, 2, 200.0, 20, 0.0),
        (1, None, day(7), 1, 1, 7.0, 0, 200.0),
        (1, None, day(21), 1, 1, 0.0, 0, 0.0),
        (1, "Run", day(7), 1, 1, 0.0, 0, 0.0),
    ]


def test_rolling_load_uses_7_and_28_day_windows(run):
    seconds_by_day = {0: 1, 3: 0, 4: None, 6: 10, 7: 100, 27: 1000, 28: 10_000}
    rows = [
        make_stored_activity(1, 1, noon_plus_days(days), duration_seconds=seconds)
        for days, seconds in seconds_by_day.items()
    ]
    assert run("rolling_load", stored_activities=rows) == [
        (1, day(0), 1, 1, 1, 4.0),
        (1, day(6), 10, 11, 11, 4.0),
        (1, day(7), 100, 110, 111, 440 / 111),
        (1, day(27), 1000, 1000, 1111, 4000 / 1111),
        (1, day(28), 10_000, 11_000, 11_110, 44_000 / 11_110),
    ]


def test_activity_streaks_break_ties_by_earliest_start(run):
    rows = [
        make_stored_activity(1, 1, noon_plus_days(days)) for days in (0, 2, 3, 3, 9, 10)
    ] + [make_stored_activity(1, 2), make_stored_activity(1, 3, None)]
    assert run("activity_streaks", stored_activities=rows) == [
        (1, 5, 3, 2, day(2), 5),
        (2, 1, 1, 1, MONDAY, 0),
    ]


def test_rollup_grain_distinguishes_null_activity_type_from_subtotal(run):
    rows = [
        make_stored_activity(1, 1, distance=5.0, duration_seconds=-1),
        make_stored_activity(2, 1, noon_plus_days(31), type="Run", duration_seconds=7),
    ]
    assert run("calendar_rollup", stored_activities=rows) == [
        ("all", None, None, None, 2, 1, 5.0, 7),
        ("month", 2024, 7, None, 1, 1, 5.0, 0),
        ("month", 2024, 8, None, 1, 1, 0.0, 7),
        ("month_type", 2024, 7, None, 1, 1, 5.0, 0),
        ("month_type", 2024, 8, "Run", 1, 1, 0.0, 7),
        ("type", None, None, None, 1, 1, 5.0, 0),
        ("type", None, None, "Run", 1, 1, 0.0, 7),
        ("year", 2024, None, None, 2, 1, 5.0, 7),
        ("year_type", 2024, None, None, 1, 1, 5.0, 0),
        ("year_type", 2024, None, "Run", 1, 1, 0.0, 7),
    ]


def test_leaderboard_deduplicates_activities_truncates_metres_and_breaks_ties_by_id(
    run,
):
    tied_rows = [
        make_stored_activity(1, athlete_id, distance=10 + athlete_id / 20)
        for athlete_id in range(1, 12)
    ]
    leader_rows = [
        make_stored_activity(1, 12, distance=5.9),
        make_stored_activity(1, 12, distance=2.0),
        make_stored_activity(2, 12, distance=6.9),
    ]
    athletes = [(12, "a"), (12, "B")]
    assert run(
        "monthly_leaderboard",
        stored_activities=tied_rows + leader_rows,
        stored_athletes=athletes,
    ) == [
        (MONDAY, None, 1, 12, "B", 11, 2),
        *[
            (MONDAY, None, athlete_id + 1, athlete_id, None, 10, 1)
            for athlete_id in range(1, 10)
        ],
    ]


def test_cohort_retention_counts_athlete_returning_after_inactive_month(run):
    december = datetime(2023, 12, 31, 23, 59, 59)
    february = datetime(2024, 2, 1)
    rows = [
        make_stored_activity(1, 1, december),
        make_stored_activity(1, 2, december),
        *[make_stored_activity(1, 1, february)] * 2,
        make_stored_activity(1, 3, february),
    ]
    assert run("cohort_retention", stored_activities=rows) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0),
        (date(2023, 12, 1), 2, 1, 2, 0.5),
        (date(2024, 2, 1), 0, 1, 1, 1.0),
    ]


def test_weekday_hour_pattern_preserves_dst_gap_hour_and_interpolates_median(run):
    rows = [
        make_stored_activity(
            1, 1, datetime(2024, 3, 10, 2, 30), duration_seconds=seconds
        )
        for seconds in (0, 10, 15)
    ]
    pattern = run(
        "weekday_hour_pattern", stored_activities=[*rows, make_stored_activity(2, 1)]
    )
    assert pattern == [(None, 1, 12, 1, 0.25, None), (None, 7, 2, 3, 0.75, 12.5)]


def test_personal_bests_allow_negative_or_undated_values_and_count_distinct_ties(run):
    tied_rows = [
        *[make_stored_activity(7, 1, None, distance=5.0)] * 2,
        make_stored_activity(3, 1, distance=5.0),
    ]
    rows = [*tied_rows, make_stored_activity(1, 1, distance=4.0, max_speed=-1.0)]
    bests = run("personal_bests", stored_activities=rows)
    assert bests == [
        (1, None, "distance", 5.0, 3, 2),
        (1, None, "max_speed", -1.0, 1, 1),
    ]


def test_record_progression_ignores_ties_and_keeps_one_row_per_start_time(run):
    efforts = [
        (9, 0, 0.0),
        (1, 1, 4.0),
        (3, 1, 5.0),
        (2, 1, 5.0),
        (4, 2, 5.0),
        (5, 3, 1.0),
        (6, 4, 5.5),
    ]
    rows = [
        make_stored_activity(activity_id, 1, noon_plus_days(days), distance=metres)
        for activity_id, days, metres in efforts
    ]
    records = run("record_progression", stored_activities=rows)
    assert records == [
        (1, None, noon_plus_days(1), 2, 5.0, None),
        (1, None, noon_plus_days(4), 6, 5.5, 5.0),
    ]


def test_heatmap_floors_negative_coordinates_and_excludes_null_from_top_type(run):
    rows = [
        make_activity_starting_at(-0.005, 0.0, 1, type="run"),
        make_activity_starting_at(-0.005, 0.0, 2, type="Run"),
        *[make_activity_starting_at(-0.5, 0.0, 2)] * 2,
    ]
    assert run(
        "start_heatmap",
        stored_activities=[
            *rows,
            make_activity_starting_at(0.0, 0.0),
            make_activity_starting_at(90.5, 1.0),
        ],
    ) == [
        (1, -1, 0, 4, 2, "Run"),
        (10, -5, 0, 2, 1, None),
        (10, -1, 0, 2, 2, "Run"),
        (100, -50, 0, 2, 1, None),
        (100, -1, 0, 2, 2, "Run"),
    ]


def test_home_cell_ties_resolve_to_southernmost_and_away_threshold_is_100_km(run):
    rows = [
        make_activity_starting_at(latitude, 0.005) for latitude in (0.905, 0.895, 0.005)
    ]
    max_distance = pytest.approx(math.radians(0.9) * 6_371_000)
    assert run("home_and_away", stored_activities=rows) == [
        (1, 0, 0, 3, 1, 1, max_distance)
    ]


def test_hotspots_connect_diagonally_but_not_through_sparse_cells(run):
    starts_by_cell = {(0, 1): 5, (1, 0): 6, (2, 0): 4, (3, 0): 5}
    rows = [
        make_activity_starting_at((y + 0.5) / 1000, (x + 0.5) / 1000)
        for (y, x), count in starts_by_cell.items()
        for _ in range(count)
    ]
    hotspots = run("start_hotspots", stored_activities=rows)
    assert hotspots == [
        (0, 1, 5, 0, 1, 2, 11),
        (1, 0, 6, 0, 1, 2, 11),
        (3, 0, 5, 3, 0, 1, 5),
    ]


def test_sync_status_breaks_timestamp_ties_by_id_and_token_expiry_is_inclusive(run):
    tokens = [
        ("made-up", 1_735_689_600),
        ("made-up", 1_735_689_599),
        ("made-up", None),
        ("", None),
    ]
    accounts = [
        (account_id, 1, *token) for account_id, token in enumerate(tokens, start=1)
    ]
    responses = [
        response(n, None, status=status)
        for n, status in enumerate([500, 200, 429, None])
    ]
    sync_status = run(
        "account_sync_status",
        accounts=accounts,
        responses=[*responses, response(9, None, account_id=5)],
    )
    assert sync_status[0] == (1, "activities", 4, None, NOON, 2, "live")
    token_states = enumerate(["live", "expired", "unknown", "missing"], start=1)
    assert sync_status[1::2] == [
        (account_id, "athlete", 0, None, None, 0, state)
        for account_id, state in token_states
    ]


def test_quality_rules_handle_boundary_values(run):
    equal_elevations = {"elevation_high": 2.0, "elevation_low": 2.0}
    valid_row = make_stored_activity(
        1,
        1,
        type=" ",
        distance=0.0,
        duration_seconds=1,
        avg_speed=3.0,
        **equal_elevations,
    )
    inverted_speeds = {"avg_speed": 2.0, "max_speed": 1.0}
    invalid_row = make_stored_activity(
        5,
        2,
        "2024-02-30T00:00:00Z",
        type="",
        duration_seconds=0,
        end_latitude=1.0,
        **inverted_speeds,
    )
    audit = run(
        "activity_quality_audit",
        stored_activities=[valid_row, invalid_row, invalid_row],
    )
    passed_rules = ["bad_begin_point", "elevation_inverted"]
    failed_rules = [
        "bad_distance",
        "bad_duration",
        "bad_end_point",
        "no_type",
        "speed_inverted",
        "undated",
    ]
    assert audit == sorted(
        [
            *[(rule, 0, 0, None) for rule in passed_rules],
            *[(rule, 2, 1, 5) for rule in failed_rules],
        ]
    )


def test_link_audit_distinguishes_duplicates_from_conflicts_and_null_from_empty(run):
    rows = [
        *[make_stored_activity(1, 1)] * 2,
        *[make_stored_activity(2, 3)] * 2,
        make_stored_activity(2, 3, name=""),
    ]
    athletes = [(1, "a"), (1, "a"), (2, "b"), (2, "b ")]
    assert run(
        "table_link_audit", stored_activities=rows, stored_athletes=athletes
    ) == [
        ("conflicting_activity", 2, 3, 2),
        ("conflicting_athlete", 2, 2, 2),
        ("idle_athlete", 2, 2, 2),
        ("missing_athlete", 3, 3, 2),
        ("repeated_activity", 1, 2, 1),
        ("repeated_athlete", 1, 2, 1),
    ]


def test_edit_log_orders_by_fetch_time_and_distinguishes_null_from_empty(run):
    first = make_activity_feed_row(9, id=1, athlete=None, end_latlng=None, distance=0.0)
    second = make_activity_feed_row(
        2, 5, id=1, athlete={"id": None}, end_latlng=[], distance=-0.0
    )
    log = run(
        "activity_edit_log",
        activity_feed=[second, second, second | {"delivery_id": 3}, first],
    )
    assert log == [
        (2, "athlete", 1, 9, noon_plus_seconds(5)),
        (2, "end_latlng", 1, 9, noon_plus_seconds(5)),
    ]


def test_name_history_adds_new_version_when_name_reverts(run):
    names = [(0, "A"), (1, "A"), (2, "lost"), (2, "a"), (3, None), (4, "A")]
    feed = [
        (n, noon_plus_seconds(seconds), 7, name, "b")
        for n, (seconds, name) in enumerate(names)
    ]
    assert run("athlete_name_history", athlete_feed=feed[::-1] + feed) == [
        (7, 1, "A b", NOON, noon_plus_seconds(2)),
        (7, 2, "a b", noon_plus_seconds(2), noon_plus_seconds(4)),
        (7, 3, "A b", noon_plus_seconds(4), None),
    ]


def test_payload_key_census_counts_top_level_object_keys_in_valid_responses(run):
    responses = [
        response(1, [{"a": 1, "A": None}, {"a": 2.5}, 7, [{"a": 1}]]),
        response(2, [{"a": 3, "b": {"a": "x"}}], seconds=9),
        response(3, [{"c": 1}], status=201),
    ]
    assert run("payload_key_census", responses=responses) == [
        ("activities", "A", "null", 1, NOON, NOON),
        ("activities", "a", "number", 3, NOON, noon_plus_seconds(9)),
        ("activities", "b", "object", 1, noon_plus_seconds(9), noon_plus_seconds(9)),
    ]


def test_reconciliation_marks_account_failed_only_on_days_without_valid_response(run):
    responses = [
        response(
            1,
            [
                activity(id=1),
                activity(id=1),
                activity(id=None),
                activity(id=2, name=ABSENT),
            ],
        ),
        response(2, None, status=500),
        response(3, [], account_id=2),
        response(4, "[", account_id=3, seconds=12 * 3600 - 1),
        response(5, [], account_id=3, seconds=12 * 3600),
    ]
    assert run("load_reconciliation", responses=responses) == [
        (MONDAY, "activities", 4, 2, 1, 4, 3, 1, 1, 1),
        (day(1), "activities", 1, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_type_drift_compares_with_previous_non_empty_month(run):
    sizes = {
        NOON: 1,
        noon_plus_days(62): -999_999_999,
        noon_plus_days(93): 2,
        noon_plus_days(124): 10**9,
        noon_plus_days(155): None,
        None: 5,
    }
    drift = run(
        "type_drift_by_month",
        device_uploads=[
            {"uploaded_at": ts, "size": size} for ts, size in sizes.items()
        ],
    )
    assert [(row[0].month, *row[2:]) for row in drift if row[1] == "size"] == [
        (7, "BOOLEAN", None, False),
        (9, "INTEGER", "BOOLEAN", True),
        (10, "INTEGER", "INTEGER", False),
        (11, "BIGINT", "INTEGER", True),
        (12, "VARCHAR(255)", "BIGINT", True),
    ]
