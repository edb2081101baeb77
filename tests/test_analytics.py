"""Boundary tests for the analytics reports, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from pacelake.analytics import performance, places, timeline, training
from pacelake.analytics.search import search_titles
from pacelake.schemas import ACTIVITIES
from tests.made_up import NOON, make_stored_activity
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def table(spark):
    return lambda rows: frame(spark, rows, ACTIVITIES)


def noon_plus(**delta):
    return NOON + timedelta(**delta)


def test_year_to_date_compares_leap_day_with_end_of_previous_february(table):
    distance_by_day = {
        (2023, 2, 28): 1.0,
        (2023, 3, 1): 10.0,
        (2024, 2, 29): 100.0,
        (2025, 2, 28): 5.0,
        (2025, 3, 1): 5.0,
    }
    result = training.year_to_date(
        table(
            make_stored_activity(0, 1, datetime(*day), distance=d)
            for day, d in distance_by_day.items()
        )
    )
    assert [row[3:] for row in collect_sorted_rows(result)] == [
        (1, 0),
        (11, 0),
        (100, 1),
        (5, 0),
        (10, 100),
    ]


def test_fitness_matches_daily_recurrence_across_decades(table):
    loads = {
        date(1969, 12, 31): 90,
        date(1970, 1, 1): 30,
        date(1973, 5, 5): 1,
        date(2024, 7, 1): 60,
    }
    expected, fitness, fatigue = [], 0.0, 0.0
    for ordinal in range(min(loads).toordinal(), max(loads).toordinal() + 1):
        load = loads.get(date.fromordinal(ordinal), 0)
        fitness = (41 * fitness + load) / 42
        fatigue = (6 * fatigue + load) / 7
        if load:
            expected.append(pytest.approx((load, fitness, fatigue), rel=1e-12))
    rows = [
        make_stored_activity(0, 1, f"{day}T08:00:00Z", duration_seconds=60 * minutes)
        for day, minutes in loads.items()
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(training.fitness_and_fatigue(table(rows)))
    ] == expected


def test_speed_trend_requires_ten_days_and_two_distinct_speeds(table):
    rising_speed = [
        make_stored_activity(0, 1, noon_plus(days=n), avg_speed=3 + n / 365)
        for n in range(10)
    ]
    constant_speed = [
        make_stored_activity(0, 2, noon_plus(days=n), avg_speed=3.0) for n in range(10)
    ]
    too_few_days = [
        make_stored_activity(0, 3, noon_plus(days=n % 9), avg_speed=3.0 + n)
        for n in range(10)
    ]
    [(athlete_id, _, _, _, slope_per_year)] = collect_sorted_rows(
        performance.fit_speed_trends(
            table(rising_speed + constant_speed + too_few_days)
        )
    )
    assert (athlete_id, slope_per_year) == (1, pytest.approx(1))


def test_speed_exactly_six_mads_from_median_is_not_an_outlier(table):
    speeds = [3.5, 4.0, 9.0, 9.0, 10.0, 11.0, 11.0, 16.0, 16.5]
    outliers = performance.find_speed_outliers(
        table(
            make_stored_activity(n, 1, avg_speed=speed)
            for n, speed in enumerate(speeds)
        )
    )
    assert [row[3:] for row in collect_sorted_rows(outliers)] == [
        (3.5, 10, 1, -6.5),
        (16.5, 10, 1, 6.5),
    ]


def test_overlaps_exclude_adjacent_intervals_and_break_end_time_ties_by_smallest_id(
    table,
):
    intervals = {9: (0, 100), 4: (50, 50), 5: (60, 10), 6: (100, 10)}
    rows = [
        make_stored_activity(n, 1, noon_plus(seconds=start), duration_seconds=duration)
        for n, (start, duration) in intervals.items()
    ]
    assert collect_sorted_rows(
        timeline.overlaps(table(rows)).drop("athlete_id", "start_time")
    ) == [(4, 9, 50), (5, 4, 10)]


def test_gap_of_exactly_30_minutes_does_not_split_session(table):
    legs = [(0, "Swim"), (1900, None), (3800, "Run"), (5701, "Ride")]
    rows = [
        make_stored_activity(
            start, 1, noon_plus(seconds=start), type=sport, duration_seconds=100
        )
        for start, sport in legs
    ]
    assert collect_sorted_rows(timeline.find_multisport_sessions(table(rows))) == [
        (1, NOON, noon_plus(seconds=3900), 3, 2)
    ]


def test_repeated_routes_count_distinct_ids_but_aggregate_durations_over_all_rows(
    table,
):
    route = {
        "begin_latitude": 1.0,
        "begin_longitude": 1.0,
        "end_latitude": 1.0,
        "end_longitude": 1.0,
        "distance": 9.0,
    }
    rows = [
        make_stored_activity(n, 1, duration_seconds=s, **route)
        for n, s in [(3, 50), (3, 90), (2, 50), (1, 60)]
    ]
    assert [
        row[-4:]
        for row in collect_sorted_rows(places.find_repeated_routes(table(rows)))
    ] == [(3, 50, 90, 2)]
    assert places.find_repeated_routes(table(rows[:3])).count() == 0


def test_route_gap_uses_shortest_distance_across_antimeridian(table):
    row = make_stored_activity(
        1,
        1,
        begin_latitude=0.0,
        begin_longitude=179.9995,
        end_latitude=0.0,
        end_longitude=-179.9995,
    )
    assert collect_sorted_rows(places.classify_route_shapes(table([row]))) == [
        (1, 1, pytest.approx(111.194927), "loop", None)
    ]


def test_search_matches_terms_literally_with_ascii_only_case_folding(table):
    activities_df = table(
        make_stored_activity(n, 1, name=name)
        for n, name in enumerate(["ÉTÉ", "éTé", "a.c", "abc", "x' OR '1'='1"])
    )
    matches_df = search_titles(
        activities_df, ["été", "a.c", "a_c", "' or '1'='1"], NOON.date(), NOON.date()
    )
    assert collect_sorted_rows(matches_df.select("activity_id")) == [(1,), (2,), (4,)]
    assert search_titles(activities_df, [], NOON.date(), NOON.date()).count() == 0
