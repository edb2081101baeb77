from pacelake.plans.merging import merge_activities, merge_athletes
from pacelake.plans.refresh import refresh
from pacelake.schemas import ACTIVITIES, ACTIVITY_FEED, ATHLETE_FEED, RESPONSES
from tests.made_up import NOON, activity, make_activity_feed_row, response
from tests.support import frame, collect_sorted_rows


def test_merge_widens_types_inferred_by_refresh_and_is_idempotent(spark, warehouse):
    narrow_type_activities = [
        activity(id=n, name="x", elev_high=None, elapsed_time=None)
        for n in (1, 1, 2, 2)
    ]
    refresh(warehouse, frame(spark, [response(1, narrow_type_activities)], RESPONSES))
    feed_rows = [
        make_activity_feed_row(1, id=2),
        make_activity_feed_row(2, id=2**40),
        make_activity_feed_row(3, 9, id=2, end_latlng=[]),
    ]
    for _ in range(2):
        merge_activities(warehouse, frame(spark, feed_rows, ACTIVITY_FEED))
        merged_df = warehouse.read("activities")
        assert merged_df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in ACTIVITIES
        ]
        assert collect_sorted_rows(
            merged_df.select("activity_id", "activity_name", "activity_elevation_high")
        ) == [
            (1, "x", None),
            (1, "x", None),
            (2, "Rider's loop", 310.5),
            (2**40, "Rider's loop", 310.5),
        ]
        assert collect_sorted_rows(
            warehouse.read("activities_quarantine").select("delivery_id", "reason")
        ) == [(3, "incomplete")]


def test_first_merge_creates_table_and_rerun_leaves_it_unchanged(spark, warehouse):
    feed_df = frame(
        spark, [(1, NOON, 7, "Sam", ""), (2, NOON, 7, "Sam", None)], ATHLETE_FEED
    )
    assert collect_sorted_rows(merge_athletes(warehouse, feed_df)) == [
        (7, "Sam ", "inserted")
    ]
    assert collect_sorted_rows(merge_athletes(warehouse, feed_df)) == [
        (7, "Sam ", "confirmed")
    ]
    assert collect_sorted_rows(warehouse.read("athletes")) == [(7, "Sam ")]
    assert collect_sorted_rows(
        warehouse.read("athletes_quarantine").select("delivery_id")
    ) == [(2,)]
