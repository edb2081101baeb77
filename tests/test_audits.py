from datetime import timedelta

from pacelake.audits.accounts import detect_outages
from pacelake.audits.changes import diff_by_key
from pacelake.audits.column_types import find_type_widenings
from pacelake.audits.uploads import find_unmatched_uploads
from pacelake.schemas import RESPONSES
from tests.made_up import NOON, response
from tests.support import frame, collect_sorted_rows


def test_outage_needs_multiple_accounts_to_start_or_extend_and_ends_after_long_gap(
    spark,
):
    statuses_by_hour = {
        0: {1: 503, 2: 429, 3: 200},
        3: {1: None, 2: 500},
        4: {1: 500},
        7: {1: 500, 2: 500},
        8: {1: 401, 2: 401},
        9: {1: 500, 2: 500},
        30 * 24: {1: None},
    }
    rows = [
        response(0, None, account_id=account_id, status=status, seconds=3600 * hour)
        for hour, statuses in statuses_by_hour.items()
        for account_id, status in statuses.items()
    ]
    assert collect_sorted_rows(
        detect_outages(frame(spark, rows + rows[-1:] * 50, RESPONSES))
    ) == [
        (
            "activities",
            NOON + timedelta(hours=start),
            NOON + timedelta(hours=end),
            failures,
            2,
        )
        for start, end, failures in [(0, 4, 4), (7, 8, 2), (9, 10, 2)]
    ]


def test_upload_can_match_any_version_of_its_activity(spark):
    activities_df = frame(
        spark,
        [(1, 7, 100), (1, 8, 400)],
        "activity_id int, athlete_id int, activity_duration_seconds int",
    )
    matched_rows = [
        (0, 7, 1, [75]),
        (0, 8, 1, [250, 250]),
        (0, None, 1, []),
        (0, 7, 1, [1, None]),
    ]
    unmatched_rows = [
        (1, 7, None, None),
        (2, 7, 2, None),
        (3, 9, 1, [1]),
        (4, 7, 1, [74]),
        (4, 7, 1, [74]),
    ]
    uploads_df = frame(
        spark,
        matched_rows + unmatched_rows,
        "upload_id int, athlete_id int, activity_id int, lap_seconds array<int>",
    )
    findings = [
        row[-1]
        for row in collect_sorted_rows(
            find_unmatched_uploads(uploads_df, activities_df)
        )
    ]
    assert findings == ["unlinked", "missing_activity", "other_owner", "laps_disagree"]


def test_diff_compares_distinct_rows_per_key(spark):
    old_df = frame(
        spark,
        [(1, 0.0), (1, 0.0), (2, None), (3, 1.0), (4, 1.0)],
        "id int, value double",
    )
    new_df = frame(
        spark,
        [(1, -0.0), (2, None), (3, 1.0), (3, None), (5, 1.0)],
        "id int, value double",
    )
    assert collect_sorted_rows(diff_by_key(old_df, new_df, "id")) == [
        (3, "changed", 1, 2),
        (4, "removed", 1, 0),
        (5, "added", 0, 1),
    ]


def test_column_needs_widening_only_when_new_values_exceed_its_type(spark):
    stored_df = frame(
        spark, [(5, "abc", "abc")], "id bigint, grows string, shrinks string"
    )
    incoming_df = frame(
        spark, [("a", "abcd", 10**9)], "shrinks string, grows string, id bigint"
    )
    assert collect_sorted_rows(find_type_widenings(stored_df, incoming_df)) == [
        ("grows", 2, "VARCHAR(3)", "VARCHAR(4)", True),
        ("id", 1, "INTEGER", "BIGINT", True),
        ("shrinks", 3, "VARCHAR(3)", "VARCHAR(3)", False),
    ]


def test_all_null_column_is_not_narrowed(spark):
    stored_df = frame(spark, [(None,)], "sport string")
    incoming_df = frame(spark, [("Run",)], "sport string")
    assert collect_sorted_rows(find_type_widenings(stored_df, incoming_df)) == [
        ("sport", 1, "VARCHAR(255)", "VARCHAR(255)", False)
    ]
