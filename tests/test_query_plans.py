"""Test physical plan properties that jobs rely on at scale and that cannot be verified from their output."""

import re

import pytest

from pacelake.analytics.community import build_leaderboard
from pacelake.analytics.search import activity_search
from pacelake.analytics.timeline import overlaps
from pacelake.analytics.training import fitness_and_fatigue, streaks
from pacelake.audits.stored_tables import check_referential_integrity
from pacelake.models.recommendations import recommend
from pacelake.operators import screening
from pacelake.operators.archive import select_responses
from pacelake.operators.joins import HOT_KEY_ROWS_SETTING, join_small_lookup
from pacelake.operators.profiling import profile_columns
from pacelake.operators.versions import latest_per_key
from pacelake.payloads import ACTIVITY
from pacelake.sources.tables import read_table
from tests.support import physical_plan, sample_dir


@pytest.fixture
def table(spark, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )
    return lambda name: read_table(spark, sample_dir("sf0.001"), name)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_validation_parses_each_body_once_without_shuffling(table):
    plan = physical_plan(
        screening.get_valid_records(
            screening.validate_responses(table("responses"), ACTIVITY), ACTIVITY
        )
    )
    assert count_shuffles(plan) == 0
    assert plan.count("parseJson") == 1
    assert "EqualTo(endpoint,activities)" in plan


def test_profiling_uses_single_scan_with_map_side_combine(table):
    plan = physical_plan(profile_columns(table("device_uploads")))
    assert (
        plan.count("FileScan"),
        count_shuffles(plan),
        plan.count("HashAggregate"),
    ) == (1, 1, 2)


def test_search_pushes_down_date_filter(spark, table):
    plan = physical_plan(activity_search(spark, sample_dir("sf0.001")))
    assert "GreaterThanOrEqual(activity_timestamp,2023-01-01)" in plan


def test_report_prunes_unused_columns(table):
    plan = physical_plan(streaks(table("stored_activities")))
    assert "ReadSchema: struct<athlete_id:bigint,activity_timestamp:string>" in plan


@pytest.mark.parametrize("report", [streaks, fitness_and_fatigue, overlaps])
def test_report_windows_share_one_shuffle_after_aggregation(table, report):
    plan = physical_plan(report(table("stored_activities")))
    assert count_shuffles(plan) == 2
    assert "Join" not in plan


def test_rank_limit_is_applied_before_shuffle(table):
    latest_df = latest_per_key(table("activity_feed"), ["id"], ["fetched_at"])
    for ranked_df in (
        latest_df,
        build_leaderboard(table("stored_activities"), table("stored_athletes")),
    ):
        assert re.search(r"WindowGroupLimit .*, Partial", physical_plan(ranked_df))


@pytest.mark.parametrize(("broadcast_rows", "expected_shuffles"), [(100, 0), (2, 2)])
def test_lookup_is_broadcast_only_within_row_threshold(
    table, configure, broadcast_rows, expected_shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    activities_df = table("stored_activities")
    sport_counts_df = activities_df.groupBy("activity_type").count()
    joined_df = join_small_lookup(
        activities_df, sport_counts_df, ["activity_type"], "left", broadcast_rows
    )
    assert count_shuffles(physical_plan(joined_df)) == expected_shuffles


def test_unselected_response_bodies_are_not_shuffled(table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    responses_df = table("responses")
    latest_df = responses_df.orderBy(responses_df.response_id.desc()).limit(1)
    assert count_shuffles(physical_plan(select_responses(responses_df, latest_df))) == 0
    shuffle_join_df = select_responses(responses_df, latest_df, broadcast_rows=0)
    prefiltered_scan_pattern = rf"BroadcastHashJoin .*_cell.*GreaterThanOrEqual\(response_id,{latest_df.first()[0]}\)"
    assert re.search(
        prefiltered_scan_pattern, physical_plan(shuffle_join_df), re.DOTALL
    )
    assert shuffle_join_df.collect() == latest_df.collect()


def test_referential_integrity_check_does_not_read_full_rows_after_first_pass(table):
    assert "activity_name" not in physical_plan(
        check_referential_integrity(
            table("stored_activities"), table("stored_athletes")
        )
    )


def test_fallback_recommendation_join_is_salted(table, configure):
    configure({HOT_KEY_ROWS_SETTING: 2, "spark.sql.autoBroadcastJoinThreshold": -1})
    plan = physical_plan(recommend(table("stored_activities"), picks=500))
    assert re.search(r"hashpartitioning\(.*is_east.*_salt", plan)
