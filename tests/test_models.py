"""Evaluate models on a time-based holdout set of activities."""

import math
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col

from pacelake.models import (
    duration,
    forecast,
    lapse,
    recommendations,
    segments,
    sport,
    suspicion,
    terrain,
)
from pacelake.models.training_period import NoTrainingDataError
from pacelake.plain_sql import expand_placeholders
from pacelake.schemas import ACTIVITIES
from pacelake.sources.tables import read_table
from tests.made_up import NOON, make_stored_activity
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    frame,
    collect_sorted_rows,
    sample_dir,
)

SAMPLE_SCALES = ["sf0.01", "sf0.1"]


@pytest.fixture(params=[*SAMPLE_SCALES, "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def is_sample_dataset(data_dir):
    return data_dir.endswith(tuple(SAMPLE_SCALES))


def select(data_dir, statement):
    return (
        create_duckdb_connection(data_dir)
        .sql(expand_placeholders(statement))
        .to_arrow_table()
    )


def test_sport_is_predicted_for_every_holdout_activity(spark, data_dir):
    result = sport.classify_activity_type(spark, data_dir).toArrow()
    holdout_sql = "SELECT activity_id, activity_type FROM {{dated_activities}} WHERE start_date >= '2024-01-01'"
    assert_same_rows(
        result.drop_columns("predicted_type"), select(data_dir, holdout_sql)
    )
    assert result["predicted_type"].null_count == 0
    if is_sample_dataset(data_dir):
        labelled_pdf = result.drop_null().to_pandas()
        assert (
            labelled_pdf.activity_type == labelled_pdf.predicted_type
        ).mean() >= 0.85


def test_sport_model_fits_single_class_but_raises_without_labels(spark, tmp_path):
    activities_df = frame(
        spark,
        [make_stored_activity(1, 1, type="Run"), make_stored_activity(2, 1)],
        ACTIVITIES,
    )
    sport.fit_sport_model(activities_df, f"{tmp_path}/model")
    assert (
        collect_sorted_rows(
            sport.with_predicted_type(activities_df, f"{tmp_path}/model").select(
                "predicted_type"
            )
        )
        == [("Run",)] * 2
    )
    with pytest.raises(NoTrainingDataError):
        sport.fit_sport_model(
            activities_df.where("activity_id = 2"), f"{tmp_path}/none"
        )


def test_duration_is_predicted_for_every_holdout_activity(spark, data_dir):
    result = duration.predict_duration(spark, data_dir).toArrow()
    holdout_sql = """SELECT activity_id, athlete_id, activity_duration_seconds FROM {{dated_activities}}
               WHERE start_date >= '2024-01-01' AND activity_distance > 0"""
    assert_same_rows(
        result.drop_columns("predicted_seconds"), select(data_dir, holdout_sql)
    )
    assert all(
        0 < seconds < math.inf for seconds in result["predicted_seconds"].to_pylist()
    )
    if is_sample_dataset(data_dir):
        labelled_pdf = result.to_pandas().query("activity_duration_seconds > 0")
        assert (
            labelled_pdf.predicted_seconds / labelled_pdf.activity_duration_seconds - 1
        ).abs().median() <= 0.12


def test_pace_falls_back_from_athlete_to_sport_to_global(spark, tmp_path):
    def make_activity(athlete_id, activity_type, seconds=None):
        return make_stored_activity(
            0, athlete_id, type=activity_type, distance=1000.0, duration_seconds=seconds
        )

    train_rows = (
        [make_activity(1, "Run", 400)] * 5
        + [make_activity(2, "Run", 100)] * 2
        + [make_activity(3, "Swim", 1200)]
    )
    duration.fit_pace_model(frame(spark, train_rows, ACTIVITIES), f"{tmp_path}/model")
    test_df = frame(
        spark,
        [make_activity(2, "Run"), make_activity(8, "Swim"), make_activity(9, None)],
        ACTIVITIES,
    )
    predictions_df = duration.with_predicted_seconds(
        test_df, f"{tmp_path}/model"
    ).select("athlete_id", "predicted_seconds")
    assert dict(collect_sorted_rows(predictions_df)) == pytest.approx(
        {2: 200, 8: 1200, 9: 400}
    )


def test_elevation_is_imputed_for_every_geolocated_activity_outside_training_set(
    spark, data_dir
):
    result = terrain.impute_elevation(spark, data_dir).toArrow()
    expected_sql = """SELECT activity_id, activity_elevation_low FROM {{dated_activities}}
                WHERE has_begin AND (start_date >= '2024-01-01' OR activity_elevation_low IS NULL)"""
    assert_same_rows(
        result.drop_columns("predicted_low"), select(data_dir, expected_sql)
    )
    assert all(map(math.isfinite, result["predicted_low"].to_pylist()))
    if is_sample_dataset(data_dir):
        labelled_pdf = result.drop_null().to_pandas()
        assert (
            labelled_pdf.predicted_low - labelled_pdf.activity_elevation_low
        ).abs().median() <= 12


def test_terrain_model_predicts_at_antipode_of_training_data(spark, tmp_path):
    train_df = frame(
        spark,
        [
            make_stored_activity(
                1, 1, begin_latitude=-90.0, begin_longitude=-180.0, elevation_low=70.0
            )
        ],
        ACTIVITIES,
    )
    terrain.fit_terrain_model(train_df, f"{tmp_path}/model")
    antipode_df = frame(
        spark,
        [make_stored_activity(2, 1, begin_latitude=90.0, begin_longitude=180.0)],
        ACTIVITIES,
    )
    assert (
        terrain.with_predicted_low(antipode_df, f"{tmp_path}/model")
        .first()
        .predicted_low
        == 70.0
    )


def test_lapsed_athletes_score_higher_than_retained_athletes(spark, data_dir):
    result = lapse.predict_lapse(spark, data_dir).toArrow()
    labels_sql = """
        WITH months AS (
            SELECT DISTINCT athlete_id, date_trunc('month', start_date)::DATE AS start_month FROM {{dated_activities}}
        )
        SELECT this.*, following.athlete_id IS NULL AS lapsed
        FROM months this LEFT JOIN months following
          ON following.athlete_id = this.athlete_id AND following.start_month = this.start_month + INTERVAL 1 MONTH
        WHERE this.start_month BETWEEN '2024-01-01' AND '2024-05-01'"""
    assert_same_rows(
        result.drop_columns("lapse_probability"), select(data_dir, labels_sql)
    )
    scored_pdf = result.to_pandas()
    assert scored_pdf.lapse_probability.between(0, 1).all()
    if is_sample_dataset(data_dir):
        lapsed_count = scored_pdf.lapsed.sum()
        retained_count = (~scored_pdf.lapsed).sum()
        mann_whitney_u = (
            scored_pdf.lapse_probability.rank()[scored_pdf.lapsed].sum()
            - lapsed_count * (lapsed_count + 1) / 2
        )
        assert mann_whitney_u / (lapsed_count * retained_count) >= 0.70


def test_segments_explain_most_variance_in_sport_shares(spark, warehouse, data_dir):
    result = segments.segment_athletes(
        warehouse, read_table(spark, data_dir, "stored_activities")
    ).toPandas()
    shares = result[segments.SHARE_COLUMNS]
    assert (
        len(result)
        == select(
            data_dir, "SELECT DISTINCT athlete_id FROM stored_activities"
        ).num_rows
    )
    assert shares.sum(axis=1).tolist() == pytest.approx([1] * len(result))
    assert result.segment.between(0, 5).all()
    profiles_df = warehouse.read(segments.SEGMENT_PROFILES).select(
        "segment", "athletes"
    )
    assert (
        dict(collect_sorted_rows(profiles_df))
        == result.segment.value_counts().to_dict()
    )
    if is_sample_dataset(data_dir):
        within_cluster_sse = (
            ((shares - shares.groupby(result.segment).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert (
            within_cluster_sse
            <= 0.25 * ((shares - shares.mean()) ** 2).to_numpy().sum()
        )


def test_forecast_outperforms_previous_month_baseline(spark, data_dir):
    result = forecast.forecast_monthly_distance(spark, data_dir).toArrow()
    distances_sql = """
        SELECT athlete_id, sum(if(month(start_date) = 5, activity_distance, 0)) AS may_distance,
               sum(if(month(start_date) = 6, activity_distance, 0)) AS june_distance
        FROM {{dated_activities}}
        WHERE activity_distance > 0 AND start_date BETWEEN '2024-03-01' AND '2024-06-30'
        GROUP BY athlete_id HAVING min(month(start_date)) < 6"""
    assert_same_rows(
        result.drop_columns("forecast_distance"), select(data_dir, distances_sql)
    )
    forecast_pdf = result.to_pandas()
    assert forecast_pdf.forecast_distance.between(0, math.inf, inclusive="left").all()
    if is_sample_dataset(data_dir):
        absolute_errors = (
            forecast_pdf[["forecast_distance", "may_distance"]]
            .sub(forecast_pdf.june_distance, axis=0)
            .abs()
            .sum()
        )
        assert absolute_errors.forecast_distance < absolute_errors.may_distance * (
            1 if len(forecast_pdf) >= 500 else 1.15
        )


def test_forecast_and_lapse_features_do_not_leak_future_data(spark):
    activities_df = read_table(spark, sample_dir("sf0.001"), "stored_activities")
    before_cutoff_df = activities_df.where(col("activity_timestamp") < "2024-03")
    forecasts = [
        forecast.forecast_distance(df, date(2024, 3, 1)).drop("distance")
        for df in (activities_df, before_cutoff_df)
    ]
    assert_same_rows(*forecasts)
    features = [
        sorted(
            lapse.build_athlete_month_features(df)
            .where("start_month < '2024-03-01'")
            .drop("lapsed")
            .collect()
        )
        for df in (activities_df, before_cutoff_df)
    ]
    assert features[0] == features[1]


def test_recommendations_are_known_unvisited_places_and_meet_minimum_hit_rate(
    spark, data_dir
):
    recommendations_pdf = recommendations.recommend_start_places(
        spark, data_dir
    ).toPandas()
    visits_pdf = select(
        data_dir,
        """SELECT athlete_id, start_date >= '2024-01-01' AS is_later,
                  floor(100 * activity_begin_latitude)::INT AS cell_y,
                  floor(100 * activity_begin_longitude)::INT AS cell_x
           FROM {{dated_activities}} WHERE has_begin""",
    ).to_pandas()

    def group_cells_by_athlete(pdf: pd.DataFrame):
        return {
            athlete_id: set(zip(group.cell_y, group.cell_x, strict=True))
            for athlete_id, group in pdf.groupby("athlete_id")
        }

    train_cells = group_cells_by_athlete(visits_pdf[~visits_pdf.is_later])
    holdout_cells = group_cells_by_athlete(visits_pdf[visits_pdf.is_later])
    recommended_cells = group_cells_by_athlete(recommendations_pdf)
    known_cells = set().union(*train_cells.values())
    for athlete_id, visited_cells in train_cells.items():
        assert recommended_cells.get(athlete_id, set()) <= known_cells - visited_cells
        assert sorted(
            recommendations_pdf.pick[recommendations_pdf.athlete_id == athlete_id]
        ) == list(range(1, min(5, len(known_cells - visited_cells)) + 1))
    assert sum(map(len, recommended_cells.values())) == len(recommendations_pdf)
    if is_sample_dataset(data_dir):
        athletes_with_new_cells = [
            athlete_id
            for athlete_id in train_cells
            if holdout_cells.get(athlete_id, set()) - train_cells[athlete_id]
        ]
        hits = [
            bool(recommended_cells[athlete_id] & holdout_cells[athlete_id])
            for athlete_id in athletes_with_new_cells
        ]
        assert sum(hits) >= 0.3 * len(hits)


def test_only_injected_anomalies_are_flagged_with_expected_reasons(spark):
    def make_run(activity_id, start=None, speed=3.0, latitude=50.0, **overrides):
        defaults = {"type": "Run", "distance": 3000 * speed, "duration_seconds": 3100}
        defaults |= {"avg_speed": speed, "max_speed": 4.5}
        coordinates = {
            "begin_latitude": latitude,
            "begin_longitude": 8.0,
            "end_latitude": latitude,
            "end_longitude": 8.0,
        }
        return make_stored_activity(
            activity_id,
            1,
            start or NOON + timedelta(days=activity_id),
            **defaults | coordinates | overrides,
        )

    normal_runs = [make_run(n, speed=2.8 + n / 100) for n in range(40)]
    anomalies = {
        "too_fast_for_sport": make_run(100, speed=20.0, max_speed=30.0),
        "speed_spike": make_run(101, max_speed=90.0),
        "left_running": make_run(102, duration_seconds=500_000),
        "distance_exceeds_speed": make_run(103, distance=42_000.0),
        "ends_out_of_reach": make_run(104, end_latitude=52.0),
        "impossible_journey": make_run(105, NOON + timedelta(hours=1), latitude=-40.0),
        "contradictory_values": make_run(106, max_speed=1.0),
    }
    scores_df = suspicion.compute_suspicion_scores(
        frame(
            spark,
            [*normal_runs, *anomalies.values(), make_stored_activity(200, 2, None)],
            ACTIVITIES,
        )
    )
    flagged_df = scores_df.where("score > 0").select("main_reason", "activity_id")
    assert dict(collect_sorted_rows(flagged_df)) == {
        reason: row["activity_id"] for reason, row in anomalies.items()
    }
    assert scores_df.where("score = 0").count() == 41


def test_every_activity_is_scored_once_and_few_are_flagged(spark, data_dir):
    result = suspicion.suspicious_activity_scores(spark, data_dir).toArrow()
    expected_ids = select(
        data_dir, "SELECT DISTINCT activity_id, athlete_id FROM stored_activities"
    )
    assert_same_rows(result.select(expected_ids.column_names), expected_ids)
    scores = result["score"].to_pandas()
    assert scores.between(0, 1).all()
    if is_sample_dataset(data_dir):
        assert 0 < (scores > 0.5).mean() < 0.05


def test_recommendations_fall_back_to_most_visited_places_when_none_are_nearby(spark):
    athlete_latitudes = [
        (athlete_id, float(latitude))
        for latitude in range(1, 21)
        for athlete_id in range(latitude)
    ]
    visits = [
        make_stored_activity(
            0, athlete_id, begin_latitude=latitude, begin_longitude=5.0
        )
        for athlete_id, latitude in athlete_latitudes
    ]
    isolated_visit = make_stored_activity(
        0, 99, begin_latitude=-50.0, begin_longitude=5.0
    )
    recommendations_df = recommendations.recommend(
        frame(spark, [*visits, isolated_visit], ACTIVITIES)
    ).where("athlete_id = 99")
    assert [row[2] // 100 for row in collect_sorted_rows(recommendations_df)] == [
        20,
        19,
        18,
        17,
        16,
    ]


def test_sport_model_learns_rarest_of_over_100_classes(spark, tmp_path):
    common_rows = [
        make_stored_activity(n, 1, type=f"sport {n}", avg_speed=3.0, distance=100.0 * n)
        for n in range(1, 101)
    ]
    rare_row = make_stored_activity(0, 1, type="Luge", avg_speed=40.0, distance=1500.0)
    sport.fit_sport_model(
        frame(spark, common_rows * 4 + [rare_row] * 3, ACTIVITIES), f"{tmp_path}/model"
    )
    test_df = frame(spark, [rare_row | {"activity_avg_speed": 41.0}], ACTIVITIES)
    assert (
        sport.with_predicted_type(test_df, f"{tmp_path}/model").first().predicted_type
        == "Luge"
    )
