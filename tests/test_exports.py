from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import assert_true, col

from pacelake.plans.exports import (
    read_monthly_partitions,
    overwrite_month_partition,
    write_monthly_partitions,
)
from pacelake.schemas import ACTIVITIES
from pacelake.sources.csv_files import read_csv, write_csv
from tests.made_up import make_stored_activity
from tests.support import frame, collect_sorted_rows

TEXT = st.none() | st.text() | st.text(alphabet='",\\\r\n\t #\x00\ufeffN', max_size=5)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(TEXT, st.none() | st.floats(allow_nan=False), TEXT),
        min_size=100,
        max_size=100,
    )
)
def test_csv_round_trips_arbitrary_strings_and_doubles(spark, tmp_path_factory, rows):
    output_dir = str(tmp_path_factory.mktemp("csv") / "export")
    source_df = frame(spark, rows, "first string, number double, last string")
    write_csv(source_df, output_dir)
    assert sorted(
        map(repr, collect_sorted_rows(read_csv(spark, output_dir, source_df.schema)))
    ) == sorted(map(repr, rows))


def test_csv_preserves_microseconds_and_rejects_single_column_null_row(spark, tmp_path):
    single_column_df = frame(
        spark,
        [(datetime(2024, 3, 10, 2, 30, 0, 123_456),), (None,)],
        "local timestamp_ntz",
    )
    timestamps_df = single_column_df.withColumn(
        "instant", col("local").cast("timestamp_ltz")
    )
    write_csv(timestamps_df, f"{tmp_path}/export")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/export", timestamps_df.schema)
    ) == collect_sorted_rows(timestamps_df)
    with pytest.raises(ValueError, match="blank line"):
        write_csv(single_column_df, f"{tmp_path}/export")


def test_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    output_dir = f"{tmp_path}/export"
    write_csv(spark.range(9), output_dir)
    write_csv(spark.range(1), output_dir)
    with pytest.raises(Exception, match="disk full"):
        write_csv(
            spark.range(9).filter(assert_true(col("id") < 8, "disk full").isNull()),
            output_dir,
        )
    assert collect_sorted_rows(read_csv(spark, output_dir, spark.range(1).schema)) == [
        (0,)
    ]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_overwriting_month_leaves_other_partitions_unchanged(spark, tmp_path):
    def get_other_partition_mtimes():
        files = tmp_path.glob("months/*/*.parquet")
        return {
            path: path.stat().st_mtime_ns
            for path in files
            if "2024-03" not in str(path)
        }

    output_dir = f"{tmp_path}/months"
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    rows = [
        make_stored_activity(1, 1, dst_gap_time),
        make_stored_activity(2, 1, datetime(2024, 4, 1)),
        make_stored_activity(3, 1, "2024-03-32T00:00:00Z"),
    ]
    write_monthly_partitions(
        frame(
            spark, [*rows, make_stored_activity(4, 1, datetime(2024, 3, 1))], ACTIVITIES
        ),
        output_dir,
    )
    mtimes_before = get_other_partition_mtimes()
    overwrite_month_partition(frame(spark, rows, ACTIVITIES), output_dir, "2024-03")
    assert len(mtimes_before) == 2
    assert get_other_partition_mtimes() == mtimes_before
    assert all(
        path.name.startswith("start_month=")
        for path in (tmp_path / "months").iterdir()
        if path.is_dir()
    )
    assert collect_sorted_rows(
        read_monthly_partitions(spark, output_dir).select(
            "activity_id", "start_month", "start_time"
        )
    ) == [
        (1, "2024-03", dst_gap_time),
        (2, "2024-04", datetime(2024, 4, 1)),
        (3, "undated", None),
    ]
