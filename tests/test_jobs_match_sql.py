"""Compare every job that has an exact result with its reference SQL, run in DuckDB."""

import re

import pytest

from pacelake.jobs import all_jobs
from pacelake.operators.joins import HOT_KEY_ROWS_SETTING
from pacelake.plain_sql import load_sql_statements
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    physical_plan,
    sample_dir,
)

JOBS = all_jobs()
SQL_STATEMENTS = load_sql_statements()


def assert_job_matches_sql(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    assert_same_rows(
        result_df,
        create_duckdb_connection(data_dir)
        .sql(SQL_STATEMENTS[job_name])
        .to_arrow_table(),
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_sample_data(spark, name):
    assert_job_matches_sql(spark, name, sample_dir("sf0.01"))


# The edge-case dataset contains only the fitness tables, and infer_types_many_tables reads other tables.
@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if name != "infer_types_many_tables"]
)
def test_job_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, configure, awkward_dir, name
):
    configure({HOT_KEY_ROWS_SETTING: 5, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_job_matches_sql(spark, name, awkward_dir)
