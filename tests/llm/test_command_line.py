from pacelake.llm import queries
from pacelake.llm.__main__ import main
from tests.support import assert_same_rows, sample_dir


def test_job_writes_full_result(spark, tmp_path):
    main(["exact_duplicates", sample_dir("sf0.001"), f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        queries.exact_duplicates(spark, sample_dir("sf0.001")),
    )
