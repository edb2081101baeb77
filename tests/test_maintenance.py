import pytest
from pyspark.sql.functions import assert_true, col

from pacelake.plans.erasure import IncompleteErasureError, erase_athletes
from pacelake.plans.maintenance import drop_stale_versions, compact_responses
from pacelake.schemas import RESPONSES
from pacelake.sources.folders import rename
from pacelake.sources.warehouse import Warehouse
from tests.made_up import NOON, response
from tests.support import frame, physical_plan, collect_sorted_rows

MONTH_SECONDS = 31 * 86_400


@pytest.fixture
def earlier_process(spark, warehouse, monkeypatch):
    """Return a function that simulates a table load by another process."""

    def load_table(table_name, df):
        with monkeypatch.context() as patch:
            patch.setattr("pacelake.sources.warehouse._PROCESS", "0" * 16)
            Warehouse(spark, warehouse.database).replace(table_name, df)

    return load_table


def fail(*_):
    raise ConnectionError("catalog down")


def test_append_is_atomic_and_does_not_rewrite_existing_files(
    spark, warehouse, monkeypatch
):
    warehouse.replace("t", spark.range(3))
    original_files = set(warehouse.read("t").inputFiles())
    with pytest.raises(Exception, match="disk full"):
        warehouse.append(
            "t", spark.range(9).filter(assert_true(col("id") < 8, "disk full").isNull())
        )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_point", fail)
        warehouse.append("t", spark.range(9))
    assert (warehouse.read("t").count(), warehouse.superseded()) == (3, [])
    warehouse.append("t", spark.range(9))
    assert warehouse.read("t").count() == 12
    assert original_files < set(warehouse.read("t").inputFiles())


def test_cleanup_drops_own_versions_returns_sql_for_others_and_ignores_unrelated_tables(
    spark, warehouse, earlier_process
):
    unrelated_table = f"t__v{'0' * 32}"
    spark.range(4).write.saveAsTable(f"{warehouse.database}.{unrelated_table}")
    earlier_process("t", spark.range(1))
    for row_count in (2, 3):
        Warehouse(spark, warehouse.database).replace("t", spark.range(row_count))
    cleanup_sql = drop_stale_versions(warehouse)
    assert [warehouse.read(version).count() for version in warehouse.superseded()] == [
        1
    ]
    spark.sql(cleanup_sql)
    assert (
        drop_stale_versions(warehouse),
        warehouse.read("t").count(),
        warehouse.read(unrelated_table).count(),
    ) == ("", 3, 4)


def test_erasure_from_new_instance_covers_all_versions_or_reports_remaining(
    spark, warehouse, earlier_process
):
    athletes_df = spark.range(3).toDF("athlete_id")
    revoked_df = spark.range(1).toDF("athlete_id")
    earlier_process("t", athletes_df)
    for _ in range(2):
        Warehouse(spark, warehouse.database).replace("t", athletes_df)
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_athletes(warehouse, revoked_df, ["t"])
    spark.sql(exc_info.value.statements)
    assert collect_sorted_rows(erase_athletes(warehouse, revoked_df, ["t"])) == [
        ("t", 2, 0, 0, 2)
    ]
    assert warehouse.superseded("t") == []


def test_compaction_preserves_rows_and_rewrites_only_uncompacted_months(
    spark, warehouse, monkeypatch
):
    rows = [
        response(n, [None, "", "x"][n % 3], seconds=n % 2 * MONTH_SECONDS)
        for n in range(7)
    ]
    warehouse.replace("t", frame(spark, rows[:3], RESPONSES))
    warehouse.append("t", frame(spark, rows[3:6], RESPONSES))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_point", fail)
        compact_responses(warehouse, "t")
    assert len(compact_responses(warehouse, "t")) == 2
    compacted_files = set(warehouse.read("t").inputFiles())
    assert (
        len(compacted_files),
        warehouse.superseded(),
        compact_responses(warehouse, "t"),
    ) == (2, [], [])

    warehouse.append("t", frame(spark, rows[6:], RESPONSES))
    assert compact_responses(warehouse, "t") == [("activities", NOON.date())]
    assert len(compacted_files & set(warehouse.read("t").inputFiles())) == 1
    assert collect_sorted_rows(warehouse.read("t")) == collect_sorted_rows(
        frame(spark, rows, RESPONSES)
    )


def test_compaction_scans_each_part_once_and_shuffles_once_for_all_months(
    spark, warehouse, monkeypatch
):
    plans = []

    def regroup_spy(
        self, name, retained_parts, frames, regroup=Warehouse.regroup, **options
    ):
        plans.extend(map(physical_plan, frames))
        regroup(self, name, retained_parts, frames, **options)

    responses_df = frame(
        spark,
        [response(n, "x", seconds=n * MONTH_SECONDS) for n in range(3)],
        RESPONSES,
    )
    warehouse.replace("t", responses_df)
    warehouse.append("t", responses_df)
    monkeypatch.setattr(Warehouse, "regroup", regroup_spy)
    assert len(compact_responses(warehouse, "t")) == len(warehouse.parts("t")) == 3
    assert ["".join(plans).count(node) for node in ("FileScan", "Exchange ")] == [2, 1]


def test_compaction_preserves_null_keys_duplicates_and_declared_widths(spark, tmp_path):
    warehouse = Warehouse(spark, "odd_archive", str(tmp_path / "odd archive"))
    null_timestamp_row = response(1, "") | {"fetched_at": None}
    null_keys_row = response(None, None, endpoint=None, account_id=None)
    responses_df = frame(
        spark,
        [
            null_timestamp_row,
            null_keys_row,
            null_keys_row | {"fetched_at": None},
            response(2, "x", endpoint=""),
        ],
        RESPONSES,
    )
    warehouse.replace("t", responses_df.limit(0), {"body": "VARCHAR(7)"})
    assert compact_responses(warehouse, "t") == []
    for _ in range(2):
        warehouse.append("t", responses_df)
    original_types = warehouse.declared_types("t")
    assert (
        len(compact_responses(warehouse, "t"))
        == len(list(tmp_path.rglob("*.parquet")))
        == 4
    )
    assert collect_sorted_rows(warehouse.read("t")) == collect_sorted_rows(
        responses_df.union(responses_df)
    )
    assert (warehouse.declared_types("t"), compact_responses(warehouse, "t")) == (
        original_types,
        [],
    )


def test_compaction_splits_large_month_into_balanced_sorted_files_despite_timestamp_skew(
    spark, warehouse
):
    rows = [
        response(n, f"body {n}", account_id=n, seconds=n % 2 * -n) for n in range(3000)
    ]
    warehouse.replace(
        "t",
        frame(
            spark, [*rows, response(3000, "x", seconds=MONTH_SECONDS)], RESPONSES
        ).coalesce(1),
    )
    [part_df] = warehouse.parts("t").values()
    compact_responses(
        warehouse,
        "t",
        file_bytes=part_df.select("_metadata.file_size").first()[0] * 2 // 5,
    )
    timestamps_per_file = [
        spark.read.parquet(path).select("fetched_at").collect()
        for path in warehouse.read("t").inputFiles()
    ]
    assert sorted(map(len, timestamps_per_file)) == pytest.approx(
        [1, 1000, 1000, 1000], rel=0.1
    )
    assert all(timestamps == sorted(timestamps) for timestamps in timestamps_per_file)


def test_compaction_rolls_back_when_renaming_a_new_part_fails(
    spark, warehouse, monkeypatch
):
    def rename_or_fail(spark, source, target):
        if "=1/" in source:
            raise OSError("storage down")
        rename(spark, source, target)

    responses_df = frame(
        spark,
        [response(n, "x", seconds=n * MONTH_SECONDS) for n in range(3)],
        RESPONSES,
    )
    warehouse.replace("t", responses_df)
    monkeypatch.setattr("pacelake.sources.warehouse.rename", rename_or_fail)
    with pytest.raises(OSError, match="storage down"):
        compact_responses(warehouse, "t")
    assert (collect_sorted_rows(warehouse.read("t")), warehouse.superseded()) == (
        collect_sorted_rows(responses_df),
        [],
    )
