import json

import pytest

from pacelake.cli import main
from pacelake.jobs import all_jobs
from pacelake.plain_sql import load_sql_statements
from pacelake.schemas import ACCOUNTS, ACTIVITIES
from pacelake.sources.database import create_embedded_database
from pacelake.sources.service import Service
from tests.made_up import activity, make_stored_activity
from tests.support import assert_same_rows, frame, collect_sorted_rows, sample_dir


def table(name):
    return f"{sample_dir('sf0.001')}/{name}.parquet"


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(load_sql_statements()) <= set(listed_jobs) == set(all_jobs())


def test_run_writes_full_job_result(spark, tmp_path):
    assert (
        main(
            [
                "run",
                "activity_streaks",
                sample_dir("sf0.001"),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    expected = all_jobs()["activity_streaks"](spark, sample_dir("sf0.001"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "nothing", sample_dir("sf0.001")])


def test_recorded_sync_is_queryable_and_rejected_strict_refresh_exits_nonzero(
    warehouse, capsys
):
    database_args = ["--database", warehouse.database]
    assert (
        main(
            [
                "sync",
                table("accounts"),
                "--recorded",
                table("responses"),
                *database_args,
            ]
        )
        == 0
    )
    synced_count = warehouse.read("activities").count()
    assert main(["refresh", table("responses"), "--strict", *database_args]) == 1
    assert (
        main(
            [
                "sql",
                "SELECT concat('rows: ', count(*)) AS n FROM activities",
                *database_args,
            ]
        )
        == 0
    )
    captured = capsys.readouterr()
    assert f"rows: {synced_count}" in captured.out
    assert "Not refreshed: activities" in captured.err


def test_sync_exits_nonzero_when_all_requests_fail(spark, warehouse, tmp_path):
    spark.read.parquet(table("responses")).filter("status <> 200").write.parquet(
        f"{tmp_path}/down"
    )
    assert (
        main(
            [
                "sync",
                table("accounts"),
                "--recorded",
                f"{tmp_path}/down",
                "--database",
                warehouse.database,
            ]
        )
        == 1
    )


def test_backfill_preserves_existing_rows_of_denied_account(
    spark, warehouse, tmp_path, monkeypatch
):
    bodies = {
        account_id: json.dumps(
            [activity(id=10 * account_id, athlete={"id": account_id})]
        )
        for account_id in (1, 2)
    }

    def run_backfill(denied):
        def fetch_page(request, timeout):
            account_id = request["account_id"]
            return (
                (200, bodies[account_id])
                if request["page"] == 1
                else (401 if account_id == denied else 200, "[]")
            )

        monkeypatch.setattr(
            "pacelake.cli.HttpService", lambda url, limits: Service(fetch_page)
        )
        options = [
            "--service-url",
            "https://fitness.example",
            "--load",
            "--database",
            warehouse.database,
        ]
        exit_code = main(
            ["backfill", f"table:{warehouse.database}.logins", str(tmp_path), *options]
        )
        return exit_code, collect_sorted_rows(
            warehouse.read("activities").select("athlete_id", "activity_id")
        )

    warehouse.replace(
        "logins",
        frame(
            spark,
            [(1, 1, "made-up", 0), (2, 2, "made-up", 0), (3, 3, None, 0)],
            ACCOUNTS,
        ),
    )
    warehouse.replace(
        "activities",
        frame(
            spark,
            [make_stored_activity(athlete_id, athlete_id) for athlete_id in (1, 2, 3)],
            ACTIVITIES,
        ),
    )
    assert run_backfill(denied=2) == (1, [(1, 10), (2, 2), (3, 3)])
    assert run_backfill(denied=None) == (0, [(1, 10), (2, 20), (3, 3)])


def test_loads_catalog_table_into_database(spark, warehouse):
    warehouse.attach("names", table("stored_athletes"))
    database = create_embedded_database(spark)
    jdbc_args = ["--jdbc-url", database.url, "--jdbc-schema", "sport"]
    assert (
        main(["load", f"table:{warehouse.database}.names", "athletes", *jdbc_args]) == 0
    )
    assert_same_rows(database.read("sport.athletes"), warehouse.read("names"))
