"""Command-line interface. Secrets are read from environment variables to keep them out of process listings."""

import argparse
import inspect
import logging
import os
import sys
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pacelake.jobs import all_jobs
from pacelake.plans.backfill import Backfill, load_histories
from pacelake.plans.loading import LoadRejectedError, Store, replace_table
from pacelake.plans.maintenance import drop_stale_versions, compact_responses
from pacelake.plans.refresh import RefreshRejectedError, TableRefreshResult, refresh
from pacelake.plans.sync import renew_and_sync, sync
from pacelake.plans.tokens import NO_TOKEN, RenewalConfig, prepare_accounts_for_fetch
from pacelake.sources.database import Database
from pacelake.sources.recordings import RecordedService
from pacelake.sources.service import FetchLimits, HttpService, TokenService
from pacelake.sources.warehouse import Warehouse

_JDBC_ENV_VARS = {"user": "PACELAKE_JDBC_USER", "password": "PACELAKE_JDBC_PASSWORD"}
_INPUT_HELP = "a Parquet path, or table:NAME for a catalog table"
_TOKEN_HELP = "the OAuth token endpoint, at which PACELAKE_CLIENT_ID with PACELAKE_CLIENT_SECRET renews tokens"
_DEFAULT_RATE = 10.0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a table was not replaced or a backfill is incomplete."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pacelake").setLevel(logging.INFO)
    try:
        options.command(options)
    except LoadRejectedError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _sync(options: argparse.Namespace) -> None:
    """Fetch all accounts' data and replace both tables; with --token-url, renew tokens first and keep unfetched athletes."""
    if options.service_url:
        service = HttpService(options.service_url, _build_fetch_limits(options))
    else:
        service = RecordedService(_read(options.recorded))
    run_sync = (
        partial(renew_and_sync, renewal=_build_token_renewal(options))
        if options.token_url
        else sync
    )
    _report_refresh_results(
        run_sync(
            _build_warehouse(options),
            _read(options.accounts),
            service,
            strict=options.strict,
            target=_build_store(options),
        )
    )


def _refresh(options: argparse.Namespace) -> None:
    """Replace the activity and athlete tables from landed responses."""
    responses = _read(options.responses)
    _report_refresh_results(
        refresh(
            _build_warehouse(options),
            responses,
            strict=options.strict,
            target=_build_store(options),
        )
    )


def _backfill(options: argparse.Namespace) -> None:
    """Backfill every account's activity history page by page; rerun to resume."""
    accounts = _read(options.accounts)
    renewal = _build_token_renewal(options)
    backfill = Backfill(
        _get_spark_session(),
        options.folder,
        HttpService(options.service_url, _build_fetch_limits(options)),
    )
    if options.load:
        unfinished = load_histories(
            _build_warehouse(options),
            backfill,
            accounts,
            renewal=renewal,
            target=_build_store(options),
        )
    else:
        accounts = prepare_accounts_for_fetch(accounts, renewal)
        backfill.run(accounts)
        unfinished = backfill.unfinished(accounts)
    reason_counts = dict(unfinished.groupBy("reason").count().collect())
    print(f"Accounts that have withdrawn access: {reason_counts.pop(NO_TOKEN, 0)}")
    if reason_counts:
        raise LoadRejectedError(
            f"Some histories are unfinished, and none of them was loaded: {reason_counts}"
        )


def _renew(options: argparse.Namespace) -> None:
    """Renew expired tokens and store all accounts in the vault."""
    prepare_accounts_for_fetch(
        _read(options.accounts), _build_token_renewal(options)
    ).groupBy("renewal").count().show()


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files in a table of landed responses and print the SQL to drop superseded versions."""
    warehouse = _build_warehouse(options)
    print(f"-- Months rewritten: {len(compact_responses(warehouse, options.table))}")
    print(warehouse.drop_statements(warehouse.superseded(options.table)))


def _clean(options: argparse.Namespace) -> None:
    """Print the SQL to drop stale table versions left by superseded or failed loads."""
    print(drop_stale_versions(_build_warehouse(options)))


def _load(options: argparse.Namespace) -> None:
    """Replace a table with arbitrary input data, inferring its column types."""
    print(
        replace_table(
            _build_store(options),
            options.table,
            _read(options.input),
            allow_empty=options.allow_empty,
        )
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a SELECT query against the stored tables."""
    _write_or_show(_build_store(options).query(options.select), options)


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    jobs = all_jobs()
    if options.job not in jobs:
        raise SystemExit(
            f"There is no job {options.job}; the command `jobs` lists them."
        )
    _write_or_show(jobs[options.job](_get_spark_session(), options.data_dir), options)


def _jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    catalog_args, jdbc_args, fetch_args, strict_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    catalog_args.add_argument(
        "--database", help="the catalog database; by default the current one"
    )
    jdbc_args.add_argument(
        "--jdbc-url", help="keep the tables in this relational database instead"
    )
    jdbc_args.add_argument(
        "--jdbc-class",
        help="the JDBC class to connect with, if its jar comes from --jars or --packages",
    )
    jdbc_args.add_argument("--jdbc-schema", help="the tables' schema there")
    fetch_args.add_argument("accounts", help=_INPUT_HELP)
    fetch_args.add_argument(
        "--rate",
        type=float,
        default=_DEFAULT_RATE,
        help="requests per second over the whole cluster",
    )
    fetch_args.add_argument(
        "--vault",
        help="the catalog database for renewed tokens; by default that of --database",
    )
    fetch_args.add_argument(
        "--timeout",
        type=float,
        default=FetchLimits.timeout_seconds,
        help="seconds per request",
    )
    strict_args.add_argument(
        "--strict", action="store_true", help="keep a table whose input has any flaw"
    )
    output_args.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it, its first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="pacelake", description="Load and analyse fitness activities with Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    sync_parser = add_command(
        "sync", _sync, fetch_args, catalog_args, jdbc_args, strict_args
    )
    sync_parser.add_argument("--token-url", help=_TOKEN_HELP)
    source_group = sync_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--service-url", help="the live service's base URL")
    source_group.add_argument(
        "--recorded",
        help=f"landed responses to answer from, for a dry run: {_INPUT_HELP}",
    )
    add_command("refresh", _refresh, catalog_args, jdbc_args, strict_args).add_argument(
        "responses", help=_INPUT_HELP
    )
    backfill_parser = add_command(
        "backfill", _backfill, fetch_args, catalog_args, jdbc_args
    )
    backfill_parser.add_argument(
        "folder", help="where the pages and the progress are kept"
    )
    backfill_parser.add_argument(
        "--service-url", required=True, help="the live service's base URL"
    )
    backfill_parser.add_argument("--token-url", help=_TOKEN_HELP)
    backfill_parser.add_argument(
        "--load",
        action="store_true",
        help="then replace the activities of the complete histories",
    )
    add_command("renew", _renew, fetch_args, catalog_args).add_argument(
        "--token-url", required=True, help=_TOKEN_HELP
    )
    add_command("compact", _compact, catalog_args).add_argument("table")
    add_command("clean", _clean, catalog_args)
    load_parser = add_command("load", _load, catalog_args, jdbc_args)
    load_parser.add_argument("input", help=_INPUT_HELP)
    load_parser.add_argument("table")
    load_parser.add_argument(
        "--allow-empty", action="store_true", help="accept input without rows"
    )
    add_command("sql", _sql, catalog_args, jdbc_args, output_args).add_argument(
        "select"
    )
    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    add_command("jobs", _jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("pacelake").getOrCreate()


def _read(source: str) -> DataFrame:
    spark = _get_spark_session()
    return (
        spark.table(source.removeprefix("table:"))
        if source.startswith("table:")
        else spark.read.parquet(source)
    )


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), options.database)


def _build_store(options: argparse.Namespace) -> Store:
    if not options.jdbc_url:
        return _build_warehouse(options)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _JDBC_ENV_VARS.items()
        if env_var in os.environ
    }
    driver_properties = {"driver": options.jdbc_class} if options.jdbc_class else {}
    return Database(
        _get_spark_session(),
        options.jdbc_url,
        credentials | driver_properties,
        options.jdbc_schema,
    )


def _build_fetch_limits(options: argparse.Namespace) -> FetchLimits:
    return FetchLimits(
        timeout_seconds=options.timeout, requests_per_second=options.rate
    )


def _build_token_renewal(options: argparse.Namespace) -> RenewalConfig | None:
    if not options.token_url:
        return None
    client_credentials = (
        os.environ["PACELAKE_CLIENT_ID"],
        os.environ["PACELAKE_CLIENT_SECRET"],
    )
    service = TokenService(
        options.token_url, *client_credentials, _build_fetch_limits(options)
    )
    return RenewalConfig(
        Warehouse(_get_spark_session(), options.vault or options.database),
        service,
        int(time.time()),
    )


def _report_refresh_results(results: Sequence[TableRefreshResult]) -> None:
    """Print the refresh results and raise if any table was not replaced, so a scheduler can detect stale data."""
    print(*results, sep="\n")
    if not all(result.replaced for result in results):
        raise RefreshRejectedError(results)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)
