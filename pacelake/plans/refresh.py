"""Rebuild the activity and athlete tables from landed responses."""

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit

from pacelake.functions.columns import column, record
from pacelake.operators import screening
from pacelake.operators.archive import select_responses
from pacelake.operators.joins import upsert_by_key
from pacelake.operators.versions import latest_per_key
from pacelake.payloads import ACTIVITY, ATHLETE, PAYLOADS, Payload
from pacelake.plans.loading import (
    LoadRejectedError,
    Store,
    quarantine_table_name,
    replace_table,
    read_table_or_empty,
)
from pacelake.schemas import RESPONSE_ORDER
from pacelake.sources.json_files import read_bodies
from pacelake.sources.tables import read_table
from pacelake.sources.warehouse import (
    Warehouse,
    create_cloned_warehouse,
    create_scratch_warehouse,
)
from pacelake.workspace import cached, empty_frame

logger = logging.getLogger(__name__)

REJECTED_ACCOUNTS = "refused_accounts"

_COLUMN_REPORT_SCHEMA = "table_name string, column_name string, ordinal int, row_count bigint, filled_count bigint, sql_type string"

# Validated responses keyed by endpoint, as yielded by `screened_once`.
ValidatedFrames = dict[str, DataFrame]


class TableRefreshResult(NamedTuple):
    """Result of refreshing one table: whether it was replaced, and its validation failure counts."""

    table: str
    replaced: bool
    bad_responses: int
    invalid_records: int


class RefreshRejectedError(LoadRejectedError):
    """Raised when a strict refresh does not replace every table. `results` holds each table's outcome."""

    def __init__(self, results: Sequence[TableRefreshResult]):
        rejected_tables = [
            f"{r.table} ({r.bad_responses} bad responses, {r.invalid_records} invalid records)"
            for r in results
            if not r.replaced
        ]
        super().__init__("Not refreshed: " + ", ".join(rejected_tables))
        self.results = list(results)


@contextmanager
def screened_once(
    responses: DataFrame, payloads: Sequence[Payload] = PAYLOADS
) -> Iterator[ValidatedFrames]:
    """Cache the validated responses until the context exits, so retrying `refresh` does not reparse the bodies."""
    with ExitStack() as stack:
        yield {
            p.endpoint: stack.enter_context(
                cached(screening.validate_responses(responses, p))
            )
            for p in payloads
        }


def refresh(
    warehouse: Warehouse,
    responses: DataFrame | ValidatedFrames,
    *,
    strict: bool = False,
    target: Store | None = None,
    keep_others: bool = False,
) -> list[TableRefreshResult]:
    """Overwrite activities and then athletes with the valid records from successful responses.

    Each table is validated and replaced independently, and is skipped if it has no valid records. In
    `strict` mode, any bad response or invalid record also skips the table, and any skipped table raises
    `RefreshRejectedError`. It is safe to rerun after a failure. Retries within one session can avoid
    reparsing by reusing the responses yielded by `screened_once`.

    Both tables are written to `target` if provided. Quarantined rows are always written to the warehouse.
    With `keep_others`, existing rows are preserved for athletes with no valid incoming records.
    """
    results = _refresh(warehouse, responses, PAYLOADS, strict, target, keep_others)
    if strict and not all(result.replaced for result in results):
        raise RefreshRejectedError(results)
    return results


def refresh_table(
    warehouse: Warehouse, responses: DataFrame, payload: Payload
) -> TableRefreshResult:
    """Refresh one endpoint's table and quarantine table, validating each body once and without a shuffle."""
    return _refresh(warehouse, responses, [payload])[0]


def refresh_from_folder(
    warehouse: Warehouse, folder: str, payload: Payload = ACTIVITY
) -> TableRefreshResult:
    """Refresh a table from a folder of saved JSON bodies. Quarantined rows include their source file."""
    return refresh_table(
        warehouse, read_bodies(warehouse.spark, folder, payload), payload
    )


def refresh_accounts(warehouse: Warehouse, responses: DataFrame) -> None:
    """Replace the activities of athletes whose account's latest activity response is fully valid.

    Rejected accounts keep their existing rows and are recorded in `refused_accounts` with a reason,
    so one failed fetch neither deletes data nor blocks other accounts.
    """
    activity_responses_df = responses.filter(col("endpoint") == ACTIVITY.endpoint)
    latest_df = latest_per_key(
        activity_responses_df.select("account_id", *RESPONSE_ORDER),
        ["account_id"],
        RESPONSE_ORDER,
    )
    with cached(
        screening.validate_responses(
            select_responses(activity_responses_df, latest_df), ACTIVITY
        ).drop("json")
    ) as validated_df:
        invalid_df = validated_df.filter(col("verdict") != screening.VALID)
        warehouse.replace(
            REJECTED_ACCOUNTS,
            invalid_df.groupBy("account_id", "response_id").agg(
                F.min("verdict").alias("reason"), F.min("reason").alias("detail")
            ),
        )
        accepted_df = validated_df.join(
            warehouse.read(REJECTED_ACCOUNTS), "account_id", "left_anti"
        )
        incoming_df = screening.get_valid_records(accepted_df, ACTIVITY)
        warehouse.replace(
            ACTIVITY.table,
            upsert_by_key(
                read_table_or_empty(warehouse, ACTIVITY), incoming_df, "athlete_id"
            ),
        )


def describe_stored_tables(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return the row count, non-null count and declared type of each column, skipping missing tables."""

    def describe_table(table: str) -> DataFrame:
        column_stats = [
            record(
                table_name=lit(table),
                column_name=lit(name),
                ordinal=lit(ordinal),
                row_count=count("*"),
                filled_count=count(column(name)),
                sql_type=lit(sql_type),
            )
            for ordinal, (name, sql_type) in enumerate(
                warehouse.declared_types(table).items(), start=1
            )
        ]
        return (
            warehouse.read(table)
            .agg(array(*column_stats).alias("columns"))
            .select(inline("columns"))
        )

    report_dfs = [describe_table(table) for table in tables if warehouse.exists(table)]
    return reduce(
        DataFrame.unionByName,
        report_dfs,
        empty_frame(warehouse.spark, _COLUMN_REPORT_SCHEMA),
    )


def _refresh(
    warehouse: Warehouse,
    responses: DataFrame | ValidatedFrames,
    payloads: Sequence[Payload],
    strict: bool = False,
    target: Store | None = None,
    keep_others: bool = False,
) -> list[TableRefreshResult]:
    """Validate the endpoints' responses concurrently and replace their tables sequentially."""
    results = []
    validation_context = (
        screened_once(responses, payloads)
        if isinstance(responses, DataFrame)
        else nullcontext(responses)
    )
    with validation_context as validated_by_endpoint, ThreadPoolExecutor() as pool:
        validated_dfs = [
            validated_by_endpoint[payload.endpoint] for payload in payloads
        ]
        error_counts = pool.map(
            partial(_quarantine, warehouse), validated_dfs, payloads
        )
        for validated_df, payload, (bad_responses, invalid_records) in zip(
            validated_dfs, payloads, error_counts, strict=True
        ):
            is_acceptable = not strict or bad_responses + invalid_records == 0
            replaced = is_acceptable and _replace(
                target or warehouse, validated_df, payload, keep_others
            )
            results.append(
                TableRefreshResult(
                    payload.table, replaced, bad_responses, invalid_records
                )
            )
            logger.info("%s", results[-1])
    return results


def _quarantine(
    warehouse: Warehouse, screened: DataFrame, payload: Payload
) -> tuple[int, int]:
    """Quarantine the rejected rows and return the counts of bad responses and invalid records."""
    observation = Observation()
    is_bad_response = col("verdict") == screening.BAD_RESPONSE
    metrics = count_if(is_bad_response).alias("responses"), count_if(
        ~is_bad_response
    ).alias("records")
    warehouse.replace(
        quarantine_table_name(payload.table),
        screening.refused(screened, payload).observe(observation, *metrics),
    )
    return observation.get["responses"], observation.get["records"]


def _replace(
    store: Store, screened: DataFrame, payload: Payload, keep_others: bool
) -> bool:
    records_df = screening.get_valid_records(screened, payload)
    if keep_others:
        if records_df.isEmpty():
            return False
        records_df = upsert_by_key(
            read_table_or_empty(store, payload), records_df, "athlete_id"
        )
    try:
        # Columns holding only 0 or 1, such as an id of 1 or all-zero distances, must not be inferred as boolean.
        replace_table(store, payload.table, records_df, numeric_booleans=False)
    except LoadRejectedError:
        return False
    return True


def _refresh_and_read(
    spark: SparkSession, data_dir: str, payload: Payload
) -> DataFrame:
    warehouse = create_cloned_warehouse(
        spark, data_dir, **{payload.table: f"stored_{payload.table}"}
    )
    refresh_table(warehouse, read_table(spark, data_dir, "responses"), payload)
    return read_table_or_empty(warehouse, payload)


def full_refresh(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Rebuild both tables from all landed responses and return a per-column report.

    Counts and types are read from the stored tables, so the report reflects what readers will see. The
    tables are written to `database`, or to a scratch database by default.
    """
    warehouse = (
        Warehouse(spark, database) if database else create_scratch_warehouse(spark)
    )
    results = refresh(warehouse, read_table(spark, data_dir, "responses"))
    return describe_stored_tables(warehouse, [result.table for result in results])


def refresh_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the activity table from all landed responses and return it.

    Records are not deduplicated. All existing rows are overwritten unless there are no valid records.
    """
    return _refresh_and_read(spark, data_dir, ACTIVITY)


def refresh_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the athlete table from all landed profiles and return it.

    Athletes are not deduplicated. All existing rows are overwritten unless there are no valid profiles.
    """
    return _refresh_and_read(spark, data_dir, ATHLETE)


def refresh_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each account independently from its latest activity response and return the activity table.

    A failed response never falls back to an older one, because that could restore deleted activities.
    """
    warehouse = create_cloned_warehouse(spark, data_dir, activities="stored_activities")
    refresh_accounts(warehouse, read_table(spark, data_dir, "responses"))
    return warehouse.read(ACTIVITY.table)
