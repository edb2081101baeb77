"""Paginate through each account's full activity history and load the histories that are complete."""

import itertools
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    json_array_length,
    least,
    lit,
    sequence,
    size,
    struct,
    to_json,
    when,
)

from pacelake.audits.accounts import START_OF_2025
from pacelake.functions.columns import has_text
from pacelake.operators import screening
from pacelake.operators.joins import join_small_lookup, upsert_by_key
from pacelake.operators.versions import latest_per_key
from pacelake.payloads import ACTIVITY
from pacelake.plans.loading import (
    Store,
    quarantine_table_name,
    replace_table,
    read_table_or_empty,
)
from pacelake.plans.tokens import (
    RenewalConfig,
    prepare_accounts_for_fetch,
    load_recorded_renewal,
)
from pacelake.sources.batch_folders import AppendTable
from pacelake.sources.recordings import RecordedHistoryService
from pacelake.sources.service import FetchLimits, Paging, Service
from pacelake.sources.tables import read_table
from pacelake.sources.transport import DENIED, END, FAILED, FILLED, SKIPPED
from pacelake.sources.warehouse import Warehouse, create_cloned_warehouse
from pacelake.workspace import cached, scratch_folder, stage

logger = logging.getLogger(__name__)

COMPLETE = "complete"
UNFINISHED_ACCOUNTS = "unfinished_accounts"

# Each wave multiplies an account's page limit by the growth factor, up to a maximum number of new page ranges.
_GROWTH_FACTOR = 4
_MAX_NEW_PAGE_RANGES = 1024

_PAGE_RESPONSES_SCHEMA = (
    "account_id bigint, endpoint string, last_page bigint, page bigint, attempts int, outcome string, status int, "
    "body string, fetched_at timestamp_ntz, record_count int, wave int"
)


class Backfill:
    """A resumable backfill that tracks progress by persisting its responses to a folder.

    A history ends at its first empty page. Each task fetches a page range sequentially and stops at
    that page, so short histories waste no requests. Long histories are fetched in waves (batches) with
    a growing number of parallel page ranges; each range past the end costs one request.
    The service's `FetchLimits` set the rate limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        service: Service,
        paging: Paging = Paging(),
    ):
        self.service, self.paging = service, paging
        self._answers = AppendTable(spark, folder, _PAGE_RESPONSES_SCHEMA)

    def run(self, accounts: DataFrame, max_waves: int | None = None) -> bool:
        """Fetch pages, returning True once none are pending or False if `max_waves` is reached first.

        Fetching stops for an account when a page is denied or exhausts its retries. However a run
        ends, the next one resumes after the last committed wave and retries those pages.
        """
        first_wave = self._answers.next_batch()
        range_size = self.paging.stretch_pages
        with cached(
            accounts.filter(has_text("access_token")).select(
                "account_id", "access_token"
            )
        ) as tokens_df:
            # An account with no pending pages in one wave has none in the next, so this set only shrinks.
            pending_df = tokens_df
            for wave in itertools.islice(itertools.count(first_wave), max_waves):
                # Join tokens after staging so that they are never written to the scratch folder.
                pending_df = _stage_if_nonempty(
                    self._next_pages(pending_df.select("account_id"), wave, first_wave),
                    "stretches",
                )
                if pending_df is None:
                    return True
                page_ranges_df = pending_df.join(tokens_df, "account_id").withColumn(
                    "first_page", explode("starts")
                )
                page_ranges_df = page_ranges_df.drop("starts").withColumns(
                    {
                        "endpoint": lit(ACTIVITY.endpoint),
                        "last_page": ceil(col("first_page") / range_size) * range_size,
                    }
                )
                responses = self.service.page(
                    page_ranges_df, ["account_id", "endpoint", "last_page"], self.paging
                )
                self._answers.commit(
                    _with_record_count(responses).withColumn("wave", lit(wave)), wave
                )
                logger.info("Stored wave %d", wave)
        return False

    def pages(self) -> DataFrame:
        """Return one response per page of each complete history, in the format that a refresh loads."""
        end_pages_df = (
            self._progress()
            .filter(col("stop.outcome") == END)
            .select("account_id", "end")
        )
        nonempty_pages_df = join_small_lookup(
            self._answers.read().filter(col("outcome") == FILLED),
            end_pages_df,
            ["account_id"],
        )
        history_pages_df = nonempty_pages_df.filter(col("page") < col("end"))
        return history_pages_df.select(
            "account_id", "endpoint", "page", "status", "body", "fetched_at"
        )

    def report(self, accounts: DataFrame) -> DataFrame:
        """Return each account's current `outcome`, the `last_page` where it occurred, and fetch totals.

        The outcome is complete, denied, failed, unfinished or skipped (no token).
        """
        outcome = when(col("stop.outcome") == END, COMPLETE).otherwise(
            col("stop.outcome")
        )
        outcome = coalesce(
            outcome, when(has_text("access_token"), "unfinished").otherwise(SKIPPED)
        )
        metric_cols = ["pages", "records", "requests"]
        report_df = accounts.select("account_id", "access_token").join(
            self._progress(), "account_id", "left"
        )
        report_df = report_df.select(
            "account_id",
            outcome.alias("outcome"),
            col("stop.page").alias("last_page"),
            *metric_cols,
        )
        return report_df.fillna(0, metric_cols)

    def unfinished(self, accounts: DataFrame) -> DataFrame:
        """Return `reason` and `last_page` per incomplete account. Expects `prepare_accounts_for_fetch` output."""
        report_df = self.report(accounts).filter(col("outcome") != COMPLETE)
        report_df = report_df.join(
            accounts.select("account_id", "refusal"), "account_id"
        )
        return report_df.select(
            "account_id", coalesce("refusal", "outcome").alias("reason"), "last_page"
        )

    def _progress(self, only_wave: int | None = None) -> DataFrame:
        """Return each account's totals, last scheduled page (`asked`), first `stop` and failed or denied pages (`gaps`).

        No new page range is scheduled while a gap exists, so there is at most one wave's worth of gaps.
        """
        metrics = {
            "pages": (col("outcome") == FILLED).cast("int"),
            "records": "record_count",
            "requests": "attempts",
        }
        responses = (
            self._answers.read()
            if only_wave is None
            else self._answers.read_batch(only_wave)
        )
        page_ranges_df = responses.groupBy("account_id", "last_page").agg(
            *[F.sum(value).alias(name) for name, value in metrics.items()],
            F.max(struct("page", "wave", "outcome")).alias("last"),
        )

        def last_response_if(*outcomes: str) -> Column:
            return when(col("last.outcome").isin(*outcomes), col("last"))

        return page_ranges_df.groupBy("account_id").agg(
            *[F.sum(name).alias(name) for name in metrics],
            F.max("last_page").alias("asked"),
            F.min(last_response_if(END, DENIED, FAILED)).alias("stop"),
            F.min(last_response_if(END))["page"].alias("end"),
            collect_list(last_response_if(DENIED, FAILED)).alias("gaps"),
        )

    def _next_pages(
        self, account_ids: DataFrame, wave: int, first_wave: int
    ) -> DataFrame:
        """Return the accounts with pending pages in this run, with the first page of each range in `starts`.

        Only the first wave of a run retries old gaps. An account in a later wave had only fully fetched
        page ranges before it, so that wave's responses alone determine its next requests.
        """
        progress_df = self._progress(
            only_wave=wave - 1 if wave - 1 > first_wave else None
        )
        range_size = self.paging.stretch_pages
        last_scheduled = coalesce("asked", lit(0))
        page_limit = greatest(
            least(
                last_scheduled * _GROWTH_FACTOR,
                last_scheduled + _MAX_NEW_PAGE_RANGES * range_size,
            ),
            lit(range_size),
        )
        gaps_before_end = F.filter(
            "gaps", lambda gap: col("end").isNull() | (gap["page"] < col("end"))
        )
        gaps_to_retry = F.filter(gaps_before_end, lambda gap: gap["wave"] < first_wave)
        start_pages = when(
            col("stop").isNull(),
            sequence(last_scheduled + 1, page_limit, lit(range_size)),
        ).otherwise(gaps_to_retry["page"])
        pending_df = account_ids.join(progress_df, "account_id", "left").select(
            "account_id", start_pages.alias("starts")
        )
        return pending_df.filter(size("starts") > 0)


def load_histories(
    warehouse: Warehouse,
    backfill: Backfill,
    accounts: DataFrame,
    *,
    renewal: RenewalConfig | None = None,
    target: Store | None = None,
) -> DataFrame:
    """Optionally renew tokens, run the backfill, and replace the activities of athletes in complete histories.

    Pages overlap, so activities are deduplicated by keeping the highest account, page and record index.
    Invalid records and records with a null id are quarantined. Incomplete accounts and empty
    histories neither add nor delete rows. Returns the incomplete accounts with a `reason` for
    each, and also writes them to `unfinished_accounts`.
    """
    accounts = prepare_accounts_for_fetch(accounts, renewal)
    store = target or warehouse
    backfill.run(accounts)
    with cached(
        _reject_missing_ids(screening.validate_responses(backfill.pages(), ACTIVITY))
    ) as validated_df:
        warehouse.replace(
            quarantine_table_name(ACTIVITY.table),
            screening.refused(validated_df, ACTIVITY),
        )
        order_cols = ["account_id", "page", "record_index"]
        latest_df = latest_per_key(
            screening.get_valid_records(validated_df, ACTIVITY, *order_cols),
            ["activity_id"],
            order_cols,
        )
        updates_df = _stage_if_nonempty(latest_df.drop(*order_cols), "histories")
    if updates_df is not None:
        merged_df = upsert_by_key(
            read_table_or_empty(store, ACTIVITY), updates_df, "athlete_id"
        )
        replace_table(store, ACTIVITY.table, merged_df, numeric_booleans=False)
    warehouse.replace(UNFINISHED_ACCOUNTS, backfill.unfinished(accounts))
    return warehouse.read(UNFINISHED_ACCOUNTS)


def _stage_if_nonempty(df: DataFrame, label: str) -> DataFrame | None:
    """Stage a DataFrame and return it, or None if it is empty. Rows are counted during the write."""
    observation = Observation()
    staged_df = stage(df.observe(observation, count("*").alias("rows")), label)
    return staged_df if observation.get["rows"] else None


def _reject_missing_ids(validated_df: DataFrame) -> DataFrame:
    """Mark otherwise valid records as invalid if their activity id or athlete id is null."""
    reason = when(col("activity_id").isNull(), "id:null").when(
        col("athlete_id").isNull(), "athlete:null"
    )
    is_rejected = (col("verdict") == screening.VALID) & reason.isNotNull()
    row_json = to_json(struct(*ACTIVITY.table_schema.names))
    overrides = {
        "verdict": screening.INVALID_RECORD,
        "reason": reason,
        "json": row_json,
    }
    return validated_df.withColumns(
        {
            name: when(is_rejected, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def _with_record_count(responses: DataFrame) -> DataFrame:
    """Add `record_count` and mark pages rejected by the loader's stricter parser as failed, unless denied."""
    has_error = col("fault").isNotNull()
    outcome = when(has_error & (col("outcome") != DENIED), FAILED).otherwise(
        col("outcome")
    )
    updated_cols = {
        "record_count": when(~has_error, json_array_length("body")),
        "outcome": outcome,
    }
    return screening.parse_responses(responses).withColumns(updated_cols)


def _create_dry_run_backfill(
    spark: SparkSession, data_dir: str, folder: str, requests_per_second: float
) -> Backfill:
    limits = FetchLimits(requests_per_second=requests_per_second, threads=2)
    service = RecordedHistoryService(
        read_table(spark, data_dir, "history_pages"), limits
    )
    return Backfill(spark, folder, service, Paging(retry_delay_seconds=0))


def fetch_history_backfill(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    requests_per_second: float = 2000,
) -> DataFrame:
    """Paginate through the recorded histories of all accounts with a token and report progress per account.

    Each page gets up to three attempts. `last_page` is the empty page that ends a history, or the page
    that was denied or exhausted its retries. Pass the `folder` of a previous run to resume it.
    """
    accounts = read_table(spark, data_dir, "accounts")
    backfill = _create_dry_run_backfill(
        spark,
        data_dir,
        folder or scratch_folder(spark, "backfill"),
        requests_per_second,
    )
    backfill.run(accounts)
    return backfill.report(accounts).select("account_id", "outcome", "last_page")


def backfill_activity_table(
    spark: SparkSession,
    data_dir: str,
    now: int = START_OF_2025,
    requests_per_second: float = 2000,
) -> DataFrame:
    """Renew tokens, load every fully fetched recorded history, and return the updated activity table."""
    accounts, renewal, _ = load_recorded_renewal(spark, data_dir, now)
    warehouse = create_cloned_warehouse(spark, data_dir, activities="stored_activities")
    backfill = _create_dry_run_backfill(
        spark, data_dir, scratch_folder(spark, "backfill"), requests_per_second
    )
    load_histories(warehouse, backfill, accounts, renewal=renewal)
    return read_table_or_empty(warehouse, ACTIVITY)
