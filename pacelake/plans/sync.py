"""End-to-end pipeline that fetches data for each account and loads the activity and athlete tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, explode, lit

from pacelake.audits.accounts import START_OF_2025
from pacelake.operators.joins import join_lookup
from pacelake.payloads import ACTIVITY, ATHLETE, ENDPOINTS, HTTP_OK
from pacelake.plans.loading import Store, read_table_or_empty
from pacelake.plans.refresh import TableRefreshResult, refresh
from pacelake.plans.tokens import (
    ACCOUNTS_TABLE,
    RENEWED,
    RenewalConfig,
    prepare_accounts_for_fetch,
    load_recorded_renewal,
)
from pacelake.sources.recordings import RecordedService
from pacelake.sources.service import Service
from pacelake.sources.tables import read_table
from pacelake.sources.transport import SKIPPED
from pacelake.sources.warehouse import (
    Warehouse,
    create_cloned_warehouse,
    create_scratch_warehouse,
)

LANDED_ANSWERS = "landed_answers"
UNFETCHED_ACCOUNTS = "unfetched_accounts"


def land_responses(
    warehouse: Warehouse, accounts: DataFrame, service: Service
) -> DataFrame:
    """Call both endpoints once per account and store the raw responses without access tokens."""
    requests_df = accounts.select(
        "account_id", "access_token", explode(lit(ENDPOINTS)).alias("endpoint")
    )
    warehouse.replace(
        LANDED_ANSWERS, service.send(requests_df, ["account_id", "endpoint"])
    )
    return warehouse.read(LANDED_ANSWERS)


def sync(
    warehouse: Warehouse,
    accounts: DataFrame,
    service: Service,
    *,
    strict: bool = False,
    target: Store | None = None,
) -> list[TableRefreshResult]:
    """Fetch data for all accounts that have a token and `refresh` both tables from the responses."""
    responses_df = land_responses(warehouse, accounts, service)
    return refresh(
        warehouse,
        responses_df.filter(col("outcome") != SKIPPED),
        strict=strict,
        target=target,
    )


def renew_and_sync(
    warehouse: Warehouse,
    accounts: DataFrame,
    service: Service,
    renewal: RenewalConfig,
    *,
    strict: bool = False,
    target: Store | None = None,
) -> list[TableRefreshResult]:
    """Run an unattended sync: renew and store tokens, fetch data, and replace the fetched athletes' rows.

    All other rows are preserved. `unfetched_accounts` records a `reason` for each account and endpoint
    that had no valid token or did not return HTTP 200.
    """
    accounts = prepare_accounts_for_fetch(accounts, renewal)
    responses_df = land_responses(warehouse, accounts, service)
    rejection_reasons_df = accounts.select("account_id", "refusal")
    unfetched_df = responses_df.filter(~col("status").eqNullSafe(HTTP_OK)).join(
        rejection_reasons_df, "account_id"
    )
    reason = coalesce(
        "refusal",
        concat(lit("status_"), col("status").cast("string")),
        lit("no_response"),
    )
    warehouse.replace(
        UNFETCHED_ACCOUNTS,
        unfetched_df.select("account_id", "endpoint", reason.alias("reason")),
    )
    attempted_df = responses_df.filter(col("outcome") != SKIPPED)
    return refresh(
        warehouse, attempted_df, strict=strict, target=target, keep_others=True
    )


def summarize_load_per_athlete(warehouse: Warehouse) -> DataFrame:
    """Return each athlete's profile and activity row counts, total distance and total duration."""
    profiles_df = read_table_or_empty(warehouse, ATHLETE).withColumn(
        "is_profile", lit(True)
    )
    activities_df = read_table_or_empty(warehouse, ACTIVITY).withColumn(
        "is_profile", lit(False)
    )
    return (
        profiles_df.unionByName(activities_df, allowMissingColumns=True)
        .groupBy("athlete_id")
        .agg(
            count_if("is_profile").alias("profile_rows"),
            count_if(~col("is_profile")).alias("activity_rows"),
            F.sum("activity_distance").alias("total_distance"),
            F.sum("activity_duration_seconds").alias("total_seconds"),
        )
    )


def _create_recorded_service(spark: SparkSession, data_dir: str) -> Service:
    return RecordedService(read_table(spark, data_dir, "responses"))


def fetch_responses(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Land both endpoints' responses for every account, replaying recordings if no `service` is given.

    `outcome` is `skipped` if the account has no token, `failed` if no response arrived, else `answered`.
    Requests are not retried, and failures are isolated per account.
    """
    accounts_df = read_table(spark, data_dir, "accounts")
    responses_df = land_responses(
        create_scratch_warehouse(spark),
        accounts_df,
        service or _create_recorded_service(spark, data_dir),
    )
    return responses_df.drop("fetched_at")


def sync_accounts(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Fetch, validate, flatten and load data for all accounts, and return a per-athlete summary.

    Recorded responses are replayed if no `service` is given. An athlete with two accounts is loaded
    through both, so their rows are counted twice.
    """
    warehouse = create_scratch_warehouse(spark)
    sync(
        warehouse,
        read_table(spark, data_dir, "accounts"),
        service or _create_recorded_service(spark, data_dir),
    )
    return summarize_load_per_athlete(warehouse)


def sync_with_token_renewal(
    spark: SparkSession, data_dir: str, now: int = START_OF_2025
) -> DataFrame:
    """Renew tokens and sync recorded responses into clones of the stored tables; return a per-athlete summary.

    Athletes who could not be fetched keep their existing rows. `renewed_accounts` is the number of the
    athlete's accounts that received a new token.
    """
    accounts_df, renewal, valid_tokens_df = load_recorded_renewal(spark, data_dir, now)
    warehouse = create_cloned_warehouse(
        spark, data_dir, activities="stored_activities", athletes="stored_athletes"
    )
    renew_and_sync(
        warehouse,
        accounts_df,
        RecordedService(read_table(spark, data_dir, "responses"), valid_tokens_df),
        renewal,
    )
    renewed_df = renewal.vault.read(ACCOUNTS_TABLE).filter(
        (col("renewal") == RENEWED) & col("athlete_id").isNotNull()
    )
    renewal_counts_df = renewed_df.groupBy("athlete_id").agg(
        count("*").alias("renewed_accounts")
    )
    summary_df = join_lookup(
        summarize_load_per_athlete(warehouse).drop("total_distance"),
        renewal_counts_df,
        ["athlete_id"],
        "left",
    )
    return summary_df.fillna(0, "renewed_accounts")
