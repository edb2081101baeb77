"""Renew expired access tokens before fetching.

The service may invalidate a refresh token as soon as it issues the next one, so a dedicated job writes
the token responses to the vault before they are applied. A failure after that write loses no tokens:
the next run recovers the stored grants, as does a run that is given the stale account credentials again.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    max_by,
    nullif,
    schema_of_variant,
    sha2,
    struct,
    to_json,
    try_add,
    when,
)

from pacelake.audits.accounts import START_OF_2025
from pacelake.functions.columns import has_text, record
from pacelake.functions.json_values import (
    is_valid_json,
    parse_with_checksum,
    extract_json_value,
)
from pacelake.operators.joins import join_salted
from pacelake.operators.versions import latest_per_key
from pacelake.payloads import HTTP_OK
from pacelake.sources.recordings import RecordedTokenService
from pacelake.sources.service import Service
from pacelake.sources.tables import read_table
from pacelake.sources.transport import ANSWERED
from pacelake.sources.warehouse import Warehouse, create_scratch_warehouse
from pacelake.workspace import cached

ACCOUNTS_TABLE = "accounts"
GRANTS_TABLE = "token_grants"
RENEWED = "renewed"
NOT_DUE = "not_due"
NO_TOKEN = "no_token"

_CREDENTIALS = ("access_token", "expires_at", "refresh_token")


@dataclass(frozen=True)
class RenewalConfig:
    """Configuration for renewing tokens that expired before `now` (epoch seconds).

    Tokens are written only to the `vault`, so restrict access to it.
    """

    vault: Warehouse
    service: Service
    now: int


def renew_tokens(
    vault: Warehouse, accounts_df: DataFrame, service: Service, now: int
) -> DataFrame:
    """Renew tokens that expired before `now` or have no known expiry, then store and return all accounts.

    `accounts_df` must have a `refresh_token` column. The `renewal` column holds each account's status:
    not_due, renewed, refused, failed, or skipped (no refresh token). Credentials are updated only by a
    successful grant. An account without an access token has revoked access and is never renewed.
    """
    input_df = accounts_df.drop("renewal").withColumn(
        "login", sha2(to_json(struct(*_CREDENTIALS)), 256)
    )
    is_first_run = not vault.exists(GRANTS_TABLE)
    with cached(input_df):
        current_df = (
            input_df
            if is_first_run
            else _apply_latest_grants(input_df, vault.read(GRANTS_TABLE))
        )
        keys = ["account_id", "login", "refresh_token"]
        responses_df = service.send(
            current_df.filter(_needs_renewal(now)).select(*keys), keys
        )
        write_responses = vault.replace if is_first_run else vault.append
        write_responses(
            GRANTS_TABLE,
            responses_df.withColumns(
                {"asked_at": lit(now).cast("bigint"), "is_new": lit(True)}
            ),
        )

        landed_df = vault.read(GRANTS_TABLE)
        vault.replace(
            ACCOUNTS_TABLE, _apply_latest_grants(input_df, landed_df).drop("login")
        )
    latest_grants_df = latest_per_key(
        _with_grant(landed_df).filter(col("grant").isNotNull()),
        ["account_id"],
        ["fetched_at"],
    )
    vault.replace(
        GRANTS_TABLE, latest_grants_df.drop("grant").withColumn("is_new", lit(False))
    )
    return vault.read(ACCOUNTS_TABLE)


def prepare_accounts_for_fetch(
    accounts_df: DataFrame, renewal: RenewalConfig | None
) -> DataFrame:
    """Renew tokens if configured, then set a `refusal` reason and a null token on accounts with no valid token."""
    rejection_reason = when(~has_text("access_token"), NO_TOKEN)
    if renewal:
        accounts_df = renew_tokens(
            renewal.vault, accounts_df, renewal.service, renewal.now
        )
        rejection_reason = rejection_reason.when(
            ~col("renewal").isin(RENEWED, NOT_DUE), concat(lit("renewal_"), "renewal")
        )
    return accounts_df.withColumns(
        {
            "refusal": rejection_reason,
            "access_token": when(rejection_reason.isNull(), col("access_token")),
        }
    )


def load_recorded_renewal(
    spark: SparkSession, data_dir: str, now: int
) -> tuple[DataFrame, RenewalConfig, DataFrame]:
    """Load dry-run inputs: account credentials, a config that replays recordings, and the tokens valid after renewal."""
    accounts_df = read_table(spark, data_dir, "accounts")
    accounts_df = accounts_df.join(
        read_table(spark, data_dir, "refresh_tokens"), "account_id", "left"
    )
    service = RecordedTokenService(read_table(spark, data_dir, "token_answers"), now)
    grants_df = _with_grant(service.answers.withColumn("asked_at", lit(now))).select(
        "refresh_token", "grant"
    )
    token = coalesce(
        when(_needs_renewal(now), col("grant.access_token")), "access_token"
    )
    valid_tokens_df = join_salted(
        accounts_df, grants_df, ["refresh_token"], "left"
    ).select("account_id", token.alias("access_token"))
    return (
        accounts_df,
        RenewalConfig(create_scratch_warehouse(spark), service, now),
        valid_tokens_df,
    )


def _needs_renewal(now: int) -> Column:
    return has_text("access_token") & (
        col("expires_at").isNull() | (col("expires_at") < now)
    )


def _with_grant(responses_df: DataFrame) -> DataFrame:
    """Add a `grant` struct of credentials, null unless the response is an HTTP 200 JSON object with an access token."""
    parsed_body = col("sealed")

    def extract_field(key: str, data_type: str) -> Column:
        return when(
            schema_of_variant(extract_json_value(parsed_body, path=f".{key}"))
            == data_type,
            extract_json_value(parsed_body, data_type, f".{key}"),
        )

    grant = record(
        access_token=extract_field("access_token", "STRING"),
        expires_at=coalesce(
            extract_field("expires_at", "BIGINT"),
            try_add("asked_at", extract_field("expires_in", "BIGINT")),
        ),
        refresh_token=coalesce(
            nullif(extract_field("refresh_token", "STRING"), lit("")), "refresh_token"
        ),
    )
    is_valid_grant = (
        (col("status") == HTTP_OK)
        & is_valid_json(parsed_body, col("body"))
        & (grant["access_token"] != "")
    )
    parsed_df = responses_df.withColumn("sealed", parse_with_checksum(col("body")))
    return parsed_df.withColumn("grant", when(is_valid_grant, grant)).drop("sealed")


def _apply_latest_grants(accounts_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Apply the latest grant matching each account's `login` credential hash, and add its `renewal` status."""
    has_grant = col("grant").isNotNull()
    renewal_status = (
        when(has_grant, RENEWED)
        .when(col("outcome") == ANSWERED, "refused")
        .otherwise(col("outcome"))
    )
    latest_df = (
        _with_grant(responses_df)
        .groupBy("account_id", "login")
        .agg(
            max_by("grant", when(has_grant, col("fetched_at"))).alias("grant"),
            max_by(renewal_status, when(col("is_new"), col("fetched_at"))).alias(
                "renewal"
            ),
        )
    )
    credential_updates = {
        name: when(has_grant, col("grant")[name]).otherwise(col(name))
        for name in _CREDENTIALS
    }
    updated_df = accounts_df.join(
        latest_df, ["account_id", "login"], "left"
    ).withColumns(credential_updates)
    return updated_df.select(
        *accounts_df.columns, coalesce("renewal", lit(NOT_DUE)).alias("renewal")
    )


def renew_expired_tokens(
    spark: SparkSession, data_dir: str, now: int = START_OF_2025
) -> DataFrame:
    """Renew expired tokens from recorded token responses and return each account's renewal status and expiry."""
    accounts_df, renewal, _ = load_recorded_renewal(spark, data_dir, now)
    return renew_tokens(renewal.vault, accounts_df, renewal.service, now).select(
        "account_id", "renewal", "expires_at"
    )
