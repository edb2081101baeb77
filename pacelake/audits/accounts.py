"""Fetch health audits: per-account sync status and service-wide outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from pacelake.functions.clock import to_epoch_seconds, from_epoch_seconds
from pacelake.functions.columns import has_text
from pacelake.operators.joins import join_salted
from pacelake.payloads import (
    ENDPOINTS,
    HTTP_OK,
    HTTP_SERVER_ERROR,
    HTTP_TOO_MANY_REQUESTS,
)
from pacelake.schemas import RESPONSE_ORDER
from pacelake.sources.tables import read_table

START_OF_2025 = 1_735_689_600


def token_state(now: int) -> Column:
    """Classify an account's token as missing, unknown, expired or live as of `now` (epoch seconds)."""
    return (
        when(~has_text("access_token"), "missing")
        .when(col("expires_at").isNull(), "unknown")
        .when(col("expires_at") < now, "expired")
        .otherwise("live")
    )


def summarise_sync_status(
    accounts: DataFrame, responses: DataFrame, now: int
) -> DataFrame:
    """Summarise attempts, last success, failures since then and token state per account and endpoint."""
    keys = ["account_id", "endpoint"]
    sort_key = struct(*RESPONSE_ORDER)
    is_success = col("status").eqNullSafe(HTTP_OK)
    attempt_stats = responses.groupBy(*keys).agg(
        count("*").alias("attempts"),
        max_by("status", sort_key).alias("last_status"),
        F.max(when(is_success, sort_key)).alias("last_ok"),
    )
    recent_failures = (
        join_salted(responses.filter(~is_success), attempt_stats, keys)
        .filter(col("last_ok").isNull() | (sort_key > col("last_ok")))
        .groupBy(*keys)
        .agg(count("*").alias("failures_since"))
    )
    account_endpoints = accounts.select(
        "account_id",
        explode(lit(ENDPOINTS)).alias("endpoint"),
        token_state(now).alias("token_state"),
    )
    return (
        account_endpoints.join(attempt_stats, keys, "left")
        .join(recent_failures, keys, "left")
        .fillna(0, ["attempts", "failures_since"])
        .withColumn("last_ok_at", col("last_ok.fetched_at"))
        .select(
            *keys,
            "attempts",
            "last_status",
            "last_ok_at",
            "failures_since",
            "token_state",
        )
    )


def detect_outages(
    responses: DataFrame,
    min_failure_ratio: float = 0.5,
    min_accounts: int = 2,
    max_gap_hours: int = 2,
) -> DataFrame:
    """Find periods in which at least `min_accounts` and `min_failure_ratio` of active accounts failed per hour.

    Only missing responses, 429s and server errors count as service failures. The thresholds apply to
    accounts rather than requests, so one high-volume account cannot cause, extend or mask an outage.
    Hours with no requests, or that reach the ratio with too few accounts, are inconclusive and treated
    as gaps. An outage ends at a healthy hour or at a gap longer than `max_gap_hours`.
    """
    status = col("status")
    is_service_failure = (
        status.isNull()
        | (status == HTTP_TOO_MANY_REQUESTS)
        | (status >= HTTP_SERVER_ERROR)
    )
    hourly_stats = (
        responses.groupBy(
            "endpoint",
            floor(to_epoch_seconds("fetched_at") / 3600).alias("hour"),
            "account_id",
        )
        .agg(count_if(is_service_failure).alias("faults"))
        .groupBy("endpoint", "hour")
        .agg(
            count("*").alias("asked"),
            count_if(col("faults") > 0).alias("hit"),
            F.sum("faults").alias("faults"),
        )
    )
    is_down = col("hit") >= min_failure_ratio * col("asked")
    # Window partitions stay small: each has at most one row per hour.
    endpoint_window = Window.partitionBy("endpoint").orderBy("hour")
    gap_hours = col("hour") - lag("hour").over(endpoint_window) - 1
    return (
        hourly_stats.filter(~is_down | (col("hit") >= min_accounts))
        .withColumn("breaks_run", ~is_down | (gap_hours > max_gap_hours))
        .withColumn("run", count_if("breaks_run").over(endpoint_window))
        .filter(is_down)
        .groupBy("endpoint", "run")
        .agg(
            from_epoch_seconds(F.min("hour") * 3600).alias("outage_start"),
            from_epoch_seconds((F.max("hour") + 1) * 3600).alias("outage_end"),
            F.sum("faults").alias("failed_requests"),
            F.max("hit").alias("peak_accounts"),
        )
        .drop("run")
    )


def account_sync_status(
    spark: SparkSession, data_dir: str, now: int = START_OF_2025
) -> DataFrame:
    """Report each account's data freshness, consecutive failures and token state.

    Any HTTP 200 counts as a success, regardless of its body. `now` is in epoch seconds.
    """
    return summarise_sync_status(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "responses"),
        now,
    )


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service-wide downtime or throttling, as opposed to individual account failures."""
    return detect_outages(read_table(spark, data_dir, "responses"))
