"""Audits of landed API responses: errors, rejected records, payload profiling and reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    schema_of_variant,
    to_date,
    when,
)

from pacelake.functions.json_values import is_valid_json, json_type, extract_json_value
from pacelake.operators import screening
from pacelake.payloads import ACTIVITY, ATHLETE, PAYLOADS, Payload
from pacelake.plans.loading import quarantine_table_name
from pacelake.sources.tables import read_table
from pacelake.sources.warehouse import Warehouse, create_scratch_warehouse


def bad_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that can't be loaded, with the `reason` and the service's error `message`."""
    parsed_json = col("sealed")
    has_message = is_valid_json(parsed_json, col("body")) & (
        schema_of_variant(extract_json_value(parsed_json, path=".message")) == "STRING"
    )
    return (
        screening.parse_responses(responses)
        .filter(col("fault").isNotNull())
        .select(
            "response_id",
            "account_id",
            "endpoint",
            "status",
            "body",
            col("fault").alias("reason"),
            when(
                has_message, extract_json_value(parsed_json, "string", ".message")
            ).alias("message"),
        )
    )


def quarantine_invalid_records(
    warehouse: Warehouse, responses: DataFrame, payload: Payload
) -> DataFrame:
    """Quarantine an endpoint's invalid records with their JSON and return one row per invalid field."""
    quarantine_table = quarantine_table_name(payload.table)
    invalid_records = screening.refused(
        screening.validate_responses(responses, payload), payload
    )
    warehouse.replace(quarantine_table, invalid_records)
    return screening.get_field_errors(warehouse.read(quarantine_table))


def profile_json_keys(responses: DataFrame) -> DataFrame:
    """Count records per endpoint, top-level key and JSON type, with their first and last fetch times."""
    parsed_json = col("sealed")
    record_type = "map<string, variant>"
    records = coalesce(
        extract_json_value(parsed_json, f"array<{record_type}>"),
        array(extract_json_value(parsed_json, record_type)),
    )
    return (
        screening.parse_responses(responses)
        .select(
            "endpoint",
            "fetched_at",
            explode(when(col("fault").isNull(), records)).alias("record"),
        )
        .select("endpoint", "fetched_at", explode("record").alias("key_name", "value"))
        .withColumn("spark_type", schema_of_variant("value"))
        .groupBy(
            "endpoint", "key_name", json_type(col("spark_type")).alias("json_type")
        )
        .agg(
            count("*").alias("record_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def reconcile_responses(responses: DataFrame) -> DataFrame:
    """Count responses and records by validation outcome for each day and endpoint."""

    def get_validation_results(payload: Payload) -> DataFrame:
        return screening.validate_responses(responses, payload).select(
            to_date("fetched_at").alias("fetch_date"),
            "endpoint",
            "account_id",
            "verdict",
            screening.opens_response().alias("opens_response"),
            when(col("verdict") == screening.VALID, col(payload.id_column)).alias("id"),
        )

    outcome = col("verdict")
    successful_account_id = when(outcome != screening.BAD_RESPONSE, col("account_id"))
    return (
        reduce(DataFrame.unionByName, map(get_validation_results, PAYLOADS))
        .groupBy("fetch_date", "endpoint")
        .agg(
            count_if("opens_response").alias("response_count"),
            count_if(outcome == screening.BAD_RESPONSE).alias("bad_responses"),
            count_if(outcome == screening.EMPTY_RESPONSE).alias("empty_responses"),
            count_if(outcome.isin(screening.VALID, screening.INVALID_RECORD)).alias(
                "record_count"
            ),
            count_if(outcome == screening.VALID).alias("valid_records"),
            count_if(outcome == screening.INVALID_RECORD).alias("invalid_records"),
            count_distinct("id").alias("distinct_ids"),
            (
                count_distinct("account_id") - count_distinct(successful_account_id)
            ).alias("failed_accounts"),
        )
    )


def response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed response that can't be loaded, with its status, body and reason.

    The reason is the first match among `no_response`, `http_status`, `not_json` and `wrong_shape`.
    """
    return bad_responses(read_table(spark, data_dir, "responses"))


def activity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required-field validation errors of each rejected activity record.

    `problem` is `missing`, `null`, `short` (coordinate arrays only) or `wrong_type`. Elements that are
    not JSON objects are reported under the field name `record`.
    """
    responses = read_table(spark, data_dir, "responses")
    field_errors = quarantine_invalid_records(
        create_scratch_warehouse(spark), responses, ACTIVITY
    )
    return field_errors.select("response_id", "record_index", "field_name", "problem")


def athlete_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required-field validation errors of each rejected athlete profile.

    `problem` is `missing`, `null` (names only) or `wrong_type`. Null ids and empty names are allowed.
    """
    responses = read_table(spark, data_dir, "responses")
    field_errors = quarantine_invalid_records(
        create_scratch_warehouse(spark), responses, ATHLETE
    )
    return field_errors.select("response_id", "field_name", "account_id", "problem")


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of all landed records to show when the payload schema changed."""
    return profile_json_keys(read_table(spark, data_dir, "responses"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts from fetched responses to loadable records to detect silent data loss.

    `failed_accounts` counts the accounts that received only bad responses that day.
    """
    return reconcile_responses(read_table(spark, data_dir, "responses"))
