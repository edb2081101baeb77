"""Streaming jobs over raw API responses."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from pacelake.functions.clock import to_epoch_seconds
from pacelake.operators import screening
from pacelake.operators.versions import latest_per_key
from pacelake.payloads import ACTIVITY, ATHLETE, HTTP_OK, HTTP_TOO_MANY_REQUESTS
from pacelake.schemas import RESPONSES
from pacelake.sources.batch_folders import AppendTable, MergedTable
from pacelake.sources.tables import read_table
from pacelake.streaming.job import LARGE_STATE_SETTINGS, StreamingJob, replay


class ActivityIngest(StreamingJob):
    """Validates and flattens activity lists as they arrive.

    A micro-batch commits its valid and rejected rows together, so each is stored exactly once.
    """

    def read(self) -> DataFrame:
        """Return all valid records so far, each with its response ID and index in that response."""
        return screening.get_valid_records(
            self._screened.read(), ACTIVITY, "response_id", "record_index"
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected responses and invalid records so far."""
        return screening.refused(self._screened.read(), ACTIVITY)

    @cached_property
    def _screened(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/screened",
            screening.get_validated_schema(RESPONSES, ACTIVITY),
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        validated_df = screening.validate_responses(stream_df, ACTIVITY)
        return validated_df.writeStream.foreachBatch(self._screened.commit)


class FetchErrorWindows(StreamingJob):
    """Counts failed and throttled requests in one-hour windows that slide every 15 minutes.

    The state has one row per window and endpoint, so it grows with the time span, not request volume.
    """

    _SCHEMA = (
        "window_start timestamp_ntz, endpoint string, "
        "response_count bigint, failed_count bigint, throttled_count bigint"
    )

    def read(self) -> DataFrame:
        """Return the counts and failure rate per endpoint for every non-empty window."""
        return self._counts.read().withColumn(
            "failure_rate", col("failed_count") / col("response_count")
        )

    @cached_property
    def _counts(self) -> MergedTable:
        # A window's count only increases, so the row with the highest count is the latest.
        get_latest_counts = partial(
            latest_per_key, keys=["window_start", "endpoint"], order=["response_count"]
        )
        return MergedTable(
            self.spark, f"{self.folder}/windows", self._SCHEMA, get_latest_counts
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        counts_df = stream_df.groupBy(
            window("fetched_at", "60 minutes", "15 minutes"), "endpoint"
        ).agg(
            count("*").alias("response_count"),
            count_if(~col("status").eqNullSafe(HTTP_OK)).alias("failed_count"),
            count_if(col("status") == HTTP_TOO_MANY_REQUESTS).alias("throttled_count"),
        )
        writer = (
            counts_df.withColumn("window_start", col("window.start"))
            .drop("window")
            .writeStream
        )
        return writer.outputMode("update").foreachBatch(self._counts.commit)


class ResponsePairs(StreamingJob):
    """Matches each activity list with the account's first profile fetched in the following ten minutes.

    A stream-stream outer join requires a watermark, and would pair a busy account's lists with all
    its profiles. Instead, the state holds the IDs and timestamps of both streams, keyed by account and
    ten-minute slot. Each micro-batch reads and rematches only the slots that its rows can affect,
    regardless of which side arrives first or how late.
    """

    settings = LARGE_STATE_SETTINGS

    MAX_DELAY_SECONDS = 600

    _PAIRS = (
        "response_id bigint, account_id bigint, fetched_at timestamp_ntz, "
        "profile struct<fetched_at: timestamp_ntz, response_id: bigint>"
    )

    def read(self) -> DataFrame:
        """Return every activity list with status 200 and its matching profile, or nulls if still unmatched."""
        return self._pairs.read().select(
            "response_id",
            "account_id",
            "fetched_at",
            col("profile.response_id").alias("profile_response_id"),
            col("profile.fetched_at").alias("profile_fetched_at"),
        )

    @cached_property
    def _pairs(self) -> MergedTable:
        def get_earliest_profiles(pairs_df: DataFrame) -> DataFrame:
            return pairs_df.groupBy("response_id", "account_id", "fetched_at").agg(
                F.min("profile").alias("profile")
            )

        return MergedTable(
            self.spark, f"{self.folder}/pairs", self._PAIRS, get_earliest_profiles
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        slot = floor(to_epoch_seconds("fetched_at") / self.MAX_DELAY_SECONDS)
        successful_df = stream_df.filter(col("status") == HTTP_OK)
        activity_lists_df = successful_df.filter(
            col("endpoint") == ACTIVITY.endpoint
        ).withColumn("slot", slot)
        # A profile can match an activity list in the same slot or the previous one.
        profiles_df = successful_df.filter(
            col("endpoint") == ATHLETE.endpoint
        ).withColumn("slot", explode(array(slot, slot - 1)))
        is_list = (col("endpoint") == ACTIVITY.endpoint).alias("is_list")
        grouped_by_slot = activity_lists_df.unionByName(profiles_df).groupBy(
            "account_id", "slot"
        )
        slots_df = grouped_by_slot.agg(
            collect_list(struct("response_id", "fetched_at", is_list)).alias("fetches")
        )
        return slots_df.writeStream.outputMode("update").foreachBatch(self._match_batch)

    def _match_batch(self, slots_df: DataFrame, batch_id: int) -> None:
        latest_first_window = Window.partitionBy("account_id", "slot").orderBy(
            desc("fetched_at")
        )
        next_profile = F.min(
            when(~col("is_list"), struct("fetched_at", "response_id"))
        ).over(latest_first_window)
        deadline = col("fetched_at") + make_dt_interval(
            secs=lit(self.MAX_DELAY_SECONDS)
        )
        fetches_df = slots_df.select(
            "account_id", "slot", inline("fetches")
        ).withColumn("profile", next_profile)
        matched_profile = when(col("profile.fetched_at") <= deadline, col("profile"))
        self._pairs.commit(
            fetches_df.filter("is_list").withColumn("profile", matched_profile),
            batch_id,
        )


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the responses as a stream, appending each valid activity record exactly once."""
    return replay(ActivityIngest, read_table(spark, data_dir, "responses"))


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the responses as a stream, tracking failures and throttling over a one-hour sliding window."""
    return replay(
        FetchErrorWindows, read_table(spark, data_dir, "responses").drop("body")
    )


def stream_pair_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the responses as a stream, pairing activity lists with profiles to identify unmatched lists."""
    return replay(ResponsePairs, read_table(spark, data_dir, "responses").drop("body"))
