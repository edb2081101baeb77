"""Streaming jobs over the activity feed, which contains duplicate and out-of-order activity versions."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from pacelake.functions.clock import try_parse_timestamp, week_start
from pacelake.functions.columns import positive_or_null
from pacelake.operators import deliveries
from pacelake.operators.activities import get_display_names
from pacelake.operators.joins import join_salted
from pacelake.operators.versions import latest_per_key
from pacelake.schemas import ACTIVITIES, DELIVERY, DELIVERY_ORDER
from pacelake.sources.batch_folders import AppendTable, MergedTable
from pacelake.sources.tables import read_table
from pacelake.streaming.job import LARGE_STATE_SETTINGS, StreamingJob, replay
from pacelake.streaming.state import deduplicate_per_batch, emit_version_changes
from pacelake.workspace import cached, stage


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["activity_id"], DELIVERY_ORDER)


class CurrentActivities(StreamingJob):
    """Upserts the latest complete version of every activity.

    Versions are merged by fetch time rather than arrival time, so a late-arriving older version
    never overwrites a newer one.
    """

    _SCHEMA = StructType(ACTIVITIES.fields + DELIVERY.fields)

    def read(self) -> DataFrame:
        """Return one row per activity, with its delivery metadata."""
        return self._current.read()

    def quarantine(self) -> DataFrame:
        """Return all incomplete deliveries quarantined so far."""
        return self._refused.read()

    @cached_property
    def _current(self) -> MergedTable:
        return MergedTable(
            self.spark, f"{self.folder}/activities", self._SCHEMA, _get_latest_versions
        )

    @cached_property
    def _refused(self) -> AppendTable:
        schema = StructType([*self._SCHEMA.fields, StructField("reason", StringType())])
        return AppendTable(self.spark, f"{self.folder}/quarantine", schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return deliveries.flatten_activity_deliveries(
            stream_df
        ).writeStream.foreachBatch(self._merge_batch)

    def _merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._refused.commit(deliveries.incomplete(batch_df), batch_id)
            self._current.commit(
                _get_latest_versions(deliveries.complete(batch_df)), batch_id
            )


class NamedDeliveries(StreamingJob):
    """Deduplicates deliveries and enriches them with the athlete's name.

    A duplicate may arrive at any time, so the state holds the ID of every delivery seen.
    """

    settings = LARGE_STATE_SETTINGS

    _SCHEMA = (
        "delivery_id bigint, fetched_at timestamp_ntz, activity_id bigint, athlete_id bigint, "
        "activity_name string, athlete_full_name string"
    )

    def __init__(self, spark: SparkSession, folder: str, names: DataFrame):
        """`names` is a static lookup DataFrame with at most one `athlete_full_name` per `athlete_id`."""
        super().__init__(spark, folder)
        self._names = names.filter(col("athlete_id").isNotNull())
        self._named = AppendTable(spark, f"{folder}/deliveries", self._SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per delivery processed so far."""
        return self._named.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        flattened_df = deliveries.flatten_activity_deliveries(stream_df).select(
            *self._named.schema.names[:-1]
        )
        deduplicated_df = deduplicate_per_batch(
            flattened_df, "delivery_id", "fetched_at"
        ).dropDuplicates(["delivery_id"])
        return deduplicated_df.writeStream.foreachBatch(self._name_batch)

    def _name_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The join reads the batch twice, so cache it to avoid rerunning the stateful deduplication.
        with cached(batch_df):
            self._named.commit(
                join_salted(batch_df, self._names, ["athlete_id"], "left"), batch_id
            )


class WeeklyTotals(StreamingJob):
    """Maintains totals per athlete, sport and week over the latest version of each activity.

    Each micro-batch adds the new latest versions and retracts the ones they supersede, so an edit
    can move an activity between groups without double counting or reading the stored totals.
    """

    settings = LARGE_STATE_SETTINGS

    _GROUP = ("athlete_id", "activity_type", "week_start")
    _MEASURES = ("activity_count", "total_metres", "total_seconds")
    _TOTALS = (
        "athlete_id bigint, activity_type string, week_start date, "
        "activity_count bigint, total_metres bigint, total_seconds bigint"
    )

    def read(self) -> DataFrame:
        """Return the totals for every group with at least one activity."""
        return self._totals.read()

    @cached_property
    def _totals(self) -> MergedTable:
        return MergedTable(
            self.spark, f"{self.folder}/totals", self._TOTALS, self._net_totals
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        measures_df = deliveries.flatten_activity_deliveries(stream_df).select(
            "activity_id",
            *DELIVERY.names,
            "athlete_id",
            "activity_type",
            week_start(to_date(try_parse_timestamp("activity_timestamp"))).alias(
                "week_start"
            ),
            lit(1).cast("bigint").alias("activity_count"),
            coalesce(floor(positive_or_null("activity_distance")), lit(0)).alias(
                "total_metres"
            ),
            coalesce(positive_or_null("activity_duration_seconds"), lit(0)).alias(
                "total_seconds"
            ),
        )
        changes_df = emit_version_changes(measures_df, "activity_id")
        deltas_df = changes_df.withColumns(
            {name: col("sign") * col(name) for name in self._MEASURES}
        )
        return deltas_df.writeStream.outputMode("update").foreachBatch(
            self._apply_batch
        )

    def _apply_batch(self, deltas_df: DataFrame, batch_id: int) -> None:
        self._totals.commit(self._net_totals(deltas_df), batch_id)

    def _net_totals(self, deltas_df: DataFrame) -> DataFrame:
        """Sum deltas per group, dropping rows with a null athlete or week and groups that net to zero."""
        valid_df = deltas_df.filter(
            col("athlete_id").isNotNull() & col("week_start").isNotNull()
        )
        totals_df = valid_df.groupBy(*self._GROUP).agg(
            *[F.sum(name).alias(name) for name in self._MEASURES]
        )
        return totals_df.filter(greatest(*[F.abs(name) for name in self._MEASURES]) > 0)


def stream_upsert_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream, upserting the latest version of every activity."""
    return replay(CurrentActivities, read_table(spark, data_dir, "activity_feed"))


def stream_named_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream, deduplicating deliveries and adding the athlete's name."""
    names_df = stage(
        get_display_names(read_table(spark, data_dir, "stored_athletes")), "names"
    )
    return replay(
        partial(NamedDeliveries, names=names_df),
        read_table(spark, data_dir, "activity_feed"),
    )


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream, maintaining weekly totals that reflect activity edits."""
    return replay(WeeklyTotals, read_table(spark, data_dir, "activity_feed"))
