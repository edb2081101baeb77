"""Fake services that replay recorded responses for dry runs. Recordings are joined onto the request rows."""

import http
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    struct,
    when,
)

from pacelake.functions.columns import record
from pacelake.operators.joins import join_salted
from pacelake.operators.versions import latest_per_key
from pacelake.schemas import RESPONSE_ORDER
from pacelake.sources import transport
from pacelake.sources.service import FetchLimits, Paging, Service

_REPLAY_LIMITS = FetchLimits(threads=1)


class RecordedService(Service):
    """Replays the latest ingested response per account and endpoint, or returns 404 if there is none.

    If `logins` is given, returns 401 unless the request's `access_token` matches the account's token in it.
    """

    def __init__(self, responses: DataFrame, logins: DataFrame | None = None):
        super().__init__(transport.recorded_client, _REPLAY_LIMITS)
        self._responses, self._logins = responses, logins

    def _dispatch(
        self, requests: DataFrame, keys: Sequence[str], num_tasks: int
    ) -> DataFrame:
        """Join each request to its recording. The join distributes the rows, so bodies need no second shuffle."""
        join_keys = ["account_id", "endpoint"]
        response = coalesce("recording", _error_response(http.HTTPStatus.NOT_FOUND))
        if self._logins is not None:
            known_tokens = self._logins.select(
                "account_id", col("access_token").alias("known_token")
            )
            requests = requests.join(known_tokens, "account_id", "left")
            is_authorized = col("access_token") == col("known_token")
            response = when(is_authorized, response).otherwise(
                _error_response(http.HTTPStatus.UNAUTHORIZED)
            )
        recordings = latest_per_key(self._responses, join_keys, RESPONSE_ORDER).select(
            *join_keys, _recording_struct()
        )
        return requests.join(recordings, join_keys, "left").withColumn(
            "recording", response
        )


class RecordedTokenService(Service):
    """Replays each refresh token's recorded response as of `now` (epoch seconds), or returns 400 if there is none."""

    def __init__(self, token_answers: DataFrame, now: int):
        super().__init__(transport.recorded_client, _REPLAY_LIMITS, "refresh_token")
        effective_responses = token_answers.filter(col("valid_from") <= now)
        self.answers = latest_per_key(
            effective_responses, ["refresh_token"], ["valid_from", "answer_id"]
        )

    def _dispatch(
        self, requests: DataFrame, keys: Sequence[str], num_tasks: int
    ) -> DataFrame:
        joined_df = join_salted(
            requests,
            self.answers.select("refresh_token", _recording_struct()),
            ["refresh_token"],
            "left",
        )
        return joined_df.withColumn(
            "recording",
            coalesce("recording", _error_response(http.HTTPStatus.BAD_REQUEST)),
        )


class RecordedHistoryService(Service):
    """Replays recorded history responses by account, page and attempt, defaulting to an empty page."""

    def __init__(self, history_pages: DataFrame, limits: FetchLimits = _REPLAY_LIMITS):
        super().__init__(transport.recorded_pages_client, limits)
        self._pages = history_pages

    def page(
        self, page_ranges: DataFrame, keys: Sequence[str], paging: Paging
    ) -> DataFrame:
        """Replay the pages in each range. A range gets at most one recording per page and attempt.

        The minimum and maximum page are collected first and pushed down as a scan filter, so only
        recordings within those bounds are shuffled, and only once.
        """
        join_keys = ["account_id", "last_page"]
        attempt_keys = ["page", "try"]
        num_tasks = self._tasks(page_ranges)
        min_page, max_page = page_ranges.agg(
            F.min("first_page"), F.max("last_page")
        ).first()
        requested_pages = self._pages.filter(col("page").between(min_page, max_page))
        pages = requested_pages.filter(
            (col("page") > 0) & (col("attempt") <= paging.max_attempts)
        ).withColumns(
            {
                "last_page": ceil(col("page") / paging.stretch_pages)
                * paging.stretch_pages,
                "try": greatest("attempt", lit(1)),
            }
        )
        latest_pages = latest_per_key(
            pages.repartition(num_tasks, *join_keys),
            [*join_keys, *attempt_keys],
            ["attempt", "answer_id"],
        )
        recording = struct("page", "attempt", "status", "body", "retry_after_ms")
        recordings = latest_pages.groupBy(*join_keys).agg(
            collect_list(recording).alias("recordings")
        )
        return super().page(
            page_ranges.repartition(num_tasks, *join_keys).join(
                recordings, join_keys, "left"
            ),
            keys,
            paging,
        )

    def _dispatch(
        self, requests: DataFrame, keys: Sequence[str], num_tasks: int
    ) -> DataFrame:
        """Cap the join's output partitions at `num_tasks`, so the rate limit holds under any join strategy."""
        return requests.coalesce(num_tasks)


def _recording_struct() -> Column:
    return struct("status", "body").alias("recording")


def _error_response(status: http.HTTPStatus) -> Column:
    return record(status=lit(status.value), body=lit(None).cast("string"))
