"""Fetch from the fitness service for many accounts at once, from the executors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pacelake.sources import transport

# The executors then need no installation of this package.
cloudpickle.register_pickle_by_value(transport)


@dataclass(frozen=True)
class FetchLimits:
    """How hard a fetch may press the service.

    `requests_per_second` holds for the whole cluster: each of the `tasks` keeps to its share.
    `tasks` defaults to the cluster's cores, and each has up to `threads` requests under way. A task
    also pauses for as long as an answer's Retry-After asks, up to an hour.
    """

    timeout_seconds: float = 30.0
    requests_per_second: float | None = None
    tasks: int | None = None
    threads: int = 8


@dataclass(frozen=True)
class Paging:
    """The page size, the pages in a *stretch*, which one task walks through in order, and the retries of a page."""

    per_page: int = 200
    stretch_pages: int = 32
    max_attempts: int = 3
    retry_delay_seconds: float = 2.0


class Service:
    """Answers request rows through a `transport.Client`. `token` names their credential column."""

    def __init__(
        self,
        client: transport.Client,
        limits: FetchLimits = FetchLimits(),
        token: str = "access_token",
    ):
        self.client = client
        self.limits = limits
        self.token = token

    def send(self, requests: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The `keys` of each request, with its `outcome`, `status`, `body` and `fetched_at`.

        A request has `account_id` and what the client needs, and is skipped if it has no token.
        Every action on the result sends the requests again, so write it once and read that.
        """
        return self._run(transport.Sender, requests, keys)

    def page(
        self, stretches: DataFrame, keys: Sequence[str], paging: Paging
    ) -> DataFrame:
        """Like `send`, with a row per `page` that a `transport.Pager` asks for, and its `attempts`."""
        requests = stretches.withColumn("per_page", lit(paging.per_page))
        return self._run(
            transport.Paginator,
            requests,
            keys,
            paging.max_attempts,
            paging.retry_delay_seconds,
        )

    def _run(
        self,
        kind: type[transport.Sender],
        requests: DataFrame,
        keys: Sequence[str],
        *options: float
    ) -> DataFrame:
        limits, tasks = self.limits, self._tasks(requests)
        interval = (
            tasks / limits.requests_per_second if limits.requests_per_second else 0.0
        )
        sender = kind(
            self.client,
            tuple(keys),
            self.token,
            limits.timeout_seconds,
            limits.threads,
            interval,
            *options
        )
        answer = from_arrow_schema(kind.SCHEMA, prefer_timestamp_ntz=True)
        schema = StructType([requests.schema[key] for key in keys] + answer.fields)
        return self._dispatch(requests, keys, tasks).mapInArrow(sender, schema)

    def _tasks(self, requests: DataFrame) -> int:
        return (
            self.limits.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )

    def _dispatch(
        self, requests: DataFrame, keys: Sequence[str], tasks: int
    ) -> DataFrame:
        """The rows that the client gets. Requests are small but slow, so their size must not set the tasks."""
        return requests.repartition(tasks, *keys)


class HttpService(Service):
    """The live service below a base URL such as `https://fitness.example/api/v3`."""

    def __init__(self, base_url: str, limits: FetchLimits = FetchLimits()):
        super().__init__(transport.HttpClient(base_url), limits)


class TokenService(Service):
    """The live service's OAuth token endpoint, for an application's id and secret."""

    def __init__(
        self,
        token_url: str,
        client_id: str,
        client_secret: str,
        limits: FetchLimits = FetchLimits(),
    ):
        super().__init__(
            transport.RenewalClient(token_url, client_id, client_secret),
            limits,
            "refresh_token",
        )
