"""Executor-side HTTP transport that sends requests and collects their responses.

This module imports nothing else from the package, so it can be serialized with the tasks.
"""

import email.utils
import http.client
import json
import logging
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any, ClassVar, NamedTuple

import pyarrow as pa

logger = logging.getLogger(__name__)

Request = Mapping[str, Any]

# A client takes a request row and a timeout in seconds, and returns the fields of a `Response`.
# It raises OSError if no response is received.
Client = Callable[[Request, float], tuple]

ANSWERED = "answered"
FAILED = "failed"
SKIPPED = "skipped"

# Page outcomes besides FAILED: the page has records, is past the last page, or got a non-retryable 4xx.
FILLED, END, DENIED = "filled", "end", "denied"

# Endpoint paths relative to the service's base URL.
ENDPOINT_PATHS = {"activities": "/athlete/activities", "athlete": "/athlete"}

_MAX_BUFFERED_RESPONSES = 512
_READ_BYTES = 65_536
_MAX_PAUSE_SECONDS = 3600.0


class Response(NamedTuple):
    """An HTTP status, body and Retry-After delay in seconds. `status` is None if no response was received."""

    status: int | None = None
    body: str | None = None
    retry_after: float = 0.0


@dataclass(frozen=True)
class HttpClient:
    """Sends a bearer-token GET, with `page` and `per_page` if the request has them."""

    base_url: str

    def __call__(self, request: Request, timeout: float) -> Response:
        url = self.base_url.rstrip("/") + ENDPOINT_PATHS[request["endpoint"]]
        if query_params := {
            key: request[key] for key in ("page", "per_page") if key in request
        }:
            url += "?" + urllib.parse.urlencode(query_params)
        message = urllib.request.Request(url)
        # Don't forward the token on redirects, which could lead to another host.
        message.add_unredirected_header(
            "Authorization", f"Bearer {request['access_token']}"
        )
        return send_request(message, timeout)


@dataclass(frozen=True)
class RenewalClient:
    """Exchanges a request's `refresh_token` for new tokens using OAuth 2.0 (RFC 6749, section 6)."""

    token_url: str
    client_id: str
    client_secret: str = field(repr=False)

    def __call__(self, request: Request, timeout: float) -> Response:
        form = {
            "grant_type": "refresh_token",
            "refresh_token": request["refresh_token"],
            "client_id": self.client_id,
            "client_secret": self.client_secret,
        }
        return send_request(
            urllib.request.Request(
                self.token_url, urllib.parse.urlencode(form).encode()
            ),
            timeout,
        )


def send_request(message: urllib.request.Request, timeout: float) -> Response:
    """Send an HTTP request and return its response. The timeout also covers reading the full body."""
    deadline = time.monotonic() + timeout
    try:
        response = urllib.request.urlopen(message, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        body = bytearray()
        while chunk := response.read1(_READ_BYTES):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError("The answer took too long.")
        retry_after = _parse_retry_after(response.headers.get("Retry-After", ""))
        return Response(
            response.status, body.decode("utf-8", errors="replace"), retry_after
        )


def recorded_client(request: Request, timeout: float) -> Response:
    """Replay the response in the request's `recording` field. A null status simulates a connection error."""
    recording = request["recording"]
    if recording["status"] is None:
        raise ConnectionError("The recorded request got no answer.")
    return Response(
        recording["status"],
        recording["body"],
        (recording.get("retry_after_ms") or 0) / 1000,
    )


def recorded_pages_client(request: Request, timeout: float) -> Response:
    """Replay the page's latest entry in `recordings` up to the current attempt, defaulting to an empty page."""
    page = request["page"]
    attempt = request["attempt"]
    candidates = [
        rec
        for rec in request["recordings"] or ()
        if rec["page"] == page and rec["attempt"] <= attempt
    ]
    latest = max(
        candidates,
        key=lambda recording: recording["attempt"],
        default={"status": 200, "body": "[]"},
    )
    return recorded_client({"recording": latest}, timeout)


class RateLimiter:
    """Limits a task to one request per interval across all its threads, and blocks requests while paused.

    The interval starts at the task's last request or the calling thread's last response, whichever is
    later. Response processing time therefore counts towards it, but idle time never builds up a burst.
    """

    def __init__(self, interval: float):
        self._interval, self._paused_until = interval, 0.0
        self._sent_at = time.monotonic()
        self._thread = threading.local()
        self._lock = threading.Lock()

    def wait(self) -> None:
        """Block until the calling thread may send a request."""
        with self._lock:
            next_send_at = (
                max(self._sent_at, getattr(self._thread, "answered_at", 0.0))
                + self._interval
            )
            while (
                wait_seconds := max(next_send_at, self._paused_until) - time.monotonic()
            ) > 0:
                time.sleep(wait_seconds)
            self._sent_at = time.monotonic()

    def answered(self) -> None:
        """Record the completion time of the calling thread's request."""
        self._thread.answered_at = time.monotonic()

    def pause(self, seconds: float) -> None:
        """Block further requests for `seconds`, capped at `_MAX_PAUSE_SECONDS`."""
        if seconds > 0:
            self._paused_until = max(
                self._paused_until, time.monotonic() + min(seconds, _MAX_PAUSE_SECONDS)
            )


@dataclass(frozen=True)
class Sender:
    """A `mapInArrow` function that sends request rows and yields their `keys` columns with the responses."""

    SCHEMA: ClassVar[pa.Schema] = pa.schema(
        {
            "outcome": pa.string(),
            "status": pa.int32(),
            "body": pa.string(),
            "fetched_at": pa.timestamp("us"),
        }
    )

    client: Client
    keys: tuple[str, ...]
    token: str
    timeout: float
    threads: int
    interval: float

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limiter = RateLimiter(self.interval)
        chunk_size = self._requests_at_once()
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, chunk_size):
                    requests = batch.slice(offset, chunk_size)
                    results = list(
                        pool.map(
                            lambda request: self._answers(request, limiter),
                            requests.to_pylist(),
                        )
                    )
                    request_indices = pa.array(
                        [i for i, rows in enumerate(results) for _ in rows], pa.int64()
                    )
                    responses = pa.RecordBatch.from_pylist(
                        [row for rows in results for row in rows], self.SCHEMA
                    )
                    columns = (
                        requests.select(self.keys).take(request_indices).columns
                        + responses.columns
                    )
                    yield pa.RecordBatch.from_arrays(
                        columns, [*self.keys, *self.SCHEMA.names]
                    )

    def _requests_at_once(self) -> int:
        return _MAX_BUFFERED_RESPONSES

    def _answers(self, request: Request, limiter: RateLimiter) -> list[dict[str, Any]]:
        return [self._send(request, limiter)]

    def _send(self, request: Request, limiter: RateLimiter) -> dict[str, Any]:
        outcome, response = SKIPPED, Response()
        if request[self.token]:
            limiter.wait()
            try:
                outcome, response = ANSWERED, Response(
                    *self.client(request, self.timeout)
                )
            except (OSError, ValueError, http.client.HTTPException) as error:
                # Log only the exception type, because the message may contain the token.
                logger.info(
                    "No answer for account %s: %s",
                    request["account_id"],
                    type(error).__name__,
                )
                outcome = FAILED
            limiter.pause(response.retry_after)
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        limiter.answered()
        return {
            "outcome": outcome,
            "status": response.status,
            "body": response.body,
            "fetched_at": now,
        }


@dataclass(frozen=True)
class Paginator(Sender):
    """Fetches each request's `first_page` through `last_page`, stopping at the first page that isn't FILLED.

    Each page gets up to `max_attempts` attempts with exponential backoff and yields one row with its last response.
    """

    SCHEMA: ClassVar[pa.Schema] = pa.schema(
        [("page", pa.int64()), ("attempts", pa.int32()), *Sender.SCHEMA]
    )

    max_attempts: int
    retry_delay: float

    def _requests_at_once(self) -> int:
        return 4 * self.threads

    def _answers(self, request: Request, limiter: RateLimiter) -> list[dict[str, Any]]:
        rows = []
        for page in range(request["first_page"], request["last_page"] + 1):
            rows.append(self._page({**request, "page": page}, limiter))
            if rows[-1]["outcome"] != FILLED:
                break
        return rows

    def _page(
        self, request: Request, limiter: RateLimiter, attempt: int = 1
    ) -> dict[str, Any]:
        row = self._send({**request, "attempt": attempt}, limiter)
        outcome = _page_outcome(row["status"], row["body"])
        if outcome != FAILED or attempt >= self.max_attempts:
            return row | {
                "page": request["page"],
                "attempts": attempt,
                "outcome": outcome,
            }
        time.sleep(self.retry_delay * 2 ** (attempt - 1))
        return self._page(request, limiter, attempt + 1)


def _page_outcome(status: int | None, body: str | None) -> str:
    retryable_statuses = (
        http.HTTPStatus.REQUEST_TIMEOUT,
        http.HTTPStatus.TOO_MANY_REQUESTS,
    )
    if status != http.HTTPStatus.OK:
        return (
            DENIED
            if status in range(400, 500) and status not in retryable_statuses
            else FAILED
        )
    try:
        # NaN and Infinity are not valid JSON, so parse them with `int`, which raises ValueError.
        records = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return FAILED
    return FAILED if not isinstance(records, list) else FILLED if records else END


def _parse_retry_after(retry_after: str) -> float:
    """Parse a Retry-After header, given as seconds or an HTTP date, into a delay in seconds."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    date = email.utils.parsedate_tz(retry_after)
    return max(email.utils.mktime_tz(date) - time.time(), 0.0) if date else 0.0
