"""Tests for API fetching, using in-process fake clients. All tokens are dummy values."""

import io
import json
import sys
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, raise_error, when

from pacelake.plans.backfill import Backfill, load_histories
from pacelake.plans.refresh import refresh
from pacelake.plans.sync import (
    UNFETCHED_ACCOUNTS,
    land_responses,
    summarize_load_per_athlete,
    renew_and_sync,
    sync,
)
from pacelake.plans.tokens import ACCOUNTS_TABLE, RenewalConfig, renew_tokens
from pacelake.schemas import ACCOUNTS, ACTIVITIES, HISTORY_PAGES
from pacelake.sources.recordings import RecordedHistoryService
from pacelake.sources.service import FetchLimits, Paging, Service
from pacelake.sources.transport import HttpClient, RateLimiter, RenewalClient, Sender
from pacelake.sources.warehouse import Warehouse
from tests import made_up
from tests.made_up import activity, profile, make_stored_activity
from tests.support import frame, physical_plan, collect_sorted_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(made_up)

REQUEST = {"account_id": 1, "endpoint": "activities", "access_token": "made-up"}
CREDENTIALS_SCHEMA = (
    "account_id bigint, access_token string, expires_at bigint, refresh_token string"
)
PAGE_RANGES_SCHEMA = (
    "account_id bigint, access_token string, first_page bigint, last_page bigint"
)


def accounts(spark, *tokens):
    return frame(
        spark,
        [(n, n, token, None) for n, token in enumerate(tokens, start=1)],
        ACCOUNTS,
    )


def test_http_client_passes_token_pagination_and_timeout(monkeypatch):
    def urlopen(http_request, timeout):
        request_details = [
            http_request.get_method(),
            http_request.full_url,
            http_request.get_header("Authorization"),
            timeout,
            "é",
        ]
        return addinfourl(
            io.BytesIO(json.dumps(request_details, ensure_ascii=False).encode()),
            {},
            http_request.full_url,
            200,
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    status, body, _ = HttpClient("https://fitness.example/api/")(
        REQUEST | {"page": 2, "per_page": 50}, 7.0
    )
    url = "https://fitness.example/api/athlete/activities?page=2&per_page=50"
    assert (status, json.loads(body)) == (200, ["GET", url, "Bearer made-up", 7.0, "é"])


@pytest.mark.parametrize(
    ("header", "seconds"),
    [("120", 120), ("soon", 0), ("Thu, 01 Jan 1970 00:01:00 GMT", 50)],
)
def test_http_error_is_returned_as_response_with_retry_after(
    monkeypatch, header, seconds
):
    def urlopen(http_request, timeout):
        raise urllib.error.HTTPError(
            http_request.full_url,
            429,
            "slow down",
            {"Retry-After": header},
            io.BytesIO(b"wait"),
        )

    with monkeypatch.context() as patch:
        patch.setattr(urllib.request, "urlopen", urlopen)
        patch.setattr(time, "time", lambda: 10)
        assert HttpClient("https://fitness.example")(REQUEST, 1.0) == (
            429,
            "wait",
            seconds,
        )


def test_endless_response_body_times_out(monkeypatch):
    class EndlessStream(io.BytesIO):
        def read1(self, size):
            time.sleep(0.01)
            return b" "

    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda http_request, timeout: addinfourl(EndlessStream(), {}, "", 200),
    )
    with pytest.raises(TimeoutError):
        HttpClient("https://fitness.example")(REQUEST, 0.05)


def test_requests_are_sent_once_and_tokens_are_not_persisted(spark, warehouse):
    request_count = spark.sparkContext.accumulator(0)

    def client(request, timeout):
        request_count.add(1)
        if request["access_token"] == "secret-broken":
            raise TimeoutError
        return 200, f"{request['endpoint']} in {timeout}"

    service = Service(client, FetchLimits(timeout_seconds=2.5, threads=1))
    responses_df = land_responses(
        warehouse, accounts(spark, "secret", "secret-broken", "", None), service
    )
    assert collect_sorted_rows(
        responses_df.filter("endpoint = 'athlete'").select(
            "account_id", "outcome", "status", "body"
        )
    ) == [
        (1, "answered", 200, "athlete in 2.5"),
        (2, "failed", None, None),
        (3, "skipped", None, None),
        (4, "skipped", None, None),
    ]
    assert "secret" not in str(collect_sorted_rows(responses_df))
    assert request_count.value == 4


def test_rate_limit_applies_across_tasks_and_threads(spark, warehouse):
    service = Service(
        lambda request, timeout: (200, ""),
        FetchLimits(requests_per_second=40, tasks=2, threads=4),
    )
    responses_df = land_responses(warehouse, accounts(spark, *"x" * 21), service)
    fetch_times = [
        row[0] for row in collect_sorted_rows(responses_df.select("fetched_at"))
    ]
    assert (fetch_times[-1] - fetch_times[0]).total_seconds() >= (
        len(fetch_times) - 2
    ) / 40


class FakeClock:
    """Test double for the `time` module that advances only when `sleep` is called."""

    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def clock(monkeypatch):
    clock = FakeClock()
    monkeypatch.setattr("pacelake.sources.transport.time", clock)
    return clock


def test_processing_time_counts_toward_request_interval_without_allowing_bursts(clock):
    sent_at = []

    def client(request, timeout):
        sent_at.append(clock.now)
        return 200, ""

    sender = Sender(
        client, ("account_id",), "access_token", timeout=1.0, threads=1, interval=4.0
    )
    response_batches = sender(iter([pa.RecordBatch.from_pylist([REQUEST])] * 5))
    for _, processing_seconds in zip(response_batches, [3, 30, 0, 0, 0], strict=True):
        clock.sleep(processing_seconds)
    assert sent_at == [4, 8, 38, 42, 46]


def test_rate_limiter_waits_only_for_remaining_interval_across_threads(clock):
    rate_limiter = RateLimiter(4.0)
    rate_limiter.wait()
    clock.sleep(3)
    with ThreadPoolExecutor(1) as pool:
        pool.submit(rate_limiter.wait).result()
    assert clock.now == 8


def test_sync_is_idempotent(spark, warehouse):
    def client(request, timeout):
        account_id = request["account_id"]
        bodies = {
            "athlete": profile(id=account_id),
            "activities": [activity(athlete={"id": account_id})],
        }
        return 200, json.dumps(bodies[request["endpoint"]])

    for _ in range(2):
        sync(warehouse, accounts(spark, "a", None, "c"), Service(client), strict=True)
        assert collect_sorted_rows(summarize_load_per_athlete(warehouse)) == [
            (1, 1, 1, 20500.5, 3600),
            (3, 1, 1, 20500.5, 3600),
        ]


def test_renewal_client_posts_refresh_token_grant(monkeypatch):
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda http_request, timeout: addinfourl(
            io.BytesIO(http_request.data), {}, "", 200
        ),
    )
    client = RenewalClient("https://fitness.example/token", "app", "s&cret")
    form = "grant_type=refresh_token&refresh_token=made-up&client_id=app&client_secret=s%26cret"
    assert client({"refresh_token": "made-up"}, 1.0) == (200, form, 0)
    assert "cret" not in repr(client)


def test_only_successful_renewal_updates_account(spark, warehouse):
    def client(request, timeout):
        responses_by_token = {
            "rotating": (
                200,
                '{"access_token": "new", "refresh_token": "next", "expires_at": 900}',
            ),
            "lasting": (200, '{"access_token": "new", "expires_in": 60}'),
            "revoked": (400, '{"access_token": "no", "error": "invalid_grant"}'),
        }
        if request["refresh_token"] not in responses_by_token:
            raise ConnectionError
        return responses_by_token[request["refresh_token"]]

    expired_rows = [
        (n, "old", 99, token)
        for n, token in enumerate(["rotating", "lasting", "revoked", "cut", None])
    ]
    accounts_df = frame(
        spark,
        [*expired_rows, (5, "old", 100, "lasting"), (6, "", 99, "lasting")],
        CREDENTIALS_SCHEMA,
    )
    assert collect_sorted_rows(
        renew_tokens(
            warehouse, accounts_df, Service(client, token="refresh_token"), now=100
        )
    ) == [
        (0, "new", 900, "next", "renewed"),
        (1, "new", 160, "lasting", "renewed"),
        (2, "old", 99, "revoked", "refused"),
        (3, "old", 99, "cut", "failed"),
        (4, "old", 99, None, "skipped"),
        (5, "old", 100, "lasting", "not_due"),
        (6, "", 99, "lasting", "not_due"),
    ]


def test_rotated_token_survives_failed_write_and_missing_expiry_triggers_renewal(
    spark, warehouse, monkeypatch
):
    def rotating_client(request, timeout):
        next_token = request["refresh_token"] + "+"
        return 200, json.dumps(
            {"access_token": next_token.upper(), "refresh_token": next_token}
        )

    def replace_or_fail(self, name, *args, original_replace=Warehouse.replace):
        if name == ACCOUNTS_TABLE:
            raise OSError("disk full")
        original_replace(self, name, *args)

    accounts_df = frame(spark, [(1, "old", 0, "r")], CREDENTIALS_SCHEMA)
    service = Service(rotating_client, token="refresh_token")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Warehouse, "replace", replace_or_fail)
        renew_tokens(warehouse, accounts_df, service, now=100)
    assert collect_sorted_rows(
        renew_tokens(warehouse, accounts_df, service, now=100)
    ) == [(1, "R++", None, "r++", "renewed")]
    assert (
        collect_sorted_rows(
            renew_tokens(warehouse, warehouse.read(ACCOUNTS_TABLE), service, now=100)
        )[0][3]
        == "r+++"
    )


def test_renew_and_sync_uses_renewed_tokens_and_preserves_rows_of_unfetched_accounts(
    spark, warehouse
):
    def renewal_client(request, timeout):
        return (
            200 if request["refresh_token"] == "good" else 400
        ), '{"access_token": "new"}'

    def client(request, timeout):
        account_id = request["account_id"]
        token = request["access_token"]
        return 200, json.dumps(
            {"athlete": profile(id=account_id, lastname=token), "activities": []}[
                request["endpoint"]
            ]
        )

    accounts_df = frame(
        spark,
        [(1, "old", 0, "good"), (2, "old", 0, "revoked"), (3, None, 0, "good")],
        CREDENTIALS_SCHEMA,
    )
    sync(warehouse, accounts_df, Service(client))
    renewal_config = RenewalConfig(
        warehouse, Service(renewal_client, token="refresh_token"), now=100
    )
    renew_and_sync(warehouse, accounts_df, Service(client), renewal_config)
    assert collect_sorted_rows(warehouse.read("athletes")) == [
        (1, "Sam new"),
        (2, "Sam old"),
    ]
    unfetched_df = warehouse.read(UNFETCHED_ACCOUNTS).drop("endpoint").distinct()
    assert collect_sorted_rows(unfetched_df) == [
        (2, "renewal_refused"),
        (3, "no_token"),
    ]


def paging_client(request, timeout):
    """Serve a paginated history of 21 activities. The token selects error or empty-history scenarios."""
    token = request["access_token"]
    page = request["page"]
    page_size = request["per_page"]
    if token == "withdrawn":
        return 401, "{}"
    if page == 2 and (
        token == "stuck" or (token == "flaky" and request["attempt"] < 3)
    ):
        return [(429, "{}"), (200, '[{"cut": '), (503, None)][
            (request["attempt"] - 1) % 3
        ]
    activity_ids = range(0 if token == "new" else 21)
    return 200, json.dumps(
        [
            activity(id=n)
            for n in activity_ids[(page - 1) * page_size : page * page_size]
        ]
    )


def test_backfill_retries_resumes_and_returns_only_complete_histories(
    spark, warehouse, tmp_path
):
    def make_backfill():
        paging = Paging(per_page=2, stretch_pages=4, retry_delay_seconds=0)
        return Backfill(spark, str(tmp_path), Service(paging_client), paging)

    accounts_df = accounts(spark, "steady", "flaky", "stuck", "withdrawn", "new", None)
    assert not make_backfill().run(accounts_df, max_waves=1)
    assert collect_sorted_rows(make_backfill().report(accounts_df))[0] == (
        1,
        "unfinished",
        None,
        4,
        8,
        4,
    )
    assert make_backfill().run(accounts_df)
    assert collect_sorted_rows(
        make_backfill()
        .report(accounts_df)
        .select("outcome", "last_page", "pages", "records", "requests")
    ) == [
        ("complete", 1, 0, 0, 1),
        ("complete", 12, 11, 21, 13),
        ("complete", 12, 11, 21, 15),
        ("denied", 1, 0, 0, 2),
        ("failed", 2, 1, 2, 7),
        ("skipped", None, 0, 0, 0),
    ]
    refresh(warehouse, make_backfill().pages())
    assert warehouse.read("activities").count() == 21 + 21


@pytest.mark.parametrize(
    ("status", "outcome", "requests"), [(503, "failed", 2), (401, "denied", 1)]
)
def test_backfill_stops_when_all_requests_fail_and_resumes_after_recovery(
    spark, tmp_path, status, outcome, requests
):
    request_count = spark.sparkContext.accumulator(0)

    def failing_client(request, timeout):
        request_count.add(1)
        return status, None

    accounts_df = accounts(spark, "steady")
    paging = Paging(per_page=50, max_attempts=2, retry_delay_seconds=0)
    failing_backfill = Backfill(
        spark, str(tmp_path), Service(failing_client, FetchLimits(threads=1)), paging
    )
    assert failing_backfill.run(accounts_df, max_waves=5)
    assert (
        collect_sorted_rows(failing_backfill.report(accounts_df)),
        request_count.value,
    ) == ([(1, outcome, 1, 0, 0, requests)], requests)
    resumed_backfill = Backfill(spark, str(tmp_path), Service(paging_client), paging)
    assert resumed_backfill.run(accounts_df)
    assert collect_sorted_rows(resumed_backfill.report(accounts_df)) == [
        (1, "complete", 2, 1, 21, requests + 2)
    ]


def test_backfill_overfetches_long_history_by_at_most_ten_percent(spark, tmp_path):
    def client(request, timeout):
        return 200, "[{}]" if request["page"] <= 512 else "[]"

    backfill = Backfill(spark, str(tmp_path), Service(client))
    accounts_df = accounts(spark, "made-up")
    assert backfill.run(accounts_df, max_waves=5)
    report = backfill.report(accounts_df).first()
    assert (report.pages, report.requests) == (512, 513 + 47)


def test_backfill_respects_rate_limit_and_retry_after(spark, tmp_path):
    def client(request, timeout):
        if (request["page"], request["attempt"]) == (4, 1):
            return 429, None, 0.5
        return 200, "[{}]" if request["page"] <= 4 else "[]"

    service = Service(client, FetchLimits(requests_per_second=20, tasks=1))
    backfill = Backfill(spark, str(tmp_path), service, Paging(retry_delay_seconds=0))
    backfill.run(accounts(spark, "made-up"))
    fetch_times = [
        row[0] for row in collect_sorted_rows(backfill.pages().select("fetched_at"))
    ]
    intervals = [
        (later - earlier).total_seconds() for earlier, later in pairwise(fetch_times)
    ]
    assert min(intervals) >= 0.05 and intervals[-1] >= 0.5


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_renewal_reads_accounts_once(spark, warehouse):
    accounts_df, rows_read = with_read_counter(
        frame(spark, [(1, "old", 0, "r"), (2, None, None, None)], CREDENTIALS_SCHEMA)
    )
    service = Service(
        lambda request, timeout: (200, '{"access_token": "new"}'), token="refresh_token"
    )
    renewed_df = renew_tokens(warehouse, accounts_df, service, now=100)
    assert (
        collect_sorted_rows(renewed_df.select("account_id", "access_token")),
        rows_read.value,
    ) == ([(1, "new"), (2, None)], 2)


def test_backfill_reads_accounts_once_and_plans_each_wave_from_previous_wave(
    spark, tmp_path, monkeypatch
):
    waves_read = []

    def spy_next_pages(self, *args, original_next_pages=Backfill._next_pages):
        next_pages_df = original_next_pages(self, *args)
        waves_read.append(
            {
                int(file.split("/")[-3])
                for file in next_pages_df.inputFiles()
                if str(tmp_path) in file
            }
        )
        return next_pages_df

    monkeypatch.setattr(Backfill, "_next_pages", spy_next_pages)
    accounts_df, rows_read = with_read_counter(
        accounts(spark, "steady", "new", "withdrawn")
    )
    backfill = Backfill(
        spark,
        str(tmp_path),
        Service(paging_client),
        Paging(per_page=2, stretch_pages=1),
    )
    assert backfill.run(accounts_df)
    assert (waves_read, rows_read.value) == ([set(), {0}, {1}, {2}], 3)
    report = backfill.report(accounts_df).select(
        "account_id", "outcome", "records", "requests"
    )
    assert collect_sorted_rows(report) == [
        (1, "complete", 21, 16),
        (2, "complete", 0, 1),
        (3, "denied", 0, 1),
    ]


def test_backfill_resumes_from_highest_page_after_filling_gap(spark, tmp_path):
    def client(request, timeout):
        if (request["access_token"], request["page"]) == ("stuck", 2):
            return 503, None
        return 200, (
            "[{}]" if request["page"] <= {1: 20, 2: 3}[request["account_id"]] else "[]"
        )

    backfill = Backfill(
        spark, str(tmp_path), Service(client), Paging(stretch_pages=1, max_attempts=1)
    )
    for token in ("stuck", "steady"):
        assert backfill.run(accounts_df := accounts(spark, token, token))
    assert collect_sorted_rows(backfill.report(accounts_df)) == [
        (1, "complete", 21, 20, 20, 64 + 1),
        (2, "complete", 4, 3, 3, 4 + 1),
    ]


@pytest.mark.parametrize(
    ("tokens", "activity_ids", "reasons"),
    [
        ([], [99, 100, 100], []),
        ([(1, "new"), (2, None), (None, "")], [99, 100, 100], [(2, "no_token")]),
        (
            [(1, "steady"), (1, "steady"), (2, "withdrawn")],
            [*range(21), 100, 100],
            [(2, "denied")],
        ),
    ],
)
def test_load_histories_handles_missing_null_and_duplicate_accounts(
    spark, warehouse, tmp_path, tokens, activity_ids, reasons
):
    warehouse.replace(
        "activities",
        frame(
            spark,
            [
                make_stored_activity(99, 42),
                make_stored_activity(100, None),
                make_stored_activity(100, None),
            ],
            ACTIVITIES,
        ),
    )
    backfill = Backfill(
        spark,
        str(tmp_path),
        Service(paging_client),
        Paging(per_page=5, stretch_pages=1),
    )
    incomplete_df = load_histories(
        warehouse,
        backfill,
        frame(spark, tokens, "account_id bigint, access_token string"),
    )
    assert [
        row[0] for row in collect_sorted_rows(warehouse.read("activities"))
    ] == activity_ids
    assert collect_sorted_rows(incomplete_df.drop("last_page")) == reasons


@pytest.fixture
def recorded_history(spark, tmp_path):
    """Return six synthetic history pages for one account, each with its page number in the body."""
    rows = [(page, 1, page, 1, 200, f"[{page}]", None) for page in range(1, 7)]
    frame(spark, rows, HISTORY_PAGES).write.parquet(f"{tmp_path}/history")
    return spark.read.parquet(f"{tmp_path}/history")


def fetch_second_page_range(history_df):
    page_range_df = frame(
        history_df.sparkSession, [(1, "made-up", 3, 4)], PAGE_RANGES_SCHEMA
    )
    service = RecordedHistoryService(history_df, FetchLimits(tasks=3))
    return service.page(
        page_range_df, ["account_id", "last_page"], Paging(stretch_pages=2)
    )


def test_wave_reads_only_recorded_bodies_in_its_page_range(recorded_history):
    body = when(col("page").isin(3, 4), col("body")).otherwise(
        raise_error("A needless body was read.")
    )
    responses_df = fetch_second_page_range(recorded_history.withColumn("body", body))
    assert collect_sorted_rows(responses_df.select("page", "body")) == [
        (3, "[3]"),
        (4, "[4]"),
    ]


def test_recordings_and_page_ranges_are_each_shuffled_once_to_fetch_tasks(
    recorded_history, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    responses_df = fetch_second_page_range(recorded_history)
    assert physical_plan(responses_df).count("Exchange ") == 2
    assert responses_df.rdd.getNumPartitions() == 3
