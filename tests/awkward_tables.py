"""A small synthetic test dataset dominated by edge cases.

Values are sampled from short lists, so ties, duplicates and conflicts are frequent. The data is skewed:
one athlete has half of the rows. Activities start at the poles, on the date line, on leap days, in
daylight saving gaps and overlaps, and in the years 1 and 9999. Response bodies are deliberately corrupted.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pacelake.sources.tables import DECLARED_SCHEMAS
from tests.made_up import ABSENT, activity, profile, make_stored_activity

SMALLEST, GREATEST = -(2**63), 2**63 - 1
NAN = float("nan")

ATHLETES = [7] * 12 + [SMALLEST, -3, 0, 1, 2, 3, 4, 5, 6, 8, 9, GREATEST]
SPORTS = ["Run", "Run", "Run", "Ride", "Ride", "run", "Run ", "", None, "Ｒun", "🏃"]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "null",
    '""',
    '"',
    "a,b",
    "tab\t",
    "line\nfeed",
    "return\r",
    "both\r\n",
    "back\\",
    '\\"',
    " padded ",
    "#hash",
    "\ufeffmark",
    "HILL and hill",
    "HİLL",
    "Ann's Loop 100%",
    "1000",
    "🚴‍♀️",
    "nul\x00l",
    "'); DROP TABLE t; --",
    "\x1e",
]
EDGE_CASE_HOURS = [
    "0001-01-01T00",
    "1582-10-10T12",
    "1969-12-31T23",
    "1970-01-01T00",
    "2022-12-31T23",
    "2023-01-01T00",
    "2023-02-28T08",
    "2023-03-01T08",
    "2023-11-05T01",
    "2024-02-28T08",
    "2024-02-29T08",
    "2024-03-01T08",
    "2024-03-10T01",
    "2024-03-10T02",
    "2024-03-10T03",
    "2024-06-30T23",
    "2024-07-01T00",
    "2025-02-28T08",
    "9999-11-30T23",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "0000-01-01T00:00:00Z",
    "2023-02-29T00:00:00Z",
    "2024-03-32T00:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T23:59:60Z",
    "2024-03-01 10:00:00",
    "2024-03-01T10:00:00Z\n",
    "2024-03-01t10:00:00z",
    "٢٠٢٤-03-01T10:00:00Z",
]
COORDINATES = [
    (90.0, 0.0),
    (89.9995, 120.0),
    (89.9995, -60.0),
    (-90.0, 180.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (10.0005, 179.9995),
    (10.001, -179.999),
    (-0.0005, 0.0),
    (0.0005, -0.0005),
    (0.0015, 0.0005),
    (0.29, 0.57),
    (0.0, 0.0),
    (90.01, 5.0),
    (5.0, -180.01),
    (None, 5.0),
    (None, None),
    (1e300, -1e300),
]
MALFORMED_VALUES = [
    ABSENT,
    None,
    "7",
    7,
    7.0,
    2**63,
    True,
    [],
    [1],
    [1, "x"],
    [None, 2, "x"],
    {},
    {"id": "7"},
    {"id": None},
]
BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "7",
    '"[]"',
    "[null, 7, [], {}]",
    '{"message": 7}',
    '{"message": "a\\nb"}',
]
REFRESH_TOKENS = [
    "",
    "made-up",
    "made-up ",
    "MADE-UP",
    *(f"made-up-{n}" for n in range(8)),
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write all input tables for the fitness jobs to `data_dir`."""
    rng = random.Random(seed)
    tables = {
        "accounts": [_account(rng, n) for n in range(1, 40)],
        "responses": [_response(rng, n) for n in range(400)],
        "stored_activities": _with_duplicates(
            rng, [_stored_activity(rng) for _ in range(2500)]
        ),
        "stored_athletes": _with_duplicates(
            rng, [_stored_athlete(rng) for _ in range(12)]
        ),
        "activity_feed": _with_duplicates(
            rng, [_activity_delivery(rng, n) for n in range(400)]
        ),
        "athlete_feed": _with_duplicates(
            rng, [_athlete_delivery(rng, n) for n in range(120)]
        ),
    }
    pq.write_table(_uploads(rng, 60), data_dir / "device_uploads.parquet")
    stored_tokens = [*REFRESH_TOKENS, None]
    tables |= {
        "refresh_tokens": [
            {"account_id": n, "refresh_token": rng.choice(stored_tokens)}
            for n in range(3, 45)
        ],
        "token_answers": [_token_response(rng, n) for n in range(25)],
        "history_pages": [_history_page(rng, n) for n in range(260)]
        + [_long_history_page(n) for n in range(1, 71)],
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(DECLARED_SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _fetch_time(rng):
    base = rng.choice(
        [
            datetime(2024, 3, 10, 1, 55),
            datetime(2024, 9, 1),
            datetime(2024, 11, 3, 1, 55),
        ]
    )
    return base + timedelta(
        seconds=rng.choice([-1, 0, 0, 299, 300, 600, 601, 900]),
        microseconds=rng.choice([0, 0, 1]),
    )


def _start_timestamp(rng):
    if rng.random() < 0.1:
        return rng.choice(INVALID_TIMESTAMPS)
    return f"{rng.choice(EDGE_CASE_HOURS)}:{rng.choice(['00:00', '05:00', '05:01', '30:01', '55:00', '59:59'])}Z"


def _account(rng, account_id):
    return {
        "account_id": account_id,
        "athlete_id": rng.choice([*ATHLETES, None]),
        "access_token": rng.choice([None, "", "made-up-token", "made-up-token"]),
        "expires_at": rng.choice([None, 1_735_689_599, 1_735_689_600]),
    }


def _response(rng, response_id):
    def make_fuzzed_payload(factory, **overrides):
        keys_to_corrupt = rng.sample(sorted(factory()), rng.choice([0, 0, 0, 1, 2]))
        return factory(
            **overrides | {key: rng.choice(MALFORMED_VALUES) for key in keys_to_corrupt}
        )

    endpoint = rng.choice(["activities", "athlete"])
    if endpoint == "athlete":
        payload = make_fuzzed_payload(
            profile, id=rng.choice(ATHLETES), lastname=rng.choice(TEXTS)
        )
    else:
        athlete = {"id": rng.choice(ATHLETES[9:])}
        payload = [
            make_fuzzed_payload(
                activity,
                id=rng.randrange(40),
                athlete=athlete,
                name=rng.choice(TEXTS),
                distance=rng.uniform(0, 1e4),
            )
            for _ in range(rng.randrange(4))
        ]
    body = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return {
        "response_id": response_id,
        "account_id": rng.choice([1, rng.randrange(45)]),
        "endpoint": endpoint,
        "status": rng.choice([200] * 12 + [201, 429, None]),
        "body": rng.choice(
            [body] * 12
            + [
                body[:-1],
                body + "]",
                body + body,
                body + "\x1e",
                *rng.sample(BODIES, 3),
            ]
        ),
        "fetched_at": _fetch_time(rng),
    }


def _token_response(rng, answer_id):
    payload = {
        "access_token": rng.choice(["made-up-renewed"] * 8 + ["", 7, None]),
        "expires_at": rng.choice([1_800_000_000, 1_800_000_000, 7.5, "7", None]),
        "refresh_token": rng.choice(["made-up-next", "", 7]),
    }
    return {
        "answer_id": answer_id,
        "refresh_token": rng.choice(REFRESH_TOKENS),
        "valid_from": rng.choice([0, 1_735_689_600, 1_735_689_601]),
        "status": rng.choice([200] * 9 + [201, 400, None]),
        "body": rng.choice(
            [json.dumps(payload)] * 9
            + [json.dumps(payload) + "}", json.dumps([payload]), None]
        ),
    }


def _history_page(rng, answer_id):
    athlete = {"id": rng.choice([*ATHLETES[9:], None])}
    ids, names = [*range(60), None], [*TEXTS, 7]
    records = [
        activity(id=rng.choice(ids), athlete=athlete, name=rng.choice(names))
        for _ in range(3)
    ]
    return {
        "answer_id": answer_id,
        "account_id": rng.randrange(6, 45),
        "page": rng.choice([1, 1, 1, 2, 2, 3, 5]),
        "attempt": rng.choice([1, 1, 1, 1, 2, 3, 4]),
        "status": rng.choice([200] * 12 + [201, 401, 429, None]),
        "body": rng.choice([json.dumps(records)] * 30 + BODIES),
        "retry_after_ms": rng.choice([None, -1, 0, 1]),
    }


def _long_history_page(page):
    """Build one page of a long activity history. Page 40 is empty, which ends pagination early."""
    body = json.dumps([] if page == 40 else [activity(id=page, athlete={"id": 7})])
    return {
        "answer_id": -page,
        "account_id": 3,
        "page": page,
        "attempt": 1,
        "status": 200,
        "body": body,
    }


def _stored_activity(rng):
    start_coords = rng.choice(COORDINATES)
    end_coords = rng.choice([start_coords, start_coords, rng.choice(COORDINATES)])
    return make_stored_activity(
        rng.choice([rng.randrange(-20, 1500)] * 30 + [SMALLEST, GREATEST]),
        rng.choice(ATHLETES),
        _start_timestamp(rng),
        name=rng.choice(TEXTS),
        type=rng.choice(SPORTS),
        distance=rng.choice(
            [
                None,
                -1.0,
                0.0,
                0.25,
                499.75,
                500.0,
                5000.0,
                5000.0,
                rng.randrange(40_000) / 4,
            ]
        ),
        duration_seconds=rng.choice(
            [None, -5, 0, 1, 300, 301, 1500, 700_000, rng.randrange(5000)]
        ),
        elevation_high=rng.choice([None, -0.0, 0.0, -1.5]),
        elevation_low=rng.choice([None, 0.0, 5e-324, 0.1 + 0.2]),
        avg_speed=rng.choice(
            [
                None,
                0.0,
                3.0,
                3.0,
                rng.uniform(2, 4),
                rng.uniform(2, 4),
                rng.expovariate(0.1),
            ]
        ),
        max_speed=rng.choice([None, 3.0, 9.0]),
        begin_latitude=start_coords[0],
        begin_longitude=start_coords[1],
        end_latitude=end_coords[0],
        end_longitude=end_coords[1],
    )


def _stored_athlete(rng):
    return {
        "athlete_id": rng.choice([*ATHLETES[9:], 77, 78]),
        "athlete_full_name": rng.choice(["A b", "Ａ b", "🏃 b"]),
    }


def _activity_delivery(rng, delivery_id):
    latlng_values = [[1.0, 2.0]] * 8 + [
        None,
        [],
        [1.0],
        [None, None],
        [0.0, None, 3.0],
        [-0.0, None, 3.0],
    ]
    payload = activity(
        id=rng.choice([5, rng.randrange(80)]),
        name=rng.choice([*TEXTS, "x" * 20, "x" * 20 + " "]),
        athlete=rng.choice([{"id": rng.choice(ATHLETES)}] * 6 + [None, {"id": None}]),
        type=rng.choice(SPORTS),
        start_date_local=_start_timestamp(rng),
        distance=rng.choice([None, -1.0, 0.0, -0.0, 0.5, 1000.75]),
        elapsed_time=rng.choice([None, -1, 60]),
        start_latlng=rng.choice(latlng_values),
        end_latlng=rng.choice(latlng_values),
    )
    return {"delivery_id": delivery_id, "fetched_at": _fetch_time(rng), **payload}


def _athlete_delivery(rng, delivery_id):
    names = {
        "firstname": rng.choice(["A", "A", "A", "a", "", None]),
        "lastname": rng.choice(["b", "b", "b ", None]),
    }
    return {
        "delivery_id": delivery_id,
        "fetched_at": _fetch_time(rng),
        "id": rng.choice(ATHLETES),
        **names,
    }


def _uploads(rng, num_rows):
    device_type = pa.struct({"maker": pa.string(), "firmware": pa.int32()})
    timestamps = [
        datetime(2024, month, 10, 2, 30, 0, micros)
        for month in (1, 3, 4, 8, 12)
        for micros in (0, 120_000)
    ]
    column_specs = {
        "athlete_id": (pa.int64(), ATHLETES),
        "activity_id": (pa.int64(), [0, 1, 1, 1, 2]),
        "file_name": (pa.string(), TEXTS),
        "notes": (pa.string(), [*TEXTS, "é" * 300]),
        "error_text": (pa.string(), [""]),
        "manual_flag": (pa.string(), ["0", "1"]),
        "is_private": (pa.bool_(), [True, False]),
        "commute": (pa.int32(), [0, 1]),
        "indoor": (pa.float64(), [0.0, 1.0, NAN]),
        "retries": (pa.int32(), [0, 1] * 9 + [2]),
        "heart_rate": (pa.int32(), [999_999_999, -999_999_999]),
        "cadence": (pa.int32(), []),
        "file_bytes": (pa.int64(), [5] * 9 + [1_000_000_000]),
        "clock_offset": (pa.int32(), [5] * 9 + [-(2**31)]),
        "file_hash": (pa.int64(), [SMALLEST, 5]),
        "calories": (pa.float64(), [2.0, NAN, float("inf")]),
        "power_watts": (pa.float64(), [NAN]),
        "temperature": (pa.float32(), [0.1, NAN]),
        "weight_kg": (pa.decimal128(6, 2), [Decimal("0.00"), Decimal("1.00")]),
        "odometer_km": (
            pa.decimal128(26, 18),
            [Decimal("1.000000000000000001"), Decimal(0)],
        ),
        "uploaded_at": (pa.timestamp("us"), timestamps),
        "recorded_on": (pa.date32(), [date(1, 1, 1), date(2024, 2, 29)]),
        "lap_seconds": (
            pa.list_(pa.int32()),
            [[], [None, 61], [1] * 127, [10] + [1] * 126],
        ),
        "device": (
            device_type,
            [{"maker": 'a"ø', "firmware": None}] * 5
            + [{"maker": "x" * 250, "firmware": 1}],
        ),
        "file_head": (pa.binary(), [b"", b"\x00\xff", b"a" * 127, b"a" * 128]),
    }
    arrays = {
        name: pa.array(rng.choices([*values, None], k=num_rows), data_type)
        for name, (data_type, values) in column_specs.items()
    }
    return pa.table({"upload_id": range(num_rows), **arrays})
