import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pacelake.audits.responses import bad_responses
from pacelake.operators import screening
from pacelake.payloads import ACTIVITY, ATHLETE, PAYLOADS
from pacelake.schemas import RESPONSES
from tests.made_up import ABSENT, activity, profile, response
from tests.support import frame, collect_sorted_rows


def screen(spark, bodies, payload=ACTIVITY):
    rows = [
        response(n, body, endpoint=payload.endpoint) for n, body in enumerate(bodies)
    ]
    return screening.validate_responses(frame(spark, rows, RESPONSES), payload)


def reasons(validated_df):
    return [
        row[-1]
        for row in collect_sorted_rows(
            validated_df.select("response_id", "record_index", "reason")
        )
    ]


def make_body_with_json_literal(key, literal):
    """Return a JSON array of one activity with `key` set to the raw JSON text `literal`."""
    return json.dumps([activity(**{key: "@"})]).replace('"@"', literal)


def test_activity_is_flattened_without_conversion(spark):
    record = activity(
        athlete={"id": 42, "extra": 1},
        start_latlng=[40.25, -105.5, "ignored"],
        unused=True,
    )
    assert collect_sorted_rows(
        screening.get_valid_records(screen(spark, [[record, record]]), ACTIVITY)
    ) == 2 * [
        (
            10_000_000_001,
            "Rider's loop",
            42,
            "Ride",
            "2024-03-10T02:30:00Z",
            20500.5,
            3600,
        )
        + (310.5, -2.25, 5.75, 12.5, 40.25, -105.5, 40.5, -105.25)
    ]


def test_numbers_are_parsed_with_full_double_precision(spark):
    literals = [
        "-0.0",
        "5e-324",
        "1.7976931348623157E308",
        "0.30000000000000004",
        "12",
        "1" + "0" * 45,
        "1e2",
    ]
    validated_df = screen(
        spark,
        [make_body_with_json_literal("distance", literal) for literal in literals],
    )
    distances = [
        distance
        for _, distance in collect_sorted_rows(
            validated_df.select("response_id", "activity_distance")
        )
    ]
    assert [distance.hex() for distance in distances] == [
        float(literal).hex() for literal in literals
    ]
    assert reasons(validated_df) == [None] * len(literals)


def test_reports_reason_for_each_schema_violation(spark):
    cases = [
        (
            activity(
                elev_high=None, id=None, athlete={"id": None}, end_latlng=[None, 1]
            ),
            None,
        ),
        (activity(id=-(2**63), elapsed_time=2**63 - 1), None),
        (activity(elev_high=ABSENT), "elev_high:missing"),
        (activity(distance=ABSENT, Distance=5.0), "distance:missing"),
        (activity(distance=ABSENT, gear={"distance": 5.0}), "distance:missing"),
        (activity(athlete={}), "athlete:missing"),
        (activity(athlete=None), "athlete:null"),
        (activity(athlete=42), "athlete:wrong_type"),
        (activity(athlete={"id": "42"}), "athlete:wrong_type"),
        (activity(start_latlng=[]), "start_latlng:short"),
        (activity(start_latlng=["north"]), "start_latlng:short"),
        (activity(start_latlng=[1, "east"]), "start_latlng:wrong_type"),
        (activity(start_latlng={"0": 1, "1": 2}), "start_latlng:wrong_type"),
        (activity(end_latlng=None), "end_latlng:null"),
        (activity(distance="NaN"), "distance:wrong_type"),
        (activity(elapsed_time=60.0), "elapsed_time:wrong_type"),
        (activity(id=2**63), "id:wrong_type"),
        (activity(name=7, max_speed=True), "name:wrong_type,max_speed:wrong_type"),
        (None, "record:wrong_type"),
        ([activity()], "record:wrong_type"),
        (json.dumps(activity()), "record:wrong_type"),
    ]
    assert reasons(screen(spark, [[record for record, _ in cases]])) == [
        reason for _, reason in cases
    ]


def test_profiles_preserve_whitespace_and_require_both_names(spark):
    bodies = [
        profile(),
        profile(id=None, firstname=" Zoë", lastname=""),
        profile(lastname=None),
        profile(id="1"),
        {},
    ]
    validated_df = screen(spark, bodies, ATHLETE)
    assert collect_sorted_rows(screening.get_valid_records(validated_df, ATHLETE)) == [
        (None, " Zoë "),
        (42, "Sam O'Neil"),
    ]
    assert reasons(validated_df)[2:] == [
        "lastname:null",
        "id:wrong_type",
        "id:missing,firstname:missing,lastname:missing",
    ]


def test_body_must_be_single_well_formed_json_value(spark):
    # Synthetic, deliberately malformed bodies. Lenient parsers accept many of them.
    malformed = [
        "[] x",
        "[][]",
        "[]]",
        "[],1",
        "[],1]",
        "[1,]",
        "[NaN]",
        "['a']",
        "[01]",
        '["\t"]',
        "\ufeff[]",
        "[",
        " ",
    ]
    assert reasons(screen(spark, [*malformed, None])) == ["not_json"] * (
        len(malformed) + 1
    )
    assert reasons(screen(spark, ["{}", "null", '"[]"', "7"])) == ["wrong_shape"] * 4
    assert collect_sorted_rows(screen(spark, [" \r\n[\t]\n"]).select("verdict")) == [
        (screening.EMPTY_RESPONSE,)
    ]


def test_only_status_200_is_accepted(spark):
    body = {"message": "café"}
    rows = [
        response(n, body, endpoint="athlete", status=status)
        for n, status in enumerate([200, 201, 429, None])
    ]
    assert collect_sorted_rows(
        bad_responses(frame(spark, rows, RESPONSES)).select(
            "response_id", "reason", "message"
        )
    ) == [
        (1, "http_status", "café"),
        (2, "http_status", "café"),
        (3, "no_response", "café"),
    ]


def test_rejected_rows_preserve_original_payload(spark):
    record = activity(elapsed_time=60.0)
    rejected_df = screening.refused(
        screen(spark, [[activity(), record, "text", None], "<html>"]), ACTIVITY
    )
    assert collect_sorted_rows(
        rejected_df.select("response_id", "record_index", "json")
    ) == [
        (0, 1, json.dumps(record, separators=(",", ":"))),
        (0, 2, '"text"'),
        (0, 3, "null"),
        (1, None, "<html>"),
    ]


@pytest.mark.parametrize("payload", PAYLOADS, ids=lambda payload: payload.endpoint)
def test_declared_schema_matches_validation_output(spark, payload):
    declared_schema = screening.get_validated_schema(RESPONSES, payload)
    assert (
        screen(spark, [], payload).schema.simpleString()
        == declared_schema.simpleString()
    )


def flatten_in_python(record):
    """Return the flattened record, or None if invalid. Reference implementation written for clarity."""

    def validate_type(value, *types):
        if value is not None and (
            type(value) not in types
            or (types == (int,) and not -(2**63) <= value < 2**63)
        ):
            raise TypeError(value)
        return float(value) if value is not None and float in types else value

    try:
        numbers = [
            record[key]
            for key in ("elev_high", "elev_low", "average_speed", "max_speed")
        ]
        numbers += [
            validate_type(record[key], list)[index]
            for key in ("start_latlng", "end_latlng")
            for index in (0, 1)
        ]
        return (
            validate_type(record["id"], int),
            validate_type(record["name"], str),
            validate_type(record["athlete"]["id"], int),
            validate_type(record["type"], str),
            validate_type(record["start_date_local"], str),
            validate_type(record["distance"], int, float),
            validate_type(record["elapsed_time"], int),
            *[validate_type(number, int, float) for number in numbers],
        )
    except (TypeError, LookupError):
        return None


JSON_KEYS = st.sampled_from([*activity(), "ID", "extra", "a: BIGINT, distance", "`"])
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(JSON_KEYS, inner),
    max_leaves=4,
)
ACTIVITY_RECORDS = st.dictionaries(
    JSON_KEYS, JSON_VALUES | st.just(ABSENT), max_size=2
).map(lambda overrides: activity(**overrides))


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ACTIVITY_RECORDS | JSON_VALUES, min_size=100, max_size=100))
def test_validation_matches_python_reference_implementation(spark, records):
    flattened_rows = [
        (index, flatten_in_python(record)) for index, record in enumerate(records)
    ]
    valid_df = screening.get_valid_records(
        screen(spark, [records]), ACTIVITY, "record_index"
    )
    assert collect_sorted_rows(valid_df) == [
        (index, *row) for index, row in flattened_rows if row
    ]
