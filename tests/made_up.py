"""Factories for test payloads and rows. All names, tokens and values are synthetic."""

import json
from datetime import datetime, timedelta

ABSENT = object()
NOON = datetime(2024, 7, 1, 12)


def activity(**changes):
    """Build a valid activity payload with optional overrides. Pass ABSENT to remove a key."""
    payload = {
        "id": 10_000_000_001,
        "name": "Rider's loop",
        "athlete": {"id": 42},
        "type": "Ride",
        "start_date_local": "2024-03-10T02:30:00Z",
        "distance": 20500.5,
        "elapsed_time": 3600,
        "elev_high": 310.5,
        "elev_low": -2.25,
        "average_speed": 5.75,
        "max_speed": 12.5,
        "start_latlng": [40.25, -105.5],
        "end_latlng": [40.5, -105.25],
    }
    return {
        key: value for key, value in (payload | changes).items() if value is not ABSENT
    }


def profile(**changes):
    """Build a valid profile payload with optional overrides. Pass ABSENT to remove a key."""
    payload = {"id": 42, "firstname": "Sam", "lastname": "O'Neil"}
    return {
        key: value for key, value in (payload | changes).items() if value is not ABSENT
    }


def response(
    response_id, body, *, endpoint="activities", status=200, account_id=1, seconds=0
):
    """Build a landed response row, serializing a list or dict body as JSON."""
    return {
        "response_id": response_id,
        "account_id": account_id,
        "endpoint": endpoint,
        "status": status,
        "body": json.dumps(body) if isinstance(body, (list, dict)) else body,
        "fetched_at": NOON + timedelta(seconds=seconds),
    }


def make_activity_feed_row(delivery_id, seconds=0, **changes):
    """Build an activity feed row."""
    return {
        "delivery_id": delivery_id,
        "fetched_at": NOON + timedelta(seconds=seconds),
        **activity(**changes),
    }


def make_stored_activity(activity_id, athlete_id, start=NOON, **values):
    """Build a stored activity row. Keys in `values` are column names without the `activity_` prefix."""
    timestamp = start if isinstance(start, str | None) else start.isoformat() + "Z"
    columns = {f"activity_{name}": value for name, value in values.items()}
    return {
        "activity_id": activity_id,
        "athlete_id": athlete_id,
        "activity_timestamp": timestamp,
        **columns,
    }
