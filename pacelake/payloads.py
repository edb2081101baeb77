"""Payload definitions and table column mappings for the two API endpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, get, lit
from pyspark.sql.types import StructType

from pacelake import schemas

HTTP_OK = 200
HTTP_REQUEST_TIMEOUT = 408
HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERROR = 500

# A coordinate array is [latitude, longitude]; extra elements are ignored.
COORDINATE_SIZE = 2


def activity_columns(key: Callable[[str], Column] = col) -> list[Column]:
    """Map payload fields to activity table columns. `key` resolves a field name to a Column."""
    column_mapping = {
        "activity_id": key("id"),
        "activity_name": key("name"),
        "athlete_id": key("athlete")["id"],
        "activity_type": key("type"),
        "activity_timestamp": key("start_date_local"),
        "activity_distance": key("distance"),
        "activity_duration_seconds": key("elapsed_time"),
        "activity_elevation_high": key("elev_high"),
        "activity_elevation_low": key("elev_low"),
        "activity_avg_speed": key("average_speed"),
        "activity_max_speed": key("max_speed"),
        "activity_begin_latitude": get(key("start_latlng"), 0),
        "activity_begin_longitude": get(key("start_latlng"), 1),
        "activity_end_latitude": get(key("end_latlng"), 0),
        "activity_end_longitude": get(key("end_latlng"), 1),
    }
    return [source.alias(name) for name, source in column_mapping.items()]


def athlete_columns(key: Callable[[str], Column] = col) -> list[Column]:
    """Map payload fields to athlete table columns. The full name is untrimmed, and null if either part is."""
    full_name = concat(key("firstname"), lit(" "), key("lastname"))
    return [key("id").alias("athlete_id"), full_name.alias("athlete_full_name")]


@dataclass(frozen=True)
class Payload:
    """Defines how an endpoint's responses are parsed and mapped to a table.

    Every field of `record_schema` must be present in a record. Scalar fields are nullable unless
    listed in `never_null`.
    """

    endpoint: str
    is_list: bool
    record_schema: StructType
    table: str
    table_schema: StructType
    table_columns: Callable[..., list[Column]]
    never_null: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        """The name of the table's record id column."""
        return self.table_schema.names[0]


ACTIVITY = Payload(
    endpoint="activities",
    is_list=True,
    record_schema=schemas.ACTIVITY_PAYLOAD,
    table="activities",
    table_schema=schemas.ACTIVITIES,
    table_columns=activity_columns,
)
ATHLETE = Payload(
    endpoint="athlete",
    is_list=False,
    record_schema=schemas.ATHLETE_PAYLOAD,
    table="athletes",
    table_schema=schemas.ATHLETES,
    table_columns=athlete_columns,
    never_null=("firstname", "lastname"),
)

# In load order.
PAYLOADS = (ACTIVITY, ATHLETE)
ENDPOINTS = [payload.endpoint for payload in PAYLOADS]
