"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schemas of the activity and athlete profile payloads returned by the service.
ACTIVITY_PAYLOAD = _struct(
    id=LongType(),
    name=StringType(),
    athlete=_struct(id=LongType()),
    type=StringType(),
    start_date_local=StringType(),
    distance=DoubleType(),
    elapsed_time=LongType(),
    elev_high=DoubleType(),
    elev_low=DoubleType(),
    average_speed=DoubleType(),
    max_speed=DoubleType(),
    start_latlng=ArrayType(DoubleType()),
    end_latlng=ArrayType(DoubleType()),
)
ATHLETE_PAYLOAD = _struct(id=LongType(), firstname=StringType(), lastname=StringType())

# Schemas of the two output tables. Downstream SQL queries depend on these columns.
ACTIVITIES = _struct(
    activity_id=LongType(),
    activity_name=StringType(),
    athlete_id=LongType(),
    activity_type=StringType(),
    activity_timestamp=StringType(),
    activity_distance=DoubleType(),
    activity_duration_seconds=LongType(),
    activity_elevation_high=DoubleType(),
    activity_elevation_low=DoubleType(),
    activity_avg_speed=DoubleType(),
    activity_max_speed=DoubleType(),
    activity_begin_latitude=DoubleType(),
    activity_begin_longitude=DoubleType(),
    activity_end_latitude=DoubleType(),
    activity_end_longitude=DoubleType(),
)
ATHLETES = _struct(athlete_id=LongType(), athlete_full_name=StringType())

ACCOUNTS = _struct(
    account_id=LongType(),
    athlete_id=LongType(),
    access_token=StringType(),
    expires_at=LongType(),
)
RESPONSES = _struct(
    response_id=LongType(),
    account_id=LongType(),
    endpoint=StringType(),
    status=IntegerType(),
    body=StringType(),
    fetched_at=TimestampNTZType(),
)
REFRESH_TOKENS = _struct(account_id=LongType(), refresh_token=StringType())

# Recorded token responses and paginated history responses, used for dry runs.
TOKEN_ANSWERS = _struct(
    answer_id=LongType(),
    refresh_token=StringType(),
    valid_from=LongType(),
    status=IntegerType(),
    body=StringType(),
)
HISTORY_PAGES = _struct(
    answer_id=LongType(),
    account_id=LongType(),
    page=IntegerType(),
    attempt=IntegerType(),
    status=IntegerType(),
    body=StringType(),
    retry_after_ms=IntegerType(),
)

DELIVERY = _struct(delivery_id=LongType(), fetched_at=TimestampNTZType())
ACTIVITY_FEED = StructType(DELIVERY.fields + ACTIVITY_PAYLOAD.fields)
ATHLETE_FEED = StructType(DELIVERY.fields + ATHLETE_PAYLOAD.fields)

# Sort keys for selecting the latest row: fetch time, with the id as a tiebreaker.
RESPONSE_ORDER = ("fetched_at", "response_id")
DELIVERY_ORDER = ("fetched_at", "delivery_id")
