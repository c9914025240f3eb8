"""Ride event serialization: messages are keyed by ride id, with UTF-8 JSON payloads and epoch millisecond times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from hailgrid.functions.clock import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from hailgrid.schemas import LONG, RIDE, STRING, make_schema
from hailgrid.sources.tables import prevent_filter_pushdown

_TIMESTAMP_FIELDS = ("start_time", "end_time")
_PAYLOAD_SCHEMA = make_schema(
    **{
        field.name: LONG if field.name in _TIMESTAMP_FIELDS else field.dataType
        for field in RIDE
    }
)
_ENVELOPE_SCHEMA = make_schema(items=ArrayType(_PAYLOAD_SCHEMA), fault=STRING)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def rides_to_messages(rides: DataFrame) -> DataFrame:
    """Serialize each ride event to ``msg_key`` and ``payload`` columns."""
    fields = (
        unix_millis(name).alias(name) if name in _TIMESTAMP_FIELDS else name
        for name in RIDE.names
    )
    key = col("ride_id").cast("string")
    payload = to_json(struct(*fields))
    return rides.select(
        key.cast("binary").alias("msg_key"), payload.cast("binary").alias("payload")
    )


def rides_from_messages(messages: DataFrame) -> DataFrame:
    """Parse ``payload``, adding ``is_valid`` and the nine ``schemas.RIDE`` columns (all null if it is invalid).

    A valid payload is exactly one JSON object with both ids and ``is_start``, in which no known field has the
    wrong type. Unknown fields are ignored.
    """
    text = col("payload").cast("string")
    # Spark's parser stops after the first JSON value. To detect trailing content, append a sentinel record that
    # the payload cannot contain and check that it directly follows that value.
    sentinel = xxhash64("payload")
    wrapped = concat(
        lit('{"items":['),
        text,
        lit(',{"ride_id":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    parsed = prevent_filter_pushdown(
        messages.withColumn(
            "envelope", from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
    )

    ride = get("envelope.items", 0)
    next_item = get("envelope.items", 1)
    is_valid = (
        is_valid_utf8(text)
        & col("envelope.fault").isNull()
        & next_item["ride_id"].eqNullSafe(sentinel)
    )
    for name in ("ride_id", "taxi_id", "is_start"):
        is_valid &= ride[name].isNotNull()
    for name in _TIMESTAMP_FIELDS:
        is_valid &= ride[name].isNull() | ride[name].between(
            MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
        )

    values = {name: when(col("is_valid"), ride[name]) for name in RIDE.names}
    values |= {name: timestamp_millis(values[name]) for name in _TIMESTAMP_FIELDS}
    return prevent_filter_pushdown(
        parsed.withColumn("is_valid", is_valid).withColumns(values).drop("envelope")
    )
