"""Explicit schemas for the input feeds. No job relies on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by ``fields``."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


RIDE = make_schema(
    ride_id=LONG,
    taxi_id=LONG,
    is_start=BOOLEAN,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    start_lon=FLOAT,
    start_lat=FLOAT,
    end_lon=FLOAT,
    end_lat=FLOAT,
)
RIDE_EVENTS = make_schema(RIDE, arrived_at=TIMESTAMP)
RIDE_LINES = make_schema(line_id=LONG, file_name=STRING, line=STRING)
RIDE_MESSAGES = make_schema(
    shard=LONG, msg_offset=LONG, published_at=TIMESTAMP, msg_key=BINARY, payload=BINARY
)
QUERY_LINES = make_schema(query_id=LONG, registered_at=TIMESTAMP, line=STRING)
POINT_QUERIES = make_schema(
    query_id=LONG, registered_at=TIMESTAMP, lon=FLOAT, lat=FLOAT
)
TEXT_LINES = make_schema(line_id=LONG, received_at=TIMESTAMP, line=STRING)
KEYED_PAIRS = make_schema(seq=LONG, received_at=TIMESTAMP, pair_key=STRING, amount=INT)
TOKEN_ITEMS = make_schema(seq=LONG, received_at=TIMESTAMP, token=STRING)

FEEDS = {
    "ride_events": RIDE_EVENTS,
    "ride_lines": RIDE_LINES,
    "ride_messages": RIDE_MESSAGES,
    "query_lines": QUERY_LINES,
    "point_queries": POINT_QUERIES,
    "text_lines": TEXT_LINES,
    "keyed_pairs": KEYED_PAIRS,
    "control_items": TOKEN_ITEMS,
    "data_items": TOKEN_ITEMS,
}
