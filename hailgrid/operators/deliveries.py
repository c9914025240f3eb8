"""Deduplicate ride events that were delivered more than once.

Ties on arrival time are broken by comparing values column by column, with null lowest and NaN highest.
The result therefore depends neither on row order nor on how often a delivery is replayed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, unix_micros, when

from hailgrid.schemas import (
    FLOAT,
    LONG,
    RIDE,
    RIDE_EVENTS,
    STRING,
    TIMESTAMP,
    make_schema,
)

EVENT_KEY = ("ride_id", "is_start")

_COORDINATES = ("start_lon", "start_lat", "end_lon", "end_lat")

RIDE_ROW_SCHEMA = make_schema(
    ride_id=LONG,
    status=STRING,
    taxi_id=LONG,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    **dict.fromkeys(_COORDINATES, FLOAT),
    updated_at=TIMESTAMP,
    source_event=RIDE_EVENTS,
)


def _preferred_delivery(*sort_keys: Column) -> Column:
    rank_cols = [key.alias(f"rank_{index}") for index, key in enumerate(sort_keys)]
    return F.min(struct(*rank_cols, *RIDE.names, "arrived_at"))


def _deduplicate_events(events: DataFrame, sort_key: Column) -> DataFrame:
    deduplicated = events.groupBy(*EVENT_KEY).agg(
        _preferred_delivery(sort_key).alias("best"), count("*").alias("deliveries")
    )
    return deduplicated.select(
        *(name if name in EVENT_KEY else f"best.{name}" for name in RIDE_EVENTS.names),
        "deliveries",
    )


def get_first_deliveries(events: DataFrame) -> DataFrame:
    """Return the first row to arrive for each ride and event type, with the total number of ``deliveries``."""
    return _deduplicate_events(events, unix_micros("arrived_at"))


def get_latest_deliveries(events: DataFrame) -> DataFrame:
    """Return the last row to arrive for each ride and event type."""
    return _deduplicate_events(events, -unix_micros("arrived_at")).drop("deliveries")


def _ride_row_columns(
    status: Column, event: Column, updated_at: Column
) -> list[Column]:
    return [
        col("ride_id"),
        status.alias("status"),
        event["taxi_id"].alias("taxi_id"),
        event["start_time"].alias("start_time"),
        when(~event["is_start"], event["end_time"]).alias("end_time"),
        *(event[name].alias(name) for name in _COORDINATES),
        updated_at.alias("updated_at"),
        event.alias("source_event"),
    ]


def to_ride_rows(events: DataFrame) -> DataFrame:
    """Convert each event to a ride row, keeping the original in ``source_event`` for later comparisons."""
    status = when(col("is_start"), "open").otherwise("end_only")
    return events.select(
        *_ride_row_columns(status, struct(*RIDE_EVENTS.names), col("arrived_at"))
    )


def merge_ride_rows(rides: DataFrame) -> DataFrame:
    """Merge to one row per ride, using its latest END event and falling back to its latest START event.

    The status is ``done`` once both have arrived.
    """
    merged = (
        rides.select("status", "updated_at", "source_event.*")
        .groupBy("ride_id")
        .agg(
            _preferred_delivery(col("is_start"), -unix_micros("arrived_at")).alias(
                "best"
            ),
            bool_or(col("status") != "end_only").alias("started"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    event = struct(*(col("best")[name].alias(name) for name in RIDE_EVENTS.names))
    status = (
        when(event["is_start"], "open")
        .when(col("started"), "done")
        .otherwise("end_only")
    )
    return merged.select(*_ride_row_columns(status, event, col("updated_at")))
