"""Taxi activity over time.

Many meters may share one ``taxi_id`` and skew that key, so these operators never sort all of a taxi's events at once.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from hailgrid.functions import floor_div
from hailgrid.functions.clock import (
    DAY,
    MINUTE,
    elapsed,
    to_micros,
    period_index,
    shift_timestamp,
)
from hailgrid.functions.geo import CityGrid, distance_km, is_finite_point
from hailgrid.operators.deliveries import get_latest_deliveries
from hailgrid.operators.rides import (
    completed_trips,
    geofence_filter,
    filter_timed_events,
)
from hailgrid.operators.running import MAX, MIN, with_prefix_aggregate
from hailgrid.operators.skew import join_lookup
from hailgrid.schemas import BOOLEAN, FLOAT, LONG, TIMESTAMP, make_schema
from hailgrid.workspace import materialize

SHIFT_BREAK = timedelta(hours=2)
POSITION_REPORT_SCHEMA = make_schema(
    taxi_id=LONG,
    ride_id=LONG,
    event_time=TIMESTAMP,
    occupied=BOOLEAN,
    lon=FLOAT,
    lat=FLOAT,
    arrived_at=TIMESTAMP,
)


def count_active_per_minute(
    events: DataFrame, max_duration: timedelta = DAY
) -> DataFrame:
    """Count the distinct ``rides`` and ``taxis`` active at each minute boundary.

    The minutes a ride covers within an hour are encoded as a bitmask. Overlapping versions and rides are merged
    with bitwise OR, so one row per ID and hour is shuffled instead of one per minute.
    """
    start = unix_micros("start_time")
    end = unix_micros("end_time")
    first_minute = col("first")
    last_minute = col("last")
    hour = col("hour")
    intervals = events.filter(
        ~col("is_start") & (end - start).between(1, to_micros(max_duration))
    ).withColumns(
        {
            "first": floor_div(start - 1, to_micros(MINUTE)) + 1,
            "last": floor_div(end - 1, to_micros(MINUTE)),
        }
    )
    ride_hours = intervals.filter(first_minute <= last_minute).withColumn(
        "hour",
        explode(sequence(floor_div(first_minute, 60), floor_div(last_minute, 60))),
    )

    def bit_at(position):
        return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))

    minute_mask = bit_at(least(last_minute - hour * 60, lit(59)) + 1) - bit_at(
        greatest(first_minute - hour * 60, lit(0))
    )
    ids = stack(lit(2), lit(True), "ride_id", lit(False), "taxi_id").alias(
        "is_ride", "id"
    )
    return (
        ride_hours.select(hour, minute_mask.alias("covered"), ids)
        .groupBy("hour", "is_ride", "id")
        .agg(bit_or("covered").alias("covered"))
        .withColumn("minute", explode(sequence(lit(0), lit(59))))
        .filter(bit_get("covered", "minute") == 1)
        .groupBy(timestamp_seconds((hour * 60 + col("minute")) * 60).alias("at_minute"))
        .agg(
            count_if("is_ride").alias("rides"), count_if(~col("is_ride")).alias("taxis")
        )
    )


def sessionize_shifts(events: DataFrame, max_gap: timedelta = SHIFT_BREAK) -> DataFrame:
    """Sessionize each taxi's events into shifts, starting a new shift after any gap longer than ``max_gap``.

    Such a gap cannot fit inside a period of length ``max_gap``, so one row per taxi and period is enough to find it.
    """
    timed_events = filter_timed_events(events).select(
        "taxi_id",
        "ride_id",
        "event_time",
        period_index("event_time", max_gap).alias("period"),
    )
    periods = timed_events.groupBy("taxi_id", "period").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("period")
    is_same_shift = col("first") <= shift_timestamp(
        lag("last").over(taxi_window), max_gap
    )
    shift_by_period = periods.withColumn(
        "opens", when(is_same_shift, None).otherwise(col("first"))
    ).select("taxi_id", "period", F.max("opens").over(taxi_window).alias("shift_start"))
    return (
        join_lookup(timed_events, shift_by_period, ["taxi_id", "period"])
        .groupBy("taxi_id", "shift_start")
        .agg(
            F.max("event_time").alias("shift_end"),
            count("*").alias("events"),
            count_distinct("ride_id").alias("rides"),
        )
    )


def compute_empty_legs(events: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    """Compute the idle time and empty distance between each ride and the same taxi's previous ride by start time."""
    rides = get_latest_deliveries(completed_trips(geofence_filter(events, city))).drop(
        "is_start", "arrived_at"
    )
    ride_struct = struct("start_time", "ride_id", "end_time", "end_lon", "end_lat")
    with_previous = with_prefix_aggregate(
        materialize(rides),
        "previous",
        ride_struct,
        MAX,
        ["taxi_id"],
        ["start_time", "ride_id"],
    )
    return with_previous.filter(col("previous").isNotNull()).select(
        "ride_id",
        "taxi_id",
        col("previous.ride_id").alias("previous_ride_id"),
        elapsed("previous.end_time", "start_time").alias("idle_minutes"),
        distance_km(
            "previous.end_lon", "previous.end_lat", "start_lon", "start_lat"
        ).alias("empty_km"),
    )


def to_position_reports(events: DataFrame) -> DataFrame:
    """Convert each timed event to a report of the taxi's position and whether it is occupied after the event."""
    return filter_timed_events(events).select(
        "taxi_id",
        "ride_id",
        "event_time",
        col("is_start").alias("occupied"),
        "lon",
        "lat",
        "arrived_at",
    )


def last_reports(reports: DataFrame, *within: str) -> DataFrame:
    """Return each taxi's latest report, ordering by event time, ride ID, START before END, arrival time and position."""
    sort_key = struct(
        "event_time",
        "ride_id",
        (~col("occupied")).alias("vacant"),
        "arrived_at",
        "lon",
        "lat",
    )
    latest = (
        reports.groupBy("taxi_id", *within)
        .agg(F.max(sort_key).alias("last"))
        .select("taxi_id", "last.*")
    )
    return latest.withColumn("occupied", ~col("vacant")).select(*reports.columns)


def find_idle_intervals(events: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Return each taxi's idle intervals and their locations, from a drop-off at ``since`` to ``until`` (exclusive).

    An interval ends at the taxi's next event or after ``idle_timeout``, whichever comes first.
    """
    states = last_reports(to_position_reports(events), "event_time").select(
        "taxi_id", "occupied", "lon", "lat", col("event_time").alias("since")
    )
    with_sort_key = materialize(states).withColumn("backwards", -unix_micros("since"))
    with_next_event = with_prefix_aggregate(
        with_sort_key, "next_event", col("since"), MIN, ["taxi_id"], ["backwards"]
    )
    return with_next_event.filter(
        ~col("occupied") & is_finite_point("lon", "lat")
    ).select(
        "taxi_id",
        "lon",
        "lat",
        "since",
        least("next_event", shift_timestamp("since", idle_timeout)).alias("until"),
    )
