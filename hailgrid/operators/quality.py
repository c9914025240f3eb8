"""Data quality reports for the ride feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnan,
    lit,
    size,
    unix_millis,
)

from hailgrid.functions.clock import SlidingWindows, shift_timestamp, utc_day
from hailgrid.functions.geo import CityGrid
from hailgrid.operators.deliveries import EVENT_KEY
from hailgrid.operators.rides import filter_timed_events, with_event_time, within_city
from hailgrid.operators.running import MAX, with_prefix_aggregate_as_of
from hailgrid.operators.windows import ALLOWED_DELAY


def count_verdicts_per_file(validated_lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID per file and validation verdict."""
    return validated_lines.groupBy("file_name", "verdict").agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def build_quality_report(
    events: DataFrame, city: CityGrid = CityGrid(), delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Count events per UTC arrival day: kept or dropped by cleansing, late, duplicated, or with invalid timestamps."""
    coordinates = map(col, ["start_lon", "start_lat", "end_lon", "end_lat"])
    missing_position = greatest(
        *(value.isNull() | isnan(value) for value in coordinates)
    )
    daily = (
        with_event_time(events)
        .groupBy(utc_day("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("events"),
            count_if(missing_position).alias("no_position"),
            count_if(within_city(city)).alias("in_city"),
            count_if(~missing_position & ~within_city(city)).alias("outside_city"),
            count_if(col("event_time").isNull()).alias("no_time"),
            count_if(col("arrived_at") > shift_timestamp("event_time", delay)).alias(
                "late"
            ),
            count_if(~col("is_start") & (col("end_time") <= col("start_time"))).alias(
                "bad_duration"
            ),
        )
    )
    unique_counts = (
        events.groupBy(*EVENT_KEY)
        .agg(utc_day(F.min("arrived_at")).alias("arrival_day"))
        .groupBy("arrival_day")
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("events") - coalesce("originals", lit(0))
    return (
        daily.join(unique_counts, "arrival_day", "left")
        .withColumn("resent", duplicate_count)
        .drop("originals")
    )


def find_late_events(
    events: DataFrame,
    delay: timedelta = ALLOWED_DELAY,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Return events older than their ``watermark``, with the number of their windows already closed (``lost_windows``).

    An event's watermark is the maximum event time among events that arrived strictly before it, minus ``delay``.
    """
    timed_events = filter_timed_events(events).select(
        "ride_id", "is_start", "event_time", "arrived_at"
    )
    with_max_event_time = with_prefix_aggregate_as_of(
        timed_events, "newest", col("event_time"), MAX, [], "arrived_at"
    )
    closed_windows = F.filter(
        windows.ends_ms("event_time"), lambda end: end <= unix_millis("watermark")
    )
    return (
        with_max_event_time.withColumn("watermark", shift_timestamp("newest", -delay))
        .filter(col("event_time") < col("watermark"))
        .select(
            *timed_events.columns,
            "watermark",
            size(closed_windows).alias("lost_windows")
        )
    )
