"""Filters and projections of ride events. All of them support both batch and streaming DataFrames.

Each ride produces two events: a START event (the pick-up) and an END event (the drop-off). Both carry the
origin and the destination, but ``end_time`` is only meaningful on END events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hailgrid.functions import floor_div
from hailgrid.functions.clock import elapsed, to_millis
from hailgrid.functions.geo import CityGrid, bearing, distance_km, is_finite_point

SECTOR_DEGREES = 45


def _own(field: str) -> Column:
    return when(col("is_start"), col(f"start_{field}")).otherwise(col(f"end_{field}"))


def within_city(city: CityGrid) -> Column:
    return city.contains("start_lon", "start_lat") & city.contains("end_lon", "end_lat")


def geofence_filter(events: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    """Keep the events of rides that both start and end inside the city."""
    return events.filter(within_city(city))


def with_event_time(events: DataFrame, delay: timedelta | None = None) -> DataFrame:
    """Add a nullable ``event_time``: the start time for START events and the end time for END events.

    If ``delay`` is given, also set a streaming watermark with that delay threshold.
    """
    timed_df = events.withColumn("event_time", _own("time"))
    return (
        timed_df
        if delay is None
        else timed_df.withWatermark("event_time", f"{to_millis(delay)} milliseconds")
    )


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Add ``event_time`` and the event's ``lon`` and ``lat``, and drop events with a null ``event_time``."""
    located_df = with_event_time(events).withColumns(
        {"lon": _own("lon"), "lat": _own("lat")}
    )
    return located_df.filter(col("event_time").isNotNull())


def bin_events(events: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    """Add ``cell``: the pick-up cell for START events and the drop-off cell for END events."""
    return events.withColumn("cell", city.cells.locate(_own("lon"), _own("lat")))


def bin_trips(events: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    """Add ``cell``: the destination cell, for both START and END events."""
    return events.withColumn("cell", city.cells.locate("end_lon", "end_lat"))


def cell_centers(df: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    """Replace ``cell`` with the ``lon`` and ``lat`` of its centre."""
    grid = city.cells
    lon = grid.lon_at(grid.x("cell") + 0.5)
    lat = grid.lat_at(grid.y("cell") + 0.5)
    return df.select(
        lon.alias("lon"),
        lat.alias("lat"),
        *(name for name in df.columns if name != "cell"),
    )


def trip_features(events: DataFrame) -> DataFrame:
    """Add the trip distance ``km``, the bearing from destination to origin as ``direction``, and its ``sector``."""
    coord_cols = ("end_lon", "end_lat", "start_lon", "start_lat")
    features_df = events.withColumns(
        {"km": distance_km(*coord_cols), "direction": bearing(*coord_cols)}
    )
    return features_df.withColumn(
        "sector", floor_div("direction", SECTOR_DEGREES).cast("int")
    )


def completed_trips(events: DataFrame) -> DataFrame:
    """Return END events that have both timestamps, adding the duration in ``minutes`` (may be zero or negative)."""
    has_timestamps = col("start_time").isNotNull() & col("end_time").isNotNull()
    return events.filter(~col("is_start") & has_timestamps).withColumn(
        "minutes", elapsed("start_time", "end_time")
    )


def city_events(events: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    """Return the input for demand counts: timestamped events of in-city rides, with coordinates and ``cell``."""
    return bin_events(filter_timed_events(geofence_filter(events, city)), city)


def city_pickups(events: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    return city_events(events.filter("is_start"), city)


def city_trips(events: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    """Return completed in-city trips with their features and their origin and destination cells and blocks."""
    return trip_features(completed_trips(geofence_filter(events, city))).withColumns(
        {
            "from_cell": city.cells.locate("start_lon", "start_lat"),
            "to_cell": city.cells.locate("end_lon", "end_lat"),
            "from_block": city.blocks.locate("start_lon", "start_lat"),
            "to_block": city.blocks.locate("end_lon", "end_lat"),
        }
    )


def dropoffs(events: DataFrame, time: str = "end_time") -> DataFrame:
    """Return ``taxi_id, ride_id, time, lon, lat`` for END events with an end time and finite end coordinates.

    No geofence is applied. ``time`` names the column that holds each drop-off's effective time.
    """
    is_valid = (
        ~col("is_start")
        & col("end_time").isNotNull()
        & is_finite_point("end_lon", "end_lat")
    )
    return events.filter(is_valid).select(
        "taxi_id",
        "ride_id",
        col(time).alias("time"),
        col("end_lon").alias("lon"),
        col("end_lat").alias("lat"),
    )
