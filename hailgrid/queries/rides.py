"""Ride feed queries: cleansing, binning, data quality and incrementally maintained tables."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import quality, rides
from hailgrid.plans import incremental
from hailgrid.plans.rides import validate_ride_lines
from hailgrid.queries import definitions as sql
from hailgrid.sources import tables
from hailgrid.sources.tables import feed_path, read_feed
from hailgrid.workspace import new_scratch_dir


def geofence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of rides that both start and end inside the city."""
    return rides.geofence_filter(read_feed(spark, data_dir, "ride_events"))


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geofenced events to a table partitioned by ``is_start`` and read them back."""
    return tables.replace_results(
        geofence_filter(spark, data_dir), new_scratch_dir(spark), "rides", "is_start"
    )


GEOFENCE_FILTER_SQL = f"SELECT * FROM ride_events WHERE {sql.IN_CITY}"


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``event_time`` column to the ride events."""
    return rides.with_event_time(read_feed(spark, data_dir, "ride_events"))


WITH_EVENT_TIME_SQL = f"WITH {sql.EVENTS} SELECT * EXCLUDE (lon, lat) FROM events"


def bin_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geofenced event to the grid cell where it occurred."""
    return rides.bin_events(geofence_filter(spark, data_dir)).select(
        "ride_id", "is_start", "cell"
    )


BIN_EVENTS_SQL = f"""WITH {sql.EVENTS}
SELECT ride_id, is_start, {sql.cell("lon", "lat")} AS cell FROM events WHERE {sql.IN_CITY}"""


def bin_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geofenced event to its ride's destination cell."""
    return rides.bin_trips(geofence_filter(spark, data_dir)).select(
        "ride_id", "is_start", "cell"
    )


BIN_TRIPS_SQL = f"WITH {sql.CITY_RIDES} SELECT ride_id, is_start, cell FROM city_rides"


def cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each geofenced event to the centre of its cell."""
    return rides.cell_centers(bin_events(spark, data_dir))


CELL_CENTERS_SQL = (
    f"SELECT {sql.CELL_CENTRE}, ride_id, is_start FROM ({BIN_EVENTS_SQL})"
)


def completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of every completed ride, including those outside the city."""
    return rides.completed_trips(read_feed(spark, data_dir, "ride_events")).select(
        "ride_id", "taxi_id", "minutes"
    )


COMPLETED_TRIPS_SQL = """
SELECT ride_id, taxi_id, (epoch_us(end_time) - epoch_us(start_time)) / 60e6 AS minutes
FROM ride_events WHERE NOT is_start AND minutes IS NOT NULL"""


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract travel-time model features from completed trips."""
    trips = rides.city_trips(
        read_feed(spark, data_dir, "ride_events")
    ).withColumnRenamed("to_cell", "cell")
    return trips.select(
        "ride_id", "taxi_id", "cell", "km", "direction", "sector", "minutes"
    )


TRIP_FEATURES_SQL = f"WITH {sql.CITY_RIDES} SELECT ride_id, taxi_id, cell, km, direction, sector, minutes FROM trips"


def ride_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each ride file by schema validation verdict."""
    return validate_ride_lines(
        spark, feed_path(data_dir, "ride_lines"), new_scratch_dir(spark)
    )


RIDE_FILE_VALIDATION_SQL = f"""WITH {sql.VALIDATED_LINES}
SELECT file_name, verdict, count(*) AS line_count, min(line_id) AS first_line_id FROM judged GROUP BY ALL"""


def ride_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of dropped, late and duplicate events, and of events with invalid timestamps."""
    return quality.build_quality_report(read_feed(spark, data_dir, "ride_events"))


RIDE_QUALITY_REPORT_SQL = f"""WITH {sql.EVENTS}, marked AS (
    SELECT *, list_bool_or([v IS NULL OR isnan(v) FOR v IN [start_lon, start_lat, end_lon, end_lat]]) AS unplaced,
        row_number() OVER (PARTITION BY ride_id, is_start ORDER BY arrived_at) AS delivery
    FROM events)
SELECT {sql.utc_day("arrived_at")} AS arrival_day, count(*) AS events,
    count(*) FILTER (unplaced) AS no_position,
    count(*) FILTER ({sql.IN_CITY}) AS in_city,
    count(*) FILTER (NOT unplaced AND NOT {sql.IN_CITY}) AS outside_city,
    count(*) FILTER (event_time IS NULL) AS no_time,
    count(*) FILTER (epoch_us(arrived_at) - epoch_us(event_time) > 60e6) AS late,
    count(*) FILTER (NOT is_start AND end_time <= start_time) AS bad_duration,
    count(*) FILTER (delivery > 1) AS resent
FROM marked GROUP BY ALL"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that a 60-second event-time watermark would treat as late."""
    return quality.find_late_events(read_feed(spark, data_dir, "ride_events"))


LATE_EVENT_AUDIT_SQL = f"""WITH {sql.EVENTS}, marked AS (
    SELECT ride_id, is_start, event_time, arrived_at,
        max(event_time) OVER (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 60 SECONDS AS watermark
    FROM events WHERE event_time IS NOT NULL)
SELECT *, least({sql.period("watermark", 300)} - {sql.period("event_time", 300)}, 3)::INT AS lost_windows
FROM marked WHERE event_time < watermark"""


def ride_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events incrementally by arrival day, keeping the latest version of each event."""
    return incremental.archive_rides(
        spark, feed_path(data_dir, "ride_events"), new_scratch_dir(spark)
    )


RIDE_ARCHIVE_SQL = f"""
SELECT *, {sql.utc_day("if(is_start, start_time, end_time)")} AS event_day FROM ride_events
QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY arrived_at DESC, {sql.TIEBREAK_ORDER}) = 1"""


def ride_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events incrementally by arrival day into a table with one current row per ride."""
    return incremental.upsert_rides(
        spark, feed_path(data_dir, "ride_events"), new_scratch_dir(spark)
    )


RIDE_TABLE_UPSERT_SQL = f"""
SELECT ride_id,
    CASE WHEN is_start THEN 'open' WHEN bool_or(is_start) OVER ride THEN 'done' ELSE 'end_only' END AS status,
    taxi_id, start_time, if(is_start, NULL, end_time) AS end_time, start_lon, start_lat, end_lon, end_lat,
    max(arrived_at) OVER ride AS updated_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY is_start, arrived_at DESC, {sql.TIEBREAK_ORDER}) AS precedence
    FROM ride_events)
WINDOW ride AS (PARTITION BY ride_id) QUALIFY precedence = 1"""
