"""Fleet activity and trip flow queries."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import fleet, flows, sketches
from hailgrid.operators.sharing import find_best_sharing_partners
from hailgrid.plans.rides import reposition_taxis
from hailgrid.queries import definitions as sql
from hailgrid.sources.tables import feed_path, read_feed
from hailgrid.workspace import new_scratch_dir


def active_rides_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active rides and taxis at each minute."""
    return fleet.count_active_per_minute(read_feed(spark, data_dir, "ride_events"))


ACTIVE_RIDES_PER_MINUTE_SQL = """
SELECT to_timestamp(m * 60) AS at_minute, count(DISTINCT ride_id) AS rides, count(DISTINCT taxi_id) AS taxis FROM (
    SELECT ride_id, taxi_id,
        unnest(range(ceil(epoch_us(start_time) / 60e6)::BIGINT, ceil(epoch_us(end_time) / 60e6)::BIGINT)) AS m
    FROM ride_events WHERE NOT is_start AND epoch_us(end_time) - epoch_us(start_time) BETWEEN 1 AND 86400e6)
GROUP BY ALL"""


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each taxi's events into shifts, splitting on gaps of more than two hours."""
    return fleet.sessionize_shifts(read_feed(spark, data_dir, "ride_events"))


TAXI_SHIFTS_SQL = f"""WITH {sql.EVENTS}, gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY taxi_id ORDER BY event_time) AS gap
    FROM events WHERE event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7200e6) OVER (PARTITION BY taxi_id ORDER BY event_time) AS shift FROM gaps)
SELECT taxi_id, min(event_time) AS shift_start, max(event_time) AS shift_end, count(*) AS events,
    count(DISTINCT ride_id) AS rides
FROM numbered GROUP BY taxi_id, shift"""


def taxi_empty_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the idle time and empty-leg distance between each taxi's consecutive rides."""
    return fleet.compute_empty_legs(read_feed(spark, data_dir, "ride_events"))


TAXI_EMPTY_LEGS_SQL = f"""WITH {sql.CITY_RIDES}, latest AS (
    FROM trips QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at DESC, {sql.TIEBREAK_ORDER}) = 1),
chained AS (SELECT *, lag(latest) OVER (PARTITION BY taxi_id ORDER BY start_time, ride_id) AS previous FROM latest)
SELECT ride_id, taxi_id, previous.ride_id AS previous_ride_id,
    (epoch_us(start_time) - epoch_us(previous.end_time)) / 60e6 AS idle_minutes,
    {sql.km("previous.end_lon", "previous.end_lat", "start_lon", "start_lat")} AS empty_km
FROM chained WHERE previous IS NOT NULL"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean distance and median duration between blocks by hour of day."""
    return flows.aggregate_origin_destination_flows(
        read_feed(spark, data_dir, "ride_events")
    )


ORIGIN_DESTINATION_FLOWS_SQL = f"""WITH {sql.CITY_RIDES}
SELECT from_block, block AS to_block, hour(start_time AT TIME ZONE 'UTC')::INT AS hour_of_day,
    count(*) AS trips, avg(km) AS mean_km, median(minutes) AS median_minutes
FROM trips WHERE minutes > 0 GROUP BY ALL"""


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's PageRank in the trip graph, estimating the long-run distribution of taxis."""
    return flows.compute_cell_pagerank(read_feed(spark, data_dir, "ride_events"))


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest pick-up cell over observed routes."""
    return flows.compute_travel_times_from_hub(
        read_feed(spark, data_dir, "ride_events")
    )


def approx_distinct_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct taxis per block and day, with totals."""
    return sketches.distinct_taxis(read_feed(spark, data_dir, "ride_events"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent cell-to-cell routes, with approximate counts."""
    return sketches.frequent_routes(read_feed(spark, data_dir, "ride_events"))


def taxi_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each drop-off, find the nearest popular pick-up place as of the drop-off time."""
    return reposition_taxis(
        spark, feed_path(data_dir, "ride_events"), new_scratch_dir(spark)
    )


TAXI_REPOSITIONING_SQL = f"""WITH {sql.WINDOW_COUNTS}, {sql.DROPOFFS},
popular AS (SELECT *, {sql.CELL_CENTRE} FROM counts WHERE is_start AND cnt >= 20)
SELECT ride_id, taxi_id, end_time AS event_time, cell, cnt, {sql.km("end_lon", "end_lat", "lon", "lat")}::FLOAT AS km
FROM (SELECT *, row_number() OVER () AS delivery FROM dropoffs)
LEFT JOIN popular ON window_end_ms = {sql.period("end_time", 300)} * 300000
QUALIFY row_number() OVER (PARTITION BY delivery ORDER BY km, cell) = 1"""


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best ride-sharing match for each ride."""
    return find_best_sharing_partners(read_feed(spark, data_dir, "ride_events"))


SHAREABLE_RIDES_SQL = f"""WITH rides AS MATERIALIZED (
    SELECT *, epoch_us(start_time) AS t FROM ride_events WHERE is_start AND start_time IS NOT NULL AND {sql.IN_CITY}
    QUALIFY row_number() OVER (
        PARTITION BY ride_id ORDER BY arrived_at DESC, start_time, start_lon, start_lat, end_lon, end_lat) = 1),
pairs AS (
    SELECT a.ride_id, b.ride_id AS partner_ride_id, greatest(
        {sql.km("a.start_lon", "a.start_lat", "b.start_lon", "b.start_lat")},
        {sql.km("a.end_lon", "a.end_lat", "b.end_lon", "b.end_lat")})::FLOAT AS gap_km
    FROM rides a JOIN rides b ON b.t BETWEEN a.t - 300000000 AND a.t + 300000000
    WHERE a.ride_id <> b.ride_id AND gap_km <= 0.25)
SELECT ride_id, partner_ride_id, gap_km FROM rides LEFT JOIN pairs USING (ride_id)
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY gap_km, partner_ride_id) = 1"""
