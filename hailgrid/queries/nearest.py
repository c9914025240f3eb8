"""Nearest-taxi searches for dispatcher and rider point queries."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import matching, nearest
from hailgrid.plans import rides as jobs
from hailgrid.queries import definitions as sql
from hailgrid.sources.query_lines import parse_query_lines
from hailgrid.sources.tables import feed_path, read_feed
from hailgrid.workspace import new_scratch_dir


def _read_queries_and_rides(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir, "point_queries"), read_feed(
        spark, data_dir, "ride_events"
    )


def ingest_point_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse query lines into points and flag the invalid ones."""
    return jobs.ingest_point_queries(
        spark, feed_path(data_dir, "query_lines"), new_scratch_dir(spark)
    )


INGEST_POINT_QUERIES_SQL = f"WITH {sql.PARSED_QUERIES} SELECT * FROM typed"


def query_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each standing query to every drop-off since the query was registered."""
    queries = parse_query_lines(read_feed(spark, data_dir, "query_lines"))
    return nearest.compute_query_distances(
        queries, read_feed(spark, data_dir, "ride_events")
    )


QUERY_DISTANCES_SQL = f"""WITH {sql.PARSED_QUERIES}, {sql.PAIRS}
SELECT query_id, taxi_id, km, ride_id, end_time AS event_time FROM pairs WHERE end_time >= registered_at"""


def nearest_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid query line, return every drop-off that sets a new minimum distance."""
    events_path = feed_path(data_dir, "ride_events")
    lines_path = feed_path(data_dir, "query_lines")
    return jobs.report_nearest_taxis(
        spark, events_path, lines_path, new_scratch_dir(spark)
    )


def nearest_taxi_many_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``nearest_taxi`` search on rider queries, whose count scales with ride volume."""
    return nearest.nearest_so_far(*_read_queries_and_rides(spark, data_dir))


_NEAREST_SO_FAR = f"""{sql.PAIRS}
SELECT query_id, taxi_id, km, ride_id, end_time AS event_time FROM pairs WHERE end_time >= registered_at
QUALIFY coalesce(km < min(km) OVER (PARTITION BY query_id ORDER BY end_time, ride_id, km, taxi_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""
NEAREST_TAXI_SQL = f"WITH {sql.PARSED_QUERIES}, {_NEAREST_SO_FAR}"
NEAREST_TAXI_MANY_QUERIES_SQL = f"WITH {sql.RIDER_QUERIES}, {_NEAREST_SO_FAR}"


def k_nearest_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rider, find the five taxis with the nearest drop-offs in the last 15 minutes."""
    return nearest.k_nearest_taxis(*_read_queries_and_rides(spark, data_dir))


K_NEAREST_TAXIS_SQL = f"""WITH {sql.RIDER_QUERIES}, {sql.PAIRS}, taxis AS (
    SELECT query_id, taxi_id, min(km) AS km FROM pairs
    WHERE end_time <= registered_at AND end_time > registered_at - INTERVAL 15 MINUTES GROUP BY ALL)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY km, taxi_id))::INT AS rank, taxi_id, km
FROM taxis QUALIFY rank <= 5"""


def nearest_free_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rider, find the nearest taxi whose latest event is a recent drop-off."""
    return nearest.nearest_free_taxi(*_read_queries_and_rides(spark, data_dir))


NEAREST_FREE_TAXI_SQL = f"""WITH {sql.RIDER_QUERIES}, {sql.EVENTS}, last_events AS (
    SELECT query_id, q.lon AS query_lon, q.lat AS query_lat, e.* FROM queries q, events e
    WHERE event_time <= registered_at AND event_time > registered_at - INTERVAL 15 MINUTES
    QUALIFY row_number() OVER (PARTITION BY query_id, taxi_id ORDER BY
        event_time DESC, ride_id DESC, is_start, arrived_at DESC, e.lon DESC NULLS LAST, e.lat DESC NULLS LAST) = 1),
free AS (
    SELECT *, {sql.km("query_lon", "query_lat", "lon", "lat")}::FLOAT AS km FROM last_events
    WHERE NOT is_start AND isfinite(lon) AND isfinite(lat))
SELECT query_id, taxi_id, km, event_time AS free_since FROM queries LEFT JOIN free USING (query_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY km, taxi_id) = 1"""


def query_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider's wait time until the first drop-off within 250 metres."""
    return nearest.wait_times(*_read_queries_and_rides(spark, data_dir))


QUERY_WAIT_TIMES_SQL = f"""WITH {sql.RIDER_QUERIES}, {sql.PAIRS}, near AS (
    SELECT *, (epoch_us(end_time) - epoch_us(registered_at)) / 1e6 AS wait_seconds
    FROM pairs WHERE end_time >= registered_at AND km <= 0.25)
SELECT query_id, taxi_id, ride_id, km, wait_seconds FROM queries LEFT JOIN near USING (query_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY end_time, km, ride_id, taxi_id) = 1"""


def approx_nearest_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rider, find the approximate nearest subsequent drop-off, with a tolerance of 50 metres."""
    return nearest.find_approx_nearest_dropoff(
        *_read_queries_and_rides(spark, data_dir)
    )


def taxi_query_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match taxis to riders every five minutes, nearest pairs first."""
    return matching.match_taxis(*_read_queries_and_rides(spark, data_dir))
