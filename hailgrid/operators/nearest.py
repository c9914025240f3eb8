"""Nearest-neighbour taxi searches. Queries have the columns ``query_id``, ``registered_at``, ``lon`` and ``lat``.

Queries without finite coordinates are ignored. No city filter is applied, as distance is defined for any finite point.
"""

import math
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    rint,
    sequence,
    struct,
    timestamp_millis,
)

from hailgrid.functions.clock import (
    MICROSECOND,
    QUARTER_HOUR,
    SlidingWindows,
    min_timestamp,
    elapsed,
    shift_timestamp,
)
from hailgrid.functions.geo import (
    KM_PER_DEGREE_LAT,
    KM_PER_DEGREE_LON,
    CityGrid,
    distance_km,
    is_finite_point,
)
from hailgrid.operators import skew
from hailgrid.operators.fleet import find_idle_intervals
from hailgrid.operators.places import POPULAR_THRESHOLD, count_events_by_place
from hailgrid.operators.rides import cell_centers, dropoffs
from hailgrid.operators.spatial import search
from hailgrid.operators.spatial.blocks import BlockSize
from hailgrid.operators.windows import threshold_counts
from hailgrid.workspace import materialize


def filter_valid_queries(queries: DataFrame) -> DataFrame:
    return queries.filter(is_finite_point("lon", "lat"))


def _prepare_queries(
    queries: DataFrame, **search_params: Column | float | None
) -> DataFrame:
    columns = {name: lit(value) for name, value in search_params.items()}
    return filter_valid_queries(queries).withColumns(
        {"time": col("registered_at"), **columns}
    )


def compute_query_distances(
    queries: DataFrame, events: DataFrame, num_buckets: int = 32
) -> DataFrame:
    """Compute the distance from each query to every drop-off at or after its registration.

    The result can be as large as a cross join, so prefer the other operators in this module where they suffice.
    Time is split into ``num_buckets`` ranges, and each query joins only its own bucket and later ones.
    """
    dropoff_events = dropoffs(events).withColumnsRenamed(
        {"time": "event_time", "lon": "end_lon", "lat": "end_lat"}
    )
    bounds = skew.find_range_bounds(dropoff_events, col("event_time"), num_buckets)
    replicated_queries = skew.with_range_bucket(
        filter_valid_queries(queries), "slice", col("registered_at"), bounds
    ).select(
        "query_id",
        "registered_at",
        "lon",
        "lat",
        explode(sequence("slice", lit(len(bounds)))).alias("slice"),
    )
    pairs = skew.join_lookup(
        skew.with_range_bucket(dropoff_events, "slice", col("event_time"), bounds),
        replicated_queries,
        ["slice"],
        "inner",
    )
    km = distance_km("lon", "lat", "end_lon", "end_lat").cast("float").alias("km")
    return pairs.filter("event_time >= registered_at").select(
        "query_id", "taxi_id", km, "ride_id", "event_time"
    )


def nearest_so_far(
    queries: DataFrame,
    events: DataFrame,
    time: str = "end_time",
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each query's first drop-off since registration and every later one that lowers the minimum distance.

    ``time`` names the column of ``events`` that orders the drop-offs; it is returned as ``event_time``. Queries
    with a ``best_km`` from earlier drop-offs return only strictly nearer results.
    """
    search_queries = _prepare_queries(
        queries, limit_km=col("best_km") if "best_km" in queries.columns else None
    )
    running_nearest = search.find_running_nearest_dropoffs(
        search_queries, dropoffs(events, time), size
    )
    return running_nearest.select(
        "query_id", "taxi_id", "km", "ride_id", col("time").alias("event_time")
    )


def wait_times(
    queries: DataFrame,
    events: DataFrame,
    reach_km: float = 0.25,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each query's first drop-off within ``reach_km`` and the wait in seconds, or nulls if there is none."""
    search_queries = _prepare_queries(
        queries,
        limit_km=float(np.nextafter(np.float32(reach_km), np.float32(math.inf))),
    )
    first_dropoffs = search_queries.select("query_id", "registered_at").join(
        search.find_first_dropoff_within(search_queries, dropoffs(events), size),
        "query_id",
        "left",
    )
    wait = elapsed("registered_at", "time", timedelta(seconds=1))
    return first_dropoffs.select(
        "query_id", "taxi_id", "ride_id", "km", wait.alias("wait_seconds")
    )


def k_nearest_taxis(
    queries: DataFrame,
    events: DataFrame,
    k: int = 5,
    recent: timedelta = QUARTER_HOUR,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the ``k`` nearest taxis for each query, based on drop-offs less than ``recent`` old."""
    sites = dropoffs(events).select(
        "taxi_id",
        "lon",
        "lat",
        col("time").alias("since"),
        shift_timestamp("time", recent).alias("until"),
    )
    nearest = search.find_nearest_taxis(
        _prepare_queries(queries, k=k, reach_km=math.inf),
        sites,
        ["taxi_id"],
        recent,
        size,
    )
    return nearest.select("query_id", "rank", "taxi_id", "km")


def nearest_free_taxi(
    queries: DataFrame,
    events: DataFrame,
    patience: timedelta = QUARTER_HOUR,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each query's nearest taxi whose latest event is a drop-off less than ``patience`` old, or nulls if none."""
    search_queries = _prepare_queries(queries, k=1, reach_km=math.inf)
    nearest = search.find_nearest_taxis(
        search_queries,
        find_idle_intervals(events, patience),
        ["taxi_id", "since"],
        patience,
        size,
    )
    matches = nearest.select(
        "query_id", "taxi_id", "km", col("since").alias("free_since")
    )
    return search_queries.select("query_id").join(matches, "query_id", "left")


def find_nearest_arrival(
    queries: DataFrame,
    events: DataFrame,
    query_ttl: timedelta = QUARTER_HOUR,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Find each query's nearest drop-off arriving within ``query_ttl``: ``query_id, km, arrived_at, ride_id, taxi_id``."""
    arrivals = dropoffs(events, "arrived_at").withColumnRenamed("time", "arrived_at")
    sites = arrivals.withColumns(
        {
            "since": shift_timestamp("arrived_at", MICROSECOND - query_ttl),
            "until": shift_timestamp("arrived_at", MICROSECOND),
        }
    )
    tie_breakers = ["arrived_at", "ride_id", "taxi_id"]
    nearest = search.find_nearest_taxis(
        _prepare_queries(queries, k=1, reach_km=math.inf),
        sites,
        tie_breakers,
        query_ttl,
        size,
    )
    return nearest.select("query_id", "km", *tie_breakers)


def find_approx_nearest_dropoff(
    queries: DataFrame,
    events: DataFrame,
    tolerance_km: float = 0.05,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Find a drop-off since each query's registration that is at most ``tolerance_km`` further than the nearest.

    Drop-offs are deduplicated to the latest per grid square, whose diagonal fits the tolerance. If any drop-off in a
    square is eligible for a query, so is the latest. Shuffle size thus scales with area rather than event volume.
    """
    side_km = 0.7 * tolerance_km
    grid_key = [
        rint(col("lon") * (KM_PER_DEGREE_LON / side_km)),
        rint(col("lat") * (KM_PER_DEGREE_LAT / side_km)),
    ]
    latest = F.max(struct("time", "ride_id", "taxi_id", "lon", "lat")).alias("latest")
    sites = (
        dropoffs(events)
        .groupBy(*grid_key)
        .agg(latest)
        .select(
            "latest.*",
            col("latest.lon").alias("end_lon"),
            col("latest.lat").alias("end_lat"),
        )
        .withColumns(
            {"since": min_timestamp(), "until": shift_timestamp("time", MICROSECOND)}
        )
    )
    search_queries = _prepare_queries(queries, k=1, reach_km=math.inf)
    nearest = search.find_nearest_taxis(
        search_queries,
        sites,
        ["time", "ride_id", "taxi_id", "end_lon", "end_lat"],
        None,
        size,
    )
    km = distance_km("lon", "lat", "end_lon", "end_lat").alias("km")
    pairs = nearest.join(search_queries.select("query_id", "lon", "lat"), "query_id")
    return pairs.select(
        "query_id", "ride_id", "taxi_id", col("time").alias("event_time"), km
    )


def find_nearest_popular_place(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
    threshold: int = POPULAR_THRESHOLD,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """For each drop-off, find the nearest ``cell`` that was popular for pick-ups in the latest completed window.

    Ties are broken by the lowest cell ID. ``cell``, ``cnt`` and ``km`` are null if no cell was popular.
    """
    popular = threshold_counts(
        count_events_by_place(events.filter("is_start"), city, windows), threshold
    )
    since = timestamp_millis("window_end_ms")
    # Reuse the taxi search by treating each cell as a taxi at its centre, available until the next window ends.
    site_columns = {
        "taxi_id": col("cell"),
        "since": since,
        "until": shift_timestamp(since, windows.slide),
    }
    sites = cell_centers(popular.withColumns(site_columns), city).select(
        *site_columns, "lon", "lat", "cnt"
    )

    dropoff_events = materialize(
        dropoffs(events).withColumn("query_id", monotonically_increasing_id())
    )
    search_queries = dropoff_events.withColumns(
        {"k": lit(1), "reach_km": lit(math.inf)}
    )
    nearest = search.find_nearest_taxis(
        search_queries, sites, ["taxi_id", "cnt"], windows.slide, size
    )
    enriched = dropoff_events.join(
        nearest.withColumnRenamed("taxi_id", "cell"), "query_id", "left"
    )
    return enriched.select(
        "ride_id", "taxi_id", col("time").alias("event_time"), "cell", "cnt", "km"
    )
