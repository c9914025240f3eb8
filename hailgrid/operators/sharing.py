"""Find rides that could have shared a taxi.

The *gap* between two rides is the larger of the distance between their origins and that between their destinations.

Comparing all nearby rides would be quadratic at a hotspot, so space and time are partitioned into blocks. Each ride is
a query in its home block and is replicated as a candidate to every block within its search radius, so a single task
can process a whole block with a tree search. Blocks that are too large for one task are subdivided.

Small blocks that are still oversized fall back to a join-based search, which shuffles far more data per ride. Its
radius expands in steps, from identical routes to the full search radius, and matched rides are no longer queried. The
remaining queries are far apart relative to the current radius, so each candidate joins to a bounded number of them.
"""

import math
from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from hailgrid.functions.clock import (
    MICROSECOND,
    to_micros,
    period_index,
    shift_timestamp,
)
from hailgrid.functions.geo import (
    KM_PER_DEGREE_LAT,
    KM_PER_DEGREE_LON,
    CityGrid,
    distance_km,
)
from hailgrid.operators.rides import geofence_filter
from hailgrid.operators.running import MIN, with_prefix_aggregate_as_of
from hailgrid.operators.skew import LookupTable, join_lookup
from hailgrid.operators.spatial.routes import find_nearest_routes
from hailgrid.schemas import FLOAT, make_schema
from hailgrid.workspace import materialize_as_table

_ROUTE_KM_PER_DEGREE = {
    "start_lon": KM_PER_DEGREE_LON,
    "start_lat": KM_PER_DEGREE_LAT,
    "end_lon": KM_PER_DEGREE_LON,
    "end_lat": KM_PER_DEGREE_LAT,
}
_RADIUS_FRACTIONS = (1 / 64, 1 / 16, 1 / 4, 1)
# Box size as a multiple of the search radius, chosen so that most rides overlap few neighbouring boxes.
_GRID_SIZE_FACTOR = 4
# Block sizes in the same unit, coarse then fine. On average a ride is replicated to 1.8 coarse blocks.
_BLOCK_SIZE_FACTORS = (16, 4)
_RIDES_PER_TASK = 200_000


def find_best_sharing_partners(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    reach_km: float = 0.25,
    within: timedelta = timedelta(minutes=5),
    block_rides: int = 250_000,
) -> DataFrame:
    """Return each ride's ``partner_ride_id`` with the smallest ``gap_km``, breaking ties by lowest id.

    Start times may differ by at most ``within``. Both columns are null if no gap is within ``reach_km``. Rides are
    deduplicated to their latest START event that has a start time and both endpoints in the city. Matches need not be
    symmetric. ``block_rides`` is the maximum number of rides per block and does not affect the result.
    """
    start_events = geofence_filter(events, city).filter(
        "is_start AND start_time IS NOT NULL"
    )
    latest = F.min(
        struct(
            (-unix_micros("arrived_at")).alias("age"),
            "start_time",
            *_ROUTE_KM_PER_DEGREE,
        )
    ).alias("latest")
    rides = (
        start_events.groupBy("ride_id")
        .agg(latest)
        .select("ride_id", "latest.*")
        .drop("age")
    )

    null_id_rides = rides.filter("ride_id IS NULL").select("ride_id")
    queries = rides.filter("ride_id IS NOT NULL").withColumn("asks", lit(True))
    partners = _find_partners_by_block(
        queries,
        start_events.select("start_time", *_ROUTE_KM_PER_DEGREE),
        reach_km,
        within,
        block_rides,
    )
    return partners.unionByName(null_id_rides, allowMissingColumns=True)


class _SpaceTimeGrid:
    """A space-time grid whose boxes span ``side`` times the search radius on each axis and are identified by a hash."""

    def __init__(self, reach_km: float, within: timedelta, side: int):
        self._side = side
        self._axes = {
            f"box_{name}": col(name).cast("double") * (km / reach_km)
            for name, km in _ROUTE_KM_PER_DEGREE.items()
        }
        self._axes["box_time"] = unix_micros("start_time") / to_micros(within)
        self.own = xxhash64(*map(self._number, self._axes.values()))

    def touched_by(self, rides: DataFrame) -> DataFrame:
        """Replicate each ride to every ``box`` within its search radius."""
        columns = rides.columns
        for name, scaled_coord in self._axes.items():
            # Pad the radius slightly, because gaps are rounded to floats before they are compared.
            box_indices = sequence(
                self._number(scaled_coord - 1.001), self._number(scaled_coord + 1.001)
            )
            rides = rides.withColumn(name, explode(box_indices))
        return rides.select(*columns, xxhash64(*self._axes).alias("box"))

    def _number(self, scaled_coord: Column) -> Column:
        return floor(scaled_coord / self._side)


def _find_partners_by_block(
    rides: DataFrame,
    sizing_df: DataFrame,
    reach_km: float,
    within: timedelta,
    block_rides: int,
) -> DataFrame:
    """Return one row per query ride (``asks`` is true). Only rides in or near oversized blocks enter the next pass.

    Block sizes come from ``sizing_df``, which holds every ride at least once, to avoid materialising ``rides``.
    """
    results = []
    for side in _BLOCK_SIZE_FACTORS:
        grid = _SpaceTimeGrid(reach_km, within, side)
        replicated_df = grid.touched_by(rides).withColumn(
            "asks", col("asks") & (col("box") == grid.own)
        )
        block_sizes = materialize_as_table(
            grid.touched_by(sizing_df).groupBy("box").count()
        )
        oversized_blocks = LookupTable(
            block_sizes.filter(col("count") > block_rides).select("box"), ["box"]
        )
        num_searchable_rows = (
            block_sizes.filter(col("count") <= block_rides)
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )
        results.append(
            _search_blocks(
                oversized_blocks.join(replicated_df, "anti"),
                num_searchable_rows,
                reach_km,
                within,
            )
        )
        if not oversized_blocks.row_count:
            return reduce(DataFrame.union, results)
        overflow_by_ride = oversized_blocks.join(replicated_df, "semi").groupBy(
            "ride_id", "start_time", *_ROUTE_KM_PER_DEGREE
        )
        rides = sizing_df = materialize_as_table(
            overflow_by_ride.agg(F.max("asks").alias("asks"))
        )
    return reduce(DataFrame.union, results).union(
        _search_dense_blocks(rides, reach_km, within)
    )


def _search_blocks(
    replicated_df: DataFrame, num_rows: int, reach_km: float, within: timedelta
) -> DataFrame:
    """Search all of a task's blocks together, since most are small. Mixing blocks does not affect the result."""
    num_tasks = max(
        replicated_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / _RIDES_PER_TASK),
    )
    window_micros = to_micros(within)
    id_type = replicated_df.schema["ride_id"].dataType

    def search_partition(rides: pa.Table) -> pa.Table:
        ids, first_idx, inverse_idx = np.unique(
            rides["ride_id"].to_numpy(), return_index=True, return_inverse=True
        )
        ids = pa.array(ids, rides["ride_id"].type)
        query_idx = np.unique(inverse_idx[rides["asks"].to_numpy()])
        routes = np.array(
            [rides[name].to_numpy()[first_idx] for name in _ROUTE_KM_PER_DEGREE],
            dtype=np.float64,
        )
        partner_idx, gaps = find_nearest_routes(
            routes,
            rides["time"].to_numpy()[first_idx],
            query_idx,
            reach_km,
            window_micros,
        )
        partner_idx, gaps = (
            pa.array(values, mask=partner_idx < 0) for values in (partner_idx, gaps)
        )
        return pa.table(
            {
                "ride_id": ids.take(query_idx),
                "partner_ride_id": ids.take(partner_idx),
                "gap_km": gaps,
            }
        )

    task_id = pmod("box", lit(num_tasks)).cast("int")
    start_micros = unix_micros("start_time")
    assigned_df = replicated_df.select(
        task_id.alias("task"),
        "asks",
        "ride_id",
        start_micros.alias("time"),
        *_ROUTE_KM_PER_DEGREE,
    )
    output_schema = make_schema(ride_id=id_type, partner_ride_id=id_type, gap_km=FLOAT)
    return (
        assigned_df.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(search_partition, output_schema)
    )


def _search_dense_blocks(
    rides: DataFrame, reach_km: float, within: timedelta
) -> DataFrame:
    """Return one row per query ride, using joins that distribute a block of any size across all tasks."""
    queries = rides.filter("asks").drop("asks")
    candidates = rides.drop("asks")
    results = [materialize_as_table(_find_same_route_partners(candidates, within))]
    for fraction in _RADIUS_FRACTIONS:
        unmatched_df = queries.join(reduce(DataFrame.union, results), "ride_id", "anti")
        results.append(
            materialize_as_table(
                _find_nearest_partners(
                    unmatched_df, candidates, fraction * reach_km, within
                )
            )
        )
    return queries.select("ride_id").join(
        reduce(DataFrame.union, results), "ride_id", "left"
    )


def _find_nearest_partners(
    queries: DataFrame, candidates: DataFrame, reach_km: float, within: timedelta
) -> DataFrame:
    """Find each query's nearest partner by joining it to the candidates in every box within its search radius."""
    grid = _SpaceTimeGrid(reach_km, within, _GRID_SIZE_FACTOR)
    probes = grid.touched_by(queries).select(
        "box", struct(*candidates.columns).alias("own")
    )
    pairs = join_lookup(
        candidates.withColumn("box", grid.own), probes, ["box"], "inner"
    )

    endpoint_distances = (
        distance_km(f"own.{end}_lon", f"own.{end}_lat", f"{end}_lon", f"{end}_lat")
        for end in ("start", "end")
    )
    gap = greatest(*endpoint_distances).cast("float")
    time_diff = F.abs(unix_micros("start_time") - unix_micros("own.start_time"))
    valid_pairs = pairs.filter(
        (col("ride_id") != col("own.ride_id"))
        & (gap <= reach_km)
        & (time_diff <= to_micros(within))
    )
    best_matches = valid_pairs.groupBy("own.ride_id").agg(
        F.min(struct(gap.alias("gap_km"), "ride_id")).alias("best")
    )
    return best_matches.select(
        "ride_id", col("best.ride_id").alias("partner_ride_id"), "best.gap_km"
    )


def _find_same_route_partners(rides: DataFrame, within: timedelta) -> DataFrame:
    """Find partners with a gap of 0. The lowest id is the best match, so no pairs need to be enumerated.

    Time is bucketed into periods of length ``within``. A ride can match any ride in its own period, in a suffix of
    the previous period or in a prefix of the next. The lowest id in a prefix or suffix is a running minimum.
    """
    duplicate_routes = (
        rides.groupBy(*_ROUTE_KM_PER_DEGREE).count().filter("count > 1").drop("count")
    )
    rides = join_lookup(
        rides, duplicate_routes, list(_ROUTE_KM_PER_DEGREE), "semi"
    ).withColumn("period", period_index("start_time", within))
    rides = materialize_as_table(rides)
    group_keys = [*_ROUTE_KM_PER_DEGREE, "period"]

    min_id_pairs = join_lookup(
        rides,
        rides.groupBy(*group_keys).agg(F.min("ride_id").alias("partner")),
        group_keys,
    ).filter("ride_id <> partner")
    same_period_matches = min_id_pairs.select("ride_id", "partner").union(
        min_id_pairs.select("partner", "ride_id")
    )

    # A step of -1 negates the timestamps, which turns suffixes into prefixes.
    step = col("step")
    bidirectional_df = rides.withColumn("step", explode(lit([1, -1])))
    signed_time = timestamp_micros(step * unix_micros("start_time"))
    candidates = bidirectional_df.select(
        *group_keys, step, signed_time.alias("time"), col("ride_id").alias("offered")
    )
    probes = bidirectional_df.withColumns(
        {
            "period": col("period") + step,
            "time": shift_timestamp(signed_time, within + MICROSECOND),
        }
    )
    combined_df = candidates.unionByName(probes, allowMissingColumns=True)
    adjacent_period_matches = with_prefix_aggregate_as_of(
        combined_df, "partner", col("offered"), MIN, [*group_keys, "step"], "time"
    )

    matches_by_ride = same_period_matches.union(
        adjacent_period_matches.select("ride_id", "partner").dropna()
    ).groupBy("ride_id")
    return matches_by_ride.agg(
        F.min("partner").alias("partner_ride_id"), lit(0).cast("float").alias("gap_km")
    )
