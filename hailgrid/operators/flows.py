"""Origin-destination flows and graph algorithms over trips.

The edges between cells grow with the data and stay on the executors. Per-cell values are bounded by the grid size,
so each iteration broadcasts them and avoids shuffling the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from hailgrid.functions.clock import hour_of_day
from hailgrid.functions.geo import CityGrid
from hailgrid.operators.quantiles import exact_median
from hailgrid.operators.rides import city_trips
from hailgrid.schemas import BOOLEAN, DOUBLE, INT, make_schema
from hailgrid.workspace import cached, materialize, create_local_table

_MAX_BROADCAST_CELLS = 1_000_000

# Virtual node that all PageRank teleports pass through.
_TELEPORT_NODE = -1
_CHECKPOINT_INTERVAL = 7


def _broadcast_if_small_grid(df: DataFrame, city: CityGrid) -> DataFrame:
    """Add a broadcast hint to a DataFrame with at most one row per cell, unless the grid has too many cells."""
    return broadcast(df) if city.cells.size <= _MAX_BROADCAST_CELLS else df


def aggregate_origin_destination_flows(
    events: DataFrame, city: CityGrid = CityGrid()
) -> DataFrame:
    """Return the count, mean distance and median duration of positive-duration trips per block pair and hour of day."""
    keys = ["from_block", "to_block", "hour_of_day"]
    trips = (
        city_trips(events, city)
        .filter(col("minutes") > 0)
        .withColumn("hour_of_day", hour_of_day("start_time"))
    )
    flows = trips.groupBy(*keys).agg(
        count("*").alias("trips"), avg("km").alias("mean_km")
    )
    return flows.join(exact_median(trips, keys, "minutes", "median_minutes"), keys)


def compute_cell_pagerank(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Compute each cell's PageRank ``score``: its stationary probability in a random walk over observed trips.

    With probability ``damping`` the walk follows an outgoing trip. Otherwise, or if there is none, it teleports
    to a random cell. Iteration stops when no score has a relative change greater than ``tolerance``.
    """
    routes = materialize(
        city_trips(events, city)
        .groupBy("from_cell", "to_cell")
        .agg(count("*").alias("trips"))
    )
    self_loop_trips = when(col("from_cell") == col("to_cell"), col("trips"))
    outgoing = routes.select(
        col("from_cell").alias("cell"),
        col("trips").alias("trips_out"),
        self_loop_trips.alias("within"),
    )
    incoming = routes.select(
        col("to_cell").alias("cell"), col("trips").alias("trips_in")
    )
    cells = (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("trips_out", "trips_in", "within")
            )
        )
    )
    # Self-loops only scale a cell's visits by a known factor. Factoring them out makes convergence five times faster.
    self_loop_factor = 1 / (1 - damping * col("within") / greatest("trips_out", lit(1)))
    cells = materialize(cells.withColumn("stay", self_loop_factor))

    with cached(
        _build_transitions(routes, cells, city, damping).repartition("to_cell")
    ) as transitions:
        arrivals = _iterate_until_converged(transitions, cells, city, tolerance)
    visits = cells.join(arrivals, "cell").withColumn(
        "visits", col("arrivals") * col("stay")
    )
    score = col("visits") / visits.agg(F.sum("visits")).scalar()
    return visits.select("cell", "trips_out", "trips_in", score.alias("score"))


def _build_transitions(
    routes: DataFrame, cells: DataFrame, city: CityGrid, damping: float
) -> DataFrame:
    """Return transition probabilities as ``from_cell, to_cell, chance``. A teleport node avoids all-pairs edges."""
    cell = col("cell")
    teleport = lit(_TELEPORT_NODE)
    trip_edges = routes.filter("from_cell <> to_cell").join(
        _broadcast_if_small_grid(cells, city), col("from_cell") == cell
    )
    trip_edges = trip_edges.select(
        "from_cell",
        "to_cell",
        (col("stay") * damping * col("trips") / col("trips_out")).alias("chance"),
    )
    teleport_prob = when(col("trips_out") > 0, col("stay") * (1 - damping)).otherwise(
        1.0
    )
    # A self-loop on the teleport node prevents oscillation without changing any cell's score.
    self_loop_prob = 0.25
    share = 1 / max(cells.count(), 1)
    teleport_edges = stack(
        lit(3),
        cell,
        teleport,
        teleport_prob,
        teleport,
        cell,
        lit((1 - self_loop_prob) * share),
        teleport,
        teleport,
        lit(self_loop_prob * share),
    )
    return trip_edges.union(cells.select(teleport_edges))


def _iterate_until_converged(
    transitions: DataFrame, cells: DataFrame, city: CityGrid, tolerance: float
) -> DataFrame:
    arrivals = cells.select("cell", lit(1.0).alias("arrivals"))
    while True:
        previous = arrivals.withColumnRenamed("arrivals", "before")
        for _ in range(_CHECKPOINT_INTERVAL):
            arrivals = (
                transitions.join(
                    _broadcast_if_small_grid(
                        arrivals.withColumnRenamed("cell", "from_cell"), city
                    ),
                    "from_cell",
                )
                .groupBy(col("to_cell").alias("cell"))
                .agg(F.sum(col("arrivals") * col("chance")).alias("arrivals"))
            )
        arrivals = materialize(arrivals)
        exceeds_tolerance = F.abs(col("arrivals") - col("before")) > tolerance * col(
            "arrivals"
        )
        if (
            not arrivals.join(_broadcast_if_small_grid(previous, city), "cell")
            .filter(exceeds_tolerance)
            .count()
        ):
            return arrivals


def compute_travel_times_from_hub(
    events: DataFrame, city: CityGrid = CityGrid()
) -> DataFrame:
    """Compute the shortest travel time from the busiest pick-up cell to every cell reachable over observed routes.

    A route's weight is the mean duration of its positive-duration trips. Each iteration relaxes only the edges
    from cells that improved in the previous iteration (Bellman-Ford), until none improves.
    """
    trips = city_trips(events, city).filter(col("minutes") > 0)
    routes = trips.groupBy("from_cell", "to_cell").agg(
        count("*").alias("trips"), avg("minutes").alias("minutes")
    )
    with cached(routes):
        departures = routes.groupBy(col("from_cell").alias("cell")).agg(
            F.sum("trips").alias("trips")
        )
        hub = departures.agg(min_by("cell", struct(-col("trips"), "cell"))).first()[0]
        initial_rows = [] if hub is None else [(hub, 0.0, True)]
        reached = create_local_table(
            events.sparkSession,
            initial_rows,
            make_schema(cell=INT, best_minutes=DOUBLE, improved=BOOLEAN),
        )
        while reached.filter("improved").count():
            frontier = _broadcast_if_small_grid(reached.filter("improved"), city)
            candidates = routes.join(frontier, col("from_cell") == col("cell")).select(
                col("to_cell").alias("cell"),
                (col("best_minutes") + col("minutes")).alias("offer"),
            )
            current_best, candidate_best = F.min("best_minutes"), F.min("offer")
            improved = coalesce(candidate_best < current_best, current_best.isNull())
            reached = materialize(
                reached.unionByName(candidates, allowMissingColumns=True)
                .groupBy("cell")
                .agg(
                    least(current_best, candidate_best).alias("best_minutes"),
                    improved.alias("improved"),
                )
            )
    return reached.select(
        "cell", lit(hub).cast("int").alias("hub_cell"), "best_minutes"
    )
