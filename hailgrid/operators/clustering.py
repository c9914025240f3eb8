"""Pick-up clustering independent of the cell grid: density-based hot spots and k-means taxi stands."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    inline,
    struct,
)
from pyspark.sql.types import ArrayType

from hailgrid.functions.clock import HOUR, period_start
from hailgrid.functions.geo import (
    KM_PER_DEGREE_LAT,
    KM_PER_DEGREE_LON,
    CityGrid,
    bounding_box,
    distance_km,
    distance_to_box_km,
)
from hailgrid.operators.components import forward_neighbours, with_component
from hailgrid.operators.rides import city_pickups
from hailgrid.schemas import DOUBLE, INT, LONG, make_schema
from hailgrid.workspace import cached, materialize, create_local_table

STAND_SCHEMA = make_schema(
    stand=INT, lon=DOUBLE, lat=DOUBLE, pickups=LONG, mean_km=DOUBLE
)


def _count_pickups_by_point(
    events: DataFrame, city: CityGrid, *group_cols: Column
) -> DataFrame:
    """Count ``pickups`` per distinct point, so that a busy location collapses to a single row."""
    return (
        city_pickups(events, city)
        .groupBy(*group_cols, "lon", "lat")
        .agg(count("*").alias("pickups"))
    )


def _weighted_mean(col_name: str) -> Column:
    return (
        F.sum(col(col_name).cast("double") * col("pickups")) / F.sum("pickups")
    ).alias(col_name)


def _count_and_centroid() -> list[Column]:
    return [
        F.sum("pickups").alias("pickups"),
        _weighted_mean("lon"),
        _weighted_mean("lat"),
    ]


def _grid_coordinates(city: CityGrid, unit_km: float) -> tuple[Column, Column]:
    """Return a point's east and north offsets from the city's south-west corner, in units of ``unit_km``."""
    east = (col("lon").cast("double") - city.west) * (KM_PER_DEGREE_LON / unit_km)
    north = (col("lat").cast("double") - city.south) * (KM_PER_DEGREE_LAT / unit_km)
    return east, north


def find_density_clusters(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    radius_km: float = 0.1,
    min_pickups: int = 20,
) -> DataFrame:
    """Find each hour's hot spots (clusters of DBSCAN core points), with their minimum point, size and centroid.

    A pick-up is a core point if at least ``min_pickups`` in the same hour, including itself, lie within ``radius_km``.
    Core points within that distance of each other belong to the same cluster.

    The map is divided into squares whose diagonal is shorter than the radius, so all pick-ups in a square are
    neighbours. A square with at least ``min_pickups`` therefore holds only core points, with no distance checks needed,
    and clusters can be built from squares rather than from points.
    """
    side_km = 0.7 * radius_km
    width = math.floor((city.east - city.west) * KM_PER_DEGREE_LON / side_km) + 2
    east, north = _grid_coordinates(city, side_km)
    points = _count_pickups_by_point(
        events, city, period_start("event_time", HOUR).alias("hour_start")
    )
    points = points.withColumn("square", floor(north) * width + floor(east))
    is_dense_square = (
        F.sum("pickups").over(Window.partitionBy("hour_start", "square")) >= min_pickups
    )
    points = materialize(points.withColumn("full", is_dense_square))
    extra_core_points = _filter_core_points(
        points.filter("NOT full"), points, city, radius_km, min_pickups
    )
    core_points = points.filter("full").unionByName(extra_core_points)

    # Float precision bounds the size of each list: about 18,000 points for the default city and radius.
    point_list = collect_list(struct("lon", "lat")).alias("points")
    bbox = bounding_box("lon", "lat").alias("box")
    squares = materialize(
        core_points.groupBy("hour_start", "square").agg(
            point_list, bbox, *_count_and_centroid()
        )
    )
    links = _find_connected_squares(squares, width, radius_km)
    summaries = squares.withColumn("anchor", array_min("points")).drop("points", "box")
    return (
        with_component(summaries, "square", links, ["hour_start"], width)
        .groupBy("hour_start", "component")
        .agg(
            F.min("anchor")["lon"].alias("anchor_lon"),
            F.min("anchor")["lat"].alias("anchor_lat"),
            *_count_and_centroid(),
        )
        .drop("component")
    )


def _filter_core_points(
    candidates: DataFrame,
    points: DataFrame,
    city: CityGrid,
    radius_km: float,
    min_pickups: int,
) -> DataFrame:
    """Return the ``candidates`` with at least ``min_pickups`` pick-ups within ``radius_km``.

    Points are joined on spatial buckets as wide as the search circle, which overlaps at most four of them. Candidates
    come only from sparse squares, so each bucket holds few and the number of pairs is linear in the number of points.
    """
    east, north = _grid_coordinates(city, 2.001 * radius_km)
    x, y = floor(east - 0.5), floor(north - 0.5)
    buckets = [
        struct((x + dx).alias("x"), (y + dy).alias("y"))
        for dx in (0, 1)
        for dy in (0, 1)
    ]
    bucketed_points = points.select(
        "hour_start",
        floor(east).alias("x"),
        floor(north).alias("y"),
        *(col(name).alias(f"other_{name}") for name in ("lon", "lat", "pickups")),
    )
    return (
        candidates.select("*", inline(array(*buckets)))
        .join(bucketed_points, ["hour_start", "x", "y"])
        .filter(distance_km("lon", "lat", "other_lon", "other_lat") <= radius_km)
        .groupBy(*candidates.columns)
        .agg(F.sum("other_pickups").alias("neighbours"))
        .filter(col("neighbours") >= min_pickups)
        .drop("neighbours")
    )


def _find_connected_squares(
    squares: DataFrame, width: int, radius_km: float
) -> DataFrame:
    """Return pairs of squares where a point in ``a`` is within ``radius_km`` of a point in ``b``.

    The check short-circuits on the first matching pair of points.
    """

    def has_neighbour(point: Column) -> Column:
        def is_within_radius(other: Column) -> Column:
            return (
                distance_km(point["lon"], point["lat"], other["lon"], other["lat"])
                <= radius_km
            )

        return (
            distance_to_box_km(point["lon"], point["lat"], "box") <= radius_km
        ) & exists("others", is_within_radius)

    neighbour_square = explode(forward_neighbours("square", width, 2)).alias("b")
    left = squares.select(
        "hour_start", col("square").alias("a"), "points", neighbour_square
    )
    right = squares.select(
        "hour_start", col("square").alias("b"), col("points").alias("others"), "box"
    )
    return left.join(right, ["hour_start", "b"]).filter(exists("points", has_neighbour))


def fit_taxi_stands(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    num_stands: int = 20,
    iterations: int = 10,
) -> DataFrame:
    """Locate taxi stands with k-means, returning each with the count and mean distance of its assigned pick-ups.

    Stands are initialized at the pick-up centroids of the busiest blocks and keep those blocks' IDs. Each iteration
    runs one aggregation over the distinct pick-up points; only one row per stand is collected to the driver.
    """
    agg_exprs = _count_and_centroid()
    with cached(_count_pickups_by_point(events, city)) as points:
        blocks = points.groupBy(city.blocks.locate("lon", "lat").alias("stand")).agg(
            *agg_exprs
        )
        seeds = sorted(blocks.orderBy(desc("pickups"), "stand").take(num_stands))
        if not seeds:
            return create_local_table(events.sparkSession, [], STAND_SCHEMA)
        centroids = np.array([(seed.lon, seed.lat) for seed in seeds])
        coords = col("positions")
        distances = array(
            *(
                distance_km("lon", "lat", coords[2 * n], coords[2 * n + 1])
                for n in range(len(seeds))
            )
        )
        nearest_index = (array_position("distances", col("km")) - 1).alias("nearest")

        def compute_clusters() -> list[Row]:
            # Pass the centroids as a scalar subquery, not as literals, so every iteration reuses the generated code.
            centroids_df = create_local_table(
                points.sparkSession,
                [(centroids.ravel(),)],
                make_schema(positions=ArrayType(DOUBLE)),
            )
            with_distances = points.withColumn(
                "positions", centroids_df.scalar()
            ).withColumn("distances", distances)
            grouped = with_distances.withColumn("km", array_min("distances")).groupBy(
                nearest_index
            )
            return grouped.agg(*agg_exprs, _weighted_mean("km")).collect()

        for _ in range(iterations):
            for cluster in compute_clusters():
                centroids[cluster.nearest] = cluster.lon, cluster.lat
        cluster_stats = {
            cluster.nearest: (cluster.pickups, cluster.km)
            for cluster in compute_clusters()
        }
    rows = [
        (seed.stand, *centroids[n], *cluster_stats.get(n, (0, None)))
        for n, seed in enumerate(seeds)
    ]
    return create_local_table(events.sparkSession, rows, STAND_SCHEMA)
