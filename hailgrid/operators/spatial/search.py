"""Nearest-neighbour joins for drop-offs and taxis.

Queries must have ``query_id``, ``time`` and finite float ``lon`` and ``lat`` columns.

The strategy depends on the query count. A small query set is sent to the site partitions. In a large set, each query
first searches one block to get an upper bound on its distance, and then searches only the tiles within that bound.
Distances are rounded to float32 before comparison.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from hailgrid.functions.clock import HOUR, MICROSECOND, period_index, shift_timestamp
from hailgrid.operators.running import preceding_rows_window
from hailgrid.operators.skew import find_range_bounds, with_range_bucket
from hailgrid.operators.spatial import kdtree
from hailgrid.operators.spatial.blocks import BlockSearch, BlockSize, Tiling
from hailgrid.operators.windows import top_k_per_group
from hailgrid.workspace import materialize

_DROPOFF_ORDER = ("time", "ride_id", "taxi_id")


def find_running_nearest_dropoffs(
    queries: DataFrame, dropoffs: DataFrame, size: BlockSize = BlockSize()
) -> DataFrame:
    """Find the drop-offs at or after each query's time that set a new minimum distance below ``limit_km``.

    A null limit means unlimited. Drop-offs are ordered by time, ride, distance and taxi. Returns
    ``query_id, time, ride_id, taxi_id, km``.
    """
    pairs = _find_candidate_dropoffs(queries, dropoffs, size, first_instant_only=False)
    # A new overall minimum is also a new minimum within its hour, so pre-filtering by hour loses no results.
    for keys in (["query_id", period_index("time", HOUR)], ["query_id"]):
        previous_min = F.min("km").over(
            preceding_rows_window(keys, ["time", "ride_id", "km", "taxi_id"])
        )
        pairs = (
            pairs.withColumn("best", previous_min)
            .filter("best IS NULL OR km < best")
            .drop("best")
        )
    return pairs


def find_first_dropoff_within(
    queries: DataFrame, dropoffs: DataFrame, size: BlockSize = BlockSize()
) -> DataFrame:
    """Find the first drop-off nearer than ``limit_km`` at or after each query's time, breaking ties by distance."""
    earliest = F.min(struct("time", "km", "ride_id", "taxi_id")).alias("first")
    pairs = _find_candidate_dropoffs(queries, dropoffs, size, first_instant_only=True)
    return pairs.groupBy("query_id").agg(earliest).select("query_id", "first.*")


def _find_candidate_dropoffs(
    queries: DataFrame, dropoffs: DataFrame, size: BlockSize, first_instant_only: bool
) -> DataFrame:
    """Return the pairs that set a new minimum distance within some block, a small superset of the final result."""
    search_fn = partial(
        kdtree.successively_nearer, first_instant_only=first_instant_only
    )
    search = BlockSearch(search_fn, _DROPOFF_ORDER, _DROPOFF_ORDER, size)
    queries = queries.select(
        "query_id", "time", "lon", "lat", col("limit_km").cast("float")
    )
    if queries.count() <= size.most_queries:
        return search.in_place(queries.toArrow(), dropoffs)

    sites = materialize(dropoffs.distinct())
    num_sites = sites.count()
    num_blocks = math.ceil(num_sites / size.sites_per_block(sites, num_sites))
    bounds = find_range_bounds(sites, col("time"), num_blocks)

    # Temporal pass: search the rest of each query's period and all of the next, regardless of location.
    single_tile = {"strip": lit(0), "tile": lit(0)}
    bucketed_queries = with_range_bucket(
        queries, "period", col("time"), bounds
    ).withColumns(single_tile)
    bucketed_queries = bucketed_queries.withColumn(
        "period", explode(array("period", col("period") + 1))
    )
    bucketed_sites = with_range_bucket(
        sites, "period", col("time"), bounds
    ).withColumns(single_tile)
    initial_pairs = materialize(search.by_block(bucketed_queries, bucketed_sites))

    # Spatial pass: the first pass leaves a tight distance bound, so few tiles can still improve on it. No period
    # is empty, so a query that still has no limit has no later drop-offs.
    with_min_km = queries.join(
        initial_pairs.groupBy("query_id").agg(F.min("km").alias("km")),
        "query_id",
        "left",
    )
    if first_instant_only:
        with_min_km = with_min_km.filter(col("km").isNull())
    bounded_queries = materialize(
        with_min_km.withColumn("limit_km", least("limit_km", "km"))
        .filter("limit_km > 0")
        .drop("km")
    )

    def with_single_period(df: DataFrame) -> DataFrame:
        return with_range_bucket(df, "own_period", col("time"), bounds).withColumn(
            "period", lit(0)
        )

    tiling = Tiling(
        with_single_period(sites), [max(1, math.ceil(math.sqrt(num_blocks)))]
    )
    own_period = col("own_period")
    routed_queries = tiling.route(
        with_single_period(bounded_queries),
        col("limit_km"),
        lasts=own_period,
        needed=own_period + 1,
    )
    return initial_pairs.unionByName(
        search.by_block(materialize(routed_queries), tiling.sites)
    )


def find_nearest_taxis(
    queries: DataFrame,
    sites: DataFrame,
    tie_order: Sequence[str],
    lifetime: timedelta | None,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Find each query's ``k`` nearest taxis within ``reach_km`` (both are columns), using each taxi's nearest site.

    A site has ``taxi_id``, ``lon`` and ``lat`` and is valid over ``[since, until)``. ``lifetime`` approximates the
    longest validity interval, or is None if sites stay valid too long for partitioning by time to help.
    ``tie_order`` lists the tie-breaker columns for equidistant sites and must include ``taxi_id``. The result has
    these columns plus ``query_id``, ``km`` and ``rank``.
    """
    search = BlockSearch(
        partial(kdtree.nearest_taxis, tie_order=list(tie_order)),
        ["since"],
        tie_order,
        size,
    )
    queries = materialize(
        queries.select(
            "query_id", "time", "lon", "lat", "k", col("reach_km").cast("float")
        )
    )
    if (queries.agg(F.sum("k")).first()[0] or 0) <= size.most_queries:
        pairs = search.in_place(queries.toArrow(), sites)
    else:
        pairs = _search_home_and_nearby_tiles(search, queries, sites, lifetime)
    return _merge_top_k(pairs, queries, tie_order).drop("k")


def _search_home_and_nearby_tiles(
    search: BlockSearch,
    queries: DataFrame,
    sites: DataFrame,
    lifetime: timedelta | None,
) -> DataFrame:
    """Return the best pairs from every block relevant to a query. A period that fits in one block uses one tile."""
    sites = materialize(sites.distinct())
    num_sites = sites.count()
    sites_per_block = search.size.sites_per_block(sites, num_sites)
    queries, sites, num_periods = _assign_periods(
        queries, sites, lifetime, math.ceil(num_sites / sites_per_block)
    )
    site_counts = dict(sites.groupBy("period").count().collect())
    grid_sizes = [
        max(1, int(math.sqrt(site_counts.get(period, 0) / sites_per_block) + 0.4))
        for period in range(num_periods)
    ]

    tiling = Tiling(sites, grid_sizes)
    home_queries = tiling.place(queries)
    pairs = search.by_block(home_queries, tiling.sites)
    if max(grid_sizes) == 1:
        return pairs

    pairs = materialize(pairs)
    kth_distances = (
        _merge_top_k(pairs, queries, search.reported)
        .filter("rank = k")
        .select("query_id", "km")
    )
    bounded_queries = home_queries.join(kth_distances, "query_id", "left").withColumns(
        {"reach_km": least("reach_km", "km"), "home": struct("strip", "tile")}
    )
    routed_queries = tiling.route(
        bounded_queries.drop("km", "strip", "tile"),
        col("reach_km"),
        col("until"),
        col("time"),
    )
    neighbour_queries = materialize(
        routed_queries.filter(struct("strip", "tile") != col("home")).drop("home")
    )
    return pairs.unionByName(search.by_block(neighbour_queries, tiling.sites))


def _assign_periods(
    queries: DataFrame,
    sites: DataFrame,
    lifetime: timedelta | None,
    target_periods: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Range-partition queries and sites into time periods with roughly equal site counts.

    Every period spans at least ``lifetime``, so few sites are replicated across periods.
    """
    if lifetime is None:
        return (
            queries.withColumn("period", lit(0)),
            sites.withColumn("period", lit(0)),
            1,
        )
    bounds = find_range_bounds(sites, period_index("since", lifetime), target_periods)
    last_instant = shift_timestamp("until", -MICROSECOND)
    spans = with_range_bucket(sites, "first", period_index("since", lifetime), bounds)
    spans = with_range_bucket(
        spans, "last", period_index(last_instant, lifetime), bounds
    )
    replicated_sites = spans.withColumn(
        "period", explode(sequence("first", "last"))
    ).drop("first", "last")
    return (
        with_range_bucket(queries, "period", period_index("time", lifetime), bounds),
        replicated_sites,
        len(bounds) + 1,
    )


def _merge_top_k(
    pairs: DataFrame, queries: DataFrame, tie_order: Sequence[str]
) -> DataFrame:
    """Merge per-block results, deduplicating by taxi and keeping the top ``k`` for each query."""
    order_by = ["km", *tie_order]
    pairs_with_k = pairs.repartition("query_id").join(
        queries.select("query_id", "k"), "query_id"
    )
    best_per_taxi = top_k_per_group(pairs_with_k, ["query_id", "taxi_id"], order_by, 1)
    rank = row_number().over(Window.partitionBy("query_id").orderBy(*order_by))
    return best_per_taxi.withColumn("rank", rank).filter("rank <= k")
