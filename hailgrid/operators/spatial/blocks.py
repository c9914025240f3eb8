"""Partition a spatial search into blocks of bounded size, and route queries to the blocks that may contain a match."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from hailgrid.functions.geo import (
    KM_PER_DEGREE_LAT,
    KM_PER_DEGREE_LON,
    bounding_box,
    distance_km,
    distance_to_box_km,
    merge_bounding_boxes,
)
from hailgrid.operators.skew import (
    LookupTable,
    find_range_bounds,
    join_lookup,
    with_range_bucket,
)
from hailgrid.operators.spatial.kdtree import Arrays
from hailgrid.schemas import FLOAT, LONG, make_schema
from hailgrid.workspace import relabel_as_utc, materialize

# A block is one tile of the map during one period of time.
BLOCK = ("period", "strip", "tile")

_BLOCKS_PER_TASK = 16
# Distances are rounded to floats before they are compared.
_ROUNDING_MARGIN = 1 + 1e-6


@dataclass(frozen=True)
class BlockSize:
    """Limits on how much data a task searches at a time. They bound memory usage and do not affect results."""

    most_sites: int = 120_000
    fewest_sites: int = 4_000
    most_queries: int = 20_000
    most_offers: int = 1_000_000

    def sites_per_block(self, sites: DataFrame, num_sites: int) -> int:
        """Return the largest block size that keeps every core busy, clamped to the configured limits."""
        target_size = math.ceil(
            num_sites / (2 * sites.sparkSession.sparkContext.defaultParallelism)
        )
        return min(self.most_sites, max(self.fewest_sites, target_size))


@dataclass(frozen=True)
class BlockSearch:
    """A per-block search with two strategies for distributing it. Both return one row per matched pair.

    ``find`` takes the query columns and the site columns, with sites sorted by ``site_order``, and returns
    pairs of row indices. Each output row has ``query_id``, the site columns in ``reported`` and the float ``km``.
    """

    find: Callable[[Arrays, Arrays], tuple[np.ndarray, np.ndarray]]
    site_order: Sequence[str]
    reported: Sequence[str]
    size: BlockSize

    def in_place(self, queries: pa.Table, sites: DataFrame) -> DataFrame:
        """Run a small set of queries against every partition of ``sites``, without a shuffle."""
        search_block = self._task_function()
        max_sites = self.size.most_sites

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _coalesce_batches(batches, max_sites):
                yield from search_block(queries, block).to_batches()

        return self._with_distance(
            sites.mapInArrow(search_partition, self._schema(sites))
        )

    def by_block(self, queries: DataFrame, sites: DataFrame) -> DataFrame:
        """Cogroup queries and sites by block and search each group.

        If either side of a block is oversized, that side is hashed into parts, and each part is paired with every
        part of the other side. Blocks with no queries or no sites are not shuffled.
        """
        site_counts = sites.groupBy(*BLOCK).agg(
            ceil(count("*") / (2 * self.size.most_sites)).alias("site_parts")
        )
        query_counts = queries.groupBy(*BLOCK).agg(
            ceil(count("*") / self.size.most_queries).alias("query_parts")
        )
        blocks = LookupTable(site_counts.join(query_counts, list(BLOCK)), BLOCK)
        num_tasks = max(
            2 * sites.sparkSession.sparkContext.defaultParallelism,
            blocks.row_count // _BLOCKS_PER_TASK,
        )

        def partition_by_block(
            df: DataFrame, side: str, other_side: str
        ) -> GroupedData:
            salted_df = blocks.join(df, "inner").select(
                *df.columns,
                pmod(xxhash64(*df.columns), col(f"{side}_parts")).alias(f"{side}_part"),
                explode(
                    sequence(lit(0).cast("long"), col(f"{other_side}_parts") - 1)
                ).alias(f"{other_side}_part"),
            )
            part_key = concat_ws(" ", *BLOCK, "site_part", "query_part")
            # Blocks are few and similar in size, so round-robin assignment balances tasks better than hashing.
            task_id = pmod(
                expr("period + 7 * strip + tile + 3 * site_part + query_part"),
                num_tasks,
            ).cast("int")
            assigned_df = salted_df.withColumns(
                {"task": task_id, "part": part_key}
            ).drop(*BLOCK, "site_part", "query_part")
            return assigned_df.repartitionById(num_tasks, "task").groupBy(
                "task", "part"
            )

        cogrouped = partition_by_block(queries, "query", "site").cogroup(
            partition_by_block(sites, "site", "query")
        )
        return self._with_distance(
            cogrouped.applyInArrow(self._task_function(), self._schema(sites))
        )

    def _task_function(self) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Build the per-block search closure. It does not capture ``self``, so only NumPy code is sent to executors."""
        find = self.find
        sort_keys = [(name, "ascending") for name in self.site_order]
        output_cols = self.reported

        def search_block(queries: pa.Table, sites: pa.Table) -> pa.Table:
            sites = relabel_as_utc(sites).sort_by(sort_keys)
            query_idx = site_idx = np.empty(0, dtype=np.int64)
            if len(queries) and len(sites):
                query_idx, site_idx = find(
                    _to_numpy_arrays(queries), _to_numpy_arrays(sites)
                )
            query_cols = {
                "query_id": queries["query_id"],
                "query_lon": queries["lon"],
                "query_lat": queries["lat"],
            }
            return pa.table(
                {name: values.take(query_idx) for name, values in query_cols.items()}
                | {
                    name: sites[name].take(site_idx)
                    for name in ("lon", "lat", *output_cols)
                }
            )

        return search_block

    def _schema(self, sites: DataFrame) -> StructType:
        site_types = {
            name: sites.schema[name].dataType for name in ("lon", "lat", *self.reported)
        }
        return make_schema(
            query_id=LONG, query_lon=FLOAT, query_lat=FLOAT, **site_types
        )

    def _with_distance(self, pairs: DataFrame) -> DataFrame:
        km = distance_km("query_lon", "query_lat", "lon", "lat").cast("float")
        return pairs.select("query_id", *self.reported, km.alias("km"))


def _to_numpy_arrays(table: pa.Table) -> Arrays:
    columns = {
        field.name: table[field.name].to_numpy()
        for field in table.schema
        if pa.types.is_primitive(field.type)
    }
    return {
        name: values.view(np.int64) if values.dtype.kind == "M" else values
        for name, values in columns.items()
    }


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


class Tiling:
    """A spatial partitioning based on site quantiles: strips by longitude, each split into tiles by latitude.

    ``grid_sizes[p]`` is the number of strips, and of tiles per strip, in ``period`` p. Tiles are smaller where sites
    are dense, and the outer tiles are unbounded, so points far from the city still map to a tile.
    """

    def __init__(self, sites: DataFrame, grid_sizes: Sequence[int]):
        self._sides = list(grid_sizes)
        self._cuts = [
            find_range_bounds(sites, col(axis), max(grid_sizes))
            for axis in ("lon", "lat")
        ]
        self.sites = self.place(sites)

    def place(self, points: DataFrame) -> DataFrame:
        """Add the ``strip`` and ``tile`` that contain each point in its ``period``."""
        return self._with_band(
            self._with_band(points, "strip", 0, col("lon")), "tile", 1, col("lat")
        )

    def _with_band(
        self, points: DataFrame, output_col: str, axis: int, coord: Column
    ) -> DataFrame:
        grid_size = lit(np.array(self._sides, dtype=np.int32))[col("period")]
        bounds = self._cuts[axis]
        band_index = floor(col(output_col).cast("long") * grid_size / (len(bounds) + 1))
        return with_range_bucket(points, output_col, coord, bounds).withColumn(
            output_col, band_index
        )

    def route(
        self, queries: DataFrame, reach_km: Column, lasts: Column, needed: Column
    ) -> DataFrame:
        """Replicate each query to every tile in its period whose sites' bounding box is within ``reach_km``.

        A tile is also pruned unless the maximum ``lasts`` of its sites exceeds the query's ``needed``. Queries are
        exploded over the strips in range, then over the tiles of the remaining strips, so both joins are equi-joins.
        """
        tile_aggs = bounding_box("lon", "lat").alias("box"), F.max(lasts).alias("lasts")
        tiles = materialize(self.sites.groupBy(*BLOCK).agg(*tile_aggs))
        strips = tiles.groupBy("period", "strip").agg(
            merge_bounding_boxes("box").alias("box"), F.max("lasts").alias("lasts")
        )
        is_candidate = (
            distance_to_box_km("lon", "lat", "box").cast("float") <= reach_km
        ) & (col("lasts") > needed)
        levels = ("strip", strips, "lon", KM_PER_DEGREE_LON), (
            "tile",
            tiles,
            "lat",
            KM_PER_DEGREE_LAT,
        )
        for axis, (level_col, level_stats, coord_col, km_per_degree) in enumerate(
            levels
        ):
            margin = reach_km.cast("double") * (_ROUNDING_MARGIN / km_per_degree)
            queries = self._with_band(queries, "first", axis, col(coord_col) - margin)
            queries = self._with_band(queries, "last", axis, col(coord_col) + margin)
            exploded_df = queries.withColumn(
                level_col, explode(sequence("first", "last"))
            ).drop("first", "last")
            queries = (
                join_lookup(exploded_df, level_stats, BLOCK[: axis + 2], "inner")
                .filter(is_candidate)
                .drop("box", "lasts")
            )
        return queries
