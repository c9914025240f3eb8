"""Approximate maximum inner product search over an inverted file (IVF) index, scanned by ``dimension_scan``.

Centroids are fitted on a bounded sample, which is also used to estimate how many lists a query must probe to reach the
target recall: few if the vectors form clusters, most if they do not. Each vector is assigned to the list of its nearest
centroid. The lists are concatenated and split into equal-sized shards, so small lists share a task and a large list
spans many. A query is routed once to each shard that holds a list it probes, and hot shards are replicated per block
of queries.

Each shard needs its own copy of the queries and starts scanning without a pruning threshold. Shard size therefore grows
with the table until it reaches a task's memory budget, and only then does the shard count increase.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from hailgrid.functions import floor_div
from hailgrid.llm import arrays
from hailgrid.llm.dimension_scan import TopK, DimensionScanner
from hailgrid.llm.plumbing import BroadcastModel, to_record_batch
from hailgrid.operators.skew import LookupTable, all_salts
from hailgrid.schemas import DOUBLE, INT, LONG, make_schema
from hailgrid.workspace import materialize_as_table, create_local_table

_ROUTED_QUERY_SCHEMA = make_schema(
    shard=LONG, vec_id=LONG, embedding=ArrayType(DOUBLE), lists=ArrayType(INT)
)
_CANDIDATE_SCHEMA = make_schema(query_id=LONG, vec_id=LONG, score=DOUBLE)
_ROWS_PER_BATCH = 256
_SAMPLE_PER_LIST = 32
_CALIBRATION_QUERIES = 256
_KMEANS_ITERATIONS = 8
_MIN_SHARD_ROWS = 4096
_BYTES_PER_PROBE = 32
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the vector search.

    ``recall`` is the target recall for probing, estimated on a sample of at most ``sample_rows`` vectors. The same
    sample is used to fit the centroids.

    The table is split into ``shards`` shards: fewer if it is small, and more if a shard would exceed ``shard_bytes``.
    A task holds one shard and about ``query_bytes`` of queries. ``block_dimensions`` and ``deviations`` configure the
    pruning tests of the ``DimensionScanner``, and ``seed`` determines its random rotation.
    """

    recall: float = 0.97
    sample_rows: int = 20_000
    shards: int = 16
    shard_bytes: int = 32 << 20
    query_bytes: int = 16 << 20
    block_dimensions: int = DimensionScanner.block_dimensions
    deviations: float = DimensionScanner.deviations
    seed: int = 0

    def shard_rows(self, size: int, dimensions: int) -> int:
        target_shards = min(self.shards, math.ceil(size / _MIN_SHARD_ROWS))
        return math.ceil(
            size
            / max(target_shards, math.ceil(8 * dimensions * size / self.shard_bytes))
        )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in batches]
    ).astype(np.int32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Fit unit-length centroids with spherical k-means, initialized from distinct points."""
    unit_vectors = _l2_normalize(sample)
    centroids = unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])[:num_lists]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        np.add.at(centroids, _nearest_centroid(unit_vectors, centroids), unit_vectors)
        centroids = _l2_normalize(centroids)
    return centroids


def _estimate_nprobe(
    sample: np.ndarray,
    queries: np.ndarray,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many lists ``queries`` must probe, nearest first, to reach ``recall`` on the sample."""
    list_ids = _nearest_centroid(sample, centroids)
    probe_ranks = []
    for query in queries:
        neighbours = np.argpartition(sample @ -query, min(k, len(sample) - 1))[: k + 1]
        probe_ranks.append(
            (centroids @ -query).argsort(kind="stable").argsort()[list_ids[neighbours]]
        )
    return int(np.quantile(np.concatenate(probe_ranks), recall, method="higher")) + 1


@dataclass(frozen=True)
class _QueryRouter:
    """Routes queries to shards. List ``n`` starts at slot ``offsets[n]``, and each shard spans ``shard_rows`` slots."""

    centroids: np.ndarray
    offsets: np.ndarray
    shard_rows: int
    probes: int
    k: int

    def route(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        order = (_to_matrix(queries["embedding"]) @ -self.centroids.T).argsort(
            axis=1, kind="stable"
        )
        sizes = np.diff(self.offsets)[order]
        # Probe extra lists if needed to reach k candidates, not counting the query itself.
        should_probe = (np.arange(order.shape[1]) < self.probes) | (
            sizes.cumsum(axis=1) - sizes <= self.k
        )
        query_idx, rank = (should_probe & (sizes > 0)).nonzero()
        list_ids = order[query_idx, rank]
        first = self.offsets[list_ids] // self.shard_rows
        last = (self.offsets[list_ids + 1] - 1) // self.shard_rows
        probe_idx = arrays.parent_indices(last - first + 1)
        route_keys = query_idx[probe_idx] << 32 | arrays.concat_ranges(
            first, last - first + 1
        )
        list_ids = list_ids[probe_idx[route_keys.argsort(kind="stable")]]
        route_keys, counts = np.unique(route_keys, return_counts=True)
        query_cols = (
            queries.select(["vec_id", "embedding"]).take(route_keys >> 32).columns
        )
        return to_record_batch(
            _ROUTED_QUERY_SCHEMA,
            route_keys & 0xFFFFFFFF,
            *query_cols,
            arrays.to_list_array(list_ids, arrays.lengths_to_offsets(counts)),
        )


def _doubling_slices(start: int, end: int, step: int) -> Iterator[slice]:
    """Split a range into slices that double in size from ``step`` rows, capped to fit in the CPU cache."""
    while start < end:
        step = min(step, _ROWS_PER_BATCH, end - start)
        yield slice(start, start + step)
        start, step = start + step, 2 * step


def _search_shard(
    shard: pa.Table, query_block: pa.Table, scanner: DimensionScanner, k: int
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return pa.table(to_record_batch(_CANDIDATE_SCHEMA, [], [], []))
    shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    candidates = scanner.prepare(
        shard["vec_id"].to_numpy(), _to_matrix(shard["embedding"])
    )
    query_matrix = _to_matrix(query_block["embedding"])
    top_k = TopK(len(query_block), k)
    # Scaling a query does not change its ranking, and pruning works best when its norm matches the candidates'.
    scales = np.sqrt(np.median(candidates.norms[-1])) / np.linalg.norm(
        query_matrix, axis=1
    )
    queries = scanner.prepare(
        query_block["vec_id"].to_numpy(), query_matrix, scales[:, None]
    )

    probes = query_block["lists"].combine_chunks()
    probed_lists = probes.flatten().to_numpy()
    query_idx = arrays.parent_indices(probes.value_lengths())
    is_nearest = np.diff(query_idx, prepend=-1) > 0
    shard_lists = shard["list"].to_numpy()
    # Scan each query's nearest list first to get a tight pruning threshold for the remaining lists.
    for mask, first_step in ((is_nearest, 2 * k), (~is_nearest, _ROWS_PER_BATCH)):
        queries_by_list = query_idx[mask][probed_lists[mask].argsort(kind="stable")]
        list_ids, counts = np.unique(probed_lists[mask], return_counts=True)
        for list_id, query_range in zip(
            list_ids, pairwise(arrays.lengths_to_offsets(counts)), strict=True
        ):
            for batch in map(
                candidates.take,
                _doubling_slices(
                    *shard_lists.searchsorted([list_id, list_id + 1]), first_step
                ),
            ):
                for query_slice in _doubling_slices(*query_range, _ROWS_PER_BATCH):
                    scanner.scan(
                        queries, scales, queries_by_list[query_slice], batch, top_k
                    )
    filled = top_k.scores > -np.inf
    return pa.table(
        to_record_batch(
            _CANDIDATE_SCHEMA,
            queries.ids[filled.nonzero()[0]],
            top_k.ids[filled],
            top_k.scores[filled],
        )
    )


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and null, zero or non-finite embeddings, then keep the smallest ``embedding`` per ``vec_id``."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_vectors(vectors: DataFrame, size: int, max_rows: int) -> np.ndarray:
    """Sample up to ``max_rows`` of the ``size`` vectors by lowest id hash. Most rows are filtered out map-side."""
    unit_hash = shiftrightunsigned(xxhash64("vec_id"), 11) / 2**53
    sample_df = (
        vectors.filter(unit_hash * size < 2 * max_rows + 50)
        .orderBy(unit_hash)
        .limit(max_rows)
    )
    return _to_matrix(sample_df.toArrow()["embedding"])


def find_nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id`` and ``embedding``; a vector
    with the query's own id is excluded. Scores are exact, in double precision, and ties go to the smaller id. If there
    are fewer than ``k`` candidates, all are returned. Both inputs pass through ``clean_vectors`` and are restricted to
    the most common dimensionality in ``vectors``. The result is empty if no valid rows remain.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors = materialize_as_table(clean_vectors(vectors))
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    dimensions, size = dimension_counts.orderBy(
        desc("count"), "dimensions"
    ).first() or (0, 0)
    dims_match = F.size("embedding") == dimensions
    vectors = vectors.filter(dims_match)
    queries = materialize_as_table(clean_vectors(queries).filter(dims_match))
    if not (num_queries := queries.count()):
        return _rank_top_k(create_local_table(spark, [], _CANDIDATE_SCHEMA), k)

    sample = _sample_vectors(vectors, size, config.sample_rows)
    centroids = _fit_centroids(
        sample, min(math.isqrt(size), len(sample) // _SAMPLE_PER_LIST + 1)
    )
    nprobe = _estimate_nprobe(
        sample,
        _sample_vectors(queries, num_queries, _CALIBRATION_QUERIES),
        centroids,
        k,
        config.recall,
    )
    shard_rows = config.shard_rows(size, dimensions)
    index_df, offsets = _build_ivf_index(vectors, centroids, shard_rows)

    router = BroadcastModel(
        spark, _QueryRouter(centroids, offsets, shard_rows, nprobe, k)
    )
    rotation = np.linalg.qr(
        np.random.default_rng(config.seed).normal(size=(dimensions, dimensions))
    ).Q
    scanner = BroadcastModel(
        spark, DimensionScanner(rotation, config.block_dimensions, config.deviations)
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield router.value.route(batch.slice(start, _ROWS_PER_BATCH))

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, scanner.value, k)

    routed_df = queries.mapInArrow(route, _ROUTED_QUERY_SCHEMA)
    query_bytes = 8 * dimensions + 16 * k + _BYTES_PER_PROBE * F.size("lists")
    shard_load = routed_df.groupBy("shard").agg(
        ceil(F.sum(query_bytes) / config.query_bytes).alias("blocks")
    )
    shard_load = LookupTable(shard_load, ["shard"])
    num_tasks = shard_load.rows.agg(least(F.sum("blocks"), lit(_MAX_TASKS))).first()[0]

    def group_by_task(df: DataFrame, block: Column) -> GroupedData:
        # Cost depends on query-candidate pairs, not bytes, so Spark must not coalesce these partitions by size.
        task = pmod(col("shard") + col("block") * shard_load.row_count, num_tasks).cast(
            "int"
        )
        assigned_df = (
            shard_load.join(df, "inner")
            .withColumn("block", block)
            .withColumn("task", task)
        )
        return assigned_df.repartitionById(num_tasks, "task").groupBy(
            "task", "shard", "block"
        )

    shard_replicas = group_by_task(index_df, explode(all_salts(col("blocks"))))
    query_blocks = group_by_task(routed_df, pmod(xxhash64("vec_id"), col("blocks")))
    return _rank_top_k(
        shard_replicas.cogroup(query_blocks).applyInArrow(search, _CANDIDATE_SCHEMA), k
    )


def _build_ivf_index(
    vectors: DataFrame, centroids: np.ndarray, shard_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with their assigned ``list`` and ``shard``, and the start offset of each list."""
    spark = vectors.sparkSession
    broadcast_centroids = BroadcastModel(spark, centroids)

    @arrow_udf("int")
    def assign_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroid(_to_matrix(embeddings), broadcast_centroids.value)
        )

    assigned_df = materialize_as_table(
        vectors.withColumn("list", assign_list("embedding"))
    )
    # Safe to collect: at most one row per centroid.
    list_counts = dict(assigned_df.groupBy("list").count().collect())
    sizes = [list_counts.get(list_id, 0) for list_id in range(len(centroids))]
    offsets = arrays.lengths_to_offsets(np.array(sizes))
    layout = zip(range(len(sizes)), offsets[:-1].tolist(), sizes, strict=True)
    joined_df = assigned_df.join(
        broadcast(
            create_local_table(
                spark, layout, make_schema(list=INT, first=LONG, size=LONG)
            )
        ),
        "list",
    )
    slot = col("first") + pmod(xxhash64("vec_id"), col("size"))
    return (
        joined_df.select(
            "vec_id", "embedding", "list", floor_div(slot, shard_rows).alias("shard")
        ),
        offsets,
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
