import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from hailgrid.llm import queries
from hailgrid.llm.dimension_scan import DimensionScanner
from hailgrid.llm.nearest_vectors import SearchConfig, find_nearest_vectors
from hailgrid.schemas import FLOAT, LONG, make_schema
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted

VECTOR_SCHEMA = make_schema(vec_id=LONG, embedding=ArrayType(FLOAT))


def validate_and_compute_recall(
    results: list[tuple], vectors: np.ndarray, k: int
) -> float:
    """Validate ranks and scores for each query (every 20th vector) and return recall@k against brute force."""
    vectors, query_ids, hits = vectors.astype(np.float64), range(0, len(vectors), 20), 0
    assert [row[:2] for row in results] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -np.inf
        neighbours = [
            (-score, vec_id) for _, _, vec_id, score in results[i * k : (i + 1) * k]
        ]
        assert neighbours == sorted(
            {(-scores[vec_id], vec_id) for _, vec_id in neighbours}
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def generate_point_cloud(
    shape: str, size: int = 4000, dimensions: int = 40
) -> np.ndarray:
    rng = np.random.default_rng(3)
    points = rng.normal(size=(size, dimensions))
    if shape == "clusters":
        points = (
            0.3 * points
            + rng.normal(size=(30, dimensions))[rng.integers(30, size=size)]
        )
    elif shape == "uneven lengths":
        points *= rng.lognormal(sigma=1, size=(size, 1))
    elif shape == "a third are copies":
        points[::3] = points[0]
    return points.astype(np.float32)


@pytest.mark.parametrize(
    "shape", ["no structure", "clusters", "uneven lengths", "a third are copies"]
)
def test_recall_against_brute_force(spark, shape):
    points = generate_point_cloud(shape)
    vectors_df = make_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    config = SearchConfig(
        sample_rows=1000, shard_bytes=600 * 8 * 40, query_bytes=64 * 8 * 40
    )
    assert (
        validate_and_compute_recall(
            collect_sorted(
                find_nearest_vectors(
                    vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, config
                )
            ),
            points,
            10,
        )
        >= 0.93
    )


def test_shard_size_scales_with_table_up_to_byte_limit():
    shard_sizes = [
        SearchConfig().shard_rows(num_rows, 64)
        for num_rows in (100, 1 << 14, 1 << 18, 1 << 20, 1 << 36)
    ]
    assert shard_sizes == [100, 4096, 16_384, 65_536, 65_536]
    assert (
        8 * 4096 * SearchConfig().shard_rows(1 << 36, 4096) == SearchConfig.shard_bytes
    )


def test_conservative_pruning_preserves_recall_and_aggressive_pruning_reduces_it():
    points = generate_point_cloud("no structure", 2000, 96).astype(np.float64)
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(96, 96))).Q
    dot_products = points[:100] @ points[100:].T
    thresholds = np.quantile(dot_products, 0.99, axis=1)

    def compute_recall(deviations: float) -> float:
        scanner = DimensionScanner(rotation, deviations=deviations)
        prepared = scanner.prepare(np.arange(2000), points)
        rows, columns = scanner.survivors(
            prepared.take(slice(100)), thresholds, prepared.take(slice(100, None))
        )
        assert (dot_products[rows, columns] >= thresholds[rows]).all()
        return len(rows) / (dot_products >= thresholds[:, None]).sum()

    assert compute_recall(3) > 0.99 and compute_recall(0) < 0.7


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (3, [9, 9]),
        (4, [-1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        *valid_rows,
        (None, [5, 5]),
        *((20 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    result_df = find_nearest_vectors(vectors_df, vectors_df.filter("vec_id % 20 = 0"))
    assert collect_sorted(result_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    result_df = find_nearest_vectors(vectors_df, vectors_df.filter("vec_id = 0"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []


def test_report_meets_recall_threshold(spark, sample_dir):
    rows = collect_sorted(
        queries.read_corpus_table(spark, sample_dir, "embeddings"),
        "vec_id",
        "embedding",
    )
    assert (
        validate_and_compute_recall(
            collect_sorted(queries.nearest_embeddings(spark, sample_dir)),
            np.array([v for _, v in rows]),
            20,
        )
        >= 0.93
    )
