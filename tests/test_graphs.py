"""Tests for clustering, connected components, PageRank and shortest paths against brute-force references."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hailgrid.operators.components import with_component
from hailgrid.queries import definitions as sql
from hailgrid.queries import fleet, places
from hailgrid.schemas import LONG, TIMESTAMP, make_schema
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    make_df,
    planar_distance_km,
    collect_sorted,
)


def _load_pickups(data_dir: str) -> pd.DataFrame:
    columns = f"{sql.period_start('event_time', 3600)} AS hour_start, block, lon::DOUBLE AS lon, lat::DOUBLE AS lat"
    return run_duckdb_query(
        data_dir,
        f"WITH {sql.CITY_EVENTS} SELECT {columns} FROM city_events WHERE is_start",
    ).to_pandas()


def _load_trips(data_dir: str) -> pd.DataFrame:
    return run_duckdb_query(
        data_dir, f"WITH {sql.CITY_RIDES} SELECT from_cell, cell, minutes FROM trips"
    ).to_pandas()


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (
            new_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1, initial=len(labels)
            )
        )
        != labels
    ).any():
        labels = new_labels
    return labels


def test_connected_components_span_multiple_arrow_batches(spark):
    rng, num_nodes = np.random.default_rng(3), 300
    graphs = {
        at(0): rng.integers(num_nodes, size=(200, 2)),
        at(60): np.c_[np.arange(num_nodes - 1), np.arange(1, num_nodes)],
    }
    expected = []
    for hour, edges in graphs.items():
        adjacency = np.zeros((num_nodes, num_nodes), dtype=bool)
        adjacency[tuple(edges.T)] = True
        expected += [
            (hour, node, root)
            for node, root in enumerate(
                _label_connected_components(adjacency | adjacency.T)
            )
        ]
    nodes = make_df(
        spark, [row[:2] for row in expected], make_schema(hour=TIMESTAMP, square=LONG)
    )
    edges = [(hour, *edge) for hour, edges in graphs.items() for edge in edges]
    edges = make_df(spark, edges, make_schema(hour=TIMESTAMP, a=LONG, b=LONG))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        assert (
            collect_sorted(with_component(nodes, "square", edges, ["hour"], width=2))
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_density_clusters_match_all_pairs_reference(spark, data_dir):
    expected = []
    for hour, pickups in (
        _load_pickups(data_dir).sort_values(["lon", "lat"]).groupby("hour_start")
    ):
        lon = pickups.lon.to_numpy()
        lat = pickups.lat.to_numpy()
        is_neighbor = planar_distance_km(lon[:, None], lat[:, None], lon, lat) <= 0.1
        is_core = is_neighbor.sum(axis=1) >= 20
        for _, cluster in pickups[is_core].groupby(
            _label_connected_components(is_neighbor[is_core][:, is_core])
        ):
            centroid = pytest.approx(cluster.lon.mean(), rel=1e-12), pytest.approx(
                cluster.lat.mean(), rel=1e-12
            )
            expected.append(
                (
                    hour,
                    cluster.lon.iloc[0],
                    cluster.lat.iloc[0],
                    len(cluster),
                    *centroid,
                )
            )
    assert expected
    assert collect_sorted(places.pickup_density_clusters(spark, data_dir)) == expected


def test_stand_placement_matches_ten_kmeans_iterations(spark, data_dir):
    pickups = _load_pickups(data_dir)
    points = pickups[["lon", "lat"]].to_numpy()
    top_blocks = sorted(
        pickups.groupby("block")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index[:20]
    )
    centroids = np.array(
        [points[pickups.block == block].mean(axis=0) for block in top_blocks]
    )
    for iteration in range(11):
        distances_km = planar_distance_km(
            points[:, :1], points[:, 1:], centroids[:, 0], centroids[:, 1]
        )
        cluster_masks = [
            distances_km.argmin(axis=1) == n for n in range(len(centroids))
        ]
        if iteration < 10:
            centroids = np.array(
                [
                    points[mask].mean(axis=0) if mask.any() else centroids[n]
                    for n, mask in enumerate(cluster_masks)
                ]
            )
    expected = {
        "stand": pa.array(top_blocks, pa.int32()),
        "lon": centroids[:, 0],
        "lat": centroids[:, 1],
        "pickups": [mask.sum() for mask in cluster_masks],
        "mean_km": [
            distances_km[mask, n].mean() if mask.any() else None
            for n, mask in enumerate(cluster_masks)
        ],
    }
    assert_same_rows(places.taxi_stand_placement(spark, data_dir), pa.table(expected))


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    cells, endpoints = np.unique(
        _load_trips(data_dir)[["from_cell", "cell"]], return_inverse=True
    )
    origin, destination = endpoints.reshape(-1, 2).T
    trips_out, trips_in = (
        np.bincount(endpoint, minlength=len(cells))
        for endpoint in (origin, destination)
    )
    score = np.full(len(cells), 1 / len(cells))
    for _ in range(300):
        score = np.bincount(
            destination, 0.85 * score[origin] / trips_out[origin], len(cells)
        )
        score += (1 - score.sum()) / len(cells)
    ranked = fleet.cell_flow_rank(spark, data_dir).toArrow().sort_by("cell").to_pandas()
    np.testing.assert_array_equal(
        ranked[["cell", "trips_out", "trips_in"]], np.c_[cells, trips_out, trips_in]
    )
    np.testing.assert_allclose(ranked.score, score, rtol=1e-7)


def test_fastest_times_match_bellman_ford(spark, data_dir):
    trips = _load_trips(data_dir).query("minutes > 0")
    hub = trips.groupby("from_cell").size().idxmax()
    routes = trips.groupby(["from_cell", "cell"]).minutes.mean().to_dict()
    min_minutes = {hub: 0.0}
    changed = True
    while changed:
        changed = False
        for (origin, destination), minutes in routes.items():
            if min_minutes.get(origin, np.inf) + minutes < min_minutes.get(
                destination, np.inf
            ):
                min_minutes[destination], changed = min_minutes[origin] + minutes, True
    expected = [
        (cell, hub, pytest.approx(minutes, rel=1e-12))
        for cell, minutes in sorted(min_minutes.items())
    ]
    assert collect_sorted(fleet.fastest_times_from_hub(spark, data_dir)) == expected
