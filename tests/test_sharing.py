"""Tests that the ride-sharing search limits shuffle volume and returns the same results for any partitioning."""

import os
from contextlib import suppress
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from hailgrid.operators.sharing import find_best_sharing_partners
from hailgrid.operators.spatial.routes import find_nearest_routes
from hailgrid.queries.fleet import SHAREABLE_RIDES_SQL
from hailgrid.sources.tables import read_feed
from hailgrid.workspace import get_checkpoint_dir
from tests.support import (
    CENTRE,
    assert_same_rows,
    run_duckdb_query,
    make_df,
    point_km_north,
    make_pickup,
    planar_distance_km,
    collect_sorted,
    write_rows,
)


def _generate_rides(
    ride_ids: range, stddev_degrees: float, max_offset_minutes: int
) -> list[dict]:
    """Generate synthetic rides around the centre, snapped to a grid and whole minutes to force distance and time ties."""
    rng = np.random.default_rng(ride_ids.start)
    endpoints = (
        CENTRE
        + np.round(rng.normal(0, stddev_degrees, (len(ride_ids), 2, 2)) * 2**13) / 2**13
    ).tolist()
    start_minutes = rng.integers(
        -max_offset_minutes, max_offset_minutes, len(ride_ids)
    ).tolist()
    return [
        make_pickup(n, start, origin=origin, to=destination)
        for n, start, (origin, destination) in zip(
            ride_ids, start_minutes, endpoints, strict=True
        )
    ]


def _get_working_file_sizes(spark) -> dict[str, int]:
    """Return the size in bytes of each shuffle, checkpoint and intermediate table file in the session."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for root in (get_checkpoint_dir(spark), *local_dirs):
        for path in (
            os.path.join(dirpath, filename)
            for dirpath, _, filenames in os.walk(root)
            for filename in filenames
        ):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


def test_partner_search_has_bounded_write_amplification(spark):
    rides_df = make_df(spark, _generate_rides(range(20_000), 0.02, 120))
    sizes_before = _get_working_file_sizes(spark)
    partners_df = find_best_sharing_partners(rides_df)
    assert len(partners_df.toArrow()) == 20_000
    bytes_written = sum(
        size
        for path, size in _get_working_file_sizes(spark).items()
        if path not in sizes_before
    )
    assert 0 < bytes_written / 20_000 < 250


def test_rides_within_block_limit_are_not_materialized(spark):
    rides_df = make_df(spark, _generate_rides(range(20_000), 0.005, 30))
    sizes_before = _get_working_file_sizes(spark)
    assert len(find_best_sharing_partners(rides_df).toArrow()) == 20_000
    checkpoint_dir = get_checkpoint_dir(spark)
    sizes_after = _get_working_file_sizes(spark)
    checkpoint_bytes = sum(
        size
        for path, size in sizes_after.items()
        if path.startswith(checkpoint_dir) and path not in sizes_before
    )
    assert 0 < checkpoint_bytes < 20_000


def test_block_overflow_from_superseded_events_does_not_change_partners(spark):
    superseded = [make_pickup(1, 0, to=point_km_north(9))] * 50
    corrected = make_pickup(1, 0, to=point_km_north(1), arrived=1)
    rides_df = make_df(
        spark,
        [
            *superseded,
            corrected,
            make_pickup(2, 0, to=point_km_north(1)),
            make_pickup(3, 0, to=point_km_north(9)),
        ],
    )
    assert collect_sorted(find_best_sharing_partners(rides_df, block_rides=10)) == [
        (1, 2, 0),
        (2, 1, 0),
        (3, None, None),
    ]


@pytest.mark.parametrize("block_rides", [0, 150, 10_000])
def test_block_size_does_not_change_partners(spark, tmp_path, block_rides):
    suburban_rides = _generate_rides(range(1000), 0.005, 30)
    central_rides = _generate_rides(range(1000, 2000), 0.001, 90)
    write_rows(
        tmp_path / "ride_events.parquet",
        suburban_rides + central_rides + _generate_rides(range(2000, 2500), 0.0001, 8),
    )
    partners_df = find_best_sharing_partners(
        read_feed(spark, tmp_path, "ride_events"), block_rides=block_rides
    )
    assert_same_rows(partners_df, run_duckdb_query(tmp_path, SHAREABLE_RIDES_SQL))


def test_partners_are_found_across_block_boundaries(spark, tmp_path):
    points = [
        (CENTRE[0] + step * 0.002, CENTRE[1] + step * 0.0015)
        for step in range(-100, 100)
    ]
    rides = [
        make_pickup(n, 5 * n, origin=points[n], to=points[-1 - n]) for n in range(200)
    ]
    write_rows(tmp_path / "ride_events.parquet", rides)
    expected = run_duckdb_query(tmp_path, SHAREABLE_RIDES_SQL)
    assert expected["partner_ride_id"].null_count == 0
    assert_same_rows(
        find_best_sharing_partners(read_feed(spark, tmp_path, "ride_events")), expected
    )


def test_partner_search_avoids_all_pairs_in_oversized_block(spark):
    rides_df = make_df(spark, [make_pickup(0, 0)]).withColumn(
        "ride_id", explode(sequence(lit(0), lit(99_999)))
    )
    partner_counts_df = (
        find_best_sharing_partners(rides_df, block_rides=1000)
        .groupBy("partner_ride_id", "gap_km")
        .count()
    )
    assert collect_sorted(partner_counts_df) == [(0, 0, 99_999), (1, 0, 1)]


def test_ride_with_null_id_is_retained_without_partner(spark):
    rides_df = make_df(
        spark,
        [make_pickup(None, 0), make_pickup(-(2**62) - 1, 0), make_pickup(2**62 + 1, 0)],
    )
    expected = [
        (None, None, None),
        (-(2**62) - 1, 2**62 + 1, 0),
        (2**62 + 1, -(2**62) - 1, 0),
    ]
    assert collect_sorted(find_best_sharing_partners(rides_df)) == expected


def test_search_radius_and_time_window_are_configurable(spark):
    rides_df = make_df(
        spark,
        [
            make_pickup(1, 0),
            make_pickup(2, 200, to=point_km_north(9)),
            make_pickup(3, 401),
            make_pickup(4, 0, to=point_km_north(-11)),
        ],
    )
    partners_df = find_best_sharing_partners(
        rides_df, reach_km=10, within=timedelta(minutes=200)
    )
    assert collect_sorted(partners_df, "ride_id", "partner_ride_id") == [
        (1, 2),
        (2, 1),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize("count", [1, 2, 5, 1500])
@pytest.mark.parametrize("degrees", [0, 0.0001, 0.002])
def test_tree_search_matches_brute_force(count, degrees, monkeypatch):
    monkeypatch.setattr("hailgrid.operators.spatial.routes._MOST_OPEN_PAIRS", 500)
    rng = np.random.default_rng(count)
    routes = (
        CENTRE * 2 + np.round(rng.normal(0, degrees, (count, 4)) * 2**13) / 2**13
    ).T
    times = rng.integers(0, 60, count)
    query_indices = np.arange(0, count, 2)
    query_routes = routes[:, query_indices, None]
    distances = np.maximum(
        planar_distance_km(*query_routes[:2], *routes[:2]),
        planar_distance_km(*query_routes[2:], *routes[2:]),
    ).astype(np.float32)
    distances[
        (abs(times[query_indices, None] - times) > 5)
        | (query_indices[:, None] == np.arange(count))
        | (distances > 0.25)
    ] = np.inf
    has_partner = np.isfinite(distances.min(axis=1))

    partner_indices, partner_distances = find_nearest_routes(
        routes, times, query_indices, 0.25, 5
    )
    np.testing.assert_array_equal(
        partner_indices, np.where(has_partner, distances.argmin(axis=1), -1)
    )
    np.testing.assert_array_equal(
        partner_distances[has_partner], distances.min(axis=1)[has_partner]
    )
