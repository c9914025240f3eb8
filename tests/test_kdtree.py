"""Tests for per-block k-d tree searches against brute force, using a coarse grid to produce frequent ties."""

from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.operators.spatial import kdtree
from tests.support import planar_distance_km

COORDINATE = st.sampled_from([0.0, 0.0, 0.25, 0.5, 0.75, 1.0, -500.0, 3e38])
TIME = st.integers(0, 6)
SITES = st.lists(
    st.tuples(TIME, st.integers(1, 5), st.integers(0, 5), COORDINATE, COORDINATE),
    min_size=1,
    max_size=50,
)
QUERIES = st.lists(st.tuples(TIME, COORDINATE, COORDINATE), min_size=1, max_size=6)
PAIR_LIMIT = st.sampled_from([3, 1000])


def _build_arrays(queries, sites):
    valid_from, duration, taxi_id, lon, lat = map(
        np.array, zip(*sorted(sites), strict=True)
    )
    sites = {
        "time": valid_from,
        "since": valid_from,
        "until": valid_from + duration,
        "taxi_id": taxi_id,
    }
    sites |= {"lon": lon.astype(np.float32), "lat": lat.astype(np.float32)}
    time, lon, lat = map(np.array, zip(*queries, strict=True))
    queries = {
        "time": time,
        "lon": lon.astype(np.float32),
        "lat": lat.astype(np.float32),
    }
    with np.errstate(over="ignore"):
        distances_km = planar_distance_km(
            queries["lon"][:, None], queries["lat"][:, None], sites["lon"], sites["lat"]
        ).astype(np.float32)
    return queries, sites, distances_km


@settings(max_examples=300, deadline=None, derandomize=True)
@given(QUERIES, SITES, st.sampled_from([np.nan, 0.0, 40.0]), st.booleans(), PAIR_LIMIT)
def test_successively_nearer_matches_brute_force(
    queries, sites, limit_km, first_instant_only, pair_limit
):
    queries, sites, distances_km = _build_arrays(queries, sites)
    queries["limit_km"] = np.full(len(distances_km), limit_km)
    expected = []
    for query, query_time in enumerate(queries["time"]):
        best_km, cutoff_time = limit_km, np.inf
        for site, site_time in enumerate(sites["time"]):
            if query_time <= site_time <= cutoff_time and (
                np.isnan(best_km) or distances_km[query, site] < best_km
            ):
                best_km = distances_km[query, site]
                cutoff_time = site_time if first_instant_only else np.inf
                expected.append((query, site))
    with patch.object(kdtree, "_MOST_OPEN_PAIRS", pair_limit):
        assert (
            list(
                zip(
                    *kdtree.successively_nearer(queries, sites, first_instant_only),
                    strict=True
                )
            )
            == expected
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    QUERIES, SITES, st.integers(1, 4), st.sampled_from([np.inf, 0.0, 40.0]), PAIR_LIMIT
)
def test_nearest_taxis_matches_brute_force(queries, sites, k, radius_km, pair_limit):
    queries, sites, distances_km = _build_arrays(queries, sites)
    queries |= {
        "k": np.full(len(distances_km), k),
        "reach_km": np.full(len(distances_km), radius_km),
    }
    expected = []
    for query, query_time in enumerate(queries["time"]):
        is_candidate = (
            (sites["since"] <= query_time)
            & (query_time < sites["until"])
            & (distances_km[query] <= radius_km)
        )
        taxi_ids = set(sites["taxi_id"][is_candidate])
        expected += sorted(
            (
                query,
                distances_km[query, is_candidate & (sites["taxi_id"] == taxi_id)].min(),
                taxi_id,
            )
            for taxi_id in taxi_ids
        )[:k]
    with patch.object(kdtree, "_MOST_OPEN_PAIRS", pair_limit):
        query, site = kdtree.nearest_taxis(queries, sites, ["taxi_id"])
    assert (
        sorted(
            zip(query, distances_km[query, site], sites["taxi_id"][site], strict=True)
        )
        == expected
    )
