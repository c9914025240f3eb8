"""Vectorized nearest-route search for all rides within one task.

As in ``kdtree``, rides traverse a k-d tree together and prune the nodes that cannot improve on their best candidate.
A *score* packs the encoded distance and then the row index, so identical routes are pruned like any other area.
"""

from typing import NamedTuple

import numpy as np

from hailgrid.functions.geo import KM_PER_DEGREE_LAT, KM_PER_DEGREE_LON
from hailgrid.operators.spatial.kdtree import encode_distance

_KM_PER_DEGREE = np.array([[KM_PER_DEGREE_LON], [KM_PER_DEGREE_LAT]] * 2)
_NO_MATCH = 0xFFFFFFFF
_LEAF_SIZE = 4
_MOST_OPEN_PAIRS = 20_000


class _TreeLevel(NamedTuple):
    """The bounding box, time range and lowest row index of each node in one tree level."""

    low: np.ndarray
    high: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray
    first: np.ndarray


def find_nearest_routes(
    routes: np.ndarray,
    times: np.ndarray,
    query_rows: np.ndarray,
    reach_km: float,
    tolerance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the nearest other row for each of ``query_rows``.

    Only rows whose times differ by at most ``tolerance`` can match, and ties go to the lowest index. ``routes`` is a
    ``(4, n)`` array of doubles: start longitude and latitude, then end longitude and latitude. The index is -1 if
    there is no match within ``reach_km``.
    """
    levels, leaves = _build_tree(routes, times, tolerance)
    best_score = encode_distance(np.full(len(times), reach_km)) << 32 | _NO_MATCH

    def update_best(ride: np.ndarray, candidate: np.ndarray) -> None:
        eligible = (ride != candidate) & (
            np.abs(times[ride] - times[candidate]) <= tolerance
        )
        ride = ride[eligible]
        candidate = candidate[eligible]
        np.minimum.at(
            best_score,
            ride,
            _route_distance(routes.take(ride, 1), routes.take(candidate, 1)) << 32
            | candidate,
        )

    # Seed each ride's upper bound from the other rides in its leaf.
    for shift in range(1, _LEAF_SIZE):
        update_best(leaves.ravel(), np.roll(leaves, shift, axis=1).ravel())
    stack = [(0, query_rows, np.zeros_like(query_rows))]
    while stack:
        depth, ride, node = stack.pop()
        if len(ride) > _MOST_OPEN_PAIRS:
            half = len(ride) // 2
            stack += [
                (depth, ride[:half], node[:half]),
                (depth, ride[half:], node[half:]),
            ]
            continue
        level = levels[depth]
        route = routes.take(ride, 1)
        time = times[ride]
        lower_bound = (
            _route_distance(
                route, route.clip(level.low.take(node, 1), level.high.take(node, 1))
            )
            << 32
            | level.first[node]
        )
        keep = (
            (lower_bound < best_score[ride])
            & (level.earliest[node] <= time + tolerance)
            & (level.latest[node] >= time - tolerance)
        )
        ride, node = ride[keep], node[keep]
        if level is levels[-1]:
            update_best(ride.repeat(_LEAF_SIZE), leaves[node].ravel())
        else:
            update_best(ride, level.first[node])
            stack.append(
                (
                    depth + 1,
                    ride.repeat(2),
                    np.stack([2 * node, 2 * node + 1], axis=1).ravel(),
                )
            )

    nearest_row = best_score[query_rows] & _NO_MATCH
    distance = (best_score[query_rows] >> 32).astype(np.int32).view(np.float32)
    return (
        np.where(
            (nearest_row != _NO_MATCH) & (distance.astype(np.float64) <= reach_km),
            nearest_row,
            -1,
        ),
        distance,
    )


def _route_distance(routes: np.ndarray, other_routes: np.ndarray) -> np.ndarray:
    squares = np.square((other_routes - routes) * _KM_PER_DEGREE)
    return encode_distance(
        np.sqrt(np.maximum(squares[0] + squares[1], squares[2] + squares[3]))
    )


def _build_tree(
    routes: np.ndarray, times: np.ndarray, tolerance: int
) -> tuple[list[_TreeLevel], np.ndarray]:
    """Build the k-d tree and return its levels, root first, and the row indices of each leaf.

    A node is split on time if it spans more than a ride's time window or all its routes are identical, and otherwise
    on its longest axis. Some rows are repeated to pad the size to a power of two.
    """
    num_slots = max(1 << (len(times) - 1).bit_length(), _LEAF_SIZE)
    nodes = (np.arange(num_slots) * len(times) // num_slots)[None, :]
    levels = []
    axes = np.vstack([routes, times - times.min()])
    while True:
        route, time = routes.take(nodes, 1), times[nodes]
        levels.append(
            level := _TreeLevel(
                route.min(2), route.max(2), time.min(1), time.max(1), nodes.min(1)
            )
        )
        if nodes.shape[1] == _LEAF_SIZE:
            return levels, nodes
        extents = (level.high - level.low) * _KM_PER_DEGREE
        half = nodes.shape[1] // 2
        split_on_time = (level.latest - level.earliest > 2 * tolerance) | ~extents.any(
            0
        )
        split_values = axes[
            np.where(split_on_time, len(routes), extents.argmax(0))[:, None], nodes
        ]
        nodes = np.take_along_axis(
            nodes, split_values.argpartition(half, axis=1), axis=1
        ).reshape(-1, half)
