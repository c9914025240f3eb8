"""Vectorized nearest-neighbour searches over one block of sites.

All queries traverse a k-d tree together, one level at a time. In each node a query picks one eligible site as a
*candidate*, and prunes the nodes that cannot improve on its candidates. The tree is built lazily: a node is split
only while some query still needs it.

Distances are rounded to float32 and encoded as their integer bit patterns, which preserves their sort order.
"""

from collections.abc import Callable

import numpy as np

from hailgrid.functions.geo import KM_PER_DEGREE_LAT, KM_PER_DEGREE_LON

Arrays = dict[str, np.ndarray]

# Greater than any encoded distance, including infinity.
UNLIMITED = np.iinfo(np.int32).max

_MOST_OPEN_PAIRS = 2_000_000


def encode_distance(km: np.ndarray) -> np.ndarray:
    return km.astype(np.float32).view(np.int32).astype(np.int64)


def _encoded_distance(
    queries: Arrays, query: np.ndarray, lon: np.ndarray, lat: np.ndarray
) -> np.ndarray:
    dx = np.subtract(lon, queries["lon"][query], dtype=np.float64) * KM_PER_DEGREE_LON
    dy = np.subtract(lat, queries["lat"][query], dtype=np.float64) * KM_PER_DEGREE_LAT
    with np.errstate(over="ignore"):
        return encode_distance(np.sqrt(dx * dx + dy * dy))


def _ranks(*keys: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(keys[0]), dtype=np.int32)
    ranks[np.lexsort(keys[::-1])] = np.arange(len(ranks))
    return ranks


def _count_members_below(
    members: np.ndarray, node: np.ndarray, site: np.ndarray
) -> np.ndarray:
    """Count the members of each ``node`` whose index is less than ``site``."""
    packed_keys = (np.arange(len(members))[:, None] << 32 | members).ravel()
    return np.searchsorted(packed_keys, node << 32 | site) - node * members.shape[1]


def _traverse_tree(
    queries: Arrays, sites: Arrays, tie_rank: np.ndarray, node_filter: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(query, site)`` pairs that pass ``node_filter`` at every level, down to single-site leaves.

    ``node_filter(members, query, node, min_distance)`` receives each node's sites in ascending order, the active
    query-node pairs, and each pair's minimum distance. Co-located sites are split by ``tie_rank``, so that a
    hotspot is pruned like any other area.
    """
    # Pad to a power of two by repeating sites, so that the nodes of each level form the rows of one matrix.
    num_sites = len(tie_rank)
    num_slots = 1 << (num_sites - 1).bit_length()
    slot_to_site = np.arange(num_slots) * num_sites // num_slots
    lon = sites["lon"][slot_to_site]
    lat = sites["lat"][slot_to_site]
    axis_ranks = np.stack([_ranks(axis, tie_rank[slot_to_site]) for axis in (lon, lat)])
    all_queries = np.arange(len(queries["lon"]))
    stack = [(np.arange(num_slots)[None, :], all_queries, np.zeros_like(all_queries))]
    matches = []
    while stack:
        nodes, query, node = stack.pop()
        x, y = lon[nodes], lat[nodes]
        west, east, south, north = (
            edge.astype(np.float64) for edge in (x.min(1), x.max(1), y.min(1), y.max(1))
        )
        nearest_lon = np.clip(queries["lon"][query], west[node], east[node])
        nearest_lat = np.clip(queries["lat"][query], south[node], north[node])
        keep = node_filter(
            slot_to_site[nodes],
            query,
            node,
            _encoded_distance(queries, query, nearest_lon, nearest_lat),
        )
        query, node, half = query[keep], node[keep], nodes.shape[1] // 2
        if half == 0 or len(query) == 0:
            matches.append(query << 32 | slot_to_site[nodes[node, 0]])
            continue

        # Split each remaining node at the median of its longer axis.
        active_nodes, node = np.unique(node, return_inverse=True)
        nodes, axis = nodes[active_nodes], (north - south > east - west)[
            active_nodes
        ].astype(np.intp)
        split_ranks = axis_ranks[axis[:, None], nodes]
        is_upper = split_ranks >= np.partition(split_ranks, half, axis=1)[:, half, None]
        children = np.concatenate([nodes[~is_upper], nodes[is_upper]]).reshape(-1, half)
        query, node = (
            query.repeat(2),
            np.stack([node, node + len(active_nodes)], axis=1).ravel(),
        )
        # Split the queries into two batches if there are too many active pairs.
        split = (
            np.searchsorted(query, query[len(query) // 2])
            if len(query) > _MOST_OPEN_PAIRS
            else 0
        )
        stack += [
            (children, query[batch], node[batch])
            for batch in (slice(split), slice(split, None))
            if len(query[batch])
        ]
    pairs = np.unique(np.concatenate(matches))
    return pairs >> 32, pairs & 0xFFFFFFFF


def successively_nearer(
    queries: Arrays, sites: Arrays, first_instant_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Find the sites at or after each query's ``time`` that set a new minimum distance below ``limit_km``.

    Sites must be sorted by ``time``. A NaN limit means unlimited.
    """
    start = np.searchsorted(sites["time"], queries["time"])
    limit = np.where(
        np.isnan(queries["limit_km"]), UNLIMITED, encode_distance(queries["limit_km"])
    )
    cutoff_time = np.full(len(start), np.iinfo(np.int64).max)

    def should_visit(members, query, node, min_distance):
        # The candidate is the node's first site at or after the query time. A node can improve the result only if
        # it is nearer than every earlier candidate.
        num_skipped = _count_members_below(members, node, start[query])
        eligible = num_skipped < members.shape[1]
        candidate = members[node, num_skipped * eligible]
        distance = np.where(
            eligible,
            _encoded_distance(
                queries, query, sites["lon"][candidate], sites["lat"][candidate]
            ),
            UNLIMITED,
        )
        if first_instant_only:
            in_range = distance < limit[query]
            np.minimum.at(
                cutoff_time, query[in_range], sites["time"][candidate[in_range]]
            )
            eligible &= sites["time"][candidate] <= cutoff_time[query]
        # Offset each query's distances below the previous query's, so the running minimum resets per query.
        order = np.argsort(query << 32 | candidate)
        offset = query << 32
        previous_min = np.empty_like(distance)
        previous_min[order] = (
            np.r_[UNLIMITED, np.minimum.accumulate(distance[order] - offset)[:-1]]
            + offset
        )
        return eligible & (min_distance < np.minimum(previous_min, limit[query]))

    return _traverse_tree(queries, sites, np.arange(len(sites["time"])), should_visit)


def nearest_taxis(
    queries: Arrays, sites: Arrays, tie_order: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest taxis within ``reach_km`` and return the best site of each taxi.

    Sites must be sorted by ``since``. A site is valid for a query when ``since <= time < until``.
    """
    num_started = np.searchsorted(sites["since"], queries["time"], side="right")
    tie_rank = _ranks(*(sites[name] for name in tie_order)).astype(np.int64)
    expiry_rank = _ranks(sites["until"])
    sites_by_expiry = np.argsort(expiry_rank)
    taxi = np.unique(sites["taxi_id"], return_inverse=True)[1]
    upper_bound = encode_distance(queries["reach_km"]) << 32 | 0xFFFFFFFF

    def should_visit(members, query, node, min_distance):
        # Among the node's sites that have started, the candidate expires last; if it has expired, they all have.
        started_in_node = _count_members_below(members, node, num_started[query])
        candidate = sites_by_expiry[
            np.maximum.accumulate(expiry_rank[members], axis=1)[
                node, started_in_node - 1
            ]
        ]
        keep = (started_in_node > 0) & (
            sites["until"][candidate] > queries["time"][query]
        )
        query = query[keep]
        node = node[keep]
        candidate = candidate[keep]
        score = (
            _encoded_distance(
                queries, query, sites["lon"][candidate], sites["lat"][candidate]
            )
            << 32
            | tie_rank[candidate]
        )

        # The k-th best candidate taxi gives an upper bound on the score (distance, then tie rank) of any result.
        taxi_pairs, pair_index = np.unique(
            query << 32 | taxi[candidate], return_inverse=True
        )
        pair_query = taxi_pairs >> 32
        best_score = np.full(len(taxi_pairs), np.iinfo(np.int64).max)
        np.minimum.at(best_score, pair_index, score)
        is_kth = (
            np.arange(len(pair_query)) - np.searchsorted(pair_query, pair_query)
            == queries["k"][pair_query] - 1
        )
        np.minimum.at(
            upper_bound,
            pair_query[is_kth],
            best_score[np.lexsort((best_score, pair_query))][is_kth],
        )

        # A single-taxi node must also be able to match or improve on that taxi's best candidate.
        lower_bound = min_distance[keep] << 32 | tie_rank[members].min(axis=1)[node]
        has_multiple_taxis = (taxi[members] != taxi[members[:, :1]]).any(axis=1)[node]
        keep[keep] = (lower_bound <= upper_bound[query]) & (
            has_multiple_taxis | (lower_bound <= best_score[pair_index])
        )
        return keep

    return _traverse_tree(queries, sites, tie_rank, should_visit)
