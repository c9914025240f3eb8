"""Spatial join tests, using tiny blocks so a few hundred rows exercise the same code paths as billions."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from hailgrid.operators import nearest
from hailgrid.operators.matching import match_taxis
from hailgrid.operators.sharing import find_best_sharing_partners
from hailgrid.operators.spatial.blocks import BlockSize, Tiling
from hailgrid.queries import definitions as sql
from hailgrid.queries import nearest as statements
from hailgrid.queries.fleet import TAXI_REPOSITIONING_SQL
from hailgrid.schemas import POINT_QUERIES
from hailgrid.sources.tables import read_feed
from hailgrid.workspace import IterationCheckpoint
from tests.support import (
    CENTRE,
    assert_same_rows,
    at,
    make_dropoff,
    run_duckdb_query,
    make_df,
    point_km_north,
    make_pickup,
    collect_sorted,
    write_rows,
)

TINY_BLOCK_SIZE = BlockSize(most_sites=40, fewest_sites=1, most_queries=60)


def _read_feeds(spark, data_dir):
    return read_feed(spark, data_dir, "point_queries"), read_feed(
        spark, data_dir, "ride_events"
    )


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (nearest.nearest_so_far, statements.NEAREST_TAXI_MANY_QUERIES_SQL),
        (nearest.wait_times, statements.QUERY_WAIT_TIMES_SQL),
        (nearest.k_nearest_taxis, statements.K_NEAREST_TAXIS_SQL),
        (nearest.nearest_free_taxi, statements.NEAREST_FREE_TAXI_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_block_size_does_not_change_result(spark, awkward_dir, operator, statement):
    assert_same_rows(
        operator(*_read_feeds(spark, awkward_dir), size=TINY_BLOCK_SIZE),
        run_duckdb_query(awkward_dir, statement),
    )


def test_block_size_does_not_change_nearest_arrival(spark, awkward_dir):
    statement = f"""WITH {sql.RIDER_QUERIES}, {sql.PAIRS} SELECT query_id, km, arrived_at, ride_id, taxi_id FROM pairs
        WHERE arrived_at >= registered_at AND arrived_at < registered_at + INTERVAL 15 MINUTES
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY km, arrived_at, ride_id, taxi_id) = 1"""
    assert_same_rows(
        nearest.find_nearest_arrival(
            *_read_feeds(spark, awkward_dir), size=TINY_BLOCK_SIZE
        ),
        run_duckdb_query(awkward_dir, statement),
    )


def test_routing_prunes_tiles_and_skips_queries_after_last_dropoff(spark, monkeypatch):
    original_route, routed_dfs = Tiling.route, []
    monkeypatch.setattr(
        Tiling,
        "route",
        lambda *args, **kwargs: routed_dfs.append(original_route(*args, **kwargs))
        or routed_dfs[-1],
    )
    points = (CENTRE + np.random.default_rng(1).uniform(-0.1, 0.1, (4000, 2))).tolist()
    events_df = make_df(
        spark, [make_dropoff(n, 0, n, to=point) for n, point in enumerate(points)]
    )
    queries_df = make_df(
        spark,
        [(n, at(10 * n if n < 200 else 5000), *points[-n]) for n in range(400)],
        POINT_QUERIES,
    )
    nearest.nearest_so_far(queries_df, events_df, size=TINY_BLOCK_SIZE)
    assert routed_dfs[0].filter("query_id >= 200").count() == 0
    # The nearest of roughly 60 early drop-offs limits the search radius to about 6 of the 100 tiles.
    assert routed_dfs[0].count() < 6 * 200


def test_nearest_so_far_reports_only_strict_improvements_since_registration(spark):
    events = [
        make_dropoff(n, 0, n, to=point_km_north(km))
        for n, km in enumerate([0, 5, 7, 5, 3, 3, 1])
    ]
    result_df = nearest.nearest_so_far(
        make_df(spark, [(1, at(1), *CENTRE)], POINT_QUERIES), make_df(spark, events)
    )
    assert collect_sorted(result_df, "ride_id") == [(1,), (4,), (6,)]


@pytest.mark.parametrize(
    ("folder", "size"), [("sample_dir", BlockSize()), ("awkward_dir", TINY_BLOCK_SIZE)]
)
def test_approx_nearest_dropoff_exists_and_is_within_tolerance(
    spark, request, folder, size
):
    data_dir = request.getfixturevalue(folder)
    candidates_sql = f"""WITH {sql.RIDER_QUERIES}, {sql.PAIRS}
        SELECT query_id, ride_id, taxi_id, end_time, exact_km FROM pairs WHERE end_time >= registered_at
        QUALIFY exact_km <= min(exact_km) OVER (PARTITION BY query_id) * 1.000001 + 0.05"""
    within_tolerance = {
        tuple(row.values())
        for row in run_duckdb_query(data_dir, candidates_sql).to_pylist()
    }
    actual = collect_sorted(
        nearest.find_approx_nearest_dropoff(*_read_feeds(spark, data_dir), size=size)
    )
    assert [row[0] for row in actual] == sorted({row[0] for row in within_tolerance})
    assert set(actual) <= within_tolerance


def _brute_force_greedy_match(data_dir: str) -> list[tuple]:
    period = sql.period("end_time", 300)
    pairs_sql = f"""WITH {sql.RIDER_QUERIES}, {sql.PAIRS} SELECT km, query_id, taxi_id, {period} FROM pairs
        WHERE km <= 2 AND {period} = {sql.period("registered_at", 300)} ORDER BY ALL"""
    query_ids = run_duckdb_query(data_dir, f"WITH {sql.RIDER_QUERIES} FROM queries")[
        "query_id"
    ].to_pylist()
    matches, assigned_taxis = {}, defaultdict(set)
    for km, query_id, taxi_id, period in (
        row.values() for row in run_duckdb_query(data_dir, pairs_sql).to_pylist()
    ):
        if query_id not in matches and taxi_id not in assigned_taxis[period]:
            matches[query_id] = taxi_id, km
            assigned_taxis[period].add(taxi_id)
    return [
        (query_id, *matches.get(query_id, (None, None)))
        for query_id in sorted(query_ids)
    ]


def test_matching_equals_brute_force_greedy(spark, data_dir):
    assert collect_sorted(
        match_taxis(*_read_feeds(spark, data_dir))
    ) == _brute_force_greedy_match(data_dir)


def test_matching_is_exact_with_too_many_riders_to_broadcast(spark, sample_dir):
    matched_df = match_taxis(
        *_read_feeds(spark, sample_dir), size=BlockSize(most_queries=100)
    )
    assert collect_sorted(matched_df) == _brute_force_greedy_match(sample_dir)


def test_matching_is_exact_with_exhausted_shortlists_and_cross_task_conflicts(
    spark, awkward_dir
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        matches = collect_sorted(
            match_taxis(
                *_read_feeds(spark, awkward_dir),
                shortlist=7,
                size=BlockSize(most_offers=500),
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert matches == _brute_force_greedy_match(awkward_dir)


def test_matching_is_exact_when_clustered_riders_outnumber_taxis(spark, tmp_path):
    rng = np.random.default_rng(6)

    def generate_points(count: int, stddev: float) -> list:
        return (CENTRE + np.rint(rng.normal(0, stddev, (count, 2))) / 4096).tolist()

    riders = [
        (n, at(1), *point)
        for n, point in enumerate(generate_points(150, 3) + generate_points(250, 40))
    ]
    events = [
        make_dropoff(n, 0, 2, to=point, taxi=n % 330)
        for n, point in enumerate(generate_points(600, 40))
    ]
    write_rows(tmp_path / "point_queries.parquet", riders, POINT_QUERIES)
    write_rows(tmp_path / "ride_events.parquet", events)
    assert collect_sorted(
        match_taxis(*_read_feeds(spark, tmp_path), shortlist=3)
    ) == _brute_force_greedy_match(tmp_path)


def test_offer_count_scales_linearly_in_dense_cluster(spark, monkeypatch):
    original_replace = IterationCheckpoint.replace
    offer_counts = []
    peak_counts = []

    def replace_and_count(checkpoint, df):
        offer_counts.append(
            (checkpointed_df := original_replace(checkpoint, df)).count()
        )
        return checkpointed_df

    monkeypatch.setattr(IterationCheckpoint, "replace", replace_and_count)
    for size in (500, 1000):
        rider_points, taxi_points = (
            CENTRE + np.random.default_rng(0).normal(0, 0.001, (2, size, 2))
        ).tolist()
        riders_df = make_df(
            spark,
            [(n, at(1), *point) for n, point in enumerate(rider_points)],
            POINT_QUERIES,
        )
        match_taxis(
            riders_df,
            make_df(
                spark,
                [
                    make_dropoff(n, 0, 2, to=point, taxi=n)
                    for n, point in enumerate(taxi_points)
                ],
            ),
        )
        peak_counts.append(max(offer_counts))
    assert peak_counts[1] < 2.5 * peak_counts[0]


def test_matching_prefers_nearest_pair_even_if_rider_is_left_unmatched(spark):
    riders_df = make_df(
        spark, [(1, at(0), *point_km_north(-1.5)), (2, at(4), *CENTRE)], POINT_QUERIES
    )
    events_df = make_df(
        spark,
        [
            make_dropoff(1, 0, 1, taxi=10),
            make_dropoff(2, 0, 1, taxi=20, to=point_km_north(1)),
        ],
    )
    assert collect_sorted(match_taxis(riders_df, events_df)) == [
        (1, None, None),
        (2, 10, np.float32(0)),
    ]


def test_block_size_does_not_change_taxi_repositioning(spark, awkward_dir):
    repositioning_df = nearest.find_nearest_popular_place(
        read_feed(spark, awkward_dir, "ride_events"), size=TINY_BLOCK_SIZE
    )
    assert_same_rows(
        repositioning_df, run_duckdb_query(awkward_dir, TAXI_REPOSITIONING_SQL)
    )


def test_partner_search_avoids_all_pairs_on_hot_route(spark):
    rides_df = make_df(spark, [make_pickup(0, 0)]).withColumn(
        "ride_id", explode(sequence(lit(0), lit(99_999)))
    )
    partner_counts_df = (
        find_best_sharing_partners(rides_df)
        .groupBy("partner_ride_id", "gap_km")
        .count()
    )
    assert collect_sorted(partner_counts_df) == [(0, 0, 99_999), (1, 0, 1)]
