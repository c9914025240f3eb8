"""Tests that approximate results stay within their error bounds, even when inputs exceed sketch capacity."""

import math

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_add,
    when,
)

from hailgrid.operators import sketches
from hailgrid.queries import definitions as sql
from hailgrid.queries import feeds, fleet, travel_time
from tests.support import make_dropoff, run_duckdb_query, make_df, collect_sorted


def _query_rows_by_key(data_dir: str, statement: str) -> dict[tuple, tuple]:
    rows = (
        tuple(row.values()) for row in run_duckdb_query(data_dir, statement).to_pylist()
    )
    return {row[:2]: row[2:] for row in rows}


def _generate_rides_df(spark, num_rows: int):
    row_numbers = explode(sequence(lit(1), lit(num_rows)))
    return (
        make_df(spark, [make_dropoff(0, 0, 1)])
        .withColumn("n", row_numbers)
        .repartition(5)
    )


def test_distinct_taxi_count_is_exact_for_small_fleet(spark, data_dir):
    exact_sql = f"""WITH {sql.CITY_EVENTS} SELECT {sql.utc_day("event_time")} AS day, block, count(*) AS events,
        count(DISTINCT taxi_id) AS taxis FROM city_events GROUP BY CUBE (day, block)"""
    estimates = collect_sorted(fleet.approx_distinct_taxis(spark, data_dir))
    assert {row[:2]: row[2:] for row in estimates} == _query_rows_by_key(
        data_dir, exact_sql
    )


def test_distinct_taxi_count_for_large_fleet_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    rides_df = _generate_rides_df(spark, 60_000).withColumn(
        "taxi_id", col("n").cast("long")
    )
    estimates, estimates_with_duplicates = (
        collect_sorted(sketches.distinct_taxis(df), "taxis")
        for df in (rides_df, rides_df.union(rides_df).coalesce(3))
    )
    assert estimates == estimates_with_duplicates
    assert all(abs(taxi_count - 60_000) < 3_000 for (taxi_count,) in estimates)


def _assert_quantile_ranks_close(estimates: tuple, sorted_values: list) -> None:
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = math.floor((quantile - 0.001) * len(sorted_values))
        max_rank = math.ceil((quantile + 0.001) * len(sorted_values))
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[max_rank - 1]
        )


def test_trip_time_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""WITH {sql.CITY_RIDES} SELECT block, hour(start_time AT TIME ZONE 'UTC'), count(*),
        list(minutes ORDER BY minutes) FROM trips WHERE minutes > 0 GROUP BY ALL"""
    groups = _query_rows_by_key(data_dir, exact_sql)
    estimates = collect_sorted(travel_time.approx_trip_time_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, trip_count) for key, (trip_count, _) in groups.items()
    )
    for row in estimates:
        _assert_quantile_ranks_close(row[3:], groups[row[:2]][1])


def test_trip_time_quantiles_for_large_group(spark):
    rides_df = _generate_rides_df(spark, 60_000).withColumn(
        "end_time", timestamp_add("SECOND", col("n"), "start_time")
    )
    [row] = collect_sorted(sketches.trip_time_quantiles(rides_df))
    _assert_quantile_ranks_close(row[3:], [n / 60 for n in range(1, 60_001)])


def _assert_frequent_items(
    estimates: dict, exact_counts: dict, support_denominator: int
) -> None:
    threshold = sum(exact_counts.values()) / support_denominator
    assert {
        item for item, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    assert all(
        exact_counts[item] >= threshold / 2
        and abs(count - exact_counts[item]) <= threshold / 4
        for item, count in estimates.items()
    )


def test_frequent_routes(spark, data_dir):
    routes = _query_rows_by_key(
        data_dir,
        f"WITH {sql.CITY_RIDES} SELECT from_cell, cell, count(*) FROM trips GROUP BY ALL",
    )
    exact_counts = {route: trip_count for route, (trip_count,) in routes.items()}
    estimates = collect_sorted(fleet.approx_frequent_routes(spark, data_dir))
    assert {row[3] for row in estimates} == {sum(exact_counts.values())}
    _assert_frequent_items({row[:2]: row[2] for row in estimates}, exact_counts, 2000)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item = when(col("id") % 2 == 0, -col("id")).otherwise(
        floor(sqrt(pmod(F.hash("id"), 3000)))
    )
    items_df = spark.range(100_000).select(item.alias("item"))
    estimates = dict(
        collect_sorted(
            sketches.frequent_items(items_df, col("item"), 100), "item", "cnt"
        )
    )
    assert 0 < len(estimates) < 55
    _assert_frequent_items(
        estimates, dict(collect_sorted(items_df.groupBy("item").count())), 100
    )


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    control_tokens = set(
        run_duckdb_query(data_dir, "FROM control_items")["token"].to_pylist()
    ) - {None}
    screened_rows = collect_sorted(feeds.approx_control_screen(spark, data_dir))
    assert [row[0] for row in screened_rows] == sorted(
        run_duckdb_query(data_dir, "FROM data_items")["seq"].to_pylist()
    )
    assert all(
        maybe_listed is True
        for _, token, maybe_listed in screened_rows
        if token in control_tokens
    )
    assert all(
        maybe_listed is False
        for _, token, maybe_listed in screened_rows
        if token is None
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    items_df = spark.range(100_000).select(
        col("id").alias("seq"), col("id").cast("string").alias("token")
    )
    flagged_df = sketches.screen_tokens(
        items_df, sketches.build_bloom_filter(items_df.filter("seq < 50000"))
    ).filter("maybe_listed")
    assert flagged_df.filter("seq < 50000").count() == 50_000
    assert flagged_df.filter("seq >= 50000").count() < 150
