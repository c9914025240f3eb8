"""Tests that running aggregates, lookup joins and quantiles stay exact and well distributed under key skew."""

import statistics
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_micros, when

from hailgrid.operators.control import tag_control_status
from hailgrid.operators.quantiles import exact_median, exact_quantile
from hailgrid.operators.running import (
    SUM,
    running_best,
    running_reduce,
    with_prefix_aggregate,
    with_prefix_aggregate_as_of,
)
from hailgrid.operators.skew import join_lookup
from hailgrid.queries import feeds, fleet, nearest, travel_time
from hailgrid.schemas import DOUBLE, INT, LONG, STRING, make_schema
from tests.support import assert_same_rows, run_duckdb_query, make_df, collect_sorted

PAIRS_SCHEMA = make_schema(seq=LONG, key=STRING, amount=INT)
ITEMS_SCHEMA = make_schema(seq=LONG, token=STRING)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where 90% of rows have key 0, with AQE coalescing off so partition sizes are observable."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = when(col("id") % 10 > 0, 0).otherwise(col("id") % 1000)
    yield spark.range(20_000, numPartitions=16).withColumn("key", key)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _largest_partition_fraction(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_running_sum_returns_one_row_per_input(spark):
    pairs_df = make_df(
        spark,
        [(1, "odd", 1), (2, "even", 2), (3, "odd", 3), (4, "even", 4)],
        PAIRS_SCHEMA,
    )
    assert collect_sorted(
        running_reduce(pairs_df, ["key"], "seq", "amount"), "seq", "total"
    ) == [(1, 1), (2, 2), (3, 4), (4, 6)]


def test_running_best_emits_only_strictly_lower_values(spark):
    pairs_df = make_df(
        spark,
        [(seq, None, amount) for seq, amount in enumerate([5, 7, 5, 3, 3, None, 1])],
        PAIRS_SCHEMA,
    )
    result_df = running_best(pairs_df, ["key"], ["seq"], "amount")
    assert collect_sorted(result_df, "seq", "amount", "previous_best") == [
        (0, 5, None),
        (3, 3, 5),
        (6, 1, 3),
    ]


def test_prefix_aggregate_is_exact_and_balanced_with_hot_key(spark, skewed):
    initial_df = make_df(
        spark, [(0, 1000), (10, 7), (-1, 5)], make_schema(key=LONG, before=LONG)
    )
    result_df = with_prefix_aggregate(
        skewed, "before", col("id"), SUM, ["key"], ["id"], initial_df
    )
    window_spec = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combined_df = skewed.withColumn("before", col("id")).unionByName(
        initial_df, allowMissingColumns=True
    )
    expected_df = combined_df.withColumn(
        "before", F.sum("before").over(window_spec)
    ).dropna(subset="id")
    assert collect_sorted(result_df) == collect_sorted(expected_df)
    assert _largest_partition_fraction(result_df) < 0.35


def test_prefix_aggregate_partitions_ties_by_second_order_column(spark, skewed):
    df = skewed.withColumn(
        "first", when(col("id") % 4 > 0, 500).otherwise(col("id") % 997)
    )
    result_df = with_prefix_aggregate(
        df, "before", col("id"), SUM, ["key"], ["first", "id"]
    )
    window_spec = (
        Window.partitionBy("key")
        .orderBy("first", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted(result_df) == collect_sorted(
        df.withColumn("before", F.sum("id").over(window_spec))
    )
    assert _largest_partition_fraction(result_df) < 0.35


def test_as_of_aggregate_is_exact_and_balanced_with_duplicate_timestamps(spark, skewed):
    epoch_micros = when(col("id") % 4 > 0, 500).otherwise(col("id") % 997)
    df = skewed.select(
        "key",
        epoch_micros.alias("instant"),
        timestamp_micros(epoch_micros).alias("time"),
    )
    result_df = with_prefix_aggregate_as_of(df, "before", lit(1), SUM, ["key"], "time")
    window_spec = (
        Window.partitionBy("key")
        .orderBy("instant")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted(result_df) == collect_sorted(
        df.withColumn("before", F.sum(lit(1)).over(window_spec))
    )
    assert _largest_partition_fraction(result_df) < 0.35


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, nothing_fits_broadcast
):
    lookup_df = spark.range(0, 1000, 20).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    for how in ("left", "inner", "semi", "anti"):
        assert collect_sorted(
            join_lookup(skewed, lookup_df, ["key"], how)
        ) == collect_sorted(skewed.join(lookup_df, "key", how))
    assert _largest_partition_fraction(join_lookup(skewed, lookup_df, ["key"])) < 0.35


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (feeds.control_tag, feeds.CONTROL_TAG_SQL),
        (feeds.controlled_word_count, feeds.CONTROLLED_WORD_COUNT_SQL),
        (fleet.taxi_shifts, fleet.TAXI_SHIFTS_SQL),
        (nearest.query_distances, nearest.QUERY_DISTANCES_SQL),
        (travel_time.travel_time_fallback, travel_time.TRAVEL_TIME_FALLBACK_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_do_not_depend_on_broadcasting(
    spark, awkward_dir, nothing_fits_broadcast, query, statement
):
    assert_same_rows(
        query(spark, awkward_dir), run_duckdb_query(awkward_dir, statement)
    )


def test_control_token_applies_from_its_sequence_number_onward(spark):
    control_df = make_df(spark, [(2, "x"), (9, "x"), (1, None)], ITEMS_SCHEMA)
    data_df = make_df(spark, [(1, "x"), (2, "x"), (3, "X"), (4, None)], ITEMS_SCHEMA)
    assert collect_sorted(
        tag_control_status(control_df, data_df), "status", "seq", "message"
    ) == [
        ("accepted", 1, "accepted x"),
        ("accepted", 3, "accepted X"),
        ("accepted", 4, None),
        ("controlled", 2, "controlled: x"),
        ("listed", 1, None),
        ("listed", 2, "listed control: x"),
        ("listed", 9, "listed control: x"),
    ]


def test_medians_are_exact(spark):
    groups = {
        "one": [4],
        "even": [1, 2, 4, 9],
        "tied": [1, 3, 3, 3, 8, 9],
        "hot": [n * n % 977 for n in range(3000)],
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("one", None), ("no", None)]
    medians_df = exact_median(
        make_df(spark, rows, make_schema(key=STRING, x=DOUBLE)), ["key"], "x", "median"
    )
    assert dict(collect_sorted(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize(
    ("size", "expected"), [(0, None), (1, 1), (10, 8), (11, 9), (35, 28)]
)
def test_exact_quantile_returns_80th_percentile(spark, size, expected):
    assert (
        exact_quantile(spark.range(1, size + 1), col("id"), Fraction(4, 5)) == expected
    )
