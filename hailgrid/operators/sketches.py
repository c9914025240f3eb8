"""Approximate queries using fixed-size sketches that are built per partition and then merged."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from hailgrid.functions import floor_div
from hailgrid.functions.clock import hour_of_day, utc_day
from hailgrid.functions.geo import CityGrid
from hailgrid.operators.rides import city_events, city_trips
from hailgrid.operators.skew import join_lookup
from hailgrid.operators.summaries import frequent_items_sketch, row_count, summarize


def distinct_taxis(
    events: DataFrame, city: CityGrid = CityGrid(), precision: int = 13
) -> DataFrame:
    """Count events and approximate distinct ``taxis`` per day and block. Total rows have a null day, block or both.

    Theta sketches are exact up to ``2 ** precision`` taxis, with about 1.1% error beyond that by default. Totals
    are computed by merging the per-day, per-block sketches, so the events are scanned once.
    """
    day = utc_day("event_time").alias("event_day")
    block = city.blocks.locate("lon", "lat").alias("block")
    estimate = theta_sketch_estimate(theta_union_agg("sketch", precision))
    return (
        city_events(events, city)
        .groupBy(day, block)
        .agg(
            count("*").alias("events"),
            theta_sketch_agg("taxi_id", precision).alias("sketch"),
        )
        .cube("event_day", "block")
        .agg(F.sum("events").alias("events"), estimate.alias("taxis"))
    )


def trip_time_quantiles(
    events: DataFrame, city: CityGrid = CityGrid(), rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive trip durations per destination block and hour of day."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "minutes", list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return (
        city_trips(events, city)
        .filter(col("minutes") > 0)
        .groupBy(
            col("to_block").alias("block"),
            hour_of_day("start_time").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("trips"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities))
        )
    )


def frequent_items(df: DataFrame, item: Column, inverse_support: int) -> DataFrame:
    """Return the frequent items of a table or stream as ``item``, estimated ``cnt`` and exact ``total``.

    Every item with a frequency of at least ``1 / inverse_support`` is reported, and none below half that threshold.
    The count error is at most a sixth of the threshold.
    """
    if df.isStreaming:
        # A streaming query allows only one aggregation, so this sketch is its entire state.
        top_k = call_function(
            "approx_top_k", item, lit(2 * inverse_support), lit(16 * inverse_support)
        )
        summary = df.agg(top_k.alias("top"), count("*").alias("total"))
    else:
        summary = summarize(
            df, top=frequent_items_sketch(item, 2 * inverse_support), total=row_count()
        )
    item_counts = summary.select(inline("top"), "total")
    return item_counts.filter(
        col("count") >= 0.75 * col("total") / inverse_support
    ).withColumnRenamed("count", "cnt")


def frequent_routes(
    events: DataFrame, city: CityGrid = CityGrid(), inverse_support: int = 2000
) -> DataFrame:
    """Find cell-to-cell routes with at least ``1 / inverse_support`` of trips, without shuffling a row per route."""
    num_cells = city.cells.size
    route_id = col("from_cell").cast("long") * num_cells + col("to_cell")
    return frequent_items(city_trips(events, city), route_id, inverse_support).select(
        floor_div("item", num_cells).cast("int").alias("from_cell"),
        (col("item") % num_cells).cast("int").alias("to_cell"),
        col("cnt").alias("trips"),
        "total",
    )


def _bloom_slot(num_slots: int) -> Column:
    return pmod(xxhash64("token"), num_slots)


def _bloom_bitmask() -> Column:
    """Return a 64-bit mask with up to eight bits set, chosen by a second hash of the token."""
    bit_positions = (
        shiftright(xxhash64(lit(1), "token"), 6 * i).bitwiseAND(63).cast("int")
        for i in range(8)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )


def build_bloom_filter(control_df: DataFrame, bits_per_token: int = 24) -> DataFrame:
    """Build a blocked Bloom filter of the control tokens, as a table of ``slot``, ``bits`` and the number of ``slots``.

    Because the filter is a table, it is built by an aggregation and has no size limit. At 24 bits per token the
    false positive rate is about 0.1%.
    """
    tokens = control_df.filter(col("token").isNotNull())
    num_slots = (
        tokens.agg(approx_count_distinct("token")).first()[0] * bits_per_token // 64 + 1
    )
    bloom_filter = tokens.groupBy(_bloom_slot(num_slots).alias("slot")).agg(
        bit_or(_bloom_bitmask()).alias("bits")
    )
    return bloom_filter.withColumn("slots", lit(num_slots).cast("long"))


def screen_tokens(data_df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Test each row's token against the Bloom filter, returning ``maybe_listed``. There are no false negatives."""
    num_slots = bloom_filter.agg(F.max("slots")).first()[0] or 1
    probes = data_df.select(
        "seq",
        "token",
        _bloom_slot(num_slots).alias("slot"),
        _bloom_bitmask().alias("wanted"),
    )
    all_bits_set = col("bits").bitwiseAND(col("wanted")).eqNullSafe(col("wanted"))
    joined_df = join_lookup(probes, bloom_filter.select("slot", "bits"), ["slot"])
    return joined_df.select(
        "seq", "token", (col("token").isNotNull() & all_bits_set).alias("maybe_listed")
    )
