"""Greedy nearest-first matching of taxis to rider queries, assigning each taxi at most once per period."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from hailgrid.functions.clock import (
    MICROSECOND,
    to_micros,
    period_start,
    shift_timestamp,
)
from hailgrid.operators.nearest import filter_valid_queries
from hailgrid.operators.rides import dropoffs
from hailgrid.operators.running import SUM, with_prefix_aggregate
from hailgrid.operators.skew import LookupTable, join_lookup
from hailgrid.operators.spatial.blocks import BlockSize
from hailgrid.operators.spatial.search import find_nearest_taxis
from hailgrid.workspace import IterationCheckpoint, materialize

_LOCATION_KEY = ("period", "lon", "lat")
_OFFER_KEY = ("period", "query_id", "taxi_id")
_EXPANSION_FACTOR = 3


def match_taxis(
    queries: DataFrame,
    events: DataFrame,
    period: timedelta = timedelta(minutes=5),
    reach_km: float = 2.0,
    shortlist: int = 12,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the assigned ``taxi_id`` and its distance ``km`` for each query, or nulls if unmatched.

    A query and a drop-off in the same ``period`` within ``reach_km`` form a candidate pair. The result is equivalent
    to sorting all pairs by distance, query and taxi, and accepting each whose query and taxi are still unmatched.

    To avoid generating all pairs, each rider is offered only ``shortlist`` taxis. A rider who exhausts the list gets
    a longer one, of the taxis still available at that point, and the period is rematched. The result is exact once
    no rider has exhausted their list.
    """
    riders = filter_valid_queries(queries).withColumn(
        "period", period_start("registered_at", period)
    )
    riders = riders.select("query_id", *_LOCATION_KEY)
    sites = dropoffs(events).select(
        "taxi_id", "lon", "lat", period_start("time", period).alias("period")
    )
    build_offers = partial(_build_offers, period=period, reach_km=reach_km, size=size)

    available_sites = sites.withColumn("taken_km", lit(None).cast("float"))
    offers = build_offers(
        riders.withColumn("lost_km", lit(0.0)), available_sites, shortlist
    )
    final_matches = []
    checkpoint = IterationCheckpoint(queries.sparkSession)
    rider_count = riders.count()
    while True:
        offers = checkpoint.replace(offers)
        matches = _match_greedily(offers, size.most_offers)
        unmatched_last_offers = offers.filter("ends_list").join(
            matches, "query_id", "anti"
        )
        exhausted_riders = LookupTable(
            unmatched_last_offers.select(
                "query_id", *_LOCATION_KEY, col("km").alias("lost_km")
            ),
            ["query_id"],
        )
        if not exhausted_riders.row_count:
            break
        pending_periods = LookupTable(
            exhausted_riders.rows.select("period").distinct(), ["period"]
        )
        final_matches.append(pending_periods.join(matches, "anti"))
        matched_taxis = pending_periods.join(matches, "semi").select(
            "period", "taxi_id", col("km").alias("taken_km")
        )
        sites = materialize(pending_periods.join(sites, "semi"))
        shortlist = min(shortlist * _EXPANSION_FACTOR, rider_count)
        retained_offers = exhausted_riders.join(
            pending_periods.join(offers, "semi"), "anti"
        )
        offers = retained_offers.unionByName(
            build_offers(
                exhausted_riders.rows,
                join_lookup(sites, matched_taxis, ["period", "taxi_id"]),
                shortlist,
            )
        )
    assignments = reduce(DataFrame.unionByName, final_matches, matches).select(
        "query_id", "taxi_id", "km"
    )
    return riders.select("query_id").join(assignments, "query_id", "left")


def _build_offers(
    riders: DataFrame,
    sites: DataFrame,
    shortlist: int,
    period: timedelta,
    reach_km: float,
    size: BlockSize,
) -> DataFrame:
    """Return up to ``shortlist`` candidate taxis per rider, flagging the last offer of a full list as ``ends_list``.

    A rider rejected by every taxi up to ``lost_km`` cannot get one already matched at a smaller ``taken_km``. To
    exclude those taxis, distances from 0 to ``reach_km`` are mapped to timestamps within the period: a taxi is
    available until the timestamp for ``taken_km``, and a rider queries at the timestamp for ``lost_km``.

    Riders at the same location rank taxis identically and are matched in order, so a rider with n others ``ahead``
    cannot get any of the n nearest. One search runs per location, and each rider gets a slice of the result.
    """

    def distance_to_timestamp(km: Column) -> Column:
        fraction = least(try_divide(km, lit(reach_km)), lit(1.0))
        return timestamp_micros(
            unix_micros("period") + floor(fraction * to_micros(period - MICROSECOND))
        )

    riders = materialize(
        with_prefix_aggregate(
            riders, "ahead", lit(1), SUM, _LOCATION_KEY, ["query_id"]
        ).fillna({"ahead": 0})
    )
    rank = col("rank")
    last_rank = col("ahead") + shortlist
    locations = riders.groupBy(*_LOCATION_KEY).agg(
        F.min("query_id").alias("query_id"),
        F.max(last_rank).alias("k"),
        distance_to_timestamp(F.min("lost_km")).alias("time"),
    )
    until = shift_timestamp(distance_to_timestamp(col("taken_km")), MICROSECOND)
    sites = sites.select(
        "taxi_id", "lon", "lat", col("period").alias("since"), until.alias("until")
    )
    rider_offsets = sequence(greatest(rank - shortlist, lit(0)), rank - 1)
    return (
        find_nearest_taxis(
            locations.withColumn("reach_km", lit(reach_km)),
            sites,
            ["taxi_id"],
            period,
            size,
        )
        .join(locations, "query_id")
        .select(
            *_LOCATION_KEY,
            "taxi_id",
            "km",
            "rank",
            explode(rider_offsets).alias("ahead"),
        )
        .join(riders, [*_LOCATION_KEY, "ahead"])
        .select(
            *_LOCATION_KEY,
            "query_id",
            "taxi_id",
            "km",
            (rank == last_rank).alias("ends_list"),
        )
    )


def _match_greedily(offers: DataFrame, max_offers: int) -> DataFrame:
    """Return the offers accepted by greedy nearest-first matching.

    A period with more than ``max_offers`` is range-partitioned by rider, and each partition is matched
    independently. Adding riders can only improve a taxi's best match, so when two partitions match the same taxi,
    every offer ranked after the better match can be pruned. Periods with conflicts are rematched without those offers.
    """

    def match_partitions(partitioned: DataFrame) -> DataFrame:
        sorted_offers = partitioned.sortWithinPartitions(
            "period", "km", "query_id", "taxi_id"
        )
        return materialize(sorted_offers.mapInArrow(_match_batches, partitioned.schema))

    sort_key = struct("km", "query_id")
    final_matches = []
    checkpoint = IterationCheckpoint(offers.sparkSession)
    while True:
        skewed_periods = LookupTable(
            offers.groupBy("period").count().filter(col("count") > max_offers),
            ["period"],
        )
        final_matches.append(
            match_partitions(skewed_periods.join(offers, "anti").repartition("period"))
        )
        if not skewed_periods.row_count:
            return reduce(DataFrame.unionByName, final_matches)
        num_partitions = skewed_periods.rows.agg(
            ceil(F.sum("count") / max_offers)
        ).first()[0]
        local_matches = match_partitions(
            skewed_periods.join(offers, "semi").repartitionByRange(
                num_partitions, *_LOCATION_KEY, "query_id"
            )
        )
        best_matches = local_matches.groupBy("period", "taxi_id").agg(
            F.min(sort_key).alias("bar"), count("*").alias("claims")
        )
        conflict_periods = LookupTable(
            best_matches.filter("claims > 1").select("period").distinct(), ["period"]
        )
        final_matches.append(conflict_periods.join(local_matches, "anti"))
        pending_offers = join_lookup(
            conflict_periods.join(offers, "semi"), best_matches, ["period", "taxi_id"]
        )
        valid_offers = pending_offers.filter(
            col("bar").isNull() | (sort_key <= col("bar"))
        )
        offers = checkpoint.replace(valid_offers.select(*offers.columns))


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match complete periods from sorted batches, buffering a period that may continue in the next batch."""
    buffered = []
    for batch in batches:
        if last_period_offset := batch["period"].cast(pa.int64()).to_numpy().argmax():
            yield _run_deferred_acceptance(
                pa.concat_batches([*buffered, batch[:last_period_offset]])
            )
            buffered = []
        buffered.append(batch[last_period_offset:])
    if buffered:
        yield _run_deferred_acceptance(pa.concat_batches(buffered))


def _run_deferred_acceptance(offers: pa.RecordBatch) -> pa.RecordBatch:
    """Run vectorized Gale-Shapley: all unmatched riders propose at once, and each taxi keeps its best proposal so far.

    Both sides rank by row order, so the stable matching is unique and equals the greedy nearest-first matching.
    """
    period, query, taxi = (
        offers[name].dictionary_encode().indices.to_numpy() for name in _OFFER_KEY
    )
    taxi = np.unique(period.astype(np.int64) << 32 | taxi, return_inverse=True)[1]
    by_rider = query.argsort(kind="stable")
    sentinel = len(offers)
    has_next = query[by_rider[1:]] == query[by_rider[:-1]]
    next_offer = np.full(len(offers), sentinel)
    best_offer = np.full(taxi.max() + 1, sentinel)
    next_offer[by_rider[:-1][has_next]] = by_rider[1:][has_next]

    proposals = by_rider[np.append(True, ~has_next)]
    while len(proposals := proposals[proposals < sentinel]):
        candidates = np.union1d(proposals, best_offer[taxi[proposals]])
        np.minimum.at(best_offer, taxi[proposals], proposals)
        candidates = candidates[candidates < sentinel]
        proposals = next_offer[candidates[best_offer[taxi[candidates]] != candidates]]
    return offers.take(best_offer[best_offer < sentinel])
