"""Streaming jobs that identify popular places from ride events."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from hailgrid.functions.clock import SlidingWindows
from hailgrid.functions.geo import CityGrid
from hailgrid.operators.places import (
    PLACE_KEY,
    POPULAR_THRESHOLD,
    count_on_time_events,
    popular_places,
    assign_windows,
)
from hailgrid.operators.windows import ALLOWED_DELAY, window_close_time
from hailgrid.schemas import BOOLEAN, INT, LONG, RIDE_EVENTS, make_schema
from hailgrid.sources.search_index import IndexingConfig, index_documents
from hailgrid.sources.stored_table import StoredTable
from hailgrid.sources.tables import stream_table, table_sink, write_batch
from hailgrid.sources.topics import Shards, Topic, message_shard
from hailgrid.streaming.ingest import read_decoded_topic, invalid_messages
from hailgrid.streaming.order import Order
from hailgrid.streaming.runtime import Batch, Run, Schedule, make_stateful_handler

_COUNT_SCHEMA = make_schema(cell=INT, is_start=BOOLEAN, window_end_ms=LONG, cnt=LONG)


def _make_window_close_handler(
    run: Run,
    city: CityGrid,
    windows: SlidingWindows,
    delay: timedelta,
    threshold: int,
    indexing: IndexingConfig,
) -> Callable[[Batch], None]:
    """Build a handler that counts events and emits popular places once the watermark is ``delay`` past a window's end.

    Spark's built-in watermark follows the fastest shard, so the job's own watermark closes these windows. Open
    windows are kept in a state table with a few rows per grid cell.
    """
    index = indexing.open(run.output)

    def close_windows(batch: Batch, state_df: DataFrame) -> DataFrame:
        counts = count_on_time_events(batch.rows, state_df, city, windows, delay)
        counts = batch.cache(
            counts.filter(~batch.before.has_reached(window_close_time(delay)))
        )
        is_closed = batch.has_reached(window_close_time(delay))
        places = write_batch(
            popular_places(counts.filter(is_closed), city, threshold),
            f"{run.output}/places",
            batch.id,
        )
        index.write(index_documents(places), batch.id)
        return counts.filter(~is_closed)

    return make_stateful_handler(
        StoredTable(run.spark, f"{run.state}/open_windows", _COUNT_SCHEMA),
        close_windows,
    )


def track_popular_places(
    spark: SparkSession,
    events: str,
    output: str,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
    delay: timedelta = ALLOWED_DELAY,
    threshold: int = POPULAR_THRESHOLD,
    indexing: IndexingConfig = IndexingConfig(),
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Emit each popular cell once, when its window closes.

    Any event can advance the watermark, and late events count only in windows that are still open. Appends to
    ``places`` and writes search documents to either a server or bulk files in ``documents``.
    """
    run = Run(spark, output, schedule)
    rides = stream_table(spark, events, RIDE_EVENTS, schedule.max_files)
    order = Order.closing("arrived_at", windows, delay, schedule.disorder)
    return run.start_in_order(
        rides,
        order,
        _make_window_close_handler(run, city, windows, delay, threshold, indexing),
    )


def track_popular_places_in_topic(
    spark: SparkSession,
    topic: Topic,
    output: str,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
    delay: timedelta = ALLOWED_DELAY,
    threshold: int = POPULAR_THRESHOLD,
    shards: Shards = (),
    indexing: IndexingConfig = IndexingConfig(),
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Consume a ride topic from the earliest offset and emit each popular cell once, when its window closes.

    Publish time is used as arrival time. A window closes once every shard seen so far or listed in ``shards`` has
    advanced past it. Writes the same outputs as ``track_popular_places`` and appends invalid messages to
    ``quarantine``.
    """
    run = Run(spark, output, schedule)
    close_windows = _make_window_close_handler(
        run, city, windows, delay, threshold, indexing
    )

    def process_batch(batch: Batch) -> None:
        write_batch(invalid_messages(batch.rows), f"{output}/quarantine", batch.id)
        close_windows(
            replace(
                batch,
                rows=batch.rows.filter("is_valid").withColumnRenamed(
                    "published_at", "arrived_at"
                ),
            )
        )

    order = Order.closing("published_at", windows, delay, schedule.disorder)
    return run.start_in_order(
        read_decoded_topic(run, topic),
        replace(order, feed=message_shard(), feeds=shards),
        process_batch,
    )


def index_ride_topic(
    spark: SparkSession,
    topic: Topic,
    output: str,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
    threshold: int = POPULAR_THRESHOLD,
    indexing: IndexingConfig = IndexingConfig(),
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Upsert one search document per popular place, counting every ride in a topic regardless of lateness.

    Use this for topics populated from unordered files. Windows never close: a place's document is
    overwritten whenever its count increases. Invalid messages are appended to ``quarantine``.
    """
    run = Run(spark, output, schedule)
    index = indexing.open(output)
    decoded = read_decoded_topic(run, topic)
    rides = decoded.filter("is_valid")
    quarantine = table_sink(invalid_messages(decoded), f"{output}/quarantine")
    rides = rides.withColumnRenamed("published_at", "arrived_at")
    counts = (
        assign_windows(rides, city, windows)
        .groupBy(*PLACE_KEY, "window_end_ms")
        .agg(count("*").alias("cnt"))
    )
    documents = index_documents(popular_places(counts, city, threshold))
    return run.start(
        documents.writeStream.outputMode("update").foreachBatch(index.write),
        quarantine=quarantine,
    )
