"""Streaming jobs that match dynamically registered point queries against ride events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from hailgrid.functions.clock import QUARTER_HOUR, shift_timestamp
from hailgrid.operators.nearest import (
    find_nearest_arrival,
    nearest_so_far,
    compute_query_distances,
    filter_valid_queries,
)
from hailgrid.schemas import (
    FLOAT,
    LONG,
    POINT_QUERIES,
    QUERY_LINES,
    RIDE_EVENTS,
    TIMESTAMP,
    make_schema,
)
from hailgrid.sources.query_lines import parse_query_lines, read_query_lines
from hailgrid.sources.stored_table import StoredTable
from hailgrid.sources.tables import file_stream, stream_table, write_batch
from hailgrid.streaming.order import Order
from hailgrid.streaming.runtime import (
    Batch,
    Run,
    Schedule,
    make_stateful_handler,
    union_feeds,
    select_feed,
)
from hailgrid.workspace import materialize

_BEST_DROPOFF_SCHEMA = make_schema(
    km=FLOAT, arrived_at=TIMESTAMP, ride_id=LONG, taxi_id=LONG
)


def _union_rides_and_queries(
    run: Run, events: str, queries: DataFrame
) -> tuple[DataFrame, Order]:
    rides = stream_table(run.spark, events, RIDE_EVENTS, run.schedule.max_files)
    rides = rides.drop("start_time", "start_lon", "start_lat")
    return union_feeds(
        ride=(rides, unix_micros("arrived_at")),
        query=(queries, unix_micros("registered_at")),
    )


def report_nearest_taxis(
    spark: SparkSession,
    events: str,
    query_lines: str,
    output: str,
    plain_text: bool = False,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Emit a report for each user-entered query whenever a closer drop-off arrives.

    Queries are streamed from a table or ``plain_text`` files and never expire. A drop-off is reported once both
    feeds have advanced past it. Appends results to ``reports`` and invalid query lines to ``quarantine``.
    """
    run = Run(spark, output, schedule)

    def write_reports(batch: Batch, state_df: DataFrame) -> DataFrame:
        new_queries = select_feed(batch.rows, "query")
        write_batch(
            new_queries.filter("NOT is_valid").select(*QUERY_LINES.names),
            f"{output}/quarantine",
            batch.id,
        )
        queries = (
            new_queries.filter("is_valid")
            .select(*POINT_QUERIES.names)
            .unionByName(state_df, allowMissingColumns=True)
        )
        reports = nearest_so_far(
            batch.cache(queries), select_feed(batch.rows, "ride"), "arrived_at"
        )
        reports = write_batch(
            reports.withColumnRenamed("event_time", "arrived_at"),
            f"{output}/reports",
            batch.id,
        )
        joined = queries.join(
            reports.groupBy("query_id").agg(F.min("km").alias("km")), "query_id", "left"
        )
        return joined.withColumn("best_km", least("best_km", "km"))

    lines = parse_query_lines(
        read_query_lines(
            file_stream(spark, schedule.max_files), query_lines, plain_text
        )
    )
    state_table = StoredTable(
        spark,
        f"{run.state}/standing_queries",
        make_schema(POINT_QUERIES, best_km=FLOAT),
    )
    return run.start_in_order(
        *_union_rides_and_queries(run, events, lines),
        make_stateful_handler(state_table, write_reports),
    )


def report_query_distances(
    spark: SparkSession,
    events: str,
    query_lines: str,
    output: str,
    plain_text: bool = False,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Compute the distance from each drop-off to every query registered by its end time. Appends to ``distances``.

    Queries are reloaded for every micro-batch, so they can be added or removed while the job runs.
    """

    def write_distances(rides: DataFrame, batch_id: int) -> None:
        queries = parse_query_lines(
            read_query_lines(spark.read, query_lines, plain_text)
        )
        write_batch(
            compute_query_distances(queries, rides), f"{output}/distances", batch_id
        )

    feed = stream_table(spark, events, RIDE_EVENTS, schedule.max_files)
    return Run(spark, output, schedule).start(
        feed.writeStream.foreachBatch(write_distances)
    )


def answer_rider_queries(
    spark: SparkSession,
    events: str,
    point_queries: str,
    output: str,
    open_for: timedelta = QUARTER_HOUR,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Answer each rider query with the nearest drop-off that arrives within ``open_for`` after registration.

    Appends one row per query to ``answers``, with nulls if no drop-off arrived. Closed queries are evicted from state.
    """
    run = Run(spark, output, schedule)

    def write_answers(batch: Batch, state_df: DataFrame) -> DataFrame:
        queries = filter_valid_queries(select_feed(batch.rows, "query")).unionByName(
            state_df, allowMissingColumns=True
        )
        nearest = find_nearest_arrival(
            queries, select_feed(batch.rows, "ride"), open_for
        )
        nearest = nearest.select(
            "query_id", struct(*_BEST_DROPOFF_SCHEMA.names).alias("found")
        )
        is_closed = batch.has_reached(shift_timestamp("registered_at", open_for))
        updated = materialize(
            queries.join(nearest, "query_id", "left").withColumn(
                "best", least("best", "found")
            )
        )
        answers = updated.filter(is_closed).select(
            "query_id", "best.taxi_id", "best.ride_id", "best.km"
        )
        write_batch(answers, f"{output}/answers", batch.id)
        return updated.filter(~is_closed)

    query_feed = stream_table(spark, point_queries, POINT_QUERIES, schedule.max_files)
    state_table = StoredTable(
        spark,
        f"{run.state}/open_queries",
        make_schema(POINT_QUERIES, best=_BEST_DROPOFF_SCHEMA),
    )
    return run.start_in_order(
        *_union_rides_and_queries(run, events, query_feed),
        make_stateful_handler(state_table, write_answers),
    )
