"""Track which shard of the ride topic delays each window, and count events published after the window closes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from hailgrid.functions.clock import (
    SlidingWindows,
    to_millis,
    period_index,
    shift_timestamp,
)
from hailgrid.operators.rides import filter_timed_events
from hailgrid.operators.skew import join_lookup
from hailgrid.operators.windows import ALLOWED_DELAY, explode_sliding_windows
from hailgrid.schemas import LONG, TIMESTAMP, make_schema
from hailgrid.sources.stored_table import ChangeLog, StoredTable
from hailgrid.sources.tables import write_batch
from hailgrid.sources.topics import Shards, Topic, message_shard
from hailgrid.streaming.ingest import read_decoded_topic, invalid_messages
from hailgrid.streaming.order import END, Order
from hailgrid.streaming.runtime import Batch, Run, Schedule, make_stateful_handler

# The publish time at which a shard's watermark first crossed a window end, and therefore all earlier window ends.
_SHARD_CROSSING_SCHEMA = make_schema(
    shard=LONG, window_end_ms=LONG, published_at=TIMESTAMP
)


def _get_first_crossings(passes: DataFrame) -> DataFrame:
    return passes.groupBy("shard", "window_end_ms").agg(
        F.min("published_at").alias("published_at")
    )


def _get_window_close_times(
    window_ends_df: DataFrame, passes: DataFrame, shards: Sequence[str]
) -> DataFrame:
    """Return ``closed_at`` and ``slowest_shard`` for windows whose end every shard's watermark has crossed."""
    shard_windows_df = window_ends_df.withColumn(
        "shard", explode(lit(list(shards)).cast("array<long>"))
    )
    latest_first = Window.partitionBy("shard").orderBy(desc("window_end_ms"))
    combined_df = passes.unionByName(shard_windows_df, allowMissingColumns=True)
    crossing_times_df = combined_df.withColumn(
        "passed_at", F.min("published_at").over(latest_first)
    ).filter("published_at IS NULL")
    slowest_shard = max_by("shard", struct("passed_at", bitwise_not("shard"))).alias(
        "slowest_shard"
    )
    close_aggs = (
        F.max("passed_at").alias("closed_at"),
        slowest_shard,
        count("passed_at").alias("passed"),
    )
    return (
        crossing_times_df.groupBy("window_end_ms")
        .agg(*close_aggs)
        .filter(col("passed") == len(shards))
        .drop("passed")
    )


def track_shard_progress(
    spark: SparkSession,
    topic: Topic,
    output: str,
    windows: SlidingWindows = SlidingWindows(),
    delay: timedelta = ALLOWED_DELAY,
    shards: Shards = (),
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Close a ride topic's windows using per-shard watermarks, and report the slowest shard for each window.

    A shard's watermark crosses a window end with its first event whose event time is at least ``delay`` past that
    end. A window closes once all shards have crossed it: those seen so far and those listed in ``shards``. Events
    published later are ``missed``; the rest are ``counted``. Appends to the ``windows`` table when a window closes or
    misses more events, and writes invalid messages to ``quarantine``.
    """
    run = Run(spark, output, schedule)
    crossing_log = ChangeLog(
        spark,
        f"{run.state}/passes",
        _SHARD_CROSSING_SCHEMA,
        "window_end_ms",
        _get_first_crossings,
    )
    crossed_start_ms = period_index(
        shift_timestamp("event_time", -windows.length - delay), windows.slide
    ) * to_millis(windows.slide)

    def process_batch(batch: Batch, open_windows_df: DataFrame) -> DataFrame:
        write_batch(invalid_messages(batch.rows), f"{output}/quarantine", batch.id)
        events_df = filter_timed_events(batch.rows.filter("is_valid")).withColumn(
            "shard", message_shard()
        )
        crossing_log.append(
            events_df.withColumn(
                "window_end_ms", crossed_start_ms + to_millis(windows.length)
            )
        )

        windowed_df = explode_sliding_windows(
            events_df, "event_time", windows
        ).withColumn("counted", lit(1))
        windowed_df = windowed_df.unionByName(open_windows_df, allowMissingColumns=True)
        close_times_df = _get_window_close_times(
            windowed_df.select("window_end_ms").distinct(),
            crossing_log.changes(),
            batch.feeds,
        )
        missed_count = count_if(col("published_at") > col("closed_at"))
        window_counts = join_lookup(
            windowed_df, close_times_df, ["window_end_ms"]
        ).groupBy(*close_times_df.columns)
        window_counts = batch.cache(
            window_counts.agg(
                (F.sum("counted") - missed_count).alias("counted"),
                missed_count.alias("missed"),
            )
        )
        is_closed = col("closed_at").isNotNull() | lit(batch.mark == END)
        write_batch(window_counts.filter(is_closed), f"{output}/windows", batch.id)
        return window_counts.filter(~is_closed)

    order = Order.merging(unix_micros("published_at"), message_shard(), shards)
    state_table = StoredTable(
        spark,
        f"{run.state}/open_windows",
        make_schema(window_end_ms=LONG, counted=LONG),
    )
    return run.start_in_order(
        read_decoded_topic(run, topic),
        order,
        make_stateful_handler(state_table, process_batch),
    )


def read_shard_progress(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per window reported by ``track_shard_progress``, with its counted and missed totals so far."""
    grouped_reports = spark.read.parquet(f"{output}/windows").groupBy(
        "window_end_ms", "closed_at", "slowest_shard"
    )
    return grouped_reports.agg(
        F.sum("counted").alias("counted"), F.sum("missed").alias("missed")
    )
