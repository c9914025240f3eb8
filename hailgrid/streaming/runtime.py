"""Start streaming jobs and deliver their micro-batches in order.

A job stores state in one of three places:

* Spark's state store, for running aggregates per key (``totals``) and windows closed by a watermark.
* A ``StoredTable`` (``make_stateful_handler``), for active state that every micro-batch reads in full.
* A ``ChangeLog``, for a growing table with few changes per micro-batch.

All three aggregate before shuffling, so a hot key never routes an entire micro-batch through one task.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    struct,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hailgrid.functions import ColumnOrName
from hailgrid.functions.clock import (
    MICROSECOND,
    MINUTE,
    max_timestamp,
    to_millis,
    shift_timestamp,
)
from hailgrid.schemas import LONG, TIMESTAMP, make_schema
from hailgrid.sources.stored_table import ChangeLog, StoredTable
from hailgrid.sources.tables import stream_table, write_batch
from hailgrid.streaming.order import END, START, Order, Progress, is_below_watermark
from hailgrid.workspace import Folder, cached


class StopCondition(Enum):
    STOPPED = "stopped"
    """Keep running. The job returns its queries while they run."""
    CAUGHT_UP = "caught-up"
    """Process what has landed, then return. Open windows stay open for the next run."""
    END_OF_INPUT = "end-of-input"
    """Process what has landed, then close everything that is still open, for good."""


@dataclass(frozen=True)
class Schedule:
    """Runtime settings for a streaming job.

    ``state`` is the directory for offsets and state, by default ``<output>/state``. ``max_files`` (per directory) and
    ``max_messages`` (Kafka) limit the micro-batch size, and ``interval`` is the trigger interval of a live run.
    ``disorder`` is the tolerance for rows delivered out of arrival order; windows are emitted that much later, with
    the same counts. A feed or shard with no new rows for ``idle`` no longer holds back the watermark.

    Late rows (see ``order``) fail the job before it writes anything. With ``accept_late``, they are copied to the
    ``late`` table and processed on a best-effort basis.
    """

    until: StopCondition = StopCondition.STOPPED
    state: str | None = None
    max_files: int | None = None
    max_messages: int | None = None
    interval: timedelta = timedelta(seconds=1)
    disorder: timedelta = timedelta(0)
    idle: timedelta = MINUTE
    accept_late: bool = False


class LateRowsError(RuntimeError):
    """Raised when rows arrive too late to be included in results the job has already written."""


@dataclass(frozen=True)
class Batch:
    """The ``rows`` ready for processing, with the job's watermark before and after them.

    ``totals`` is the output of the job's streaming aggregation, and ``feeds`` lists the feeds or shards known so far.
    ``cache`` persists a DataFrame until the micro-batch completes.
    """

    id: int
    rows: DataFrame
    totals: DataFrame | None
    feeds: Sequence[str]
    previous_mark: int
    mark: int
    cache: Callable[[DataFrame], DataFrame]

    @property
    def before(self) -> "Batch":
        return replace(self, mark=self.previous_mark)

    def has_reached(self, time: ColumnOrName) -> Column:
        """Return whether all rows that arrived before ``time`` have been released for processing."""
        return is_below_watermark(
            unix_micros(shift_timestamp(time, -MICROSECOND)), self.mark
        )


class Run:
    """One run of a streaming job."""

    def __init__(self, spark: SparkSession, output: str, schedule: Schedule):
        self.spark = spark
        self.output = output
        self.schedule = schedule
        self.state = schedule.state or f"{output}/state"
        self._end_marker: DataFrame | None = None
        # Without a checkpoint, batch IDs restart at 0, so new batches would be mistaken for replays of existing ones.
        if "checkpoints" not in Folder(spark, self.state) and set(
            Folder(spark, output).names()
        ) - {"state"}:
            raise ValueError(
                f"{output} is not empty, but {self.state} holds no state to resume from"
            )

    def end_marker(self) -> DataFrame:
        """Return a stream that emits one sentinel row at end of input, with the maximum timestamp as ``ended_at``."""
        if self._end_marker is None:
            Folder(self.spark, f"{self.state}/end_of_input").create()
            self._end_marker = stream_table(
                self.spark,
                f"{self.state}/end_of_input",
                make_schema(ended_at=TIMESTAMP),
            )
        return self._end_marker

    def start(
        self, main_writer: DataStreamWriter, **extra_writers: DataStreamWriter
    ) -> list[StreamingQuery]:
        """Start the job's queries, each with its own checkpoint, and await termination unless the run is live."""
        writers = {"main": main_writer, **extra_writers}
        queries = []
        if (
            self.schedule.until is StopCondition.END_OF_INPUT
            and self._end_marker is not None
        ):
            if self.schedule.max_files or self.schedule.max_messages:
                # The backlog spans several micro-batches. Drain it first so the end marker is processed last.
                queries = self._start(writers)
            marker_df = self.spark.range(1, numPartitions=1).select(
                max_timestamp().alias("ended_at")
            )
            marker_df.write.mode("append").parquet(f"{self.state}/end_of_input")
        return queries + self._start(writers)

    def start_in_order(
        self,
        rows: DataFrame,
        order: Order,
        handler: Callable[[Batch], object],
        totals: DataFrame | None = None,
        output_mode: str = "update",
    ) -> list[StreamingQuery]:
        """Call ``handler`` for each micro-batch of ``rows`` after validating it against ``order``.

        ``totals`` is a streaming aggregation of the same input. In update mode, a batch receives running totals
        (including its own rows) only for the keys it contains, so its cost does not grow with all keys seen so far.
        """
        sequencer = _Sequencer(self, rows, order)
        streams = [sequencer.placed]
        streams += [self.end_marker()] if order.closes else []
        streams += (
            [] if totals is None else [totals.select(struct("*").alias("totals"))]
        )
        writer = _union_streams(streams).writeStream.outputMode(output_mode)
        return self.start(
            writer.foreachBatch(
                lambda batch_df, batch_id: sequencer.step(batch_df, batch_id, handler)
            )
        )

    def _start(self, writers: dict[str, DataStreamWriter]) -> list[StreamingQuery]:
        is_live = self.schedule.until is StopCondition.STOPPED
        interval = f"{to_millis(self.schedule.interval)} milliseconds"
        trigger = {"processingTime": interval} if is_live else {"availableNow": True}
        queries = [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.state}/checkpoints/{name}")
            .start()
            for name, writer in writers.items()
        ]
        if not is_live:
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()
        return queries


class _Sequencer:
    """Advances the watermark, rejects late rows and buffers early ones. The watermark is saved with the buffer."""

    def __init__(self, run: Run, rows: DataFrame, order: Order):
        self._run, self._order = run, order
        self._held = ChangeLog(
            run.spark,
            f"{run.state}/held_back",
            make_schema(row=rows.schema, position=LONG),
            "position",
        )
        feed = lit("input") if order.feed is None else order.feed.cast("string")
        # Spark logs each micro-batch's timestamp, so idle feed detection is deterministic on replay.
        now = unix_micros(current_timestamp())
        position = coalesce(order.position, lit(START))
        self.placed = rows.select(struct("*"), position, feed, now).toDF(
            "row", "position", "feed", "now"
        )

    def step(
        self, batch_df: DataFrame, batch_id: int, handler: Callable[[Batch], object]
    ) -> None:
        with ExitStack() as cache_stack:

            def cache(rows: DataFrame) -> DataFrame:
                return cache_stack.enter_context(cached(rows))

            # This is the only scan of the input and the state store. It collects one row per feed.
            progress_aggs = (
                F.min("position").alias("lowest"),
                F.max("position").alias("highest"),
                F.max("now").alias("now"),
            )
            end_marker_count = count(
                "ended_at" if self._order.closes else lit(None)
            ).alias("ends")
            batch_stats = (
                cache(batch_df)
                .groupBy("feed")
                .agg(*progress_aggs, end_marker_count)
                .collect()
            )
            if not _is_new_batch(self._held.table, batch_id):
                return

            feed_stats = [stats for stats in batch_stats if stats.highest is not None]
            previous = current = Progress(**self._held.table.notes.get("progress", {}))
            if feed_stats:
                max_positions = {stats.feed: stats.highest for stats in feed_stats}
                current = previous.advanced(
                    self._order,
                    max_positions,
                    feed_stats[0].now,
                    self._run.schedule.idle,
                )
            if any(stats.ends for stats in batch_stats):
                current = replace(current, mark=END)

            incoming_df = batch_df.filter(col("row").isNotNull()).select(
                "row", "position"
            )
            was_ready, is_ready = (
                is_below_watermark(col("position"), progress.mark)
                for progress in (previous, current)
            )
            if late_feeds := [
                stats.feed for stats in feed_stats if stats.lowest < previous.mark
            ]:
                self._set_aside(
                    incoming_df.filter(was_ready), late_feeds, previous.mark, batch_id
                )

            ready_df = incoming_df.union(
                self._held.changes().filter(~was_ready)
            ).filter(is_ready)
            rows = select_feed(
                ready_df if self._order.holds_back else incoming_df, "row"
            )
            totals = (
                select_feed(batch_df, "totals")
                if "totals" in batch_df.columns
                else None
            )
            handler(
                Batch(
                    batch_id,
                    rows,
                    totals,
                    sorted(current.reached),
                    previous.mark,
                    current.mark,
                    cache,
                )
            )

            metadata = {"batch_id": batch_id, "progress": asdict(current)}
            if self._order.holds_back and any(
                stats.highest >= current.mark for stats in feed_stats
            ):
                self._held.append(
                    incoming_df,
                    lambda buffered_df: buffered_df.filter(~is_ready),
                    **metadata,
                )
            else:
                self._held.table.annotate(**metadata)

    def _set_aside(
        self, late_df: DataFrame, feeds: list[str], watermark: int, batch_id: int
    ) -> None:
        if not self._run.schedule.accept_late:
            cause = (
                "after the end of the input"
                if watermark == END
                else f"out of order, behind position {watermark}"
            )
            raise LateRowsError(
                f"rows of feed {', '.join(sorted(feeds))} landed {cause}. Files are taken in order of modification "
                "time, which matters with max_files. Start anew, or run with accept_late to go on regardless."
            )
        write_batch(select_feed(late_df, "row"), f"{self._run.output}/late", batch_id)


def _union_streams(streams: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


def union_feeds(**feeds: tuple[DataFrame, Column]) -> tuple[DataFrame, Order]:
    """Union (stream, position) pairs into one stream, nesting each row in a struct column named after its feed."""
    tagged_streams = [
        df.select(
            struct("*").alias(name), position.alias("position"), lit(name).alias("feed")
        )
        for name, (df, position) in feeds.items()
    ]
    return _union_streams(tagged_streams), Order.merging(
        col("position"), col("feed"), list(feeds)
    )


def select_feed(rows: DataFrame, name: str) -> DataFrame:
    """Extract one feed's rows from the output of ``union_feeds``."""
    return rows.filter(col(name).isNotNull()).select(f"{name}.*")


def aggregate_closed_windows(
    run: Run, rows: DataFrame, keys: Sequence[str], time_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and ``window_end_ms`` in the state store; emit a window once ``time_col`` passes its end."""
    with_marker_df = _union_streams([rows, run.end_marker().toDF(time_col)])
    watermarked_df = with_marker_df.withWatermark(
        time_col, f"{to_millis(run.schedule.disorder)} milliseconds"
    )
    # Spark emits a group when the watermark passes the grouping column that carries this metadata.
    watermark_metadata = watermarked_df.schema[time_col].metadata
    closes_at = coalesce(timestamp_millis("window_end_ms"), max_timestamp()).alias(
        "closes_at", metadata=watermark_metadata
    )
    # Keys are nullable in a batch with the end marker, and the state store requires the same schema in every batch.
    nullable_keys = {
        key: when(col(time_col) < max_timestamp(), col(key)) for key in keys
    }
    windowed_df = (
        watermarked_df.withColumns(nullable_keys).select("*", closes_at).drop(time_col)
    )
    closed_df = windowed_df.groupBy(*keys, "closes_at").agg(
        F.max("window_end_ms").alias("window_end_ms"), *aggregates
    )
    return closed_df.filter(col("window_end_ms").isNotNull()).drop("closes_at")


def _is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return False if this micro-batch is a replay that was already committed to ``table``."""
    last_batch_id = table.notes.get("batch_id", -1)
    if last_batch_id not in (batch_id - 1, batch_id):
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id}, which does not fit a checkpoint at batch {batch_id}"
        )
    return last_batch_id < batch_id


def make_stateful_handler(
    table: StoredTable, update_state: Callable[[Batch, DataFrame], DataFrame]
) -> Callable[[Batch], None]:
    """Return a handler that overwrites the state in ``table`` with ``update_state(batch, state)``.

    The state is committed last, together with the batch ID, so a replayed batch is either skipped or reprocessed
    from the same starting state.
    """

    def handle_batch(batch: Batch) -> None:
        if _is_new_batch(table, batch.id):
            table.replace(update_state(batch, table.read()), batch_id=batch.id)

    return handle_batch
