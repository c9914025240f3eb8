"""Streaming jobs over text, keyed amounts and control lists."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hailgrid.functions.clock import SlidingWindows, shift_timestamp
from hailgrid.operators.control import LISTING_TTL, tag_control_status, tag_while_listed
from hailgrid.operators.running import running_best, running_reduce_from_final_totals
from hailgrid.operators.sketches import frequent_items
from hailgrid.operators.windows import (
    FEED_WINDOW,
    with_tumbling_window,
    with_ingest_time,
)
from hailgrid.operators.words import tokenize
from hailgrid.schemas import (
    INT,
    KEYED_PAIRS,
    LONG,
    STRING,
    TEXT_LINES,
    TIMESTAMP,
    TOKEN_ITEMS,
    make_schema,
)
from hailgrid.sources.stored_table import ChangeLog, StoredTable
from hailgrid.sources.tables import stream_table, write_batch
from hailgrid.sources.text_files import stream_lines
from hailgrid.streaming.order import Order
from hailgrid.streaming.runtime import (
    Batch,
    Run,
    Schedule,
    aggregate_closed_windows,
    make_stateful_handler,
    union_feeds,
    select_feed,
)


def _count_words(
    run: Run, lines: DataFrame, window: timedelta, ticks: DataFrame
) -> list[StreamingQuery]:
    """Count words per tumbling window. ``ticks`` are heartbeat rows with no word that advance the watermark."""

    def write_counts(batch: Batch) -> None:
        write_batch(batch.totals, f"{run.output}/counts", batch.id)

    words = tokenize(
        with_tumbling_window(lines.select("received_at", "line"), "received_at", window)
    )
    words_with_ticks = words.unionByName(
        ticks.select("received_at"), allowMissingColumns=True
    )
    counts = aggregate_closed_windows(
        run, words_with_ticks, ["word"], "received_at", count("*").alias("cnt")
    )
    order = Order.closing(
        "received_at",
        SlidingWindows(window, window),
        timedelta(0),
        run.schedule.disorder,
    )
    return run.start_in_order(lines, order, write_counts, counts, output_mode="append")


def count_words(
    spark: SparkSession,
    lines: str,
    output: str,
    window: timedelta = FEED_WINDOW,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Count words in a text feed, windowed by recorded arrival time. Appends closed windows to ``counts``."""
    feed = stream_table(spark, lines, TEXT_LINES, schedule.max_files)
    return _count_words(Run(spark, output, schedule), feed, window, ticks=feed)


def count_words_by_clock(
    spark: SparkSession,
    files: str,
    output: str,
    window: timedelta = FEED_WINDOW,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Count words in incoming text files, windowed by processing time. Appends closed windows to ``counts``."""
    feed = with_ingest_time(stream_lines(spark, files, schedule.max_files))
    # One heartbeat row per micro-batch lets windows close even when the feed is idle.
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return _count_words(
        Run(spark, output, schedule), feed, window, with_ingest_time(ticks)
    )


def open_frequent_words(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output}/frequent_words",
        make_schema(word=STRING, cnt=LONG, total=LONG),
    )


def track_frequent_words(
    spark: SparkSession,
    lines: str,
    output: str,
    one_in: int = 1000,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Track words that reach a ``1 / one_in`` share of an unbounded feed in the stored table ``frequent_words``.

    State is a single fixed-size sketch, regardless of vocabulary size.
    """
    run = Run(spark, output, schedule)
    table = open_frequent_words(spark, output)
    words = tokenize(
        stream_table(spark, lines, TEXT_LINES, schedule.max_files), keep_empty=False
    )
    frequent = frequent_items(words, col("word"), one_in).withColumnRenamed(
        "item", "word"
    )
    return run.start(
        frequent.writeStream.outputMode("complete").foreachBatch(
            lambda df, _: table.replace(df)
        )
    )


def sum_per_key(
    spark: SparkSession, pairs: str, output: str, schedule: Schedule = Schedule()
) -> list[StreamingQuery]:
    """Emit the per-key running total for each incoming pair. Appends to ``totals``."""

    def write_totals(batch: Batch) -> None:
        running_totals = running_reduce_from_final_totals(
            batch.rows, batch.totals, ["pair_key"], "seq", "amount"
        )
        write_batch(
            running_totals.select("seq", "pair_key", "total"),
            f"{output}/totals",
            batch.id,
        )

    feed = stream_table(spark, pairs, KEYED_PAIRS, schedule.max_files).drop(
        "received_at"
    )
    totals = feed.groupBy("pair_key").agg(
        coalesce(F.sum("amount"), lit(0)).alias("total")
    )
    return Run(spark, output, schedule).start_in_order(
        feed, Order(col("seq")), write_totals, totals
    )


def _open_min_value_log(run: Run, name: str, schema: StructType) -> ChangeLog:
    key_col, value_col = schema.names
    return ChangeLog(
        run.spark,
        f"{run.state}/{name}",
        schema,
        key_col,
        lambda df: df.groupBy(key_col).agg(F.min(value_col).alias(value_col)),
    )


def track_record_lows(
    spark: SparkSession, pairs: str, output: str, schedule: Schedule = Schedule()
) -> list[StreamingQuery]:
    """Emit each incoming row that sets a new minimum for its key. Appends to ``records``."""
    run = Run(spark, output, schedule)
    min_log = _open_min_value_log(
        run, "best", make_schema(pair_key=STRING, previous_best=INT)
    )

    def write_new_lows(batch: Batch) -> None:
        new_lows = running_best(
            batch.rows, ["pair_key"], ["seq"], "amount", min_log.read_for(batch.rows)
        )
        new_lows = write_batch(new_lows, f"{output}/records", batch.id)
        min_log.append(new_lows.withColumn("previous_best", col("amount")))

    feed = stream_table(spark, pairs, KEYED_PAIRS, schedule.max_files).drop(
        "received_at"
    )
    return run.start_in_order(feed, Order(col("seq")), write_new_lows)


def _union_control_and_data(
    run: Run, control: str, data: str, position: Column
) -> tuple[DataFrame, Order]:
    control_df, data_df = (
        stream_table(run.spark, path, TOKEN_ITEMS, run.schedule.max_files)
        for path in (control, data)
    )
    return union_feeds(control=(control_df, position), data=(data_df, position))


def tag_items(
    spark: SparkSession,
    control: str,
    data: str,
    output: str,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Tag data items as controlled or accepted using a control list that never expires. Appends to ``tagged``.

    An item is tagged once both feeds have advanced past its ``seq``.
    """
    run = Run(spark, output, schedule)
    listings = _open_min_value_log(
        run, "listings", make_schema(token=STRING, first_seq=LONG)
    )

    def tag_batch(batch: Batch) -> None:
        control_df = select_feed(batch.rows, "control")
        data_df = select_feed(batch.rows, "data")
        listings.append(
            control_df.dropna(subset="token").withColumnRenamed("seq", "first_seq")
        )
        write_batch(
            tag_control_status(control_df, data_df, listings.read_for(data_df)),
            f"{output}/tagged",
            batch.id,
        )

    return run.start_in_order(
        *_union_control_and_data(run, control, data, col("seq")), tag_batch
    )


def tag_items_while_listed(
    spark: SparkSession,
    control: str,
    data: str,
    output: str,
    lifetime: timedelta = LISTING_TTL,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Tag data items against a control list whose entries expire unless renewed. Appends to ``tagged``."""
    run = Run(spark, output, schedule)

    def tag_batch(batch: Batch, state_df: DataFrame) -> DataFrame:
        listings = (
            select_feed(batch.rows, "control")
            .select(*state_df.columns)
            .unionByName(state_df)
        )
        write_batch(
            tag_while_listed(listings, select_feed(batch.rows, "data"), lifetime),
            f"{output}/tagged",
            batch.id,
        )
        active_listings = listings.dropna().filter(
            ~batch.has_reached(shift_timestamp("received_at", lifetime))
        )
        return active_listings.groupBy("token").agg(
            F.max("received_at").alias("received_at")
        )

    state_table = StoredTable(
        spark, f"{run.state}/listings", make_schema(token=STRING, received_at=TIMESTAMP)
    )
    return run.start_in_order(
        *_union_control_and_data(run, control, data, unix_micros("received_at")),
        make_stateful_handler(state_table, tag_batch),
    )
