"""Time-window aggregations. Each window is identified by its exclusive end, ``window_end_ms``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    row_number,
    timestamp_millis,
    unix_millis,
)

from hailgrid.functions.clock import (
    SlidingWindows,
    to_millis,
    period_end_ms,
    period_start,
)

FEED_WINDOW = timedelta(seconds=5)
ALLOWED_DELAY = timedelta(seconds=60)


def with_ingest_time(df: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    """Add ``received_at`` to rows without a timestamp, using ``ingest_time`` or, by default, processing time.

    In a streaming query, processing time is the micro-batch timestamp, which Spark logs and reuses after a failure.
    """
    return df.withColumn(
        "received_at", current_timestamp() if ingest_time is None else ingest_time
    )


def with_tumbling_window(df: DataFrame, time_col: str, length: timedelta) -> DataFrame:
    return df.withColumn("window_end_ms", period_end_ms(time_col, length))


def explode_sliding_windows(
    df: DataFrame, time_col: str, windows: SlidingWindows
) -> DataFrame:
    """Explode each row into one row per window that contains its ``time_col``."""
    return df.withColumn("window_end_ms", explode(windows.ends_ms(time_col)))


def window_close_time(delay: timedelta) -> Column:
    """Return the time at which a window closes. Rows arriving at or after this time are late."""
    return timestamp_millis(col("window_end_ms") + to_millis(delay))


def _aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: SlidingWindows,
    *aggs: Column,
) -> DataFrame:
    """Aggregate with Spark's built-in time windows, so a watermark on ``time_col`` closes them when streaming."""
    window = F.window(
        time_col,
        f"{to_millis(windows.length)} milliseconds",
        f"{to_millis(windows.slide)} milliseconds",
    )
    grouped = df.groupBy(*keys, window).agg(*aggs)
    return grouped.withColumn("window", unix_millis("window.end")).withColumnRenamed(
        "window", "window_end_ms"
    )


def tumbling_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount_col: str,
    length: timedelta = FEED_WINDOW,
) -> DataFrame:
    """Compute the row count (``cnt``) and sum of ``amount_col`` (``total``) per key and tumbling window.

    Supports batch and streaming input. Null amounts are treated as 0.
    """
    aggs = count("*").alias("cnt"), coalesce(F.sum(amount_col), lit(0)).alias("total")
    return _aggregate_by_window(
        df, keys, time_col, SlidingWindows(length, length), *aggs
    )


def sliding_count(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Count rows (``cnt``) per key and non-empty sliding window, for batch or streaming input.

    Batch input is pre-aggregated by pane, so only the pane counts are replicated across overlapping windows.
    """
    if df.isStreaming:
        return _aggregate_by_window(
            df, keys, time_col, windows, count("*").alias("cnt")
        )
    pane_counts = df.groupBy(
        *keys, period_start(time_col, windows.pane).alias("pane_start")
    ).count()
    return _aggregate_by_window(
        pane_counts, keys, "pane_start", windows, F.sum("count").alias("cnt")
    )


def threshold_counts(counts: DataFrame, threshold: int) -> DataFrame:
    """Keep the rows whose ``cnt`` is at least ``threshold``."""
    return counts.filter(col("cnt") >= threshold)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
