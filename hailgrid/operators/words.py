"""Word counts over a text feed with ``line`` and ``received_at`` columns. Words are compared byte for byte."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, lag, when

from hailgrid.functions.clock import MINUTE, period_start, shift_timestamp
from hailgrid.functions.text import split_words
from hailgrid.operators.skew import join_lookup
from hailgrid.operators.windows import (
    FEED_WINDOW,
    with_tumbling_window,
    top_k_per_group,
)


def tokenize(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Explode ``line`` into one row per ``word``. Leading and consecutive spaces produce empty words."""
    words = lines.withColumn("word", explode(split_words("line"))).drop("line")
    return words if keep_empty else words.filter(col("word") != "")


def word_totals(lines: DataFrame) -> DataFrame:
    return tokenize(lines).groupBy("word").agg(count("*").alias("cnt"))


def word_counts(lines: DataFrame, window: timedelta = FEED_WINDOW) -> DataFrame:
    """Count each word per tumbling window of arrival time."""
    words = tokenize(with_tumbling_window(lines, "received_at", window))
    return words.groupBy("word", "window_end_ms").agg(count("*").alias("cnt"))


def trending_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` words per minute with the largest count increase over the previous minute."""
    words = tokenize(
        lines.withColumn("minute_start", period_start("received_at", MINUTE)),
        keep_empty=False,
    )
    counts = words.groupBy("word", "minute_start").agg(count("*").alias("cnt"))
    word_window = Window.partitionBy("word").orderBy("minute_start")
    is_consecutive = lag("minute_start").over(word_window) == shift_timestamp(
        "minute_start", -MINUTE
    )
    gains = counts.withColumn(
        "gain",
        col("cnt") - when(is_consecutive, lag("cnt").over(word_window)).otherwise(0),
    )
    ranked = top_k_per_group(
        gains.filter(col("gain") > 0), ["minute_start"], [desc("gain"), "word"], k
    )
    return ranked.select("minute_start", "rank", "word", "cnt", "gain")


def controlled_word_counts(
    lines: DataFrame, control: DataFrame, window: timedelta = FEED_WINDOW
) -> DataFrame:
    """Count words per window, split by whether the word was on the ``control`` list when its line arrived."""
    control_words = control.groupBy(col("token").alias("word")).agg(
        F.min("received_at").alias("listed_at")
    )
    words = tokenize(
        with_tumbling_window(lines, "received_at", window), keep_empty=False
    )
    controlled_count = count_if(col("listed_at") <= col("received_at"))
    return (
        join_lookup(words, control_words, ["word"])
        .groupBy("word", "window_end_ms")
        .agg(
            (count("*") - controlled_count).alias("accepted"),
            controlled_count.alias("controlled"),
        )
    )
