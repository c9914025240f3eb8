"""Batch jobs over text, keyed amounts and control lists."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import sketches, words
from hailgrid.operators.control import tag_control_status
from hailgrid.operators.running import running_reduce
from hailgrid.operators.windows import FEED_WINDOW
from hailgrid.schemas import KEYED_PAIRS, TEXT_LINES, TOKEN_ITEMS
from hailgrid.sources.tables import read_results, read_table, replace_results
from hailgrid.sources.text_files import read_lines


def count_words(
    spark: SparkSession, lines: str, output: str, window: timedelta = FEED_WINDOW
) -> DataFrame:
    """Count each word in a text feed per arrival-time window. Writes ``counts``."""
    return replace_results(
        words.word_counts(read_table(spark, lines, TEXT_LINES), window),
        output,
        "counts",
    )


def count_words_in_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Count each word across a directory of text files. Writes ``counts``."""
    return replace_results(
        words.word_totals(read_lines(spark, files)), output, "counts"
    )


def sum_per_key(spark: SparkSession, pairs: str, output: str) -> DataFrame:
    """Compute the running sum per key for every record in a key-value feed. Writes ``totals``."""
    running_totals = running_reduce(
        read_table(spark, pairs, KEYED_PAIRS), ["pair_key"], "seq", "amount"
    )
    return replace_results(
        running_totals.select("seq", "pair_key", "total"), output, "totals"
    )


def tag_items(spark: SparkSession, control: str, data: str, output: str) -> DataFrame:
    """Tag each data item as controlled if its token was already listed, or accepted otherwise. Writes ``tagged``."""
    tagged = tag_control_status(
        read_table(spark, control, TOKEN_ITEMS), read_table(spark, data, TOKEN_ITEMS)
    )
    return replace_results(tagged, output, "tagged")


def summarize_control_list(spark: SparkSession, control: str, output: str) -> DataFrame:
    """Build a Bloom filter from a control list without storing the tokens themselves. Writes ``token_filter``."""
    return replace_results(
        sketches.build_bloom_filter(read_table(spark, control, TOKEN_ITEMS)),
        output,
        "token_filter",
    )


def screen_items(
    spark: SparkSession, summary: str, data: str, output: str
) -> DataFrame:
    """Flag the data items that may be on a control list. Writes ``screened``.

    ``summary`` is the output directory of ``summarize_control_list``; the list itself is not needed.
    """
    items = read_table(spark, data, TOKEN_ITEMS)
    bloom_filter = read_results(spark, summary, "token_filter")
    return replace_results(
        sketches.screen_tokens(items, bloom_filter), output, "screened"
    )
