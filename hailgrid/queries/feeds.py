"""Word counts, keyed sums and control lists."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import control, running, sketches, windows, words
from hailgrid.plans import feeds as jobs
from hailgrid.queries import definitions as sql
from hailgrid.sources.tables import feed_path, read_feed
from hailgrid.workspace import new_scratch_dir


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the text feed into one row per word."""
    return words.tokenize(read_feed(spark, data_dir, "text_lines")).select(
        "line_id", "word"
    )


TOKENIZE_SQL = f"WITH {sql.WORDS} SELECT line_id, word FROM words"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in 5-second tumbling windows of arrival time."""
    return jobs.count_words(
        spark, feed_path(data_dir, "text_lines"), new_scratch_dir(spark)
    )


WORD_COUNT_SQL = f"WITH {sql.WORDS} SELECT word, window_end_ms, count(*) AS cnt FROM words GROUP BY ALL"


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per minute by count increase over the previous minute."""
    return words.trending_words(read_feed(spark, data_dir, "text_lines"))


TRENDING_WORDS_SQL = f"""WITH {sql.WORDS}, counts AS (
    SELECT word, {sql.period("received_at", 60)} AS m, count(*) AS cnt FROM words WHERE word <> '' GROUP BY ALL),
gains AS (
    SELECT a.*, a.cnt - coalesce(b.cnt, 0) AS gain
    FROM counts a LEFT JOIN counts b ON a.word = b.word AND a.m = b.m + 1)
SELECT to_timestamp(m * 60) AS minute_start,
    (row_number() OVER (PARTITION BY m ORDER BY gain DESC, encode(word)))::INT AS rank, word, cnt, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 10"""


def controlled_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and controlled occurrences of each word per window."""
    lines = read_feed(spark, data_dir, "text_lines")
    control_items = read_feed(spark, data_dir, "control_items")
    return words.controlled_word_counts(lines, control_items)


CONTROLLED_WORD_COUNT_SQL = f"""WITH {sql.WORDS}, checked AS (
    SELECT *, EXISTS (FROM control_items c WHERE c.token = w.word AND c.received_at <= w.received_at) AS listed
    FROM words w WHERE word <> '')
SELECT word, window_end_ms, count(*) FILTER (NOT listed) AS accepted, count(*) FILTER (listed) AS controlled
FROM checked GROUP BY ALL"""


def keyed_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running sum per key, with one output row per input pair."""
    return jobs.sum_per_key(
        spark, feed_path(data_dir, "keyed_pairs"), new_scratch_dir(spark)
    )


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a per-key running total to the keyed feed, keeping all input columns."""
    return running.running_reduce(
        read_feed(spark, data_dir, "keyed_pairs"), ["pair_key"], "seq", "amount"
    )


RUNNING_REDUCE_SQL = """
SELECT *, (sum(coalesce(amount, 0)) OVER (PARTITION BY pair_key ORDER BY seq))::BIGINT AS total FROM keyed_pairs"""
KEYED_RUNNING_SUM_SQL = f"SELECT seq, pair_key, total FROM ({RUNNING_REDUCE_SQL})"


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs and sum their amounts per key in 5-second tumbling windows."""
    sums = windows.tumbling_sum(
        read_feed(spark, data_dir, "keyed_pairs"), ["pair_key"], "received_at", "amount"
    )
    return sums.withColumnRenamed("cnt", "pairs")


TUMBLING_SUM_SQL = f"""
SELECT pair_key, ({sql.period("received_at", 5)} + 1) * 5000 AS window_end_ms, count(*) AS pairs,
    coalesce(sum(amount), 0)::BIGINT AS total
FROM keyed_pairs GROUP BY ALL"""


def running_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row that sets a new minimum for its key, along with the previous minimum."""
    pairs = read_feed(spark, data_dir, "keyed_pairs").drop("received_at")
    return running.running_best(pairs, ["pair_key"], ["seq"], "amount")


RUNNING_BEST_SQL = """
SELECT seq, pair_key, amount, min(amount) OVER (
    PARTITION BY pair_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best
FROM keyed_pairs WHERE amount IS NOT NULL QUALIFY previous_best IS NULL OR amount < previous_best"""


def control_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every control and data item with a status and message."""
    control_path = feed_path(data_dir, "control_items")
    data_path = feed_path(data_dir, "data_items")
    return jobs.tag_items(spark, control_path, data_path, new_scratch_dir(spark))


CONTROL_TAG_SQL = """
SELECT seq, token, 'listed' AS status, 'listed control: ' || token AS message FROM control_items
UNION ALL
SELECT seq, token, if(listed, 'controlled', 'accepted'), if(listed, 'controlled: ', 'accepted ') || token FROM (
    SELECT *, EXISTS (FROM control_items c WHERE c.token = d.token AND c.seq <= d.seq) AS listed FROM data_items d)"""


def control_token_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each control token, count the data items accepted before it was listed and controlled from then on."""
    return control.summarize_tokens(
        read_feed(spark, data_dir, "control_items"),
        read_feed(spark, data_dir, "data_items"),
    )


CONTROL_TOKEN_SUMMARY_SQL = """
SELECT token, first_seq, listings,
    count(*) FILTER (seq < first_seq) AS accepted, count(*) FILTER (seq >= first_seq) AS controlled
FROM (SELECT token, min(seq) AS first_seq, count(*) AS listings FROM control_items WHERE token IS NOT NULL GROUP BY ALL)
LEFT JOIN data_items USING (token) GROUP BY ALL"""


def approx_control_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test data items for approximate membership in the control list, using a stored sketch."""
    sketch = jobs.summarize_control_list(
        spark, feed_path(data_dir, "control_items"), new_scratch_dir(spark)
    )
    return sketches.screen_tokens(read_feed(spark, data_dir, "data_items"), sketch)
