"""Detect and drop training documents contaminated with benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from hailgrid.llm.phrase_index import WINDOW_WORDS, PhraseIndex
from hailgrid.llm.plumbing import DOCUMENT_KEY, anti_join_documents
from hailgrid.operators.skew import join_lookup
from hailgrid.workspace import new_scratch_dir

CONTAMINATION_ONE_IN = 20


def _union_length(ranges: Column) -> Column:
    """Return the total length covered by the ``(start, end)`` ranges, counting overlaps once."""

    def add_range(acc: Column, next_range: Column) -> Column:
        max_end = greatest(acc["reach"], next_range["end"])
        size = acc["size"] + max_end - greatest(acc["reach"], next_range["start"])
        return struct(size.alias("size"), max_end.alias("reach"))

    return aggregate(
        sort_array(ranges),
        struct(lit(0).alias("size"), lit(0).alias("reach")),
        add_range,
    )["size"]


def compute_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    one_in: int = CONTAMINATION_ONE_IN,
) -> DataFrame:
    """Return ``doc_id``, ``DOCUMENT_KEY``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per indexed row.

    ``n_hit`` counts the words covered by ``PhraseIndex.search`` matches. A document is contaminated if at least
    ``1 / one_in`` of its words are covered. Benchmark items with no words never match. Items with a null ID count
    toward ``n_hit`` but are omitted from ``item_ids``, which is deduplicated. Rows with a null or duplicate ``doc_id``
    are each evaluated on their own text.
    """
    matches = index.search(benchmark, window_words, slop).groupBy(*DOCUMENT_KEY)
    hits = matches.agg(
        _union_length(collect_set(struct("start", "end"))).cast("long").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    overlap_stats = join_lookup(index.documents(), hits, DOCUMENT_KEY).withColumns(
        {"n_hit": coalesce("n_hit", lit(0)), "item_ids": coalesce("item_ids", array())}
    )
    return overlap_stats.withColumn(
        "contaminated", (col("n_hit") > 0) & (one_in * col("n_hit") >= col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    one_in: int = CONTAMINATION_ONE_IN,
) -> DataFrame:
    """Return the uncontaminated rows unchanged. The phrase index is built in a shared scratch directory."""
    index = PhraseIndex.build(docs, new_scratch_dir(docs.sparkSession))
    overlap_stats = compute_contamination(index, benchmark, window_words, slop, one_in)
    return anti_join_documents(
        docs, overlap_stats.filter("contaminated").select(*DOCUMENT_KEY).distinct()
    )
