"""Tests that filtering and redaction minimise shuffling of document text. All names and numbers are synthetic."""

from contextlib import contextmanager

from hailgrid.llm.pii import redact_pii, with_pii_spans
from hailgrid.llm.plumbing import document_key, anti_join_documents
from hailgrid.operators import skew
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_nulls_first,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_sorted


@contextmanager
def broadcast_limit(spark, size: int):
    spark.conf.set(skew.BROADCAST_LIMIT_SETTING, size)
    try:
        yield
    finally:
        spark.conf.unset(skew.BROADCAST_LIMIT_SETTING)


def test_anti_join_over_broadcast_limit_drops_only_matches_and_shuffles_few_other_rows(
    spark, monkeypatch
):
    original_join = skew.salted_join
    shuffled_counts = []

    def count_and_join(df, *args):
        shuffled_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(skew, "salted_join", count_and_join)
    rows_to_drop = [
        (None, "spam"),
        (7, "spam"),
        *((doc_id, "spam") for doc_id in range(100, 1100)),
    ]
    rows_to_keep = [
        *make_edge_case_rows(),
        *((doc_id, "ham") for doc_id in range(100, 20_100)),
    ]
    docs = with_conflicting_columns(documents(spark, rows_to_keep + rows_to_drop * 2))
    with broadcast_limit(spark, 4000):
        filtered_df = anti_join_documents(
            docs, documents(spark, rows_to_drop).select(*document_key())
        )
        assert filtered_df.columns == docs.columns and sort_nulls_first(
            collect_sorted(filtered_df, "doc_id", "text")
        ) == sort_nulls_first(rows_to_keep)
    assert (
        2 * len(rows_to_drop)
        <= shuffled_counts[0]
        < 2 * len(rows_to_drop) + len(rows_to_keep) / 30
    )


def test_broadcast_patterns_give_same_results_as_join(spark):
    seed_rows = [(100 + n, f"call me at +1 202 555 01{n:02} today") for n in range(12)]
    rows = [
        *make_edge_case_rows(),
        *seed_rows,
        (200, "é ann@example.org, or call me at 555-0199 today"),
        (201, "order 555-0199"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    def run_redaction():
        redacted_df = redact_pii(docs)
        spans_df = with_pii_spans(docs).selectExpr("doc_id", "to_json(spans) AS spans")
        return (
            "Join" in get_physical_plan(redacted_df),
            sort_nulls_first(collect_sorted(redacted_df, "doc_id", "text")),
            sort_nulls_first(collect_sorted(spans_df)),
        )

    uses_join, texts, spans = run_redaction()
    assert not uses_join and {
        (200, "é [EMAIL], or call me at [PHONE] today"),
        (201, "order 555-0199"),
    } <= set(texts)
    with broadcast_limit(spark, 0):
        assert run_redaction() == (True, texts, spans)
