import random
import re

import pytest

from hailgrid.llm import queries
from hailgrid.llm.decontamination import compute_contamination, drop_contaminated
from hailgrid.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    ITEM_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    collect_sorted,
    write_rows,
)


def contains_subsequence(words: list[str], phrase: list[str]) -> bool:
    remaining_words = iter(words)
    return all(word in remaining_words for word in phrase)


def brute_force_hits(docs, items, size: int, slop: int) -> set[tuple[int, int, int]]:
    hits = set()
    for item_id, text in items:
        terms = text.split()
        for phrase in (
            terms[i : i + size] for i in range(max(len(terms) - size + 1, bool(terms)))
        ):
            for doc_id, words in (
                (doc_id, re.findall(r"\w+", text.lower())) for doc_id, text in docs
            ):
                for start in range(len(words)):
                    for end in range(
                        start + len(phrase),
                        min(start + len(phrase) + slop, len(words)) + 1,
                    ):
                        span, *subspans = (
                            words[start:end],
                            words[start + 1 : end],
                            words[start : end - 1],
                        )
                        if contains_subsequence(span, phrase) and not any(
                            contains_subsequence(s, phrase) for s in subspans
                        ):
                            hits |= {
                                (doc_id, item_id, position)
                                for position in range(start, end)
                            }
    return hits


@pytest.mark.parametrize(
    ("slop", "segment_bytes", "block_bytes"),
    [(0, 10**6, 10**6), (0, 200, 200), (2, 500, 10**6)],
)
def test_index_search_matches_brute_force(
    spark, tmp_path, slop, segment_bytes, block_bytes
):
    rng = random.Random(slop)
    docs = [
        (doc_id, ", ".join(rng.choices("aaAbbcdé", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abbcdéz", k=item_id % 9)))
        for item_id in range(20)
    ]
    index = PhraseIndex.build(
        documents(spark, docs), str(tmp_path / "index"), segment_bytes
    )
    spans = collect_sorted(
        index.search(make_df(spark, items, ITEM_SCHEMA), 4, slop, block_bytes),
        "doc_id",
        "item_id",
        "start",
        "end",
    )
    hits = [
        (doc_id, item_id, position)
        for doc_id, item_id, start, end in spans
        for position in range(start, end)
    ]
    assert hits == sorted(brute_force_hits(docs, items, 4, slop))


def test_phrases_do_not_match_across_document_boundaries(spark, tmp_path):
    docs_df = documents(
        spark, [(1, "x a"), (2, None), (3, "b a b"), (4, "a b")]
    ).coalesce(1)
    matches_df = PhraseIndex.build(docs_df, str(tmp_path / "index")).search(
        make_df(spark, [(1, "a b")], ITEM_SCHEMA)
    )
    assert collect_sorted(matches_df, "doc_id", "start", "end") == [
        (3, 1, 3),
        (4, 0, 2),
    ]


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(spark):
    clean_rows = [*make_edge_case_rows(), (20, "quiz time " + generate_text(39, 1))]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                (7, "Quiz: TIME " + generate_text(38, 1)),
                (None, "quiz time"),
            ],
        )
    )
    decontaminated_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(make_df(spark, [(1, "quiz time")], ITEM_SCHEMA)),
    )
    assert collect_sorted(decontaminated_df) == collect_sorted(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_shuffle_join_preserves_columns_of_any_type(spark, nothing_fits_broadcast):
    docs_df = documents(spark, [(1, "quiz"), (2, "clean")]).selectExpr(
        "*", "map('page', doc_id) AS `meta.data`"
    )
    assert drop_contaminated(
        docs_df, make_df(spark, [(1, "quiz")], ITEM_SCHEMA)
    ).collect() == [(2, "clean", {"page": 2})]


@pytest.mark.parametrize("items", [[], [(1, None), (2, "?!")], [(1, "absent")]])
def test_unmatched_benchmark_items_flag_no_documents(spark, tmp_path, items):
    index = PhraseIndex.build(
        documents(spark, [(1, "two words")]), str(tmp_path / "index")
    )
    contamination_df = compute_contamination(index, make_df(spark, items, ITEM_SCHEMA))
    assert collect_sorted(
        contamination_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_overlap_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.benchmark_overlap(spark, sample_dir),
        run_duckdb_query(sample_dir, queries.BENCHMARK_OVERLAP_SQL),
    )


def test_overlap_report_matches_reference_sql_on_edge_case_rows(
    spark, tmp_path, nothing_fits_broadcast
):
    items = [
        (10, generate_text(20, 7)),
        (9, generate_text(14, 7)),
        (9, generate_text(30, 4)),
        (9, generate_text(30, 4)),
        (None, "one"),
        (1, None),
    ]
    write_rows(
        tmp_path / "benchmark.parquet",
        [*items, (2, "we ll GO"), (3, "οδος")],
        ITEM_SCHEMA,
    )
    write_rows(tmp_path / "documents.parquet", make_edge_case_rows(), DOCUMENT_SCHEMA)
    corpus_dir = str(tmp_path)
    assert_same_rows(
        queries.benchmark_overlap(spark, corpus_dir),
        run_duckdb_query(corpus_dir, queries.BENCHMARK_OVERLAP_SQL),
    )
