import random
import re
from collections import Counter
from itertools import groupby

import pytest

from hailgrid.llm import queries
from hailgrid.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_nulls_first,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def brute_force_dedup(rows, size: int) -> list[tuple]:
    def hash_windows(text: str) -> list[int]:
        words = text.encode().split()
        return [
            hash(tuple(words[start : start + size]))
            for start in range(len(words) - size + 1)
        ]

    occurrences = Counter(
        window_hash for _, text in rows for window_hash in hash_windows(text)
    )
    seen = set()
    results = []
    for doc_id, text in rows:
        word_matches = list(re.finditer(r"\S+", text, re.ASCII))
        repeated = set()
        removed = set()
        spans = []
        for start, window_hash in enumerate(hash_windows(text)):
            repeated.update(
                range(start, start + size) if occurrences[window_hash] > 1 else ()
            )
            removed.update(range(start, start + size) if window_hash in seen else ())
            seen.add(window_hash)
        for is_removed, run in groupby(range(len(word_matches)), removed.__contains__):
            if is_removed and (run := list(run)):
                spans.append(
                    {
                        "start": word_matches[run[0]].start(),
                        "end": word_matches[run[-1]].end(),
                    }
                )
        results.append((doc_id, len(word_matches), len(repeated), len(removed), spans))
    return results


def generate_overlapping_documents(size: int) -> list[tuple[int, str]]:
    """Generate documents mixing edited passage excerpts, a passage shared by most documents, and repeated words."""
    rng = random.Random(size)
    passages = [generate_text(3 * size, seed).split() for seed in range(3)]

    def generate_fragment() -> list[str]:
        words = rng.choice(passages)[rng.randrange(size) :][: rng.randint(1, 2 * size)]
        words[rng.randrange(len(words))] = rng.choice(["this", "that"])
        return rng.choice(
            [
                words,
                words,
                ["la", "di", "da"][: rng.randint(1, 3)] * size,
                passages[0][: size + 1],
            ]
        )

    return [
        (
            doc_id,
            rng.choice([" ", " \n"]).join(
                generate_fragment() + generate_fragment() + generate_fragment()
            ),
        )
        for doc_id in range(150)
    ]


@pytest.mark.parametrize(("size", "bucket_rows"), [(50, 512), (50, 4), (7, 3), (1, 16)])
def test_spans_match_brute_force(spark, size, bucket_rows):
    deduplicated_df = remove_repeated_passages(
        documents(spark, generate_overlapping_documents(size)),
        size,
        bucket_rows=bucket_rows,
    )
    assert collect_sorted(deduplicated_df.drop("text")) == brute_force_dedup(
        generate_overlapping_documents(size), size
    )


def test_small_batches_and_shuffle_joins_do_not_change_spans(
    spark, nothing_fits_broadcast
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        deduplicated_df = remove_repeated_passages(
            documents(spark, generate_overlapping_documents(10)), 10, bucket_rows=32
        )
        assert collect_sorted(deduplicated_df.drop("text")) == brute_force_dedup(
            generate_overlapping_documents(10), 10
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_passage_shared_by_all_documents_uses_partial_aggregation(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(30, doc_id)} {generate_text(60, 1000)} {generate_text(30, 2000 + doc_id)}",
        )
        for doc_id in range(300)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), bucket_rows=1
    ).drop("text")
    assert "partial_min" in get_physical_plan(
        deduplicated_df
    ) and "Window " not in get_physical_plan(deduplicated_df)
    assert collect_sorted(deduplicated_df) == brute_force_dedup(rows, 50)


def test_keeps_first_occurrence_and_repeats_below_min_length(spark):
    rows = [
        (3, "é a b c\n z a b"),
        (1, "x a b c"),
        (2, " b c y"),
        (None, "a b c"),
        (4, "x a  b c d"),
    ]
    expected = [(None, ""), (1, "x a b c"), (2, " b c y"), (3, "é z a b"), (4, "d")]
    assert (
        collect_sorted(
            remove_repeated_passages(documents(spark, rows), 3), "doc_id", "text"
        )
        == expected
    )
    expected[1] = (1, "")
    assert (
        collect_sorted(
            remove_repeated_passages(documents(spark, rows), 3, keep_first=False),
            "doc_id",
            "text",
        )
        == expected
    )


def test_preserves_edge_case_rows_without_repeats_and_removes_long_duplicate_passage(
    spark,
):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (30, generate_text(70_000, 4))])
    )
    expected = [(doc_id, text or "", 0) for doc_id, text in make_edge_case_rows()] + [
        (30, "", 70_000)
    ]
    assert collect_sorted(
        remove_repeated_passages(docs), "doc_id", "text", "n_removed_words"
    ) == sort_nulls_first(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    rows = collect_sorted(
        queries.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    assert collect_sorted(
        queries.repeated_passages(spark, sample_dir).drop("text")
    ) == brute_force_dedup(rows, 50)
