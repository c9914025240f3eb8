import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from hailgrid.llm import queries
from hailgrid.llm.plumbing import read_vocabulary
from hailgrid.llm.token_counts import (
    BYTE_TOKENIZER,
    TokenCounter,
    tokenizers_classes,
    with_token_count,
)
from hailgrid.llm.token_store import WORD_TOKENIZER
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_nulls_first,
    get_physical_plan,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_str(read_vocabulary(BYTE_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_vocabulary(BYTE_TOKENIZER), tokenizers_classes())


@settings(deadline=None, max_examples=300)
@given(edge_case_texts)
def test_counts_match_reference_tokenizer(counter, count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(count, texts)
    )


def test_vocab_entry_unreachable_by_merges_is_excluded_from_fast_path():
    spec = json.loads(read_vocabulary(BYTE_TOKENIZER))
    tokens = [
        *(token for token in spec["model"]["vocab"] if len(token) == 1),
        "bc",
        "ab",
        "abc",
    ]
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": ["b c", "a b", "ab c"],
    }
    counter = TokenCounter(
        json.dumps(spec | {"added_tokens": []}), tokenizers_classes()
    )
    assert {b"ab", b"bc", b"abc"} & set(counter.whole_tokens.to_pylist()) == {
        b"ab",
        b"bc",
    }
    assert counter.count(pa.array(["ab", "abc"])).tolist() == [1, 2]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_count(documents(spark, []), WORD_TOKENIZER)


def test_counts_tokens_for_every_edge_case_row(spark, count):
    counts_df = with_token_count(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), limit=1
    )
    expected = [
        (doc_id, len((text or "").encode()), count(text), count(text) > 1)
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == sort_nulls_first(expected)


def test_filter_on_token_count_evaluates_udf_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        with_token_count(queries.read_corpus_table(spark, sample_dir)).filter(
            "NOT over_limit"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert with_token_count(documents(spark, [])).collect() == []


def test_report_covers_every_document(spark, sample_dir, count):
    rows = collect_sorted(
        queries.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            num_tokens := count(text),
            num_tokens > 1024,
        )
        for doc_id, text in rows
    ]
    assert collect_sorted(queries.token_counts(spark, sample_dir)) == expected
