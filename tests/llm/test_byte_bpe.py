import hashlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from pyspark.sql.types import ArrayType

from hailgrid.llm import queries
from hailgrid.llm.byte_bpe import (
    MULTILINGUAL_RANKS,
    RankEncoder,
    read_ranks,
    tiktoken_classes,
    with_decoded,
    with_token_ids,
)
from hailgrid.schemas import INT, make_schema
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_nulls_first,
    get_physical_plan,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding(
        "test",
        pat_str=PATTERN,
        mergeable_ranks=read_ranks(MULTILINGUAL_RANKS),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoder():
    return RankEncoder(read_ranks(MULTILINGUAL_RANKS), tiktoken_classes())


@settings(deadline=None, max_examples=300)
@given(edge_case_texts)
def test_token_ids_match_tiktoken(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_encoding_matches_tiktoken_for_every_vocabulary_entry(encoder, library):
    texts = [token.decode(errors="ignore") for token in read_ranks(MULTILINGUAL_RANKS)]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    parts = [bytes([byte]) for byte in word]
    while merge_candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(merge_candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [bytes(p) for size in (2, 3, 4) for p in product(b"ab", repeat=size)]
        ),
        unique=True,
    ),
    st.lists(st.text("ab", max_size=30), max_size=8),
)
def test_merges_match_reference_when_longer_tokens_outrank_their_parts(tokens, words):
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    token_ids = RankEncoder(ranks, tiktoken_classes()).encode(
        pa.array(words, pa.string())
    )
    assert token_ids.to_pylist() == [
        reference_bpe_encode(word.encode(), ranks) for word in words
    ]


def test_edge_case_rows_round_trip_and_preserve_other_columns(spark, library):
    decoded_df = with_decoded(
        with_token_ids(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        )
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode(), "theirs")
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted(
        decoded_df, "doc_id", "ids", "decoded", "doc"
    ) == sort_nulls_first(expected)
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_invalid_utf8_bytes_are_replaced(spark):
    docs_df = spark.range(1).select(unhex(lit("61ff")).cast("string").alias("text"))
    assert collect_sorted(with_decoded(with_token_ids(docs_df)), "decoded") == [
        ("a�".encode(),)
    ]


def test_out_of_vocabulary_ids_decode_to_null(spark, library):
    id_lists = [None, [], [None], [-1], [10**6], [300, 10**6], [300]]
    decoded_df = with_decoded(
        make_df(
            spark, enumerate(id_lists), make_schema(row=INT, ids=ArrayType(INT))
        ).coalesce(1)
    )
    expected = [None, b"", None, None, None, None, library.decode_bytes([300])]
    assert collect_sorted(decoded_df, "row", "decoded") == list(enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    assert with_decoded(with_token_ids(documents(spark, []))).collect() == []


def test_round_trip_report_hashes_token_ids_and_text(spark, sample_dir, library):
    def compute_count_and_hashes(text: str) -> tuple:
        token_ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = collect_sorted(
        queries.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    assert collect_sorted(queries.bpe_round_trip(spark, sample_dir)) == [
        (doc_id, *compute_count_and_hashes(text or "")) for doc_id, text in docs
    ]
