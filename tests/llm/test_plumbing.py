import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.llm import arrays, plumbing
from hailgrid.llm.__main__ import REPORTS, main
from hailgrid.sources.tables import read_results
from tests.llm.corpora import (
    ITEM_SCHEMA,
    LABELLED_DOCUMENT_SCHEMA,
    generate_text,
    edge_case_texts,
)
from tests.support import collect_sorted, write_rows


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_chunk_slices_cover_every_row_once_within_limit(sizes, limit):
    chunks = [sizes[chunk_slice] for chunk_slice in arrays.chunk_slices(sizes, limit)]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[:-1]) <= limit for chunk in chunks)


@settings(deadline=None)
@given(edge_case_texts)
def test_split_words_handles_sliced_arrow_array(texts):
    words = arrays.split_words(pa.array(["before", None, *texts, "after"])[1:-1])
    actual = arrays.to_list_array(words.vocabulary.take(words.codes), words.offsets)
    assert actual.to_pylist() == [[], *(text.encode().split() for text in texts)]


def test_broadcast_rejects_model_over_size_limit(spark, monkeypatch):
    monkeypatch.setattr(plumbing, "MODEL_LIMIT_BYTES", 100)
    with pytest.raises(ValueError, match="over the limit"):
        plumbing.BroadcastModel(spark, bytes(200))


@pytest.fixture(scope="module")
def large_partition(tmp_path_factory) -> str:
    """Write a single-file corpus that spans several blocks in every operator. Email addresses are synthetic."""
    data_dir = tmp_path_factory.mktemp("large")
    texts = (
        f"{generate_text(80, doc_id % 90)} {'é' * (70_000 + doc_id)} user{doc_id}@example.com"
        for doc_id in range(100)
    )
    write_rows(
        data_dir / "documents.parquet",
        [(doc_id, text, "north") for doc_id, text in enumerate(texts)],
        LABELLED_DOCUMENT_SCHEMA,
    )
    write_rows(
        data_dir / "benchmark.parquet",
        [(1, generate_text(20, 5)), (2, generate_text(20, 80))],
        ITEM_SCHEMA,
    )
    return str(data_dir)


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - {"nearest_embeddings"}))
def test_splitting_batch_into_blocks_does_not_change_results(
    spark, large_partition, name
):
    multi_block_results = collect_sorted(REPORTS[name](spark, large_partition))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        assert (
            collect_sorted(REPORTS[name](spark, large_partition)) == multi_block_results
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_cli_writes_report(spark, tmp_path):
    write_rows(
        tmp_path / "documents.parquet",
        [(1, "two words", None)],
        LABELLED_DOCUMENT_SCHEMA,
    )
    main(
        ["token_counts", "--data-dir", str(tmp_path), "--output", str(tmp_path / "out")]
    )
    assert collect_sorted(
        read_results(spark, str(tmp_path / "out"), "token_counts")
    ) == [(1, 9, 2, False)]
