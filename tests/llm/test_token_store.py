import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from hailgrid.llm import queries
from hailgrid.llm.plumbing import read_vocabulary
from hailgrid.llm.token_counts import BYTE_TOKENIZER
from hailgrid.llm.token_store import (
    WORD_TOKENIZER,
    OrcLayout,
    read_token_store,
    write_token_store,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def reference_token_ids(texts, tokenizer_file=WORD_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_vocabulary(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def count_scanned_rows(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("tokenizer_file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_rows_round_trip_as_contiguous_stream_in_doc_id_order(
    spark, tmp_path, tokenizer_file
):
    write_token_store(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        str(tmp_path),
        tokenizer_file,
    )
    stored_rows = collect_sorted(
        read_token_store(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    offsets, token_counts, doc_ids, token_ids = map(
        list, zip(*stored_rows, strict=True)
    )
    input_doc_ids, texts = zip(*make_edge_case_rows(), strict=True)
    expected = zip(
        input_doc_ids, reference_token_ids(texts, tokenizer_file), strict=True
    )
    assert sort_nulls_first(zip(doc_ids, token_ids, strict=True)) == sort_nulls_first(
        expected
    )
    assert doc_ids == [-8, 1, 2, 3, 4, 5, 6, 7, 7, 7, None, None]
    assert (
        token_counts == list(map(len, token_ids))
        and offsets == [0, *accumulate(token_counts)][:-1]
    )


def test_case_accents_punctuation_and_added_tokens_match_reference_tokenizer(
    spark, tmp_path
):
    fragments = [
        *"aJjIsStTWé1'.,<=| \n\x00\x1cßİΣ字\u0958\u00a0\u030c\u0307\u030a\u0338\u05b0",
        "'LL",
        "'re",
    ]
    fragments += ["<|endoftext|>", "<|EndOfText|>", "<|startoftext", "|>"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(30_000)
    ]
    write_token_store(documents(spark, list(enumerate(texts))), str(tmp_path))
    assert collect_sorted(
        read_token_store(spark, str(tmp_path)), "doc_id", "ids"
    ) == list(enumerate(reference_token_ids(texts)))


def test_blank_texts_store_only_eos_token(spark, tmp_path):
    write_token_store(documents(spark, [(1, None), (2, " ")]), str(tmp_path))
    assert collect_sorted(read_token_store(spark, str(tmp_path)), "start", "ids") == [
        (0, [1]),
        (1, [1]),
    ]


def test_orc_files_are_sorted_and_striped_and_lookups_skip_most_rows(spark, tmp_path):
    rows = [(2 * n, generate_text(12, n)) for n in reversed(range(20_000))]
    write_token_store(
        documents(spark, rows), str(tmp_path), layout=OrcLayout(stripe_bytes=64 << 10)
    )
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(0, 40_000, 2))
    assert (
        sum(file.nstripes for file in files) > len(files)
        and files[0].row_index_stride == 1000
    )

    result_df = read_token_store(spark, str(tmp_path), [30_002])
    assert collect_sorted(result_df, "ids") == [
        tuple(reference_token_ids([generate_text(12, 15_001)]))
    ]
    assert count_scanned_rows(result_df) <= 1000
    # An odd doc_id is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(read_token_store(spark, str(tmp_path), [30_003])) == 0


def test_stores_all_duplicate_rows(spark, tmp_path):
    write_token_store(documents(spark, [(1, "the")] * 300), str(tmp_path))
    assert collect_sorted(read_token_store(spark, str(tmp_path)), "start") == [
        (2 * i,) for i in range(300)
    ]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, [(1, "late")]), str(tmp_path))


def test_report_returns_offsets_and_checksums(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted(queries.read_corpus_table(spark, sample_dir), "doc_id", "text"),
        strict=True,
    )
    token_ids = reference_token_ids(texts)
    token_counts = list(map(len, token_ids))
    checksums = [
        zlib.crc32(np.array(doc_token_ids, "<u4")) for doc_token_ids in token_ids
    ]
    expected = zip(
        doc_ids,
        [0, *accumulate(token_counts)][:-1],
        token_counts,
        checksums,
        strict=True,
    )
    assert collect_sorted(queries.stored_token_ids(spark, sample_dir)) == list(expected)
