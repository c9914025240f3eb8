import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from hailgrid.llm import queries
from hailgrid.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    sample_training_texts,
    with_language,
)
from tests.llm.corpora import (
    LABELLED_DOCUMENT_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

TRAINING_ROWS = [
    (seed, generate_text(40, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(8)
] + [(9, "k", "north")]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (10, None, "west"),
        (11, "", "west"),
        (12, "unlabelled", None),
        *TRAINING_ROWS[:3],
    ]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, TRAINING_ROWS + ignored_rows, LABELLED_DOCUMENT_SCHEMA)
        ),
        order=3,
    )


def reference_bits(training_texts: list[bytes], text: bytes, order: int) -> float:
    context_counts = defaultdict(Counter)
    for sample in training_texts:
        for pos, byte in enumerate(sample):
            for length in range(min(order, pos) + 1):
                context_counts[sample[pos - length : pos]][byte] += 1
    bits = 0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            if byte_counts := context_counts.get(text[pos - length : pos]):
                total = sum(
                    count
                    for symbol, count in byte_counts.items()
                    if symbol not in excluded
                ) + len(byte_counts)
                bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
                if byte in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_coder(model):
    texts = [
        generate_text(30, 50, "south"),
        "",
        "k",
        "ka\x00\x00zz 漢 vikño",
        generate_text(5, 51, "east") + generate_text(5, 52),
        "",
    ]
    corpora = [
        [text.encode() for _, text, label in TRAINING_ROWS if label == lang]
        for lang in sorted(SYLLABLES)
    ]
    expected = [
        [reference_bits(corpus, text.encode(), 3) for corpus in corpora]
        for text in texts
    ]
    assert list(model.trees) == sorted(SYLLABLES)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"", b"k", b"vik", b"zka", b"zzz"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(b"\x01" + context + bytes([byte])) for byte in range(256)]
    )
    assert np.exp2(-model.trees["north"].bits(ngrams)).sum() == pytest.approx(1)


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = [*make_edge_case_rows(), (20, "12 + 3 = 😀")]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = collect_sorted(
        with_language(docs, model), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(rows)
    for text, lang, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 1 / 3 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_ties_resolve_to_first_language_and_low_confidence_rows_are_dropped(spark):
    labelled_df = documents(
        spark,
        [(1, "same", lang) for lang in "cab"] + [(2, "другой", "d")],
        LABELLED_DOCUMENT_SCHEMA,
    )
    model = fit_language_model(labelled_df)
    docs = with_conflicting_columns(labelled_df)
    assert collect_sorted(with_language(docs, model), "lang_pred", "score")[0] == (
        "a",
        pytest.approx(1 / 3),
    )
    assert collect_sorted(filter_by_language_score(docs, model)) == collect_sorted(
        docs.filter("doc_id = 2")
    )


def test_max_bits_per_byte_filters_out_unknown_languages(spark, model):
    docs = documents(spark, [(1, generate_text(30, 60)), (2, "漢字の文"), (3, None)])
    assert collect_sorted(
        filter_by_language_score(docs, model, min_score=0), "doc_id"
    ) == [(1,), (2,)]
    assert collect_sorted(
        filter_by_language_score(docs, model, max_bits_per_byte=8), "doc_id"
    ) == [(1,)]


def test_training_sample_is_bounded_per_language_and_covers_all_languages(spark):
    rows = [(n, generate_text(20, n), "north") for n in range(2000)] + [
        (0, generate_text(5000, 0, "east"), "east")
    ] * 50
    sample_df = sample_training_texts(
        documents(spark, rows, LABELLED_DOCUMENT_SCHEMA), 20_000
    )
    east_stats, north_stats = collect_sorted(
        sample_df.groupBy("lang").agg(F.count("*"), F.sum(octet_length("text")))
    )
    assert east_stats[1] == 1 and 14_000 < north_stats[2] < 26_000


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_df = documents(spark, [], LABELLED_DOCUMENT_SCHEMA)
    docs = documents(spark, [(1, "word"), (2, "42")])
    empty_model = fit_language_model(empty_df)
    assert (
        collect_sorted(with_language(docs, empty_model), "lang_pred") == [("und",)] * 2
    )
    assert collect_sorted(filter_by_language_score(docs, empty_model)) == [(1, "word")]
    assert with_language(empty_df, model).collect() == []


def test_report_meets_accuracy_threshold_on_held_out_documents(spark, sample_dir):
    labels = dict(
        collect_sorted(queries.read_corpus_table(spark, sample_dir), "doc_id", "lang")
    )
    report = collect_sorted(
        queries.predicted_languages(spark, sample_dir),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert [row[:2] for row in report] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang in report if held_out]
        )
        > 0.98
    )
