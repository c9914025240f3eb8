"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.llm import queries
from hailgrid.llm.pii import BootstrapConfig, redact_pii, with_pii_spans
from hailgrid.llm.pii_rules import (
    KINDS,
    find_candidate_ranges,
    possible_kinds,
    find_seed_spans,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.-+ ()é_%:*٣",
    "a",
    "b.c",
    "0",
    "1",
    "25",
    "256",
    "1.2.",
    "4242",
    "424242424242",
    "+1 202 555 01",
]
pii_like_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


def passes(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    luhn_digits = "".join(
        str(digit * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
    )
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*m.span(), kind)
        for kind in KINDS
        for m in re.finditer(REFERENCE_PATTERNS[kind], text)
        if passes(kind, m[0])
    ]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def detect_non_rule_pii(spark, texts, **config_kwargs) -> set[tuple[str, str]]:
    results = with_pii_spans(
        documents(spark, enumerate(texts)), BootstrapConfig(**config_kwargs)
    ).collect()
    return {
        (span.kind, row.text[span.start : span.end])
        for row in results
        for span in row.spans
        if not span.by_rule
    }


@settings(deadline=None, max_examples=1000)
@given(pii_like_texts)
def test_seeds_match_reference_regexes_and_candidates_do_not_overlap(text):
    seeds = find_seed_spans(text)
    assert seeds == reference_spans(text)
    covered_positions = {pos for start, end, _ in seeds for pos in range(start, end)}
    for start, end in find_candidate_ranges(text, seeds):
        assert covered_positions.isdisjoint(range(start, end))
        covered_positions.update(range(start, end))


@pytest.mark.parametrize(
    ("identifier", "kinds"),
    [
        ("555-0199", ["phone"]),
        ("(202) 555-0199", ["phone"]),
        ("+44 (0) 12 345", ["phone"]),
        ("4242 **** **** 4241", ["card"]),
        ("zoë@intranet", ["email"]),
        ("fe80::1:2ab", ["ip"]),
        ("order-77812", []),
    ],
)
def test_candidates_are_whole_identifiers(identifier, kinds):
    text = f"see: {identifier}, please"
    assert [
        text[start:end]
        for start, end in find_candidate_ranges(text, find_seed_spans(text))
    ] == [identifier]
    assert possible_kinds(identifier) == kinds


@pytest.mark.parametrize("unit", ["a", "7", "a.", "1.", "@", "+1", "1 ", "0"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = unit * 100_000 + "1.1.1.1 x@y.example"
    seeds = find_seed_spans(text)
    assert seeds[-1] == (len(text) - 11, len(text), "email")
    assert all(end < len(text) - 11 for _, end in find_candidate_ranges(text, seeds))


def test_bootstrapping_discovers_more_identifiers_in_later_passes(spark):
    seed_texts = [
        f"{generate_text(3, n)} ring me on +1 202 555 01{n:02}" for n in range(100)
    ]
    dual_context_texts = [
        f"{generate_text(3, n)} {context} 555-01{n:02}"
        for n in range(40)
        for context in ("ring me on", "pager")
    ]
    texts = [
        *seed_texts,
        *(text.replace("202", "303") for text in seed_texts),
        *dual_context_texts,
        "pager 555-0777",
        "invoice 555-0888",
    ]
    first_pass_pii = detect_non_rule_pii(spark, texts, passes=1, min_score=0.6)
    assert first_pass_pii == {("phone", f"555-01{n:02}") for n in range(40)}
    assert detect_non_rule_pii(spark, texts, min_score=0.6) == first_pass_pii | {
        ("phone", "555-0777")
    }


def test_one_context_can_detect_multiple_pii_kinds(spark):
    seed_texts = [
        f"contact: {seed}"
        for n in range(20)
        for seed in (f"user{n}@example.com", f"+1 202 555 01{n:02}")
    ]
    detected_pii = detect_non_rule_pii(
        spark, [*seed_texts, "contact: zoë@intranet", "contact: 555-0199"]
    )
    assert detected_pii == {("email", "zoë@intranet"), ("phone", "555-0199")}


def test_bootstrapping_ignores_ambiguous_contexts_duplicates_and_format_mismatches(
    spark,
):
    ambiguous_texts = [f"number +1 202 555 01{n:02}" for n in range(20)] + [
        f"number 77001{n:02}" for n in range(20)
    ]
    duplicate_texts = ["dial +1 202 555 0100"] * 50 + ["dial 555-0199"]
    mismatched_texts = [f"mail user{n}@example.com" for n in range(30)] + [
        "mail 2024-01-31"
    ]
    assert (
        detect_non_rule_pii(spark, ambiguous_texts + duplicate_texts + mismatched_texts)
        == set()
    )


def test_each_edge_case_row_gets_spans_with_code_point_offsets(
    spark, nothing_fits_broadcast
):
    rows = [
        *make_edge_case_rows(),
        (7, "😀 a@b.example"),
        (7, "😀 a@b.example"),
        (None, "10.0.0.1"),
    ]
    results = with_pii_spans(with_conflicting_columns(documents(spark, rows))).collect()
    expected = [
        (doc_id, reference_spans(text or "") if len(text or "") < 99 else [], "theirs")
        for doc_id, text in rows
    ]
    assert sort_nulls_first(
        (row.doc_id, [span[:3] for span in row.spans], row.doc) for row in results
    ) == sort_nulls_first(expected)


def test_span_offsets_are_correct_in_every_block_of_large_partition(spark):
    rows = [(doc_id, "é" * (400_000 + doc_id) + " a@b.example") for doc_id in range(15)]
    result_df = with_pii_spans(documents(spark, rows).coalesce(1))
    assert collect_sorted(result_df, "doc_id", "spans.start") == [
        (doc_id, [400_001 + doc_id]) for doc_id in range(15)
    ]


def test_redaction_covers_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        *make_edge_case_rows(),
        (7, "é a@b.example, +424242424242 or 10.0.0.1@c.example!"),
    ]
    expected = [*make_edge_case_rows(), (7, "é [EMAIL], [PHONE] or [EMAIL]!")]
    redacted_df = redact_pii(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted(redacted_df) == collect_sorted(
        with_conflicting_columns(documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert with_pii_spans(documents(spark, [])).collect() == []


def test_report_counts_and_lists_spans(spark, sample_dir):
    texts = dict(
        collect_sorted(queries.read_corpus_table(spark, sample_dir), "doc_id", "text")
    )
    report = collect_sorted(queries.personal_data(spark, sample_dir))
    assert [row[0] for row in report] == list(texts)
    for doc_id, *counts, digest, spans in report:
        expected = [
            f"{kind}:{start}:{end}"
            for start, end, kind in reference_spans(texts[doc_id] or "")
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
