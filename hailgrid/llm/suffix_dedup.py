"""Passage-level deduplication with a sparse suffix array.

A *window* is ``min_words`` consecutive words, and a word is repeated if it lies in a window that occurred earlier in
the corpus. A window's *minimiser* is its half-window n-gram with the smallest hash. Equal windows have equal
minimisers, so only suffixes that start at a minimiser are kept, about one in thirteen:

1. Suffixes are bucketed by their leading words, the *anchor*. Singleton buckets have no match and are dropped.
2. The remaining suffixes, each with the left and right context that its windows cover, are sorted and compared with
   their neighbours. When a match spans a full window, both occurrences are marked and the later one is identified.
3. Marked windows are merged into passages per document.

Buckets of very common anchors are salted to handle skew. Each sub-bucket marks all its windows as later occurrences
and emits its local first occurrences as candidates. An aggregation selects the earliest candidate, whose mark then
overrides the sub-bucket's.

Words are compared by 32-bit hashes and anchors by 64-bit hashes, so that no task needs another document's text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from hailgrid.llm import arrays
from hailgrid.llm.plumbing import (
    DOCUMENT_KEY,
    to_record_batch,
    document_key,
    rebatch_by_text_size,
    sanitized_text,
    with_text_columns,
)
from hailgrid.operators.skew import salted_join
from hailgrid.schemas import BINARY, INT, LONG, STRING, make_schema
from hailgrid.workspace import materialize_as_table

MIN_WORDS = 50

_KEY = make_schema(doc_order=LONG, text_hash=LONG)
_SUFFIX_SCHEMA = make_schema(
    _KEY, position=INT, anchor=LONG, pieces=LONG, before=BINARY, after=BINARY
)
_WINDOW_SCHEMA = make_schema(_KEY, first=INT, last=INT, mark=INT, digest=LONG)
_SPANS_TYPE = ArrayType(make_schema(start=INT, end=INT))
_RESULT_SCHEMA = make_schema(
    doc_id=LONG,
    n_words=LONG,
    n_repeated_words=LONG,
    n_removed_words=LONG,
    spans=_SPANS_TYPE,
    text=STRING,
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Occurrence marks for a window. If a window has two marks, the lower value takes precedence.
_ONLY, _FIRST, _LATER, _UNMARKED = range(4)


class _Suffixes(NamedTuple):
    """Suffixes at word ``position`` of text ``row``, with context lengths ``before`` and ``after`` the anchor."""

    row: np.ndarray
    position: np.ndarray
    anchor: np.ndarray
    before: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class _WindowConfig:
    window: int

    @property
    def slack(self) -> int:
        """The number of words in a window outside its anchor."""
        return self.window // 2

    @property
    def anchor(self) -> int:
        return self.window - self.slack


def _mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ state >> 29


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that build a sliding-window aggregate over ``width`` elements by repeated doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a nonzero hash of each word and the word offsets of the texts."""
    words = arrays.split_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
        np.uint32,
    )
    return np.maximum(hashes, 1)[words.codes], words.offsets


def _find_minimisers(
    word_hashes: np.ndarray, offsets: np.ndarray, shape: _WindowConfig
) -> _Suffixes:
    anchors = _mix_hash(word_hashes.astype(np.uint64), 0)
    for step in _doubling_steps(shape.anchor):
        anchors = _mix_hash(anchors[:-step] * _HASH_MULTIPLIER, anchors[step:])
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost anchor.
    rolling_min = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
    for step in _doubling_steps(shape.slack + 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    window_starts = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - shape.window + 1, 0)
    )
    minimisers = (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    first = np.flatnonzero(np.diff(minimisers, prepend=-1))
    last = np.flatnonzero(np.diff(minimisers, append=-1))
    anchor_starts = minimisers[first]
    row = offsets.searchsorted(anchor_starts, "right") - 1
    context_lengths = (
        anchor_starts - window_starts[first],
        window_starts[last] + shape.slack - anchor_starts,
    )
    return _Suffixes(
        row,
        anchor_starts - offsets[row],
        anchors[anchor_starts].view(np.int64),
        *context_lengths,
    )


def _compute_anchors(shape: _WindowConfig, texts: pa.Array) -> list[pa.Array]:
    suffixes = _find_minimisers(*_hash_words(texts), shape)
    return [
        arrays.to_list_array(
            suffixes.anchor, suffixes.row.searchsorted(np.arange(len(texts) + 1))
        )
    ]


def _extract_shared_suffixes(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's suffixes indexed by ``shared``, with left and right context ordered outward from the anchor."""
    for docs in rebatch_by_text_size(batches):
        word_hashes, offsets = _hash_words(docs["text"])
        suffixes, shared = (
            _find_minimisers(word_hashes, offsets, shape),
            docs["shared"].flatten(),
        )
        indices = suffixes.row.searchsorted(
            arrays.parent_indices(docs["shared"].value_lengths())
        ) + shared.field("number")
        row, position, anchor, before, after = (column[indices] for column in suffixes)
        anchor_starts = offsets[row] + position
        contexts = (
            arrays.to_binary_array(
                word_hashes[-arrays.concat_ranges(1 - anchor_starts, before)],
                arrays.lengths_to_offsets(before),
            ),
            arrays.to_binary_array(
                word_hashes[arrays.concat_ranges(anchor_starts + shape.anchor, after)],
                arrays.lengths_to_offsets(after),
            ),
        )
        key_columns = docs.select(DOCUMENT_KEY).take(row).columns
        yield to_record_batch(
            _SUFFIX_SCHEMA,
            *key_columns,
            position,
            anchor,
            shared.field("pieces"),
            *contexts,
        )


class _SortedSuffixes:
    """Suffixes sorted by bucket and one side's context, with the longest common prefix (LCP) of adjacent entries."""

    def __init__(self, buckets: np.ndarray, packed: pa.Array, width: int):
        data, offsets = arrays.flatten_bytes(packed)
        self.lengths = np.diff(offsets) // 4
        keys = np.zeros((len(buckets), 1 + width), np.uint32)
        keys[:, 0], self.words = buckets, keys[:, 1:]
        self.words[np.arange(width) < self.lengths[:, None]] = data.view(np.uint32)
        order = keys.view(f"V{keys.strides[0]}").ravel().argsort()
        prefix_matches = np.logical_and.accumulate(
            keys[order[1:]] == keys[order[:-1]], axis=1
        )
        self._shared = np.append(-1, prefix_matches.sum(axis=1) - 1)
        self._rank = order.argsort()

    def classes(self, depth: int) -> np.ndarray:
        """Return equivalence class ids that group suffixes by bucket and their first ``depth`` context words."""
        return np.cumsum(self._shared < depth)[self._rank]


def _bucket_ids(suffixes: pa.RecordBatch) -> np.ndarray:
    return arrays.lengths_to_offsets(
        (np.diff(suffixes["anchor"]) != 0) | (np.diff(suffixes["piece"]) != 0)
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = _bucket_ids(batch).argmax()
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from pending


def _find_repeated_windows(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield marked runs of windows, plus each first occurrence in a salted bucket with a ``digest`` of its words.

    Suffixes within a bucket must be sorted in corpus order.
    """
    for suffixes in _rebatch_by_bucket(batches):
        buckets, keys = _bucket_ids(suffixes), suffixes.select(DOCUMENT_KEY)
        position, anchor, num_salts = (
            suffixes[name].to_numpy() for name in ("position", "anchor", "pieces")
        )
        left, right = (
            _SortedSuffixes(buckets, suffixes[side], shape.slack)
            for side in ("before", "after")
        )
        is_later, is_first = np.zeros((2, len(suffixes), shape.slack + 1), bool)
        for after, before in enumerate(range(shape.slack, -1, -1)):
            rows = np.flatnonzero((left.lengths >= before) & (right.lengths >= after))
            match_keys = left.classes(before)[rows] << 32 | right.classes(after)[rows]
            _, first_rows, counts = np.unique(
                match_keys, return_index=True, return_counts=True
            )
            first_rows = rows[first_rows]
            is_salted = num_salts[first_rows] > 1
            (
                is_later[rows, after],
                is_later[first_rows, after],
                is_first[first_rows, after],
            ) = (True, is_salted, ~is_salted & (counts > 1))
            if len(candidates := first_rows[is_salted]):
                digest = _mix_hash(anchor[candidates].view(np.uint64), before)
                start = position[candidates] - before
                for word_hashes in (
                    *left.words[candidates, :before].T,
                    *right.words[candidates, :after].T,
                ):
                    digest = _mix_hash(digest, word_hashes)
                mark_and_digest = np.where(
                    counts[is_salted] > 1, _FIRST, _ONLY
                ), digest.view(np.int64)
                yield to_record_batch(
                    _WINDOW_SCHEMA,
                    *keys.take(candidates).columns,
                    start,
                    start,
                    *mark_and_digest,
                )
        for mark, mask in ((_LATER, is_later), (_FIRST, is_first)):
            rows, boundaries = np.diff(
                mask, axis=1, prepend=False, append=False
            ).nonzero()
            first, end = (position[rows] - shape.slack + boundaries).reshape(-1, 2).T
            mark_and_digest = np.full(len(first), mark), pa.nulls(len(first))
            yield to_record_batch(
                _WINDOW_SCHEMA,
                *keys.take(rows[::2]).columns,
                first,
                end - 1,
                *mark_and_digest,
            )


def _remove_spans(
    text: bytes, starts: list[int], ends: list[int]
) -> tuple[list[tuple[int, int]], str]:
    """Remove byte ranges and their trailing whitespace. Return the ranges in code points and the remaining text."""
    spans = []
    segments = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip([*starts, len(text)], [*ends, len(text)], strict=True):
        segments.append(
            text[byte_offset:start].lstrip() if byte_offset else text[:start]
        )
        char_start = char_offset + len(text[byte_offset:start].decode())
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode())
        spans.append((char_start, char_offset))
    return spans[:-1], b"".join(segments).decode()


def _expand_window_marks(runs: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return the mark of the window starting at each word in a batch of texts."""
    first, last, mark = map(np.asarray, runs.flatten().flatten())
    starts = offsets[arrays.parent_indices(runs.value_lengths().fill_null(0))] + first
    lengths = last - first + 1
    marks = np.full(offsets[-1], _UNMARKED, mark.dtype)
    np.minimum.at(marks, arrays.concat_ranges(starts, lengths), mark.repeat(lengths))
    return marks


def _windows_to_passages(
    window_mask: np.ndarray, offsets: np.ndarray, shape: _WindowConfig
) -> tuple[np.ndarray, ...]:
    """Merge the selected windows into passages and return each passage's text index and start and end word offsets."""
    starts = np.flatnonzero(window_mask)
    return arrays.merge_ranges_by_label(
        offsets.searchsorted(starts, "right") - 1, starts, starts + shape.window
    )


def _remove_passages(
    shape: _WindowConfig, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's ``runs`` of windows into passages and remove them from the text."""
    for docs in rebatch_by_text_size(batches):
        words = arrays.split_words(docs["text"])
        byte_offsets = arrays.flatten_bytes(docs["text"])[1]
        marks = _expand_window_marks(docs["runs"], words.offsets)
        repeated = _windows_to_passages(
            (marks == _FIRST) | (marks == _LATER), words.offsets, shape
        )
        removed = (
            _windows_to_passages(marks == _LATER, words.offsets, shape)
            if keep_first
            else repeated
        )
        word_counts = [
            np.bincount(rows, end - first, len(docs)).astype(np.int64)
            for rows, first, end in (repeated, removed)
        ]

        rows, first, end = removed
        byte_ranges = (
            np.stack([words.starts[first], words.ends[end - 1]]) - byte_offsets[rows]
        )
        texts = docs["text"].to_pylist()
        spans = [[]] * len(docs)
        for row, index, count in zip(
            *np.unique(rows, return_index=True, return_counts=True), strict=True
        ):
            spans[row], texts[row] = _remove_spans(
                texts[row].encode(), *byte_ranges[:, index : index + count].tolist()
            )
        yield to_record_batch(
            _RESULT_SCHEMA,
            docs["doc_id"],
            np.diff(words.offsets),
            *word_counts,
            spans,
            texts,
        )


def _find_shared_anchors(
    keyed_docs: DataFrame, shape: _WindowConfig, bucket_rows: int
) -> DataFrame:
    """Return each document's suffix indices that fall in non-singleton buckets, with each bucket's salt count."""
    anchors = with_text_columns(
        keyed_docs,
        partial(_compute_anchors, shape),
        make_schema(anchors=ArrayType(LONG)),
    )
    anchors = materialize_as_table(anchors.select(*DOCUMENT_KEY, "anchors"))
    anchors = anchors.select(
        *DOCUMENT_KEY, posexplode("anchors").alias("number", "anchor")
    )
    anchor_counts = anchors.groupBy("anchor").count().filter("count > 1")
    buckets = anchor_counts.select(
        "anchor", ceil(col("count") / bucket_rows).alias("pieces")
    )
    shared = salted_join(anchors, buckets, ["anchor"], "inner").groupBy(*DOCUMENT_KEY)
    return shared.agg(collect_set(struct("number", "pieces")).alias("shared"))


def _find_repeated_runs(suffixes: DataFrame, shape: _WindowConfig) -> DataFrame:
    """Return each document's marked ``runs``, covering all of its windows that occur more than once."""
    salted = suffixes.withColumn(
        "piece", pmod(xxhash64(*DOCUMENT_KEY, "position"), col("pieces"))
    )
    ordered = salted.repartition("anchor", "piece").sortWithinPartitions(
        "anchor", "piece", *DOCUMENT_KEY, "position"
    )
    windows = ordered.mapInArrow(partial(_find_repeated_windows, shape), _WINDOW_SCHEMA)

    # With partial aggregation, each task shuffles one candidate per digest.
    # Runs without a digest each form their own group and pass through unchanged.
    run = struct(*DOCUMENT_KEY, "first", "last", "mark")
    is_passthrough = isnull("digest")
    groups = windows.groupBy("digest", when(is_passthrough, run).alias("passing"))
    earliest = F.min(when(~is_passthrough, run))
    earliest = when(
        F.count("*") > 1, earliest.withField("mark", lit(_FIRST))
    ).otherwise(earliest)
    runs = groups.agg(earliest.alias("earliest")).select(
        coalesce("passing", "earliest").alias("run")
    )
    runs_agg = collect_list(struct("first", "last", "mark")).alias("runs")
    return runs.select("run.*").groupBy(*DOCUMENT_KEY).agg(runs_agg)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    keep_first: bool = True,
    bucket_rows: int = 512,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that already occurred in the same or an earlier document.

    If ``keep_first`` is false, the first occurrence is also removed. Words are split on ASCII whitespace and compared
    without normalization. Each output row has ``doc_id``, ``n_words``, ``n_repeated_words`` (in any occurrence),
    ``n_removed_words``, the removed ``spans`` in code points (end-exclusive), and the remaining ``text``.

    Documents are ordered by id, with nulls last and ties broken by a hash of the text. Rows with the same id and text
    are treated as one document and get the same result. Null text is treated as empty, and empty input yields no rows.
    Buckets with more than ``bucket_rows`` suffixes are salted, which does not affect the result.
    """
    shape = _WindowConfig(min_words)
    join_keys = list(DOCUMENT_KEY)
    keyed_docs = docs.select(
        col("doc_id").cast("long"), *document_key(), sanitized_text()
    )
    # Shuffle the texts once so that both joins reuse the same exchange.
    texts = keyed_docs.repartition(*join_keys)
    candidate_docs = texts.join(
        _find_shared_anchors(keyed_docs, shape, bucket_rows).hint("shuffle_hash"),
        join_keys,
    ).dropDuplicates(join_keys)
    runs = _find_repeated_runs(
        candidate_docs.mapInArrow(
            partial(_extract_shared_suffixes, shape), _SUFFIX_SCHEMA
        ),
        shape,
    )
    return texts.join(runs.hint("shuffle_hash"), join_keys, "left").mapInArrow(
        partial(_remove_passages, shape, keep_first), _RESULT_SCHEMA
    )
