"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document: a *segment* holds a few megabytes of whole texts with consecutive word positions.
It stores one row per term with the term's positions, and one row per document with the position of its first word.
This keeps posting lists short even for the most frequent term. A search needs one shuffle, which includes only the
posting lists of the query terms.

Phrase matching takes its candidates from the positions of the phrase's rarest term in the segment. Each remaining term,
in ascending order of frequency, filters them to those with a posting at the expected offset. The texts are not reread.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, pmod, xxhash64

from hailgrid.llm import arrays
from hailgrid.llm.plumbing import (
    DOCUMENT_KEY,
    BroadcastModel,
    to_record_batch,
    document_key,
    rebatch_by_text_size,
    sanitized_text,
)
from hailgrid.schemas import BINARY, INT, LONG, make_schema

WINDOW_WORDS = 13

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_DOCUMENT_SCHEMA = make_schema(
    doc_id=LONG, doc_order=LONG, text_hash=LONG, first=INT, n_words=LONG
)
_INDEX_SCHEMA = make_schema(_DOCUMENT_SCHEMA, segment=LONG, term=BINARY, gaps=BINARY)
_MATCH_SCHEMA = make_schema(
    doc_id=LONG, doc_order=LONG, text_hash=LONG, start=INT, end=INT
)
_CANDIDATES_PER_BATCH = 1 << 20


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    return arrays.split_words(pc.ascii_lower(texts), _SEPARATORS)


def _build_segment_rows(
    docs: pa.RecordBatch, segment_id: int
) -> Iterator[pa.RecordBatch]:
    def make_batch(num_rows: int, **columns) -> pa.RecordBatch:
        columns["segment"] = np.full(num_rows, segment_id)
        return to_record_batch(
            _INDEX_SCHEMA,
            *(columns.get(name, pa.nulls(num_rows)) for name in _INDEX_SCHEMA.names),
        )

    words = _tokenize(docs["text"])
    key_columns = {name: docs[name] for name in ("doc_id", *DOCUMENT_KEY)}
    yield make_batch(
        len(docs),
        **key_columns,
        first=words.offsets[:-1],
        n_words=np.diff(words.offsets),
    )

    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype("<i4")
    offsets = arrays.lengths_to_offsets(np.bincount(words.codes))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    yield make_batch(
        len(words.vocabulary),
        term=words.vocabulary,
        gaps=arrays.to_binary_array(gaps, offsets),
    )


class _Phrases:
    """The distinct windows in a block of items, as rows of ``terms`` padded with -1, and the items containing each."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _tokenize(items["text"].combine_chunks())
        word_counts = np.diff(words.offsets)
        window_counts = np.minimum(
            word_counts, np.maximum(word_counts - window_words + 1, 1)
        )
        item_idx = arrays.parent_indices(window_counts)
        positions = arrays.concat_ranges(words.offsets[:-1], window_counts)[
            :, None
        ] + np.arange(window_words)
        windows = np.where(
            positions < words.offsets[item_idx + 1, None],
            words.codes.take(positions, mode="clip"),
            -1,
        )
        self.terms, phrase_idx = np.unique(windows, axis=0, return_inverse=True)
        pairs = np.unique(phrase_idx.ravel() << 32 | item_idx)
        self.holders = pairs & 0xFFFFFFFF
        self.holder_offsets = arrays.lengths_to_offsets(np.bincount(pairs >> 32))
        self.vocabulary = words.vocabulary
        self.item_ids = items["item_id"].combine_chunks()


class _Postings:
    """The posting lists of one segment, stored as a single sorted array of ``term << 32 | position``."""

    def __init__(self, lists: pa.Table, vocabulary: pa.Array):
        terms = pc.index_in(lists["term"], vocabulary).to_numpy().astype(np.int64)
        data, offsets = arrays.flatten_bytes(
            lists["gaps"].take(terms.argsort()).combine_chunks()
        )
        terms = np.sort(terms)
        sizes = np.diff(offsets) // 4
        prefix_sums = arrays.lengths_to_offsets(data.view("<i4"))
        keys = (
            np.repeat((terms << 32) - prefix_sums[offsets[:-1] // 4], sizes)
            + prefix_sums[1:]
        )
        self._keys = np.concatenate([[-(1 << 62)], keys, [1 << 62]])
        self._offsets = self._keys.searchsorted(np.arange(len(vocabulary) + 1) << 32)
        self.sizes = np.diff(self._offsets)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        return (
            self._keys[arrays.concat_ranges(self._offsets[terms], self.sizes[terms])]
            & 0xFFFFFFFF
        )

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a sentinel past any segment's end if none."""
        base = terms.astype(np.int64) << 32
        return np.minimum(
            self._keys[self._keys.searchsorted(base + positions)] - base, 1 << 31
        )

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a large negative sentinel if none."""
        base = terms.astype(np.int64) << 32
        return np.maximum(
            self._keys[self._keys.searchsorted(base + positions) - 1] - base, -(1 << 31)
        )


def _find_shortest_spans(
    postings: _Postings,
    terms: np.ndarray,
    pivot: np.ndarray,
    pivot_positions: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the first and last position of a minimal span near term ``pivot`` with each row's ``terms`` in order."""

    def scan_backward(positions: np.ndarray, end_column: np.ndarray) -> np.ndarray:
        for column in reversed(range(terms.shape[1])):
            positions = np.where(
                column < end_column,
                postings.last_before(terms[:, column], positions),
                positions,
            )
        return positions

    last = np.maximum(scan_backward(pivot_positions, pivot), 0) - 1
    lengths = (terms >= 0).sum(axis=1)
    for column in range(terms.shape[1]):
        last = np.where(
            column < lengths, postings.first_from(terms[:, column], last + 1), last
        )
    return scan_backward(last, lengths - 1), last


def _find_occurrences(
    postings: _Postings, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the phrase index, first position and last position of every match in a segment, in bounded batches."""
    frequencies = np.where(terms < 0, np.iinfo(np.int64).max, postings.sizes[terms])
    lengths = (terms >= 0).sum(axis=1)
    candidate_phrases = np.flatnonzero(frequencies.min(axis=1))
    by_frequency = np.zeros_like(terms)
    by_frequency[candidate_phrases] = frequencies[candidate_phrases].argsort(axis=1)
    rarest_terms = terms[candidate_phrases, by_frequency[candidate_phrases, 0]]
    for chunk in arrays.chunk_slices(
        postings.sizes[rarest_terms], _CANDIDATES_PER_BATCH
    ):
        phrase_idx = np.repeat(
            candidate_phrases[chunk], postings.sizes[rarest_terms[chunk]]
        )
        first = postings.positions(rarest_terms[chunk]) - by_frequency[phrase_idx, 0]
        for rank in range(1, terms.shape[1]):
            column = by_frequency[phrase_idx, rank]
            term = terms[phrase_idx, column]
            expected = first + column
            is_candidate = (term < 0) | (
                postings.first_from(term, expected - slop) <= expected + slop
            )
            phrase_idx = phrase_idx[is_candidate]
            first = first[is_candidate]
        last = first + lengths[phrase_idx] - 1
        if slop:
            first, last = _find_shortest_spans(
                postings,
                terms[phrase_idx],
                by_frequency[phrase_idx, 0],
                first + by_frequency[phrase_idx, 0],
            )
        within_slop = last - first < lengths[phrase_idx] + slop
        yield phrase_idx[within_slop], first[within_slop], last[within_slop]


def _search_segment(rows: pa.Table, phrases: _Phrases, slop: int) -> tuple:
    docs = rows.filter(pc.field("n_words") > 0).sort_by("first")
    postings = _Postings(rows.filter(pc.field("term").is_valid()), phrases.vocabulary)
    doc_starts = docs["first"].to_numpy()
    # Shift each document by its index to leave a gap, so that ranges never merge across documents.
    shifted_starts = doc_starts + np.arange(len(doc_starts))
    item_idx, start, end = np.zeros((3, 0), np.int64)
    for phrase_idx, first, last in _find_occurrences(postings, phrases.terms, slop):
        doc_idx = doc_starts.searchsorted(first, "right") - 1
        same_doc = doc_idx == doc_starts.searchsorted(last, "right") - 1
        phrase_idx, first, stop = arrays.merge_ranges_by_label(
            phrase_idx[same_doc],
            (first + doc_idx)[same_doc],
            (last + doc_idx + 1)[same_doc],
        )
        item_counts = np.diff(phrases.holder_offsets)[phrase_idx]
        for chunk in arrays.chunk_slices(item_counts, _CANDIDATES_PER_BATCH):
            matched_items = phrases.holders[
                arrays.concat_ranges(
                    phrases.holder_offsets[phrase_idx[chunk]], item_counts[chunk]
                )
            ]
            new_ranges = (
                matched_items,
                np.repeat(first[chunk], item_counts[chunk]),
                np.repeat(stop[chunk], item_counts[chunk]),
            )
            item_idx, start, end = arrays.merge_ranges_by_label(
                *np.hstack([(item_idx, start, end), new_ranges])
            )
    doc_idx = shifted_starts.searchsorted(start, "right") - 1
    key_columns = (
        docs[name].take(doc_idx).combine_chunks() for name in ("doc_id", *DOCUMENT_KEY)
    )
    return (
        *key_columns,
        start - shifted_starts[doc_idx],
        end - shifted_starts[doc_idx],
        phrases.item_ids.take(item_idx),
    )


class PhraseIndex:
    """A positional inverted index stored at ``path``.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for ASCII letters.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PhraseIndex":
        """Index every word in ``docs`` into the new directory ``path``, without a shuffle. A null text has no words."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segments = rebatch_by_text_size(batches, segment_bytes)
            for segment_id, segment in enumerate(
                segments, TaskContext.get().partitionId() << 32
            ):
                yield from _build_segment_rows(segment, segment_id)

        rows = docs.select(
            col("doc_id").cast("long"), *document_key(), sanitized_text()
        ).mapInArrow(index_partition, _INDEX_SCHEMA)
        rows.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``DOCUMENT_KEY`` and ``n_words`` for each indexed row."""
        return self._rows.filter(col("n_words").isNotNull()).select(
            "doc_id", *DOCUMENT_KEY, "n_words"
        )

    def search(
        self,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Find where word windows of ``items`` (``item_id``, ``text``) occur in the corpus.

        A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``slop`` is the
        total number of extra words allowed between the window's words; each minimal span within that limit is a match.
        Overlapping matches of an item are merged. Returns ``doc_id``, ``DOCUMENT_KEY``, ``item_id`` and the word
        offsets ``start`` and ``end`` (exclusive) of each merged range. The total size of the items is computed first,
        and they are searched for in blocks of about ``block_bytes``.
        """
        items = items.select("item_id", sanitized_text()).distinct()
        num_blocks = math.ceil(
            (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / block_bytes
        )
        block_id = pmod(xxhash64("item_id", "text"), num_blocks)
        matches = (
            self._search_block(items.filter(block_id == block), window_words, slop)
            for block in range(num_blocks)
        )
        return reduce(lambda acc, df: acc.union(df), matches)

    def _search_block(
        self, items: DataFrame, window_words: int, slop: int
    ) -> DataFrame:
        spark = items.sparkSession
        schema = make_schema(_MATCH_SCHEMA, item_id=items.schema["item_id"].dataType)
        phrases = _Phrases(items.toArrow(), window_words)
        broadcast_phrases = BroadcastModel(spark, phrases)

        def search_group(rows: pa.Table) -> pa.Table:
            return pa.table(
                to_record_batch(
                    schema, *_search_segment(rows, broadcast_phrases.value, slop)
                )
            )

        terms = spark.createDataFrame(
            pa.table({"term": phrases.vocabulary}), make_schema(term=BINARY)
        )
        postings = self._rows.select("segment", "term", "gaps").join(
            broadcast(terms), "term", "semi"
        )
        docs = self._rows.filter(col("n_words") > 0).select(
            "segment", *_DOCUMENT_SCHEMA.names
        )
        return (
            postings.unionByName(docs, allowMissingColumns=True)
            .groupBy("segment")
            .applyInArrow(search_group, schema)
        )
