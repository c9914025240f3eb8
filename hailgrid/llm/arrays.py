"""Executor-side helpers for ragged arrays: ``n`` texts or lists stored as one flat array with ``n + 1`` offsets."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.r_[True, has_gap]], ends[np.r_[has_gap, True]]


def merge_ranges_by_label(
    label: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply ``merge_ranges`` within each ``label`` group and return the results sorted by label."""
    starts, ends = merge_ranges(label << 32 | start, label << 32 | end)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``keys``, returning indices and a match mask. ``sorted_keys`` must not be empty."""
    indices = np.minimum(sorted_keys.searchsorted(keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous chunks of similar total size. Excluding its last row, each fits within ``limit``."""
    offsets = lengths_to_offsets(sizes)
    split_points = np.linspace(0, offsets[-1], offsets[-1] // limit + 1, endpoint=False)
    return (
        slice(*bounds)
        for bounds in pairwise(
            np.unique([*offsets.searchsorted(split_points), len(sizes)]).tolist()
        )
    )


def text_chunk_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Chunk texts by byte length using ``chunk_slices``. Individual texts are never split."""
    return chunk_slices(np.diff(flatten_bytes(texts)[1]), limit)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``offsets`` mark text boundaries in ``codes``.

    ``starts`` and ``ends`` are byte positions in the ``flatten_bytes`` output for the texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Tokenize texts into words, defined as maximal runs of bytes not in the ASCII ``separators``."""
    data, offsets = flatten_bytes(texts)
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    words = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        starts.searchsorted(offsets),
        starts,
        ends,
    )
