r"""Pre-tokenization for byte-level BPE, vectorized over a block of texts.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Their
boundaries depend only on the classes of neighbouring characters, so no regular expression runs over the text.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hailgrid.llm.arrays import to_binary_array, flatten_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_classes(filter_chars: Callable[[str, str], str]) -> np.ndarray:
    """Build a lookup table from code point to character class.

    ``filter_chars(pattern, text)`` must return the characters that match. Tokenizer libraries support different Unicode
    versions, so each library supplies its own matcher.
    """
    all_chars = (
        np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        classes[_code_points(filter_chars(pattern, all_chars))] = char_class
    return classes


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``codes`` index into ``distinct``, and ``offsets`` delimit each text's codes."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_pretokens(texts: pa.Array, classes: np.ndarray) -> Pretokens:
    data, offsets = flatten_bytes(texts)
    starts = np.flatnonzero(
        _pretoken_start_mask(data, offsets, _byte_classes(data, classes))
    )
    pretokens = to_binary_array(data, starts).dictionary_encode()
    return Pretokens(
        pretokens.dictionary, pretokens.indices.to_numpy(), starts.searchsorted(offsets)
    )


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character that it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    is_multibyte = data >= 0x80
    code_points = _code_points(data[is_multibyte].tobytes().decode())
    byte_classes[is_multibyte] = np.repeat(
        classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def _pretoken_start_mask(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the bytes that start a pre-token, with a trailing True marking the end of the data."""
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    start_mask = is_text_start.copy()
    class_changes = byte_classes[1:] != byte_classes[:-1]
    start_mask[1:-1] |= class_changes & (data[:-1] != ord(" "))

    # The last character of a whitespace run (up to three bytes) starts a new pre-token, unless the text ends there.
    last_space = np.flatnonzero(
        class_changes & (byte_classes[:-1] == _SPACE) & ~is_text_start[1:-1]
    )
    for _ in range(2):
        last_space -= (data[last_space] & 0xC0) == 0x80
    start_mask[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & start_mask[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for step, byte in enumerate(suffix, 1):
            positions = positions[~is_text_start[positions + step]]
            positions = positions[data[positions + step] == byte]
        start_mask[positions + 1], start_mask[positions + 1 + len(suffix)] = False, True
    return start_mask
