"""Exact token counts without materializing token ids.

Most pre-tokens in a corpus are themselves vocabulary entries. An entry may be unreachable through the BPE merges, so
every entry is encoded once up front to check that it yields a single token. Pre-tokens that match a verified entry
count as one token, and only the rest go through BPE merging.
"""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, Tokenizer, normalizers

from hailgrid.llm.arrays import lengths_to_offsets
from hailgrid.llm.merges import MergeRules
from hailgrid.llm.plumbing import BroadcastModel, read_vocabulary, with_text_columns
from hailgrid.llm.pretokens import build_character_classes, split_pretokens
from hailgrid.schemas import LONG, make_schema

BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


@cache
def tokenizers_classes() -> np.ndarray:
    return build_character_classes(
        lambda pattern, text: normalizers.Replace(
            Regex(f"[^{pattern}]+"), ""
        ).normalize_str(text)
    )


def _unicode_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Visible Latin-1 bytes represent themselves. The other bytes are assigned consecutive code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _require_plain_byte_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE tokenizers, without normalizer or affixes, can be counted"
        )


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer in the Hugging Face ``tokenizers`` JSON format."""

    def __init__(self, tokenizer_json: str, char_classes: np.ndarray):
        spec = json.loads(tokenizer_json)
        char_to_byte = _unicode_to_byte_map()
        _require_plain_byte_bpe(spec)
        vocab = spec["model"]["vocab"]
        model = Tokenizer.from_str(tokenizer_json).model
        single_token_entries = (
            entry
            for entry in vocab
            if char_to_byte.keys() >= set(entry) and len(model.tokenize(entry)) == 1
        )
        self.whole_tokens = pa.array(
            (bytes(map(char_to_byte.get, entry)) for entry in single_token_entries),
            pa.binary(),
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        rules = [
            (vocab[left], vocab[right], rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        ]
        self._merges = MergeRules(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)], rules
        )
        self._classes = char_classes
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = "|".join(
            "".join(rf"\x{{{ord(char):x}}}" for char in token) for token in added_tokens
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._added:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._added)
        # Every segment except the last in each text is followed by one added token.
        return (
            np.diff(
                lengths_to_offsets(self._count_ordinary(segments.values) + 1)[
                    segments.offsets
                ]
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens = split_pretokens(texts, self._classes)
        counts = np.ones(len(pretokens.distinct), np.int32)
        unmatched_indices = np.flatnonzero(
            pc.invert(pc.is_in(pretokens.distinct, self.whole_tokens))
        )
        counts[unmatched_indices] = self._merges.encode(
            pretokens.distinct.take(unmatched_indices)
        ).value_lengths()
        return np.diff(lengths_to_offsets(counts[pretokens.codes])[pretokens.offsets])


def with_token_count(
    docs: DataFrame, tokenizer_file: str = BYTE_TOKENIZER, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, which is true if ``n_tokens`` exceeds ``limit``.

    Counts match the ``tokenizers`` library without BOS or EOS tokens. A special token in the text counts as one token,
    and null text has zero tokens. Rows are counted independently, regardless of id, and no shuffle is required.
    """
    counter = BroadcastModel(
        docs.sparkSession,
        TokenCounter(read_vocabulary(tokenizer_file), tokenizers_classes()),
    )

    def count_bytes_and_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return pc.binary_length(texts), counter.value.count(texts)

    with_counts = with_text_columns(
        docs,
        count_bytes_and_tokens,
        make_schema(n_bytes=LONG, n_tokens=LONG),
        block_bytes=12 << 20,
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)
