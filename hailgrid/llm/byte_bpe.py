"""Vectorized byte-level BPE encoding and decoding.

Instead of running the merge loop per word, each task deduplicates the pre-tokens in a large block of the corpus and
applies every merge once, in rank order, to all of them. No shuffle is required.
"""

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType

from hailgrid.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    chunk_slices,
)
from hailgrid.llm.merges import MergeRules
from hailgrid.llm.plumbing import BroadcastModel, read_vocabulary, with_text_columns
from hailgrid.llm.pretokens import build_character_classes, split_pretokens
from hailgrid.schemas import BINARY, INT, LONG, make_schema

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 8 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_IDS_PER_DECODE = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    lines = map(str.split, filter(None, read_vocabulary(path).splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def tiktoken_classes() -> np.ndarray:
    def extract_matches(pattern: str, text: str) -> str:
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        encoding = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        return bytes(encoding.encode_ordinary(text)).decode()

    return build_character_classes(extract_matches)


class RankEncoder:
    """A BPE encoder backed by a rank table. Two tokens can merge if their concatenation is also a token."""

    def __init__(self, ranks: dict[bytes, int], char_classes: np.ndarray):
        rules = [
            (ranks[token[:split]], ranks[token[split:]], rank, rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._merges = MergeRules([ranks[bytes([byte])] for byte in range(256)], rules)
        self._classes = char_classes
        self._entries = pa.array(list(ranks))
        self._entry_ids = pa.array(([n] for n in ranks.values()), _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens = split_pretokens(texts, self._classes)
        # A pre-token found in the vocabulary uses that ID, even if no sequence of merges produces it.
        vocab_ids = self._entry_ids.take(pc.index_in(pretokens.distinct, self._entries))
        ids = pc.coalesce(vocab_ids, self._merges.encode(pretokens.distinct)).take(
            pretokens.codes
        )
        return to_list_array(ids.values, ids.offsets.to_numpy()[pretokens.offsets])


class RankDecoder:
    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(map(tokens.get, range(self._unknown + 1)), pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = [
            self._decode(ids[chunk], lengths_to_offsets(lengths[chunk]))
            for chunk in chunk_slices(lengths, _IDS_PER_DECODE)
        ]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    def _decode(self, ids: pa.ListArray, row_offsets: np.ndarray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        tokens = self._tokens.take(
            np.where(
                (flat_ids < 0) | (flat_ids > self._unknown), self._unknown, flat_ids
            )
        )
        data, offsets = flatten_bytes(tokens)
        invalid_counts = np.diff(
            np.flatnonzero(tokens.is_null()).searchsorted(row_offsets)
        )
        return pc.if_else(
            pc.and_(ids.is_valid(), invalid_counts == 0),
            to_binary_array(data, offsets[row_offsets]),
            None,
        )


def with_token_ids(
    docs: DataFrame,
    ranks_file: str = MULTILINGUAL_RANKS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``ids`` and ``n_tokens``, matching tiktoken's ``encode_ordinary`` for the given ``.tiktoken`` ranks file.

    Null or empty text yields no IDs. Special tokens are treated as ordinary text. Rows are encoded independently,
    regardless of document ID. Text is processed in blocks of ``block_bytes``; larger is faster but uses more memory.
    """
    encoder = BroadcastModel(
        docs.sparkSession, RankEncoder(read_ranks(ranks_file), tiktoken_classes())
    )

    def encode(texts: pa.Array) -> tuple[pa.Array, ...]:
        ids = encoder.value.encode(texts)
        return ids, ids.value_lengths()

    return with_text_columns(
        docs, encode, make_schema(ids=ArrayType(INT), n_tokens=LONG), block_bytes
    )


def with_decoded(df: DataFrame, ranks_file: str = MULTILINGUAL_RANKS) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which may not be valid UTF-8 if the sequence was truncated.

    The result is null if ``ids`` is null or contains a null or out-of-vocabulary ID.
    """
    decoder = BroadcastModel(df.sparkSession, RankDecoder(read_ranks(ranks_file)))

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return decoder.value.decode(ids)

    return df.withColumn("decoded", decode("ids"))


def with_round_trip(
    docs: DataFrame, ranks_file: str = MULTILINGUAL_RANKS, packed: bool = False
) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded``, using one Python worker per task instead of two.

    If ``packed`` is true, each row's ``ids`` is a single binary value of little-endian 32-bit integers.
    """
    ranks = read_ranks(ranks_file)
    codec = BroadcastModel(
        docs.sparkSession, (RankEncoder(ranks, tiktoken_classes()), RankDecoder(ranks))
    )

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, ...]:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        output_ids = (
            to_binary_array(np.asarray(ids.values, "<i4"), ids.offsets.to_numpy())
            if packed
            else ids
        )
        return output_ids, ids.value_lengths(), decoder.decode(ids)

    schema = make_schema(
        ids=BINARY if packed else ArrayType(INT), n_tokens=LONG, decoded=BINARY
    )
    return with_text_columns(docs, encode_and_decode, schema, BLOCK_BYTES)
