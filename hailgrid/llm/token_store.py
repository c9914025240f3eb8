"""ORC storage for token ids, sorted by document id.

A store is a directory with two tables. ``tokens`` has one row per document. ORC stores all ids in a stripe as one
run-length encoded integer stream, and Spark reads stripes in parallel. Filters on ``doc_id`` prune files and stripes
using their statistics, and row groups using the row index and its Bloom filters. ``parts`` has one row per file with
the total token count of the preceding files. It is written last, so a store without it is incomplete.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from hailgrid.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    split_words,
    text_chunk_slices,
)
from hailgrid.llm.plumbing import (
    BroadcastModel,
    to_record_batch,
    read_vocabulary,
    rebatch_by_text_size,
    sanitized_text,
)
from hailgrid.llm.pretokens import Pretokens
from hailgrid.operators.running import preceding_rows_window
from hailgrid.operators.skew import join_lookup
from hailgrid.schemas import INT, LONG, make_schema

WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_ENCODED_SCHEMA = make_schema(
    doc_id=LONG, offset=LONG, n_tokens=LONG, ids=ArrayType(INT)
)
_PARTITION_OFFSET_SCHEMA = make_schema(part=INT, part_start=LONG)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BYTES_PER_CALL = 16 << 10
_CACHE_BYTES = 32 << 20
_SENTINEL = " \x00 "
# In UTF-8, no combining character starts with a smaller byte.
_FIRST_COMBINING_BYTE = 0xCC

# Pre-tokenizer and normalizer configs of case-insensitive tokenizers that drop whitespace and never merge across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
}


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings: stripe size, row index stride and Bloom filter false positive rate."""

    stripe_bytes: int = 64 << 20
    rows_per_index_entry: int = 1000
    bloom_error: float = 0.01

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": "zstd",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


class _Encoder:
    """Wrapper around ``tokenizers`` that encodes each distinct pre-token once if words are tokenized independently."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        added_tokens = spec["added_tokens"]
        added_are_words = all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
        folds_case = spec["normalizer"] == _LOWERCASE_NORMALIZER and not any(
            token["normalized"] for token in added_tokens
        )
        self._by_word = (
            pre_tokenizers[:1] == [_WORD_SPLIT] and added_are_words and folds_case
        )
        self._added = [token["content"].encode().lower() for token in added_tokens]
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return _encode_in_chunks(self._one_by_one, texts)
        words = split_words(texts)
        pretokens = self._pieces(words.vocabulary)
        word_ids = _gather_and_concat(
            self._encode_words(pretokens.distinct), pretokens.codes, pretokens.offsets
        )
        return _gather_and_concat(word_ids, words.codes, words.offsets)

    def _pieces(self, words: pa.Array) -> Pretokens:
        """Pre-tokenize words as the library would ("Word," becomes "word" and ",") so that variants share their ids.

        Only ASCII is split or lowercased. A letter that may precede a combining mark keeps its case, because NFC
        composition depends on it. Words containing an added token are left unchanged.
        """
        lower_words = pc.ascii_lower(words.cast(pa.string()))
        (data, offsets), (lower, _) = flatten_bytes(words), flatten_bytes(lower_words)
        no_added_token = np.ones(len(words), bool)
        for token in self._added:
            no_added_token &= ~np.asarray(pc.match_substring(lower_words, token))
        no_added_token = no_added_token.repeat(np.diff(offsets))
        is_letter = (lower >= ord("a")) & (lower <= ord("z"))
        normalized = np.where(
            no_added_token & (np.roll(data, -1) < _FIRST_COMBINING_BYTE), lower, data
        )

        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = (
            no_added_token[1:] & is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        )
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        pretokens = to_binary_array(normalized, starts).dictionary_encode()
        return Pretokens(
            pretokens.dictionary,
            pretokens.indices.to_numpy(),
            starts.searchsorted(offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # The cache is larger, so use it as the probe side of the hash lookup.
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = np.flatnonzero(
            word_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                _encode_in_chunks(self._all_together, words.take(cache_misses)),
            ]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _one_by_one(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _all_together(self, words: list[str]) -> pa.ListArray:
        """Encode words as one sentinel-delimited text, which is cheaper than encoding them separately.

        Falls back to separate encoding if a word contains the sentinel or the sentinel is not a single token.
        """
        sentinel_ids, ids = (
            row.values.to_numpy()
            for row in self._one_by_one([_SENTINEL, _SENTINEL.join([*words, ""])])
        )
        sentinel_positions = np.flatnonzero(np.isin(ids, sentinel_ids))
        if len(sentinel_ids) != 1 or len(sentinel_positions) != len(words):
            return self._one_by_one(words)
        return to_list_array(
            np.delete(ids, sentinel_positions),
            np.append(0, sentinel_positions - np.arange(len(sentinel_positions))),
        )


def _gather_and_concat(
    ids: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists indexed by ``codes`` and concatenate them within each segment defined by ``offsets``."""
    gathered = ids.take(codes)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def _encode_in_chunks(
    encode_fn: Callable[[list[str]], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    chunks = (
        texts[chunk_slice].cast(pa.string()).to_numpy(False).tolist()
        for chunk_slice in text_chunk_slices(texts, _BYTES_PER_CALL)
    )
    return pa.chunked_array(
        list(map(encode_fn, chunks)), _TOKEN_IDS_TYPE
    ).combine_chunks()


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str = WORD_TOKENIZER,
    end_id: int = EOS_TOKEN_ID,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode each text without special tokens, append ``end_id``, and write a new store at ``path``.

    Null or empty text encodes to ``end_id`` alone. Every row is stored: null ids sort last, and rows that share an id
    are ordered by text hash. Empty input produces an empty store. Texts are shuffled once, range-partitioned by id.
    """
    spark = docs.sparkSession
    encoder = BroadcastModel(spark, _Encoder(read_vocabulary(tokenizer_file)))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_offset = 0
        for batch in rebatch_by_text_size(batches):
            ids = encoder.value.encode(batch["text"])
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id)
            offsets = ids.offsets.to_numpy() + np.arange(len(ids) + 1)
            yield to_record_batch(
                _ENCODED_SCHEMA,
                batch["doc_id"],
                token_offset + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids_with_eos, offsets),
            )
            token_offset += len(ids_with_eos)

    sanitized_docs = docs.select(
        col("doc_id").cast("long"),
        sanitized_text(),
        spark_partition_id().alias("origin"),
    )
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    # Include the source partition id so that heavily duplicated rows can spread across several files.
    ordered = sanitized_docs.repartitionByRange(
        *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    encoded = ordered.mapInArrow(encode_partition, _ENCODED_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    encoded.write.options(**layout.options()).orc(f"{path}/tokens")

    # The unpartitioned window sees only one row per shuffle partition, regardless of corpus size.
    partition_sizes = (
        _read_tokens(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = coalesce(
        F.sum("n_tokens").over(preceding_rows_window([], ["part"])), lit(0)
    )
    partition_sizes.select("part", part_start.alias("part_start")).write.orc(
        f"{path}/parts"
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(make_schema(_ENCODED_SCHEMA, part=INT)).orc(
        f"{path}/tokens"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for all or selected documents.

    Filters on ``doc_id``, whether passed as ``doc_ids`` or applied to the result, are pushed down to the ORC scan.
    """
    tokens = _read_tokens(spark, path)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    with_offsets = join_lookup(
        tokens,
        spark.read.schema(_PARTITION_OFFSET_SCHEMA).orc(f"{path}/parts"),
        ["part"],
    )
    return with_offsets.select(
        "doc_id", (col("part_start") + col("offset")).alias("start"), "n_tokens", "ids"
    )
