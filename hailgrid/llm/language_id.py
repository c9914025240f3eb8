"""Language identification using prediction by partial matching (PPM, escape method C, with exclusion).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is encoded in the
longest context in which it was observed, after an escape from each longer one. The counts are static, so a text's code
length is a simple sum over its bytes. The predicted language is the one with the shortest code length.

An n-gram (``gram``) is up to seven bytes packed into an integer below a leading 1 bit. Its context is the n-gram
without its last byte, and the value 1 represents the empty context at the root.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    greatest,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hailgrid.llm.arrays import find, flatten_bytes
from hailgrid.llm.plumbing import (
    MODEL_LIMIT_BYTES,
    BroadcastModel,
    to_record_batch,
    rebatch_by_text_size,
    sanitized_text,
    with_text_columns,
)
from hailgrid.operators.skew import join_lookup
from hailgrid.schemas import DOUBLE, LONG, STRING, make_schema
from hailgrid.workspace import materialize

UNDETERMINED = "und"

_NGRAM_COUNT_SCHEMA = make_schema(lang=STRING, gram=LONG, count=LONG)
_LETTER = r"\p{L}"
_LENGTH_MARKERS = 1 << 8 * np.arange(8)
_MODEL_BYTES_PER_NGRAM = 64
_BLOCK_BYTES = 2 << 20


def _last_bytes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return ngrams & (_LENGTH_MARKERS[length] - 1) | _LENGTH_MARKERS[length]


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    return _last_bytes(ngrams, _LENGTH_MARKERS.searchsorted(ngrams, "right") - 2)


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the text offsets.

    Each n-gram includes up to ``order`` preceding bytes from the same text.
    """
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = _last_bytes(
        np.ndarray(len(data), ">i8", padded, offset=1, strides=1), order + 1
    )
    for context_length in range(order):
        positions = offsets[:-1][np.diff(offsets) > context_length] + context_length
        ngrams[positions] = _last_bytes(ngrams[positions], context_length + 1)
    return ngrams, offsets


class ContextTree:
    """Static PPM statistics for one language, built from the ``counts`` of its longest ``ngrams``."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._lengths = range(order + 1, 0, -1)
        length_masks = [
            (length, ngrams >= _LENGTH_MARKERS[length]) for length in self._lengths
        ]
        suffixes = np.concatenate(
            [_last_bytes(ngrams[mask], length) for length, mask in length_masks]
        )
        ngrams, inverse = np.unique(suffixes, return_inverse=True)
        counts = np.bincount(
            inverse, np.concatenate([counts[mask] for _, mask in length_masks])
        )

        contexts, context_idx, escapes = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + escapes
        # An escape excludes the bytes seen in this context, so compute the probability mass left in the shorter one.
        non_root = ngrams >= _LENGTH_MARKERS[2]
        excluded = np.bincount(
            context_idx[non_root],
            counts[ngrams.searchsorted(_drop_first_byte(ngrams[non_root]))],
        )[1:]
        backoff_idx = contexts.searchsorted(_drop_first_byte(contexts[1:]))
        remaining_mass = 1 - np.append(escapes[0] / 256, excluded / totals[backoff_idx])

        self._grams = ngrams
        self._byte_bits = np.log2(totals[context_idx] / counts)
        self._contexts = contexts
        self._escape_bits = np.log2(totals / escapes * remaining_mass)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        is_encoded = np.zeros(len(ngrams), bool)
        for length in self._lengths:
            rows = np.flatnonzero(~is_encoded & (ngrams >= _LENGTH_MARKERS[length]))
            suffixes = _last_bytes(ngrams[rows], length)
            indices, ngram_found = find(self._grams, suffixes)
            bits[rows[ngram_found]] += self._byte_bits[indices[ngram_found]]
            is_encoded[rows[ngram_found]] = True
            indices, context_found = find(self._contexts, suffixes[~ngram_found] >> 8)
            bits[rows[~ngram_found][context_found]] += self._escape_bits[
                indices[context_found]
            ]
        return np.where(is_encoded, bits, bits + 8)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits per text and language, scoring each distinct n-gram once per tree."""
        ngrams, offsets = _grams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        non_empty = np.diff(offsets) > 0
        distinct, inverse = np.unique(encoded.dictionary, return_inverse=True)
        codes = inverse[encoded.indices]
        lengths = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            lengths[non_empty, column] = np.add.reduceat(
                tree.bits(distinct)[codes], offsets[:-1][non_empty]
            )
        return lengths

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the predicted language, its probability and the bits per byte for each text."""
        scorable = np.asarray(pc.match_substring_regex(texts, _LETTER)) & bool(
            self.trees
        )
        languages, scores, bits_per_byte = np.full(
            len(texts), UNDETERMINED, object
        ), *np.zeros((2, len(texts)))
        if scorable.any():
            bits = self.code_lengths(texts)[scorable]
            min_bits = bits.min(axis=1)
            languages[scorable] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[scorable] = (
                min_bits / np.asarray(pc.binary_length(texts))[scorable]
            )
        return languages, scores, pa.array(bits_per_byte, mask=~scorable)


def sample_training_texts(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct whole texts by hash, taking about ``sample_bytes`` and at least one text per language."""
    texts = docs.select(col("lang").cast("string"), sanitized_text()).filter(
        "lang IS NOT NULL AND text <> ''"
    )
    unit_hash = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    # The sample is deduplicated, so duplicates must count only once when computing the sampling rate.
    distinct_bytes = avg(octet_length("text")) * approx_count_distinct(unit_hash)
    rates = texts.groupBy("lang").agg(
        greatest(sample_bytes / distinct_bytes, F.min(unit_hash)).alias("share")
    )
    return (
        join_lookup(texts, rates, ["lang"], "inner")
        .filter(unit_hash <= col("share"))
        .drop("share")
        .distinct()
    )


def fit_language_model(
    docs: DataFrame, order: int = 4, sample_bytes: int = 2 << 20
) -> LanguageModel:
    """Fit contexts of up to ``order`` bytes from ``text`` and ``lang``, using about ``sample_bytes`` per language.

    Rows with a null label or no text are ignored, and duplicate texts count once. The model size is checked before
    it is collected to the driver.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            for lang in batch["lang"].unique():
                ngrams, _ = _grams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                ngrams, counts = np.unique(ngrams, return_counts=True)
                yield to_record_batch(
                    _NGRAM_COUNT_SCHEMA, pa.repeat(lang, len(ngrams)), ngrams, counts
                )

    partial_counts = sample_training_texts(docs, sample_bytes).mapInArrow(
        count_ngrams, _NGRAM_COUNT_SCHEMA
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    if counts.count() * _MODEL_BYTES_PER_NGRAM > MODEL_LIMIT_BYTES:
        raise ValueError(
            "the model would be too large to broadcast; lower sample_bytes or order"
        )
    table, trees = counts.toArrow(), {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` among the model's languages, and its ``bits_per_byte``.

    Reads only ``text`` and does not shuffle. Ties are broken alphabetically by language. Texts that are null or have
    no letters are labelled ``und``, with score 0 and null ``bits_per_byte``, as are all texts if the model is empty.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    output_schema = make_schema(lang_pred=STRING, score=DOUBLE, bits_per_byte=DOUBLE)
    return with_text_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        output_schema,
        _BLOCK_BYTES,
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = math.inf,
) -> DataFrame:
    """Return the rows whose predicted language scores at least ``min_score``, with their columns unchanged.

    The score is relative to the model's languages only. Set ``max_bits_per_byte`` to drop texts in other languages;
    above 8, the encoded text is larger than the raw text. An empty model drops only texts with no letters.
    """
    if not model.trees:
        return docs.filter(sanitized_text().rlike(_LETTER))
    predictions = with_language(docs.select(struct("*").alias("doc"), "text"), model)
    meets_thresholds = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return predictions.filter(meets_thresholds).select("doc.*")
