"""Spark utilities shared by the operators: per-text kernels, broadcast models, and document keys."""

import os
import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailgrid.llm.arrays import text_chunk_slices
from hailgrid.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
    LookupTable,
    join_lookup,
)
from hailgrid.workspace import materialize_as_table

DOCUMENT_KEY = ("doc_order", "text_hash")
MODEL_LIMIT_BYTES = 256 << 20

_AFTER_ALL_IDS = 2**63 - 1
_BLOCK_BYTES = 4 << 20
_FILTER_ROW_BYTES = 16


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class BroadcastModel[T]:
    """A size-checked model, broadcast together with its code and deserialized once per Python worker."""

    def __init__(self, spark: SparkSession, model: T):
        serialized = cloudpickle.dumps(model)
        if len(serialized) > MODEL_LIMIT_BYTES:
            raise ValueError(
                f"a model of {len(serialized)} bytes is over the limit of {MODEL_LIMIT_BYTES}"
            )
        self._broadcast = spark.sparkContext.broadcast({"packed": serialized})

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("packed"))
        return cache["model"]


def sanitized_text() -> Column:
    """Return ``text`` sanitized for kernels: nulls become empty strings, and invalid UTF-8 bytes become U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def to_record_batch(schema: StructType, *columns) -> pa.RecordBatch:
    """Convert lists, NumPy arrays or Arrow arrays to a record batch with exactly the types of ``schema``."""
    arrow_schema = to_arrow_schema(schema)
    return pa.record_batch(
        [
            pa.array(values, field.type)
            for values, field in zip(columns, arrow_schema, strict=True)
        ],
        arrow_schema,
    )


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``block_bytes`` of ``text``."""
    for batch in batches:
        for block in text_chunk_slices(batch["text"], block_bytes):
            yield batch[block]
            _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across jobs and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _with_struct_fields(
    rows: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    return (
        rows.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def with_text_columns(
    docs: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    schema: StructType,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from a block of whole texts. Only the texts leave the JVM."""

    @arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in text_chunk_slices(texts, block_bytes):
                yield to_record_batch(schema, *kernel(texts[block])).to_struct_array()
                _release_memory()

    # Mark the UDF nondeterministic so that a filter on one of the new columns does not run the kernel a second time.
    return _with_struct_fields(
        docs, apply_kernel.asNondeterministic()(sanitized_text()), schema.names
    )


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify documents even when ids are null or duplicated.

    Null ids sort last. Rows with the same id and text are treated as the same document.
    """
    doc_order = coalesce(col("doc_id").cast("long"), lit(_AFTER_ALL_IDS))
    return [
        doc_order.alias("doc_order"),
        xxhash64(isnull("doc_id"), sanitized_text()).alias("text_hash"),
    ]


def materialize_results(rows: DataFrame) -> DataFrame:
    """Rebalance and materialize the results of a text scan.

    The results are far smaller than the texts, so without rebalancing each task would write a tiny file.
    """
    return materialize_as_table(rows.hint("rebalance"))


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("doc"), *document_key())


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` (one row per ``DOCUMENT_KEY``) to ``docs``, whose columns are nested in the struct ``doc``."""
    return join_lookup(_with_document_key(docs), results, DOCUMENT_KEY, how)


def anti_join_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``DOCUMENT_KEY`` is not in ``excluded``.

    If the excluded keys exceed the broadcast limit, a Bloom filter that fits the limit is broadcast instead, as a table
    of 64-bit words. Rows that the filter rules out skip the shuffle; only possible matches go through the exact join.
    """
    excluded_keys = LookupTable(excluded.select(*DOCUMENT_KEY), DOCUMENT_KEY)
    if excluded_keys.fits_broadcast:
        return excluded_keys.join(_with_document_key(docs), "anti").select("doc.*")

    broadcast_limit = int(
        docs.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    word_idx = pmod(
        xxhash64(*DOCUMENT_KEY), max(broadcast_limit // _FILTER_ROW_BYTES, 1)
    ).alias("word")
    bit_positions = (pmod(F.hash(lit(seed), *DOCUMENT_KEY), 64) for seed in range(3))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = excluded_keys.rows.groupBy(word_idx).agg(bit_or(mask).alias("bits"))
    probed_docs = (
        _with_document_key(docs)
        .select("*", word_idx)
        .join(broadcast(bloom_filter), "word", "left")
    )
    may_be_excluded = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    false_positives = excluded_keys.join(
        probed_docs.where(may_be_excluded).select("doc", *DOCUMENT_KEY), "anti"
    )
    return (
        probed_docs.where(~may_be_excluded)
        .select("doc.*")
        .union(false_positives.select("doc.*"))
    )
