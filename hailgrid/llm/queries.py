"""Predefined reports that take ``(spark, data_dir)``, run an operator on a whole table and hash its large outputs."""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from hailgrid.llm.byte_bpe import with_round_trip
from hailgrid.llm.decontamination import compute_contamination
from hailgrid.llm.language_id import fit_language_model, with_language
from hailgrid.llm.nearest_vectors import find_nearest_vectors
from hailgrid.llm.phrase_index import PhraseIndex
from hailgrid.llm.pii import find_pii_spans
from hailgrid.llm.pii_rules import KINDS
from hailgrid.llm.simhash import find_near_duplicate_groups
from hailgrid.llm.suffix_dedup import remove_repeated_passages
from hailgrid.llm.token_counts import with_token_count
from hailgrid.llm.token_store import read_token_store, write_token_store
from hailgrid.sources.tables import feed_path
from hailgrid.workspace import new_scratch_dir

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, array_to_string(words[first:first + 12], ' ') AS phrase
    FROM (FROM texts WHERE is_item AND len(words) > 0), unnest(range(1, greatest(len(words) - 11, 2))) AS t(first)
), ahead AS (
    SELECT row, first,
           list(word) OVER (PARTITION BY row ORDER BY first ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS run
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts WHERE NOT is_item)
), runs AS (
    SELECT row, first, array_to_string(run[:size], ' ') AS phrase FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM runs JOIN windows USING (phrase), unnest(range(first, first + size)) AS t(word)
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row)
WHERE NOT is_item
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(feed_path(data_dir, name))


def _crc32(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 checksum of each row's ids, encoded as little-endian 32-bit integers."""
    values = np.asarray(ids.values, "<i4")
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a 1,024-token context window."""
    return with_token_count(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through a token store and return each document's offset, token count and checksum."""
    path = new_scratch_dir(spark)
    write_token_store(read_corpus_table(spark, data_dir), path)
    checksum = arrow_udf(_crc32, "long")("ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE ids and of the bytes that they decode to."""
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return with_round_trip(read_corpus_table(spark, data_dir), packed=True).select(
        "doc_id", "n_tokens", *digests
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training; null ids are in neither split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal, and the smallest id in its group of near-duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in repeated passages of 50+ words, and its text with later copies removed."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    spans = format_spans(col("spans")).alias("spans")
    return find_pii_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id", *map(count_rule_spans, KINDS), digest, spans
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-word benchmark windows, with a count and digest of matched items."""
    index = PhraseIndex.build(
        read_corpus_table(spark, data_dir), new_scratch_dir(spark)
    )
    contamination = compute_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(
        array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )
