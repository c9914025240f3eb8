"""Near-duplicate detection with SimHash, using exact Hamming distances between tiles of fingerprints.

Distinct fingerprints are grouped into tiles by popcount. The popcount difference is a lower bound on the Hamming
distance, so only tiles whose popcounts differ by at most the radius are paired. Each tile pair is then compared
exhaustively with XOR and popcount.

This prunes about half of all pairs, which alone would still be quadratic in the corpus size. Tiles are therefore built
within shards of bounded size. Sharding loses no matches: fingerprints within the radius differ in at most ``radius``
of their bit fields, and each combination of fields is hashed to a shard.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from hailgrid.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from hailgrid.llm.plumbing import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key,
    anti_join_documents,
    materialize_results,
    with_text_columns,
)
from hailgrid.operators.skew import LookupTable, all_salts, join_lookup
from hailgrid.schemas import LONG, make_schema
from hailgrid.workspace import materialize_as_table

SHINGLE_WORDS = 3
RADIUS = 3
TILE_ROWS = 1024

_SEED = 42
_SHINGLES_PER_SUM = 65_535


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column computed over word shingles, using ASCII whitespace splitting and lowercasing.

    A text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words get 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return with_text_columns(docs, compute_fingerprints, make_schema(fingerprint=LONG))


def _shard_masks(radius: int, num_shards: int) -> list[int]:
    """Return masks wide enough to fill ``num_shards``. Any two fingerprints within ``radius`` match under some mask."""
    fields_per_mask = next(
        (n for n in range(1, 4) if 64 * n // (radius + n) >= math.log2(num_shards)), 4
    )
    fields = [
        sum(1 << bit for bit in range(start, 64, radius + fields_per_mask))
        for start in range(radius + fields_per_mask)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(fields, fields_per_mask)
    ]


def build_tile_pairs(
    fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build candidate ``left``/``right`` tile pairs from a materialized table of distinct ``fingerprint`` values.

    Tiles skewed by many near-duplicates are salted, and each pair of salted tiles gets its own join key.
    """
    num_shards = fingerprints.count() // (2 * tile_rows) + 1
    masked_hashes = (
        xxhash64(col("fingerprint").bitwiseAND(mask))
        for mask in _shard_masks(radius, num_shards)
    )
    shard = explode(
        array(
            *(
                pmod(value, num_shards) + i * num_shards
                for i, value in enumerate(masked_hashes)
            )
        )
    )
    sharded = fingerprints.select(
        "fingerprint", shard.alias("shard"), bit_count("fingerprint").alias("ones")
    )

    salt_counts = sharded.groupBy("shard", "ones").agg(
        ceil(count("*") / tile_rows).alias("pieces")
    )
    hot_keys = LookupTable(salt_counts.filter("pieces > 1"), ["shard", "ones"])
    num_salts = coalesce("pieces", lit(1))
    salted = hot_keys.join(sharded).withColumn(
        "piece", pmod(xxhash64("fingerprint"), num_salts)
    )
    tiles = salted.groupBy("shard", "ones", "piece").agg(
        collect_list("fingerprint").alias("tile")
    )
    tiles = materialize_as_table(tiles)

    def build_join_side(side: str, other_side: str, popcount_delta: int) -> DataFrame:
        candidate_popcount = explode(
            sequence("ones", col("ones") + popcount_delta)
        ).alias("ones")
        tile_id = struct("ones", "piece")
        candidates = tiles.select(
            "shard",
            col("tile").alias(side),
            tile_id.alias(f"{side}_id"),
            candidate_popcount,
        )
        candidates = hot_keys.join(candidates).withColumn(
            "piece", explode(all_salts(num_salts))
        )
        return candidates.select(
            "shard", side, f"{side}_id", tile_id.alias(f"{other_side}_id")
        )

    left_tiles = build_join_side("left", "right", radius)
    right_tiles = build_join_side("right", "left", -radius)
    pairs = left_tiles.join(
        right_tiles.hint("shuffle_merge"), ["shard", "left_id", "right_id"]
    )
    return pairs.filter("left_id <= right_id").select("left", "right")


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges with the same connected components as all pairs within ``radius`` bits.

    Matching pairs are contracted within each task, so they are never shuffled.
    """

    def find_matching_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for tile_pair in zip(batch["left"], batch["right"], strict=True):
                left, right = (tile.values.to_numpy() for tile in tile_pair)
                distances = np.bitwise_count(
                    np.bitwise_xor.outer(left, right).view(np.uint64)
                )
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= radius), len(right)
                )
                pairs = np.stack([left[rows], right[columns]])
                yield pairs[:, pairs[0] != pairs[1]]

    return build_tile_pairs(fingerprints, radius, tile_rows).mapInArrow(
        lambda batches: contract_edges(find_matching_pairs(batches)), EDGE_SCHEMA
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``fingerprint``, its identifying ``member`` struct, and the ``first`` member of its group."""
    members = docs.select(struct(*document_key(), "doc_id").alias("member"), "text")
    doc_fingerprints = materialize_results(
        with_fingerprint(members, shingle_words).drop("text")
    )
    fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("member").alias("first"), count("*").alias("size")
    )
    fingerprints = materialize_as_table(fingerprints)

    roots = connected_components(
        build_fingerprint_edges(fingerprints, radius, tile_rows)
    ).toDF("fingerprint", "root")
    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    duplicates = join_lookup(
        with_roots.select("root", "fingerprint"),
        groups.filter("size > 1").drop("size"),
        ["root"],
        "inner",
    )
    return join_lookup(
        doc_fingerprints, duplicates.drop("root"), ["fingerprint"]
    ).withColumn("first", coalesce("first", "member"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``radius``, so all texts without words form one
    group. Duplicate rows each produce an output row. ``component_id`` is null only if every id in the group is null.
    """
    grouped = _assign_groups(docs, shingle_words, radius, tile_rows)
    return grouped.select(
        "member.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row per group, the one with the smallest id, even if ids or rows are duplicated."""
    grouped = _assign_groups(docs, shingle_words, radius, tile_rows)
    members = grouped.select(
        "member.*", (col("member") == col("first")).alias("is_first")
    )
    key_counts = members.groupBy(*DOCUMENT_KEY, "is_first").count()
    duplicate_keys = materialize_as_table(
        key_counts.filter("NOT is_first OR count > 1")
    )
    # Texts only need to be aggregated when a group's first member appears as several identical rows.
    exact_duplicates = join_on_document_key(
        docs, duplicate_keys.filter("is_first").select(*DOCUMENT_KEY), "semi"
    ).groupBy(*DOCUMENT_KEY)
    deduplicated = exact_duplicates.agg(min_by("doc", to_json("doc")).alias("doc"))
    return anti_join_documents(docs, duplicate_keys).union(deduplicated.select("doc.*"))
