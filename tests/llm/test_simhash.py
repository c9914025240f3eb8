import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, collect_set, size, xxhash64

from hailgrid.llm import queries
from hailgrid.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from hailgrid.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    build_tile_pairs,
)
from hailgrid.schemas import LONG, make_schema
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_groups(fingerprints: list[int], radius: int = 3) -> list[set[int]]:
    groups = [{idx} for idx in range(len(fingerprints))]
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= radius and groups[a] is not groups[b]:
            for idx in (merged := groups[a] | groups[b]):
                groups[idx] = merged
    return groups


def expected_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    doc_id_groups = [
        {rows[idx][0] for idx in group} - {None}
        for group in brute_force_groups(fingerprints)
    ]
    return [
        (doc_id, fingerprint, min(group, default=None))
        for (doc_id, _), fingerprint, group in zip(
            rows, fingerprints, doc_id_groups, strict=True
        )
    ]


def generate_chained_and_clustered_fingerprints() -> list[int]:
    rng, fingerprints = random.Random(1), {0, 2**64 - 1}

    def flip_random_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    for _ in range(20):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := flip_random_bits(value, rng.choice([1, 2, 3, 3, 4, 5, 6]))
            for _ in range(25)
        }
    fingerprints |= {
        flip_random_bits(value, rng.randint(1, 5), bit_width=24) for _ in range(400)
    }
    return sorted((value + 2**63) % 2**64 - 2**63 for value in fingerprints)


def make_fingerprint_df(spark, fingerprints):
    return make_df(
        spark, [(value,) for value in fingerprints], make_schema(fingerprint=LONG)
    )


@pytest.mark.parametrize(("radius", "tile_rows"), [(3, 1024), (3, 8), (5, 16)])
def test_tiling_preserves_connected_components(spark, radius, tile_rows):
    fingerprints = generate_chained_and_clustered_fingerprints()
    components_df = connected_components(
        build_fingerprint_edges(
            make_fingerprint_df(spark, fingerprints), radius, tile_rows
        )
    )
    groups = enumerate(brute_force_groups(fingerprints, radius))
    assert collect_sorted(components_df) == [
        (fingerprints[idx], fingerprints[min(group)])
        for idx, group in groups
        if idx > min(group)
    ]


def test_tiles_are_bounded_under_skew_and_only_pair_close_popcounts(spark):
    pairs_df = build_tile_pairs(
        make_fingerprint_df(spark, generate_chained_and_clustered_fingerprints()),
        tile_rows=8,
    )
    popcount_diff = bit_count(col("right")[0]) - bit_count(col("left")[0])
    max_tile_size, distinct_diffs = pairs_df.agg(
        F.max(size("left")), collect_set(popcount_diff)
    ).first()
    assert max_tile_size <= 20 and set(distinct_diffs) == {0, 1, 2, 3}


def test_comparison_count_scales_linearly_with_corpus_size(spark):
    def count_comparisons(num_rows: int) -> int:
        pairs_df = build_tile_pairs(
            spark.range(num_rows).select(xxhash64("id").alias("fingerprint")),
            tile_rows=64,
        )
        return pairs_df.agg(F.sum(size("left") * size("right"))).first()[0]

    assert count_comparisons(20_000) < 4.5 * count_comparisons(5_000)


def test_long_chain_and_star_graph_each_form_one_component(
    spark, nothing_fits_broadcast
):
    chain = random.Random(2).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (2000, leaf) for leaf in range(1000, 1500)
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1500), 2000]
    ]
    assert (
        collect_sorted(connected_components(make_df(spark, edges * 2, EDGE_SCHEMA)))
        == expected
    )


def test_contract_edges_merges_edges_of_same_node_across_batches():
    batches = contract_edges((np.array([[9], [root]]) for root in (3, 1, 2)), at_once=1)
    assert sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ) == [(2, 1), (3, 1), (9, 1)]


def test_edge_case_rows_are_grouped(spark):
    rows = [
        *make_edge_case_rows(),
        (30, generate_text(70_000, 4).replace("ka", "KA") + " more"),
        (31, "oNE"),
        (32, "two words"),
    ]
    results = collect_sorted(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    )
    assert sort_nulls_first(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in results
    ) == sort_nulls_first(expected_groups(rows))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (30, generate_text(70_000, 4) + " more"),
                (-8, "ONE"),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        collect_sorted(deduplicated_df)
    ) <= set(collect_sorted(docs))
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        -8,
        1,
        4,
        5,
        6,
        7,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = expected_groups(
        collect_sorted(queries.read_corpus_table(spark, sample_dir), "doc_id", "text")
    )
    assert collect_sorted(queries.near_duplicates(spark, sample_dir)) == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
