"""Tests for SimHash fingerprints and anchor-based near-duplicate detection."""

import random
from itertools import combinations

import pytest
import xxhash

from registerflow.llm import queries, simhash
from registerflow.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)
from tests.support import written_plans


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(set(fingerprints), 2)
        if (left ^ right).bit_count() <= max_distance
    ]


def brute_force_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = connected_components(fingerprints, find_near_pairs(fingerprints, 3))

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return to_sorted_tuples(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def collect_hamming_links(
    spark, fingerprints, max_distance: int, **options
) -> list[tuple[int, int]]:
    fingerprints_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint BIGINT"
    )
    return [
        (node % 2**64, root % 2**64)
        for node, root in simhash.find_hamming_edges(
            fingerprints_df, max_distance, **options
        ).collect()
    ]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 1 << 63, 1 << 31, 2**64 - 1}
    for _ in range(600):
        value = rng.getrandbits(64)
        fingerprints |= {
            value,
            value
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            ),
        }
    assert connected_components(
        fingerprints, collect_hamming_links(spark, fingerprints, distance)
    ) == connected_components(fingerprints, find_near_pairs(fingerprints, distance))


def test_dense_group_is_tiled_and_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [
        0xDEADBEEF00000000 | sum(1 << bit for bit in bits)
        for bits in combinations(range(30), 2)
    ]
    edges = collect_hamming_links(spark, fingerprints, 3, tile_size=2)
    assert connected_components(fingerprints, edges) == dict.fromkeys(
        fingerprints, frozenset(fingerprints)
    )
    assert len(edges) < len(find_near_pairs(fingerprints, 3)) / 3


def test_handles_edge_case_rows_and_near_duplicates(spark):
    text = generate_text(1, 3000)
    rows = [
        *edge_case_rows(),
        (3, text),
        (2, f"{text} more"),
        (4, text.replace("ka", "KA")),
        (5, "two words"),
        (6, "É"),
    ]
    documents_df = create_documents_df(spark, rows)
    actual = simhash.find_near_duplicate_groups(documents_df).collect()
    expected = brute_force_groups(rows)
    assert (
        to_sorted_tuples(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )

    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected_ids = [
        (doc_id,) for doc_id in (None, -5, 2, 6, 9001, 9004, 9005, 9006, 9006, 9007)
    ]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples(expected_ids)


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    actual = queries.simhash_components(spark, sample_dir).collect()
    reference_rows = brute_force_groups(sample_texts.items())
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def find_broadcast_joins(plans) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.toString().splitlines()
        if "BroadcastHashJoin" in line
    ]


def test_drop_near_duplicates_avoids_broadcast_joins_on_anchor_and_key(spark):
    with written_plans() as plans:
        deduplicated_df = materialize(
            simhash.drop_near_duplicates(
                create_documents_df(
                    spark, [(n, generate_text(n % 20, 30)) for n in range(40)]
                )
            )
        )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(20))
    assert [
        join
        for join in find_broadcast_joins(plans)
        if "anchor#" in join or "key#" in join
    ] == []


def test_grouping_avoids_broadcast_joins(spark):
    rows = [(n, f"{generate_text(n % 2, 400)} {n}") for n in range(20)]
    with written_plans() as plans:
        groups_df = materialize(
            simhash.find_near_duplicate_groups(create_documents_df(spark, rows))
        )
    assert (
        groups_df.count() == 20
        and not groups_df.filter("`group` != fingerprint").isEmpty()
    )
    assert find_broadcast_joins(plans) == []
