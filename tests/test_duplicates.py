"""Tests for near-duplicate file detection and clustering, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from registerflow.operators import duplicates, signatures
from registerflow.operators.components import find_connected_components
from registerflow.session import temporary_settings
from tests.support import parse_timestamp, create_df, sort_rows


def populate_register(data, files: dict[str, list[int]]):
    listings = [(name, number) for name, numbers in files.items() for number in numbers]
    rows = [
        (n, number, "Approved", name, None, None, parse_timestamp("2025-01-01"))
        for n, (name, number) in enumerate(listings)
    ]
    return data.add("decision_register", rows)


def generate_random_files() -> dict[str, list[int]]:
    """Generate small files from a small, skewed pool of numbers, with repeats, so many pairs are near the threshold."""
    rng = random.Random(5)
    weights = [1 / (rank + 1) for rank in range(60)]
    return {
        f"f{index:03}": rng.choices(range(60), weights, k=rng.randrange(1, 9))
        for index in range(250)
    }


def brute_force_similar_pairs(files: dict[str, list[int]]) -> list[tuple]:
    number_sets = {name: set(numbers) for name, numbers in files.items()}
    pairs = [
        (
            a,
            b,
            len(number_sets[a] & number_sets[b]),
            len(number_sets[a] | number_sets[b]),
        )
        for a, b in combinations(sorted(number_sets), 2)
    ]
    return [
        (a, b, overlap, overlap / union_size, 0)
        for a, b, overlap, union_size in pairs
        if 2 * overlap >= union_size
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each `_verify` call."""
    counts, original_verify = [], duplicates._verify

    def verify_spy(candidates_df, shared):
        counts.append(candidates_df.count())
        return original_verify(candidates_df, shared)

    monkeypatch.setattr(duplicates, "_verify", verify_spy)
    return counts


def test_similar_pairs_match_brute_force(data):
    files = generate_random_files()
    assert sort_rows(
        duplicates.similar_files(populate_register(data, files))
    ) == sort_rows(brute_force_similar_pairs(files))


def test_edition_families_are_exact_when_large_buckets_use_hubs(data):
    files = generate_random_files()
    cluster_by_file = {name: {name} for name in files}
    for a, b, *_ in brute_force_similar_pairs(files):
        merged = cluster_by_file[a] | cluster_by_file[b]
        cluster_by_file.update(dict.fromkeys(merged, merged))
    expected = [
        (name, min(members), len(members), max(members))
        for name, members in cluster_by_file.items()
    ]
    assert sort_rows(
        duplicates.edition_families(populate_register(data, files))
    ) == sort_rows(expected)


def test_large_cluster_and_hot_key_avoid_all_pairs_comparison(data, compared):
    files = {f"copy{index:04}": [*range(8), 1000 + index] for index in range(1500)}
    files |= {f"other{index:04}": [0, 5000 + index] for index in range(1500)}
    sizes_df = (
        duplicates.edition_families(populate_register(data, files))
        .groupBy("family_size")
        .count()
    )
    assert dict(sizes_df.collect()) == {1500: 1500, 1: 1500}
    assert sum(compared) <= 1500 * 8 * duplicates.HUBS_PER_NUMBER


@pytest.mark.parametrize(
    ("search", "count"),
    [(duplicates.similar_files, 1000), (duplicates.edition_families, 2000)],
)
def test_unrelated_files_sharing_frequent_numbers_rarely_reach_verification(
    data, compared, search, count
):
    rng = random.Random(7)
    search(
        populate_register(
            data, {f"f{index}": rng.sample(range(200), 20) for index in range(count)}
        )
    )
    assert compared and sum(compared) < count / 10


@pytest.fixture
def met(monkeypatch) -> list[int]:
    """Record the number of file pairs produced by each candidate join."""
    counts, original_join = [], signatures.meetings

    def join_spy(*args):
        pairs_df = original_join(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(signatures, "meetings", join_spy)
    return counts


def test_doubling_unrelated_files_less_than_triples_candidate_pairs(data, met):
    rng = random.Random(8)
    register_df = populate_register(
        data, {f"f{index:04}": rng.sample(range(100), 8) for index in range(8000)}
    )
    duplicates.similar_files(register_df.filter("source_file < 'f2000'"))
    duplicates.similar_files(register_df)
    assert met[1] < 3**2 * met[0]


def test_no_pair_is_lost_when_even_small_buckets_are_split(data, monkeypatch):
    lengths = []
    original_extend = signatures._extended
    monkeypatch.setattr(signatures, "FEW_MEETINGS", 0)
    monkeypatch.setattr(
        signatures,
        "_extended",
        lambda *args: lengths.append(args[-1]) or original_extend(*args),
    )
    rng = random.Random(9)
    files = {
        f"f{index:04}": rng.sample(range(40), rng.randrange(1, 8))
        for index in range(2000)
    }
    assert sort_rows(
        duplicates.similar_files(populate_register(data, files))
    ) == sort_rows(brute_force_similar_pairs(files))
    assert max(lengths) >= 2


def test_exact_duplicate_detection_ignores_order_and_repeats(data):
    files = {"a": list(range(50)), "b": [7, *reversed(range(50))]}
    files |= {
        f"without {omitted}": [number for number in range(50) if number != omitted]
        for omitted in range(5)
    }
    assert sort_rows(
        duplicates.find_republished_files(populate_register(data, files))
    ) == [("b", "a", 51)]


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(6).sample(range(200), 200)
    edges_df = create_df(
        spark,
        [*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)],
        "one INT, other INT",
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        assert dict(find_connected_components(edges_df).collect()) == dict.fromkeys(
            range(1, 200), 0
        ) | {501: 500}
