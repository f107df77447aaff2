"""Tests for k-d tree sharding, where each leaf is one shard."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from registerflow.llm import queries
from registerflow.llm.sharding import assign_shards, document_size, write_shards
from tests.llm.corpus import create_documents_df, to_sorted_tuples, edge_case_rows


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_grid_is_split_into_quadrants(spark):
    grid_df = create_documents_df(
        spark, [(x, 1000.0 * y) for x in range(8) for y in range(8)], "x INT, y DOUBLE"
    )
    shards = group_by_shard(
        assign_shards(grid_df, ["x", "y"], lit(10), target_bytes=160).collect()
    )
    quadrants = {
        shard: {(row.x // 4, row.y // 4000) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_splits_at_weighted_median(spark):
    df = spark.createDataFrame(
        [(x, 9 if x == 0 else 1) for x in range(10)], "x INT, bytes INT"
    )
    shards = group_by_shard(
        assign_shards(df, ["x"], col("bytes"), shard_count=2).collect()
    )
    assert [row.x for row in shards[0]] == [0] and len(shards[1]) == 9


def test_hot_key_and_duplicate_rows_are_balanced_with_odd_shard_count(spark):
    rows = [("hot", 1.0)] * 240 + [
        (None, None),
        ("a", float("nan")),
        ("b", float("inf")),
    ] * 20
    skewed_df = create_documents_df(spark, rows, "source STRING, x DOUBLE")
    shards = group_by_shard(
        assign_shards(skewed_df, ["source", "x"], lit(1), shard_count=3).collect()
    )
    assert {shard: len(rows) for shard, rows in shards.items()} == {
        0: 100,
        1: 100,
        2: 100,
    }


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    write_shards(
        create_documents_df(spark, edge_case_rows()),
        output_dir,
        ["doc_id"],
        target_bytes=300_000,
    )
    written_rows = spark.read.parquet(output_dir).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in written_rows
    ) == to_sorted_tuples(edge_case_rows())
    assert set(group_by_shard(written_rows)) == {0, 1} and {
        row["dotted.name"] for row in written_rows
    } == {"extra"}


def test_shards_match_recursive_kd_tree_reference(spark):
    rng = random.Random(0)
    points = [
        (rng.random() ** 3, rng.gauss(0, 50), rng.randrange(1, 100)) for _ in range(400)
    ]

    def compute_spread(node: list[tuple], axis: int) -> float:
        return max(point[axis] for point in node) - min(point[axis] for point in node)

    def split_into_leaves(node: list[tuple], num_leaves: int) -> list[list[tuple]]:
        if num_leaves == 1:
            return [node]
        split_axis = max(
            range(2),
            key=lambda axis: compute_spread(node, axis) / compute_spread(points, axis),
        )
        node = sorted(node, key=lambda point: point[split_axis])
        running_totals = list(accumulate(point[2] for point in node))
        split_index = sum(
            total - point[2] / 2 < running_totals[-1] * (num_leaves // 2 / num_leaves)
            for total, point in zip(running_totals, node)
        )
        return split_into_leaves(
            node[:split_index], num_leaves // 2
        ) + split_into_leaves(node[split_index:], num_leaves - num_leaves // 2)

    points_df = spark.createDataFrame(points, "x DOUBLE, y DOUBLE, size INT")
    actual = (
        assign_shards(points_df, ["x", "y"], col("size"), shard_count=7)
        .drop("slot")
        .collect()
    )
    expected = [
        (*point, shard)
        for shard, leaf in enumerate(split_into_leaves(points, 7))
        for point in leaf
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_handles_empty_input_and_rejects_missing_target(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    write_shards(empty_df, str(tmp_path / "shards"), ["doc_id"], target_bytes=100)
    assert not list(tmp_path.glob("shards/shard=*"))
    assert (
        assign_shards(empty_df, ["doc_id"], document_size(), shard_count=2).collect()
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(empty_df, ["doc_id"], document_size())


def test_sample_documents_produce_sixteen_balanced_shards(
    spark, sample_dir, sample_texts
):
    rows = queries.kd_tree_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    ]
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(expected)
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(shard_sizes) == 16
    assert all(
        abs(size - sum(shard_sizes) / 16) <= max(row.size for row in rows)
        for size in shard_sizes
    )
