"""Tests for approximate nearest neighbour search with one-bit quantization."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from registerflow.llm import neighbours, queries
from tests.llm.corpus import create_documents_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_recall(
    rows, vectors: dict[int, list[float]], query_ids: list[int]
) -> float:
    """Return recall@5 against exact cosine search. Also check the scores and ranks."""
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    hits = 0
    assert len(rows) == 5 * len(query_ids)
    for query_id in query_ids:
        scores = {
            vec_id: unit_vector @ unit_vectors[query_id]
            for vec_id, unit_vector in unit_vectors.items()
            if vec_id != query_id
        }
        matches = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in matches] == [1, 2, 3, 4, 5]
        assert [row.score for row in matches] == pytest.approx(
            [scores[row.vec_id] for row in matches], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in matches} & set(sorted(scores, key=scores.get)[-5:])
        )
    return hits / len(rows)


def test_recall_on_uncentred_vectors_across_many_blocks(spark):
    vectors = dict(
        enumerate((np.random.default_rng(1).standard_normal((1500, 100)) + 1).tolist())
    )
    vectors_df = create_documents_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    result_df = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.where("vec_id % 3 = 0"),
        block_values=40_000,
    )
    assert compute_recall(result_df.collect(), vectors, list(range(0, 1500, 3))) >= 0.98


@pytest.mark.parametrize(("bits", "scored_share"), [(128, 0.3), (512, 0.05)])
def test_estimates_are_unbiased_and_bounds_prune_most_candidates(
    spark, bits, scored_share
):
    vectors = np.random.default_rng(2).standard_normal((2000, 128))
    index = neighbours.build_index(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA),
        least_bits=bits,
    )
    rows = index.rows.selectExpr("*", "0 AS home").toArrow().sort_by("vec_id")
    assert {len(code) for code in rows["code"].to_pylist()} == {bits // 8}

    code_block = neighbours._CodeBlock(
        rows.drop_columns("embedding"), index.quantizer, 5, 2.5
    )
    query_batch = rows[:50].combine_chunks().to_batches()[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    estimates, std_errors = map(
        np.array, zip(*code_block.estimates(query_batch["embedding"]))
    )
    cosines = unit_vectors[:50] @ unit_vectors.T
    z_scores = (estimates - cosines) / std_errors
    assert abs(z_scores.mean()) < 0.02 and 0.9 < z_scores.std() < 1.05

    requests = code_block.requests(
        query_batch.append_column("bar", np.sort(cosines)[:, -6])
    )
    assert (
        sum(len(request["wanted"].flatten()) for request in requests)
        < scored_share * 50 * 2000
    )


def test_threshold_from_lower_bounds_prunes_most_candidates(spark):
    vectors = np.random.default_rng(4).standard_normal((5000, 64))
    index = neighbours.build_index(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )
    rows = index.rows.selectExpr("*", "0 AS home").toArrow()
    code_block = neighbours._CodeBlock(rows, index.quantizer, 5, 2.5)
    query_batch = rows[:50].combine_chunks().to_batches()[0]
    bounds_by_query = (
        next(code_block.lower_bounds(query_batch))
        .to_pandas()
        .groupby("query_id", sort=False)["score"]
    )
    requests = code_block.requests(
        query_batch.append_column(
            "bar", [sorted(bounds)[-5] for _, bounds in bounds_by_query]
        )
    )
    assert (
        sum(len(request["wanted"].flatten()) for request in requests) < 0.1 * 50 * 5000
    )


def test_heavily_duplicated_vector_keeps_only_smallest_ids_as_candidates(spark):
    vectors = np.random.default_rng(3).standard_normal((900, 8))
    vectors[::3] = vectors[0]
    index = neighbours.build_index(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )
    candidates_df = neighbours._candidate_codes(index, 5)
    assert "embedding" not in candidates_df.columns
    assert {row.vec_id for row in candidates_df.collect()} == {
        vec_id for vec_id in range(900) if vec_id % 3 or vec_id < 18
    }


def test_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (4, [-2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_documents_df(
        spark, rows + list(enumerate(invalid_vectors, 10)), VECTORS_SCHEMA
    )
    matches = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.where("vec_id = 0 OR vec_id >= 10"),
    ).collect()
    cos_45 = pytest.approx(0.5**0.5)
    assert sorted(map(tuple, matches)) == [
        (0, 1, 2, cos_45),
        (0, 2, 3, cos_45),
        (0, 3, 4, -1.0),
    ]


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = create_documents_df(
        spark, [(vec_id, [0.5, 0.25, 1.0]) for vec_id in range(300)], VECTORS_SCHEMA
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.where("vec_id = 2"),
        block_values=300,
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [], VECTORS_SCHEMA)
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).collect() == []


def test_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    rows = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert (
        compute_recall(
            rows, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
        >= 0.98
    )
