"""Tests for the FTRL toxicity classifier. The toxic sentences are synthetic."""

import math
import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from registerflow.llm import queries, toxicity
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def remark(number: int) -> tuple[int, str]:
    """Build a row that is toxic for every third ID. Both classes use the same words, so only a skip-gram separates them."""
    first, last = ("you", "fool") if number % 3 == 0 else ("fool", "you")
    return (
        number,
        f"{generate_text(number, 10)} {first} {generate_text(number + 10_000, 1)} {last} {generate_text(number + 20_000, 10)}",
    )


def test_ftrl_matches_published_update_rule():
    config = toxicity.TrainingConfig(epochs=1, alpha=0.5, beta=1.0, l2=0.0, dropout=0.0)
    weights = toxicity.fit_ftrl(
        [np.array([0, 1])], [True], np.array([0.1, 0.6, 0.0]), config
    )
    assert list(weights) == pytest.approx([(0.5 - 0.1) * 0.5 / 1.5, 0, 0])


def test_ftrl_matches_reference_over_many_updates():
    config = toxicity.TrainingConfig(
        epochs=3, alpha=0.7, beta=0.5, l1=0.2, l2=0.1, dropout=0.0
    )
    rng = random.Random(0)
    examples = [rng.sample(range(12), 4) for _ in range(40)]
    labels = [0 in example or 1 in example for example in examples]
    z, grad_sq_sums = [0.0] * 12, [0.0] * 12

    def compute_weight(i: int, l1: float) -> float:
        learning_rate = config.alpha / (config.beta + math.sqrt(grad_sq_sums[i]))
        return (
            0.0
            if abs(z[i]) <= l1
            else (math.copysign(l1, z[i]) - z[i]) / (1 / learning_rate + config.l2)
        )

    for epoch in (1, 2, 3):
        for example, label in zip(examples, labels):
            weights = {i: compute_weight(i, epoch * config.l1) for i in example}
            gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
            for i in example:
                sigma = (
                    math.sqrt(grad_sq_sums[i] + gradient**2)
                    - math.sqrt(grad_sq_sums[i])
                ) / config.alpha
                z[i] += gradient - sigma * weights[i]
                grad_sq_sums[i] += gradient**2
    actual = toxicity.fit_ftrl(
        list(map(np.array, examples)), labels, np.full(12, config.l1), config
    )
    assert list(actual) == pytest.approx(
        [compute_weight(i, 3 * config.l1) for i in range(12)]
    )


def test_rare_insult_gets_a_weight_regardless_of_shard_count(spark):
    rows = [
        (n, f"{generate_text(n, 9, 10**6)} {f'insult{n // 30}' * (n % 10 == 0)}")
        for n in range(600)
    ]
    documents_df = create_documents_df(spark, rows)
    labels_df = documents_df.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic")
    unsharded_model, sharded_model = (
        toxicity.train(
            documents_df, labels_df, toxicity.TrainingConfig(shard_bytes=size)
        )
        for size in (1 << 20, 200)
    )
    assert (
        list(unsharded_model.coordinates) == list(sharded_model.coordinates)
        and (unsharded_model.weights > 0).sum()
        == (sharded_model.weights > 0).sum()
        == 20
    )


def test_sharded_training_learns_skip_gram_with_sparse_weights(spark):
    documents_df = create_documents_df(spark, list(map(remark, range(900))))
    labels_df = create_documents_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)], LABELS_SCHEMA
    )
    model = toxicity.train(
        documents_df, labels_df, toxicity.TrainingConfig(shard_bytes=50_000)
    )
    assert len(model.weights) < 100
    filtered_df = toxicity.drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(900) if doc_id % 3
    ]

    toxic_suffix_df = create_documents_df(
        spark, [(1, f"{generate_text(1, 30_000)} you old fool")]
    )
    assert toxicity.score(toxic_suffix_df, model).first().score > 0.5


def test_respects_label_and_weight_count_limits(spark):
    assert toxicity._bounded_sample(spark.range(5000).toDF("doc_id"), 40).count() == 40
    documents_df = create_documents_df(spark, list(map(remark, range(300))))
    labels_df = documents_df.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    assert (
        len(
            toxicity.train(
                documents_df, labels_df, toxicity.TrainingConfig(max_weights=2)
            ).weights
        )
        == 2
    )


def test_handles_edge_case_rows_and_labels(spark):
    labels_df = create_documents_df(
        spark,
        [(9001, 0), (9002, None), (None, 1), (9006, 0), (9006, 1), (9007, 0), (77, 1)],
        LABELS_SCHEMA,
    )
    documents_df = create_documents_df(spark, edge_case_rows())
    rows = toxicity.score(
        documents_df, toxicity.train(documents_df, labels_df)
    ).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        edge_case_rows()
    )
    assert all(0 < row.score < 1 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


def test_flags_nothing_when_labels_or_documents_are_empty(spark):
    documents_df = create_documents_df(spark, edge_case_rows()[:5])
    empty_df = create_documents_df(spark, [])
    assert (
        toxicity.drop_toxic(
            documents_df,
            toxicity.train(documents_df, create_documents_df(spark, [], LABELS_SCHEMA)),
        ).count()
        == 5
    )
    assert (
        toxicity.score(
            empty_df,
            toxicity.train(
                empty_df, create_documents_df(spark, [(1, 1)], LABELS_SCHEMA)
            ),
        ).collect()
        == []
    )


@pytest.fixture(scope="module")
def held_out(spark, data_root, tmp_path_factory) -> dict[str, float]:
    """Return recall and precision on the sample's held-out labels, which are flipped in the input to detect leakage."""
    tmp_path = tmp_path_factory.mktemp("labelled")
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    ground_truth = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in ground_truth else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copyfile(
        data_root / "sf0.1" / "documents.parquet", tmp_path / "documents.parquet"
    )

    rows = [
        row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in ground_truth
    ]
    assert len(rows) == len(ground_truth) and all(row.held_out for row in rows)
    true_positives = sum(row.predicted and ground_truth[row.doc_id] for row in rows)
    return {
        "recall": true_positives / sum(ground_truth.values()),
        "precision": true_positives / sum(row.predicted for row in rows),
    }


def test_held_out_precision_and_recall_without_label_leakage(held_out):
    assert held_out["precision"] >= 0.95 and held_out["recall"] >= 0.85


@pytest.mark.xfail(
    strict=True,
    reason="The sample's 3,000 training labels show the rarest insults too seldom.",
)
def test_held_out_recall_meets_target(held_out):
    assert held_out["recall"] >= 0.95
