"""Tests for the quality classifier: features and updates against a pure-Python reference, and held-out accuracy."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from registerflow.llm import quality, queries
from registerflow.llm.quality import INTERCEPTS, TrainingConfig, vectors
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_low_quality_text(seed: int) -> str:
    """Generate text corrupted by symbol noise, word repetition or truncation, depending on the seed."""
    words = generate_text(seed, 60).split()
    corrupted_variants = [
        [f"{word}###" for word in words],
        [word for word in words[:5] for _ in range(12)],
        words[:2],
    ]
    return " ".join(corrupted_variants[seed % 3])


def make_labelled_rows(doc_ids: range) -> list[tuple[int, str, int]]:
    return [
        (
            (n, generate_low_quality_text(n), 0)
            if n % 4 == 0
            else (n, generate_text(n, random.Random(n).randint(30, 200)), 1)
        )
        for n in doc_ids
    ]


def train_model(
    spark,
    rows: list[tuple],
    config: TrainingConfig = TrainingConfig(),
    partitions: int = 3,
) -> quality.Model:
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in rows], LABELS_SCHEMA
    )
    return quality.train(
        create_documents_df(spark, [row[:2] for row in rows], partitions=partitions),
        labels_df,
        config,
    )


def features_as_dict(text: str, num_features: int) -> dict[int, float]:
    features = vectors(pa.array([text]), num_features, 2)
    return dict(zip(features.coordinates.tolist(), features.values.tolist()))


@search_settings(deadline=None)
@given(st.lists(st.text("ab Aé!#\n", max_size=30)), st.integers(1, 3))
def test_vectors_count_ngrams_independently_per_text(texts, max_ngram):
    rows = list(vectors(pa.array(texts, pa.string()), 1 << 30, max_ngram).rows())
    for text, (coordinates, values) in zip(texts, rows):
        words = re.findall(r"\w+|[^\w\s]+", text)
        words = [
            "ditto" if word == previous else word
            for previous, word in zip([None, *words], words)
        ]
        counts = Counter(
            tuple(words[i : i + n])
            for n in range(1, max_ngram + 1)
            for i in range(len(words) - n + 1)
        )
        expected_values = sorted(
            math.sqrt(count / counts.total()) for count in counts.values()
        )
        assert sorted(values[coordinates >= INTERCEPTS]) == pytest.approx(
            expected_values
        )
        assert coordinates[coordinates < INTERCEPTS].tolist() == [
            0,
            1 + len(words).bit_length(),
        ]
        assert (
            coordinates.tolist()
            == vectors(pa.array([text]), 1 << 30, max_ngram).coordinates.tolist()
        )


def test_cjk_text_is_tokenised_per_character():
    assert features_as_dict("漢字文章", 1 << 20) == features_as_dict(
        "漢 字 文 章", 1 << 20
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 6000])
def test_training_matches_per_coordinate_ftrl_reference(spark, shard_bytes):
    config = TrainingConfig(bits=10, shard_bytes=shard_bytes)
    rows = make_labelled_rows(range(24))
    text_hashes = dict(
        create_documents_df(spark, [row[:2] for row in rows])
        .selectExpr("doc_id", "xxhash64(text)")
        .collect()
    )
    num_shards = math.ceil(
        sum(len(text.encode()) + 1 for _, text, _ in rows) / shard_bytes
    )
    sorted_rows = sorted(rows, key=lambda row: text_hashes[row[0]])

    def compute_weight(z: float, n: float) -> float:
        denominator = (config.beta + math.sqrt(n)) / config.alpha + config.l2
        return (
            0.0
            if abs(z) <= config.l1
            else -(z - math.copysign(config.l1, z)) / denominator
        )

    def train_shard(shard: int, state: dict) -> dict:
        state = defaultdict(lambda: (0.0, 0.0), state)
        for _, text, label in [
            row for row in sorted_rows if text_hashes[row[0]] % num_shards == shard
        ] * config.passes:
            features = features_as_dict(text, 1 << config.bits)
            probability = 1 / (
                1
                + math.exp(
                    -sum(compute_weight(*state[i]) * x for i, x in features.items())
                )
            )
            for i, x in features.items():
                (z, n), g = state[i], (probability - label) * x
                state[i] = (
                    z
                    + g
                    - (math.sqrt(n + g * g) - math.sqrt(n))
                    / config.alpha
                    * compute_weight(z, n),
                    n + g * g,
                )
        return state

    averaged_state = {}
    for _ in range(config.rounds):
        shard_states = [
            train_shard(shard, averaged_state) for shard in range(num_shards)
        ]
        averaged_state = {
            i: np.mean([state[i] for state in shard_states], axis=0)
            for i in range(1 << config.bits)
        }
    model = train_model(spark, rows, config)
    assert model.weights == pytest.approx(
        [compute_weight(*state) for state in averaged_state.values()], abs=1e-6
    )
    assert 0 < np.count_nonzero(model.weights) < len(model.weights)

    margin = sum(
        model.weights[i] * x
        for i, x in features_as_dict(rows[0][1], 1 << config.bits).items()
    )
    assert model.probabilities(pa.array([rows[0][1]])) == pytest.approx(
        [1 / (1 + math.exp(-margin))]
    )


def test_sharded_model_classifies_unseen_text_regardless_of_partitioning(spark):
    config = TrainingConfig(shard_bytes=60_000)
    unseen_rows = make_labelled_rows(range(1000, 1200))
    model = train_model(spark, make_labelled_rows(range(600)), config)
    assert train_model(
        spark, make_labelled_rows(range(600))[::-1], config, partitions=1
    ).weights == pytest.approx(model.weights)
    filtered_df = quality.filter_by_quality(
        create_documents_df(spark, [row[:2] for row in unseen_rows]), model
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, _, label in unseen_rows if label
    }


def test_scoring_does_not_truncate_long_text(spark):
    model = train_model(spark, make_labelled_rows(range(200)))
    clean_text = generate_text(5, 50_000)
    clean_score, noisy_score = model.probabilities(
        pa.array([clean_text, clean_text + " ###".join(clean_text.split() * 3)])
    )
    assert noisy_score < quality.THRESHOLD <= clean_score


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    labelled_edge_cases = [
        (*row, label)
        for row, label in zip(
            edge_case_rows(), [0, None, 0, 1, 1, 0, 1, 1, 0, 1, 1, None]
        )
    ]
    documents_df = create_documents_df(spark, edge_case_rows())
    scored_df = quality.score(
        documents_df,
        train_model(spark, make_labelled_rows(range(100)) + labelled_edge_cases),
    )
    assert scored_df.columns == documents_df.columns
    scores = scored_df.select("doc_id", "text", "score").collect()
    assert to_sorted_tuples(row[:2] for row in scores) == to_sorted_tuples(
        edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if not (row.text or "").strip()}) == 1


def test_handles_empty_input(spark):
    model = train_model(spark, [])
    assert quality.score(create_documents_df(spark, []), model).collect() == []
    assert (
        quality.filter_by_quality(create_documents_df(spark, []), model).collect() == []
    )
    assert (
        quality.score(create_documents_df(spark, [(1, "any text")]), model)
        .first()
        .score
        == 0.5
    )


def test_training_respects_max_labels(spark):
    rows = [(n, f"word{n}", n % 2) for n in range(300)]
    model = train_model(spark, rows, TrainingConfig(max_labels=20, l1=0))
    assert np.count_nonzero(model.weights[INTERCEPTS:]) == 20


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = queries.quality_scores(spark, data_dir).toPandas()
    assert (
        len(result)
        == result.doc_id.nunique()
        == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert result.predicted.tolist() == (result.score >= 0.7).tolist()
    held_out = result[result.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    positive_rate_by_label = held_out.groupby("quality").predicted.mean()
    assert positive_rate_by_label[0] <= 0.03 and positive_rate_by_label[1] >= 0.99


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    labels.loc[
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id],
        "quality",
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    documents = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    scores = [
        to_sorted_tuples(queries.quality_scores(spark, data_dir).collect())
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize("examples", [0, 40])
def test_save_and_load_preserves_scores(spark, tmp_path, examples):
    documents_df = create_documents_df(
        spark,
        [
            (
                seed,
                (
                    generate_text(seed, 60)
                    if seed % 2
                    else generate_low_quality_text(seed)
                ),
            )
            for seed in range(40)
        ]
        + edge_case_rows(),
    )
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(examples)], LABELS_SCHEMA
    )
    model = quality.train(
        documents_df, labels_df, TrainingConfig(bits=12, longest_ngram=3)
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = quality.Model.load(spark, str(tmp_path / "model"))

    assert pq.read_table(tmp_path / "model" / "weights").num_rows == np.count_nonzero(
        model.weights
    )
    expected, actual = (
        quality.score(documents_df, classifier).select("doc_id", "score").collect()
        for classifier in (model, loaded_model)
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_threshold_report_matches_worked_example(spark):
    schema = "doc_id BIGINT, text STRING, score DOUBLE, label STRING"
    rows = [
        (1, "é", 1.0, "x"),
        (2, None, 0.5, "x"),
        (3, "abc", 0.49, "x"),
        (4, "abcd", None, "x"),
    ]
    scored_df = create_documents_df(
        spark, [*rows, *[(None, "a" * 10**6, 0.75, "x")] * 2], schema
    )
    label_rows = [(1, 1), (2, 0), (2, 1), (3, 0), (3, None), (4, 1), (None, 1)]
    labels_df = create_documents_df(spark, label_rows, "doc_id BIGINT, quality INT")
    assert sorted(
        quality.threshold_report(scored_df, labels_df, steps=4).collect()
    ) == [
        (0.0, 5, 2_000_005, 0.5, 0.6),
        (0.25, 5, 2_000_005, 0.5, 0.6),
        (0.5, 4, 2_000_002, 0.75, 0.6),
        (0.75, 3, 2_000_002, 1.0, 0.4),
        (1.0, 1, 2, 1.0, 0.4),
    ]
    empty_report_df = quality.threshold_report(
        create_documents_df(spark, [], schema), labels_df, steps=1
    )
    assert sorted(empty_report_df.collect()) == [
        (0.0, 0, 0, None, None),
        (1.0, 0, 0, None, None),
    ]
