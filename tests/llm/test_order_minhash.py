"""Tests for Order MinHash fingerprints."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from registerflow.llm.order_minhash import (
    CHARACTER_PATTERN,
    fingerprint_to_hex,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text


def compute_similarities(
    spark, pairs: list[tuple[str, str]], **fingerprint_kwargs
) -> list[float]:
    left, right = (
        fingerprint(col(name), slots=512, **fingerprint_kwargs) for name in "ab"
    )
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    return [
        row[0] for row in pairs_df.select(fingerprint_similarity(left, right)).collect()
    ]


def test_each_slot_hashes_min_occurrence_indexed_kmers_in_text_order(spark):
    def hash_rows(rows: list[tuple], schema: str) -> list[int]:
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(F.hash("*")).collect()
        ]

    words = generate_text(1, 300, vocabulary=6).split()
    kmers = hash_rows(list(zip(words, words[1:])), "a STRING, b STRING")
    occurrences = Counter()
    indexed_kmers = []
    for kmer in kmers:
        indexed_kmers.append((kmer << 32, occurrences[kmer]))
        occurrences[kmer] += 1
    hash_ring = hash_rows(indexed_kmers, "kmer BIGINT, occurrence INT")

    slot_kmers = []
    for slot_start in range(-(1 << 31), 1 << 31, 1 << 28):
        min_positions = sorted(
            range(len(hash_ring)),
            key=lambda position: (hash_ring[position] - slot_start) % (1 << 32),
        )[:3]
        slot_kmers.append(([kmers[position] for position in sorted(min_positions)],))
    actual = (
        with_fingerprints(
            create_documents_df(spark, [(1, " ".join(words))]), tuple_size=3, slots=16
        )
        .first()
        .fingerprint
    )
    assert actual == hash_rows(slot_kmers, "kmers ARRAY<INT>")


def test_similarity_decreases_with_edit_rate(spark):
    rng = random.Random(0)
    words = generate_text(2, 2000).split()
    edited_texts = [
        " ".join("edit" if rng.random() < rate else word for word in words)
        for rate in (0, 0.02, 0.1, 0.3, 1)
    ]
    scores = compute_similarities(
        spark, [(" ".join(words), text) for text in edited_texts]
    )
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_order_and_repetition_affect_similarity_of_equal_kmer_sets(spark):
    words = [f"w{index}" for index in range(2000)]
    variants = [words[::-1], words[1000:] + words[:1000], words * 2]
    scores = compute_similarities(
        spark, [(" ".join(words), " ".join(variant)) for variant in variants], k=1
    )
    assert scores == [0, pytest.approx(0.5, abs=0.1), pytest.approx(0.25, abs=0.1)]


def test_character_kmers_handle_text_without_spaces(spark):
    text = generate_text(3, 200).replace(" ", "")
    assert (
        0.9
        < compute_similarities(
            spark,
            [(text, text[:900] + "漢字" + text[900:])],
            k=8,
            unit=CHARACTER_PATTERN,
        )[0]
        < 1
    )


@pytest.mark.parametrize(
    "alphabet",
    ["".join(map(chr, range(0x4E00, 0x5600))), "abcdefghijklmnopqrstuvwxyz"],
    ids=len,
)
def test_default_fingerprint_tolerates_single_edit_in_text_without_spaces(
    spark, alphabet
):
    text, unrelated_text = (
        "".join(random.Random(seed).choices(alphabet, k=3000)) for seed in range(2)
    )
    edited_texts = [
        text[:1500] + "x" + text[1501:],
        text[:9] + "x" + text[9:],
        text[1:],
    ]
    *edited_scores, unrelated_score = compute_similarities(
        spark, [(text, candidate) for candidate in [*edited_texts, unrelated_text]]
    )
    assert min(edited_scores) > 0.9 and unrelated_score < 0.05


def test_edge_case_rows_without_python_udf_or_shuffle(spark):
    result_df = with_fingerprints(create_documents_df(spark, edge_case_rows())).select(
        "text", fingerprint_to_hex(col("fingerprint")).alias("hex")
    )
    rows = result_df.collect()
    assert len(rows) == len(edge_case_rows()) and {len(row.hex) for row in rows} == {
        512
    }
    texts = [(row.text or "").strip() for row in rows]
    assert (
        len(set(texts))
        == len({row.hex for row in rows})
        == len(set(zip(texts, (row.hex for row in rows))))
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
