"""Tests for lattice-based SentencePiece encoding, using the SentencePiece library as the reference."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from registerflow.llm import piece_codec, queries
from registerflow.llm.piece_lattice import PieceModel, segment_words
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    tokenizer_path,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_path("piece_bpe_32k.model"))


def generate_random_texts(model: PieceModel, count: int) -> list[tuple[int, str]]:
    """Generate texts from random vocabulary pieces and from character runs with competing BPE merges."""
    rng = random.Random(0)
    pieces = [piece.replace("▁", " ") for piece in model.scores]
    pools = [pieces, pieces[:400], ["a", "b", "l", " ", "-", "=", ".", "\n", "   "]]
    return [
        (doc_id, "".join(rng.choices(pools[doc_id % 3], k=30)))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize("common_words", [0, 300])
def test_encode_matches_sentencepiece_and_round_trips(
    spark, monkeypatch, model, common_words
):
    monkeypatch.setattr(piece_codec, "BLOCK_BYTES", 20_000)
    rows = [
        *edge_case_rows(),
        *generate_random_texts(model, 900),
        (1, " " * 70 + "indented" + "=" * 99 + " " * 33),
    ]
    rows += [(count, f"a{' ' * count}the{' ' * count}7") for count in range(50)]
    encoded_df = piece_codec.encode(
        create_documents_df(spark, rows), model, common_words
    )
    actual = encoded_df.select(
        "doc_id", "ids", piece_codec.decode(col("ids"), model), "block"
    ).collect()
    expected = [
        (doc_id, model.processor.encode(text or ""), text or "", "extra")
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_no_piece_spans_a_split_point(monkeypatch, model):
    monkeypatch.setattr(piece_codec, "BYTES_PER_STEP", 7)
    data = model.processor.normalize(
        "".join(text for _, text in generate_random_texts(model, 90))
    ).encode()
    split_mask = piece_codec._safe_split_mask(
        np.frombuffer(data, np.uint8), piece_codec._build_joinable_ngrams(model)
    )
    pieces = set(map(str.encode, model.scores))
    sizes = range(2, max(map(len, pieces)) + 1)
    spans = [
        (i, i + size)
        for size in sizes
        for i in range(len(data) - size + 1)
        if data[i : i + size] in pieces
    ]
    assert split_mask.sum() > len(data) / 10 and not any(
        split_mask[start + 1 : end].any() for start, end in spans
    )


def test_very_long_word_round_trips(spark, model):
    text = "a" * 30_000 + "я" * 10_000
    encoded_df = piece_codec.encode(create_documents_df(spark, [(1, text)]), model)
    assert encoded_df.select(piece_codec.decode(col("ids"), model)).first()[0] == text


def test_very_long_words_match_sentencepiece(spark, model):
    ambiguous_word = "".join(random.Random(1).choices(["a", "aa", "l", "la"], k=9000))
    texts = [
        "a" * 30_000,
        "=" * 9001,
        f"\U0001f9ff <0x41> {'-' * 5000}\n" * 3,
        " " * 5000,
    ]
    texts += ["x" + "я" * 3001, ambiguous_word, "ok"]
    encoded_df = piece_codec.encode(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    assert dict(encoded_df.select("doc_id", "ids").collect()) == dict(
        enumerate(map(model.processor.encode, texts))
    )


def test_unigram_model_selects_highest_scoring_path(spark, model):
    # Reuse the vocabulary, switching the model type in the proto header from BPE to unigram.
    unigram = PieceModel(model.proto.replace(b"tok_v0\x18\x02", b"tok_v0\x18\x01"))
    assert unigram.is_unigram and not model.is_unigram
    words = ["unbelievably", "Donaudampfschiff", "tokenisation", "a\U0001f9ffb"]
    actual = segment_words(
        spark.createDataFrame([(f"▁{word}",) for word in words], "word STRING"), unigram
    ).collect()
    assert {row.word[1:]: row.ids for row in actual} == {
        word: unigram.processor.encode(word) for word in words
    }


def test_grouping_edges_adds_no_extra_shuffle(spark, model):
    plan = (
        segment_words(spark.createDataFrame([("▁word",)], "word STRING"), model)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        plan.toString().count("Exchange hashpartitioning") == 1
        and "Python" not in plan.toString()
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    word_ids = model.processor.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 99_999, -1],
        [*word_ids, 3 + 0xFF],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids ARRAY<INT>")
    texts = [
        text
        for (text,) in ids_df.select(piece_codec.decode(col("ids"), model)).collect()
    ]
    assert texts == [None, "", "word", "word" + " ⁇ " * 3, "word�"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, model, rows):
    assert [
        row.ids
        for row in piece_codec.encode(create_documents_df(spark, rows), model).collect()
    ] == [[]] * len(rows)


def test_sample_documents_match_sentencepiece(spark, sample_dir, sample_texts, model):
    actual = {
        row.doc_id: (row.ids, row.round_trip)
        for row in queries.piece_encodings(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: (model.processor.encode(text), True)
        for doc_id, text in sample_texts.items()
    }
