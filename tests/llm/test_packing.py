"""Tests for tokenization and bounded-space best-fit sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain, starmap

import numpy as np
import pytest
from tokenizers import Tokenizer

from registerflow.llm import packing, queries, tokens
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    tokenizer_path,
)

WORD_BPE_PATH = tokenizer_path("word_bpe_49k.json")


def encode_to_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def group_by_sequence(pieces, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_tokens <= capacity
    return sequences


def test_best_fit_selects_tightest_window_and_evicts_fullest():
    pieces = [
        packing.Piece(None, 0, length, length, b"") for length in (5, 7, 2, 10, 6, 4, 1)
    ]
    windows = [
        ([piece.length for piece in window], is_leftover)
        for window, is_leftover in packing.pack_best_fit(pieces, 10, 2, 1)
    ]
    assert windows == [([10], False), ([7, 2], False), ([6, 4], False), ([5, 1], True)]


@pytest.mark.parametrize("open_windows", [1, 3, 16])
def test_best_fit_matches_brute_force_reference(open_windows):
    lengths = random.Random(0).choices(range(1, 101), k=2000)
    windows = []
    expected = []
    for length in lengths:
        if (
            len(windows) == open_windows
            and length < 100
            and all(sum(window) + length > 100 for window in windows)
        ):
            fullest = windows.pop(windows.index(max(windows, key=sum)))
            remaining_capacity = 100 - sum(fullest)
            expected.append(fullest + [remaining_capacity] * (remaining_capacity > 2))
            length -= remaining_capacity * (remaining_capacity > 2)
        candidates = [window for window in windows if sum(window) + length <= 100]
        best_window = [
            *(
                windows.pop(windows.index(max(candidates, key=sum)))
                if candidates
                else []
            ),
            length,
        ]
        if sum(best_window) == 100:
            expected.append(best_window)
        else:
            windows.insert(0, best_window)
    actual = packing.pack_best_fit(
        [packing.Piece(None, 0, n, n, bytes(4 * n)) for n in lengths],
        100,
        open_windows,
        2,
    )
    expected += sorted(windows, key=sum, reverse=True)
    assert [[piece.length for piece in window] for window, _ in actual] == expected


def test_splits_documents_that_cannot_share_a_sequence_to_limit_padding(spark):
    rows = [(doc_id, np.arange(51, dtype="<u4").tobytes()) for doc_id in range(200)]
    pieces = packing.pack_sequences(
        create_documents_df(spark, rows, "doc_id BIGINT, ids BINARY"),
        capacity=100,
        open_windows=8,
    ).collect()
    assert len(group_by_sequence(pieces, 100)) <= 200 * 51 / 98 + 1
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert len(reassembled[piece.doc_id]) == 4 * piece.start
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == dict(rows)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    rows = [*edge_case_rows(), (1, "It's a<|endoftext|>b é ́ ΟΔΟΣ 3.14\x1c\x85!")]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    actual = tokens.tokenize(
        create_documents_df(spark, rows, partitions=1), tokenizer_path(name), 2
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, encode_to_bytes(tokenizer, text)) for doc_id, text in rows
    )


def test_packs_each_token_exactly_once_and_merges_leftovers(spark):
    rows = edge_case_rows() + [
        (seed, generate_text(seed, 3 + seed % 50)) for seed in range(300)
    ]
    pieces_df = packing.pack_sequences(
        tokens.tokenize(create_documents_df(spark, rows), WORD_BPE_PATH, 2),
        capacity=256,
        open_windows=8,
    )
    pieces = pieces_df.collect()

    def explode_tokens(
        doc_id: int | None, doc_tokens: int, start: int, ids: bytes
    ) -> list[tuple]:
        return [
            (doc_id, doc_tokens, *indexed_token)
            for indexed_token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        ]

    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    doc_spans = [
        (doc_id, len(ids := encode_to_bytes(tokenizer, text)) // 4, 0, ids)
        for doc_id, text in rows
    ]
    piece_spans = [(row.doc_id, row.doc_tokens, row.start, row.ids) for row in pieces]
    assert Counter(chain(*starmap(explode_tokens, piece_spans))) == Counter(
        chain(*starmap(explode_tokens, doc_spans))
    )

    sequences = group_by_sequence(pieces, 256)
    assert sum(piece.length for piece in pieces) > 0.97 * 256 * len(sequences)
    padded = {
        sequence_id: b"".join(piece.ids for piece in sequence_pieces).ljust(1024, b"\0")
        for sequence_id, sequence_pieces in sequences.items()
    }
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(pieces_df, 256).collect()
    } == padded


def test_merges_leftovers_across_partitions(spark):
    tokens_df = create_documents_df(
        spark,
        [(doc_id, b"\0" * 8) for doc_id in range(8)],
        "doc_id BIGINT, ids BINARY",
        partitions=4,
    )
    assert (
        len(
            group_by_sequence(
                packing.pack_sequences(tokens_df, capacity=16).collect(), 16
            )
        )
        == 1
    )


def test_empty_input(spark):
    pieces_df = queries.pack_documents(create_documents_df(spark, []))
    assert pieces_df.collect() == packing.assemble_sequences(pieces_df).collect() == []


def test_sample_documents(spark, sample_dir, sample_texts):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    ids_by_doc = {
        doc_id: encode_to_bytes(tokenizer, text)
        for doc_id, text in sample_texts.items()
    }
    assert all(
        zlib.crc32(ids_by_doc[row.doc_id][4 * row.start :][: 4 * row.length])
        == row.ids_crc32
        for row in pieces
    )
    total_tokens = sum(map(len, ids_by_doc.values())) // 4
    assert sum(row.length for row in pieces) == total_tokens
    assert len(group_by_sequence(pieces, 4096)) <= total_tokens // 4096 + 2
