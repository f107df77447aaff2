"""Tests for merging Burrows-Wheeler transforms and removing repeated substrings."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from registerflow.llm import burrows_wheeler, queries, repeats
from registerflow.session import temporary_settings
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)
from tests.support import shuffled_rows, written_plans

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=14).map(bytes),
    min_size=1,
    max_size=4,
)


def brute_force_removed_spans(
    texts: list[bytes], window: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    spans = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        spans.append([run.span() for run in re.finditer(b"\1+", duplicate_mask)])
    return spans


def get_retained_segments(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def assert_matches_brute_force(spark, rows, window, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, spans in zip(
        rows, texts, brute_force_removed_spans(texts, window)
    ):
        segments = get_retained_segments(text, spans)
        expected.append(
            (
                doc_id,
                spans,
                b"".join(segments),
                "".join(segment.decode(errors="ignore") for segment in segments),
            )
        )
    result_rows = repeats.remove_repeated_substrings(
        create_documents_df(spark, rows), window, **options
    ).collect()
    assert {row.key for row in result_rows} <= {"extra"}
    actual = [
        (
            row.doc_id,
            list(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
            row.kept_text,
        )
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 16))
def test_bwt_merge_matches_full_suffix_sort(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        offsets = np.cumsum([0, *map(len, strings)])
        text = burrows_wheeler.to_terminated_symbols(
            np.frombuffer(b"".join(strings), np.uint8), offsets
        )
        bwt, suffix_array = burrows_wheeler.compute_bwt(text)
        unsorted_suffixes = [
            string[i : i + depth] for string in strings for i in range(len(string) + 1)
        ]
        transforms.append(bwt)
        suffixes += [unsorted_suffixes[start] for start in suffix_array]

    ranks, lcp = burrows_wheeler.merge(transforms, depth)
    merged = [suffixes[row] for row in np.argsort(ranks, kind="stable")]
    assert merged == sorted(suffixes)
    assert list(lcp) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
        0,
    ]


def test_handles_edge_case_rows_overlaps_and_boundary_lengths(spark):
    passage = generate_text(1, 80).encode().decode("ascii", "ignore")
    long_text = edge_case_rows()[10][1]
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{passage[300:499]}>"),
        (4, f"[{passage[300:499]}]"),
        (5, "a" * 200),
        (6, "b" * 201),
        (7, "start " + "xyz" * 2000 + " end"),
        (8, f"{generate_text(2, 30)} and once more {generate_text(2, 30)}"),
        (9, generate_text(3, 30)[:150]),
        (10, generate_text(3, 30)[150:]),
        (11, generate_text(3, 30)),
        (12, f"one é{generate_text(4, 30)}漢 two"),
        (13, f"three ũ{generate_text(4, 30)}漣 four"),
        (
            14,
            long_text.encode()[
                repeats.TILE_WINDOWS - 300 : repeats.TILE_WINDOWS + 300
            ].decode(errors="ignore"),
        ),
    ]
    assert_matches_brute_force(spark, rows + edge_case_rows(), 200)


def test_skewed_anchor_is_split_into_bounded_groups(spark, monkeypatch):
    original_search = repeats._search_group

    def search_with_size_check(group, window):
        assert group["data"].nbytes < 4000
        return original_search(group, window)

    monkeypatch.setattr(repeats, "_search_group", search_with_size_check)
    rows = [
        (
            seed,
            f"{generate_text(seed, 3, 30)} a line that all share {generate_text(-seed - 1000, 3, 30)}",
        )
        for seed in range(400)
    ]
    rows += [
        (
            seed,
            f"{generate_text(seed, 2)} {'on and ' * (seed % 20)}{generate_text(-seed - 1, 2)}",
        )
        for seed in range(400, 500)
    ]
    assert_matches_brute_force(spark, rows, 30, group_bytes=1000)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    texts = [text.encode() for text in sample_texts.values()]
    expected = []
    for doc_id, text, spans in zip(
        sample_texts, texts, brute_force_removed_spans(texts, 200)
    ):
        retained_bytes = b"".join(get_retained_segments(text, spans))
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        queries.repeated_passages(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_skewed_anchor_does_not_reshuffle_other_segments(spark):
    def count_shuffled_rows(rows: list[tuple]) -> int:
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), written_plans() as plans:
            repeats.remove_repeated_substrings(
                create_documents_df(spark, rows), 60, group_bytes=20_000
            )
        return sum(map(shuffled_rows, plans))

    duplicate_rows = [(seed, generate_text(seed // 2, 500)) for seed in range(200)]
    shared_line = "one and the same line that all of these texts share"
    skewed_rows = [
        (
            seed,
            f"{generate_text(seed, 2)} {shared_line} {generate_text(seed + 5000, 2)}",
        )
        for seed in range(1000, 1200)
    ]
    assert count_shuffled_rows(
        duplicate_rows + skewed_rows
    ) < 1.15 * count_shuffled_rows(duplicate_rows)
