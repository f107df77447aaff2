"""Tests that the batched fill-in-the-middle transform matches per-text slicing and is invertible."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from registerflow.llm import fill_in_middle, queries
from registerflow.llm.fill_in_middle import (
    FimConfig,
    apply_fim,
    apply_fim_batch,
    invert_fim,
    invert_fim_batch,
)
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)

RESULT_COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_random_draws(doc_id: int | None, seed: int = 1) -> list[int]:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    return [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]


def reference_fill_in_middle(
    text: str, draws: list[int], config: FimConfig = FimConfig()
) -> tuple:
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return len(text), "plain", None, None, text
    low, high = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, zip(config.sentinels, (text[:low], text[low:high], text[high:]))
    )
    if draws[3] % 100 < config.spm_percent:
        return len(text), "spm", low, high - low, suffix + prefix + middle
    return len(text), "psm", low, high - low, prefix + suffix + middle


@search_settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text("<PMS>aé漢😀\0", max_size=12),
            st.tuples(*[st.integers(0, 2**32 - 1)] * 4),
        )
    ),
    st.sampled_from([1, 5, 1 << 18]),
    st.sampled_from(
        [FimConfig(), FimConfig(spm_percent=70, sentinels=("«prefix»", "é", "<S>"))]
    ),
)
def test_batch_matches_reference_and_round_trips_for_any_tile_size(
    rows, tile_bytes, config
):
    texts = pa.array(["skipped"] + [text for text, _ in rows]).slice(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fill_in_middle, "TILE_BYTES", tile_bytes)
        result = apply_fim_batch(
            texts,
            np.array([draws for _, draws in rows], np.uint32).reshape(-1, 4),
            config,
        )
        restored = invert_fim_batch(
            result.field("output"), result.field("form"), config
        )
    assert [tuple(row.values()) for row in result.to_pylist()] == [
        reference_fill_in_middle(*row, config) for row in rows
    ]
    assert restored == texts


def test_matches_hand_computed_example():
    draws = np.array([[1, 4, 0, 20], [10, 7, 89, 19], [1, 4, 90, 0]])
    result = apply_fim_batch(pa.array(["añb漢c"] * 3), draws, FimConfig())
    assert result.field("output").to_pylist() == [
        "<P>a<S>c<M>ñb漢",
        "<S>c<P>a<M>ñb漢",
        "añb漢c",
    ]


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *edge_case_rows(),
        (1, "holds a <M> sentinel"),
        (2, "<P"),
        (3, generate_text(3, 200_000)),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "'stale' AS form", "7 AS result", "0 AS restored"
    )
    result_df = invert_fim(apply_fim(docs_df))
    assert set(result_df.columns) == {*docs_df.columns, *RESULT_COLUMNS} and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    expected = [
        (
            doc_id,
            *reference_fill_in_middle(text or "", compute_random_draws(doc_id)),
            text or "",
            7,
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        result_df.select("doc_id", *RESULT_COLUMNS, "restored", "result").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert invert_fim(apply_fim(create_documents_df(spark, []))).collect() == []


def test_different_seed_changes_split_points(spark):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    actual = (
        apply_fim(create_documents_df(spark, rows), FimConfig(seed=2))
        .orderBy("doc_id")
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert list(map(tuple, actual)) == [
        reference_fill_in_middle(text, compute_random_draws(doc_id, seed=2))
        for doc_id, text in rows
    ]
    assert list(map(tuple, actual)) != [
        reference_fill_in_middle(text, compute_random_draws(doc_id))
        for doc_id, text in rows
    ]


def test_invert_returns_null_for_malformed_outputs(spark):
    # Synthetic malformed outputs, placed between two valid rows.
    malformed_rows = [
        ("<P>a<S>c", "psm"),
        ("<P>a<S>c<M>b", "spm"),
        ("x<P><S><M>", "psm"),
        ("", "spm"),
        ("a", "other"),
    ]
    rows = [
        ("<P>a<S>c<M>b", "psm"),
        *malformed_rows,
        (None, "plain"),
        ("a", None),
        ("<P>", "plain"),
    ]
    result_df = invert_fim(
        spark.createDataFrame(rows, "output STRING, form STRING").coalesce(1)
    )
    assert [row.restored for row in result_df.collect()] == ["abc", *[None] * 7, "<P>"]


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<S>"), ("ab", "bc", "x"), ("aa", "m", "s"), ("", "m", "s")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="Sentinels"):
        FimConfig(sentinels=sentinels)


def test_query_processes_all_documents_in_one_pass_without_shuffle(
    spark, sample_dir, sample_texts
):
    result_df = queries.infill_samples(spark, sample_dir)
    expected = {
        doc_id: reference_fill_in_middle(text, compute_random_draws(doc_id))
        for doc_id, text in sample_texts.items()
    }
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (doc_id, *row[:4], sha256(row[4]), sha256(sample_texts[doc_id]))
        for doc_id, row in expected.items()
    )
    assert Counter(row[1] for row in expected.values()).keys() == {
        "plain",
        "psm",
        "spm",
    }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and plan.count("rearranged(") == plan.count("restored(") == 1
    )
