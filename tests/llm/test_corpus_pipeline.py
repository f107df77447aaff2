"""Tests for the pipeline stages from raw documents to packed sequences. The insults and email address are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from registerflow.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    tokenizer_path,
)

SHARED_PASSAGE = generate_text(500, 60)
TOXIC_DOCS = [
    (
        doc_id,
        f"{generate_text(doc_id, 20)} wretched fool {generate_text(-doc_id - 7000, 20)}",
    )
    for doc_id in range(100, 140)
]
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(200, 320)]
PLANTED_DOCS = [
    (1, generate_text(1, 3000)),
    (2, generate_text(1, 3000)),
    (3, generate_text(1, 3000) + " more"),
    (4, f"{generate_text(4, 200)}<{SHARED_PASSAGE}>"),
    (5, f"[{SHARED_PASSAGE}]{generate_text(5, 200)}"),
    (6, f"{generate_text(6, 20)} ann@example.org"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = (
        [(doc_id, 1) for doc_id, _ in TOXIC_DOCS[:30]]
        + [(doc_id, 0) for doc_id, _ in CLEAN_DOCS[:100]]
        + [(None, None)]
    )
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{path}/labels.parquet"
    )
    create_documents_df(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder) -> dict[str, list]:
    docs_df = create_documents_df(
        spark, TOXIC_DOCS + CLEAN_DOCS + PLANTED_DOCS + edge_case_rows()
    ).withColumn("n_chars", length("text").cast("long"))
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def texts_by_doc_id(rows) -> dict[int, str]:
    return {row.doc_id: row.text for row in rows if row.doc_id in range(1000)}


def test_filters_only_toxic_documents(results):
    assert texts_by_doc_id(results["toxicity"]) == dict(CLEAN_DOCS + PLANTED_DOCS)
    assert len(results["toxicity"]) == len(CLEAN_DOCS + PLANTED_DOCS + edge_case_rows())


def test_keeps_one_document_per_near_duplicate_group(results):
    assert texts_by_doc_id(results["simhash_near_dedup"]) == dict(
        CLEAN_DOCS + PLANTED_DOCS[:1] + PLANTED_DOCS[3:]
    )


def test_removes_duplicate_passages_and_masks_pii(results):
    deduped_texts = texts_by_doc_id(results["simhash_near_dedup"]) | {
        4: f"{generate_text(4, 200)}<>",
        5: f"[]{generate_text(5, 200)}",
    }
    assert texts_by_doc_id(results["suffix_array_dedup"]) == deduped_texts
    assert texts_by_doc_id(results["pii"]) == deduped_texts | {
        6: f"{generate_text(6, 20)} [email]"
    }
    assert len(results["pii"]) == len(results["simhash_near_dedup"])
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in results["pii"]
    )
    assert {(row.row, row.key, row.spans) for row in results["pii"]} == {("extra",) * 3}


def test_packs_cleaned_texts(results):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = [
        [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        for row in results["pii"]
    ]
    packed = np.frombuffer(b"".join(row.ids for row in results["packing"]), "<u4")
    assert np.array_equal(np.sort(packed), np.sort(np.concatenate(expected)))


def test_drops_fully_duplicated_documents_and_keeps_empty_documents(spark, folder):
    docs_df = create_documents_df(
        spark,
        [
            (1, SHARED_PASSAGE),
            (1, SHARED_PASSAGE),
            (None, f"{SHARED_PASSAGE}!"),
            (2, ""),
            (3, None),
        ],
    )
    deduped_rows = corpus_pipeline.remove_repeated_passages(
        spark, docs_df, folder
    ).collect()
    assert {row.doc_id: row.text for row in deduped_rows} == {None: "!", 2: "", 3: None}


def test_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
