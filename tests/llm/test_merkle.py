"""Tests that the manifest and recursive proof verification match a reference Merkle tree."""

import pytest
from pyspark.sql.functions import col, lit

from registerflow.llm import merkle
from registerflow.session import temporary_settings
from tests.llm.corpus import create_documents_df, to_sorted_tuples, edge_case_rows
from tests.llm.plain_merkle import digest, build_expected_entries, leaf

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
ENTRY_COLUMNS = [
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "proof",
    "folded_root",
    "verified",
]


def make_rows(sizes: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (index * 7919 % 10007 - 500, source, "en", 6, f"Text {index}")
        for index, source in enumerate(sources)
    ]


def tamper(row: tuple) -> tuple:
    return (*row[:4], row[4].lower()) if row[0] % 3 == 0 else row


@pytest.mark.parametrize(
    ("sizes", "fan_out"),
    [
        ({"a": 1}, 16),
        ({"a": 17}, 16),
        (
            {None: 2, "": 1, "Z": 16, "a": 257, "～": 1, "😀": 33}
            | {f"s{n}": 1 for n in range(11)},
            16,
        ),
        ({"a": 5, "b": 1, "c": 1}, 2),
    ],
)
def test_proofs_and_recomputed_roots_match_reference(
    spark, monkeypatch, sizes, fan_out
):
    monkeypatch.setattr(merkle, "LEAVES_PER_LANE", 7)
    rows = make_rows(sizes)
    manifest = merkle.build_manifest(
        create_documents_df(spark, rows, SCHEMA), fan_out=fan_out
    )
    # A real corpus far exceeds Spark's default row limit for recursive CTEs.
    with temporary_settings(spark, {"spark.sql.cteRecursionRowLimit": "10"}):
        result_df = merkle.verify_documents(
            create_documents_df(spark, list(map(tamper, rows)), SCHEMA), manifest
        )
    assert to_sorted_tuples(
        result_df.select(*ENTRY_COLUMNS).collect()
    ) == to_sorted_tuples(build_expected_entries(rows, fan_out, tamper))


def test_matches_hand_computed_example(spark):
    docs_df = create_documents_df(
        spark, [(12, "a", None, 1, "é"), (3, "a", "", None, None)], SCHEMA
    )
    left_leaf = digest("1:3", "1:a", "0:", "-", "-")
    right_leaf = digest("2:12", "1:a", "-", "1:1", "2:é")
    result_df = (
        merkle.verify_documents(docs_df, merkle.build_manifest(docs_df))
        .orderBy("doc_id")
        .select("leaf", "proof", "root")
    )
    assert result_df.collect() == [
        (left_leaf, right_leaf, digest(left_leaf, right_leaf)),
        (right_leaf, left_leaf, digest(left_leaf, right_leaf)),
    ]


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (doc_id, None if doc_id in (9002, None) else "web", None, None, text)
        for doc_id, text in edge_case_rows()
    ]
    docs_df = create_documents_df(spark, rows, SCHEMA).withColumns(
        {name: lit(0) for name in ("digest", "claimed", "count")}
    )
    result_df = merkle.verify_documents(docs_df, merkle.build_manifest(docs_df))
    first_entry_by_leaf = {
        entry[1]: entry for entry in reversed(build_expected_entries(rows))
    }
    assert to_sorted_tuples(
        result_df.select(*ENTRY_COLUMNS).collect()
    ) == to_sorted_tuples(first_entry_by_leaf.values())
    assert result_df.filter("copies > 1").select("doc_id", "copies").collect() == [
        (9006, 2)
    ]


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    non_empty_df = create_documents_df(spark, make_rows({"a": 1}), SCHEMA)
    manifest = merkle.build_manifest(empty_df)
    assert (
        manifest.root is None
        and merkle.verify_documents(empty_df, manifest).collect() == []
    )
    assert merkle.verify_documents(non_empty_df, manifest).select(
        "leaf", "verified"
    ).collect() == [(None, False)]


def test_saved_manifest_detects_changed_unknown_and_missing_documents(
    spark, tmp_path, written_plans
):
    rows = make_rows({"a": 40, "b": 3})
    merkle.build_manifest(create_documents_df(spark, rows, SCHEMA)).save(
        str(tmp_path / "manifest")
    )
    manifest = merkle.Manifest.load(spark, str(tmp_path / "manifest"))
    changed_row = (rows[5][0], "b", *rows[5][2:])
    unknown_row = (10**9, *rows[0][1:])
    updated_df = create_documents_df(
        spark, [*rows[6:], changed_row, unknown_row], SCHEMA
    )

    result_df = merkle.verify_documents(updated_df, manifest)
    expected_proofs = {entry[0]: entry[4] for entry in build_expected_entries(rows)}
    assert to_sorted_tuples(
        result_df.select("doc_id", "proof", "verified").collect()
    ) == to_sorted_tuples(
        (row[0], expected_proofs.get(row[0]), row in rows)
        for row in [*rows[6:], changed_row, unknown_row]
    )
    missing_df = merkle.find_missing_documents(updated_df, manifest)
    assert to_sorted_tuples(missing_df.collect()) == to_sorted_tuples(
        (row[0], leaf(row)) for row in rows[:5]
    )
    assert any("UnionLoop" in plan for plan in written_plans)
    assert not any("EvalPython" in plan or "InArrow" in plan for plan in written_plans)


def test_verifies_document_from_inclusion_proof_and_root_only(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEAVES_PER_LANE", 3)
    rows = [*make_rows({"a": 7}), (None, None, None, None, None)]
    manifest = merkle.build_manifest(
        create_documents_df(spark, rows, SCHEMA), fan_out=3
    )
    requested_df = create_documents_df(
        spark, [*rows[1:], rows[1], (10**9, *rows[0][1:])], SCHEMA
    )
    proof_rows = merkle.build_inclusion_proofs(requested_df, manifest).collect()
    expected_proofs = [
        (entry[0], entry[4])
        for entry in build_expected_entries(rows, 3)
        if entry[0] != rows[0][0]
    ]
    siblings = [
        (doc_id, "".join(proof).replace(merkle.PROOF_PLACEHOLDER, ""))
        for doc_id, proof in proof_rows
    ]
    assert to_sorted_tuples(siblings) == to_sorted_tuples(expected_proofs)
    assert merkle.build_inclusion_proofs(requested_df.limit(0), manifest).isEmpty()

    # Synthetic forgeries: modified text, another document's proof, a null or empty proof, and a level with no placeholder.
    proofs_by_doc_id, (doc_id, *fields) = dict(proof_rows), rows[1]
    no_placeholder_proof = [
        proofs_by_doc_id[doc_id][0].replace(merkle.PROOF_PLACEHOLDER, leaf(rows[1])),
        *proofs_by_doc_id[doc_id][1:],
    ]
    forged_rows = [
        (*rows[1], proof)
        for proof in (proofs_by_doc_id[rows[2][0]], None, [], no_placeholder_proof)
    ]
    forged_rows.append((doc_id, *fields[:3], "Changed", proofs_by_doc_id[doc_id]))
    cases = [
        *((*row, proofs_by_doc_id[row[0]], True) for row in rows[1:]),
        *((*row, False) for row in forged_rows),
    ]
    cases_df = create_documents_df(
        spark, cases, f"{SCHEMA}, certificate ARRAY<STRING>, genuine BOOLEAN"
    )
    assert (
        cases_df.filter(
            ~merkle.verify_inclusion_proof(manifest.root).eqNullSafe(col("genuine"))
        ).collect()
        == []
    )
