"""Tests for insert-or-ignore using the register's bucketed key index."""

import pytest

from registerflow.jobs import keys, load
from registerflow.jobs.keys import KeyIndex
from registerflow.session import temporary_settings
from registerflow.sources.warehouse import ManifestLog
from tests.support import (
    parse_timestamp,
    get_executed_plan,
    create_df,
    to_local_path,
    sort_rows,
)

LISTINGS_SCHEMA = "source_file STRING, application_number BIGINT, decision STRING"


def stored(spark, file_name: str, application_numbers):
    rows = [
        (None, number, "Refused", file_name, None, None, parse_timestamp("2025-01-01"))
        for number in application_numbers
    ]
    return create_df(spark, rows, "decision_register")


def assert_index_in_sync(warehouse) -> dict:
    key_counts_df = warehouse.register().read().groupBy(*keys.KEY_COLUMNS).count()
    assert sort_rows(KeyIndex(warehouse).keys()) == sort_rows(key_counts_df)
    return warehouse.export_notes(keys.INDEX_TABLE)


@pytest.mark.parametrize("partitions", ["2", "200"])
def test_only_incoming_listings_are_shuffled(spark, warehouse, partitions):
    warehouse.register(initial=stored(spark, "a.pdf", range(0, 400, 2)))
    listings_df = create_df(
        spark, [("a.pdf", n, "Approved") for n in range(6)], LISTINGS_SCHEMA
    ).distinct()
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        missing_df = KeyIndex(warehouse).lacking(
            listings_df, listings_df.selectExpr("source_file AS file_name")
        )
        plan = get_executed_plan(missing_df).partition("== Initial Plan ==")[0]
    assert sorted(row.application_number for row in missing_df.collect()) == [1, 3, 5]

    join_subtree_lines = plan.partition("LeftAnti")[2].splitlines()
    index_side_plan = "\n".join(
        line for line in join_subtree_lines if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in index_side_plan and "Exchange" not in index_side_plan


def test_append_is_idempotent_after_catalog_table_is_dropped(spark, warehouse):
    warehouse.register(initial=stored(spark, "a.pdf", [1, 1, 2]))
    listings_df = create_df(
        spark,
        [(name, n, "Approved") for name in ("a.pdf", "A.pdf") for n in (2, 3)],
        LISTINGS_SCHEMA,
    )
    files_df = listings_df.selectExpr("source_file AS file_name")
    inserted_df = load.append_missing(warehouse, listings_df, files_df).select(
        *keys.KEY_COLUMNS
    )
    assert sort_rows(inserted_df) == [("A.pdf", 2), ("A.pdf", 3), ("a.pdf", 3)]
    for table in spark.sql("SHOW TABLES LIKE 'registerflow_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    assert load.append_missing(warehouse, listings_df, files_df).isEmpty()
    assert warehouse.register().read().count() == 6


def test_index_syncs_external_writes_incrementally_and_compacts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_STEPS", 4)
    register = warehouse.register(initial=stored(spark, "big.pdf", range(200)))
    assert len(assert_index_in_sync(warehouse)["steps"]) == 1
    register.append(stored(spark, "small.pdf", [1, 2, 2, 3]).coalesce(1))
    assert len(assert_index_in_sync(warehouse)["steps"]) == 2
    register.replace_groups(
        stored(spark, "small.pdf", [2]).select(*keys.KEY_COLUMNS),
        stored(spark, "small.pdf", [4]),
    )
    assert len(assert_index_in_sync(warehouse)["steps"]) == 3
    register.append(stored(spark, "small.pdf", [2]))
    metadata = assert_index_in_sync(warehouse)
    assert (
        len(metadata["steps"]) == 1
        and len(KeyIndex(warehouse).keys().inputFiles()) == metadata["buckets"]
    )


def test_uncommitted_index_update_is_ignored(spark, warehouse, monkeypatch):
    def interrupt_commit(*_, **__):
        raise InterruptedError

    register = warehouse.register(initial=stored(spark, "a.pdf", range(9)))
    KeyIndex(warehouse)
    register.append(stored(spark, "b.pdf", [1]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ManifestLog, "commit", interrupt_commit)
        KeyIndex(warehouse)
    assert_index_in_sync(warehouse)


def test_index_is_rebuilt_when_old_files_are_missing_or_buckets_overflow(
    spark, warehouse, monkeypatch
):
    assert_index_in_sync(warehouse)
    register = warehouse.register(initial=stored(spark, "a.pdf", range(9)))
    old_files = register.read().inputFiles()
    num_buckets = assert_index_in_sync(warehouse)["buckets"]
    register.overwrite(stored(spark, "b.pdf", range(9)))
    to_local_path(old_files[0]).unlink()
    assert len(assert_index_in_sync(warehouse)["steps"]) == 1

    monkeypatch.setattr(keys, "KEYS_PER_BUCKET", 1)
    register.append(stored(spark, "c.pdf", range(keys.GROWTH_FACTOR * num_buckets)))
    assert assert_index_in_sync(warehouse)["buckets"] > keys.GROWTH_FACTOR * num_buckets
