"""Test warehouse tables and scratch storage."""

from itertools import groupby
from types import SimpleNamespace

import pytest
from registerflow.sources.scratch import materialize, new_scratch_path
from registerflow.sources.warehouse import ManifestLog
from tests.support import parse_timestamp, create_df, count_scanned_rows, sort_rows

SCHEMA = "key BIGINT, value STRING"


def test_upsert_rewrites_only_affected_files(spark, warehouse):
    table = warehouse.table("things", SCHEMA)
    assert table.read().collect() == []
    table.append(create_df(spark, [], SCHEMA))
    assert table.exists() and table.read().inputFiles() == []
    unaffected_files = table.append(
        create_df(spark, [(1, "a"), (9, "b")], SCHEMA).coalesce(1)
    ).inputFiles()
    affected_files = table.append(
        create_df(spark, [(3, "c"), (4, "d"), (None, "e")], SCHEMA).coalesce(1)
    ).inputFiles()
    previous_snapshot = table.read()

    table.upsert(create_df(spark, [(3, "C"), (5, "F"), (None, "E")], SCHEMA), ["key"])
    merged = sort_rows([(1, "a"), (9, "b"), (3, "C"), (4, "d"), (5, "F"), (None, "E")])
    assert sort_rows(table.read()) == merged
    assert set(table.read().inputFiles()) & {*unaffected_files, *affected_files} == set(
        unaffected_files
    )
    assert previous_snapshot.count() == 5

    table.compact()
    assert (
        len(table.read().inputFiles()) == 1
        and sort_rows(warehouse.table("things").read()) == merged
    )


def test_sparse_key_lookup_scans_only_matching_files(spark, warehouse):
    table = warehouse.table("things", SCHEMA, arranged_by="key")
    table.append(
        spark.range(0, 8000, 1, 8).selectExpr(
            "id % 1000 * 8 + id DIV 1000 AS key", "'x' AS value"
        )
    )
    matches = table.read_near(
        create_df(spark, [(16, None), (7016, None)], SCHEMA), "key"
    )
    assert (
        sort_rows(matches) == [(16, "x"), (7016, "x")]
        and count_scanned_rows(matches) == 1000
    )


def test_rejects_schema_that_drops_columns(spark, warehouse):
    warehouse.table("things", SCHEMA).append(create_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(ValueError, match="value"):
        warehouse.table("things", "key BIGINT")


def test_appended_listings_get_unique_increasing_ids(spark, warehouse):
    def make_listings(*ids: int | None):
        rows = [
            (
                listing_id,
                1,
                "Refused",
                "a.pdf",
                None,
                None,
                parse_timestamp("2025-01-01"),
            )
            for listing_id in ids
        ]
        return create_df(spark, rows, "decision_register")

    register = warehouse.register(initial=make_listings(3, 70))
    first_ids, second_ids = (
        [row.id for row in register.append(make_listings(*[None] * 50)).collect()]
        for _ in range(2)
    )
    assert (
        70 < min(first_ids)
        and max(first_ids) < min(second_ids)
        and len({*first_ids, *second_ids}) == 100
    )


def test_point_lookup_skips_most_rows_in_matching_file(spark, warehouse):
    listings = spark.range(0, 200_000, 1, 1).selectExpr(
        "id",
        "id * 100 AS application_number",
        "'Refused' AS decision",
        "concat(id % 20, '.pdf') AS source_file",
        "date(NULL) AS date_range_start",
        "date(NULL) AS date_range_end",
        "localtimestamp() AS processed_date",
    )
    matches = (
        warehouse.register(initial=listings)
        .read()
        .filter("application_number = 7000100")
    )
    assert [row.id for row in matches.collect()] == [70_001] and count_scanned_rows(
        matches
    ) <= 200_000 / 5


def test_manifest_log_returns_latest_version(spark, warehouse):
    manifest_log = ManifestLog(spark, warehouse.path("things"))
    for version in range(20):
        assert manifest_log.latest() == {"version": version}
        manifest_log.commit({"version": version})


def test_concurrent_writer_cannot_overwrite_committed_version(spark, warehouse):
    manifest_log = ManifestLog(spark, warehouse.path("things"))
    base_manifest = manifest_log.latest()
    manifest_log.commit(base_manifest, writer="first")
    with pytest.raises(RuntimeError, match="Another job"):
        manifest_log.commit(base_manifest, writer="second")
    assert manifest_log.latest() == {"version": 1, "writer": "first"}


def test_failed_export_preserves_previous_export(warehouse):
    def fail(folder: str):
        raise OSError(f"no room in {folder}")

    first_export = warehouse.export("report", lambda folder: folder)
    with pytest.raises(OSError):
        warehouse.export("report", fail)
    assert warehouse.export_folder("report") == first_export


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
