"""Test the data source that watches download folders and the stream that ingests their PDFs."""

import os

import pytest

from registerflow.operators.pdf_tables import grid_table_rows
from registerflow.plans import loading, reporting, streams
from registerflow.sources.registers import get_folder_register
from registerflow.sources.watch import FolderStreamReader, list_folders
from registerflow.streaming.folders import load_landed_files
from tests.documents import build_decision_list_pdf, pdf
from tests.support import parse_timestamp, parse_date, stopping_before_commit, sort_rows

MAY_FILE = "1_to_7_May_2024.pdf"
MAY_PERIOD = parse_date("2024-05-01"), parse_date("2024-05-07")


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes a file under `tmp_path/root` and sets file and folder mtimes in epoch seconds."""

    def write(folder: str, name: str, content: bytes = b"", mtime: int = 1) -> None:
        file = tmp_path / "root" / folder / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        for path in (file, file.parent):
            os.utime(path, (mtime, mtime))

    return write


def test_list_folders_runs_in_parallel_and_includes_hidden_paths(spark, tmp_path, land):
    assert list_folders(spark, str(tmp_path / "root")).collect() == []
    files = [
        (folder, name)
        for folder in ["_x", ".y", *"abcdefghij"]
        for name in (".a.pdf", "_b:c.pdf")
    ]
    for file in files:
        land(*file)
    land("a/deeper", "not listed.pdf")
    files_df = list_folders(spark, str(tmp_path / "root")).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert sort_rows(files_df.select("folder", "file_name")) == sort_rows(files)
    assert len({row.task for row in files_df.collect()}) == min(
        12, spark.sparkContext.defaultParallelism
    )


def test_offsets_select_only_changed_folders_even_with_older_mtimes(tmp_path, land):
    def get_changed_folders(start_offset: dict) -> list[str]:
        return sorted(
            name
            for partition in reader.partitions(start_offset, reader.latestOffset())
            for name in partition.value
        )

    reader = FolderStreamReader(f"file:{tmp_path}/root", tasks=2)
    for folder in ("a", "b", "c"):
        land(folder, "first.pdf", mtime=50)
    assert get_changed_folders(reader.initialOffset()) == ["a", "b", "c"]
    offset = reader.latestOffset()
    assert reader.latestOffset() == offset and get_changed_folders(offset) == []

    land("b", "second.pdf", mtime=40)
    land("moved in", "old.pdf", mtime=30)
    assert get_changed_folders(offset) == ["b", "moved in"]
    (tmp_path / "root/c/just now.pdf").touch()
    assert get_changed_folders(reader.latestOffset()) == ["c"]


def test_restart_loads_only_new_files_without_duplicates(tmp_path, warehouse, land):
    def load() -> list[tuple]:
        return sort_rows(load_landed_files(warehouse, str(tmp_path / "root")))

    land(
        "north",
        MAY_FILE,
        build_decision_list_pdf((1, "Refused"), (1, "Approved"), (2, "Approved")),
    )
    land("north", "notes.txt")
    with stopping_before_commit("folder_ledger"):
        load()
    land("south", MAY_FILE, build_decision_list_pdf((1, "Approved")))
    loaded = [
        ("north", MAY_FILE, "ok", 2, 1, *MAY_PERIOD),
        ("south", MAY_FILE, "ok", 1, 0, *MAY_PERIOD),
    ]
    assert load() == loaded

    land("north", MAY_FILE, build_decision_list_pdf((9, "Refused")))
    land("north", ".empty.pdf", mtime=2)
    assert load() == [("north", ".empty.pdf", "unreadable", 0, 0, None, None), *loaded]
    version = get_folder_register(warehouse).version()
    assert len(load()) == 3 and get_folder_register(warehouse).version() == version


def test_mid_batch_failure_preserves_committed_chunks(
    tmp_path, warehouse, land, monkeypatch
):
    def extract_or_fail(documents, key):
        attempted_chunks.append({row.file_name for row in documents.collect()})
        if len(attempted_chunks) == 2:
            raise InterruptedError("stopped on purpose")
        return grid_table_rows(documents, key)

    def load():
        return load_landed_files(
            warehouse, str(tmp_path / "root"), extract_or_fail, files_per_task=5
        )

    monkeypatch.setattr("registerflow.streaming.folders.task_count", lambda _: 1)
    names = [f"{number}.pdf" for number in range(10)]
    attempted_chunks = []
    for number, name in enumerate(names):
        land("north", name, build_decision_list_pdf((number, "Refused")))
    with pytest.raises(Exception, match="stopped on purpose"):
        load()
    assert sort_rows(load().select("file_name", "records")) == [
        (name, 1) for name in names
    ]
    committed_chunk, failed_chunk, *retried_chunks = attempted_chunks
    assert committed_chunk and failed_chunk == set(names) - committed_chunk
    assert sorted(name for chunk in retried_chunks for name in chunk) == sorted(
        failed_chunk
    )


def test_each_url_is_loaded_as_one_file_and_included_in_reports(spark, data, warehouse):
    site = "https://office.example/"
    long_name = "名" * 100 + ".pdf"
    responses = [
        (site + MAY_FILE, 500, build_decision_list_pdf((9, "Refused"))),
        (site + MAY_FILE, 200, build_decision_list_pdf((1, "Refused"))),
        (
            site + MAY_FILE,
            200,
            build_decision_list_pdf((8, "Approved"), (9, "Approved")),
        ),
        (f"{site}/{MAY_FILE}", 200, build_decision_list_pdf((1, "Approved"))),
        (long_name, 200, pdf(b"")),
        (site + "upper.PDF", 200, build_decision_list_pdf((9, "Refused"))),
        (site + "dead.pdf", 200, None),
        (site, 200, b"<html>"),
    ]
    data.add(
        "file_responses",
        [
            (n, url, parse_timestamp("2024-06-01"), *response)
            for n, (url, *response) in enumerate(responses)
        ],
    )
    assert sort_rows(streams.stream_pdf_folders(spark, data.path, warehouse.root)) == [
        ("", long_name, "no_tables", 0, 0, None, None),
        (site, MAY_FILE, "ok", 1, 1, *MAY_PERIOD),
        (f"{site}/", MAY_FILE, "ok", 1, 0, *MAY_PERIOD),
    ]
    assert (
        reporting.weekly_stats(spark, data.path, warehouse.root).first().refusal_rate
        == 50
    )


def test_stream_includes_all_batch_rows_for_sample_downloads(
    spark, data_root, warehouse
):
    data_dir = str(data_root / "sf0.001")
    files = streams.stream_pdf_folders(spark, data_dir, warehouse.root).collect()
    batch = loading.load_pdf_folder(spark, data_dir).drop("processed_date")
    streamed = sort_rows(get_folder_register(warehouse).read().select(*batch.columns))
    assert (
        set(sort_rows(batch)) <= set(streamed)
        and sum(file.records for file in files) == len(streamed) > 0
    )
