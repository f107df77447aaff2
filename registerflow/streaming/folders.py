"""Incrementally load PDFs from multiple download folders into a register."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from registerflow.functions.dates import utc_now
from registerflow.functions.decisions import REFUSED, count_decision
from registerflow.jobs.load import Extractor
from registerflow.operators.changes import to_register_rows
from registerflow.operators.files import filter_pdf_files
from registerflow.operators.pdf_tables import grid_table_rows
from registerflow.operators.periods import with_filename_period, with_period
from registerflow.operators.rows import deduplicate_listings
from registerflow.session import task_count, temporary_settings
from registerflow.sources.folders import read_files
from registerflow.sources.registers import get_folder_register
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import PERIOD_COLUMNS, REGISTER_KEY
from registerflow.sources.warehouse import Warehouse
from registerflow.sources.watch import AVAILABLE_NOW_SETTINGS, watch_folders
from registerflow.streaming.runner import run_available_now

FILE_KEY = ["folder", "file_name"]
LEDGER_SCHEMA = "folder STRING, file_name STRING, status STRING"
FILES_PER_TASK = 2_000


def load_landed_files(
    warehouse: Warehouse,
    root: str,
    extract: Extractor = grid_table_rows,
    files_per_task: int = FILES_PER_TASK,
) -> DataFrame:
    """Load new PDFs from the folders under `root` into `folder_register` and return a report of all loaded files.

    Files are keyed by folder and name. A file is recorded in `folder_ledger` only after its rows are stored, and is
    then never read again, regardless of its status. If the job is interrupted between the two writes, the file
    is reprocessed and rows that are already stored are skipped.

    Large backlogs are split, regardless of folder, into chunks of about `files_per_task` files per task.
    Each chunk is committed before the next starts, so an interruption loses at most one chunk of work.
    """
    register = get_folder_register(warehouse)
    ledger = warehouse.table("folder_ledger", LEDGER_SCHEMA, arranged_by="folder")
    row_key = [*REGISTER_KEY, "folder"]
    list_key = ["source_file", "folder"]

    def apply_batch(batch: DataFrame) -> None:
        files = materialize(filter_pdf_files(batch))
        if ledger.exists():
            files = materialize(
                files.join(ledger.read_near(files, "folder"), FILE_KEY, "left_anti")
            )
        num_chunks = ceil(
            files.count() / (files_per_task * task_count(warehouse.spark))
        )
        for chunk_index in range(num_chunks):
            load_chunk(
                files.filter(pmod(xxhash64(*FILE_KEY), lit(num_chunks)) == chunk_index)
            )

    def load_chunk(files: DataFrame) -> None:
        contents = read_files(
            files.selectExpr("folder AS shown_as", "location AS folder", "file_name")
        )
        rows = extract(
            contents.selectExpr("shown_as AS folder", "file_name", "content"), FILE_KEY
        )
        listings = to_register_rows(
            with_period(
                deduplicate_listings(rows.drop("status"), lists=list_key), list_key
            ),
            utc_now(),
        )
        register.insert_missing(
            listings,
            row_key,
            within=files.selectExpr("file_name AS source_file", "folder"),
        )
        ledger.append(rows.select(*FILE_KEY, "status").distinct())

    with temporary_settings(warehouse.spark, AVAILABLE_NOW_SETTINGS):
        run_available_now(
            warehouse,
            "folder_ledger",
            watch_folders(warehouse.spark, root),
            apply_batch,
        )
    return _build_load_report(ledger.read(), register.read())


def _build_load_report(ledger: DataFrame, register: DataFrame) -> DataFrame:
    by_file = register.groupBy("folder", col("source_file").alias("file_name"))
    counts = by_file.agg(
        count("*").alias("records"), count_decision(REFUSED).alias("refused_count")
    )
    files = ledger.join(counts, FILE_KEY, "left").fillna(
        0, ["records", "refused_count"]
    )
    return with_filename_period(files).select(*files.columns, *PERIOD_COLUMNS)
