"""End-to-end scheduled refresh: skip closed weeks, extract links, download, load and mark weeks as closed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, concat, expr, lit, sha2

from registerflow.functions.dates import utc_now, week_key
from registerflow.jobs.load import Extractor
from registerflow.operators.changes import to_register_rows
from registerflow.operators.files import get_first_successful_content
from registerflow.operators.harvest import (
    explode_links,
    is_successful_response,
    extract_hrefs,
    with_absolute_url,
)
from registerflow.operators.joins import join_details, semi_join, anti_join
from registerflow.operators.pdf_tables import grid_table_rows
from registerflow.operators.periods import with_period
from registerflow.operators.replay import (
    PUBLISHER_FILE_KEY,
    replay_outcomes,
    replay_saves,
    with_failed_writes,
)
from registerflow.operators.rows import deduplicate_listings
from registerflow.operators.runs import WEEK_KEY, build_run_ledger
from registerflow.sources.folders import read_files, save_files
from registerflow.sources.registers import publisher_registers
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import REGISTER_KEY
from registerflow.sources.warehouse import Warehouse


class WeeklyRefresh:
    """Refresh job that treats each fetch of a listing page as one run for its publisher.

    Each publisher has its own download folder and its own register, keyed by `url`. Each step records
    its progress only on completion, and the ledger is written last. After an interruption, the job
    retries uncommitted runs, keeps the downloaded files and loads any that are still pending.

    A failed file write marks its run as an error, leaving the week open for the next run. A file
    deleted before it is loaded is treated as unreadable. Neither case blocks other files.
    """

    def __init__(self, warehouse: Warehouse, extract: Extractor = grid_table_rows):
        self.warehouse = warehouse
        self.extract = extract
        self.saved = warehouse.table(
            "saved_files",
            "url STRING, file_name STRING, page_id BIGINT, size_bytes BIGINT, sha256 STRING",
        )
        self.registers = publisher_registers(warehouse)
        self.loaded = warehouse.table(
            "loaded_files", "url STRING, file_name STRING, status STRING"
        )
        self.flags = warehouse.table(
            "closed_weeks", "url STRING, week_key STRING, page_id BIGINT"
        )
        self.ledger = warehouse.table(
            "refresh_ledger",
            "page_id BIGINT, url STRING, week_key STRING, outcome STRING, files_saved BIGINT",
        )

    def run(
        self,
        pages: DataFrame,
        responses: DataFrame,
        existing_files: DataFrame,
        run_log: DataFrame,
    ) -> DataFrame:
        """Process the runs that are not yet in the ledger and return the updated ledger.

        File names in `existing_files` are treated as already downloaded for every publisher.
        Weeks with a successful load in `run_log` are treated as closed.
        """
        runs = materialize(self._harvest(self._gate(pages, run_log)))
        links, downloads = self._download(
            materialize(self._links_to_absent_files(runs, responses, existing_files)),
            responses,
        )
        self._load()
        outcomes = materialize(
            replay_outcomes(
                runs.withColumn("link_count", array_size("hrefs")), links, downloads
            )
        )
        self.flags.insert_missing(outcomes.filter("outcome = 'loaded'"), ["page_id"])
        self.ledger.append(outcomes)
        return self.ledger.read()

    def folder(self, url: Column) -> Column:
        """Return the download folder for the publisher with the given listing page URL."""
        return concat(lit(self.warehouse.path("publisher_downloads/")), sha2(url, 256))

    def _gate(self, pages: DataFrame, run_log: DataFrame) -> DataFrame:
        loaded_runs = build_run_ledger(run_log).filter("outcome = 'loaded'")
        closed_weeks = (
            loaded_runs.select(*WEEK_KEY)
            .union(self._recorded(self.flags.read()).select(*WEEK_KEY))
            .distinct()
        )
        pending_pages = pages.join(self.ledger.read(), "page_id", "left_anti")
        runs = pending_pages.withColumn("week_key", week_key(col("fetched_at")))
        return join_details(
            runs, closed_weeks.withColumn("gated", lit(True)), WEEK_KEY, "left"
        )

    @staticmethod
    def _harvest(runs: DataFrame) -> DataFrame:
        return extract_hrefs(runs.withColumn("html", expr("if(gated, NULL, html)")))

    def _links_to_absent_files(
        self, runs: DataFrame, responses: DataFrame, existing_files: DataFrame
    ) -> DataFrame:
        links = anti_join(
            explode_links(runs.drop("gated")),
            existing_files,
            ["file_name"],
            unique=True,
        )
        links = anti_join(
            links, self._recorded(self.saved.read()), PUBLISHER_FILE_KEY, unique=True
        )
        fetchable_urls = responses.filter(is_successful_response("content")).selectExpr(
            "url AS abs_url", "true AS fetchable"
        )
        links_with_status = join_details(
            with_absolute_url(links), fetchable_urls.distinct(), ["abs_url"], "left"
        )
        return links_with_status.fillna(False, ["fetchable"]).drop("href")

    def _recorded(self, records: DataFrame) -> DataFrame:
        """Keep only records from committed runs, so that an interrupted run's partial writes cannot affect its retry."""
        return records.join(self.ledger.read(), "page_id", "left_semi")

    def _download(
        self, links: DataFrame, responses: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Save and record each run's files. Return the updated links and the subset that was saved.

        A failed write affects later runs, so the runs are replayed with known failures until all writes succeed.
        """
        while True:
            downloads = replay_saves(links)
            write_results = materialize(self._write_files(downloads, responses))
            if (failed_writes := write_results.filter("sha256 IS NULL")).isEmpty():
                self.saved.append(write_results)
                return links, downloads
            links = materialize(with_failed_writes(links, failed_writes))

    def _write_files(self, downloads: DataFrame, responses: DataFrame) -> DataFrame:
        pending = downloads.join(self.saved.read(), PUBLISHER_FILE_KEY, "left_anti")
        matched_responses = semi_join(
            responses.withColumnRenamed("url", "abs_url"), pending, ["abs_url"]
        )
        files = join_details(
            pending,
            get_first_successful_content(matched_responses, "abs_url").hint("merge"),
            ["abs_url"],
        )
        return save_files(
            files.select(
                *PUBLISHER_FILE_KEY,
                "page_id",
                self.folder(col("url")).alias("folder"),
                "content",
            )
        )

    def _load(self) -> None:
        files = (
            self.saved.read()
            .join(self.loaded.read(), PUBLISHER_FILE_KEY, "left_anti")
            .select(*PUBLISHER_FILE_KEY)
        )
        rows = self.extract(
            read_files(files.withColumn("folder", self.folder(col("url")))),
            PUBLISHER_FILE_KEY,
        )
        row_key = [*REGISTER_KEY, "url"]
        file_key = ["source_file", "url"]
        listings = with_period(
            deduplicate_listings(rows.drop("status"), lists=file_key), file_key
        )
        source_files = files.selectExpr("url", "file_name AS source_file")
        self.registers.insert_missing(
            to_register_rows(listings, utc_now()), row_key, within=source_files
        )
        self.loaded.append(rows.select(*PUBLISHER_FILE_KEY, "status").distinct())
