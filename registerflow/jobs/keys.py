"""The register's unique index: a bucketed key table for insert-or-ignore without shuffling stored rows.

The register itself is partitioned by period, which suits reports and corrections. Its keys are hash-bucketed,
so a large source file or a hot application number is spread across all buckets. Only incoming listings are
shuffled to match the bucketing for the lookup.

The index is derived data, so writers need not maintain it and an interrupted job cannot leave it inconsistent.
Before each use it catches up to the current register version in one incremental update (a step). Each step
reads only the added or removed data files and records the row count delta for each key.
"""

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from registerflow.session import ROWS_PER_TASK, task_count
from registerflow.sources.bucketed import BucketedTable
from registerflow.sources.pruning import build_range_predicate
from registerflow.sources.warehouse import Table, ManifestLog, Warehouse

INDEX_TABLE = "register_keys"
# The source file comes first, so lookups can skip row groups for other files.
KEY_COLUMNS = ["source_file", "application_number"]
SCHEMA = "source_file STRING, application_number BIGINT, change BIGINT, step STRING"

# Target keys per bucket, subject to Spark's bucket limit. The index is rebucketed at four times this size.
# Each bucket is sorted by a single task.
KEYS_PER_BUCKET = ROWS_PER_TASK
MAX_BUCKETS = 100_000
GROWTH_FACTOR = 4
# Each step adds a file to every bucket. Compact the index once it reaches this many steps.
MAX_STEPS = 16


class KeyIndex:
    """Index of the register's current keys. Creating an instance brings the stored index up to date."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._versions = ManifestLog(warehouse.spark, warehouse.path(INDEX_TABLE))
        self._state = self._versions.latest()
        register = warehouse.register()
        if self._notes.get("register_version") != (version := register.version()):
            self._catch_up(register, version)

    def keys(self) -> DataFrame:
        """Return each stored key with its row count in `rows`, aggregated within each bucket."""
        return (
            self._steps()
            .groupBy(*KEY_COLUMNS)
            .agg(F.sum("change").alias("rows"))
            .filter("rows > 0")
        )

    def lists(self, files: DataFrame) -> DataFrame:
        """Return a superset of the indexed `file_name` values in `files` as `source_file`, without deduplicating."""
        return self._steps().filter(_source_file_filter(files)).select("source_file")

    def lacking(self, listings_df: DataFrame, files: DataFrame) -> DataFrame:
        """Return listings whose key is not indexed. `files` is any cheap table covering their files in `file_name`."""
        return (
            self._current()
            .aligned(listings_df)
            .join(
                self.keys().filter(_source_file_filter(files)).hint("merge"),
                KEY_COLUMNS,
                "left_anti",
            )
        )

    @property
    def _notes(self) -> dict:
        return self._state.get("notes", {})

    def _catch_up(self, register: Table, version: int) -> None:
        row_count = register.read().count()
        required_buckets = min(row_count // KEYS_PER_BUCKET + 1, MAX_BUCKETS)
        changes_df = (
            self._changes(register)
            if required_buckets < GROWTH_FACTOR * self._notes.get("buckets", 0)
            else None
        )
        if changes_df is None or changes_df.count() > row_count:
            folder, steps = _new_data_folder(), []
            buckets = min(
                max(required_buckets, task_count(register.spark)), MAX_BUCKETS
            )
            changes_df = register.read().withColumn("change", lit(1))
        else:
            folder = self._state["folder"]
            steps = self._notes["steps"]
            buckets = self._notes["buckets"]
            # Most rows in a rewritten data file are unchanged, so their deltas sum to zero.
            changes_df = (
                changes_df.groupBy(*KEY_COLUMNS)
                .agg(F.sum("change").alias("change"))
                .filter("change != 0")
            )
        table = self._table(folder, buckets)
        self._add_step(table, folder, steps, table.aligned(changes_df), version)

        if len(self._notes["steps"]) >= MAX_STEPS:
            folder = _new_data_folder()
            compacted_df = self.keys().withColumnRenamed("rows", "change")
            self._add_step(
                self._table(folder, buckets), folder, [], compacted_df, version
            )

    def _changes(self, register: Table) -> DataFrame | None:
        """Return rows added or removed since the last step, or None if their data files have been deleted."""
        try:
            return register.changes_since(self._notes["register_version"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _add_step(
        self,
        table: BucketedTable,
        folder: str,
        steps: list[str],
        changes_df: DataFrame,
        version: int,
    ) -> None:
        """Append and commit a step. Readers only see committed steps, so rows from an interrupted write are ignored."""
        step_id = uuid4().hex
        table.append(changes_df.withColumn("step", lit(step_id)))
        metadata = {
            "buckets": table.buckets,
            "steps": [*steps, step_id],
            "register_version": version,
        }
        self._versions.commit(self._state, folder=folder, notes=metadata)
        self._state = self._versions.latest()

    def _steps(self) -> DataFrame:
        return self._current().read().filter(col("step").isin(self._notes["steps"]))

    def _current(self) -> BucketedTable:
        return self._table(self._state["folder"], self._notes["buckets"])

    def _table(self, folder: str, buckets: int) -> BucketedTable:
        return BucketedTable(
            self._warehouse.spark,
            self._warehouse.path(f"{INDEX_TABLE}/{folder}"),
            SCHEMA,
            KEY_COLUMNS,
            buckets,
        )


def _source_file_filter(files: DataFrame) -> Column:
    return build_range_predicate(
        col("source_file"), StringType(), files.select("file_name", "file_name")
    )


def _new_data_folder() -> str:
    return f"data/{uuid4().hex}"
