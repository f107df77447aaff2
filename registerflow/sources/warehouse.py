"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place corrupts it if the job fails. Instead, jobs only add data
files, then commit a new, numbered manifest listing the table's current files. Readers use the
latest manifest. Files are never deleted, and each table supports one writer at a time.
"""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from registerflow.operators.joins import semi_join, anti_join
from registerflow.session import filter_lower_size_settings, temporary_settings
from registerflow.sources.pruning import (
    bloom_filter_options,
    build_range_predicate,
    read_max_from_footers,
)
from registerflow.sources.scratch import materialize, new_scratch_path
from registerflow.sources.tables import POSITION_COLUMNS, SCHEMAS

REGISTER_TABLE = "decision_register"
# Upper bound on the size of an empty Parquet file.
FOOTER_BYTES = 4096
# Low bits of a generated ID reserved for the partition ID. The higher bits hold the row index within the partition.
TASK_ID_BITS = 22
# Register files are sorted by buckets of this many consecutive application numbers, then by source file.
NUMBERS_PER_BUCKET = 1_000_000
# Write tasks sort listings in memory, where they take up to 25 times their file or shuffle size.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with the scheme and authority that Spark would use."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ManifestLog:
    """A log of versioned JSON manifests describing the contents of a table or export."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._folder = _get_filesystem_and_path(
            spark, f"{path}/versions"
        )

    def latest(self) -> dict:
        """Return the latest manifest, or `{"version": 0}` before the first commit."""
        # Versions are contiguous, so an exponential search finds the latest in a few probes.
        version, step = 0, 1
        while step:
            found = self._file_system.exists(self._document(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        return self.read(version)

    def read(self, version: int) -> dict:
        """Return the manifest for `version`."""
        if not version:
            return {"version": 0}
        stream = self._file_system.open(self._document(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def commit(self, previous: dict, **content) -> None:
        """Commit the version after `previous` by writing a temporary file and renaming it."""
        version = previous["version"] + 1
        temp_path = self._folder.suffix(f"/{uuid4().hex}.draft")
        target_path = self._document(version)
        stream = self._file_system.create(temp_path)
        try:
            stream.write(json.dumps({"version": version, **content}).encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise RuntimeError(
                f"Another job has written {target_path.toString()} in the meantime."
            )

    def _document(self, version: int):
        return self._folder.suffix(f"/{version:012d}.json")


class Table:
    """A versioned Parquet table. Reads return no rows until the first write.

    Data files are sorted by the `arranged_by` column and have a Bloom filter on it,
    so lookups on that column can skip row groups with no matching values.
    """

    # Whether to prefilter joins to avoid shuffling unaffected rows. Useful when changes are a small share of the table.
    screened = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        arranged_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.arranged_by = arranged_by
        self._versions = ManifestLog(spark, path)

    def version(self) -> int:
        """Return the current version, which equals the number of committed writes."""
        return self._versions.latest()["version"]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def notes(self) -> dict:
        """Return the metadata committed alongside the table's data."""
        return self._versions.latest().get("notes", {})

    def stored(self) -> DataFrame:
        """Return the current snapshot with all stored columns. Later commits do not affect the returned DataFrame."""
        return self._scan(self._versions.latest().get("files", []))

    def read(self) -> DataFrame:
        """Return the `stored` snapshot with the columns exposed to readers."""
        return self.stored()

    def read_within(self, column: str, ranges_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose `column` falls within any (low, high) row of `ranges_df`.

        The predicate is pushed down to the Parquet scan, so a small batch skips most of a large table.
        """
        files = self._versions.latest().get("files", [])
        data_type = self.schema[column].dataType
        if not files:
            return self._scan(files)
        if not (date_col := self._day_columns().get(column)):
            return self._scan(files).filter(
                build_range_predicate(col(column), data_type, ranges_df)
            )
        dates_df = ranges_df.toDF("low", "high").selectExpr("date(low)", "date(high)")
        df = self._scan(files, StructType([*self.schema]).add(date_col, DateType()))
        return df.filter(
            isnull(date_col)
            | build_range_predicate(col(date_col), DateType(), dates_df)
        ).drop(date_col)

    def read_near(self, rows: DataFrame, column: str) -> DataFrame:
        """Return a superset of the stored rows whose `column` value appears in `rows`."""
        return self.read_within(column, rows.select(column, column))

    def read_groups(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys_df`, using all its columns as the join key.

        Joining a small batch against only these rows avoids shuffling the whole table.
        """
        return semi_join(
            self.read_near(keys_df, keys_df.columns[0]),
            keys_df,
            keys_df.columns,
            screened=self.screened,
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows of data files added (`change` = 1) or removed (`change` = -1) since `version`."""
        old_files, new_files = (
            set(manifest.get("files", []))
            for manifest in (self._versions.read(version), self._versions.latest())
        )
        added_df = self._scan(sorted(new_files - old_files))
        removed_df = self._scan(sorted(old_files - new_files))
        return added_df.withColumn("change", lit(1)).union(
            removed_df.withColumn("change", lit(-1))
        )

    def overwrite(self, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite the table and return the written rows."""
        new_files = self._write(self._conform(rows))
        self._commit(self._versions.latest(), new_files, notes)
        return self._scan(new_files)

    def append(self, rows: DataFrame, **notes) -> DataFrame:
        """Append rows without rewriting existing files, and return the written rows."""
        manifest = self._versions.latest()
        new_files = self._unless_empty(self._write(self._conform(rows)))
        self._commit(manifest, manifest.get("files", []) + new_files, notes)
        return self._scan(new_files)

    def insert_missing(
        self, rows: DataFrame, key_cols: list[str], within: DataFrame | None = None
    ) -> DataFrame:
        """Append and return the rows whose key is not yet in the table. Keys must be unique and non-null.

        If the groups that `rows` belong to are known, pass them as `within` to limit the lookup.
        """
        existing_df = self.read() if within is None else self.read_groups(within)
        return self.append(rows.join(existing_df, key_cols, "left_anti"))

    def replace_groups(self, keys_df: DataFrame, rows: DataFrame, **notes) -> None:
        """Atomically delete the stored rows that match `keys_df` on all its columns, and insert `rows`.

        Only data files containing deleted rows are rewritten. `keys_df` is evaluated more than once.
        """
        manifest = self._versions.latest()
        files, key_cols, affected_files = (
            manifest.get("files", []),
            keys_df.columns,
            set(),
        )
        if files:
            candidates_df = self.read_near(keys_df, key_cols[0]).select(
                *key_cols, col("_metadata.file_name").alias("data_file")
            )
            matched_df = semi_join(
                candidates_df, keys_df, key_cols, screened=self.screened
            )
            affected_names = {
                row.data_file
                for row in matched_df.select("data_file").distinct().collect()
            }
            affected_files = {
                file for file in files if _base_name(file) in affected_names
            }
        retained_df = anti_join(
            self._scan(sorted(affected_files)),
            keys_df,
            key_cols,
            screened=self.screened,
        )
        new_files = self._unless_empty(
            self._write(retained_df.unionByName(self._conform(rows)))
        )
        self._commit(
            manifest,
            [file for file in files if file not in affected_files] + new_files,
            notes,
        )

    def upsert(self, rows: DataFrame, key_cols: list[str]) -> None:
        """Insert `rows`, replacing any existing rows with the same key."""
        if self.exists():
            rows = materialize(rows)
            self.replace_groups(rows.select(*key_cols), rows)
        else:
            self.append(rows)

    def compact(self) -> None:
        """Rewrite the table into evenly sized files, merging the small files left by incremental writes."""
        self.overwrite(
            self.stored().orderBy(self.arranged_by)
            if self.arranged_by
            else self.stored().hint("rebalance")
        )

    def _day_columns(self) -> dict[str, str]:
        """Map TIMESTAMP_NTZ columns to derived date columns, since Spark cannot prune row groups on TIMESTAMP_NTZ."""
        return {
            field.name: f"_day_of_{field.name}"
            for field in self.schema
            if field.dataType == TimestampNTZType()
        }

    def _scan(self, files: list[str], schema: StructType | None = None) -> DataFrame:
        df = self.spark.read.schema(schema or self.schema).parquet(
            *(f"{self.path}/{file}" for file in files)
        )
        return df if files else df.limit(0)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema.toNullable())

    def _file_order(self) -> list[Column | str]:
        return [self.arranged_by]

    def _write(self, rows: DataFrame) -> list[str]:
        folder, options = f"data/{uuid4().hex}", {}
        rows = rows.withColumns(
            {
                date_col: col(name).cast("date")
                for name, date_col in self._day_columns().items()
            }
        )
        if self.arranged_by:
            rows = rows.sortWithinPartitions(*self._file_order())
            options = bloom_filter_options(self.arranged_by)
        rows.write.options(**options).parquet(f"{self.path}/{folder}")
        return sorted(
            f"{folder}/{_base_name(file)}" for file in self._scan([folder]).inputFiles()
        )

    def _unless_empty(self, files: list[str]) -> list[str]:
        """Exclude the single file that an empty write produces, so no-op runs do not accumulate empty files."""
        if len(files) == 1:
            file_system, hadoop_path = _get_filesystem_and_path(
                self.spark, f"{self.path}/{files[0]}"
            )
            if (
                file_system.getFileStatus(hadoop_path).getLen() < FOOTER_BYTES
                and self._scan(files).isEmpty()
            ):
                return []
        return files

    def _commit(self, previous: dict, files: list[str], notes: dict) -> None:
        layout = {"schema": self.schema.jsonValue(), "arranged_by": self.arranged_by}
        self._versions.commit(
            previous, **layout, files=files, notes=previous.get("notes", {}) | notes
        )


class Register(Table):
    """A table of listings, clustered by application number bucket. Rows with a null `id` get a generated one.

    Each listing's position in its source file is stored when known and preserved across rewrites,
    because it is needed to resolve conflicts with late-arriving rows. It is hidden from readers.
    """

    screened = True

    def __init__(
        self, spark: SparkSession, path: str, schema: str = SCHEMAS["decision_register"]
    ):
        position_ddl = ", ".join(f"{name} INT" for name in POSITION_COLUMNS)
        super().__init__(
            spark, path, f"{schema}, {position_ddl}", arranged_by="application_number"
        )

    def read(self) -> DataFrame:
        return self.stored().drop(*POSITION_COLUMNS)

    def _conform(self, rows: DataFrame) -> DataFrame:
        row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        new_id = (
            self.notes().get("last_id", 0)
            + shiftleft(row_index, TASK_ID_BITS)
            + spark_partition_id()
            + 1
        )
        missing_positions = {
            name: lit(None).cast("int")
            for name in POSITION_COLUMNS
            if name not in rows.columns
        }
        return super()._conform(
            rows.withColumns({"id": coalesce("id", new_id), **missing_positions})
        )

    def _file_order(self) -> list[Column | str]:
        """Return the sort keys: application number bucket, source file, then application number.

        Unlike sorting by number alone, this keeps repeated file names and dates adjacent, so they
        compress well. Lookups can still skip the Parquet pages of all other buckets.
        """
        return [
            expr(f"application_number DIV {NUMBERS_PER_BUCKET}"),
            "source_file",
            "application_number",
        ]

    def _write(self, rows: DataFrame) -> list[str]:
        with temporary_settings(
            rows.sparkSession,
            filter_lower_size_settings(rows.sparkSession, TASK_SIZE_SETTINGS),
        ):
            return super()._write(rows)

    def _commit(self, previous: dict, files: list[str], notes: dict) -> None:
        if added_files := set(files) - set(previous.get("files", [])):
            max_id = read_max_from_footers(
                self.spark, [f"{self.path}/{file}" for file in added_files], "id"
            )
            notes = notes | {
                "last_id": max(max_id or 0, previous.get("notes", {}).get("last_id", 0))
            }
        super()._commit(previous, files, notes)


class Warehouse:
    """A directory of tables, downloads and exports. `root` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, root or new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        arranged_by: str | None = None,
    ) -> Table:
        """Return the table `name`. For an existing table, `schema` is optional but must include all stored columns."""
        manifest = ManifestLog(self.spark, self.path(name)).latest()
        if "schema" not in manifest:
            if schema is None:
                raise LookupError(f"There is no table {name} in {self.root}.")
            return Table(self.spark, self.path(name), schema, arranged_by)
        stored_schema = StructType.fromJson(manifest["schema"])
        table = Table(
            self.spark,
            self.path(name),
            schema or stored_schema,
            arranged_by or manifest.get("arranged_by"),
        )
        if missing_cols := set(stored_schema.names) - set(table.schema.names):
            raise ValueError(
                f"A rewrite of {name} with this schema would lose the columns {sorted(missing_cols)}."
            )
        return table

    def register(self, initial: DataFrame | None = None) -> Register:
        """Return the decision register, seeding it from `initial` if it does not exist yet."""
        register = Register(self.spark, self.path(REGISTER_TABLE))
        if initial is not None and not register.exists():
            register.overwrite(initial)
        return register

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `rows` and return the written rows."""
        return Table(self.spark, self.path(name), rows.schema).overwrite(rows)

    def export(
        self, name: str, write_fn: Callable[[str], DataFrame], **notes
    ) -> DataFrame:
        """Call `write_fn` with a new directory, and commit it as the export `name` only if the call succeeds."""
        manifest_log = ManifestLog(self.spark, self.path(name))
        folder = f"data/{uuid4().hex}"
        result = write_fn(f"{self.path(name)}/{folder}")
        manifest_log.commit(manifest_log.latest(), folder=folder, notes=notes)
        return result

    def export_folder(self, name: str) -> str:
        """Return the directory holding the latest version of the export `name`."""
        return f"{self.path(name)}/{ManifestLog(self.spark, self.path(name)).latest()['folder']}"

    def export_notes(self, name: str) -> dict | None:
        """Return the latest commit metadata of the export `name`, or None if it does not exist."""
        return ManifestLog(self.spark, self.path(name)).latest().get("notes")


def _base_name(path: str) -> str:
    return path.rpartition("/")[2]
