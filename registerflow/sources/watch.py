"""A Spark data source that lists the files in many download folders under a common root.

Spark's built-in file source lists every file through the driver on each trigger, tracks them all in driver
memory, and skips hidden files. Here the driver lists only the folders and distributes the changed ones
across tasks, which list their files in parallel.

Adding a file updates its folder's modification time, regardless of the file's own age. To keep offsets small,
folders are hashed into a fixed number of groups, and an offset holds one digest of modification times per group.
A micro-batch emits all files in the groups whose digests differ between its start and end offsets. Delivery
is therefore at-least-once, and consumers should skip already processed files before opening them.
"""

import hashlib
import time
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from registerflow.session import task_count
from registerflow.sources.folders import (
    list_entries,
    iter_file_name_batches,
    resolve_real_name,
)
from registerflow.sources.warehouse import qualify_path

NUM_FILE_GROUPS = 1024
# Coarse modification times and clock skew mean a folder modified this recently may change again undetected.
SETTLE_SECONDS = 60

# Without this, a Python source that replays an interrupted batch would stop before reaching newer files.
# Spark reads the setting from the caller's session while the stream is running.
AVAILABLE_NOW_SETTINGS = {
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"
}


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return `folder`, its `location` and `file_name` for each file in the folders of `root`, which need not exist."""
    return spark.read.load(**_source_options(spark, root))


def watch_folders(spark: SparkSession, root: str) -> DataFrame:
    """Stream `list_folders`. Files must be added atomically, e.g. by rename. Folders may be added at any time."""
    return spark.readStream.load(**_source_options(spark, root))


def _source_options(spark: SparkSession, root: str) -> dict[str, str | int]:
    spark.dataSource.register(DownloadFoldersDataSource)
    return {
        "format": DownloadFoldersDataSource.name(),
        "path": qualify_path(spark, root),
        "tasks": task_count(spark),
    }


class DownloadFoldersDataSource(DataSource):
    """The 'download_folders' format. Options are `path` (fully qualified root) and `tasks` (maximum listing tasks)."""

    @classmethod
    def name(cls) -> str:
        return "download_folders"

    def schema(self) -> str:
        return "folder STRING, location STRING, file_name STRING"

    def reader(self, schema: StructType) -> DataSourceReader:
        return FolderBatchReader(self.streamReader(schema))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FolderStreamReader(
            self.options["path"], int(self.options.get("tasks", NUM_FILE_GROUPS))
        )


class FolderStreamReader(DataSourceStreamReader):
    """A stateless reader that plans and reads micro-batches. All progress is tracked in the offsets."""

    def __init__(self, root: str, tasks: int):
        self.root, self.tasks = root, tasks

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        """Return a digest per folder group. Folders with a recent or missing modification time count as changed."""
        now_ns = time.time_ns()

        def get_signature(folder: fs.FileInfo) -> tuple[str, int]:
            is_stable = (
                folder.mtime_ns is not None
                and folder.mtime_ns < now_ns - SETTLE_SECONDS * 10**9
            )
            return folder.base_name, folder.mtime_ns if is_stable else now_ns

        signatures = {
            group: repr(sorted(map(get_signature, folders)))
            for group, folders in sorted(self._groups().items())
        }
        return {
            group: hashlib.sha256(signature.encode()).hexdigest()[:16]
            for group, signature in signatures.items()
        }

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[InputPartition]:
        changed_groups = (
            folders
            for group, folders in self._groups().items()
            if start.get(group) != end.get(group)
        )
        names = sorted(
            folder.base_name for folders in changed_groups for folder in folders
        )
        return [
            InputPartition(names[task :: self.tasks])
            for task in range(min(self.tasks, len(names)) or 1)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for stored_name in partition.value:
            folder = resolve_real_name(self.root, stored_name)
            location = f"{self.root}/{stored_name}"
            for file_names in iter_file_name_batches(location):
                columns = [
                    pa.repeat(folder, len(file_names)),
                    pa.repeat(location, len(file_names)),
                    file_names,
                ]
                yield pa.record_batch(
                    columns, names=["folder", "location", "file_name"]
                )

    def _groups(self) -> dict[str, list[fs.FileInfo]]:
        groups = defaultdict(list)
        for entry in list_entries(self.root):
            if entry.type == fs.FileType.Directory:
                groups[
                    str(zlib.crc32(entry.base_name.encode()) % NUM_FILE_GROUPS)
                ].append(entry)
        return groups


class FolderBatchReader(DataSourceReader):
    """A batch reader that returns the same rows as the stream's first micro-batch."""

    def __init__(self, stream_reader: FolderStreamReader):
        self.watch = stream_reader

    def partitions(self) -> list[InputPartition]:
        return self.watch.partitions(
            self.watch.initialOffset(), self.watch.latestOffset()
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.watch.read(partition)
