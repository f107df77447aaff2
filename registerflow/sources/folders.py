"""I/O for download folders. Executors read and write file contents directly on the shared file system.

Spark's `binaryFile` source is not used, because it silently skips names that begin with '.' or '_'
and cannot open names with ':'. Publishers choose these names, and every file has to be loaded.
For the same reason, a file with an invalid name is stored under an alias, with its real name in a sidecar file.
"""

import hashlib
import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from registerflow.session import task_count
from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import qualify_path

MAX_NAME_BYTES = 255
NAMES_PER_BATCH = 10_000
_ALIAS_PATTERN = re.compile(r"[0-9a-f]{64}\.aliased")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's `folder` and `file_name` on an executor, non-recursively. Empty if the folder is missing."""
    folder = qualify_path(spark, folder)

    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"file_name": names})
            for names in iter_file_name_batches(folder)
        )

    names_df = spark.range(1, numPartitions=1).mapInArrow(
        list_names, "file_name STRING"
    )
    return materialize(names_df).withColumn("folder", lit(folder))


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List the files and subfolders directly under a fully qualified folder URI. Empty if the folder is missing."""
    file_system, path = resolve_file_system(folder)
    return file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))


def iter_file_name_batches(folder: str) -> Iterator[pa.StringArray]:
    """Yield batches of the file names from `list_entries`, with aliases resolved."""
    stored_names = [entry.base_name for entry in list_entries(folder) if entry.is_file]
    for start in range(0, len(stored_names), NAMES_PER_BATCH):
        yield pa.array(
            (
                resolve_real_name(folder, name)
                for name in stored_names[start : start + NAMES_PER_BATCH]
            ),
            pa.string(),
        )


def read_files(files_df: DataFrame, files_per_batch: int = 64) -> DataFrame:
    """Add a `content` column read from each row's `folder` and `file_name`; null if the file does not exist."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, files_per_batch):
                chunk = batch.slice(start, files_per_batch)
                contents = [
                    read_file(row["folder"], row["file_name"])
                    for row in chunk.to_pylist()
                ]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    repartitioned_df = files_df.repartition(
        task_count(files_df.sparkSession), "folder", "file_name"
    )
    return repartitioned_df.mapInArrow(
        read_batches, StructType([*files_df.schema]).add("content", "binary")
    )


def save_files(files_df: DataFrame) -> DataFrame:
    """Write each row's `content` to `file_name` in `folder`. Writes happen lazily, when the result is evaluated.

    `size_bytes` and `sha256` replace `content`. Both are null if `content` is null or the target is a
    directory. Identical files are skipped, so task retries are idempotent. A file with different
    content is backed up to a hidden file and then overwritten. Storage errors fail the task so that
    Spark retries it.
    """

    def save_file(
        folder: str, file_name: str, content: bytes | None
    ) -> tuple[int | None, str | None]:
        if (
            content is None
            or (file_type := _get_file_type(folder, file_name)) == fs.FileType.Directory
        ):
            return None, None
        existing_content = (
            read_file(folder, file_name) if file_type == fs.FileType.File else None
        )
        if existing_content != content:
            if existing_content is not None:
                write_file(
                    folder,
                    f".{hashlib.sha256(existing_content).hexdigest()}.replaced",
                    existing_content,
                )
            write_file(folder, file_name, content)
        return len(content), hashlib.sha256(content).hexdigest()

    def save_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                save_file(**row)
                for row in batch.select(["folder", "file_name", "content"]).to_pylist()
            ]
            yield (
                batch.drop_columns("content")
                .append_column(
                    "size_bytes", pa.array((size for size, _ in results), pa.int64())
                )
                .append_column(
                    "sha256", pa.array((digest for _, digest in results), pa.string())
                )
            )

    schema = (
        StructType([*files_df.drop("content").schema])
        .add("size_bytes", "long")
        .add("sha256", "string")
    )
    return files_df.mapInArrow(save_batches, schema)


def create_folder(folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = resolve_file_system(folder)
    file_system.create_dir(path)


def create_subfolder(folder: str, name: str) -> str:
    """Create a subfolder if it does not exist, aliasing an invalid name, and return its URI."""
    create_folder(uri := f"{folder}/{_reserve_name(folder, name)}")
    return uri


def read_file(folder: str, name: str) -> bytes | None:
    """Read a file's bytes from a fully qualified folder URI, or return None if the file does not exist."""
    file_system, path = resolve_file_system(folder)
    try:
        with file_system.open_input_file(f"{path}/{_to_stored_name(name)}") as stream:
            return stream.read()
    except OSError:
        if _get_file_type(folder, name) == fs.FileType.File:
            raise
        return None


def write_file(folder: str, name: str, content: bytes) -> None:
    """Write a file atomically, creating the folder if it is missing."""
    create_folder(folder)
    file_system, path = resolve_file_system(folder)
    stored_name = _reserve_name(folder, name)
    temp_path = f"{path}/.{uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{path}/{stored_name}")


def _get_file_type(folder: str, name: str) -> fs.FileType:
    file_system, path = resolve_file_system(folder)
    return file_system.get_file_info(f"{path}/{_to_stored_name(name)}").type


def _to_stored_name(name: str) -> str:
    if (
        name in ("", ".", "..")
        or re.search("[/\0]", name)
        or len(name.encode()) > MAX_NAME_BYTES
    ):
        return f"{hashlib.sha256(name.encode()).hexdigest()}.aliased"
    return name


def _reserve_name(folder: str, name: str) -> str:
    """Return the stored name for a new entry. For an alias, first write the sidecar file with the real name."""
    stored_name = _to_stored_name(name)
    if (
        stored_name != name
        and _get_file_type(folder, f"{stored_name}.name") != fs.FileType.File
    ):
        write_file(folder, f"{stored_name}.name", name.encode())
    return stored_name


def resolve_real_name(folder: str, stored_name: str) -> str:
    """Return an entry's real name, reading it from the sidecar file if `stored_name` is an alias."""
    name = (
        read_file(folder, f"{stored_name}.name")
        if _ALIAS_PATTERN.fullmatch(stored_name)
        else None
    )
    return stored_name if name is None else name.decode()


_file_system_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a file system and a path within it. Connections are cached."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if base_uri not in _file_system_cache:
        _file_system_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    file_system, root = _file_system_cache[base_uri]
    return file_system, root.rstrip("/") + path
