"""List, read and write folders of files on shared storage.

Spark's file readers skip names that begin with ``_`` or ``.``, cannot always open names containing
a colon, and miss non-ASCII names if the JVM runs without a UTF-8 locale. Cameras and users produce
such names (``_DSC0001.JPG``, ``jardín 10:15.png``), so those files are copied to a mirror folder
and read from there. All other files are read in place. Mirrored files are stored as
``<escaped name>/<modification time>`` to preserve the original name and modification time.
"""

import hashlib
import io
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from functools import lru_cache, reduce
from itertools import batched
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from framelake import storage
from framelake.functions.naming import NON_ASCII, is_media_file, unescape_path
from framelake.session import scoped_settings, ship_package

_ENTRIES = (
    "file_name string, size_bytes bigint, modified_at timestamp_ntz, is_folder boolean"
)
_ENTRY_TYPES = {
    "file_name": pa.utf8(),
    "size_bytes": pa.int64(),
    "modified_at": pa.timestamp("us"),
    "is_folder": pa.bool_(),
}
_PAGE_ENTRIES = 10_000

_AWKWARD_PART = r":|(?<![^/])[_.]|(?<=\._COPYING)_(?![^/])"

# Spark assigns at most 32 files to a task, which is inefficient for small files.
_FILES_PER_TASK = 1000
_BYTES_PER_TASK = 64 * 2**20
_SMALL_FILE_BYTES = 2**20

# Spark reads batches of 4,096 rows regardless of row size and sends 64 MB batches to Python. Each
# row here is a whole file, so use small batches to hold roughly one file in memory per task.
_UNPACKING_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(location: str) -> BinaryIO:
    """Open a qualified location for seekable reads from within a task."""
    file_system, path = _resolve_arrow_path(location)
    return io.BufferedReader(file_system.open_input_file(path))


def create_file(location: str) -> pa.NativeFile:
    """Open a qualified location for writing from within a task, creating any parent folders."""
    file_system, path = _resolve_arrow_path(location)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None)


def tasks_can_open(location: str) -> bool:
    """Return whether Arrow supports a qualified location. Spark supports more file systems."""
    try:
        _resolve_arrow_path(location)
    except (pa.ArrowException, OSError):
        return False
    return True


def list_files(
    spark: SparkSession, folder: str, recursive: bool = False, with_status: bool = True
) -> DataFrame:
    """List all files in a folder, including empty and hidden files, without opening them.

    Returns ``file_name`` (relative to the folder), ``size_bytes``, ``modified_at`` in UTC and
    ``location``. Listing runs breadth-first on the executors. If ``folder`` is a file, only that
    file is listed. Sizes and modification times missing from the listing are fetched in parallel.
    Both columns are omitted if ``with_status`` is false.
    """
    root, start_name = _split_root_and_name(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["file_name"].to_pylist())
        entries = (entry for name in names for entry in _iter_entries(root, name))
        return _to_record_batches(entries)

    def fetch_status(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in zip(*batch.to_pydict().values()))
        return _to_record_batches(_with_file_status(root, files))

    ship_package(spark)
    root_df = spark.range(1, numPartitions=1).select(
        F.lit(start_name).alias("file_name")
    )
    level_dfs = [root_df.mapInArrow(list_entries, _ENTRIES)]
    while recursive:
        level_dfs[-1], metrics = storage.checkpoint_with_metrics(
            level_dfs[-1], more=F.count_if("is_folder")
        )
        if not metrics["more"]:
            break
        num_partitions = min(metrics["more"], 4 * spark.sparkContext.defaultParallelism)
        subfolders_df = (
            level_dfs[-1].filter("is_folder").repartition(num_partitions, "file_name")
        )
        level_dfs.append(subfolders_df.mapInArrow(list_entries, _ENTRIES))
    files = reduce(DataFrame.union, level_dfs).filter("NOT is_folder")
    repartitioned_df = files.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    status_df = repartitioned_df.mapInArrow(fetch_status, _ENTRIES).drop("is_folder")
    files = status_df if with_status else repartitioned_df.select("file_name")
    return files.withColumn("location", F.concat(F.lit(f"{root}/"), "file_name"))


def read_folder(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    wanted: Column,
    mirror: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Read a folder recursively, or a single file, with a batch or streaming reader.

    Files that Spark would skip are also read if their ``file_name`` matches the ``wanted``
    predicate; ``recursive`` controls whether subfolders are searched for them. Streaming reads must
    provide a persistent ``mirror`` folder for these files. The mirror is refreshed once here; call
    :func:`refresh_mirror` to pick up later files.

    Adds ``file_name``, ``location``, ``modified_at`` and ``block``, the byte offset of a row's
    split. For formats with many rows per file, prefer ``escaped_name`` to avoid per-row decoding.
    """
    # By default, a stream ignores files more than a week older than the latest file it has seen.
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    is_stream = isinstance(reader, DataStreamReader)
    root, single_file_name = _split_root_and_name(spark, folder)
    mirror = storage.qualify_path(
        spark, mirror or storage.new_scratch_path(spark, "mirror")
    )
    unsupported_count, num_partitions = refresh_mirror(
        spark, folder, wanted, mirror, recursive
    )

    source_dfs = []
    if not (single_file_name and unsupported_count):
        in_place_df = _with_file_metadata(
            reader.load(storage.escape_glob(folder)), root
        )
        source_dfs.append(
            in_place_df.filter(
                ~F.col("escaped_name").rlike(_unsupported_path_pattern(spark, root))
            )
        )
    if unsupported_count or is_stream:
        storage.make_folder(spark, mirror)
        mirror_name, mtime_ms = (
            F.regexp_extract("escaped_name", r"(?s)(.*)/(-?\d+)", group)
            for group in (1, 2)
        )
        original_metadata = {
            "escaped_name": unescape_path(mirror_name),
            "modified_at": F.timestamp_millis(mtime_ms.cast("long")),
        }
        mirrored_df = _with_file_metadata(
            reader.load(storage.escape_glob(mirror)), mirror
        )
        source_dfs.append(mirrored_df.withColumns(original_metadata))
    rows = reduce(DataFrame.union, source_dfs)
    if num_partitions and not is_stream:
        rows = rows.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))
    return rows.withColumn("file_name", unescape_path(F.col("escaped_name")))


def refresh_mirror(
    spark: SparkSession, folder: str, wanted: Column, mirror: str, recursive: bool
) -> tuple[int, int | None]:
    """Copy files matching ``wanted`` that Spark would skip, unless they are already mirrored.

    Returns the number of matching files with unsupported paths, and a target partition count if
    all matching files are small. Otherwise the partition count is ``None``, because coalescing
    would put the largest files in the same partition.
    """
    listing_df = list_files(spark, folder, recursive).filter(wanted)
    unsupported_pattern = _unsupported_path_pattern(spark, folder)
    is_unsupported = F.col("file_name").rlike(unsupported_pattern)
    estimated_tasks = F.sum(F.col("size_bytes") / _BYTES_PER_TASK + 1 / _FILES_PER_TASK)
    target_partitions = F.when(
        F.max("size_bytes") <= _SMALL_FILE_BYTES, F.ceil(estimated_tasks)
    )
    unsupported_count, num_partitions = listing_df.agg(
        F.count_if(is_unsupported), target_partitions
    ).first()
    if unsupported_count:
        _copy_to_mirror(
            listing_df.filter(is_unsupported),
            storage.qualify_path(spark, mirror),
            unsupported_pattern,
        )
    return unsupported_count, num_partitions


def read_media_folder(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    source_type: str,
    mirror: str | None = None,
) -> DataFrame:
    """Read a folder's top-level images or videos. Other files are never opened."""
    wanted = is_media_file(source_type)
    return read_folder(spark, reader, folder, wanted, mirror, recursive=False).filter(
        wanted
    )


def unpack_files(files: DataFrame, folder: str) -> str:
    """Write each row's ``content`` to ``file_name`` under a folder and return the folder."""
    spark = files.sparkSession
    folder = storage.qualify_path(spark, folder)
    storage.make_folder(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if {"", ".", ".."} & set(name.split("/")):
                    raise ValueError(f"{name!r} is not a path within a folder.")
                _write_atomically(f"{folder}/{name}", io.BytesIO(content.as_py()))
            yield batch.select(["file_name"])

    ship_package(spark)
    written_df = files.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    with scoped_settings(spark, _UNPACKING_SETTINGS):
        written_df.write.format("noop").mode("append").save()
    return folder


def copy_files(files: DataFrame, folder: str) -> str:
    """Copy each file from ``location`` to ``file_name`` under a folder and return the folder."""
    folder = storage.qualify_path(files.sparkSession, folder)
    storage.make_folder(files.sparkSession, folder)

    def copy_file(file: dict[str, Any]) -> None:
        with open_file(file["location"]) as content:
            _write_atomically(f"{folder}/{file['file_name']}", content)

    _for_each_file(files.select("file_name", "location"), copy_file)
    return folder


def publish_files(drafts: DataFrame, folder: str) -> None:
    """Move each completed file from ``location`` to ``file_name`` under a qualified folder."""

    def publish_file(staged_file: dict[str, Any]) -> None:
        file_system, path = _resolve_arrow_path(f"{folder}/{staged_file['file_name']}")
        # On a task retry, some files may already have been moved.
        if not file_system.get_file_info(path).is_file:
            file_system.create_dir(posixpath.dirname(path))
            file_system.move(_resolve_arrow_path(staged_file["location"])[1], path)

    _for_each_file(drafts, publish_file)


def with_digests(files: DataFrame) -> DataFrame:
    """Add a SHA-256 ``digest`` column to a file listing, reading each file in chunks."""

    def compute_digest(location: str) -> str:
        with open_file(location) as content:
            return hashlib.file_digest(content, "sha256").hexdigest()

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [
                compute_digest(location) for location in batch["location"].to_pylist()
            ]
            yield batch.append_column("digest", pa.array(digests))

    files, metrics = storage.checkpoint_with_metrics(files, size=F.sum("size_bytes"))
    estimated_tasks = (
        metrics["size"] // _BYTES_PER_TASK + metrics["rows"] // _FILES_PER_TASK
    )
    num_partitions = max(
        min(estimated_tasks, metrics["rows"]),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    schema = files.withColumn("digest", F.col("location")).schema
    return files.repartition(num_partitions, "location").mapInArrow(add_digests, schema)


def _split_root_and_name(spark: SparkSession, location: str) -> tuple[str, str]:
    """Return ``(parent, name)`` for a file, or ``(location, "")`` for a folder."""
    location = storage.qualify_path(spark, location)
    root, _, name = location.rpartition("/")
    return (root, name) if storage.is_file(spark, location) else (location, "")


def _unsupported_path_pattern(spark: SparkSession, folder: str) -> str:
    return _AWKWARD_PART + (
        f"|{NON_ASCII}" if storage.is_ascii_only(spark, folder) else ""
    )


def _to_record_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(entries, _PAGE_ENTRIES):
        yield pa.record_batch(list(zip(*chunk)), pa.schema(_ENTRY_TYPES))


def _with_file_status(root: str, files: Iterator[tuple]) -> Iterator[tuple]:
    """Fill in the size and modification time of locally mounted files listed by name only."""
    for name, size, modified_at, is_folder in files:
        # A concurrent writer may rename its temporary file after it has been listed.
        with suppress(FileNotFoundError):
            if modified_at is None:
                status = os.stat(_resolve_arrow_path(posixpath.join(root, name))[1])
                size, modified_at = status.st_size, status.st_mtime_ns // 1000
            yield name, size, modified_at, is_folder


def _iter_entries(
    root: str, name: str
) -> Iterator[tuple[str, int | None, int | None, bool]]:
    """Yield the listing entry for a file, or for each direct child of a folder.

    Locally mounted folders are listed lazily, without sizes or modification times.
    """
    file_system, path = _resolve_arrow_path(posixpath.join(root, name).rstrip("/"))
    if (info := file_system.get_file_info(path)).is_file:
        yield name, info.size, info.mtime_ns // 1000, False
    elif name and info.type == fs.FileType.NotFound:
        return
    elif isinstance(file_system, fs.LocalFileSystem):
        for entry in os.scandir(path):
            yield posixpath.join(name, entry.name), None, None, entry.is_dir()
    else:
        for info in file_system.get_file_info(fs.FileSelector(path)):
            child = posixpath.join(name, info.base_name)
            yield child, info.size, (info.mtime_ns or 0) // 1000, not info.is_file


def _with_file_metadata(rows: DataFrame, folder: str) -> DataFrame:
    path = F.col("_metadata.file_path")
    prefix = storage.to_escaped_uri(rows.sparkSession, folder).rstrip("/") + "/"
    return rows.select(
        "*",
        F.substr(path, F.lit(len(prefix) + 1)).alias("escaped_name"),
        unescape_path(path).alias("location"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def _copy_to_mirror(files: DataFrame, mirror: str, unsupported_pattern: str) -> None:
    def copy_file(file: dict[str, Any]) -> None:
        name = file["file_name"]
        mirror_name = re.sub(
            f"%|{unsupported_pattern}",
            lambda match: "%" + match[0].encode().hex("%"),
            name,
        )
        file_system, path = _resolve_arrow_path(f"{mirror}/{mirror_name}")
        existing_files = file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        if all(info.base_name.startswith(".") for info in existing_files):
            mtime_ms = (file["modified_at"] - datetime(1970, 1, 1)) // timedelta(
                milliseconds=1
            )
            suffix = re.search(r"(\.[A-Za-z0-9]+)?\Z", name)[0]
            with open_file(file["location"]) as content:
                _write_atomically(f"{mirror}/{mirror_name}/{mtime_ms}{suffix}", content)

    _for_each_file(files, copy_file)


def _for_each_file(files: DataFrame, action: Callable[[dict[str, Any]], None]) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                action(file)
            yield batch.select(["file_name"])

    ship_package(files.sparkSession)
    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_name"
    )
    repartitioned_df.mapInArrow(process_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def _write_atomically(location: str, content: BinaryIO) -> None:
    """Write to a hidden temp file and rename it, so a failed task never exposes partial output."""
    file_system, path = _resolve_arrow_path(location)
    parent = posixpath.dirname(path)
    file_system.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        shutil.copyfileobj(content, stream)
    file_system.move(temp_path, path)


def _resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified, unescaped Hadoop location to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location, re.S
    ).groups()
    file_system, root = _arrow_file_system(scheme, authority or "")
    return file_system, root.rstrip("/") + path


@lru_cache
def _arrow_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
