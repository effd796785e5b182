"""Named batches: one Parquet folder for all images and one for each 10-second video window.

This layout is for consumers that read one window at a time. It produces many small files, so
scans should use the detection table, into which batches can be compacted.

With so few rows per file, Spark's native reader and writer are dominated by per-file overhead,
and they list and rename all files on the driver. Instead, Spark groups the rows and distributes
the files across tasks, which write, rename and read them with Arrow. Native Spark I/O is the
fallback for storage that Arrow cannot open.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.naming import IMAGE_BATCH, NON_ASCII, batch_name
from framelake.schema import DETECTION_SCHEMA, to_ddl
from framelake.session import scoped_settings, ship_package, small_file_settings
from framelake.sources import folders
from framelake.sources.frames import ARROW_TYPES

# The columns used to derive a batch name.
_BATCH_NAME_COLUMNS = ("source_type", "source_id", "window_10s")

# Spark's partition folder prefix and its placeholder for null partition values.
_PREFIX = "batch_name="
_NO_NAME = "__HIVE_DEFAULT_PARTITION__"
_WINDOW_FILE_PATTERN = (
    rf"^{_PREFIX}(?!{IMAGE_BATCH}/)[^/]*/[^_./][^/]*(?<!\._COPYING_)\z"
)

# A task flushes its buffer when it reaches either the row limit or the file limit.
_HELD_ROWS, _HELD_FILES = 10_000, 256

# File systems limit names to 255 bytes, including Spark's "batch_name=" prefix.
_MAX_FOLDER_NAME_BYTES = 244
_TRUNCATED_NAME_LENGTH = 40

# Characters that Spark percent-encodes in partition folder names, taking three bytes each.
_ESCAPE_PATTERN = r"""[\x00-\x1F\x7F"#%'*/:=?\\\[\]^{]"""

# File creation rather than data volume dominates the cost, so use much smaller partitions.
_SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# Spark splits oversized partitions, and each split then writes its own file per window.
# Partitions of this size are not split unless they contain a very large batch.
_ROWS_PER_PARTITION = 16_384


@dataclass(frozen=True)
class WindowBatches:
    """The batches stored in a folder. A load can write to them instead of the detection table."""

    spark: SparkSession
    location: str

    def append(self, df: DataFrame) -> None:
        """Append rows to their batches, keeping all columns so each batch is self-contained.

        Videos whose names differ only by spaces versus underscores share batches without losing
        rows. A null video ``source_id`` is treated as an empty string in the batch name. Files
        are published only after all are written, and output from failed tasks is never published.
        """
        if storage.count_children(self.spark, self.location, "source_type=*"):
            raise FileExistsError(f"{self.location} is a detection table.")
        named_df = df.select(*DETECTION_SCHEMA, _full_batch_name().alias("batch_name"))
        output_df = named_df.withColumn(
            "batch_name", self._folder_name(F.col("batch_name"))
        )
        # Rebalancing keeps a small batch in one task and splits large ones, such as the image batch.
        parallelism = self.spark.sparkContext.defaultParallelism
        partition_count = max(parallelism, df.count() // _ROWS_PER_PARTITION)
        rebalanced_df = output_df.hint("rebalance", partition_count, "batch_name")
        root = storage.qualify_path(self.spark, self.location)
        with scoped_settings(self.spark, _SMALL_TASK_SETTINGS):
            if folders.tasks_can_open(root):
                _write_in_tasks(rebalanced_df, root)
            else:
                storage.create_append_writer(rebalanced_df).partitionBy(
                    "batch_name"
                ).parquet(root)

    def read(self, columns: Sequence[str] = tuple(DETECTION_SCHEMA)) -> DataFrame:
        """Read ``columns`` from all batches using the detection schema's types.

        Each row includes its ``batch_name`` and its ``row_index`` within its file. Request only
        the columns needed: small-file read cost grows with the column count, and a later
        ``select`` is not pushed down to the Arrow reader.
        """
        root = storage.qualify_path(self.spark, self.location)
        read_schema = {
            name: dtype
            for name, dtype in DETECTION_SCHEMA.items()
            if name in {*columns, *_BATCH_NAME_COLUMNS}
        }
        partitioned_schema = {**read_schema, "batch_name": "string"}
        if folders.tasks_can_open(root) and storage.exists(self.spark, root):
            listing = folders.list_files(
                self.spark, root, recursive=True, with_status=False
            )
            files = listing.filter(
                F.col("file_name").rlike(_WINDOW_FILE_PATTERN)
            ).select("location")
            arrow_schema = pa.schema(
                {name: ARROW_TYPES[dtype] for name, dtype in read_schema.items()}
            )
            read_files = partial(_read_files, arrow_schema)
            windows_df = files.mapInArrow(
                read_files, to_ddl({**partitioned_schema, "row_index": "bigint"})
            )
            images_df = self._scan(
                f"{root}/{_partition_folder_name(IMAGE_BATCH)}", read_schema
            )
            df = windows_df.unionByName(
                images_df.withColumn("batch_name", F.lit(IMAGE_BATCH))
            )
        else:
            df = self._scan(root, partitioned_schema)
        stored_name = F.col("batch_name")
        full_name = F.when(stored_name.endswith("~"), _full_batch_name()).otherwise(
            stored_name
        )
        return df.select(*columns, full_name.alias("batch_name"), "row_index")

    def location_of(self, name: str) -> str:
        """Return a batch's folder path, escaping or shortening its name as needed."""
        stored_name = (
            self.spark.range(1).select(self._folder_name(F.lit(name))).first()[0]
        )
        return f"{self.location}/{_partition_folder_name(stored_name)}"

    def read_batch(self, name: str) -> DataFrame:
        """Read one batch without listing the others. An unknown name returns an empty DataFrame."""
        return storage.read_parquet_or_empty(
            self.spark, self.location_of(name), to_ddl(DETECTION_SCHEMA)
        )

    def _scan(self, location: str, schema: dict[str, str]) -> DataFrame:
        if not storage.exists(self.spark, location):
            return storage.empty(self.spark, to_ddl({**schema, "row_index": "bigint"}))
        with scoped_settings(self.spark, small_file_settings(self.spark)):
            df = self.spark.read.schema(to_ddl(schema)).parquet(
                storage.escape_glob(location)
            )
        return df.select(*schema, "_metadata.row_index")

    def _folder_name(self, name: Column) -> Column:
        """Replace names that the file system cannot store with ``<prefix>~<sha256>~``."""
        escaped_length = F.octet_length(name) + 2 * F.regexp_count(
            name, F.lit(_ESCAPE_PATTERN)
        )
        is_valid = escaped_length <= _MAX_FOLDER_NAME_BYTES
        if storage.is_ascii_only(self.spark, self.location):
            is_valid &= ~name.rlike(NON_ASCII)
        prefix = F.regexp_replace(
            F.substring(name, 1, _TRUNCATED_NAME_LENGTH), NON_ASCII, "-"
        )
        hashed_name = F.concat(prefix, F.lit("~"), F.sha2(name, 256), F.lit("~"))
        return F.when(is_valid, name).otherwise(hashed_name)


def _full_batch_name() -> Column:
    return batch_name(F.coalesce("source_id", F.lit("")))


def _partition_folder_name(name: str | None) -> str:
    return _PREFIX + re.sub(
        _ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", name or _NO_NAME
    )


def _write_in_tasks(df: DataFrame, root: str) -> None:
    """Write temporary files, materialize the list from successful tasks, then publish those files."""
    spark = df.sparkSession
    ship_package(spark)
    storage.make_folder(spark, root)
    sorted_df = df.sortWithinPartitions("batch_name")
    temp_files = sorted_df.mapInArrow(
        partial(_write_temp_files, root), "file_name string, location string"
    )
    folders.publish_files(storage.materialize(temp_files), root)
    if not storage.exists(spark, f"{root}/_SUCCESS"):
        storage.write_bytes(spark, f"{root}/_SUCCESS", b"")


def _write_temp_files(
    root: str, ordered: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spread tasks across subfolders to avoid contention when creating files.
    temp_folder = f"{root}/_drafts/{uuid.uuid4().hex[:2]}"
    written_files = (
        _write_temp_file(temp_folder, name, (record_batch for _, record_batch in group))
        for name, group in groupby(_split_by_batch_name(ordered), itemgetter(0))
    )
    return (
        pa.RecordBatch.from_pylist(chunk)
        for chunk in batched(written_files, _HELD_FILES)
    )


def _write_temp_file(
    temp_folder: str, name: str | None, record_batches: Iterator[pa.RecordBatch]
) -> dict[str, str]:
    file_name = f"part-{uuid.uuid4().hex}.snappy.parquet"
    first_batch = next(record_batches)
    # A window has too few rows to benefit from dictionary encoding or column statistics.
    options = dict.fromkeys(["use_dictionary", "write_statistics"], name == IMAGE_BATCH)
    with (
        folders.create_file(f"{temp_folder}/{file_name}") as file,
        pa.BufferedOutputStream(file, 2**16) as stream,
        pq.ParquetWriter(
            stream, first_batch.schema, store_schema=False, **options
        ) as writer,
    ):
        writer.write_batch(first_batch)
        for record_batch in record_batches:
            writer.write_batch(record_batch)
    return {
        "file_name": f"{_partition_folder_name(name)}/{file_name}",
        "location": f"{temp_folder}/{file_name}",
    }


def _split_by_batch_name(
    ordered: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Split record batches wherever ``batch_name`` changes, yielding ``(name, data)`` pairs."""
    for record_batch in ordered:
        runs = pc.run_end_encode(record_batch["batch_name"].cast(pa.binary()))
        data = record_batch.select(list(DETECTION_SCHEMA))
        run_ends = runs.run_ends.to_pylist()
        for name, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield name and name.decode(errors="replace"), data[start:end]


def _read_files(
    declared: pa.Schema, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    locations = (
        location
        for file_batch in files
        for location in file_batch["location"].to_pylist()
    )
    buffer, row_count = [], 0
    for location in locations:
        for record_batch, name, row_indexes in _pieces(location, declared):
            buffer.append((record_batch, name, row_indexes))
            row_count += len(record_batch)
            if row_count >= _HELD_ROWS or len(buffer) >= _HELD_FILES:
                yield from _concat_with_row_index(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield from _concat_with_row_index(buffer)


def _pieces(
    location: str, declared: pa.Schema
) -> Iterator[tuple[pa.RecordBatch, str | None, np.ndarray]]:
    """Yield a file's record batches cast to ``declared``, with the batch name and row indexes."""
    name = unquote(location.split("/")[-2].removeprefix(_PREFIX))
    offset = 0
    with folders.open_file(location) as file:
        reader = pq.ParquetFile(file.raw)
        for record_batch in reader.iter_batches(
            _HELD_ROWS, columns=declared.names, use_threads=False
        ):
            if not record_batch.schema.equals(declared):
                file_columns, nulls = dict(
                    zip(record_batch.column_names, record_batch.columns)
                ), pa.nulls(len(record_batch))
                columns = {
                    column: file_columns.get(column, nulls) for column in declared.names
                }
                record_batch = pa.record_batch(columns).cast(declared)
            yield record_batch, None if name == _NO_NAME else name, np.arange(
                offset, offset + len(record_batch)
            )
            offset += len(record_batch)


def _concat_with_row_index(
    chunks: list[tuple[pa.RecordBatch, str | None, np.ndarray]],
) -> list[pa.RecordBatch]:
    record_batches, names, row_indexes = zip(*chunks)
    chunk_indexes = np.repeat(
        np.arange(len(record_batches)),
        [len(record_batch) for record_batch in record_batches],
    )
    table = pa.Table.from_batches(record_batches).combine_chunks()
    table = table.append_column(
        "batch_name", pa.array(names, pa.utf8()).take(chunk_indexes)
    )
    return table.append_column(
        "row_index", pa.array(np.concatenate(row_indexes))
    ).to_batches()
