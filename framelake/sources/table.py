"""The detection table: Parquet, partitioned by source type and bucket, sorted by video and window.

Each hour of a video is hashed to one bucket, so a long video is distributed across many buckets
while all rows of a window share one. The table does not support concurrent writers.

Replacing rows is copy-on-write and rewrites only the affected files. New files are staged under
``_changes``, with a manifest of the replaced files as the commit marker. The new files are then
published and the old ones archived in ``_history``. The next write completes an interrupted
commit; until then readers may see both old and new files, but never miss a row.
"""

import json
import math
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.timing import round_down
from framelake.functions.validity import is_image
from framelake.operators.joins import materialize_join_side
from framelake.schema import DETECTION_SCHEMA, WINDOW_KEY, to_ddl

STORAGE_SCHEMA = {**DETECTION_SCHEMA, "bucket": "int"}
PARTITION_COLUMNS = ("source_type", "bucket")

ROWS_PER_FILE = 4_000_000
ROWS_PER_BUCKET = 100_000_000
MIN_BUCKETS = 8

_WINDOWS_PER_HOUR = 360
_FILE_SORT_COLUMNS = (*PARTITION_COLUMNS, *WINDOW_KEY, "frame_number")
_LAYOUT_FILE = "_layout.json"
_REPLACED_FILE = "replaced.json"


def compute_bucket_count(row_count: int) -> int:
    """Return the number of buckets for a table with ``row_count`` rows."""
    return max(MIN_BUCKETS, math.ceil(row_count / ROWS_PER_BUCKET))


@dataclass(frozen=True)
class DetectionTable:
    """The detection table at ``location``. ``initial_buckets`` only applies on table creation."""

    spark: SparkSession
    location: str
    initial_buckets: int = MIN_BUCKETS

    def exists(self) -> bool:
        return storage.exists(self.spark, self._layout_file)

    def buckets(self) -> int:
        if not self.exists():
            return self.initial_buckets
        return json.loads(storage.read_bytes(self.spark, self._layout_file))["buckets"]

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table was never written."""
        return self._read_stored().select(*DETECTION_SCHEMA)

    def files(self) -> DataFrame:
        """List the current data files in a ``file`` column, without opening them."""
        if not self.exists():
            return storage.empty(self.spark, "file string")
        listing = self.spark.read.format("binaryFile").load(
            storage.escape_glob(self.location)
        )
        return listing.select(_relative_file_path())

    def read_added(self, previous_files: DataFrame) -> DataFrame:
        """Read rows from files added since :meth:`files` returned ``previous_files``."""
        if not self.exists():
            return self.read()
        df = self._read_stored().select(*DETECTION_SCHEMA, _relative_file_path())
        return df.join(materialize_join_side(previous_files)[0], "file", "anti").select(
            *DETECTION_SCHEMA
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._save(storage.create_append_writer(self._arrange(df)))

    def append_compacted(self, df: DataFrame, row_count: int) -> None:
        """Append rows in as few files as possible, range-partitioned by video and window."""
        file_count = max(1, math.ceil(row_count / ROWS_PER_FILE))
        partitioned_df = self._place(df).repartitionByRange(
            file_count, *_FILE_SORT_COLUMNS, "detection_id"
        )
        self._save(
            storage.create_append_writer(
                partitioned_df.sortWithinPartitions(*_FILE_SORT_COLUMNS)
            )
        )

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``keys`` on all of its columns, and insert ``df``."""
        if not self.exists():
            return self.append(df)
        self._finish_changes()
        keys, _ = materialize_join_side(keys)
        replaced_files = self._files_holding(keys)
        df = df.select(*DETECTION_SCHEMA)
        if replaced_files:
            reader = self.spark.read.schema(to_ddl(STORAGE_SCHEMA)).option(
                "basePath", self.location
            )
            existing_df = reader.parquet(
                *(storage.escape_glob(f"{self.location}/{f}") for f in replaced_files)
            )
            df = (
                existing_df.join(keys, keys.columns, "anti")
                .select(*DETECTION_SCHEMA)
                .unionByName(df)
            )

        change_folder = f"{self.location}/_changes/{uuid.uuid4().hex}"
        _write_files(self._arrange(df).write, f"{change_folder}/new")
        storage.write_bytes(
            self.spark,
            f"{change_folder}/{_REPLACED_FILE}",
            json.dumps(replaced_files).encode(),
        )
        self._finish_changes()

    def _files_holding(self, keys: DataFrame) -> list[str]:
        """Return the files that contain any of ``keys``, scanning only the key columns."""
        df = self._read_stored()
        if set(WINDOW_KEY) <= set(keys.columns):
            # Collects at most one value per bucket. Filtering on literals enables partition pruning.
            buckets = [
                row[0] for row in keys.select(self._video_bucket()).distinct().collect()
            ]
            df = df.filter(F.col("bucket").isin(buckets) | is_image())
        matched_df = df.select(*keys.columns, _relative_file_path()).join(
            keys, keys.columns, "semi"
        )
        return sorted(
            unquote(row.file) for row in matched_df.select("file").distinct().collect()
        )

    def _finish_changes(self) -> None:
        """Apply every staged change that has a commit marker. Each step is idempotent."""
        spark, root = self.spark, self.location
        for change_id in storage.list_child_names(spark, f"{root}/_changes"):
            change_folder = f"{root}/_changes/{change_id}"
            if not storage.exists(spark, f"{change_folder}/{_REPLACED_FILE}"):
                continue
            for file in _list_data_files(
                spark, f"{change_folder}/new", depth=len(PARTITION_COLUMNS)
            ):
                storage.publish(spark, f"{change_folder}/new/{file}", f"{root}/{file}")
            for file in json.loads(
                storage.read_bytes(spark, f"{change_folder}/{_REPLACED_FILE}")
            ):
                if storage.exists(spark, f"{root}/{file}"):
                    storage.publish(
                        spark, f"{root}/{file}", f"{change_folder}/old/{file}"
                    )
            storage.publish(spark, change_folder, f"{root}/_history/{change_id}")

    @property
    def _layout_file(self) -> str:
        return f"{self.location}/{_LAYOUT_FILE}"

    def _read_stored(self) -> DataFrame:
        return storage.read_parquet_or_empty(
            self.spark, self.location, to_ddl(STORAGE_SCHEMA)
        )

    def _video_bucket(self) -> Column:
        hour = round_down(F.col("window_10s").cast("bigint"), _WINDOWS_PER_HOUR)
        return F.pmod(F.xxhash64("source_id", hour), F.lit(self.buckets())).cast("int")

    def _place(self, df: DataFrame) -> DataFrame:
        typed_df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in DETECTION_SCHEMA.items()
            )
        )
        return typed_df.withColumn(
            "bucket", F.when(is_image(), 0).otherwise(self._video_bucket())
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small buckets into one task and splits large ones across tasks.
        return (
            self._place(df)
            .hint("rebalance", *PARTITION_COLUMNS)
            .sortWithinPartitions(*_FILE_SORT_COLUMNS)
        )

    def _save(self, writer: DataFrameWriter) -> None:
        if not self.exists():
            # Spark would ignore existing unpartitioned files once partition folders were added.
            if storage.count_children(self.spark, self.location, "[!_.]*"):
                raise FileExistsError(
                    f"{self.location} holds files but is no table. Compact it."
                )
            layout = json.dumps({"buckets": self.initial_buckets})
            storage.write_bytes(self.spark, self._layout_file, layout.encode())
        self._finish_changes()
        _write_files(writer, self.location)


def _relative_file_path() -> Column:
    """Return each row's file path relative to the table root."""
    return F.substring_index(
        "_metadata.file_path", "/", -1 - len(PARTITION_COLUMNS)
    ).alias("file")


def _list_data_files(spark: SparkSession, folder: str, depth: int) -> list[str]:
    names = [
        name for name in storage.list_child_names(spark, folder) if name[0] not in "_."
    ]
    if not depth:
        return names
    return [
        f"{name}/{file}"
        for name in names
        for file in _list_data_files(spark, f"{folder}/{name}", depth - 1)
    ]


def _write_files(writer: DataFrameWriter, folder: str) -> None:
    writer.option("maxRecordsPerFile", 2 * ROWS_PER_FILE).partitionBy(
        *PARTITION_COLUMNS
    ).parquet(folder)
