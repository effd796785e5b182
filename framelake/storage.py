"""Shared scratch storage, reliable checkpoints and Hadoop file system utilities.

Intermediate data is written to the directory configured in ``spark.checkpoint.dir``, so jobs
survive executor loss. This module never deletes data; the directory's owner handles retention.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="framelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return qualify_path(
        spark, f"{shared_folder(spark)}/framelake-{label}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``rows`` and compute count and sum metrics in the same pass.

    The returned metrics include the row count under the key ``rows``. An empty sum is 0.
    """
    return _store_with_metrics(checkpoint, rows, metrics)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and return a DataFrame that reads them back.

    Unlike a checkpoint, Parquet is compact, supports column pruning and provides size statistics.
    """
    location = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(location, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(location))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and compute metrics in one pass, like ``checkpoint_with_metrics``."""
    return _store_with_metrics(materialize, rows, metrics)


def escape_glob(location: str) -> str:
    """Escape glob characters so Spark readers treat a path such as ``cam[1]`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_array = F.lit(None).cast(f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(null_array)).limit(0)


def read_parquet_or_empty(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, or return an empty DataFrame if the path is missing."""
    if not exists(spark, location):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(escape_glob(location))


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that can safely append to a directory after a killed write.

    Hadoop's committer commits all completed task output under its attempt ID, including output
    left by a killed job. A unique attempt ID prevents those orphaned rows from being committed.
    """
    attempt_id = uuid.uuid4().int % 2**31
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def to_escaped_uri(spark: SparkSession, location: str) -> str:
    """Return the absolute, escaped URI as it appears in a scan's ``_metadata.file_path``."""
    return (
        _resolve_hadoop_path(spark, qualify_path(spark, location))[1].toUri().toString()
    )


def is_ascii_only(spark: SparkSession, location: str) -> bool:
    """Return whether Spark sees only ASCII file names here, as on local mounts in the C locale."""
    is_local = qualify_path(spark, location).startswith("file:")
    return is_local and spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it is missing."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def count_children(spark: SparkSession, folder: str, glob: str = "*") -> int:
    """Count a directory's direct children that match ``glob``, or return 0 if it is missing."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return 0
    return len(fs.listStatus(path, spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)))


def publish(spark: SparkSession, finished: str, target: str) -> None:
    """Rename a fully written file or directory to ``target``, which must not exist."""
    fs, path = _resolve_hadoop_path(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, finished)[1], path):
        raise OSError(f"Could not rename {finished} to {target}.")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_location)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, temp_location, location)


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, int]]:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    stored_df = store_fn(
        rows.observe(observation, F.count("*").alias("rows"), *metric_columns)
    )
    return stored_df, {name: value or 0 for name, value in observation.get.items()}


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
