"""Spark session configuration and package distribution to Python workers."""

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkConf
from pyspark.sql import SparkSession

from framelake import storage

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Sketches are aggregated per class name. Above this many groups per task, Spark falls back
    # to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Capturing the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load overflows the default codegen cache, so every load would recompile its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up unreferenced checkpoints, which is required for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_shipped_to: set[str] = set()


def build_session(
    app_name: str = "framelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the tuned defaults, applying ``settings`` as overrides."""
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that are already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that let each task read more small files and list more paths.

    By default, Spark assigns at most 32 files to a task and starts one listing task per path.
    """
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that do not have it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    package_dir = Path(__file__).parent
    # If this is not a directory, it was imported from an archive spark-submit already distributed.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Use a unique name: Spark rejects duplicate file names, which concurrent threads could add.
        location = storage.new_scratch_path(spark, "package") + ".zip"
        storage.write_bytes(spark, location, buffer.getvalue())
        sc.addPyFile(location)
    _shipped_to.add(sc.applicationId)
