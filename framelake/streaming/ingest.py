"""Streaming detection and load jobs backed by file sources.

Spark reads each file once and tracks it by name, so files must arrive atomically (e.g. by rename)
and have unique names. Files with names that Spark ignores (see :mod:`framelake.sources.folders`)
are mirrored at startup and at every trigger interval, so they may be delayed by one micro-batch.
"""

import logging
import threading
import uuid
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from framelake import storage
from framelake.detectors import Detector
from framelake.functions.naming import is_media_file
from framelake.jobs.detect import detect_records
from framelake.jobs.load import Destination, load_files
from framelake.schema import IMAGE, VIDEO
from framelake.session import scoped_settings
from framelake.sources.decoders import VideoDecoder
from framelake.sources.folders import refresh_mirror
from framelake.sources.frames import FrameSource
from framelake.sources.images import DECODING_SETTINGS, image_frames, stream_images
from framelake.sources.ledger import Ledger
from framelake.sources.staging import (
    is_staging_file,
    parse_lines,
    stream_staging_lines,
    write_staging,
)
from framelake.sources.videos import stream_videos, video_frames
from framelake.streaming.runner import start

logger = logging.getLogger(__name__)

# Maximum micro-batch size. A backlog is processed oldest files first.
BATCH_BYTES = 256 * 2**30


def start_load(
    staging_dir: str,
    table: Destination,
    ledger: Ledger,
    progress: str,
    trigger_interval: str | None = None,
    manifest: DataFrame | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Load staging files as they arrive. Rejected files are listed in ``<progress>/refused``.

    Each micro-batch runs a regular batch load, so the ledger is the only state: IDs never expire
    and late rows are never dropped. A watermark would not work, as each video's time starts at 0.
    Spark splits batches by file modification time, so with a ``manifest`` the backlog is one batch.
    """

    def load_batch(lines_df: DataFrame, batch_id: int) -> None:
        report = load_files(parse_lines(lines_df, manifest), table, ledger)
        if report.rows_refused:
            report.refusals.write.mode("overwrite").parquet(
                f"{progress}/refused/batch={batch_id}"
            )

    spark = table.spark
    mirror_dir = f"{progress}/mirror"
    options = {"maxBytesPerTrigger": batch_bytes} if manifest is None else {}
    lines_df = stream_staging_lines(
        spark, spark.readStream.options(**options), staging_dir, mirror_dir
    )
    query = start(lines_df, load_batch, progress, trigger_interval)
    refresh = partial(
        refresh_mirror,
        spark,
        staging_dir,
        is_staging_file(),
        mirror_dir,
        recursive=True,
    )
    _refresh_mirror_periodically(spark, query, trigger_interval, refresh)
    return query


def start_detection(
    spark: SparkSession,
    images_dir: str,
    videos_dir: str,
    staging_dir: str,
    detector: Detector,
    decoder: VideoDecoder,
    progress: str,
    trigger_interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> list[StreamingQuery]:
    """Run detection on images and videos as they arrive, with one query per input directory.

    Each micro-batch is written idempotently to its own subdirectory of ``staging_dir``. The name
    includes a stream ID persisted in ``progress``, so streams can share a staging directory.
    """
    stream_id = _get_or_create_stream_id(spark, progress)

    def start_source_query(
        source_type: str,
        source_dir: str,
        stream_files: Callable[..., DataFrame],
        to_frames: Callable[[DataFrame], FrameSource],
    ) -> StreamingQuery:
        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            output_dir = f"{staging_dir}/{source_type}s-{stream_id}-{batch_id:08d}"
            if storage.exists(spark, f"{output_dir}/_SUCCESS"):
                return
            settings = DECODING_SETTINGS if source_type == IMAGE else {}
            with scoped_settings(files_df.sparkSession, settings):
                write_staging(detect_records(to_frames(files_df), detector), output_dir)

        query_dir = f"{progress}/{source_type}s"
        file_filter = is_media_file(source_type)
        reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        query = start(
            stream_files(spark, reader, source_dir, f"{query_dir}/mirror"),
            process_batch,
            query_dir,
            trigger_interval,
        )
        refresh = partial(
            refresh_mirror,
            spark,
            source_dir,
            file_filter,
            f"{query_dir}/mirror",
            recursive=False,
        )
        _refresh_mirror_periodically(spark, query, trigger_interval, refresh)
        return query

    storage.make_folder(spark, staging_dir)
    return [
        start_source_query(IMAGE, images_dir, stream_images, image_frames),
        start_source_query(
            VIDEO, videos_dir, stream_videos, partial(video_frames, decoder=decoder)
        ),
    ]


def _get_or_create_stream_id(spark: SparkSession, progress: str) -> str:
    location = f"{progress}/stream-id"
    if not storage.exists(spark, location):
        storage.write_bytes(spark, location, uuid.uuid4().hex.encode())
    return storage.read_bytes(spark, location).decode()


def _refresh_mirror_periodically(
    spark: SparkSession,
    query: StreamingQuery,
    trigger_interval: str | None,
    refresh: Callable[[], object],
) -> None:
    """Refresh the mirror at the trigger interval for as long as the query runs."""
    if not trigger_interval:
        return
    trigger = spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
        trigger_interval
    )
    interval_seconds = max(1, trigger.intervalMs() // 1000)

    def run_refresh_loop() -> None:
        with suppress(StreamingQueryException):
            while not query.awaitTermination(interval_seconds):
                try:
                    refresh()
                except Exception:
                    logger.exception(
                        "Could not refresh a mirror. Trying again shortly."
                    )

    threading.Thread(
        target=run_refresh_loop, name=f"mirror of {query.id}", daemon=True
    ).start()
