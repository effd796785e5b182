"""Detection job that reads media folders and writes staging CSV."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.detectors import Detector
from framelake.functions.naming import in_subfolder, is_media_file
from framelake.operators.detection import class_dictionary, detect_objects
from framelake.operators.records import build_records
from framelake.schema import IMAGE, RECORD_SCHEMA, VIDEO
from framelake.session import scoped_settings
from framelake.sources.decoders import VideoDecoder
from framelake.sources.folders import list_files
from framelake.sources.frames import FrameSource
from framelake.sources.images import (
    image_scan_settings,
    read_images,
    materialize_image_scan,
)
from framelake.sources.staging import write_staging
from framelake.sources.videos import read_videos, readable_frames


def detect_records(
    source: FrameSource, detector: Detector, run_time: datetime | None = None
) -> DataFrame:
    """Return one record per detected box. Fails if the detector has no name for a class id."""
    classes = class_dictionary(source.items.sparkSession, detector)
    detections_df = detect_objects(source, detector)
    records_df = build_records(
        detections_df, classes, detector.model_id, run_time, strict=True
    )
    return records_df.select(*RECORD_SCHEMA)


def detect_media(
    spark: SparkSession,
    images_dir: str,
    videos_dir: str,
    detector: Detector,
    decoder: VideoDecoder,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return detection records for the image and video folders, with a shared ingestion time."""
    run_time = run_time or datetime.now(timezone.utc)
    image_records_df = detect_records(
        read_images(spark, images_dir), detector, run_time
    )
    video_records_df = detect_records(
        read_videos(spark, videos_dir, decoder), detector, run_time
    )
    return image_records_df.unionByName(video_records_df)


def stage_detections(
    spark: SparkSession,
    images_dir: str,
    videos_dir: str,
    staging_dir: str,
    detector: Detector,
    decoder: VideoDecoder,
) -> None:
    """Run detection on both media folders and overwrite the staging CSV with the records."""
    records_df = detect_media(spark, images_dir, videos_dir, detector, decoder)
    with scoped_settings(spark, image_scan_settings(spark)):
        write_staging(records_df, staging_dir)


def filter_media_files(listing_df: DataFrame, source_type: str) -> DataFrame:
    """Filter a folder listing to the files eligible for detection, based on file name only."""
    return listing_df.filter(is_media_file(source_type)).select(
        F.lit(source_type).alias("source_type"),
        F.col("file_name").alias("source_id"),
        "size_bytes",
        "modified_at",
    )


def find_skipped_files(
    spark: SparkSession, images_dir: str, videos_dir: str, decoder: VideoDecoder
) -> DataFrame:
    """List the files that detection skips or only partially reads, with the reason for each."""
    decoded_df = materialize_image_scan(
        read_images(spark, images_dir).headers().select("source_id")
    )
    image_counts_df = decoded_df.selectExpr(
        "source_id AS file_name", "1L AS frames", "1L AS declared_frames"
    )

    video_listing_df = list_files(spark, videos_dir, recursive=True)
    video_counts_df = readable_frames(
        video_listing_df.filter(is_media_file(VIDEO)), decoder
    )

    skipped_images_df = _find_skip_reasons(
        IMAGE, list_files(spark, images_dir, recursive=True), image_counts_df
    )
    return skipped_images_df.unionByName(
        _find_skip_reasons(VIDEO, video_listing_df, video_counts_df)
    )


def _find_skip_reasons(
    source_type: str, listing_df: DataFrame, frame_counts_df: DataFrame
) -> DataFrame:
    frames_read = F.coalesce("frames", F.lit(0))
    reason = (
        F.when(in_subfolder(F.col("file_name")), "subfolder")
        .when(~is_media_file(source_type), "suffix")
        .when(F.col("size_bytes") == 0, "empty")
        .when(frames_read == 0, "unreadable")
        .when(frames_read < F.col("declared_frames"), "cut_short")
    )
    # Spark cannot estimate the size of a file listing, so hint a sort-merge join to avoid a broadcast.
    classified_df = listing_df.join(
        frame_counts_df.hint("merge"), "file_name", "left"
    ).select(
        F.lit(source_type).alias("source_type"),
        "file_name",
        reason.alias("reason"),
        "size_bytes",
        frames_read.alias("frames_read"),
    )
    return classified_df.dropna(subset="reason")
