"""Queries that decode media files into frames and detection records.

Queries that do not read ``model_files`` use ``ForegroundDetector``, which requires no model.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.detectors.foreground import ForegroundDetector
from framelake.functions.timing import frame_timestamp
from framelake.jobs import detect, end_to_end
from framelake.jobs.sync import sync_media
from framelake.operators import detection
from framelake.operators.comparison import compare_detectors
from framelake.operators.records import explode_boxes, add_class_names
from framelake.plans.workspace import Workspace
from framelake.schema import (
    BOX_SCHEMA,
    CORNER_COLUMNS,
    FRAME_KEY,
    IMAGE,
    RECORD_SCHEMA,
    VIDEO,
    to_ddl,
)
from framelake.sources.dataset import read_table
from framelake.sources.decoders import RawAviDecoder
from framelake.sources.folders import list_files, unpack_files
from framelake.sources.frames import frame_source_from_table
from framelake.sources.images import read_images, materialize_image_scan
from framelake.sources.staging import read_staging
from framelake.sources.videos import read_videos

BOX_COLUMNS = (*FRAME_KEY, "class_id", "class_name", "confidence", *CORNER_COLUMNS)

_FOUND = {name: RECORD_SCHEMA[name] for name in BOX_COLUMNS if name not in FRAME_KEY}
_PLACE = {"source_id": "string", "frame_number": "bigint", "box_index": "int"}
_SIZE = ("frame_height", "frame_width")
_COLOR = ("dom_r", "dom_g", "dom_b")

SCAN_IMAGES_SQL = r"""
SELECT 'image' AS source_type, file_name AS source_id, octet_length(content) AS size_bytes,
       modified_at
FROM image_files WHERE regexp_full_match(lower(file_name), '[^/]*\.(jpg|jpeg|png)')"""


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the image files that a detection run would process."""
    return detect.filter_media_files(
        _list_unpacked_files(spark, data_dir, "image_files"), IMAGE
    )


SCAN_VIDEOS_SQL = r"""
SELECT 'video' AS source_type, file_name AS source_id, octet_length(content) AS size_bytes,
       modified_at
FROM video_files WHERE regexp_full_match(lower(file_name), '[^/]*\.(mp4|avi|mov)')"""


def scan_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the video files that a detection run would process."""
    return detect.filter_media_files(
        _list_unpacked_files(spark, data_dir, "video_files"), VIDEO
    )


SCAN_MEDIA_FILES_SQL = f"{SCAN_IMAGES_SQL} UNION ALL {SCAN_VIDEOS_SQL}"


def scan_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all media files that a detection run would process, with their sizes."""
    return scan_images(spark, data_dir).unionByName(scan_videos(spark, data_dir))


def skipped_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a detection run would skip or partially read, with the reason."""
    workspace = Workspace(spark, data_dir)
    image_dir = workspace.unpack("image_files")
    video_dir = workspace.unpack("video_files")
    return detect.find_skipped_files(spark, image_dir, video_dir, RawAviDecoder())


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and pixel digest of each decodable image."""
    frames = read_images(
        spark, Workspace(spark, data_dir).unpack("image_files")
    ).to_table()
    return materialize_image_scan(frames.select("source_id", *_SIZE, _pixel_digest()))


def decode_phone_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auto-orient each photo and return its top-left quadrant colour to verify the orientation."""
    photos = read_images(spark, Workspace(spark, data_dir).unpack("photo_files"))
    colors = detection.top_left_color(frame_source_from_table(photos.to_table()))
    return colors.select(
        "source_id", "orientation", *_SIZE, "mean_r", "mean_g", "mean_b"
    )


def video_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number, timestamp, dimensions and pixel digest of each video frame."""
    video_dir = Workspace(spark, data_dir).unpack("video_files")
    frames = read_videos(spark, video_dir, RawAviDecoder()).to_table()
    timestamp = frame_timestamp().alias("timestamp_sec")
    return frames.select(
        "source_id", "frame_number", "fps", timestamp, *_SIZE, _pixel_digest()
    )


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run object detection on a table of decoded frames and return the bounding boxes."""
    frames = frame_source_from_table(read_table(spark, data_dir, "detector_frames"))
    boxes = explode_boxes(detection.detect_objects(frames, ForegroundDetector()))
    return boxes.select(*FRAME_KEY, "box_index", *BOX_SCHEMA)


def image_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detection records for the image directory."""
    images = read_images(spark, Workspace(spark, data_dir).unpack("image_files"))
    geometry_columns = ("area_pixels", *_SIZE, "bbox_area_ratio", "position_region")
    records = detect.detect_records(images, ForegroundDetector())
    return records.select(
        "detection_id", *BOX_COLUMNS, *geometry_columns, *_COLOR, "timestamp_sec"
    )


def video_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-frame detection records for the video directory."""
    videos = read_videos(
        spark, Workspace(spark, data_dir).unpack("video_files"), RawAviDecoder()
    )
    geometry_columns = ("area_pixels", *_SIZE, "center_x_norm", "center_y_norm")
    records = detect.detect_records(videos, ForegroundDetector())
    return records.select(
        "detection_id", *BOX_COLUMNS, *geometry_columns, *_COLOR, "timestamp_sec"
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the full image and video detection records, before staging."""
    workspace = Workspace(spark, data_dir)
    image_dir = workspace.unpack("image_files")
    video_dir = workspace.unpack("video_files")
    return detect.detect_media(
        spark, image_dir, video_dir, ForegroundDetector(), RawAviDecoder()
    )


def stage_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection job and read back its staging CSV output."""
    workspace = Workspace(spark, data_dir)
    image_dir = workspace.unpack("image_files")
    video_dir = workspace.unpack("video_files")
    staging_dir = workspace.path("staging")
    detect.stage_detections(
        spark, image_dir, video_dir, staging_dir, ForegroundDetector(), RawAviDecoder()
    )
    columns = (*BOX_COLUMNS, "width", "height", *_COLOR, "timestamp_sec")
    return read_staging(spark, staging_dir).rows.select(
        "detection_id", "ingestion_date", *columns
    )


def media_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline twice and summarize the registered table; the rerun adds no rows."""
    workspace = Workspace(spark, data_dir)
    image_dir = workspace.unpack("image_files")
    video_dir = workspace.unpack("video_files")
    for _ in range(2):
        result = end_to_end.run_pipeline(
            image_dir,
            video_dir,
            workspace.path("staging"),
            workspace.empty_table(),
            workspace.empty_ledger(),
            workspace.database,
            ForegroundDetector(),
            RawAviDecoder(),
            database_location=workspace.path("db"),
        )
    summary_sql = """
        SELECT source_type, source_id, window_10s, class_name, count(*) AS total,
               avg(area_pixels) AS mean_area, avg(confidence) AS mean_confidence
        FROM IDENTIFIER(:table) GROUP BY ALL"""
    return spark.sql(summary_sql, args={"table": result.table_name})


def detect_objects_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boxes detected by the latest model in each image, photo and video frame."""
    workspace = Workspace(spark, data_dir)
    schema = {"folder": "string", **_PLACE, **_FOUND}
    if not (models := workspace.oldest_and_newest_model()):
        return storage.empty(spark, to_ddl(schema))
    sources = {
        "image_files": read_images(spark, workspace.unpack("image_files")),
        "photo_files": read_images(spark, workspace.unpack("photo_files")),
        "video_files": read_videos(
            spark, workspace.unpack("video_files"), RawAviDecoder()
        ),
    }
    frames = (
        detection.detect_objects(source, models[-1]).withColumn("folder", F.lit(folder))
        for folder, source in sources.items()
    )
    boxes = explode_boxes(reduce(DataFrame.union, frames))
    return add_class_names(boxes, detection.class_dictionary(spark, models[-1])).select(
        *schema
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boxes lost and gained per class between the oldest and latest model versions."""
    workspace = Workspace(spark, data_dir)
    if not (models := workspace.oldest_and_newest_model()):
        count_schema = dict.fromkeys(
            ["old_boxes", "new_boxes", "lost", "gained"], "bigint"
        )
        return storage.empty(spark, to_ddl({"class_name": "string", **count_schema}))
    return compare_detectors(
        frame_source_from_table(workspace.read("detector_frames")), *models
    )


def redetect_changed_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table snapshots after the initial run, a media update and a model upgrade."""
    workspace = Workspace(spark, data_dir)
    lineage_schema = {"detected_in": "int", "detection_id": "string"}
    schema = {
        "run_no": "int",
        "source_type": "string",
        **_PLACE,
        **lineage_schema,
        **_FOUND,
    }
    if not (models := workspace.oldest_and_newest_model()):
        return storage.empty(spark, to_ddl(schema))
    image_dir = workspace.unpack("image_files")
    video_dir = workspace.unpack("video_files")
    table = workspace.empty_table()
    join_keys = ["detection_id", "ingestion_date"]

    snapshots, run_detections = [], []
    for run_no, model in enumerate([models[0], *models], 1):
        if run_no == 2:
            unpack_files(workspace.read("image_updates"), image_dir)
            unpack_files(workspace.read("video_updates"), video_dir)
        rows = sync_media(image_dir, video_dir, table, model, RawAviDecoder()).rows
        run_detections.append(
            rows.select(*join_keys, "box_index", F.lit(run_no).alias("detected_in"))
        )
        snapshot = table.read().select(
            F.lit(run_no).alias("run_no"), *join_keys, *BOX_COLUMNS
        )
        snapshots.append(storage.materialize(snapshot))
    history = reduce(DataFrame.union, snapshots).join(
        reduce(DataFrame.union, run_detections), join_keys
    )
    return history.select(*schema)


def _list_unpacked_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List unpacked files. Unpacking resets modification times, so join them from the table."""
    workspace = Workspace(spark, data_dir)
    modified_times = (
        workspace.read(name).select("file_name", "modified_at").hint("merge")
    )
    return (
        list_files(spark, workspace.unpack(name))
        .drop("modified_at")
        .join(modified_times, "file_name")
    )


def _pixel_digest() -> Column:
    return F.sha2("pixels", 256).alias("pixels_sha256")
