"""Queries that derive full detection records and individual fields from raw detector output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions import timing
from framelake.functions.color import color_measures
from framelake.functions.geometry import box_geometry_columns
from framelake.operators import records, timeline
from framelake.operators.detection import measure_boxes
from framelake.plans.shared_sql import region_sql
from framelake.schema import BOX_SCHEMA, FRAME_KEY
from framelake.sources.dataset import read_table

logger = logging.getLogger(__name__)

# Placeholder ID: stored detector output does not record which model produced it.
_MODEL_ID = "stored"
_BOX_KEY = (*FRAME_KEY, "box_index")

_BOX_KEY_SQL = ", ".join(_BOX_KEY)
_BOXES_SQL = """(
    SELECT *, (x_min + x_max) / 2 AS center_x, (y_min + y_max) / 2 AS center_y,
           center_x / frame_width AS center_x_norm, center_y / frame_height AS center_y_norm
    FROM (SELECT * EXCLUDE (boxes), CAST(generate_subscripts(boxes, 1) - 1 AS INT) AS box_index,
                 unnest(boxes, recursive := true)
          FROM detector_frames))"""


def detection_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 28-column record for each box, logging class IDs missing from the dictionary."""
    frames = read_table(spark, data_dir, "detector_frames")
    classes = read_table(spark, data_dir, "object_classes")
    for unknown_class in records.count_unknown_classes(
        frames, classes
    ).toLocalIterator():
        logger.warning(
            "The dictionary lacks class_id %d, which %d boxes have.", *unknown_class
        )
    return records.build_records(measure_boxes(frames), classes, _MODEL_ID)


ROI_MEAN_COLOR_SQL = f"""
WITH pixels AS (
    SELECT source_type, source_id, frame_number, (n - 1) % frame_width AS x,
           (n - 1) // frame_width AS y, CAST('0x' || bgr AS INT) AS bgr
    FROM (SELECT * EXCLUDE (triples), unnest(triples) AS bgr, generate_subscripts(triples, 1) AS n
          FROM (SELECT source_type, source_id, frame_number, frame_width,
                       regexp_extract_all(hex(pixels), '......') AS triples
                FROM detector_frames))
), crops AS (
    SELECT {_BOX_KEY_SQL}, count(*) AS n, avg(bgr & 255) AS r, avg((bgr >> 8) & 255) AS g,
           avg(bgr >> 16) AS b
    FROM {_BOXES_SQL} JOIN pixels USING (source_type, source_id, frame_number)
    WHERE x >= trunc(x_min) AND x < trunc(x_max) AND y >= trunc(y_min) AND y < trunc(y_max)
    GROUP BY ALL)
SELECT {_BOX_KEY_SQL}, coalesce(n, 0) AS crop_pixels,
       coalesce(r, 0) AS mean_r, coalesce(g, 0) AS mean_g, coalesce(b, 0) AS mean_b,
       CASE WHEN mean_r > 150 AND greatest(mean_g, mean_b) < 100 THEN 'red'
            WHEN mean_r < 100 AND mean_g > 150 THEN 'green'
            WHEN mean_r < 100 AND mean_b > 150 THEN 'blue'
            WHEN least(mean_r, mean_g, mean_b) > 200 THEN 'white'
            WHEN greatest(mean_r, mean_g, mean_b) < 50 THEN 'black'
            ELSE 'other' END AS dominant_color_name
FROM {_BOXES_SQL} LEFT JOIN crops USING ({_BOX_KEY_SQL})"""


def roi_mean_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean RGB values and colour name of the pixels in each box."""
    color_columns = ("crop_pixels", "mean_r", "mean_g", "mean_b")
    return _compute_box_colors(spark, data_dir).select(
        *_BOX_KEY, *color_columns, "dominant_color_name"
    )


COLOR_NAME_SQL = (
    f"SELECT {_BOX_KEY_SQL}, dominant_color_name FROM ({ROI_MEAN_COLOR_SQL})"
)


def color_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant colour name of each box."""
    return _compute_box_colors(spark, data_dir).select(*_BOX_KEY, "dominant_color_name")


COLOR_CHANNELS_SQL = f"""
SELECT {_BOX_KEY_SQL}, CAST(trunc(mean_r) AS INT) AS dom_r, CAST(trunc(mean_g) AS INT) AS dom_g,
       CAST(trunc(mean_b) AS INT) AS dom_b
FROM ({ROI_MEAN_COLOR_SQL})"""


def color_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean RGB values of each box, truncated to integers."""
    return _compute_box_colors(spark, data_dir).select(
        *_BOX_KEY, "dom_r", "dom_g", "dom_b"
    )


FRAME_DETECTION_YIELD_SQL = """
WITH counted AS (
    SELECT source_type, source_id, coalesce(len(boxes), 0) AS found,
           frame_number - row_number() OVER (
               PARTITION BY source_type, source_id, found ORDER BY frame_number) AS run
    FROM detector_frames)
SELECT source_type, source_id, count(*) AS frames, count(*) FILTER (found = 0) AS empty_frames,
       CAST(sum(found) AS BIGINT) AS total_boxes, max(found) AS max_boxes,
       coalesce(max(run_length) FILTER (found = 0), 0) AS longest_empty_run
FROM (SELECT *, count(*) OVER (PARTITION BY source_type, source_id, found, run) AS run_length
      FROM counted)
GROUP BY source_type, source_id"""


def frame_detection_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize box counts and frames with no detections for each media file."""
    return timeline.detection_yield(read_table(spark, data_dir, "detector_frames"))


EXPLODE_BOXES_SQL = f"SELECT {_BOX_KEY_SQL}, {', '.join(BOX_SCHEMA)} FROM {_BOXES_SQL}"


def explode_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the detector output into one row per box."""
    return _read_boxes(spark, data_dir).select(*_BOX_KEY, *BOX_SCHEMA)


BOX_SIZE_SQL = f"""
SELECT {_BOX_KEY_SQL}, x_max - x_min AS width, y_max - y_min AS height, width * height AS area_pixels
FROM {_BOXES_SQL}"""


def box_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the width, height and area of each box."""
    return _compute_box_geometry(spark, data_dir, "width", "height", "area_pixels")


BOX_AREA_RATIO_SQL = f"""
SELECT {_BOX_KEY_SQL}, (x_max - x_min) * (y_max - y_min) / (frame_width * frame_height) AS bbox_area_ratio
FROM {_BOXES_SQL}"""


def box_area_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of box area to frame area for each box."""
    return _compute_box_geometry(spark, data_dir, "bbox_area_ratio")


BOX_CENTER_SQL = f"SELECT {_BOX_KEY_SQL}, center_x, center_y FROM {_BOXES_SQL}"


def box_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre of each box in pixel coordinates."""
    return _compute_box_geometry(spark, data_dir, "center_x", "center_y")


BOX_CENTER_NORM_SQL = (
    f"SELECT {_BOX_KEY_SQL}, center_x_norm, center_y_norm FROM {_BOXES_SQL}"
)


def box_center_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre of each box, normalized by the frame dimensions."""
    return _compute_box_geometry(spark, data_dir, "center_x_norm", "center_y_norm")


POSITION_REGION_SQL = f"""
SELECT {_BOX_KEY_SQL}, {region_sql("center_x_norm", "center_y_norm")} AS position_region FROM {_BOXES_SQL}"""


def position_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frame region containing the centre of each box."""
    return _compute_box_geometry(spark, data_dir, "position_region")


FRAME_TIMESTAMP_SQL = """
SELECT source_type, source_id, frame_number,
       CASE WHEN source_type = 'video' AND fps <> 0 THEN frame_number / fps ELSE 0 END
           AS timestamp_sec
FROM detector_frames"""


def frame_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's timestamp in seconds from the start of its video."""
    frames = read_table(spark, data_dir, "detector_frames")
    return frames.select(*FRAME_KEY, timing.frame_timestamp().alias("timestamp_sec"))


CLASS_NAMES_SQL = f"""
SELECT {_BOX_KEY_SQL}, class_id, class_name FROM {_BOXES_SQL} LEFT JOIN object_classes USING (class_id)"""


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class name of each box, or null if its class ID is not in the dictionary."""
    classes = read_table(spark, data_dir, "object_classes")
    boxes = records.add_class_names(_read_boxes(spark, data_dir), classes)
    return boxes.select(*_BOX_KEY, "class_id", "class_name")


def detection_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic ID of each box, matching the ID in its detection record."""
    frames = read_table(spark, data_dir, "detector_frames")
    boxes = records.explode_boxes(frames.withColumn("frame_digest", F.crc32("pixels")))
    return boxes.select(
        *_BOX_KEY, records.detection_id(_MODEL_ID).alias("detection_id")
    )


def ingestion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each box key with the ingestion timestamp of the current run."""
    timestamp = timing.ingestion_timestamp().alias("ingestion_date")
    return _read_boxes(spark, data_dir).select(*_BOX_KEY, timestamp)


def _read_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.explode_boxes(read_table(spark, data_dir, "detector_frames"))


def _compute_box_geometry(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        _read_boxes(spark, data_dir)
        .withColumns(box_geometry_columns())
        .select(*_BOX_KEY, *columns)
    )


def _compute_box_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    measured_frames = measure_boxes(read_table(spark, data_dir, "detector_frames"))
    return records.explode_boxes(measured_frames).withColumns(color_measures())
