"""Queries for the standard reports, class profiles and trends."""

from pyspark.sql import DataFrame, SparkSession

from framelake.operators import profiles, reports, trends
from framelake.plans.workspace import Workspace
from framelake.sources.dataset import read_table

DETECTIONS_BY_CLASS_SQL = """
SELECT class_name, count(*) AS total_detecciones FROM detections GROUP BY ALL"""


def detections_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per class."""
    return reports.detections_by_class(read_table(spark, data_dir, "detections"))


PERSONS_PER_VIDEO_SQL = """
SELECT source_id, count(*) AS total_personas FROM detections
WHERE source_type = 'video' AND class_name = 'person' GROUP BY ALL"""


def persons_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person detections per video."""
    return reports.persons_per_video(read_table(spark, data_dir, "detections"))


AVG_AREA_BY_CLASS_SQL = """
SELECT class_name, avg(area_pixels) AS area_promedio FROM detections GROUP BY ALL"""


def avg_area_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean box area per class."""
    return reports.avg_area_by_class(read_table(spark, data_dir, "detections"))


COLORS_BY_CLASS_SQL = """
SELECT class_name, dominant_color_name, count(*) AS total FROM detections GROUP BY ALL"""


def colors_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per class and dominant colour."""
    return reports.colors_by_class(read_table(spark, data_dir, "detections"))


OBJECTS_PER_WINDOW_SQL = """
SELECT source_id, window_10s, count(*) AS total_objetos FROM detections
WHERE source_type = 'video' GROUP BY ALL"""


def objects_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per video and 10-second window."""
    return reports.objects_per_window(read_table(spark, data_dir, "detections"))


DETECTIONS_BY_SOURCE_SQL = """
SELECT source_type, source_id, count(*) AS total FROM detections GROUP BY ALL"""


def detections_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per image or video file."""
    return reports.detections_by_source(read_table(spark, data_dir, "detections"))


DETECTIONS_BY_SOURCE_TYPE_SQL = """
SELECT source_type, count(*) AS total, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT source_id) AS sources
FROM detections GROUP BY source_type"""


def detections_by_source_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of detections by source type (image or video)."""
    return reports.detections_by_source_type(read_table(spark, data_dir, "detections"))


DETECTIONS_BY_REGION_SQL = """
SELECT position_region, count(*) AS total, count(*) / sum(count(*)) OVER () AS share
FROM detections GROUP BY position_region"""


def detections_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of detections across the nine frame regions."""
    return reports.detections_by_region(read_table(spark, data_dir, "detections"))


DETECTION_CUBE_SQL = """
SELECT CAST(grouping(source_type, class_name, position_region, dominant_color_name) AS INT)
           AS rolled_up,
       source_type, class_name, position_region, dominant_color_name, count(*) AS total,
       avg(confidence) AS mean_confidence, avg(area_pixels) AS mean_area
FROM detections GROUP BY CUBE (source_type, class_name, position_region, dominant_color_name)
HAVING total > 0"""


def detection_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a four-dimensional aggregate cube for dashboards to Parquet and read it back."""
    workspace = Workspace(spark, data_dir)
    cube = reports.detection_cube(workspace.read("detections"))
    cube.sortWithinPartitions("rolled_up").write.parquet(workspace.path("cube"))
    return spark.read.schema(cube.schema).parquet(workspace.path("cube"))


BOX_METRICS_BY_CLASS_SQL = """
SELECT class_name, count(*) AS total, min(area_pixels) AS min_area,
       median(area_pixels) AS median_area, max(area_pixels) AS max_area,
       stddev_pop(area_pixels) AS stddev_area, avg(bbox_area_ratio) AS mean_area_ratio,
       avg(center_x_norm) AS mean_x_norm, avg(center_y_norm) AS mean_y_norm
FROM detections GROUP BY ALL"""


def box_metrics_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box area statistics, mean area ratio and mean position per class."""
    return profiles.box_metrics(read_table(spark, data_dir, "detections"))


CENTER_HEATMAP_SQL = """
SELECT *, total / sum(total) OVER (PARTITION BY class_name) AS share FROM (
    SELECT class_name,
           CAST(least(15, greatest(0, floor(16 * center_x_norm))) AS INT) AS cell_x,
           CAST(least(15, greatest(0, floor(16 * center_y_norm))) AS INT) AS cell_y,
           count(*) AS total
    FROM detections WHERE center_x_norm IS NOT NULL AND center_y_norm IS NOT NULL GROUP BY ALL)"""


def center_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 16x16 heatmap of box centres per class."""
    return profiles.center_heatmap(read_table(spark, data_dir, "detections"))


CONFIDENCE_THRESHOLD_SWEEP_SQL = """
SELECT class_name, CAST(pct AS INT) AS threshold_pct,
       count(*) FILTER (confidence >= pct / 100) AS kept, kept / count(*) AS kept_share,
       count(DISTINCT source_id) FILTER (confidence >= pct / 100) AS sources
FROM (SELECT *, unnest(range(0, 101, 5)) AS pct FROM detections) GROUP BY class_name, pct"""


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections and files retained per class at each confidence threshold."""
    return profiles.threshold_sweep(read_table(spark, data_dir, "detections"))


TOP_DETECTIONS_BY_CLASS_SQL = """
SELECT class_name,
       CAST(row_number() OVER (PARTITION BY class_name ORDER BY confidence DESC, detection_id)
            AS INT) AS class_rank,
       detection_id, source_type, source_id, frame_number, timestamp_sec, confidence
FROM (SELECT DISTINCT ON (class_name, source_type, source_id) * FROM detections
      WHERE class_name IS NOT NULL AND source_id IS NOT NULL
      ORDER BY confidence DESC, detection_id)
QUALIFY class_rank <= 10"""


def top_detections_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten detections per class by confidence, each from a different file."""
    return profiles.top_detections(read_table(spark, data_dir, "detections"))


_DATED_ROWS = r"""(
    SELECT *, try_cast(regexp_extract(ingestion_date, '^\d{4}-\d\d-\d\d') AS DATE) AS ingestion_day
    FROM detections)"""

DAILY_INGESTION_SQL = f"""
SELECT *, CAST(sum(total) FILTER (ingestion_day IS NOT NULL) OVER (
           PARTITION BY source_type ORDER BY ingestion_day NULLS FIRST) AS BIGINT) AS running_total
FROM (SELECT ingestion_day, source_type, count(*) AS total, count(DISTINCT source_id) AS sources
      FROM {_DATED_ROWS} GROUP BY ALL)"""


def daily_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections and files ingested per day, with a running total of detections."""
    return trends.daily_ingestion(read_table(spark, data_dir, "detections"))


WEEKLY_CLASS_DRIFT_SQL = f"""
WITH weeks AS (
    SELECT *, total / sum(total) OVER (PARTITION BY week_start) AS share FROM (
        SELECT CAST(date_trunc('week', ingestion_day) AS DATE) AS week_start, class_name,
               count(*) AS total, avg(confidence) AS mean_confidence
        FROM {_DATED_ROWS} WHERE ingestion_day IS NOT NULL GROUP BY ALL))
SELECT w.week_start, w.class_name, w.total, w.share, w.mean_confidence,
       CASE WHEN w.week_start - 7 IN (SELECT week_start FROM weeks) THEN coalesce(p.share, 0) END
           AS previous_share,
       p.mean_confidence AS previous_confidence
FROM weeks w LEFT JOIN weeks p
    ON p.week_start = w.week_start - 7 AND p.class_name IS NOT DISTINCT FROM w.class_name"""


def weekly_class_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class distribution and mean confidence week over week."""
    return trends.weekly_class_drift(read_table(spark, data_dir, "detections"))
