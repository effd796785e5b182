"""Query plans for video timelines, object tracks and frame-level co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from framelake.operators import scenes, suppression, timeline, tracking
from framelake.plans.shared_sql import VIDEO_ROWS
from framelake.sources.dataset import read_table

VIDEO_SUMMARY_SQL = f"""
SELECT source_id, count(*) AS total, count(*) FILTER (class_name = 'person') AS persons,
       count(DISTINCT frame_number) AS frames, count(DISTINCT window_10s) AS windows,
       count(DISTINCT class_name) AS classes,
       min(timestamp_sec) AS first_sec, max(timestamp_sec) AS last_sec,
       first(class_name ORDER BY of_class DESC, class_name) FILTER (class_name IS NOT NULL)
           AS top_class
FROM (SELECT *, count(*) OVER (PARTITION BY source_id, class_name) AS of_class FROM {VIDEO_ROWS})
GROUP BY source_id"""


def video_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics per video."""
    return timeline.video_summary(read_table(spark, data_dir, "detections"))


_WINDOW_COUNTS = (
    f"(SELECT source_id, window_10s, count(*) AS total FROM {VIDEO_ROWS} GROUP BY ALL)"
)

WINDOW_TIMELINE_SQL = f"""
SELECT *, total - lag(total) OVER series AS delta,
       avg(total) OVER (series ROWS 5 PRECEDING) AS moving_avg
FROM (SELECT source_id, window_10s, coalesce(total, 0) AS total
      FROM (SELECT source_id, unnest(range(min(window_10s), max(window_10s) + 1)) AS window_10s
            FROM {VIDEO_ROWS} GROUP BY source_id)
      LEFT JOIN {_WINDOW_COUNTS} USING (source_id, window_10s))
WINDOW series AS (PARTITION BY source_id ORDER BY window_10s)"""


def window_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled window counts per video, with deltas and a one-minute moving average."""
    return timeline.window_timeline(read_table(spark, data_dir, "detections"))


BUSIEST_WINDOWS_SQL = f"""
SELECT source_id,
       CAST(row_number() OVER (PARTITION BY source_id ORDER BY total DESC, window_10s) AS INT)
           AS window_rank,
       window_10s, total, total / sum(total) OVER (PARTITION BY source_id) AS share
FROM {_WINDOW_COUNTS} QUALIFY window_rank <= 3"""


def busiest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three windows of each video by detection count."""
    return timeline.busiest_windows(read_table(spark, data_dir, "detections"))


PEAK_PERSONS_PER_WINDOW_SQL = f"""
SELECT source_id, window_10s, max(heads) AS peak_persons,
       first(frame_number ORDER BY heads DESC, frame_number) AS peak_frame,
       count(*) AS person_frames, avg(heads) AS mean_persons
FROM (SELECT source_id, window_10s, frame_number,
             count(DISTINCT (x_min, y_min, x_max, y_max)) AS heads
      FROM {VIDEO_ROWS} WHERE class_name = 'person' GROUP BY ALL)
GROUP BY source_id, window_10s"""


def peak_persons_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum per-frame person count in each window of each video."""
    return timeline.peak_persons(read_table(spark, data_dir, "detections"))


PRESENCE_INTERVALS_SQL = f"""
WITH steps AS (
    SELECT *, frame_number - lag(frame_number) OVER (
        PARTITION BY source_id, class_name ORDER BY frame_number) AS step
    FROM {VIDEO_ROWS} WHERE class_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (step > 30) OVER (
        PARTITION BY source_id, class_name ORDER BY frame_number) AS number
    FROM steps)
SELECT source_id, class_name, min(frame_number) AS first_frame, max(frame_number) AS last_frame,
       min(timestamp_sec) AS start_sec, max(timestamp_sec) AS end_sec,
       count(DISTINCT frame_number) AS frames, count(*) AS total
FROM numbered GROUP BY source_id, class_name, number"""


def presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each class appears in each video."""
    return timeline.presence_intervals(read_table(spark, data_dir, "detections"))


CLASS_COOCCURRENCE_SQL = """
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY class_name) AS frames
    FROM (SELECT DISTINCT (source_type, source_id, frame_number) AS frame, class_name
          FROM detections WHERE source_id IS NOT NULL AND class_name IS NOT NULL))
SELECT a.class_name AS class_a, b.class_name AS class_b, count(*) AS frames_both,
       a.frames AS frames_a, b.frames AS frames_b,
       count(*) * (SELECT count(DISTINCT frame) FROM seen) / (a.frames * b.frames) AS lift
FROM seen a JOIN seen b ON a.frame = b.frame AND a.class_name < b.class_name
GROUP BY a.class_name, b.class_name, a.frames, b.frames"""


def class_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frame-level co-occurrence counts and lift for pairs of classes."""
    return scenes.class_cooccurrence(read_table(spark, data_dir, "detections"))


PERSON_OBJECT_OVERLAPS_SQL = """
WITH pairs AS (
    SELECT o.detection_id, o.source_id, o.frame_number, o.class_name, p.detection_id AS person,
           greatest(0, least(o.x_max, p.x_max) - greatest(o.x_min, p.x_min))
               * greatest(0, least(o.y_max, p.y_max) - greatest(o.y_min, p.y_min)) AS shared,
           (o.x_max - o.x_min) * (o.y_max - o.y_min) AS own
    FROM detections o JOIN detections p USING (source_type, source_id, frame_number)
    WHERE o.class_name <> 'person' AND p.class_name = 'person')
SELECT detection_id, source_id, frame_number, class_name,
       first(person ORDER BY shared DESC, person) AS person_id, max(shared / own) AS covered,
       count(*) AS persons
FROM pairs WHERE shared > 0 GROUP BY ALL"""


def person_object_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each object to the person whose bounding box overlaps it the most."""
    return scenes.person_object_overlaps(read_table(spark, data_dir, "detections"))


def crowd_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of three or more nearby people within a frame."""
    return scenes.crowd_groups(read_table(spark, data_dir, "detections"))


def suppress_duplicate_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag detections that duplicate a higher-ranked box in the same frame."""
    return suppression.suppress_duplicates(read_table(spark, data_dir, "detections"))


def object_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video detection to an object track."""
    return tracking.object_tracks(read_table(spark, data_dir, "detections"))


def unique_persons_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of unique people (not person boxes) and their dwell time per video."""
    return tracking.unique_persons(read_table(spark, data_dir, "detections"))


def track_region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the entry and exit regions of object tracks by class."""
    return tracking.region_flows(read_table(spark, data_dir, "detections"))
