"""Queries that replay a dataset's full history through the streaming jobs in batches.

Each stream stops after processing a batch and resumes from its checkpoint for the next one.
"""

from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from framelake.detectors.foreground import ForegroundDetector
from framelake.jobs.stored_reports import ClassReport, PersonIntervals, WindowReport
from framelake.plans.maintenance import LOADED_COLUMNS
from framelake.plans.media import BOX_COLUMNS
from framelake.plans.shared_sql import (
    FIRST_VALID_ROWS,
    HAS_DESTINATION,
    VALID_ROWS,
    VALIDATION_VERDICT,
)
from framelake.plans.workspace import Workspace
from framelake.sources.dataset import STAGED_ORDER
from framelake.sources.decoders import RawAviDecoder
from framelake.sources.folders import unpack_files
from framelake.sources.staging import read_staging
from framelake.streaming import ingest, reports
from framelake.streaming.replay import deliveries, replay_rows
from framelake.streaming.runner import await_queries


def incremental_etl_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging files into the table and return the newly added rows."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy_of_table()
    ledger = workspace.copy_of_ledger()
    existing_files = table.files()
    staging_files = workspace.read("staging_files")
    for batch in deliveries(staging_files, "modified_at"):
        input_dir = unpack_files(batch, workspace.path("inbox"))
        query = ingest.start_load(
            input_dir, table, ledger, workspace.path("progress"), manifest=staging_files
        )
        await_queries(spark, [query])
    return table.read_added(existing_files).select(*LOADED_COLUMNS)


def stream_media_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the media files through detection and return the staged records."""
    workspace = Workspace(spark, data_dir)
    media_dirs = {name: workspace.path(name) for name in ("image_files", "video_files")}
    staging_dir = workspace.path("staging")
    checkpoint_dir = workspace.path("progress")
    for batches in zip_longest(
        *(deliveries(workspace.read(name), "modified_at") for name in media_dirs)
    ):
        for batch, media_dir in zip(batches, media_dirs.values()):
            if batch is not None:
                unpack_files(batch, media_dir)
        queries = ingest.start_detection(
            spark,
            *media_dirs.values(),
            staging_dir,
            ForegroundDetector(),
            RawAviDecoder(),
            checkpoint_dir,
        )
        await_queries(spark, queries)
    return read_staging(spark, staging_dir).rows.select(
        "detection_id", *BOX_COLUMNS, "timestamp_sec"
    )


STREAM_OBJECTS_PER_WINDOW_SQL = f"""
SELECT source_id, window_10s, count(*) AS total_objetos FROM {FIRST_VALID_ROWS}
WHERE source_type = 'video' AND source_id IS NOT NULL GROUP BY ALL"""


def stream_objects_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rows and return detection counts per video window."""
    workspace = Workspace(spark, data_dir)
    report = WindowReport(spark, workspace.path("report"))
    _replay_staged(
        workspace,
        partial(reports.start_window_report, order=STAGED_ORDER, report=report),
    )
    return report.read()


STREAM_CLASS_REPORT_SQL = f"""
SELECT class_name, count(*) AS total_detecciones,
       avg(area_pixels) FILTER (NOT isnan(area_pixels)) AS area_promedio,
       first(dominant_color_name ORDER BY of_color DESC, dominant_color_name)
           FILTER (dominant_color_name IS NOT NULL) AS top_color
FROM (SELECT *, count(*) OVER (PARTITION BY class_name, dominant_color_name) AS of_color
      FROM {FIRST_VALID_ROWS} WHERE {HAS_DESTINATION})
GROUP BY class_name"""


def stream_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rows and return the count, mean area and most frequent colour per class."""
    workspace = Workspace(spark, data_dir)
    report = ClassReport(spark, workspace.path("report"))
    _replay_staged(
        workspace,
        partial(reports.start_class_report, order=STAGED_ORDER, report=report),
    )
    return report.read()


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT date_trunc('hour', staged_at) AS hour_start, count(*) AS total,
       count(*) FILTER (verdict = 'missing_key') AS missing_key,
       count(*) FILTER (verdict = 'bad_confidence') AS bad_confidence,
       count(*) FILTER (verdict = 'bad_box') AS bad_box,
       count(*) FILTER (verdict = 'valid') AS valid_rows,
       count(*) FILTER (verdict <> 'valid') / count(*) AS reject_share
FROM (SELECT staged_at, {VALIDATION_VERDICT} AS verdict FROM staged_detections) GROUP BY hour_start"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rows and return rejected row counts per staging hour."""
    workspace = Workspace(spark, data_dir)
    table = reports.open_quality_table(spark, workspace.path("report"))
    _replay_staged(workspace, partial(reports.start_quality_monitor, table=table))
    return table.read()


STREAM_PERSON_INTERVALS_SQL = f"""
WITH steps AS (
    SELECT *, frame_number - lag(frame_number) OVER (
        PARTITION BY source_id ORDER BY frame_number) AS step
    FROM (SELECT DISTINCT source_id, frame_number FROM {VALID_ROWS}
          WHERE source_type = 'video' AND class_name = 'person' AND source_id IS NOT NULL))
SELECT source_id, min(frame_number) AS first_frame, max(frame_number) AS last_frame,
       count(*) AS frames
FROM (SELECT *, count(*) FILTER (step > 30) OVER (
          PARTITION BY source_id ORDER BY frame_number) AS number FROM steps)
GROUP BY source_id, number"""


def stream_person_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rows and return the frame intervals with person detections."""
    workspace = Workspace(spark, data_dir)
    report = PersonIntervals(spark, workspace.path("report"))
    _replay_staged(workspace, partial(reports.start_person_intervals, report=report))
    return report.read()


def _replay_staged(workspace: Workspace, start_query: partial) -> None:
    resume_query = partial(start_query, progress=workspace.path("progress"))
    staged = workspace.read("staged_detections").select(
        *STAGED_ORDER, *reports.INPUT_COLUMNS
    )
    replay_rows(staged, "batch_id", workspace.path("inbox"), resume_query)
