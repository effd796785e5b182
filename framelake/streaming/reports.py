"""Reports updated incrementally from a stream of staged rows.

No report uses a watermark: rows may arrive weeks late and an ID may recur at any time, so windows
never close. Spark's state store tracks the IDs or frames already seen. Each micro-batch contains
only new data and is merged into a :class:`ReportTable` exactly once, keyed by batch ID. A report
is therefore tied to one ``progress`` directory: to rebuild it, use new locations for both.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framelake import storage
from framelake.functions.validity import (
    REJECTION_REASONS,
    has_destination,
    is_named_video,
    is_person,
)
from framelake.jobs.stored_reports import ClassReport, PersonIntervals, WindowReport
from framelake.operators.accounting import hourly_quality
from framelake.operators.cleaning import normalize, valid_rows
from framelake.schema import CORNER_COLUMNS, FRAME_KEY, SOURCE_KEY
from framelake.sources.report_table import ReportTable
from framelake.streaming.runner import start

# Staging columns that the reports read, in addition to the ordering columns.
INPUT_COLUMNS = (
    "detection_id",
    *FRAME_KEY,
    "class_id",
    "class_name",
    "confidence",
    *CORNER_COLUMNS,
    "area_pixels",
    "dominant_color_name",
    "timestamp_sec",
    "staged_at",
)

_QUALITY_SCHEMA = {
    "hour_start": "timestamp_ntz",
    **dict.fromkeys(["total", *REJECTION_REASONS, "valid_rows"], "bigint"),
    "reject_share": "double",
}


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears.

    The ``sort_columns`` values come from the row that sorts first in that batch. Unlike
    ``dropDuplicates``, this is deterministic and pre-aggregates hot keys before the shuffle.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
    timestamped_df = df.withColumn("arrival", F.current_timestamp())
    is_new = (F.min("arrival") == F.max("arrival")).alias("is_new")
    if not sort_columns:
        return timestamped_df.groupBy(*keys).agg(is_new).filter("is_new").select(*keys)
    aggregated_df = timestamped_df.groupBy(*keys).agg(
        is_new, F.min(F.struct(*sort_columns)).alias("first")
    )
    return aggregated_df.filter("is_new").select(*keys, "first.*")


def start_window_report(
    staged: DataFrame,
    order: Sequence[str],
    report: WindowReport,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates counts per video window, using the first valid row per ID."""
    deduplicated_df = _deduplicate_valid_rows(
        staged, [*order, *SOURCE_KEY, "window_10s"]
    )
    return _start_merge_query(
        deduplicated_df.filter(is_named_video()), report.merge, progress, every
    )


def start_class_report(
    staged: DataFrame,
    order: Sequence[str],
    report: ClassReport,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates each class's count, mean area and most frequent color."""
    report_columns = ("class_name", "dominant_color_name", "area_pixels")
    deduplicated_df = _deduplicate_valid_rows(
        staged, [*order, *SOURCE_KEY, *report_columns]
    )
    return _start_merge_query(
        deduplicated_df.filter(has_destination()), report.merge, progress, every
    )


def start_person_intervals(
    staged: DataFrame, report: PersonIntervals, progress: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates intervals with people on screen. Frames may be out of order."""
    person_detections_df = valid_rows(staged).filter(is_named_video() & is_person())
    new_frames_df = deduplicate_stream(
        person_detections_df, ["source_id", "frame_number"]
    )
    return _start_merge_query(new_frames_df, report.merge, progress, every)


def open_quality_table(spark: SparkSession, location: str) -> ReportTable:
    """Open the table maintained by :func:`start_quality_monitor`."""
    return ReportTable(spark, location, _QUALITY_SCHEMA, ["hour_start"])


def start_quality_monitor(
    staged: DataFrame, table: ReportTable, progress: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts the rows the load will reject, by staging hour and reason."""
    return _start_merge_query(hourly_quality(staged), table.upsert, progress, every)


def _deduplicate_valid_rows(
    staged: DataFrame, sort_columns: Sequence[str]
) -> DataFrame:
    return deduplicate_stream(
        normalize(valid_rows(staged)), ["detection_id"], sort_columns
    )


def _start_merge_query(
    updates_df: DataFrame,
    merge_fn: Callable[[int, DataFrame], None],
    progress: str,
    every: str | None,
) -> StreamingQuery:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as a batch is read, so checkpoint to read it exactly once and in full.
        merge_fn(batch_id, storage.checkpoint(batch_df))

    return start(updates_df, merge_batch, progress, every)
