"""Maintenance jobs that repair or reorganise the detection table.

Full rewrites create a new table and leave the original unchanged; point the catalog at the new
location once the job completes.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.validity import has_destination, is_named_video
from framelake.jobs.load import require_loadable
from framelake.operators import audit
from framelake.operators.cleaning import exclude_ids, first_valid_rows
from framelake.operators.joins import materialize_join_side
from framelake.schema import DETECTION_SCHEMA, VIDEO, WINDOW_KEY
from framelake.sources.table import DetectionTable, compute_bucket_count

logger = logging.getLogger(__name__)


class RestoreResult(NamedTuple):
    """Counts of missing ids that were restored and of those with no row in staging."""

    restored: int
    unrestored: int


class CompactionResult(NamedTuple):
    """The compacted table, its row count, and the file counts before and after compaction."""

    table: DetectionTable
    rows: int
    files_before: int
    files_after: int


def restore_lost_rows(
    staged: DataFrame,
    order: Sequence[str],
    table: DetectionTable,
    ledger_ids: DataFrame,
) -> RestoreResult:
    """Backfill rows from staging whose ids are in the ledger but missing from the table."""
    missing_ids, missing_metrics = materialize_join_side(
        exclude_ids(ledger_ids, table.read())
    )
    candidates = staged.join(missing_ids, "detection_id", "left_semi")
    rows, found_metrics = storage.checkpoint_with_metrics(
        first_valid_rows(candidates, order).filter(has_destination())
    )
    if found_metrics["rows"]:
        table.append(rows)
    result = RestoreResult(
        found_metrics["rows"], missing_metrics["rows"] - found_metrics["rows"]
    )
    logger.log(logging.WARNING if result.unrestored else logging.INFO, "%s", result)
    return result


def replace_windows(
    staged: DataFrame, order: Sequence[str], table: DetectionTable
) -> DataFrame:
    """Overwrite each video window present in the staged rows, and return those windows.

    Only files containing an affected window are rewritten. An interrupted run is safe to retry.
    """
    require_loadable(staged)
    video_rows = first_valid_rows(staged, order).filter(is_named_video())
    incoming = storage.checkpoint(video_rows.select(*DETECTION_SCHEMA))
    windows, metrics = materialize_join_side(incoming.select(*WINDOW_KEY).distinct())
    if metrics["rows"]:
        table.replace(windows.withColumn("source_type", F.lit(VIDEO)), incoming)
    return windows


def remove_reprocessed(detections: DataFrame, target: str) -> DataFrame:
    """Write a new table without the duplicates created by reprocessing the same media.

    Returns ``detection_id`` and ``copies_removed`` for each retained row that had duplicates.
    """
    duplicates = audit.find_reprocessed_boxes(detections)
    duplicates, metrics = materialize_join_side(
        duplicates, removed=F.sum("copies_removed")
    )
    deduped = audit.drop_reprocessed(detections, duplicates)
    expected = detections.count() - metrics["removed"]
    _write_checked(
        detections.sparkSession, target, expected, lambda table: table.append(deduped)
    )
    return duplicates.select(F.col("kept_id").alias("detection_id"), "copies_removed")


def repair_class_names(
    detections: DataFrame, classes: DataFrame, target: str
) -> DataFrame:
    """Write a new table with class names from the ``classes`` lookup, and return the changes."""
    repaired = audit.repair_class_names(detections, classes)
    spark = detections.sparkSession
    _write_checked(
        spark, target, detections.count(), lambda table: table.append(repaired)
    )
    return audit.class_name_changes(detections, classes)


def compact(scan: DataFrame, target: str) -> CompactionResult:
    """Compact a Parquet scan or ``WindowBatches.read`` output into a table of a few large files.

    The new table's bucket count is derived from its row count.
    """
    # Opening small files dominates the cost, so checkpoint to avoid rescanning to count and sample.
    is_first_row = (
        F.col("row_index" if "row_index" in scan.columns else "_metadata.row_index")
        == 0
    )
    rows, scan_metrics = storage.checkpoint_with_metrics(
        scan.select(*DETECTION_SCHEMA, is_first_row.alias("opens_file")),
        files=F.count_if("opens_file"),
    )
    row_count = scan_metrics["rows"]
    table = _write_checked(
        scan.sparkSession,
        target,
        row_count,
        lambda table: table.append_compacted(rows, row_count),
    )
    result = CompactionResult(
        table, row_count, scan_metrics["files"], table.files().count()
    )
    logger.info("Compacted %d rows from %d files into %d.", *result[1:])
    return result


def _write_checked(
    spark: SparkSession,
    target: str,
    row_count: int,
    write: Callable[[DetectionTable], None],
) -> DetectionTable:
    """Write a draft table next to ``target``, and publish it only if it has ``row_count`` rows."""
    target = storage.qualify_path(spark, target)
    if storage.exists(spark, target):
        raise FileExistsError(target)
    draft = DetectionTable(
        spark, f"{target}.draft-{uuid.uuid4().hex}", compute_bucket_count(row_count)
    )
    write(draft)
    rows_written = draft.read().count()
    if rows_written != row_count:
        raise RuntimeError(
            f"{draft.location} has {rows_written} rows instead of {row_count}."
        )
    storage.publish(spark, draft.location, target)
    return DetectionTable(spark, target)
