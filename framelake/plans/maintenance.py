"""Audit queries and repair jobs for the detections table and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.jobs import maintenance
from framelake.operators import accounting, audit
from framelake.plans.shared_sql import (
    FIRST_VALID_ROWS,
    HAS_DESTINATION,
    LEDGER_LINES,
    region_sql,
)
from framelake.plans.workspace import Workspace
from framelake.schema import CORNER_COLUMNS, FRAME_KEY, SOURCE_KEY, VIDEO
from framelake.sources.dataset import STAGED_ORDER, read_table
from framelake.sources.ledger import clean_lines, extract_ledger_ids
from framelake.sources.table import DetectionTable
from framelake.sources.window_batches import WindowBatches

LOADED_COLUMNS = (
    "detection_id",
    "ingestion_date",
    *FRAME_KEY,
    "class_id",
    "class_name",
    "confidence",
    *CORNER_COLUMNS,
    "timestamp_sec",
    "window_10s",
)

LEDGER_RECONCILIATION_SQL = f"""
SELECT detection_id, 'ledger_only' AS status, count(*) AS ledger_lines,
       CAST(NULL AS VARCHAR) AS source_id, CAST(NULL AS BIGINT) AS window_10s
FROM {LEDGER_LINES} ANTI JOIN detections USING (detection_id) GROUP BY detection_id
UNION ALL
SELECT detection_id, 'table_only', 0, source_id, window_10s
FROM detections ANTI JOIN {LEDGER_LINES} USING (detection_id)"""


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that appear only in the ledger or only in the table."""
    ledger_lines = clean_lines(read_table(spark, data_dir, "processed_ids"))
    return accounting.reconcile(ledger_lines, read_table(spark, data_dir, "detections"))


_IF_VALID_FRAME_SQL = "CASE WHEN frame_width > 0 AND frame_height > 0 THEN {} END"
_X_NORM = "(x_min + x_max) / 2 / frame_width"
_Y_NORM = "(y_min + y_max) / 2 / frame_height"
_EXPECTED_EXPRESSIONS = {
    "width": "x_max - x_min",
    "height": "y_max - y_min",
    "area_pixels": "(x_max - x_min) * (y_max - y_min)",
    "center_x": "(x_min + x_max) / 2",
    "center_y": "(y_min + y_max) / 2",
    "bbox_area_ratio": _IF_VALID_FRAME_SQL.format(
        "(x_max - x_min) * (y_max - y_min) / frame_width / frame_height"
    ),
    "center_x_norm": _IF_VALID_FRAME_SQL.format(_X_NORM),
    "center_y_norm": _IF_VALID_FRAME_SQL.format(_Y_NORM),
    "position_region": _IF_VALID_FRAME_SQL.format(region_sql(_X_NORM, _Y_NORM)),
}

DERIVED_COLUMN_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT detection_id, '{name}' AS column_name, if(found IS NULL, 'missing', 'wrong') AS problem
    FROM (SELECT detection_id, {name} AS found, {expected} AS expected FROM detections)
    WHERE expected IS NOT NULL AND (found IS NULL OR
        {"found <> expected" if name == "position_region" else "abs(found - expected) > 1e-6"})"""
    for name, expected in _EXPECTED_EXPRESSIONS.items()
)


def derived_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sizes, centres and regions that are null or inconsistent with the box corners."""
    return audit.derived_column_problems(read_table(spark, data_dir, "detections"))


RESTORE_LOST_ROWS_SQL = f"""
SELECT {", ".join(LOADED_COLUMNS)} FROM {FIRST_VALID_ROWS}
SEMI JOIN {LEDGER_LINES} USING (detection_id) ANTI JOIN detections USING (detection_id)
WHERE {HAS_DESTINATION}"""


def restore_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing rows from staging and return the restored rows."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy_of_table()
    ledger_ids = extract_ledger_ids(workspace.read("processed_ids"))
    existing_files = table.files()
    maintenance.restore_lost_rows(
        workspace.read("staged_detections"), STAGED_ORDER, table, ledger_ids
    )
    return table.read_added(existing_files).select(*LOADED_COLUMNS)


REPLACE_VIDEO_WINDOWS_SQL = f"""
WITH incoming AS (
    SELECT * FROM {FIRST_VALID_ROWS} WHERE source_type = 'video' AND source_id IS NOT NULL)
SELECT detection_id, true AS reloaded, source_type, source_id, window_10s, frame_number,
       class_name, confidence
FROM incoming
UNION ALL
SELECT detection_id, false, source_type, source_id, window_10s, frame_number, class_name, confidence
FROM detections ANTI JOIN incoming USING (source_type, source_id, window_10s)"""


def replace_video_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the video windows that have staged rows and return the updated table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy_of_table()
    windows = maintenance.replace_windows(
        workspace.read("staged_detections"), STAGED_ORDER, table
    )
    replaced = windows.withColumns(
        {"source_type": F.lit(VIDEO), "reloaded": F.lit(True)}
    )
    join_keys = [*SOURCE_KEY, "window_10s"]
    detections = (
        table.read().join(replaced, join_keys, "left").fillna({"reloaded": False})
    )
    detail_columns = ("frame_number", "class_name", "confidence")
    return detections.select("detection_id", "reloaded", *join_keys, *detail_columns)


REMOVE_REPROCESSED_DETECTIONS_SQL = """
SELECT detection_id, ingestion_date, source_type, source_id, frame_number, class_id,
       count(*) OVER copies - 1 AS copies_removed
FROM detections
WINDOW copies AS (PARTITION BY source_type, source_id, frame_number, class_id,
                               x_min, y_min, x_max, y_max, if(source_id IS NULL, detection_id, ''))
QUALIFY row_number() OVER (copies ORDER BY ingestion_date NULLS LAST, detection_id) = 1"""


def remove_reprocessed_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate detections from reprocessed media and return the rewritten table."""
    workspace = Workspace(spark, data_dir)
    removed_counts = maintenance.remove_reprocessed(
        workspace.read("detections"), workspace.path("deduplicated")
    )
    deduplicated = DetectionTable(spark, workspace.path("deduplicated")).read()
    detections = deduplicated.select(
        "detection_id", "ingestion_date", *FRAME_KEY, "class_id"
    )
    return detections.join(removed_counts, "detection_id", "left").fillna(
        {"copies_removed": 0}
    )


REPAIR_CLASS_NAMES_SQL = """
SELECT class_id, d.class_name AS old_name, coalesce(c.class_name, d.class_name) AS new_name,
       CASE WHEN c.class_name IS NULL THEN 'unknown_id' WHEN d.class_name IS NULL THEN 'filled'
            WHEN c.class_name <> d.class_name THEN 'renamed' ELSE 'kept' END AS status,
       count(*) AS total
FROM detections d LEFT JOIN object_classes c USING (class_id) GROUP BY ALL"""


def repair_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table with class names from the lookup table and return a change summary."""
    workspace = Workspace(spark, data_dir)
    detections = workspace.read("detections")
    classes = workspace.read("object_classes")
    return maintenance.repair_class_names(
        detections, classes, workspace.path("repaired")
    )


COMPACT_WINDOW_LAYOUT_SQL = """
SELECT source_type, source_id, window_10s, count(*) AS total, min(detection_id) AS min_id,
       max(detection_id) AS max_id, sum(area_pixels) AS sum_area
FROM detections GROUP BY ALL"""


def compact_window_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-window batches into a table and return its summary by window."""
    workspace = Workspace(spark, data_dir)
    batches = WindowBatches(spark, workspace.path("batches"))
    batches.append(workspace.read("detections"))
    compacted = maintenance.compact(
        batches.read(), workspace.path("compacted")
    ).table.read()
    return compacted.groupBy(*SOURCE_KEY, "window_10s").agg(
        F.count("*").alias("total"),
        F.min("detection_id").alias("min_id"),
        F.max("detection_id").alias("max_id"),
        F.sum("area_pixels").alias("sum_area"),
    )
