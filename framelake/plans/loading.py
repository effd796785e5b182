"""Queries for incremental loads, the ledger, window batches and catalog registration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions import naming
from framelake.functions.validity import has_destination
from framelake.jobs import load
from framelake.jobs.stored_reports import WindowReport
from framelake.operators import cleaning
from framelake.operators.sql_reports import run_standard_reports
from framelake.plans.shared_sql import (
    BATCH_NAME,
    FIRST_VALID_ROWS,
    HAS_DESTINATION,
    LEDGER_LINES,
    NEW_ROWS,
    VALID_ROWS,
    VIDEO_ROWS,
)
from framelake.plans.workspace import Workspace
from framelake.schema import DETECTION_SCHEMA, FRAME_KEY, RECORD_SCHEMA, VIDEO
from framelake.sources import catalog
from framelake.sources.dataset import STAGED_ORDER, read_table
from framelake.sources.folders import copy_files, list_files
from framelake.sources.ledger import clean_lines, extract_ledger_ids, read_text_ledger
from framelake.sources.staging import ROWS_PER_FILE, read_staging, write_staging
from framelake.sources.window_batches import WindowBatches
from framelake.streaming.replay import deliveries

_SUMMARY_COLUMNS = (*FRAME_KEY, "class_name", "confidence", "window_10s")
_SUMMARY_COLUMNS_SQL = ", ".join(_SUMMARY_COLUMNS)


def incremental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging files and return the inserted rows."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy_of_table()
    ledger = workspace.copy_of_ledger()
    existing_files = table.files()
    staging_dir = workspace.unpack("staging_files")
    manifest = workspace.read("staging_files")
    load.load_files(
        read_staging(spark, staging_dir, manifest, with_leftovers=True), table, ledger
    )
    return table.read_added(existing_files)


_CSV_ROUND_TRIP_TEMPLATES = {
    "string": "nullif({0}, '')",
    "double": "if(isfinite({0}), {0}, NULL)",
}
_CSV_COLUMNS_SQL = ", ".join(
    f"{_CSV_ROUND_TRIP_TEMPLATES.get(dtype, '{0}').format(name)} AS {name}"
    for name, dtype in RECORD_SCHEMA.items()
)

LOAD_CSV_FILE_SQL = f"""
WITH delivered AS (SELECT {_CSV_COLUMNS_SQL}, batch_id, line_no FROM staged_detections)
SELECT {", ".join(DETECTION_SCHEMA)} FROM {NEW_ROWS.replace("staged_detections", "delivered")}"""


def load_csv_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly overwrite and load a single CSV file, and return the inserted rows."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy_of_table()
    ledger = workspace.copy_of_ledger()
    existing_files = table.files()
    staged = workspace.read("staged_detections")
    export_dir = workspace.path("exports")
    num_files = 2 + staged.count() // ROWS_PER_FILE
    ordered = staged.repartitionByRange(num_files, *STAGED_ORDER).sortWithinPartitions(
        *STAGED_ORDER
    )
    write_staging(ordered, export_dir)
    for name in sorted(storage.list_child_names(spark, export_dir)):
        if name.endswith(".csv"):
            source_file = list_files(spark, f"{export_dir}/{name}")
            input_dir = copy_files(
                source_file.withColumn("file_name", F.lit("new.csv")),
                workspace.path("in"),
            )
            load.load_file(f"{input_dir}/new.csv", table, ledger)
    return table.read_added(existing_files)


ETL_RESTART_AFTER_STOP_SQL = f"""
SELECT *, detection_id IN (SELECT detection_id FROM {LEDGER_LINES}
                           UNION SELECT detection_id FROM {VALID_ROWS}) AS in_ledger
FROM (SELECT detection_id, {_SUMMARY_COLUMNS_SQL} FROM detections UNION ALL
      SELECT detection_id, {_SUMMARY_COLUMNS_SQL} FROM {NEW_ROWS})"""


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after two loads, the first of which is interrupted and retried."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy_of_table()
    ledger = workspace.copy_of_ledger()
    batches = list(deliveries(workspace.read("staged_detections"), "batch_id", count=2))
    load.prepare_load(batches[0], STAGED_ORDER, table, ledger).write_rows()
    for batch in batches:
        load.load_rows(batch, STAGED_ORDER, table, ledger)
    detections = table.read().select("detection_id", *_SUMMARY_COLUMNS)
    return _flag_ids(detections, ledger.read(), "in_ledger")


STAGING_TO_REPORTS_SQL = f"""
WITH loaded AS (SELECT * FROM {FIRST_VALID_ROWS} WHERE {HAS_DESTINATION})
SELECT 'colors' AS report, class_name AS group_1, dominant_color_name AS group_2,
       CAST(count(*) AS DOUBLE) AS measure FROM loaded GROUP BY ALL
UNION ALL SELECT 'by_class', class_name, NULL, count(*) FROM loaded GROUP BY class_name
UNION ALL SELECT 'avg_area', class_name, NULL, avg(area_pixels) FILTER (NOT isnan(area_pixels))
          FROM loaded GROUP BY class_name
UNION ALL SELECT 'persons', source_id, NULL, count(*) FROM loaded
          WHERE source_type = 'video' AND class_name = 'person' GROUP BY source_id
UNION ALL SELECT 'windows', source_id, CAST(window_10s AS VARCHAR), count(*) FROM loaded
          WHERE source_type = 'video' GROUP BY source_id, window_10s"""


def staging_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows into an empty table and run the five standard SQL reports."""
    workspace = Workspace(spark, data_dir)
    staged = workspace.read("staged_detections")
    table = workspace.empty_table(staged.count())
    load.load_rows(staged, STAGED_ORDER, table, workspace.empty_ledger())
    return run_standard_reports(spark, workspace.register(table))


REGISTER_TABLE_SQL = """
SELECT source_type, source_id, count(*) AS total, count(DISTINCT window_10s) AS windows,
       min(detection_id) AS min_id, max(x_max) AS max_x, sum(area_pixels) AS sum_area
FROM detections GROUP BY ALL"""


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an external table, append its image rows, and query a per-file summary."""
    summary_sql = """
        SELECT source_type, source_id, count(*) AS total, count(DISTINCT window_10s) AS windows,
               min(detection_id) AS min_id, max(x_max) AS max_x, sum(area_pixels) AS sum_area
        FROM IDENTIFIER(:table) GROUP BY ALL"""
    return spark.sql(
        summary_sql, args={"table": _register_then_append(Workspace(spark, data_dir))}
    )


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the catalog table's partitions and return the row count of each."""
    registered = spark.table(_register_then_append(Workspace(spark, data_dir)))
    return registered.groupBy("source_type", "bucket").agg(F.count("*").alias("total"))


BATCH_NAME_SQL = f"""
SELECT detection_id, {BATCH_NAME} AS batch_name FROM detections WHERE {HAS_DESTINATION}"""


def batch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target batch name for each detection."""
    df = read_table(spark, data_dir, "detections").filter(has_destination())
    return df.select(
        "detection_id", naming.batch_name(F.col("source_id")).alias("batch_name")
    )


WRITE_WINDOW_BATCHES_SQL = f"""
SELECT detection_id, {BATCH_NAME} AS batch_name, {_SUMMARY_COLUMNS_SQL} FROM detections
WHERE {HAS_DESTINATION}"""


def write_window_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write detections as named batches and read them back."""
    workspace = Workspace(spark, data_dir)
    return _round_trip_batches(
        workspace, workspace.read("detections").filter(has_destination())
    )


WRITE_IMAGE_BATCH_SQL = f"{WRITE_WINDOW_BATCHES_SQL} AND source_type = 'image'"


def write_image_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write image detections as a single batch and read them back."""
    workspace = Workspace(spark, data_dir)
    images, _ = cleaning.split_by_source(workspace.read("detections"))
    return _round_trip_batches(workspace, images)


WRITE_VIDEO_WINDOWS_SQL = f"{WRITE_WINDOW_BATCHES_SQL} AND source_type = 'video'"


def write_video_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write video detections as one batch per window and read them back."""
    workspace = Workspace(spark, data_dir)
    _, videos = cleaning.split_by_source(workspace.read("detections"))
    return _round_trip_batches(workspace, videos)


READ_LEDGER_SQL = f"SELECT DISTINCT detection_id FROM {LEDGER_LINES}"


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text ledger's distinct ids, trimming whitespace and skipping blank lines."""
    return extract_ledger_ids(read_table(spark, data_dir, "processed_ids"))


APPEND_LEDGER_SQL = f"{READ_LEDGER_SQL} UNION SELECT detection_id FROM {VALID_ROWS}"


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ids of valid staged rows to the ledger and return its contents."""
    workspace = Workspace(spark, data_dir)
    ledger = workspace.copy_of_ledger()
    ledger.add(cleaning.valid_rows(workspace.read("staged_detections")))
    return ledger.read()


UPDATE_LEDGER_SQL = f"""
SELECT detection_id, bool_and(added) AS added
FROM (SELECT detection_id, false AS added FROM {LEDGER_LINES} UNION ALL
      SELECT detection_id, true FROM {LEDGER_LINES.replace("processed_ids", VALID_ROWS)})
GROUP BY detection_id"""


def update_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the text ledger, append valid staged ids, and flag the new ones as ``added``."""
    workspace = Workspace(spark, data_dir)
    workspace.read("processed_ids").write.text(workspace.path("text-ledger"))
    existing_ids = read_text_ledger(spark, workspace.path("text-ledger"))
    ledger = workspace.empty_ledger()
    ledger.add(
        existing_ids.union(
            clean_lines(cleaning.valid_rows(workspace.read("staged_detections")))
        )
    )
    flagged = _flag_ids(ledger.read(), existing_ids, "old")
    return flagged.select("detection_id", (~F.col("old")).alias("added"))


REFRESH_WINDOW_REPORT_SQL = f"""
SELECT source_id, window_10s, count(*) AS total_objetos,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM (SELECT source_id, window_10s, false AS is_new FROM {VIDEO_ROWS} UNION ALL
      SELECT source_id, window_10s, true FROM {NEW_ROWS} WHERE source_type = 'video')
GROUP BY source_id, window_10s"""


def refresh_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects-per-window report after idempotently merging the same batch twice."""
    workspace = Workspace(spark, data_dir)
    detections = workspace.read("detections")
    report = WindowReport(spark, workspace.path("report"))
    report.merge(0, detections)
    previous_report = report.read()
    staged = cleaning.first_valid_rows(
        workspace.read("staged_detections"), STAGED_ORDER
    )
    new_rows = cleaning.exclude_ids(staged, read_ledger(spark, data_dir), detections)
    for _ in range(2):
        report.merge(1, new_rows)
    return report.compared_with(previous_report)


def _register_then_append(workspace: Workspace) -> str:
    detections = workspace.read("detections")
    is_video = F.col("source_type") == VIDEO
    table = workspace.empty_table(detections.count())
    table.append(detections.filter(is_video))
    table_name = workspace.register(table)
    table.append(detections.filter(~is_video))
    catalog.recover_partitions(workspace.spark, table_name)
    return table_name


def _round_trip_batches(workspace: Workspace, df: DataFrame) -> DataFrame:
    batches = WindowBatches(workspace.spark, workspace.path("batches"))
    batches.append(df)
    read_back = batches.read(["detection_id", *_SUMMARY_COLUMNS])
    return read_back.select("detection_id", "batch_name", *_SUMMARY_COLUMNS)


def _flag_ids(df: DataFrame, distinct_ids: DataFrame, flag_column: str) -> DataFrame:
    flagged_ids = distinct_ids.withColumn(flag_column, F.lit(True))
    return df.join(flagged_ids, "detection_id", "left").fillna({flag_column: False})
