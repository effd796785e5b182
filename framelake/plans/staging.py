"""Queries for staging CSV I/O and the ETL steps applied to staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions import validity
from framelake.operators import accounting, cleaning
from framelake.operators.joins import materialize_join_side
from framelake.plans.shared_sql import (
    BATCH_NAME,
    FIRST_VALID_ROWS,
    HAS_DESTINATION,
    LEDGER_LINES,
    NEW_ROWS,
    VALID_ROWS,
    VALIDATION_VERDICT,
    VIDEO_ROWS,
)
from framelake.plans.workspace import Workspace
from framelake.schema import RECORD_SCHEMA
from framelake.sources.dataset import STAGED_ORDER, read_table
from framelake.sources.ledger import extract_ledger_ids
from framelake.sources.staging import list_staging_files, read_staging, write_staging

_MISSING_TO_NULL_TEMPLATES = {
    "string": "nullif({}, '')",
    "double": "if(isnan({0}), NULL, {0})",
}
_COLUMN_EXPRESSIONS = {
    name: _MISSING_TO_NULL_TEMPLATES.get(dtype, "{}").format(name)
    for name, dtype in RECORD_SCHEMA.items()
}

WRITE_STAGING_CSV_SQL = f"""
SELECT {", ".join(f"{expr} AS {name}" for name, expr in _COLUMN_EXPRESSIONS.items())}
FROM staged_detections"""


def write_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all staged records to CSV and read them back."""
    workspace = Workspace(spark, data_dir)
    write_staging(workspace.read("staged_detections"), workspace.path("staging"))
    return read_staging(
        spark, workspace.path("staging"), keep_infinite=True
    ).rows.select(*RECORD_SCHEMA)


def read_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staging CSV data line into a typed row with its file name and line number."""
    staging_dir = Workspace(spark, data_dir).unpack("staging_files")
    rows = read_staging(spark, staging_dir, with_leftovers=True).rows
    return rows.select("file_name", "line_no", *RECORD_SCHEMA)


def staging_file_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staging file's validation issues and whether a load would reject it."""
    staging_dir = Workspace(spark, data_dir).unpack("staging_files")
    parsed_files = read_staging(spark, staging_dir, with_leftovers=True)
    listing = list_staging_files(spark, staging_dir, with_leftovers=True)
    return accounting.preflight(listing, parsed_files.headers, parsed_files.rows)


VALIDATE_DETECTIONS_SQL = f"""
SELECT batch_id, line_no, detection_id, {VALIDATION_VERDICT} AS verdict FROM staged_detections"""


def validate_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each staged row."""
    verdict = validity.verdict().alias("verdict")
    return _read_staged(spark, data_dir).select(*STAGED_ORDER, "detection_id", verdict)


CLEAN_DETECTIONS_SQL = f"SELECT * FROM {VALID_ROWS}"


def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that pass all validation rules, preserving all columns."""
    return cleaning.valid_rows(_read_staged(spark, data_dir))


DROP_MISSING_KEYS_SQL = (
    f"SELECT * FROM staged_detections WHERE {VALIDATION_VERDICT} <> 'missing_key'"
)


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged rows with a missing detection ID or confidence."""
    return _read_staged(spark, data_dir).filter(validity.has_keys())


VALID_CONFIDENCE_SQL = (
    "SELECT * FROM staged_detections WHERE confidence BETWEEN 0 AND 1"
)


def valid_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with a confidence in the range [0, 1]."""
    return _read_staged(spark, data_dir).filter(validity.has_valid_confidence())


VALID_BOX_SQL = """
SELECT * FROM staged_detections
WHERE x_max > x_min AND y_max > y_min AND NOT isnan(x_max) AND NOT isnan(y_max)"""


def valid_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows whose box has a positive width and height."""
    return _read_staged(spark, data_dir).filter(validity.has_valid_box())


SPLIT_BY_SOURCE_SQL = f"""
SELECT source_type || 's' AS destination, * FROM staged_detections WHERE {HAS_DESTINATION}"""


def split_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``destination`` to each staged row, dropping rows that cannot be routed."""
    return cleaning.with_destination(_read_staged(spark, data_dir))


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging line's frame number and class ID as 64-bit integers (1.0 becomes 1)."""
    rows = read_staging_csv(spark, data_dir)
    return rows.select("file_name", "line_no", "frame_number", "class_id")


WINDOW_10S_SQL = """
SELECT batch_id, line_no, timestamp_sec, CAST(floor(timestamp_sec / 10) AS BIGINT) AS window_10s
FROM staged_detections"""


def window_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged row to a 10-second tumbling window."""
    rows = cleaning.normalize(_read_staged(spark, data_dir))
    return rows.select(*STAGED_ORDER, "timestamp_sec", "window_10s")


EXCLUDE_PROCESSED_SQL = f"""
SELECT * FROM staged_detections ANTI JOIN {LEDGER_LINES} USING (detection_id)"""


def exclude_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude staged rows whose IDs were recorded in the ledger by a previous load."""
    processed_ids, _ = materialize_join_side(_read_ledger_ids(spark, data_dir))
    staged = _read_staged(spark, data_dir)
    has_id = F.col("detection_id").isNotNull()
    # Rows without an ID bypass the join to avoid skew on the null join key.
    return cleaning.exclude_ids(staged.filter(has_id), processed_ids).unionByName(
        staged.filter(~has_id)
    )


DEDUP_KEEP_FIRST_SQL = f"""
SELECT detection_id, batch_id, line_no, source_id, score AS confidence,
       count(DISTINCT (batch_id, line_no)) OVER copies_of_id AS copies,
       count(DISTINCT [score]) OVER copies_of_id > 1 AS conflicting
FROM (SELECT *, {_COLUMN_EXPRESSIONS["confidence"]} AS score FROM ({EXCLUDE_PROCESSED_SQL})
      WHERE detection_id <> '')
WINDOW copies_of_id AS (PARTITION BY detection_id)
QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY batch_id, line_no) = 1"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate unprocessed rows by ID, keeping the first and flagging conflicting duplicates."""
    return accounting.summarize_duplicates(
        _read_staged(spark, data_dir), STAGED_ORDER, _read_ledger_ids(spark, data_dir)
    )


ETL_METRICS_SQL = f"""
WITH fresh AS (
    SELECT * FROM {FIRST_VALID_ROWS} ANTI JOIN {LEDGER_LINES} USING (detection_id)
), stages (step, stage, rows_out) AS (
    SELECT 1, 'extract', count(*) FROM staged_detections UNION ALL
    SELECT 2, 'clean', count(*) FROM {VALID_ROWS} UNION ALL
    SELECT 3, 'deduplicate', count(*) FROM fresh UNION ALL
    SELECT 4, 'load', count(*) FROM fresh WHERE {HAS_DESTINATION})
SELECT stage, rows_out, coalesce(lag(rows_out) OVER (ORDER BY step) - rows_out, 0) AS rows_removed
FROM stages"""


def etl_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and removed at each ETL stage."""
    staged = _read_staged(spark, data_dir)
    return accounting.stage_metrics(
        staged, STAGED_ORDER, _read_ledger_ids(spark, data_dir)
    )


BATCH_MANIFEST_SQL = f"""
SELECT source_id, window_10s, batch_name, new_rows, coalesce(loaded, 0) AS loaded_rows,
       count(*) OVER (PARTITION BY batch_name) > 1 AS name_clash
FROM (SELECT source_id, window_10s, {BATCH_NAME} AS batch_name, count(*) AS new_rows
      FROM {NEW_ROWS} WHERE source_type = 'video' GROUP BY ALL)
LEFT JOIN (SELECT source_id, window_10s, count(*) AS loaded FROM {VIDEO_ROWS} GROUP BY ALL)
    USING (source_id, window_10s)"""


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the video windows that a load would write to."""
    detections = read_table(spark, data_dir, "detections")
    deduplicated = cleaning.first_valid_rows(
        _read_staged(spark, data_dir), STAGED_ORDER
    )
    new_rows = cleaning.exclude_ids(
        deduplicated, _read_ledger_ids(spark, data_dir), detections
    )
    return accounting.batch_manifest(new_rows, detections)


STAGING_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows,
           count(*) FILTER ({expr} IS NULL) AS missing_rows, count(*) FILTER (ok) AS valid_rows,
           count(*) FILTER (ok AND {expr} IS NULL) AS missing_in_valid
    FROM (SELECT *, {VALIDATION_VERDICT} = 'valid' AS ok FROM staged_detections)"""
    for name, expr in _COLUMN_EXPRESSIONS.items()
)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per staged column, before and after cleaning."""
    return accounting.column_profile(_read_staged(spark, data_dir))


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_detections")


def _read_ledger_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_ledger_ids(read_table(spark, data_dir, "processed_ids"))
