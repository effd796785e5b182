"""DuckDB SQL fragments shared by multiple queries."""

VIDEO_ROWS = (
    "(SELECT * FROM detections WHERE source_type = 'video' AND source_id IS NOT NULL)"
)

HAS_DESTINATION = (
    "(source_type = 'image' OR (source_type = 'video' AND source_id IS NOT NULL))"
)

VALIDATION_VERDICT = """CASE
    WHEN coalesce(detection_id, '') = '' OR confidence IS NULL OR isnan(confidence)
        THEN 'missing_key'
    WHEN confidence < 0 OR confidence > 1 THEN 'bad_confidence'
    WHEN x_max > x_min AND y_max > y_min AND NOT isnan(x_max) AND NOT isnan(y_max) THEN 'valid'
    ELSE 'bad_box' END"""

VALID_ROWS = f"(SELECT * FROM staged_detections WHERE {VALIDATION_VERDICT} = 'valid')"

FIRST_VALID_ROWS = f"""(
    SELECT DISTINCT ON (detection_id) *, CAST(floor(timestamp_sec / 10) AS BIGINT) AS window_10s
    FROM {VALID_ROWS} ORDER BY detection_id, batch_id, line_no)"""

LEDGER_LINES = r"""(
    SELECT id AS detection_id FROM (
        SELECT regexp_replace(detection_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id
        FROM processed_ids)
    WHERE id <> '')"""

NEW_ROWS = f"""(
    SELECT * FROM {FIRST_VALID_ROWS}
    ANTI JOIN {LEDGER_LINES} USING (detection_id) ANTI JOIN detections USING (detection_id)
    WHERE {HAS_DESTINATION})"""

BATCH_NAME = """CASE WHEN source_type = 'image' THEN 'images_batch'
    ELSE replace(source_id, ' ', '_') || '_window_' || window_10s END"""


def region_sql(x_norm: str, y_norm: str) -> str:
    return f"""(
        CASE WHEN {y_norm} < 0.33e0 THEN 'top' WHEN {y_norm} < 0.66e0 THEN 'middle'
            ELSE 'bottom' END || '-' ||
        CASE WHEN {x_norm} < 0.33e0 THEN 'left' WHEN {x_norm} < 0.66e0 THEN 'center'
            ELSE 'right' END)"""
