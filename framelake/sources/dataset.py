"""Read a dataset: a folder that stores the input of each stage as ``<table>.parquet``.

``image_files``, ``photo_files``, ``video_files``, ``staging_files``
    Folders packed as tables, with one row per file.
``image_updates``, ``video_updates``
    New or replacement files for the media folders, in the same packed format.
``model_files``
    Versioned ONNX detection models and their class names.
``detector_frames``, ``object_classes``
    Decoded frames with a detector's raw boxes, and that detector's class lookup table.
``staged_detections``
    Parsed records ready to be loaded, in the order defined by ``STAGED_ORDER``.
``detections``, ``processed_ids``
    The detection table and text ledger entries written by previous loads.
"""

from pyspark.sql import DataFrame, SparkSession

from framelake import storage
from framelake.schema import (
    BOX_SCHEMA,
    DETECTION_SCHEMA,
    FRAME_HEADER_SCHEMA,
    RECORD_SCHEMA,
    to_ddl,
)

STAGED_ORDER = ("batch_id", "line_no")

PACKED_FILE_SCHEMA = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "content": "binary",
}
STAGED_SCHEMA = {
    **RECORD_SCHEMA,
    "batch_id": "bigint",
    "line_no": "bigint",
    "staged_at": "timestamp_ntz",
}

TABLE_SCHEMAS = {
    "image_files": PACKED_FILE_SCHEMA,
    "photo_files": PACKED_FILE_SCHEMA,
    "video_files": PACKED_FILE_SCHEMA,
    "staging_files": PACKED_FILE_SCHEMA,
    "image_updates": PACKED_FILE_SCHEMA,
    "video_updates": PACKED_FILE_SCHEMA,
    "model_files": {
        "version": "bigint",
        "class_names": "array<string>",
        "content": "binary",
    },
    "detector_frames": {
        **FRAME_HEADER_SCHEMA,
        "pixels": "binary",
        "boxes": f"array<struct<{to_ddl(BOX_SCHEMA)}>>",
    },
    "object_classes": {"class_id": "bigint", "class_name": "string"},
    "staged_detections": STAGED_SCHEMA,
    "detections": DETECTION_SCHEMA,
    "processed_ids": {"detection_id": "string"},
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with an explicit schema to avoid a schema inference job."""
    location = storage.escape_glob(f"{data_dir}/{table_name}.parquet")
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(location)
