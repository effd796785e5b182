"""Schemas for detection records and frames, shared by the readers and the catalog."""

from collections.abc import Mapping

IMAGE = "image"
VIDEO = "video"
PERSON = "person"

# One record per detected box per frame. Column order matches the staging files.
RECORD_SCHEMA = {
    "detection_id": "string",
    "ingestion_date": "string",
    "source_type": "string",
    "source_id": "string",
    "frame_number": "bigint",
    "class_id": "bigint",
    "class_name": "string",
    "confidence": "double",
    "x_min": "double",
    "y_min": "double",
    "x_max": "double",
    "y_max": "double",
    "width": "double",
    "height": "double",
    "area_pixels": "double",
    "frame_height": "int",
    "frame_width": "int",
    "bbox_area_ratio": "double",
    "center_x": "double",
    "center_y": "double",
    "center_x_norm": "double",
    "center_y_norm": "double",
    "position_region": "string",
    "dominant_color_name": "string",
    "dom_r": "int",
    "dom_g": "int",
    "dom_b": "int",
    "timestamp_sec": "double",
}

# Schema of a record after it is loaded into the detection table.
DETECTION_SCHEMA = {**RECORD_SCHEMA, "window_10s": "bigint"}

CORNER_COLUMNS = ("x_min", "y_min", "x_max", "y_max")
SOURCE_KEY = ("source_type", "source_id")
FRAME_KEY = (*SOURCE_KEY, "frame_number")
WINDOW_KEY = ("source_id", "window_10s")

# Frame metadata, excluding pixel data.
FRAME_HEADER_SCHEMA = {
    "source_type": "string",
    "source_id": "string",
    "frame_number": "bigint",
    "fps": "double",
    "frame_height": "int",
    "frame_width": "int",
}

# A raw detector bounding box, in pixel coordinates with the origin at the frame's top left.
BOX_SCHEMA = {
    "class_id": "bigint",
    "confidence": "double",
    **dict.fromkeys(CORNER_COLUMNS, "double"),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
