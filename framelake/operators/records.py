"""Build 28-column detection records from measured boxes, without shuffling or leaving the JVM."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.color import color_measures
from framelake.functions.geometry import box_geometry_columns
from framelake.functions.naming import stable_id
from framelake.functions.timing import frame_timestamp, ingestion_timestamp
from framelake.schema import FRAME_KEY, RECORD_SCHEMA


def explode_boxes(frames: DataFrame) -> DataFrame:
    """Explode frames to one row per box, with ``box_index``. Frames without boxes are dropped."""
    frame_columns = [name for name in frames.columns if name not in ("boxes", "pixels")]
    exploded = frames.select(
        *frame_columns, F.posexplode("boxes").alias("box_index", "box")
    )
    return exploded.select(*frame_columns, "box_index", "box.*")


def add_class_names(
    boxes: DataFrame, classes: DataFrame, strict: bool = False
) -> DataFrame:
    """Look up ``class_name`` in the class dictionary.

    Unknown ids yield null, or raise an error if ``strict``.
    """
    joined = boxes.join(classes.select("class_id", "class_name"), "class_id", "left")
    if not strict:
        return joined
    unknown_class_error = F.raise_error(
        F.format_string("The dictionary has no class_id %d.", "class_id")
    )
    return joined.withColumn(
        "class_name", F.coalesce("class_name", unknown_class_error)
    )


def count_unknown_classes(frames: DataFrame, classes: DataFrame) -> DataFrame:
    """Count the ``boxes`` for each ``class_id`` missing from the class dictionary."""
    class_ids = frames.select(F.explode("boxes.class_id").alias("class_id"))
    counts = class_ids.groupBy("class_id").agg(F.count("*").alias("boxes"))
    return counts.join(classes, "class_id", "left_anti")


def detection_id(model_id: str) -> Column:
    """Build a deterministic id from the frame key, frame digest, model and box index.

    Unchanged media keeps the same ids, so the load can detect existing records. Box values are
    excluded because their last digits may vary when inference runs on different hardware.
    """
    return stable_id(
        [*FRAME_KEY, "frame_digest", F.lit(model_id).alias("model"), "box_index"]
    )


def build_records(
    measured_frames: DataFrame,
    classes: DataFrame,
    model_id: str,
    run_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert the pixel stage's output to one row per box: record columns, then ``box_index``."""
    derived_columns = {
        "detection_id": detection_id(model_id),
        "ingestion_date": ingestion_timestamp(run_time),
        "timestamp_sec": frame_timestamp(),
        **box_geometry_columns(),
        **color_measures(),
    }
    boxes = add_class_names(explode_boxes(measured_frames), classes, strict)
    return boxes.withColumns(derived_columns).select(*RECORD_SCHEMA, "box_index")
