"""Data quality checks and repairs for rows that are already in the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.geometry import box_geometry_columns
from framelake.operators.reports import count_by
from framelake.schema import CORNER_COLUMNS, FRAME_KEY, RECORD_SCHEMA

TOLERANCE = 1e-6

_BOX_KEY = [*FRAME_KEY, "class_id", *CORNER_COLUMNS]


def derived_column_problems(
    detections: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """List the stored geometry values that are ``missing`` or ``wrong`` given the box corners."""
    geometry = box_geometry_columns()

    def check_column(name: str) -> Column:
        actual, expected = F.col(name), geometry[name]
        is_string = RECORD_SCHEMA[name] == "string"
        differs = (
            actual != expected if is_string else F.abs(actual - expected) > tolerance
        )
        return F.when(actual.isNull() & expected.isNotNull(), "missing").when(
            differs, "wrong"
        )

    checked = detections.select(
        "detection_id", *(check_column(name).alias(name) for name in geometry)
    )
    unpivoted = checked.unpivot(
        "detection_id", list(geometry), "column_name", "problem"
    )
    return unpivoted.filter(F.col("problem").isNotNull())


def repair_class_names(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Set ``class_name`` to its canonical value. Rows with unknown class ids are unchanged."""
    joined = detections.join(_canonical_class_names(classes), "class_id", "left")
    repaired = joined.withColumn("class_name", F.coalesce("proper_name", "class_name"))
    return repaired.select(detections.columns)


def class_name_changes(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Report the effect of :func:`repair_class_names` on each class id and stored name."""
    old_name = F.col("class_name")
    canonical_name = F.col("proper_name")
    status = (
        F.when(canonical_name.isNull(), "unknown_id")
        .when(old_name.isNull(), "filled")
        .when(old_name != canonical_name, "renamed")
        .otherwise("kept")
    )
    name_counts = count_by(detections, "class_id", "class_name")
    return name_counts.join(_canonical_class_names(classes), "class_id", "left").select(
        "class_id",
        old_name.alias("old_name"),
        F.coalesce(canonical_name, old_name).alias("new_name"),
        status.alias("status"),
        "total",
    )


def find_reprocessed_boxes(detections: DataFrame) -> DataFrame:
    """Find boxes stored under multiple ids, returning ``kept_id`` and ``copies_removed`` for each.

    The earliest ingested row is kept. Rows with a null ``source_id`` never count as duplicates.
    """
    date = F.col("ingestion_date")
    earliest_id = F.min(F.struct(date.isNull(), date, "detection_id"))["detection_id"]
    return (
        detections.filter(F.col("source_id").isNotNull())
        .groupBy(_BOX_KEY)
        .agg(earliest_id.alias("kept_id"), (F.count("*") - 1).alias("copies_removed"))
        .filter(F.col("copies_removed") > 0)
    )


def drop_reprocessed(detections: DataFrame, reprocessed: DataFrame) -> DataFrame:
    """Deduplicate the boxes found by :func:`find_reprocessed_boxes`, keeping each ``kept_id``."""
    kept_id = F.col("kept_id")
    joined = detections.join(reprocessed, _BOX_KEY, "left")
    deduplicated = joined.filter(kept_id.isNull() | (kept_id == F.col("detection_id")))
    return deduplicated.select(detections.columns)


def _canonical_class_names(classes: DataFrame) -> DataFrame:
    return classes.select("class_id", F.col("class_name").alias("proper_name"))
