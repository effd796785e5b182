"""Validation rules that determine which staged rows are loaded.

Spark treats NaN as greater than any number, so rules that NaN could pass exclude it explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelake.schema import IMAGE, PERSON, VIDEO

VALID = "valid"
REJECTION_REASONS = ("missing_key", "bad_confidence", "bad_box")

# Numeric columns required to write a valid row to the table.
REQUIRED_NUMERIC_COLUMNS = ("frame_number", "class_id", "timestamp_sec")


def is_finite(value: Column) -> Column:
    """Check whether a value is a finite number. Returns false for null."""
    return value.isNotNull() & (F.abs(value.cast("double")) < float("inf"))


def null_if_missing(value: Column, data_type: str) -> Column:
    """Normalize NaN and empty strings to null."""
    if data_type == "string":
        return F.when(value != "", value)
    if data_type == "double":
        return F.nanvl(value, F.lit(None))
    return value


def has_keys() -> Column:
    return F.expr(
        "detection_id != '' AND confidence IS NOT NULL AND NOT isnan(confidence)"
    )


def has_valid_confidence() -> Column:
    return F.expr("confidence >= 0 AND confidence <= 1")


def has_valid_box() -> Column:
    return F.expr(
        "x_max > x_min AND y_max > y_min AND NOT isnan(x_max) AND NOT isnan(y_max)"
    )


def is_valid() -> Column:
    """Check whether a row passes all validation rules. A null result also means invalid."""
    return has_keys() & has_valid_confidence() & has_valid_box()


def verdict() -> Column:
    """Return the rejection reason for the first validation rule a row fails, or ``valid``."""
    rules = zip(
        REJECTION_REASONS, (has_keys(), has_valid_confidence(), has_valid_box())
    )
    failures = [
        F.when(~condition.eqNullSafe(True), reason) for reason, condition in rules
    ]
    return F.coalesce(*failures, F.lit(VALID))


def is_image() -> Column:
    return F.col("source_type") == IMAGE


def is_named_video() -> Column:
    return (F.col("source_type") == VIDEO) & F.col("source_id").isNotNull()


def is_person() -> Column:
    return F.col("class_name") == PERSON


def has_destination() -> Column:
    """Check whether a row can be routed to the table's images or to a video window."""
    return is_image() | is_named_video()
