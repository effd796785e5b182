"""Column expressions for video timestamps and ingestion time."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelake.schema import VIDEO

WINDOW_SECONDS = 10


def frame_timestamp() -> Column:
    """Return a frame's offset in seconds within its video, or 0 if there is no frame rate."""
    has_frame_rate = (F.col("source_type") == VIDEO) & (F.col("fps") != 0)
    return F.when(has_frame_rate, F.col("frame_number") / F.col("fps")).otherwise(0.0)


def window_index(seconds: Column, window_seconds: float = WINDOW_SECONDS) -> Column:
    """Return the tumbling window index for a time offset. Negative offsets round down."""
    return F.floor(seconds / window_seconds)


def ingestion_timestamp(run_time: datetime | None = None) -> Column:
    """Return the run timestamp as an ISO 8601 UTC string. A naive ``run_time`` is treated as UTC.

    The timestamp is captured once as a literal, so task retries write the same value.
    """
    timestamp = run_time or datetime.now(timezone.utc)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(timespec="microseconds"))


def ingestion_day(timestamp: Column) -> Column:
    """Parse the YYYY-MM-DD prefix of a timestamp string, returning null if it is invalid."""
    day = F.substring(timestamp, 1, 10)
    return F.when(day.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}"), day.try_cast("date"))


def week_start(day: Column) -> Column:
    """Return the Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def round_down(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step`` without casting to double."""
    return value - F.pmod(value, F.lit(step))
