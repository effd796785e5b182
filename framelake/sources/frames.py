"""The common frame representation for images, videos and stored pixel tables.

A decoded 4K frame takes 25 MB, so a :class:`FrameSource` holds work items and a decode function
instead of pixels. Frames are processed in the same task that decodes them, and pixels are neither
shuffled nor sent back to the JVM unless they are part of the output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framelake import storage
from framelake.operators.joins import materialize_join_side
from framelake.schema import FRAME_HEADER_SCHEMA, SOURCE_KEY, to_ddl
from framelake.session import ship_package

BATCH_BYTES = 32 * 2**20
BATCH_FRAMES = 1024

_MAX_CONVERSION_BYTES = 2**20

ARROW_TYPES = {
    "string": pa.utf8(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}


class Frame(NamedTuple):
    """A decoded frame. ``pixels`` is a height x width x 3 uint8 BGR array, origin at top left."""

    source_type: str
    source_id: str
    frame_number: int
    fps: float | None
    pixels: np.ndarray
    # The EXIF orientation that was applied to make the image upright.
    orientation: int = 1

    @property
    def frame_height(self) -> int:
        return self.pixels.shape[0]

    @property
    def frame_width(self) -> int:
        return self.pixels.shape[1]


class ReadFailure(NamedTuple):
    """The frame at which a read failed.

    Later frames from the same file are dropped, even if other work items decode them.
    """

    source_type: str
    source_id: str
    frame_number: int


@dataclass(frozen=True)
class FrameSource:
    """A DataFrame of work ``items`` and a function that decodes each into frames on an executor.

    Set ``may_break`` if a file spans multiple items and any can end in a :class:`ReadFailure`.
    Results are then materialized once, so frames after a failure never reach downstream steps.
    """

    items: DataFrame
    decode: Callable[[dict[str, Any]], Iterable[Frame | ReadFailure]]
    may_break: bool = False

    def map(
        self,
        compute_columns: Callable[[Sequence[Frame]], dict[str, pa.Array]],
        columns: dict[str, str],
    ) -> DataFrame:
        """Return one row per frame with its header and the ``columns`` computed batch by batch."""
        decode, may_fail = self.decode, self.may_break
        schema = StructType.fromDDL(to_ddl({**FRAME_HEADER_SCHEMA, **columns}))

        def process_partition(
            item_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            failures = []

            def decode_frames() -> Iterator[Frame]:
                for item in _iter_rows(item_batches):
                    for result in decode(item):
                        if isinstance(result, Frame):
                            yield result
                        elif may_fail:
                            failures.append(result._asdict())

            for batch in _bounded_batches(decode_frames()):
                header = {
                    name: pa.array(
                        [getattr(frame, name) for frame in batch],
                        ARROW_TYPES[data_type],
                    )
                    for name, data_type in FRAME_HEADER_SCHEMA.items()
                }
                yield pa.record_batch({**header, **compute_columns(batch)})
            if failures:
                yield pa.RecordBatch.from_pylist(failures, to_arrow_schema(schema))

        ship_package(self.items.sparkSession)
        results_df = self.items.mapInArrow(process_partition, schema)
        return _truncate_at_first_failure(results_df) if may_fail else results_df

    def headers(self) -> DataFrame:
        """Decode the frames and return only their header columns."""
        return self.map(lambda _: {}, {})

    def to_table(self) -> DataFrame:
        """Return the frames as a DataFrame, including ``orientation`` and ``pixels``."""
        return self.map(_pixel_columns, {"orientation": "int", "pixels": "binary"})


def frame_source_from_table(frames: DataFrame) -> FrameSource:
    """Build a frame source from header columns, ``pixels`` and an optional ``orientation``."""
    optional_columns = {"orientation"} & set(frames.columns)
    return FrameSource(
        frames.select(*FRAME_HEADER_SCHEMA, "pixels", *optional_columns), _decode_stored
    )


def _truncate_at_first_failure(results_df: DataFrame) -> DataFrame:
    """Drop failure marker rows and all frames at or after each file's first read failure."""
    is_failure = F.col("frame_height").isNull()
    results_df, metrics = storage.materialize_with_metrics(
        results_df, breaks=F.count_if(is_failure)
    )
    if not metrics["breaks"]:
        return results_df
    first_failures_df = (
        results_df.filter(is_failure)
        .groupBy(*SOURCE_KEY)
        .agg(F.min("frame_number").alias("end"))
    )
    joined_df = results_df.join(
        materialize_join_side(first_failures_df)[0], list(SOURCE_KEY), "left"
    )
    is_valid = F.col("end").isNull() | (F.col("frame_number") < F.col("end"))
    return joined_df.filter(is_valid).select(results_df.columns)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows as dicts, converting in small slices because conversion copies pixel data."""
    for batch in batches:
        rows_per_slice = max(
            1, len(batch) * _MAX_CONVERSION_BYTES // max(1, batch.nbytes)
        )
        for start in range(0, len(batch), rows_per_slice):
            yield from batch[start : start + rows_per_slice].to_pylist()


def _decode_stored(row: dict[str, Any]) -> Iterator[Frame]:
    shape = (row["frame_height"], row["frame_width"], 3)
    pixels = np.frombuffer(row["pixels"], np.uint8).reshape(shape)
    header = (row[name] for name in ("source_type", "source_id", "frame_number", "fps"))
    yield Frame(*header, pixels, row.get("orientation", 1))


def _pixel_columns(frames: Sequence[Frame]) -> dict[str, pa.Array]:
    return {
        "orientation": pa.array([frame.orientation for frame in frames], pa.int32()),
        "pixels": pa.array([frame.pixels.tobytes() for frame in frames], pa.binary()),
    }


def _bounded_batches(frames: Iterable[Frame]) -> Iterator[list[Frame]]:
    batch, size_bytes = [], 0
    for frame in frames:
        batch.append(frame)
        size_bytes += frame.pixels.nbytes
        if size_bytes >= BATCH_BYTES or len(batch) >= BATCH_FRAMES:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch
