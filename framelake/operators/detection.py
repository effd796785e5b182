"""Image processing stage: detect bounding boxes in frames and measure their color.

This is the only record processing step that needs Python. It outputs one small row per frame, with
a ``frame_digest`` and its ``boxes``; all downstream steps use built-in Spark expressions.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from framelake.detectors import Detector
from framelake.schema import BOX_SCHEMA, CORNER_COLUMNS, FRAME_HEADER_SCHEMA, to_ddl
from framelake.session import ship_package
from framelake.sources.frames import ARROW_TYPES, Frame, FrameSource

_CROP_FIELDS = {
    "crop_pixels": "bigint",
    "mean_r": "double",
    "mean_g": "double",
    "mean_b": "double",
}
_MEASUREMENT_FIELDS = {
    "frame_digest": "bigint",
    "boxes": f"array<struct<{to_ddl({**BOX_SCHEMA, **_CROP_FIELDS})}>>",
}


def detect_objects(source: FrameSource, detector: Detector) -> DataFrame:
    """Decode frames, run the detector on them and measure its boxes, in one pass per frame."""

    def detect(frames: Sequence[Frame]) -> dict[str, pa.Array]:
        images = [frame.pixels for frame in frames]
        detections = [
            np.reshape([] if b is None else b, (-1, len(BOX_SCHEMA)))
            for b in detector(images)
        ]
        boxes = _typed_columns(np.concatenate(detections), BOX_SCHEMA)
        return _measure_crops(
            images, boxes, [len(frame_boxes) for frame_boxes in detections]
        )

    return source.map(detect, _MEASUREMENT_FIELDS)


def measure_boxes(frames: DataFrame) -> DataFrame:
    """Compute crop statistics for frames that already have headers, ``pixels`` and ``boxes``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            images = [
                np.frombuffer(pixels.as_buffer(), np.uint8).reshape(-1, width, 3)
                for pixels, width in zip(
                    batch["pixels"], batch["frame_width"].to_pylist()
                )
            ]
            boxes = batch["boxes"].flatten()
            box_counts = batch["boxes"].value_lengths().fill_null(0).to_pylist()
            measurements = _measure_crops(
                images, {name: boxes.field(name) for name in BOX_SCHEMA}, box_counts
            )
            yield pa.record_batch(
                {**{name: batch[name] for name in FRAME_HEADER_SCHEMA}, **measurements}
            )

    ship_package(frames.sparkSession)
    projected = frames.select(*FRAME_HEADER_SCHEMA, "pixels", "boxes")
    return projected.mapInArrow(
        measure, to_ddl({**FRAME_HEADER_SCHEMA, **_MEASUREMENT_FIELDS})
    )


def top_left_color(source: FrameSource) -> DataFrame:
    """Return each frame's header, ``orientation`` and the mean color of its top-left quadrant."""

    def measure(frames: Sequence[Frame]) -> dict[str, pa.Array]:
        quadrants = [
            (0, 0, frame.frame_width // 2, frame.frame_height // 2) for frame in frames
        ]
        crop_stats = [
            crop_color(frame.pixels, corners)
            for frame, corners in zip(frames, quadrants)
        ]
        orientation = pa.array([frame.orientation for frame in frames], pa.int32())
        return {
            "orientation": orientation,
            **_typed_columns(np.array(crop_stats), _CROP_FIELDS),
        }

    return source.map(measure, {"orientation": "int", **_CROP_FIELDS})


def class_dictionary(spark: SparkSession, detector: Detector) -> DataFrame:
    """Return a detector's classes as a lookup table of ``class_id`` and ``class_name``."""
    ids = pa.array(list(detector.class_names), pa.int64())
    names = pa.array(list(detector.class_names.values()), pa.utf8())
    return spark.createDataFrame(pa.table({"class_id": ids, "class_name": names}))


def crop_color(
    pixels: np.ndarray, corners: Sequence[float]
) -> tuple[int, float, float, float]:
    """Return the pixel count and mean RGB values of a box, or zeros if the crop is empty.

    Corners are truncated and clamped to the frame. The maximum coordinates are exclusive.
    """
    left, top, right, bottom = (max(0, int(corner)) for corner in corners)
    crop = pixels[top:bottom, left:right]
    num_pixels = crop.shape[0] * crop.shape[1]
    if not num_pixels:
        return 0, 0.0, 0.0, 0.0
    # Summing whole rows first is several times faster than reducing both axes at once.
    blue, green, red = (
        crop.sum(axis=0, dtype=np.uint32).sum(axis=0, dtype=np.int64).tolist()
    )
    return num_pixels, red / num_pixels, green / num_pixels, blue / num_pixels


def _measure_crops(
    images: Sequence[np.ndarray], boxes: dict[str, pa.Array], box_counts: Sequence[int]
) -> dict[str, pa.Array]:
    """Add crop statistics to the flat ``boxes`` and group them by image using ``box_counts``."""
    box_images = (
        image for image, n in zip(images, box_counts, strict=True) for _ in range(n)
    )
    corners = zip(*(boxes[name].to_pylist() for name in CORNER_COLUMNS))
    crop_stats = np.reshape(
        list(map(crop_color, box_images, corners)), (-1, len(_CROP_FIELDS))
    )
    fields = {**boxes, **_typed_columns(crop_stats, _CROP_FIELDS)}
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    digests = [zlib.crc32(np.ascontiguousarray(image)) for image in images]
    return {
        "frame_digest": pa.array(digests, pa.int64()),
        "boxes": pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *box_counts]), pa.int32()), structs
        ),
    }


def _typed_columns(matrix: np.ndarray, schema: dict[str, str]) -> dict[str, pa.Array]:
    return {
        name: pa.array(values).cast(ARROW_TYPES[data_type])
        for (name, data_type), values in zip(schema.items(), matrix.T)
    }
