"""Read image folders as frames.

Spark's ``image`` source decodes PNG and JPEG in the JVM. It returns one channel for grayscale
images and four for images with alpha, ignores EXIF orientation and pads truncated JPEGs. This
module converts images to three channels, applies EXIF orientation and skips truncated files.
"""

import io
import struct
from collections.abc import Iterator
from typing import Any, BinaryIO

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from framelake import storage
from framelake.schema import IMAGE
from framelake.session import scoped_settings, small_file_settings
from framelake.sources.folders import open_file, read_media_folder
from framelake.sources.frames import Frame, FrameSource

_DECODED_IMAGE_SCHEMA = "image struct<origin string, height int, width int, nChannels int, mode int, data binary>"

# The ``image`` source runs codegen for every file, which takes far longer than decoding a small
# image. Jobs apply these settings when they write the results of an image scan.
DECODING_SETTINGS = {"spark.sql.codegen.factoryMode": "NO_CODEGEN"}

# PNG, JPEG and EXIF format markers.
_PNG_START = b"\x89PNG"
_PNG_END = b"IEND\xaeB`\x82"
_JPEG_START, _JPEG_END = b"\xff\xd8", b"\xff\xd9"
_JPEG_EXIF, _JPEG_SCAN = 0xE1, 0xDA
_EXIF_HEADER = b"Exif\0\0"
_EXIF_ORIENTATION_TAG = 0x0112

_TAIL_BYTES = 4096

# EXIF orientation -> (90-degree counterclockwise rotations, whether to then flip horizontally).
_ORIENTATION_TRANSFORMS = {
    1: (0, False),
    2: (0, True),
    3: (2, False),
    4: (2, True),
    5: (3, True),
    6: (3, False),
    7: (1, True),
    8: (1, False),
}


def read_images(spark: SparkSession, folder: str) -> FrameSource:
    """Read a folder's top-level images as upright frames, skipping unreadable files."""
    reader = spark.read.format("image").option("dropInvalid", True)
    return image_frames(read_media_folder(spark, reader, folder, IMAGE))


def image_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that reduce per-file overhead when scanning an image folder."""
    return {
        **DECODING_SETTINGS,
        # Avoid running subexpression elimination on the row writer of every file.
        "spark.sql.subexpressionElimination.enabled": "false",
        # The scan's filters and projections are rebuilt for every split, even within one task.
        **small_file_settings(spark),
        # Cap the Arrow batch size so tasks that read more files do not buffer more pixel data.
        "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    }


def materialize_image_scan(results_df: DataFrame) -> DataFrame:
    """Eagerly compute the results of an image scan and checkpoint them to shared storage.

    Spark reads settings at execution time, so :func:`image_scan_settings` would not apply to a
    lazy result. Select only the required columns first to avoid checkpointing pixel data.
    """
    with scoped_settings(
        results_df.sparkSession, image_scan_settings(results_df.sparkSession)
    ):
        return storage.checkpoint(results_df)


def stream_images(
    spark: SparkSession, reader: DataStreamReader, folder: str, mirror: str
) -> DataFrame:
    """Stream the images that arrive in a folder. Pass each micro-batch to :func:`image_frames`."""
    reader = (
        reader.format("image").option("dropInvalid", True).schema(_DECODED_IMAGE_SCHEMA)
    )
    return read_media_folder(spark, reader, folder, IMAGE, mirror)


def image_frames(decoded: DataFrame) -> FrameSource:
    """Build a frame source from rows decoded by Spark's ``image`` source."""
    image = F.col("image")
    items_df = decoded.select(
        "file_name",
        "location",
        *(image[name].alias(name) for name in ("height", "width", "data")),
    )
    return FrameSource(items_df, _to_oriented_frame)


def _to_oriented_frame(image: dict[str, Any]) -> Iterator[Frame]:
    # Spark has already decoded the image, so only the file's header and trailer are read here.
    with open_file(image["location"]) as file:
        if _is_truncated(file):
            return
        orientation = _exif_orientation(file)
    raw_pixels = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    pixels = (
        raw_pixels.repeat(3, axis=2)
        if raw_pixels.shape[2] == 1
        else raw_pixels[:, :, :3]
    )
    rotations, flip_horizontal = _ORIENTATION_TRANSFORMS.get(
        orientation, _ORIENTATION_TRANSFORMS[1]
    )
    rotated = np.rot90(pixels, rotations)
    oriented = np.ascontiguousarray(rotated[:, ::-1] if flip_horizontal else rotated)
    yield Frame(IMAGE, image["file_name"], 0, None, oriented, orientation)


def _is_truncated(file: BinaryIO) -> bool:
    scan_offsets = [
        start for marker, start, _ in _jpeg_segments(file) if marker == _JPEG_SCAN
    ]
    if not scan_offsets and _read_at(file, 0, len(_PNG_START)) != _PNG_START:
        return False
    start, end_marker = (scan_offsets[0], _JPEG_END) if scan_offsets else (0, _PNG_END)
    tail_offset = max(start, file.seek(0, io.SEEK_END) - _TAIL_BYTES)
    # Some cameras append data after the end marker, so fall back to a full search.
    return end_marker not in _read_at(file, tail_offset) and end_marker not in _read_at(
        file, start
    )


def _exif_orientation(file: BinaryIO) -> int:
    """Return a JPEG's EXIF orientation, or 1 if the tag is missing or the EXIF block is corrupt."""
    for marker, start, end in _jpeg_segments(file):
        if (
            marker != _JPEG_EXIF
            or _read_at(file, start, len(_EXIF_HEADER)) != _EXIF_HEADER
        ):
            continue
        tiff = file.read(max(0, end - file.tell()))
        byte_order = "<" if tiff.startswith(b"II") else ">"
        try:
            (ifd_offset,) = struct.unpack_from(f"{byte_order}I", tiff, 4)
            (entry_count,) = struct.unpack_from(f"{byte_order}H", tiff, ifd_offset)
            for i in range(entry_count):
                tag, value = struct.unpack_from(
                    f"{byte_order}H6xH", tiff, ifd_offset + 2 + 12 * i
                )
                if tag == _EXIF_ORIENTATION_TAG:
                    return value
        except struct.error:
            break
    return 1


def _jpeg_segments(file: BinaryIO) -> Iterator[tuple[int, int, int]]:
    """Yield ``(marker, payload_start, payload_end)`` for each segment through the first scan."""
    if _read_at(file, 0, len(_JPEG_START)) != _JPEG_START:
        return
    offset, marker = len(_JPEG_START), None
    while (
        marker != _JPEG_SCAN
        and len(header := _read_at(file, offset, 4)) == 4
        and header[0] == 0xFF
    ):
        marker, length = struct.unpack(">xBH", header)
        if marker == 0xFF:
            offset += 1
            continue
        yield marker, offset + 4, offset + 2 + length
        offset += 2 + length


def _read_at(file: BinaryIO, offset: int, size: int | None = None) -> bytes:
    file_size = file.seek(0, io.SEEK_END)
    start = file.seek(min(offset, file_size))
    return file.read(file_size - start if size is None else size)
